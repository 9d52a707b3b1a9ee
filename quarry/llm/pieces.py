"""Merge-type (BPE) vocabulary of a SentencePiece model and the units its merges never leave."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import sentencepiece


SPACE = "▁"
UNIT = re.compile("(?: +|\n+)[^ \n]*")


def model_path(folder: str | None, name: str = "piece_bpe_32k.model") -> str:
    """The model file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_model(path: str) -> bytes:
    """The model's bytes, read once where the job starts and sent to the tasks, which need no such file."""
    with open(path, "rb") as file:
        return file.read()


def units(text: str, size: int = 1 << 20) -> Iterator[list[str]]:
    """Cut a text before its spaces and line breaks, with the space that the model puts in front.

    No vocabulary entry has a space after another character or a line break
    anywhere, so no merge spans two units, and each can be encoded alone.  The
    units come in lists, one for about ``size`` characters.
    """
    if not text:
        return
    held = " "
    for start in range(0, len(text), size):
        found = UNIT.findall(held + text[start : start + size])
        held = found.pop()
        yield found
    yield [held]


class UnitNumbers(dict):
    """Numbers distinct units in the order in which they are first asked for."""

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        return number

    def of_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of every unit of all ``texts``, and how many units each text has."""
        numbers, counts = [], []
        for text in texts:
            before = len(numbers)
            for part in units(text):
                numbers += map(self.__getitem__, part)
            counts.append(len(numbers) - before)
        return np.array(numbers, np.int64), np.array(counts, np.int64)


def sums_by_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, whose ``counts`` follow one another in ``values``."""
    totals = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]


@dataclass
class Vocabulary:
    """Pieces with their ids and scores; the 256 byte pieces stand for characters without a piece."""

    pieces: list[str]
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    bytes_of: list[bytes] = field(repr=False)

    @classmethod
    def of(cls, model: bytes) -> Vocabulary:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(processor.vocab_size())
        pieces = [processor.id_to_piece(i) for i in every]
        plain = [i for i in every if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) or "\n" in pieces[i] for i in plain):
            raise ValueError("a vocabulary entry spans words or lines, so words cannot be encoded one by one")
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        bytes_of = [b""] * len(pieces)
        for i in plain:
            bytes_of[i] = pieces[i].replace(SPACE, " ").encode()
        for byte, i in enumerate(byte_ids):
            bytes_of[i] = bytes([byte])
        return cls(pieces, {pieces[i]: i for i in plain}, {pieces[i]: processor.get_score(i) for i in plain}, byte_ids, bytes_of)
