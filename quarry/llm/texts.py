"""Helpers for whole texts in tasks: Arrow batches of bounded size and slices of very long texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"


def slices(text: bytes, size: int = 1 << 21) -> Iterator[bytes]:
    """Cut ``text`` into slices of about ``size`` bytes that end after white space.

    A text without white space stays in one slice.  Joined again the slices
    are the text.
    """
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and text[end] not in SPACES:
            end += 1
        yield text[start : end + 1]
        start = end + 1
    if start < len(text):
        yield text[start:]


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut record batches where the texts in ``column`` add up to more than ``size`` bytes.

    Arrow batches hold a fixed number of rows; with long texts that could be
    far more than a task's memory should hold as Python objects.
    """
    for batch in batches:
        start = total = 0
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        for row, length in enumerate(lengths):
            total += length or 0
            if total > size:
                yield batch.slice(start, row + 1 - start)
                start, total = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)
