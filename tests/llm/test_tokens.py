"""Token counts against the library, and lossless encoding with merge-dropout."""

import numpy as np
import sentencepiece

from quarry.llm.merge_dropout import DropoutEncoder, decode_documents, encode_documents
from quarry.llm.pieces import read_model
from quarry.llm.token_counts import token_counts

TEXTS = [
    "", " ", "a", "Hello, world!", "  two  spaces ", "line\nbreak\n\n x", "\ttab", "<s> not special </s>", "汉字 and 🙂",
    "mark ▁ inside", "x" * 200, "no_space_" * 40, "é ñ ü", "\x00", "\r\n", "The same word, the same word.",
]


def frame(spark):
    rows = [(i, text, i) for i, text in enumerate(TEXTS)] + [(99, None, 0), (None, "no id", 0), (3, TEXTS[3], 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), rows


def test_counts_equal_the_library(spark, model):
    docs, rows = frame(spark)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = sorted((i or -1, len((t or "").encode()), n := len(library.encode(t or "")), n > 20) for i, t, _ in rows)
    got = token_counts(docs, model, limit=20).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id or -1, r.n_bytes, r.n_tokens, r.over_limit) for r in got) == want
    assert token_counts(docs.where("false"), model).count() == 0


def test_without_dropout_the_encoding_is_the_library_s(model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = [text for text in TEXTS if "▁" not in text]
    ids, counts = DropoutEncoder(read_model(model), 0.0, 1).encode(texts, texts)
    assert ids.tolist() == [i for text in texts for i in library.encode(text)]
    assert counts.tolist() == [len(library.encode(text)) for text in texts]


def test_table_and_heap_merge_alike(model):
    encoder = DropoutEncoder(read_model(model), 0.3, 5)
    units = [" international", " understanding", " a", " ", "\nline", " naïve", " xyzzy,"]
    ids, order, lengths = encoder.segment(units, list(range(1, 8)))
    assert ids.tolist() == [i for at in order for i in encoder._segment_one(units[at], int(at) + 1)]
    assert lengths.sum() == len(ids)


def test_dropout_varies_and_loses_nothing(spark, model):
    docs, rows = frame(spark)
    encoded = encode_documents(docs, model, rate=0.5)
    got = encoded.collect()
    assert len(got) == len(rows) and all(r.lossless and len(r.tokens) == r.n_tokens for r in got)
    back = sorted((r.doc_id or -1, r.text) for r in decode_documents(encoded, model).collect())
    assert back == sorted((i or -1, text or "") for i, text, _ in rows)
    encoder = DropoutEncoder(read_model(model), 0.3, 7)
    ways = {tuple(encoder.encode([" international understanding"], [key])[0].tolist()) for key in range(20)}
    assert len(ways) > 2
    assert encode_documents(docs.where("false"), model).count() == 0


def test_every_occurrence_is_drawn_anew(model):
    encoder = DropoutEncoder(read_model(model), 0.3, 7)
    ids, counts = encoder.encode([" international understanding"] * 2000, list(range(2000)))
    assert len({tuple(way.tolist()) for way in np.split(ids, np.cumsum(counts)[:-1])}) > 100
    # " a" has one possible merge, which three of ten places skip, within a text and across texts.
    _, within = encoder.encode([" ".join("a" * 2000)], [1])
    _, across = encoder.encode(["a"] * 2000, list(range(2000)))
    assert 2500 < within[0] < 2700 and 2500 < across.sum() < 2700
