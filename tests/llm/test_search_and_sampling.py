"""Vector search, fill-in-the-middle texts and importance resampling against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.fill_in_middle import fill_in_middle, original_text
from quarry.llm.importance_resampling import ngram_hashes, ranked_from_top, resample
from quarry.llm.small_world import SmallWorld
from quarry.llm.vector_search import nearest_vectors


def test_graph_reaches_nearly_all_neighbours_in_crowded_groups():
    random_ = np.random.default_rng(5)
    centres = random_.standard_normal((20, 24))
    crowd = centres[0] + random_.standard_normal((1500, 24)) * 0.01
    others = centres[random_.integers(0, 20, 1500)] + random_.standard_normal((1500, 24)) * 0.5
    vectors = random_.permutation(np.concatenate([crowd, others])).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(vectors)
    assert [len(layer) for layer in graph.layers] == [3000, 187, 11]
    queries = vectors[::30]
    nearest = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    hits = sum(
        len(np.intersect1d(near, own))
        for start, found in graph.search(queries, 128, seen_bytes=1 << 16)
        for near, own in zip(found, nearest[start:])
    )
    assert hits >= 0.95 * nearest.size


def neighbours(rows, queries, k):
    """Rows by inner product with each query, as (query, rank, row) with scores."""
    found = {}
    for own, query in queries:
        near = [(-float(np.dot(np.float64(query), np.float64(v))), i) for i, v in rows if i != own and len(v) == len(query)]
        found |= {(own, rank, i): -score for rank, (score, i) in enumerate(sorted(near)[:k], 1)}
    return found


def test_vectors_of_all_lengths_are_found_as_by_brute_force(spark):
    random_ = np.random.default_rng(6)
    sizes = [4.0 ** random_.integers(-3, 4) for _ in range(300)]
    rows = [(i, [float(x) for x in np.float32(random_.standard_normal(12) * size)]) for i, size in enumerate(sizes)]
    rows += [(i + 1000, rows[3][1]) for i in range(40)]  # many copies of one vector
    rows += [(2000, [1.0, 2.0]), (2010, [3.0, -1.0])]  # fewer than k of this length
    inf, nan = float("inf"), float("nan")
    odd = [(3000, None), (3010, []), (3020, [0.0] * 12), (3030, [inf] * 12), (3040, [nan] * 12), (3050, [None] * 12), (None, rows[0][1])]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    want = neighbours(rows, [r for r in rows if r[0] % 10 == 0], 8)
    for shard_rows in (None, 100):
        got = nearest_vectors(frame, frame.where("vec_id % 10 = 0"), k=8, shard_rows=shard_rows).collect()
        scores = {(r.query_id, r["rank"], r.vec_id): r.score for r in got}
        assert len(got) == len(scores) and scores.keys() == want.keys()
        assert all(math.isclose(scores[key], want[key], rel_tol=1e-9, abs_tol=1e-9) for key in want)
    assert nearest_vectors(frame, frame.where("false")).count() == 0
    assert nearest_vectors(frame.where("false"), frame).count() == 0


def slow_fill_in_middle(key, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text or ""
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    random_ = random.Random(7)
    alphabet = ["word", "B", " ", "\n", "é", "日本", "😀", "1", "<", "P>", ".", "\r", "\0", "\x7f", "ÿ"]
    rows = [(i, "".join(random_.choices(alphabet, k=random_.randrange(60)))) for i in range(400)]
    rows += [(None, "no id"), (1000, None), (1001, ""), (1002, "a <M> b"), (1003, "x"), (1003, "x"), (1004, "ab é " * 30000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n string")
    for part_bytes in (1 << 20, 50):
        found = fill_in_middle(docs, part_bytes=part_bytes).withColumn("again", original_text(F.col("output"), F.col("form"))).collect()
        got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) for r in found)
        assert got == Counter((key, *slow_fill_in_middle(key, text), text or "") for key, text in rows)
    assert {"plain", "psm", "spm"} == {r.form for r in found}
    assert fill_in_middle(docs.where("false")).count() == 0


def ngrams(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_ngram_hashes_across_slices():
    text = "One, two  DREI é4 ·five_six\n" * 3
    for filler in ("", " " * (1 << 21), "pad " * (1 << 19)):  # the last two are cut into slices
        whole = text + filler + text
        found = [h for _, hashes in ngram_hashes(whole.encode()) for h in hashes]
        words, features = ngrams(whole)
        assert Counter(found) == Counter(crc32(f.encode()) for f in features)
        assert sum(n for n, _ in ngram_hashes(whole.encode())) == len(words)


def test_documents_like_the_target_are_drawn(spark):
    random_ = random.Random(8)
    common, wanted = [f"w{i}" for i in range(80)], [f"Maß{i}" for i in range(40)]
    rows = [(i, " ".join(random_.choices(wanted if i % 10 == 0 else common, k=random_.randrange(1, 60)))) for i in range(600)]
    rows += [(700, None), (701, ""), (702, "· ,"), (None, " ".join(common)), (5, rows[5][1])]
    target = [(" ".join(random_.choices(wanted, k=40)),) for _ in range(30)] + [(None,)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, rank int")
    got = resample(docs, spark.createDataFrame(target, "text string")).collect()

    source = Counter(crc32(f.encode()) % 10000 for _, text in rows for f in ngrams(text)[1])
    aim = Counter(crc32(f.encode()) % 10000 for (text,) in target for f in ngrams(text)[1])
    every, all_aim = source.total() + 10000, aim.total() + 10000
    want = []
    for key, text in rows:
        words, features = ngrams(text)
        buckets = [crc32(f.encode()) % 10000 for f in features]
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * every / ((source[b] + 1) * all_aim))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append((len(words), key, len(features), weight, score))
    able = sorted((-w[4], -1 if w[1] is None else w[1]) for w in want if w[0] >= 20)[: 5 * sum(w[0] >= 20 for w in want) // 100]
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(w[1:] for w in want)
    drawn = sorted((r["rank"], -r.score, r.doc_id) for r in got if r["rank"] is not None)
    assert drawn == [(rank, *pair) for rank, pair in enumerate(able, 1)] and all(key % 10 == 0 for _, _, key in drawn)
    assert resample(docs.where("false"), docs).count() == 0
    assert resample(docs, docs.where("false")).count() == len(rows)


def test_ranks_follow_on_across_runs(spark):
    rows = spark.range(5000).select(F.pmod(F.xxhash64("id"), F.lit(40)).alias("score"), "id")
    got = sorted(ranked_from_top(rows, "score", "id", rows_per_run=300).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 5001))
    assert [(r.score, r.id) for r in got] == sorted(((r.score, r.id) for r in got), key=lambda pair: (-pair[0], pair[1]))
