"""Near-duplicate vectors and documents against brute force, and connected components."""

import random

import numpy as np
import xxhash

from quarry.llm.components import connected_components, join_roots
from quarry.llm.embedding_dedup import near_duplicate_vectors
from quarry.llm.simhash_dedup import close_fingerprints, close_pairs, drop_near_duplicates, fingerprint, near_duplicates


def components(nodes, links):
    """Smallest reachable node of each node, by plain relabelling."""
    found = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 3), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components({n for link in links for n in link if n is not None}, [link for link in links if None not in link])
    assert got == {node: low for node, low in want.items() if node != low}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_join_roots():
    assert join_roots(np.arange(6), np.array([4, 2]), np.array([5, 4])).tolist() == [0, 1, 2, 3, 2, 2]


def test_trie_walk_finds_every_close_pair():
    random_ = np.random.default_rng(1)
    base = random_.integers(0, 1 << 63, 60, np.uint64)
    near = base[:, None] ^ (np.uint64(1) << random_.integers(0, 64, (60, 5)).astype(np.uint64))
    keys = np.unique(np.concatenate([base, near.ravel()]))
    close = np.bitwise_count(keys[:, None] ^ keys[None, :]) <= 3
    got = [pair for i, j in close_pairs(keys, keys, 3, same=True, limit=50) for pair in zip(i.tolist(), j.tolist())]
    want = {(i, j) for i, j in zip(*np.nonzero(close)) if i < j}
    assert len(got) == len(want) and set(got) == want


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_against_plain_version():
    random_ = random.Random(2)
    texts = [" ".join(random_.choices("a B cc Éd e7 f.".split(), k=n)) for n in (1, 2, 3, 4, 50, 700)]
    for text in [*texts, "", " \n", None, "same word " * 300]:
        assert fingerprint(text and text.encode()) == slow_fingerprint(text)


def test_documents_are_grouped_as_by_brute_force(spark):
    random_ = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        text = random_.choices(words, k=300)
        for copy in range(6):
            changed = text.copy()
            for _ in range(copy // 2):
                changed[random_.randrange(300)] = "other"
            rows.append((len(rows), " ".join(changed), "clash"))
    rows += [(100, "", None), (101, None, None), (102, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = {i: slow_fingerprint(text) for i, text, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = components(prints, links)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_documents_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c d"), (None, None), (5, "a b c d"), (5, "a b c d"), (6, "q w e r t y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert len(got) == 5 and {r.component_id for r in got} == {None, 5, 6}
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 0, 5, 6]
    assert near_duplicates(docs.where("false")).count() == drop_near_duplicates(docs.where("false")).count() == 0


def test_vectors_against_brute_force(spark):
    random_ = np.random.default_rng(4)
    centres = random_.standard_normal((30, 16))
    vectors = [c + random_.standard_normal(16) * 0.1 for c in centres for _ in range(6)]
    rows = [(i, [float(x) for x in np.float32(v)], i % 2) for i, v in enumerate(vectors)]
    rows += [(i + 1000, rows[i][1], rows[i][2]) for i in range(5)]  # exact copies
    inf, nan = float("inf"), float("nan")
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [inf] * 16, 1), (2003, [nan] * 16, 0), (2004, rows[0][1], None)]
    odd += [(2005, [None] * 16, 1), (2006, [], 1), (None, rows[0][1], 0)]
    frame = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, embedding array<float>, label int, id string")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosine = unit @ unit.T
    links = [
        (a[0], b[0]) for i, a in enumerate(rows) for j, b in enumerate(rows) if i < j and a[2] == b[2] and cosine[i, j] >= 0.98
    ]
    assert len(links) > 50
    want = components([r[0] for r in rows], links)
    for chunk_rows in (4096, 7):  # with 7, every filter is cut into chunks
        got = {r.vec_id: r for r in near_duplicate_vectors(frame, chunk_rows=chunk_rows).collect()}
        assert len(got) == len(rows) + len(odd)
        for i, _, _ in rows:
            assert (got[i].n_links, got[i].component_id) == (sum(i in link for link in links), want[i])
            assert got[i].kept == (want[i] == i)
        assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)
    assert near_duplicate_vectors(frame.where("false")).count() == 0


def test_vectors_of_mixed_lengths(spark):
    random_ = np.random.default_rng(9)
    rows, links = [], set()
    for size, count in ((64, 400), (1, 5), (2, 60), (3, 120), (8, 200), (15, 200)):
        base = random_.standard_normal((count // 2, size))
        vectors = np.concatenate([base, base + random_.standard_normal(base.shape) * 0.1]).astype(np.float32)
        unit = np.float64(vectors) / np.linalg.norm(np.float64(vectors), axis=1, keepdims=True)
        links |= {(len(rows) + i, len(rows) + j) for i, j in zip(*np.nonzero(unit @ unit.T >= 0.98)) if i != j}
        rows += [(len(rows) + i, [float(x) for x in vector], 0) for i, vector in enumerate(vectors)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert len(got) == len(rows) and sum(r.n_links for r in got) >= 0.999 * len(links)
    assert all(r.n_links <= sum(r.vec_id == a for a, _ in links) for r in got)


def test_many_close_copies_of_short_vectors(spark):
    random_ = np.random.default_rng(10)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.float32(random_.standard_normal((1000, 64))))]
    rows += [(i + 5000, [1.0, float(x)]) for i, x in enumerate(np.float32(random_.random(150) * 0.01))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "0 as label")
    got = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert all(got[i].n_links == 149 and got[i].component_id == 5000 for i, _ in rows[1000:])


def test_fingerprints_are_sent_once_for_each_block(spark):
    random_ = np.random.default_rng(11)
    base = random_.integers(-(1 << 63), 1 << 63, 300)
    flips = [sum(1 << int(bit) for bit in random_.choice(64, size=n, replace=False)) for n in (1, 2, 3, 4) * 75]
    keys = np.concatenate([base, base ^ np.array(flips, np.uint64).view(np.int64), np.arange(50)])  # the last are alike in most blocks
    near = [(int(a), int(b)) for a in keys for b in keys if a < b and ((int(a) ^ int(b)) & (1 << 64) - 1).bit_count() <= 3]
    distinct = spark.createDataFrame([(int(key),) for key in np.unique(keys)], "fingerprint long")
    for group_size in (1 << 15, 40, 8):  # small groups are cut into chunks
        links = close_fingerprints(distinct, group_size=group_size).collect()
        assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 64 for a, b in links)
        assert components(keys.tolist(), links) == components(keys.tolist(), near)
