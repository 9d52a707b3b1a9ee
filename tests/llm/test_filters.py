"""Decontamination, toxicity and url filters on small made-up tables."""

import math
import random
import zlib

import pytest

from quarry.llm.decontamination import ItemIndex, benchmark_matches, drop_contaminated
from quarry.llm.host_reputation import Rule, filter_urls, host_reputation, outcomes_from_texts, registered_domain
from quarry.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_items_are_found_in_long_documents(spark):
    random_ = random.Random(5)
    prose = lambda n: " ".join(random_.choices([f"w{i}" for i in range(3000)], k=n))
    items = [(i, prose(n)) for i, n in enumerate((6, 9, 20, 45, 130))] + [(50, "too short"), (51, None), (None, "a b c d e f")]
    docs = []
    for i, text in items[:5]:
        docs.append((i, prose(4000) + " " + text.upper().replace(" ", ", ") + " " + prose(9)))
        half = text.split()
        docs.append((10 + i, prose(50) + " " + " ".join(half[: len(half) // 2]) + " " + prose(50)))
        docs.append((20 + i, text))
    docs += [(30, None), (31, ""), (32, "a b"), (None, items[2][1])]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {
        (d, i)
        for d, text in docs
        for i, item in items
        if d is not None and i is not None and text and item and shingles(item)
        and len(shingles(item) & shingles(text)) / len(shingles(item)) >= 0.8
    }
    assert len(want) == 10
    for block_bytes in (8 << 20, 100):  # with 100, the benchmark is compared in several blocks
        got = benchmark_matches(frame, benchmark, block_bytes=block_bytes).collect()
        assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    kept = drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert benchmark_matches(frame, benchmark.where("false")).count() == benchmark_matches(frame.where("false"), benchmark).count() == 0


def test_no_very_short_item_is_missed():
    random_ = random.Random(8)
    prose = lambda n: " ".join(random_.choices([f"w{i}" for i in range(3000)], k=n))
    items = [(i, prose(5 + i % 8).encode()) for i in range(2000)]
    text = b" ".join(prose(40).encode() + b" " + item for _, item in items)
    assert {item for item, _ in ItemIndex.build(items, 5, 48).matches(text, 0.8)} == set(range(2000))


@pytest.mark.parametrize("offends,epochs,least", [(lambda a, b: a and b, 12, 0.97), (lambda a, b: a != b, 100, 0.95)])
def test_toxic_texts_are_told_apart_on_held_out_rows(spark, offends, epochs, least):
    # Made-up words that offend only together, or alone but not together; no sum of weights can express the latter.
    random_ = random.Random(6)
    rows, labels = [], []
    for i in range(1500):
        words = random_.choices([f"plain{j}" for j in range(300)], k=40)
        insult, group = random_.random() < 0.5, random_.random() < 0.5
        words += ["grumblefoo"] * insult + ["marshfolk"] * group
        random_.shuffle(words)
        rows.append((i, " ".join(words), "x"))
        labels.append((i, int(offends(insult, group))))
    docs = spark.createDataFrame([*rows, (9000, None, ""), (9001, "", ""), (None, "no id", "")], "doc_id long, text string, score string")
    truth = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    machine = fit_toxicity(docs, truth, epochs=epochs)
    got = {r.doc_id: r for r in toxicity_scores(docs, machine).collect()}
    assert len(got) == 1503 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert all(r.held_out == (i is not None and zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    tested = [(got[i].predicted, toxic) for i, toxic in labels if got[i].held_out]
    assert sum(a == b for a, b in tested) / len(tested) > least
    machine.factors[:] = 0
    additive = {r.doc_id: r.predicted for r in toxicity_scores(docs, machine).collect()}
    assert sum(additive[i] == toxic for i, toxic in labels if got[i].held_out) / len(tested) < 0.8 or least == 0.97
    kept = drop_toxic(docs, truth)
    assert kept.columns == docs.columns and kept.where("doc_id is null or doc_id >= 9000").count() == 3
    assert {r.score for r in toxicity_scores(docs, fit_toxicity(docs, truth.where("false"))).collect()} == {0.5}


def test_rules_and_reputation_decide(spark):
    urls = {
        1: "https://A.example.NET/en/x?q", 2: "http://net.org/fr/1", 3: "ftp://foo.net", 4: "x://foo.net/", 5: None, 6: "no scheme",
        7: "http://www.example.com/de/#a/b", 8: "http://mynet/", 9: "http://h.org?x://y/", 10: "a\nb://Ü.org/p",
    }
    bad = {100 + i: f"http://spam{i % 2}.bad.info/{i}" for i in range(80)}
    pages = spark.createDataFrame([*urls.items(), *bad.items()], "page_id long, url string")
    good = spark.createDataFrame([(i, 1) for i in urls] + [(i, 0) for i in bad if i % 4], "page_id long, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, good).collect()}
    assert got[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got[2] == ("net.org", "/fr/1", "org/fr/", "allow")
    assert got[3] == ("foo.net", "", None, "allow")
    assert got[4] == ("foo.net", "/", "net/", "block")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("www.example.com", "/de/", "example.com/de/", "block")
    assert got[8][2] is None and got[9][:2] == ("h.org", "") and got[10][:2] == ("Ü.org", "/p")
    assert all(got[i][3] == "block" for i in bad)
    assert filter_urls(pages, good.where("false"), [Rule("block", "org")]).count() == 90
    assert filter_urls(pages.where("false"), good).count() == 0
    hosts = spark.createDataFrame([("a.b.co.uk",), ("x.y.com",), ("com",), ("",)], "host string")
    assert [r[0] for r in hosts.select(registered_domain(hosts.host)).collect()] == ["b.co.uk", "y.com", "com", ""]


def test_outcomes_come_from_the_text_that_pages_hold(spark):
    random_ = random.Random(12)
    prose = lambda n: " ".join(random_.choices([f"w{i}" for i in range(2000)], k=n))
    docs = [(i, prose(200)) for i in range(20)] + [(50, None), (None, "x")]
    labels = [(i, i % 2) for i in range(20)] + [(None, 1), (70, 0), (50, 1)]
    html = lambda text: "<p>" + text.upper().replace(" ", "</b> <b>", 5) + "</p><a href='x y z'>more</a>"
    pages = [(100 + i, f"http://h{i % 2}.site{i % 2}.com/{i}", html(docs[i][1])) for i in range(20)]
    pages += [(300 + i, f"http://h0.site0.com/new/{i}", html(prose(50))) for i in range(3)]
    pages += [(400, "http://a.b/", None), (401, None, html(prose(5))), (None, "http://a.b/", html(docs[0][1]))]
    frames = (
        spark.createDataFrame(pages, "page_id long, url string, html string"),
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    )
    outcomes = outcomes_from_texts(*frames)
    assert sorted(map(tuple, outcomes.collect())) == [(100 + i, i % 2) for i in range(20)]
    verdicts = {r.page_id: r.verdict for r in filter_urls(frames[0], outcomes, rules=()).collect()}
    assert len(verdicts) == len(pages) and verdicts[300] == verdicts[100] == "block" and verdicts[101] == verdicts[400] == "allow"
    assert outcomes_from_texts(frames[0], frames[1].where("false"), frames[2]).count() == 0


def test_reputation_equals_a_plain_recomputation(spark):
    random_ = random.Random(13)
    hosts = [f"{a}.{b}.{c}" for c in ("com", "org") for b in "pqr" for a in "xyz"]
    chance = {host: random_.choice((0.1, 0.5, 0.95)) for host in hosts}
    rows = [(i, host, int(random_.random() < chance[host])) for i in range(900) for host in [random_.choice(hosts)]]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "page_id int, host string, good int").drop("good"),
                                              spark.createDataFrame(rows, "page_id int, host string, good int").drop("host")).collect()}
    share = {"": (sum(g for *_, g in rows) + 1) / (len(rows) + 2)}
    for depth in (1, 2, 3):
        groups = {}
        for _, host, good in rows:
            groups.setdefault(host.split(".", 3 - depth)[-1], []).append(good)
        n, k = len(rows), sum(g for *_, g in rows)
        within = k / n * (1 - k / n)
        spread = sum(len(own) * (sum(own) / len(own) - k / n) ** 2 for own in groups.values())
        between = (spread - (len(groups) - 1) * within) / (n - sum(len(own) ** 2 for own in groups.values()) / n)
        weight = min(10_000, max(1, within / between - 1)) if between > 0 else 10_000
        for name, own in groups.items():
            share[name] = (weight * share[name.partition(".")[2]] + sum(own)) / (weight + len(own))
            if depth == 3:
                upper = min(1, share[name] + 2 * math.sqrt(share[name] * (1 - share[name]) / (weight + len(own) + 1)))
                assert abs(got[name].share - share[name]) < 1e-9 and abs(got[name].upper - upper) < 1e-9
    assert got.keys() == set(hosts)
