"""URL filtering by rules and by the shrunken reputation of hosts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.importance_resampling import WORD_BYTES
from quarry.llm.stored import stored
from quarry.llm.texts import portions
from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TAG = re.compile(rb"<[^<>]*>")
# Public suffixes of two labels under which domains are registered; all others count as one label.
LONG_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host, with all its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a url without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The label before the public suffix, with the suffix: ``example.co.uk`` for ``www.example.co.uk``."""
    return F.when(F.substring_index(host, ".", -2).isin(*long_suffixes), F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )


def host_reputation(
    pages: DataFrame, outcomes: DataFrame, deviations: float = 2.0, long_suffixes: Sequence[str] = LONG_SUFFIXES
) -> DataFrame:
    """Posterior share of good pages of each host, with a bound that it stays under with high probability.

    ``pages`` has ``page_id`` and ``host``, ``outcomes`` has ``page_id`` and
    ``good`` (0 or 1).  Each level's share is a beta prior for the one below:
    all pages for a suffix, the suffix for a registered domain, the domain for
    a host.  How strongly a level is pulled towards the one above follows from
    how much its members differ beyond chance (method of moments), so hosts
    with few labelled pages get their domain's share and hosts with many keep
    their own.  Returns ``host``, ``share`` and ``upper``, ``deviations``
    posterior standard deviations above it.
    """
    counted = (
        pages.join(outcomes, "page_id", "left")
        .groupBy("host")
        .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("k"))
        .withColumn("domain", registered_domain(F.col("host"), long_suffixes))
        .withColumn("suffix", F.expr("substring(domain, instr(domain, '.') + 1)"))
    )
    levels = {name: counted.groupBy(name).agg(F.sum("n").alias("n"), F.sum("k").alias("k")) for name in ("suffix", "domain", "host")}
    moments = None
    for name, level in levels.items():
        row = level.where("n > 0").agg(
            F.lit(name).alias("level"),
            F.count("*").alias("groups"),
            F.sum("n").alias("n"),
            F.sum("k").alias("k"),
            F.sum(F.col("n") * F.col("n")).alias("squares"),
            F.sum(F.col("k") * F.col("k") / F.col("n")).alias("spread"),
        )
        moments = row if moments is None else moments.unionByName(row)
    found = {row.level: row for row in moments.collect()}
    total = found["suffix"]
    overall = ((total.k or 0) + 1) / ((total.n or 0) + 2)
    strength = {name: _prior_strength(row) for name, row in found.items()}

    def shrunk(level: DataFrame, key: str, prior: Column | float) -> DataFrame:
        weight = strength[key]
        return level.withColumn(f"{key}_share", (weight * prior + F.col("k")) / (weight + F.col("n")))

    suffixes = shrunk(levels["suffix"], "suffix", F.lit(overall)).select("suffix", "suffix_share")
    domains = shrunk(
        levels["domain"].withColumn("suffix", F.expr("substring(domain, instr(domain, '.') + 1)")).join(suffixes, "suffix"),
        "domain",
        F.col("suffix_share"),
    ).select("domain", "domain_share")
    hosts = shrunk(counted.join(domains, "domain"), "host", F.col("domain_share"))
    share = F.col("host_share")
    deviation = F.sqrt(share * (1 - share) / (strength["host"] + F.col("n") + 1))
    return hosts.select("host", share.alias("share"), F.least(F.lit(1.0), share + deviations * deviation).alias("upper"))


def _prior_strength(row) -> float:
    """Size of the beta prior, in pages, that explains how far the groups' shares lie apart; 1 to 10,000."""
    if not row.n or row.groups < 2 or row.k in (0, row.n):
        return 100.0
    mean = row.k / row.n
    within = mean * (1 - mean)
    between = (float(row.spread) - row.n * mean**2 - (row.groups - 1) * within) / (row.n - row.squares / row.n)
    return min(10_000.0, max(1.0, within / between - 1)) if between > 0 else 10_000.0


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_share: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
    long_suffixes: Sequence[str] = LONG_SUFFIXES,
) -> DataFrame:
    """Allow or block every page by its url.

    The longest rule that fits decides.  Where none fits, a host is blocked if
    the upper posterior bound of its share of good pages is below
    ``min_share``, that is if it is bad almost for certain.  ``outcomes`` has
    ``page_id`` and ``good``.  Returns the id, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict`` and the host's ``share`` and ``upper``.  A
    null url, or one without ``://``, has an empty host and path; such pages
    share one reputation.  ``long_suffixes`` are the public suffixes with more
    than one label, for which a whole public suffix list can be given.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for known in sorted(rules, key=lambda r: len(r.text)):
        fits = F.concat(F.lit("."), "host").endswith("." + known.host) & F.col("path").startswith(known.path)
        rule, verdict = F.when(fits, known.text).otherwise(rule), F.when(fits, known.verdict).otherwise(verdict)
    judged = rows.join(host_reputation(rows, outcomes, long_suffixes=long_suffixes), "host").withColumn("rule", rule)
    by_host = F.when(F.col("upper") < min_share, "block").otherwise("allow")
    return judged.select(
        F.col("page_id").alias(id_col), "host", "path", "rule", F.coalesce(verdict, by_host).alias("verdict"), "share", "upper"
    )


def text_pieces(text: bytes, least: int) -> set[int]:
    """Hashes of the pieces of a text without its tags.

    The text ends a piece after every word whose checksum is divisible by eight,
    if the piece has ``least`` words by then.  So every word is in one piece, and
    a passage falls into the same pieces wherever it stands, but for its ends.
    """
    words = TAG.sub(b" ", text).translate(WORD_BYTES).split()
    found, start = set(), 0
    for end in [i for i, word in enumerate(words, 1) if not crc32(word) & 7] + [len(words)]:
        if end - start >= least or start < end == len(words):
            found.add(xxh64_intdigest(b" ".join(words[start:end])))
            start = end
    return found


def _pieces(rows: DataFrame, least: int, kept: str) -> DataFrame:
    """The ``kept`` column of each row with ``piece``, the hash of every distinct piece of its ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 22):
            found = [np.array(list(text_pieces(text.as_py() or b"", least)), np.uint64) for text in batch.column("text")]
            at = np.repeat(np.arange(len(found)), [len(own) for own in found])
            hashes = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("kept").take(pa.array(at)), pa.array(hashes)], [kept, "piece"])

    texts = rows.select(F.col(kept).cast("long").alias("kept"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"{kept} long, piece long")


def outcomes_from_texts(
    pages: DataFrame, docs: DataFrame, labels: DataFrame, least_words: int = 4, min_pieces: int = 3
) -> DataFrame:
    """Outcomes of pages that hold text of labelled documents: ``page_id`` and ``good`` (0 or 1).

    ``pages`` has ``page_id`` and ``html``, ``docs`` has ``doc_id`` and ``text``,
    ``labels`` has ``doc_id`` and ``quality``.  Texts are cut
    where their own words say (:func:`text_pieces`).  Every piece has the mean
    quality of the labelled documents that hold it, and a page is good if the
    mean over its pieces is at least one half.  Pages with fewer than
    ``min_pieces`` in common with labelled documents have no outcome.
    Of labels that repeat a document, the lowest counts.  Pieces are folded to one row each before pages meet them, so a passage that
    many documents share multiplies nothing.
    """
    known = labels.where("doc_id is not null and quality is not null")
    quality = stored(known.groupBy("doc_id").agg(F.min("quality").alias("quality")), "quality")
    # Up to two million labels, some 30 MB, go to the texts; with more, texts and labels meet in a shuffle.
    sent = F.broadcast(quality) if quality.count() <= 2_000_000 else quality
    labelled = _pieces(docs.select("doc_id", "text").join(sent, "doc_id"), least_words, "quality")
    evidence = labelled.groupBy("piece").agg((F.sum("quality") / F.count("*")).alias("quality"))
    found = _pieces(pages.where("page_id is not null").select("page_id", F.col("html").alias("text")), least_words, "page_id")
    return (
        found.join(evidence, "piece")
        .groupBy("page_id")
        .agg(F.count("*").alias("pieces"), F.avg("quality").alias("quality"))
        .where(F.col("pieces") >= min_pieces)
        .select("page_id", (F.col("quality") >= 0.5).cast("int").alias("good"))
    )


def page_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page; its outcome comes from the labelled documents whose text it holds."""
    pages, docs, labels = (read_table(spark, data_dir, name) for name in ("pages", "documents", "labels"))
    return filter_urls(pages, stored(outcomes_from_texts(pages, docs, labels), "outcomes"))
