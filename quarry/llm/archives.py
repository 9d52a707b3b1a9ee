"""Archives of records that Spark writes and reads: one gzip member after another."""

from __future__ import annotations

import gzip

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_BYTES = (1 << 24) - 1


def member(record: bytes) -> bytes:
    """A record as gzip data without its last byte, which is always zero.

    A gzip member ends with the length of its content, low byte first, so below
    16 MB the last byte is zero; longer records become several members.
    """
    parts = [record[i : i + MEMBER_BYTES] for i in range(0, len(record), MEMBER_BYTES)] or [b""]
    return b"".join(gzip.compress(part, 3, mtime=0) for part in parts)[:-1]


def write_archives(members: DataFrame, path: str) -> None:
    """Write a binary column of :func:`member` values, one archive per partition, in the order of the rows.

    Spark's text writer puts a zero byte after each value, which completes the
    member, so the files are plain multi-member gzip files on any file system.
    """
    members.select(F.col(members.columns[0]).cast("string").alias("value")).write.option("lineSep", "\0").text(path)
