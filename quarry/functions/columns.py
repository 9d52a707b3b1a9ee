"""Column expressions shared by the query modules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be used in batch and streaming plans alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Fixed UTC offset of the trip reports: the taxi city keeps local time at UTC+3.
DEFAULT_TZ = "+03:00"

# Separators between words: space, tab, newline, carriage return, form feed.
WORD_SEPARATORS = "[ \\t\\n\\r\\f]+"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL (no ANSI error)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def is_event(kind: str, event: ColumnOrName = "event") -> Column:
    return col(event) == F.lit(kind)


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond``; 0 for a group with none."""
    return F.count_if(cond)


def ad_revenue(
    event: ColumnOrName = "event",
    cost_type: ColumnOrName = "ad_cost_type",
    cost: ColumnOrName = "ad_cost",
) -> Column:
    """What one ad event earns: a CPM view ``cost/1000``, a CPC click ``cost``, else 0."""
    return (
        F.when((col(event) == "view") & (col(cost_type) == "CPM"), col(cost) / 1000.0)
        .when((col(event) == "click") & (col(cost_type) == "CPC"), col(cost))
        .otherwise(F.lit(0.0))
    )


def view_revenue() -> Column:
    return F.when(is_event("view") & (F.col("ad_cost_type") == "CPM"), F.col("ad_cost") / 1000.0)


def click_revenue() -> Column:
    return F.when(is_event("click") & (F.col("ad_cost_type") == "CPC"), F.col("ad_cost"))


def split_bucket(key: ColumnOrName, seed: int = 42) -> Column:
    """Deterministic number in [0, 1) for a key: a seeded MD5 bucket.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an unsigned
    integer, divided by 2^32.  It depends only on the key, never on how the
    rows are partitioned, so a split is reproducible on any cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def utc_wall_clock(ts: ColumnOrName) -> Column:
    """A timestamp instant as zone-less UTC wall-clock time, whatever the session zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(ts)), epoch)


_OFFSET = re.compile(r"(?:UTC|GMT)?\s*([+-])(\d{1,2})(?::?(\d{2}))?")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def fixed_offset_seconds(tz: str) -> int | None:
    """Seconds east of UTC for a fixed-offset zone ('+03:00', 'UTC+3', 'UTC'); None for a region."""
    text = tz.strip()
    if text.upper() in ("UTC", "GMT", "Z", "+00:00", "-00:00"):
        return 0
    m = _OFFSET.fullmatch(text)
    if m is None:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3) or 0) * 60)


def _local_micros(ts: ColumnOrName, offset: int) -> Column:
    return F.unix_micros(col(ts)) + F.lit(offset * 1_000_000)


def local_time(ts: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time of an instant in zone ``tz`` (an offset such as ``+03:00`` or a region).

    A fixed offset is added as a constant; a region zone goes through
    ``convert_timezone`` so daylight-saving changes are honoured.
    """
    offset = fixed_offset_seconds(tz)
    if offset is not None:
        return F.timestamp_add("SECOND", F.lit(offset), utc_wall_clock(ts))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ts))


def local_hour(ts: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Hour 0-23 of an instant in zone ``tz`` (integer arithmetic for fixed offsets)."""
    offset = fixed_offset_seconds(tz)
    if offset is not None:
        return F.pmod(F.floor(_local_micros(ts, offset) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    return F.hour(local_time(ts, tz))


def local_date(ts: ColumnOrName, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in zone ``tz`` (integer arithmetic for fixed offsets)."""
    offset = fixed_offset_seconds(tz)
    if offset is not None:
        days = F.floor(_local_micros(ts, offset) / F.lit(MICROS_PER_DAY)).cast("int")
        return F.date_from_unix_date(days)
    return local_time(ts, tz).cast("date")


def first_word(text: ColumnOrName) -> Column:
    """Text before the first space, as stored; the whole text if it has none."""
    return F.substring_index(col(text), " ", 1)


def concat_text(*parts: ColumnOrName) -> Column:
    """Join strings, reading a NULL part as empty text."""
    return F.concat_ws("", *[col(p) for p in parts])


def split_token(text: ColumnOrName, sep: str, index: int) -> Column:
    """Token ``index`` (from 0) of ``text`` split by the regex ``sep``; NULL past the end."""
    return F.get(F.split(col(text), sep), index)


def array_sorted_distinct(arr: ColumnOrName) -> Column:
    return F.array_sort(F.array_distinct(col(arr)))


def array_element(arr: ColumnOrName, index: int) -> Column:
    """Element ``index`` of an array, counted from 1; NULL when out of range."""
    return F.try_element_at(col(arr), F.lit(index))
