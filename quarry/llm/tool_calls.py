"""Links the tool calls of conversations with their results, in dependency order, as canonical JSON."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.stored import stored

REFERENCE = "$result"
SURROGATE = re.compile("[\ud800-\udfff]")
REPEATED = "identifier used twice"
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def escaped(text: str) -> str:
    """``text`` with the halves of broken surrogate pairs written as in JSON."""
    return SURROGATE.sub(lambda found: f"\\u{ord(found[0]):04x}", text)


def canonical_json(value: object) -> str:
    """One text for equal JSON values: keys sorted, no spaces, whole numbers without a fraction.

    Half a surrogate pair, which JSON may hold but UTF-8 may not, stays an escape.
    """

    def plain(part: object) -> object:
        if isinstance(part, dict):
            return {key: plain(part[key]) for key in sorted(part, key=lambda key: key.encode("utf-16-be", "surrogatepass"))}
        if isinstance(part, list):
            return [plain(item) for item in part]
        return int(part) if isinstance(part, float) and part.is_integer() and abs(part) < 1e21 else part

    return escaped(json.dumps(plain(value), ensure_ascii=False, separators=(",", ":"), allow_nan=False))


def _is_type(value: object, name: str) -> bool:
    if name in ("number", "integer"):
        number = isinstance(value, (int, float)) and not isinstance(value, bool) and math.isfinite(value)
        return number and (name == "number" or value == int(value))
    return isinstance(value, TYPES[name])


def schema_errors(value: object, schema: Mapping, at: str = "arguments") -> Iterator[str]:
    """Where ``value`` breaks a JSON schema.

    Known keywords: type, enum, minimum, maximum, minLength, maxLength,
    required, properties, additionalProperties (false) and items.  An object
    that refers to the result of another call stands for a value of any type.
    """
    if isinstance(value, dict) and set(value) == {REFERENCE}:
        return
    if "type" in schema and not _is_type(value, schema["type"]):
        yield f"{at}: not of type {schema['type']}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{at}: not one of the allowed values"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            yield f"{at}: out of range"
    if isinstance(value, str) and not schema.get("minLength", 0) <= len(value) <= schema.get("maxLength", len(value)):
        yield f"{at}: length out of range"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from schema_errors(item, schema["items"], f"{at}[{i}]")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                yield f"{at}: {name} is missing"
        for name in sorted(value):
            if name in known:
                yield from schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{at}: {name} is not expected"


def references(value: object) -> Iterator[str]:
    """Identifiers of the calls whose results ``value`` refers to."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE} and isinstance(value[REFERENCE], str):
            yield value[REFERENCE]
        else:
            for part in value.values():
                yield from references(part)
    elif isinstance(value, list):
        for part in value:
            yield from references(part)


def _examined(calls: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Each call with canonical arguments, what is wrong with them, and the calls it needs."""
    added = pa.schema([("canonical", pa.string()), ("errors", pa.list_(pa.string())), ("needs", pa.list_(pa.string()))])

    def examine(name: str | None, arguments: str | None) -> dict:
        try:
            value = json.loads(arguments or "{}")
            text = canonical_json(value)
        except (ValueError, RecursionError):
            return {"canonical": None, "errors": ["arguments: not JSON"], "needs": []}
        schema = schemas.get(name)
        errors = [f"unknown tool {name}"] if schema is None else list(schema_errors(value, schema))
        return {"canonical": text, "errors": list(map(escaped, errors)), "needs": sorted(set(map(escaped, references(value))))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist())
            found = pa.RecordBatch.from_pylist([examine(*pair) for pair in pairs], added)
            kept = batch.select(["conversation", "call_id", "turn", "name"])
            yield pa.RecordBatch.from_arrays(kept.columns + found.columns, kept.schema.names + found.schema.names)

    return calls.mapInArrow(
        run,
        "conversation long, call_id string, turn long, name string, canonical string, errors array<string>, needs array<string>",
    )


def _levels(edges: list[tuple[str, str]]) -> dict[str, int | None]:
    """Topological level of each call of one conversation; null on cycles and behind them."""
    users: dict[str, list[str]] = {}
    unmet = Counter()
    for call, needed in set(edges):
        users.setdefault(needed, []).append(call)
        unmet[call] += 1
    depths: dict[str, int | None] = dict.fromkeys(unmet)
    done, depth = [needed for needed in users if needed not in unmet], 0
    while done:
        depth += 1
        met = []
        for needed in done:
            for call in users.get(needed, ()):
                unmet[call] -= 1
                if not unmet[call]:
                    depths[call] = depth
                    met.append(call)
        done = met
    return depths


def _levels_by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in ("conversation", "call_id", "needed"))))
    for conversation, edges in groupby(rows, key=itemgetter(0)):
        depths = _levels([edge[1:] for edge in edges])
        columns = [pa.array([conversation] * len(depths)), pa.array(list(depths), pa.string()), pa.array(list(depths.values()), pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["conversation", "call_id", "depth"])


def dependency_depths(needs: DataFrame, most_edges: int = 200_000) -> DataFrame:
    """Topological level of every call that needs others.

    ``needs`` has ``conversation``, ``call_id`` and ``needed``, one row per
    dependency between existing calls.  ``depth`` is 1 for calls that need only
    calls without needs, and so on; it is null for calls on a cycle and those
    that need one.  Conversations with at most ``most_edges`` dependencies are
    ordered in one task each; larger ones in passes over all tasks, as many as
    their longest chain has links.
    """
    needs = stored(needs, "needs")
    counts = needs.groupBy("conversation").count()
    large = stored(counts.where(F.col("count") > most_edges).select("conversation"), "large")
    small = needs.join(large, "conversation", "left_anti").repartition("conversation").sortWithinPartitions("conversation")
    found = small.mapInArrow(_levels_by_conversation, "conversation long, call_id string, depth int")
    return found if large.isEmpty() else found.unionByName(_depths_in_passes(needs.join(large, "conversation", "left_semi")))


def _depths_in_passes(needs: DataFrame) -> DataFrame:
    """The same for conversations of any size: each pass takes away the calls whose needs are all met."""
    pending = stored(needs.distinct(), "needs")
    left, depth, levels = pending.count(), 0, None
    while left:
        waiting = pending.select("conversation", "call_id").distinct()
        depth += 1
        later = stored(pending.join(waiting.withColumnRenamed("call_id", "needed"), ["conversation", "needed"], "left_semi"), "needs")
        count = later.count()
        stuck = count == left
        done = waiting if stuck else waiting.join(later.select("conversation", "call_id").distinct(), ["conversation", "call_id"], "left_anti")
        level = stored(done.withColumn("depth", F.lit(None if stuck else depth).cast("int")), "levels")
        levels = level if levels is None else levels.unionByName(level)
        pending, left = later, 0 if stuck else count
    empty = pending.select("conversation", "call_id", F.lit(0).alias("depth"))
    return empty if levels is None else levels


def linked_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """Join tool calls with their results and put them in an order in which they can be run.

    ``calls`` has ``conversation``, ``turn``, ``call_id``, ``name`` and
    ``arguments`` (JSON text; null counts as no arguments), ``results`` has
    ``conversation``, ``turn``, ``call_id`` and ``content``.  An identifier
    belongs to one conversation; of calls or results that repeat it there, the
    earliest turn is linked.  Rows without conversation or identifier cannot be
    linked and are left out.

    Returns one row per identifier: ``conversation``, ``call_id``, ``turn`` (of
    the call), ``depth``, ``name``, ``valid``, ``errors`` and ``json``, the
    exchange as canonical JSON.  Calls come after those whose results they
    refer to when sorted by conversation, depth and turn; a null depth marks a
    cycle.  ``errors`` names broken schema rules, references to unknown calls,
    calls without a result and results without a call.  Each later call or
    result that repeats an identifier has a row of its own with an error and a
    null depth; only rows that are equal in all columns count once.
    """
    key = ["conversation", "call_id"]

    def earliest(rows: DataFrame, *values: str) -> DataFrame:
        return (
            rows.where("conversation is not null and call_id is not null")
            .groupBy("conversation", "call_id")
            .agg(F.min(F.struct("turn", *values)).alias("first"))
            .select("conversation", "call_id", "first.*")
        )

    def later(rows: DataFrame, *values: str) -> DataFrame:
        rows = rows.where("conversation is not null and call_id is not null").select(*key, "turn", *values)
        content = F.xxhash64("turn", *(part for value in values for part in (F.col(value).isNull(), value)))
        repeated = rows.groupBy(*key).agg(F.min(content).alias("low"), F.max(content).alias("high")).where("low != high")
        several = rows.join(repeated.select(*key), key, "left_semi")
        return several.subtract(earliest(several, *values))

    examined = stored(_examined(earliest(calls, "name", "arguments"), schemas), "calls")
    known = examined.select("conversation", F.col("call_id").alias("needed"))
    wanted = examined.select("conversation", "call_id", F.explode("needs").alias("needed"))
    depths = dependency_depths(wanted.join(known, ["conversation", "needed"], "left_semi"))
    unknown = wanted.join(known, ["conversation", "needed"], "left_anti").groupBy("conversation", "call_id").count()
    placed = examined.join(depths.withColumn("chained", F.lit(True)), key, "left").join(
        unknown.withColumnRenamed("count", "unknown"), key, "left"
    )
    joined = placed.withColumn("called", F.lit(True)).join(
        earliest(results, "content").select(*key, "content", F.lit(True).alias("answered")), key, "full_outer"
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("unknown") > 0, F.lit("refers to an unknown call")),
            F.when(F.col("chained") & F.col("depth").isNull(), F.lit("depends on itself")),
            F.when(F.col("called").isNull(), F.lit("result without a call")),
            F.when(F.col("answered").isNull(), F.lit("call without a result")),
        )
    )
    rows = joined.select(
        *key,
        "turn",
        F.when(F.col("chained"), F.col("depth")).otherwise(F.lit(0)).alias("depth"),
        "name",
        F.concat(F.coalesce("errors", F.array().cast("array<string>")), problems).alias("errors"),
        "canonical",
        "content",
    )
    more_calls = _examined(later(calls, "name", "arguments"), schemas).withColumn("errors", F.array_append("errors", F.lit(REPEATED)))
    more_results = later(results, "content").drop("turn").withColumn("errors", F.array(F.lit(REPEATED)))
    for more in (more_calls.drop("needs"), more_results):
        rows = rows.unionByName(more, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.select(["call_id", "name", "canonical", "content"]).to_pylist():
                parts = {"arguments": row.pop("canonical") or "null"}
                parts |= {name: canonical_json(value) for name, value in row.items()}
                texts.append("{" + ",".join(f'"{name}":{parts[name]}' for name in sorted(parts)) + "}")
            kept = batch.select(["conversation", "call_id", "turn", "depth", "name", "errors"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(texts, pa.string())], [*kept.schema.names, "json"])

    columns = "conversation long, call_id string, turn long, depth int, name string, errors array<string>, json string"
    return rows.mapInArrow(run, columns).select(
        "conversation", "call_id", "turn", "depth", "name", (F.size("errors") == 0).alias("valid"), "errors", "json"
    )
