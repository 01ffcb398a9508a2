"""Tool calls of conversations, linked to their results and ready to train on.

Calls and results are hash-joined by identifier. A call may use another call's result
by writing `{"$result": "<call id>"}` as an argument; calls are put in topological order
of these references. Arguments are validated against the tool's JSON schema, and
each call becomes one line of canonical JSON.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.store import stored

REFERENCE = r'\{\s*"\$result"\s*:\s*"([^"]*)"\s*\}'
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "number": (int, float), "integer": int}


def mismatch(value: Any, schema: dict[str, Any], at: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema, or None.

    Knows type, enum, required, properties, additionalProperties and items. A
    reference to another call's result fits any schema.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and (not isinstance(value, bool) or k == "boolean") for k in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}.{name} is missing"
        for name in sorted(value):
            if name in known:
                if found := mismatch(value[name], known[name], f"{at}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{at}.{name} is unknown"
    if isinstance(value, list) and "items" in schema:
        for k, item in enumerate(value):
            if found := mismatch(item, schema["items"], f"{at}[{k}]"):
                return found
    return None


def canonical(value: Any) -> str:
    """JSON text with sorted keys and no spaces, so that equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _serialised(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parse = functools.lru_cache(1024)(json.loads)
    for rows in batches:
        problems, messages = [], []
        for row in rows.itertuples():
            problem, arguments = None, None
            try:
                arguments = json.loads(row.arguments or "")
                problem = mismatch(arguments, parse(row.schema)) if row.schema is not None else "unknown tool"
            except (ValueError, RecursionError):
                problem = "arguments are not JSON"
            if problem is None and pd.isna(row.level):
                problem = "circular references"
            if problem is None and row.result is None:
                problem = "no result"
            problems.append(problem)
            messages.append(canonical({"arguments": arguments, "id": row.call_id, "name": row.name, "result": row.result})
                            if problem is None else None)
        yield rows[["conv_id", "call_id", "turn", "level"]].assign(problem=problems, message=messages)


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 without references, else one more than the highest level referred to.

    Calls in or behind a circle get no row. A call that waits for one other only is replaced, wherever it is referred to, by
    what it waits for. Each round so doubles the length of the chains that are followed.
    """
    ids = ["conv_id", "call_id"]
    longest = calls.count()
    references = F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(REFERENCE))))
    needs = (calls.select(*ids, references.alias("other"))
             .join(calls.select("conv_id", F.col("call_id").alias("other")), ["conv_id", "other"]))
    # A step leads to another call, or to none: then its length is a level.
    steps = stored(calls.select(*ids).join(needs, ids, "left").select(
        *ids, "other", F.when(F.col("other").isNull(), 0).otherwise(1).cast("long").alias("length"), F.lit(True).alias("moved")), "steps")
    while True:
        single = (steps.groupBy(*ids).agg(F.count(F.lit(1)).alias("n"), F.max("other").alias("next"), F.max("length").alias("further"))
                  .where("n = 1").select("conv_id", F.col("call_id").alias("other"), "next", "further"))
        waiting, moved = steps.agg(F.max(F.col("other").isNotNull()), F.max("moved")).first()
        if not (waiting and moved):
            return single.where(F.col("next").isNull() & (F.col("further") < longest)).select(
                "conv_id", F.col("other").alias("call_id"), F.col("further").cast("int").alias("level"))
        # No way without a circle has as many steps as there are calls.
        length = F.least(F.col("length") + F.coalesce("further", F.lit(0)), F.lit(longest))
        moved = steps.where("other IS NOT NULL").join(single, ["conv_id", "other"], "left").select(
            *ids, F.when(F.col("further").isNull(), F.col("other")).when(length < longest, F.col("next")).alias("other"),
            length.alias("length"), F.col("further").isNotNull().alias("moved"))
        steps = stored(steps.where("other IS NULL").withColumn("moved", F.lit(False)).unionByName(moved)
                       .groupBy(*ids, "other").agg(F.max("length").alias("length"), F.max("moved").alias("moved")), "steps")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: conv_id, call_id, turn, level, problem, message.

    Takes `calls(conv_id, call_id, turn, name, arguments)`, `results(conv_id, call_id,
    turn, content)` and `tools(name, schema)`, where arguments and schema are JSON
    texts. Sorted by level, turn and call_id, the calls of a conversation follow the
    calls they refer to; references to calls that do not exist are ignored. `message` is
    null if there is a problem, which `problem` then names. Of calls, results or tools
    that repeat an identifier the first by turn, then by content, counts. Calls without
    an identifier are left out, as are results without a call.
    """
    ids = ["conv_id", "call_id"]
    first = F.min(F.struct("turn", "name", "arguments")).alias("c")
    calls = stored(calls.dropna(subset=ids).groupBy(*ids).agg(first).select(*ids, "c.*"), "calls")
    answers = results.dropna(subset=ids).groupBy(*ids).agg(F.min(F.struct("turn", "content"))["content"].alias("result"))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    rows = (calls.join(answers.hint("shuffle_hash"), ids, "left").join(_levels(calls), ids, "left").join(schemas, "name", "left"))
    return rows.select(*ids, "turn", "name", "arguments", "result", F.col("level").cast("double"), "schema").mapInPandas(
        _serialised, "conv_id long, call_id string, turn long, level double, problem string, message string"
    ).withColumn("level", F.col("level").cast("int"))
