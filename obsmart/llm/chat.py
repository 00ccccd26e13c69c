"""Training rows from conversations with tool calls.

Calls are joined to their results by identifier, ordered so that each comes after the
calls it needs, checked against the parameters of their tool, and written as JSON in
one canonical form: keys sorted, no spaces, characters unescaped.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def canonical(value: object) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _unique(pairs: list[tuple[str, object]]) -> dict[str, object]:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError("repeated name")
    return found


def _no_constant(name: str) -> None:
    raise ValueError(name)  # NaN and Infinity are not JSON


def find_fault(value: object, schema: dict, name: str = "") -> str | None:
    """The first thing wrong with ``value`` under a JSON schema, or None.

    Known are ``type``, ``enum``, ``items``, ``properties`` and ``required``, at any depth.
    Objects with ``properties`` may hold no other names. A schema with another keyword that
    would restrict values is reported instead of being followed in part.
    """
    called = name or "value"
    unknown = sorted(set(schema) - {"type", "enum", "items", "properties", "required", "title", "description", "default", "examples"})
    if unknown:
        return f"{called}: unsupported {unknown[0]}"
    kind = schema.get("type")
    if kind in TYPES and (not isinstance(value, TYPES[kind]) or (isinstance(value, bool) and kind != "boolean")):
        return f"{called} is not {kind}"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        return f"{called} is not allowed"
    if isinstance(value, list) and "items" in schema:
        return next((fault for item in value if (fault := find_fault(item, schema["items"], f"{name}[]"))), None)
    if isinstance(value, dict) and ("properties" in schema or "required" in schema):
        known, inside = schema.get("properties"), f"{name}." if name else ""
        for key in sorted(set(value) | set(schema.get("required", []))):
            if key not in value:
                return f"missing {inside}{key}"
            if known is not None and key not in known:
                return f"unexpected {inside}{key}"
            fault = find_fault(value[key], (known or {}).get(key, {}), inside + key)
            if fault:
                return fault
    return None


def check_arguments(arguments: str | None, schema: str | None) -> tuple[str | None, str | None]:
    """Canonical arguments, and what is wrong with them (None: nothing).

    Arguments must be one JSON object without repeated names; ``schema`` is its JSON schema.
    """
    try:
        found = json.loads(arguments or "", object_pairs_hook=_unique, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None, "not JSON"
    if not isinstance(found, dict):
        return canonical(found), "not an object"
    if schema is None:
        return canonical(found), "unknown tool"
    wanted = json.loads(schema)
    return canonical(found), find_fault(found, {"properties": {}} | wanted)


def _checked(arguments: Column, schema: Column) -> Column:
    def run(values: pa.Array, schemas: pa.Array) -> pa.Array:
        found = [check_arguments(a, s) for a, s in zip(values.to_pylist(), schemas.to_pylist(), strict=True)]
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], pa.string()) for k in (0, 1)], ["arguments", "error"])

    return F.arrow_udf(run, "arguments string, error string").asNondeterministic()(arguments, schema)


def _follow_chains(single: DataFrame) -> DataFrame:
    """For calls that need one other each (call_id, need): the first call down the chain that does not, and how far it is.

    Every round doubles the distance that is known, so rounds grow with the logarithm of
    the longest chain. Calls that lead into a circle are left out.
    """
    ids = single.select(F.col("call_id").alias("need"), F.lit(True).alias("more"))
    known = single.join(ids, "need", "left").select("call_id", F.col("need").alias("end"), F.lit(1).alias("far"), F.coalesce("more", F.lit(False)).alias("more")).checkpoint()
    ended, going = known.where("NOT more"), known.where("more")
    reach, longest = 1, known.count()
    while reach <= longest and not going.isEmpty():
        ahead = ended.union(going).select(F.col("call_id").alias("end"), F.col("end").alias("next"), F.col("far").alias("farther"), F.col("more").alias("goes_on"))
        known = going.join(ahead, "end").select("call_id", F.col("next").alias("end"), (F.col("far") + F.col("farther")).alias("far"), F.col("goes_on").alias("more")).checkpoint()
        ended, going, reach = ended.union(known.where("NOT more")), known.where("more"), 2 * reach
    return ended.drop("more")


def call_order(calls: DataFrame) -> DataFrame:
    """Columns ``call_id`` and ``step``: 0 for calls that need no other, else one more than the latest they need.

    ``needs`` names other calls; unknown names do not count. Calls in a circle, and
    those that need them, have no step. Chains of calls that need one other each are
    followed in a few rounds, whatever their length. Only calls that need several others
    are settled round by round, as deep as such calls build on each other.
    """
    ids = calls.select("call_id").where("call_id IS NOT NULL").distinct()
    needs = calls.select("call_id", F.explode("needs").alias("need")).where("call_id IS NOT NULL").distinct()
    needs = needs.join(ids.withColumnRenamed("call_id", "need"), "need", "left_semi").select("call_id", "need").checkpoint()
    counts = needs.groupBy("call_id").agg(F.count("*").alias("n"), F.min("need").alias("need"))
    chained = _follow_chains(counts.where("n = 1").select("call_id", "need"))
    settled = ids.join(needs, "call_id", "left_anti").withColumn("step", F.lit(0)).checkpoint()
    # What a call with several needs waits for, at the ends of the chains between.
    several = needs.join(counts.where("n > 1").select("call_id"), "call_id", "left_semi")
    single = counts.where("n = 1").select(F.col("call_id").alias("need"), F.lit(True).alias("single"))
    ends = chained.select(F.col("call_id").alias("need"), "end", "far")
    waiting = several.join(single, "need", "left").join(ends, "need", "left").select(
        # A single call without an end leads into a circle, and so waits for ever.
        "call_id", F.when(F.col("single"), F.col("end")).otherwise(F.col("need")).alias("end"), (F.coalesce("far", F.lit(0)) + 1).alias("far"), F.lit(0).alias("step")
    ).checkpoint()
    fresh, out = settled, settled
    while not waiting.isEmpty() and not fresh.isEmpty():
        # Each wait that is over leaves its step behind, under no end.
        told = waiting.join(fresh.select(F.col("call_id").alias("end"), F.col("step").alias("at")), "end", "left")
        over = F.col("at").isNotNull() | (F.col("end").isNull() & (F.col("step") > 0))
        told = told.select("call_id", F.when(~over, F.col("end")).alias("end"), "far", F.coalesce(F.col("at") + F.col("far"), "step").alias("step"), over.alias("over"))
        ready = told.groupBy("call_id").agg(F.max("step").alias("step"), F.every("over").alias("ready"))
        state = told.drop("over").join(ready.where("ready").select("call_id", F.col("step").alias("done")), "call_id", "left").checkpoint()
        fresh = state.where("done IS NOT NULL").select("call_id", F.col("done").alias("step")).distinct().checkpoint()
        out, waiting = out.union(fresh), state.where("done IS NULL").drop("done")
    followers = chained.join(out.select(F.col("call_id").alias("end"), "step"), "end").select("call_id", (F.col("step") + F.col("far")).alias("step"))
    return out.union(followers)


def format_conversations(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each message and each call, in the order (``conv_id``, ``turn``, ``step``, ``call_id``).

    Inputs: ``messages`` (conv_id, turn, role, text), ``calls`` (conv_id, turn, call_id,
    name, arguments, needs), ``results`` (call_id, content) and ``tools`` (name, schema).
    ``json`` holds the message or the linked call; ``error`` says why a call cannot be
    used: faulty arguments, no identifier, no result, or calls that need each other. Of
    several results or schemas under one name the least counts. Repeated rows are kept,
    and results without a call are left out.
    """
    result = results.where("call_id IS NOT NULL").groupBy("call_id").agg(F.min(F.struct("content")).alias("result"))
    tool = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = calls.join(result, "call_id", "left").join(call_order(calls), "call_id", "left").join(tool, "name", "left")
    linked = linked.withColumn("checked", _checked(F.col("arguments"), F.col("schema")))
    error = (
        F.when(F.col("call_id").isNull(), "no identifier")
        .when(F.col("checked.error").isNotNull(), F.col("checked.error"))
        .when(F.col("step").isNull(), "needs itself")
        .when(F.col("result").isNull(), "no result")
    )
    # Fields in alphabetical order, and arguments as the text they already are.
    body = F.concat(
        F.lit('{"arguments":'), F.coalesce("checked.arguments", F.lit("null")),
        F.lit(',"id":'), _text("call_id"), F.lit(',"name":'), _text("name"), F.lit(',"result":'), _text("result.content"), F.lit("}"),
    )
    said = F.concat(F.lit('{"content":'), _text("text"), F.lit(',"role":'), _text("role"), F.lit("}"))
    written = messages.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(None).cast("string").alias("call_id"), said.alias("json"), F.lit(None).cast("string").alias("error"))
    return written.unionByName(linked.select("conv_id", "turn", "step", "call_id", body.alias("json"), error.alias("error")))


def _text(name: str) -> Column:
    """A string column as JSON: written as a one-element array, without its brackets."""
    quoted = F.to_json(F.array(F.col(name).cast("string")))
    return F.substring(quoted, F.lit(2), F.length(quoted) - 2)
