"""Linking the tool calls of chats with their results.

Calls and results are logged apart and meet by identifier.  A call may need the
results of other calls, so the calls of a chat are put into an order in which
every result exists before it is used.  Arguments are checked against the
tool's JSON schema, and each call is written as canonical JSON: sorted keys, no
white space, one way to write each number, so equal calls give equal text.

Chats are never gathered into one row or task: the order is a level per call,
and a reader sorts by (level, turn, call_id).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.joins import bounded_broadcast
from cellar.operators.persist import checkpointed

_TYPES = {"object": dict, "array": list, "string": str, "integer": int, "number": (int, float), "null": type(None)}


def _has_type(value, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    if kind == "integer" and isinstance(value, float):
        return value.is_integer()
    return isinstance(value, _TYPES.get(kind, ()))


def schema_problem(value, schema: dict | bool, path: str = "$") -> str | None:
    """The first way in which ``value`` breaks a JSON schema made of ``type``
    (one or a list), ``enum``, ``properties``, ``required``,
    ``additionalProperties: false`` and ``items``; None if it keeps it.  The
    schemas ``true`` and ``false`` allow everything and nothing."""
    if isinstance(schema, bool):
        return None if schema else f"{path}: not allowed"
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_has_type(value, kind) for kind in kinds):
        return f"{path}: not of type {' or '.join(kinds)}"
    # In Python, true equals 1.
    if "enum" in schema and not any(v == value and isinstance(v, bool) == isinstance(value, bool) for v in schema["enum"]):
        return f"{path}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        missing = [k for k in schema.get("required", []) if k not in value]
        if missing:
            return f"{path}: {missing[0]} is missing"
        for key, part in value.items():
            if key in known:
                if problem := schema_problem(part, known[key], f"{path}.{key}"):
                    return problem
            elif schema.get("additionalProperties") is False:
                return f"{path}: {key} is unknown"
    if isinstance(value, list) and "items" in schema:
        problems = (schema_problem(part, schema["items"], f"{path}[{i}]") for i, part in enumerate(value))
        return next((p for p in problems if p), None)
    return None


def _plain(value):
    """The value with keys in order of their UTF-16 code units, and whole
    numbers as integers: 1.0, 1e0 and 1 are equal."""
    if isinstance(value, dict):
        return {k: _plain(value[k]) for k in sorted(value, key=lambda k: k.encode("utf-16-be", "surrogatepass"))}
    if isinstance(value, list):
        return [_plain(part) for part in value]
    return int(value) if isinstance(value, float) and value.is_integer() else value


def _canonical(value) -> str:
    return json.dumps(_plain(value), ensure_ascii=False, allow_nan=False, separators=(",", ":"))


def _parsed(text: str | None) -> tuple[object, str | None]:
    """The value of a JSON text, or the text itself and what is wrong with it.
    Infinite numbers, halves of surrogate pairs and endless nesting have no
    canonical form."""
    try:
        value = json.loads(text or "")
        _canonical([[value]]).encode()  # a message nests it a little deeper
    except (ValueError, RecursionError):
        return text, "$: not JSON"
    return value, None


_parsed_schema = lru_cache(maxsize=1024)(_parsed)  # many calls of few tools


def _serialise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        problems, messages = [], []
        for call_id, name, arguments, schema, result in zip(
            rows["call_id"], rows["name"], rows["arguments"], rows["schema"], rows["result"], strict=True
        ):
            value, problem = _parsed(arguments)
            allowed, unreadable = _parsed_schema(schema)
            if schema is None:
                problem = "unknown tool"
            elif unreadable:
                problem = "unreadable schema"
            elif problem is None:
                problem = schema_problem(value, allowed)
            message = {"arguments": value, "id": call_id, "name": name, "result": result}
            problems.append(problem)
            messages.append(_canonical(message))
        yield rows[["conv_id", "turn", "call_id", "level", "answered"]].assign(problem=problems, message=messages)


def _chain_ends(links: DataFrame) -> DataFrame:
    """For calls that need exactly one other (``conv_id``, ``call_id``,
    ``needed``), the first call down the chain that does not, and how many
    ``steps`` away it is.  Every round doubles the steps, so long chains take
    few rounds.  Calls whose chain ends in a circle have no row."""
    links = checkpointed(links.withColumn("steps", F.lit(1)))
    longest = links.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach = 1
    while reach < longest:
        ahead = links.select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("next"), F.col("steps").alias("more"))
        moved = checkpointed(links.join(ahead, ["conv_id", "needed"], "left"))
        links = moved.select(
            "conv_id", "call_id", F.coalesce("next", "needed").alias("needed"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
        )
        if not moved.where("next is not null").limit(1).count():
            break
        reach *= 2
    return links.join(links.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_anti")


def _levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level)``: 0 for calls that need no other call, else
    one more than the highest level among those needed.  Calls that need each
    other in a circle, or need such calls, have no row.  Chains of calls that
    need one other each are skipped over; the rest takes a round for each
    level of calls that need several."""
    key = ["conv_id", "call_id"]
    exists = calls.select("conv_id", F.col("call_id").alias("needed"))
    needs = checkpointed(calls.select(*key, F.explode(F.array_distinct("needs")).alias("needed")).join(exists, ["conv_id", "needed"]))
    counted = needs.groupBy(*key).agg(F.count("*").alias("n"), F.min("needed").alias("needed"))
    chains = checkpointed(_chain_ends(counted.where("n = 1").drop("n")))

    skipped = chains.select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("end"), "steps")
    waiting = checkpointed(
        needs.join(counted.where("n > 1").select(*key), key).join(skipped, ["conv_id", "needed"], "left")
        .select(*key, F.coalesce("end", "needed").alias("needed"), F.coalesce("steps", F.lit(0)).alias("steps"), F.lit(None).cast("int").alias("reached"))
    )
    done = calls.select(*key).join(counted.select(*key), key, "left_anti").withColumn("level", F.lit(0))
    settled = done
    while waiting.limit(1).count():
        latest = done.select("conv_id", F.col("call_id").alias("needed"), "level")
        marked = checkpointed(
            waiting.join(latest, ["conv_id", "needed"], "left")
            .select(*key, "needed", "steps", F.coalesce("reached", F.col("level") + F.col("steps") + 1).alias("reached"))
        )
        done = checkpointed(
            marked.groupBy(*key).agg(F.max("reached").alias("level"), F.count_if(F.col("reached").isNull()).alias("open"))
            .where("open = 0").drop("open")
        )
        if not done.limit(1).count():
            break  # only circles are left
        settled = settled.union(done)
        waiting = marked.join(done, key, "left_anti")
    ends = settled.select("conv_id", F.col("call_id").alias("needed"), "level")
    return settled.union(chains.join(ends, ["conv_id", "needed"]).select(*key, F.col("level") + F.col("steps")))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Join ``calls`` (``conv_id``, ``turn``, ``call_id``, ``name``,
    ``arguments`` as JSON text, ``needs``: ids of calls whose results it uses)
    with ``results`` (``conv_id``, ``call_id``, ``result``) and ``tools``
    (``name``, ``schema`` as JSON text).

    Returns one row per call: ``conv_id``, ``turn``, ``call_id``, ``level``,
    ``status`` and ``message``, the canonical JSON.  The status is the first
    that applies of ``unlinked`` (no ``conv_id`` or ``call_id``; level is null),
    ``circular`` (level is null), ``invalid`` (unknown tool or
    one without a readable schema, no JSON or against the schema; ``problem``
    says which), ``unanswered`` and ``ok``.  A result without a call gives a row
    ``no_call`` with a null message.

    Ids count within a chat.  Of several calls or results with one id, the first
    in order of turn and content counts.  Needed ids that no call has are
    ignored.  Every call without ``conv_id`` or ``call_id`` keeps a row of its
    own; such results are left out.  Further columns are ignored, and empty
    tables give an empty result.
    """
    key = ["conv_id", "call_id"]
    linked = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = ["turn", "name", "arguments", "needs"]
    first = calls.where(linked).groupBy(*key).agg(F.min(F.struct(*fields)).alias("call")).select(*key, "call.*")
    first = checkpointed(first.withColumn("needs", F.coalesce("needs", F.array().cast("array<string>"))))
    answers = results.where(linked).groupBy(*key).agg(F.min("result").alias("result"), F.lit(True).alias("answered"))
    schemas = tools.where("name is not null").groupBy("name").agg(F.min("schema").alias("schema"))

    matched = first.withColumn("called", F.lit(True)).join(answers, key, "full")
    alone = calls.where(~linked).select(*key, "turn", "name", "arguments")
    complete = (
        matched.where("called").join(_levels(first), key, "left").unionByName(alone, allowMissingColumns=True)
        .join(bounded_broadcast(schemas), "name", "left")
        .select(*key, "turn", "level", "name", "arguments", "schema", "result", F.coalesce("answered", F.lit(False)).alias("answered"))
    )
    types = {c: t for c, t in complete.dtypes}
    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, call_id string, level int, answered boolean, problem string, message string"
    written = complete.mapInPandas(lambda batches: _serialise(_whole_levels(batches)), schema)
    status = (
        F.when(~linked, "unlinked").when(F.col("level").isNull(), "circular").when(F.col("problem").isNotNull(), "invalid")
        .when(~F.col("answered"), "unanswered").otherwise("ok")
    )
    columns = ["conv_id", "turn", "call_id", "level", "status", "problem", "message"]
    orphans = matched.where("called is null").select(
        "conv_id", F.lit(None).cast(types["turn"]).alias("turn"), "call_id", F.lit(None).cast("int").alias("level"),
        F.lit("no_call").alias("status"), F.lit(None).cast("string").alias("problem"), F.lit(None).cast("string").alias("message"),
    )
    return written.withColumn("status", status).select(*columns).union(orphans)


def _whole_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Integers stay integers where a column holds nulls."""
    for rows in batches:
        yield rows.astype({"level": "Int32", "turn": "Int64"}).astype({"schema": object, "result": object}).where(rows.notna(), None)
