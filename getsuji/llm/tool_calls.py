"""Format conversations with tool calls as canonical JSON, using only built-in Spark functions.

`messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` and `tool_call_id`. A message's `tool_calls` are structs
of `id`, `name`, `arguments` (a JSON string) and `depends_on`, the ids of calls whose results it needs. A message with
the role `tool` is the result of the call referenced by its `tool_call_id`. `tools` has the `name` of each tool and its
`parameters`, a JSON Schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)

from getsuji.llm.json_schema import find_violations
from getsuji.operators.joins import fits_broadcast, lookup_join, aggregate_by_key
from getsuji.operators.sequences import OrderedGroups
from getsuji.sources.scratch import materialise

TOOL_ROLE = "tool"
MESSAGE_SCHEMA = (
    "conv_id long, turn long, role string, text string,"
    " tool_calls array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>, tool_call_id string"
)


def _to_canonical_json(**fields: Column) -> Column:
    """Serialise fields as compact JSON with sorted keys. Variants already sort their keys and normalise numbers."""
    return to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def _call_join_key(id_column: str) -> Column:
    return struct("conv_id", col(id_column).alias("id")).alias("link")


def _collect_problems(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate and materialise the messages.

    Only row hashes and duplicated rows are shuffled, unless the duplicate hashes exceed the broadcast limit.
    """
    hashed = materialise(messages.withColumn("hash", xxhash64(*messages.columns)))
    dup_hashes = materialise(
        hashed.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    if not fits_broadcast(dup_hashes):
        return materialise(hashed.drop("hash").distinct())
    unique, duplicates = (
        hashed.join(broadcast(dup_hashes), "hash", how).drop("hash")
        for how in ("anti", "semi")
    )
    return unique.union(materialise(duplicates.distinct()))


def _topological_sort(calls: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm into `placed` (in order) and `waiting` (blocked by a cycle)."""

    def make_state(placed: Column, waiting: Column) -> Column:
        return struct(placed.alias("placed"), waiting.alias("waiting"))

    def place_ready_calls(acc: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call["depends_on"], acc["waiting"]["id"]), lit(False)
            )

        ready = F.filter(acc["waiting"], lambda call: ~is_blocked(call))
        return make_state(
            concat(acc["placed"], ready), F.filter(acc["waiting"], is_blocked)
        )

    return aggregate(calls, make_state(F.slice(calls, 1, 0), calls), place_ready_calls)


def _order_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call. Calls get odd steps within a turn, reserving the next even step for each result."""
    ordered = messages.select(
        "conv_id", "turn", inline(array(_topological_sort(col("tool_calls"))))
    )
    calls = ordered.select(
        "*", posexplode(concat("placed", "waiting")).alias("rank", "call")
    )
    step = 2 * col("rank") + 1
    is_blocked = col("rank") >= size("placed")
    return calls.select(
        "conv_id",
        "turn",
        step.alias("step"),
        _call_join_key("call.id"),
        "call.*",
        is_blocked.alias("is_stuck"),
    )


def _hash_join(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Left join to a summary with one row per `link`, so that duplicate ids cannot cause join fan-out."""
    return df.join(
        summary.where(col("link.id").isNotNull()).hint("shuffle_hash"), "link", "left"
    )


def _build_call_events(
    calls: DataFrame, first_calls: DataFrame, results: DataFrame, tools: DataFrame
) -> DataFrame:
    deps = calls.select(
        col("link").alias("caller"),
        "conv_id",
        "turn",
        explode("depends_on").alias("needed"),
    )
    deps = _hash_join(
        deps.select("caller", "turn", _call_join_key("needed")), first_calls
    )
    unmet_deps = deps.where(col("origin").isNull() | (col("origin.turn") > col("turn")))
    stats = results.select("link", lit(1).alias("answers")).union(
        unmet_deps.select("caller", lit(0))
    )
    stats = aggregate_by_key(
        stats,
        "link",
        F.sum("answers").alias("answers"),
        (F.min("answers") == 0).alias("is_unmet"),
    )
    schemas = materialise(
        tools.groupBy("name").agg(
            coalesce(F.max("parameters"), lit("{}")).alias("parameters")
        )
    )
    joined = lookup_join(calls, schemas, ["name"])
    joined = _hash_join(_hash_join(joined, first_calls), stats).withColumn(
        "parsed", try_parse_json("arguments")
    )

    problems = _collect_problems(
        duplicate_id=col("uses") > 1,
        no_result=coalesce("answers", lit(0)) == 0,
        several_results=col("answers") > 1,
        dependency_cycle=col("is_stuck"),
        unmet_dependency=col("is_unmet"),
        unknown_tool=col("parameters").isNull(),
        malformed_schema=col("parameters").isNotNull()
        & try_parse_json("parameters").isNull(),
        malformed_arguments=col("parsed").isNull(),
    )
    dep_ids = array_sort(array_distinct(coalesce("depends_on", array())))
    fields = {
        "role": lit("assistant"),
        "tool_call_id": col("id"),
        "name": col("name"),
        "depends_on": dep_ids,
    }
    json = when(
        col("parsed").isNull(), _to_canonical_json(arguments=col("arguments"), **fields)
    )
    json = json.otherwise(_to_canonical_json(arguments=col("parsed"), **fields))
    problems = concat(problems, find_violations(col("parsed"), col("parameters")))
    return joined.select(
        "conv_id", "turn", "step", json.alias("json"), problems.alias("problems")
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return `conv_id`, `turn`, `step`, `json` and `problems` for every message, call and result.

    When sorted by turn and step, each message is followed by its calls in dependency order, and each call by its
    result. Invalid records are kept and flagged in `problems`. A result with no matching call keeps its own turn, a
    result matching several calls follows the first, and arguments that are not valid JSON are kept as text.

    Rows are deduplicated on all six columns. Null `conv_id` values form one conversation, null turns sort first, a
    null role or text becomes JSON null, and null ids never match. Text is never truncated. If a tool has several
    schemas, the lexicographically greatest is used. Other columns are ignored, and empty inputs give an empty result.
    """
    messages = messages.select(
        "conv_id", "turn", "role", "text", "tool_calls", "tool_call_id"
    )
    messages = _deduplicate_messages(messages)
    is_result = col("role").eqNullSafe(TOOL_ROLE)
    calls = materialise(_order_calls(messages))
    results = messages.where(is_result).select(
        "conv_id", "turn", "role", "text", _call_join_key("tool_call_id")
    )
    first_call = F.min(struct("turn", "step", "name")).alias("origin")
    first_calls = aggregate_by_key(calls, "link", first_call, count("*").alias("uses"))

    fields = {"role": col("role"), "content": col("text")}
    is_orphan = col("origin").isNull()
    result_events = _hash_join(results, first_calls).select(
        "conv_id",
        when(is_orphan, col("turn")).otherwise(col("origin.turn")),
        coalesce(col("origin.step") + 1, lit(0)),
        _to_canonical_json(
            name=col("origin.name"), tool_call_id=col("link.id"), **fields
        ),
        _collect_problems(no_call=is_orphan),
    )
    message_events = messages.where(~is_result).select(
        "conv_id", "turn", lit(0), _to_canonical_json(**fields), array()
    )
    return (
        _build_call_events(calls, first_calls, results, tools)
        .union(result_events)
        .union(message_events)
    )


def format_transcripts(events: DataFrame, part_events: int = 1000) -> DataFrame:
    """Return `conv_id`, `part`, `n_events`, `n_calls`, `problems` and a `json` array for each linked conversation.

    Conversations with more than `part_events` events are split into parts, and row numbers are computed in slices,
    so no task has to hold a very large conversation. Ties on turn and step are broken by the JSON string.
    """
    events = materialise(events.withColumn("conversation", struct("conv_id")))
    numbered = (
        OrderedGroups.of(events, ["conversation"], ["turn", "step", "json"])
        .with_position("position")
        .rows
    )
    parts = numbered.groupBy(
        "conversation", floor((col("position") - 1) / part_events).alias("part")
    ).agg(
        count("*").alias("n_events"),
        count_if(col("step") % 2 == 1).alias("n_calls"),
        array_sort(array_distinct(flatten(collect_list("problems")))).alias("problems"),
        array_join(
            array_sort(collect_list(struct("position", "json")))["json"], ","
        ).alias("json"),
    )
    json = concat(lit("["), "json", lit("]")).alias("json")
    return parts.select(
        "conversation.conv_id", "part", "n_events", "n_calls", "problems", json
    )
