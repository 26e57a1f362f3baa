"""Tests for tool call linking and validation. All messages, calls and results are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, try_parse_json

from getsuji.llm.json_schema import find_violations
from getsuji.llm.tool_calls import MESSAGE_SCHEMA, format_transcripts, link_tool_calls
from tests.llm.corpus import get_physical_plan, table

WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "items": {"properties": {"unit": {"enum": ["C", 1, {"a": 1, "b": 2}]}}},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = [
    ("weather", json.dumps(WEATHER_SCHEMA)),
    ("any", None),
    ("broken", "{"),
    (None, "{}"),
]


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "", list(calls), None


def make_tool_responses(conv_id, turn, *call_ids):
    return [
        (conv_id, turn, "tool", f"result {i}", None, call_id)
        for i, call_id in enumerate(call_ids)
    ]


def linked(spark, rows, tools=TOOLS):
    return link_tool_calls(
        table(spark, rows, MESSAGE_SCHEMA),
        table(spark, tools, "name string, parameters string"),
    )


def test_calls_follow_their_dependencies_and_results_follow_their_calls(spark):
    non_canonical_json = '{ "z": [1.50, {"y": null, "x": 2.0}], "a": "\\u00e9" }'
    rows = [(1, 0, "user", 'Say "é"\n', None, None)]
    rows += [
        make_assistant_message(
            1,
            1,
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a"),
            make_tool_call("b"),
            make_tool_call("a"),
        )
    ]
    rows += [
        *make_tool_responses(1, 2, "d", "c", "a", "b"),
        (1, 3, "assistant", "Done", None, None),
    ]
    rows += [
        make_assistant_message(2, 0, make_tool_call("a", arguments=non_canonical_json)),
        *make_tool_responses(2, 1, "a"),
    ]
    events = linked(spark, rows)
    first, second = format_transcripts(events).orderBy("conv_id").collect()
    assert (
        "".join(event.get("tool_call_id", "-") for event in json.loads(first.json))
        == "--bbaaccdd-"
    )
    assert (first.n_events, first.n_calls, first.problems) == (11, 4, [])
    assert first.json == json.dumps(
        json.loads(first.json),
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
    )
    assert second.json == (
        '[{"content":"","role":"assistant"},{"arguments":{"a":"é","z":[1.5,{"x":2,"y":null}]},"depends_on":[],'
        '"name":"any","role":"assistant","tool_call_id":"a"},'
        '{"content":"result 0","name":"any","role":"tool","tool_call_id":"a"}]'
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        events
    ) and "Python" not in get_physical_plan(events)


def test_reports_validation_errors_without_dropping_events(spark):
    cases = [
        ([make_tool_call("a")], [], ["no_result"]),
        ([], ["a"], ["no_call"]),
        ([make_tool_call("a")], ["a", "a"], ["several_results"]),
        ([make_tool_call("a"), make_tool_call("a")], ["a"], ["duplicate_id"]),
        ([make_tool_call(None)], [None], ["no_call", "no_result"]),
        (
            [make_tool_call("a", "b"), make_tool_call("b", "a")],
            ["a", "b"],
            ["dependency_cycle"],
        ),
        ([make_tool_call("a", "missing")], ["a"], ["unmet_dependency"]),
        ([make_tool_call("a", name=None)], ["a"], ["unknown_tool"]),
        ([make_tool_call("a", name="broken")], ["a"], ["malformed_schema"]),
        (
            [make_tool_call("a", name="weather", arguments='{"city"')],
            ["a"],
            ["malformed_arguments"],
        ),
        (
            [make_tool_call("a", name="weather", arguments='{"days": 9}')],
            ["a"],
            ["$.days: maximum", "$: required"],
        ),
        ([None], [], ["malformed_arguments", "no_result", "unknown_tool"]),
    ]
    rows = [
        row
        for n, (calls, ids, _) in enumerate(cases)
        for row in [
            make_assistant_message(n, 0, *calls),
            *make_tool_responses(n, 1, *ids),
        ]
    ]
    rows += [
        make_assistant_message(99, 0, make_tool_call("a", "later")),
        make_assistant_message(99, 2, make_tool_call("later")),
        *make_tool_responses(99, 3, "a", "later"),
    ]
    actual = (
        format_transcripts(linked(spark, rows))
        .orderBy("conv_id")
        .select("n_events", "problems")
        .collect()
    )
    expected = [(1 + len(calls) + len(ids), problems) for calls, ids, problems in cases]
    assert list(map(tuple, actual)) == [*expected, (6, ["unmet_dependency"])]


def test_validates_json_schema_at_every_nesting_level(spark):
    cases = {
        '{"city": "Kobe", "days": 2.0, "stops": [{"unit": 1}, {"unit": {"b": 2, "a": 1}}, 5]}': [],
        '{"city": "Kobe", "days": null}': [],
        '{"city": 12345678, "days": 1.5}': ["$.city: type", "$.days: type"],
        '{"city": "K", "days": "9"}': ["$.city: minLength", "$.days: type"],
        '{"city": "Yokohama", "days": 0}': ["$.city: maxLength", "$.days: minimum"],
        '{"city": "Kobe", "other": 1, "stops": [{}, {"unit": "1"}]}': [
            "$.other: not allowed",
            "$.stops[1].unit: enum",
        ],
        "[]": ["$: type"],
        "not json": [],
    }
    violations = find_violations(
        try_parse_json("value"), lit(json.dumps(WEATHER_SCHEMA))
    )
    assert (
        dict(
            spark.createDataFrame(list(cases), "string")
            .select("value", violations)
            .collect()
        )
        == cases
    )


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_long_conversation_with_edge_cases_is_deduplicated_and_split_in_order(
    request, session
):
    messages = [
        (None, "user", "first"),
        (0, None, None),
        (1, "user", ""),
        (2, "user", "a"),
        (2, "user", "b"),
    ]
    messages += [
        (3, "user", "x" * 1_000_000),
        *((turn, "user", str(turn)) for turn in range(4, 40)),
    ]
    rows = [(None, *message, None, None) for message in reversed(messages * 2)]
    parts = (
        format_transcripts(
            linked(request.getfixturevalue(session), rows), part_events=10
        )
        .orderBy("part")
        .collect()
    )
    assert [part.n_events for part in parts] == [10, 10, 10, 10, 2]
    events = [event for part in parts for event in json.loads(part.json)]
    assert events == [{"role": role, "content": text} for _, role, text in messages]


def test_empty_tables(spark):
    assert format_transcripts(linked(spark, [], [])).collect() == []
