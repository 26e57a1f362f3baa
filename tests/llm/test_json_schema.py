"""Test JSON Schema validation with synthetic (schema, value, expected violations) cases."""

import json

import pytest
from pyspark.sql.functions import col, try_parse_json

from getsuji.llm.json_schema import find_violations

NULLABLE_SCHEMA = {"anyOf": [{"type": "integer", "minimum": 1}, {"type": "null"}]}
ONE_OF_SCHEMA = {"oneOf": [{"multipleOf": 2}, {"multipleOf": 3}]}
NODE_SCHEMA = {
    "type": "object",
    "properties": {"next": {"anyOf": [{"$ref": "#/$defs/node"}, {"type": "null"}]}},
}
LINKED_LIST_SCHEMA = {"$defs": {"node": NODE_SCHEMA}, "$ref": "#/$defs/node"}


def make_linked_list(length, tail):
    return {"next": make_linked_list(length - 1, tail)} if length else tail


CASES = [
    ({"const": {"a": 1, "b": 2}}, {"b": 2.0, "a": 1}, []),
    ({"const": 1}, "1", ["$: const"]),
    (
        {"exclusiveMinimum": 1, "exclusiveMaximum": 1},
        1,
        ["$: exclusiveMaximum", "$: exclusiveMinimum"],
    ),
    ({"items": {"multipleOf": 0.1}}, [0.3, 0.35, "0.35", 0], ["$[1]: multipleOf"]),
    ({"multipleOf": 0}, 3, []),
    ({"items": {"pattern": "b+$"}}, ["abb", "ba", 5], ["$[1]: pattern"]),
    ({"pattern": "("}, "a", ["$: pattern"]),
    (
        {"minItems": 3, "maxItems": 1, "uniqueItems": True},
        [1, 1.0],
        ["$: maxItems", "$: minItems", "$: uniqueItems"],
    ),
    (
        {"minItems": 3, "minProperties": 3, "uniqueItems": True, "required": ["a"]},
        "text",
        [],
    ),
    ({"uniqueItems": False}, [1, 1], []),
    (
        {"minProperties": 2, "maxProperties": 0},
        {"a": 1},
        ["$: maxProperties", "$: minProperties"],
    ),
    (
        {"prefixItems": [{"type": "string"}, True], "items": False},
        [1, 2, 3],
        ["$[0]: type", "$[2]: not allowed"],
    ),
    ({"items": NULLABLE_SCHEMA}, [1, None, 0, "a"], ["$[2]: anyOf", "$[3]: anyOf"]),
    ({"items": NULLABLE_SCHEMA}, [1] * 20_000 + [0], ["$[20000]: anyOf"]),
    ({"items": ONE_OF_SCHEMA}, [2, 3, 5, 6], ["$[2]: oneOf", "$[3]: oneOf"]),
    ({"items": {"not": ONE_OF_SCHEMA}}, [2, 5, 6], ["$[0]: not"]),
    (
        {"allOf": [{"maximum": 0}, NULLABLE_SCHEMA, {"anyOf": [{"type": "string"}]}]},
        1,
        ["$: anyOf", "$: maximum"],
    ),
    ({"allOf": [ONE_OF_SCHEMA, ONE_OF_SCHEMA]}, 2, []),
    ({"additionalProperties": NULLABLE_SCHEMA}, {"a/é": 0}, ["$.a/é: anyOf"]),
    (LINKED_LIST_SCHEMA, make_linked_list(30, None), []),
    (LINKED_LIST_SCHEMA, make_linked_list(30, 7), ["$.next: anyOf"]),
    (
        {"type": "array", "items": {"$ref": "#"}},
        [[[[[[1]]]]]],
        ["$[0][0][0][0][0][0]: type"],
    ),
    ({"$defs": {"a/b": [{"type": "null"}]}, "$ref": "#/$defs/a~1b/0"}, 1, ["$: type"]),
    ({"$ref": "#/$defs/missing"}, 1, ["$: $ref"]),
    ({"$ref": "other.json"}, 1, ["$: $ref"]),
    ({"$ref": "#"}, 1, ["$: $ref"]),
    ({"anyOf": [{"contains": False}, True]}, [1], ["$: contains not checked"]),
    (
        {"description": "anything", "format": "date", "anyOf": None, "required": None},
        {},
        [],
    ),
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        (number, json.dumps(schema), json.dumps(value))
        for number, (schema, value, _) in enumerate(CASES)
    ]
    cases_df = spark.createDataFrame(rows, "number int, schema string, value string")
    return dict(
        cases_df.select(
            "number", find_violations(try_parse_json("value"), col("schema"))
        ).collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_reports_expected_violations(found, number):
    assert sorted(found[number]) == CASES[number][-1]


def test_reports_no_violations_for_null_input_or_malformed_schema(spark):
    rows = [(None, '{"$ref": "#"}'), ("1", None), ("1", ""), ("1", "{")]
    cases_df = spark.createDataFrame(rows, "value string, schema string")
    assert cases_df.select(
        find_violations(try_parse_json("value"), col("schema"))
    ).collect() == [([],)] * len(rows)
