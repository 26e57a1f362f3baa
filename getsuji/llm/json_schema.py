"""Validation of JSON values against per-row JSON Schemas, as a single column expression.

One fold traverses the value and schema together, one level per step. Every option of an `anyOf`, `oneOf` or `not` opens
a branch, and a second fold resolves those combinators from the innermost outwards. Violations, combinators and branches
are encoded as slash-separated paths (trails):

    violation = <branch>/<hex message>    combinator = <violation>/<hash>-<keyword>    branch = <combinator>/<option>

The root branch is the empty string. Annotations and unknown keywords are ignored, per the specification.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_except,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_entries,
    map_filter,
    map_keys,
    regexp_like,
    regexp_replace,
    rint,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    try_divide,
    try_element_at,
    try_parse_json,
    try_reflect,
    try_variant_get,
    unhex,
    when,
    xxhash64,
)

from getsuji.functions.compact import map_lookup

_OBJECT = "map<string,variant>"
_ARRAY = "array<variant>"
_TEXTS = "array<string>"
# JSON type by the first character of the serialised value; any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# Standard keywords that constrain a value but are not evaluated. They are reported so that they never pass silently.
UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "contains",
    "dependentRequired",
    "dependentSchemas",
    "if",
    "patternProperties",
    "propertyNames",
    "unevaluatedItems",
    "unevaluatedProperties",
)
# Maximum nesting depth that Spark's JSON parser accepts.
_MAX_JSON_DEPTH = 1000


def _variant_as(variant: Column, data_type: str, path: str = "$") -> Column:
    return try_variant_get(variant, path, data_type)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _switch_on_keyword(keyword: Column, cases: Mapping[str, Column]) -> Column:
    """Evaluate only the case that matches `keyword`; return null if none matches."""
    return coalesce(
        *(when(keyword.isin(names.split()), case) for names, case in cases.items())
    )


def _validation_item(
    path: Column,
    value: Column,
    schema: Column,
    branch: Column,
    visited_refs: Column | None = None,
) -> Column:
    """Pair a value with the schema to validate it against. `visited_refs` lists the `$ref`s followed for this value."""
    visited_refs = array().cast(_TEXTS) if visited_refs is None else visited_refs
    fields = {
        "path": path,
        "value": value,
        "schema": schema,
        "branch": branch,
        "followed": visited_refs,
    }
    return struct(*(field.alias(name) for name, field in fields.items()))


def _encode_violation(branch: Column, path: Column, message: Column) -> Column:
    return concat_ws("/", branch, F.hex(concat_ws(": ", path, message)))


def _parent_path(trail: Column) -> Column:
    return regexp_replace(trail, "/[^/]*$", "")


def _resolve_ref(item: Column, ref: Column, root: Column) -> Column:
    """Resolve a JSON Pointer against the root schema; return null if it is external, dangling or circular."""

    def resolve_segment(schema: Column, segment: Column) -> Column:
        member = try_element_at(
            _variant_as(schema, _OBJECT),
            regexp_replace(regexp_replace(segment, "~1", "/"), "~0", "~"),
        )
        return coalesce(
            member, get(_variant_as(schema, _ARRAY), segment.try_cast("int"))
        )

    segments = split(ref, "/")
    is_valid = (segments[0] == "#") & ~array_contains(item["followed"], ref)
    return when(
        is_valid, aggregate(F.slice(segments, 2, size(segments)), root, resolve_segment)
    )


def _violates_keyword(
    item: Column, keyword: Column, rule: Column, root: Column
) -> Column:
    """Check whether the value itself violates the given schema keyword."""
    value = item["value"]
    bound = _variant_as(rule, "double")
    rule_text = _variant_as(rule, "string")
    value_json = to_json(value)
    elements = _variant_as(value, _ARRAY)
    property_names = map_keys(_variant_as(value, _OBJECT))
    json_type = coalesce(
        map_lookup(substring(value_json, 1, 1), _TYPE_BY_FIRST_CHAR, "string"),
        lit("number"),
    )
    number = when(json_type == "number", _variant_as(value, "double"))
    text = when(json_type == "string", _variant_as(value, "string"))
    allowed_types = coalesce(_variant_as(rule, _TEXTS), array(rule_text))
    quotient = try_divide(number, bound)
    is_allowed_integer = array_contains(allowed_types, "integer") & (
        number % 1
    ).eqNullSafe(0)
    is_valid_regex = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), rule_text
    ).isNotNull()
    checks = {
        "type": ~(array_contains(allowed_types, json_type) | is_allowed_integer),
        "required": array_size(array_except(_variant_as(rule, _TEXTS), property_names))
        > 0,
        "enum": ~array_contains(
            transform(_variant_as(rule, _ARRAY), lambda option: to_json(option)),
            value_json,
        ),
        "const": to_json(rule) != value_json,
        "minimum": number < bound,
        "maximum": number > bound,
        "exclusiveMinimum": number <= bound,
        "exclusiveMaximum": number >= bound,
        "multipleOf": _bind_once(
            quotient,
            lambda quotient: F.abs(quotient - rint(quotient)) > 1e-15 * F.abs(quotient),
        ),
        "minLength": length(text) < bound,
        "maxLength": length(text) > bound,
        "pattern": when(is_valid_regex, ~regexp_like(text, rule_text)).otherwise(True),
        "minItems": array_size(elements) < bound,
        "maxItems": array_size(elements) > bound,
        "uniqueItems": _variant_as(rule, "boolean")
        & (
            array_size(array_distinct(transform(elements, lambda x: to_json(x))))
            < array_size(elements)
        ),
        "minProperties": array_size(property_names) < bound,
        "maxProperties": array_size(property_names) > bound,
        "$ref": _resolve_ref(item, rule_text, root).isNull(),
    }
    return when(keyword.isin(*checks), _switch_on_keyword(keyword, checks)).otherwise(
        keyword.isin(*UNSUPPORTED_KEYWORDS)
    )


def _direct_violations(item: Column, root: Column) -> Column:
    def to_violation(keyword: Column) -> Column:
        unsupported = _encode_violation(
            lit(""), item["path"], concat(keyword, lit(" not checked"))
        )
        return when(keyword.isin(*UNSUPPORTED_KEYWORDS), unsupported).otherwise(
            _encode_violation(item["branch"], item["path"], keyword)
        )

    violated_rules = map_filter(
        _variant_as(item["schema"], _OBJECT),
        lambda keyword, rule: _violates_keyword(item, keyword, rule, root),
    )
    not_allowed = when(~_variant_as(item["schema"], "boolean"), lit(["not allowed"]))
    return transform(
        coalesce(map_keys(violated_rules), not_allowed, array()), to_violation
    )


def _child_items(item: Column) -> Column:
    """Return a validation item for each object property or array element of the value."""
    path = item["path"]
    value = item["value"]
    schema = item["schema"]
    branch = item["branch"]

    def build_property_item(entry: Column) -> Column:
        declared_schema = try_element_at(
            _variant_as(schema, _OBJECT, "$.properties"), entry["key"]
        )
        subschema = coalesce(
            declared_schema, _variant_as(schema, "variant", "$.additionalProperties")
        )
        return _validation_item(
            concat_ws(".", path, entry["key"]), entry["value"], subschema, branch
        )

    def build_element_item(element: Column, idx: Column) -> Column:
        subschema = coalesce(
            get(_variant_as(schema, _ARRAY, "$.prefixItems"), idx),
            _variant_as(schema, "variant", "$.items"),
        )
        return _validation_item(
            concat(path, lit("["), idx, lit("]")), element, subschema, branch
        )

    return coalesce(
        transform(map_entries(_variant_as(value, _OBJECT)), build_property_item),
        transform(_variant_as(value, _ARRAY), build_element_item),
    )


def _next_items(item: Column, root: Column) -> Column:
    """Return the next items to validate: children with a schema, and the value for each `$ref` or combinator subschema."""
    path = item["path"]
    value = item["value"]
    branch = item["branch"]
    visited_refs = item["followed"]

    def expand_subschemas(entry: Column) -> Column:
        keyword = entry["key"]
        rule = entry["value"]
        ref = _variant_as(entry["value"], "string")
        subschemas = coalesce(_variant_as(rule, _ARRAY), array(rule))
        combinator_id = concat_ws("-", xxhash64(to_json(rule), to_json(value)), keyword)
        ref_item = _validation_item(
            path,
            value,
            _resolve_ref(item, ref, root),
            branch,
            array_append(visited_refs, ref),
        )

        def build_branch_item(schema: Column, idx: Column) -> Column:
            return _validation_item(
                path,
                value,
                schema,
                concat_ws(
                    "/", _encode_violation(branch, path, keyword), combinator_id, idx
                ),
                visited_refs,
            )

        cases = {
            "$ref": array(ref_item),
            "allOf": transform(
                subschemas,
                lambda schema: _validation_item(
                    path, value, schema, branch, visited_refs
                ),
            ),
            "anyOf oneOf not": transform(subschemas, build_branch_item),
        }
        return _switch_on_keyword(keyword, cases)

    item_arrays = array_append(
        transform(map_entries(_variant_as(item["schema"], _OBJECT)), expand_subschemas),
        _child_items(item),
    )
    items = coalesce(
        flatten(F.filter(item_arrays, lambda item_array: item_array.isNotNull())),
        array(),
    )
    return F.filter(items, lambda next_item: next_item["schema"].isNotNull())


def _resolve_branches(violations: Column, branches: Column) -> Column:
    """Add a violation for each combinator with the wrong number of valid branches; return the root branch's messages."""

    def get_depth(trail: Column) -> Column:
        return size(split(trail, "/"))

    def resolve_level(acc: Column, depth: Column) -> Column:
        level_branches = F.filter(branches, lambda branch: get_depth(branch) == depth)

        def find_failed_combinators(matches: Column) -> Column:
            """Return the failed combinators. `matches` lists a combinator once per valid branch, duplicates adjacent."""
            return concat(
                F.filter(
                    array_except(transform(level_branches, _parent_path), matches),
                    lambda combinator: ~combinator.endswith("not"),
                ),
                F.filter(matches, lambda combinator: combinator.endswith("not")),
                F.filter(
                    matches,
                    lambda combinator, idx: combinator.endswith("oneOf")
                    & (combinator == get(matches, idx + 1)),
                ),
            )

        valid_branches = array_except(level_branches, transform(acc, _parent_path))
        return array_union(
            acc,
            transform(
                _bind_once(
                    transform(valid_branches, _parent_path), find_failed_combinators
                ),
                _parent_path,
            ),
        )

    depths = sort_array(
        array_distinct(transform(array_remove(branches, ""), get_depth)), asc=False
    )
    root_violations = F.filter(
        aggregate(depths, violations, resolve_level),
        lambda violation: _parent_path(violation) == "",
    )
    return transform(
        root_violations,
        lambda violation: unhex(substring_index(violation, "/", -1)).cast("string"),
    )


def find_violations(value: Column, schema_text: Column) -> Column:
    """Validate a variant against a JSON Schema string, returning `<path>: <keyword>` for each violation.

    Nothing is reported if either input is null or unparseable. A `pattern` that does not compile and a `$ref` that does
    not resolve count as violations. Keywords in `UNSUPPORTED_KEYWORDS` are reported as `<path>: <keyword> not checked`.
    """

    def build_state(pending: Column, violations: Column, branches: Column) -> Column:
        return struct(
            pending.alias("waiting"),
            violations.alias("found"),
            branches.alias("branches"),
        )

    def validate(root: Column) -> Column:
        def validate_level(acc: Column, _: Column) -> Column:
            pending = acc["waiting"]
            next_state = build_state(
                flatten(transform(pending, lambda item: _next_items(item, root))),
                concat(
                    acc["found"],
                    flatten(
                        transform(pending, lambda item: _direct_violations(item, root))
                    ),
                ),
                concat(acc["branches"], pending["branch"]),
            )
            return when(size(pending) == 0, acc).otherwise(next_state)

        root_items = F.filter(
            array(_validation_item(lit("$"), value, root, lit(""))),
            lambda item: item["value"].isNotNull(),
        )
        initial_state = build_state(
            root_items, array().cast(_TEXTS), array().cast(_TEXTS)
        )
        return aggregate(
            steps,
            initial_state,
            validate_level,
            lambda acc: _resolve_branches(acc["found"], acc["branches"]),
        )

    # Bound the number of steps: a schema has fewer levels than colon-separated segments. With `$ref`, each level of the
    # value may traverse every level of the schema.
    schema_or_empty = coalesce(schema_text, lit(""))
    max_value_depth = size(split(to_json(value), r"[\[{]", _MAX_JSON_DEPTH + 1))
    num_passes = greatest(
        when(schema_or_empty.contains("$ref"), max_value_depth), lit(1)
    )
    steps = array_repeat(lit(0), size(split(schema_or_empty, ":")) * num_passes)
    return _bind_once(try_parse_json(schema_text), validate)
