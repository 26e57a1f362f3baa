"""Helpers that limit the size of expressions and their generated code.

Spark inlines a computed column into every filter and `when` branch that references it. This repeats the computation
and can push the generated method past the JVM's 8,000-byte JIT compilation limit, above which it is interpreted and
runs about twenty times slower.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit, try_element_at


def typed_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map of the given type that the optimiser constant-folds into a single literal."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def map_lookup(key: Column, mapping: Mapping[str, object], value_type: str) -> Column:
    """Look up a string key in a literal map; null if missing. The search is linear, so put common keys first."""
    return try_element_at(typed_literal(mapping, f"map<string, {value_type}>"), key)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so Spark cannot inline it and evaluates it only once per row."""
    return explode(array(value))
