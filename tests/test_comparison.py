"""Tests for assert_rows_equal, which the other tests rely on to detect every kind of mismatch."""

import pyarrow as pa
import pytest

from tests.comparison import assert_rows_equal

TABLE = pa.table({"key": ["a", "a", None], "value": [1.0, 1.0, None]})


def test_ignores_row_order_and_float_rounding_error():
    assert_rows_equal(TABLE, [(None, None), ("a", 1.0 + 1e-13), ("a", 1.0)])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [("a", 1.0), (None, None)],
        [("a", 1.0), ("a", 1.0), (None, None), (None, None)],
        [("a", 1.0), ("a", 1.0), ("", None)],
        [("a", 1.0), ("a", 1.0), (None, 0.0)],
        [("a", 1.0), ("a", 1.000001), (None, None)],
    ],
)
def test_detects_mismatched_rows(rows):
    with pytest.raises(AssertionError):
        assert_rows_equal(TABLE, rows)
