"""Helpers for building small input tables and CSV files in tests."""

from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from getsuji.sources.archive import SCHEMAS

HEADER_LINE = "tab_code,集計項目,活動別産業区分,area_code,地域,時間軸（年・期・月の別）,unit,value"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_row_ids = count(1)


def create_arrow_table(name: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build the named input table from dict or positional rows, filling missing fields with null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def observation(
    industry="37通信業", period_label="2022年1月", value=1.0, **others
) -> dict:
    """Build an observation row with an auto-incrementing row_id, so later calls represent later arrivals."""
    defaults = {
        "row_id": next(_row_ids),
        "load_id": 1,
        "loaded_at": datetime(2023, 1, 1, tzinfo=UTC),
        "tab_code": "001",
        "item": "売上高",
        "area_code": "01",
        "area": "北区",
        "unit": "百万円",
    }
    return (
        defaults
        | {"industry": industry, "period_label": period_label, "value": value}
        | others
    )


def month(offset: int) -> date:
    """Return the first day of the month that is `offset` months after January 2019."""
    return date(2019 + offset // 12, offset % 12 + 1, 1)


def make_period_label(offset: int, suffix: str = "") -> str:
    return f"{month(offset).year}年{month(offset).month}月{suffix}"


def make_monthly_series(
    values: Iterable[float | None], first: int = 0, **others
) -> list[dict]:
    """Build observations for consecutive months, starting at month offset `first`."""
    indexed_values = enumerate(values, first)
    return [
        observation(period_label=make_period_label(offset), value=value, **others)
        for offset, value in indexed_values
    ]


def make_csv_line(industry="37通信業", period_label="2022年1月", value="1") -> str:
    fields = [
        "001",
        "売上高",
        industry,
        "00000",
        "全国",
        period_label,
        "百万円",
        str(value),
    ]
    return ",".join('"' + field.replace('"', '""') + '"' for field in fields)


def write_landing_csv(path: Path, *lines: str) -> None:
    """Write a CSV file with the expected header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER_LINE, *lines, ""]), encoding="utf-8")
