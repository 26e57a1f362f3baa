"""Data quality checks for landed files, to be run before a load overwrites existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from getsuji.functions.compact import evaluate_once
from getsuji.functions.text import is_full_match
from getsuji.operators.sequences import OrderedGroups
from getsuji.plans.loading import records
from getsuji.sources.landing import explode_data_lines, get_latest_versions
from getsuji.sources.scratch import materialise

# Column types from narrowest to widest. A leading zero indicates a code, not a number; 18 digits always fit a bigint.
_TYPES = ["empty", "integer", "float", "string"]
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]{0,17})"
_FLOAT_PATTERN = "-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?"


def validate_files(files: DataFrame) -> DataFrame:
    """Return line counts and a validation status per file; `last_sound` flags each object's latest valid version."""
    text = col("csv_text")
    has_expected_header = records.header_names(text).eqNullSafe(
        lit(list(records.HEADER.values()))
    )
    checked = files.withColumn(
        "loadable", transform(records.content_lines(text), records.is_loadable)
    )
    with_counts = checked.withColumns(
        {
            "good_lines": size(array_remove("loadable", False)),
            "bad_lines": size(array_remove("loadable", True)),
        }
    )
    status = (
        when(text.isNull() | (text == ""), "empty")
        .when(~has_expected_header, "bad_header")
        .when(col("bad_lines") > 0, "bad_lines")
        .when(col("good_lines") == 0, "no_rows")
        .otherwise("ok")
    )
    validated = materialise(
        with_counts.withColumn("verdict", status).drop("csv_text", "loadable")
    )
    latest_valid = get_latest_versions(validated.where(col("verdict") == "ok")).select(
        "file_id", lit(True).alias("last_sound")
    )
    return validated.join(latest_valid, "file_id", "left").select(
        "file_id",
        "object_name",
        col("good_lines").cast("bigint"),
        col("bad_lines").cast("bigint"),
        "verdict",
        col("last_sound").isNotNull().alias("last_sound"),
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file."""
    with_header = files.select(
        "file_id",
        "csv_text",
        evaluate_once(records.header_names(col("csv_text"))).alias("names"),
    )
    columns = with_header.select(
        "file_id", posexplode("names").alias("place", "column_name")
    )

    lines = explode_data_lines(
        with_header.select("file_id", "csv_text", array_size("names").alias("width"))
    )
    well_formed = records.with_fields(lines).where(size("fields") == col("width"))
    field = col("field")
    non_empty = well_formed.select(
        "file_id", posexplode("fields").alias("place", "field")
    ).where(field != "")
    type_index = (
        when(~is_full_match(field, _FLOAT_PATTERN), _TYPES.index("string"))
        .when(~is_full_match(field, _INTEGER_PATTERN), _TYPES.index("float"))
        .otherwise(_TYPES.index("integer"))
    )
    column_stats = non_empty.groupBy("file_id", "place").agg(
        count("*").alias("filled_count"), F.max(type_index).alias("widest")
    )
    profiles = columns.join(column_stats, ["file_id", "place"], "left").fillna(
        0, ["filled_count", "widest"]
    )
    return profiles.select(
        "file_id",
        (col("place") + 1).alias("position"),
        "column_name",
        "filled_count",
        get(lit(_TYPES), "widest").alias("inferred_type"),
    )


def compare_versions(files: DataFrame) -> DataFrame:
    """Diff each file against its previous version, flagging identical content and counting added and removed lines.

    Versions are ordered using metadata only. File contents are then joined by file id, so the comparisons for a
    frequently updated object are distributed across all executors.
    """
    versions = OrderedGroups.of(
        files.drop("csv_text"), ["object_name"], ["landed_at", "file_id"]
    )
    pairs = versions.with_previous("previous_file_id", col("file_id")).rows
    # Force a sort-merge join: Spark decides to broadcast by compressed file size, but the text can be far larger.
    contents = files.select("file_id", "csv_text").hint("merge")
    # Join each object's first version to itself to avoid skew on a null join key.
    keyed_pairs = pairs.withColumn("other_id", coalesce("previous_file_id", "file_id"))
    joined = keyed_pairs.join(contents, "file_id").join(
        contents.toDF("other_id", "other_text"), "other_id"
    )

    has_previous = col("previous_file_id").isNotNull()
    lines = joined.withColumns(
        {
            "now": records.content_lines(col("csv_text")),
            "before": records.content_lines(when(has_previous, col("other_text"))),
        }
    )
    return lines.select(
        "file_id",
        "object_name",
        "previous_file_id",
        (has_previous & col("csv_text").eqNullSafe(col("other_text"))).alias(
            "identical"
        ),
        size(array_except("now", "before")).cast("bigint").alias("added_lines"),
        size(array_except("before", "now")).cast("bigint").alias("removed_lines"),
    )


def landed_file_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file to catch error pages and truncated downloads before they empty a table."""
    return validate_files(records.read_landed_files(spark, data_dir))


def infer_landed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every landed file from all of its values to reveal schema drift."""
    return infer_column_types(records.read_landed_files(spark, data_dir))


def landed_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes in each delivered version of an object; unchanged versions do not need reloading."""
    return compare_versions(records.read_landed_files(spark, data_dir))
