"""Register warehouse tables as views in the Spark catalog for SQL clients and dashboards."""

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from getsuji.sources.filesystem import HadoopPath


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def create_or_replace_view(
    spark: SparkSession, view_name: str, schema: StructType, paths: Iterable[HadoopPath]
) -> None:
    """Create or replace a view, such as `statistics.mart`, over Parquet directories. Readers switch atomically."""
    columns = ", ".join(map(_quote_identifier, schema.names))
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    scans = [
        f"SELECT {columns} FROM parquet.{_quote_identifier(path.absolute())}"
        for path in paths
    ]
    query = " UNION ALL ".join(scans) or f"SELECT {null_columns} LIMIT 0"
    spark.sql(
        f"CREATE OR REPLACE VIEW {'.'.join(map(_quote_identifier, view_name.split('.')))} AS {query}"
    )
