"""Publish results as SQL views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deskmeter.workspace import get_checkpoint_dir

DEFAULT_SCHEMA = "helpdesk_metrics"


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name`, replacing any existing one."""
    df.createOrReplaceTempView(name)
    return df


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a catalog schema if it does not exist. `location` defaults to a path under the checkpoint directory."""
    location = location or f"{get_checkpoint_dir(spark)}/published/{schema}"
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {literal(location)}"
    )


def publish_folder(spark: SparkSession, schema: str, name: str, path: str) -> DataFrame:
    """Point the persistent view `schema.name` at a fully written Parquet directory, in one catalog operation."""
    return _publish_view(spark, schema, name, f"SELECT * FROM parquet.{quoted(path)}")


def publish_folders(
    spark: SparkSession,
    schema: str,
    name: str,
    paths: Sequence[str],
    columns: StructType,
) -> DataFrame:
    """Like `publish_folder`, but select `columns` from the union of zero or more directories."""
    select_list = ", ".join(map(quoted, columns.names))
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in columns
    )
    queries = [
        f"SELECT {select_list} FROM parquet.{quoted(path)}" for path in paths
    ] or [f"SELECT {typed_nulls} WHERE false"]
    return _publish_view(spark, schema, name, " UNION ALL ".join(queries))


def _publish_view(spark: SparkSession, schema: str, name: str, query: str) -> DataFrame:
    view = f"{quoted(schema)}.{quoted(name)}"
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return spark.table(view)


def quoted(identifier: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
