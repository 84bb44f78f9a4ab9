"""Helpers for comparing Spark results with their SQL definitions as multisets of typed rows."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskmeter.definitions import build_definition_sql
from deskmeter.sources.schemas import SCHEMAS


def run_sql(query: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
                )
        return conn.sql(query).to_arrow_table()


def assert_matches_definition(actual_df: DataFrame, name: str, source_dir: str) -> None:
    """Assert that `actual_df` has the same columns, types and rows as the SQL definition `name`."""
    assert_same_table(
        actual_df.toArrow(), run_sql(build_definition_sql(name), source_dir)
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables are equal, ignoring row order and comparing floats with a tolerance."""
    assert _schema_signature(actual) == _schema_signature(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if all(left.equals(right) for left, right in zip(actual.columns, expected.columns)):
        return
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"got {actual_row}\nwanted {expected_row}"
    assert actual.num_rows == expected.num_rows


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def create_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return [tuple(row) for row in df.collect()]
