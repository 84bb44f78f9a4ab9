"""Synthetic documents for tests."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparison import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names of the operators' output and intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = """
    component_id digest document fingerprint host identifiers identity ids kept key length n_tokens piece row rule score
    scores sentences size sketch spans odd.name
""".split()


def words(seed: int, count: int) -> list[str]:
    """Generate `count` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(50_000)}" for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Return the output of `words` joined by spaces."""
    return " ".join(words(seed, count))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and very long texts, duplicate texts and a duplicate row."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "a"),
        (4, "One", "b"),
        (5, "one", "b"),
        (6, generate_text(1, 120_000), "a"),
        (7, "naïve \U0001f600 İ ß\x00\xa0x y.", "é"),
        (8, generate_text(2, 40), None),
        (9, generate_text(2, 40), "b"),
        *[(10, generate_text(3, 30), "B")] * 2,
        (None, generate_text(4, 25), "b"),
        (-11, generate_text(5, 3), ""),
    ]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, source]) rows, with `CONFLICTING_COLUMNS` added."""
    return with_conflicting_columns(
        create_df(
            spark, [(*row, "a")[:3] for row in rows], DOCUMENTS_SCHEMA
        ).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` to `df` to check that operators handle column name collisions."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def query_corpus(query: str, corpus_dir: Path) -> pa.Table:
    """Run a DuckDB query against the tables in a corpus directory."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "labels", "pages"):
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{corpus_dir}/{table}.parquet')"
            )
        return conn.sql(query).to_arrow_table()
