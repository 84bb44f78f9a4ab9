"""Corpus table loading, and the text and word count expressions shared by corpus operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> Path:
    """Return the path of a tokenizer file, resolving a relative `name` against `$TOKENIZER_DIR`."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)
    )


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD, so that Python can decode it."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def word_count() -> Column:
    """Count the words in a document, splitting on ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+"))
