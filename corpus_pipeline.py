"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, then removes exact duplicates and near duplicates. The remaining documents are mixed to the
target source weights, tokenized and packed. Each stage writes Parquet to the shared directory for the next one to read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from deskmeter.llm.corpus import read_table, tokenizer_file
from deskmeter.llm.exact_dedup import drop_exact_duplicates
from deskmeter.llm.near_dedup import drop_near_duplicates
from deskmeter.llm.packing import pack_in_order
from deskmeter.llm.reports import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    train_corpus_toxicity_model,
    build_standard_mix,
)
from deskmeter.workspace import materialize_as_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in `sf_dir`.

    Null and empty texts are kept, no document is rejected for length alone, and duplicate rows get the same result.
    """
    return train_corpus_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts of any length, keeping one row with the largest id.

    Null text is treated as empty, and null ids sort lowest.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Rows with no words or a null id are all kept."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target source weights and return them in mix order.

    A document sampled twice appears twice, and documents with no words are excluded. A null source is treated as a
    separate source. Duplicate rows and rows with a null id each count as a document.
    """
    return build_standard_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per chunk (`piece`).

    Each row has the token ids, their checksum, the sequence id and the document's position in the mix (`place`).
    Sequence ids follow the mix order, and no sequence contains the same chunk twice. A null or empty text yields one
    token, and a long text is split into multiple chunks.
    """
    packed = pack_in_order(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "place",
        "ids",
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a corpus directory.

    Empty input yields empty output at every stage. Extra columns of any name pass through all stages except the last.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
