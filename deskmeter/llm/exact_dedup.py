"""Exact deduplication using two-pass Bloom filtering.

Texts are read and hashed once. The first pass builds a Bloom filter of the hashes that may be duplicated. The second
pass shuffles only the rows that match the filter; all other rows are guaranteed to be unique and skip the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct

from deskmeter.llm.bloom import (
    hash_key,
    find_candidate_duplicates,
    split_by_bloom_filter,
)
from deskmeter.llm.corpus import text_or_empty
from deskmeter.operators.joins import lookup_join
from deskmeter.operators.ranking import first_per_key
from deskmeter.workspace import materialize_and_count


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each document.

    Among documents with identical text, regardless of length, the one with the largest doc_id is kept. Null text is
    treated as empty, and a null doc_id ranks lowest. Rows with the same id and text count as one document. Empty input
    returns no rows.
    """
    unique_rows, candidates, candidate_count = _split_duplicate_candidates(docs)
    candidates = candidates.distinct()
    groups = candidates.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons = unique_rows.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(
        lookup_join(candidates, groups, "digest", candidate_count)
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row for each document that `find_exact_duplicates` keeps, without shuffling unique texts.

    Candidates are first verified by digest, so the Bloom filter that selects the texts to shuffle is built only from
    confirmed duplicates.
    """
    _, candidates, row_count = _split_duplicate_candidates(docs)
    duplicate_digests = (
        candidates.groupBy("digest").count().where(col("count") > 1).select("digest")
    )
    doc_id_hash = hash_key(col("doc_id"))
    duplicate_id_hashes, row_count = materialize_and_count(
        lookup_join(candidates, duplicate_digests, "digest", row_count).select(
            doc_id_hash
        )
    )
    unique_docs, candidate_docs = split_by_bloom_filter(
        docs, col("doc_id"), duplicate_id_hashes, row_count
    )
    candidate_docs = candidate_docs.select(
        struct("*").alias("document"), _text_digest()
    )
    deduplicated = first_per_key(
        candidate_docs, ["digest"], [col("document.doc_id").desc_nulls_last()]
    )
    return unique_docs.union(deduplicated.select("document.*"))


def _split_duplicate_candidates(docs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the (doc_id, digest) rows known to be unique, the candidate duplicates, and the candidate count."""
    digests, row_count = materialize_and_count(docs.select("doc_id", _text_digest()))
    candidate_hashes, row_count = materialize_and_count(
        find_candidate_duplicates(digests.select(hash_key(col("digest"))), row_count)
    )
    unique_rows, candidates = split_by_bloom_filter(
        digests, col("digest"), candidate_hashes, row_count
    )
    return unique_rows, *materialize_and_count(candidates)


def _text_digest() -> Column:
    return sha2(text_or_empty(), 256).alias("digest")
