"""Test exact deduplication and its underlying Bloom filters."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, count_if, when

from deskmeter.llm.bloom import (
    BLOOM_BYTES_CONFIG_KEY,
    hash_key,
    find_candidate_duplicates,
    split_by_bloom_filter,
)
from deskmeter.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from deskmeter.workspace import materialize_and_count
from tests.comparison import collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap


def _brute_force(rows):
    ids_by_text = defaultdict(set)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].add(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(ids - {None}, default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 128, 32], ids=["one_shard", "two_shards", "many_shards"]
)
def test_deduplicates_edge_cases_and_large_group_at_any_filter_size(
    spark_at_scale, filter_bytes
):
    session = spark_at_scale.newSession()
    session.conf.set(BLOOM_BYTES_CONFIG_KEY, filter_bytes)
    rows = (
        edge_case_rows()
        + [(100 + i, generate_text(i if i % 3 else 0, 8)) for i in range(300)]
        + [(None, "One")]
    )
    docs_df = documents(session, rows)
    expected = list(_brute_force(rows))
    assert Counter(collect_rows(find_exact_duplicates(docs_df))) == Counter(expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in collect_rows(deduplicated_df)) == Counter(
        row[0] for row in expected if row[3]
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 1024], ids=["one_shard", "keys_for_400_shards"]
)
def test_bloom_filter_flags_all_duplicates_across_partitions_with_few_false_positives(
    spark, shard_bytes
):
    session, key = spark.newSession(), col("id")
    session.conf.set(BLOOM_BYTES_CONFIG_KEY, shard_bytes)
    keys_df = session.range(0, 200_000, numPartitions=7).union(
        session.range(0, 200_000, 100, numPartitions=2)
    )
    candidates_df, candidate_count = materialize_and_count(
        find_candidate_duplicates(keys_df.select(hash_key(key)), 202_000)
    )
    unique_df, flagged_df = split_by_bloom_filter(
        keys_df, key, candidates_df, candidate_count
    )
    true_positives, false_positives = flagged_df.agg(
        count_if(key % 100 == 0), count_if(key % 100 != 0)
    ).first()
    assert (
        true_positives == 4000
        and false_positives < 3000
        and unique_df.count() == 202_000 - true_positives - false_positives
    )


def test_shuffles_few_unique_texts_when_corpus_exceeds_filter_capacity(spark):
    session = spark.newSession()
    session.conf.set(BLOOM_BYTES_CONFIG_KEY, 1024)
    text_id = when(col("id") % 100 == 1, col("id") - 1).otherwise(col("id"))
    docs_df = session.range(20_000).select(
        col("id").alias("doc_id"), text_id.cast("string").alias("text")
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    with measured_work(session) as metrics:
        assert sorted(row[0] for row in collect_rows(deduplicated_df)) == [
            i for i in range(20_000) if i % 100
        ]
    assert 200 <= sum(map(sum, metrics.shuffled_rows.values())) < 1000


def test_empty_input(spark):
    assert not collect_rows(
        find_exact_duplicates(documents(spark, []))
    ) and not collect_rows(drop_exact_duplicates(documents(spark, [])))
