"""Tests for the corpus pipeline, from raw documents to packed sequences, and for the full-table reports."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from deskmeter.llm import definitions, reports
from deskmeter.llm.corpus import tokenizer_file
from deskmeter.llm.tokenizing import pack_token_ids
from deskmeter.workspace import materialize_as_table
from tests.comparison import assert_same_table, collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text, query_corpus
from tests.llm.test_packing import assert_contiguous

pytestmark = pytest.mark.overlap


def test_each_stage_processes_edge_case_and_injected_rows(spark, sample_data):
    # The last text is a synthetic toxic example.
    injected_rows = [
        (20, generate_text(9, 200)),
        (21, generate_text(9, 199)),
        (22, "You stupid idiot. Pathetic moron, worthless loser."),
    ]
    docs_df = input_df = documents(spark, edge_case_rows() + injected_rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize_as_table(
            stage(spark, docs_df, str(sample_data / "sf0.01"))
        )
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        )
    assert ids_by_stage["toxicity"] == Counter(
        [row[0] for row in edge_case_rows()] + [20, 21]
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["exact_dedup"] == Counter([1, 8, 10])
    assert ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"] == Counter([5, 21])
    assert ids_by_stage["mixing"] == Counter([4, 7, 9, 10, None, -11, 20] * 2 + [6])
    assert (ids_by_stage["packing"] - ids_by_stage["mixing"]).keys() == {
        6
    } and not ids_by_stage["mixing"] - ids_by_stage["packing"]


@pytest.mark.parametrize("is_empty", [False, True], ids=["sample", "empty"])
def test_pipeline_end_to_end(spark, sample_data, tmp_path, is_empty):
    for name in ("documents", "labels"):
        table = pq.read_table(sample_data / f"sf0.001/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if is_empty else table, tmp_path / f"{name}.parquet"
        )
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(pieces) != is_empty
    assert all(
        zlib.crc32(piece.ids) == piece.ids_crc32 and len(piece.ids) == 4 * piece.length
        for piece in pieces
    )
    assert len(
        {(piece.sequence_id, piece.doc_id, piece.piece) for piece in pieces}
    ) == len(pieces)
    num_sequences = assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 4096
    )
    assert num_sequences <= sum(piece.length for piece in pieces) / 4096 + 2


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (reports.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (reports.embedding_duplicates, definitions.EMBEDDING_DUPLICATES_SQL),
    ],
    ids=["exact", "near", "embedding"],
)
def test_duplicate_reports_match_reference_sql(spark, sample_data, report, statement):
    corpus_dir = sample_data / "sf0.01"
    assert_same_table(
        report(spark, str(corpus_dir)).toArrow(), query_corpus(statement, corpus_dir)
    )


def test_report_checksums_and_categories_match_source_texts(spark, sample_data):
    corpus_dir = sample_data / "sf0.01"
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }
    for row in reports.personal_data(spark, str(corpus_dir)).collect():
        base_spans = row.spans.split(",")[
            : row.n_email + row.n_ip + row.n_card + row.n_phone
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row.n_email == texts[row.doc_id].lower().count("@mail")
    for row in reports.license_notices(spark, str(corpus_dir)).collect():
        assert (row.category != "none") == any(
            keyword in texts[row.doc_id] for keyword in ("icense", "rights reserved")
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(reports.PACKING_TOKENIZER)))
    for row in reports.packed_sequences(spark, str(corpus_dir)).collect():
        token_ids = [
            *tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids,
            1,
        ][row.start : row.start + 4096]
        assert (row.start, row.length, row.ids_crc32) == (
            4096 * row.piece,
            len(token_ids),
            zlib.crc32(pack_token_ids(token_ids)),
        )
