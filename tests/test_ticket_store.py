"""Tests that the ticket store loads each row exactly once and that its layout reduces scans and shuffles."""

import re
from pathlib import Path

import pytest

from deskmeter import api
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import HISTORY, POLICIES
from deskmeter.sources.ticket_store import TICKET_ID_COLUMNS, TicketStore
from tests.comparison import assert_matches_definition, assert_same_table
from tests.made_up import FIRST_SYNC, at, generate_edge_case_helpdesk, write_source
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap


def _assert_store_matches_source(store, source):
    stored_helpdesk = store.helpdesk()
    source_helpdesk = Helpdesk.from_files(store.spark, source)
    for table in TICKET_ID_COLUMNS:
        assert_same_table(
            stored_helpdesk[table].toArrow(), source_helpdesk[table].toArrow()
        )


def _files(directory):
    return set(Path(directory).rglob("*.parquet"))


def _get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_preserves_all_rows_and_is_idempotent(spark, awkward, awkward_store):
    store = TicketStore(spark, "awkward_store", awkward_store, buckets=4)
    files_before = _files(awkward_store)
    store.load(awkward)
    assert _files(awkward_store) == files_before
    _assert_store_matches_source(store, awkward)
    assert store.buckets == 3


def test_overlapping_out_of_order_loads_with_hot_ticket_splitting(
    spark_at_scale, awkward, tmp_path
):
    store = TicketStore(spark_at_scale, "overlapping_loads", str(tmp_path), buckets=2)
    store.load(awkward, since=at("2023-11-01"))
    store.load(awkward, until=FIRST_SYNC)
    _assert_store_matches_source(store, awkward)
    store.link_other_tables(awkward)
    assert_matches_definition(
        api.wait_times_multi(spark_at_scale, store.helpdesk()),
        "wait_times_multi",
        awkward,
    )


def test_store_handles_redelivery_special_field_names_and_empty_catalog(
    spark, tmp_path
):
    time = at("2024-01-01")
    rows = [
        (1, name, "", time, None, time)
        for name in ("", " ", "_", "a+b%20", "A/é=", "__HIVE_DEFAULT_PARTITION__")
    ]
    partial_source = write_source(tmp_path / "part", {HISTORY: rows})
    full_source = write_source(tmp_path / "all", {HISTORY: rows * 2})
    store = TicketStore(spark, "delivered", str(tmp_path), buckets=2)
    for delivery in ("north", "south", "north"):
        store.load(partial_source, delivery=delivery)
    # Simulate a new application with an empty catalog. Dropping external tables leaves their files in place.
    for table in spark.catalog.listTables("delivered"):
        if table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE delivered.{table.name}")
    _assert_store_matches_source(
        TicketStore(spark, "delivered", str(tmp_path)), full_source
    )


def test_status_report_reads_only_status_partitions(spark, awkward, awkward_store):
    result_df = api.reopen_cycles(spark, "catalog:awkward_store")
    assert re.search(r"PartitionFilters: \[[^]]*field#", _get_physical_plan(result_df))
    with measured_work(spark) as task_metrics:
        assert_matches_definition(result_df, "reopen_cycles", awkward)
    assert task_metrics.input_rows == sum(
        row[1] == "status" for row in generate_edge_case_helpdesk()[HISTORY]
    )


def test_as_of_query_prunes_later_month_partitions(spark, awkward, awkward_store):
    helpdesk = Helpdesk.from_catalog(spark, "awkward_store")
    plan = _get_physical_plan(helpdesk.history_until(at("2023-10-04")))
    assert re.search(r"PartitionFilters: \[[^]]*month_start#\d+ <= 2023-10-01", plan)
    assert_matches_definition(
        api.ticket_state_as_of(spark, helpdesk), "ticket_state_as_of", awkward
    )


def test_policy_join_dynamically_prunes_month_partitions(spark, awkward, awkward_store):
    tables = generate_edge_case_helpdesk()
    as_of = at("2023-10-31")
    result_df = api.policy_edit_priorities(spark, "catalog:awkward_store", as_of)
    with measured_work(spark) as task_metrics:
        actual = result_df.toArrow()
    assert_same_table(
        actual, api.policy_edit_priorities(spark, awkward, as_of).toArrow()
    )
    policy_months = {f"{row[5]:%Y%m}" for row in tables[POLICIES] if row[5] <= as_of}
    in_policy_month = [
        f"{row[3]:%Y%m}" in policy_months
        for row in tables[HISTORY]
        if row[1] == "priority"
    ]
    assert not all(in_policy_month) and task_metrics.input_rows == sum(
        in_policy_month
    ) + len(tables[POLICIES])
