"""Tests that streaming results match batch results regardless of row order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta

import pytest

from deskmeter import api
from deskmeter.definitions import build_definition_sql
from deskmeter.operators.hot_keys import HOT_KEY_ROWS_SETTING
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    EVENT_TIME_COLUMNS,
    HISTORY,
    TICKETS,
    USERS,
)
from deskmeter.streaming.job import Pace
from deskmeter.streaming.logs import DailyLog
from tests.comparison import (
    assert_matches_definition,
    assert_same_table,
    collect_rows,
    run_sql,
)
from tests.made_up import (
    add_delivery,
    at,
    edge_case_calendars,
    generate_edge_case_helpdesk,
    write_file,
    write_source,
)
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap

STREAM_NAMES = [name for name in api.__all__ if name.startswith("stream_")]


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_random_micro_batches_with_restarts_match_batch_result(
    spark, awkward, tmp_path, stops, name
):
    run_stream = getattr(api, name)
    store_path = str(tmp_path / "store")
    single_file_trigger = Pace(files_per_batch=1)
    first_delivery, *later_deliveries = _split_into_deliveries(
        [COMMENTS]
        if name == "stream_reply_breach_alerts"
        else [TICKETS, *EVENT_TIME_COLUMNS]
    )
    source = add_delivery(tmp_path, first_delivery)
    run_stream(spark, source, store_path)
    for delivery in later_deliveries:
        add_delivery(tmp_path, delivery)
    for trigger in (
        Pace(files_per_batch=1, interval="1 second"),
        single_file_trigger,
        single_file_trigger,
    ):
        with stops.at_commit(store_path, 1, completed=True):
            run_stream(spark, source, store_path, trigger)
    assert_matches_definition(
        run_stream(spark, source, store_path, single_file_trigger), name, awkward
    )


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_stream_without_input_files_returns_empty_table(spark, awkward, tmp_path, name):
    for table, rows in generate_edge_case_helpdesk().items():
        (tmp_path / f"{table}.parquet").mkdir()
        if table not in (TICKETS, *EVENT_TIME_COLUMNS):
            write_file(tmp_path / f"{table}.parquet/all.parquet", table, rows)
    result_df = getattr(api, name)(spark, str(tmp_path), str(tmp_path / "store"))
    assert_same_table(
        result_df.toArrow(), run_sql(f"{build_definition_sql(name)} LIMIT 0", awkward)
    )


def _split_into_deliveries(streamed_tables):
    """Randomly split the edge-case dataset into four deliveries of decreasing size. Static tables go in the first."""
    rng = random.Random(3)
    deliveries = [{}, {}, {}, {}]
    for table, rows in generate_edge_case_helpdesk().items():
        for row in rows:
            delivery = (
                rng.choices(deliveries, [55, 32, 10, 3])[0]
                if table in streamed_tables
                else deliveries[0]
            )
            delivery.setdefault(table, []).append(row)
    return deliveries


def _deliver_and_run_stream(spark, run_stream, base_dir, status_updates):
    history = [(1, "status", value, time, 5, time) for value, time in status_updates]
    return sorted(
        collect_rows(
            run_stream(
                spark,
                add_delivery(base_dir, {HISTORY: history}),
                str(base_dir / "store"),
            )
        )
    )


def test_late_row_retracts_reopen_alert(spark, tmp_path):
    times = [
        at(text)
        for text in (
            "2024-01-30 10:00",
            "2024-01-30 11:00",
            "2024-01-31 12:00",
            "2024-02-01 09:00",
        )
    ]
    status_updates = zip(["solved", "open", "solved", "open"], times)
    assert _deliver_and_run_stream(
        spark, api.stream_reopen_alerts, tmp_path, status_updates
    ) == [(1, 2, times[3], times[3])]
    assert (
        _deliver_and_run_stream(
            spark, api.stream_reopen_alerts, tmp_path, [(None, at("2024-01-31 23:00"))]
        )
        == []
    )


def test_late_row_merges_multi_day_storm_with_below_threshold_burst(spark, tmp_path):
    times = [
        at("2024-01-29 00:00") + timedelta(minutes=10 * step) for step in range(440)
    ]
    late_time = at("2024-01-31 23:40")
    updates_with_gap = [("open", time) for time in times if time != late_time]
    assert _deliver_and_run_stream(
        spark, api.stream_update_storms, tmp_path, updates_with_gap
    ) == [(1, times[0], times[429], 430, 1)]
    merged_storms = _deliver_and_run_stream(
        spark, api.stream_update_storms, tmp_path, [("open", late_time)]
    )
    assert merged_storms == [(1, times[0], times[-1], 440, 1)]


def test_metrics_stream_first_batch_has_bounded_read_amplification(spark, tmp_path):
    opened_at = at("2024-01-01 10:00")
    history = [
        (ticket, "status", "open", opened_at, None, opened_at)
        for ticket in range(20_000)
    ]
    source = write_source(tmp_path, edge_case_calendars() | {HISTORY: history})
    with measured_work(spark) as task_metrics:
        api.stream_ticket_metrics(spark, source, str(tmp_path))
    assert task_metrics.input_rows < 12 * len(history)


@pytest.mark.parametrize("hot_rows", [40, 100_000], ids=["busy_day", "ordinary_day"])
def test_redelivered_rows_double_reply_count_but_not_durations(
    spark, tmp_path, hot_rows
):
    session = spark.newSession()
    opened_at = at("2024-01-01 10:00")
    replied_at = at("2024-01-01 10:30")
    session.conf.set(HOT_KEY_ROWS_SETTING, hot_rows)
    # Synthetic rows, including duplicates, a comment with a null ticket ID and one with a null author.
    redelivered_tables = {
        HISTORY: [
            (1, "status", "open", opened_at + timedelta(minutes=step), None, opened_at)
            for step in range(50)
        ]
        + [(1, "status", "solved", at("2024-01-01 11:00"), 5, opened_at)],
        ASSIGNMENTS: [(1, 1, opened_at, opened_at)] * 2,
        COMMENTS: [
            (9, ticket, user, replied_at, True, "", replied_at)
            for ticket, user in ((1, 5), (None, 5), (1, None))
        ],
    }
    initial_tables = {
        TICKETS: [(1, opened_at, None, None, None, None, None, opened_at)] * 2,
        USERS: [(5, "agent", None)],
    }
    for delivery in (
        edge_case_calendars() | initial_tables | redelivered_tables,
        redelivered_tables,
    ):
        metrics_df = api.stream_ticket_metrics(
            session, add_delivery(tmp_path, delivery), str(tmp_path / "store")
        )
    duration_cols = [
        f"{name}_time_in_calendar_minutes"
        for name in ("reply", "full_resolution", "requester_wait")
    ]
    assert collect_rows(metrics_df.select("ticket_id", "replies", *duration_cols)) == [
        (1, 2, 30, 60, 60)
    ]


def test_rows_synced_more_than_one_day_late_are_quarantined(spark, tmp_path):
    updated_at = at("2024-01-01 10:30")
    history = [
        (
            ticket,
            "status",
            "new",
            updated_at,
            5,
            updated_at + timedelta(days=1, seconds=ticket),
        )
        for ticket in (0, 1)
    ]
    counts_df = api.stream_hourly_status_counts(
        spark, add_delivery(tmp_path, {HISTORY: history}), str(tmp_path)
    )
    assert collect_rows(counts_df) == [(at("2024-01-01 10:00"), "new", 1, 1)]
    assert (
        collect_rows(
            DailyLog(
                spark, f"{tmp_path}/hourly_status_counts/too_late", "updated"
            ).read()
        )
        == history[1:]
    )
