"""Test that live views match the report definitions, reflect source and time changes, and expose SQL time functions."""

from datetime import UTC, datetime, timedelta

import pytest

from deskmeter.jobs.publish import register_tables
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    HISTORY,
    SCHEDULES,
    TICKETS,
    SchemaError,
)
from deskmeter.sources.ticket_store import TicketStore
from deskmeter.views.live import (
    AS_OF_SETTING,
    define_functions,
    define_views,
    pin_as_of,
)
from tests.comparison import collect_rows
from tests.made_up import at, edge_case_calendars, build_schedule_rows, write_source

pytestmark = pytest.mark.overlap


def test_second_session_sees_new_rows_and_current_wait_times_without_refresh(
    spark, tmp_path
):
    opened_at = at("2024-01-01")
    solved_at = at("2024-01-03")
    tables = edge_case_calendars() | {
        TICKETS: [(1, opened_at, None, None, None, None, None, opened_at)],
        ASSIGNMENTS: [(1, 1, opened_at, opened_at)],
        HISTORY: [
            (1, "status", "open", opened_at, None, opened_at),
            (1, "status", "solved", solved_at, None, solved_at),
        ],
    }
    source = write_source(tmp_path, tables)
    store = TicketStore(spark, "growing", str(tmp_path), buckets=2)
    store.load(source, until=solved_at)
    store.link_other_tables(source)
    writer_session = spark.newSession()
    reader_session = spark.newSession()
    pin_as_of(writer_session, at("2024-01-01 00:07"))
    define_views(writer_session, "growing", "live_growing")

    def get_wait_minutes():
        return reader_session.sql(
            "SELECT requester_wait_time_in_calendar_minutes FROM live_growing.wait_times"
        ).first()[0]

    def get_minutes_open():
        return (datetime.now(UTC).replace(tzinfo=None) - opened_at) / timedelta(
            minutes=1
        )

    assert get_minutes_open() - 1 <= get_wait_minutes() <= get_minutes_open() + 1
    reader_session.sql(f"SET {AS_OF_SETTING} = 2024-01-11 00:00:00")
    assert get_wait_minutes() == 10 * 1440
    store.load(source)
    assert get_wait_minutes() == 2 * 1440


def test_sql_time_functions_return_expected_values(spark):
    define_functions(spark, "rules")
    saturday = "TIMESTAMP_NTZ '2024-01-06 23:59:30'"
    sunday = "TIMESTAMP_NTZ '2024-01-07 00:00:00'"
    expected = {
        f"sunday_week_start({saturday})": at("2023-12-31"),
        f"sunday_week_start({sunday})": at("2024-01-07"),
        "sunday_week_start(TIMESTAMP_NTZ '1969-12-31 12:00:00')": at("1969-12-28"),
        "sunday_week_start(NULL)": None,
        f"minutes_from_week_start({saturday})": 10080,
        f"rounded_minutes({saturday}, {sunday})": 1,
        f"rounded_minutes({saturday}, {sunday} - INTERVAL 1 SECOND)": 0,
        f"rounded_minutes({saturday}, {sunday} + INTERVAL 2 MINUTE)": 3,
        f"rounded_minutes({sunday}, {saturday} - INTERVAL 1 HOUR)": 0,
        "rounded_minutes(TIMESTAMP_NTZ '2023-03-12 01:30:00', TIMESTAMP_NTZ '2023-03-12 03:30:00')": 120,
        f"rounded_minutes({sunday}, NULL)": None,
        "strict_greatest(1, 2)": 2,
        "strict_greatest(0, NULL)": None,
        "strict_least(1, 2)": 1,
        "strict_least(NULL, 5)": None,
        f"strict_latest({saturday}, {sunday})": at("2024-01-07"),
        f"strict_earliest({sunday}, NULL)": None,
    }
    calls = ", ".join(f"rules.{call}" for call in expected)
    assert collect_rows(spark.newSession().sql(f"SELECT {calls}")) == [
        tuple(expected.values())
    ]


def test_invalid_sources_are_rejected_before_creating_views(spark, tmp_path):
    source = write_source(
        tmp_path, {SCHEDULES: build_schedule_rows(1, "Plain", 0, [(0, 90), (60, 120)])}
    )
    with pytest.raises(SchemaError, match="overlap"):
        define_views(spark, register_tables(spark, source), "live_refused")
    with pytest.raises(SchemaError, match="ticket cannot be read"):
        define_views(spark, "nowhere", "live_refused")
    assert not spark.catalog.databaseExists("live_refused")
