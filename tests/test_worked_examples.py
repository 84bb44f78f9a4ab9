"""Tests against hand-calculated metrics for a few tickets, to validate both the Spark plans and their SQL definitions.

Schedule 1 is open 09:00-17:00 UTC on weekdays and schedule 2 is open 24/7. Schedule 3 uses office hours at UTC-5,
switching to UTC-4 on Wednesday 2024-01-10 00:00. 2024-01-05 is a Friday.
"""

import pytest

from deskmeter import api
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    DAYLIGHT,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SLA_EVENTS,
    TICKETS,
    USERS,
    ZONES,
)
from tests.comparison import collect_rows
from tests.made_up import at, office_hours, build_schedule_rows, write_source

pytestmark = pytest.mark.overlap

AGENT, CUSTOMER = 1, 2
SYNCED_AT = at("2024-01-31")


def _source(directory):
    history = [
        (1, "priority", "high", "2024-01-05 16:00", CUSTOMER),
        (1, "status", "new", "2024-01-05 16:00", CUSTOMER),
        (1, "group_id", None, "2024-01-05 16:00", CUSTOMER),
        (1, "status", "pending", "2024-01-08 09:30", AGENT),
        (1, "status", "solved", "2024-01-08 10:30", AGENT),
        (1, "status", "open", "2024-01-08 11:00", CUSTOMER),
        (1, "status", "solved", "2024-01-08 18:00", AGENT),
        (2, "priority", "high", "2024-01-09 21:30", CUSTOMER),
        (2, "status", "hold", "2024-01-09 21:30", CUSTOMER),
    ]
    assignments = [
        (1, 1, "2024-01-05 16:00"),
        (1, 2, "2024-01-08 10:30"),
        (2, 3, "2024-01-09 21:30"),
    ]
    sla_events = [
        (1, "reply_time", "2024-01-05 16:00"),
        (1, "agent_work_time", "2024-01-05 16:00"),
        (1, "requester_wait_time", "2024-01-05 16:00"),
        (2, "reply_time", "2024-01-09 21:30"),
    ]
    targets = [
        ("first_reply_time", 90, True),
        ("agent_work_time", 120, True),
        ("requester_wait_time", 4000, False),
    ]
    tables = {
        USERS: [(AGENT, "agent", None), (CUSTOMER, "end-user", 1)],
        ZONES: [("Plain", 0), ("West", -5)],
        DAYLIGHT: [("West", at("2024-01-10"), at("2024-06-01"), -4)],
        SCHEDULES: [
            *build_schedule_rows(1, "Plain", 0, office_hours()),
            *build_schedule_rows(2, "Plain", 0, [(0, 10080)]),
            *build_schedule_rows(3, "West", -5, office_hours()),
        ],
        TICKETS: [
            (ticket, at(created_at), CUSTOMER, AGENT, "web", "made up", None, SYNCED_AT)
            for ticket, created_at in (
                (1, "2024-01-05 16:00"),
                (2, "2024-01-09 21:30"),
                (3, "2024-01-01 00:00"),
            )
        ],
        HISTORY: [
            (ticket, field, value, at(time), user, SYNCED_AT)
            for ticket, field, value, time, user in history
        ],
        COMMENTS: [
            (1, 1, AGENT, at("2024-01-05 16:10"), False, "note", SYNCED_AT),
            (2, 1, AGENT, at("2024-01-08 09:29:30"), True, "reply", SYNCED_AT),
        ],
        ASSIGNMENTS: [
            (ticket, schedule, at(time), SYNCED_AT)
            for ticket, schedule, time in assignments
        ],
        SLA_EVENTS: [
            (ticket, metric, 1, at(time), 1, SYNCED_AT)
            for ticket, metric, time in sla_events
        ],
        POLICIES: [
            (1, metric, "high", target, in_business_hours, at("2023-01-01"))
            for metric, target, in_business_hours in targets
        ],
    }
    return write_source(directory, tables)


def test_multi_schedule_metrics(spark, tmp_path):
    source = _source(tmp_path)
    spark = spark.newSession()
    solved_row, on_hold_row, no_history_row = sorted(
        collect_rows(api.ticket_metrics_multi(spark, source, at("2024-01-10 15:00")))
    )
    assert solved_row[:5] == (1, 0, None, 1, 1)
    assert solved_row[12:] == (3930, 90, 3990, 150, 4440, 600, 60, 60, 4350, 510, 0, 0)
    assert on_hold_row[12:] == (*[None] * 6, 0, 0, 1050, 90, 1050, 90)
    assert no_history_row == (3, None, None, 0, *[None] * 20)

    assert collect_rows(spark.sql("SELECT * FROM full_resolution_time")) == [
        (1, 4440, 600)
    ]
    views = {"reply_time", "first_resolution_time", "wait_times", "ticket_metrics"}
    assert all(spark.catalog.tableExists(view) for view in views)


def test_single_schedule_metrics_use_schedule_assigned_strictly_before_event(
    spark, tmp_path
):
    source = _source(tmp_path)
    solved_row, on_hold_row, no_history_row = sorted(
        collect_rows(api.ticket_metrics_single(spark, source, at("2024-01-10 15:00")))
    )
    assert solved_row[12:] == (
        3930,
        90,
        3990,
        150,
        4440,
        4440,
        60,
        60,
        4350,
        4350,
        0,
        0,
    )
    assert on_hold_row[18:] == (0, None, 1050, None, 1050, None)
    assert no_history_row[18:] == (0, None, 0, None, 0, None)


def test_published_breach_times_switch_utc_offset_weekly_and_use_earliest_ledger_entry(
    spark, tmp_path
):
    source = _source(tmp_path)
    # Agent work time: 120 - 60 (Friday) - 480 (Monday) + 90 (pause ending at 11:00) = -330 minutes, giving 05:30.
    assert sorted(
        collect_rows(
            api.sla_breach_times(spark, source).select(
                "ticket_id", "metric", "breach_time"
            )
        )
    ) == [
        (1, "agent_work_time", at("2024-01-08 05:30")),
        (1, "first_reply_time", at("2024-01-08 09:30")),
        (1, "requester_wait_time", at("2024-01-08 10:40")),
        (2, "first_reply_time", at("2024-01-10 15:00")),
    ]


def test_precise_due_times_exclude_all_pauses_and_switch_utc_offset_immediately(
    spark, tmp_path
):
    source = _source(tmp_path)
    assert sorted(
        collect_rows(
            api.sla_due_times_precise(spark, source).select(
                "ticket_id", "metric", "due_at"
            )
        )
    ) == [
        (1, "agent_work_time", at("2024-01-08 11:30")),
        (1, "first_reply_time", at("2024-01-08 09:30")),
        (1, "requester_wait_time", at("2024-01-08 11:40")),
        (2, "first_reply_time", at("2024-01-10 14:00")),
    ]
