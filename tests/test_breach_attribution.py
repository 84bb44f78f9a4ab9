"""Test attribution of SLA breaches to groups: edge-case rows and the number of history scans."""

from datetime import timedelta

import pytest

from deskmeter import api
from deskmeter.operators.hot_keys import HotKeys
from deskmeter.operators.temporal import overlap_join, build_versions
from deskmeter.sources.schemas import ASSIGNMENTS, HISTORY, POLICIES, SLA_EVENTS
from tests.comparison import create_df, collect_rows
from tests.made_up import at, edge_case_calendars, write_source
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap

START = at("2024-01-01 10:00")


def _minute(offset):
    return START + timedelta(minutes=offset)


def test_scans_history_once_and_handles_edge_case_rows(spark, tmp_path):
    # Deliberate data issues: duplicates, a cleared group, a null ticket ID, and no group for ticket 2.
    group_changes = [
        (1, "a", 2),
        (1, "a", 2),
        (1, None, 5),
        (1, "b", 6),
        (None, "c", 0),
    ]
    tag_rows = [
        (ticket_id, "tags", "printer", START, 1, START) for ticket_id in range(20_000)
    ]
    tables = edge_case_calendars() | {
        POLICIES: [(1, "first_reply_time", "low", 10, False, START)],
        ASSIGNMENTS: [(ticket_id, 1, START, START) for ticket_id in (1, 2, None)],
        SLA_EVENTS: [
            (ticket_id, "reply_time", 1, START, 1, START)
            for ticket_id in (1, 1, 2, None)
        ],
        HISTORY: [
            (ticket_id, "priority", "low", START, 1, START)
            for ticket_id in (1, 2, None)
        ]
        + [
            (ticket_id, "group_id", group_id, _minute(minute), None, START)
            for ticket_id, group_id, minute in group_changes
        ]
        + [(1, None, "solved", START, 1, START), *tag_rows],
    }
    source = write_source(tmp_path, tables)
    with measured_work(spark) as metrics:
        attributions = collect_rows(
            api.sla_breach_attribution(spark, source).drop("metric", "instance_id")
        )
    assert sorted(attributions) == [
        (1, "(none)", 180, 0.3, False),
        (1, "a", 180, 0.3, False),
        (1, "b", 240, 0.4, True),
        (2, "(none)", 600, 1.0, True),
    ]
    assert metrics.input_rows < 1.5 * len(tag_rows)


def test_empty_history_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            api.sla_breach_attribution(
                spark, write_source(tmp_path, edge_case_calendars())
            )
        )
        == []
    )


def test_overlap_join_covers_time_before_first_version_without_extra_scan(spark):
    changes_df = create_df(
        spark, [(1, _minute(2), "a")], "key long, at timestamp_ntz, value string"
    )
    intervals_df = create_df(
        spark,
        [(key, START, _minute(5)) for key in (1, 2)],
        "key long, a timestamp_ntz, b timestamp_ntz",
    )
    overlaps_df = overlap_join(
        intervals_df,
        "a",
        "b",
        build_versions(changes_df, ["key"], "value", HotKeys("key")),
        HotKeys("key"),
    )
    assert sorted(
        collect_rows(
            overlaps_df.select(
                "key", "version_number", "value", "is_current", "overlap_end"
            )
        )
    ) == [
        (1, 0, None, None, _minute(2)),
        (1, 1, "a", True, _minute(5)),
        (2, 0, None, None, _minute(5)),
    ]
    assert (
        overlaps_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Window [dense_rank")
        == 2
    )
