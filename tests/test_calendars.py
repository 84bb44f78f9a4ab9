"""Test business-time calculations on random tickets near week boundaries and DST transitions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, when

from deskmeter import api
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SLA_EVENTS,
    TICKETS,
    SchemaError,
)
from deskmeter.vocabulary import AGENT_WORK, FIRST_REPLY, REQUESTER_WAIT
from tests.comparison import assert_matches_definition, assert_same_table
from tests.made_up import (
    EXTRACT_TIME,
    at,
    edge_case_calendars,
    build_schedule_rows,
    write_source,
)

pytestmark = pytest.mark.overlap

ALWAYS_OPEN_SCHEDULE_ID = 7
TARGETS = [1, 30, 60, 75, 150, 840, 2400, 10080]


def generate_random_tickets(weeks_earlier: int = 0) -> dict[str, list[tuple]]:
    """Generate tickets that are assigned one schedule at creation, start three SLA clocks and occasionally pause."""
    rng = random.Random(5)
    tables = edge_case_calendars() | {
        TICKETS: [],
        ASSIGNMENTS: [],
        HISTORY: [],
        SLA_EVENTS: [],
    }
    tables[SCHEDULES] += build_schedule_rows(
        ALWAYS_OPEN_SCHEDULE_ID, "Plain", 0, [(0, 10080)]
    )
    tables[POLICIES] = [
        (target, metric, "low", target, True, at("2023-01-01"))
        for target in TARGETS
        for metric in (FIRST_REPLY, AGENT_WORK, REQUESTER_WAIT)
    ]
    for ticket_id in range(3000):
        hours = rng.choice([rng.randint(-14, 6), rng.randint(0, 167)])
        since_sunday = timedelta(
            hours=hours, seconds=rng.choice([0, 0, -1, 1, 59, 1800])
        )
        event_time = (
            at("2023-09-10")
            + timedelta(weeks=rng.randrange(21) - weeks_earlier)
            + since_sunday
        )
        tables[TICKETS].append(
            (ticket_id, event_time, None, None, None, None, None, event_time)
        )
        tables[ASSIGNMENTS].append(
            (ticket_id, rng.randint(1, ALWAYS_OPEN_SCHEDULE_ID), event_time, event_time)
        )
        tables[HISTORY].append(
            (ticket_id, "priority", "low", event_time, None, event_time)
        )
        for metric in ("reply_time", AGENT_WORK, REQUESTER_WAIT):
            started_at = event_time + timedelta(seconds=rng.choice([0, 0, 90, 7200]))
            tables[SLA_EVENTS].append(
                (ticket_id, metric, 1, started_at, rng.choice(TARGETS), started_at)
            )
        for status in rng.choices(
            ["open", "pending", "hold", "solved"], k=rng.choice([1, 2, 7])
        ):
            event_time += timedelta(seconds=rng.choice([0, 20, 61, 3600, 86400]))
            tables[HISTORY].append(
                (ticket_id, "status", status, event_time, None, EXTRACT_TIME)
            )
    return tables


@pytest.mark.parametrize(
    "name",
    [
        "sla_breach_times",
        "sla_time_left",
        "sla_due_times_precise",
        "wait_times_multi",
        "resolution_local_hours",
    ],
)
def test_closed_form_results_match_week_by_week_definitions(spark, tmp_path, name):
    source = write_source(tmp_path, generate_random_tickets())
    assert_matches_definition(getattr(api, name)(spark, source), name, source)


@pytest.mark.parametrize("name", ["sla_breach_times", "sla_time_left"])
def test_tickets_with_many_clocks_and_many_short_pauses(spark, tmp_path, name):
    rng = random.Random(6)
    tables = generate_random_tickets() | {ASSIGNMENTS: [], HISTORY: [], SLA_EVENTS: []}
    for ticket_id in range(28):
        event_time = at("2023-09-29 12:00") + timedelta(hours=rng.randrange(36))
        tables[ASSIGNMENTS].append(
            (ticket_id, 1 + ticket_id % ALWAYS_OPEN_SCHEDULE_ID, event_time, event_time)
        )
        tables[HISTORY].append(
            (ticket_id, "priority", "low", event_time, None, event_time)
        )
        for change_index in range(600):
            event_time += timedelta(seconds=rng.choice([0, 3, 3, 3, 20, 61, 400, 3000]))
            tables[HISTORY].append(
                (
                    ticket_id,
                    "status",
                    rng.choice(["open", "pending"]),
                    event_time,
                    None,
                    event_time,
                )
            )
            if change_index % 15 == 0:
                tables[SLA_EVENTS].append(
                    (
                        ticket_id,
                        AGENT_WORK,
                        change_index,
                        event_time,
                        rng.choice(TARGETS),
                        event_time,
                    )
                )
    source = write_source(tmp_path, tables)
    assert_matches_definition(getattr(api, name)(spark, source), name, source)


def test_single_and_multi_modes_agree_on_one_schedule_shifted_by_whole_weeks(
    spark, tmp_path
):
    tables = generate_random_tickets()
    multi_df = api.full_resolution_multi(spark, write_source(tmp_path / "now", tables))
    single_df = api.full_resolution_single(
        spark,
        write_source(tmp_path / "earlier", generate_random_tickets(weeks_earlier=9)),
    )
    _, calendar_col, business_col = multi_df.columns

    # The only difference: a ticket solved in the same second as its assignment has no strictly earlier schedule.
    solved_at = {
        ticket_id: event_time
        for ticket_id, _, value, event_time, *_ in tables[HISTORY]
        if value == "solved"
    }
    solved_at_creation_ids = [
        ticket_id
        for ticket_id, created_at, *_ in tables[TICKETS]
        if solved_at.get(ticket_id) == created_at
    ]
    expected_df = multi_df.withColumn(
        business_col,
        when(~col("ticket_id").isin(solved_at_creation_ids), col(business_col)),
    )
    assert_same_table(
        single_df.where(col(calendar_col).isNotNull()).toArrow(), expected_df.toArrow()
    )


def test_business_time_is_bounded_by_calendar_time_and_equal_when_always_open(
    spark, tmp_path
):
    slices = (
        api.status_schedule_slices(
            spark, write_source(tmp_path, generate_random_tickets())
        )
        .toArrow()
        .to_pandas()
    )
    assert slices.business_minutes.between(0, slices.calendar_minutes).all()
    always_open = slices[slices.schedule_id == ALWAYS_OPEN_SCHEDULE_ID]
    assert len(always_open) and always_open.business_minutes.equals(
        always_open.calendar_minutes
    )


def _write_overlapping_shifts_source(tmp_path) -> str:
    """Write the random tickets with shifts that are duplicated, nested, chained or cross the week boundary."""
    tables = generate_random_tickets()
    tables[SCHEDULES] += [
        *build_schedule_rows(
            1, "West", -5, [(1980, 2460), (2000, 2100), (2400, 3500), (9700, 10080)]
        ),
        *build_schedule_rows(3, "East", 12, [(0, 900), (1080, 1200), (1100, 9100)]),
        *build_schedule_rows(
            ALWAYS_OPEN_SCHEDULE_ID, "Plain", 0, [(0, 10080), (0, 1), (10079, 10080)]
        ),
    ]
    return write_source(tmp_path, tables)


@pytest.mark.parametrize(
    "name", ["ticket_metrics_multi", "wait_times_single", "overlapping_shift_minutes"]
)
def test_summed_overlapping_shifts_match_week_by_week_definitions(
    spark, tmp_path, name
):
    source = _write_overlapping_shifts_source(tmp_path)
    helpdesk = Helpdesk.from_files(spark, source).with_overlaps("sum")
    assert_matches_definition(getattr(api, name)(spark, helpdesk), name, source)


def test_overlapping_shifts_are_rejected_by_default_and_by_deadline_reports(
    spark, tmp_path
):
    helpdesk = Helpdesk.from_files(spark, _write_overlapping_shifts_source(tmp_path))
    merged_df = api.status_schedule_slices(
        spark, helpdesk.with_overlaps("merge").known_before(at("2030-01-01"))
    )
    always_open = merged_df.where(
        col("schedule_id") == ALWAYS_OPEN_SCHEDULE_ID
    ).toArrow()
    assert len(always_open) and always_open["business_minutes"].equals(
        always_open["calendar_minutes"]
    )
    for report, source in (
        (api.wait_times_multi, helpdesk),
        (api.sla_breach_times, helpdesk.with_overlaps("sum")),
    ):
        with pytest.raises(SchemaError, match="overlap"):
            report(spark, source)
