"""Tests for task skew, scan volume and shuffle volume."""

import random
import threading
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from deskmeter import api
from deskmeter.jobs.publish import register_tables
from deskmeter.jobs.store_load import count_rows_per_ticket
from deskmeter.operators.burn_down import burn_down
from deskmeter.operators.graph import expected_cost
from deskmeter.operators.hot_keys import HOT_KEY_ROWS_SETTING
from deskmeter.operators.interval_join import intersect_intervals
from deskmeter.operators.joins import BROADCAST_ROWS_SETTING
from deskmeter.plans.sla.clocks import get_clock_targets
from deskmeter.plans.sla.ledger import Ledger
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SLA_EVENTS,
    TICKETS,
    USERS,
)
from deskmeter.sources.stored import KeyedTable
from deskmeter.sources.ticket_store import TicketStore
from deskmeter.streaming.touched import AffectedTickets
from deskmeter.views.live import define_views, pin_as_of
from tests.comparison import assert_matches_definition
from tests.made_up import (
    HOT_TICKET_ID,
    EXTRACT_TIME,
    add_delivery,
    at,
    edge_case_calendars,
    build_schedule_rows,
    write_source,
)
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap

START = at("2023-12-01")
BUSY_AGENT, CUSTOMER = 1, 100
LOOKUP_TABLES = edge_case_calendars() | {
    USERS: [
        *((agent, "agent", None) for agent in range(1, CUSTOMER)),
        (CUSTOMER, "end-user", 1),
    ],
    POLICIES: [
        (1, metric, "low", 5, False, START)
        for metric in ("first_reply_time", "next_reply_time")
    ],
}


def _generate_skewed_conversations(days, turns_per_day):
    """Generate conversations where one ticket and one agent have a third of the turns; other tickets last a day."""
    choice = random.Random(1).choice
    tables = {TICKETS: [], HISTORY: [], COMMENTS: [], ASSIGNMENTS: [], SLA_EVENTS: []}
    seen_tickets = set()
    for turn in range(days * turns_per_day):
        time = START + timedelta(days=turn / turns_per_day)
        day = turn // turns_per_day
        time, replied_at = time.replace(microsecond=0), time.replace(
            microsecond=0
        ) + timedelta(seconds=5)
        ticket = HOT_TICKET_ID if turn % 3 == 0 else 1000 * day + choice(range(2, 100))
        agent = choice(
            [BUSY_AGENT, choice(range(2, CUSTOMER)), choice(range(2, CUSTOMER))]
        )
        if ticket not in seen_tickets:
            seen_tickets.add(ticket)
            tables[TICKETS].append(
                (ticket, time, CUSTOMER, agent, "web", "", None, time)
            )
            tables[ASSIGNMENTS].append((ticket, 1, time, time))
        tables[HISTORY] += [
            (ticket, "status", choice(["open", "solved"]), time, agent, time)
        ]
        tables[HISTORY] += [(ticket, "priority", "low", time, agent, time)]
        tables[COMMENTS] += [(2 * turn, ticket, CUSTOMER, time, True, "", time)]
        tables[COMMENTS] += [
            (2 * turn + 1, ticket, agent, replied_at, True, "", replied_at)
        ]
        if ticket != HOT_TICKET_ID:
            tables[SLA_EVENTS].append((ticket, "reply_time", turn, time, 1, time))
    return tables


def _session_without_broadcast_or_aqe(spark):
    """Create a session where neither broadcast joins nor AQE can mask an unhandled hot key."""
    session = spark.newSession()
    for setting, value in {
        HOT_KEY_ROWS_SETTING: 500,
        BROADCAST_ROWS_SETTING: len(LOOKUP_TABLES[USERS]) - 10,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }.items():
        session.conf.set(setting, value)
    return session


def _assert_no_task_skew(task_metrics):
    large_stages = [
        task_rows
        for task_rows in task_metrics.shuffled_rows.values()
        if sum(task_rows) >= 5000
    ]
    assert large_stages and all(
        max(task_rows) < 0.2 * sum(task_rows) for task_rows in large_stages
    )


@pytest.mark.parametrize(
    "name", ["next_reply_business_minutes", "agent_work_sessions", "stream_wait_times"]
)
def test_hot_key_does_not_skew_tasks(spark, tmp_path, name):
    session = _session_without_broadcast_or_aqe(spark)
    source = write_source(
        tmp_path, LOOKUP_TABLES | _generate_skewed_conversations(1, 9000)
    )
    with measured_work(session) as task_metrics:
        assert_matches_definition(getattr(api, name)(session, source), name, source)
    _assert_no_task_skew(task_metrics)


def test_validation_avoids_skew_from_deleted_hot_ticket_and_user(spark, tmp_path):
    tables = LOOKUP_TABLES | _generate_skewed_conversations(1, 9000)
    tables[TICKETS] = [
        ticket for ticket in tables[TICKETS] if ticket[0] != HOT_TICKET_ID
    ]
    tables[USERS] = [user for user in tables[USERS] if user[0] != CUSTOMER]
    session = _session_without_broadcast_or_aqe(spark)
    source = write_source(tmp_path, tables)
    session.conf.set(BROADCAST_ROWS_SETTING, 0)
    with measured_work(session) as task_metrics:
        assert_matches_definition(
            api.source_validation(session, source), "source_validation", source
        )
    _assert_no_task_skew(task_metrics)


def test_expected_cost_avoids_skew_from_high_in_degree_state(spark):
    # The states form a cycle, and half of all transitions go to state 0, which has no outgoing edges.
    session = _session_without_broadcast_or_aqe(spark)
    num_states = 9000
    states_df = session.range(1, num_states + 1).toDF("source")
    transitions_df = states_df.select(
        "source", explode(array(lit(0), col("source") % num_states + 1)).alias("target")
    )
    with measured_work(session) as task_metrics:
        costs = expected_cost(
            transitions_df.withColumns({"probability": lit(0.5), "cost": lit(8.0)}), 3
        ).collect()
    assert dict(costs) == dict.fromkeys(range(1, num_states + 1), 8 + 4 + 2)
    _assert_no_task_skew(task_metrics)


def _create_skewed_df(session, num_rows):
    """Create a DataFrame with a sequential `at` column in which every third row has key 0."""
    id_col = col("id")
    return session.range(num_rows).select(
        when(id_col % 3 == 0, 0).otherwise(1 + id_col % 1009).alias("key"),
        id_col.alias("at"),
    )


def test_burn_down_on_hot_key_avoids_skew_and_matches_reference(spark):
    session = _session_without_broadcast_or_aqe(spark)
    ledger_df = _create_skewed_df(session, 60_000).withColumn(
        "amount", F.hash("at") % 10
    )
    budgets_df = ledger_df.where("at % 10 = 0").select(
        "key", col("at").alias("since"), (col("at") % 700).alias("budget")
    )
    with measured_work(session) as task_metrics:
        result_rows = burn_down(
            ledger_df, ["key"], "at", budgets_df, fan_out=32
        ).collect()
    _assert_no_task_skew(task_metrics)
    amounts = ledger_df.where("key = 0").toArrow().sort_by("at")["amount"].to_numpy()
    for row in (row for row in result_rows if row.key == 0):
        exhausted_indices = np.flatnonzero(
            amounts[row.since // 3 :].cumsum() >= row.budget
        )
        assert row.exhausted_at == (
            row.since + 3 * exhausted_indices[0] if len(exhausted_indices) else None
        )


def test_interval_join_avoids_skew_when_one_interval_spans_entire_hot_key(spark):
    session = _session_without_broadcast_or_aqe(spark)
    df = _create_skewed_df(session, 30_000)
    start = col("at")
    left_df = df.withColumn("until", when(start == 0, 10**9).otherwise(start + 7))
    right_df = df.select("key", start.alias("start"), (start + 4).alias("end"))
    with measured_work(session) as task_metrics:
        pairs = intersect_intervals(
            left_df, right_df, ["key"], ("at", "until"), ("start", "end")
        ).toArrow()
    _assert_no_task_skew(task_metrics)
    # Short hot-key intervals have four matches each, except the last two. Other intervals match only their counterpart.
    assert len(pairs) == 10_000 + (4 * 9_999 - 3) + 20_000


def test_bucketed_scan_splits_hot_ticket_across_tasks(spark, tmp_path):
    session = _session_without_broadcast_or_aqe(spark)
    source = write_source(
        tmp_path, LOOKUP_TABLES | _generate_skewed_conversations(1, 9000)
    )
    session.conf.set(BROADCAST_ROWS_SETTING, 1000)
    store = TicketStore(session, "busy_store", str(tmp_path), buckets=8)
    store.load(source)
    store.link_other_tables(source)
    helpdesk = store.helpdesk()
    metrics_df = api.ticket_metrics_multi(session, helpdesk)
    counts_df = count_rows_per_ticket(helpdesk)
    with measured_work(session) as task_metrics:
        assert_matches_definition(metrics_df, "ticket_metrics_multi", source)
        assert_matches_definition(counts_df, "ticket_store_load", source)
    # The hot ticket has 6,000 history rows and 6,000 comments.
    assert task_metrics.most_input_rows < 4000


def test_live_views_avoid_skew_from_hot_ticket(spark, tmp_path):
    session = _session_without_broadcast_or_aqe(spark)
    source = write_source(
        tmp_path, LOOKUP_TABLES | _generate_skewed_conversations(3, 3000)
    )
    define_views(session, register_tables(session, source), "live_busy")
    pin_as_of(session, EXTRACT_TIME)
    # Views rely on Spark's auto-broadcast threshold. Set it so that only schedules and policies are broadcast.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 4096)
    with measured_work(session) as task_metrics:
        assert_matches_definition(
            session.table("live_busy.wait_times"), "wait_times_multi", source
        )
        assert_matches_definition(
            session.table("live_busy.sla_metric_by_ticket"),
            "sla_metric_by_ticket",
            source,
        )
    _assert_no_task_skew(task_metrics)


# At 360 turns a day the hot ticket's updates are twelve minutes apart. At 720 they form one continuous update storm.
@pytest.mark.parametrize(
    ("name", "turns_per_day"),
    [
        *((name, 360) for name in api.__all__ if name.startswith("stream_")),
        ("stream_update_storms", 720),
    ],
)
def test_small_batch_input_rows_do_not_grow_with_history(
    spark, tmp_path, name, turns_per_day
):
    late_time = START + timedelta(hours=12, seconds=1)
    input_rows_by_days = {}
    batch = {
        HISTORY: [
            (ticket, field, "hold", late_time, 2, late_time)
            for ticket in range(1, 5)
            for field in ("status", "priority")
        ],
        COMMENTS: [(-1, 2, BUSY_AGENT, late_time, True, "", late_time)],
        SLA_EVENTS: [(HOT_TICKET_ID, "reply_time", 1, late_time, 1, late_time)],
    }
    for days in (30, 60):
        base_dir = tmp_path / str(days)
        getattr(api, name)(
            spark,
            add_delivery(
                base_dir,
                LOOKUP_TABLES | _generate_skewed_conversations(days, turns_per_day),
            ),
            str(base_dir),
        )
        with measured_work(spark) as task_metrics:
            result_df = getattr(api, name)(
                spark, add_delivery(base_dir, batch), str(base_dir)
            )
        input_rows_by_days[days] = task_metrics.input_rows
    assert 0 < input_rows_by_days[60] < 1.15 * input_rows_by_days[30]
    assert_matches_definition(result_df, name, str(base_dir))


@pytest.mark.parametrize(
    "recent", [0, 3000], ids=["scattered", "scattered_beside_many_recent"]
)
def test_sparse_ticket_lookup_input_rows_do_not_grow_with_table_size(
    spark, tmp_path, recent
):
    input_rows_by_size = {}
    for size in (1_500_000, 3_000_000):
        table = KeyedTable(
            spark, str(tmp_path / str(size)), ["ticket_id"], sorted_by="ticket_id"
        )
        table.replace(spark.range(size).toDF("ticket_id"))
        ids_df = (
            spark.range(recent, size, size // 500)
            .union(spark.range(recent))
            .toDF("ticket_id")
        )
        with measured_work(spark) as task_metrics:
            assert sorted(
                AffectedTickets.of(ids_df).rows_in(table).collect()
            ) == sorted(ids_df.collect())
        input_rows_by_size[size] = task_metrics.input_rows
    assert (
        input_rows_by_size[3_000_000] < 1.15 * input_rows_by_size[1_500_000] < 500_000
    )


@pytest.mark.parametrize(
    "resumed", [[], [("open", at("2024-02-01"))]], ids=["open_pause", "ended_pause"]
)
def test_year_long_pause_on_four_hour_schedule_expands_to_few_week_rows(
    spark, tmp_path, resumed
):
    start = at("2023-01-02 08:00")
    statuses = [("open", start), ("pending", start + timedelta(hours=7)), *resumed]
    tables = edge_case_calendars() | {
        SCHEDULES: build_schedule_rows(1, "West", -5, [(1980, 2220)])
        + build_schedule_rows(2, "East", 12, [(0, 10080)]),
        POLICIES: [(1, "agent_work_time", "low", 300, True, start)],
        HISTORY: [(ticket, "priority", "low", start, 1, start) for ticket in (1, 2)]
        + [
            (ticket, "status", status, time, 1, time)
            for ticket in (1, 2)
            for status, time in statuses
        ],
        ASSIGNMENTS: [(ticket, ticket, start, start) for ticket in (1, 2)],
        SLA_EVENTS: [
            (ticket, "agent_work_time", 1, start, 1, start) for ticket in (1, 2)
        ],
    }
    source = write_source(tmp_path, tables)
    assert_matches_definition(
        api.sla_breach_times(spark, source), "sla_breach_times", source
    )
    helpdesk = Helpdesk.from_files(spark, source)
    ledger = Ledger.of(helpdesk, get_clock_targets(helpdesk), EXTRACT_TIME)
    assert (
        ledger.clocks.agg(F.max(col("last_week") - col("first_week"))).first()[0] > 2000
    )
    assert ledger.weeks_and_runs(ledger.clocks).count() <= 20


@pytest.mark.parametrize(
    ("name", "scans"), [("ticket_metrics_multi", 2), ("ticket_metrics_single", 3)]
)
def test_history_scan_count_and_cached_statistics(spark, awkward, name, scans):
    getattr(api, name)(spark, awkward)
    with measured_work(spark) as task_metrics:
        plan = (
            getattr(api, name)(spark, awkward)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
    assert (
        sum("Relation" in line and "field_name" in line for line in plan.splitlines())
        == scans
    )
    assert not task_metrics.input_rows


def test_live_views_emit_one_ledger_entry_per_unpaused_clock(spark, tmp_path):
    session = spark.newSession()
    source = write_source(
        tmp_path, LOOKUP_TABLES | _generate_skewed_conversations(1, 90)
    )
    define_views(session, register_tables(session, source), "live_steady")
    pin_as_of(session, EXTRACT_TIME)
    assert session.table("live_steady.clock_ledger").count() == 60


def test_metrics_stream_first_batch_has_bounded_shuffle_volume(spark, tmp_path):
    tables = _generate_skewed_conversations(1, 9000)
    session = _session_without_broadcast_or_aqe(spark)
    source = write_source(tmp_path, LOOKUP_TABLES | tables | {COMMENTS: []})
    session.conf.set("spark.deskmeter.taskRows", 1000)
    with measured_work(session) as task_metrics:
        metrics_df = api.stream_ticket_metrics(session, source, str(tmp_path))
    assert_matches_definition(metrics_df, "stream_ticket_metrics", source)
    _assert_no_task_skew(task_metrics)
    assert _total_shuffled_rows(task_metrics) < 2 * len(tables[HISTORY])


def _total_shuffled_rows(task_metrics):
    return sum(map(sum, task_metrics.shuffled_rows.values()))


def test_larger_history_increases_task_count_not_task_size(spark, tmp_path):
    session = _session_without_broadcast_or_aqe(spark)
    source = write_source(tmp_path, _generate_skewed_conversations(3, 3000))
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.deskmeter.taskRows", 500)
    with measured_work(session) as task_metrics:
        assert_matches_definition(
            api.field_validity_intervals(session, source),
            "field_validity_intervals",
            source,
        )
    assert (
        max(
            row_count
            for task_rows in task_metrics.shuffled_rows.values()
            for row_count in task_rows
        )
        < 1200
    )


def test_staffing_does_not_shuffle_status_updates(spark, tmp_path):
    tables = LOOKUP_TABLES | _generate_skewed_conversations(1, 90)
    tables[HISTORY] += [
        (ticket, "status", "solved", START, 1, START) for ticket in range(5000)
    ]
    with measured_work(spark) as task_metrics:
        staffing_rows = api.staffing_needs(
            spark, write_source(tmp_path, tables)
        ).collect()
    assert sum(slot.request_count for slot in staffing_rows) == 60
    assert _total_shuffled_rows(task_metrics) < 5000


def test_independent_outputs_are_built_concurrently(spark, awkward, tmp_path):
    helpdesk = Helpdesk.from_files(spark, awkward)
    barrier = threading.Barrier(3, timeout=300)

    # The duration, wait time and target builds each start by checking the size of a lookup table.
    def wait_and_interrupt(*_):
        barrier.wait()
        raise InterruptedError

    helpdesk.max_rows = wait_and_interrupt
    with pytest.raises(InterruptedError):
        api.publish_all_metrics(spark, helpdesk, "at_once", store=str(tmp_path))
    assert not spark.newSession().catalog.listTables("at_once")


def test_interval_join_shuffles_non_hot_keys_once(spark):
    session = _session_without_broadcast_or_aqe(spark)
    left_df = session.range(6000).selectExpr(
        "id % 1000 AS key", "id AS at", "id + 7 AS until"
    )
    right_df = left_df.toDF("key", "start", "end")
    with measured_work(session) as task_metrics:
        pairs = intersect_intervals(
            left_df, right_df, ["key"], ("at", "until"), ("start", "end")
        ).toArrow()
    assert sorted(pairs["overlap_start"].to_pylist()) == list(range(6000))
    assert _total_shuffled_rows(task_metrics) < 4 * 6000
