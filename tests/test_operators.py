"""Compare the operators with brute-force reference implementations in plain Python."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from deskmeter.functions.times import (
    MINUTES_PER_WEEK,
    WEEK,
    minute_of_week,
    rounded_minutes,
    truncate,
    elapsed_units,
)
from deskmeter.functions.values import strict_least
from deskmeter.operators.graph import connected_components, find_roots
from deskmeter.operators.hot_keys import HotKeys, find_hot_keys
from deskmeter.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    broadcast_if_small,
    salted_join,
)
from deskmeter.operators.timeline import (
    Timeline,
    following,
    latest,
    max_before,
    overall_max,
    previous,
    running_max,
    running_sum,
)
from deskmeter.operators.weekly_hours import WeeklyHours, build_coverage_intervals
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import EVENT_TIME_COLUMNS
from tests.comparison import create_df, collect_rows
from tests.made_up import HOT_TICKET_ID, at

pytestmark = pytest.mark.overlap


@pytest.mark.parametrize(
    "hot", [HotKeys("key"), HotKeys("key", (1, 2), (3.0, 4.0, 4.0, 20.0, 21.0, 500.0))]
)
def test_scans_match_with_and_without_hot_key_splitting(spark, hot):
    rng = random.Random(1)
    series = {
        key: [rng.choice([None, None, None, *range(-2, 3)]) for _ in range(40)]
        for key in (1, 3)
    }
    series[2] = [7, *[None] * 38, 8]
    expected = []
    for key, values in series.items():
        for index, value in enumerate(values):
            frames = values[:index], values[: index + 1], values[index + 1 :], values
            before, through_current, after, all_values = (
                [v for v in frame if v is not None] or [None] for frame in frames
            )
            total = sum(v or 0 for v in through_current)
            maxima = max(through_current), max(before), max(all_values)
            expected.append(
                (
                    key,
                    index,
                    value,
                    through_current[-1],
                    before[-1],
                    after[0],
                    total,
                    *maxima,
                )
            )

    df = create_df(
        spark, [row[:3] for row in expected], "key long, position long, value long"
    )
    scans = (
        latest,
        previous,
        following,
        running_sum,
        running_max,
        max_before,
        overall_max,
    )
    timeline = Timeline.of(df, ["key"], ["position"], hot, col("position"))
    scanned = timeline.scan(**{scan.__name__: scan(col("value")) for scan in scans})
    assert sorted(collect_rows(scanned.rows())) == sorted(expected)


def test_hot_key_burst_is_spread_across_partitions(spark):
    is_hot = col("id") % 3 == 0
    position = when(col("id") == 0, -(10**9)).otherwise(col("id"))
    df = spark.range(600_000).select(
        when(is_hot, 0).otherwise(col("id")).alias("key"), position.alias("at")
    )
    hot_keys = find_hot_keys(df, "key", col("at"))
    assert hot_keys.values == (0,) and not hot_keys.has_crowded_position

    numbered_df = (
        Timeline.of(df, ["key"], ["at"], hot_keys, col("at"))
        .scan(number=running_sum(lit(1)))
        .rows()
    )
    partition_stats_df = (
        numbered_df.where("key = 0")
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("number"))
    )
    _, partition_sizes, max_row_numbers = zip(*collect_rows(partition_stats_df))
    assert sum(partition_sizes) == max(max_row_numbers) == 200_000
    assert max(partition_sizes) < 200_000 / 2


def test_large_evenly_distributed_keys_are_not_hot(spark_at_scale):
    df = spark_at_scale.range(20_000).select((col("id") % 100).alias("key"), "id")
    assert not find_hot_keys(df, "key", col("id"))


def test_detects_hot_ticket_in_edge_case_dataset(spark_at_scale, awkward):
    helpdesk = Helpdesk.from_files(spark_at_scale, awkward)
    assert all(
        helpdesk.busy_tickets(table).values == (HOT_TICKET_ID,)
        for table in EVENT_TIME_COLUMNS
    )


def test_detects_heavily_duplicated_positions(spark):
    df = spark.range(600_000).select((col("id") % 3).alias("key"), lit(5).alias("at"))
    assert find_hot_keys(df, "key", col("at")).has_crowded_position


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark, [(number % 4, number) for number in range(50)], "key long, number long"
    )
    lookup_df = create_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (9, "d")], "key long, label string"
    )
    salted_df = salted_join(
        df, lookup_df, ["key"], HotKeys("key", (0, 2), (1.0, 2.0, 3.0)), how
    )
    assert sorted(collect_rows(salted_df)) == sorted(
        collect_rows(df.join(lookup_df, "key", how))
    )


def test_large_lookup_is_not_broadcast(spark):
    lookup_df = spark.range(3)
    assert broadcast_if_small(lookup_df, DEFAULT_BROADCAST_ROWS + 1) is lookup_df
    assert broadcast_if_small(lookup_df, DEFAULT_BROADCAST_ROWS) is not lookup_df


def test_weekly_hours_match_brute_force_minute_count(spark):
    week_minutes = 20
    schedules = {
        1: [(3, 6), (6, 8), (15, 17)],
        2: [(0, 20)],
        3: [(0, 0), (20, 20)],
        4: [(18, 20)],
    }
    expected = []
    for schedule_id in (*schedules, 99):
        recurring_intervals = [
            (a + k * week_minutes, b + k * week_minutes)
            for a, b in schedules.get(schedule_id, [])
            for k in range(5)
        ]
        for start in range(week_minutes + 1):
            for length in range(50):
                intersects = any(
                    a <= start + length and b >= start for a, b in recurring_intervals
                )
                minutes = sum(
                    a <= minute < b
                    for a, b in recurring_intervals
                    for minute in range(start, start + length)
                )
                expected.append(
                    (schedule_id, start, length, minutes if intersects else None)
                )

    intervals = [
        (schedule_id, *interval)
        for schedule_id, rows in schedules.items()
        for interval in rows
    ]
    hours = WeeklyHours.of(
        create_df(spark, intervals, "schedule_id long, opens long, closes long"),
        week_minutes,
        len(intervals),
    )
    spans_df = create_df(
        spark,
        [row[:3] for row in expected],
        "schedule_id long, start long, length long",
    )
    assert (
        sorted(
            collect_rows(hours.measure(spans_df, col("start"), {"open": col("length")}))
        )
        == expected
    )


def test_coverage_intervals_count_each_minute_once_per_overlapping_shift(spark):
    week_minutes, rng = 12, random.Random(3)
    shifts = [
        (n % 30, *sorted(rng.choices(range(week_minutes + 1), k=2))) for n in range(80)
    ] + [(30, 5, 5), (30, 5, 5)]
    expected = []
    for schedule_id in range(31):
        recurring_shifts = [
            (a + k * week_minutes, b + k * week_minutes)
            for shift_schedule_id, a, b in shifts
            if shift_schedule_id == schedule_id
            for k in range(5)
        ]
        for start in range(week_minutes + 1):
            for end in range(start, start + 30):
                overlaps = [
                    min(b, end) - max(a, start)
                    for a, b in recurring_shifts
                    if a <= end and b >= start
                ]
                expected.append(
                    (
                        schedule_id,
                        start,
                        end - start,
                        sum(overlaps) if overlaps else None,
                    )
                )

    coverage_df = build_coverage_intervals(
        create_df(spark, shifts, "schedule_id long, opens long, closes long")
    )
    hours = WeeklyHours.of(coverage_df, week_minutes, 2 * len(shifts))
    spans_df = create_df(
        spark,
        [row[:3] for row in expected],
        "schedule_id long, start long, length long",
    )
    assert (
        sorted(
            collect_rows(hours.measure(spans_df, col("start"), {"open": col("length")}))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("start", "seconds", "expected"),
    [
        ("2024-01-07 00:00:00", 29, (at("2024-01-07"), 0, 0, 0)),
        ("2024-01-06 23:59:30", 150, (at("2023-12-31"), MINUTES_PER_WEEK, 3, 2)),
        ("2024-01-08 00:00:29", -119, (at("2024-01-07"), 1440, 0, -1)),
        ("2023-03-12 02:30:00", 3600, (at("2023-03-12"), 150, 60, 60)),
        ("1969-12-31 00:00:00", 60, (at("1969-12-28"), 4320, 1, 1)),
    ],
)
def test_time_arithmetic_uses_sunday_weeks_and_ignores_session_time_zone(
    spark, start, seconds, expected
):
    span_df = create_df(
        spark,
        [(at(start), at(start) + timedelta(seconds=seconds))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    result_df = span_df.select(
        truncate("a", WEEK),
        minute_of_week("a"),
        rounded_minutes("a", "b"),
        elapsed_units("a", "b", 60),
    )
    assert collect_rows(result_df) == [expected]


def test_null_end_time_returns_null_duration(spark):
    span_df = create_df(
        spark, [(datetime(2024, 1, 1), None)], "a timestamp_ntz, b timestamp_ntz"
    )
    assert collect_rows(
        span_df.select(rounded_minutes("a", "b"), strict_least(col("a"), col("b")))
    ) == [(None, None)]


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(1000, 1000), (1001, 1002), (1002, 1001), (1003, 1002)]
    roots_df = find_roots(create_df(spark, chain + cycles, "node long, parent long"))
    assert sorted(collect_rows(roots_df)) == [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]


def test_connected_components_labels_shuffled_paths_by_min_node(spark):
    nodes = random.Random(2).sample(range(60), 60)
    paths = [nodes[:45], nodes[45:59], nodes[59:]]
    edges_df = create_df(
        spark,
        [pair for path in paths for pair in zip(path, path[1:])],
        "source long, target long",
    )
    components_df = connected_components(spark.range(60).toDF("node"), edges_df)
    assert dict(collect_rows(components_df.select("node", "component"))) == {
        node: min(path) for path in paths for node in path
    }
