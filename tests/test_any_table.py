"""Test the interval operators on arbitrary tables with composite keys against plain Python. All rows are synthetic."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, unix_timestamp

from deskmeter.functions.values import strict_greatest
from deskmeter.operators.burn_down import burn_down, with_due_time
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.interval_join import intersect_intervals
from deskmeter.operators.sessions import build_pause_sessions
from deskmeter.operators.temporal import as_of_join, join_latest_before, change_entry
from tests.comparison import create_df, collect_rows
from tests.made_up import at

pytestmark = pytest.mark.overlap

KEYS = ["site", "day"]
KEY_TYPES = "site string, day date"
HOT_KEY = ("a", date(2024, 1, 1))
parametrize_layouts = pytest.mark.parametrize(
    "is_split", [False, True], ids=["whole", "split"]
)


def _generate_keys(rng, count):
    """Generate skewed keys: about half are `HOT_KEY`, whose values also occur in other keys, and some contain nulls."""
    candidates = [
        (site, day)
        for site in ("a", "b", "", None)
        for day in (date(2024, 1, 1), date(2024, 1, 2), None)
    ]
    return [rng.choice([HOT_KEY, rng.choice(candidates)]) for _ in range(count)]


def _keys_match(left_row, right_row):
    return left_row[:2] == right_row[:2] and None not in left_row[:2]


def test_hot_key_detection_uses_full_composite_key(spark_at_scale):
    data = [
        (*key, index) for index, key in enumerate(_generate_keys(random.Random(1), 600))
    ]
    data = create_df(spark_at_scale, data, f"{KEY_TYPES}, at long")
    hot_keys = find_hot_keys(data, KEYS, col("at"))
    assert hot_keys.piece_count > 10 and collect_rows(
        data.where(hot_keys.is_hot()).select(KEYS).distinct()
    ) == [HOT_KEY]


@parametrize_layouts
@pytest.mark.parametrize("keep_ties", [False, True])
def test_join_latest_before_matches_reference(
    spark, spark_at_scale, is_split, keep_ties
):
    rng = random.Random(2)
    session = spark_at_scale if is_split else spark
    times = [None, *range(60)]
    left_rows = [
        (*key, rng.choice(times), rng.choice("xy")) for key in _generate_keys(rng, 300)
    ]
    right_rows = [
        (*key, rng.choice(times), rng.choice([None, 1, 2, 3]))
        for key in _generate_keys(rng, 200)
    ]
    expected = []
    for row in set(left_rows):
        candidates = {
            r[2:]
            for r in right_rows
            if _keys_match(row, r) and None not in (row[2], r[2]) and r[2] < row[2]
        }
        latest = max(
            candidates,
            key=lambda candidate: (candidate[0], candidate[1] or 0),
            default=(None, None),
        )
        matches = (
            [candidate for candidate in candidates if candidate[0] == latest[0]]
            if keep_ties and candidates
            else [latest]
        )
        expected += [row + match for match in matches]
    result_df = join_latest_before(
        create_df(session, left_rows, f"{KEY_TYPES}, at long, `odd.name` string"),
        create_df(session, right_rows, f"{KEY_TYPES}, created long, price long"),
        KEYS,
        "at",
        "created",
        keep_ties,
    )
    assert Counter(collect_rows(result_df)) == Counter(expected)


def test_as_of_join_on_composite_key(spark_at_scale):
    rng, start = random.Random(3), at("2024-01-01")
    events = [
        (*key, start + timedelta(seconds=n), n)
        for n, key in enumerate(_generate_keys(rng, 500))
        if None not in key
    ]
    changes = events[::3]
    lookups = [row[:3] for row in events[::2]]
    lookups_df = create_df(spark_at_scale, lookups, f"{KEY_TYPES}, seen timestamp_ntz")
    changes_df = create_df(
        spark_at_scale, changes, f"{KEY_TYPES}, at timestamp_ntz, n long"
    ).withColumn("n", change_entry(col("n")))
    hot_keys = find_hot_keys(lookups_df, KEYS, unix_timestamp("seen") - 3 * 86400)
    expected = [
        (
            *row,
            max(
                (c[3] for c in changes if _keys_match(row, c) and c[2] <= row[2]),
                default=None,
            ),
        )
        for row in lookups
    ]
    assert hot_keys and Counter(
        collect_rows(as_of_join(lookups_df, col("seen"), changes_df, hot_keys))
    ) == Counter(expected)


@parametrize_layouts
@pytest.mark.parametrize("resuming", [None, "go"])
def test_pause_sessions_match_reference(spark, spark_at_scale, is_split, resuming):
    rng = random.Random(4)
    session = spark_at_scale if is_split else spark
    signals = ["go", "stop", "stop", "wait", None]
    rows = [
        (*key, rng.choice([None, *range(90)]), rng.choice(signals))
        for key in _generate_keys(rng, 500)
    ]
    valid_rows = [
        row
        for row in rows
        if None not in row[:3] and (not resuming or row[3] in ("stop", resuming))
    ]
    expected = set()
    for key, timeline in groupby(
        sorted(valid_rows, key=lambda row: (row[:3], row[3] or "")), lambda row: row[:2]
    ):
        runs = [
            (is_paused, next(run)[2])
            for is_paused, run in groupby(timeline, lambda row: row[3] == "stop")
        ]
        ends = [start for _, start in runs[1:]] + [None]
        expected |= {
            (*key, start, end)
            for (is_paused, start), end in zip(runs, ends)
            if is_paused
        }
    signal = col("signal")
    events_df = create_df(session, rows, f"{KEY_TYPES}, at long, signal string")
    result_df = build_pause_sessions(
        events_df,
        KEYS,
        "at",
        signal == "stop",
        signal == resuming if resuming else None,
        ["signal"],
    )
    assert Counter(collect_rows(result_df)) == Counter(expected)


@pytest.mark.parametrize(("is_split", "fan_out"), [(False, 256), (False, 3), (True, 6)])
def test_burn_down_matches_reference(spark, spark_at_scale, is_split, fan_out):
    rng = random.Random(5)
    session = spark_at_scale if is_split else spark
    times = [None, *range(200)]
    ledger = [
        (*key, rng.choice(times), rng.choice([None, *range(-9, 10)]))
        for key in _generate_keys(rng, 600)
    ]
    budgets = [
        (*key, rng.choice(times), rng.choice([None, *range(-3, 70)]))
        for key in _generate_keys(rng, 400)
    ]
    budgets += [("no entries", date(2024, 1, 1), 0, 1), *budgets[:20]]
    expected = []
    for row in set(budgets):
        if None in row:
            expected.append((*row, None, None, None))
            continue
        net_by_time = Counter()
        for entry in ledger:
            if _keys_match(row, entry) and entry[2] is not None and entry[2] >= row[2]:
                net_by_time[entry[2]] += entry[3] or 0
        running_totals = enumerate(
            zip(
                sorted(net_by_time),
                accumulate(net_by_time[time] for time in sorted(net_by_time)),
            )
        )
        crossings = (
            (time, spent - row[3], index)
            for index, (time, spent) in running_totals
            if spent >= row[3]
        )
        expected.append(row + next(crossings, (None, None, len(net_by_time))))
    result_df = burn_down(
        create_df(session, ledger, f"{KEY_TYPES}, at long, amount long"),
        KEYS,
        "at",
        create_df(session, budgets, f"{KEY_TYPES}, since long, budget long"),
        fan_out=fan_out,
    )
    assert Counter(collect_rows(result_df)) == Counter(expected)
    assert any(row[4] and row[6] > 40 for row in expected)


def test_due_time_matches_per_second_simulation(spark):
    rng = random.Random(6)
    base_time = at("2024-03-10 01:59:00.25")
    keys = [(site, date(2024, 1, 1)) for site in "abcdefgh"]
    bounds_by_key = {
        key: sorted(rng.choices(range(120), k=rng.choice([0, 7, 20, 41]))) + [None]
        for key in keys
    }
    pauses = {
        (*key, *bounds[n : n + 2])
        for key, bounds in bounds_by_key.items()
        for n in range(0, len(bounds) - 1, 2)
    }
    countdowns = {
        (*rng.choice(keys), rng.randrange(130), rng.randint(1, 60)) for _ in range(400)
    }

    def to_timestamp(offset):
        return None if offset is None else base_time + timedelta(seconds=offset)

    expected = [(None, None, base_time, 5, None, None)]
    for *key, offset, duration in countdowns:
        key_pauses, due, remaining, seen_pauses = (
            [pause[2:] for pause in pauses if pause[:2] == tuple(key)],
            offset,
            duration,
            set(),
        )
        while remaining and due < 1000:
            active_pauses = {
                (start, end)
                for start, end in key_pauses
                if start <= due < (1000 if end is None else end)
            }
            due, remaining, seen_pauses = (
                due + 1,
                remaining - (not active_pauses),
                seen_pauses | active_pauses,
            )
        expected.append(
            (
                *key,
                to_timestamp(offset),
                duration,
                None if remaining else to_timestamp(due),
                len(seen_pauses),
            )
        )
    result_df = with_due_time(
        create_df(
            spark,
            [row[:4] for row in expected],
            f"{KEY_TYPES}, at timestamp_ntz, length long",
        ),
        create_df(
            spark,
            [(*pause[:2], *map(to_timestamp, pause[2:])) for pause in pauses],
            f"{KEY_TYPES}, pause_time timestamp_ntz, resume_time timestamp_ntz",
        ),
        KEYS,
        "at",
        col("length"),
    )
    assert Counter(collect_rows(result_df)) == Counter(expected)


@parametrize_layouts
@pytest.mark.parametrize(
    "bin_widths", [(), (1, 8, 64)], ids=["one_bin", "three_widths"]
)
def test_intersect_intervals_returns_each_overlapping_pair_once(
    spark, spark_at_scale, is_split, bin_widths
):
    rng = random.Random(7)
    session = spark_at_scale if is_split else spark

    def generate_intervals():
        starts = [
            (key, rng.randrange(-200, 200) / 2) for key in _generate_keys(rng, 250)
        ]
        rows = [
            (*key, start, start + rng.choice([-1, 0, 0.5, 1, 8, 9, 64, 65, 500]))
            for key, start in starts
        ]
        return [*rows, *rows[:15], (*HOT_KEY, None, 5.0), (*HOT_KEY, 5.0, None)]

    left_rows = generate_intervals()
    right_rows = generate_intervals()
    expected = [
        (*left, *right[2:], max(left[2], right[2]), min(left[3], right[3]))
        for left in left_rows
        for right in right_rows
        if _keys_match(left, right)
        and None not in left + right
        and max(left[2], right[2]) < min(left[3], right[3])
    ]
    result_df = intersect_intervals(
        create_df(session, left_rows, f"{KEY_TYPES}, opens double, closes double"),
        create_df(session, right_rows, f"{KEY_TYPES}, start double, end double"),
        KEYS,
        ("opens", "closes"),
        ("start", "end"),
        bin_widths,
    )
    assert Counter(collect_rows(result_df)) == Counter(expected)


def test_timestamp_intervals_and_column_name_conflicts(spark):
    t1, t2, t3 = (at(f"2024-01-01 00:00:00.{digit}") for digit in "123")
    left_df = create_df(
        spark,
        [(1, t1, t3), (1, t1, t2)],
        "key int, start timestamp_ntz, end timestamp_ntz",
    )
    right_df = create_df(
        spark,
        [(1, t2, at("2999-01-01"))],
        "key long, since timestamp_ntz, until timestamp_ntz",
    )
    result_df = intersect_intervals(
        left_df, right_df, ["key"], ("start", "end"), ("since", "until")
    )
    assert collect_rows(result_df.select("overlap_start", "overlap_end")) == [(t2, t3)]
    with pytest.raises(ValueError, match="both sides"):
        intersect_intervals(
            left_df, left_df, ["key"], ("start", "end"), ("start", "end")
        )
    with pytest.raises(ValueError, match="both sides"):
        join_latest_before(left_df, left_df, ["key"], "start", "end")


def test_strict_greatest_propagates_nulls(spark):
    pairs_df = create_df(spark, [(1, 2), (1, None)], "a long, b long")
    assert collect_rows(pairs_df.select(strict_greatest(col("a"), col("b")))) == [
        (2,),
        (None,),
    ]
