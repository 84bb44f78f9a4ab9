"""Sessionize timeline events into the intervals during which a clock is paused."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from deskmeter.functions.values import all_not_null
from deskmeter.operators.hot_keys import HotKeys
from deskmeter.operators.timeline import Timeline, following, previous


def build_pause_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_paused: Column,
    is_resumed: Column | None = None,
    ties: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the distinct pauses per key as (keys, `pause_time`, `resume_time`). Open pauses have a null `resume_time`.

    A pause starts at a row matching `is_paused` and ends at the next row that does not; if `is_resumed` is given, that
    row must also match it. Null conditions count as false. Rows are ordered by `time_col`, then by the tie-breaker
    columns in `ties` (nulls first), then with paused rows last. Zero-length pauses are kept. Rows with a null key or
    time are ignored, and duplicate rows have no effect.
    """
    is_paused = is_paused.eqNullSafe(True)
    relevant_events = events.where(
        all_not_null(*keys, time_col)
        & (lit(True) if is_resumed is None else is_paused | is_resumed)
    )
    flagged_events = relevant_events.select(
        *keys, time_col, *ties, is_paused.alias("_paused")
    )
    timeline = Timeline.of_any(flagged_events, keys, [time_col, *ties, "_paused"], hot)
    return build_sessions_by_rule(timeline, "_rule", {"paused": col("_paused")}).drop(
        "_rule"
    )


def build_sessions_by_rule(
    timeline: Timeline, label_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Build pause sessions for several non-null conditions in one pass, with each rule's name in `label_col`."""
    event_time = col(timeline.order[0])
    scans, sessions = {}, []
    for i, (name, is_paused) in enumerate(rules.items()):
        was_paused_col = f"_was_paused_{i}"
        resume_col = f"_resumes_{i}"
        scans |= {
            was_paused_col: previous(is_paused),
            resume_col: following(when(~is_paused, event_time)),
        }
        is_session_start = (is_paused & ~col(was_paused_col).eqNullSafe(True)).alias(
            "_begins"
        )
        sessions.append(
            struct(
                lit(name).alias(label_col),
                is_session_start,
                col(resume_col).alias("resume_time"),
            )
        )
    return (
        timeline.scan(**scans)
        .rows()
        .select(
            *timeline.keys, event_time.alias("pause_time"), inline(array(*sessions))
        )
        .where("_begins")
        .select(*timeline.keys, label_col, "pause_time", "resume_time")
        .distinct()
    )
