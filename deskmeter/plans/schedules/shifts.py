"""Wait times for schedules with overlapping shifts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskmeter.dates import run_dates
from deskmeter.functions.values import coalesce_zero
from deskmeter.plans.calendars import get_standard_hours
from deskmeter.plans.metrics.waits import build_status_slices
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.vocabulary import UNSOLVED_STATUSES, OverlapRule

_OVERLAP_RULE_BY_MEASURE = {
    "shift_minutes": OverlapRule.SUM,
    "open_minutes": OverlapRule.MERGE,
}


def overlapping_shift_minutes(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Compute unsolved time per ticket and schedule as `calendar_minutes`, `shift_minutes` and `open_minutes`.

    `shift_minutes` sums over all shifts, while `open_minutes` merges overlapping shifts first. The two differ only
    where shifts overlap, and both are 0 for an unknown schedule.
    """
    desk = open_helpdesk(spark, source)
    slices = build_status_slices(desk, run_dates.as_of(as_of))
    slices = slices.where(
        col("status").isin(*UNSOLVED_STATUSES) & col("calendar_minutes").isNotNull()
    )
    for name, rule in _OVERLAP_RULE_BY_MEASURE.items():
        hours = get_standard_hours(desk.with_overlaps(rule))
        slices = hours.measure(
            slices, col("start_minute"), {name: col("calendar_minutes")}
        )
    totals = (
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("calendar_minutes", *_OVERLAP_RULE_BY_MEASURE)
    )
    return slices.groupBy("ticket_id", "schedule_id").agg(*totals)
