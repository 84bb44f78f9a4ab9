"""Daily time series of ticket volume and reply time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    lit,
    sequence,
    sort_array,
    try_divide,
    unix_date,
    weekday,
    when,
)

from deskmeter.functions.times import to_utc_date
from deskmeter.functions.values import coalesce_none_label
from deskmeter.operators.ranking import explode_trailing_days
from deskmeter.plans.events import first_replies, select_tickets
from deskmeter.plans.metrics.durations import business_column, with_durations
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import COMMENTS, TICKETS
from deskmeter.vocabulary import ScheduleMode

_BASELINE_WEEKS = 8


def reply_time_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean first-reply business minutes by creation date, with ticket-weighted 7- and 28-day rolling means."""
    desk = open_helpdesk(spark, source)
    tickets = select_tickets(desk, "created_at").join(
        first_replies(desk, desk[COMMENTS]), "ticket_id", "left"
    )
    minutes = business_column("reply_time")
    created_date = to_utc_date("created_at")
    daily_totals = (
        with_durations(desk, tickets, ScheduleMode.MULTIPLE, "reply_time")
        .groupBy(created_date.alias("created_date"))
        .agg(
            count("*").alias("created"),
            count(minutes).alias("measured"),
            F.sum(minutes).alias("minutes"),
        )
    )

    def rolling_sum(column: str, days: int) -> Column:
        return F.sum(when(col("days_ago") < days, col(column)))

    window_days = {"mean_minutes": 1, "mean_7d": 7, "mean_28d": 28}
    means = [
        try_divide(rolling_sum("minutes", days), rolling_sum("measured", days)).alias(
            name
        )
        for name, days in window_days.items()
    ]
    rolling_stats = (
        explode_trailing_days(daily_totals, "created_date", max(window_days.values()))
        .groupBy("created_date")
        .agg(
            rolling_sum("created", 1).alias("ticket_count"),
            rolling_sum("measured", 1).alias("measured_count"),
            *means
        )
    )
    date_spine = desk[TICKETS].agg(
        sequence(F.min(created_date), F.max(created_date)).alias("days")
    )
    return (
        date_spine.select(explode("days").alias("created_date"))
        .join(rolling_stats, "created_date", "left")
        .fillna(0, ["ticket_count", "measured_count"])
    )


def ticket_surge_days(
    spark: SparkSession, source: Source, factor: float = 2.0, min_tickets: int = 3
) -> DataFrame:
    """Find days when a channel's volume exceeds `factor` times its same-weekday median over the prior eight weeks."""
    daily_volume = compute_daily_volume(open_helpdesk(spark, source))
    lookback_days = 7 * _BASELINE_WEEKS
    weekday_window = Window.partitionBy("channel", weekday("day")).orderBy(
        unix_date("day")
    )
    prior_counts = sort_array(
        collect_list("ticket_count").over(
            weekday_window.rangeBetween(-lookback_days, -1)
        ),
        asc=False,
    )
    # Days without tickets have no row, so pad the end of the descending array with zeros.
    padded_counts = concat(prior_counts, array_repeat(lit(0), _BASELINE_WEEKS))
    median_index = _BASELINE_WEEKS // 2
    first_eligible_date = daily_volume.agg(
        date_add(F.min("day"), lookback_days)
    ).scalar()
    return (
        daily_volume.withColumn(
            "baseline",
            (padded_counts[median_index - 1] + padded_counts[median_index]) / 2,
        )
        .where(col("day") >= first_eligible_date)
        .where(
            (col("ticket_count") >= min_tickets)
            & (col("ticket_count") > factor * col("baseline"))
        )
        .withColumnRenamed("day", "surge_date")
    )


def compute_daily_volume(desk: Helpdesk) -> DataFrame:
    """Return (channel, day, ticket_count) for each channel and UTC day with at least one new ticket."""
    return (
        desk[TICKETS]
        .groupBy(
            coalesce_none_label("channel").alias("channel"),
            to_utc_date("created_at").alias("day"),
        )
        .agg(count("*").alias("ticket_count"))
    )
