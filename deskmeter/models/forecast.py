"""Daily ticket volume forecast: a linear trend per channel, scaled by weekday seasonality shared across channels."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.values import coalesce_zero
from deskmeter.plans.reports.trends import compute_daily_volume
from deskmeter.sources.helpdesk import Source, open_helpdesk

# Daily counts are capped at this many Poisson standard deviations above the initial fit to limit incident spikes.
_INCIDENT_DEVIATIONS = 4

# Channels with fewer days of history are forecast at their mean level, with no trend.
_MIN_TREND_DAYS = 56


def ticket_volume_forecast(
    spark: SparkSession, source: Source, first_day: date | None = None, days: int = 28
) -> DataFrame:
    """Return forecast and actual new tickets per channel for `days` days from `first_day`, fitted on earlier days."""
    first_day = first_day or run_dates.get("forecast_from").date()
    daily_volume = compute_daily_volume(open_helpdesk(spark, source))
    is_past = col("day") < first_day
    last_day = first_day + timedelta(days=days - 1)
    series = (
        daily_volume.where(is_past)
        .groupBy("channel")
        .agg(F.min("day").alias("first_seen"))
        .select("channel", explode(sequence("first_seen", lit(last_day))).alias("day"))
        .join(daily_volume, ["channel", "day"], "left")
        .fillna(0, "ticket_count")
    )
    initial_fit = _fit_series(series, when(is_past, col("ticket_count")))
    outlier_cap = col("fitted") + _INCIDENT_DEVIATIONS * sqrt(col("fitted") + 1)
    return (
        _fit_series(initial_fit, when(is_past, least("ticket_count", outlier_cap)))
        .where(~is_past)
        .select(
            "channel",
            col("day").alias("forecast_date"),
            col("ticket_count").alias("actual_count"),
            col("fitted").alias("forecast_count"),
        )
    )


def _fit_series(series: DataFrame, observed: Column) -> DataFrame:
    """Add `fitted` for every day, fitting on non-null `observed` values. Window partitions hold only daily totals."""
    channel_window = Window.partitionBy("channel")
    epoch_day = unix_date("day")
    deseasonalized = try_divide("observed", "usual")
    linear_fit = (
        regr_intercept(deseasonalized, epoch_day).over(channel_window)
        + regr_slope(deseasonalized, epoch_day).over(channel_window) * epoch_day
    )
    trend = when(
        count(deseasonalized).over(channel_window) >= _MIN_TREND_DAYS, linear_fit
    )
    return (
        series.withColumn("observed", observed)
        .withColumn("usual", avg("observed").over(Window.partitionBy(weekday("day"))))
        .withColumn(
            "fitted",
            greatest(
                coalesce(trend, avg(deseasonalized).over(channel_window))
                * coalesce_zero("usual"),
                lit(0.0),
            ),
        )
    )
