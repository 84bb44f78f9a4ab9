"""Compare the distribution of ticket priorities before and after SLA policy edits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal, month_start
from deskmeter.functions.values import coalesce_none_label
from deskmeter.operators.joins import broadcast_if_small
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import POLICIES


def policy_edit_priorities(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count priority writes in the month of each policy edit up to `as_of`, before the edit and at or after it.

    A sharp change in share suggests that staff choose priorities based on their SLA targets. On a `TicketStore`, the
    join with the policy table prunes the monthly history partitions.
    """
    desk = open_helpdesk(spark, source)
    edited_at = col("edited_at")
    edits = (
        desk[POLICIES]
        .select("sla_policy_id", col("sla_policy_updated_at").alias("edited_at"))
        .where(edited_at <= timestamp_literal(run_dates.as_of(as_of)))
        .distinct()
        .withColumn("month_start", month_start("edited_at"))
    )
    edit_window = Window.partitionBy("sla_policy_id", "edited_at")
    return (
        desk.monthly_history()
        .where(col("field_name") == "priority")
        .join(broadcast_if_small(edits, desk.max_rows(POLICIES)), "month_start")
        .groupBy(
            "sla_policy_id", "edited_at", coalesce_none_label("value").alias("priority")
        )
        .agg(
            count_if(col("updated") < edited_at).alias("writes_before"),
            count_if(col("updated") >= edited_at).alias("writes_after"),
        )
        .withColumns(
            {
                f"share_{period}": try_divide(
                    f"writes_{period}", F.sum(f"writes_{period}").over(edit_window)
                )
                for period in ("before", "after")
            }
        )
    )
