"""Ticket segmentation using k-means clustering on effort and wait-time metrics."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, log1p

from deskmeter.dates import run_dates
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.joins import broadcast_if_small
from deskmeter.plans.metrics.durations import calendar_column
from deskmeter.plans.metrics.rollup import compute_ticket_activity
from deskmeter.plans.metrics.waits import compute_status_totals
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.vocabulary import WAIT_STATUSES, ScheduleMode
from deskmeter.workspace import materialize

SEGMENT_MEASURES = (
    "replies",
    "reopens",
    "assignee_stations",
    *(calendar_column(f"{wait}_time") for wait in WAIT_STATUSES),
)


def lifecycle_segments(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    num_segments: int = 6,
    num_runs: int = 2,
) -> DataFrame:
    """Cluster on ln(1 + x) of `SEGMENT_MEASURES` and return each ticket's segment and squared distance to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model from `num_runs` seeded runs is used.
    """
    as_of = run_dates.as_of(as_of)
    helpdesk = open_helpdesk(spark, source)
    metrics = compute_status_totals(helpdesk, ScheduleMode.MULTIPLE, as_of).join(
        compute_ticket_activity(helpdesk), "ticket_id", "right"
    )
    log_features = [log1p(coalesce_zero(name)).alias(name) for name in SEGMENT_MEASURES]
    points = materialize(metrics.select("ticket_id", *log_features))
    if points.isEmpty():
        return spark.createDataFrame(
            [],
            "ticket_id long, segment_id long, segment_size long, squared_distance double",
        )
    points = points.withColumn("features", array_to_vector(array(*SEGMENT_MEASURES)))
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=15, tol=1e-2).fit(points)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    assignments = best_model.transform(points).withColumn(
        "segment_id", col("prediction").cast("long")
    )
    centroids = assignments.groupBy("segment_id").agg(
        count("*").alias("segment_size"),
        *(avg(name).alias(f"mean_{name}") for name in SEGMENT_MEASURES),
    )
    squared_distance = sum(
        (col(name) - col(f"mean_{name}")) ** 2 for name in SEGMENT_MEASURES
    )
    return assignments.join(
        broadcast_if_small(centroids, num_segments), "segment_id"
    ).select(
        "ticket_id",
        "segment_id",
        "segment_size",
        squared_distance.alias("squared_distance"),
    )
