"""Collect Spark task input and shuffle metrics from the test session's event log."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

_TASK_END_PATTERN = re.compile(rb'{"Event":"SparkListenerTaskEnd","Stage ID":(\d+)')


@dataclass
class TaskMetrics:
    """Input rows (total and per-task maximum), shuffle bytes written, and shuffle rows read per task by stage."""

    input_rows: int = 0
    most_input_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: dict[int, list[int]] = field(default_factory=dict)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return the Spark config for a single uncompressed event log, excluding large events not needed for metrics."""
    sql_events = (
        "SQLExecutionStart",
        "SQLAdaptiveExecutionUpdate",
        "SQLAdaptiveSQLMetricUpdates",
        "DriverAccumUpdates",
    )
    excluded_events = [
        f"org.apache.spark.sql.execution.ui.SparkListener{name}" for name in sql_events
    ]
    excluded_events += [
        "SparkListenerTaskStart",
        "SparkListenerStageSubmitted",
        "SparkListenerStageCompleted",
    ]
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(excluded_events),
    }


@contextmanager
def measured_work(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Collect task metrics for the jobs run within the block by this thread or by a streaming query it starts."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = TaskMetrics()
    (log_path,) = Path(sc.getConf().get("spark.eventLog.dir")).glob(
        f"{sc.applicationId}*"
    )
    start_offset = log_path.stat().st_size
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        for line in log_file:
            if (
                line.startswith(b'{"Event":"SparkListenerJobStart"')
                and job_tag.encode() in line
            ):
                metrics.shuffled_rows = {
                    stage_id: [] for stage_id in json.loads(line)["Stage IDs"]
                } | metrics.shuffled_rows
            elif (task_end := _TASK_END_PATTERN.match(line)) and (
                stage_id := int(task_end[1])
            ) in metrics.shuffled_rows:
                task_metrics = json.loads(line).get("Task Metrics")
                if task_metrics:
                    metrics.input_rows += task_metrics["Input Metrics"]["Records Read"]
                    metrics.most_input_rows = max(
                        metrics.most_input_rows,
                        task_metrics["Input Metrics"]["Records Read"],
                    )
                    metrics.shuffled_bytes += task_metrics["Shuffle Write Metrics"][
                        "Shuffle Bytes Written"
                    ]
                    metrics.shuffled_rows[stage_id].append(
                        task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                    )
