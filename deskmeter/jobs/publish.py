"""Jobs that build and write the metric tables and publish them as persistent views in a catalog schema."""

import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
    xxhash64,
)

from deskmeter import __version__
from deskmeter.dates import run_dates
from deskmeter.plans.calendars import validate_schedules
from deskmeter.plans.metrics.durations import (
    DURATION_EVENTS,
    first_resolution,
    full_resolution,
    reply_time,
)
from deskmeter.plans.metrics.rollup import (
    assemble_metrics,
    select_duration_table,
    compute_activity_with_durations,
)
from deskmeter.plans.metrics.waits import select_wait_times, compute_status_totals
from deskmeter.plans.sla.breaches import compute_response_time_targets
from deskmeter.plans.sla.clocks import get_clock_targets
from deskmeter.sources.catalog import DEFAULT_SCHEMA, create_schema, publish_folder
from deskmeter.sources.helpdesk import (
    Helpdesk,
    Source,
    is_folder,
    open_helpdesk,
    table_path,
)
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    DAYLIGHT,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SCHEMAS,
    SLA_EVENTS,
    TICKETS,
    USERS,
    ZONES,
)
from deskmeter.sources.stored import StagedWrite, KeyedTable
from deskmeter.vocabulary import ScheduleMode
from deskmeter.workspace import resolve_hadoop_path, get_checkpoint_dir

_CALENDAR_TABLES = (ASSIGNMENTS, SCHEDULES)

# Maps each output to its upstream outputs and source tables. Keys are in topological order.
_DEPENDENCIES = {
    "reply_time": (TICKETS, COMMENTS, USERS, *_CALENDAR_TABLES),
    "first_resolution_time": (TICKETS, HISTORY, *_CALENDAR_TABLES),
    "full_resolution_time": (TICKETS, HISTORY, *_CALENDAR_TABLES),
    "wait_times": (TICKETS, HISTORY, *_CALENDAR_TABLES),
    "ticket_metrics": (*DURATION_EVENTS, "wait_times"),
    "sla_metric_by_ticket": (SLA_EVENTS, HISTORY, POLICIES),
    "sla_response_time_targets": (
        "sla_metric_by_ticket",
        *_CALENDAR_TABLES,
        ZONES,
        DAYLIGHT,
    ),
}
FINAL_OUTPUTS = ("ticket_metrics", "sla_response_time_targets")

# Intermediate tables mapped to the output that consumes them, and the commit order of all tables.
_INTERMEDIATE_CONSUMERS = {
    "measured_activity": "ticket_metrics",
    "status_totals": "wait_times",
}
_BUILD_ORDER = tuple(
    dict.fromkeys(
        ["measured_activity", *DURATION_EVENTS, "status_totals", *_DEPENDENCIES]
    )
)


def publish_all_metrics(
    spark: SparkSession,
    source: Source,
    schema: str = DEFAULT_SCHEMA,
    mode: ScheduleMode = ScheduleMode.MULTIPLE,
    as_of: datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write all seven outputs in dependency order, publish them as views in `schema`, and return row and ticket counts.

    A run is identified by its source, `mode` and `as_of`. Rerunning with the same inputs resumes the run and builds
    only the unfinished tables. Each view is swapped only after its table is fully written.
    """
    helpdesk = open_helpdesk(spark, source)
    required = _resolve_dependencies(FINAL_OUTPUTS)
    tables = _validate_source_tables(helpdesk, required)
    mode = ScheduleMode(mode)
    as_of = run_dates.as_of(as_of)
    fingerprint = f"{_compute_source_checksum(spark, source, tables)} {as_of.isoformat()} {__version__}"
    run_id = (
        f"{as_of:%Y%m%d}-{mode}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:16]}"
    )
    views = _PublishRun(
        spark, helpdesk, required, schema, mode, as_of, store, run_id
    ).publish()

    labelled_dfs = (
        df.select(lit(name).alias("table_name"), "ticket_id")
        for name, df in views.items()
    )
    counts_df = (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("ticket_id").alias("ticket_count"),
        )
    )
    table_names_df = spark.range(1).select(
        explode(lit(list(views))).alias("table_name")
    )
    return table_names_df.join(counts_df, "table_name", "left").fillna(0)


def warehouse_views(
    spark: SparkSession,
    source: str,
    schema: str = "helpdesk_views",
    outputs: Sequence[str] = FINAL_OUTPUTS,
    mode: ScheduleMode = ScheduleMode.MULTIPLE,
    as_of: datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """Publish `outputs` and their upstream outputs as views in `schema`, and return a profile of each column.

    `source` is the catalog schema holding the source tables. If it contains a slash, it is treated as a folder and
    registered as a schema first. Metrics are computed up to `as_of`, which defaults to the run time. A later run
    replaces only the views it publishes.
    """
    source_schema = register_tables(spark, source) if "/" in str(source) else source
    helpdesk = Helpdesk.from_catalog(spark, source_schema)
    required = _resolve_dependencies(outputs)
    _validate_source_tables(helpdesk, required)
    mode = ScheduleMode(mode)
    as_of = run_dates.get("views_as_of", as_of)
    run_id = f"{as_of:%Y%m%d}-{mode}-{uuid.uuid4().hex}"
    views = _PublishRun(
        spark, helpdesk, required, schema, mode, as_of, store, run_id
    ).publish()
    return reduce(
        DataFrame.union, (_profile_columns(name, df) for name, df in views.items())
    )


def register_tables(spark: SparkSession, folder: str, schema: str | None = None) -> str:
    """Register a folder's Parquet tables in a catalog schema, whose default name is derived from the folder path."""
    schema = (
        schema or f"helpdesk_{hashlib.sha256(str(folder).encode()).hexdigest()[:12]}"
    )
    create_schema(spark, schema)
    for table in SCHEMAS:
        fs, path = resolve_hadoop_path(spark, table_path(str(folder), table))
        if fs.exists(path):
            publish_folder(spark, schema, table, fs.makeQualified(path).toString())
    return schema


@dataclass
class _PublishRun:
    """A single publish run, which writes the outputs listed in `needed` to a run-specific folder.

    Independent tables are written concurrently so that straggler tasks do not leave cores idle.
    Tables are then committed and published sequentially, in dependency order.
    """

    spark: SparkSession
    desk: Helpdesk
    needed: set[str]
    schema: str
    mode: ScheduleMode
    as_of: datetime
    store: str | None
    run: str
    _drafts: dict[str, Future[StagedWrite]] = field(default_factory=dict)

    def publish(self) -> dict[str, DataFrame]:
        """Build the tables this run has not committed yet and return the published views."""
        create_schema(self.spark, self.schema, self._location)
        steps = [
            name
            for name in _BUILD_ORDER
            if _INTERMEDIATE_CONSUMERS.get(name, name) in self.needed
        ]
        missing = [name for name in steps if not self._table(name).exists]
        views = {}
        if missing:
            self._find_busy_tickets()
        with ThreadPoolExecutor(len(steps)) as pool:
            for name in missing:
                write = inheritable_thread_target(self.spark)(self._write)
                self._drafts[name] = pool.submit(copy_context().run, write, name)
            for name in steps:
                table = self._table(name)
                if name in missing:
                    table.adopt(self._drafts[name].result())
                if name in _DEPENDENCIES:
                    views[name] = publish_folder(
                        self.spark, self.schema, name, table.base_folder()
                    )
        return views

    @cached_property
    def _location(self) -> str:
        return f"{self.store or get_checkpoint_dir(self.spark) + '/published'}/{self.schema}"

    def _find_busy_tickets(self) -> None:
        """Sample the history for hot keys once for all steps. Steps that read only a smaller table use its hot keys."""
        smaller_tables = [
            table for table in (ASSIGNMENTS, SLA_EVENTS) if table in self.needed
        ]
        for table in smaller_tables:
            self.desk.busy_tickets(table)
        if HISTORY in self.needed:
            self.desk.busy_tickets(HISTORY, *smaller_tables)

    def _table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self._location}/{self.run}/{name}")

    def _rows(self, name: str) -> DataFrame:
        """Return the output of an upstream step, blocking until it has been written."""
        return (
            self._drafts[name].result().rows
            if name in self._drafts
            else self._table(name).read()
        )

    def _write(self, name: str) -> StagedWrite:
        for dependency in _DEPENDENCIES.keys() & _DEPENDENCIES.get(name, ()):
            self._rows(dependency)
        return self._table(name).draft(self._build(name))

    def _build(self, name: str) -> DataFrame:
        helpdesk = self.desk
        mode = self.mode
        as_of = self.as_of
        match name:
            case "measured_activity":
                return compute_activity_with_durations(helpdesk, mode)
            case "status_totals":
                return compute_status_totals(helpdesk, mode, as_of)
            case "wait_times":
                return select_wait_times(self._rows("status_totals"))
            case "ticket_metrics":
                return assemble_metrics(
                    self._rows("measured_activity"), self._rows("status_totals")
                )
            case "sla_metric_by_ticket":
                return get_clock_targets(helpdesk)
            case "sla_response_time_targets":
                return compute_response_time_targets(
                    helpdesk, self._rows("sla_metric_by_ticket"), as_of
                )
        if "ticket_metrics" in self.needed:
            return select_duration_table(self._rows("measured_activity"), mode, name)
        return dict(
            zip(DURATION_EVENTS, (reply_time, first_resolution, full_resolution))
        )[name](helpdesk, mode)


def _resolve_dependencies(outputs: Sequence[str]) -> set[str]:
    """Return `outputs` and their transitive dependencies, including source tables."""
    required = set(outputs)
    if not required or required - _DEPENDENCIES.keys():
        raise ValueError(f"outputs must be some of {list(_DEPENDENCIES)}")
    for name in reversed(_DEPENDENCIES):
        if name in required:
            required.update(_DEPENDENCIES[name])
    return required


def _validate_source_tables(helpdesk: Helpdesk, required: set[str]) -> list[str]:
    tables = [table for table in SCHEMAS if table in required]
    helpdesk.check(tables)
    if SCHEDULES in tables:
        validate_schedules(helpdesk)
    return tables


def _compute_source_checksum(
    spark: SparkSession, source: Source, tables: Sequence[str]
) -> str:
    """Return a checksum for change detection, over the file listing for a folder source and over the rows otherwise."""
    if not is_folder(source):
        helpdesk = open_helpdesk(spark, source)
        hashes = reduce(
            DataFrame.union, (helpdesk[table].select(xxhash64("*")) for table in tables)
        )
    else:
        files = spark.read.load(
            [table_path(source, table) for table in tables],
            "binaryFile",
            recursiveFileLookup=True,
        )
        hashes = files.select(xxhash64("path", "length", "modificationTime"))
    return str(
        hashes.toDF("hash").agg(F.sum(col("hash").cast("decimal(28)"))).first()[0]
    )


def _profile_columns(view_name: str, df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed in a single pass over the view. ID columns are not summed."""
    column_stats = []
    for name, dtype in df.dtypes:
        total = (
            F.sum(name) if dtype == "bigint" and not name.endswith("_id") else lit(None)
        )
        latest = F.max(name) if dtype == "timestamp_ntz" else lit(None)
        column_stats.append(
            struct(
                lit(view_name).alias("view_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(name)).alias("null_count"),
                total.cast("long").alias("total"),
                latest.cast("timestamp_ntz").alias("latest"),
            )
        )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
