"""Read a helpdesk's source tables from files or a catalog."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import replace
from datetime import datetime
from functools import cache, lru_cache, reduce
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from deskmeter.functions.times import timestamp_literal, month_start, to_seconds
from deskmeter.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    hot_rows,
    get_shuffle_partitions,
)
from deskmeter.operators.joins import is_broadcastable, semi_join
from deskmeter.sources.schemas import (
    ARRIVAL_TIME_COLUMNS,
    EVENT_TIME_COLUMNS,
    HISTORY,
    SCHEMAS,
    TICKETS,
    SchemaError,
    validate_schema,
)
from deskmeter.vocabulary import OverlapRule
from deskmeter.workspace import (
    resolve_hadoop_path,
    materialize,
    materialize_without_bucketed_scan,
)

# File formats that embed their schema.
_SELF_DESCRIBING_FORMATS = ("parquet", "orc")

# Column comment that marks a catalog table's bucket column. Unlike the bucket spec, it is visible through a view.
BUCKET_COMMENT = "bucketed"
_BUCKETED_METADATA = {"bucketed": True}

_CATALOG_PREFIX = "catalog:"


class Helpdesk:
    """A helpdesk's lazily loaded tables, with cached size and skew statistics."""

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        part_of: Helpdesk | None = None,
        version: Callable[[str], Hashable] | None = None,
        overlaps: OverlapRule = OverlapRule.REFUSE,
    ):
        self.overlaps = part_of.overlaps if part_of else overlaps
        self._read = read_table
        self._part_of = part_of
        self._version = cache(version or (lambda _: uuid.uuid4()))
        self._tables: dict[str, DataFrame] = {}
        self._busy_tickets: dict[frozenset[str], HotKeys] = {}

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        **options: str,
    ) -> Helpdesk:
        """Read tables from `<location>/<table>.<format>` (a file or directory) using the declared schemas."""

        def get_version(table: str) -> Hashable:
            return _get_file_fingerprint(
                spark, table, table_path(location, table, file_format)
            ), *sorted(options.items())

        def read_table(table: str) -> DataFrame:
            path = table_path(location, table, file_format)
            if file_format in _SELF_DESCRIBING_FORMATS:
                helpdesk.measured(
                    "schema",
                    [table],
                    lambda: _validate_file_schema(spark, table, path, file_format),
                )
            return spark.read.load(path, file_format, SCHEMAS[table], **options)

        helpdesk = cls(read_table, version=get_version)
        return helpdesk

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        schema: str,
        table_names: Mapping[str, str] | None = None,
    ) -> Helpdesk:
        """Read tables from a catalog schema, such as a `TicketStore`. `table_names` overrides the default names."""
        return _CatalogHelpdesk(spark, schema, table_names or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def check(self, tables: Iterable[str]) -> None:
        """Open and validate `tables` eagerly, raising a single `SchemaError` that lists all errors."""
        errors = []
        for table in tables:
            try:
                self[table]
            except SchemaError as error:
                errors.append(str(error))
        if errors:
            raise SchemaError("; ".join(errors))

    def measured(
        self, cache_key: Hashable, tables: Iterable[str], compute: Callable[[], Any]
    ) -> Any:
        """Return a small cached statistic about `tables`, computed once per version of their files."""
        stats = _get_stats_cache(
            tuple((table, self._version(table)) for table in tables)
        )
        if cache_key not in stats:
            stats[cache_key] = compute()
        return stats[cache_key]

    def lookup(
        self,
        cache_key: Hashable,
        tables: Sequence[str],
        max_rows: int,
        build: Callable[[], DataFrame],
    ) -> DataFrame:
        """Return a lookup DataFrame of at most `max_rows` rows, derived from `tables`, for use in joins.

        If it can be broadcast, it is collected and cached via `measured`, so plans embed its rows, not its lineage.
        """
        source_df = self[tables[0]]
        if not is_broadcastable(source_df, max_rows):
            return build()
        return broadcast(
            source_df.sparkSession.createDataFrame(
                self.measured(cache_key, tables, lambda: build().toArrow())
            )
        )

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Helpdesk:
        """Return a copy of this helpdesk with the given tables replaced."""
        return Helpdesk(
            lambda table: tables[table] if table in tables else self[table],
            version=lambda table: (
                uuid.uuid4() if table in tables else self._version(table)
            ),
            overlaps=self.overlaps,
        )

    def with_overlaps(self, rule: OverlapRule) -> Helpdesk:
        """Return a copy that applies `rule` to overlapping shifts when computing reply, resolution and wait times.

        Deadlines and local hours require every minute to be either open or closed, so they always reject overlaps.
        """
        helpdesk = copy(self)
        helpdesk.overlaps = OverlapRule(rule)
        return helpdesk

    def monthly_history(self) -> DataFrame:
        """Return the history with a `month_start` column. On a store, filters and joins on it prune partitions."""
        return self[HISTORY].withColumn("month_start", month_start("updated"))

    def history_until(self, cutoff: datetime) -> DataFrame:
        """Return the history rows updated at or before `cutoff`."""
        is_in_range = (col("month_start") <= month_start(timestamp_literal(cutoff))) & (
            col("updated") <= timestamp_literal(cutoff)
        )
        return self.monthly_history().where(is_in_range).drop("month_start")

    def per_ticket(
        self, table: str, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-ticket `aggregate` to an event table.

        A bucketed scan reads each bucket in one task, so hot tickets in a bucketed table get a separate unbucketed scan.
        """
        df = self[table]
        if not (
            self._is_bucketed("ticket_id", table)
            and (hot_keys := self.busy_tickets(table))
        ):
            return aggregate(df)
        hot_aggregates = materialize_without_bucketed_scan(
            aggregate(df.where(hot_keys.is_hot()))
        )
        return aggregate(df.where(~hot_keys.is_hot())).union(hot_aggregates)

    def known_before(self, cutoff: datetime) -> Helpdesk:
        """Filter to rows that arrived before `cutoff`. Tables without an arrival time column are not filtered."""

        def read_table(table: str) -> DataFrame:
            if table not in ARRIVAL_TIME_COLUMNS:
                return self[table]
            return self[table].where(
                col(ARRIVAL_TIME_COLUMNS[table]) < timestamp_literal(cutoff)
            )

        return Helpdesk(read_table, part_of=self)

    def arrived_since(self, table: str, cutoff: datetime) -> DataFrame:
        """Return the rows of `table` that arrived at or after `cutoff`, which `known_before(cutoff)` excludes."""
        return self[table].where(
            col(ARRIVAL_TIME_COLUMNS[table]) >= timestamp_literal(cutoff)
        )

    def only_tickets(self, tickets: DataFrame) -> Helpdesk:
        """Filter the ticket and event tables to the distinct `ticket_id`s in `tickets`."""

        def read_table(table: str) -> DataFrame:
            if table == TICKETS:
                return self[table].join(
                    tickets.select(col("ticket_id").alias("id")), "id", "left_semi"
                )
            if table in EVENT_TIME_COLUMNS:
                return semi_join(self[table], tickets, self.busy_tickets(table))
            return self[table]

        return Helpdesk(read_table, part_of=self)

    def materialized(self, table: str) -> Helpdesk:
        """Return a copy with `table` materialized, so that several plans can reuse a filtered table."""
        return self.with_tables({table: materialize(self[table])})

    def max_rows(self, table: str, where: Column | None = None) -> int:
        """Return an upper bound on a table's row count, used to decide whether derived lookups can be broadcast."""
        if self._part_of:
            return self._part_of.max_rows(table, where)
        df = self[table]
        return self.measured(
            f"rows {where}",
            [table],
            lambda: (df if where is None else df.where(where)).count(),
        )

    def busy_tickets(self, *tables: str) -> HotKeys:
        """Return the hot `ticket_id` keys in `tables`, reusing any cached result for a superset of them."""
        if self._part_of:
            return self._part_of.busy_tickets(*tables)
        for cached_tables, hot_keys in self._busy_tickets.copy().items():
            if cached_tables.issuperset(tables):
                return hot_keys
        hot_keys = self._busy_tickets[frozenset(tables)] = self.busy_keys(
            "ticket_id", *tables
        )
        return hot_keys

    def busy_keys(self, key: str, *tables: str) -> HotKeys:
        """Return the hot keys of column `key`: values with too many rows in these event tables for one task."""
        if self._part_of:
            return self._part_of.busy_keys(key, *tables)

        def compute_hot_keys() -> HotKeys:
            events = (
                self[table].select(key, col(EVENT_TIME_COLUMNS[table]).alias("at"))
                for table in tables
            )
            return find_hot_keys(reduce(DataFrame.union, events), key, to_seconds("at"))

        df = self[tables[0]]
        hot_keys = self.measured(
            (key, hot_rows(df.sparkSession), get_shuffle_partitions(df)),
            tables,
            compute_hot_keys,
        )
        return replace(hot_keys, is_bucketed=self._is_bucketed(key, *tables))

    def _is_bucketed(self, key: str, *tables: str) -> bool:
        return all(
            self[table].schema[key].metadata == _BUCKETED_METADATA for table in tables
        )


class _CatalogHelpdesk(Helpdesk):
    """A catalog-backed helpdesk. Uses bucketing declared in column comments and the history's `month_start`, if any."""

    def __init__(
        self, spark: SparkSession, schema: str, table_names: Mapping[str, str]
    ):
        @cache
        def read_full_table(table: str) -> DataFrame:
            try:
                df = spark.table(f"{schema}.{table_names.get(table, table)}")
            except AnalysisException as error:
                raise SchemaError(
                    f"{table} cannot be read ({error.getCondition()})"
                ) from error
            validate_schema(table, df.schema)
            for field in df.schema:
                if field.metadata.get("comment") == BUCKET_COMMENT:
                    # This also drops the column's table qualifier, which would make Spark lose bucketing in a union.
                    df = df.withMetadata(field.name, _BUCKETED_METADATA)
            return df

        super().__init__(
            lambda table: read_full_table(table).select(*SCHEMAS[table].names)
        )
        self._whole = read_full_table

    def monthly_history(self) -> DataFrame:
        if ("month_start", "date") not in self._whole(HISTORY).dtypes:
            return super().monthly_history()
        return self._whole(HISTORY).select(*SCHEMAS[HISTORY].names, "month_start")


Source = str | Helpdesk


def open_helpdesk(spark: SparkSession, source: Source) -> Helpdesk:
    """Resolve a report's `source`: a directory of Parquet tables, 'catalog:<schema>', or an existing `Helpdesk`."""
    if is_folder(source):
        return Helpdesk.from_files(spark, str(source))
    return (
        Helpdesk.from_catalog(spark, source.removeprefix(_CATALOG_PREFIX))
        if isinstance(source, str)
        else source
    )


def is_folder(source: Source) -> bool:
    """Return whether `source` refers to a directory of Parquet tables."""
    return not isinstance(source, Helpdesk) and not str(source).startswith(
        _CATALOG_PREFIX
    )


def table_path(location: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table within a source directory."""
    return f"{location.rstrip('/')}/{table}.{file_format}"


@lru_cache(maxsize=1024)
def _get_stats_cache(_versions: Hashable) -> dict[Hashable, Any]:
    return {}


def _get_file_fingerprint(spark: SparkSession, table: str, location: str) -> Hashable:
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.exists(path):
        raise SchemaError(f"{table} cannot be read (PATH_NOT_FOUND)")
    summary = fs.getContentSummary(path)
    return (
        location,
        fs.getFileStatus(path).getModificationTime(),
        summary.getFileCount(),
        summary.getLength(),
    )


def _validate_file_schema(
    spark: SparkSession, table: str, path: str, file_format: str
) -> None:
    """Validate the files' schema, since reading with the declared one silently fills missing columns with nulls."""
    try:
        validate_schema(table, spark.read.load(path, file_format).schema)
    except AnalysisException as error:
        has_no_files = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not has_no_files:
            raise SchemaError(
                f"{table} cannot be read ({error.getCondition()})"
            ) from error
