"""Result tables persisted between runs as plain Parquet directories and committed atomically via a `CommitLog`."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from deskmeter.sources.catalog import create_schema, publish_folders
from deskmeter.sources.commits import Commit, CommitLog

# Number of writes that can accumulate before the small ones are compacted.
_MAX_DELTA_LAYERS = 8

# Small Parquet pages let a filter on a sorted column skip all but a few rows of a file.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class StagedWrite(NamedTuple):
    """Rows written to a table directory but not yet committed."""

    folder: str
    rows: DataFrame


class StoredTable:
    """A table snapshot at its latest commit. Assumes a single writer and raises on a conflicting commit."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._log = CommitLog(spark, location)
        self._commit = self._log.latest()

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._commit is not None

    @property
    def marks(self) -> dict[str, Any]:
        """The progress markers recorded by the last writer."""
        return self._commit.marks if self._commit else {}

    def _contents(self) -> Any:
        if self._commit is None:
            raise FileNotFoundError(f"nothing has been stored at {self._log.location}")
        return self._commit.contents

    def _path(self, directory: str) -> str:
        return f"{self._log.location}/{directory}"

    def _write(self, rows: DataFrame, *partition_by: str, prefix: str = "") -> str:
        directory = prefix + uuid.uuid4().hex
        rows.write.options(**_PARQUET_PAGE_OPTIONS).partitionBy(*partition_by).parquet(
            self._path(directory), compression="zstd"
        )
        return directory

    def _read(self, *directories: str) -> DataFrame:
        schema = StructType.fromJson(self._commit.schema).toNullable()
        return self._spark.read.schema(schema).parquet(
            *map(self._path, directories), recursiveFileLookup=True
        )

    def _first_small(self, directories: Sequence[str]) -> int:
        """Return the index to compact from. An older write is included only if at most twice the newer ones' total size."""
        sizes = [self._log.size(directory) for directory in directories]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return start

    def _publish(
        self, schema: StructType, contents: Any, marks: dict[str, Any]
    ) -> None:
        commit = Commit.after(self._commit, schema, contents, marks)
        self._log.add(commit)
        self._commit = commit


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts by key. Each merge writes only the changed rows, as a delta layer.

    If `sorted_by` is a key column, filtering on a few of its values reads only the Parquet pages that contain them.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        super().__init__(spark, location)
        self.key = list(key)
        self._sorted_by = sorted_by
        self._last_write: str | None = None

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered on key columns. Later writes do not affect the result."""
        return self._overlay(
            self._contents(), lit(True) if key_filter is None else key_filter
        )

    def base_folder(self) -> str:
        """Return the path of the base layer, as written by the last `replace`."""
        return self._path(self._contents()[0]["rows"])

    def last_written(self) -> DataFrame:
        """Read the rows written by this instance's last `merge` or `replace`."""
        return self._read(self._last_write)

    def replace(self, rows: DataFrame, **marks: Any) -> None:
        """Overwrite the table with `rows`."""
        self._last_write = self._write(rows)
        self._publish(rows.schema, [{"rows": self._last_write}], marks)

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage `rows` with the default page size, for full scans. Table readers see them only after `adopt`."""
        directory = uuid.uuid4().hex
        rows.write.parquet(self._path(directory))
        return StagedWrite(
            directory,
            self._spark.read.schema(rows.schema).parquet(self._path(directory)),
        )

    def adopt(self, staged: StagedWrite) -> None:
        """Commit a staged write, replacing the table's contents."""
        self._publish(staged.rows.schema, [{"rows": staged.folder}], {})

    def merge(
        self, rows: DataFrame, remove: DataFrame | None = None, **marks: Any
    ) -> None:
        """Upsert by key: delete the stored rows whose key is in `rows` or `remove`, then insert `rows`."""
        if not self.exists:
            self.replace(rows, **marks)
            return
        layers = [*self._contents(), self._write_layer(rows, remove)]
        self._last_write = layers[-1]["rows"]
        self._publish(rows.schema, layers, marks)
        if len(layers) > _MAX_DELTA_LAYERS:
            start = self._first_small([layer["rows"] for layer in layers])
            small_layers = layers[start:]
            compacted = self._write_layer(
                self._overlay(small_layers, lit(True)),
                self._replaced(small_layers) if start else None,
            )
            self._publish(rows.schema, [*layers[:start], compacted], marks)

    def _write_layer(self, rows: DataFrame, remove: DataFrame | None) -> dict[str, Any]:
        data_dir = self._write(rows)
        tombstone_dirs = (
            [] if remove is None else [self._write(remove.select(*self.key).distinct())]
        )
        return {"rows": data_dir, "replaces": [data_dir, *tombstone_dirs]}

    def _replaced(self, layers: Sequence[dict[str, Any]]) -> DataFrame:
        return self._read(
            *(directory for layer in layers for directory in layer["replaces"])
        ).select(*self.key)

    def _overlay(
        self, layers: Sequence[dict[str, Any]], key_filter: Column
    ) -> DataFrame:
        rows = self._read(layers[0]["rows"]).where(key_filter)
        for layer in layers[1:]:
            unchanged_rows = rows.join(
                self._replaced([layer]).where(key_filter), self.key, "left_anti"
            )
            rows = (
                self._read(layer["rows"]).where(key_filter).unionByName(unchanged_rows)
            )
        return rows

    def _write(self, rows: DataFrame) -> str:
        return super()._write(
            rows.orderBy(self._sorted_by) if self._sorted_by else rows
        )


class PartitionedTable(StoredTable):
    """A table with Hive-style `name=value` partitions that can be appended to, overwritten and read individually.

    Until a partition is overwritten, the location is also a plain partitioned Parquet table. A write that supersedes
    rows is named so that such direct reads fail rather than include the stale rows; `publish` always works.
    """

    def __init__(
        self, spark: SparkSession, location: str, partition_exprs: Mapping[str, Column]
    ):
        """`partition_exprs` maps partition column names to expressions. The names must not clash with data columns."""
        super().__init__(spark, location)
        self._folder_by = dict(partition_exprs)
        self._reveal_last_write()

    def folders(self) -> dict[str, list[str]]:
        """Map each partition to the write directories that hold its current rows."""
        return self._contents()["folders"] if self.exists else {}

    def read(self, only: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of all partitions, or of those in `only`."""
        return self._read(*self._paths(only))

    def last_written(self) -> DataFrame:
        """Read the rows added by the latest commit."""
        return self._read(self._contents()["last"])

    def read_earlier(self, only: Collection[str]) -> DataFrame:
        """Read the partitions in `only`, excluding the rows added by the latest commit."""
        return self._read(
            *(
                path
                for path in self._paths(only)
                if path.split("/")[0] != self._contents()["last"]
            )
        )

    def has_earlier_rows(self) -> bool:
        """Return whether the table has rows other than those added by the latest commit."""
        return any(
            write_dir != self._contents()["last"]
            for write_dir in self._contents()["sizes"]
        )

    def replace(
        self, rows: DataFrame, only: Collection[str] | None = None, **marks: Any
    ) -> None:
        """Overwrite all partitions, or those in `only`, with `rows`. Unchanged partitions are not rewritten."""
        replaced = {
            partition
            for partition in self.folders()
            if only is None or partition in only
        }
        if replaced:
            unchanged = self._unchanged_folders(self.read(replaced), rows)
            rows = rows.where(~self._folder_label().isin(unchanged))
            replaced = {
                partition
                for partition in replaced
                if _unescape_partition_name(partition) not in unchanged
            }
        retained = {
            partition: write_dirs
            for partition, write_dirs in self.folders().items()
            if partition not in replaced
        }
        self._add(retained, rows, marks, supersedes=bool(replaced))

    def publish(self, schema: str, name: str) -> DataFrame:
        """Point the persistent view `schema.name` at the current partitions."""
        paths = [self._path(path) for path in self._paths()]
        create_schema(self._spark, schema)
        return publish_folders(
            self._spark, schema, name, paths, StructType.fromJson(self._commit.schema)
        )

    def append(self, rows: DataFrame, **marks: Any) -> None:
        """Append `rows`, compacting the small writes of any partition that has accumulated too many."""
        retained, paths_to_compact = dict(self.folders()), {}
        for partition, write_dirs in retained.items():
            if len(write_dirs) >= _MAX_DELTA_LAYERS:
                paths = [f"{write_dir}/{partition}" for write_dir in write_dirs]
                paths_to_compact[partition] = paths[self._first_small(paths) :]
        if paths_to_compact:
            compacted_dir = self._write_folders(
                self._read(
                    *(path for paths in paths_to_compact.values() for path in paths)
                )
            )
            retained |= {
                partition: [*retained[partition][: -len(paths)], compacted_dir]
                for partition, paths in paths_to_compact.items()
            }
        self._add(retained, rows, marks, supersedes=False)

    def _paths(self, only: Collection[str] | None = None) -> list[str]:
        """Return the partitions' data paths. A fully selected write is returned as one path to reduce file listing."""
        paths_by_write: dict[str, list[str]] = {}
        for partition, write_dirs in self._contents()["folders"].items():
            for write_dir in write_dirs if only is None or partition in only else ():
                paths_by_write.setdefault(write_dir, []).append(
                    f"{write_dir}/{partition}"
                )
        partition_counts = self._contents()["sizes"]
        return [
            path
            for write_dir, paths in paths_by_write.items()
            for path in (
                [write_dir] if len(paths) == partition_counts[write_dir] else paths
            )
        ]

    def _add(
        self,
        retained: dict[str, list[str]],
        rows: DataFrame,
        marks: dict[str, Any],
        supersedes: bool,
    ) -> None:
        staging_dir = self._write_folders(rows, prefix="" if supersedes else ".write=")
        write_dir = staging_dir.removeprefix(".")
        written_partitions = self._written_folders(staging_dir)
        partitions = retained | {
            partition: [*retained.get(partition, []), write_dir]
            for partition in written_partitions
        }
        known_counts = (self._contents()["sizes"] if self.exists else {}) | {
            write_dir: len(written_partitions)
        }
        partition_counts = {
            name: known_counts.get(name) or len(self._written_folders(name))
            for name in set().union(*partitions.values())
        }
        self._publish(
            rows.schema,
            {"folders": partitions, "sizes": partition_counts, "last": write_dir},
            marks,
        )
        self._reveal_last_write()

    def _reveal_last_write(self) -> None:
        """Unhide the last committed write for direct Parquet readers. After a crash, the next job does this."""
        if self.exists:
            self._log.reveal(self._contents()["last"])

    def _write_folders(self, rows: DataFrame, prefix: str = "") -> str:
        """Write `rows`, rebalancing so that small partitions produce few files and large ones span many tasks."""
        rebalanced = rows.withColumns(self._folder_by).hint(
            "rebalance", *self._folder_by
        )
        return self._write(rebalanced, *self._folder_by, prefix=prefix)

    def _written_folders(self, write_dir: str) -> list[str]:
        return self._log.subfolders(write_dir, len(self._folder_by))

    def _unchanged_folders(self, stored_rows: DataFrame, rows: DataFrame) -> list[str]:
        """Return the labels of the partitions whose stored and new rows have the same checksum (sum of row hashes)."""
        row_hash = xxhash64(to_json(struct(*rows.columns))).cast("decimal(28)")
        signed_hashes = stored_rows.select(self._folder_label(), -row_hash).union(
            rows.select(self._folder_label(), row_hash)
        )
        checksum_diffs = (
            signed_hashes.toDF("label", "digest")
            .groupBy("label")
            .agg(F.sum("digest").alias("balance"))
        )
        return [
            row.label for row in checksum_diffs.where(col("balance") == 0).collect()
        ]

    def _folder_label(self) -> Column:
        return concat_ws(
            "/",
            *(
                concat_ws("=", lit(name), value)
                for name, value in self._folder_by.items()
            ),
        )


def _unescape_partition_name(partition: str) -> str:
    """Undo Spark's path escaping in a partition name and strip the null partition placeholder."""
    return unquote(partition).replace("__HIVE_DEFAULT_PARTITION__", "")
