"""Tests for source readers, stored tables and the CLI."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deskmeter import api
from deskmeter.dates import RunDates
from deskmeter.operators.hot_keys import get_shuffle_partitions
from deskmeter.sources.commits import CommitLog, ConcurrentWriteError
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    HISTORY,
    USERS,
    ZONES,
    SchemaError,
)
from deskmeter.sources.stored import PartitionedTable, KeyedTable
from deskmeter.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize_as_table,
    temporary_tables,
)
from tests.comparison import assert_matches_definition, create_df, collect_rows
from tests.made_up import at, generate_edge_case_helpdesk, write_source

KEY_VALUE_SCHEMA = "key long, value long"


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_reads_non_parquet_formats(spark, awkward, tmp_path, file_format):
    Helpdesk.from_files(spark, awkward)[ASSIGNMENTS].write.save(
        f"{tmp_path}/{ASSIGNMENTS}.{file_format}", file_format
    )
    result_df = api.schedule_validity_intervals(
        spark, Helpdesk.from_files(spark, str(tmp_path), file_format)
    )
    assert_matches_definition(result_df, "schedule_validity_intervals", awkward)


def test_reads_catalog_tables_with_custom_names(spark, awkward):
    Helpdesk.from_files(spark, awkward)[ASSIGNMENTS].write.saveAsTable(
        "default.assigned"
    )
    helpdesk = Helpdesk.from_catalog(spark, "default", {ASSIGNMENTS: "assigned"})
    assert_matches_definition(
        api.schedule_validity_intervals(spark, helpdesk),
        "schedule_validity_intervals",
        awkward,
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward, capsys):
    api.reopen_cycles(spark, awkward).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(field_name,status)" in plan
    assert "synced_at" not in plan and "user_id" not in plan
    assert plan.count(") Exchange") == 1


def test_history_bucketed_by_ticket_is_not_shuffled(spark, awkward, capsys):
    history_df = Helpdesk.from_files(spark, awkward)[HISTORY]
    history_df.write.bucketBy(
        get_shuffle_partitions(history_df), "ticket_id"
    ).saveAsTable("default.bucketed")
    result_df = api.group_dwell_times(
        spark, Helpdesk.from_catalog(spark, "default", {HISTORY: "bucketed"})
    )
    assert_matches_definition(result_df, "group_dwell_times", awkward)
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_schema_validation_reports_all_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["1"], "role": ["agent"], "extra": [1]}),
        tmp_path / f"{USERS}.parquet",
    )
    with pytest.raises(SchemaError) as exc_info:
        Helpdesk.from_files(spark, str(tmp_path)).check([USERS, ZONES])
    assert str(exc_info.value).split("; ") == [
        "helpdesk_user.id is string, expected bigint",
        "helpdesk_user.organization_id is missing",
        "time_zone cannot be read (PATH_NOT_FOUND)",
    ]


def test_dropped_column_raises_instead_of_reading_as_null(spark, tmp_path):
    source = write_source(tmp_path, generate_edge_case_helpdesk())
    api.reply_time_multi(spark, source)
    comments_path = tmp_path / f"{COMMENTS}.parquet"
    pq.write_table(pq.read_table(comments_path).drop_columns("public"), comments_path)
    with pytest.raises(SchemaError, match="ticket_comment.public is missing"):
        api.reply_time_multi(spark, source)


def test_run_dates_default_to_current_time_unless_passed_or_pinned():
    dates = RunDates()
    now = datetime.now(UTC).replace(tzinfo=None)
    assert abs(dates.as_of() - now) < timedelta(minutes=1)
    assert dates.get("training_end", as_of=at("2030-04-01")) == at("2030-01-01")
    dates.pin(as_of=at("2024-01-01"))
    assert (dates.get("state_at"), dates.as_of(now)) == (at("2024-01-01"), now)
    with pytest.raises(ValueError, match="unknown dates"):
        dates.pin(tomorrow=now)


def test_intermediate_results_are_written_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in materialize_as_table(session.range(3)).inputFiles()
    )
    paths_before = set(tmp_path.iterdir())
    with temporary_tables():
        assert materialize_as_table(session.range(3)).count() == 3
    assert set(tmp_path.iterdir()) == paths_before


@pytest.mark.overlap
@pytest.mark.parametrize("first_rows", [0, 20_000])
def test_keyed_table_applies_upserts_and_deletes_without_rewriting_large_base(
    spark, tmp_path, first_rows
):
    expected = {key: key for key in range(first_rows)}
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(create_df(spark, list(expected.items()), KEY_VALUE_SCHEMA))
    base_dir = table.base_folder()
    for step in range(11):
        upserts, deleted_keys = {step % 4: step, 100 + step: None}, [
            (step + 1) % 4,
            98 + step,
        ]
        table = KeyedTable(spark, str(tmp_path), ["key"])
        upserts_df = create_df(spark, list(upserts.items()), KEY_VALUE_SCHEMA)
        table.merge(
            upserts_df,
            create_df(spark, [(key,) for key in deleted_keys], "key long"),
            step=step,
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
    reopened_table = KeyedTable(spark, str(tmp_path), ["key"])
    assert sorted(collect_rows(reopened_table.read())) == sorted(expected.items())
    assert reopened_table.marks == {"step": 10}
    assert (reopened_table.base_folder() == base_dir) == bool(first_rows)


@pytest.mark.overlap
def test_partitioned_table_compacts_small_writes_without_losing_rows(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), {"part": col("key")})
    for step in range(10):
        table.append(
            create_df(spark, [(0, step), (1 + step % 2, step)], KEY_VALUE_SCHEMA)
        )
    assert len(table.folders()["part=0"]) < 5
    assert sorted(collect_rows(table.read(["part=0"]))) == [
        (0, step) for step in range(10)
    ]
    assert sorted(collect_rows(table.last_written())) == [(0, 9), (2, 9)]
    assert table.read(["part=7"]).count() == 0


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = KeyedTable(spark, str(tmp_path))
    second_writer = KeyedTable(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(spark.range(2))
    assert KeyedTable(spark, str(tmp_path)).read().count() == 1
    (orphaned_dir,) = CommitLog(spark, str(tmp_path)).unused_folders()
    assert spark.read.parquet(orphaned_dir).count() == 2


def test_cli_runs_report_with_parameters(spark, awkward, tmp_path, command_line):
    output_path = str(tmp_path / "out")
    setting = "as_of=2023-11-02T01:00+02:00"
    command_line(
        [
            "run",
            "daily_backlog",
            "--source",
            awkward,
            "--set",
            setting,
            "--output",
            output_path,
        ]
    )
    assert (
        str(spark.read.parquet(output_path).agg(F.max("backlog_date")).first()[0])
        == "2023-11-01"
    )


def test_cli_lists_reports_and_rejects_unknown_parameters(
    awkward, capsys, command_line
):
    command_line(["list"])
    assert "review_sample(size, seed)" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        command_line(
            ["run", "review_sample", "--source", awkward, "--set", "colour=red"]
        )
    assert "no parameter 'colour'" in capsys.readouterr().err
