"""Test the batch jobs' persisted output, failure recovery and idempotency."""

import json
from collections import Counter
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from deskmeter import api
from deskmeter.definitions import build_definition_sql
from deskmeter.jobs.backfill import wait_snapshots
from deskmeter.jobs.compaction import compacted_history
from deskmeter.jobs.publish import register_tables
from deskmeter.jobs.validation import get_quarantine_table
from deskmeter.plans.events import CHANGE_COLUMNS
from deskmeter.plans.sla.clocks import CLOCK_KEY
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    ARRIVAL_TIME_COLUMNS,
    FEED,
    HISTORY,
    SCHEDULES,
    TICKETS,
    USERS,
    SchemaError,
)
from deskmeter.sources.stored import KeyedTable
from tests.comparison import assert_matches_definition, collect_rows, run_sql
from tests.made_up import (
    EXTRACT_TIME,
    FIRST_SYNC,
    add_delivery,
    at,
    generate_edge_case_helpdesk,
    build_schedule_rows,
    write_source,
)

pytestmark = pytest.mark.overlap

NOON = at("2024-01-01 12:00")


def _write_first_sync_source(base_dir: Path) -> str:
    """Write the edge-case dataset as of the first sync and return its path."""
    tables = {
        table: [
            row
            for row in rows
            if table not in ARRIVAL_TIME_COLUMNS or row[-1] < FIRST_SYNC
        ]
        for table, rows in generate_edge_case_helpdesk().items()
    }
    return write_source(base_dir / "first_known", tables)


def _query_rows_by_key(sql: str, source: str, *key_columns: str) -> dict[tuple, dict]:
    return {
        tuple(row[name] for name in key_columns): row
        for row in run_sql(sql, source).to_pylist()
    }


def test_publish_writes_nothing_for_invalid_source(spark, tmp_path):
    with pytest.raises(SchemaError):
        api.publish_all_metrics(spark, str(tmp_path), store=str(tmp_path / "store"))
    assert not list(tmp_path.iterdir())


def test_quarantines_duplicates_except_first_occurrence(spark, tmp_path):
    change = (1, "tags", None, NOON, None)
    later = at("2024-01-02")
    ticket = (1, NOON, None, None, None, None, None, NOON)
    history = [
        (*change, NOON),
        (*change, NOON),
        *[(*change, later)] * 3,
        (1, "tags", "", NOON, None, NOON),
    ]
    api.source_validation(
        spark,
        write_source(tmp_path, {TICKETS: [ticket], HISTORY: history}),
        str(tmp_path),
    )
    duplicates = collect_rows(
        get_quarantine_table(spark, str(tmp_path))
        .read(["rule=history_repeat"])
        .select("record", "copies")
    )
    assert {
        at(json.loads(record)["synced_at"]): copies for record, copies in duplicates
    } == {NOON: 1, later: 3}


def test_feed_payloads_are_parsed_strictly(spark, tmp_path):
    # The payloads are synthetic, and most are intentionally malformed.
    valid_field = '"created_at": "2024-01-01T12:00:00Z"'
    accepted = {
        f' \n{{{valid_field}, "subject": " a\\u00e9\\"\\ud83d\\ude00 "}}\t': (
            None,
            None,
            ' aé"\U0001f600 ',
        ),
        f'{{{valid_field}, "requester_id": {-(2**63)}, "assignee_id": {2**63 - 1}}}': (
            -(2**63),
            2**63 - 1,
            None,
        ),
        f'{{{valid_field}, "requester_id": null, "subject": 5, "x": {{"requester_id": "y"}}}}': (
            None,
            None,
            None,
        ),
        f'{{{valid_field}, "subject": {{"a": 1}}, "Requester_ID": "y", "_corrupt_record": 1}}': (
            None,
            None,
            None,
        ),
        f'{{{valid_field}, "subject": "", "x": 1, "x": 2}}': (None, None, ""),
        f'{{"subject": {{"a": 1, "a": 2}}, {valid_field}, "assignee_id": 3}}': (
            None,
            3,
            None,
        ),
    }
    invalid_times = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-1-1T00:00:00Z",
    ]
    invalid_times += [
        "2024-01-01T00:00:00",
        "2024-01-01T00:00:00Z\n",
        "0000-01-01T00:00:00Z",
        20240101,
        None,
    ]
    invalid_user_ids = [
        '"1"',
        "1.0",
        "1e3",
        "true",
        "[1]",
        "{}",
        '{"a": 1, "a": 2}',
        2**63,
    ]
    rejected = {
        "bad_json": [
            None,
            "",
            " ",
            "null",
            "7",
            '"x"',
            "[]",
            f"[{{{valid_field}}}]",
            f"{{{valid_field}",
            f"{{{valid_field},}}",
            "{'a': 1}",
        ]
        + [
            f"{{{valid_field}}}{suffix}"
            for suffix in (" x", "}", "]", ",1", ',"a":1', "{}")
        ],
        "bad_created_at": [
            "{}",
            *(
                json.dumps({"created_at": time, "requester_id": "x"})
                for time in invalid_times
            ),
        ],
        "bad_user": [
            f'{{{valid_field}, "assignee_id": {user_id}}}'
            for user_id in invalid_user_ids
        ],
    }
    expected = {payload: (None, NOON, *values) for payload, values in accepted.items()}
    expected |= {
        payload: (reason, *[None] * 4)
        for reason, payloads in rejected.items()
        for payload in payloads
    }
    feed = [
        (message_id, 1, "upsert", payload, NOON)
        for message_id, payload in enumerate(expected)
    ]

    loaded = sorted(
        collect_rows(
            api.ticket_feed_load(
                spark, write_source(tmp_path, {FEED: feed}), str(tmp_path)
            )
        )
    )
    assert dict(zip(expected, (row[3:] for row in loaded), strict=True)) == expected
    quarantined_df = (
        KeyedTable(spark, f"{tmp_path}/quarantine")
        .read()
        .select("payload", "reject_reason")
    )
    assert dict(collect_rows(quarantined_df)) == {
        payload: row[0] for payload, row in expected.items() if row[0]
    }


def test_interrupted_incremental_feed_merge_matches_single_merge(
    spark, awkward, tmp_path, stops
):
    tables = generate_edge_case_helpdesk()
    store = str(tmp_path / "store")
    newest_first = sorted(tables[FEED], key=lambda message: -message[0])
    source = add_delivery(
        tmp_path, {TICKETS: tables[TICKETS], FEED: newest_first[:100]}
    )
    initial_df = api.ticket_feed_merge(spark, source, store)

    add_delivery(tmp_path, {FEED: newest_first[100:]})
    late_source = Helpdesk.from_files(
        spark, write_source(tmp_path / "late", {FEED: newest_first[100:]})
    )
    with stops.at_commit(store, 1):
        api.ticket_feed_merge(spark, late_source, store)
    stored_df = (
        KeyedTable(spark, f"{store}/ticket", ["id"])
        .read()
        .where("NOT deleted")
        .drop("deleted")
    )
    assert Counter(collect_rows(stored_df)) == Counter(collect_rows(initial_df))
    for feed in (late_source, source):
        assert_matches_definition(
            api.ticket_feed_merge(spark, feed, store), "ticket_feed_merge", awkward
        )


def test_in_place_history_compaction_is_idempotent(spark, awkward, tmp_path):
    store = str(tmp_path)
    first_run_df = api.history_compaction(spark, awkward, store)
    compacted = compacted_history(spark, store)
    assert "field=status/month=2023-10" in compacted.folders()
    rerun_df = api.history_compaction(
        spark, Helpdesk({HISTORY: compacted.read()}.get), store, "compacted"
    )
    assert sorted(collect_rows(rerun_df)) == sorted(
        collect_rows(first_run_df.withColumn("rows_read", first_run_df["rows_kept"]))
    )
    catalog_df = spark.newSession().table("compacted.compacted_history")
    parquet_path = f"{store}/{HISTORY}"
    for stored_df in (
        compacted_history(spark, store).read(),
        catalog_df,
        spark.read.parquet(parquet_path),
    ):
        assert_matches_definition(
            stored_df.select(*CHANGE_COLUMNS), "stream_history_ingest", awkward
        )


def test_metrics_refresh_matches_full_rebuild_and_is_replayable(
    spark, awkward, tmp_path, stops
):
    first_sync_source = _write_first_sync_source(tmp_path)
    sql = build_definition_sql("ticket_metrics_multi")
    old = _query_rows_by_key(
        sql.replace("2024-02-15", "2024-02-01"), first_sync_source, "ticket_id"
    )
    expected = {
        key: row
        | {
            "change_type": (
                "insert" if key not in old else "keep" if row == old[key] else "update"
            )
        }
        for key, row in _query_rows_by_key(sql, awkward, "ticket_id").items()
    }
    assert {row["change_type"] for row in expected.values()} == {
        "insert",
        "update",
        "keep",
    }

    with stops.at_commit(str(tmp_path), 2, completed=True):
        api.ticket_metrics_refresh(spark, awkward, str(tmp_path))
    refreshed_df = api.ticket_metrics_refresh(spark, awkward, str(tmp_path))
    assert {
        (row.ticket_id,): row.asDict() for row in refreshed_df.collect()
    } == expected
    second_commit = json.loads(
        Path(tmp_path, "ticket_metrics/_commits/0000000002.json").read_text()
    )
    recomputed_df = spark.read.parquet(
        f"{tmp_path}/ticket_metrics/{second_commit['contents'][-1]['rows']}"
    )
    assert recomputed_df.count() < len(expected)


@pytest.mark.parametrize("table", [USERS, TICKETS])
def test_metrics_refresh_detects_deleted_users_and_tickets(
    spark, awkward, tmp_path, stops, table
):
    with stops.at_commit(str(tmp_path), 1, completed=True):
        api.ticket_metrics_refresh(spark, awkward, str(tmp_path))
    tables = generate_edge_case_helpdesk()
    filtered_source = write_source(
        tmp_path / "thinned",
        tables | {table: [row for row in tables[table] if row[0] % 2]},
    )
    refreshed_df = api.ticket_metrics_refresh(spark, filtered_source, str(tmp_path))
    assert_matches_definition(
        refreshed_df.drop("change_type"), "ticket_metrics_multi", filtered_source
    )


def test_targets_refresh_returns_diff_between_full_rebuilds(
    spark_at_scale, awkward, tmp_path, stops
):
    first_sync_source = _write_first_sync_source(tmp_path)
    old, new = (
        _query_rows_by_key(
            build_definition_sql("sla_metric_by_ticket"), source, *CLOCK_KEY
        )
        for source in (first_sync_source, awkward)
    )
    expected = [
        (
            *key,
            "insert" if key not in old else "delete" if key not in new else "update",
            *(
                version.get(key, {}).get(name)
                for version in (old, new)
                for name in ("target", "sla_applied_at")
            ),
        )
        for key in sorted(old.keys() | new.keys())
        if old.get(key) != new.get(key)
    ]
    assert {row[3] for row in expected} == {"insert", "update", "delete"}

    store = str(tmp_path)
    with stops.at_commit(store, 2):
        api.sla_targets_refresh(spark_at_scale, awkward, store)
    assert (
        sorted(collect_rows(api.sla_targets_refresh(spark_at_scale, awkward, store)))
        == expected
    )
    assert api.sla_targets_refresh(spark_at_scale, awkward, store).isEmpty()
    stored_df = KeyedTable(
        spark_at_scale, f"{store}/sla_metric_by_ticket", CLOCK_KEY
    ).read()
    assert_matches_definition(stored_df, "sla_metric_by_ticket", awkward)


def test_backfill_resumes_and_overwrites_only_partitions_in_range(
    spark, awkward, tmp_path, stops
):
    store = str(tmp_path)
    with stops.at_commit(store, 2):
        api.wait_times_backfill(spark, awkward, store, snapshots_per_commit=2)
    committed_partitions = wait_snapshots(spark, store).folders()
    assert sorted(committed_partitions) == [
        "snapshot=2023-10-01",
        "snapshot=2023-11-01",
    ]

    api.wait_times_backfill(spark, awkward, store)
    all_partitions = wait_snapshots(spark, store).folders()
    assert {
        partition: all_partitions[partition] for partition in committed_partitions
    } == committed_partitions

    result_df = api.wait_times_backfill(spark, awkward, store)
    for stored_df in (
        result_df,
        spark.read.parquet(f"{store}/wait_snapshots").select(*result_df.columns),
    ):
        assert_matches_definition(stored_df, "wait_times_backfill", awkward)

    helpdesk = Helpdesk.from_files(spark, awkward)
    filtered_source = helpdesk.with_tables(
        {HISTORY: helpdesk[HISTORY].where("ticket_id % 2 = 0")}
    )
    api.wait_times_backfill(
        spark,
        filtered_source,
        store,
        date(2023, 11, 2),
        date(2023, 12, 1),
        schema="backfilled",
    )
    rerun_partitions = wait_snapshots(spark, store).folders()
    assert [
        partition
        for partition, writes in rerun_partitions.items()
        if writes != all_partitions[partition]
    ] == ["snapshot=2023-12-01"]
    expected_df = result_df.where(
        "ticket_id % 2 = 0 OR snapshot_date <> DATE '2023-12-01'"
    )
    assert sorted(
        collect_rows(spark.newSession().table("backfilled.wait_snapshots"))
    ) == sorted(collect_rows(expected_df))


def test_selected_views_from_catalog_schema_persist_across_sessions(
    spark, awkward, tmp_path
):
    schema = register_tables(spark, awkward, "landed")
    store = str(tmp_path)
    reader_session = spark.newSession()
    api.warehouse_views(spark, schema, "served", ["reply_time"], store=store)
    assert [table.name for table in reader_session.catalog.listTables("served")] == [
        "reply_time"
    ]

    wait_totals = []
    for as_of in (at("2030-01-01"), EXTRACT_TIME):
        profile_df = api.warehouse_views(
            spark, schema, "served", ["wait_times"], "single", as_of, store
        )
        wait_totals.append(
            profile_df.where("column_name = 'agent_wait_time_in_calendar_minutes'")
            .first()
            .total
        )
    assert wait_totals[0] > wait_totals[1]
    assert_matches_definition(
        reader_session.table("served.wait_times"), "wait_times_single", awkward
    )
    assert_matches_definition(
        reader_session.table("served.reply_time"), "reply_time_multi", awkward
    )


def test_overlapping_schedule_rows_fail_before_publishing(spark, tmp_path):
    source = write_source(
        tmp_path,
        {
            SCHEDULES: build_schedule_rows(
                4, "Plain", 0, [(0, 60), (60, 200), (199, 300)]
            )
        },
    )
    for job in (
        api.reply_time_multi,
        api.sla_business_intervals,
        partial(api.warehouse_views, schema="refused"),
    ):
        with pytest.raises(SchemaError, match="schedule 4 overlap at minute 199"):
            job(spark, source)
    assert not spark.catalog.databaseExists("refused")
