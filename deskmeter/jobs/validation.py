"""Data quality checks for issues in the synced tables that would silently distort metrics."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from deskmeter.operators.joins import lookup_join
from deskmeter.plans.events import CHANGE_COLUMNS, select_tickets
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SCHEMAS,
    SLA_EVENTS,
    TICKETS,
    USERS,
    ZONES,
)
from deskmeter.sources.stored import PartitionedTable
from deskmeter.vocabulary import STATUSES
from deskmeter.workspace import materialize_and_count, new_checkpoint_path

# Validation rules per table. A row may violate more than one.
RULES = {
    HISTORY: [
        "history_orphan",
        "history_repeat",
        "history_bad_status",
        "history_before_creation",
    ],
    COMMENTS: ["comment_repeat", "comment_unknown_user"],
    TICKETS: ["ticket_no_schedule"],
    ASSIGNMENTS: ["assignment_unknown_schedule"],
    SCHEDULES: ["schedule_unknown_zone"],
    SLA_EVENTS: ["event_unknown_policy"],
}


def source_validation(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Validate schemas, copy invalid rows to the quarantine table in `store`, and return violation counts per rule."""
    helpdesk = open_helpdesk(spark, source)
    helpdesk.check([*RULES, USERS, POLICIES, ZONES])
    quarantine = get_quarantine_table(
        spark, store or new_checkpoint_path(spark, "validation")
    )
    quarantine.replace(
        reduce(
            DataFrame.union,
            (
                _to_quarantine_records(table, df)
                for table, df in _find_violations(helpdesk)
            ),
        )
    )

    checked_counts = (
        helpdesk[table]
        .groupBy()
        .count()
        .select(explode(lit(rules)), "count")
        .toDF("rule_name", "checked_rows")
        for table, rules in RULES.items()
    )
    violation_counts = (
        quarantine.read().groupBy("rule_name").agg(F.sum("copies").alias("bad_rows"))
    )
    return (
        reduce(DataFrame.union, checked_counts)
        .join(violation_counts, "rule_name", "left")
        .fillna(0)
    )


def get_quarantine_table(spark: SparkSession, store: str) -> PartitionedTable:
    """Return the table of invalid rows from the last validation: (rule_name, table_name, record as JSON, copies)."""
    return PartitionedTable(spark, f"{store}/quarantine", {"rule": col("rule_name")})


def _find_violations(helpdesk: Helpdesk) -> list[tuple[str, DataFrame]]:
    """Return (source table, invalid rows) pairs, with each row tagged with the `rule_name` it violates."""

    def tag_with_rule(rule: str, df: DataFrame) -> DataFrame:
        return df.withColumn("rule_name", lit(rule))

    def check_foreign_key(
        rule: str, table: str, column: str, ref_table: str, ref_column: str
    ) -> tuple[str, DataFrame]:
        return table, tag_with_rule(
            rule,
            _find_orphan_rows(
                helpdesk[table], column, helpdesk[ref_table].select(ref_column)
            ),
        )

    is_invalid_status = (col("field_name") == "status") & ~col("value").isin(
        *STATUSES
    ).eqNullSafe(True)
    return [
        (HISTORY, _find_invalid_history(helpdesk)),
        (
            HISTORY,
            tag_with_rule(
                "history_bad_status", helpdesk[HISTORY].where(is_invalid_status)
            ),
        ),
        (
            HISTORY,
            tag_with_rule(
                "history_repeat", _find_duplicates(helpdesk[HISTORY], CHANGE_COLUMNS)
            ),
        ),
        (
            COMMENTS,
            tag_with_rule(
                "comment_repeat", _find_duplicates(helpdesk[COMMENTS], ("id",))
            ),
        ),
        check_foreign_key("comment_unknown_user", COMMENTS, "user_id", USERS, "id"),
        check_foreign_key(
            "ticket_no_schedule", TICKETS, "id", ASSIGNMENTS, "ticket_id"
        ),
        check_foreign_key(
            "assignment_unknown_schedule", ASSIGNMENTS, "schedule_id", SCHEDULES, "id"
        ),
        check_foreign_key(
            "schedule_unknown_zone", SCHEDULES, "time_zone", ZONES, "time_zone"
        ),
        check_foreign_key(
            "event_unknown_policy",
            SLA_EVENTS,
            "sla_policy_id",
            POLICIES,
            "sla_policy_id",
        ),
    ]


def _fetch_rows_by_key(
    df: DataFrame, flagged_keys: DataFrame, join_key: str
) -> DataFrame:
    """Return the full rows for keys flagged using a narrow projection. With few keys, `df` is not shuffled."""
    flagged_keys, key_count = materialize_and_count(flagged_keys)
    return lookup_join(df, flagged_keys, join_key, key_count)


def _find_orphan_rows(df: DataFrame, column: str, reference_df: DataFrame) -> DataFrame:
    unmatched_keys = (
        df.select(column)
        .distinct()
        .join(reference_df.toDF(column).distinct(), column, "left_anti")
    )
    return _fetch_rows_by_key(df, unmatched_keys, column).unionByName(
        df.where(col(column).isNull())
    )


def _find_invalid_history(helpdesk: Helpdesk) -> DataFrame:
    """Return history rows that have no matching ticket or that predate their ticket's creation."""
    rule = when(col("created_at").isNull(), "history_orphan").when(
        col("updated") < col("created_at"), "history_before_creation"
    )
    earliest_updates = (
        helpdesk[HISTORY].groupBy("ticket_id").agg(F.min("updated").alias("updated"))
    )
    flagged_tickets = (
        earliest_updates.join(
            select_tickets(helpdesk, "created_at"), "ticket_id", "left"
        )
        .where(rule.isNotNull())
        .drop("updated")
    )
    return (
        _fetch_rows_by_key(helpdesk[HISTORY], flagged_tickets, "ticket_id")
        .where(rule.isNotNull())
        .withColumn("rule_name", rule)
    )


def _find_duplicates(df: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    """Return all but the first synced copy of each key. A window partition holds one row per distinct sync time."""
    hashed_df = df.withColumn("hash", xxhash64(*key_columns))
    duplicate_hashes = (
        hashed_df.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    counts_df = (
        _fetch_rows_by_key(hashed_df, duplicate_hashes, "hash")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
    )
    is_first = col("synced_at") == F.min("synced_at").over(
        Window.partitionBy(*key_columns)
    )
    return counts_df.withColumn("copies", col("copies") - is_first.cast("int")).where(
        col("copies") > 0
    )


def _to_quarantine_records(table: str, df: DataFrame) -> DataFrame:
    return df.select(
        "rule_name",
        lit(table).alias("table_name"),
        to_json(struct(*SCHEMAS[table].names)).alias("record"),
        (col("copies") if "copies" in df.columns else lit(1).cast("long")).alias(
            "copies"
        ),
    )
