"""Load the raw ticket change feed and merge it into a stored ticket table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    when,
)

from deskmeter.operators.ranking import first_per_key
from deskmeter.operators.temporal import combine
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import FEED, TICKETS
from deskmeter.sources.stored import KeyedTable
from deskmeter.workspace import materialize, new_checkpoint_path

# Payload schema: field name -> (required JSON type, target column type).
PAYLOAD_FIELDS = {
    "created_at": ("STRING", "timestamp_ntz"),
    "requester_id": ("BIGINT", "bigint"),
    "assignee_id": ("BIGINT", "bigint"),
    "subject": ("STRING", "string"),
}
_UTC_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def ticket_feed_load(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Parse the feed, write valid messages to `<store>/accepted` and the rest to `<store>/quarantine`, and return both."""
    store = store or new_checkpoint_path(spark, "feed")
    messages = materialize(parse_messages(open_helpdesk(spark, source)[FEED]))
    envelope_columns = ["message_id", "ticket_id", "op"]
    is_valid = col("reject_reason").isNull()
    accepted_table = KeyedTable(spark, f"{store}/accepted")
    quarantine_table = KeyedTable(spark, f"{store}/quarantine")
    accepted_table.replace(
        messages.where(is_valid).select(*envelope_columns, *PAYLOAD_FIELDS)
    )
    quarantine_table.replace(
        messages.where(~is_valid).select(*envelope_columns, "reject_reason", "payload")
    )
    return combine(quarantine_table.read().drop("payload"), accepted_table.read())


def ticket_feed_merge(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Merge the valid messages into a stored copy of the ticket table and return it.

    The message with the highest id per ticket takes precedence, regardless of arrival order. Deleted tickets are kept
    as tombstones and excluded from the result, so a late-arriving older upsert cannot restore them.
    """
    helpdesk = open_helpdesk(spark, source)
    table = KeyedTable(
        spark, f"{store or new_checkpoint_path(spark, 'feed')}/ticket", ["id"]
    )
    if not table.exists:
        initial_metadata = {
            "last_message_id": lit(None).cast("long"),
            "deleted": lit(False),
        }
        table.replace(
            helpdesk[TICKETS]
            .select("id", *PAYLOAD_FIELDS)
            .withColumns(initial_metadata)
        )

    valid_messages = parse_messages(helpdesk[FEED]).where(col("reject_reason").isNull())
    latest_messages = first_per_key(
        valid_messages, ["ticket_id"], [desc("message_id")]
    ).withColumnRenamed("ticket_id", "id")
    table.merge(
        latest_messages.join(table.read().select("id", "last_message_id"), "id", "left")
        .where(
            col("last_message_id").isNull()
            | (col("message_id") > col("last_message_id"))
        )
        .select(
            "id",
            *PAYLOAD_FIELDS,
            col("message_id").alias("last_message_id"),
            (col("op") == "delete").alias("deleted"),
        )
    )
    return table.read().where(~col("deleted")).drop("deleted")


def parse_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate and validate messages, adding `reject_reason` and, for valid upserts, the `PAYLOAD_FIELDS`."""
    parsed = (
        feed.select("message_id", "ticket_id", "op", "payload")
        .distinct()
        .withColumn("body", _parse_json_object(col("payload")))
        .withColumns({field: _parse_typed_field(field) for field in PAYLOAD_FIELDS})
    )

    def is_invalid_user_id(field: str) -> Column:
        return col(field).isNull() & col(f"body.{field}").isNotNull()

    reject_reason = (
        when(col("ticket_id").isNull(), "no_key")
        .when(col("op") == "delete", None)
        .when(~col("op").eqNullSafe("upsert"), "bad_op")
        .when(col("body").isNull(), "bad_json")
        .when(col("created_at").isNull(), "bad_created_at")
        .when(
            is_invalid_user_id("requester_id") | is_invalid_user_id("assignee_id"),
            "bad_user",
        )
    )
    is_valid_upsert = col("reject_reason").isNull() & (col("op") == "upsert")
    return (
        parsed.withColumn("reject_reason", reject_reason)
        .withColumns(
            {field: when(is_valid_upsert, col(field)) for field in PAYLOAD_FIELDS}
        )
        .drop("body")
    )


def _parse_json_object(payload: Column) -> Column:
    """Parse the `PAYLOAD_FIELDS` into a struct of strings, or return null unless `payload` is exactly one JSON object.

    Spark stops parsing after the first value. To reject trailing content, the payload must be well-formed both as the
    only element of an array and as an object member, which allows only whitespace after the value.
    """
    schema = ", ".join(f"{field} STRING" for field in PAYLOAD_FIELDS)
    parsed_wrapper = from_json(
        concat(lit('{"body":'), payload, lit("}")),
        f"body STRUCT<{schema}>, _corrupt_record STRING",
        _STRICT_JSON_OPTIONS,
    )
    is_single_value = json_array_length(concat(lit("["), payload, lit("]"))) == 1
    return when(
        is_single_value & parsed_wrapper["_corrupt_record"].isNull(),
        parsed_wrapper["body"],
    )


def _parse_typed_field(field: str) -> Column:
    """Parse a payload field, returning null unless it has the declared JSON type.

    VARIANT preserves the original JSON type, whereas a typed parse would coerce it. Each field is parsed separately
    because VARIANT rejects objects with duplicate keys.
    """
    json_type, column_type = PAYLOAD_FIELDS[field]
    variant = from_json("payload", f"{field} VARIANT", _STRICT_JSON_OPTIONS)[field]
    value = when(schema_of_variant(variant) == json_type, variant.try_cast(json_type))
    if column_type == "timestamp_ntz":
        value = when(value.rlike(_UTC_TIMESTAMP_PATTERN), value)
    return value.try_cast(column_type)
