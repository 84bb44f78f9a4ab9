"""The declared schemas of the synced helpdesk tables. All timestamps are UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TICKETS = "ticket"
HISTORY = "ticket_field_history"
COMMENTS = "ticket_comment"
USERS = "helpdesk_user"
ASSIGNMENTS = "ticket_schedule"
SLA_EVENTS = "sla_policy_event"
FEED = "ticket_feed"
SCHEDULES = "business_schedule"
POLICIES = "sla_policy_metric_history"
ZONES = "time_zone"
DAYLIGHT = "daylight_time"
TIME_ENTRIES = "time_entry"
EVENT_LOG = "events"

_LONG = LongType()
_TEXT = StringType()
_FLAG = BooleanType()
_TIME = TimestampNTZType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    TICKETS: _table(
        id=_LONG,
        created_at=_TIME,
        requester_id=_LONG,
        assignee_id=_LONG,
        channel=_TEXT,
        subject=_TEXT,
        followup_of=_LONG,
        synced_at=_TIME,
    ),
    HISTORY: _table(
        ticket_id=_LONG,
        field_name=_TEXT,
        value=_TEXT,
        updated=_TIME,
        user_id=_LONG,
        synced_at=_TIME,
    ),
    COMMENTS: _table(
        id=_LONG,
        ticket_id=_LONG,
        user_id=_LONG,
        created=_TIME,
        public=_FLAG,
        body=_TEXT,
        synced_at=_TIME,
    ),
    USERS: _table(id=_LONG, role=_TEXT, organization_id=_LONG),
    ASSIGNMENTS: _table(
        ticket_id=_LONG, schedule_id=_LONG, created_at=_TIME, synced_at=_TIME
    ),
    SLA_EVENTS: _table(
        ticket_id=_LONG,
        metric=_TEXT,
        instance_id=_LONG,
        time=_TIME,
        sla_policy_id=_LONG,
        synced_at=_TIME,
    ),
    FEED: _table(
        message_id=_LONG, ticket_id=_LONG, op=_TEXT, payload=_TEXT, synced_at=_TIME
    ),
    SCHEDULES: _table(
        id=_LONG,
        time_zone=_TEXT,
        start_time=_LONG,
        end_time=_LONG,
        start_time_utc=_LONG,
        end_time_utc=_LONG,
    ),
    POLICIES: _table(
        sla_policy_id=_LONG,
        metric=_TEXT,
        priority=_TEXT,
        target=_LONG,
        business_hours=_FLAG,
        sla_policy_updated_at=_TIME,
    ),
    ZONES: _table(time_zone=_TEXT, standard_offset=_LONG),
    DAYLIGHT: _table(
        time_zone=_TEXT, daylight_start=_TIME, daylight_end=_TIME, daylight_offset=_LONG
    ),
    TIME_ENTRIES: _table(
        id=_LONG,
        ticket_id=_LONG,
        user_id=_LONG,
        group_id=_TEXT,
        activity=_TEXT,
        started_at=_TIME,
        seconds=_LONG,
        synced_at=_TIME,
    ),
    EVENT_LOG: _table(ts=_TIME, user_id=_LONG, event_type=_TEXT, value=DoubleType()),
}

# The event time column of each event table (tables with many rows per ticket).
EVENT_TIME_COLUMNS = {
    HISTORY: "updated",
    COMMENTS: "created",
    ASSIGNMENTS: "created_at",
    SLA_EVENTS: "time",
}

# The arrival (ingestion) time column of each table that has one.
ARRIVAL_TIME_COLUMNS = {
    table: "synced_at"
    for table, schema in SCHEMAS.items()
    if "synced_at" in schema.names
}
ARRIVAL_TIME_COLUMNS[POLICIES] = "sla_policy_updated_at"


class SchemaError(ValueError):
    """Raised when a source table or column is missing, a column has the wrong type, or rows are inconsistent."""


def validate_schema(table: str, actual_schema: StructType) -> None:
    """Raise a `SchemaError` listing every declared column that is missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{table}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise SchemaError("; ".join(errors))
