"""Create the views and SQL functions in a catalog schema, and pin the as-of time a session queries them at."""

from datetime import datetime
from importlib.resources import files

from pyspark.sql import SparkSession

from deskmeter.functions.times import to_naive_utc
from deskmeter.operators.hot_keys import MAX_HOT_KEYS, hot_rows
from deskmeter.plans.calendars import validate_schedules
from deskmeter.plans.metrics.durations import DURATION_EVENTS, minute_columns
from deskmeter.plans.metrics.waits import WAIT_COLUMNS
from deskmeter.sources.catalog import create_schema, literal, quoted
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    DAYLIGHT,
    EVENT_TIME_COLUMNS,
    POLICIES,
    SCHEDULES,
    TICKETS,
    USERS,
    ZONES,
)
from deskmeter.vocabulary import END_OF_TIME, WAIT_STATUSES, ScheduleMode

# A view runs with the config captured at creation. It only inherits catalog configs from the querying session.
AS_OF_SETTING = "spark.sql.catalog.deskmeter.asOf"

# Spark substitutes `${setting}` whenever it parses a statement. Escaping the dollar sign through a separate config
# makes the view definition store a reference to `AS_OF_SETTING` instead of its current value.
_DOLLAR_SETTING = "spark.deskmeter.dollarSign"
_PINNED_TIME_SQL = "'${" + _DOLLAR_SETTING + "}{" + AS_OF_SETTING + "}'"

_SHARED_VIEWS = (
    "busy_tickets",
    "opening_hours",
    "ticket_replies",
    "ticket_solves",
    "status_writes",
    "status_stretches",
)
_SERVICE_LEVEL_VIEWS = (
    "sla_metric_by_ticket",
    "clock_pauses",
    "clock_pause_totals",
    "daylight_weeks",
    "local_hours",
    "clock_schedules",
    "clock_credits",
    "clock_horizons",
    "clock_ledger",
    "sla_response_time_targets",
)


def define_functions(spark: SparkSession, schema: str) -> None:
    """Create or replace the time-rule SQL functions in `schema`. Use `DESCRIBE FUNCTION` for their documentation."""
    create_schema(spark, schema)
    for function_sql in (
        _read_sql("functions").format(schema=quoted(schema)).split(";")[:-1]
    ):
        spark.sql(f"CREATE OR REPLACE FUNCTION {quoted(schema)}.{function_sql.strip()}")


def define_views(
    spark: SparkSession,
    source_schema: str,
    schema: str,
    mode: ScheduleMode = ScheduleMode.MULTIPLE,
) -> list[str]:
    """Create or replace the seven output views and their intermediate views in `schema`, and return all view names.

    Each view selects from the tables in `source_schema` and from earlier views, so it reflects the data at query
    time. Open waits and pauses also end at query time, unless the querying session calls `pin_as_of`.
    """
    helpdesk = Helpdesk.from_catalog(spark, source_schema)
    helpdesk.check(
        [TICKETS, *EVENT_TIME_COLUMNS, USERS, SCHEDULES, POLICIES, ZONES, DAYLIGHT]
    )
    validate_schedules(helpdesk)
    create_schema(spark, schema)

    # Use an isolated session so the views do not capture a pinned as-of time or any other temporary config.
    ddl_session = spark.newSession()
    pin_as_of(ddl_session, None)
    ddl_session.conf.set(_DOLLAR_SETTING, "$")
    ddl_session.conf.set("spark.sql.variable.substitute", "true")
    ddl_session.conf.set("spark.sql.ansi.enabled", "true")
    define_functions(ddl_session, schema)
    shared_params = {
        "source": quoted(source_schema),
        "schema": quoted(schema),
        "as_of": f"{quoted(schema)}.reading_time({_PINNED_TIME_SQL})",
        "end_of_time": f"TIMESTAMP_NTZ '{END_OF_TIME}'",
        "minute_columns": ", ".join([*minute_columns(*DURATION_EVENTS), *WAIT_COLUMNS]),
        "wait_sums": _build_wait_sums_sql(),
        "busy_rows": hot_rows(spark),
        "most_busy_tickets": MAX_HOT_KEYS,
    }
    views = _get_view_definitions(ScheduleMode(mode))
    for name, (template_name, view_params) in views.items():
        query = _read_sql(template_name).format(
            name=name, **shared_params, **view_params
        )
        ddl_session.sql(f"CREATE OR REPLACE VIEW {quoted(schema)}.{name} AS\n{query}")
    return list(views)


def pin_as_of(spark: SparkSession, as_of: datetime | None) -> None:
    """Set the time at which open waits and pauses end in this session's later queries. None means query time.

    The SQL equivalent is `SET spark.sql.catalog.deskmeter.asOf = 2024-02-01 00:00:00`, or `RESET` with the same key.
    """
    spark.conf.set(
        AS_OF_SETTING, to_naive_utc(as_of).isoformat(sep=" ") if as_of else ""
    )


def _get_view_definitions(mode: ScheduleMode) -> dict[str, tuple[str, dict[str, str]]]:
    """Map each view name to its SQL template and view-specific parameters, in dependency order."""
    views = {name: (name, {}) for name in _SHARED_VIEWS}
    if mode == ScheduleMode.MULTIPLE:
        views["schedule_versions"] = "multiple/schedule_versions", {}
    for duration, event in DURATION_EVENTS.items():
        events_view, join_type = (
            ("ticket_replies", "LEFT")
            if duration == "reply_time"
            else ("ticket_solves", "INNER")
        )
        view_params = {"event": event, "events": events_view, "listed": join_type}
        if mode == ScheduleMode.SINGLE:
            views[f"schedule_before_{event}"] = "single/schedule_before", view_params
        views[duration] = f"{mode}/duration", view_params
    views["wait_times"] = f"{mode}/wait_times", {}
    return views | {
        name: (name, {}) for name in ("ticket_metrics", *_SERVICE_LEVEL_VIEWS)
    }


def _build_wait_sums_sql() -> str:
    return ", ".join(
        f"sum({time_basis} * if(status IN ({', '.join(map(literal, statuses))}), 1, 0)) AS {wait_type}_time_in_{time_basis}_minutes"
        for wait_type, statuses in WAIT_STATUSES.items()
        for time_basis in ("calendar", "business")
    )


def _read_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.spark.sql").read_text(encoding="utf-8")
