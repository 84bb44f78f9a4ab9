"""Job that loads the ticket tables into a `TicketStore`."""

import hashlib
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from deskmeter.dates import run_dates
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    HISTORY,
    SLA_EVENTS,
    TICKETS,
)
from deskmeter.sources.ticket_store import (
    TICKET_ID_COLUMNS,
    TicketStore,
    choose_bucket_count,
)

_ROW_COUNT_COLUMNS = {
    HISTORY: "history_rows",
    COMMENTS: "comment_rows",
    ASSIGNMENTS: "assignment_rows",
    SLA_EVENTS: "event_rows",
}


def ticket_store_load(
    spark: SparkSession,
    source: str,
    schema: str | None = None,
    store: str | None = None,
    buckets: int | None = None,
    first_sync: datetime | None = None,
) -> DataFrame:
    """Load the five ticket tables into a bucketed, partitioned store and return the row counts per ticket.

    Rows synced before `first_sync` form the initial load and the rest an incremental load. Reruns append only new rows.
    The default `schema` is derived from the source folder path; reports can then use 'catalog:<schema>' as a source.
    """
    schema = (
        schema
        or f"ticket_store_{hashlib.sha256(str(source).encode()).hexdigest()[:12]}"
    )
    helpdesk = Helpdesk.from_files(spark, str(source))
    first_sync = run_dates.get("first_sync", first_sync)
    ticket_store = TicketStore(
        spark, schema, store, buckets or choose_bucket_count(helpdesk)
    )
    ticket_store.load(helpdesk, until=first_sync)
    ticket_store.load(helpdesk, since=first_sync)
    ticket_store.link_other_tables(source)
    return count_rows_per_ticket(ticket_store.helpdesk())


def count_rows_per_ticket(helpdesk: Helpdesk) -> DataFrame:
    """Return per-table row counts, the status row count and the last sync time for each ticket ID in the five tables."""

    def count_by_ticket(table: str, df: DataFrame) -> DataFrame:
        is_status = col("field_name") == "status" if table == HISTORY else lit(False)
        return df.groupBy(col(TICKET_ID_COLUMNS[table]).alias("ticket_id")).agg(
            lit(table).alias("table"),
            count("*").alias("rows"),
            count_if(is_status).alias("status_rows"),
            F.max("synced_at").alias("synced_at"),
        )

    event_counts = (
        helpdesk.per_ticket(table, partial(count_by_ticket, table))
        for table in _ROW_COUNT_COLUMNS
    )
    table_col = col("table")
    row_count = col("rows")
    return (
        reduce(
            DataFrame.union, event_counts, count_by_ticket(TICKETS, helpdesk[TICKETS])
        )
        .groupBy("ticket_id")
        .agg(
            bool_or(table_col == TICKETS).alias("in_ticket"),
            *(
                F.sum(when(table_col == table, row_count).otherwise(0)).alias(name)
                for table, name in _ROW_COUNT_COLUMNS.items()
            ),
            F.sum("status_rows").alias("status_rows"),
            F.max("synced_at").alias("last_synced_at"),
        )
    )
