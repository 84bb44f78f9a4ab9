"""Column expressions for null handling and for aggregating durations by wait type."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from deskmeter.vocabulary import NONE_LABEL, WAIT_STATUSES


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def strict_greatest(*values: Column) -> Column:
    """Return the greatest value, or null if any value is null. Spark's `greatest` skips nulls."""
    return when(all_of(value.isNotNull() for value in values), greatest(*values))


def strict_least(*values: Column) -> Column:
    """Return the least value, or null if any value is null. Spark's `least` skips nulls."""
    return when(all_of(value.isNotNull() for value in values), least(*values))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def coalesce_none_label(value: Column | str) -> Column:
    """Replace null with the label '(none)'."""
    return coalesce(value, lit(NONE_LABEL))


def wait_time_for_status(wait_type: str, status: Column, duration: Column) -> Column:
    """Return `duration` if `status` counts toward `wait_type`, otherwise 0; null if `duration` is null."""
    return duration * when(status.isin(*WAIT_STATUSES[wait_type]), 1).otherwise(0)
