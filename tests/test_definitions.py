"""Check that every query with a SQL definition returns the same rows and uses a scalable physical plan."""

import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from deskmeter import api
from deskmeter.definitions import list_definitions
from deskmeter.operators.joins import BROADCAST_ROWS_SETTING
from tests.comparison import assert_matches_definition

pytestmark = pytest.mark.overlap

DEFINED_QUERIES = sorted(set(list_definitions()) & set(api.__all__))

_CROSS_JOIN_OR_PYTHON_UDF = re.compile(r"CartesianProduct|NestedLoopJoin|EvalPython")
_UNPARTITIONED_WINDOW = re.compile(
    r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )"
)


@pytest.mark.parametrize("name", ["ticket_metrics_multi", "sla_breach_times"])
def test_matches_when_lookups_are_too_large_to_broadcast(
    spark, awkward, tmp_path, name
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastExchange" not in _check_query_and_get_plan(
        session, name, awkward, tmp_path
    )


def _check_query_and_get_plan(
    spark: SparkSession, name: str, source: str, output_dir: Path
) -> str:
    """Compare a query with its definition and return its physical plan."""
    query = getattr(api, name)
    output_options = {"store": str(output_dir), "schema": output_dir.name}
    options = {
        option: value
        for option, value in output_options.items()
        if option in inspect.signature(query).parameters
    }
    result = query(spark, source, **options)
    assert_matches_definition(result, name, source)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not _CROSS_JOIN_OR_PYTHON_UDF.search(plan)
    assert not _UNPARTITIONED_WINDOW.search(plan)
    return plan
