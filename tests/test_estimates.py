"""Compare approximate aggregations and samples with exact results."""

import math

import pytest

from deskmeter import api
from deskmeter.definitions import build_definition_sql
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import TICKETS
from tests.comparison import collect_rows, run_sql


@pytest.fixture(params=["sample", "awkward"])
def source(request, sample_data, awkward):
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward


def test_status_percentile_rank_error_is_within_half_a_percent(spark, source):
    durations = {}
    for row in run_sql(build_definition_sql("field_versions"), source).to_pylist():
        is_unsolved_status = row["field_name"] == "status" and row["value"] in (
            "new",
            "open",
            "pending",
            "hold",
        )
        if is_unsolved_status and row["replaced"] and row["replaced"] > row["updated"]:
            for month in (f"{row['updated']:%Y-%m}", "(all)"):
                durations.setdefault((row["value"], month), []).append(
                    (row["replaced"] - row["updated"]).total_seconds()
                )

    estimated = collect_rows(api.approx_status_percentiles(spark, source))
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, len(values)) for key, values in durations.items()
    )
    for status, month, count, *estimates in estimated:
        values = sorted(durations[status, month])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_active_count_error_is_within_five_percent(spark, source):
    exact = run_sql(build_definition_sql("exact_active_counts"), source).sort_by(
        "activity_date"
    )
    estimated = sorted(api.approx_active_tickets(spark, source).collect())
    for estimate, expected in zip(estimated, exact.to_pylist(), strict=True):
        assert estimate.activity_date == expected.pop("activity_date")
        assert all(
            abs(estimate[name] - count) <= max(2, 0.05 * count)
            for name, count in expected.items()
        )


def test_busiest_keys_match_exact_heavy_hitters(spark, source):
    history = run_sql(
        "SELECT ticket_id AS ticket, user_id AS user FROM ticket_field_history", source
    ).to_pandas()
    expected = [
        (key_type, key, count, len(history))
        for key_type in history
        for key, count in history[key_type].value_counts().items()
        if 1000 * count >= len(history)
    ]
    assert sorted(collect_rows(api.approx_busiest_keys(spark, source))) == sorted(
        expected
    )


def test_review_sample_is_complete_deterministic_and_unbiased(spark, source):
    strata = run_sql(build_definition_sql("review_strata"), source)
    ids_by_stratum = {
        (row["assignee_id"], row["month_start"]): row["ids"]
        for row in strata.to_pylist()
    }
    sampled = sorted(collect_rows(api.review_sample(spark, source)))
    expected_draws = [
        (*key, draw, len(ids))
        for key, ids in ids_by_stratum.items()
        for draw in (1, 2, 3)
        if draw <= len(ids)
    ]
    assert [(*row[:3], row[4]) for row in sampled] == sorted(expected_draws)
    assert len({row[3] for row in sampled}) == len(sampled)

    ranks = [(ids_by_stratum[row[:2]].index(row[3]) + 0.5) / row[4] for row in sampled]
    assert abs(sum(ranks) / len(ranks) - 0.5) < 1 / math.sqrt(len(ranks))
    helpdesk = Helpdesk.from_files(spark, source)
    repartitioned = helpdesk.with_tables(
        {TICKETS: helpdesk[TICKETS].repartition(5, "created_at")}
    )
    assert sorted(collect_rows(api.review_sample(spark, repartitioned))) == sampled
    assert sorted(collect_rows(api.review_sample(spark, source, seed=1))) != sampled
