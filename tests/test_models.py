"""Test the models for held-out accuracy on the sample dataset and complete, valid output on edge-case data."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, concat, lit, translate

from deskmeter import api
from deskmeter.definitions import build_definition_sql
from deskmeter.models.fitting import (
    load_or_fit_model,
    build_feature_encoder,
    categorical_features,
)
from deskmeter.models.segments import SEGMENT_MEASURES
from deskmeter.models.staffing import queueing_probability
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    HISTORY,
    POLICIES,
    SLA_EVENTS,
    TICKETS,
    USERS,
)
from tests.comparison import assert_same_table, create_df, collect_rows, run_sql
from tests.made_up import at, edge_case_calendars, write_source

pytestmark = pytest.mark.overlap


def _roc_auc(truth: pd.Series, risk: pd.Series) -> float:
    positives = truth.sum()
    return (
        (risk.rank()[truth].sum() - positives * (positives + 1) / 2)
        / positives
        / (~truth).sum()
    )


def _accuracy(truth: pd.Series, suggested: pd.Series) -> float:
    return (truth == suggested).mean()


def _gain_over_constant_baseline(truth: pd.Series, estimate: pd.Series) -> float:
    log_truth = np.log1p(truth)
    return (
        1
        - (log_truth - np.log1p(estimate)).abs().mean()
        / (log_truth - log_truth.median()).abs().mean()
    )


# Model name -> (SQL definition of the held-out rows to score, evaluation metric, minimum acceptable score).
SUPERVISED_MODELS = {
    "reply_breach_risk": ("held_out_reply_clocks", _roc_auc, 0.62),
    "reopen_risk": ("held_out_first_solves", _roc_auc, 0.62),
    "group_routing": ("held_out_first_groups", _accuracy, 0.6),
    "resolution_time_estimate": (
        "held_out_resolution_minutes",
        _gain_over_constant_baseline,
        0.05,
    ),
}


@pytest.mark.parametrize("on_sample", [True, False], ids=["sample", "awkward"])
@pytest.mark.parametrize("name", SUPERVISED_MODELS)
def test_saved_model_scores_all_held_out_rows(
    spark, spark_at_scale, sample_data, awkward, tmp_path, name, on_sample
):
    held_out_definition, metric_fn, min_score = SUPERVISED_MODELS[name]
    session, source = (
        (spark, str(sample_data / "sf0.01")) if on_sample else (spark_at_scale, awkward)
    )
    scored = getattr(api, name)(session, source, str(tmp_path)).toArrow()
    *_, label_col, prediction_col = scored.column_names
    assert_same_table(
        scored.drop_columns(prediction_col),
        run_sql(build_definition_sql(held_out_definition), source),
    )
    assert list(tmp_path.glob("*/*/stages"))
    scored_pdf = scored.to_pandas()
    assert scored_pdf[prediction_col].notna().all()
    assert (
        not on_sample
        or metric_fn(scored_pdf[label_col], scored_pdf[prediction_col]) >= min_score
    )


def test_saved_routing_model_ignores_case_and_whitespace_without_refitting(
    spark, sample_data, tmp_path
):
    helpdesk = Helpdesk.from_files(spark, str(sample_data / "sf0.001"))
    store = str(tmp_path)
    expected_df = api.group_routing(spark, helpdesk, store)
    recent_df = helpdesk[TICKETS].where("created_at >= TIMESTAMP_NTZ '2023-11-01'")
    mixed_case_df = recent_df.withColumn(
        "subject", concat(lit(" "), translate("subject", "aeiklmnt", "AEIKLMNT"))
    )
    actual_df = api.group_routing(
        spark, helpdesk.with_tables({TICKETS: mixed_case_df}), store, refit=False
    )
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def test_empty_training_set_raises(spark, awkward):
    with pytest.raises(ValueError, match="no rows to learn from"):
        api.group_routing(spark, awkward, training_end=at("2000-01-01"))


def test_reopen_risk_does_not_leak_post_solve_events(spark, awkward, tmp_path):
    scored_df = api.reopen_risk(spark, awkward, str(tmp_path)).drop("reopened")
    helpdesk = Helpdesk.from_files(spark, awkward)
    truncated_history_df = (
        helpdesk[HISTORY]
        .join(scored_df, "ticket_id", "left")
        .where("solved_at IS NULL OR updated <= solved_at")
    )
    rescored_df = api.reopen_risk(
        spark,
        helpdesk.with_tables({HISTORY: truncated_history_df.drop("solved_at", "risk")}),
        str(tmp_path),
    )
    assert not rescored_df.where("reopened").count()
    assert dict(collect_rows(rescored_df.select("ticket_id", "risk"))) == pytest.approx(
        dict(collect_rows(scored_df.drop("solved_at")))
    )


def test_forecast_beats_recent_mean_baseline_without_leakage(spark, sample_data):
    source = str(sample_data / "sf0.1")
    tickets = run_sql(
        "SELECT coalesce(channel, '(none)') AS channel, created_at FROM ticket", source
    ).to_pandas()
    recent_mean = (
        tickets[
            tickets.created_at.between("2023-12-20", "2024-01-17", "left")
        ].channel.value_counts()
        / 28
    )
    forecast = api.ticket_volume_forecast(spark, source).toArrow()
    forecast_pdf = forecast.to_pandas()
    assert len(forecast_pdf) == 28 * tickets.channel.nunique()
    assert (
        forecast_pdf.actual_count.sum()
        == tickets.created_at.between("2024-01-17", "2024-02-14", "left").sum()
    )
    predictions = forecast_pdf.forecast_count, forecast_pdf.channel.map(recent_mean)
    error, baseline_error = (
        (forecast_pdf.actual_count - prediction).abs().sum()
        for prediction in predictions
    )
    assert error <= 0.8 * baseline_error

    helpdesk = Helpdesk.from_files(spark, source)
    truncated_source = helpdesk.with_tables(
        {TICKETS: helpdesk[TICKETS].where("created_at < TIMESTAMP_NTZ '2024-01-17'")}
    )
    truncated_forecast_df = api.ticket_volume_forecast(spark, truncated_source).drop(
        "actual_count"
    )
    assert_same_table(
        truncated_forecast_df.toArrow(), forecast.drop_columns("actual_count")
    )


def test_segments_have_low_inertia_and_correct_statistics(spark, sample_data):
    source = str(sample_data / "sf0.001")
    metrics = (
        run_sql(build_definition_sql("ticket_metrics_multi"), source)
        .to_pandas()
        .set_index("ticket_id")
        .sort_index()
    )
    features = np.log1p(metrics[list(SEGMENT_MEASURES)].fillna(0))
    segments = (
        api.lifecycle_segments(spark, source)
        .toArrow()
        .to_pandas()
        .set_index("ticket_id")
        .sort_index()
    )
    assert (
        segments.index.equals(features.index)
        and segments.segment_id.between(0, 5).all()
    )
    assert segments.segment_size.equals(
        segments.segment_id.map(segments.segment_id.value_counts())
    )
    squared_distances = (
        (features - features.groupby(segments.segment_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert np.allclose(segments.squared_distance, squared_distances)
    assert (
        squared_distances.sum()
        <= 0.25 * ((features - features.mean()) ** 2).sum().sum()
    )


def test_breach_factors_cover_all_completed_clocks_and_detect_priority_effect(
    spark, sample_data
):
    source = str(sample_data / "sf0.01")
    completed = (
        run_sql(build_definition_sql("sla_outcomes"), source)
        .to_pandas()
        .query("outcome != 'active'")
    )
    expected = (
        (completed.outcome == "breached")
        .groupby(completed.sla_policy_id)
        .agg(["size", "sum"])
    )
    levels = api.sla_breach_drivers(spark, source).toArrow().to_pandas()
    for _, factor_levels in levels.groupby("factor"):
        assert np.array_equal(
            factor_levels.groupby("sla_policy_id")[
                ["clock_count", "breach_count"]
            ].sum(),
            expected,
        )
    top_policy_levels = levels[
        levels.sla_policy_id == expected["size"].idxmax()
    ].set_index(["factor", "level"])
    assert (
        top_policy_levels.odds_ratio["priority", "urgent"]
        > 1
        > top_policy_levels.odds_ratio["priority", "low"]
    )
    assert set(top_policy_levels.factor_rank) == set(
        range(1, levels.factor.nunique() + 1)
    )


def test_queueing_probability_matches_erlang_c_formula(spark):
    cases_df = create_df(
        spark,
        [(1, 0.5), (3, 2.0), (14, 10.0), (120, 100.0)],
        "agents long, load double",
    )
    for agents, load, actual in collect_rows(
        cases_df.select("*", queueing_probability(col("agents"), col("load")))
    ):
        numerator = load**agents / math.factorial(agents) * agents / (agents - load)
        assert actual == pytest.approx(
            numerator
            / (numerator + sum(load**k / math.factorial(k) for k in range(agents)))
        )


def test_staffing_covers_all_requests_and_meets_attainment_goal(spark, awkward):
    staffing = (
        api.staffing_needs(spark, awkward, handling_minutes=600.0, goal=0.95)
        .toArrow()
        .to_pandas()
    )
    clocks = run_sql(build_definition_sql("sla_metric_by_ticket"), awkward).to_pandas()
    assert (
        staffing.request_count.sum() == clocks.metric.str.endswith("reply_time").sum()
    )
    assert not staffing.duplicated(
        ["group_id", "time_zone", "local_weekday", "local_hour"]
    ).any()
    assert (
        staffing.expected_attainment
        >= 0.95 * (1 - staffing.missed_while_closed / staffing.request_count)
    ).all()
    assert "(none)" in set(staffing.time_zone)
    assert (
        staffing.agents_needed > 10 * staffing.requests_per_hour
    ).all() and staffing.agents_needed.nunique() > 1


def _build_reply_clock_tables(clock_starts, schedule=1):
    """Build source tables with one 60-minute first-reply SLA clock per ticket.

    Policy 1 uses business hours and policy 2 uses calendar hours.
    """
    clocks = list(enumerate(clock_starts))
    return edge_case_calendars() | {
        USERS: [(1, "agent", None)],
        POLICIES: [
            (policy_id, "first_reply_time", "low", 60, policy_id == 1, at("2023-01-01"))
            for policy_id in (1, 2)
        ],
        HISTORY: [
            (ticket_id, "priority", "low", time, 1, time)
            for ticket_id, (time, _) in clocks
        ],
        ASSIGNMENTS: [
            (ticket_id, schedule, time, time) for ticket_id, (time, _) in clocks
        ],
        SLA_EVENTS: [
            (ticket_id, "reply_time", 1, time, policy_id, time)
            for ticket_id, (time, policy_id) in clocks
        ],
    }


def test_staffing_across_weekend_and_dst_transition(spark, tmp_path):
    # Schedule 1 opens on Monday at 13:00 UTC before 2023-11-05 and at 14:00 UTC after; both are 09:00 local time.
    saturday_starts = [
        (at(day), policy_id)
        for day in ("2023-10-28 12:00", "2023-11-04 12:00")
        for policy_id in (1, 2)
    ]
    source = write_source(
        tmp_path,
        _build_reply_clock_tables([*saturday_starts, (at("2023-11-06 13:01"), 2)]),
    )
    (slot,) = api.staffing_needs(spark, source).collect()
    assert (*slot[:4], slot.request_count, slot.missed_while_closed) == (
        "(none)",
        "West",
        1,
        9,
        5,
        2,
    )

    # Erlang C for three agents; two agents narrowly miss the goal. Two requests have 60 minutes left, and one has 1.
    load = (
        15
        / 60
        * 5
        / ((at("2023-11-06 13:01") - at("2023-10-28 12:00")) / timedelta(weeks=1))
    )
    on_time_probs = [
        1
        - load**3 / (6 + 4 * load + load**2) * math.exp((load - 3) * minutes_left / 15)
        for minutes_left in (60, 60, 1)
    ]
    assert (slot.agents_needed, slot.expected_attainment) == (
        3,
        pytest.approx(sum(on_time_probs) / 5),
    )


def test_random_transfers_have_odds_ratios_near_one(spark, tmp_path):
    rng = random.Random(9)
    minute = timedelta(minutes=1)
    starts = [at("2023-06-01") + 20 * ticket_id * minute for ticket_id in range(4000)]
    tables = _build_reply_clock_tables([(start, 2) for start in starts], schedule=2) | {
        COMMENTS: []
    }
    for ticket_id, start in enumerate(starts):
        replied_at = start + rng.randrange(120) * minute
        tables[COMMENTS].append(
            (ticket_id, ticket_id, 1, replied_at, True, "", replied_at)
        )
        for index, offset in enumerate(
            sorted(rng.sample(range(-90, 90), rng.randint(1, 6)))
        ):
            transferred_at = start + offset * minute
            tables[HISTORY].append(
                (
                    ticket_id,
                    "group_id",
                    str((ticket_id + index) % 3),
                    transferred_at,
                    1,
                    transferred_at,
                )
            )
    transfers = (
        api.sla_breach_drivers(spark, write_source(tmp_path, tables))
        .where("factor = 'transfers'")
        .collect()
    )
    assert len(transfers) == 3 and all(
        0.85 < level.odds_ratio < 1.15 for level in transfers
    )


def test_rare_category_in_high_cardinality_feature_affects_prediction(spark):
    common_rows = [(f"g{i % 5000}", 0.0) for i in range(10_000)]
    train_df = create_df(
        spark, [*common_rows, ("rare", 1.0)], "group string, label double"
    ).select("*", categorical_features(group="group"))
    model = load_or_fit_model(
        "rare_trait",
        [build_feature_encoder(), LinearRegression(regParam=0.001)],
        train_df,
        None,
        refit=True,
    )
    scores = dict(collect_rows(model.transform(train_df).select("group", "prediction")))
    assert scores.pop("rare") > 0.5 > max(scores.values())


@pytest.mark.parametrize(
    "name", ["lifecycle_segments", "sla_breach_drivers", "staffing_needs"]
)
def test_reports_fit_on_full_dataset_return_no_rows_for_empty_input(
    spark, tmp_path, name
):
    assert not collect_rows(getattr(api, name)(spark, write_source(tmp_path, {})))
