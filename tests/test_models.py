"""Test the trained models on held-out months and forms."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, expr, when

from firmwatch.functions.times import month_start, timestamp
from firmwatch.models import funds_series
from firmwatch.models.anomalies import anomaly_scores
from firmwatch.models.distributions import filter_month_on_month
from firmwatch.models.learned_bands import as_bands, learn_bands
from firmwatch.models.queries import LEARN_BEFORE
from firmwatch.models.risk import predict_trigger_risks
from firmwatch.plans.report import flag_changes
from firmwatch.plans.supervision import Supervision
from firmwatch.rules import STANDARD_RULES
from firmwatch.sources.schemas import OWN_FUNDS
from firmwatch.storage.scratch import materialize

FIRST_MONTH = LEARN_BEFORE.date()


@pytest.fixture(scope="module")
def supervision(spark, data_dir):
    return Supervision.over(spark, f"{data_dir}/sf0.1")


@pytest.fixture(scope="module")
def flags(supervision):
    return materialize(supervision.flags(), "flags")


@pytest.fixture(scope="module")
def readings(supervision):
    return materialize(supervision.own_funds(), "own_funds")


@pytest.fixture(scope="module")
def risks(flags):
    return predict_trigger_risks(flags, FIRST_MONTH).toPandas()


@pytest.fixture(scope="module")
def forecasts(readings):
    return funds_series.forecast_series(
        funds_series.build_monthly_series(readings), FIRST_MONTH
    ).toPandas()


def roc_auc(scores, labels):
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    num_positives = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / (num_positives * (len(labels) - num_positives))


def override_from_first_month(df, **overrides):
    is_holdout = col("dates") >= timestamp(LEARN_BEFORE)
    return df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def select_first_month(predictions, columns):
    return (
        predictions[predictions.month == FIRST_MONTH]
        .sort_values("inn")[columns]
        .to_numpy()
    )


def test_risk_model_beats_previous_month_baseline_and_is_calibrated(flags, risks):
    next_month = add_months(month_start("dates"), 1).alias("month")
    baseline_df = (
        flags.groupBy("inn", next_month).agg(F.max("trig").alias("before")).dropna()
    )
    predictions = risks.merge(baseline_df.toPandas(), on=["inn", "month"])
    assert len(predictions) == len(risks) > 500
    assert predictions.risk.between(0, 1).all()
    assert roc_auc(predictions.risk, predictions.label) > roc_auc(
        predictions.before, predictions.label
    )
    assert predictions.risk.mean() == pytest.approx(predictions.label.mean(), abs=0.05)


def test_risk_model_has_no_leakage_from_target_month(flags, risks):
    perturbed_df = override_from_first_month(flags, trig=1, otn_ch=9, trg_nowvalue=0)
    perturbed_risks = predict_trigger_risks(perturbed_df, FIRST_MONTH).toPandas()
    assert select_first_month(perturbed_risks, "risk") == pytest.approx(
        select_first_month(risks, "risk"), rel=1e-9
    )


def test_forecast_beats_naive_baseline_with_80_percent_interval_coverage(forecasts):
    actual = forecasts.actual.astype(float)
    baseline = forecasts.last_value.astype(float)
    assert len(forecasts) > 5000
    assert (forecasts.low > 0).all()
    assert forecasts.forecast.between(forecasts.low, forecasts.high).all()
    assert actual.between(forecasts.low, forecasts.high).mean() == pytest.approx(
        0.8, abs=0.05
    )
    assert (
        np.log(forecasts.forecast / actual).abs().mean()
        < np.log(baseline / actual).abs().mean()
    )


def test_forecast_has_no_leakage_from_target_month(readings, forecasts):
    perturbed_df = override_from_first_month(readings, value=readings.value * 7)
    perturbed_forecasts = funds_series.forecast_series(
        funds_series.build_monthly_series(perturbed_df), FIRST_MONTH
    ).toPandas()
    prediction_cols = ["low", "forecast", "high"]
    expected = select_first_month(forecasts, prediction_cols)
    assert select_first_month(perturbed_forecasts, prediction_cols) == pytest.approx(
        expected, rel=1e-9
    )


def test_models_fall_back_to_defaults_without_training_data(flags, readings):
    early_cutoff = FIRST_MONTH - timedelta(days=20_000)
    assert predict_trigger_risks(flags, early_cutoff).first().risk == 0.5
    prediction = funds_series.forecast_series(
        funds_series.build_monthly_series(readings), early_cutoff
    ).first()
    assert (
        prediction.low
        < prediction.forecast
        == pytest.approx(float(prediction.last_value))
    )


def test_peer_groups_are_compact_and_ordered_by_firm_size(readings):
    firms = funds_series.cluster_peer_groups(
        funds_series.build_monthly_series(readings)
    ).toPandas()
    features = firms[["log_size", "swing"]]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(firms.peer_group).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.log_size.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == firms.peer_group).mean() >= 0.97
    assert (
        squared_distances[firms.index, firms.peer_group].sum()
        <= 0.35 * (features**2).to_numpy().sum()
    )


def test_anomaly_scores_cover_all_forms_and_rank_misreported_forms_high(supervision):
    # Inject three types of synthetic misreporting, each into 1% of forms: lines scaled by unrelated
    # factors, signs flipped on most lines, and all detail lines removed.
    bucket_expr = "pmod(hash(form_id), 100)"
    perturbed_expr = f"""value * CASE {bucket_expr} WHEN 0 THEN pow(4, pmod(hash(line_id, form_id), 5) - 2)
        WHEN 1 THEN IF(pmod(hash(line_id, form_id), 3) = 0, 1, -1) WHEN 2 THEN 0 ELSE 1 END"""
    details_df = (
        supervision.detail_lines()
        .withColumn("value", expr(perturbed_expr))
        .where("value != 0")
    )
    lines_df = supervision.facts(OWN_FUNDS)
    scores_df = anomaly_scores(lines_df, details_df, supervision.forms_in_force())
    forms = scores_df.withColumn("kind", expr(bucket_expr)).toPandas()
    assert len(forms) == lines_df.select("id", "form_id").dropna().distinct().count()
    assert not forms.duplicated(["id", "form_id"]).any()
    assert np.isfinite(forms.score).all() and 0.5 < forms.in_force.mean() < 1
    for anomaly_type in range(3):
        eval_forms = forms[(forms.kind == anomaly_type) | (forms.kind > 2)]
        assert roc_auc(eval_forms.score, eval_forms.kind == anomaly_type) > 0.9


def test_learned_bands_meet_target_alert_rate_and_can_replace_standard_bands(flags):
    learned_bands_df = learn_bands(flags, LEARN_BEFORE, alert_rate=0.05)
    bands = learned_bands_df.orderBy("trg_name", "band").toPandas()
    assert all(
        group.threshold.is_monotonic_decreasing
        for _, group in bands.groupby("trg_name")
    )
    assert bands.past_rate.max() <= 0.051

    changes_df = filter_month_on_month(flags)
    is_holdout = col("dates") >= timestamp(LEARN_BEFORE)
    train_df = changes_df.where(~is_holdout)
    holdout_df = changes_df.where(is_holdout)
    assert (
        bands.observations.sum()
        == train_df.count()
        > train_df.where("trg_nowvalue != 0").count()
    )
    flagged_df = flag_changes(
        holdout_df, STANDARD_RULES.with_bands(as_bands(learned_bands_df))
    )
    assert flagged_df.agg(avg("trig")).first()[0] == pytest.approx(0.05, abs=0.02)
