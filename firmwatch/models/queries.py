"""Query entry points that run the statistics and models against a folder or a warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmwatch.models import anomalies, distributions, funds_series
from firmwatch.models.clipping import compute_sigma_clipped_limits
from firmwatch.models.learned_bands import learn_bands
from firmwatch.models.risk import predict_trigger_risks
from firmwatch.plans.supervision import Supervision
from firmwatch.sources.schemas import OWN_FUNDS
from firmwatch.sources.source import Origin, open_source

# Training cutoff: models are fitted on the months before it and applied to the rest.
LEARN_BEFORE = datetime(2022, 10, 1)


def robust_change_limits(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the typical range of monthly change per threshold, excluding outliers."""
    changes = distributions.filter_month_on_month(
        Supervision.over(spark, origin).flags()
    )
    return compute_sigma_clipped_limits(changes, ["trg_name", "threshold"], "otn_ch")


def approx_change_quantiles(spark: SparkSession, origin: Origin) -> DataFrame:
    """Estimate quantiles of monthly change per threshold, to show how strict each one is."""
    return distributions.compute_change_quantiles(
        Supervision.over(spark, origin).flags()
    )


def approx_line_profile(spark: SparkSession, origin: Origin) -> DataFrame:
    """Estimate the firm count, form count and typical value per form line and month."""
    return distributions.profile_form_lines(open_source(spark, origin).raw(OWN_FUNDS))


def approx_peer_rank(spark: SparkSession, origin: Origin) -> DataFrame:
    """Rank monthly changes by size category, to separate firm-specific from market-wide moves."""
    return distributions.compute_peer_ranks(Supervision.over(spark, origin).report())


def trigger_risk_model(
    spark: SparkSession, origin: Origin, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Predict each firm's monthly trigger probability using only its earlier months."""
    return predict_trigger_risks(
        Supervision.over(spark, origin).flags(), learn_before.date()
    )


def own_funds_forecast(
    spark: SparkSession, origin: Origin, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Forecast each firm's own funds one month ahead, with an 80% prediction interval."""
    series = funds_series.build_monthly_series(
        Supervision.over(spark, origin).own_funds()
    )
    return funds_series.forecast_series(series, learn_before.date())


def firm_peer_groups(spark: SparkSession, origin: Origin) -> DataFrame:
    """Cluster firms into five peer groups by the size and volatility of their own funds."""
    series = funds_series.build_monthly_series(
        Supervision.over(spark, origin).own_funds()
    )
    return funds_series.cluster_peer_groups(series)


def filing_anomaly_scores(spark: SparkSession, origin: Origin) -> DataFrame:
    """Score each filed form by how unusual its mix of lines is for its firm and its peers."""
    supervision = Supervision.over(spark, origin)
    lines = supervision.facts(OWN_FUNDS)
    details = supervision.detail_lines()
    return anomalies.anomaly_scores(lines, details, supervision.forms_in_force())


def learned_threshold_bands(
    spark: SparkSession, origin: Origin, learn_before: datetime = LEARN_BEFORE
) -> DataFrame:
    """Learn size bands and thresholds from past changes and report their holdout alert rates."""
    return learn_bands(Supervision.over(spark, origin).flags(), learn_before)
