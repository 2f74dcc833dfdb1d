"""Forecasting and peer group clustering on each firm's monthly own funds time series.

Both models use a log scale, so changes are comparable between large and small firms.
"""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
    ln,
    percentile,
    when,
    zeroifnull,
)

from firmwatch.concurrency import run_in_parallel
from firmwatch.functions.times import month_start
from firmwatch.storage.scratch import materialize

# Window sizes, in months, of the rolling medians that the forecast reverts towards.
_LOOKBACKS = (3, 6, 12)
# Prior that smooths a firm's volatility estimate, weighted as one month of the firm's own data.
_TYPICAL_CHANGE = 0.07

_MIN_CHANGES = 3
_CLUSTERING_SEEDS = range(3)


def build_monthly_series(readings: DataFrame) -> DataFrame:
    """Return the maximum positive value, previous month's value and log change per firm and month."""
    by_month = Window.partitionBy("inn").orderBy("month")
    is_consecutive = lag("month").over(by_month) == add_months("month", -1)
    return (
        readings.filter("inn IS NOT NULL AND value > 0")
        .groupBy("inn", month_start("dates").alias("month"))
        .agg(expr("max(value) AS actual"))
        .withColumn("last_value", when(is_consecutive, lag("actual").over(by_month)))
        .withColumns({"level": ln("actual"), "move": ln("actual") - ln("last_value")})
    )


def _build_forecast_features(series: DataFrame) -> DataFrame:
    """Build features for rows with a previous month's value, using only past data to avoid leakage."""
    by_month = Window.partitionBy("inn").orderBy("month")
    reversion_features = {
        f"pull_{months}": percentile("level", 0.5).over(
            by_month.rowsBetween(-months, -1)
        )
        - ln("last_value")
        for months in _LOOKBACKS
    }
    trailing_year = by_month.rowsBetween(-12, -1)
    num_changes = count("move").over(trailing_year)
    median_abs_change = zeroifnull(percentile(F.abs("move"), 0.5).over(trailing_year))
    volatility = (num_changes * median_abs_change + _TYPICAL_CHANGE) / (num_changes + 1)
    samples = series.withColumns(
        {**reversion_features, "typical_move": volatility}
    ).filter("move IS NOT NULL")
    samples = materialize(samples, "cases")
    return VectorAssembler(
        inputCols=list(reversion_features), outputCol="features"
    ).transform(samples)


def forecast_series(
    series: DataFrame, train_cutoff: date, coverage: float = 0.8
) -> DataFrame:
    """Return a ``forecast`` with ``low`` and ``high`` bounds for each month from ``train_cutoff`` on.

    Fits a Huber regression of the next log change on the last value's deviation from the firm's
    rolling medians. The prediction interval is scaled by the firm's volatility and calibrated to
    contain the ``coverage`` fraction of the training residuals.
    """
    samples = _build_forecast_features(series)
    is_train = col("month") < train_cutoff
    if samples.filter(is_train & (col("move") != 0)).isEmpty():
        predictions = samples.withColumn("prediction", lit(0.0))
        lower = -2.0
        upper = 2.0
    else:
        regression = LinearRegression(
            labelCol="move", loss="huber", regParam=1e-6, tol=1e-4
        )
        predictions = regression.fit(samples.filter(is_train)).transform(samples)
        residuals = predictions.filter(is_train).selectExpr(
            "(move - prediction) / typical_move AS error"
        )
        tail = (1 - coverage) / 2
        lower, upper = residuals.approxQuantile(
            "error", [tail, 1 - tail], relativeError=1e-4
        )

    def predict_value(scaled_residual: float) -> Column:
        log_change = col("prediction") + scaled_residual * col("typical_move")
        return col("last_value") * exp(least(greatest(log_change, lit(-100)), lit(100)))

    return predictions.filter(~is_train).select(
        *("inn", "month", "last_value", "actual"),
        predict_value(0.0).alias("forecast"),
        predict_value(min(lower, 0.0)).alias("low"),
        predict_value(max(upper, 0.0)).alias("high"),
    )


def cluster_peer_groups(series: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster firms by ``log_size`` and volatility (``swing``), numbering by ascending firm size.

    Both features are medians, so they are robust to a single misreported month. K-means runs with
    several seeds, and the model with the lowest training cost is used.
    """
    firms = (
        series.groupBy("inn")
        .agg(
            expr("median(level) AS log_size"),
            expr("median(abs(move)) AS swing"),
            expr("count(move) AS moves"),
        )
        .filter(col("moves") >= _MIN_CHANGES)
    )
    firms = materialize(firms.drop("moves"), "firms")
    if firms.isEmpty():
        return firms.withColumn("peer_group", lit(0))
    features = VectorAssembler(
        inputCols=["log_size", "swing"], outputCol="point"
    ).transform(firms)
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    features = scaler.fit(features).transform(features)
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-3)
        for seed in _CLUSTERING_SEEDS
    )
    models = run_in_parallel(
        firms.sparkSession, *(partial(kmeans.fit, features) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    group_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features).select(
        *firms.columns, group_ids[col("prediction")].alias("peer_group")
    )
