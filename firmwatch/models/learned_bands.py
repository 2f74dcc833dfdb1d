"""Size bands and thresholds learned from historical changes, to replace the manually set ones.

Each indicator's sizes are split into equal-frequency bands. A band's threshold is the change that
only the target fraction of its training rows reached. As in the manual bands, a larger firm never
gets a higher threshold than a smaller one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, percentile_approx

from firmwatch.functions.bands import Bands
from firmwatch.functions.numbers import AMOUNT, THRESHOLD
from firmwatch.functions.times import timestamp
from firmwatch.models.distributions import filter_month_on_month
from firmwatch.storage.scratch import materialize

_BAND_KEYS = ["trg_name", "band"]


def _compute_band_boundaries(train_df: DataFrame, num_bands: int) -> DataFrame:
    """Compute each indicator's ascending band ``limits``, truncated to two significant digits."""
    percentiles = ", ".join(f"{i / num_bands}D" for i in range(1, num_bands))
    unit = "pow(10, greatest(floor(log10(size)) - 1, 0))"
    return train_df.groupBy("trg_name").agg(
        expr(
            f"""array_distinct(transform(
                percentile_approx(double(maximum), array({percentiles})),
                size -> try_cast(floor(size / {unit}) * {unit} AS {AMOUNT}))) AS limits"""
        )
    )


def learn_bands(
    flags: DataFrame,
    learn_before: datetime,
    alert_rate: float = 0.05,
    num_bands: int = 5,
) -> DataFrame:
    """Learn size bands and their thresholds, returning one row per indicator and band.

    Bands are numbered by ascending size; the lower bound ``above`` is null for the first.
    ``past_rate`` is the threshold's alert rate on the ``observations`` before ``learn_before``.
    ``later_rate`` is its alert rate on the later, held-out rows, and ``standard_rate`` is the
    current rules' alert rate on those same rows. Every change that is subject to a threshold
    counts, including drops to zero.
    """
    changes = filter_month_on_month(flags).select(
        *("trg_name", "maximum", "trig"),
        F.abs("otn_ch").alias("change"),
        (col("dates") < timestamp(learn_before)).alias("is_past"),
    )
    changes = materialize(changes, "changes")
    bounds = materialize(
        _compute_band_boundaries(changes.filter("is_past"), num_bands), "limits"
    )
    banded = changes.join(bounds, "trg_name").selectExpr(
        "*", "size(filter(limits, above -> above < maximum)) + 1 AS band"
    )

    band_desc_window = Window.partitionBy("trg_name").orderBy(desc("band"))
    change_quantile = percentile_approx(
        expr("double(least(change, 99))"), 1 - alert_rate
    )
    thresholds = (
        banded.filter("is_past")
        .groupBy(*_BAND_KEYS, expr("get(limits, band - 2) AS above"))
        .agg(
            (floor(change_quantile * 100 + 1) / 100).cast(THRESHOLD).alias("threshold")
        )
        .withColumn("threshold", F.max("threshold").over(band_desc_window))
    )
    return (
        banded.join(materialize(thresholds, "thresholds"), _BAND_KEYS)
        .groupBy(*_BAND_KEYS, "above", "threshold")
        .agg(
            expr("count_if(is_past) AS observations"),
            expr("avg(int(change >= threshold)) FILTER (WHERE is_past) AS past_rate"),
            expr(
                "avg(int(change >= threshold)) FILTER (WHERE NOT is_past) AS later_rate"
            ),
            expr("avg(trig) FILTER (WHERE NOT is_past) AS standard_rate"),
        )
    )


def as_bands(learned_bands: DataFrame) -> dict[str, Bands]:
    """Collect the small ``learn_bands`` result into the format ``Rules.with_bands`` expects."""
    rows = learned_bands.orderBy(*_BAND_KEYS).collect()
    bands = {}
    for name in {row.trg_name for row in rows}:
        smallest, *larger = (row for row in rows if row.trg_name == name)
        bands[name] = Bands(
            {row.above: row.threshold for row in larger}, smallest.threshold
        )
    return bands
