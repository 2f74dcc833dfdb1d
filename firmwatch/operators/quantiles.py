"""Approximate quantiles and ranks from mergeable sketches, avoiding a full sort of any group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    expr,
    lit,
    percentile_approx,
    struct,
    when,
)

from firmwatch.operators.skew import allow_skew_split
from firmwatch.storage.scratch import materialize

# A sketch's relative rank error is at most 1 / ACCURACY.
ACCURACY = 2000

_DIGITS_OF_DOUBLE = 15
_RANK_BITS = 8


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute per group the ``aggregates`` and each named quantile of the decimal ``value``.

    Every quantile is an actual input value. The sketch stores doubles, which lose precision on
    large decimals, so a second scan recovers the original value for each large estimate.
    """
    data_type = df.schema[value].dataType
    as_double = col(value).cast("double")
    sketch = percentile_approx(as_double, list(percentiles.values()), ACCURACY).alias(
        "_estimates"
    )
    summary = materialize(df.groupBy(*keys).agg(*aggregates, sketch), "quantiles")

    precision_limit = 10 ** (_DIGITS_OF_DOUBLE - data_type.scale)
    group_key = struct(*keys).alias("_group")
    inexact = summary.filter(
        exists("_estimates", lambda x: F.abs(x) >= precision_limit)
    )
    large_values = df.filter(
        (col(value) >= precision_limit) | (col(value) <= -precision_limit)
    )
    estimates = {
        name: col("_estimates")[index] for index, name in enumerate(percentiles)
    }
    candidates = large_values.select(group_key, value).join(
        inexact.select(group_key, "_estimates"), "_group"
    )
    exact = (
        allow_skew_split(candidates)
        .groupBy("_group")
        .agg(
            *(
                F.min(when(as_double == estimate, col(value))).alias(name)
                for name, estimate in estimates.items()
            )
        )
    )
    quantile_cols = {
        name: coalesce(name, estimate.try_cast(data_type))
        for name, estimate in estimates.items()
    }
    joined = summary.select("*", group_key).join(exact, "_group", "left")
    return joined.withColumns(quantile_cols).drop("_group", "_estimates")


def approx_rank(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add ``peers``, the group size, and ``rank``, the fraction at or below the row's value.

    The rank is within 0.005 of the exact fraction and is non-decreasing in the value. Each group
    is summarized by 255 quantiles, and each row is ranked by binary search over them. ``df`` is
    scanned twice, and its keys must not be null.
    """
    num_quantiles = 2**_RANK_BITS - 1
    percentiles = ", ".join(
        f"{i / num_quantiles}D" for i in range(1, num_quantiles + 1)
    )
    summary = df.groupBy(*keys).agg(
        expr("count(*) AS peers"),
        expr(
            f"percentile_approx(double(`{value}`), array({percentiles}), {ACCURACY}) AS _cuts"
        ),
    )
    ranked = df.join(materialize(summary, "cuts"), list(keys)).withColumn(
        "_passed", lit(0)
    )
    for stride in (2**bit for bit in reversed(range(_RANK_BITS))):
        condition = f"_cuts[_passed + {stride - 1}] <= double(`{value}`)"
        ranked = ranked.withColumn(
            "_passed", expr(f"_passed + IF({condition}, {stride}, 0)")
        )
    return ranked.withColumn("rank", col("_passed") / num_quantiles).drop(
        "_cuts", "_passed"
    )
