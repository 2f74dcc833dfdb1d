"""Approximate distributions of changes and form lines, computed with sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, hll_sketch_estimate

from firmwatch.functions.times import month_start
from firmwatch.operators.quantiles import approx_quantiles, approx_rank
from firmwatch.rules import BELOW_MINIMUM
from firmwatch.storage.scratch import materialize

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_month_on_month(changes: DataFrame) -> DataFrame:
    """Keep month-on-month changes, excluding below-minimum checks and changes from zero."""
    return changes.filter("trg_wasvalue != 0").filter(
        col("trg_name") != BELOW_MINIMUM.name
    )


def compute_change_quantiles(flags: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 change magnitude per indicator and threshold."""
    magnitudes = filter_month_on_month(flags).selectExpr(
        "trg_name", "threshold", "abs(otn_ch) AS size"
    )
    return approx_quantiles(
        magnitudes,
        ["trg_name", "threshold"],
        "size",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        [expr("count(*) AS observations")],
    )


def _approx_distinct(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS))


def profile_form_lines(own_funds: DataFrame) -> DataFrame:
    """Compute row count, approximate distinct firms and forms, and median value per line and month."""
    counts = [
        expr("count(*) AS row_count"),
        _approx_distinct("id").alias("firms"),
        _approx_distinct("form_id").alias("forms"),
    ]
    monthly = own_funds.withColumn("month", month_start("dates"))
    return approx_quantiles(
        monthly, ["line_id", "month"], "value", {"median_value": 0.5}, counts
    )


def compute_peer_ranks(report: DataFrame) -> DataFrame:
    """Compute each change's approximate rank within its indicator, size category and month."""
    changes = filter_month_on_month(report).filter("inn IS NOT NULL")
    changes = changes.select(
        "trg_name", "dates", "inn", "otn_ch", "category"
    ).distinct()
    monthly = materialize(changes, "changes").withColumn("month", month_start("dates"))
    ranked = approx_rank(monthly, ["trg_name", "category", "month"], "otn_ch")
    return ranked.selectExpr(*changes.columns, "peers", "rank AS peer_rank")
