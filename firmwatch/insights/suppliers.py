"""The month-on-month check applied to another fact table: supplier shipment values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from firmwatch.functions.bands import Bands, band_threshold
from firmwatch.functions.numbers import REPORTED_AMOUNT, null_to_zero, relative_change
from firmwatch.functions.times import month_number

SHIPMENT_SCHEMA = "l_suppkey bigint, l_extendedprice double, l_shipdate timestamp_ntz"

SUPPLIER_BANDS = Bands(
    {7_000_000: 0.2, 1_000_000: 0.25, 350_000: 0.4, 100_000: 0.3, 50_000: 0.35},
    otherwise=0.4,
)

# Prices of at least this magnitude are error sentinels. So is NaN, which Spark orders above
# every number.
_PRICE_UPPER_BOUND = 1e12


def compute_shipment_flags(
    shipments: DataFrame, bands: Bands = SUPPLIER_BANDS
) -> DataFrame:
    """Compute each supplier's month-on-month change in shipped value and its trigger flag."""
    totals = (
        shipments.filter("l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL")
        .filter(F.abs("l_extendedprice") < _PRICE_UPPER_BOUND)
        .groupBy("l_suppkey", expr("last_day(l_shipdate) AS month_end"))
        .agg(expr("sum(CAST(l_extendedprice AS DECIMAL(15, 2))) AS now_value"))
        .withColumn("now_value", col("now_value").cast(REPORTED_AMOUNT))
    )
    month_window = Window.partitionBy("l_suppkey").orderBy(month_number("month_end"))
    previous_month_window = month_window.rangeBetween(-1, -1)
    with_previous = totals.withColumn(
        "was_value", F.max("now_value").over(previous_month_window)
    )
    previous = col("was_value")
    current = col("now_value")
    return (
        with_previous.withColumn("was_value", null_to_zero("was_value"))
        .withColumns(
            {
                "otn_ch": relative_change(previous, current),
                "maximum": greatest(previous, current),
            }
        )
        .withColumn("threshold", band_threshold(bands, "maximum", "otn_ch"))
        .withColumn("trig", expr("int(was_value = 0 OR abs(otn_ch) >= threshold)"))
        .select(
            "l_suppkey",
            "month_end",
            "was_value",
            "now_value",
            "otn_ch",
            "threshold",
            "trig",
        )
    )
