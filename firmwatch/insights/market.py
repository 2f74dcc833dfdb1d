"""Market-wide metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from firmwatch.functions.numbers import AMOUNT_SUM
from firmwatch.functions.times import month_start
from firmwatch.operators.rankings import top_per_group
from firmwatch.storage.scratch import materialize


def compute_market_concentration(client_readings: DataFrame) -> DataFrame:
    """Compute the Herfindahl index (HHI) and top-five market share per indicator and month.

    Uses each firm's latest reading of the month, excluding firms where it is not positive.
    """
    group_keys = ["trg_name", "month"]
    counts = (
        client_readings.groupBy("trg_name", month_start("dates").alias("month"), "inn")
        .agg(expr(f"CAST(max(struct(dates, value)).value AS {AMOUNT_SUM}) AS clients"))
        .filter("clients > 0")
    )
    counts = materialize(counts, "client_counts")
    totals = counts.groupBy(*group_keys).agg(
        expr("count(*) AS firms"),
        expr("sum(clients) AS total_clients"),
        expr("sum(pow(clients, 2)) AS squares"),
    )
    top5_firms = top_per_group(counts, group_keys, [desc("clients")], 5)
    top5_totals = top5_firms.groupBy(*group_keys).agg(
        expr("sum(clients) AS of_leaders")
    )
    return totals.join(top5_totals, group_keys).selectExpr(
        *group_keys,
        "firms",
        "total_clients",
        "squares / pow(total_clients, 2) AS hhi",
        "double(of_leaders) / double(total_clients) AS top5_share",
    )
