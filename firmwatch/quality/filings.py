"""Find late and missing filings, which the trigger report does not cover."""

import calendar
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from firmwatch.functions.times import month_start, timestamp_array
from firmwatch.operators.intervals import explode_at_timestamps
from firmwatch.operators.skew import allow_skew_split


def month_ends(after: datetime, before: datetime | None) -> list[datetime]:
    """Return the month-end dates, at midnight, strictly between two timestamps."""
    if before is None:
        return []
    candidates = (
        datetime(year, month, calendar.monthrange(year, month)[1])
        for year in range(after.year, before.year + 1)
        for month in range(1, 13)
    )
    return [month_end for month_end in candidates if after < month_end < before]


def find_unfiled_months(
    own_funds_df: DataFrame,
    filing_periods_df: DataFrame,
    forms_df: DataFrame,
    due_dates: Sequence[datetime],
) -> DataFrame:
    """Find due dates within a firm's required filing periods that have no filing for that month.

    Only forms in ``forms_df`` count. ``last_filed`` is the date of the firm's latest form line
    before that month.
    """
    due_df = explode_at_timestamps(filing_periods_df, due_dates, "due").select(
        "id",
        month_start("due").alias("month"),
        expr("date(due) AS due_date"),
        "inn",
        "name",
    )
    filed_df = (
        own_funds_df.filter("id IS NOT NULL AND dates IS NOT NULL")
        .selectExpr("id", "form_id", "date(dates) AS day")
        .distinct()
        .join(allow_skew_split(forms_df), "form_id", "left_semi")
        .groupBy("id", month_start("day").alias("month"))
        .agg(expr("max(day) AS filed"))
    )
    prior_months_window = (
        Window.partitionBy("id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        due_df.join(filed_df, ["id", "month"], "full")
        .withColumn("last_filed", F.max("filed").over(prior_months_window))
        .filter("filed IS NULL")
        .select("id", "due_date", "inn", "name", "last_filed")
    )


def filing_delays_per_firm(
    own_funds_df: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Aggregate filing counts and delays per firm.

    A delay is the number of loads strictly between a form's date and its arrival.
    """
    missed_loads = F.filter(
        timestamp_array(load_times),
        lambda load_ts: (load_ts > col("dated")) & (load_ts < col("arrived")),
    )
    return (
        own_funds_df.filter(
            "id IS NOT NULL AND form_id IS NOT NULL AND dates IS NOT NULL"
        )
        .groupBy("id", "form_id")
        .agg(expr("min(dates) AS dated"), expr("min(load_ts) AS arrived"))
        .withColumn("delay", size(missed_loads).cast("bigint"))
        .groupBy("id")
        .agg(
            expr("count(*) AS filings"),
            expr("count_if(delay > 0) AS late_filings"),
            expr("sum(delay) AS total_delay"),
            expr("max(delay) AS max_delay"),
        )
    )
