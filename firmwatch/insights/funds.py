"""Own-funds trigger analysis: root causes and declines that the trigger misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from firmwatch.functions.numbers import AMOUNT_SUM, change_metrics
from firmwatch.functions.times import month_start
from firmwatch.operators.history import live
from firmwatch.operators.intervals import INTERVAL_COLUMNS, time_ordering
from firmwatch.operators.rankings import top_per_group
from firmwatch.operators.skew import GREATEST, with_running_aggregate, allow_skew_split
from firmwatch.operators.temporal import valid_time_join
from firmwatch.plans.indicators import filter_dated_after, join_prior_readings
from firmwatch.plans.report import threshold
from firmwatch.rules import Rules
from firmwatch.storage.scratch import materialize

# Exclusive bounds on the gap, in days, between two reporting dates that are a quarter apart.
QUARTER_GAP_DAYS = (88, 93)


def get_top_line_changes(
    flags: DataFrame, details: DataFrame, companies: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the detail lines that changed most per firm and month with an own-funds trigger."""
    triggered_months = (
        flags.filter("trig = 1")
        .select("inn", month_start("dates").alias("month"))
        .distinct()
    )
    # A single join on id and month resolves each line's firm, filters out lines unrelated to any
    # trigger, and reduces skew by partitioning a large firm's rows by month.
    filing_months = triggered_months.join(
        live(companies).select("id", "inn", *INTERVAL_COLUMNS), "inn"
    ).withColumn("filed_in", expr("explode(array(add_months(month, -1), month))"))
    lines = details.distinct().withColumns(
        {"filed_in": month_start("dates"), "value": col("value").cast(AMOUNT_SUM)}
    )
    changes = (
        valid_time_join(
            lines, filing_months, ["id", "filed_in"], "dates", ["inn", "month"]
        )
        .groupBy("inn", "month", "line_id")
        .agg(
            expr("sum(IF(filed_in < month, value, 0)) AS was_sum"),
            expr("sum(IF(filed_in = month, value, 0)) AS now_sum"),
        )
        .withColumn("change", expr("now_sum - was_sum"))
        .filter("change != 0")
    )
    top_changes = top_per_group(
        changes, ["inn", "month"], [F.abs("change").desc(), "line_id"], top_n
    )
    return top_changes.select(
        "inn", "month", "place", "line_id", "was_sum", "now_sum", "change"
    )


def find_unflagged_declines(
    readings: DataFrame, flags: DataFrame, rules: Rules
) -> DataFrame:
    """Find own-funds declines that reach the threshold over a quarter with no trigger raised."""
    current = filter_dated_after(readings, rules.cut_off)
    prior = readings.filter("value > 0")
    pairs = join_prior_readings(current, prior, QUARTER_GAP_DAYS, repeats_matter=False)
    declines = (
        pairs.filter("prior_dates IS NOT NULL")
        .withColumns(change_metrics(col("was_value"), col("now_value")))
        .withColumn("threshold", threshold(rules))
        .filter("otn_ch <= -threshold")
    )
    flags_by_date = (
        flags.dropna(subset="inn")
        .groupBy("inn", "dates")
        .agg(expr("max(trig) AS trig"))
    )
    trigger_date = expr("IF(trig = 1, dates, NULL)")
    last_trigger_dates = with_running_aggregate(
        flags_by_date,
        time_ordering(["inn"], "dates"),
        "last_raised",
        GREATEST,
        trigger_date,
        with_current=True,
    )
    return (
        allow_skew_split(
            declines.join(allow_skew_split(last_trigger_dates), ["inn", "dates"])
        )
        .filter("last_raised IS NULL OR last_raised <= prior_dates")
        .select(
            "inn",
            "dates",
            "prior_dates",
            "was_value",
            "now_value",
            "otn_ch",
            "threshold",
        )
        .distinct()
    )


def compare_refilings(
    replacements: DataFrame,
    own_funds: DataFrame,
    required_funds: DataFrame,
    total_lines: DataFrame,
) -> DataFrame:
    """Compare the old and new totals of each firm's refiled forms against the required minimum.

    If a form has several totals or minimums, the lowest total and highest minimum are used.
    Lines are aggregated to one row per firm and form before forms are joined to their replacements.
    """
    form_keys = ["id", "form_id"]
    replacement_pairs = (
        replacements.filter("form_id != replaced_form_id").drop("load_ts").distinct()
    )
    total_lookup = total_lines.withColumn("is_total", lit(True))
    lines = valid_time_join(
        own_funds, total_lookup, ["line_id"], "dates", ["is_total"], "left"
    )
    totals = lines.selectExpr(
        *form_keys, "dates", "IF(is_total, value, NULL) AS total", "true AS filed"
    )
    minimums = required_funds.selectExpr(*form_keys, "value AS minimum")
    forms = (
        totals.unionByName(minimums, allowMissingColumns=True)
        .dropna(subset=form_keys)
        .groupBy(*form_keys)
        .agg(
            expr("min(total) AS total"),
            *(expr(f"max({name}) AS {name}") for name in ("dates", "minimum", "filed")),
        )
        .filter("filed")
    )
    forms = materialize(forms, "forms")
    replaced_forms = forms.selectExpr(
        "id",
        "form_id AS replaced_form_id",
        "total AS old_total",
        "minimum AS old_minimum",
    )
    was_below_min, is_below_min = (
        f"round(coalesce({total_col}, 0), 2) < round(minimum, 2)"
        for total_col in ("old_total", "total")
    )
    outcome_sql = f"""CASE WHEN minimum IS NULL THEN 'no_minimum'
                       WHEN {was_below_min} THEN IF({is_below_min}, 'still_short', 'lifted')
                       ELSE IF({is_below_min}, 'fell_short', 'still_covered') END AS outcome"""
    return (
        replacement_pairs.join(forms, "form_id")
        .join(replaced_forms, ["id", "replaced_form_id"])
        .withColumn("minimum", coalesce("minimum", "old_minimum"))
        .selectExpr(
            *(
                *form_keys,
                "replaced_form_id",
                "dates",
                "old_total",
                "total AS new_total",
            ),
            *(
                "coalesce(total, 0) - coalesce(old_total, 0) AS change",
                "minimum",
                outcome_sql,
            ),
        )
    )
