"""Report aggregations by department, curator and firm.

Rows are first aggregated to one per firm, month and indicator. Each window then holds at most one
row per month, regardless of how many report rows a firm has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    bool_or,
    col,
    expr,
    get,
    lead,
    row_number,
    when,
    year,
    zeroifnull,
)

from firmwatch.functions.times import month_number, month_start
from firmwatch.operators.history import is_open, live
from firmwatch.operators.rankings import rank_by_count, top_per_group
from firmwatch.plans.runs import AFTER_ALL_LOADS, RUNS_COLUMN, Runs, with_single_run
from firmwatch.rules import (
    BELOW_MINIMUM,
    BROKERAGE,
    DEPOSITORS,
    FUNDS,
    NOT_APPLICABLE,
    REFERRAL_OFFICE,
    TRUST,
)
from firmwatch.storage.scratch import materialize

SCORECARD_COLUMNS = {
    "below_minimum": BELOW_MINIMUM,
    "funds": FUNDS,
    "brokerage": BROKERAGE,
    "trust": TRUST,
    "depositors": DEPOSITORS,
}


def _report_month() -> Column:
    return month_start("dates").alias("month")


def rollup(report: DataFrame, runs: Runs = AFTER_ALL_LOADS) -> DataFrame:
    """Count checks, alerts and firms by month, department and indicator, with all subtotals.

    A check is identified by its business key: firm, month and indicator. It can belong to two
    departments within a month, so both checks and firms use distinct counts at every level.
    Multiple ``runs`` are aggregated together, and only the per-firm counts are replicated per run.
    """
    dimensions = ("month", "department", "trg_name")
    level = expr("int(bit_count(grouping_id())) AS level")
    report_with_runs = with_single_run(report) if runs.is_single else report
    run_mask = bit_or(RUNS_COLUMN).alias(RUNS_COLUMN)
    firm_counts = (
        report_with_runs.select(
            _report_month(),
            "department",
            "trg_name",
            "inn",
            "trg_num",
            "trig",
            RUNS_COLUMN,
        )
        .groupingSets(
            [
                [*dimensions[:depth], "inn", "trg_num"]
                for depth in range(len(dimensions) + 1)
            ],
            *dimensions,
            "inn",
            "trg_num",
        )
        .agg(level, run_mask, expr(f"bit_or(trig * {RUNS_COLUMN}) AS raised_in"))
        .groupBy("level", *dimensions, "inn")
        .agg(
            run_mask,
            runs.counts(RUNS_COLUMN).alias("checks"),
            runs.counts("raised_in").alias("raised"),
        )
    )
    return (
        runs.copy_per_run(firm_counts)
        .withColumns({name: get(name, "run_no") for name in ("checks", "raised")})
        .groupBy(*runs.told_by, "level", *dimensions)
        .agg(
            expr("sum(checks) AS checks"),
            expr("sum(raised) AS trigger_count"),
            expr("count(inn) AS firms"),
            expr("count(inn) FILTER (WHERE raised > 0) AS firms_triggered"),
        )
    )


def workload(report: DataFrame) -> DataFrame:
    """Count firms and alerts per month and curator, with rank in department and a YTD total."""
    is_referred = (col("trig") == 1) & (col("trg_dep") == REFERRAL_OFFICE)
    monthly = (
        report.groupBy(_report_month(), "department", "curator", "inn", "trg_name")
        .agg(expr("max(trig) AS trig"), bool_or(is_referred).alias("is_referred"))
        .groupBy("month", "department", "curator")
        .agg(
            expr("count(DISTINCT inn) AS firms"),
            expr("sum(trig) AS trigger_count"),
            expr("count_if(is_referred) AS referred"),
        )
    )
    monthly = materialize(monthly, "workload")
    ranked = rank_by_count(monthly, ["month", "department"], "trigger_count")
    ytd_window = Window.partitionBy("department", "curator", year("month")).orderBy(
        "month"
    )
    return ranked.select(
        *monthly.columns,
        "place",
        F.sum("trigger_count").over(ytd_window).alias("year_to_date"),
    )


def find_reassigned_alerts(report: DataFrame, curators: DataFrame) -> DataFrame:
    """Summarize alerts for firms that have since been reassigned, by old and new curator.

    The report lists the curator responsible for a firm on the reporting date. Unassigned alerts
    are excluded. Names are compared ignoring case, surrounding spaces and Unicode form.
    """
    current_curators = (
        live(curators).filter(is_open()).selectExpr("inn", "curator AS new_curator")
    )
    return (
        report.filter(expr("trig = 1") & (col("curator") != NOT_APPLICABLE))
        .groupBy("inn", "curator")
        .agg(expr("count(DISTINCT trg_num) AS raised"), expr("max(dates) AS dates"))
        .join(current_curators, "inn", "left")
        .fillna(NOT_APPLICABLE, ["new_curator"])
        .filter(
            "trim(curator) COLLATE UNICODE_CI != trim(new_curator) COLLATE UNICODE_CI"
        )
        .groupBy("curator", "new_curator")
        .agg(
            expr("count(*) AS firms"),
            expr("sum(raised) AS trigger_count"),
            expr("max(dates) AS last_dates"),
        )
    )


def find_trigger_streaks(flags: DataFrame, min_months: int = 2) -> DataFrame:
    """Find maximal streaks of consecutive months in which a firm raised the same trigger.

    A firm has ``recovered`` if it reported in the month after the streak.
    """
    month_window = Window.partitionBy("inn", "trg_name").orderBy("month")
    has_next_month = lead("month").over(month_window).eqNullSafe(add_months("month", 1))
    return (
        flags.filter("inn IS NOT NULL")
        .groupBy("inn", "trg_name", _report_month())
        .agg(expr("max(IF(trig = 1, abs(abs_ch), NULL)) AS raised_by"))
        .withColumn("reports_next", has_next_month)
        .filter("raised_by IS NOT NULL")
        .withColumn("streak", month_number("month") - row_number().over(month_window))
        .groupBy("inn", "trg_name", "streak")
        .agg(
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
            expr("int(count(*)) AS months"),
            expr("max(raised_by) AS largest_change"),
            expr("max_by(reports_next, month) AS recovered"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def get_largest_changes(flags: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the firms with the largest triggered changes per month, indicator and direction."""
    direction = expr("IF(abs_ch > 0, 'up', 'down') AS direction")
    changes = (
        flags.filter(
            "trig = 1 AND inn IS NOT NULL AND trg_wasvalue != 0 AND abs_ch != 0"
        )
        .groupBy(_report_month(), "trg_name", direction, "inn")
        .agg(expr("max_by(abs_ch, abs(abs_ch)) AS abs_ch"))
    )
    group_keys = ["month", "trg_name", "direction"]
    top_changes = top_per_group(
        changes, group_keys, [F.abs("abs_ch").desc(), "inn"], top_n
    )
    return top_changes.select(*group_keys, "place", "inn", "abs_ch")


def build_scorecard(flags: DataFrame) -> DataFrame:
    """Pivot the five indicator flags per firm and month, with a rolling three-month alert count."""
    flag_columns = (
        F.max(when(col("trg_name") == indicator.name, col("trig"))).alias(column)
        for column, indicator in SCORECARD_COLUMNS.items()
    )
    rolling_window = (
        Window.partitionBy("inn").orderBy(month_number("month")).rangeBetween(-2, 0)
    )
    return (
        flags.filter("inn IS NOT NULL")
        .groupBy("inn", _report_month())
        .agg(*flag_columns)
        .withColumn("raised", sum(map(zeroifnull, SCORECARD_COLUMNS)))
        .withColumn("raised_3m", F.sum("raised").over(rolling_window).cast("int"))
    )


def month_overview(
    line_outcomes: DataFrame,
    report_rollup: DataFrame,
    active_alerts: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Combine the monthly counts of total and kept form lines, checks and active alerts."""
    group_keys = [*within, "month"]
    line_counts = line_outcomes.selectExpr(
        *group_keys,
        "row_count AS form_lines",
        "IF(outcome = 'kept', row_count, 0) AS kept_lines",
    )
    check_counts = report_rollup.filter("level = 2").select(
        *group_keys, "checks", "trigger_count", "firms_triggered"
    )
    counts = line_counts.unionByName(
        check_counts, allowMissingColumns=True
    ).unionByName(
        active_alerts.select(*within, _report_month(), expr("1L AS standing")),
        allowMissingColumns=True,
    )
    sums = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in counts.drop(*group_keys).columns
    )
    return counts.groupBy(*group_keys).agg(*sums)
