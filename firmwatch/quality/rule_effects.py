"""What the report's rules drop, merge or leave ambiguous, made visible."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_get, col, explode, expr, lit

from firmwatch.functions.numbers import AMOUNT_SUM, change_metrics, null_to_zero
from firmwatch.functions.text import recode
from firmwatch.functions.times import month_start, timestamp_array
from firmwatch.operators.intervals import (
    explode_at_timestamps,
    time_ordering,
    merge_intervals,
)
from firmwatch.operators.membership import with_membership_flag
from firmwatch.operators.skew import GREATEST, with_running_aggregate, allow_skew_split
from firmwatch.operators.temporal import valid_time_join
from firmwatch.plans.indicators import (
    FundsScope,
    minimum_comparisons,
    monthly_comparisons,
)
from firmwatch.plans.registers import build_licensed_periods
from firmwatch.plans.report import flag_changes
from firmwatch.plans.runs import AFTER_ALL_LOADS, RUNS_COLUMN, Runs, with_single_run
from firmwatch.rules import (
    ACTIVITIES,
    BELOW_MINIMUM,
    CLIENT_LICENSES,
    DEALER_LICENSE,
    LICENSE_FOR,
    Rules,
)


def _flag_valid(
    rows: DataFrame, versions: DataFrame, key: str, name: str, runs: Runs
) -> DataFrame:
    """Add ``name``: the runs in which a version of the row's key holds its date."""
    flagged = runs.without_overlaps(versions, key).withColumnRenamed(RUNS_COLUMN, name)
    return valid_time_join(rows, flagged, [key], "dates", [name], "left").fillna(
        0, [name]
    )


def funds_outcomes(
    own_funds: DataFrame,
    totals: DataFrame,
    companies: DataFrame,
    licensed: DataFrame,
    scope: FundsScope,
    runs: Runs = AFTER_ALL_LOADS,
) -> DataFrame:
    """Per month, the form lines that the own-funds indicator keeps or drops, by the first reason.

    Lines are summed as soon as a column has been tested, so each join sees fewer rows. Each test
    gives the set of ``runs`` in which it holds, so all of them share one reading of the lines.
    """
    sums = expr("sum(row_count) AS row_count"), expr("sum(value_sum) AS value_sum")
    lines = own_funds.selectExpr(
        "*", "1 AS row_count", f"CAST(value AS {AMOUNT_SUM}) AS value_sum"
    )
    lines = (
        with_single_run(lines) if runs == AFTER_ALL_LOADS else runs.of_growing(lines)
    )
    lines = _flag_valid(lines, totals, "line_id", "is_total", runs)
    forms = lines.groupBy("id", "dates", RUNS_COLUMN, "is_total", "form_id").agg(*sums)
    forms = runs.membership(forms, scope.forms, "form_id", "in_force")
    firms = forms.groupBy("id", "dates", RUNS_COLUMN, "is_total", "in_force").agg(*sums)
    registered = runs.of_history(companies)
    tests = {"registered": registered, "licensed": licensed, "included": scope.firms}
    for name, versions in tests.items():
        firms = _flag_valid(allow_skew_split(firms), versions, "id", name, runs)
    passed = {
        name: bit_get(name, "run_no") == 1 for name in ("is_total", "in_force", *tests)
    }
    outcome = """CASE WHEN dates IS NULL THEN 'no_date'
                      WHEN NOT registered THEN 'no_firm'
                      WHEN NOT licensed THEN 'no_license'
                      WHEN NOT in_force THEN 'form_not_in_force'
                      WHEN NOT is_total THEN 'other_line'
                      WHEN NOT included THEN 'excluded'
                      ELSE 'kept' END AS outcome"""
    return (
        runs.copy_per_run(firms)
        .withColumns(passed)
        .groupBy(*runs.told_by, month_start("dates").alias("month"), expr(outcome))
        .agg(*sums, expr("count(DISTINCT id) AS firms"))
        .select(*runs.told_by, "month", "outcome", "row_count", "firms", "value_sum")
    )


def clients_lost_to_equal_counts(client_counts: DataFrame) -> DataFrame:
    """The totals in which adding equal counts once, as the report does, loses something."""
    return (
        client_counts.filter(col("bo_du_dep").isin(*ACTIVITIES))
        .filter("inn IS NOT NULL AND dates IS NOT NULL")
        .withColumn("clients", null_to_zero("clients").cast(AMOUNT_SUM))
        .groupBy("inn", "bo_du_dep", "dates")
        .agg(
            expr("count(*) AS row_count"),
            expr("sum(clients) AS plain_sum"),
            expr("sum(DISTINCT clients) AS distinct_sum"),
        )
        .withColumn("lost", expr("plain_sum - distinct_sum"))
        .filter("lost != 0")
    )


def exclusion_mismatches(
    credit_orgs: DataFrame,
    excluded: DataFrame,
    companies: DataFrame,
    licenses: DataFrame,
    moments: Sequence[datetime],
) -> DataFrame:
    """The moments at which a credit organisation's valid licenses contradict its exclusion."""
    checks = with_membership_flag(
        credit_orgs.select("inn"), excluded, ["inn"], "excluded"
    )
    checks = checks.withColumn("moment", explode(timestamp_array(moments)))
    listed = companies.join(credit_orgs, "inn", "left_semi")
    for name, types in {"deals": [DEALER_LICENSE], "serves": CLIENT_LICENSES}.items():
        holders = explode_at_timestamps(
            build_licensed_periods(listed, licenses, types), moments, "moment"
        )
        checks = with_membership_flag(checks, holders, ["inn", "moment"], name)
    return checks.selectExpr(
        "inn",
        "date(moment) AS month_end",
        "deals AND NOT serves AS dealer_only_then",
        "excluded",
    ).filter("dealer_only_then != excluded")


def clients_without_license(
    counts: DataFrame, companies: DataFrame, licenses: DataFrame
) -> DataFrame:
    """Per firm and indicator, the dates on which it had clients but not the license for them.

    The report accepts any client license for any activity, and drops firms that have none.
    """
    permitted = reduce(
        DataFrame.unionByName,
        (
            build_licensed_periods(companies, licenses, [license_type]).withColumn(
                "trg_name", lit(name)
            )
            for name, license_type in LICENSE_FOR.items()
        ),
    )
    series = ["inn", "trg_name"]
    served = (
        counts.filter("value > 0")
        .groupBy(*series, "dates")
        .agg(expr("max(value) AS value"))
    )
    periods = allow_skew_split(merge_intervals(permitted, series))
    return (
        allow_skew_split(valid_time_join(served, periods, series, "dates", how="anti"))
        .groupBy(*series)
        .agg(
            expr("count(*) AS date_count"),
            expr("min(dates) AS first_dates"),
            expr("max(dates) AS last_dates"),
            expr("max(value) AS largest_count"),
        )
    )


def with_blank_totals(readings: DataFrame, client_counts: DataFrame) -> DataFrame:
    """The client readings, with null instead of 0 where every count was left blank."""
    total = ["inn", "trg_name", "dates"]
    filled = client_counts.filter("clients IS NOT NULL")
    filled = filled.withColumn("trg_name", recode("bo_du_dep", ACTIVITIES))
    flagged = with_membership_flag(readings, filled, total, "filled")
    return flagged.withColumn("value", expr("IF(filled, value, NULL)")).drop("filled")


def classify_zero_base_causes(readings: DataFrame, rules: Rules) -> DataFrame:
    """Why each trigger that was measured against zero had nothing to be compared with.

    The ``cause`` is ``no_tax_number``; ``zero_reported`` or ``blank_reported`` for the month before
    or as the minimum; ``first_reading``; ``shifted_date`` (there is a reading in this month or the
    last, but not a month away); or ``missed_month``. ``last_dates`` is that of the reading before.
    """
    series = ["inn", "trg_name"]
    is_minimum = col("trg_name") == BELOW_MINIMUM.name
    reported = readings.select(*series, "dates").dropna().distinct()
    preceded = with_running_aggregate(
        reported, time_ordering(series, "dates"), "last_dates", GREATEST, col("dates")
    )
    comparisons = monthly_comparisons(
        readings.filter(~is_minimum), rules.cut_off
    ).unionByName(
        minimum_comparisons(readings, rules.cut_off).withColumn(
            "prior_dates", col("dates")
        )
    )
    metrics = change_metrics(col("was_value"), col("now_value"))
    flags = flag_changes(comparisons.withColumns(metrics), rules)
    zeros = readings.filter("round(value, 2) = 0").withColumnRenamed(
        "dates", "prior_dates"
    )
    raised = flags.filter("trig = 1 AND trg_wasvalue = 0")
    bases = (
        with_membership_flag(raised, zeros, [*series, "prior_dates"], "is_zero")
        .groupBy("trg_num", *series, "dates")
        .agg(
            expr("any(is_zero) AS is_zero"),
            expr("any(prior_dates IS NOT NULL) AS has_base"),
        )
    )
    cause = """CASE WHEN inn IS NULL THEN 'no_tax_number'
                    WHEN is_zero THEN 'zero_reported'
                    WHEN has_base THEN 'blank_reported'
                    WHEN last_dates IS NULL THEN 'first_reading'
                    WHEN last_day(last_dates) >= add_months(dates, -1) THEN 'shifted_date'
                    ELSE 'missed_month' END AS cause"""
    explained = bases.join(preceded, [*series, "dates"], "left")
    return explained.selectExpr("trg_num", "dates", *series, cause, "last_dates")


def find_duplicate_keys(flags: DataFrame) -> DataFrame:
    """The business keys with several report rows, and in how many ways those differ.

    Few keys repeat, and finding them first spares the others four distinct counts.
    """
    repeated = flags.groupBy("trg_num").count().filter("count > 1")
    return (
        allow_skew_split(flags.join(allow_skew_split(repeated), "trg_num", "left_semi"))
        .groupBy("trg_num")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT dates) AS date_count"),
            expr("count(DISTINCT name) + int(any(name IS NULL)) AS name_count"),
            expr("count(DISTINCT trg_wasvalue) AS was_count"),
            expr("count(DISTINCT trg_nowvalue) AS now_count"),
            expr("min(trig) != max(trig) AS flags_disagree"),
        )
    )
