"""Build the trigger report from comparisons: changes, thresholds, flags and supervision context."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from firmwatch import rules as labels
from firmwatch.functions.bands import band_threshold
from firmwatch.functions.numbers import change_metrics
from firmwatch.functions.text import business_key, format_compact_number, recode
from firmwatch.operators.membership import with_membership_flag
from firmwatch.operators.skew import is_skew_join_forced, allow_skew_split
from firmwatch.operators.temporal import IntervalLookup, valid_time_join
from firmwatch.plans.indicators import SUBJECT_COLUMNS
from firmwatch.plans.runs import (
    RUN_TS_COLUMN,
    RUNS_COLUMN,
    Runs,
    as_right_side,
    intersect_runs,
    deduplicate_across_runs,
)
from firmwatch.rules import BELOW_MINIMUM, FUNDS, INDICATORS, Indicator, Rules
from firmwatch.sources.schemas import REPORT

_FIRM_DATE_KEYS = ["inn", "dates"]


@dataclass(frozen=True)
class SupervisionContext:
    """Lookups for a firm's curator, category and credit organisation status, replicated per run."""

    curators: DataFrame
    categories: IntervalLookup
    credit_orgs: DataFrame


def _is_indicator(indicator: Indicator) -> Column:
    return col("trg_name") == indicator.name


def _has_zero_base() -> Column:
    return expr("trg_wasvalue = 0")


def compute_changes(
    comparisons: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return distinct changes: rounded values, absolute and relative change, and maximum value."""
    metrics = change_metrics(col("was_value"), col("now_value"))
    return deduplicate_across_runs(
        comparisons.withColumns(metrics).select(
            *SUBJECT_COLUMNS, *extra_columns, *metrics
        )
    )


def threshold(rules: Rules) -> Column:
    """Return the allowed relative change, which shrinks as the greater of the two values grows."""
    indicator_thresholds = (
        when(col("trg_name") == name, band_threshold(bands, "maximum", "otn_ch"))
        for name, bands in rules.bands.items()
    )
    return coalesce(*indicator_thresholds)


def trigger_flag(rules: Rules) -> Column:
    """Return 1 if a change raises a trigger, else 0. Requires the ``threshold`` column."""
    min_client_change = coalesce(lit(rules.zero_base_clients), "threshold")
    return (
        when(_is_indicator(BELOW_MINIMUM), expr("trg_nowvalue < trg_wasvalue"))
        .when(~_has_zero_base(), expr("abs(otn_ch) >= threshold"))
        .when(_is_indicator(FUNDS), True)
        .otherwise(F.abs("abs_ch") >= min_client_change)
        .cast("int")
    )


def range_label() -> Column:
    """Format the allowed range for the report, such as ``(-.25;.25)``."""
    return (
        when(_is_indicator(BELOW_MINIMUM), labels.NOT_APPLICABLE)
        .when(
            ~_has_zero_base(), _symmetric_range(format_compact_number(col("threshold")))
        )
        .when(_is_indicator(FUNDS), labels.FUNDS_ZERO_BASE_RANGE)
        .otherwise(labels.CLIENTS_ZERO_BASE_RANGE)
    )


def _symmetric_range(bound: Column) -> Column:
    return concat(lit("(-"), bound, lit(";"), bound, lit(")"))


def trigger_key() -> Column:
    """Build the business key of a report row from its firm, month and indicator."""
    suffixes = {indicator.name: indicator.suffix for indicator in INDICATORS}
    return business_key(labels.KEY_PREFIX, "inn", "dates", recode("trg_name", suffixes))


def flag_changes(changes: DataFrame, rules: Rules) -> DataFrame:
    """Add ``threshold``, the key ``trg_num``, the range ``diapazon`` and the flag ``trig``."""
    return changes.withColumn("threshold", threshold(rules)).withColumns(
        {
            "trg_num": trigger_key(),
            "diapazon": range_label(),
            "trig": trigger_flag(rules),
        }
    )


def look_up_context(
    readings: DataFrame, context: SupervisionContext, runs: Runs
) -> DataFrame:
    """Look up the register attributes, if any, for each distinct firm and date in the readings.

    Only these narrow rows go through the three joins on tax number. The wide report rows then need
    a single join, on a composite key that distributes a large firm across partitions by date.
    """
    join_keys = [RUN_TS_COLUMN, "inn"]
    firm_dates = runs.copy_per_run(
        deduplicate_across_runs(readings.select(*_FIRM_DATE_KEYS, RUNS_COLUMN))
    )
    firm_dates = context.categories.attach(firm_dates, "dates", ["category"])
    firm_dates = with_membership_flag(
        allow_skew_split(firm_dates), context.credit_orgs, join_keys, "is_credit_org"
    )
    curator_columns = ["curator", "department", "other_dep"]
    firm_dates = valid_time_join(
        allow_skew_split(firm_dates),
        context.curators,
        join_keys,
        "dates",
        curator_columns,
        "left",
    )
    return runs.gather(firm_dates)


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill in defaults for ``department``, ``curator`` and ``category``, and derive ``sign``.

    A firm without a curator defaults to the head office, and an unrated firm defaults to small.
    """
    credit_org_label = when(col("is_credit_org"), labels.CREDIT_ORG).otherwise(
        labels.NON_CREDIT_ORG
    )
    return df.withColumns(
        {
            "department": coalesce("department", "other_dep", lit(labels.HEAD_OFFICE)),
            "curator": coalesce("curator", lit(labels.NOT_APPLICABLE)),
            "category": coalesce("category", lit(labels.SMALL)),
            "sign": credit_org_label,
        }
    ).drop("other_dep", "is_credit_org")


def enrich_changes(comparisons: DataFrame, firm_context: DataFrame) -> DataFrame:
    """Return the distinct changes, enriched with each firm's supervision context on that date.

    Computing the metrics after the join shuffles narrow rows once instead of wide rows twice. That
    order is used whenever it would not leave a hot (firm, date) key in a single task.
    """

    def join_context(df: DataFrame) -> DataFrame:
        return intersect_runs(
            df.join(
                allow_skew_split(as_right_side(firm_context)), _FIRM_DATE_KEYS, "left"
            )
        )

    if is_skew_join_forced(comparisons.sparkSession):
        context_columns = firm_context.drop(*_FIRM_DATE_KEYS, RUNS_COLUMN).columns
        return with_defaults(
            compute_changes(join_context(comparisons), context_columns)
        )
    return with_defaults(join_context(compute_changes(comparisons)))


def build_report_rows(
    comparisons: DataFrame, firm_context: DataFrame, rules: Rules
) -> DataFrame:
    """Build the report rows, each with the set of runs it belongs to.

    The funds indicators of firms that are neither large nor supervised by the head office are
    referred to a second office, named in ``trg_dep``.
    """
    is_referred = (
        (_is_indicator(BELOW_MINIMUM) | _is_indicator(FUNDS))
        & (col("category") != labels.LARGE)
        & (col("department") != labels.HEAD_OFFICE)
    )
    display_columns = {
        "period": lit(labels.PERIOD),
        "views": lit(labels.FIRM_KIND),
        "ed_izm": recode(
            "trg_name", {indicator.name: indicator.unit for indicator in INDICATORS}
        ),
        "trg_dep": when(is_referred, labels.REFERRAL_OFFICE).otherwise(
            labels.NOT_APPLICABLE
        ),
    }
    flags = flag_changes(enrich_changes(comparisons, firm_context), rules)
    return flags.withColumns(display_columns).selectExpr(*REPORT.columns, RUNS_COLUMN)
