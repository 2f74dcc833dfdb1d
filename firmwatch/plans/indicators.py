"""Transform source facts into *readings*, and readings into *comparisons*.

A reading is the ``value`` of an indicator (``trg_name``) for a firm (``inn``, ``name``) at a
reporting date. A comparison pairs a current value (``now_value``) with a baseline (``was_value``).
All input and output rows carry the set of runs they belong to.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from firmwatch.functions.numbers import null_to_zero
from firmwatch.functions.text import recode
from firmwatch.functions.times import timestamp
from firmwatch.operators.skew import (
    compute_with_hot_key_isolation,
    allow_skew_split,
    skew_safe_join,
)
from firmwatch.operators.temporal import SLOT, prior_period_join, valid_time_join
from firmwatch.plans.runs import (
    AFTER_ALL_LOADS,
    RIGHT_RUNS_COLUMN,
    RUNS_COLUMN,
    Runs,
    as_right_side,
    intersect_runs,
    deduplicate_across_runs,
)
from firmwatch.rules import ACTIVITIES, BELOW_MINIMUM, FUNDS, MONTH_GAP_DAYS
from firmwatch.storage.scratch import materialize

SUBJECT_COLUMNS = (RUNS_COLUMN, "dates", "inn", "name", "trg_name")
READING_COLUMNS = (*SUBJECT_COLUMNS, "value")
COMPARISON_COLUMNS = (*SUBJECT_COLUMNS, "was_value", "now_value")


@dataclass(frozen=True)
class FundsScope:
    """The firms and forms included in the two funds indicators.

    ``firms`` holds the licensed periods of the firms that are not excluded, and ``forms`` holds
    the distinct active forms.
    """

    firms: DataFrame
    forms: DataFrame


def filter_dated_after(df: DataFrame, cut_off: datetime | None) -> DataFrame:
    """Keep rows with a reporting date strictly after ``cut_off``, or all rows if it is ``None``."""
    return df if cut_off is None else df.filter(col("dates") > timestamp(cut_off))


def filter_by_indicator(df: DataFrame, indicator_name: str) -> DataFrame:
    """Keep the rows of the given indicator."""
    return df.filter(col("trg_name") == indicator_name)


def _join_valid_version(
    facts: DataFrame, versions: DataFrame, key: str, *take: str
) -> DataFrame:
    """Inner join each fact to the version of its key that is valid on its reporting date."""
    joined = valid_time_join(
        facts, as_right_side(versions), [key], "dates", [*take, RIGHT_RUNS_COLUMN]
    )
    return intersect_runs(joined)


def _extract_reported_values(
    form_lines: DataFrame, forms: DataFrame, indicator_name: str
) -> DataFrame:
    """Return the line values reported on active forms, labeled with the indicator name."""
    active_lines = intersect_runs(
        form_lines.join(allow_skew_split(as_right_side(forms)), "form_id")
    )
    return active_lines.select(
        RUNS_COLUMN, lit(indicator_name).alias("trg_name"), "id", "dates", "value"
    )


def _extract_reported_totals(
    own_funds: DataFrame, total_lines: DataFrame, forms: DataFrame
) -> DataFrame:
    # About 90% of lines are details; joining the few total lines first drops them before a shuffle.
    return _extract_reported_values(
        _join_valid_version(own_funds, total_lines, "line_id"), forms, FUNDS.name
    )


def _join_supervised_firms(reported_values: DataFrame, firms: DataFrame) -> DataFrame:
    # A firm repeats its total on every branch's form, so deduplicate before joining on id.
    return _join_valid_version(
        deduplicate_across_runs(reported_values), firms, "id", "inn", "name"
    ).select(*READING_COLUMNS)


def indicator_own_funds(
    own_funds: DataFrame, total_lines: DataFrame, scope: FundsScope
) -> DataFrame:
    """Return the distinct own-funds readings, using the registers as of each reporting date."""
    return deduplicate_across_runs(
        _join_supervised_firms(
            _extract_reported_totals(own_funds, total_lines, scope.forms), scope.firms
        )
    )


def indicator_required(required_funds: DataFrame, scope: FundsScope) -> DataFrame:
    """Return the distinct required-minimum readings, from any line of an active form."""
    minimums = _extract_reported_values(required_funds, scope.forms, BELOW_MINIMUM.name)
    return deduplicate_across_runs(_join_supervised_firms(minimums, scope.firms))


def funds_indicators(
    own_funds: DataFrame,
    required_funds: DataFrame,
    total_lines: DataFrame,
    scope: FundsScope,
    *,
    repeats_matter: bool = True,
) -> DataFrame:
    """Return the readings of both funds indicators, sharing a single join to the registers.

    If ``repeats_matter`` is false, the result is not deduplicated: a reading appears once for each
    firm with that tax number and name.
    """
    minimums = _extract_reported_values(required_funds, scope.forms, BELOW_MINIMUM.name)
    reported_values = _extract_reported_totals(
        own_funds, total_lines, scope.forms
    ).unionByName(minimums)
    readings = _join_supervised_firms(reported_values, scope.firms)
    return deduplicate_across_runs(readings) if repeats_matter else readings


def select_monitored_client_counts(client_counts: DataFrame) -> DataFrame:
    """Return the client counts of monitored activities as indicator values, treating null as 0."""
    return (
        client_counts.filter(col("bo_du_dep").isin(*ACTIVITIES))
        .filter("inn IS NOT NULL AND dates IS NOT NULL")
        .withColumns(
            {
                "trg_name": recode("bo_du_dep", ACTIVITIES),
                "value": null_to_zero("clients"),
            }
        )
        .select("dates", "inn", "trg_name", "value", "load_ts")
    )


def client_totals(counts: DataFrame, runs: Runs = AFTER_ALL_LOADS) -> DataFrame:
    """Sum the distinct counts per date, tax number and indicator, and materialize the result.

    ``counts`` comes from ``select_monitored_client_counts``.
    """
    keys = ["dates", "inn", "trg_name"]
    sum_distinct = partial(runs.distinct_sum, keys=keys, value="value")
    return materialize(
        compute_with_hot_key_isolation(
            counts.select(*keys, "value", RUNS_COLUMN), "inn", sum_distinct
        ),
        "totals",
    )


def indicator_clients(totals: DataFrame, licensed_names: DataFrame) -> DataFrame:
    """Build the client indicator readings from ``client_totals``.

    Each total is joined to every name under which its tax number was licensed on its date.
    ``licensed_names`` should also be materialized, as a tax number may have many totals and names.
    """
    join_names = partial(valid_time_join, at="dates", take=["name", RIGHT_RUNS_COLUMN])
    joined = skew_safe_join(
        totals,
        as_right_side(licensed_names),
        ["inn"],
        join_names,
        found=RIGHT_RUNS_COLUMN,
    )
    return intersect_runs(joined).select(*READING_COLUMNS)


def join_prior_readings(
    current: DataFrame,
    prior: DataFrame,
    gap_days: tuple[int, int] = MONTH_GAP_DAYS,
    runs: Runs = AFTER_ALL_LOADS,
    *,
    repeats_matter: bool = True,
) -> DataFrame:
    """Join each reading to every prior-period reading with the same tax number and indicator.

    ``prior_dates`` is null for unmatched readings. Null and missing values are treated as 0.
    """
    prior_columns = {
        "dates": "prior_dates",
        "value": "was_value",
        RUNS_COLUMN: RIGHT_RUNS_COLUMN,
    }
    join_keys = ["inn", "trg_name"]
    options = {"repeats_matter": repeats_matter, "with_slot": True}
    pairs = prior_period_join(
        current, prior, join_keys, "dates", prior_columns, gap_days, **options
    )
    pairs = runs.paired_or_alone(pairs, ["prior_dates", "was_value"]).drop(SLOT)
    value_columns = {
        "was_value": null_to_zero("was_value"),
        "now_value": null_to_zero("value"),
    }
    return pairs.withColumns(value_columns).drop("value")


def monthly_comparisons(
    readings: DataFrame, cut_off: datetime, runs: Runs = AFTER_ALL_LOADS
) -> DataFrame:
    """Compare readings after the cut-off with the prior month's. May return duplicates."""
    current = filter_dated_after(readings, cut_off)
    return join_prior_readings(current, readings, runs=runs, repeats_matter=False)


def minimum_comparisons(
    readings: DataFrame, cut_off: datetime, runs: Runs = AFTER_ALL_LOADS
) -> DataFrame:
    """Compare required minimums after the cut-off with own funds for the same tax number and date.

    Missing own funds are treated as 0. May return duplicates.
    """
    recent = filter_dated_after(readings, cut_off)
    join_keys = ["inn", "dates"]
    own_funds = as_right_side(filter_by_indicator(recent, FUNDS.name))
    joined = skew_safe_join(
        filter_by_indicator(recent, BELOW_MINIMUM.name),
        own_funds.selectExpr(*join_keys, "value AS reported", RIGHT_RUNS_COLUMN),
        join_keys,
        lambda minimums, funds, keys: minimums.join(
            allow_skew_split(funds.distinct()), keys, "left"
        ),
        found=RIGHT_RUNS_COLUMN,
    )
    pairs = runs.paired_or_alone(joined, ["reported"])
    value_columns = {
        "was_value": null_to_zero("value"),
        "now_value": null_to_zero("reported"),
    }
    return (
        allow_skew_split(pairs).withColumns(value_columns).select(*COMPARISON_COLUMNS)
    )


def union_indicators(*comparisons: DataFrame) -> DataFrame:
    """Union the comparisons of several indicators into one DataFrame."""
    return reduce(
        DataFrame.unionByName, (df.select(*COMPARISON_COLUMNS) for df in comparisons)
    )
