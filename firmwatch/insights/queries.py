"""Analytical queries on the report and registers, run against a source directory or warehouse."""

from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firmwatch.concurrency import run_in_parallel
from firmwatch.functions.times import timestamp
from firmwatch.insights import firms, funds, market, revisions, summaries, suppliers
from firmwatch.jobs.monthly import catch_up
from firmwatch.jobs.published import PublishedSource, get_run_batches
from firmwatch.operators.history import field_changes
from firmwatch.operators.intervals import compact_intervals
from firmwatch.operators.membership import exclude_members
from firmwatch.operators.skew import allow_skew_split
from firmwatch.plans.registers import (
    COMPANY_HISTORY,
    CURATOR_HISTORY,
    LICENSE_HISTORY,
    ratings_in_force,
)
from firmwatch.plans.runs import AFTER_ALL_LOADS, RUN_TS_COLUMN, Runs
from firmwatch.plans.supervision import Supervision, report_history
from firmwatch.quality.queries import funds_reconciliation
from firmwatch.sources.fixes import CorrectedSource
from firmwatch.session import report_settings
from firmwatch.sources.schemas import (
    COMPANIES,
    CREDIT_ORGS,
    FORM_REPLACEMENTS,
    LICENSES,
    OWN_FUNDS,
    RATINGS,
    REQUIRED_FUNDS,
)
from firmwatch.sources.source import Origin, open_source, table_location
from firmwatch.storage.scratch import materialize, scratch_scope
from firmwatch.storage.warehouse import Warehouse, empty_table

_MAX_CONCURRENT_PASSES = 4
_OVERVIEW = """run_ts timestamp_ntz, month date, form_lines bigint, kept_lines bigint,
    checks bigint, trigger_count bigint, firms_triggered bigint, standing bigint"""


def trigger_rollup(
    spark: SparkSession, origin: Origin, runs: Runs = AFTER_ALL_LOADS
) -> DataFrame:
    """Roll up the report from month, department and indicator (level 0) to a total (level 3)."""
    return summaries.rollup(
        Supervision.over(spark, origin).in_runs(runs).report(), runs
    )


def curator_workload(spark: SparkSession, origin: Origin) -> DataFrame:
    """Rank the curators in each department by monthly alert workload."""
    return summaries.workload(Supervision.over(spark, origin).report())


def trigger_handovers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Count the alerts each curator must hand over because their firms were reassigned."""
    supervision = Supervision.over(spark, origin)
    return summaries.find_reassigned_alerts(
        supervision.report(), supervision.history(CURATOR_HISTORY)
    )


def trigger_streaks(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find firms that raise the same trigger in consecutive months."""
    return summaries.find_trigger_streaks(Supervision.over(spark, origin).flags())


def top_movers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the top ten firms by triggered increase and decrease per month and indicator."""
    return summaries.get_largest_changes(Supervision.over(spark, origin).flags())


def firm_month_scorecard(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the five trigger outcomes per firm and month, with a rolling three-month count."""
    return summaries.build_scorecard(Supervision.over(spark, origin).flags())


def report_as_known(
    spark: SparkSession,
    origin: Origin,
    moment: datetime = datetime(2022, 10, 1),
    *later: datetime
) -> DataFrame:
    """Return the alerts visible as of each given timestamp, with their eventual outcomes."""
    return revisions.get_alerts_as_of(
        report_history(open_source(spark, origin)), moment, *later
    )


def report_restatements(spark: SparkSession, origin: Origin) -> DataFrame:
    """Summarize restated report rows and flipped flags per run and indicator."""
    return revisions.summarize_restatements(report_history(open_source(spark, origin)))


def warehouse_queries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill a warehouse, then summarize each month as of each run using only warehouse data.

    Runs computed in the same batch share data files and are queried in a single pass.
    """
    edition = catch_up(open_source(spark, source_dir), Warehouse.scratch(spark))

    def build_overview(runs: Runs) -> DataFrame:
        source = PublishedSource(edition.of_run(runs.times[-1]))
        with report_settings(spark), scratch_scope(spark):
            results = funds_reconciliation(spark, source, runs), trigger_rollup(
                spark, source, runs
            )
            active_alerts = report_as_known(spark, source, *runs.times)
            overview = summaries.month_overview(*results, active_alerts, runs.told_by)
            if runs.is_single:
                overview = overview.withColumn(RUN_TS_COLUMN, timestamp(runs.times[0]))
            return materialize(overview, "overview", outlive_scope=True)

    overviews = [empty_table(spark, StructType.fromDDL(_OVERVIEW))]
    for run_batches in batched(get_run_batches(edition), _MAX_CONCURRENT_PASSES):
        overviews += run_in_parallel(
            spark, *(partial(build_overview, runs) for runs in run_batches)
        )
    return reduce(DataFrame.unionByName, overviews)


def threshold_what_if(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the report rows whose outcome would flip under the proposed rule amendments."""
    flags = Supervision.over(spark, origin).flags()
    return revisions.find_flipped_flags(flags, revisions.PROPOSED_AMENDMENTS)


def report_after_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the report rows changed by manual corrections to client counts."""
    return revisions.find_rows_altered_by_fixes(CorrectedSource.over(spark, source_dir))


def trigger_line_drivers(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the top three form lines by month-on-month change for each own-funds trigger."""
    supervision = Supervision.over(spark, origin)
    lookback_start = supervision.rules.cut_off - timedelta(days=63)
    readings, forms = run_in_parallel(
        spark, supervision.recent_own_funds, supervision.forms_in_force
    )
    details = supervision.detail_lines(lookback_start)
    details = allow_skew_split(
        details.join(allow_skew_split(forms), "form_id", "left_semi")
    )
    flags = supervision.monthly_flags(readings)
    companies = supervision.history(COMPANY_HISTORY)
    return funds.get_top_line_changes(flags, details, companies)


def quarter_drift_alerts(spark: SparkSession, origin: Origin) -> DataFrame:
    """Find quarterly own-funds declines that reach the threshold without a monthly trigger."""
    supervision = Supervision.over(spark, origin)
    lookback_start = supervision.rules.cut_off - timedelta(
        days=max(funds.QUARTER_GAP_DAYS)
    )
    readings = materialize(supervision.own_funds(lookback_start), "own_funds")
    flags = supervision.monthly_flags(readings)
    return funds.find_unflagged_declines(readings, flags, supervision.rules)


def refiled_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each refiled form's change in total and whether the total meets the minimum."""
    supervision = Supervision.over(spark, source_dir)
    tables = map(supervision.facts, (FORM_REPLACEMENTS, OWN_FUNDS, REQUIRED_FUNDS))
    return funds.compare_refilings(*tables, supervision.total_lines())


def market_concentration(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compute monthly market concentration by brokerage, trust and depository client counts."""
    return market.compute_market_concentration(
        Supervision.over(spark, origin).clients()
    )


def supplier_month_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the month-on-month trigger check to each supplier's shipped value in ``lineitem``."""
    reader = spark.read.schema(suppliers.SHIPMENT_SCHEMA)
    return suppliers.compute_shipment_flags(
        reader.parquet(table_location(source_dir, "lineitem"))
    )


def company_field_changes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return a field-level audit trail of changes to the company register."""
    history = Supervision.over(spark, origin).history(COMPANY_HISTORY)
    return field_changes(history, COMPANY_HISTORY.tracking)


def non_credit_firms(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the firms in each load that are definitely not on its credit organisation list."""
    source = open_source(spark, origin)
    companies = (
        source.raw(COMPANIES)
        .filter("id IS NOT NULL")
        .select("load_ts", "id", "inn")
        .distinct()
    )
    return exclude_members(
        companies, "inn", source.raw(CREDIT_ORGS), within=["load_ts"]
    )


def category_spells(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each firm's periods of unchanged size category, with the previous category."""
    ratings = ratings_in_force(open_source(spark, origin).rows(RATINGS))
    compacted = compact_intervals(materialize(ratings, "ratings"), ["inn"], "category")
    return compacted.withColumnsRenamed(
        {"previous": "previous_category", "intervals": "ratings"}
    )


def firm_timeline(spark: SparkSession, origin: Origin) -> DataFrame:
    """Combine the company, curator and category histories into one timeline per firm."""
    supervision = Supervision.over(spark, origin)
    histories = supervision.histories(COMPANY_HISTORY, CURATOR_HISTORY)
    return firms.build_firm_timeline(
        *histories, ratings_in_force(supervision.facts(RATINGS))
    )


def license_coverage(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return each firm's contiguous periods with any supervised license, and the gaps between."""
    return firms.compute_licensed_periods(
        Supervision.over(spark, origin).history(LICENSE_HISTORY)
    )


def firm_identity_groups(spark: SparkSession, origin: Origin) -> DataFrame:
    """Group firm ids that are linked, directly or transitively, by tax number or license."""
    source = open_source(spark, origin)
    return firms.resolve_identity_groups(source.raw(COMPANIES), source.raw(LICENSES))


def license_succession(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the direct and final successor of each firm that transferred a license."""
    return firms.resolve_succession_chains(
        Supervision.over(spark, origin).history(LICENSE_HISTORY)
    )
