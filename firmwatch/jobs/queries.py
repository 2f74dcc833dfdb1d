"""The warehouse jobs as queries over a source folder.

Each runs its job against a new scratch warehouse and returns what the job stored. To keep the
tables, call the job itself with a warehouse of your own.
"""

from datetime import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from firmwatch.functions.times import seconds_interval, timestamp
from firmwatch.jobs import exports, extracts, gate, histories, monthly, repairs, staging
from firmwatch.jobs.histories import merge_snapshots, read_history
from firmwatch.operators.membership import symmetric_difference
from firmwatch.plans import registers
from firmwatch.plans.registers import (
    ALL_HISTORIES,
    COMPANY_HISTORY,
    CURATOR_HISTORY,
    LICENSE_HISTORY,
    LINE_HISTORY,
    REGISTER_HISTORIES,
    TRIGGER_HISTORY,
    History,
)
from firmwatch.plans.runs import RUNS_COLUMN
from firmwatch.plans.supervision import Supervision
from firmwatch.rules import Rules
from firmwatch.session import report_settings
from firmwatch.sources.fixes import CorrectedSource
from firmwatch.sources.schemas import (
    CLIENT_COUNTS,
    COMPANIES,
    CURATORS,
    LICENSES,
    OWN_FUNDS,
    RATINGS,
    REPORT,
    SOURCE_TABLES,
)
from firmwatch.sources.sheets import (
    SheetDelivery,
    summarize_validation,
    read_sheet_rows,
    validate,
)
from firmwatch.sources.source import (
    LoadLog,
    Origin,
    Source,
    filter_loaded_at,
    filter_loaded_between,
    open_source,
    table_location,
)
from firmwatch.storage.scratch import materialize, scratch_location
from firmwatch.storage.warehouse import Edition, Warehouse

# Default load timestamp for spreadsheet deliveries, which do not include one.
_SHEET_LOAD = datetime(2023, 2, 15, 9)

# The combined columns of all ten staging tables, in ``staging_load`` output order.
_STAGED_COLUMNS = (
    *(
        "id",
        "inn",
        "lic_id",
        "form_id",
        "line_id",
        "version",
        "value",
        "clients",
        "dates",
    ),
    *("bo_du_dep", "category", "name", "address", "type", "lic_type"),
    *("curator", "department", "other_dep", "line_name", "update_date"),
)


def _read_versions(edition: Edition, history: History) -> DataFrame:
    return read_history(edition, history).selectExpr(*history.tracking.columns)


def _write_and_read_back(table: str, df: DataFrame) -> DataFrame:
    draft = Warehouse.scratch(df.sparkSession).draft()
    draft.replace(table, df)
    return draft.publish().read(table)


def _build_warehouse_before_latest_run(source: Source) -> Warehouse:
    """Build a scratch warehouse containing all runs except the latest."""
    warehouse = Warehouse.scratch(source.spark)
    for previous_run_ts in source.loads(COMPANIES)[-2:-1]:
        monthly.catch_up(source, warehouse, until=previous_run_ts)
    return warehouse


def trigger_report(
    spark: SparkSession, origin: Origin, rules: Rules | None = None
) -> DataFrame:
    """Report the change, trigger flag and responsible curator per firm, date and indicator.

    ``update_date`` is the latest delivery's timestamp, not the wall clock, so reruns are identical.
    """
    supervision = Supervision.over(spark, origin, rules)
    report_df = supervision.report().drop(RUNS_COLUMN)
    run_ts = supervision.source.latest_load(COMPANIES)
    return _write_and_read_back(
        REPORT.name, report_df.withColumn("update_date", timestamp(run_ts))
    )


def report_export(
    spark: SparkSession, origin: Origin, location: str | None = None
) -> DataFrame:
    """Export the report as sorted text files and read them back with each row's position."""
    location = location or scratch_location(spark, "exports")
    with report_settings(spark):
        report_df = trigger_report(spark, origin)
    exports.export_report(report_df, location)
    return exports.read_export(spark, location)


def bootstrap_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initialize a warehouse from the first delivery and return its report history."""
    source = LoadLog(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    if run_times := source.loads(COMPANIES):
        monthly.bootstrap(source, warehouse, run_times[0])
    return _read_versions(warehouse.published(), TRIGGER_HISTORY)


def trigger_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill a warehouse from all deliveries and return every version of every report row."""
    edition = monthly.catch_up(LoadLog(spark, source_dir), Warehouse.scratch(spark))
    return _read_versions(edition, TRIGGER_HISTORY)


def catch_up_with_fixes(
    spark: SparkSession, source_dir: str, corrected_run: datetime | None = None
) -> DataFrame:
    """Return the report history with manual fixes applied to one run (default: second to last)."""
    source = LoadLog(spark, source_dir)
    fixes_df = CorrectedSource.over(spark, source_dir).fixes
    corrected_run_times = (
        [corrected_run] if corrected_run else source.loads(COMPANIES)[-2:][:1]
    )
    fixes_by_run = dict.fromkeys(corrected_run_times, fixes_df)
    edition = monthly.catch_up(source, Warehouse.scratch(spark), fixes=fixes_by_run)
    return _read_versions(edition, TRIGGER_HISTORY)


def monthly_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the latest delivery and return the report versions it ``opened`` or ``closed``."""
    source = LoadLog(spark, source_dir)
    warehouse = _build_warehouse_before_latest_run(source)
    run_ts = source.latest_load(COMPANIES)
    if run_ts:
        monthly.run_month(source, warehouse, run_ts)
    action = when(col("effective_from") == timestamp(run_ts), "opened").when(
        col("effective_to") == timestamp(run_ts) - seconds_interval(1), "closed"
    )
    versions_df = _read_versions(warehouse.published(), TRIGGER_HISTORY)
    return versions_df.withColumn("action", action).filter("action IS NOT NULL")


def monthly_run_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a restart of the latest run, summarizing the published histories after each attempt.

    The run is ``stopped`` after writing its registers, then ``resumed``, then ``repeated``.
    """
    source = LoadLog(spark, source_dir)
    warehouse = _build_warehouse_before_latest_run(source)
    run_ts = source.latest_load(COMPANIES)
    attempts = {"stopped": monthly.Step.REGISTERS, "resumed": None, "repeated": None}
    summary_dfs = []
    for stage, stop_after in attempts.items():
        if run_ts:
            monthly.run_month(source, warehouse, run_ts, stop_after=stop_after)
        summary_df = histories.summarize_histories(warehouse.published(), ALL_HISTORIES)
        summary_dfs.append(summary_df.select(lit(stage).alias("stage"), "*"))
    return reduce(DataFrame.unionByName, summary_dfs)


def _build_register_history(
    spark: SparkSession, source_dir: str, history: History
) -> DataFrame:
    draft = Warehouse.scratch(spark).draft()
    monthly.merge_registers(draft, LoadLog(spark, source_dir), [history])
    return _read_versions(draft.publish(), history)


def company_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of the company register."""
    return _build_register_history(spark, source_dir, COMPANY_HISTORY)


def license_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the holder and type history of each license, including lapses and reinstatements."""
    return _build_register_history(spark, source_dir, LICENSE_HISTORY)


def curator_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the history of each firm's supervising curator and department."""
    return _build_register_history(spark, source_dir, CURATOR_HISTORY)


def line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the history of form line captions, for point-in-time lookups by a value's date."""
    return _build_register_history(spark, source_dir, LINE_HISTORY)


def category_intervals(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return every size rating with its validity interval."""
    draft = Warehouse.scratch(spark).draft()
    monthly.rebuild_category_intervals(draft, open_source(spark, origin).rows(RATINGS))
    return draft.publish().read(monthly.CATEGORY_INTERVALS)


def load_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the change counts and resulting high-water mark per register and load."""
    source = LoadLog(spark, source_dir)
    draft = Warehouse.scratch(spark).draft()
    monthly.merge_registers(draft, source, REGISTER_HISTORIES)
    histories.update_history_watermarks(draft, REGISTER_HISTORIES)
    edition = draft.publish()

    def build_ledger(history: History) -> DataFrame:
        table = history.table
        counts_df = registers.build_load_ledger(
            source.raw(table), read_history(edition, history), table.key
        )
        return counts_df.select(lit(table.name).alias("source"), "*")

    ledger_df = reduce(DataFrame.unionByName, map(build_ledger, REGISTER_HISTORIES))
    return registers.with_running_watermarks(ledger_df)


def history_rollback(
    spark: SparkSession, source_dir: str, withdrawn: int = 2
) -> DataFrame:
    """Publish the license history per load, then roll back the latest loads, keeping the first."""
    source = LoadLog(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    loads = source.loads(LICENSES)
    for load_ts in loads:
        draft = warehouse.draft()
        merge_snapshots(draft, LICENSE_HISTORY, source.rows(LICENSES), [load_ts])
        draft.publish(load_ts)
    if loads:
        warehouse.roll_back(loads[max(len(loads) - 1 - withdrawn, 0)])
    return _read_versions(warehouse.published(), LICENSE_HISTORY)


def history_late_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the second-to-last curator snapshot as late-arriving data and return the diff."""
    source = LoadLog(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    snapshots_df = source.rows(CURATORS)
    loads = source.loads(CURATORS)
    draft = warehouse.draft()
    merge_snapshots(draft, CURATOR_HISTORY, snapshots_df, loads[:-2] + loads[-1:])
    before = draft.publish()
    draft = warehouse.draft()
    for late_load_ts in loads[-2:-1]:
        histories.merge_late_snapshot(
            draft,
            CURATOR_HISTORY,
            filter_loaded_at(snapshots_df, late_load_ts),
            late_load_ts,
        )
    after = draft.publish()
    return symmetric_difference(
        _read_versions(before, CURATOR_HISTORY), _read_versions(after, CURATOR_HISTORY)
    )


def history_add_field(
    spark: SparkSession, source_dir: str, since: datetime = datetime(2022, 10, 1)
) -> DataFrame:
    """Return the company history, evolving its schema to track ``address`` from ``since`` on."""
    source = LoadLog(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    snapshots_df = source.rows(COMPANIES)
    loads = source.loads(COMPANIES)
    draft = warehouse.draft()
    earlier_loads = [load_ts for load_ts in loads if load_ts < since]
    merge_snapshots(
        draft, COMPANY_HISTORY.without("address"), snapshots_df, earlier_loads
    )
    draft.publish()
    draft = warehouse.draft()
    histories.add_field(draft, COMPANY_HISTORY, COMPANIES.field("address"))
    merge_snapshots(draft, COMPANY_HISTORY, snapshots_df, loads)
    return _read_versions(draft.publish(), COMPANY_HISTORY)


def _build_legacy_delete_warehouse(source: Source) -> Warehouse:
    """Build a scratch warehouse whose latest license load is merged with the legacy delete rule."""
    warehouse = Warehouse.scratch(source.spark)
    snapshots_df = source.rows(LICENSES)
    loads = source.loads(LICENSES)
    draft = warehouse.draft()
    merge_snapshots(draft, LICENSE_HISTORY, snapshots_df, loads[:-1])
    merge_snapshots(draft, LICENSE_HISTORY, snapshots_df, loads[-1:], "all_versions")
    draft.publish()
    return warehouse


def history_close_all_versions(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the license history with its latest load merged using the legacy delete rule.

    That rule closes and copies every version of a missing key. Use this to reconcile against a
    warehouse that is being migrated.
    """
    return _read_versions(
        _build_legacy_delete_warehouse(open_source(spark, origin)).published(),
        LICENSE_HISTORY,
    )


def legacy_history_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair a history written with the legacy delete rule and return the repair log."""
    edition = repairs.repair_history(
        _build_legacy_delete_warehouse(LoadLog(spark, source_dir)), LICENSE_HISTORY
    )
    return edition.read(repairs.repair_log_table_name(LICENSE_HISTORY)).drop("load_ts")


def delivery_gate(
    spark: SparkSession, source_dir: str, limit: Fraction = gate.DEFAULT_GATE_THRESHOLD
) -> DataFrame:
    """Check whether each file in a spreadsheet delivery is complete and valid enough to merge."""
    sheet_rows_df = read_sheet_rows(spark, table_location(source_dir, "sheet_rows"))
    delivery = SheetDelivery(sheet_rows_df, _SHEET_LOAD)
    baseline_source = LoadLog(spark, source_dir)
    validation = gate.validate_delivery(
        delivery, delivery.load_ts, baseline_source, limit
    )
    draft = Warehouse.scratch(spark).draft()
    draft.replace_all(validation.tables)
    draft.publish()
    return validation.verdicts


def sheet_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate each row of a raw spreadsheet delivery and report its rejection reason, if any."""
    draft = Warehouse.scratch(spark).draft()
    sheet_rows_df = read_sheet_rows(spark, table_location(source_dir, "sheet_rows"))
    validated_df = materialize(validate(sheet_rows_df), "sheet_rows")
    draft.replace_all(summarize_validation(validated_df))
    draft.publish()
    return validated_df.select("row_id", "sheet", "verdict", "bad_position")


def staging_load(
    spark: SparkSession, source_dir: str, load_ts: datetime = _SHEET_LOAD
) -> DataFrame:
    """Load a raw spreadsheet delivery into staging and return the union of all ten tables."""
    sheet_rows_df = read_sheet_rows(spark, table_location(source_dir, "sheet_rows"))
    edition = staging.load_delivery(
        Warehouse.scratch(spark), SheetDelivery(sheet_rows_df, load_ts)
    )
    staged_source = staging.StagedSource(edition)
    table_dfs = (
        staged_source.raw(table).withColumn("sheet", lit(table.name))
        for table in SOURCE_TABLES
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    return combined_df.selectExpr("row_id", "sheet", *_STAGED_COLUMNS)


def curator_fixes_applied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged curator list after applying manual updates and deletes."""
    source = CorrectedSource.over(spark, source_dir)
    latest_snapshot_df = filter_loaded_at(
        source.raw(CURATORS), source.latest_load(CURATORS)
    )
    return _write_and_read_back(
        staging.staging_table_name(CURATORS), latest_snapshot_df
    ).drop("load_ts")


def client_fixes_applied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged client counts after applying manual updates and deletes."""
    counts_df = CorrectedSource.over(spark, source_dir).raw(CLIENT_COUNTS)
    return _write_and_read_back(staging.staging_table_name(CLIENT_COUNTS), counts_df)


def funds_since_mark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incrementally extract the form lines added since the previous load's watermark."""
    source = LoadLog(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    lines_df = source.raw(OWN_FUNDS)
    for watermark in source.loads(OWN_FUNDS)[-2:][:1]:
        extracts.extract_incremental(
            warehouse, OWN_FUNDS.name, filter_loaded_between(lines_df, None, watermark)
        )
    return extracts.extract_incremental(warehouse, OWN_FUNDS.name, lines_df)


def funds_monthly_folders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append form lines to month partitions per load, replay the last load, and summarize them."""
    source = LoadLog(spark, source_dir)
    warehouse = Warehouse.scratch(spark)
    lines_df = source.raw(OWN_FUNDS)
    loads = source.loads(OWN_FUNDS) or [datetime.min]
    for load_ts in (*loads, loads[-1]):
        extracts.append_to_month_partitions(
            warehouse, OWN_FUNDS.name, lines_df, load_ts
        )
    return extracts.summarize_month_partitions(warehouse.published(), OWN_FUNDS.name)
