"""Assemble the report pipeline for a data source."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmwatch.concurrency import computed_once, run_in_parallel
from firmwatch.operators.history import next_versions, scd2_init
from firmwatch.operators.skew import (
    compute_with_hot_key_isolation,
    prevent_broadcast,
    allow_skew_split,
)
from firmwatch.operators.temporal import IntervalLookup
from firmwatch.plans import indicators, registers
from firmwatch.plans.indicators import FundsScope, filter_dated_after
from firmwatch.plans.registers import (
    COMPANY_HISTORY,
    CURATOR_HISTORY,
    LICENSE_HISTORY,
    LINE_HISTORY,
    TRIGGER_HISTORY,
    History,
)
from firmwatch.plans.report import (
    SupervisionContext,
    flag_changes,
    look_up_context,
    compute_changes,
    build_report_rows,
)
from firmwatch.plans.runs import (
    AFTER_ALL_LOADS,
    RUN_TS_COLUMN,
    RUNS_COLUMN,
    Runs,
    exclude_members_per_run,
    with_single_run,
    deduplicate_across_runs,
)
from firmwatch.rules import (
    BELOW_MINIMUM,
    MONTH_GAP_DAYS,
    SUPERVISED_LICENSES,
    TOTAL_LINE,
    Rules,
)
from firmwatch.session import report_settings
from firmwatch.sources.schemas import (
    CLIENT_COUNTS,
    COMPANIES,
    CREDIT_ORGS,
    FORMS,
    LINES,
    OWN_FUNDS,
    RATINGS,
    REPORT,
    REQUIRED_FUNDS,
    Table,
)
from firmwatch.sources.source import Origin, Source, normalize, open_source
from firmwatch.storage.scratch import materialize


class Supervision:
    """Builds the report and its intermediate tables from a source for the given runs.

    Tables reused by several steps (histories and readings) are materialized to scratch storage
    once, and independent tables are computed in parallel. Histories and the report are built
    only if the source has no precomputed copy.
    """

    def __init__(
        self, source: Source, rules: Rules | None = None, runs: Runs = AFTER_ALL_LOADS
    ) -> None:
        self.source = source
        self.spark = source.spark
        self.rules = rules or source.rules
        self.runs = runs

    @classmethod
    def over(
        cls, spark: SparkSession, origin: Origin, rules: Rules | None = None
    ) -> "Supervision":
        """Create a pipeline over all data in a source or a ``LoadLog`` folder."""
        return cls(open_source(spark, origin), rules)

    def in_runs(self, runs: Runs) -> "Supervision":
        """Return a pipeline over the same source as of the given runs."""
        return Supervision(self.source, self.rules, runs)

    @computed_once
    def history(self, history: History) -> DataFrame:
        """Return the SCD2 history of a register."""
        if (stored_df := self.source.derived(history.name)) is not None:
            return stored_df
        snapshots_df = self.source.rows(history.table)
        load_times = self.source.loads(history.table)
        return materialize(
            scd2_init(snapshots_df, load_times, history.tracking), history.name
        )

    def histories(self, *histories: History) -> list[DataFrame]:
        """Return the SCD2 histories of several registers, computed in parallel."""
        return run_in_parallel(
            self.spark, *(partial(self.history, history) for history in histories)
        )

    def facts(self, table: Table, since: datetime | None = None) -> DataFrame:
        """Read an append-only table. ``since`` filters the raw dates to allow data skipping."""
        return normalize(filter_dated_after(self.source.raw(table), since), table)

    def _snapshot(self, table: Table) -> DataFrame:
        read_snapshots = partial(self.source.snapshots, table)
        return self.runs.of_snapshots(read_snapshots, self.source.loads(table))

    def _growing(self, table: Table, since: datetime | None = None) -> DataFrame:
        return self.runs.of_growing(self.facts(table, since))

    def forms_in_force(self) -> DataFrame:
        """Return the forms that have not been superseded."""
        return deduplicate_across_runs(
            self._snapshot(FORMS).filter("version = 0").select("form_id", RUNS_COLUMN)
        )

    def credit_orgs(self) -> DataFrame:
        """Return the distinct tax numbers of the credit organisations."""
        return deduplicate_across_runs(
            self._snapshot(CREDIT_ORGS)
            .filter("inn IS NOT NULL")
            .select("inn", RUNS_COLUMN)
        )

    def total_lines(self) -> DataFrame:
        """Return the line versions that hold the own-funds total."""
        return self.runs.of_history(registers.total_lines(self.history(LINE_HISTORY)))

    def supervised_firms(self) -> DataFrame:
        """Return the periods in which each firm was required to report its funds."""
        histories = self.histories(COMPANY_HISTORY, LICENSE_HISTORY)
        return self.runs.of_history(
            registers.build_licensed_periods(*histories, SUPERVISED_LICENSES)
        )

    @computed_once
    def client_serving_names(self) -> DataFrame:
        """Materialize the periods in which each tax number and name had to report its clients."""
        histories = self.histories(COMPANY_HISTORY, LICENSE_HISTORY)
        names_df = self.runs.of_history(registers.client_serving_names(*histories))
        return materialize(names_df, "names")

    def dealer_only(self) -> DataFrame:
        """Return the credit organisations excluded from the funds indicators."""
        credit_orgs_df, histories = run_in_parallel(
            self.spark,
            self.credit_orgs,
            partial(self.histories, COMPANY_HISTORY, LICENSE_HISTORY),
        )
        return registers.dealer_only(credit_orgs_df, *histories, self.runs)

    def funds_scope(self) -> FundsScope:
        """Return the firms and forms in scope for the funds indicators."""
        tasks = self.supervised_firms, self.dealer_only, self.forms_in_force
        firms_df, excluded_df, forms_df = run_in_parallel(self.spark, *tasks)
        return FundsScope(
            exclude_members_per_run(firms_df, "inn", excluded_df), forms_df
        )

    def stored_funds_scope(self) -> FundsScope:
        """Materialize ``funds_scope`` for jobs that reuse it."""
        scope_fields = vars(self.funds_scope()).items()
        tasks = (partial(materialize, df, name) for name, df in scope_fields)
        return FundsScope(*run_in_parallel(self.spark, *tasks))

    def _to_join(self, per_run_df: DataFrame) -> DataFrame:
        # Per-run copies compress so well that Spark underestimates their size even if materialized.
        return per_run_df if self.runs.is_single else prevent_broadcast(per_run_df)

    def _categories(self) -> IntervalLookup:
        def build_rating_intervals(ratings_df: DataFrame) -> DataFrame:
            return registers.ratings_in_force(
                self.runs.copy_per_run(ratings_df), [RUN_TS_COLUMN]
            )

        firm_ratings_df = self._growing(RATINGS).filter("inn IS NOT NULL")
        intervals_df = materialize(
            compute_with_hot_key_isolation(
                firm_ratings_df, "inn", build_rating_intervals
            ),
            "categories",
        )
        return IntervalLookup(self._to_join(intervals_df), [RUN_TS_COLUMN, "inn"])

    def _curators(self) -> DataFrame:
        versions_df = self.runs.of_history(self.history(CURATOR_HISTORY))
        return self._to_join(self.runs.copy_per_run(versions_df))

    def _credit_orgs(self) -> DataFrame:
        # The lookup deduplicates these rows before they reach the report's largest tasks.
        return self._to_join(self.runs.copy_per_run(self._snapshot(CREDIT_ORGS)))

    def context(self) -> SupervisionContext:
        """Build the curator, category and credit organisation lookups."""
        tasks = self._curators, self._categories, self._credit_orgs
        return SupervisionContext(*run_in_parallel(self.spark, *tasks))

    def own_funds(self, since: datetime | None = None) -> DataFrame:
        """Return the own-funds readings."""
        total_lines_df, scope = run_in_parallel(
            self.spark, self.total_lines, self.funds_scope
        )
        return indicators.indicator_own_funds(
            self._growing(OWN_FUNDS, since), total_lines_df, scope
        )

    def detail_lines(self, since: datetime | None = None) -> DataFrame:
        """Return the non-zero lines of all forms, excluding lines that ever held the total."""
        total_lines_df = self.source.raw(LINES).filter(col("line_name") == TOTAL_LINE)
        lines_df = (
            self.facts(OWN_FUNDS, since)
            .filter("id IS NOT NULL AND line_id IS NOT NULL AND value != 0")
            .join(
                allow_skew_split(total_lines_df.select("line_id").distinct()),
                "line_id",
                "left_anti",
            )
        )
        return allow_skew_split(lines_df).select(*OWN_FUNDS.columns)

    def required_funds(self) -> DataFrame:
        """Return the required-minimum readings."""
        return indicators.indicator_required(
            self._growing(REQUIRED_FUNDS), self.funds_scope()
        )

    def clients(self, since: datetime | None = None) -> DataFrame:
        """Return the readings for the three client indicators."""
        counts_df = indicators.select_monitored_client_counts(
            self.facts(CLIENT_COUNTS, since)
        )
        compute_totals = partial(
            indicators.client_totals, self.runs.of_growing(counts_df), self.runs
        )
        input_dfs = run_in_parallel(
            self.spark, compute_totals, self.client_serving_names
        )
        return indicators.indicator_clients(*input_dfs)

    @property
    def horizon(self) -> datetime:
        """The lookback limit. Facts up to this date are too old for any report comparison."""
        return self.rules.cut_off - timedelta(days=max(MONTH_GAP_DAYS))

    @computed_once
    def recent_own_funds(self) -> DataFrame:
        """Materialize the own-funds readings needed for the report."""
        return materialize(self.own_funds(self.horizon), "own_funds")

    @computed_once
    def recent_funds(self, repeats_matter: bool = True) -> DataFrame:
        """Materialize the own-funds and required-minimum readings needed for the report."""
        total_lines_df, scope = run_in_parallel(
            self.spark, self.total_lines, self.funds_scope
        )
        own_funds_df, required_df = (
            self._growing(table, self.horizon) for table in (OWN_FUNDS, REQUIRED_FUNDS)
        )
        readings_df = indicators.funds_indicators(
            own_funds_df,
            required_df,
            total_lines_df,
            scope,
            repeats_matter=repeats_matter,
        )
        return materialize(readings_df, "funds")

    @computed_once
    def recent_clients(self) -> DataFrame:
        """Materialize the client readings needed for the report."""
        return materialize(self.clients(self.horizon), "clients")

    def monthly_flags(self, readings_df: DataFrame) -> DataFrame:
        """Flag month-over-month changes for only the indicators in ``readings_df``."""
        comparisons_df = indicators.monthly_comparisons(
            readings_df, self.rules.cut_off, self.runs
        )
        return flag_changes(compute_changes(comparisons_df), self.rules)

    def _readings(self) -> DataFrame:
        """Return all readings needed for the report. May contain duplicates."""
        tasks = partial(self.recent_funds, False), self.recent_clients
        funds_df, clients_df = run_in_parallel(self.spark, *tasks)
        return funds_df.unionByName(clients_df)

    def _compared(self, readings_df: DataFrame) -> DataFrame:
        series_df = readings_df.filter(col("trg_name") != BELOW_MINIMUM.name)
        comparison_dfs = run_in_parallel(
            self.spark,
            partial(
                indicators.monthly_comparisons, series_df, self.rules.cut_off, self.runs
            ),
            partial(
                indicators.minimum_comparisons,
                readings_df,
                self.rules.cut_off,
                self.runs,
            ),
        )
        return indicators.union_indicators(*comparison_dfs)

    def comparisons(self) -> DataFrame:
        """Return the comparisons for all five indicators. May contain duplicates."""
        return self._compared(self._readings())

    def changes(self) -> DataFrame:
        """Return the changes for all five indicators."""
        return compute_changes(self.comparisons())

    def flags(self) -> DataFrame:
        """Return the changes with their thresholds, keys and trigger flags."""
        return flag_changes(self.changes(), self.rules)

    def _looked_up(
        self, readings_df: DataFrame, context: SupervisionContext
    ) -> DataFrame:
        return look_up_context(
            filter_dated_after(readings_df, self.rules.cut_off), context, self.runs
        )

    def reported_firms(self) -> DataFrame:
        """Return the firms and dates in the report, enriched with register attributes.

        Every reading after the cut-off produces a report row, so the readings cover them all.
        """
        return self._looked_up(
            *run_in_parallel(self.spark, self._readings, self.context)
        )

    def report(self) -> DataFrame:
        """Return the report rows with their run masks."""
        stored_df = self.source.derived(REPORT.name)
        if stored_df is not None and self.rules == self.source.rules:
            if self.runs != AFTER_ALL_LOADS:
                return self.source.reports(self.runs)
            return with_single_run(stored_df.drop("update_date"))
        readings_df, context = run_in_parallel(self.spark, self._readings, self.context)

        def build_firm_reports(firm_readings_df: DataFrame) -> DataFrame:
            return build_report_rows(
                self._compared(firm_readings_df),
                self._looked_up(firm_readings_df, context),
                self.rules,
            )

        return compute_with_hot_key_isolation(readings_df, "inn", build_firm_reports)


class CorrectedSupervision(Supervision):
    """Builds a multi-run report using ``corrected`` client counts for the run at ``run_ts``."""

    def __init__(
        self,
        source: Source,
        rules: Rules,
        runs: Runs,
        corrected: Source,
        run_ts: datetime,
    ) -> None:
        super().__init__(source, rules, runs)
        self.corrected = Supervision(corrected, rules, runs)
        self.run_ts = run_ts

    def clients(self, since: datetime | None = None) -> DataFrame:
        def read_client_counts(supervision: Supervision) -> DataFrame:
            counts_df = indicators.select_monitored_client_counts(
                supervision.facts(CLIENT_COUNTS, since)
            )
            return self.runs.of_growing(counts_df).drop("load_ts")

        def compute_totals() -> DataFrame:
            counts_df = self.runs.replaced_in(
                self.run_ts,
                read_client_counts(self),
                read_client_counts(self.corrected),
            )
            return indicators.client_totals(materialize(counts_df, "counts"), self.runs)

        input_dfs = run_in_parallel(
            self.spark, compute_totals, self.client_serving_names
        )
        return indicators.indicator_clients(*input_dfs)


def report_history(source: Source) -> DataFrame:
    """Return the SCD2 history of the report rows across all runs of a source."""
    if (stored_df := source.derived(TRIGGER_HISTORY.name)) is not None:
        return stored_df
    run_times = source.loads(COMPANIES) or AFTER_ALL_LOADS.times
    tracking = TRIGGER_HISTORY.tracking

    def compute_observations(runs: Runs) -> DataFrame:
        with report_settings(source.spark):
            report_df = materialize(Supervision(source, runs=runs).report(), "report")
        return runs.sightings(report_df, tracking)[0]

    observations_df = reduce(
        DataFrame.unionByName, map(compute_observations, Runs.in_passes(run_times))
    )
    return next_versions(None, observations_df, run_times, tracking)
