"""Monthly pipeline: stage a delivery, merge the registers, build the report and update its history.

A run publishes all its tables atomically, so readers see the previous run until it has finished.
Progress is checkpointed after each step: an interrupted run resumes from the last checkpoint, and
rerunning a finished one is a no-op. Each run in a batch is published as its own edition.
"""

import logging
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from enum import StrEnum
from fractions import Fraction
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from firmwatch.concurrency import run_in_parallel
from firmwatch.functions.times import timestamp_sql
from firmwatch.jobs.gate import validate_delivery
from firmwatch.jobs.histories import (
    compute_watermarks_per_run,
    merge_runs,
    merge_snapshots,
    get_merged_loads,
    restrict_history_as_of,
    open_versions,
)
from firmwatch.jobs.marks import METADATA_TABLE
from firmwatch.jobs.staging import (
    StagedSource,
    keep_latest_snapshots,
    restrict_facts_as_of,
    expose_corrections,
    stage_source_tables,
    stage_corrections,
)
from firmwatch.operators.intervals import INTERVAL_COLUMNS
from firmwatch.plans.registers import (
    ALL_HISTORIES,
    REGISTER_HISTORIES,
    TRIGGER_HISTORY,
    History,
    rating_intervals,
)
from firmwatch.plans.runs import RUNS_COLUMN, Runs
from firmwatch.plans.supervision import CorrectedSupervision, Supervision
from firmwatch.rules import STANDARD_RULES, Rules
from firmwatch.session import run_settings
from firmwatch.sources.fixes import CorrectedSource
from firmwatch.sources.schemas import COMPANIES, RATINGS, REPORT
from firmwatch.sources.source import Source
from firmwatch.storage.parts import load_partition_name
from firmwatch.storage.scratch import scratch_scope
from firmwatch.storage.warehouse import Draft, Edition, Warehouse

CATEGORY_INTERVALS = "category_intervals"
RULES_NOTE = "rules"

# Manual corrections, keyed by run timestamp.
FixesByRun = Mapping[datetime, DataFrame]

_INTERVAL_COLUMNS = ("inn", "category", *INTERVAL_COLUMNS)

_log = logging.getLogger(__name__)


class Step(StrEnum):
    """The steps of a run, in execution order."""

    STAGING = "staging"
    REGISTERS = "registers"
    REPORT = "report"
    REPORT_HISTORY = "report_history"


def merge_registers(draft: Draft, source: Source, histories: Sequence[History]) -> None:
    """Merge all unmerged source snapshots into each history table."""

    def merge_history(history: History) -> None:
        merge_snapshots(
            draft, history, source.rows(history.table), source.loads(history.table)
        )

    run_in_parallel(
        draft.spark, *(partial(merge_history, history) for history in histories)
    )


def rebuild_category_intervals(draft: Draft, ratings_df: DataFrame) -> None:
    """Rebuild all category intervals, since a backdated rating can split any of them."""
    draft.replace(
        CATEGORY_INTERVALS, rating_intervals(ratings_df).select(*_INTERVAL_COLUMNS)
    )


def get_finished_runs(edition: Edition) -> list[datetime]:
    """Return the timestamps of all runs included in an edition."""
    return get_merged_loads(edition, TRIGGER_HISTORY)


def standing_alerts(edition: Edition) -> DataFrame:
    """Return the active alerts in the report history, with the run each is effective from."""
    return (
        open_versions(edition, TRIGGER_HISTORY)
        .filter("is_deleted = 0 AND trig = 1")
        .select(
            *("trg_num", "dates", "inn", "department", "curator", "trg_name"),
            *("trg_wasvalue", "trg_nowvalue", "otn_ch", "effective_from"),
        )
    )


class _RunBatch:
    """One or more consecutive runs, computed together and published individually."""

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        runs: Runs,
        rules: Rules,
        resume: bool = True,
    ) -> None:
        self.source = source
        self.runs = runs
        self.last_run = runs.times[-1]
        self.rules = rules
        self.base = warehouse.published()
        self.draft = warehouse.draft(self.job if resume else None)

    @property
    def job(self) -> str:
        return f"run-{load_partition_name(self.runs.times[0])}-{load_partition_name(self.last_run)}"

    def run(self, stop_after: Step | None = None, gate: Fraction | None = None) -> None:
        actions = {
            Step.STAGING: partial(self._stage, gate),
            Step.REGISTERS: self._merge_registers,
            Step.REPORT: self._report,
            Step.REPORT_HISTORY: self._merge_report,
        }
        finished_steps = self.draft.notes.setdefault(self.job, [])
        for step, action in actions.items():
            if step not in finished_steps:
                _log.info("%s: %s", self.job, step)
                with run_settings(self.draft.spark), scratch_scope(self.draft.spark):
                    action()
                finished_steps.append(step)
                self.draft.save_progress(self.job)
            if step == stop_after:
                return
        self._publish()

    def _stage(self, gate: Fraction | None) -> None:
        if gate is not None:
            validation = validate_delivery(
                self.source, self.last_run, StagedSource(self.base), gate
            )
            validation.require_release()
            self.draft.replace_all(validation.tables)
        previous_run_ts = max(get_finished_runs(self.draft), default=None)
        stage_source_tables(self.draft, self.source, previous_run_ts, self.last_run)

    def _merge_registers(self) -> None:
        merge_registers(self.draft, StagedSource(self.draft), REGISTER_HISTORIES)

    def _supervision(self, staged_source: Source) -> Supervision:
        return Supervision(staged_source, self.rules, self.runs)

    def _report(self) -> None:
        staged_source = StagedSource(self.draft)
        runs = self.runs

        def write_report() -> None:
            self.draft.replace(REPORT.name, self._supervision(staged_source).report())

        def write_intervals() -> None:
            ratings_df = runs.copy_per_run(runs.of_growing(staged_source.rows(RATINGS)))
            intervals_df = rating_intervals(ratings_df, ["run_no"])
            self.draft.replace(
                CATEGORY_INTERVALS, intervals_df.select("run_no", *_INTERVAL_COLUMNS)
            )

        run_in_parallel(staged_source.spark, write_report, write_intervals)
        self.draft.notes[RULES_NOTE] = self.rules.to_json()

    def _merge_report(self) -> None:
        draft, runs = self.draft, self.runs
        merge_runs(draft, TRIGGER_HISTORY, draft.read(REPORT.name), runs)
        draft.replace(
            METADATA_TABLE,
            compute_watermarks_per_run(
                draft, ALL_HISTORIES, runs, get_finished_runs(draft)[0]
            ),
        )

    def _publish(self) -> None:
        del self.draft.notes[self.job]
        edition = self.base
        for run_no, run_ts in enumerate(self.runs.times):
            draft = self.draft.copy_after(edition)
            audit_columns = {"update_date": timestamp_sql(run_ts)}
            draft.narrow(
                REPORT.name,
                f"bit_get({RUNS_COLUMN}, {run_no}) = 1",
                audit_columns,
                hidden=[RUNS_COLUMN],
            )
            for table in (CATEGORY_INTERVALS, METADATA_TABLE):
                draft.narrow(table, f"run_no = {run_no}", hidden=["run_no"])
            for history in ALL_HISTORIES:
                restrict_history_as_of(draft, history, run_ts)
            self._narrow_staging(draft, run_ts)
            edition = draft.publish(run_ts)
            _log.info("%s: published %s", self.job, run_ts)

    def _narrow_staging(self, draft: Draft, run_ts: datetime) -> None:
        keep_latest_snapshots(draft, run_ts)
        if run_ts < self.last_run:
            restrict_facts_as_of(draft, run_ts)


class _CorrectedRunBatch(_RunBatch):
    """A batch in which one run has manual corrections. Unaffected rows are shared across runs."""

    def __init__(
        self,
        source: CorrectedSource,
        warehouse: Warehouse,
        runs: Runs,
        rules: Rules,
        resume: bool,
    ) -> None:
        self.corrected = source
        super().__init__(source.source, warehouse, runs, rules, resume)
        self.corrections_job = f"{self.job}-counts"
        self.corrections = warehouse.draft(self.corrections_job if resume else None)

    @property
    def job(self) -> str:
        return f"{super().job}-corrected-{load_partition_name(self.corrected.run_ts)}"

    def _stage(self, gate: Fraction | None) -> None:
        super()._stage(gate)
        run_times = *get_finished_runs(self.draft), *self.runs.times
        previous_run_ts = max(
            (run_ts for run_ts in run_times if run_ts < self.corrected.run_ts),
            default=None,
        )
        stage_corrections(self.draft, self.corrections, self.corrected, previous_run_ts)
        self.corrections.save_progress(self.corrections_job)

    def _supervision(self, staged_source: Source) -> Supervision:
        corrected_counts = StagedSource(self.corrections)
        run_ts = self.corrected.run_ts
        return CorrectedSupervision(
            staged_source, self.rules, self.runs, corrected_counts, run_ts
        )

    def _narrow_staging(self, draft: Draft, run_ts: datetime) -> None:
        super()._narrow_staging(draft, run_ts)
        if run_ts == self.corrected.run_ts:
            expose_corrections(draft, self.corrections)


def run_month(
    source: Source,
    warehouse: Warehouse,
    run_ts: datetime,
    rules: Rules = STANDARD_RULES,
    *,
    fixes: DataFrame | None = None,
    gate: Fraction | None = None,
    stop_after: Step | None = None,
    resume: bool = True,
    together_with: Collection[datetime] = (),
) -> Edition:
    """Process source data loaded up to ``run_ts`` as one run and return the published edition.

    ``fixes`` correct this run's curator list and client counts; the next delivery overwrites them.
    With a ``gate`` threshold, a delivery that fails ``validate_delivery`` changes nothing.
    ``stop_after`` ends the run early without publishing, so a later call can resume it. If the
    delivery has been corrected in the meantime, pass ``resume=False`` to stage it again.
    Pending runs listed in ``together_with`` are computed in the same batch, without the fixes.
    """
    if run_ts.microsecond or run_ts.tzinfo:
        raise ValueError(
            f"a run time has whole seconds and no time zone, unlike {run_ts}"
        )
    runs = Runs(tuple(sorted({run_ts, *together_with})))
    if gate is not None and not runs.is_single:
        raise ValueError("a gate judges one delivery at a time")
    finished_runs = get_finished_runs(warehouse.published())
    first_run_ts = runs.times[0]
    if run_ts not in finished_runs:
        if finished_runs and first_run_ts <= finished_runs[-1]:
            raise ValueError(
                f"the warehouse is at {finished_runs[-1]}; roll it back to run {first_run_ts}"
            )
        if fixes is not None:
            source = CorrectedSource(source, fixes, run_ts)
        batch_cls = _RunBatch if fixes is None or runs.is_single else _CorrectedRunBatch
        batch_cls(source, warehouse, runs, rules, resume).run(stop_after, gate)
    return warehouse.published()


def bootstrap(
    source: Source,
    warehouse: Warehouse,
    run_ts: datetime,
    rules: Rules = STANDARD_RULES,
    **options,
) -> Edition:
    """Initialize a warehouse from the first delivery via ``run_month``. It must be empty."""
    if get_finished_runs(warehouse.published()) not in ([], [run_ts]):
        raise ValueError(f"{warehouse.root} is already set up")
    return run_month(source, warehouse, run_ts, rules, **options)


def get_pending_runs(
    source: Source, warehouse: Warehouse, until: datetime
) -> list[datetime]:
    """Return the company register's load timestamps after the last run, up to ``until``."""
    last_run_ts = max(get_finished_runs(warehouse.published()), default=datetime.min)
    return [
        load_ts for load_ts in source.loads(COMPANIES) if last_run_ts < load_ts <= until
    ]


def _split_into_batches(run_times: Sequence[datetime], fixes: FixesByRun) -> list[Runs]:
    """Split runs into batches. A corrected run ends its batch, and the next run supersedes it."""
    corrected_runs = [run_ts for run_ts in run_times if run_ts in fixes]
    run_groups = groupby(run_times, partial(bisect_left, corrected_runs))
    return [runs for _, group in run_groups for runs in Runs.in_passes(list(group))]


def catch_up(
    source: Source,
    warehouse: Warehouse,
    until: datetime = datetime.max,
    rules: Rules = STANDARD_RULES,
    fixes: FixesByRun | None = None,
) -> Edition:
    """Backfill all pending runs. Each can be read or rolled back to as if it had run alone."""
    fixes = fixes or {}
    for runs in _split_into_batches(get_pending_runs(source, warehouse, until), fixes):
        if corrected_ts := next(
            (run_ts for run_ts in runs.times if run_ts in fixes), None
        ):
            run_month(
                source,
                warehouse,
                corrected_ts,
                rules,
                fixes=fixes[corrected_ts],
                together_with=runs.times,
            )
        else:
            _RunBatch(source, warehouse, runs, rules).run()
    return warehouse.published()
