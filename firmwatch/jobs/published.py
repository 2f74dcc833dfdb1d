"""Expose a finished warehouse run as a source, so queries do not need the delivered files."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from firmwatch.concurrency import computed_once
from firmwatch.jobs.monthly import RULES_NOTE, get_finished_runs
from firmwatch.jobs.staging import StagedSource, staging_table_name
from firmwatch.plans.registers import TRIGGER_HISTORY
from firmwatch.plans.runs import RUNS_COLUMN, Runs, restrict_to_runs
from firmwatch.rules import Rules
from firmwatch.sources.schemas import REPORT, Table
from firmwatch.storage.warehouse import Edition


def get_run_batches(edition: Edition) -> list[Runs]:
    """Group an edition's runs into their original batches, identified by shared report files."""
    run_groups = groupby(
        edition.runs, lambda run_ts: edition.of_run(run_ts).parts(REPORT.name)
    )
    return [Runs(tuple(run_times)) for _, run_times in run_groups]


class PublishedSource(StagedSource):
    """A source over an edition's facts, histories and report, with the rules its run applied.

    Earlier snapshots are read on demand from the editions of earlier runs.
    """

    def __init__(self, edition: Edition) -> None:
        if not get_finished_runs(edition):
            raise ValueError(f"{edition.warehouse.root} has no finished run")
        super().__init__(edition)
        self.rules = Rules.from_json(edition.notes[RULES_NOTE])

    @computed_once
    def _editions(self) -> list[Edition]:
        return [*map(self.edition.of_run, self.edition.runs), self.edition]

    def _staged_in(self, table: Table) -> dict[datetime, Edition]:
        table_name = staging_table_name(table)
        return {
            load_ts: edition
            for edition in self._editions()
            for load_ts in edition.noted_times(table_name)
        }

    def loads(self, table: Table) -> list[datetime]:
        return (
            sorted(self._staged_in(table))
            if table.is_snapshot
            else super().loads(table)
        )

    def snapshots(self, table: Table, loads: Collection[datetime]) -> DataFrame:
        def read_snapshot(edition: Edition) -> DataFrame:
            return edition.read(staging_table_name(table)).select(
                *table.columns, "load_ts"
            )

        editions = map(self._staged_in(table).get, loads)
        return reduce(
            DataFrame.union,
            map(read_snapshot, editions),
            read_snapshot(self.edition).filter("false"),
        )

    def raw(self, table: Table) -> DataFrame:
        return (
            self.snapshots(table, self.loads(table))
            if table.is_snapshot
            else super().raw(table)
        )

    def derived(self, name: str) -> DataFrame | None:
        if name in (REPORT.name, TRIGGER_HISTORY.name):
            return self.edition.read(name)
        return super().derived(name)

    def reports(self, runs: Runs) -> DataFrame:
        """Return the stored report rows for one batch, each with its run membership bitmask."""
        if runs not in get_run_batches(self.edition):
            raise ValueError(
                f"the runs from {runs.times[0]} to {runs.times[-1]} are not one pass"
            )
        batch_report_df = (
            self.edition.of_run(runs.times[-1])
            .without_view(REPORT.name)
            .read(REPORT.name)
        )
        # After a rollback to the middle of a batch, the files still contain its later runs.
        return restrict_to_runs(
            batch_report_df, col(RUNS_COLUMN).bitwiseAND((1 << len(runs.times)) - 1)
        )
