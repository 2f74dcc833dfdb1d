"""Maintain the ten staging tables, which hold the latest delivery in typed, normalized form."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr

from firmwatch.concurrency import computed_once, run_in_parallel
from firmwatch.functions.times import timestamp_sql
from firmwatch.jobs.histories import read_history
from firmwatch.plans.registers import REGISTER_HISTORIES
from firmwatch.sources.fixes import CorrectedSource
from firmwatch.sources.schemas import (
    CLIENT_COUNTS,
    CURATORS,
    REGISTERS,
    SOURCE_TABLES,
    TEXT,
    Field,
    Table,
)
from firmwatch.sources.source import Delivery, Source, filter_loaded_between
from firmwatch.storage.parts import load_ts_partition, load_partition_name
from firmwatch.storage.warehouse import Draft, Edition, Warehouse


def staging_table_name(table: Table) -> str:
    """Return the staging table name for a source table."""
    return f"staging/{table.name}"


def _restated_note_key(table: Table) -> str:
    return f"restated/{staging_table_name(table)}"


class StagedSource(Source):
    """A source backed by an edition's staging tables and register histories."""

    def __init__(self, edition: Edition) -> None:
        super().__init__(edition.spark)
        self.edition = edition

    @computed_once
    def raw(self, table: Table) -> DataFrame:
        return self.edition.read(staging_table_name(table))

    def loads(self, table: Table) -> list[datetime]:
        if table.is_snapshot:
            return self.edition.noted_times(staging_table_name(table))
        return super().loads(table)

    def derived(self, name: str) -> DataFrame | None:
        matching_histories = (
            history for history in REGISTER_HISTORIES if history.name == name
        )
        return next(
            (read_history(self.edition, history) for history in matching_histories),
            None,
        )


def stage_source_tables(
    draft: Draft, source: Source, after: datetime | None, until: datetime
) -> None:
    """Incrementally update the staging tables with the loads in ``(after, until]``.

    Append-only tables keep their existing files and add new ones, so a monthly run does not
    rewrite years of facts. They are overwritten only if the current or previous delivery restates
    them, as a corrected delivery does. Snapshot tables receive every snapshot in the range for the
    run to merge; ``keep_latest_snapshots`` then prunes all but the latest.
    """
    tasks = (
        partial(_stage_table, draft, source, table, after, until)
        for table in SOURCE_TABLES
    )
    run_in_parallel(draft.spark, *tasks, partial(draft.replace_all, source.findings()))


def _stage_table(
    draft: Draft, source: Source, table: Table, after: datetime | None, until: datetime
) -> None:
    table_name = staging_table_name(table)
    df = source.rows(table)
    if table in REGISTERS and "update_date" not in df.columns:
        df = df.withColumn("update_date", col("load_ts"))
    if table.is_snapshot:
        _stage_snapshots(
            draft, source, table, filter_loaded_between(df, after, until), after, until
        )
        return
    restated_key = _restated_note_key(table)
    if after is None or source.restates(table) or draft.notes.get(restated_key):
        draft.replace(table_name, filter_loaded_between(df, None, until))
    else:
        draft.append(table_name, filter_loaded_between(df, after, until))
    draft.notes[restated_key] = source.restates(table)


def _stage_snapshots(
    draft: Draft,
    source: Source,
    table: Table,
    df: DataFrame,
    after: datetime | None,
    until: datetime,
) -> None:
    """Write each new snapshot as a partition, replacing any that no run has merged yet."""
    table_name, after = staging_table_name(table), after or datetime.min
    unmerged_partitions = [
        partition
        for partition in draft.parts(table_name)
        if partition > load_partition_name(after)
    ]
    write_snapshots = partial(
        draft.add_by,
        table_name,
        "load",
        df.withColumn("load", load_ts_partition()),
        unmerged_partitions,
    )
    _, loads = run_in_parallel(
        draft.spark, write_snapshots, partial(source.loads, table)
    )
    draft.forget_times(table_name, after)
    draft.note_times(
        table_name, [load_ts for load_ts in loads if after < load_ts <= until]
    )


def stage_corrections(
    draft: Draft,
    corrections_draft: Draft,
    source: CorrectedSource,
    after: datetime | None,
) -> None:
    """Apply corrections to one run staged in ``draft``. ``after`` is the previous run's timestamp.

    The corrected curator list overwrites the delivered one. The other runs need the original
    client counts, so the corrected counts are staged separately in ``corrections_draft``.
    """
    table_name = staging_table_name(CURATORS)
    until = source.run_ts
    loads = (
        load_ts
        for load_ts in draft.noted_times(table_name)
        if (after or datetime.min) < load_ts <= until
    )
    curators_df = filter_loaded_between(source.rows(CURATORS), after, until).withColumn(
        "load", load_ts_partition()
    )
    run_in_parallel(
        draft.spark,
        partial(
            draft.add_by,
            table_name,
            "load",
            curators_df,
            [load_partition_name(load_ts) for load_ts in loads],
        ),
        partial(_stage_table, corrections_draft, source, CLIENT_COUNTS, after, until),
    )


def expose_corrections(draft: Draft, corrections_draft: Draft) -> None:
    """Expose the client counts from ``stage_corrections``; the next delivery overwrites them."""
    draft.adopt(staging_table_name(CLIENT_COUNTS), corrections_draft)
    draft.notes[_restated_note_key(CLIENT_COUNTS)] = True


def keep_latest_snapshots(draft: Draft, until: datetime) -> None:
    """Prune each snapshot table to its latest snapshot as of ``until``."""
    for table_name in (
        staging_table_name(table) for table in SOURCE_TABLES if table.is_snapshot
    ):
        draft.forget_times(table_name, after=until)
        draft.notes[table_name] = draft.notes[table_name][-1:]
        draft.keep_parts(
            table_name,
            [load_partition_name(load_ts) for load_ts in draft.noted_times(table_name)],
        )


def restrict_facts_as_of(draft: Draft, until: datetime) -> None:
    """Restrict the view of each append-only table to rows loaded at or before ``until``."""
    for table_name in (
        staging_table_name(table) for table in SOURCE_TABLES if not table.is_snapshot
    ):
        draft.narrow(table_name, f"load_ts <= {timestamp_sql(until)}")


def load_delivery(warehouse: Warehouse, delivery: Delivery) -> Edition:
    """Overwrite all ten staging tables with a delivery and publish them without recording a run."""
    draft = warehouse.draft()
    stage_source_tables(draft, delivery, None, delivery.load_ts)
    keep_latest_snapshots(draft, delivery.load_ts)
    return draft.publish()


def _column_profile(table: Table, field: Field) -> Column:
    total_chars_sql = (
        f"coalesce(sum(length({field.name})), 0)" if field.data_type == TEXT else "NULL"
    )
    return expr(f"""named_struct(
            'source', '{table.name}',
            'column_name', '{field.name}',
            'row_count', count(*),
            'null_count', count(*) - count({field.name}),
            'distinct_count', count(DISTINCT {field.name}),
            'total_chars', CAST({total_chars_sql} AS BIGINT))""")


def profile_staging_tables(edition: Edition) -> DataFrame:
    """Return row, null, distinct value and character counts per staging table and column."""

    def profile_table(table: Table) -> DataFrame:
        column_profiles = array(
            *(_column_profile(table, field) for field in table.fields)
        )
        return (
            edition.read(staging_table_name(table))
            .agg(column_profiles.alias("all"))
            .selectExpr("inline(all)")
        )

    return reduce(DataFrame.unionByName, map(profile_table, SOURCE_TABLES))
