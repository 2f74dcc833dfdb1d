"""Streaming jobs for facts, which may arrive out of order, in arbitrary batches or as duplicates.

``buckets`` sets the number of hash buckets for a new table (per month for monthly tables) and is
stored in the warehouse. More buckets mean less data to rewrite per batch, and smaller files.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from firmwatch.functions.numbers import AMOUNT
from firmwatch.plans.indicators import (
    client_totals,
    select_monitored_client_counts,
    indicator_clients,
)
from firmwatch.plans.registers import rating_intervals
from firmwatch.plans.runs import with_single_run
from firmwatch.plans.supervision import Supervision
from firmwatch.session import small_task_settings
from firmwatch.sources.schemas import OWN_FUNDS, TIME
from firmwatch.storage.scratch import materialize
from firmwatch.storage.warehouse import Draft, Warehouse
from firmwatch.streaming.commits import PartedTable, start_publishing

REJECTED_FORM_LINES_TABLE = "quarantine/form_lines"

FORM_LINES = PartedTable(
    "form_lines", f"{OWN_FUNDS.schema}, first_load_ts {TIME}, copies bigint", "form_id"
)
DISTINCT_COUNTS = PartedTable(
    "distinct_client_counts",
    f"dates {TIME}, inn bigint, trg_name string, value {AMOUNT}",
    "inn",
)
CLIENT_TOTALS = PartedTable(
    "client_totals",
    f"dates {TIME}, trg_name string, inn bigint, name string, value {AMOUNT}",
    "inn",
)
RATING_INTERVALS = PartedTable(
    "rating_intervals",
    f"inn bigint, category string, effective_from {TIME}, effective_to {TIME}, load_ts {TIME}",
    "inn",
    monthly=False,
)


def _merge_stored_duplicates(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    join_key = struct(*OWN_FUNDS.columns)
    existing_df = stored.select(
        join_key.alias("line"), struct("first_load_ts", "copies").alias("stored")
    )
    return arrived.join(existing_df, join_key == col("line"), "left").selectExpr(
        *OWN_FUNDS.columns,
        "least(first_load_ts, stored.first_load_ts) AS first_load_ts",
        "copies + coalesce(stored.copies, 0) AS copies",
    )


def ingest_form_lines(
    own_funds: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain ``FORM_LINES``: deduplicated lines with their first load time and occurrence count.

    Lines with a null firm ID, form ID, line ID or date are quarantined.

    Nearly every line is distinct, so a task holds its entire input in memory, and the stream runs
    with ``small_task_settings``. Only input file splits follow the caller's session settings; for
    a large backlog, also await the stream inside ``small_task_settings``.
    """
    lines_table = FORM_LINES.within(warehouse, buckets)
    is_complete = expr(
        "id IS NOT NULL AND form_id IS NOT NULL AND line_id IS NOT NULL AND dates IS NOT NULL"
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.append(REJECTED_FORM_LINES_TABLE, batch_df.filter(~is_complete))
        deduplicated_df = (
            batch_df.filter(is_complete)
            .groupBy(*OWN_FUNDS.columns)
            .agg(expr("min(load_ts) AS first_load_ts"), expr("count(*) AS copies"))
        )
        incoming_df = materialize(deduplicated_df, "arrived")
        keys = lines_table.with_part(incoming_df.select(*OWN_FUNDS.columns))
        lines_table.upsert(draft, keys, partial(_merge_stored_duplicates, incoming_df))

    # A streaming query copies the session config when it starts.
    with small_task_settings(own_funds.sparkSession):
        return start_publishing(
            own_funds, warehouse, FORM_LINES.name, apply_batch, every
        )


def keep_client_totals(
    client_counts: DataFrame,
    registers: Supervision,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain ``CLIENT_TOTALS``, evaluating each count against ``registers`` as of its date.

    Duplicate counts contribute to a total only once, so the distinct counts are stored too. Only
    totals that receive a new distinct count are recomputed.
    """
    firm_names = registers.client_serving_names()
    counts_table, totals_table = (
        table.within(warehouse, buckets) for table in (DISTINCT_COUNTS, CLIENT_TOTALS)
    )

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_counts = counts_table.add_new(
            draft, select_monitored_client_counts(batch_df).drop("load_ts").distinct()
        )
        affected_keys = totals_table.with_part(new_counts.drop("value").distinct())
        counts = with_single_run(counts_table.lookup(draft, affected_keys))
        totals_table.put(
            draft, affected_keys, indicator_clients(client_totals(counts), firm_names)
        )

    return start_publishing(
        client_counts, warehouse, CLIENT_TOTALS.name, apply_batch, every
    )


def keep_rating_intervals(
    ratings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain ``RATING_INTERVALS``, splitting a stored interval when a back-dated rating arrives.

    The original ratings can be recovered from the intervals, so each affected firm's intervals
    are simply rebuilt.
    """
    intervals_table = RATING_INTERVALS.within(warehouse, buckets)

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        def rebuild_intervals(existing_df: DataFrame) -> DataFrame:
            existing_ratings = existing_df.selectExpr(
                "inn", "category", "effective_from AS dates", "load_ts"
            )
            return rating_intervals(existing_ratings.unionByName(batch_df))

        affected_firms = (
            batch_df.filter("inn IS NOT NULL AND dates IS NOT NULL")
            .select("inn")
            .distinct()
        )
        intervals_table.upsert(
            draft, intervals_table.with_part(affected_firms), rebuild_intervals
        )

    return start_publishing(
        ratings, warehouse, RATING_INTERVALS.name, apply_batch, every
    )
