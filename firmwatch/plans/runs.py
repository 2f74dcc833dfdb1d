"""Compute the reports for multiple monthly runs in a single query plan.

Each run restates all earlier months, and nearly all of those rows are unchanged. Instead of
keeping one copy per run, every intermediate row carries a ``runs`` bitmask with one bit for each
run that contains it. Joins intersect the masks (bitwise AND) and deduplication merges them
(bitwise OR), so a backfill costs little more than its last run.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_xor,
    bitwise_not,
    col,
    explode,
    expr,
    get,
    isnull,
    lead,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from firmwatch.functions.times import (
    END_OF_TIME,
    OPEN_END,
    seconds_interval,
    timestamp_sql,
    timestamp_array,
)
from firmwatch.operators.history import TrackingConfig, live, sightings
from firmwatch.operators.membership import with_membership_flag, sieve
from firmwatch.operators.skew import is_skew_join_forced, allow_skew_split
from firmwatch.storage.scratch import materialize

RUNS_COLUMN = "runs"
# The run mask of a join's right side, and the run timestamp of rows exploded per run.
RIGHT_RUNS_COLUMN = "partner_runs"
RUN_TS_COLUMN = "run_ts"

# Expression size grows with the runs per pass, and a failed backfill loses at most one pass.
# This value does not affect any user-facing table.
RUNS_PER_PASS = 24


def _build_run_set(conditions: Iterable[str]) -> Column:
    """Build a run mask from one SQL condition per run, setting the bit where it is true."""
    return expr(
        " | ".join(
            f"IF({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(conditions)
        )
    )


def restrict_to_runs(df: DataFrame, run_mask: Column) -> DataFrame:
    """Set each row's run mask and drop rows whose mask is empty."""
    return df.withColumn(RUNS_COLUMN, run_mask).filter(f"{RUNS_COLUMN} != 0")


def deduplicate_across_runs(df: DataFrame) -> DataFrame:
    """Deduplicate rows, merging their run masks with a bitwise OR."""
    group_columns = (column for column in df.columns if column != RUNS_COLUMN)
    return df.groupBy(*group_columns).agg(
        expr(f"bit_or({RUNS_COLUMN}) AS {RUNS_COLUMN}")
    )


def as_right_side(df: DataFrame) -> DataFrame:
    """Rename the run mask column for use on the right side of a join."""
    return df.withColumnRenamed(RUNS_COLUMN, RIGHT_RUNS_COLUMN)


def intersect_runs(joined_df: DataFrame) -> DataFrame:
    """Intersect the run masks of joined rows. Unmatched left rows keep their own mask."""
    return restrict_to_runs(
        joined_df, expr(f"{RUNS_COLUMN} & coalesce({RIGHT_RUNS_COLUMN}, {RUNS_COLUMN})")
    ).drop(RIGHT_RUNS_COLUMN)


def exclude_members_per_run(
    df: DataFrame, column: str, members_df: DataFrame
) -> DataFrame:
    """Remove each row from the runs in which its ``column`` matches one of the non-null members.

    Follows ``NOT IN`` semantics: a null value is kept only in runs that have no members.
    """
    excluded_df = deduplicate_across_runs(
        members_df.selectExpr(
            f"explode(array(`{column}`, NULL)) AS _barred", RUNS_COLUMN
        )
    )
    joined_df = df.join(
        as_right_side(excluded_df), expr(f"`{column}` <=> _barred"), "left"
    )
    remaining_mask = expr(f"{RUNS_COLUMN} & ~coalesce({RIGHT_RUNS_COLUMN}, 0L)")
    return restrict_to_runs(joined_df, remaining_mask).drop(
        "_barred", RIGHT_RUNS_COLUMN
    )


def with_single_run(df: DataFrame) -> DataFrame:
    """Add the run mask for a single-run pass."""
    return df.withColumn(RUNS_COLUMN, expr("1L"))


def _compute_row_digests(
    df: DataFrame, tracking: TrackingConfig, side_sql: str
) -> DataFrame:
    """Return each row's key ``hash``, ``side`` and 120 bits of the SHA-256 of its key and state."""
    row_json = to_json(
        struct(tracking.key, *tracking.fields),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return df.withColumn("_digest", sha2(row_json, 256)).selectExpr(
        f"xxhash64(`{tracking.key}`) AS hash",
        f"{side_sql} AS side",
        "bigint(conv(left(_digest, 15), 16, 10)) AS high",
        "bigint(conv(right(_digest, 15), 16, 10)) AS low",
    )


@dataclass(frozen=True)
class Runs:
    """The ordered runs of one pass. Each run sees the data loaded up to its timestamp."""

    times: tuple[datetime, ...]

    @classmethod
    def in_passes(cls, run_times: Sequence[datetime]) -> list["Runs"]:
        """Split run timestamps into passes of at most ``RUNS_PER_PASS`` runs."""
        return [cls(batch) for batch in batched(run_times, RUNS_PER_PASS)]

    @property
    def is_single(self) -> bool:
        """Whether the pass has only one run, in which case every row belongs to it."""
        return len(self.times) == 1

    @property
    def told_by(self) -> list[str]:
        """The columns that identify the run in a query result. Empty for a single run."""
        return [] if self.is_single else [RUN_TS_COLUMN]

    def _each_bit(self, template: str) -> list[str]:
        return [template.format(bit=bit) for bit in range(len(self.times))]

    def since(self, start_sql: str) -> Column:
        """Return the mask of runs at or after a SQL timestamp expression, or 0 if it is null."""
        return _build_run_set(
            f"{start_sql} <= {timestamp_sql(run_ts)}" for run_ts in self.times
        )

    def of_growing(self, df: DataFrame) -> DataFrame:
        """Assign each row of an append-only table to all runs at or after its load."""
        return restrict_to_runs(df, self.since("load_ts"))

    def of_snapshots(
        self,
        read_snapshots: Callable[[list[datetime]], DataFrame],
        load_times: Sequence[datetime],
    ) -> DataFrame:
        """Assign each row of a snapshot table to the runs for which its snapshot is the latest.

        ``read_snapshots`` returns the rows for a subset of the table's ``load_times``.
        """
        latest_loads = [
            max((load_ts for load_ts in load_times if load_ts <= run_ts), default=None)
            for run_ts in self.times
        ]
        snapshots_df = read_snapshots(
            [load_ts for load_ts in load_times if load_ts in latest_loads]
        )
        run_mask = _build_run_set(
            f"load_ts = {timestamp_sql(load_ts)}" for load_ts in latest_loads
        )
        return snapshots_df.withColumn(RUNS_COLUMN, run_mask).drop("load_ts")

    def of_history(self, versions_df: DataFrame) -> DataFrame:
        """Return the non-deleted SCD2 versions as of each run.

        A version is still open-ended in runs before the load that closed it. For those runs it
        gets a second row, valid from just after its actual end until ``OPEN_END``.
        """
        closed_at_sql = "effective_to + INTERVAL '1' SECOND"
        closed_mask = when(col("_presumed"), self.since(closed_at_sql)).otherwise(0)
        run_mask = self.since("load_ts").bitwiseAND(bitwise_not(closed_mask))
        exploded_df = live(versions_df).withColumn(
            "_presumed", expr("explode(array(false, true))")
        )
        bounds = {
            "effective_from": expr(f"IF(_presumed, {closed_at_sql}, effective_from)"),
            "effective_to": expr(
                f"IF(_presumed, {timestamp_sql(OPEN_END)}, effective_to)"
            ),
        }
        return (
            restrict_to_runs(exploded_df, run_mask)
            .withColumns(bounds)
            .drop("_presumed", "load_ts")
        )

    def without_overlaps(self, versions_df: DataFrame, key: str) -> DataFrame:
        """Split each key's versions into non-overlapping intervals with combined run masks.

        Input versions may overlap only if their masks are disjoint, as in ``of_history`` output.
        Each boundary then toggles its run bits, and a window partition holds a few rows per load.
        """
        if self.is_single:
            return versions_df
        key_window = Window.partitionBy(key).orderBy("effective_from")
        boundaries = explode(
            array("effective_from", col("effective_to") + seconds_interval(1))
        )
        intervals_df = versions_df.select(
            key, boundaries.alias("effective_from"), RUNS_COLUMN
        ).withColumns(
            {
                "effective_to": lead("effective_from").over(key_window)
                - seconds_interval(1),
                RUNS_COLUMN: bit_xor(RUNS_COLUMN).over(key_window),
            }
        )
        return allow_skew_split(
            intervals_df.filter(
                f"effective_from <= effective_to AND {RUNS_COLUMN} != 0"
            )
        )

    def membership(
        self, df: DataFrame, members_df: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        """Add ``output_column``, the mask of runs in which the row's key is in ``members_df``.

        ``members_df`` must already be deduplicated with ``deduplicate_across_runs``.
        """
        if self.is_single:
            flagged_df = with_membership_flag(df, members_df, [key], output_column)
            return flagged_df.withColumn(
                output_column, col(output_column).cast("bigint")
            )
        lookup_df = members_df.select(key, col(RUNS_COLUMN).alias(output_column))
        return df.join(allow_skew_split(lookup_df), key, "left").fillna(
            0, [output_column]
        )

    def counts(self, mask_column: str) -> Column:
        """Aggregate ``mask_column`` into an array of row counts indexed by ``run_no``."""
        return array(
            *map(expr, self._each_bit(f"sum(bit_get(`{mask_column}`, {{bit}}))"))
        )

    def replaced_in(
        self, run_ts: datetime, df: DataFrame, replacement_df: DataFrame
    ) -> DataFrame:
        """Replace the rows of one run with those from ``replacement_df``, then deduplicate."""
        run_mask = 1 << self.times.index(run_ts)
        other_runs_df = restrict_to_runs(df, col(RUNS_COLUMN).bitwiseAND(~run_mask))
        return deduplicate_across_runs(
            other_runs_df.unionByName(
                restrict_to_runs(replacement_df, col(RUNS_COLUMN).bitwiseAND(run_mask))
            )
        )

    def copy_per_run(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per run in its mask, adding ``run_no`` and ``run_ts``."""
        exploded_df = df.select(
            "*", posexplode(timestamp_array(self.times)).alias("run_no", RUN_TS_COLUMN)
        )
        return exploded_df.filter(f"bit_get({RUNS_COLUMN}, run_no) = 1")

    def gather(self, per_run_df: DataFrame) -> DataFrame:
        """Reverse ``copy_per_run``. Input rows must be distinct, but may differ between runs."""
        masked_df = per_run_df.withColumn(
            RUNS_COLUMN, expr("shiftleft(1L, run_no)")
        ).drop("run_no", RUN_TS_COLUMN)
        return masked_df if self.is_single else deduplicate_across_runs(masked_df)

    def paired_or_alone(
        self, joined_df: DataFrame, right_columns: Sequence[str]
    ) -> DataFrame:
        """Apply left join semantics per run: ``right_columns`` are null in runs with no match.

        The result has set semantics, so duplicate counts are not meaningful.
        """
        if self.is_single:
            return joined_df.drop(RIGHT_RUNS_COLUMN)
        matched_mask_sql = f"bit_or({RIGHT_RUNS_COLUMN})"
        pairs_df = (
            joined_df
            if is_skew_join_forced(joined_df.sparkSession)
            else allow_skew_split(joined_df)
        )
        aggregated_df = (
            pairs_df.withColumn("_alone", expr("explode(array(false, true))"))
            .filter(f"_alone OR {RIGHT_RUNS_COLUMN} IS NOT NULL")
            .withColumns(
                {
                    column: expr(f"IF(_alone, NULL, `{column}`)")
                    for column in right_columns
                }
            )
            .groupBy(*joined_df.drop(RIGHT_RUNS_COLUMN).columns, "_alone")
            .agg(
                expr(
                    f"IF(_alone, ~{matched_mask_sql}, {matched_mask_sql}) AS {RIGHT_RUNS_COLUMN}"
                )
            )
        )
        return intersect_runs(aggregated_df).drop("_alone")

    def distinct_sum(self, df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
        """Sum the distinct values per group and run, preserving the data type of ``value``.

        Duplicate rows count once, but so do different rows that happen to have equal values.
        """
        sum_exprs = self._each_bit(
            f"sum(`{value}`) FILTER (WHERE bit_get({RUNS_COLUMN}, {{bit}}) = 1)"
        )
        totals_df = (
            deduplicate_across_runs(df.select(*keys, value, RUNS_COLUMN))
            .groupBy(*keys)
            .agg(expr(f"array({', '.join(sum_exprs)}) AS _sums"))
            .withColumn(value, expr("explode(array_distinct(_sums))"))
        )
        totals_df = restrict_to_runs(
            totals_df, _build_run_set(self._each_bit(f"_sums[{{bit}}] = `{value}`"))
        )
        return totals_df.select(
            *keys, col(value).cast(df.schema[value].dataType), RUNS_COLUMN
        )

    def may_vary(
        self,
        df: DataFrame,
        open_versions_df: DataFrame | None,
        tracking: TrackingConfig,
    ) -> Column:
        """Build a key predicate that matches every changed key and possibly some unchanged ones.

        A key is unchanged if it matches its stored open version in every run. If there is no
        history yet, it must have exactly one row, present in every run from its first onward.
        """
        key = tracking.key
        all_runs_mask = (1 << len(self.times)) - 1
        if open_versions_df is None:
            persists_sql = f"({RUNS_COLUMN} | ({RUNS_COLUMN} - 1)) = {all_runs_mask} AND `{key}` IS NOT NULL"
            hashes_df = df.selectExpr(
                f"xxhash64(`{key}`) AS hash", f"IF({persists_sql}, 1, 2) AS weight"
            )
            unchanged_sql = "sum(weight) = 1"
        else:
            # The sides sum to 5 only for exactly one incoming row (2) and one stored row (3).
            incoming_df = _compute_row_digests(
                df, tracking, f"IF({RUNS_COLUMN} = {all_runs_mask}, 2, 6)"
            )
            hashes_df = incoming_df.union(
                _compute_row_digests(live(open_versions_df), tracking, "3")
            )
            unchanged_sql = "sum(side) = 5 AND bit_xor(high) = 0 AND bit_xor(low) = 0"
        changed_df = (
            hashes_df.groupBy("hash")
            .agg(expr(f"{unchanged_sql} AS steady"))
            .filter("NOT steady")
        )
        return sieve(materialize(changed_df.select("hash"), "varying"), key)

    def first_versions(self, df: DataFrame, tracking: TrackingConfig) -> DataFrame:
        """Build the single SCD2 version of each unchanged key in a new history."""
        first_run_index = expr(f"{len(self.times)} - bit_count({RUNS_COLUMN})")
        start_times = [tracking.first_start or self.times[0], *self.times[1:]]
        scd2_columns = {
            "effective_from": get(timestamp_array(start_times), first_run_index),
            "effective_to": expr(timestamp_sql(OPEN_END)),
            "is_deleted": lit(0),
            "load_ts": get(timestamp_array(self.times), first_run_index),
        }
        return df.withColumns(scd2_columns).select(*tracking.columns, "load_ts")

    def sightings(
        self, df: DataFrame, tracking: TrackingConfig
    ) -> tuple[DataFrame, DataFrame]:
        """Return the per-run ``sightings`` and the rows that may have duplicate keys.

        ``df`` should be materialized and is treated as one snapshot per run. Full rows are
        exploded and compared only for keys that may be duplicated. A unique key emits its state
        in the first of a series of consecutive runs and counts as unchanged in the rest.
        """
        key = tracking.key
        duplicate_keys_df = (
            df.groupBy(xxhash64(key).alias("hash"))
            .agg(
                expr(
                    f"sum(bit_count({RUNS_COLUMN})) > bit_count(bit_or({RUNS_COLUMN})) AS several"
                )
            )
            .filter("several")
        )
        may_be_duplicate = sieve(
            materialize(duplicate_keys_df.select("hash"), "repeated"), key
        ) | isnull(key)

        def build_snapshots(condition: Column) -> DataFrame:
            return self.copy_per_run(df.filter(condition)).withColumnRenamed(
                RUN_TS_COLUMN, "load_ts"
            )

        possible_duplicates_df = build_snapshots(may_be_duplicate)
        is_series_start = expr(f"bit_get(shiftleft({RUNS_COLUMN}, 1), run_no) = 0")
        unique_df = build_snapshots(~may_be_duplicate).select(
            key, "load_ts", when(is_series_start, tracking.state)
        )
        return (
            sightings(possible_duplicates_df, tracking).union(unique_df),
            possible_duplicates_df,
        )


# A single run that sees every load.
AFTER_ALL_LOADS = Runs((END_OF_TIME,))
