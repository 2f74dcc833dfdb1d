"""Utilities for mitigating data skew, so that a hot key is not processed by a single task."""

from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from firmwatch.storage.scratch import materialize

# A join key is skewed if both sides have more rows than this. Otherwise its output is at most
# this many times its input, where adaptive query execution (AQE) can detect skew.
MAX_JOIN_FANOUT = 64
# Target number of right rows per salt bucket, so that no task reads all of a key's right rows.
PARTNERS_PER_CUT = 65_536
_CUTS, _CELL = "_cuts", "_cell"

# A key with up to this many rows is processed by one task, even if its rows are cross joined.
MOST_ROWS_TOGETHER = 1024

_MAX_PARTITIONS = 2**31 - 1

# Set while ``compute_with_hot_key_isolation`` builds the plan for rows known to have no hot key.
_NO_HOT_KEY: ContextVar[bool] = ContextVar("no_hot_key", default=False)


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Return the same rows in a form that lets AQE split the skewed partitions of a join.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before or after the
    join prevents that. A no-op ``coalesce`` in between discards the known output partitioning.
    """
    return df if _NO_HOT_KEY.get() else df.coalesce(_MAX_PARTITIONS)


def is_skew_join_forced(spark: SparkSession) -> bool:
    """Return whether AQE splits a skewed join even if an aggregation relies on its partitioning.

    If so, the join result does not need ``allow_skew_split``, saving the aggregation a shuffle.
    """
    return spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join, regardless of Spark's size estimate.

    The estimate is based on compressed files and does not grow when rows are replicated, so a
    table estimated at a few megabytes can take a gigabyte once it is broadcast.
    """
    return df.hint("merge")


def _group_sizes(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(name))


def compute_with_hot_key_isolation(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``transform(df)``, where ``transform`` must process each ``key`` independently.

    Rows are counted per key first, so ``df`` should be materialized. Non-skewed keys are then
    shuffled once, and every join, aggregation and window that includes the key reuses that
    partitioning. Hot and null keys are processed separately and reshuffled at each step, as are
    all rows in a session that shuffles for every join anyway.
    """
    if (
        df.sparkSession.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
        == "true"
    ):
        return transform(df)
    is_hot = isnull(key) | (col("_rows") > MOST_ROWS_TOGETHER)
    hot_keys = materialize(
        _group_sizes(df, [key], "_rows").filter(is_hot).select(key), "hot"
    )
    # With nulls sorted first, two keys are enough to detect both a null key and a non-null hot key.
    first_keys = [value for (value,) in hot_keys.orderBy(asc_nulls_first(key)).take(2)]
    regular_rows = df.filter(isnotnull(key))
    isolated_dfs = [df.filter(isnull(key))] if None in first_keys else []
    if any(value is not None for value in first_keys):
        isolated_dfs.append(allow_skew_split(regular_rows.join(hot_keys, key, "semi")))
        regular_rows = regular_rows.join(hot_keys, key, "anti")

    # A key's rows compress well when collected together, and downstream filters and projections
    # cannot be pushed into the array, so all consumers reuse this shuffle.
    packed = regular_rows.groupBy(key).agg(
        collect_list(struct(*df.drop(key).columns)).alias("_own")
    )
    token = _NO_HOT_KEY.set(True)
    try:
        result = transform(packed.select(key, inline("_own")).select(*df.columns))
    finally:
        _NO_HOT_KEY.reset(token)
    if not isolated_dfs:
        return allow_skew_split(result)
    return allow_skew_split(result).unionByName(
        transform(reduce(DataFrame.unionByName, isolated_dfs))
    )


def _deduplicate_unmatched_rows(joined: DataFrame, found: str) -> DataFrame:
    """Keep one replica of an unmatched left row, and only if it matched in no right bucket."""
    replica_window = Window.partitionBy(*joined.drop(_CELL).columns).orderBy(_CELL)
    unmatched = joined.filter(isnull(found)).withColumn(
        "_misses", dense_rank().over(replica_window)
    )
    never_matched = unmatched.filter(f"_misses = {_CUTS}").drop("_misses")
    return joined.filter(isnotnull(found)).unionByName(never_matched)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    join_fn: Callable[[DataFrame, DataFrame, list[str]], DataFrame],
    found: str | None = None,
) -> DataFrame:
    """Apply ``join_fn(left, right, on)``, an inner or left many-to-many equi-join, with salting.

    AQE detects skew by input size, so it misses a key with few input rows but a huge output. Rows
    are therefore counted per key first, so both sides should be materialized. The left rows of a
    skewed key are hashed into salt buckets, and its right rows are replicated to each bucket. Other
    keys use a regular join, and left rows with a null key are joined to an empty right side.

    AQE also never splits the right side of a left join. If ``join_fn`` keeps all left columns, set
    ``found`` to a result column that is null exactly for unmatched rows. The right rows of a very
    large key are then salted too, and each left bucket is joined to each right bucket. Identical
    rows hash to the same bucket.
    """
    on = list(on)
    has_key = expr(" AND ".join(f"`{key}` IS NOT NULL" for key in on))
    right_counts = _group_sizes(right.filter(has_key), on, "_partners")
    high_fanout_keys = right_counts.filter(f"_partners > {MAX_JOIN_FANOUT}")
    if _NO_HOT_KEY.get() or high_fanout_keys.isEmpty():
        return join_fn(left, right, on)

    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    right_buckets_expr = f"least(ceil(_partners / {PARTNERS_PER_CUT}), {4 * num_partitions if found else 1})"
    left_buckets_expr = f"ceil(least(_rows / {MAX_JOIN_FANOUT**2} * _partners, _rows, {4 * num_partitions} / {_CUTS}))"
    sizes = (
        _group_sizes(left, on, "_rows")
        .join(high_fanout_keys, on)
        .withColumn(_CUTS, expr(right_buckets_expr))
    )
    sizes = sizes.filter(f"_rows > {MAX_JOIN_FANOUT} OR {_CUTS} > 1")
    skewed_keys = materialize(
        sizes.selectExpr(*on, _CUTS, f"{left_buckets_expr} AS _slices"), "crowded"
    )

    def exclude_skewed_keys(df: DataFrame) -> DataFrame:
        return allow_skew_split(
            df.filter(has_key).join(skewed_keys, on, "anti").select(*df.columns)
        )

    salted_keys = [*on, _CUTS, _CELL]

    def add_salt(df: DataFrame, salts: Column) -> DataFrame:
        salted = df.join(skewed_keys, on).select(
            *df.columns, _CUTS, explode(salts).alias(_CELL)
        )
        return salted.repartition(num_partitions, *salted_keys)

    # A key's salt values form a grid, with a row per left bucket and a column per right bucket.
    num_right_buckets = col(_CUTS)
    left_offset = pmod(xxhash64(*left.columns), "_slices") * num_right_buckets
    right_bucket = pmod(xxhash64(*right.columns), num_right_buckets)
    salted_left = add_salt(
        left, sequence(left_offset, left_offset + num_right_buckets - 1)
    )
    salted_right = add_salt(
        right,
        sequence(
            right_bucket, col("_slices") * num_right_buckets - 1, num_right_buckets
        ),
    )
    joined = join_fn(salted_left, salted_right, salted_keys)
    if found and not skewed_keys.filter(num_right_buckets > 1).isEmpty():
        joined = _deduplicate_unmatched_rows(joined, found)
    return (
        join_fn(exclude_skewed_keys(left), exclude_skewed_keys(right), on)
        .unionByName(join_fn(left.filter(~has_key), right.filter("false"), on))
        .unionByName(joined.drop(_CUTS, _CELL))
    )


class RunningAggregate(NamedTuple):
    """An aggregate function and a null-safe function that combines two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


LEAST = RunningAggregate(F.min, least)
GREATEST = RunningAggregate(F.max, greatest)
TOTAL = RunningAggregate(
    F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
)


class TiledOrdering(NamedTuple):
    """The sort order of each key's rows, split into contiguous ranges (tiles).

    ``position`` must be unique within a key, and ``tile`` must be non-decreasing in ``position``,
    such as the day of a timestamp. The keys must not be null.
    """

    keys: Sequence[str]
    position: str
    tile: Column


def with_running_aggregate(
    df: DataFrame,
    ordering: TiledOrdering,
    name: str,
    running_agg: RunningAggregate,
    value: Column,
    *,
    with_current: bool = False,
    backwards: bool = False,
) -> DataFrame:
    """Add column ``name``, aggregating ``value`` over each key's preceding (or following) rows.

    A plain window sorts all rows of a key in one task. Here a task processes one tile of a key, or
    one subtotal per tile, and each tile's result is combined with the preceding tiles' subtotals.
    """
    direction = desc if backwards else asc
    tile_keys = [*ordering.keys, "_tile"]
    tiled = df.withColumns({"_tile": ordering.tile, "_value": value})

    preceding_tiles_window = (
        Window.partitionBy(*ordering.keys)
        .orderBy(direction("_tile"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        tiled.groupBy(*tile_keys)
        .agg(running_agg.aggregate("_value").alias("_subtotal"))
        .select(
            *tile_keys,
            running_agg.aggregate("_subtotal")
            .over(preceding_tiles_window)
            .alias("_carried"),
        )
    )
    within_tile_window = (
        Window.partitionBy(*tile_keys)
        .orderBy(direction(ordering.position))
        .rowsBetween(Window.unboundedPreceding, 0 if with_current else -1)
    )
    return (
        tiled.withColumn(
            "_within", running_agg.aggregate("_value").over(within_tile_window)
        )
        .join(allow_skew_split(prefix_aggregates), tile_keys, "left")
        .withColumn(name, running_agg.combine(col("_carried"), col("_within")))
        .drop("_tile", "_value", "_within", "_carried")
    )
