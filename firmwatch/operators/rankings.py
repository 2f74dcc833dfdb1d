"""Per-group rankings that reduce each group before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, zeroifnull

from firmwatch.operators.skew import allow_skew_split


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def rank_by_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add the rank ``place``: 1 plus the number of rows in the group with a greater ``count_col``.

    The window runs over the distinct counts, which have low cardinality even in large groups.
    """
    higher_counts_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (zeroifnull(F.sum("_rows").over(higher_counts_window)) + 1).cast("int")
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(expr("count(*) AS _rows"))
        .select(*keys, count_col, rank.alias("place"))
    )
    return df.join(allow_skew_split(ranks), [*keys, count_col])
