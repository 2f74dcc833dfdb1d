"""Membership tests against lists of any size, with SQL null semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, collect_set, expr, get, lit, struct

from firmwatch.operators.skew import allow_skew_split
from firmwatch.storage.scratch import materialize

# The Bloom filter uses this many bits per member, up to its maximum size of 32 MB.
_BITS_PER_MEMBER = 32
MOST_SIEVE_WORDS = 2**22


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    condition = expr(" AND ".join(f"a.`{key}` <=> b.`{key}`" for key in on))
    return left.alias("a").join(right.alias("b"), condition, how)


def exclude_members(
    df: DataFrame, column: str, members: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose ``column`` is not in ``members``, with SQL ``NOT IN`` semantics.

    A list containing a null excludes every row, and a null value is kept only if the list is empty.
    ``within`` groups the members into a small number of lists, such as one per load.

    Spark's own ``NOT IN`` broadcasts the list regardless of size. This uses a regular anti join,
    and only the keys of the lists that contain a null are sent to every task.
    """
    group_key = struct(lit(0), *within)
    groups_with_null = (
        members.filter(f"`{column}` IS NULL").agg(collect_set(group_key)).scalar()
    )
    candidates = df.filter(~array_contains(groups_with_null, group_key))
    exclusions = members.select(
        *within, expr(f"explode(array(`{column}`, NULL)) AS `{column}`")
    )
    return null_safe_join(
        candidates, exclusions.distinct(), [*within, column], "left_anti"
    )


def with_membership_flag(
    df: DataFrame, members: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column ``name`` flagging rows found in ``members``. Null keys never match."""
    member_keys = members.select(*on).distinct().withColumn(name, lit(True))
    return df.join(allow_skew_split(member_keys), list(on), "left").fillna(
        False, [name]
    )


def sieve(hashes: DataFrame, column: str) -> Column:
    """Build a Bloom filter predicate on whether the ``xxhash64`` of ``column`` is a stored ``hash``.

    It needs no join, so it filters rows before the shuffle. There are no false negatives. The
    false positive rate is about 1 in 30, and rises beyond eight million members.
    """
    num_words = min(hashes.count() * _BITS_PER_MEMBER // 64 + 1, MOST_SIEVE_WORDS)

    def locate_bit(hash_sql: str) -> tuple[Column, Column]:
        word_index = f"int(pmod({hash_sql} >> 6, {num_words}))"
        mask = f"shiftleft(1L, int({hash_sql} & 63))"
        return expr(word_index), expr(mask)

    zero_words = hashes.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    word_masks = zero_words.union(hashes.select(*locate_bit("hash")))
    bitmap = (
        word_masks.groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
        .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS bitmap"))
    )
    word_index, mask = locate_bit(f"xxhash64(`{column}`)")
    return get(materialize(bitmap, "sieve").scalar(), word_index).bitwiseAND(mask) != 0


def symmetric_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows on only one ``side``, ``before`` or ``after``, in one shuffle."""
    combined = before.selectExpr("*", "false AS _is_after").unionByName(
        after.selectExpr("*", "true AS _is_after")
    )
    return (
        combined.groupBy(*before.columns)
        .agg(
            expr("any(_is_after) AS _in_after"),
            expr("any(NOT _is_after) AS _in_before"),
        )
        .filter("_in_after != _in_before")
        .select(expr("IF(_in_after, 'after', 'before') AS side"), *before.columns)
    )
