"""Manual updates and deletes by key, applied to a table in a single join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from firmwatch.operators.skew import allow_skew_split


def patch_snapshot(
    snapshot: DataFrame,
    fixes: DataFrame,
    join_keys: Sequence[str],
    update_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply fixes of ``kind`` ``update`` or ``delete`` to all rows with a matching key.

    The latest update by ``order_by`` overwrites ``update_cols``, even with nulls. A delete
    overrides all updates. A fix never inserts a row, and null keys never match.
    Fixes are first reduced to one action per key, so the join cannot fan out.
    """
    update = struct(
        struct(*order_by).alias("order"), struct(*update_cols).alias("sets")
    )
    resolved_fixes = (
        fixes.filter("kind IN ('update', 'delete')")
        .groupBy(*join_keys)
        .agg(
            expr("any(kind = 'delete') AS _deleted"),
            F.max(update)["sets"].alias("_new"),
        )
    )
    patched_cols = {
        name: expr(f"IF(_new IS NULL, `{name}`, _new.`{name}`)") for name in update_cols
    }
    return (
        snapshot.join(allow_skew_split(resolved_fixes), list(join_keys), "left")
        .filter("_deleted IS NOT TRUE")
        .withColumns(patched_cols)
        .select(*snapshot.columns)
    )
