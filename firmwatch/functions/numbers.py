"""Exact decimal arithmetic for amounts and their changes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, lit, when

AMOUNT = "decimal(24,6)"
AMOUNT_SUM = "decimal(38,6)"
REPORTED_AMOUNT = "decimal(24,2)"
RATIO = "decimal(30,4)"
THRESHOLD = "decimal(4,2)"


def relative_change(previous: Column, current: Column) -> Column:
    """Return ``current / previous - 1`` to 4 decimal places, or 0 where ``previous`` is 0.

    The result is rounded once, half away from zero. Decimal division rounds its own result, and
    double rounding can push a ratio just below a midpoint over it. Subtracting the remainder first
    truncates the ratio to five places, enough to round correctly, and makes the division exact.
    """
    change = current - previous
    truncated_change = change - change % (previous * lit(Decimal("0.00001")))
    return when(previous != 0, (truncated_change / previous).cast(RATIO)).otherwise(
        lit(0).cast(RATIO)
    )


def change_metrics(previous: Column, current: Column) -> dict[str, Column]:
    """Return the report's change metrics by column name, each computed from unrounded amounts."""
    return {
        "trg_wasvalue": previous.cast(REPORTED_AMOUNT),
        "trg_nowvalue": current.cast(REPORTED_AMOUNT),
        "abs_ch": (current - previous).cast(REPORTED_AMOUNT),
        "otn_ch": relative_change(previous, current),
        "maximum": greatest(previous, current),
    }


def null_to_zero(column: str) -> Column:
    """Replace nulls in the column with 0."""
    return expr(f"coalesce(`{column}`, 0)")
