"""String cleaning and report formatting expressions."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    create_map,
    expr,
    lit,
    month,
    rtrim,
    try_element_at,
    when,
    year,
)


def blank_to_null(column: str) -> Column:
    """Replace empty strings with null. Other strings, even whitespace-only ones, are unchanged."""
    return expr(f"nullif(`{column}`, '')")


def recode(
    column: str, mapping: Mapping[str, str], default: str | None = None
) -> Column:
    """Look up the column's values in ``mapping``, using ``default`` for unmapped values."""
    lookup = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(lookup, column), lit(default))


def format_compact_number(number: Column) -> Column:
    """Format a non-negative decimal (scale > 0) without leading or trailing zeros: .05, .2, 3."""
    trimmed = btrim(number.cast("string"), lit("0"))
    return when(number == 0, "0").otherwise(rtrim(trimmed, lit(".")))


def business_key(
    prefix: str, entity_col: str, timestamp_col: str, suffix: Column
) -> Column:
    """Build a key of the form ``prefix_entity_year_month_suffix``.

    The month is not zero-padded, and a null entity becomes an empty string.
    """
    entity_text = expr(f"coalesce(CAST(`{entity_col}` AS STRING), '')")
    return concat_ws(
        "_", lit(prefix), entity_text, year(timestamp_col), month(timestamp_col), suffix
    )
