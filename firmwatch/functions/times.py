"""Expressions on ``timestamp_ntz`` that give the same result in every session time zone."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# SCD Type 2 sentinels: the start of versions from a register's initial load, and the end of
# open versions.
FIRST_LOAD_START = datetime(1900, 12, 31)
OPEN_END = datetime(2999, 12, 31)

START_OF_TIME = datetime(1, 1, 1)
END_OF_TIME = datetime(9999, 12, 31, 23, 59, 59)


def timestamp_sql(moment: datetime | None) -> str:
    """Return the SQL string for a ``timestamp_ntz`` literal, or a typed NULL for ``None``."""
    return (
        "CAST(NULL AS TIMESTAMP_NTZ)" if moment is None else f"TIMESTAMP_NTZ '{moment}'"
    )


def timestamp(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal.

    ``lit`` would create a time-zone-aware timestamp, which shifts comparisons.
    """
    return expr(timestamp_sql(moment))


def timestamp_array(timestamps: Iterable[datetime | None]) -> Column:
    """Return an array literal of ``timestamp_ntz`` values, preserving input order."""
    return expr(
        f"CAST(array({', '.join(map(timestamp_sql, timestamps))}) AS ARRAY<TIMESTAMP_NTZ>)"
    )


def seconds_interval(seconds: int) -> Column:
    """Return an interval literal for the given number of seconds."""
    return expr(f"INTERVAL '{seconds}' SECOND")


def days_interval(days: int) -> Column:
    """Return an interval literal for the given number of days."""
    return expr(f"INTERVAL '{days}' DAY")


def whole_seconds(column: str) -> Column:
    """Truncate a timestamp to whole seconds.

    ``date_trunc`` converts through the session time zone and shifts timestamps in a daylight
    saving gap. Here the conversion only extracts fractional seconds, which no time zone affects.
    """
    micros = f"pmod(unix_micros(CAST(`{column}` AS TIMESTAMP_LTZ)), 1000000)"
    return expr(
        f"IF({micros} = 0, `{column}`, `{column}` - {micros} * INTERVAL '0.000001' SECOND)"
    )


def day_number(column: str) -> Column:
    """Return the number of days since the Unix epoch."""
    return expr(f"unix_date(CAST(`{column}` AS DATE))")


def month_number(column: str) -> Column:
    """Return a sequential month index, ``year * 12 + month``."""
    return expr(f"year(`{column}`) * 12 + month(`{column}`)")


def month_start(column: str) -> Column:
    """Return the first day of the calendar month as a date."""
    return expr(f"trunc(CAST(`{column}` AS DATE), 'month')")
