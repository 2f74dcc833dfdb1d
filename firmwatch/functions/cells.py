"""Parse raw spreadsheet cell strings into typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from firmwatch.functions.numbers import AMOUNT

# Strings that the spreadsheet reader emits for empty cells.
BLANK_CELLS = ("", "nan", "NaT")

# Accepted format for each type. The capture group extracts the value to cast.
_TYPE_PATTERNS = {
    "bigint": r"(-?[0-9]{1,18})(?:\.0)?",
    AMOUNT: r"(-?[0-9]{1,17}(?:\.[0-9]{1,20})?)",
    "timestamp_ntz": (
        r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]{1,20})?"
    ),
}


def cell_text(cell: Column) -> Column:
    """Return the cell's text, or null if the cell is blank."""
    return when(~cell.isin(*BLANK_CELLS), cell)


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse the cell as ``data_type``, returning null if it is blank or malformed.

    Amounts are rounded half away from zero and timestamps are truncated to whole seconds.
    """
    if data_type == "string":
        return cell_text(cell)
    extracted = regexp_extract(cell, rf"\A{_TYPE_PATTERNS[data_type]}\z", 1)
    return extracted.try_cast(data_type)


def is_malformed(cell: Column, data_type: str) -> Column:
    """Return whether the cell is non-blank and cannot be parsed as ``data_type``."""
    return cell_text(cell).isNotNull() & parse_cell(cell, data_type).isNull()
