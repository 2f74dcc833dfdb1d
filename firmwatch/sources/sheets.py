"""Validate and parse spreadsheet deliveries, given as one array of untyped cells per row.

``sheet`` names a row's target table. Cells map to its columns by position, so the header row
(``row_no`` 1) is ignored.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, expr, when

from firmwatch.functions.cells import cell_text, parse_cell, is_malformed
from firmwatch.sources.schemas import SHEET_ROWS_SCHEMA, SOURCE_TABLES, TEXT, Table
from firmwatch.sources.source import Delivery
from firmwatch.storage.scratch import materialize

REJECTED_ROWS_TABLE = "quarantine/sheet_rows"
VERDICT_COUNTS_TABLE = "sheet_verdicts"


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw rows of a spreadsheet delivery from Parquet."""
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(path)


def _cell(index: int) -> Column:
    return expr(f"get(cells, {index})")


def _map_by_sheet(value: Callable[[Table], Column | int]) -> Column:
    """Return ``value(table)`` for each row's target table, or null for an unknown sheet."""
    sheet = col("sheet")
    return coalesce(
        *(when(sheet == table.name, value(table)) for table in SOURCE_TABLES)
    )


def _first_invalid_cell(table: Table) -> Column:
    return coalesce(
        *(
            when(is_malformed(_cell(index), field.data_type), index + 1)
            for index, field in enumerate(table.fields)
            if field.data_type != TEXT
        )
    )


def validate(sheet_rows: DataFrame) -> DataFrame:
    """Drop header rows and add a ``verdict`` column with the first validation error, or ``ok``.

    The errors are ``unknown_sheet``, ``bad_width``, ``bad_cell`` and ``null_key``. For
    ``bad_cell``, ``bad_position`` is the 1-based index of the first malformed cell.
    """
    expected_width = _map_by_sheet(lambda table: len(table.fields))
    width_matches = array_size("cells").eqNullSafe(col("width"))
    verdict = (
        when(col("width").isNull(), "unknown_sheet")
        .when(~width_matches, "bad_width")
        .when(col("bad_position").isNotNull(), "bad_cell")
        .when(cell_text(_cell(0)).isNull(), "null_key")
        .otherwise("ok")
    )
    return (
        sheet_rows.filter("row_no != 1")
        .withColumn("width", expected_width)
        .withColumn(
            "bad_position", when(width_matches, _map_by_sheet(_first_invalid_cell))
        )
        .withColumn("verdict", verdict)
        .drop("width")
    )


def summarize_validation(validated: DataFrame) -> dict[str, DataFrame]:
    """Return the rejected rows with their raw cells, and row counts per sheet and verdict."""
    return {
        REJECTED_ROWS_TABLE: validated.filter("verdict != 'ok'"),
        VERDICT_COUNTS_TABLE: validated.groupBy("sheet", "verdict").agg(
            expr("count(*) AS row_count")
        ),
    }


def _cast_accepted_rows(validated: DataFrame, table: Table) -> DataFrame:
    typed_cols = (
        parse_cell(_cell(index), field.data_type).alias(field.name)
        for index, field in enumerate(table.fields)
    )
    accepted = validated.filter("verdict = 'ok'").filter(col("sheet") == table.name)
    return accepted.select(*typed_cols, "row_id")


class SheetDelivery(Delivery):
    """Valid sheet rows parsed into the ten source tables. Rows keep ``row_id`` for traceability."""

    def __init__(self, sheet_rows: DataFrame, load_ts: datetime) -> None:
        self.validated = materialize(validate(sheet_rows), "sheet_rows")
        files = {
            table: _cast_accepted_rows(self.validated, table) for table in SOURCE_TABLES
        }
        super().__init__(sheet_rows.sparkSession, files, load_ts)

    def findings(self) -> dict[str, DataFrame]:
        return summarize_validation(self.validated)
