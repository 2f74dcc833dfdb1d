"""Read and write CSV deliveries, where each ``<folder>/<table>.csv`` is a file or a directory.

Files may use LF or CRLF line endings. Tables without string columns, which include the largest,
are splittable. Strings may span lines, so the other tables are read with one task per file; deliver
large ones as multiple files. The same applies to files compressed as ``.gz``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmwatch.sources.schemas import SOURCE_TABLES, TEXT, Table
from firmwatch.sources.source import Delivery

# UTF-8 with a header. Embedded quotes are escaped by doubling, backslashes are literal,
# and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def load_snapshot(
    spark: SparkSession, path: str, table: Table, delimiter: str = ","
) -> DataFrame:
    """Read a source table from CSV, mapping columns by position and ignoring header names.

    A malformed row fails the load, because dropping it would look as if its key had been deleted.
    """
    has_text = any(field.data_type == TEXT for field in table.fields)
    reader = spark.read.schema(table.schema).options(**CSV_OPTIONS)
    return reader.csv(path, sep=delimiter, multiLine=has_text, mode="FAILFAST")


def text_delivery(
    spark: SparkSession, folder: str, load_ts: datetime, delimiter: str = ","
) -> Delivery:
    """Read the ten CSV files in ``folder`` as the delivery for ``load_ts``."""
    files = {
        table: load_snapshot(spark, f"{folder}/{table.name}.csv", table, delimiter)
        for table in SOURCE_TABLES
    }
    return Delivery(spark, files, load_ts)


def write_text_file(
    df: DataFrame, folder: str, table: Table, compressed: bool = False
) -> None:
    """Write a table to a delivery folder as CSV that round-trips through ``text_delivery``.

    Every value is quoted, since a null in a single-column table would otherwise produce a blank
    line, which readers skip.
    """
    writer = df.select(*table.columns).write.options(
        **CSV_OPTIONS, quoteAll=True, lineSep="\n"
    )
    if compressed:
        writer = writer.options(**_FAST_GZIP_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        f"{folder}/{table.name}.csv"
    )
