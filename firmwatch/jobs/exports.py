"""Export the report as delimited text in a deterministic order, for row-by-row comparison.

Each export is a numbered folder under the export location. The highest-numbered complete export
is the current one. Reading its files in name order yields the sorted rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr

from firmwatch.session import report_settings
from firmwatch.sources.schemas import REPORT, TIME, Field, Table
from firmwatch.sources.text_files import load_snapshot, write_text_file
from firmwatch.storage.folder import Folder
from firmwatch.storage.scratch import materialize

EXPORT_TABLE = Table(REPORT.name, (*REPORT.fields, Field("update_date", TIME)))

_LEADING_SORT_COLUMNS = ("trg_name", "inn", "dates")
_COMPLETE = "complete"


def export_report(report: DataFrame, location: str) -> str:
    """Export a stored report sorted by indicator, tax number and date, and return the new folder.

    All other columns act as tie-breakers, so a firm's rows need not fit into a single task.
    """
    export_root = Folder(report.sparkSession, location)
    export_id = f"{max(map(int, export_root.find('[0-9]' * 8)), default=0) + 1:08}"
    sort_columns = dict.fromkeys([*_LEADING_SORT_COLUMNS, *EXPORT_TABLE.columns])
    export_path = f"{export_root.location}/{export_id}"
    with report_settings(report.sparkSession):
        write_text_file(
            report.orderBy(*map(asc_nulls_last, sort_columns)),
            export_path,
            EXPORT_TABLE,
        )
    export_root.create_text(f"{export_id}/{_COMPLETE}", "")
    return export_path


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest complete export, adding a 1-based ``row_no`` across all its files."""
    export_root = Folder(spark, location)
    completion_markers = export_root.find(f"*/{_COMPLETE}")
    if not completion_markers:
        raise FileNotFoundError(f"{location} has no complete export")
    csv_path = f"{export_root.location}/{completion_markers[-1].removesuffix(_COMPLETE)}{EXPORT_TABLE.name}.csv"
    # Each file is read by a single task, so its rows get consecutive IDs.
    df = load_snapshot(spark, csv_path, EXPORT_TABLE).selectExpr(
        "*", "_metadata.file_name AS file", "monotonically_increasing_id() AS serial"
    )
    df = materialize(df, "export")
    preceding_row_count = F.sum("size").over(Window.orderBy("file")) - col("size")
    offsets = (
        df.groupBy("file")
        .agg(expr("count(*) AS size"), expr("min(serial) AS first"))
        .select("file", (preceding_row_count - col("first") + 1).alias("shift"))
    )
    # Materialize the offsets so Spark knows they are small enough to broadcast, avoiding a shuffle.
    offsets = materialize(offsets, "shifts")
    return df.join(offsets, "file").selectExpr(
        "serial + shift AS row_no", *EXPORT_TABLE.columns
    )
