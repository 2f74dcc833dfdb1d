"""Manual corrections applied to the curator list and client counts before a run reads them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmwatch.functions.text import blank_to_null
from firmwatch.functions.times import timestamp, whole_seconds
from firmwatch.operators.patches import patch_snapshot
from firmwatch.sources.schemas import CLIENT_COUNTS, CURATORS, FIXES_SCHEMA, Table
from firmwatch.sources.source import LoadLog, Source, normalize, table_location

_FIX_ORDER = ("made_at", "fix_id")


def read_fixes(spark: SparkSession, path: str) -> DataFrame:
    """Read corrections from Parquet. ``target`` names the table that each one applies to."""
    return spark.read.schema(FIXES_SCHEMA).parquet(path)


class CorrectedSource(Source):
    """A source with fixes applied to all client counts and to one curator snapshot.

    The corrected snapshot is the latest one loaded at or before ``run_ts``.
    """

    def __init__(
        self, source: Source, fixes: DataFrame, run_ts: datetime = datetime.max
    ) -> None:
        super().__init__(source.spark)
        self.source = source
        self.fixes = fixes
        self.run_ts = run_ts

    @classmethod
    def over(cls, spark: SparkSession, folder: str) -> "CorrectedSource":
        """Create a source from a ``LoadLog`` folder and its ``staging_fixes`` table."""
        fixes = read_fixes(spark, table_location(folder, "staging_fixes"))
        return cls(LoadLog(spark, folder), fixes)

    def raw(self, table: Table) -> DataFrame:
        if table == CURATORS:
            return self._curators()
        if table == CLIENT_COUNTS:
            return self._client_counts()
        return self.source.raw(table)

    def loads(self, table: Table) -> list[datetime]:
        return self.source.loads(table)

    def restates(self, table: Table) -> bool:
        return table == CLIENT_COUNTS or self.source.restates(table)

    def findings(self) -> dict[str, DataFrame]:
        return self.source.findings()

    def fixes_of(self, table: Table) -> DataFrame:
        """Return the fixes that target ``table``."""
        return self.fixes.filter(col("target") == table.name)

    def _curators(self) -> DataFrame:
        """Return corrected curator snapshots; ``update_date`` is a row's load or last fix time."""
        eligible_loads = (
            load_ts for load_ts in self.loads(CURATORS) if load_ts <= self.run_ts
        )
        fixes = self.fixes_of(CURATORS).withColumns(
            {
                "load_ts": timestamp(max(eligible_loads, default=None)),
                "curator": blank_to_null("curator"),
                "update_date": whole_seconds("made_at"),
            }
        )
        df = self.source.rows(CURATORS).withColumn("update_date", col("load_ts"))
        update_cols = ["curator", "update_date"]
        return patch_snapshot(df, fixes, ["load_ts", "inn"], update_cols, _FIX_ORDER)

    def _client_counts(self) -> DataFrame:
        """Return corrected client counts; ``fix_id`` identifies a row's latest update, if any."""
        fixes = normalize(self.fixes_of(CLIENT_COUNTS), CLIENT_COUNTS)
        df = self.source.rows(CLIENT_COUNTS).withColumn(
            "fix_id", lit(None).cast("bigint")
        )
        keys = ["inn", "bo_du_dep", "dates"]
        return patch_snapshot(df, fixes, keys, ["clients", "fix_id"], _FIX_ORDER)
