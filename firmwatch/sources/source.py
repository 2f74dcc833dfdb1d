"""Format-independent access to the source tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from firmwatch.concurrency import computed_once
from firmwatch.functions.text import blank_to_null
from firmwatch.functions.times import timestamp, whole_seconds
from firmwatch.rules import STANDARD_RULES
from firmwatch.sources.schemas import TEXT, TIME, Table


def table_location(folder: str, name: str) -> str:
    """The Parquet file or folder of a table in a source folder."""
    return f"{folder}/{name}.parquet"


def normalize(df: DataFrame, table: Table) -> DataFrame:
    """Convert empty strings to null and truncate timestamps to whole seconds.

    Each interval ends one second before the next begins, so a sub-second timestamp could fall in
    the gap.
    """
    normalizers = {TEXT: blank_to_null, TIME: whole_seconds}
    return df.withColumns(
        {
            field.name: normalizers[field.data_type](field.name)
            for field in table.fields
            if field.data_type in normalizers
        }
    )


def filter_loaded_between(
    df: DataFrame, after: datetime | None, until: datetime
) -> DataFrame:
    """Return rows with ``after < load_ts <= until``; ``after=None`` means no lower bound."""
    df = df.filter(col("load_ts") <= timestamp(until))
    return df if after is None else df.filter(col("load_ts") > timestamp(after))


def filter_loaded_at(df: DataFrame, load_ts: datetime | None) -> DataFrame:
    """Return the rows loaded at ``load_ts``, or no rows if it is ``None``."""
    return df.filter(col("load_ts") == timestamp(load_ts))


def collect_load_times(df: DataFrame) -> list[datetime]:
    """Collect the sorted distinct ``load_ts`` values: one per delivery, regardless of its size."""
    return sorted(row.load_ts for row in df.select("load_ts").distinct().collect())


class Source(ABC):
    """Base class for reading source tables, with each row tagged by its ``load_ts``.

    ``rules`` holds the default report rules, used unless a query is given its own.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.rules = STANDARD_RULES

    @abstractmethod
    def raw(self, table: Table) -> DataFrame:
        """Return the table's rows as delivered."""

    def rows(self, table: Table) -> DataFrame:
        """Return the table's normalized rows."""
        return normalize(self.raw(table), table)

    def snapshots(self, table: Table, load_times: Collection[datetime]) -> DataFrame:
        """Return the normalized rows for the given load timestamps."""
        return self.rows(table).filter(col("load_ts").isin(*map(timestamp, load_times)))

    def derived(self, name: str) -> DataFrame | None:
        """Return a precomputed history table or report, or ``None`` if unavailable."""
        return None

    @computed_once
    def loads(self, table: Table) -> list[datetime]:
        """Return the table's load timestamps in ascending order."""
        return collect_load_times(self.raw(table))

    def latest_load(self, table: Table) -> datetime | None:
        """Return the table's latest load timestamp, or ``None`` if it has no loads."""
        return max(self.loads(table), default=None)

    def restates(self, table: Table) -> bool:
        """Return whether previously staged rows of an append-only table may have changed."""
        return False

    def findings(self) -> dict[str, DataFrame]:
        """Return ingestion diagnostics by table name, to be stored with the delivery."""
        return {}


class LoadLog(Source):
    """A folder with one Parquet table per source file, holding the full load history.

    Snapshot tables store a full copy per load. Append-only tables store each row once, tagged with
    the load in which it first appeared.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder

    @computed_once
    def raw(self, table: Table) -> DataFrame:
        reader = self.spark.read.schema(table.loaded_schema)
        return reader.parquet(table_location(self.folder, table.name))


# Query input: a source, or the path of a ``LoadLog`` folder.
Origin = Source | str


def open_source(spark: SparkSession, origin: Origin) -> Source:
    """Return ``origin`` if it is a ``Source``; otherwise open the path as a ``LoadLog``."""
    return origin if isinstance(origin, Source) else LoadLog(spark, origin)


class Delivery(Source):
    """The ten full extracts of one load. An empty file is an empty snapshot, not a missing one."""

    def __init__(
        self, spark: SparkSession, files: Mapping[Table, DataFrame], load_ts: datetime
    ) -> None:
        super().__init__(spark)
        self.files = files
        self.load_ts = load_ts

    def raw(self, table: Table) -> DataFrame:
        return self.files[table].withColumn("load_ts", timestamp(self.load_ts))

    def loads(self, table: Table) -> list[datetime]:
        return [self.load_ts]

    def restates(self, table: Table) -> bool:
        return True
