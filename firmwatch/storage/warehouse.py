"""Versioned Parquet tables with atomic multi-table commits.

Every write goes to a new folder, and nothing is overwritten or removed. An *edition* is a version
of the warehouse, defined by a small JSON manifest that lists the folders of each table::

    <root>/_editions/00000007.json
    <root>/<table>/write=<id>/*.parquet
    <root>/<table>/<column>=<partition>/write=<id>/*.parquet

Readers use the highest-numbered edition. A job that fails before publishing leaves only
unreferenced folders, and a run is rolled back by republishing an earlier manifest.

Runs that were computed together share their folders. Each run's edition then has a *view* on the
table: a filter and a projection that give the table's state as of that run.
"""

import json
import threading
from collections.abc import Collection, Mapping
from copy import deepcopy
from datetime import datetime
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from firmwatch.concurrency import run_in_parallel
from firmwatch.storage.folder import Folder
from firmwatch.storage.scratch import scratch_location

_WRITE_COLUMN = "write"
_UNPARTITIONED = ""


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty and can prune from joins."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter("false")


class Edition:
    """A consistent snapshot of all tables that remains readable after later commits."""

    def __init__(
        self, warehouse: "Warehouse", number: int, manifest: dict[str, Any]
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.number = number
        self.content = manifest

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the tables, such as the loads already applied."""
        return self.content["notes"]

    @property
    def runs(self) -> list[datetime]:
        """The sorted run timestamps of this edition and its ancestors."""
        return sorted(map(datetime.fromisoformat, self.content["runs"]))

    @property
    def tables(self) -> list[str]:
        """The names of all tables."""
        return sorted(self.content["tables"])

    def parts(self, table: str) -> dict[str, list[str]]:
        """Return a table's folders by partition, or an empty dict if it was never written."""
        return self.content["tables"].get(table, {}).get("parts", {})

    def noted_times(self, metadata_key: str) -> list[datetime]:
        """Return the timestamps stored under a metadata key, in order."""
        return [
            datetime.fromisoformat(text) for text in self.notes.get(metadata_key, [])
        ]

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        *,
        with_part: bool = False,
    ) -> DataFrame:
        """Read a table, or only the given partitions. ``with_part`` keeps the partition column."""
        if table not in self.content["tables"]:
            raise KeyError(f"{self.warehouse.root} has no table {table!r}")
        entry = self.content["tables"][table]
        schema = StructType.fromJson(entry["schema"])
        view = entry.get("view")
        skip_pruning = (
            view is not None
            and entry["by"] in view["changed"]
            and partitions is not None
        )
        base_path = f"{self.warehouse.root}/{table}"
        folders = [
            f"{base_path}/{folder}"
            for partition, partition_folders in entry["parts"].items()
            if partitions is None or skip_pruning or partition in partitions
            for folder in partition_folders
        ]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*folders) if folders else empty_table(self.spark, schema)
        columns, hidden = schema.names, [] if with_part else [entry["by"]]
        if view is not None:
            column_exprs = {name: expr(sql) for name, sql in view["changed"].items()}
            df = df.filter(view["where"]).withColumns(column_exprs)
            columns, hidden = (
                dict.fromkeys([*columns, *column_exprs]),
                hidden + view["hidden"],
            )
        if skip_pruning:
            df = df.filter(col(entry["by"]).isin(*partitions))
        return df.selectExpr(*(f"`{name}`" for name in columns if name not in hidden))

    def without_view(self, table: str) -> "Edition":
        """Return a copy of this edition with the table's view removed, exposing all stored data."""
        manifest = deepcopy(self.content)
        manifest["tables"][table].pop("view", None)
        return Edition(self.warehouse, self.number, manifest)

    def of_run(self, run_ts: datetime) -> "Edition":
        """Return the edition published for ``run_ts``, which must be in ``runs``."""
        if run_ts not in self.runs:
            raise KeyError(f"{self.warehouse.root} has no published run of {run_ts}")
        return self.warehouse.edition(self.content["runs"][run_ts.isoformat()])


class Draft(Edition):
    """The next, uncommitted edition. Multiple threads may write to it concurrently."""

    _listing = threading.Lock()

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._list(
            table, df, None, {_UNPARTITIONED: self._write(table, df)}, self.parts(table)
        )

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.spark, *(partial(self.replace, *item) for item in tables.items())
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table, leaving existing rows unchanged."""
        self._settle(table)
        self._list(table, df, None, {_UNPARTITIONED: self._write(table, df)}, ())

    def add_by(
        self,
        table: str,
        partition_col: str,
        df: DataFrame,
        replaced: Collection[str] = (),
    ) -> None:
        """Drop the ``replaced`` partitions, then append ``df`` partitioned by ``partition_col``."""
        self._settle(table)
        self._list(
            table, df, partition_col, self._write_by(table, partition_col, df), replaced
        )

    def put_by(self, table: str, partition_col: str, df: DataFrame) -> list[str]:
        """Dynamically overwrite the partitions present in ``df`` and return their names."""
        self._settle(table)
        new_folders = self._write_by(table, partition_col, df)
        self._list(table, df, partition_col, new_folders, new_folders)
        return list(new_folders)

    def narrow(
        self,
        table: str,
        predicate: str,
        column_exprs: Mapping[str, str] | None = None,
        hidden: Collection[str] = (),
    ) -> None:
        """Set a table's view from a SQL predicate, SQL column expressions and columns to hide."""
        if table in self.tables:
            self._settle(table)
            view = {
                "where": predicate,
                "changed": dict(column_exprs or {}),
                "hidden": list(hidden),
            }
            self.content["tables"][table]["view"] = view

    def _settle(self, table: str) -> None:
        """Materialize a table's view, if any, so that it is not applied to rows added later."""
        entry = self.content["tables"].get(table, {})
        if "view" in entry:
            df = self.read(table, with_part=True)
            partition_col = entry["by"]
            new_folders = (
                self._write_by(table, partition_col, df)
                if partition_col
                else {_UNPARTITIONED: self._write(table, df)}
            )
            self._list(table, df, partition_col, new_folders, self.parts(table))

    def _write_by(
        self, table: str, partition_col: str, df: DataFrame
    ) -> dict[str, str]:
        write_id = _new_write_id()
        base_path = f"{self.warehouse.root}/{table}"
        tagged_df = df.withColumn(_WRITE_COLUMN, lit(write_id))
        tagged_df.write.mode("append").partitionBy(
            partition_col, _WRITE_COLUMN
        ).parquet(base_path)
        folders = Folder(self.spark, base_path).find(
            f"{partition_col}=*/{_WRITE_COLUMN}={write_id}"
        )
        return {
            folder.split("/")[0].removeprefix(f"{partition_col}="): folder
            for folder in folders
        }

    def _write(self, table: str, df: DataFrame) -> str:
        folder = f"{_WRITE_COLUMN}={_new_write_id()}"
        df.write.parquet(f"{self.warehouse.root}/{table}/{folder}")
        return folder

    def _list(
        self,
        table: str,
        df: DataFrame,
        partition_col: str | None,
        new_folders: dict[str, str],
        replaced: Collection[str],
    ) -> None:
        schema = df.schema.toNullable().jsonValue()
        with self._listing:
            partitions = {
                name: folders
                for name, folders in self.parts(table).items()
                if name not in replaced
            }
            for name, folder in new_folders.items():
                partitions[name] = [*partitions.get(name, []), folder]
            self.content["tables"][table] = {
                "schema": schema,
                "by": partition_col,
                "parts": partitions,
            }

    def adopt(self, table: str, source: Edition) -> None:
        """Shallow-clone a table from another draft or edition, without copying any data."""
        self.content["tables"][table] = deepcopy(source.content["tables"][table])

    def keep_parts(self, table: str, retained: Collection[str]) -> None:
        """Drop all partitions of the table except those in ``retained``."""
        partitions = {
            name: folders
            for name, folders in self.parts(table).items()
            if name in retained
        }
        self.content["tables"][table]["parts"] = partitions

    def add_column(self, table: str, name: str, data_type: str) -> None:
        """Add a column that is null in all existing rows, without rewriting any data."""
        self._settle(table)
        evolved_df = self.read(table, with_part=True).withColumn(
            name, lit(None).cast(data_type)
        )
        self.content["tables"][table]["schema"] = evolved_df.schema.jsonValue()

    def drop_column(self, table: str, name: str) -> None:
        """Drop a column from the table's schema, without rewriting any data."""
        self._settle(table)
        evolved_df = self.read(table, with_part=True).drop(name)
        self.content["tables"][table]["schema"] = evolved_df.schema.jsonValue()

    def note_times(self, metadata_key: str, timestamps: Collection[datetime]) -> None:
        """Merge ``timestamps`` into the sorted, distinct list stored under a metadata key."""
        self.notes[metadata_key] = [
            ts.isoformat()
            for ts in sorted({*self.noted_times(metadata_key), *timestamps})
        ]

    def forget_times(self, metadata_key: str, after: datetime) -> None:
        """Remove timestamps later than ``after`` from the list stored under a metadata key."""
        self.notes[metadata_key] = [
            ts.isoformat() for ts in self.noted_times(metadata_key) if ts <= after
        ]

    def copy_after(self, edition: Edition) -> "Draft":
        """Return a draft with the same tables, to be published directly after ``edition``."""
        manifest = deepcopy({**self.content, "runs": edition.content["runs"]})
        return Draft(self.warehouse, edition.number + 1, manifest)

    def save_progress(self, job: str) -> None:
        """Checkpoint the draft for ``Warehouse.draft(job)`` to resume; readers do not see it."""
        checkpoints = self.warehouse.saved_drafts(job, self.number)
        path = f"_drafts/{self.number:08}/{job}/{len(checkpoints):04}.json"
        self.warehouse.folder.create_text(path, json.dumps(self.content))

    def publish(self, run_ts: datetime | None = None) -> Edition:
        """Commit all tables atomically. Fails if another job has published in the meantime."""
        manifest = deepcopy(self.content)
        if run_ts is not None:
            manifest["runs"][run_ts.isoformat()] = self.number
        self.warehouse.folder.create_text(
            _manifest_path(self.number), json.dumps(manifest)
        )
        return Edition(self.warehouse, self.number, manifest)


def _new_write_id() -> str:
    return f"w{uuid4().hex}"


def _manifest_path(number: int) -> str:
    return f"_editions/{number:08}.json"


class Warehouse:
    """A folder of published tables, written by one job at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse for the lifetime of the Spark application."""
        return cls(spark, scratch_location(spark, "warehouse"))

    def edition(self, number: int) -> Edition:
        """Load a published edition by number."""
        return Edition(
            self, number, json.loads(self.folder.read_text(_manifest_path(number)))
        )

    def published(self, run_ts: datetime | None = None) -> Edition:
        """Return the current edition, or the one published for ``run_ts``."""
        paths = self.folder.find("_editions/*.json")
        if paths:
            current = self.edition(
                int(paths[-1].removeprefix("_editions/").removesuffix(".json"))
            )
        else:
            current = Edition(self, 0, {"tables": {}, "runs": {}, "notes": {}})
        return current if run_ts is None else current.of_run(run_ts)

    def saved_drafts(self, job: str, number: int) -> list[str]:
        """List the checkpoint files that ``job`` saved for an edition, oldest first."""
        return self.folder.find(f"_drafts/{number:08}/{job}/*.json")

    def draft(self, job: str | None = None) -> Draft:
        """Start a draft from the current edition, or resume the latest checkpoint of ``job``."""
        current = self.published()
        number = current.number + 1
        checkpoints = self.saved_drafts(job, number) if job else []
        manifest = (
            json.loads(self.folder.read_text(checkpoints[-1]))
            if checkpoints
            else current.content
        )
        return Draft(self, number, manifest)

    def roll_back(self, run_ts: datetime) -> Edition:
        """Roll back to the edition published for ``run_ts``. No data is read or moved."""
        return Draft(
            self, self.published().number + 1, self.published(run_ts).content
        ).publish()

    def unused_folders(self, editions_kept: int) -> list[str]:
        """List data folders unreferenced by the latest editions, for a retention job to delete.

        The result includes uncommitted writes, so only call this when no job is running or
        waiting to be resumed.
        """
        latest = self.published().number
        editions = map(self.edition, range(latest, max(latest - editions_kept, 0), -1))
        referenced = {
            f"{table}/{folder}"
            for edition in editions
            for table in edition.tables
            for folders in edition.parts(table).values()
            for folder in folders
        }
        listings = (
            self.folder.find(f"{'*/' * depth}{_WRITE_COLUMN}=*") for depth in (1, 2, 3)
        )
        return [
            f"{self.root}/{path}"
            for paths in listings
            for path in paths
            if path not in referenced
        ]
