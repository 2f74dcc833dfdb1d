"""Data quality gate that blocks deliveries that would corrupt the warehouse.

A key missing from a snapshot is treated as deleted. A missing, truncated or largely unreadable
file would therefore close many of a register's records and withdraw the dependent report rows.
"""

from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, explode, expr, lit, when

from firmwatch.sources.schemas import SOURCE_TABLES, Table
from firmwatch.sources.sheets import REJECTED_ROWS_TABLE
from firmwatch.sources.source import Source, filter_loaded_at, filter_loaded_between
from firmwatch.storage.scratch import materialize

DEFAULT_GATE_THRESHOLD = Fraction(1, 5)

_SNAPSHOT_TABLES = [table for table in SOURCE_TABLES if table.is_snapshot]


class DeliveryValidationError(Exception):
    """Raised when a delivery fails the data quality gate."""


@dataclass(frozen=True)
class ValidationResult:
    """Validation ``verdicts`` for the ten files, and the ``lost_keys`` a merge would delete."""

    verdicts: DataFrame
    lost_keys: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """Both DataFrames, keyed by warehouse table name."""
        return {"gate/verdicts": self.verdicts, "gate/lost_keys": self.lost_keys}

    def require_release(self) -> None:
        """Raise ``DeliveryValidationError`` if any file failed validation."""
        if (
            failures := self.verdicts.filter("verdict != 'ok'")
            .orderBy("sheet")
            .collect()
        ):
            raise DeliveryValidationError(
                ", ".join(f"{row.sheet} is {row.verdict}" for row in failures)
            )


def _tag_with_sheet(df: DataFrame, table: Table, *columns: str) -> DataFrame:
    return df.selectExpr(f"'{table.name}' AS sheet", *columns)


def _classify_keys(delivered: dict[Table, DataFrame], baseline: Source) -> DataFrame:
    """Classify each key in the delivered or baseline snapshots as ``kept``, ``lost`` or ``new``."""
    key_dfs = []
    for table in _SNAPSHOT_TABLES:
        key = f"{table.key} AS key_value"
        key_dfs.append(
            _tag_with_sheet(delivered[table], table, key, "false AS is_known")
        )
        if latest := baseline.loads(table)[-1:]:
            key_dfs.append(
                _tag_with_sheet(
                    baseline.snapshots(table, latest), table, key, "true AS is_known"
                )
            )
    key_status = expr("IF(every(is_known), 'lost', IF(any(is_known), 'kept', 'new'))")
    keys = reduce(DataFrame.union, key_dfs).dropna()
    return keys.groupBy("sheet", "key_value").agg(key_status.alias("kind"))


def _exceeds_ratio(count_sql: str, total_sql: str, threshold: Fraction) -> Column:
    return expr(
        f"{count_sql} * {threshold.denominator}BD > ({total_sql}) * {threshold.numerator}BD"
    )


def validate_delivery(
    delivery: Source,
    load_ts: datetime,
    baseline: Source,
    threshold: Fraction = DEFAULT_GATE_THRESHOLD,
) -> ValidationResult:
    """Validate the files of one load against the latest ``baseline`` snapshots.

    A file is ``missing`` if it has no rows, ``unreadable`` if the fraction of rejected rows exceeds
    ``threshold``, ``shrunk`` if the fraction of baseline keys it lacks exceeds ``threshold``, and
    ``ok`` otherwise.
    """

    def read_delivered(table: Table) -> DataFrame:
        df = filter_loaded_between(delivery.raw(table), None, load_ts)
        return filter_loaded_at(df, load_ts) if table.is_snapshot else df

    delivered = {table: read_delivered(table) for table in SOURCE_TABLES}
    key_statuses = materialize(_classify_keys(delivered, baseline), "keys")
    table_names = [table.name for table in SOURCE_TABLES]
    tagged_dfs = [
        delivery.spark.range(1).select(
            explode(lit(table_names)).alias("sheet"), lit("")
        ),
        key_statuses.select("sheet", "kind"),
        *(_tag_with_sheet(df, table, "'accepted'") for table, df in delivered.items()),
    ]
    if (rejected := delivery.findings().get(REJECTED_ROWS_TABLE)) is not None:
        tagged_dfs.append(
            rejected.filter(col("sheet").isin(table_names)).selectExpr(
                "sheet", "'rejected'"
            )
        )

    def count_keys(*statuses: str) -> Column:
        is_snapshot = col("sheet").isin([table.name for table in _SNAPSHOT_TABLES])
        return when(is_snapshot, count_if(col("kind").isin(*statuses)))

    verdict = (
        when(expr("accepted + rejected = 0"), "missing")
        .when(
            _exceeds_ratio("rejected", "accepted + rejected", threshold), "unreadable"
        )
        .when(_exceeds_ratio("lost_keys", "known_keys", threshold), "shrunk")
        .otherwise("ok")
    )
    global_window = Window.partitionBy()
    verdicts = (
        reduce(DataFrame.union, tagged_dfs)
        .toDF("sheet", "kind")
        .groupBy("sheet")
        .agg(
            expr("count_if(kind = 'accepted') AS accepted"),
            expr("count_if(kind = 'rejected') AS rejected"),
            count_keys("kept", "lost").alias("known_keys"),
            count_keys("lost").alias("lost_keys"),
            count_keys("new").alias("new_keys"),
        )
        .withColumn("verdict", verdict)
        .withColumn("released", expr("every(verdict = 'ok')").over(global_window))
    )
    return ValidationResult(
        materialize(verdicts, "verdicts"),
        key_statuses.filter("kind = 'lost'").drop("kind"),
    )
