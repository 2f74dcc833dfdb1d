"""The warehouse's SCD2 history tables and the queries the report runs against them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    greatest,
    least,
    when,
)

from firmwatch import rules
from firmwatch.functions.times import FIRST_LOAD_START
from firmwatch.operators.history import (
    TrackingConfig,
    as_of,
    live,
    with_previous_version,
)
from firmwatch.operators.intervals import (
    INTERVAL_COLUMNS,
    build_effective_intervals,
    intervals_from_snapshots,
    merge_intervals,
)
from firmwatch.operators.skew import allow_skew_split
from firmwatch.operators.temporal import overlap_join
from firmwatch.plans.runs import RUNS_COLUMN, Runs, restrict_to_runs
from firmwatch.sources.schemas import (
    COMPANIES,
    CURATORS,
    LICENSES,
    LINES,
    REPORT,
    TIME,
    Table,
)


@dataclass(frozen=True)
class History:
    """The SCD2 history of a snapshot table, keyed by its first column.

    If every key permanently belongs to one calendar month, ``month_of`` names the column that
    determines the month.
    """

    name: str
    table: Table
    first_start: datetime | None = FIRST_LOAD_START
    month_of: str | None = None

    @property
    def tracking(self) -> TrackingConfig:
        """The key and tracked columns, as configuration for the history operators."""
        return TrackingConfig(
            self.table.key, tuple(self.table.columns[1:]), self.first_start
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the history table."""
        validity_ddl = f"effective_from {TIME}, effective_to {TIME}, is_deleted int"
        return f"{self.table.schema}, {validity_ddl}, load_ts {TIME}"

    def without(self, field_name: str) -> "History":
        """Return a copy of this history that does not track the given field."""
        fields = tuple(field for field in self.table.fields if field.name != field_name)
        return replace(self, table=replace(self.table, fields=fields))


COMPANY_HISTORY = History("company_history", COMPANIES)
LICENSE_HISTORY = History("license_history", LICENSES)
CURATOR_HISTORY = History("curator_history", CURATORS)
LINE_HISTORY = History("line_history", LINES)
TRIGGER_HISTORY = History("trigger_history", REPORT, first_start=None, month_of="dates")

REGISTER_HISTORIES = (COMPANY_HISTORY, LICENSE_HISTORY, CURATOR_HISTORY, LINE_HISTORY)
ALL_HISTORIES = (*REGISTER_HISTORIES, TRIGGER_HISTORY)

# Break ties between ratings with the same date by latest load, then by greatest category string.
_RATING_PRECEDENCE = ("load_ts", "category")


def rating_intervals(ratings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return every rating, even if superseded, with its interval up to the firm's next rating."""
    return intervals_from_snapshots(
        ratings, [*extra_keys, "inn"], "dates", _RATING_PRECEDENCE
    )


def ratings_in_force(ratings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return the non-empty ``rating_intervals``."""
    intervals = build_effective_intervals(
        ratings, [*extra_keys, "inn"], "dates", _RATING_PRECEDENCE
    )
    return intervals.filter("effective_from <= effective_to").drop("load_ts")


def filter_valid_licenses(
    licenses: DataFrame, license_types: Sequence[str]
) -> DataFrame:
    """Keep the live license versions of the given types that have a non-null firm id."""
    return (
        live(licenses)
        .filter(col("lic_type").isin(*license_types))
        .filter("id IS NOT NULL")
    )


def build_licensed_periods(
    companies: DataFrame, licenses: DataFrame, license_types: Sequence[str]
) -> DataFrame:
    """Return the periods in which a firm was registered and held any license of the given types.

    The periods of an id do not overlap, so facts need one join for both registers, and a firm
    with many licenses causes no fan-out. ``load_ts`` is when a period became known.
    """
    licensed = merge_intervals(
        filter_valid_licenses(licenses, license_types), ["id"], earliest=["load_ts"]
    )
    registered = live(companies).select(
        "id", "inn", "name", *INTERVAL_COLUMNS, "load_ts"
    )
    periods = overlap_join(
        registered,
        licensed.withColumnRenamed("load_ts", "licensed_ts"),
        ["id"],
        ["licensed_ts"],
    )
    return periods.withColumn("load_ts", greatest("load_ts", "licensed_ts")).drop(
        "licensed_ts"
    )


def client_serving_names(companies: DataFrame, licenses: DataFrame) -> DataFrame:
    """Return, per tax number and name, the periods when any firm was licensed to serve clients."""
    firms = build_licensed_periods(companies, licenses, rules.CLIENT_LICENSES)
    return merge_intervals(firms, ["inn", "name"], earliest=["load_ts"])


def total_lines(lines: DataFrame) -> DataFrame:
    """Return the live line versions whose name identifies the own-funds total."""
    totals = live(lines).filter(col("line_name") == rules.TOTAL_LINE)
    return totals.select("line_id", *INTERVAL_COLUMNS, "load_ts")


def dealer_only(
    credit_orgs: DataFrame, companies: DataFrame, licenses: DataFrame, runs: Runs
) -> DataFrame:
    """Return the credit organisations that have held a dealer license but never a client license.

    All versions visible to a run count, including closed and deleted ones. Once a firm with a null
    tax number has held a client license, none are returned, since that firm could be any of them.
    """

    def first_load_ts(license_types: Sequence[str], alias: str) -> Column:
        return F.min(when(col("lic_type").isin(*license_types), col("load_ts"))).alias(
            alias
        )

    license_holders = licenses.groupBy("id").agg(
        first_load_ts([rules.DEALER_LICENSE], "deals_since"),
        first_load_ts(rules.CLIENT_LICENSES, "serves_since"),
    )
    holders_by_inn = (
        companies.join(license_holders, "id")
        .groupBy("inn")
        .agg(
            expr("min(IF(deals_since < load_ts, load_ts, deals_since)) AS deals_since"),
            expr(
                "min(IF(serves_since < load_ts, load_ts, serves_since)) AS serves_since"
            ),
        )
    )
    null_inn_serves_since = (
        holders_by_inn.filter("inn IS NULL").select("serves_since").scalar()
    )
    licensed_orgs = credit_orgs.join(holders_by_inn, "inn").withColumn(
        "serves_since", least("serves_since", null_inn_serves_since)
    )
    dealer_only_mask = runs.since("deals_since").bitwiseAND(
        bitwise_not(runs.since("serves_since"))
    )
    return restrict_to_runs(
        licensed_orgs, dealer_only_mask.bitwiseAND(col(RUNS_COLUMN))
    ).select("inn", RUNS_COLUMN)


def register_as_of(
    companies: DataFrame,
    licenses: DataFrame,
    curators: DataFrame,
    categories: DataFrame,
    as_of_ts: datetime,
) -> DataFrame:
    """Return each registered firm with its license types, curator and category at ``as_of_ts``."""
    license_types = (
        as_of(licenses, as_of_ts)
        .groupBy("id")
        .agg(expr("sort_array(collect_set(lic_type)) AS licenses"))
    )
    enriched_firms = (
        as_of(companies, as_of_ts)
        .select("id", "inn", "name", "type")
        .join(license_types, "id", "left")
        .join(
            as_of(curators, as_of_ts).select("inn", "curator", "department"),
            "inn",
            "left",
        )
    )
    return (
        allow_skew_split(enriched_firms)
        .join(as_of(categories, as_of_ts).select("inn", "category"), "inn", "left")
        .withColumn("licenses", expr("coalesce(licenses, array())"))
        .select(
            "id", "inn", "name", "type", "licenses", "curator", "department", "category"
        )
    )


def build_load_ledger(snapshots: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """Count the rows read and the versions opened, by change type, for each load of a register."""
    change_types = ("new", "changed", "gone", "returned")
    read_rows = snapshots.selectExpr("load_ts", "'read' AS step")
    opened_versions = with_previous_version(versions, key).select("load_ts", "step")
    return (
        read_rows.unionByName(opened_versions)
        .groupBy("load_ts")
        .agg(
            expr("count_if(step = 'read') AS rows_read"),
            *(
                expr(f"count_if(step = '{change_type}') AS {change_type}_keys")
                for change_type in change_types
            ),
            expr("any(step != 'read') AS opened_any"),
        )
    )


def with_running_watermarks(ledgers: DataFrame) -> DataFrame:
    """Add the running ``live_keys`` count and watermark ``mark`` to each register's load ledger."""
    running_window = Window.partitionBy("source").orderBy("load_ts")
    last_change_ts = F.max(expr("IF(opened_any, load_ts, NULL)")).over(running_window)
    return ledgers.withColumns(
        {
            "live_keys": F.sum(expr("new_keys + returned_keys - gone_keys")).over(
                running_window
            ),
            "mark": coalesce(last_change_ts, F.min("load_ts").over(running_window)),
        }
    ).drop("opened_any")
