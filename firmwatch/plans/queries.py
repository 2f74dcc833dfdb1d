"""Stateless queries that expose each step of the report over a folder or a warehouse."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmwatch.concurrency import run_in_parallel
from firmwatch.functions.times import timestamp
from firmwatch.operators.history import scd2_classify, scd2_init
from firmwatch.operators.skew import allow_skew_split
from firmwatch.operators.temporal import IntervalLookup, valid_time_join
from firmwatch.plans import indicators, registers
from firmwatch.plans.indicators import filter_dated_after
from firmwatch.plans.registers import COMPANY_HISTORY, CURATOR_HISTORY, LICENSE_HISTORY
from firmwatch.plans.report import with_defaults
from firmwatch.plans.runs import RUNS_COLUMN
from firmwatch.plans.supervision import Supervision
from firmwatch.rules import Rules
from firmwatch.sources.schemas import COMPANIES, OWN_FUNDS, RATINGS
from firmwatch.sources.source import Origin, filter_loaded_at, open_source
from firmwatch.storage.scratch import materialize

_FIRM_DATE_COLUMNS = ("dates", "inn", "name")
_METRIC_COLUMNS = ("trg_wasvalue", "trg_nowvalue", "abs_ch", "otn_ch")


def company_change_classes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Preview the latest register load by classifying each firm against the prior SCD2 history."""
    source = open_source(spark, origin)
    snapshots = source.rows(COMPANIES)
    latest_load_ts = source.latest_load(COMPANIES)
    tracking = COMPANY_HISTORY.tracking
    prior_snapshots = snapshots.filter(col("load_ts") < timestamp(latest_load_ts))
    history = scd2_init(prior_snapshots, source.loads(COMPANIES)[:-1], tracking)
    return scd2_classify(history, filter_loaded_at(snapshots, latest_load_ts), tracking)


def firm_register_as_of(
    spark: SparkSession, origin: Origin, moment: datetime = datetime(2022, 9, 30)
) -> DataFrame:
    """Return each firm with its licenses, curator and category as of ``moment``."""
    supervision = Supervision.over(spark, origin)
    histories = supervision.histories(COMPANY_HISTORY, LICENSE_HISTORY, CURATOR_HISTORY)
    categories = registers.ratings_in_force(supervision.facts(RATINGS))
    return registers.register_as_of(*histories, categories, moment)


def funds_with_firm_at_date(spark: SparkSession, origin: Origin) -> DataFrame:
    """Left join every form line to the firm, curator and category valid on its date.

    The registers are looked up once per distinct firm and date. The lines then need a single join,
    on a composite key that distributes even the largest firm across partitions by date.
    """
    supervision = Supervision.over(spark, origin)
    ratings = registers.ratings_in_force(supervision.facts(RATINGS))
    categories, (companies, curators) = run_in_parallel(
        spark,
        lambda: IntervalLookup(materialize(ratings, "categories"), ["inn"]),
        partial(supervision.histories, COMPANY_HISTORY, CURATOR_HISTORY),
    )
    lines = supervision.facts(OWN_FUNDS)
    firm_dates = lines.select("id", "dates").distinct()
    firm_dates = valid_time_join(
        firm_dates, companies, ["id"], "dates", ["inn", "name"]
    )
    firm_dates = valid_time_join(
        firm_dates, curators, ["inn"], "dates", ["curator"], "left"
    )
    firm_dates = categories.attach(allow_skew_split(firm_dates), "dates", ["category"])
    firms = materialize(firm_dates.withColumn("registered", lit(True)), "firm_dates")
    return (
        lines.join(firms, ["id", "dates"], "left")
        .fillna(False, ["registered"])
        .select(*OWN_FUNDS.columns, "registered", "inn", "name", "curator", "category")
    )


def dealer_only_credit_orgs(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the dealer-only credit organisations, which the funds indicators exclude."""
    return Supervision.over(spark, origin).dealer_only().select("inn")


def own_funds_indicator(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the own-funds total per supervised firm and date, from active forms."""
    return (
        Supervision.over(spark, origin).own_funds().select(*_FIRM_DATE_COLUMNS, "value")
    )


def required_funds_indicator(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the required minimum per supervised firm and date, from active forms."""
    return (
        Supervision.over(spark, origin)
        .required_funds()
        .select(*_FIRM_DATE_COLUMNS, "value")
    )


def client_indicator(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the sum of distinct client counts per licensed firm, date and activity."""
    clients = Supervision.over(spark, origin).clients()
    return clients.select("dates", "trg_name", "inn", "name", "value")


def _join_prior_month(
    readings: DataFrame, rules: Rules, *subject_columns: str
) -> DataFrame:
    pairs = indicators.join_prior_readings(
        filter_dated_after(readings, rules.cut_off), readings
    )
    return pairs.select(*subject_columns, "prior_dates", "was_value", "now_value")


def own_funds_prior_month(spark: SparkSession, origin: Origin) -> DataFrame:
    """Join each firm's own funds to every own-funds reading from a month earlier."""
    supervision = Supervision.over(spark, origin)
    return _join_prior_month(
        supervision.recent_own_funds(), supervision.rules, *_FIRM_DATE_COLUMNS
    )


def client_prior_month(spark: SparkSession, origin: Origin) -> DataFrame:
    """Join each firm's client totals to those from a month earlier, per activity."""
    supervision = Supervision.over(spark, origin)
    readings = supervision.recent_clients()
    return _join_prior_month(
        readings, supervision.rules, *_FIRM_DATE_COLUMNS, "trg_name"
    )


def funds_versus_minimum(spark: SparkSession, origin: Origin) -> DataFrame:
    """Compare each required minimum (``was_value``) with own funds on its date (``now_value``)."""
    supervision = Supervision.over(spark, origin)
    readings = supervision.recent_funds()
    comparisons = indicators.minimum_comparisons(readings, supervision.rules.cut_off)
    return comparisons.select(*_FIRM_DATE_COLUMNS, "was_value", "now_value").distinct()


def indicator_changes(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return all five indicators with their absolute and relative change, rounded exactly."""
    return Supervision.over(spark, origin).changes().drop(RUNS_COLUMN)


def indicator_thresholds(
    spark: SparkSession, origin: Origin, rules: Rules | None = None
) -> DataFrame:
    """Return every change with its threshold, based on the bands in ``rules``."""
    flags = Supervision.over(spark, origin, rules).flags()
    return flags.select(
        *_FIRM_DATE_COLUMNS, "trg_name", *_METRIC_COLUMNS, "maximum", "threshold"
    )


def trigger_flags(
    spark: SparkSession, origin: Origin, rules: Rules | None = None
) -> DataFrame:
    """Return every change with its business key, allowed range and trigger flag."""
    flags = Supervision.over(spark, origin, rules).flags()
    return flags.select(
        "trg_num", *_FIRM_DATE_COLUMNS, "trg_name", *_METRIC_COLUMNS, "diapazon", "trig"
    )


def supervision_context(spark: SparkSession, origin: Origin) -> DataFrame:
    """Return the department, curator, category and ``sign`` per reported firm and date."""
    context = with_defaults(Supervision.over(spark, origin).reported_firms())
    return context.select("inn", "dates", "department", "curator", "category", "sign")
