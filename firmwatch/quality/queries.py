"""The data quality checks as queries over a folder or a warehouse."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firmwatch.concurrency import run_in_parallel
from firmwatch.jobs.queries import category_intervals, history_close_all_versions
from firmwatch.operators.intervals import INTERVAL_COLUMNS, audit_intervals
from firmwatch.operators.skew import allow_skew_split
from firmwatch.plans.indicators import select_monitored_client_counts
from firmwatch.plans.registers import COMPANY_HISTORY, LICENSE_HISTORY
from firmwatch.plans.runs import AFTER_ALL_LOADS, Runs
from firmwatch.plans.supervision import Supervision
from firmwatch.quality import deliveries, filings, rule_effects
from firmwatch.sources.schemas import CLIENT_COUNTS, COMPANIES, OWN_FUNDS
from firmwatch.sources.source import Origin, open_source
from firmwatch.storage.scratch import materialize


def snapshot_key_violations(spark: SparkSession, origin: Origin) -> DataFrame:
    """The missing, repeated and conflicting keys of every snapshot of the keyed files."""
    return deliveries.find_key_violations(open_source(spark, origin))


def text_length_violations(spark: SparkSession, origin: Origin) -> DataFrame:
    """Text that is longer than the warehouse schema declares."""
    return deliveries.find_length_violations(open_source(spark, origin))


def orphan_references(spark: SparkSession, origin: Origin) -> DataFrame:
    """Firms, forms and lines that the files point at but no register has ever listed."""
    return deliveries.find_orphan_keys(open_source(spark, origin))


def history_interval_audit(spark: SparkSession, origin: Origin) -> DataFrame:
    """The keys whose intervals overlap, run backwards or are not open exactly once.

    It checks the two tables that can have such keys: the license history under the older deletion
    rule, and the category intervals.
    """

    def keyed(
        query: Callable[[SparkSession, Origin], DataFrame], key: str
    ) -> DataFrame:
        source = lit(query.__name__).alias("source")
        return query(spark, origin).select(
            source, col(key).alias("key_value"), *INTERVAL_COLUMNS
        )

    licenses, categories = run_in_parallel(
        spark,
        lambda: materialize(keyed(history_close_all_versions, "lic_id"), "licenses"),
        partial(keyed, category_intervals, "inn"),
    )
    audit = audit_intervals(licenses.unionByName(categories), ["source", "key_value"])
    return audit.filter("open_versions != 1 OR inverted > 0 OR overlapping_pairs > 0")


def trigger_key_conflicts(spark: SparkSession, origin: Origin) -> DataFrame:
    """The business keys that name more than one report row, and what makes their rows differ."""
    flags = Supervision.over(spark, origin).flags()
    compared = flags.select(
        "trg_num", "dates", "name", "trg_wasvalue", "trg_nowvalue", "trig"
    )
    return rule_effects.find_duplicate_keys(materialize(compared, "flags"))


def funds_reconciliation(
    spark: SparkSession, origin: Origin, runs: Runs = AFTER_ALL_LOADS
) -> DataFrame:
    """Per month, how many form lines reach the own-funds indicator and what drops the rest."""
    supervision = Supervision.over(spark, origin).in_runs(runs)
    totals, scope = run_in_parallel(
        spark, supervision.total_lines, supervision.funds_scope
    )
    companies = supervision.history(COMPANY_HISTORY)
    licensed = supervision.supervised_firms()
    lines = supervision.facts(OWN_FUNDS)
    return rule_effects.funds_outcomes(lines, totals, companies, licensed, scope, runs)


def client_sum_loss(spark: SparkSession, origin: Origin) -> DataFrame:
    """Where adding equal client counts only once makes a total differ from the plain sum."""
    return rule_effects.clients_lost_to_equal_counts(
        open_source(spark, origin).rows(CLIENT_COUNTS)
    )


def unlicensed_activity(spark: SparkSession, origin: Origin) -> DataFrame:
    """Firms that report clients for an activity for which they held no license on that date."""
    supervision = Supervision.over(spark, origin)
    histories = supervision.histories(COMPANY_HISTORY, LICENSE_HISTORY)
    counts = select_monitored_client_counts(supervision.facts(CLIENT_COUNTS))
    return rule_effects.clients_without_license(counts, *histories)


def zero_base_causes(spark: SparkSession, origin: Origin) -> DataFrame:
    """The alerts raised against a base of zero, each with the reason why its base was missing."""
    supervision = Supervision.over(spark, origin)
    parts = supervision.own_funds, supervision.required_funds, supervision.clients
    funds, minimums, clients = run_in_parallel(spark, *parts)
    clients = rule_effects.with_blank_totals(clients, supervision.facts(CLIENT_COUNTS))
    readings = materialize(funds.unionByName(minimums).unionByName(clients), "readings")
    return rule_effects.classify_zero_base_causes(readings, supervision.rules)


def _reported_month_ends(supervision: Supervision) -> list[datetime]:
    return filings.month_ends(
        supervision.rules.cut_off, supervision.source.latest_load(COMPANIES)
    )


def missing_filings(spark: SparkSession, origin: Origin) -> DataFrame:
    """Licensed firms that filed no own-funds form for a month that the report covers.

    A firm without tax number must file too, although the report may leave it out.
    """
    supervision = Supervision.over(spark, origin)
    excluded, forms = run_in_parallel(
        spark, supervision.dealer_only, supervision.forms_in_force
    )
    obliged = supervision.supervised_firms().join(
        allow_skew_split(excluded), "inn", "left_anti"
    )
    lines = supervision.source.raw(OWN_FUNDS)
    return filings.find_unfiled_months(
        lines, obliged, forms, _reported_month_ends(supervision)
    )


def filing_delays(spark: SparkSession, origin: Origin) -> DataFrame:
    """Per firm, how often and by how many loads its forms missed the load they were due for."""
    source = open_source(spark, origin)
    return filings.filing_delays_per_firm(
        source.raw(OWN_FUNDS), source.loads(OWN_FUNDS)
    )


def exclusion_at_date(spark: SparkSession, origin: Origin) -> DataFrame:
    """Where excluding by every license ever held differs from judging each month end alone."""
    supervision = Supervision.over(spark, origin)
    excluded = supervision.dealer_only()
    return rule_effects.exclusion_mismatches(
        supervision.credit_orgs(),
        excluded,
        *supervision.histories(COMPANY_HISTORY, LICENSE_HISTORY),
        _reported_month_ends(supervision),
    )
