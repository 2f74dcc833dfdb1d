"""Standing alerts on own funds, raised as rows arrive and withdrawn when later rows disprove them.

Each job stores the distinct readings it has seen. A batch finds the firms and months that its new
readings bear on and checks just those again, with the same code as the monthly report. ``buckets``
is as in ``firmwatch.streaming.facts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.streaming import StreamingQuery

from firmwatch.functions.numbers import AMOUNT, RATIO, REPORTED_AMOUNT
from firmwatch.functions.times import days_interval, month_start
from firmwatch.operators.membership import null_safe_join
from firmwatch.plans.indicators import (
    filter_dated_after,
    funds_indicators,
    indicator_own_funds,
    minimum_comparisons,
)
from firmwatch.plans.runs import RUNS_COLUMN, with_single_run
from firmwatch.plans.supervision import Supervision
from firmwatch.rules import MONTH_GAP_DAYS
from firmwatch.sources.schemas import TIME
from firmwatch.storage.scratch import materialize
from firmwatch.storage.warehouse import Draft, Warehouse
from firmwatch.streaming.commits import PARTITION_COLUMN, PartedTable, start_publishing

_FIRM_DATE_SCHEMA = f"dates {TIME}, inn bigint, name string"
_READING_SCHEMA = f"{_FIRM_DATE_SCHEMA}, trg_name string, value {AMOUNT}"

SHORTFALL_READINGS = PartedTable("shortfall_readings", _READING_SCHEMA, "inn")
SHORTFALL_ALERTS = PartedTable(
    "shortfall_alerts",
    f"{_FIRM_DATE_SCHEMA}, was_value {AMOUNT}, now_value {AMOUNT}, shortfall {AMOUNT}",
    "inn",
)
FUNDS_READINGS = PartedTable("funds_readings", _READING_SCHEMA, "inn")
FUNDS_ALERTS = PartedTable(
    "funds_alerts",
    f"trg_num string, {_FIRM_DATE_SCHEMA}, trg_wasvalue {REPORTED_AMOUNT}, "
    f"trg_nowvalue {REPORTED_AMOUNT}, otn_ch {RATIO}, diapazon string",
    "inn",
)


def keep_shortfall_alerts(
    own_funds: DataFrame,
    required_funds: DataFrame,
    registers: Supervision,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep ``SHORTFALL_ALERTS``: the minimums that the own funds of their date do not cover.

    Either stream may bring its side first. Until own funds arrive they count as 0.
    """
    totals = registers.total_lines()
    scope = registers.stored_funds_scope()
    seen = SHORTFALL_READINGS.within(warehouse, buckets)
    standing = SHORTFALL_ALERTS.within(warehouse, buckets)

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        arrived = funds_indicators(
            batch.filter("is_own"), batch.filter("NOT is_own"), totals, scope
        )
        new = seen.add_new(draft, arrived.drop(RUNS_COLUMN))
        keys = standing.with_part(new.select("inn", "dates").distinct())
        readings = materialize(with_single_run(seen.lookup(draft, keys)), "readings")
        alerts = (
            minimum_comparisons(readings, registers.rules.cut_off)
            .filter("round(now_value, 2) < round(was_value, 2)")
            .distinct()
            .withColumn("shortfall", expr("was_value - now_value"))
        )
        standing.put(draft, keys, alerts)

    both = own_funds.withColumn("is_own", lit(True)).unionByName(
        required_funds.withColumn("is_own", lit(False))
    )
    recent = filter_dated_after(with_single_run(both), registers.rules.cut_off)
    return start_publishing(
        recent, warehouse, SHORTFALL_ALERTS.name, apply_batch, every
    )


def keep_funds_alerts(
    own_funds: DataFrame,
    registers: Supervision,
    warehouse: Warehouse,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep ``FUNDS_ALERTS``: the own-funds alerts of the report.

    A month that arrives before its predecessor is compared with 0 at first. The predecessor then
    reopens its own month and every month in which a reading could be compared with it.
    """
    totals = registers.total_lines()
    scope = registers.stored_funds_scope()
    seen, standing = (
        table.within(warehouse, buckets) for table in (FUNDS_READINGS, FUNDS_ALERTS)
    )
    reach = array(*(col("dates") + days_interval(gap) for gap in (0, *MONTH_GAP_DAYS)))
    # A gap of 31 days can reach from the first days of March back into January.
    compared_months = expr("sequence(add_months(dates, -2), dates, INTERVAL 1 MONTH)")

    def firm_months(rows: DataFrame) -> DataFrame:
        return standing.with_part(rows).select("inn", PARTITION_COLUMN).distinct()

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        new = seen.add_new(
            draft, indicator_own_funds(batch, totals, scope).drop(RUNS_COLUMN)
        )
        reached = new.select("inn", explode(reach).alias("dates"))
        months = reached.withColumn("dates", month_start("dates"))
        reopened = firm_months(months)
        needed = firm_months(months.withColumn("dates", explode(compared_months)))
        readings = materialize(with_single_run(seen.lookup(draft, needed)), "readings")
        raised = registers.monthly_flags(readings).filter("trig = 1")
        alerts = null_safe_join(
            standing.with_part(raised), reopened, ["inn", PARTITION_COLUMN], "semi"
        )
        standing.put(draft, reopened, alerts)

    recent = filter_dated_after(with_single_run(own_funds), registers.horizon)
    return start_publishing(recent, warehouse, FUNDS_ALERTS.name, apply_batch, every)
