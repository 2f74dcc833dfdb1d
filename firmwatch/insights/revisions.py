"""Report changes between runs, and what-if analysis with alternative inputs or rules."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    first,
    lit,
    map_from_arrays,
    struct,
    when,
)

from firmwatch.concurrency import run_in_parallel
from firmwatch.functions.times import timestamp_array
from firmwatch.operators.history import as_of, is_open, with_previous_version
from firmwatch.operators.membership import symmetric_difference
from firmwatch.operators.skew import allow_skew_split
from firmwatch.plans.indicators import (
    client_totals,
    select_monitored_client_counts,
    indicator_clients,
)
from firmwatch.plans.report import threshold, trigger_flag
from firmwatch.plans.runs import RUN_TS_COLUMN, Runs, with_single_run
from firmwatch.plans.supervision import Supervision
from firmwatch.rules import FUNDS, STANDARD_BANDS, STANDARD_RULES, Rules
from firmwatch.sources.fixes import CorrectedSource
from firmwatch.sources.schemas import CLIENT_COUNTS
from firmwatch.sources.source import Source
from firmwatch.storage.scratch import materialize

_FUNDS_BANDS = STANDARD_BANDS[FUNDS.name]

# Fixes for two inconsistencies in the standard rules: own funds between 350 and 1,000 million get
# a threshold between those of the adjacent bands, and a firm with no clients may gain as many as
# its displayed range allows.
PROPOSED_AMENDMENTS = {
    "middle_band": STANDARD_RULES.with_bands(
        {
            FUNDS.name: replace(
                _FUNDS_BANDS, above={**_FUNDS_BANDS.above, 350_000_000: 0.28}
            )
        }
    ),
    "zero_base": Rules(zero_base_clients=10),
}


def get_alerts_as_of(
    report_history: DataFrame, as_of_ts: datetime, *later_timestamps: datetime
) -> DataFrame:
    """Return the alerts active at ``as_of_ts``, each with its current ``status``.

    With ``later_timestamps``, return one row per alert and timestamp at which it was active,
    identified by ``run_ts``.
    """
    runs = Runs((as_of_ts, *later_timestamps))
    latest_first = Window.partitionBy("trg_num").orderBy(desc("effective_from"))
    current_state = first(struct("is_deleted", "trig")).over(latest_first)
    status = (
        when(is_open(), "unchanged")
        .when(expr("today.is_deleted = 1"), "withdrawn")
        .when(expr("today.trig = 0"), "cleared")
        .otherwise("restated")
    )
    versions = report_history.withColumn("today", current_state)
    return (
        as_of(
            versions.withColumn(RUN_TS_COLUMN, explode(timestamp_array(runs.times))),
            col(RUN_TS_COLUMN),
        )
        .filter("trig = 1")
        .select(
            *runs.told_by,
            *("trg_num", "inn", "dates", "curator", "trg_wasvalue", "trg_nowvalue"),
            expr("effective_from AS known_since"),
            status.alias("status"),
        )
    )


def summarize_restatements(report_history: DataFrame) -> DataFrame:
    """Count the report rows added, restated, withdrawn and reinstated per run and indicator."""
    values_changed = (
        "trg_wasvalue != previous.trg_wasvalue OR trg_nowvalue != previous.trg_nowvalue"
    )
    count_conditions = {
        "added": "step = 'new'",
        "restated": "step = 'changed'",
        "withdrawn": "step = 'gone'",
        "returned": "step = 'returned'",
        "raised": "step = 'changed' AND trig > previous.trig",
        "cleared": "step = 'changed' AND trig < previous.trig",
        "figures_changed": f"step = 'changed' AND ({values_changed})",
    }
    return (
        with_previous_version(
            report_history, "trg_num", ["trig", "trg_wasvalue", "trg_nowvalue"]
        )
        .groupBy(expr("effective_from AS run_ts"), "trg_name")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def find_flipped_flags(flags: DataFrame, amendments: Mapping[str, Rules]) -> DataFrame:
    """Return one row per report row and ``amendment`` that would flip its flag to ``new_trig``."""
    for name, rules in amendments.items():
        flags = flags.withColumn("threshold", threshold(rules))
        flags = flags.withColumn(name, trigger_flag(rules))
    report_columns = ["trg_num", "dates", "trg_wasvalue", "trg_nowvalue", "otn_ch"]
    flags_by_amendment = map_from_arrays(lit(list(amendments)), array(*amendments))
    return (
        flags.select(
            *report_columns,
            "trig",
            explode(flags_by_amendment).alias("amendment", "new_trig"),
        )
        .filter("new_trig != trig")
        .select(*report_columns, "amendment", "trig", "new_trig")
    )


def find_rows_altered_by_fixes(
    corrected: CorrectedSource, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the report's client rows that exist only before or only after the manual fixes.

    A firm's rows depend only on its own counts, so the comparison is limited to firms with a fix.
    """
    supervision = Supervision(corrected.source, rules)
    firm_names = supervision.client_serving_names()
    corrected_firms = corrected.fixes_of(CLIENT_COUNTS).select("inn").distinct()

    def build_client_report(source: Source) -> DataFrame:
        counts = source.rows(CLIENT_COUNTS).join(
            allow_skew_split(corrected_firms), "inn", "left_semi"
        )
        totals = client_totals(
            with_single_run(select_monitored_client_counts(allow_skew_split(counts)))
        )
        indicator_values = indicator_clients(totals, firm_names)
        flags = supervision.monthly_flags(materialize(indicator_values, "clients"))
        return flags.select(
            "trg_num", "dates", "trg_wasvalue", "trg_nowvalue", "otn_ch", "trig"
        )

    builders = partial(build_client_report, corrected.source), partial(
        build_client_report, corrected
    )
    return symmetric_difference(*run_in_parallel(corrected.spark, *builders))
