"""Which firms are likely to raise a trigger next month, by logistic regression.

The inputs describe a firm up to the month before: what it raised then, how close its changes
usually come to their thresholds, its cushion above the minimum, and whether an indicator is about
to be compared with zero because a month is missing.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, lag, lit

from firmwatch.functions.times import month_start
from firmwatch.rules import BELOW_MINIMUM
from firmwatch.storage.scratch import materialize

# Keeps a handful of cases from shifting all risks; it weighs as much as twenty uncertain ones.
_DRIFT_DAMPING = 5


def _aggregate_firm_months(flags: DataFrame) -> DataFrame:
    """One row per firm and month. ``strain`` is its largest change in units of the threshold."""
    return (
        flags.filter("inn IS NOT NULL")
        .withColumn("is_minimum", col("trg_name") == BELOW_MINIMUM.name)
        .selectExpr(
            "*",
            "IF(is_minimum, 0, least(try_divide(double(abs(otn_ch)), threshold), 2)) AS strain",
            "IF(is_minimum OR trg_nowvalue = 0, NULL, trg_name) AS next_base",
        )
        .groupBy("inn", month_start("dates").alias("month"))
        .agg(
            expr("max(trig) AS label"),
            expr("max(IF(is_minimum, trig, 0)) AS fell_short"),
            expr(
                "min(IF(is_minimum, greatest(least(double(otn_ch), 1), 0), 1)) AS cushion"
            ),
            expr("max(strain) AS strain"),
            expr("int(max(strain) >= 1) AS moved_far"),
            expr("count(DISTINCT next_base) AS bases"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    """The model's inputs, none of which looks at the row's own month or a later one."""
    by_month = Window.partitionBy("inn").orderBy("month")
    past = by_month.rowsBetween(Window.unboundedPreceding, -1)
    months_seen = count("*").over(past)

    def last(column: str) -> Column:
        return lag(column).over(by_month)

    def usual(column: str) -> Column:
        """The firm's average so far, drawn towards one half while it has few months."""
        return (F.sum(column).over(past) + 0.5) / (months_seen + 1)

    return {
        "last_moved_far": last("moved_far"),
        "last_fell_short": last("fell_short"),
        "last_cushion": last("cushion"),
        "last_strain": last("strain"),
        "last_bases": last("bases"),
        "lacks_a_base": (last("bases") < F.max("bases").over(past))
        | (last("bases") == 0),
        "usual_moved_far": usual("moved_far"),
        "usual_strain": usual("strain"),
    }


def _estimate_drift(scored: DataFrame) -> float:
    """The shift in log-odds that brings the risks of these cases in line with their labels."""
    risk = vector_to_array(col("probability"))[1]
    newton_step = F.sum(col("label") - risk) / (
        F.sum(risk * (1 - risk)) + _DRIFT_DAMPING
    )
    return scored.agg(newton_step).first()[0]


def predict_trigger_risks(flags: DataFrame, learn_before: date) -> DataFrame:
    """The ``risk`` and the true ``label`` of each firm and month from ``learn_before`` on.

    A case is a month in which a firm has report rows, as it had in the month before. The market's
    trigger rate drifts, so the model is levelled on the last month that it learns from.
    """
    inputs = _feature_columns()
    last_month = lag("month").over(Window.partitionBy("inn").orderBy("month"))
    cases = (
        _aggregate_firm_months(flags)
        .withColumns({**inputs, "last_month": last_month})
        .filter("month = add_months(last_month, 1)")
    )
    cases = materialize(cases.select("inn", "month", "label", *inputs), "cases")
    cases = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(
        cases
    )
    past = cases.filter(col("month") < learn_before)
    ahead = cases.filter(col("month") >= learn_before)

    seen, raised, latest = past.selectExpr(
        "count(*)", "count_if(label = 1)", "max(month)"
    ).first()
    if raised in (0, seen):
        # With one outcome only there is nothing to tell apart; this is the rule of succession.
        return ahead.select(
            "inn", "month", "label", lit((raised + 1) / (seen + 2)).alias("risk")
        )
    model = LogisticRegression(regParam=0.001).fit(past)
    drift = _estimate_drift(model.transform(past.filter(col("month") == latest)))
    log_odds = vector_to_array(col("rawPrediction"))[1] + drift
    risk = (1 / (1 + exp(-log_odds))).alias("risk")
    return model.transform(ahead).select("inn", "month", "label", risk)
