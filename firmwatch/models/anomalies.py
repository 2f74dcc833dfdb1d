"""Detect forms with an anomalous line composition, where a stable total can mask misreporting.

A form's *composition* is each detail line's share of the sum of absolute values. It is compared
with two baselines using Hellinger distance:

* the average composition of the firm's other forms;
* the average shares of the same lines on peer forms, those of the same order of magnitude.

Absolute values discard signs, so each negative line adds a separate score term, which is larger the
more rarely that line is negative among peers. All baselines are averages joined back to the rows,
which avoids pairwise comparisons between forms.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, percentile_approx

from firmwatch.operators.membership import with_membership_flag
from firmwatch.operators.skew import prevent_broadcast, allow_skew_split
from firmwatch.session import small_task_settings
from firmwatch.storage.scratch import materialize

# Weight a firm's own baseline above the peer baseline, since firms differ for legitimate reasons.
_FIRM_WEIGHT = 0.8
# Negative lines with a joint probability of 1 in 10,000 add 1 to the score.
_SIGN_WEIGHT = 1 / 4

# A firm's line totals are bucketed for lookup into pages of this many consecutive line ids.
_LINES_PER_PAGE = 4096

_FORM_KEYS = ["id", "form_id"]
_DISTANCE_COLUMNS = ["firm_distance", "peer_distance"]


def _compute_line_shares(details: DataFrame) -> DataFrame:
    """Deduplicate by form and line, then compute each line's ``share`` of its form."""
    return (
        details.dropna(subset=_FORM_KEYS)
        .groupBy(*_FORM_KEYS, "line_id")
        .agg(
            expr("max(double(abs(value))) AS amount"),
            expr("any(value < 0) AS is_negative"),
        )
        .withColumn("size", F.sum("amount").over(Window.partitionBy(*_FORM_KEYS)))
        .withColumns(
            {"share": expr("amount / size"), "peers": expr("floor(log10(size))")}
        )
        .drop("amount", "size")
    )


def _hellinger(overlap: str) -> Column:
    return expr(f"IF({overlap} > 1, 0, sqrt(1 - {overlap}))")


def _with_firm_totals(line_shares: DataFrame) -> DataFrame:
    """Add ``firm_total``, the sum of shares per firm and line, and ``forms``, the firm's form count.

    Joining on page rather than line keeps a form's lines co-located, so they can be partially
    aggregated before the next shuffle.
    """
    paged = line_shares.withColumn("page", expr(f"line_id DIV {_LINES_PER_PAGE}"))
    totals = expr("map_from_entries(collect_list((line_id, total))) AS totals")
    # Each form's shares sum to 1, so a firm's shares sum to its form count.
    form_count = F.round(F.sum("shares").over(Window.partitionBy("id"))).alias("forms")
    page_totals = (
        paged.groupBy("id", "page", "line_id")
        .agg(expr("sum(share) AS total"))
        .groupBy("id", "page")
        .agg(totals, expr("sum(total) AS shares"))
        .select("id", "page", "totals", form_count)
    )
    return (
        paged.join(prevent_broadcast(allow_skew_split(page_totals)), ["id", "page"])
        .withColumn("firm_total", expr("totals[line_id]"))
        .drop("page", "totals")
    )


def _compute_distances(line_shares: DataFrame) -> DataFrame:
    """Return each form's distance from both baselines and the line most above its expected share.

    ``sign_surprise`` is the negative log10 probability of the form's negative lines.
    """
    peer_stats = line_shares.groupBy("peers", "line_id").agg(
        expr("avg(share) AS peer_share"), expr("avg(int(is_negative)) AS negative_rate")
    )
    leave_one_out_share = expr("try_divide(greatest(firm_total - share, 0), forms - 1)")
    # Firms use different lines, so normalize the peer shares to sum to 1 over this form's lines.
    peer_overlap = "sum(sqrt(share * peer_share)) / sqrt(sum(peer_share))"
    return (
        _with_firm_totals(line_shares)
        .join(materialize(peer_stats, "peer_shares"), ["peers", "line_id"])
        .withColumn("firm_share", leave_one_out_share)
        .groupBy(*_FORM_KEYS, "peers")
        .agg(
            expr("count(*) AS lines"),
            _hellinger("sum(sqrt(share * firm_share))").alias("firm_distance"),
            _hellinger(peer_overlap).alias("peer_distance"),
            expr("sum(IF(is_negative, -log10(negative_rate), 0)) AS sign_surprise"),
            expr(
                "max_by(line_id, (round(share - coalesce(firm_share, peer_share), 9), -line_id))"
                " AS swollen_line_id"
            ),
        )
    )


def _robust_scale(distance: str) -> Column:
    """Subtract the peer median from ``distance`` and divide by the peer interquartile range."""
    quartiles = coalesce(f"{distance}_quartiles", lit([0.0] * 3))
    return (col(distance) - quartiles[1]) / greatest(
        quartiles[2] - quartiles[0], lit(0.01)
    )


def anomaly_scores(
    own_funds: DataFrame, details: DataFrame, in_force: DataFrame
) -> DataFrame:
    """Return an anomaly ``score`` per firm and form in ``own_funds``, whether ``in_force`` or not.

    Scores near 0 are normal, and scores above 2 warrant review. A firm's only form has a null
    ``firm_distance`` and is scored against its peers alone. A form with no rows in ``details`` (the
    non-zero lines) gets the maximum distances and uses all forms as its peer group.
    """
    with small_task_settings(details.sparkSession):
        distances = materialize(
            _compute_distances(materialize(_compute_line_shares(details), "mixes")),
            "forms",
        )
    quartiles = distances.rollup("peers").agg(
        *(
            percentile_approx(distance, [0.25, 0.5, 0.75]).alias(
                f"{distance}_quartiles"
            )
            for distance in _DISTANCE_COLUMNS
        )
    )
    quartiles = materialize(
        quartiles.withColumnRenamed("peers", "of_peers"), "quartiles"
    )
    forms = (
        own_funds.dropna(subset=_FORM_KEYS)
        .groupBy(*_FORM_KEYS)
        .agg(expr("min(dates) AS dates"))
    )
    form_metrics = forms.join(distances, _FORM_KEYS, "left").fillna(
        0, ["lines", "sign_surprise"]
    )
    imputed_distances = {
        distance: expr(f"IF(lines = 0, 1, {distance})")
        for distance in _DISTANCE_COLUMNS
    }
    firm_score, peer_score = map(_robust_scale, _DISTANCE_COLUMNS)
    diagnostic_columns = "lines", *_DISTANCE_COLUMNS, "sign_surprise", "swollen_line_id"
    composition_score = coalesce(
        _FIRM_WEIGHT * firm_score + (1 - _FIRM_WEIGHT) * peer_score, peer_score
    )
    return (
        with_membership_flag(
            form_metrics.withColumns(imputed_distances),
            in_force,
            ["form_id"],
            "in_force",
        )
        .join(quartiles, expr("peers <=> of_peers"), "left")
        .withColumn("score", composition_score + _SIGN_WEIGHT * col("sign_surprise"))
        .select(*_FORM_KEYS, "dates", "in_force", *diagnostic_columns, "score")
    )
