"""Firm-level register analysis: timelines, license coverage, entity resolution and succession."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit

from firmwatch.functions.times import START_OF_TIME, seconds_interval, timestamp
from firmwatch.operators.graphs import (
    connected_components,
    resolve_chains,
    build_edges_by_shared_value,
)
from firmwatch.operators.history import live, with_previous_version
from firmwatch.operators.intervals import (
    INTERVAL_COLUMNS,
    merge_intervals,
    compact_intervals,
)
from firmwatch.operators.skew import allow_skew_split, skew_safe_join
from firmwatch.operators.temporal import overlap_join, valid_time_join
from firmwatch.plans.registers import filter_valid_licenses
from firmwatch.rules import SUPERVISED_LICENSES
from firmwatch.storage.scratch import materialize


def _prepend_null_intervals(intervals: DataFrame) -> DataFrame:
    """Add an interval with null attributes covering the time before each tax number's first one."""
    padding = intervals.groupBy("inn").agg(
        timestamp(START_OF_TIME).alias("effective_from"),
        (F.min("effective_from") - seconds_interval(1)).alias("effective_to"),
    )
    padding = padding.filter("effective_from <= effective_to")
    return intervals.unionByName(padding, allowMissingColumns=True)


def build_firm_timeline(
    companies: DataFrame, curators: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return the maximal intervals over which a firm's name, curator and category are unchanged.

    Each input is compacted first, so every boundary is an actual change and the intersected
    intervals need no further merging. A tax number has at most one curator per load, but can have
    any number of firms and ratings.
    """
    company_intervals = merge_intervals(live(companies), ["id", "inn", "name"])
    curator_versions = curators.selectExpr(
        "inn",
        "IF(is_deleted = 0, curator, NULL) AS curator",
        "IF(is_deleted = 0, department, NULL) AS department",
        *INTERVAL_COLUMNS,
    )
    assignments = merge_intervals(
        _prepend_null_intervals(curator_versions), ["inn", "curator", "department"]
    )
    padded_ratings = materialize(_prepend_null_intervals(ratings), "ratings")
    categories = materialize(
        compact_intervals(padded_ratings, ["inn"], "category"), "spells"
    )
    categories = categories.withColumn("found", lit(True))
    timeline = overlap_join(
        company_intervals, assignments, ["inn"], ["curator", "department"], "left"
    )
    join_categories = partial(overlap_join, take=["category", "found"], how="left")
    timeline = materialize(timeline, "states")
    timeline = skew_safe_join(timeline, categories, ["inn"], join_categories, "found")
    return timeline.selectExpr(
        "id",
        "effective_from AS valid_from",
        "effective_to AS valid_to",
        *("inn", "name", "curator", "department", "category"),
    )


def compute_licensed_periods(licenses: DataFrame) -> DataFrame:
    """Return each firm's contiguous periods with any supervised license, and the gaps between."""
    valid_licenses = filter_valid_licenses(licenses, SUPERVISED_LICENSES)
    previous_end = lag("effective_to").over(
        Window.partitionBy("id").orderBy("effective_from")
    )
    periods = merge_intervals(valid_licenses, ["id"]).withColumns(
        {
            "covered_from": col("effective_from"),
            "covered_to": col("effective_to"),
            "lapse_seconds": (col("effective_from") - previous_end).cast("bigint") - 1,
        }
    )
    period_cols = ["covered_from", "covered_to", "lapse_seconds"]
    return (
        allow_skew_split(
            valid_time_join(
                valid_licenses,
                allow_skew_split(periods),
                ["id"],
                "effective_from",
                period_cols,
            )
        )
        .groupBy("id", *period_cols)
        .agg(expr("count(DISTINCT lic_id) AS licenses"))
        .select("id", "covered_from", "covered_to", "licenses", "lapse_seconds")
    )


def resolve_identity_groups(
    company_snapshots: DataFrame, license_snapshots: DataFrame
) -> DataFrame:
    """Group firm ids into connected components linked by shared tax numbers or licenses."""
    edges = build_edges_by_shared_value(company_snapshots, "id", "inn").unionByName(
        build_edges_by_shared_value(license_snapshots, "id", "lic_id")
    )
    components = connected_components(edges).selectExpr(
        "node AS id", "component AS group_id"
    )
    group_sizes = components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    ids = (
        company_snapshots.select("id")
        .union(license_snapshots.select("id"))
        .dropna()
        .distinct()
    )
    return (
        ids.join(components, "id", "left")
        .withColumn("group_id", coalesce("group_id", "id"))
        .join(allow_skew_split(group_sizes), "group_id", "left")
        .selectExpr("id", "group_id", "coalesce(group_size, 1) AS group_size")
    )


def resolve_succession_chains(licenses: DataFrame) -> DataFrame:
    """Return the direct and final successor of each firm that transferred a license."""
    successors = (
        with_previous_version(licenses, "lic_id", ["id"])
        .filter("id != previous.id")
        .groupBy(expr("previous.id AS node"), "effective_from")
        .agg(expr("min(id) AS receiver"))
        .groupBy("node")
        .agg(expr("max_by(receiver, effective_from) AS successor"))
    )
    return resolve_chains(successors).selectExpr(
        "node AS id",
        "successor AS successor_id",
        "final AS final_id",
        "int(hops) AS hops",
    )
