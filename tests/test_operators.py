"""Test the membership, patch, ranking and graph operators."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from firmwatch.operators.graphs import (
    connected_components,
    resolve_chains,
    build_edges_by_shared_value,
)
from firmwatch.operators.membership import (
    symmetric_difference,
    exclude_members,
    with_membership_flag,
)
from firmwatch.operators.patches import patch_snapshot
from firmwatch.operators.rankings import rank_by_count
from tests.helpers import bag


def make_int_df(spark, values):
    return spark.createDataFrame([*zip(values)], "v int")


@pytest.mark.parametrize(
    ("members", "kept"), [([1, None], []), ([], [1, 2, 2, None]), ([1, 1], [2, 2])]
)
def test_exclude_members_follows_sql_not_in_semantics(spark, members, kept):
    remaining_df = exclude_members(
        make_int_df(spark, [1, 2, 2, None]), "v", make_int_df(spark, members)
    )
    assert bag(remaining_df) == Counter(zip(kept))


def test_membership_flag_adds_no_rows_for_duplicate_or_null_members(spark):
    df = make_int_df(spark, [1, 2, None])
    members_df = make_int_df(spark, [1, 1, None])
    flagged_df = with_membership_flag(df, members_df, ["v"], "listed")
    assert bag(flagged_df) == Counter([(1, True), (2, False), (None, False)])


def test_symmetric_difference_ignores_duplicates_and_is_null_safe(spark):
    diff_df = symmetric_difference(
        make_int_df(spark, [1, 1, 2, None]), make_int_df(spark, [2, 2, 3, None])
    )
    assert bag(diff_df) == Counter([("before", 1), ("after", 3)])


def test_patch_applies_latest_update_and_deletes_take_precedence(spark):
    snapshot = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    fixes = [
        *((1, "x", "update", 1), (1, None, "update", 2)),
        *((2, None, "delete", 3), (2, "y", "update", 4)),
        *((3, "z", "insert", 5), (4, "z", "update", 6), (None, None, "delete", 7)),
    ]
    fixes = spark.createDataFrame(fixes, "k int, v string, kind string, n int")
    snapshot = spark.createDataFrame(snapshot, "k int, v string")
    patched_df = patch_snapshot(snapshot, fixes, ["k"], ["v"], ["n"])
    assert bag(patched_df) == Counter([(1, None), (1, None), (3, "d"), (None, "e")])
    assert bag(patch_snapshot(patched_df, fixes, ["k"], ["v"], ["n"])) == bag(
        patched_df
    )


def test_ties_get_same_rank(spark):
    df = spark.createDataFrame([(1, 9), (1, 9), (1, 4), (2, 0)], "k int, n int")
    assert bag(rank_by_count(df, ["k"], "n")) == {
        (1, 9, 1): 2,
        (1, 4, 3): 1,
        (2, 0, 1): 1,
    }


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    chain = Random(1).sample(range(200), 200)
    members = [
        (node, link) for link, pair in enumerate(pairwise(chain)) for node in pair
    ]
    members += [(node, -1) for node in range(1000, 1300)]
    members += [(2000, None), (2001, None), (None, 0), (None, -1)]
    edges_df = build_edges_by_shared_value(
        spark.createDataFrame(members, "id bigint, link int"), "id", "link"
    )
    assert edges_df.count() == 199 + 299
    assert bag(connected_components(edges_df)) == Counter(
        [(node, 0) for node in range(1, 200)]
        + [(node, 1000) for node in range(1001, 1300)]
    )


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(-1, -2), (-2, -3), (-3, -2)]
    resolved_df = resolve_chains(
        spark.createDataFrame(
            chain_edges + cyclic_edges, "node bigint, successor bigint"
        )
    )
    assert bag(resolved_df) == Counter(
        [(*edge, 70, 70 - edge[0]) for edge in chain_edges]
        + [(*edge, None, None) for edge in cyclic_edges]
    )
