"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are first collapsed into one node. Buckets are neither capped
nor expanded into all pairs. Each member is compared with the bucket's minimum node (the pivot),
which connects a large cluster of near-duplicates with one comparison per member. If a bucket's
non-pivot members still span several components, an exact prefix filter finds the remaining edges
between components: first against the most central members, which resolves nearly all of them, and
then against the rest.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    least,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from firmwatch.llm.arrays import Ragged, make_struct_array
from firmwatch.llm.execution import (
    MEGABYTE,
    document_key,
    map_batches,
    stored_steps,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from firmwatch.llm.superminhash import MAX_SLOTS, compute_band_keys, compute_signatures
from firmwatch.llm.union_find import find_roots
from firmwatch.llm.words import SHINGLE_WORDS, shingle_sets
from firmwatch.operators.skew import allow_skew_split, skew_safe_join
from firmwatch.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. ``percent`` is the minimum Jaccard similarity of two shingle sets.

    With the default bands, LSH misses a pair at exactly 75% less than once in three million.
    """

    percent: int = 75
    shingle_words: int = SHINGLE_WORDS
    bands: int = 40
    band_size: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.bands * self.band_size <= MAX_SLOTS:
            raise ValueError(f"a signature has 1 to {MAX_SLOTS} slots")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count, shingle set digest and LSH bucket keys."""
        sets = shingle_sets(texts, self.shingle_words)
        return make_struct_array(
            n_shingles=sets.lengths,
            digest=pa.array(
                [blake2b(row, digest_size=16).digest() for row in sets.rows()]
            ),
            buckets=compute_band_keys(
                compute_signatures(sets, self.bands * self.band_size), self.bands
            ).to_lists(),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        """Return all distinct shingle hashes of each text."""
        hashes, offsets = shingle_sets(texts, self.shingle_words)
        return Ragged(hashes.view(np.int64), offsets).to_lists()


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its minimum document ``key``."""
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), first("buckets").alias("buckets"))
        .withColumn("node", monotonically_increasing_id())
    )


def _followers(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's minimum node, the ``pivot``, with every other member of the bucket."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = bounds.filter("pivot < last").drop("last")
    return members.join(allow_skew_split(pivots), "bucket").filter("node != pivot")


def _build_candidate_shingle_sets(
    texts: DataFrame,
    nodes: DataFrame,
    pivot_pairs: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Compute the full shingle sets of nodes that share a bucket with another node."""
    candidate_nodes = pivot_pairs.select(
        explode(array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node", "semi").select("key", "node")
    candidate_texts = texts.dropDuplicates(["key"]).join(candidate_keys, "key")
    shingles = map_batches(likeness.full_sets, "array<long>", col("text"))
    return candidate_texts.select("node", shingles.alias("shingles"))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the distinct (``node``, ``other``) pairs that meet the similarity threshold.

    ``other`` may be a hot key. It is joined last, when rows are large enough for skew detection.
    """
    joined = (
        pairs.distinct()
        .join(sets, "node")
        .join(sets.toDF("other", "other_shingles"), "other")
    )
    overlap = F.size(array_intersect("shingles", "other_shingles"))
    sizes = (F.size(name).cast("long") for name in ("shingles", "other_shingles"))
    return joined.filter(likeness.reached(overlap, *sizes)).select("node", "other")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _find_unresolved_members(pivot_pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members (``node``, ``root``) if they span several components."""
    members = _with_roots(pivot_pairs, roots)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    return (
        members.join(allow_skew_split(mixed_buckets), "bucket", "semi")
        .select("node", "root")
        .distinct()
    )


def _build_prefixes(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each set's prefix shingles for matching across components.

    Shingles are ordered by ascending frequency, with those confined to one component first.
    ``left`` counts the shingles from the current one onward. It bounds the overlap of two sets
    for which this is the first shared shingle.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings = sets.select("node", "root", size, explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"), expr("min(root) < max(root) AS mixed"))
        .filter("mixed")
    )
    by_frequency_desc = sort_array(
        collect_list(struct("holders", "shingle")), asc=False
    )
    return (
        postings.join(allow_skew_split(shared_shingles), "shingle")
        .groupBy("node", "size")
        .agg(by_frequency_desc["shingle"].alias("shingles"))
        .selectExpr("node", "size", "posexplode(shingles) AS (commoner, shingle)")
        .selectExpr("node", "size", "shingle", "commoner + 1L AS left")
        .filter(likeness.reached(col("left"), col("size"), col("left")))
    )


def _build_prefix_index(prefixes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Index the shorter prefixes used to look up the smaller set of a pair (``other``)."""
    index_prefixes = prefixes.filter(
        likeness.reached(col("left"), col("size"), col("size"))
    )
    aliased_cols = (f"{name} AS other_{name}" for name in ("root", "size", "left"))
    return index_prefixes.selectExpr("shingle", "node AS other", *aliased_cols)


def _positional_filter(likeness: SimilarityConfig) -> Column:
    """Build the positional filter for a prefix and an index entry from different components."""
    max_overlap = least("left", "other_left")
    sizes = (col("size"), col("other_size"))
    return expr("root != other_root AND other_size <= size") & likeness.reached(
        max_overlap, *sizes
    )


def _pairs_with_centres(prefixes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each set with the most central set per prefix shingle, if their components differ."""
    centre = expr("max(struct(other_left / other_size, other, other_root)) AS centre")
    centres = _build_prefix_index(prefixes, likeness).groupBy("shingle").agg(centre)
    candidates = prefixes.join(allow_skew_split(centres), "shingle").filter(
        "root != centre.other_root"
    )
    return candidates.select("node", "centre.other")


def _pairs_across_groups(prefixes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and positional filters.

    Each set is first checked against the best-case bounds of every other component, and is joined
    to a component's members only if it passes.
    """

    def join_and_filter(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return left.join(right, join_keys).filter(_positional_filter(likeness))

    index = _build_prefix_index(prefixes, likeness)
    component_bounds = index.groupBy("shingle", "other_root").agg(
        F.min("other_size").alias("other_size"), F.max("other_left").alias("other_left")
    )
    candidates = skew_safe_join(
        prefixes, component_bounds, ["shingle"], join_and_filter
    ).drop("other_size", "other_left")
    candidates = materialize(candidates, "hopeful")
    return skew_safe_join(
        index, candidates, ["shingle", "other_root"], join_and_filter
    ).select("node", "other")


def _compute_component_roots(
    texts: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    pivot_pairs = materialize(_followers(nodes), "followers")
    sets = materialize(
        _build_candidate_shingle_sets(texts, nodes, pivot_pairs, likeness), "sets"
    )
    roots = find_roots(
        _verify_pairs(pivot_pairs.selectExpr("node", "pivot AS other"), sets, likeness)
    )

    unresolved = materialize(
        sets.join(_find_unresolved_members(pivot_pairs, roots), "node"), "undecided"
    )
    prefixes = materialize(_build_prefixes(unresolved, likeness), "prefixes")
    for generate_pairs in (_pairs_with_centres, _pairs_across_groups):
        pairs = generate_pairs(_with_roots(prefixes, roots), likeness)
        roots = find_roots(
            roots.union(_verify_pairs(pairs, unresolved.drop("root"), likeness))
        )
    return roots


def _assign_representatives(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``keeper`` (its component's minimum key)."""
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = map_batches(likeness.sketch, schema, col("text"), size=2 * MEGABYTE)
    with stored_steps(docs.sparkSession):
        sketched = texts.select("key", sketch.alias("sketch")).select("key", "sketch.*")
        sketches = materialize(sketched, "sketches")
        nodes = materialize(_deduplicate_sets(sketches), "nodes")
        nodes_with_roots = _with_roots(
            nodes, _compute_component_roots(texts, nodes, likeness)
        )
        min_keys = nodes_with_roots.groupBy("root").agg(F.min("key").alias("keeper"))
        representatives = nodes_with_roots.join(
            allow_skew_split(min_keys), "root"
        ).select("digest", "keeper")
        result = sketches.join(representatives, "digest", "left").selectExpr(
            "key", "n_shingles", "coalesce(keeper, key) AS keeper"
        )
        return materialize(result, "keepers", outlive_scope=True)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum ID in the document's connected component, and ``kept`` is true
    if that is the document's own ID. Null or blank texts match nothing. Each row is evaluated on
    its own text, even if its ID is duplicated, and null IDs sort last. Other columns are ignored.
    Matches are verified against the 64-bit hashes of all shingles.
    """
    return _assign_representatives(docs, likeness).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` component."""
    representative_keys = (
        _assign_representatives(docs, likeness)
        .filter("key = keeper")
        .select("key")
        .distinct()
    )
    unique_docs = wrap_row(docs, key=document_key()).dropDuplicates(["key"])
    return unwrap_row(unique_docs.join(representative_keys, "key", "semi"))
