"""Document fingerprints as bottom-k sketches (Broder, 1997; Beyer et al., 2007).

A sketch holds the ``k`` smallest hashes of a text's word shingles, in ascending order. A sketch
with fewer than ``k`` hashes contains the full set, so estimates from it are exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_size,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    lpad,
    row_number,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
)

from firmwatch.llm.arrays import Ragged, concat_ranges
from firmwatch.llm.execution import map_batches
from firmwatch.llm.words import SHINGLE_WORDS, shingle_sets

# Hashes are limited to 63 bits so that signed and unsigned sort orders agree.
_MAX_HASH = 2**63 - 1


def _size_ratio(subset: Column, superset: Column) -> Column:
    return when(size(superset) == 0, 1.0).otherwise(size(subset) / size(superset))


@dataclass(frozen=True)
class BottomK:
    """Column functions to build, merge and compare sketches. A null sketch yields null."""

    k: int = 128
    shingle_words: int = SHINGLE_WORDS

    def _sketch_batch(self, texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, self.shingle_words)
        hashes, offsets = sets.filter(concat_ranges(0, sets.lengths) < self.k)
        return Ragged((hashes >> 1).view(np.int64), offsets).to_lists()

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a full text. The sketch is empty if the text is null or blank.

        Words are split on ASCII whitespace, and A-Z is lowercased. Equal texts have equal sketches.
        """
        return map_batches(self._sketch_batch, "array<long>", coalesce(text, lit("")))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets.

        Merging the sketches of chunks that overlap by ``shingle_words - 1`` words yields the sketch
        of the full text.
        """
        return F.slice(sort_array(array_union(left, right)), 1, self.k)

    def merge_by(
        self, df: DataFrame, key_col: str, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches grouped by ``key_col``, including null keys. Null sketches are ignored.

        Each task emits at most ``k`` hashes per key, so a key may have any number of rows.
        """
        hashes = df.select(
            col(key_col).alias("key"), explode_outer(sketch_col).alias("hash")
        )
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("rank", rank).filter(col("rank") <= self.k)
        )
        return (
            bottom_k.groupBy("key")
            .agg(sort_array(collect_list("hash")))
            .toDF(key_col, sketch_col)
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, defined as 1 for two empty sets."""
        union = self.merge(left, right)
        return _size_ratio(array_intersect(array_intersect(left, right), union), union)

    def containment(self, query: Column, target: Column) -> Column:
        """Estimate the fraction of ``query`` contained in ``target``; 1 if ``query`` is empty.

        Only the hashes of ``query`` within the range covered by ``target`` are used. The result is
        null if there are none, which can happen when ``target`` is about ``k`` or more times larger.
        """
        upper_bound = coalesce(try_element_at(target, lit(self.k)), lit(_MAX_HASH))
        sample_size = array_position(
            sort_array(array_append(query, upper_bound)), upper_bound
        )
        sample_size -= (~array_contains(query, upper_bound)).cast("int")
        fraction = try_divide(array_size(array_intersect(query, target)), sample_size)
        return when((size(query) == 0) & target.isNotNull(), 1.0).otherwise(fraction)

    def distinct_count(self, sketch: Column) -> Column:
        """Return an unbiased estimate of the number of distinct shingles."""
        hash_coverage = try_element_at(sketch, lit(self.k)) / _MAX_HASH
        return coalesce((self.k - 1) / hash_coverage, array_size(sketch))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(docs: DataFrame, sketches: BottomK = BottomK()) -> DataFrame:
    """Add or replace the ``sketch`` and estimated ``n_shingles`` columns, computed from ``text``.

    Null text is treated as empty. All rows are kept, including duplicates, and no shuffle occurs.
    """
    sketched = docs.withColumn("sketch", sketches.sketch(col("text")))
    return sketched.withColumn("n_shingles", sketches.distinct_count(col("sketch")))


def compare_texts(
    docs: DataFrame, *other_cols: str, sketches: BottomK = BottomK()
) -> DataFrame:
    """Fingerprint ``text`` and each of ``other_cols``, and compare ``text`` with each of them.

    Adds the columns of ``fingerprint_documents`` and a hex ``fingerprint``. For each other column
    x, also adds or replaces ``x_sketch``, ``x_fingerprint``, ``near_x`` (Jaccard similarity) and
    ``within_x`` (the fraction of ``text`` contained in x).
    """
    text_sketch = col("sketch")
    sketched = fingerprint_documents(docs, sketches).withColumns(
        {f"{name}_sketch": sketches.sketch(col(name)) for name in other_cols}
    )
    output_cols = {"fingerprint": sketch_to_hex(text_sketch)}
    for name in other_cols:
        other_sketch = col(f"{name}_sketch")
        output_cols[f"{name}_fingerprint"] = sketch_to_hex(other_sketch)
        output_cols[f"near_{name}"] = sketches.resemblance(text_sketch, other_sketch)
        output_cols[f"within_{name}"] = sketches.containment(text_sketch, other_sketch)
    return sketched.withColumns(output_cols)
