"""Exact deduplication of long passages across a corpus, using a sparse suffix array.

Spark sorts the suffixes at minimiser positions, then tasks compare adjacent suffixes and extend
matches in both directions (``sparse_suffixes``). Text is shuffled only for anchors whose seed occurs
more than once, and only for the words their windows span. A long match is the union of its windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    transform,
    unhex,
    when,
)

from firmwatch.llm.execution import (
    document_key,
    map_batches,
    stored_steps,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from firmwatch.llm.sparse_suffixes import ANCHORS_TYPE, SparseSuffixes
from firmwatch.operators.skew import allow_skew_split
from firmwatch.storage.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _build_suffixes(texts: DataFrame, anchors: DataFrame, min_words: int) -> DataFrame:
    """Return anchors that share a seed, each with its ``suffix`` and preceding words."""
    seeded = anchors.filter("seed IS NOT NULL")
    shared_seeds = (
        seeded.groupBy("seed").agg(count("*").alias("holders")).filter("holders > 1")
    )
    anchors_by_doc = (
        seeded.join(allow_skew_split(shared_seeds), "seed")
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_set(struct(start, windows, lead, seed, holders))) anchors"
            )
        )
    )

    def enrich_anchors(words: Column) -> Column:
        def add_context(anchor: Column) -> Column:
            start, lead = anchor["start"] + 1, anchor["lead"]
            before = F.slice(words, start, lead)
            suffix = F.slice(
                words, start + lead, anchor["windows"] + min_words - 1 - lead
            )
            # The trailing space keeps suffixes with the same leading words adjacent in byte order.
            return anchor.withField("before", concat_ws(" ", before)).withField(
                "suffix", concat_ws(" ", suffix, lit(""))
            )

        return transform("anchors", add_context)

    # The outer transform binds the word array, so each text is split once instead of per anchor.
    wrapped_words = array(regexp_extract_all("text", lit(_WORD_PATTERN), 0))
    with_anchors = texts.join(allow_skew_split(anchors_by_doc), "key")
    return with_anchors.select(
        "key", inline(transform(wrapped_words, enrich_anchors)[0])
    )


def _first_occurrences_by_sorting(
    suffixes: DataFrame, index: SparseSuffixes
) -> DataFrame:
    output_schema = suffixes.selectExpr("key", "start", "0L AS firsts").schema
    sorted_df = (
        suffixes.drop("holders")
        .repartition("seed")
        .sortWithinPartitions("seed", "suffix")
    )
    return sorted_df.mapInArrow(index.first_windows, output_schema)


def _first_occurrences_by_grouping(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Find first occurrences for skewed seeds, using two aggregations with map-side combine."""
    window_text = expr(f"concat_ws(' ', slice(words, window + 1, {min_words}))")
    passages = suffixes.groupBy(
        expr("trim(concat_ws(' ', before, suffix)) AS passage")
    ).agg(expr("min(struct(key, start, windows)) AS first"))
    return (
        passages.selectExpr("first.*", "split(passage, ' ') AS words")
        .selectExpr("*", "explode(sequence(0, windows - 1)) AS window")
        .groupBy(unhex(sha2(window_text, 256)))
        .agg(expr("min(struct(key, start, window)) AS first"))
        .selectExpr("first.key", "first.start", "shiftleft(1L, first.window) AS firsts")
    )


def _build_repeat_masks(
    candidates: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Collect each document's anchors with bitmasks of windows that are not first occurrences."""
    masks = candidates.selectExpr(
        "key", "start", "shiftleft(1L, windows) - 1 AS served"
    )
    return (
        masks.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("key", "start")
        .agg(expr("bit_or(served) & ~coalesce(bit_or(firsts), 0) AS mask"))
        .filter("mask != 0")
        .groupBy("key")
        .agg(expr("collect_list(struct(start, mask)) AS repeats"))
    )


def _find_repeats(docs: DataFrame, index: SparseSuffixes, crowd: int) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    with stored_steps(docs.sparkSession):
        anchors_col = map_batches(index.anchors, ANCHORS_TYPE, col("text"))
        anchors = materialize(texts.select("key", inline(anchors_col)), "anchors")
        suffixes = materialize(
            _build_suffixes(texts, anchors, index.min_words), "suffixes"
        )
        is_skewed = col("holders") > crowd
        first_occurrences = _first_occurrences_by_sorting(
            suffixes.filter(~is_skewed), index
        ).union(
            _first_occurrences_by_grouping(suffixes.filter(is_skewed), index.min_words)
        )
        columns = "key", "start", "windows"
        candidates = (
            anchors.filter("seed IS NULL")
            .select(*columns)
            .union(suffixes.select(*columns))
        )
        return materialize(
            _build_repeat_masks(candidates, first_occurrences),
            "repeats",
            outlive_scope=True,
        )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, crowd: int = 256
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also occurs earlier.

    Adds or replaces ``removed_spans`` (``first_word``, ``n_words``) and ``n_removed_words``. Words
    are split on ASCII whitespace and compared exactly. An occurrence is earlier if it starts earlier
    in the same text or has a smaller ``doc_id``; null ids sort last, and a text hash breaks ties.
    Rows with the same id and text count as one document and get the same result. All rows are
    preserved, and text that is null, short or has no repeats is left byte-for-byte unchanged.

    ``crowd`` is the skew threshold: a seed with more anchors than this is distributed across all
    tasks. It does not affect the result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    index = SparseSuffixes(min_words)
    joined = wrap_row(docs, key=document_key()).join(
        _find_repeats(docs, index, crowd), "key", "left"
    )
    has_repeats = col("repeats").isNotNull()
    deduplicated = map_batches(
        index.cut,
        "text string, spans array<struct<first_word long, n_words long>>",
        when(has_repeats, col("row.text")).otherwise(""),
        col("repeats.start"),
        col("repeats.mask"),
    )
    text = when(has_repeats, col("cut.text")).otherwise(col("row.text"))
    result = joined.withColumn("cut", deduplicated).select(
        col("row").withField("text", text).alias("row"),
        col("cut.spans").alias("removed_spans"),
        expr(
            "aggregate(cut.spans.n_words, 0L, (sum, n) -> sum + n) AS n_removed_words"
        ),
    )
    return unwrap_row(result, "removed_spans", "n_removed_words")
