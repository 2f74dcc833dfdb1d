"""License detection using an exact set-similarity join between text blocks and templates.

Tokens are word bigrams. Blocks are twice as long as the longest template and overlap by half, so
any template-length span fits entirely in one block. A block matches a template if it contains
enough of the template's tokens. Tokens are ordered by corpus frequency, and the prefix, length and
positional filters of Xiao et al. (2008) prune candidates without false negatives.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    inline,
    lit,
    size,
)

from firmwatch.llm.arrays import Ragged, make_struct_array
from firmwatch.llm.execution import map_batches, stored_steps, text_or_empty
from firmwatch.llm.license_templates import STANDARD_TEMPLATES, Template
from firmwatch.llm.words import ALPHANUMERIC, Words
from firmwatch.storage.scratch import materialize

MAX_TEMPLATE_WORDS = 200_000


def _lookup_indices(values: pa.Array | np.ndarray, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each value in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(values, vocabulary).fill_null(-1).to_numpy()


class TemplateTokens:
    """Maps template bigrams to token IDs. Other bigrams cannot contribute to an overlap."""

    def __init__(self, templates: Sequence[Template]) -> None:
        words = Words(
            pa.array([template.text for template in templates]),
            ALPHANUMERIC,
            lower=True,
        )
        if (
            not templates
            or words.counts.min() < 2
            or words.counts.sum() > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"templates need two words each, and {MAX_TEMPLATE_WORDS} at most"
            )
        encoded = words.spellings().dictionary_encode()
        self._words = encoded.dictionary
        word_ids = Ragged(
            encoded.indices.to_numpy().astype(np.int64), words.offsets
        ).rows()
        bigrams = [
            [first << 32 | second for first, second in pairwise(row)]
            for row in word_ids
        ]
        self._pairs = np.unique(np.concatenate(bigrams))
        self.sequences = [np.searchsorted(self._pairs, row).tolist() for row in bigrams]
        self.count = len(self._pairs)
        self.longest = int(words.counts.max())

    def find(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words`` and template bigram ``hits`` (``position``, ``token``)."""
        words = Words(texts, ALPHANUMERIC, lower=True)
        word_ids = _lookup_indices(words.spellings(), self._words).astype(np.int64)
        next_word_ids = np.roll(word_ids, -1)
        next_word_ids[words.offsets[1:][words.counts > 0] - 1] = -1
        tokens = _lookup_indices(word_ids << 32 | next_word_ids, pa.array(self._pairs))
        hits = Ragged(np.arange(len(tokens)), words.offsets).filter(tokens >= 0)
        hit_structs = make_struct_array(
            position=hits.values - words.offsets[hits.owners], token=tokens[hits.values]
        )
        offsets = pa.array(hits.offsets, pa.int32())
        return make_struct_array(
            n_words=words.counts, hits=pa.ListArray.from_arrays(offsets, hit_structs)
        )


def _rank_tokens_by_frequency(hits: DataFrame, token_count: int) -> list[int]:
    """Return each token's rank, rarest first. Collects at most ``MAX_TEMPLATE_WORDS`` rows."""
    frequencies = np.zeros(token_count, np.int64)
    for token, frequency in hits.groupBy("token").count().collect():
        frequencies[token] = frequency
    return frequencies.argsort(kind="stable").argsort().tolist()


def _build_blocks(hits: DataFrame, ranks: list[int], stride: int) -> DataFrame:
    """Group hits into overlapping blocks, each with sorted ``ranks`` and a position-to-rank map."""
    rank_table = hits.sparkSession.createDataFrame(
        pa.table({"token": range(len(ranks)), "rank": ranks})
    )
    block_id = expr(f"position DIV {stride}")
    return (
        hits.join(broadcast(rank_table), "token")
        .withColumn(
            "block", explode(F.sequence(greatest(block_id - 1, lit(0)), block_id))
        )
        .groupBy("serial", "block")
        .agg(expr("map_from_entries(collect_list(struct(position, rank))) AS rank_at"))
        .withColumn("ranks", expr("array_sort(array_distinct(map_values(rank_at)))"))
    )


def _build_template_tables(
    spark: SparkSession,
    templates: Sequence[Template],
    rank_sequences: list[list[int]],
    percent: int,
) -> tuple[DataFrame, DataFrame]:
    """Build the template metadata table and an inverted index of template prefixes.

    A block containing ``needed`` of a template's tokens misses at most ``size - needed``, so it
    must contain one of the ``size - needed + 1`` rarest.
    """
    metadata, index = [], []
    for template_id, (template, sequence) in enumerate(zip(templates, rank_sequences)):
        tokens = sorted(set(sequence))
        min_overlap = -(-len(tokens) * percent // 100)
        attributes = {
            "label": template.label,
            "base": template.base,
            "wording": sequence,
        }
        metadata.append({"template": template_id, "tokens": tokens, **attributes})
        for rank in tokens[: len(tokens) - min_overlap + 1]:
            index.append({"rank": rank, "template": template_id, "needed": min_overlap})
    return tuple(
        spark.createDataFrame(pa.Table.from_pylist(rows)) for rows in (metadata, index)
    )


def _match_templates(
    blocks: DataFrame, metadata: DataFrame, index: DataFrame, stride: int
) -> DataFrame:
    """Return block-template matches with ``containment`` and exact match positions (``places``).

    A pair may appear once per shared prefix token.
    """
    length_filter = expr("size(ranks) >= needed")
    positional_filter = expr("size(ranks) - rarer >= needed")
    positions_sql = f"""filter(map_keys(rank_at), start -> base AND start DIV {stride} = block
        AND transform(wording, (token, offset) -> rank_at[start + offset]) = wording)"""
    return (
        blocks.selectExpr("*", "posexplode(ranks) AS (rarer, rank)")
        .join(broadcast(index), "rank")
        .filter(length_filter & positional_filter)
        .join(broadcast(metadata), "template")
        .withColumn("overlap", size(array_intersect("ranks", "tokens")))
        .filter("overlap >= needed")
        .selectExpr(
            "serial",
            "template",
            "label",
            "overlap / size(tokens) AS containment",
            f"{positions_sql} AS places",
        )
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    def concat_distinct(label_sql: str) -> str:
        return f"array_join(array_sort(collect_set({label_sql})), ',')"

    return (
        matches.select("*", explode_outer("places").alias("place"))
        .groupBy("serial", "template", "label", "place")
        .agg(F.max("containment").alias("containment"))
        .groupBy("serial")
        .agg(
            count("place").alias("n_base"),
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
            expr(concat_distinct("IF(place IS NULL, NULL, label)")).alias(
                "base_labels"
            ),
            expr(concat_distinct("label")).alias("labels"),
            F.max("containment").alias("score"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    percent: int = 80,
) -> DataFrame:
    """Return, per row, the ``labels`` of templates at least ``percent`` contained in some block.

    ``score`` is the highest containment among the matches, or 0. Exact matches of base templates
    are reported in ``n_base``, ``first_word``, ``last_word`` (null if there are none) and
    ``base_labels``. ``n_words`` is the total word count. Words are runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lowercased. Null text is treated as empty. Each row gets its
    own result, even if its ``doc_id`` is null or duplicated. Other columns are ignored, and the
    text is never shuffled.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    spark = docs.sparkSession
    tokens = TemplateTokens(templates)
    schema = "n_words long, hits array<struct<position long, token int>>"
    with stored_steps(spark):
        tokenized = docs.select(
            "doc_id", map_batches(tokens.find, schema, text_or_empty()).alias("found")
        )
        with_row_ids = tokenized.selectExpr(
            "doc_id", "found.*", "monotonically_increasing_id() AS serial"
        )
        scanned = materialize(with_row_ids, "scanned", outlive_scope=True)
    hits = scanned.select("serial", inline("hits"))
    ranks = _rank_tokens_by_frequency(hits, tokens.count)
    rank_sequences = [
        [ranks[token] for token in sequence] for sequence in tokens.sequences
    ]
    metadata, index = _build_template_tables(spark, templates, rank_sequences, percent)
    matches = _match_templates(
        _build_blocks(hits, ranks, tokens.longest), metadata, index, tokens.longest
    )
    return (
        scanned.join(_aggregate_matches(matches), "serial", "left")
        .drop("serial", "hits")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )
