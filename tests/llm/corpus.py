"""Small synthetic test corpora. Many of the texts are deliberately malformed."""

import random
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "th e in er an re on at ing tion é sch ü ñ да 語".split()

# The operators' intermediate and output column names, plus two edge-case names.
CLASHING_COLUMNS = """row key node root draw place partition shard slot rank serial length ids decoded score
    sketch n_tokens n_shingles cut repeats removed_spans offset found labels _tile a.b""".split()


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "  two  spaces  ",
    "▁marked▁ <s></s> <unk> <0x41> <|endoftext|> a<|endoftext|>  b",
    "nul\x00byte \x01 � \U0010fffd 😀 no\xa0break wide",
    "It's 1,234.56 \n\n next\n line \n",
    "a" * 3001,
    "b" + "a" * 3000 + " " * 1000 + "ab" * 700,
    " ".join(generate_words(0, 60_000)),
]

_EDGE_CASE_FRAGMENTS = [
    *"aaeint  ▁\n=.-'é語😀\x00",
    "the",
    "ing",
    "    ",
    "<s>",
    "<|endoftext|>",
    "\xa0",
]
edge_case_text_lists = strategies.lists(
    strategies.lists(strategies.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=70).map(
        "".join
    )
    | strategies.text(max_size=20),
    min_size=1,
    max_size=6,
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    rows = list(rows)
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    texts = pa.array([text for _, text in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts as rows, plus a null ID, a duplicate ID and a duplicate row."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "another text"),
        (4, "one"),
    ]


def ascii_words(text: str | None, *, lower: bool = False) -> list[bytes]:
    """Split the UTF-8 encoded text on ASCII whitespace."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def shingle_set(text: str | None) -> frozenset:
    """Return the distinct five-word shingles of the lowercased text."""
    words = ascii_words(text, lower=True)
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)
