"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ka", "lo", "min", "te", "ru", "sa", "vel", "o"], repeat=4
    )
]
# Column names that the operators also use internally.
COLLIDING_COLUMNS = [
    "doc",
    "document",
    "found",
    "count",
    "size",
    "start",
    "position",
    "spans",
    "lines",
    "kept",
    "ids",
    "_route",
]
EDGE_CASE_TEXTS = [
    " ",
    "\n\n",
    "  two  blanks \t tab\r\nline \n",
    "It's WE'LL 'S <|endoftext|>x <|ENDOFTEXT|> <s> </s> </w> end</w>",
    "é ́a İstanbul ΟΔΟΣ ǅ ﬁ ß Å ２３ 1234 ½",
    "no\xa0 break  em　　 wide\x85 next▁ sign ▁x\x1c file",
    "日本語の文章です。\n改行 😀👩‍👩‍👧 𝒜",
    "\x00 nul \x00\x00",
    "a" * 301,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random text. Texts from different seeds share no phrases."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def make_documents_df(
    spark: SparkSession, records: Iterable[Document], **extra_columns: list
) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame, with extra string columns passed as keyword arguments."""
    ids, texts = list(zip(*records, strict=True)) or [(), ()]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns))


def make_edge_case_records() -> list[Document]:
    """Return records covering nulls, empty and very long texts, duplicate rows and IDs, and int64 boundary IDs."""
    duplicate_text = f"{generate_text(1, 40)}\n{generate_text(2, 40)}"
    return [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (None, duplicate_text),
        (None, generate_text(3, 70)),
        (None, None),
        (3, None),
        (4, ""),
        (5, generate_text(4, 60)),
        (5, generate_text(5, 60)),
        (-(2**63), "\n".join(generate_text(seed, 50) for seed in range(1_000, 2_200))),
        (2**63 - 1, generate_text(6, 55)),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]


def make_df_with_colliding_columns(
    spark: SparkSession, records: list[Document], **extra_columns: list
) -> DataFrame:
    return make_documents_df(
        spark,
        records,
        **{name: [name] * len(records) for name in COLLIDING_COLUMNS},
        **extra_columns,
    )


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sorted the way ``tests.results.rows`` sorts."""
    return sorted(records, key=lambda row: [(value is None, value) for value in row])
