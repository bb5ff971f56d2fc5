"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Extra columns added to every corpus to catch name collisions with the operators' own columns.
CONFLICTING_COLUMNS = (
    "key words n_words kept size copies node count row spans ids score held_out weight value "
    "odd.name"
).split()

# Synthetic edge-case inputs for the operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no\u00a0break\u2003here\x1c or\x85 here\x00",
    "ÉCOLE İstanbul straße 日本語 🛫🛬 e\u0301",
    "#1 $5 <b> a|b 100% *&*",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
    "12345 67.89 --",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ter an su ve ri ob den"
) -> str:
    """Generate random words of one to four syllables, twelve words per line."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def documents(
    texts: Iterable[str | None],
    first_id: int = 0,
    lang: str | None = "xx",
    source: str | None = "a",
) -> list[tuple]:
    return [
        (doc_id, text, lang, source)
        for doc_id, text in enumerate(texts, start=first_id)
    ]


def make_edge_case_documents() -> list[tuple]:
    """Build rows with edge-case and very long texts, nulls in each column, and duplicates.

    The duplicates are one exact duplicate row and one id shared by two different texts.
    """
    return [
        *documents([*EDGE_CASE_TEXTS, generate_text(9001, 60_000)], first_id=9000),
        (9100, generate_text(9100, 120), None, None),
        (None, generate_text(9101, 120), "xx", "a"),
        *[(9102, generate_text(9102, 120), "xx", "a")] * 2,
        (9103, generate_text(9103, 120), "xx", "a"),
        (9103, generate_text(9104, 130), "xx", "a"),
    ]


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )
