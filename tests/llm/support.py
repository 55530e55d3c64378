"""Small synthetic corpora and pure-Python reference helpers for the operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables of three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu", "sa", "ri", "po"],
    "bb": ["sch", "ung", "ei", "ter", "ü", "be", "keit", "ne"],
    "cc": ["до", "ро", "га", "ни", "ве", "ст", "ка", "лю"],
}


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(partitions, "doc_id")


def prose(rng: random.Random, words: int, language: str = "aa") -> str:
    """Generate a text of ``words`` random words, each with one to four syllables."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def index_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or to a tuple if several columns are given."""
    rows = df.select("doc_id", *columns).collect()
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


# Texts that every operator must handle: null, blank, unusual whitespace and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\twords ",
    "no break here and\x1cthere\x85too",
    "ÉCOLE İstanbul ΟΔΟΣ straße 😀😀 漢字かな é ́x",
    "12345 !!! 67",
    "nul\x00byte <|endoftext|> it's",
]
