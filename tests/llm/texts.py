"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

SYLLABLES = "ka lo mi ne su ra ti vo pe du ße ñu ré жи".split()


def words(seed: object, num_words: int) -> list[str]:
    rng = Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_text(seed: object, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents, with ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        3, "doc_id"
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by ``doc_id``."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c",
    "one",
    " padded  with\tspace \n",
    "no break wide\x1cunit\x85next line",
    "nul\x00inside 😀 𝔘nicode é İß",
    "x" * 5_000,
]
