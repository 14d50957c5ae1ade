"""Helpers for building and inspecting small synthetic corpora."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from signalframe.sources.tables import create_small_table

# Column names that the operators also use, for testing name collisions.
CLASHING_COLUMNS = (
    "score class_id n_rows bucket partner size item_id seed position start length ids offset sequence_id spans matches "
    "toxic host path rule verdict address source target vector shard rank count"
).split()


def make_words(count: int, seed: int, consonants: str = "bdfgkmnprstvz") -> list[str]:
    """Generate random pseudo-words from a vocabulary large enough that different seeds share no phrases."""
    rng = Random(seed)
    return [
        "".join(rng.choice(consonants) + rng.choice("aeou") for _ in range(3))
        for _ in range(count)
    ]


def make_text(count: int, seed: int, consonants: str = "bdfgkmnprstvz") -> str:
    return " ".join(make_words(count, seed, consonants))


def replace_words(
    words: Sequence[str], positions: Iterable[int], prefix: str = "x"
) -> list[str]:
    """Return a copy of ``words`` with a placeholder word substituted at each index in ``positions``."""
    edited = list(words)
    for position in positions:
        edited[position] = f"{prefix}{position}"
    return edited


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_from_rows(spark, enumerate(texts))


def make_documents_from_rows(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_table(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("other") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int | None, Row]:
    return {row[key]: row for row in df.collect()}


def ids(df: DataFrame) -> list[int | None]:
    """Return all ``doc_id`` values in ascending order, nulls last."""
    return sorted(
        (row.doc_id for row in df.collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
