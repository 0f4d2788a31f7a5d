"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.records import make_df

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tu vä wi xo yu ze".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "?!",
    "one",
    "Two  WORDS",
    "a\xa0b c\x85d e\x1cf \x00g",
    "İstanbul STRASSE Straße 😀 𝔘 漢字。",
    "same\nsame\n\n \n \nsame\r\nsame",
    "#1 $2 <3> a|b & 100% *",
    "x" * 5000,
]


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(count: int, seed: int) -> str:
    """Generate ``count`` synthetic words, as one sentence of up to twelve words per line."""
    words = generate_words(count, seed)
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, count, 12)
    )


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents, using each text's index as ``doc_id``."""
    return make_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def with_colliding_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))
