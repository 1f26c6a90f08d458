"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.workspace import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket claim cohort count digest draw end entity host kept length new node passes rank "
    "record root row row_key shard size slot spans surrogates text_key tokens"
).split()


def generate_text(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocabulary)) for _ in range(words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = _word(rng.randrange(3))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition HTML pages DataFrame with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "page_id bigint, url string, html string")
    return with_conflicting_columns(df.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def _word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )
