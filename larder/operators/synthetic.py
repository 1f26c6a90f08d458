"""Deterministic synthetic test data. The same seed and size give the same rows on any cluster."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import draws
from larder.functions.numbers import integer_divide, round_half_even
from larder.functions.text import capitalize
from larder.schema import MACROS, get_nutrient_name

# Generator inputs: each diet's mean grams of protein, carbs and fat, the cuisines and dishes to
# sample from, and the extraction timestamp shared by all rows.
DIET_MEANS = {
    "paleo": (70, 60, 55),
    "vegan": (35, 120, 40),
    "keto": (90, 20, 110),
    "mediterranean": (60, 80, 50),
    "dash": (55, 95, 35),
}
CUISINES = (
    "american",
    "mexican",
    "italian",
    "french",
    "chinese",
    "indian",
    "mediterranean",
    "south east asian",
    "british",
    "japanese",
)
DISHES = (
    "Bowl",
    "Stew",
    "Salad",
    "Roast",
    "Soup",
    "Pie",
    "Skillet",
    "Wrap",
    "Curry",
    "Bake",
    "Stir Fry",
    "Hash",
    "Casserole",
    "Tacos",
    "Fritters",
)
EXTRACTION_DAY = "10/16/2022"
EXTRACTION_TIME = "17:20:09"

DEFAULT_SEED = 42
MIN_ROWS_PER_DIET = 180
NULLS_PER_MACRO = 12
_MIN_GRAMS = 0.1
_ROWS_PER_PARTITION = 2_000_000


def generate_recipes(
    spark: SparkSession,
    rows_per_diet: int = MIN_ROWS_PER_DIET,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate recipes with macros normally distributed around diet means, plus a few nulls each."""
    if rows_per_diet < 1:
        raise ValueError("rows_per_diet must be at least 1")
    num_rows = rows_per_diet * len(DIET_MEANS)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_PARTITION
    )
    ids = spark.range(0, num_rows, numPartitions=num_partitions).toDF("sample_id")
    diet_index = integer_divide("sample_id", rows_per_diet).cast("int")
    diet = F.lit(list(DIET_MEANS))[diet_index]

    def sample_grams(macro: str) -> Column:
        mean = F.lit([means[MACROS.index(macro)] for means in DIET_MEANS.values()])[
            diet_index
        ]
        sample = mean * (1 + draws.random_normal(seed, macro, "sample_id") / 2)
        return round_half_even(F.greatest(sample, F.lit(_MIN_GRAMS)), 2)

    dish = draws.choice(seed, "dish", "sample_id", DISHES)
    name_suffix = draws.random_integer(seed, "number", "sample_id", 1, 998)
    recipes = ids.select(
        "sample_id",
        diet.alias("diet_type"),
        F.concat_ws(" ", capitalize(diet), dish, name_suffix).alias("recipe_name"),
        draws.choice(seed, "cuisine", "sample_id", CUISINES).alias("cuisine_type"),
        *(sample_grams(macro).alias(macro) for macro in MACROS),
        F.lit(EXTRACTION_DAY).alias("extraction_day"),
        F.lit(EXTRACTION_TIME).alias("extraction_time"),
    )
    return inject_nulls(recipes, "sample_id", seed=seed).select(*recipes.columns)


def inject_nulls(
    df: DataFrame,
    id_column: str = "record_id",
    columns: Sequence[str] = MACROS,
    count: int = NULLS_PER_MACRO,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set ``count`` random values in each column to null, independently, and add flag columns.

    The IDs with the lowest random values are selected, so sampling only scans the ID column.
    """
    samples = (
        df.select(F.lit(column).alias("column"), id_column)
        .orderBy(draws.uniform(seed, f"blank {column}", id_column), id_column)
        .limit(count)
        for column in columns
    )
    sampled_rows = functools.reduce(DataFrame.union, samples).collect()
    is_sampled = {
        column: F.col(id_column).isin(
            [row[id_column] for row in sampled_rows if row.column == column]
        )
        for column in columns
    }
    nulled_cols = {
        column: F.when(~is_sampled[column], F.col(column)) for column in columns
    }
    flag_cols = {
        f"{get_nutrient_name(column)}_blanked": is_sampled[column] for column in columns
    }
    return df.withColumns(nulled_cols | flag_cols)
