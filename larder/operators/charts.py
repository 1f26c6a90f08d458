"""Build chart datasets. Rendering is left to downstream tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import draws
from larder.operators.aggregates import explode_macros
from larder.operators.insights import recipe_counts
from larder.operators.ordering import top_per_group
from larder.operators.parsing import filter_without_pushdown
from larder.operators.summary import Summary
from larder.schema import MACROS


def macro_series(means: DataFrame, key: str = "diet_type") -> DataFrame:
    """Unpivot macro means for bar, heatmap and radar charts; ``stack_top`` is for stacked bars."""

    def build_bar_columns(macro: str) -> dict[str, Column]:
        stacked_macros = MACROS[: MACROS.index(macro) + 1]
        return {
            "grams": F.col(f"avg_{macro}"),
            "stack_top": sum(F.zeroifnull(f"avg_{name}") for name in stacked_macros),
        }

    return means.select(key, explode_macros(build_bar_columns))


def top_protein_points(top_recipes: DataFrame) -> DataFrame:
    """Return protein vs. cuisine points for the top recipes, with one series per diet."""
    return _select_chart_points(
        top_recipes,
        "top_protein",
        F.col("cuisine_type"),
        F.lit(None),
        F.col("protein_g"),
    )


def protein_fat_points(trimmed_df: DataFrame) -> DataFrame:
    """Return a fat vs. protein point for each recipe, with one series per diet."""
    labelled_df = filter_without_pushdown(trimmed_df, F.col("diet_type").isNotNull())
    return _select_chart_points(
        labelled_df, "protein_vs_fat", F.lit(None), F.col("protein_g"), F.col("fat_g")
    )


def _select_chart_points(
    df: DataFrame, chart: str, x_label: Column, x: Column, y: Column
) -> DataFrame:
    return df.select(
        F.lit(chart).alias("chart"),
        "record_id",
        F.col("diet_type").alias("series"),
        x_label.cast("string").alias("x_label"),
        x.cast("double").alias("x_value"),
        y.alias("y_value"),
    )


def scatter_density(trimmed_df: DataFrame, bin_width_grams: int = 10) -> DataFrame:
    """Bin protein and fat into a 2D histogram per diet, which can be plotted at any data size."""

    def floor_to_bin(macro: str) -> Column:
        return F.try_multiply(
            F.floor(F.col(macro) / bin_width_grams), F.lit(bin_width_grams)
        )

    bin_counts = (
        filter_without_pushdown(trimmed_df, F.col("diet_type").isNotNull())
        .groupBy(
            "diet_type",
            floor_to_bin("protein_g").alias("protein_from"),
            floor_to_bin("fat_g").alias("fat_from"),
        )
        .agg(F.count("*").alias("recipe_count"))
    )
    histogram = (
        Summary.fetch(bin_counts)
        .with_totals(["diet_type"], _diet=F.sum("recipe_count"))
        .frame
    )
    return histogram.withColumn(
        "diet_share", F.col("recipe_count") / F.col("_diet")
    ).drop("_diet")


def scatter_sample(
    trimmed_df: DataFrame, rows_per_diet: int = 500, seed: int = 42
) -> DataFrame:
    """Return a reproducible uniform sample stratified by diet, with each row's sampling ``weight``.

    Selects the rows with the smallest random values. Only rows below a conservative threshold are
    sorted; the probability that too few rows pass it is below 1e-80.
    """
    diet_counts = Summary.fetch(recipe_counts(trimmed_df, "diet_type"))
    points = trimmed_df.select("record_id", "diet_type", "protein_g", "fat_g")
    randomized_df = diet_counts.join_to(points, ["diet_type"], "left")
    randomized_df = randomized_df.withColumn(
        "_draw", draws.uniform(seed, "scatter", "record_id")
    )
    candidates = filter_without_pushdown(
        randomized_df, F.col("_draw") * F.col("recipe_count") <= 2 * rows_per_diet + 400
    )
    sample_df = top_per_group(
        candidates, ["diet_type"], ["_draw", "record_id"], rows_per_diet
    )
    weight = F.greatest(F.col("recipe_count") / rows_per_diet, F.lit(1.0))
    return sample_df.select(*points.columns, weight.alias("weight"))
