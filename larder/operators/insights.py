"""Averages, top-N results and rankings of cleaned recipes by diet and cuisine."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import macro_ratio, round_half_even
from larder.functions.text import or_unknown
from larder.operators.aggregates import (
    argmax_label,
    imputed_sum,
    macro_totals,
    means_from_totals,
    merge_totals,
    round_means,
)
from larder.operators.imputation import diet_totals, compute_imputed_means
from larder.operators.ordering import RangePartitionedRows, top_per_group
from larder.operators.parsing import filter_without_pushdown, parse
from larder.operators.summary import Summary
from larder.operators.trimming import compute_trim_limits, filter_within_limits
from larder.schema import AVG_MACROS, LABEL_COLUMNS, MACROS, get_nutrient_name

TOP_RECIPES = 5
TOP_CUISINES = 5
FREQUENT_CUISINES = 10


def group_means(totals: DataFrame, key: str) -> DataFrame:
    """Roll up finer-grained totals to a recipe count and rounded means per non-null ``key``."""
    return _finalize_group_means(totals.groupBy(key).agg(*merge_totals()), key)


def average_macros(cleaned_df: DataFrame, key: str = "diet_type") -> DataFrame:
    """Compute the recipe count and rounded means per non-null ``key``. Each mean ignores nulls."""
    return _finalize_group_means(cleaned_df.groupBy(key).agg(*macro_totals()), key)


def _finalize_group_means(totals: DataFrame, key: str) -> DataFrame:
    means = filter_without_pushdown(totals, F.col(key).isNotNull()).withColumns(
        means_from_totals()
    )
    return round_means(means).select(key, "recipe_count", *AVG_MACROS)


def aggregate_by_diet_cuisine(parsed_df: DataFrame) -> Summary:
    """Compute totals per diet and cuisine, which can be rolled up by either column."""
    return Summary.fetch(parsed_df.groupBy(*LABEL_COLUMNS).agg(*macro_totals()))


def recipe_counts(cleaned_df: DataFrame, key: str) -> DataFrame:
    """Count recipes per non-null ``key``."""
    counts = cleaned_df.groupBy(key).agg(F.count("*").alias("recipe_count"))
    return filter_without_pushdown(counts, F.col(key).isNotNull())


def highest_protein_diet(means: DataFrame) -> DataFrame:
    """Return the highest-protein diet and its mean protein, breaking ties by ascending label."""
    candidates = means.select("diet_type", "avg_protein_g").dropna()
    return candidates.orderBy(F.desc("avg_protein_g"), "diet_type").limit(1)


def common_cuisines(pair_counts: DataFrame) -> DataFrame:
    """Return each diet's most frequent cuisine, given a ``recipe_count`` per diet and cuisine."""
    most_frequent = argmax_label("cuisine_type", "recipe_count").alias("common_cuisine")
    return pair_counts.groupBy("diet_type").agg(most_frequent)


def top_protein(
    cleaned_df: DataFrame,
    by: tuple[str, ...] = ("diet_type",),
    count: int = TOP_RECIPES,
) -> DataFrame:
    """Return each group's highest-protein recipes, breaking ties by earliest record."""
    recipes = cleaned_df.select(
        "diet_type", "record_id", "recipe_name", "cuisine_type", "protein_g"
    )
    top_df = top_per_group(
        recipes, by, [F.desc_nulls_last("protein_g"), "record_id"], count
    )
    return top_df.select(
        *by, "place", *(name for name in recipes.columns if name not in by)
    )


def with_ratios(cleaned_df: DataFrame) -> DataFrame:
    """Add each recipe's protein-to-carbs and carbs-to-fat ratio."""
    return cleaned_df.withColumns(
        {
            "protein_to_carbs_ratio": macro_ratio("protein_g", "carbs_g"),
            "carbs_to_fat_ratio": macro_ratio("carbs_g", "fat_g"),
        }
    )


def ratio_preview(
    enriched_df: DataFrame, order_by: str = "record_id", count: int = 5
) -> DataFrame:
    """Return the diet, name and both ratios for the first ``count`` recipes."""
    output_cols = (
        "diet_type",
        "recipe_name",
        "protein_to_carbs_ratio",
        "carbs_to_fat_ratio",
    )
    return enriched_df.select(order_by, *output_cols).orderBy(order_by).limit(count)


def best_ratio_recipes(cleaned_df: DataFrame, count: int = TOP_RECIPES) -> DataFrame:
    """Return the recipes with the highest protein-to-carbs ratio per diet and cuisine.

    Recipes without carbs are excluded, since a zero denominator would always rank first.
    """
    eligible_df = filter_without_pushdown(
        cleaned_df, F.col("protein_g").isNotNull() & (F.col("carbs_g") > 0)
    )
    output_cols = ("record_id", "recipe_name", "protein_to_carbs_ratio")
    order = [F.desc("protein_to_carbs_ratio"), "record_id"]
    top_df = top_per_group(
        with_ratios(eligible_df).select(*LABEL_COLUMNS, *output_cols),
        LABEL_COLUMNS,
        order,
        count,
    )
    return top_df.select(*LABEL_COLUMNS, "place", *output_cols)


def macro_shares(means: DataFrame) -> DataFrame:
    """Add each rounded macro mean as a percentage of their total; null if the total is 0."""
    total = F.col("avg_protein_g") + F.col("avg_carbs_g") + F.col("avg_fat_g")
    return means.withColumns(
        {
            f"{get_nutrient_name(macro)}_pct": round_half_even(
                F.try_divide(f"avg_{macro}", total) * 100, 2
            )
            for macro in MACROS
        }
    )


def top_cuisines(cuisines: DataFrame, measure: str, count: int) -> DataFrame:
    """Return the top cuisines by ``measure`` with their ``place``; ties sort by ascending label."""
    order = (F.desc(measure), "cuisine_type")
    return (
        RangePartitionedRows.of(Summary.top(cuisines, order, count), *order)
        .with_place()
        .frame
    )


def filter_to_top_cuisines(
    cleaned_df: DataFrame, count: int = FREQUENT_CUISINES
) -> DataFrame:
    """Filter recipes to the ``count`` most frequent cuisines."""
    top_cuisines_df = top_cuisines(
        recipe_counts(cleaned_df, "cuisine_type"), "recipe_count", count
    )
    filtered_df = cleaned_df.join(
        F.broadcast(top_cuisines_df), "cuisine_type", "left_semi"
    )
    return filtered_df.select(*cleaned_df.columns)


def diet_cuisine_totals(raw_df: DataFrame) -> DataFrame:
    """Compute counts and imputed means per diet-cuisine pair, per diet, per cuisine and overall.

    The recipes are scanned once: nulls are imputed by adding the null count times the diet's mean
    to each pair's sum, and the subtotals are aggregated from the pairs.
    """
    pair_totals = aggregate_by_diet_cuisine(parse(raw_df, group_unknown=True)).frame
    means = compute_imputed_means(pair_totals.groupBy("diet_type").agg(*merge_totals()))
    means = means.transform(
        lambda df: df.select("diet_type", *(f"fill_{m}" for m in MACROS))
    )
    level = F.lit(["pair", "diet", "cuisine", "total"])[F.grouping_id().cast("int")]
    totals = (
        means.join_to(pair_totals, ["diet_type"])
        .cube(*LABEL_COLUMNS)
        .agg(
            level.alias("total_level"),
            F.sum("recipe_count").alias("recipe_count"),
            *(
                (F.sum(imputed_sum(m)) / F.sum("recipe_count")).alias(f"avg_{m}")
                for m in MACROS
            ),
        )
    )
    return totals.select("total_level", *LABEL_COLUMNS, "recipe_count", *AVG_MACROS)


def compare_profiles(raw_df: DataFrame) -> DataFrame:
    """Compare each diet's means and protein rank across the impute, trim and raw profiles."""
    parsed_df = parse(raw_df)
    totals = Summary.fetch(diet_totals(parsed_df)).frame
    regrouped_df = totals.groupBy(or_unknown("diet_type").alias("diet_type")).agg(
        *merge_totals()
    )
    profiles = {
        "impute": round_means(compute_imputed_means(regrouped_df).frame),
        "trim": average_macros(
            filter_within_limits(parsed_df, compute_trim_limits(parsed_df))
        ),
        "raw": _finalize_group_means(totals, "diet_type"),
    }
    combined_df = functools.reduce(
        DataFrame.union,
        (
            means.select(
                F.lit(name).alias("profile"), "diet_type", "recipe_count", *AVG_MACROS
            )
            for name, means in profiles.items()
        ),
    )
    ranking = RangePartitionedRows.of(
        Summary.fetch(combined_df), F.desc_nulls_last("avg_protein_g"), "diet_type"
    )
    return ranking.with_place("protein_place", by=["profile"]).frame
