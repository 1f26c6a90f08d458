"""Ranks, quantiles and correlations of the macros.

Exact order statistics first aggregate the recipes into value counts, so that each distinct value
takes one row, and then compute running totals over range partitions of that table.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.aggregates import explode_macro_values, explode_macros
from larder.operators.ordering import RangePartitionedRows
from larder.operators.parsing import filter_without_pushdown
from larder.operators.summary import Summary
from larder.schema import MACROS

QUANTILES = {"q1_g": 0.25, "median_g": 0.5, "q3_g": 0.75, "p99_g": 0.99}


def protein_percentiles(parsed_df: DataFrame) -> DataFrame:
    """Compute each recipe's exact overall protein rank, and its rank and percentile in its diet."""
    keys = ["diet_type", "protein_g"]
    recipes = filter_without_pushdown(
        parsed_df.select("record_id", *keys), F.col("protein_g").isNotNull()
    )

    # Count each value per diet and overall. The prefix avoids collisions with the overall scope "".
    diet_scope = F.concat(F.lit("diet "), "diet_type")
    scopes = F.explode(F.array(diet_scope, F.lit(""))).alias("scope")
    counts = recipes.select(scopes, "protein_g").groupBy("scope", "protein_g").count()
    value_counts = Summary.store(counts).with_totals(["scope"], total=F.sum("count"))
    sorted_counts = RangePartitionedRows.of(value_counts, "scope", F.desc("protein_g"))
    cumulative_df = sorted_counts.with_running_sums(["scope"], at_least="count").frame
    greater_count = (F.col("at_least") - F.col("count")).alias("more")
    rank_lookup = Summary.store(
        cumulative_df.select("scope", "protein_g", greater_count, "total")
    )

    diet_ranks = rank_lookup.transform(
        lambda df: df.select(
            "scope",
            "protein_g",
            (F.col("more") + 1).alias("diet_rank"),
            (100.0 * (F.col("total") - F.col("more")) / F.col("total")).alias(
                "diet_percentile"
            ),
        )
    )
    overall_ranks = rank_lookup.transform(
        lambda df: df.filter(F.col("scope") == "").select(
            "protein_g", (F.col("more") + 1).alias("overall_rank")
        )
    )
    ranked_df = diet_ranks.join_to(
        recipes.withColumn("scope", diet_scope), ["scope", "protein_g"], "left"
    )
    ranked_df = overall_ranks.join_to(ranked_df, ["protein_g"], "left")
    return ranked_df.select(
        "record_id", *keys, "diet_rank", "overall_rank", "diet_percentile"
    )


def macro_distribution(parsed_df: DataFrame, key: str = "diet_type") -> DataFrame:
    """Compute count, min, max, exact interpolated quantiles and sample stddev per group and macro."""
    group_cols = [key, "macro"]
    value_counts = parsed_df.select(key, explode_macro_values()).groupBy(
        *group_cols, "grams"
    )
    value_counts = Summary.store(value_counts.agg(F.count("grams").alias("copies")))
    grams = F.col("grams")
    frequency = F.col("copies")
    count = F.col("value_count")
    value_counts = value_counts.with_totals(
        group_cols, value_count=F.sum(frequency), total_grams=F.sum(grams * frequency)
    )
    ranked_df = (
        RangePartitionedRows.of(value_counts, *group_cols, "grams")
        .with_running_sums(group_cols, end="copies")
        .frame
    )

    def get_value_at(position: Column) -> Column:
        return F.min(F.when(F.col("end") > position, grams))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (count - 1)
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    sum_of_squares = F.sum(
        frequency * F.pow(grams - F.try_divide("total_grams", count), 2)
    )
    stddev = F.when(F.min(grams) == F.max(grams), 0.0).otherwise(
        F.sqrt(sum_of_squares / (count - 1))
    )
    return ranked_df.groupBy(*group_cols, "value_count").agg(
        F.min(grams).alias("min_g"),
        *(
            interpolate_quantile(probability).alias(name)
            for name, probability in QUANTILES.items()
        ),
        F.max(grams).alias("max_g"),
        F.when(count > 1, stddev).alias("stddev_g"),
    )


def approx_macro_quantiles(
    parsed_df: DataFrame,
    key: str = "cuisine_type",
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches; rank error is at most n / accuracy."""
    probabilities = [percentile / 100 for percentile in percentiles]
    aggregated_df = parsed_df.groupBy(key).agg(
        *(F.count(macro).alias(f"count_{macro}") for macro in MACROS),
        *(
            F.percentile_approx(macro, probabilities, accuracy).alias(macro)
            for macro in MACROS
        ),
    )
    per_macro = explode_macros(
        lambda m: {"value_count": F.col(f"count_{m}"), "found": F.col(m)}
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "found")).alias(
        "pct", "grams"
    )
    exploded_df = aggregated_df.select(key, per_macro).select("*", quantiles)
    return exploded_df.select(key, "macro", "pct", "value_count", "grams")


def macro_correlations(trimmed_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit for each macro pair in each diet."""

    def has_variance(macro: str) -> Column:
        # Floating-point error can give a constant column a slightly positive variance.
        return F.min(macro) < F.max(macro)

    def fit_regression(x: str, y: str) -> Column:
        slope = F.when(has_variance(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x)))
        stddev_product = F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y))
        correlation = F.when(
            has_variance(x) & has_variance(y),
            F.try_divide(F.covar_pop(x, y), stddev_product),
        )
        return F.struct(
            F.lit(x).alias("x_macro"),
            F.lit(y).alias("y_macro"),
            F.count("*").alias("recipe_count"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        )

    regressions = F.array(
        *itertools.starmap(fit_regression, itertools.combinations(MACROS, 2))
    )
    by_diet = filter_without_pushdown(
        trimmed_df, F.col("diet_type").isNotNull()
    ).groupBy("diet_type")
    return by_diet.agg(regressions.alias("lines")).select(
        "diet_type", F.inline("lines")
    )


def protein_carb_frontier(trimmed_df: DataFrame) -> DataFrame:
    """Return the recipes on each diet's Pareto frontier of high protein and low carbs.

    Avoids pairwise comparisons: in ascending order of distinct carb values, a point is
    non-dominated if and only if it raises the running maximum of protein.
    """
    is_eligible = F.col("diet_type").isNotNull() & (F.least(*MACROS) >= 0)
    candidates = filter_without_pushdown(trimmed_df, is_eligible).select(
        "record_id", "diet_type", "recipe_name", "protein_g", "carbs_g"
    )
    points = candidates.groupBy("diet_type", "carbs_g").agg(
        F.max("protein_g").alias("protein_g")
    )
    rank_key = F.struct("protein_g", (-F.col("carbs_g")).alias("lightness"))
    by_carbs = RangePartitionedRows.of(Summary.store(points), "diet_type", "carbs_g")
    running_max_df = by_carbs.with_running_maxima(["diet_type"], record=rank_key).frame
    frontier = Summary.fetch(running_max_df.filter(F.col("record") == rank_key))
    joined_df = frontier.join_to(candidates, points.columns, "left")
    return filter_without_pushdown(joined_df, F.col("record").isNotNull()).select(
        *candidates.columns
    )
