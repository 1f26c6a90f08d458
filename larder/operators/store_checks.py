"""Read-only store checks: refresh dry runs and reconciliation of the diet and recipe stores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import or_unknown
from larder.operators.aggregates import (
    MACRO_TOTALS,
    macro_totals,
    means_from_totals,
    sum_or_zero,
)
from larder.operators.documents import recipe_id, add_missing_columns
from larder.operators.parsing import parse
from larder.schema import AVG_MACROS, DOCUMENT_KEY


def preview_refresh(numbered_rows: DataFrame, stored_recipes: DataFrame) -> DataFrame:
    """Count, per diet, the documents that a refresh from these rows would insert or replace.

    IDs are positional, so a replaced document often becomes a different recipe (``renamed``).
    Upserts never delete, so documents missing from the input are counted as ``left_behind``.
    """
    incoming = add_missing_columns(parse(numbered_rows, group_unknown=True)).select(
        "diet_type",
        recipe_id().alias("id"),
        or_unknown("recipe_name").alias("new_name"),
    )
    existing = stored_recipes.select(
        *DOCUMENT_KEY, "recipe_name", F.lit(True).alias("is_stored")
    )
    is_incoming = F.col("new_name").isNotNull()
    is_stored = F.col("is_stored").isNotNull()
    same_name = F.col("recipe_name").eqNullSafe(F.col("new_name"))
    return (
        incoming.join(existing, [*DOCUMENT_KEY], "full")
        .groupBy("diet_type")
        .agg(
            F.count_if(~is_stored).alias("inserted"),
            F.count_if(is_incoming & is_stored).alias("replaced"),
            F.count_if(is_incoming & is_stored & ~same_name).alias("renamed"),
            F.count_if(~is_incoming).alias("left_behind"),
        )
    )


def reconcile(diets: DataFrame, recipes: DataFrame) -> DataFrame:
    """Compare each diet document with the recipe documents that are at least as recent."""
    refresh_totals = recipes.groupBy("diet_type", "generated_at").agg(*macro_totals())
    expected_counts = diets.select(
        F.col("id").alias("diet_type"),
        F.col("recipe_count").alias("listed_count"),
        F.col("generated_at").alias("listed_at"),
    )
    is_stale = (F.col("generated_at") < F.col("listed_at")).eqNullSafe(True)
    comparison = refresh_totals.join(expected_counts, "diet_type", "full").groupBy(
        "diet_type", "listed_count"
    )
    comparison = comparison.agg(
        sum_or_zero(F.when(~is_stale, F.col("recipe_count"))).alias("current_count"),
        sum_or_zero(F.when(is_stale, F.col("recipe_count"))).alias("stale_count"),
        *(F.sum(F.when(~is_stale, F.col(name))).alias(name) for name in MACRO_TOTALS),
    )
    status = (
        F.when(F.col("listed_count").isNull(), "no_diet_document")
        .when(F.col("current_count") == 0, "no_recipes")
        .when(F.col("listed_count") != F.col("current_count"), "count_differs")
        .otherwise("counts_agree")
    )
    count_cols = ("listed_count", "current_count", "stale_count")
    with_means = comparison.withColumns(means_from_totals())
    return with_means.select(
        "diet_type", status.alias("status"), *count_cols, *AVG_MACROS
    )
