"""Build documents for the stores, and summaries of the runs that write them.

``generated_at`` and ``source`` are column expressions: literals for a single dataset, or column
references when several datasets, keyed on ``by``, are processed in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import or_unknown
from larder.operators.aggregates import (
    argmax_label,
    means_from_totals,
    round_means,
    sum_or_zero,
)
from larder.operators.imputation import diet_totals
from larder.operators.summary import Summary
from larder.schema import AVG_MACROS, COLUMN_HEADERS, MACROS


def flag_highest_protein(means: Summary, by: Sequence[str] = ()) -> Summary:
    """Add ``is_highest_protein``, true for the one diet with the largest ``avg_protein_g``."""
    with_top_diet = means.with_totals(
        by, _leader=argmax_label("diet_type", "avg_protein_g")
    )
    is_top_diet = F.col("diet_type").eqNullSafe(F.col("_leader"))
    return with_top_diet.transform(
        lambda df: df.withColumn("is_highest_protein", is_top_diet).drop("_leader")
    )


def finalize_means(means: Summary, by: Sequence[str] = ()) -> Summary:
    """Round the means, then flag the highest-protein diet, so equal rounded means count as ties."""
    return flag_highest_protein(means.transform(round_means), by)


def diet_documents(
    final_means: DataFrame,
    generated_at: Column,
    source: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one document per row of ``finalize_means`` output, keyed by diet."""
    return final_means.select(
        *keep,
        F.col("diet_type").alias("id"),
        "diet_type",
        *AVG_MACROS,
        "recipe_count",
        "is_highest_protein",
        generated_at.alias("generated_at"),
        source.alias("source"),
    )


def recipe_id() -> Column:
    """Build a recipe ID from the diet and the row's position in the file, e.g. ``keto-2``."""
    return F.concat_ws("-", "diet_type", "row_position")


def missing_column_defaults() -> dict[str, Column]:
    """Return default values for optional columns that are missing from the source file."""
    return {
        "recipe_name": F.concat(F.lit("recipe-"), "row_position"),
        "cuisine_type": F.lit(""),
    }


def add_missing_columns(parsed_df: DataFrame) -> DataFrame:
    """Add default recipe name and cuisine columns to numbered rows, if they are missing."""
    defaults = missing_column_defaults().items()
    return parsed_df.withColumns(
        {c: value for c, value in defaults if c not in parsed_df.columns}
    )


def build_recipe_documents(
    cleaned_df: DataFrame,
    generated_at: Column,
    source: Column,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build one searchable document per imputed row. Requires a ``row_position`` column."""
    name = or_unknown("recipe_name")
    return add_missing_columns(cleaned_df).select(
        *keep,
        recipe_id().alias("id"),
        "diet_type",
        name.alias("recipe_name"),
        F.lower(name).alias("recipe_name_lower"),
        "cuisine_type",
        *MACROS,
        generated_at.alias("generated_at"),
        source.alias("source"),
        "row_position",
    )


def summarize_run(final_means: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a run's recipe count, diet count and top diet from ``finalize_means`` output."""
    return final_means.groupBy(*by).agg(
        sum_or_zero("recipe_count").alias("total_recipes"),
        F.count("*").alias("diet_count"),
        F.max(F.when(F.col("is_highest_protein"), F.col("diet_type"))).alias(
            "highest_protein_diet"
        ),
    )


def build_results_envelope(
    parsed_df: DataFrame, container: str, blob_name: str, generated_at: str
) -> DataFrame:
    """Build one document with run metadata and each diet's unimputed means, sorted by diet.

    Rows with a null diet count as processed but are excluded from the results.
    """
    diets = round_means(diet_totals(parsed_df).withColumns(means_from_totals()))
    entry = F.struct(
        F.col("diet_type").alias(COLUMN_HEADERS["diet_type"]),
        *(F.col(f"avg_{macro}").alias(COLUMN_HEADERS[macro]) for macro in MACROS),
    )
    return diets.agg(
        F.lit(f"Mean grams of protein, carbs and fat by diet in {blob_name}").alias(
            "description"
        ),
        F.lit(generated_at).alias("generated_at"),
        F.lit(blob_name).alias("source_file"),
        F.lit(container).alias("source_container"),
        sum_or_zero("recipe_count").alias("total_recipes_processed"),
        F.sort_array(
            F.collect_list(F.when(F.col("diet_type").isNotNull(), entry))
        ).alias("results"),
    )


def explode_results_envelope(envelope: DataFrame) -> DataFrame:
    """Flatten a results envelope to one row per diet, repeating the run metadata on each row."""
    return envelope.select("*", F.posexplode("results").alias("index", "entry")).select(
        F.col("entry")[COLUMN_HEADERS["diet_type"]].alias("diet_type"),
        (F.col("index") + 1).cast("bigint").alias("place"),
        *(
            F.col("entry")[COLUMN_HEADERS[macro]].alias(f"avg_{macro}")
            for macro in MACROS
        ),
        "total_recipes_processed",
        "source_container",
        "source_file",
        "generated_at",
        "description",
    )
