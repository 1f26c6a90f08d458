"""Dashboard views, computed only from stored documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import integer_divide, round_to_tenth
from larder.functions.text import or_empty
from larder.operators.aggregates import argmax_label, sum_or_zero
from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary
from larder.schema import MACROS, get_nutrient_name

# The filter value for all diets, the maximum bar width in pixels, and the explorer's page size.
SHOW_ALL = "all"
BAR_WIDTH = 70
LISTING_PAGE_SIZE = 15


def overview(diets: DataFrame) -> DataFrame:
    """Compute summary metrics. The top diet is recomputed, since removed diets keep stale flags."""
    return diets.agg(
        sum_or_zero("recipe_count").alias("total_recipes"),
        argmax_label("diet_type", "avg_protein_g").alias("highest_protein_diet"),
        argmax_label("diet_type", -F.col("avg_carbs_g")).alias("lowest_carb_diet"),
        F.count("*").alias("diet_count"),
    )


def select_diets(diets: DataFrame, selection: str = SHOW_ALL) -> DataFrame:
    """Return the documents that match the selected diet filter."""
    return (
        diets
        if selection == SHOW_ALL
        else diets.filter(F.col("diet_type") == selection)
    )


def with_bar_widths(diets: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add bar widths scaled to the group's max mean; null if the mean is null or the max is 0."""
    max_exprs = {f"_max_{macro}": F.max(f"avg_{macro}") for macro in MACROS}
    widths = {
        f"{get_nutrient_name(macro)}_width": F.round(
            F.try_divide(f"avg_{macro}", f"_max_{macro}") * BAR_WIDTH
        ).try_cast("bigint")
        for macro in MACROS
    }
    return (
        Summary.fetch(diets)
        .with_totals(by, **max_exprs)
        .frame.withColumns(widths)
        .drop(*max_exprs)
    )


def diet_table(diets: DataFrame) -> DataFrame:
    """Build the diet table with bar widths for every possible filter ``selection``."""
    selections = F.array_distinct(F.array(F.lit(SHOW_ALL), "diet_type"))
    exploded_df = diets.select(F.explode(selections).alias("selection"), "*")
    return with_bar_widths(exploded_df, by=("selection",))


def display_columns() -> list[Column]:
    """Return recipe columns formatted for the explorer: nulls filled, macros to one decimal."""
    return [
        or_empty("recipe_name").alias("recipe_name"),
        F.col("diet_type"),
        or_empty("cuisine_type").alias("cuisine_type"),
        *(round_to_tenth(F.zeroifnull(macro)).alias(macro) for macro in MACROS),
    ]


def recipe_listing(recipes: DataFrame, page_size: int = LISTING_PAGE_SIZE) -> DataFrame:
    """Paginate recipe documents, assigning a page and slot both overall and within each diet."""

    def build_page_columns(position_col: str, prefix: str) -> list[Column]:
        offset = F.col(position_col) - 1
        return [
            (integer_divide(offset, page_size) + 1).alias(f"{prefix}page"),
            (offset % page_size + 1).alias(f"{prefix}slot"),
        ]

    display_df = recipes.select("id", "row_position", *display_columns())
    listing = RangePartitionedRows.of(display_df, "row_position", "id")
    listing = (
        listing.with_place("place").with_place("diet_place", by=["diet_type"]).frame
    )
    return listing.select(
        "id",
        *build_page_columns("place", ""),
        *build_page_columns("diet_place", "diet_"),
        *display_df.columns[2:],
    )
