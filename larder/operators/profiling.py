"""Profile a raw dataset: size, null counts, labels, duplicates and daily extraction trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import fold, label
from larder.functions.times import parse_day
from larder.operators.aggregates import gap_count, sum_or_zero
from larder.operators.ordering import RangePartitionedRows
from larder.operators.parsing import (
    is_complete,
    filter_without_pushdown,
    normalize_labels,
    parse,
    parse_macros,
)
from larder.operators.summary import Summary
from larder.schema import LABEL_COLUMNS, MACROS, get_nutrient_name


def dataset_profile(totals: DataFrame, column_count: int) -> DataFrame:
    """Summarize size, diet count and nulls before and after imputation from the per-diet totals.

    Nulls remain after imputation only if a macro is null in every row.
    """
    row_count = sum_or_zero("recipe_count")
    remaining_nulls = (
        F.when(sum_or_zero(f"count_{macro}") == 0, row_count).otherwise(0)
        for macro in MACROS
    )
    return totals.agg(
        row_count.alias("row_count"),
        F.lit(column_count).cast("bigint").alias("column_count"),
        F.count("*").alias("diet_count"),
        *(
            sum_or_zero(gap_count(macro)).alias(f"{get_nutrient_name(macro)}_nulls")
            for macro in MACROS
        ),
        sum(remaining_nulls).alias("nulls_after_fill"),
    )


def count_nulls_by_diet(totals: DataFrame) -> DataFrame:
    """Return the null count of each macro per diet, from the per-diet totals."""
    null_counts = (
        gap_count(macro).alias(f"{get_nutrient_name(macro)}_nulls") for macro in MACROS
    )
    return totals.select("diet_type", "recipe_count", *null_counts)


def label_counts(rows: DataFrame) -> DataFrame:
    """Return each diet and cuisine with its sort position, recipe count and raw spelling count."""
    unpivoted = rows.unpivot([], list(LABEL_COLUMNS), "field", "cell")
    spellings = (
        unpivoted.groupBy("field", "cell").count().withColumn("label", label("cell"))
    )
    labels = (
        filter_without_pushdown(spellings, F.col("label").isNotNull())
        .groupBy("field", "label")
        .agg(F.sum("count").alias("recipe_count"), F.count("*").alias("spelling_count"))
    )
    ranked = (
        RangePartitionedRows.of(Summary.fetch(labels), "field", "label")
        .with_place(by=["field"])
        .frame
    )
    return ranked.select("field", "label", "place", "recipe_count", "spelling_count")


def distinct_labels(cleaned: DataFrame, key: str = "diet_type") -> DataFrame:
    """Return a column's distinct non-null labels, numbered by code point order in ``place``."""
    labels = filter_without_pushdown(
        cleaned.select(key).distinct(), F.col(key).isNotNull()
    )
    return RangePartitionedRows.of(Summary.fetch(labels), key).with_place().frame


def find_duplicate_recipes(rows: DataFrame) -> DataFrame:
    """Find duplicate recipes within each diet, ignoring case, padding and number formatting."""
    named = filter_without_pushdown(
        parse(rows, group_unknown=True), F.col("recipe_name").isNotNull()
    )
    dedup_keys = ("diet_type", "name_key", "cuisine_type", *MACROS)
    counts = (
        named.withColumn("name_key", fold("recipe_name"))
        .groupBy(*dedup_keys)
        .agg(
            F.min("record_id").alias("first_record_id"),
            F.max("record_id").alias("last_record_id"),
            F.count("*").alias("copy_count"),
        )
    )
    duplicates = counts.filter(F.col("copy_count") > 1)
    return duplicates.select(
        "first_record_id", "last_record_id", "copy_count", *dedup_keys
    )


def extraction_day_trend(rows: DataFrame, window_days: int = 7) -> DataFrame:
    """Return daily recipe and incomplete counts per diet, with daily and rolling mean protein."""
    # Raw diets and days have low cardinality, so pre-aggregate before parsing them.
    raw_totals = (
        parse_macros(rows)
        .groupBy("diet_type", "extraction_day")
        .agg(
            F.count("*").alias("recipe_count"),
            F.count_if(~is_complete()).alias("incomplete_count"),
            F.sum("protein_g").alias("grams"),
            F.count("protein_g").alias("values"),
        )
    )
    daily_totals = (
        normalize_labels(raw_totals, group_unknown=True)
        .groupBy("diet_type", parse_day("extraction_day").alias("extraction_date"))
        .agg(*(F.sum(name).alias(name) for name in raw_totals.columns[2:]))
    )
    window = Window.partitionBy("diet_type").orderBy(F.unix_date("extraction_date"))
    window = window.rangeBetween(1 - window_days, 0)
    rolling_mean = F.try_divide(
        F.sum("grams").over(window), F.sum("values").over(window)
    )
    return daily_totals.select(
        "diet_type",
        "extraction_date",
        "recipe_count",
        "incomplete_count",
        F.try_divide("grams", "values").alias("avg_protein_g"),
        F.when(F.col("extraction_date").isNotNull(), rolling_mean).alias(
            "week_avg_protein_g"
        ),
    )


def build_load_report(parsed: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Summarize a file's records, columns and diets in one row, before imputation or filtering."""
    return (
        parsed.groupBy("diet_type")
        .count()
        .agg(
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.lit(len(headers)).cast("bigint").alias("column_count"),
            F.lit("|".join(headers)).alias("column_names"),
            F.count("diet_type").alias("diet_count"),
            F.array_join(F.sort_array(F.collect_list("diet_type")), "|").alias("diets"),
        )
    )
