"""Recipe name analysis: overlap between diets, frequent names and per-word statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import fold, words
from larder.operators.aggregates import (
    argmax_label,
    macro_totals,
    means_from_totals,
    merge_totals,
)
from larder.operators.parsing import filter_without_pushdown
from larder.operators.partitioning import repartition_by_key
from larder.operators.summary import Summary
from larder.schema import AVG_MACROS, MACROS

_NAME_BUCKETS = 4096


def _filter_named_recipes(parsed: DataFrame) -> DataFrame:
    keyed = parsed.select("diet_type", fold("recipe_name").alias("name_key"))
    return filter_without_pushdown(keyed, F.col("name_key") != "")


def diet_overlap(parsed: DataFrame) -> DataFrame:
    """Return the shared name count and Jaccard index for each pair of diets with names in common.

    Names are first counted by the set of diets they appear in. Pairs are generated only from these
    few distinct sets, so every generated pair contributes to the result.
    """
    diets_by_name = _filter_named_recipes(parsed).distinct().groupBy("name_key")
    diets_by_name = diets_by_name.agg(
        F.sort_array(F.collect_list("diet_type")).alias("diets")
    )
    diet_sets = Summary.fetch(diets_by_name.groupBy("diets").count()).frame
    members = diet_sets.select("diets", "count", F.explode("diets").alias("diet_a"))
    name_counts = Summary.fetch(
        members.groupBy("diet_a").agg(F.sum("count").alias("names_a"))
    )
    pairs = (
        repartition_by_key(members, "diet_a")
        .select("diet_a", "count", F.explode("diets").alias("diet_b"))
        .filter(F.col("diet_a") < F.col("diet_b"))
        .groupBy("diet_a", "diet_b")
        .agg(F.sum("count").alias("shared_names"))
    )
    pairs = name_counts.join_to(pairs, ["diet_a"])
    pairs = name_counts.transform(lambda df: df.toDF("diet_b", "names_b")).join_to(
        pairs, ["diet_b"]
    )
    union_size = F.col("names_a") + F.col("names_b") - F.col("shared_names")
    jaccard = (F.col("shared_names") / union_size).alias("jaccard")
    return pairs.select(
        "diet_a", "diet_b", "names_a", "names_b", "shared_names", jaccard
    )


def word_macros(parsed: DataFrame) -> DataFrame:
    """Return the recipe count, most frequent diet and mean macros for each word in recipe names."""
    word = F.explode(words(F.lower("recipe_name"))).alias("word")
    by_diet = parsed.select(word, "diet_type", *MACROS).groupBy("word", "diet_type")
    by_word = by_diet.agg(*macro_totals()).groupBy("word")
    most_common_diet = argmax_label("diet_type", "recipe_count").alias("common_diet")
    word_stats = by_word.agg(most_common_diet, *merge_totals()).withColumns(
        means_from_totals()
    )
    return word_stats.select("word", "recipe_count", "common_diet", *AVG_MACROS)


def frequent_names(
    parsed: DataFrame, min_support: float = 0.002, min_count: int = 6
) -> DataFrame:
    """Return names found in at least ``min_support`` of a diet's named rows and ``min_count`` rows.

    The first pass counts rows per hash bucket. Only a frequent bucket can contain a frequent name,
    so the second pass computes exact counts without shuffling the long tail.
    """
    named = _filter_named_recipes(parsed).withColumn(
        "bucket", F.pmod(F.hash("name_key"), F.lit(_NAME_BUCKETS))
    )
    is_frequent = F.col("count") >= F.greatest(
        F.floor(min_support * F.col("diet_rows")), F.lit(min_count)
    )
    buckets = Summary.store(named.groupBy("diet_type", "bucket").count())
    buckets = buckets.with_totals(["diet_type"], diet_rows=F.sum("count"))
    buckets = buckets.transform(lambda df: df.filter(is_frequent).drop("count"))
    joined = buckets.join_to(named, ["diet_type", "bucket"], "left")
    candidates = filter_without_pushdown(joined, F.col("diet_rows").isNotNull())
    counts = (
        candidates.groupBy("diet_type", "name_key", "diet_rows")
        .count()
        .filter(is_frequent)
    )
    return counts.selectExpr(
        "diet_type", "name_key", "count AS estimated_count", "diet_rows"
    )
