"""Profiling queries for the uncleaned dataset: size, nulls, labels, duplicates and recipe names."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import names, profiling
from larder.operators.imputation import diet_totals
from larder.operators.parsing import parse
from larder.queries import sql
from larder.queries.common import parsed_recipes, raw_recipes, trimmed_recipes
from larder.sources.tables import read_table_as_stored


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, columns, diets, and null macro values before and after imputation."""
    parsed = parse(
        read_table_as_stored(spark, data_dir, "recipe_rows"), group_unknown=True
    )
    return profiling.dataset_profile(
        diet_totals(parsed), len(parsed.drop("record_id").columns)
    )


DATASET_PROFILE_SQL = f"""
    WITH {sql.PARSED_CTE}, {sql.IMPUTED_CTE}
    SELECT count(*) AS row_count,
        (SELECT count(*) - 1 FROM (DESCRIBE recipe_rows)) AS column_count,
        count(DISTINCT diet_type) AS diet_count,
        {sql.format_per_macro("count(*) - count({m}_g) AS {m}_nulls")},
        (SELECT {sql.format_per_macro("count(*) - count({m}_g)", " + ")} FROM imputed) AS nulls_after_fill
    FROM parsed"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each macro per diet to show how much each mean relies on imputed values."""
    return profiling.count_nulls_by_diet(diet_totals(parsed_recipes(spark, data_dir)))


NULL_PROFILE_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT diet_type, count(*) AS recipe_count,
        {sql.format_per_macro("count(*) - count({m}_g) AS {m}_nulls")}
    FROM parsed GROUP BY diet_type"""


def distinct_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct diets that remain after trimming, numbered in sort order."""
    return profiling.distinct_labels(trimmed_recipes(spark, data_dir))


DISTINCT_DIETS_SQL = f"""
    WITH {sql.TRIMMED_CTE}
    SELECT diet_type, row_number() OVER (ORDER BY diet_type) AS place
    FROM trimmed WHERE diet_type IS NOT NULL GROUP BY diet_type"""


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipes and distinct raw spellings per diet or cuisine label, in label order."""
    return profiling.label_counts(raw_recipes(spark, data_dir))


LABEL_COUNTS_SQL = f"""
    WITH cells AS (
        SELECT 'diet_type' AS field, diet_type AS cell FROM recipe_rows
        UNION ALL SELECT 'cuisine_type', cuisine_type FROM recipe_rows)
    SELECT field, label, row_number() OVER (PARTITION BY field ORDER BY label) AS place,
        count(*) AS recipe_count, count(DISTINCT cell) AS spelling_count
    FROM (SELECT *, {sql.normalize_text(sql.null_if_missing("cell"))} AS label FROM cells)
    WHERE label IS NOT NULL GROUP BY field, label"""


def repeated_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate recipes within each diet."""
    return profiling.find_duplicate_recipes(raw_recipes(spark, data_dir))


REPEATED_RECIPES_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT min(record_id) AS first_record_id, max(record_id) AS last_record_id,
        count(*) AS copy_count, diet_type, {sql.normalize_text("recipe_name")} AS name_key, cuisine_type,
        protein_g, carbs_g, fat_g
    FROM parsed WHERE recipe_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def extraction_day_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each diet by extraction day.

    Includes total and incomplete recipe counts, and daily and trailing 7-day mean protein.
    """
    return profiling.extraction_day_trend(raw_recipes(spark, data_dir))


EXTRACTION_DAY_TREND_SQL = rf"""
    WITH {sql.PARSED_CTE},
    dated AS (
        SELECT *, {sql.strip_whitespace("extraction_day")} AS text,
            try_strptime(text, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS day,
            if(regexp_full_match(text, '\d\d/\d\d/\d{{4}}|\d{{4}}-\d\d-\d\d')
                AND year(day) BETWEEN 1900 AND 2999, day, NULL) AS extraction_date
        FROM parsed)
    SELECT diet_type, extraction_date, count(*) AS recipe_count,
        count(*) FILTER ({sql.format_per_macro("{m}_g IS NULL", " OR ")}) AS incomplete_count,
        avg(protein_g) AS avg_protein_g,
        (SELECT avg(w.protein_g) FROM dated w WHERE w.diet_type = d.diet_type
            AND d.extraction_date - w.extraction_date BETWEEN 0 AND 6) AS week_avg_protein_g
    FROM dated d GROUP BY diet_type, extraction_date"""

_NAMED = f"""{sql.PARSED_CTE},
    named AS (
        SELECT diet_type, {sql.normalize_text("recipe_name")} AS name_key
        FROM parsed WHERE name_key <> '')"""


def diet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared recipe name count and Jaccard similarity for each pair of diets."""
    return names.diet_overlap(parsed_recipes(spark, data_dir))


DIET_OVERLAP_SQL = f"""
    WITH {_NAMED},
    listed AS (
        SELECT *, count(*) OVER (PARTITION BY diet_type) AS size
        FROM (SELECT DISTINCT * FROM named))
    SELECT a.diet_type AS diet_a, b.diet_type AS diet_b, a.size AS names_a, b.size AS names_b,
        count(*) AS shared_names, count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM listed a JOIN listed b ON a.name_key = b.name_key AND a.diet_type < b.diet_type
    GROUP BY 1, 2, 3, 4"""


def name_word_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, most common diet and mean macros for each word in recipe names."""
    return names.word_macros(parsed_recipes(spark, data_dir))


NAME_WORD_MACROS_SQL = f"""
    WITH {sql.PARSED_CTE},
    uses AS (SELECT *, {sql.explode_words("lower(recipe_name)")} AS word FROM parsed)
    SELECT word, count(*) AS recipe_count,
        first(diet_type ORDER BY in_diet DESC, diet_type) AS common_diet, {sql.MEANS}
    FROM (SELECT *, count(*) OVER (PARTITION BY word, diet_type) AS in_diet FROM uses)
    GROUP BY word"""


def frequent_recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each diet's high-frequency recipe names (heavy hitters), such as generic titles."""
    return names.frequent_names(parsed_recipes(spark, data_dir))


FREQUENT_RECIPE_NAMES_SQL = f"""
    WITH {_NAMED}
    SELECT diet_type, name_key, count(*) AS estimated_count,
        sum(count(*)) OVER (PARTITION BY diet_type)::BIGINT AS diet_rows
    FROM named GROUP BY diet_type, name_key
    QUALIFY estimated_count >= greatest(diet_rows // 500, 6)"""
