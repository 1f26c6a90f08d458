"""Queries for the individual cleaning steps, the two full cleaning pipelines, and their audits."""

from pyspark.sql import DataFrame, SparkSession

from larder.functions.text import label
from larder.operators import imputation, insights, parsing, synthetic, trimming
from larder.plans import curation
from larder.queries import sql
from larder.queries.common import (
    imputed_recipes,
    parsed_recipes,
    raw_recipes,
    trimmed_recipes,
)
from larder.schema import LABEL_COLUMNS, MACROS
from larder.workspace import new_scratch_path

_RECIPE = ("record_id", "diet_type", "recipe_name", "cuisine_type", *MACROS)
_RECIPE_SQL = ", ".join(_RECIPE)


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and lowercase each record's diet and cuisine, using 'nan' for missing labels."""
    return parsed_recipes(spark, data_dir).select("record_id", *LABEL_COLUMNS)


NORMALIZE_LABELS_SQL = (
    f"WITH {sql.PARSED_CTE} SELECT record_id, diet_type, cuisine_type FROM parsed"
)


def normalize_labels_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and lowercase each record's diet and cuisine, using null for missing labels."""
    return parsing.normalize_labels(raw_recipes(spark, data_dir)).select(
        "record_id", *LABEL_COLUMNS
    )


NORMALIZE_LABELS_NULLABLE_SQL = f"""
    SELECT record_id, diet_type, cuisine_type FROM {sql.parse_table("recipe_rows", "NULL")}"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's macros as numbers, coercing non-numeric values to null."""
    return parsing.parse_macros(raw_recipes(spark, data_dir)).select(
        "record_id", *MACROS
    )


COERCE_NUMERIC_SQL = (
    f"WITH {sql.PARSED_CTE} SELECT record_id, protein_g, carbs_g, fat_g FROM parsed"
)


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute macros with diet means only; nulls remain where a diet has no observed values."""
    parsed = parsed_recipes(spark, data_dir)
    imputed = imputation.fill_null_macros(
        parsed, imputation.compute_fill_values(imputation.diet_totals(parsed))
    )
    return imputed.select("record_id", "diet_type", *MACROS)


IMPUTE_GROUP_MEAN_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT record_id, diet_type,
        {sql.format_per_macro("coalesce({m}_g, avg({m}_g) OVER (PARTITION BY diet_type)) AS {m}_g")}
    FROM parsed"""


def impute_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute macros with diet means, then fill the remaining nulls with the column mean."""
    return imputed_recipes(spark, data_dir).select("record_id", "diet_type", *MACROS)


IMPUTE_GLOBAL_MEAN_SQL = f"""
    WITH {sql.IMPUTED_CTE} SELECT record_id, diet_type, protein_g, carbs_g, fat_g FROM imputed"""


def impute_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recipes after default cleaning, with the origin of each macro value."""
    cleaned = imputation.impute(raw_recipes(spark, data_dir), with_origins=True)
    return cleaned.drop("extraction_day", "extraction_time")


_ORIGIN = """CASE
    WHEN p.{m}_g IS NOT NULL THEN 'observed'
    WHEN count(p.{m}_g) OVER (PARTITION BY p.diet_type) > 0 THEN 'diet_mean'
    WHEN i.{m}_g IS NOT NULL THEN 'column_mean' ELSE 'none' END AS {m}_origin"""
IMPUTE_RECIPES_SQL = f"""
    WITH {sql.PARSED_CTE}, {sql.IMPUTED_CTE}
    SELECT i.* EXCLUDE (extraction_day, extraction_time), {sql.format_per_macro(_ORIGIN)}
    FROM imputed i JOIN parsed p USING (record_id)"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes where all three macros are non-null."""
    return trimming.drop_incomplete(parsing.parse(raw_recipes(spark, data_dir))).select(
        *_RECIPE
    )


DROP_INCOMPLETE_SQL = f"WITH {sql.TRIMMED_CTE} SELECT {_RECIPE_SQL} FROM complete"


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipes that remain after strict cleaning."""
    return trimmed_recipes(spark, data_dir).select(*_RECIPE)


TRIM_OUTLIERS_SQL = f"WITH {sql.TRIMMED_CTE} SELECT {_RECIPE_SQL} FROM trimmed"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the limits and input, removed and remaining row counts per strict cleaning stage."""
    parsed = parsing.parse_macros(raw_recipes(spark, data_dir))
    return trimming.audit(parsed, trimming.compute_trim_limits(parsed))


CLEANING_AUDIT_SQL = f"""
    WITH {sql.TRIMMED_CTE},
    stages (stage_no, stage, rows_left, lower_bound, upper_bound) AS (
        SELECT 0, 'input', count(*), NULL, NULL FROM unfilled
        UNION ALL SELECT 1, 'incomplete', count(*), NULL, NULL FROM complete
        UNION ALL SELECT 2, 'protein_g', (SELECT count(*) FROM after_protein), * FROM protein_limits
        UNION ALL SELECT 3, 'carbs_g', (SELECT count(*) FROM after_carbs), * FROM carbs_limits
        UNION ALL SELECT 4, 'fat_g', (SELECT count(*) FROM trimmed), * FROM fat_limits)
    SELECT stage_no, stage, lag(rows_left) OVER (ORDER BY stage_no) AS rows_in,
        rows_in - rows_left AS rows_removed, rows_left, lower_bound, upper_bound
    FROM stages QUALIFY stage_no > 0"""


def rejected_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected by strict cleaning and return each with its invalid value."""
    output_dir = new_scratch_path(spark, "rejects")
    rejects = curation.quarantine_rejects(raw_recipes(spark, data_dir), output_dir)
    diet = label("diet_type").alias("diet_type")
    return rejects.select("record_id", diet, "macro", "reason", "cell_text")


REJECTED_RECIPES_SQL = f"""
    WITH {sql.TRIMMED_CTE},
    faults AS (
        SELECT record_id, CASE
            {sql.format_per_macro("WHEN {m}_g IS NULL THEN '{m}_g'", " ")}
            WHEN record_id NOT IN (SELECT record_id FROM after_protein) THEN 'protein_g'
            WHEN record_id NOT IN (SELECT record_id FROM after_carbs) THEN 'carbs_g'
            ELSE 'fat_g' END AS macro
        FROM unfilled ANTI JOIN trimmed USING (record_id)),
    limits AS ({sql.format_per_macro("SELECT '{m}_g' AS macro, * FROM {m}_limits", " UNION ALL ")})
    SELECT record_id, v.diet_type, macro, CASE
            WHEN {sql.null_if_missing("c.grams")} IS NULL THEN 'missing'
            WHEN v.grams IS NULL THEN 'not_numeric'
            WHEN lower_bound IS NULL THEN 'no_limits'
            WHEN v.grams < lower_bound THEN 'too_low' ELSE 'too_high' END AS reason,
        c.grams AS cell_text
    FROM faults JOIN limits USING (macro)
    JOIN {sql.unpivot_macros("unfilled")} v USING (record_id, macro)
    JOIN {sql.unpivot_macros("recipe_rows")} c USING (record_id, macro)"""


def merge_misspelt_diets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diet label to its canonical spelling and write the corrected dataset."""
    output_dir = new_scratch_path(spark, "corrected")
    return curation.write_corrected_diets(raw_recipes(spark, data_dir), output_dir)


MERGE_MISSPELT_DIETS_SQL = f"""
    WITH RECURSIVE {sql.PARSED_CTE},
    labels AS (SELECT diet_type AS label, count(*) AS label_rows FROM parsed GROUP BY ALL),
    spelled AS (SELECT label AS s, label_rows AS n FROM labels WHERE label NOT IN ('', 'nan')),
    steps AS (
        SELECT a.s AS typo, first(b.s ORDER BY b.n DESC, b.s) AS meant
        FROM spelled a JOIN spelled b ON b.n >= 20 * a.n
        WHERE list_bool_or([left(a.s, i) = left(b.s, i) AND (
            a.s[i + 2:] IN (b.s[i + 2:], b.s[i + 1:]) OR a.s[i + 1:] = b.s[i + 2:])
            FOR i IN range(len(a.s) + 1)])
        GROUP BY ALL),
    chains(label, meant) AS (
        SELECT label, label FROM labels
        UNION SELECT label, steps.meant FROM chains JOIN steps ON typo = chains.meant),
    ends AS (FROM chains ANTI JOIN steps ON typo = chains.meant),
    corrected AS (
        SELECT r.* REPLACE (meant || ' ' AS diet_type)
        FROM recipe_rows r JOIN parsed p USING (record_id) JOIN ends ON label = p.diet_type),
    diets AS (
        SELECT *, {sql.is_top_diet()} FROM (
            SELECT diet_type, count(*) AS recipe_count,
                {sql.format_per_macro(sql.exact_mean("{m}_g") + " AS avg_{m}_g")}
            FROM {sql.impute_table("corrected")} GROUP BY ALL))
    SELECT label, label_rows, diets.*
    FROM labels JOIN ends USING (label) JOIN diets ON diet_type = meant"""


def trim_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers until convergence, write the remaining rows, and return one row per round."""
    output_dir = new_scratch_path(spark, "stable")
    return curation.write_iteratively_trimmed(raw_recipes(spark, data_dir), output_dir)


def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each diet's means and protein rank across the three cleaning profiles."""
    return insights.compare_profiles(raw_recipes(spark, data_dir))


COMPARE_CLEANING_PROFILES_SQL = f"""
    WITH {sql.IMPUTED_CTE}, {sql.TRIMMED_CTE},
    profiles AS (
        SELECT 'impute' AS profile, * FROM imputed
        UNION ALL SELECT 'trim', * FROM trimmed
        UNION ALL SELECT 'raw', * FROM unfilled)
    SELECT *, row_number() OVER (
        PARTITION BY profile ORDER BY avg_protein_g DESC NULLS LAST, diet_type) AS protein_place
    FROM (
        SELECT profile, diet_type, count(*) AS recipe_count, {sql.ROUNDED_MEANS}
        FROM profiles WHERE diet_type IS NOT NULL GROUP BY ALL)"""


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw recipes with a reproducible random sample of 12 values per macro nulled."""
    return synthetic.inject_nulls(raw_recipes(spark, data_dir).select(*_RECIPE))
