"""Queries that rebuild the dataset's history from all of its uploads."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import history
from larder.operators.summary import Summary
from larder.plans import backfill
from larder.queries import sql
from larder.sources.tables import read_table
from larder.workspace import new_scratch_path


def _read_notifications_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    notifications = history.filter_notifications(read_table(spark, data_dir, "uploads"))
    return notifications, read_table(spark, data_dir, "upload_rows")


def _read_uploads_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[Summary, DataFrame]:
    notifications, upload_rows = _read_notifications_and_rows(spark, data_dir)
    return history.deduplicate_uploads(notifications), upload_rows


def backfill_diet_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diet documents of all uploads to a single history table and return it."""
    output_dir = new_scratch_path(spark, "history")
    return backfill.write_diet_history(
        *_read_notifications_and_rows(spark, data_dir), output_dir
    )


BACKFILL_DIET_HISTORY_SQL = f"""
    WITH {sql.UPLOAD_DIETS_CTE}
    SELECT * EXCLUDE (landed_at), {sql.format_iso_timestamp("landed_at")} AS valid_from,
        {sql.format_iso_timestamp("lead(landed_at) OVER in_time")} AS valid_to
    FROM upload_diets WINDOW in_time AS (PARTITION BY diet_type ORDER BY landed_at, upload_id)"""


def recipe_document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all versions of each positional recipe ID to a history table and return it."""
    output_dir = new_scratch_path(spark, "history")
    return backfill.write_recipe_history(
        *_read_notifications_and_rows(spark, data_dir), output_dir
    )


RECIPE_DOCUMENT_HISTORY_SQL = f"""
    WITH {sql.UPLOADED_CTE},
    occurrences AS (
        SELECT id, upload_id, landed_at, struct_pack(
            recipe_name := coalesce(recipe_name, 'nan'), cuisine_type := cuisine_type,
            {sql.format_per_macro("{m}_g := {m}_g")}) AS recipe
        FROM {sql.add_positional_ids(sql.parse_table("uploaded"), "upload_id")}),
    marked AS (
        SELECT *, lag(recipe) OVER (PARTITION BY id ORDER BY landed_at, upload_id) AS previous
        FROM occurrences),
    versions AS (
        SELECT *, count(*) FILTER (recipe IS DISTINCT FROM previous)
            OVER (PARTITION BY id ORDER BY landed_at, upload_id)::INT AS version_no
        FROM marked)
    SELECT id, version_no, recipe.*, first_upload_id, last_upload_id,
        version_no = max(version_no) OVER (PARTITION BY id) AS is_current
    FROM (
        SELECT id, version_no, recipe,
            first(upload_id ORDER BY landed_at, upload_id) AS first_upload_id,
            last(upload_id ORDER BY landed_at, upload_id) AS last_upload_id
        FROM versions GROUP BY ALL)"""

_SIDES = f"""{sql.UPLOADED_CTE},
    snapshots AS {sql.parse_table("uploaded")},
    steps AS (
        SELECT upload_id, lag(upload_id) OVER (ORDER BY landed_at, upload_id) AS previous_upload_id
        FROM dataset_uploads SEMI JOIN upload_rows USING (upload_id)),
    sides AS (
        SELECT steps.*, s.* EXCLUDE (upload_id), s.upload_id = steps.upload_id AS is_after
        FROM steps JOIN snapshots s ON s.upload_id IN (steps.upload_id, previous_upload_id))"""


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and unchanged recipes per diet between consecutive uploads."""
    return history.diff_uploads(*_read_uploads_and_rows(spark, data_dir))


UPLOAD_CHANGES_SQL = f"""
    WITH {_SIDES}
    SELECT upload_id, diet_type, previous_upload_id,
        sum(greatest(b - a, 0))::BIGINT AS added_count,
        sum(greatest(a - b, 0))::BIGINT AS removed_count, sum(least(a, b))::BIGINT AS kept_count
    FROM (
        SELECT upload_id, previous_upload_id, diet_type, cuisine_type, {sql.normalize_text("recipe_name")},
            protein_g, carbs_g, fat_g,
            count(*) FILTER (NOT is_after) AS a, count(*) FILTER (is_after) AS b
        FROM sides GROUP BY ALL)
    GROUP BY ALL"""


def macro_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each diet's macro distributions between consecutive uploads."""
    return history.macro_drift(*_read_uploads_and_rows(spark, data_dir))


MACRO_DRIFT_SQL = f"""
    WITH {_SIDES},
    gaps AS (
        SELECT *, count_if(is_after) OVER up_to / count_if(is_after) OVER whole
            - count_if(NOT is_after) OVER up_to / count_if(NOT is_after) OVER whole AS gap
        FROM {sql.unpivot_macros("sides")} WHERE grams IS NOT NULL
        WINDOW whole AS (PARTITION BY upload_id, diet_type, macro), up_to AS (whole ORDER BY grams))
    SELECT upload_id, diet_type, macro, previous_upload_id,
        count(*) FILTER (NOT is_after) AS count_before, count(*) FILTER (is_after) AS count_after,
        avg(grams) FILTER (NOT is_after) AS mean_before, avg(grams) FILTER (is_after) AS mean_after,
        max(abs(gap)) AS ks_distance
    FROM gaps GROUP BY ALL HAVING count_before > 0 AND count_after > 0"""


def approx_distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each diet's distinct recipe count, per upload and all-time."""
    return history.estimate_distinct_recipes(*_read_uploads_and_rows(spark, data_dir))
