"""Queries that replay tables through the streaming jobs, with restarts, and return their output."""

from pyspark.sql import DataFrame, SparkSession

from larder.queries import sql
from larder.queries.common import raw_recipes, create_seeded_stores
from larder.schema import LABEL_COLUMNS, MACROS
from larder.sources.landing import LandingZone, collect_upload_events
from larder.sources.plain_files import copy_file, write_upload_files
from larder.sources.stores import Stores
from larder.sources.tables import read_table
from larder.streaming.arrivals import UploadWatcher, make_table_snapshot_reader
from larder.streaming.file_drops import FileWatcher
from larder.streaming.recipes import DietAverages, OutlierAlerts, ProteinLeaderboard
from larder.streaming.requests import RecipeViews, SearchTraffic
from larder.streaming.running import replay
from larder.workspace import new_scratch_path

_STAMPS = f"{sql.format_iso_timestamp('landed_at')} AS generated_at, 'blob://datasets/recipes.csv' AS source"


def _watch_uploads(
    spark: SparkSession, data_dir: str, stores: Stores | None, instalments: int
) -> UploadWatcher:
    snapshot_reader = make_table_snapshot_reader(
        read_table(spark, data_dir, "upload_rows")
    )
    watcher = UploadWatcher(
        spark, snapshot_reader, new_scratch_path(spark, "watcher"), stores
    )
    replay(read_table(spark, data_dir, "uploads"), watcher.start, instalments)
    return watcher


def _build_final_store_sql(target_table: str, documents_sql: str) -> str:
    return f"""
        WITH {sql.UPLOAD_DIETS_CTE},
        latest AS ({documents_sql} QUALIFY row_number() OVER (
            PARTITION BY diet_type, id ORDER BY landed_at DESC, upload_id DESC) = 1)
        FROM latest UNION ALL FROM {target_table} ANTI JOIN latest USING (diet_type, id)"""


def refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both stores on each upload event and return the diet store's contents."""
    stores = create_seeded_stores(spark, data_dir, "diets", "recipes")
    _watch_uploads(spark, data_dir, stores, instalments=1)
    return stores.diets.read()


REFRESH_ON_ARRIVAL_SQL = _build_final_store_sql(
    "stored_diets",
    f"SELECT diet_type AS id, * EXCLUDE (upload_id, landed_at), {_STAMPS} FROM upload_diets",
)


def refresh_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both stores across a mid-stream restart and return the recipe store's contents."""
    stores = create_seeded_stores(spark, data_dir, "diets", "recipes")
    _watch_uploads(spark, data_dir, stores, instalments=2)
    return stores.recipes.read()


REFRESH_AFTER_RESTART_SQL = _build_final_store_sql(
    "stored_recipes",
    f"""SELECT {sql.RECIPE_FIELDS}, {_STAMPS}, row_position
    FROM {sql.add_positional_ids(sql.impute_table("uploaded", "upload_id"), "upload_id")}""",
)


def refresh_on_file_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each upload to a polled landing zone without an event and return the refresh results."""
    stores = create_seeded_stores(spark, data_dir, "diets", "recipes")
    uploads_df, upload_rows_df = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    upload_paths = write_upload_files(
        uploads_df, upload_rows_df, new_scratch_path(spark, "uploads")
    )
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    watcher = FileWatcher(zone, new_scratch_path(spark, "watcher"), stores)
    for upload in collect_upload_events(uploads_df):
        target_path = zone.plain_path(upload.container, upload.blob_name)
        copy_file(spark, upload_paths[upload.upload_id], target_path)
        watcher.poll()
    return watcher.receipts.read().drop("upload", "total_recipes", "generated_at")


REFRESH_ON_FILE_DROP_SQL = f"""
    WITH {sql.UPLOAD_DIETS_CTE},
    entries AS (
        SELECT upload_id, row_number() OVER (ORDER BY landed_at, upload_id) AS turn
        FROM dataset_uploads),
    written AS (
        FROM {sql.add_positional_ids(sql.parse_table("uploaded"), "upload_id")} JOIN entries USING (upload_id))
    SELECT turn AS refresh_no, {sql.BATCH_WRITE_COUNTS},
        (SELECT diet_type FROM upload_diets WHERE upload_id = e.upload_id AND is_highest_protein)
            AS highest_protein_diet,
        {sql.STORE_COUNTS_AFTER_BATCH}, 'blob://datasets/recipes.csv' AS source
    FROM entries e"""


def stream_refresh_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run summary log, with one entry per upload regardless of duplicate events."""
    return _watch_uploads(spark, data_dir, stores=None, instalments=2).receipts()


STREAM_REFRESH_RECEIPTS_SQL = f"""
    WITH {sql.UPLOAD_DIETS_CTE}
    SELECT upload_id, coalesce(sum(recipe_count), 0)::BIGINT AS total_recipes,
        count(diet_type) AS diet_count,
        max(diet_type) FILTER (is_highest_protein) AS highest_protein_diet, {_STAMPS}
    FROM dataset_uploads LEFT JOIN upload_diets USING (upload_id, landed_at)
    GROUP BY upload_id, landed_at"""


def stream_diet_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute mean macros per diet and flag the highest-protein diet."""
    job = DietAverages(spark, new_scratch_path(spark, "averages"))
    replay(
        raw_recipes(spark, data_dir).select("record_id", "diet_type", *MACROS),
        job.start,
    )
    return job.table.read()


STREAM_DIET_AVERAGES_SQL = f"""
    WITH {sql.PARSED_CTE}, {sql.IMPUTED_CTE},
    counts AS (
        SELECT diet_type, count(*) AS recipe_count,
            {sql.format_per_macro("count(*) - count({m}_g)", " + ")} AS filled_cells
        FROM parsed GROUP BY ALL)
    SELECT *, {sql.is_top_diet()}
    FROM counts
    JOIN (SELECT diet_type, {sql.ROUNDED_MEANS} FROM imputed GROUP BY ALL) USING (diet_type)"""


def stream_top_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally rank the highest-protein recipes per diet and cuisine."""
    job = ProteinLeaderboard(spark, new_scratch_path(spark, "board"))
    recipes_df = raw_recipes(spark, data_dir).select(
        "record_id", *LABEL_COLUMNS, "recipe_name", "protein_g"
    )
    replay(recipes_df, job.start)
    return job.table.read()


STREAM_TOP_PROTEIN_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT diet_type, cuisine_type,
        row_number() OVER (
            PARTITION BY diet_type, cuisine_type ORDER BY protein_g DESC, record_id) AS place,
        record_id, recipe_name, protein_g
    FROM parsed WHERE protein_g IS NOT NULL QUALIFY place <= 5"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for uploaded values outside the current dataset's outlier bounds."""
    job = OutlierAlerts(raw_recipes(spark, data_dir), new_scratch_path(spark, "alerts"))
    upload_rows_df = read_table(spark, data_dir, "upload_rows").select(
        "record_id", "upload_id", *MACROS
    )
    replay(upload_rows_df, job.start)
    return job.read()


STREAM_OUTLIER_ALERTS_SQL = f"""
    WITH {sql.TRIMMED_CTE},
    limits AS ({sql.format_per_macro("SELECT '{m}_g' AS macro, * FROM {m}_limits", " UNION ALL ")}),
    incoming AS {sql.parse_table("upload_rows")}
    SELECT record_id, macro, upload_id, grams, lower_bound, upper_bound
    FROM {sql.unpivot_macros("incoming")} JOIN limits USING (macro)
    WHERE grams < lower_bound OR grams > upper_bound"""


def stream_search_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search requests, rejected requests and distinct terms per hour and diet filter."""
    job = SearchTraffic(spark, new_scratch_path(spark, "traffic"))
    replay(read_table(spark, data_dir, "search_requests"), job.start)
    return job.table.read()


STREAM_SEARCH_TRAFFIC_SQL = f"""
    WITH {sql.SEARCHES_CTE}
    SELECT {sql.format_iso_timestamp("date_trunc('hour', requested_at)")} AS hour_start, diet_filter,
        count(*) AS request_count, count(*) FILTER (NOT is_valid) AS rejected_count,
        count(DISTINCT nullif(term, '')) AS distinct_terms
    FROM searches GROUP BY ALL"""


def stream_recipe_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed recipes per day and diet."""
    store = create_seeded_stores(spark, data_dir, "recipes").recipes
    job = RecipeViews(store, new_scratch_path(spark, "views"))
    replay(read_table(spark, data_dir, "lookup_requests"), job.start)
    return job.table.read()


STREAM_RECIPE_VIEWS_SQL = """
    SELECT requested_at::DATE AS view_date, diet_type,
        row_number() OVER (PARTITION BY view_date, diet_type ORDER BY count(*) DESC, id) AS place,
        id, recipe_name, count(*) AS view_count
    FROM (SELECT DISTINCT * FROM lookup_requests) JOIN stored_recipes ON id = recipe_id
    GROUP BY view_date, diet_type, id, recipe_name QUALIFY place <= 10"""
