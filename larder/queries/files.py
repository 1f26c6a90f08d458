"""File I/O queries: land, read, export and generate recipe datasets."""

import math

from pyspark.sql import DataFrame, SparkSession

from larder.operators import documents, parsing, profiling, synthetic
from larder.operators.imputation import impute
from larder.operators.insights import with_ratios
from larder.queries import insights, sql
from larder.queries.common import (
    RUN_TIME,
    export_dataset_csv,
    create_landing_zone,
    raw_recipes,
    repartitioned_recipes,
)
from larder.schema import DATASET_CONTAINER, DATASET_FILE, REPORT_INPUT_COLUMNS
from larder.sources import exports
from larder.sources.csv_dataset import CsvDataset
from larder.sources.landing import LandingZone, collect_upload_events
from larder.sources.tables import read_table, read_table_as_stored
from larder.workspace import new_scratch_path

_PRESENT_CELLS = ", ".join(
    f"{sql.null_if_missing(column)} AS {column}" for column in sql.RAW_COLUMNS
)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset from CSV, normalize its headers and convert missing values to null."""
    dataset = CsvDataset(
        spark, export_dataset_csv(spark, data_dir), id_column="record_id"
    )
    return parsing.nullify_missing_values(dataset.scan())


NORMALIZE_HEADERS_SQL = f"SELECT record_id, {_PRESENT_CELLS} FROM recipe_rows"


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that the stored table has the columns the reports require, and select them."""
    stored_df = parsing.normalize_headers(
        read_table_as_stored(spark, data_dir, "recipe_rows")
    )
    return parsing.require_columns(stored_df, REPORT_INPUT_COLUMNS).select(
        "record_id", *REPORT_INPUT_COLUMNS
    )


REQUIRE_COLUMNS_SQL = """
    SELECT record_id, diet_type, cuisine_type, protein_g, carbs_g, fat_g FROM recipe_rows"""


def object_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset from the landing zone, with each record's row position and source."""
    return create_landing_zone(spark, data_dir).read_current().drop("upload_id")


OBJECT_SCAN_SQL = f"""
    SELECT row_number() OVER (ORDER BY record_id) - 1 AS row_position,
        'blob://datasets/recipes.csv' AS source, {_PRESENT_CELLS}
    FROM recipe_rows"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, columns and diets of the dataset loaded from the landing zone."""
    dataset = CsvDataset(spark, create_landing_zone(spark, data_dir).locate())
    return profiling.build_load_report(parsing.parse(dataset.scan()), dataset.headers)


LOAD_REPORT_SQL = f"""
    SELECT count(*) AS row_count, 8::BIGINT AS column_count,
        'Diet_type|Recipe_name|Cuisine_type|Protein(g)|Carbs(g)|Fat(g)|'
            || 'Extraction_day|Extraction_time' AS column_names,
        count(DISTINCT diet_type) AS diet_count,
        coalesce(string_agg(DISTINCT diet_type, '|' ORDER BY diet_type), '') AS diets
    FROM {sql.parse_table("recipe_rows", "NULL")}"""


def publish_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a CSV for each upload event and return the current snapshot at each location."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    upload_events = collect_upload_events(read_table(spark, data_dir, "uploads"))
    zone.publish_all(upload_events, read_table(spark, data_dir, "upload_rows"))
    return zone.read_current()


PUBLISH_SNAPSHOT_SQL = f"""
    WITH latest AS (
        FROM uploads QUALIFY row_number() OVER (
            PARTITION BY container, blob_name ORDER BY landed_at DESC, upload_id DESC) = 1)
    SELECT upload_id,
        row_number() OVER (PARTITION BY upload_id ORDER BY record_id) - 1 AS row_position,
        'blob://' || container || '/' || blob_name AS source, {_PRESENT_CELLS}
    FROM upload_rows JOIN latest USING (upload_id)"""


def enriched_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned recipes with both macro ratios to CSV and read the export back."""
    enriched = with_ratios(impute(repartitioned_recipes(spark, data_dir))).drop(
        "record_id"
    )
    path = new_scratch_path(spark, "enriched")
    exports.write_recipes_csv(enriched, path)
    return exports.read_csv_export(spark, path, enriched.schema)


ENRICHED_RECIPES_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT * EXCLUDE (record_id)
        REPLACE (nullif(diet_type, '') AS diet_type, nullif(cuisine_type, '') AS cuisine_type),
        {sql.RATIOS}
    FROM imputed"""


def summary_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the diet means to CSV and read the export back."""
    means = insights.avg_macros_by_diet(spark, data_dir)
    path = new_scratch_path(spark, "summary")
    exports.write_means_csv(means, path)
    return exports.read_csv_export(spark, path, means.schema)


SUMMARY_CSV_SINK_SQL = f"""
    SELECT * REPLACE (nullif(diet_type, '') AS diet_type)
    FROM ({insights.AVG_MACROS_BY_DIET_SQL})"""


def _build_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parsing.parse(raw_recipes(spark, data_dir))
    return documents.build_results_envelope(
        parsed, DATASET_CONTAINER, DATASET_FILE, str(RUN_TIME)
    )


def results_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and explode the results envelope of uncleaned diet means, without writing to a file."""
    return documents.explode_results_envelope(_build_envelope(spark, data_dir))


RESULTS_ENVELOPE_SQL = insights.RAW_REPORT_SQL


def results_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results envelope to JSON, read it back and return its entries."""
    saved_envelope = exports.write_json(
        _build_envelope(spark, data_dir), new_scratch_path(spark, "results")
    )
    return documents.explode_results_envelope(saved_envelope)


RESULTS_JSON_SINK_SQL = insights.RAW_REPORT_SQL


def generate_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic dataset at least as large as the current one and return its rows."""
    rows_per_diet = math.ceil(
        raw_recipes(spark, data_dir).count() / len(synthetic.DIET_MEANS)
    )
    recipes = synthetic.generate_recipes(
        spark, max(rows_per_diet, synthetic.MIN_ROWS_PER_DIET)
    )
    exports.write_recipes_csv(
        recipes.drop("sample_id"), new_scratch_path(spark, "synthetic")
    )
    return recipes
