"""Schemas and readers for the Parquet tables of raw recipes, store exports and request logs."""

from pyspark.sql import DataFrame, SparkSession

from larder.schema import (
    RAW_COLUMNS,
    DIET_DOCUMENT_SCHEMA,
    UPLOAD_EVENT_SCHEMA,
    RECIPE_DOCUMENT_SCHEMA,
)

_RAW_COLUMNS_DDL = ", ".join(f"{column} string" for column in RAW_COLUMNS)
_REQUEST_COLUMNS_DDL = "request_id bigint, requested_at timestamp_ntz"

TABLE_SCHEMAS = {
    "recipe_rows": f"record_id bigint, {_RAW_COLUMNS_DDL}",
    "uploads": UPLOAD_EVENT_SCHEMA,
    "upload_rows": f"record_id bigint, upload_id bigint, {_RAW_COLUMNS_DDL}",
    "csv_files": "file_id bigint, container string, blob_name string, header_line string",
    "csv_lines": "line_id bigint, file_id bigint, line_text string",
    "stored_recipes": RECIPE_DOCUMENT_SCHEMA,
    "stored_diets": DIET_DOCUMENT_SCHEMA,
    "search_requests": f"{_REQUEST_COLUMNS_DDL}, q string, diet_type string, page string, page_size string",
    "lookup_requests": f"{_REQUEST_COLUMNS_DDL}, recipe_id string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for validation and profiling."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(input_dir)
