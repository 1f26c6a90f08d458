"""Inputs and settings shared across queries."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.functions.times import format_iso_timestamp, time_literal
from larder.operators.imputation import impute
from larder.operators.parsing import parse
from larder.operators.partitioning import repartition_small_scan
from larder.operators.trimming import trim
from larder.schema import DATASET_CONTAINER, DATASET_FILE
from larder.sources import exports
from larder.sources.landing import LandingZone, build_source_uri
from larder.sources.stores import Stores
from larder.sources.tables import read_table
from larder.workspace import new_scratch_path

# Use a fixed document timestamp so that query results can be compared.
RUN_TIME = datetime(2024, 7, 1)
SOURCE = build_source_uri(DATASET_CONTAINER, DATASET_FILE)


def provenance() -> tuple[Column, Column]:
    """Return the ``generated_at`` and ``source`` columns for the current dataset's documents."""
    return format_iso_timestamp(time_literal(RUN_TIME)), F.lit(SOURCE)


def raw_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current dataset as raw strings."""
    return read_table(spark, data_dir, "recipe_rows")


def repartitioned_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw recipes, repartitioning small inputs so writes and scoring use all cores."""
    return repartition_small_scan(raw_recipes(spark, data_dir), "record_id")


def parsed_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dataset, grouping missing labels as 'nan', without imputing or dropping rows."""
    return parse(raw_recipes(spark, data_dir), group_unknown=True)


def imputed_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply default cleaning (mean imputation) to the current dataset."""
    return impute(raw_recipes(spark, data_dir))


def trimmed_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply strict cleaning (drop incomplete rows and outliers) to the current dataset."""
    return trim(raw_recipes(spark, data_dir))


def export_dataset_csv(spark: SparkSession, data_dir: str) -> str:
    """Export the current dataset as CSV, including ``record_id``, and return the path."""
    path = new_scratch_path(spark, "dataset")
    exports.write_csv(
        exports.with_csv_headers(repartitioned_recipes(spark, data_dir)), path
    )
    return path


def create_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a landing zone and publish the current dataset to it."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    zone.publish(raw_recipes(spark, data_dir), landed_at=RUN_TIME)
    return zone


def create_seeded_stores(
    spark: SparkSession, data_dir: str, *store_names: str
) -> Stores:
    """Create writable stores, seeding those named (``diets``, ``recipes``) from exported tables."""
    stores = Stores(spark, new_scratch_path(spark, "stores"))
    seed_tasks = (
        partial(
            stores.by_name()[name].upsert, read_table(spark, data_dir, f"stored_{name}")
        )
        for name in store_names
    )
    run_concurrently(spark, *seed_tasks)
    return stores
