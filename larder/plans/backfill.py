"""Backfill the history tables from all uploads. Reruns overwrite them, so they are idempotent."""

from pyspark.sql import DataFrame

from larder.operators import history
from larder.sources.exports import write_table


def write_diet_history(
    notifications: DataFrame, upload_rows: DataFrame, output_dir: str
) -> DataFrame:
    """Write the diet documents of every notified upload, with their validity periods."""
    diets = history.build_diet_history(
        history.deduplicate_uploads(notifications), upload_rows
    )
    return write_table(diets, f"{output_dir}/diet_history")


def write_recipe_history(
    notifications: DataFrame, upload_rows: DataFrame, output_dir: str
) -> DataFrame:
    """Write the version history of each recipe ID across all notified uploads."""
    versions = history.build_document_versions(
        history.deduplicate_uploads(notifications), upload_rows
    )
    return write_table(versions, f"{output_dir}/recipe_history")
