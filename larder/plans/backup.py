"""Export both stores as JSON documents, and restore them from an export.

    <folder>/diets/part-*.json
    <folder>/recipes/part-*.json
    <folder>/manifest/part-*.json

The manifest is the commit marker: it is cleared first, and the document count for each store is
written to it last.
"""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.sources import exports, files
from larder.sources.stores import DocumentStore, Stores
from larder.workspace import create_local_df, materialize, temporary_stashes

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = "store string, documents bigint"


def export_stores(spark: SparkSession, stores: Stores, folder: str) -> dict[str, int]:
    """Export all documents as JSON Lines, overwriting any earlier export. Return counts by store."""
    exports.write_json(
        create_local_df(spark, [], _MANIFEST_SCHEMA), f"{folder}/manifest"
    )
    counts = {}
    for name, store in stores.by_name().items():
        documents = store.read()
        exports.write_json(documents, f"{folder}/{name}")
        counts[name] = documents.count()
    manifest = create_local_df(spark, counts.items(), _MANIFEST_SCHEMA)
    exports.write_json(manifest.coalesce(1), f"{folder}/manifest")
    log.info("Exported %s to %s", counts, folder)
    return counts


def restore_stores(spark: SparkSession, folder: str, stores: Stores) -> dict[str, int]:
    """Upsert an export's documents, and return the counts by store.

    Raises ``ValueError`` before modifying either store if the export is incomplete or invalid.
    """
    expected_counts = {}
    if files.exists(spark, manifest_path := f"{folder}/manifest"):
        expected_counts = dict(
            spark.read.json(
                files.escape_glob(manifest_path), _MANIFEST_SCHEMA
            ).collect()
        )
    stores_by_name = stores.by_name()
    if not all(
        name in expected_counts and files.exists(spark, f"{folder}/{name}")
        for name in stores_by_name
    ):
        raise ValueError(f"There is no finished export at {folder}")
    with temporary_stashes(spark):
        validated = {
            n: _read_validated_export(
                spark, f"{folder}/{n}", stores_by_name[n], expected_counts[n]
            )
            for n in stores_by_name
        }
        counts = {
            name: stores_by_name[name].upsert(documents)
            for name, documents in validated.items()
        }
    log.info("Restored %s from %s", counts, folder)
    return counts


def _read_validated_export(
    spark: SparkSession, path: str, store: DocumentStore, expected_count: int
) -> DataFrame:
    schema = f"{store.document}, _unread string"
    raw_df = spark.read.json(
        files.escape_glob(path), schema, columnNameOfCorruptRecord="_unread"
    )
    invalid_metric = F.expr(
        "count_if(_unread IS NOT NULL OR id IS NULL OR diet_type IS NULL) AS faulty"
    )
    observation = Observation()
    documents = materialize(
        raw_df.observe(observation, invalid_metric, F.count("*").alias("found"))
    )
    if invalid_count := observation.get.get("faulty"):
        raise ValueError(
            f"{invalid_count} documents in {path} are unreadable or lack id or diet_type"
        )
    if (actual_count := observation.get.get("found", 0)) != expected_count:
        raise ValueError(
            f"{path} has {actual_count} documents, but {expected_count} were exported"
        )
    return documents.drop("_unread")
