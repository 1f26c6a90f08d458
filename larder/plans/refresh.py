"""Refresh the document stores from a dataset on demand, and purge stale documents."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import as_utc, format_iso_timestamp, time_literal
from larder.operators import documents
from larder.operators.imputation import (
    diet_totals,
    fill_null_macros,
    compute_imputed_means,
)
from larder.operators.parsing import parse
from larder.schema import REPORT_INPUT_COLUMNS
from larder.sources.csv_dataset import CsvDataset
from larder.sources.stores import DocumentStore, Stores
from larder.workspace import temporary_stashes

log = logging.getLogger(__name__)


class RefreshResult(NamedTuple):
    """Summary of a refresh, including write counts and the resulting store sizes."""

    documents_written: int
    recipe_documents_written: int
    total_recipes: int
    highest_protein_diet: str | None
    stored_diet_count: int
    stored_recipe_count: int
    generated_at: str
    source: str


REFRESH_RESULT_SCHEMA = (
    "documents_written bigint, recipe_documents_written bigint, total_recipes bigint, "
    "highest_protein_diet string, stored_diet_count bigint, stored_recipe_count bigint, "
    "generated_at string, source string"
)


def refresh_stores(
    spark: SparkSession,
    dataset_path: str,
    stores: Stores,
    run_time: datetime | None = None,
    source: str | None = None,
    diets_only: bool = False,
) -> RefreshResult:
    """Recompute the documents from a CSV dataset and upsert them, diets first.

    The whole dataset is read and validated before either store is modified. Upserts are
    idempotent, so rerunning completes a refresh that was interrupted between its two writes.
    """
    dataset = CsvDataset(spark, dataset_path)
    with temporary_stashes(spark):
        if diets_only:
            parsed = parse(dataset.scan(), group_unknown=True)
        else:
            parsed = load_for_documents(dataset)
        return store_documents(
            parsed, stores, as_utc(run_time), source or dataset_path, diets_only
        )


def store_documents(
    parsed: DataFrame,
    stores: Stores,
    run_time: datetime,
    source: str,
    diets_only: bool = False,
) -> RefreshResult:
    """Build and upsert the documents for a parsed dataset, and return the refresh result."""
    summary = _write_documents(parsed, stores, run_time, source, diets_only)
    result = RefreshResult(
        documents_written=summary.diet_count,
        recipe_documents_written=0 if diets_only else summary.total_recipes,
        total_recipes=summary.total_recipes,
        highest_protein_diet=summary.highest_protein_diet,
        stored_diet_count=stores.diets.read().count(),
        stored_recipe_count=stores.recipes.read().count(),
        generated_at=summary.generated_at,
        source=source,
    )
    log.info("Refreshed: %s", result)
    return result


def load_for_documents(dataset: CsvDataset) -> DataFrame:
    """Parse the dataset and add row positions, keeping only the columns recipe documents need."""
    unused_columns = set(dataset.columns) - {"recipe_name", *REPORT_INPUT_COLUMNS}
    parsed = dataset.load(
        lambda df: parse(df.drop(*unused_columns), group_unknown=True)
    )
    return documents.add_missing_columns(parsed)


def _write_documents(
    parsed: DataFrame, stores: Stores, run_time: datetime, source: str, diets_only: bool
) -> Row:
    """Upsert the dataset's documents and return the run summary."""
    provenance = format_iso_timestamp(time_literal(run_time)), F.lit(source)
    means = compute_imputed_means(diet_totals(parsed))
    final_means = documents.finalize_means(means).frame
    summary = (
        documents.summarize_run(final_means)
        .withColumn("generated_at", provenance[0])
        .first()
    )

    writes = {stores.diets: documents.diet_documents(final_means, *provenance)}
    if not diets_only:
        writes[stores.recipes] = documents.build_recipe_documents(
            fill_null_macros(parsed, means), *provenance
        )
    for store, batch in writes.items():
        if summary.total_recipes:
            # Set the revision so a late event for an older upload cannot overwrite this refresh.
            store.upsert(batch.withColumn("landed_at", time_literal(run_time)))
        else:
            store.create()
    return summary


def purge_stores(stores: Stores) -> DataFrame:
    """Purge all but the latest refresh from both stores; return kept/deleted counts per diet."""
    return _purge("diets", stores.diets).union(_purge("recipes", stores.recipes))


def _purge(name: str, store: DocumentStore) -> DataFrame:
    before = store.read().withColumn("is_after", F.lit(False))
    latest_refresh = store.purge_stale()
    snapshots = before.union(store.read().withColumn("is_after", F.lit(True)))
    return snapshots.groupBy(F.lit(name).alias("store"), "diet_type").agg(
        F.count_if("is_after").alias("kept_count"),
        (F.count_if(~F.col("is_after")) - F.count_if("is_after")).alias(
            "deleted_count"
        ),
        F.lit(latest_refresh).cast("string").alias("latest_refresh"),
    )
