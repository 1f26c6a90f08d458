"""Process a backlog of CSV files, loading or rejecting each file independently.

All files are read and validated in one batch, each valid file is imputed separately, and each
store is merged once, with later files taking precedence. Outcomes are logged last, so an
interrupted run repeats its idempotent upserts, and a processed file is never read again.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import as_utc, format_iso_timestamp, time_literal
from larder.operators import archive
from larder.operators.summary import Summary
from larder.schema import DOCUMENT_KEY
from larder.sources import files
from larder.sources.csv_archive import CsvArchive, archive_from_files
from larder.sources.journal import Journal, open_rejected_uploads_journal
from larder.sources.stores import DocumentStore, Stores
from larder.workspace import materialize, temporary_stashes

log = logging.getLogger(__name__)

BAD_HEADER = "bad_header"
MALFORMED = "malformed"
EMPTY = "empty"
REFRESHED = "refreshed"

_OUTCOME_SCHEMA = (
    "path string, source string, outcome string, first_bad_line bigint, documents_written bigint, "
    "recipe_documents_written bigint, stored_diet_count bigint, stored_recipe_count bigint"
)


class PendingFile(NamedTuple):
    """A plain CSV file's path, the source recorded on its documents, and its multiline flag."""

    path: str
    source: str
    has_line_breaks: bool = True


def process_backlog(
    spark: SparkSession,
    backlog: Sequence[PendingFile],
    stores: Stores,
    state_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Refresh the stores from the files in order, and return the outcome log, keyed by ``path``.

    ``first_bad_line`` counts the header as line 1. Stored counts are the totals after each file.
    """
    outcome_journal = Journal(spark, f"{state_dir}/backlog", _OUTCOME_SCHEMA)
    processed = outcome_journal.read().filter(
        F.col("path").isin([file.path for file in backlog])
    )
    processed = {row.path for row in processed.select("path").collect()}
    pending = [file for file in backlog if file.path not in processed]
    if missing_paths := [
        file.path for file in pending if not files.is_file(spark, file.path)
    ]:
        raise FileNotFoundError(f"Not plain files: {missing_paths}")
    if pending:
        with temporary_stashes(spark):
            entries = _refresh(spark, pending, stores, as_utc(run_time))
        open_rejected_uploads_journal(spark, state_dir).append(
            (path, source, f"{outcome} at line {line or 1}")
            for path, source, outcome, line, *_ in entries
            if outcome in (BAD_HEADER, MALFORMED)
        )
        outcome_journal.append(entries)
    return outcome_journal.read()


def _refresh(
    spark: SparkSession,
    pending: Sequence[PendingFile],
    stores: Stores,
    run_time: datetime,
) -> list[tuple]:
    """Load valid files and return a journal entry for every file. File IDs index ``pending``."""
    multiline_ids = [
        file_id for file_id, file in enumerate(pending) if file.has_line_breaks
    ]
    csv_archive = archive_from_files(
        spark, {path: source for path, source, _ in pending}, multiline_ids
    )
    layouts = archive.detect_file_layouts(csv_archive.files)
    validation_results = _validate_files(csv_archive, layouts)
    valid_ids = [
        result.file_id for result in validation_results if result.outcome == REFRESHED
    ]

    valid_lines = csv_archive.lines.filter(F.col("file_id").isin(valid_ids))
    run_timestamp = time_literal(run_time)
    diets, recipes = archive.build_store_documents(
        valid_lines, layouts, format_iso_timestamp(run_timestamp)
    )
    counts = [
        _upsert(
            store,
            materialize(batch.withColumn("landed_at", run_timestamp)),
            len(pending),
        )
        for store, batch in ((stores.diets, diets), (stores.recipes, recipes))
    ]
    (diets_written, diet_totals), (recipes_written, recipe_totals) = counts
    log.info("Stored %d of %d waiting files", len(valid_ids), len(pending))
    return [
        (
            file.path,
            file.source,
            result.outcome,
            result.first_bad_line,
            *document_counts,
        )
        for file, result, *document_counts in zip(
            pending,
            validation_results,
            diets_written,
            recipes_written,
            diet_totals,
            recipe_totals,
            strict=True,
        )
    ]


def _validate_files(csv_archive: CsvArchive, layouts: Summary) -> list[Row]:
    """Return each file's ``outcome`` and ``first_bad_line``, ordered by file ID."""
    line_outcome = F.col("outcome")
    line_stats = (
        archive.parse_lines(csv_archive.lines, layouts)
        .groupBy("file_id")
        .agg(
            F.min(F.when(line_outcome == archive.MALFORMED, F.col("line_no"))).alias(
                "first_bad_line"
            ),
            F.count_if(line_outcome == archive.LOADED).alias("records"),
        )
    )
    file_outcome = (
        F.when(~F.col("is_usable"), BAD_HEADER)
        .when(F.col("first_bad_line").isNotNull(), MALFORMED)
        .when(F.col("records") > 0, REFRESHED)
        .otherwise(EMPTY)
    )
    file_stats = layouts.frame.join(line_stats, "file_id", "left")
    return sorted(
        file_stats.select(
            "file_id", file_outcome.alias("outcome"), "first_bad_line"
        ).collect()
    )


def _upsert(
    store: DocumentStore, batch: DataFrame, count: int
) -> tuple[list[int], list[int]]:
    """Upsert the batch. Return the documents written per file and the store size after each."""
    written_counts = dict(batch.groupBy("file_id").count().collect())
    existing = store.read()
    first_seen = batch.groupBy(*DOCUMENT_KEY).agg(F.min("file_id").alias("file_id"))
    insert_counts = (
        first_seen.join(existing, list(DOCUMENT_KEY), "left_anti")
        .groupBy("file_id")
        .count()
    )
    insert_counts, initial_count = dict(insert_counts.collect()), existing.count()
    if written_counts:
        store.upsert(batch.withColumnRenamed("file_id", "upload_id"))
    cumulative_inserts = accumulate(
        insert_counts.get(file_id, 0) for file_id in range(count)
    )
    return [written_counts.get(file_id, 0) for file_id in range(count)], [
        initial_count + n for n in cumulative_inserts
    ]
