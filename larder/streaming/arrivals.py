"""Refresh the stores whenever a dataset upload lands.

Each upload is a full snapshot and is recomputed independently of the others. Uploads in the same
micro-batch are processed together, so a backlog rewrites each store once.

Each batch writes the diet store, then the recipe store, then the receipts. An upload with a receipt
is never reprocessed. One without is processed in full, which is idempotent because a document is
only superseded by one from a later upload. Late or duplicate events are therefore safe, and the job
can be stopped at any point. Unreadable uploads are logged and do not block the others.
"""

import functools
import itertools
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import format_iso_timestamp
from larder.operators import documents
from larder.operators.history import filter_notifications
from larder.operators.imputation import (
    diet_totals,
    fill_null_macros,
    compute_imputed_means,
)
from larder.operators.ordering import with_positions
from larder.operators.parsing import parse
from larder.plans.refresh import load_for_documents
from larder.schema import DATASET_CONTAINER, DATASET_FILE
from larder.sources.csv_dataset import CsvDataset
from larder.sources.journal import Journal, open_rejected_uploads_journal
from larder.sources.landing import LandingZone, UploadEvent, collect_upload_events
from larder.sources.stores import REVISION_COLUMNS, Stores
from larder.streaming.running import for_each_batch
from larder.workspace import create_local_df, temporary_stashes

log = logging.getLogger(__name__)

RECEIPT_LOG_SCHEMA = (
    "upload_id bigint, total_recipes bigint, diet_count bigint, highest_protein_diet string, "
    "generated_at string, source string"
)
UPLOADS_PER_PASS = 32

# Returns the parsed records of the readable uploads, with ``upload_id`` and ``row_position``
# (``None`` if no upload is readable), and an error message for each unreadable upload.
SnapshotReader = Callable[
    [Sequence[UploadEvent]], tuple[DataFrame | None, dict[UploadEvent, str]]
]


def make_zone_snapshot_reader(zone: LandingZone) -> SnapshotReader:
    """Create a reader for a landing zone's CSV snapshots that validates each one separately."""

    def read_snapshots(
        events: Sequence[UploadEvent],
    ) -> tuple[DataFrame | None, dict[UploadEvent, str]]:
        valid_dfs, errors = [], {}
        for event in events:
            try:
                records = load_for_documents(
                    CsvDataset(zone.spark, zone.path_of(event))
                )
            except (FileNotFoundError, ValueError) as error:
                errors[event] = str(error)
            else:
                valid_dfs.append(
                    records.withColumn("upload_id", F.lit(event.upload_id).cast("long"))
                )
        return (
            functools.reduce(DataFrame.unionByName, valid_dfs) if valid_dfs else None
        ), errors

    return read_snapshots


def make_table_snapshot_reader(upload_rows: DataFrame) -> SnapshotReader:
    """Create a reader for uploads stored in one raw table with ``upload_id`` and ``record_id``."""

    def read_snapshots(
        events: Sequence[UploadEvent],
    ) -> tuple[DataFrame, dict[UploadEvent, str]]:
        requested_df = upload_rows.filter(
            F.col("upload_id").isin([e.upload_id for e in events])
        )
        return (
            parse(with_positions(requested_df, by=["upload_id"]), group_unknown=True),
            {},
        )

    return read_snapshots


class UploadWatcher:
    """Processes each upload of a file once. Without ``stores``, it only logs receipts."""

    def __init__(
        self,
        spark: SparkSession,
        read_snapshots: SnapshotReader,
        state_dir: str,
        stores: Stores | None = None,
        container: str = DATASET_CONTAINER,
        blob_name: str = DATASET_FILE,
    ):
        self.spark = spark
        self.read_snapshots = read_snapshots
        self.state_dir = state_dir
        self.stores = stores
        self.location = container, blob_name
        self.rejected = open_rejected_uploads_journal(spark, state_dir)
        self._receipts = Journal(spark, f"{state_dir}/receipts", RECEIPT_LOG_SCHEMA)

    def start(
        self, events_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over upload events."""
        matching_df = filter_notifications(events_df, *self.location)
        return for_each_batch(
            matching_df, self._process, f"{self.state_dir}/progress", interval
        )

    def receipts(self) -> DataFrame:
        """Return one row per completed upload."""
        return self._receipts.read()

    def _process(self, events_df: DataFrame) -> None:
        rejected_ids = self.rejected.read().select(F.col("upload").try_cast("bigint"))
        processed_ids = self.receipts().select("upload_id").union(rejected_ids)
        pending_events = collect_upload_events(
            events_df.join(processed_ids, "upload_id", "left_anti")
        )
        for events in itertools.batched(pending_events, UPLOADS_PER_PASS):
            with temporary_stashes(self.spark):
                records, errors = self.read_snapshots(events)
                for event, error in errors.items():
                    log.warning("Rejected upload %d: %s", event.upload_id, error)
                self.rejected.append(
                    (str(e.upload_id), e.source, errors[e]) for e in errors
                )
                if records is not None:
                    self._refresh(
                        [event for event in events if event not in errors], records
                    )

    def _refresh(self, events: Sequence[UploadEvent], records: DataFrame) -> None:
        group_keys = list(REVISION_COLUMNS)
        revisions = [(event.landed_at, event.upload_id) for event in events]
        uploads_df = create_local_df(
            self.spark, revisions, "landed_at timestamp_ntz, upload_id bigint"
        )
        generated_at = format_iso_timestamp("landed_at")
        source = F.lit(events[0].source)

        parsed_df = records.join(F.broadcast(uploads_df), "upload_id")
        means = compute_imputed_means(diet_totals(parsed_df, group_keys), group_keys)
        final_means_df = documents.finalize_means(means, group_keys).frame
        summaries_df = uploads_df.join(
            documents.summarize_run(final_means_df, group_keys), group_keys, "left"
        )
        counts = map(F.zeroifnull, ("total_recipes", "diet_count"))
        receipts = summaries_df.select(
            "upload_id", *counts, "highest_protein_diet", generated_at, source
        ).collect()

        if self.stores:
            imputed_df = fill_null_macros(parsed_df, means, group_keys)
            documents_by_store = {
                self.stores.diets: documents.diet_documents(
                    final_means_df, generated_at, source, group_keys
                ),
                self.stores.recipes: documents.build_recipe_documents(
                    imputed_df, generated_at, source, group_keys
                ),
            }
            for store, documents_df in documents_by_store.items():
                if any(total_recipes for _, total_recipes, *_ in receipts):
                    store.upsert_newer(documents_df)
                else:
                    store.create()

        self._receipts.append(receipts)
        for receipt in receipts:
            log.info(
                "Upload %d: %d recipe and %d diet documents, led by %s (%s, %s)",
                *receipt,
            )
