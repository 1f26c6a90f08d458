"""Refresh the stores whenever a plain file is created or overwritten at a watched location.

Spark's file source ignores paths it has already seen, so the file's modification time and size are
polled instead. Each version of the file is processed or rejected once. Its journal entry is written
last and refreshes are idempotent, so the job can be stopped at any point.
"""

import logging
import time

from pyspark.sql import functions as F

from larder.plans.refresh import (
    REFRESH_RESULT_SCHEMA,
    RefreshResult,
    load_for_documents,
    store_documents,
)
from larder.schema import DATASET_CONTAINER, DATASET_FILE
from larder.sources import files
from larder.sources.csv_dataset import CsvDataset
from larder.sources.journal import Journal, open_rejected_uploads_journal
from larder.sources.landing import LandingZone, build_source_uri
from larder.sources.stores import Stores
from larder.workspace import temporary_stashes

log = logging.getLogger(__name__)


class FileWatcher:
    """Polls one file in a landing zone. Versions overwritten between polls are missed."""

    def __init__(
        self,
        zone: LandingZone,
        state_dir: str,
        stores: Stores,
        container: str = DATASET_CONTAINER,
        blob_name: str = DATASET_FILE,
    ):
        self.spark, self.stores = zone.spark, stores
        self.path = zone.plain_path(container, blob_name)
        self.source = build_source_uri(container, blob_name)
        schema = f"upload string, refresh_no bigint, {REFRESH_RESULT_SCHEMA}"
        self.receipts = Journal(self.spark, f"{state_dir}/file_receipts", schema)
        self.rejected = open_rejected_uploads_journal(self.spark, state_dir)

    def run(self, interval_seconds: float) -> None:
        """Poll at the given interval until interrupted."""
        while True:
            self.poll()
            time.sleep(interval_seconds)

    def poll(self) -> RefreshResult | None:
        """Refresh the stores if the file has changed since it was last processed."""
        file_state = files.file_state(self.spark, self.path)
        if file_state is None:
            return None
        upload_key = f"{self.source} of {file_state.modified_at.isoformat()}, {file_state.size} bytes"
        processed_df = (
            self.receipts.read()
            .select("upload")
            .union(self.rejected.read().select("upload"))
        )
        if not processed_df.filter(F.col("upload") == upload_key).isEmpty():
            return None
        with temporary_stashes(self.spark):
            try:
                parsed_df = load_for_documents(CsvDataset(self.spark, self.path))
            except (FileNotFoundError, ValueError) as error:
                log.warning("Rejected %s: %s", upload_key, error)
                self.rejected.append([(upload_key, self.source, str(error))])
                return None
            if files.file_state(self.spark, self.path) != file_state:
                log.info("%s is still being written", self.source)
                return None
            result = store_documents(
                parsed_df, self.stores, file_state.modified_at, self.source
            )
        self.receipts.append([(upload_key, self.receipts.read().count() + 1, *result)])
        return result
