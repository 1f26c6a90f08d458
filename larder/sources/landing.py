"""The landing zone, which stores dataset snapshots and their upload events.

    <root>/@snapshots/<container>/<file name>/<attempt>/upload_id=<n>/part-*.csv
    <root>/@notices/<landing time>-<n>.json
    <root>/<container>/<file name>, for plain files written by other programs

Snapshots are immutable. The upload event is written last, and readers discover snapshots only
through events, so publishing is atomic. Streams consume the events rather than the data because
Spark's file source ignores overwritten files.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.times import as_utc
from larder.operators.ordering import top_per_group
from larder.operators.parsing import nullify_missing_values
from larder.operators.partitioning import sort_in_bounded_partitions
from larder.schema import (
    RAW_COLUMNS,
    DATASET_CONTAINER,
    DATASET_FILE,
    UPLOAD_EVENT_SCHEMA,
)
from larder.sources import files
from larder.sources.csv_dataset import CsvDataset
from larder.sources.exports import CSV_OPTIONS, with_csv_headers
from larder.workspace import create_local_df

_EVENT_FILE_SCHEMA = f"{UPLOAD_EVENT_SCHEMA}, snapshot string"


def build_source_uri(container: str, blob_name: str) -> str:
    """Build the URI stored in a document's ``source`` field."""
    return f"blob://{container}/{blob_name}"


@dataclass(frozen=True, order=True)
class UploadEvent:
    """The arrival of one version of a file. Events sort by landing time, then upload ID."""

    landed_at: datetime
    upload_id: int
    container: str = DATASET_CONTAINER
    blob_name: str = DATASET_FILE
    snapshot: str = ""

    @property
    def source(self) -> str:
        """The source URI of the uploaded file."""
        return build_source_uri(self.container, self.blob_name)


def collect_upload_events(events_df: DataFrame) -> list[UploadEvent]:
    """Collect deduplicated events in landing order: one per upload, regardless of file size."""
    return sorted(
        UploadEvent(**row.asDict())
        for row in events_df.dropDuplicates(["upload_id"]).collect()
    )


class LandingZone:
    """Publishes and locates snapshots under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._notice_folder = f"{self.root}/@notices"

    def publish(
        self,
        rows: DataFrame,
        container: str = DATASET_CONTAINER,
        blob_name: str = DATASET_FILE,
        landed_at: datetime | None = None,
        order_by: str = "record_id",
    ) -> UploadEvent:
        """Publish the rows as a new upload that replaces the dataset at this location."""
        event = UploadEvent(
            as_utc(landed_at), uuid.uuid4().int >> 65, container, blob_name
        )
        rows = rows.withColumn("upload_id", F.lit(event.upload_id))
        return self.publish_all([event], rows, order_by)[0]

    def publish_all(
        self,
        events: Sequence[UploadEvent],
        rows: DataFrame,
        order_by: str = "record_id",
    ) -> list[UploadEvent]:
        """Write snapshots for unpublished uploads, then write their events in landing order.

        ``rows`` holds the records of all uploads, identified by ``upload_id``. All snapshots for a
        location are written in one pass, each split into part files according to its size.
        """
        existing_event_files = set(
            files.list_child_names(self.spark, self._notice_folder)
        )
        pending_by_location = defaultdict(list)
        for event in set(events):
            if _event_file_name(event) not in existing_event_files:
                pending_by_location[event.container, event.blob_name].append(event)
        written_events = sorted(
            event
            for location, pending_events in pending_by_location.items()
            for event in self._write_snapshots(location, pending_events, rows, order_by)
        )
        for event in written_events:
            payload = json.dumps(asdict(event), default=datetime.isoformat)
            files.write_text(
                self.spark, f"{self._notice_folder}/{_event_file_name(event)}", payload
            )
        return written_events

    def _write_snapshots(
        self,
        location: tuple[str, str],
        events: list[UploadEvent],
        rows: DataFrame,
        order_by: str,
    ) -> list[UploadEvent]:
        attempt_dir = "/".join(
            ["@snapshots", *map(_sanitize_path_segment, location), uuid.uuid4().hex]
        )
        records = rows.filter(
            F.col("upload_id").isin([event.upload_id for event in events])
        )
        records = with_csv_headers(
            sort_in_bounded_partitions(records, "upload_id", order_by).drop(order_by)
        )
        records.write.partitionBy("upload_id").csv(
            f"{self.root}/{attempt_dir}", **CSV_OPTIONS
        )

        written_events = [
            replace(e, snapshot=f"{attempt_dir}/upload_id={e.upload_id}")
            for e in events
        ]
        for event in written_events:
            if not files.exists(self.spark, self.path_of(event)):
                records.drop("upload_id").limit(0).write.csv(
                    self.path_of(event), **CSV_OPTIONS
                )
        return written_events

    def path_of(self, event: UploadEvent) -> str:
        """Return the snapshot directory of a published upload."""
        return f"{self.root}/{event.snapshot}"

    def plain_path(self, container: str, blob_name: str) -> str:
        """Return a plain file's path, sanitizing ``..`` segments to prevent path traversal."""
        segments = f"{container}/{blob_name}".split("/")
        return "/".join(
            [
                self.root,
                *(_sanitize_path_segment(s) if s == ".." else s for s in segments),
            ]
        )

    def notices(self) -> DataFrame:
        """Return all upload events published so far."""
        if not files.exists(self.spark, self._notice_folder):
            return create_local_df(self.spark, [], _EVENT_FILE_SCHEMA)
        return self.spark.read.json(
            files.escape_glob(self._notice_folder), schema=_EVENT_FILE_SCHEMA
        )

    def notice_stream(self, max_files_per_trigger: int = 32) -> DataFrame:
        """Return a stream of existing and future upload events."""
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", max_files_per_trigger
        )
        return reader.json(
            f"{files.escape_glob(self._notice_folder)}/*.json",
            schema=_EVENT_FILE_SCHEMA,
        )

    def latest_notices(self) -> DataFrame:
        """Return the latest upload event for each location."""
        newest_first = [F.desc("landed_at"), F.desc("upload_id")]
        latest_df = top_per_group(
            self.notices(), ["container", "blob_name"], newest_first, 1
        )
        return latest_df.drop("place")

    def locate(
        self, container: str = DATASET_CONTAINER, blob_name: str = DATASET_FILE
    ) -> str:
        """Return the path of the location's latest snapshot or plain file, whichever is newer."""
        matches_location = (F.col("container") == container) & (
            F.col("blob_name") == blob_name
        )
        latest = (
            self.notices()
            .filter(matches_location)
            .sort(F.desc("landed_at"), F.desc("upload_id"))
            .first()
        )
        file_state = files.file_state(self.spark, self.plain_path(container, blob_name))
        if file_state and (latest is None or file_state.modified_at > latest.landed_at):
            return self.plain_path(container, blob_name)
        if latest is not None:
            return self.path_of(UploadEvent(**latest.asDict()))
        raise FileNotFoundError(
            f"{build_source_uri(container, blob_name)} is not in {self.root}"
        )

    def read(self, event: UploadEvent) -> DataFrame:
        """Read a snapshot as raw string columns, plus ``row_position`` and ``upload_id``."""
        records = CsvDataset(self.spark, self.path_of(event), required=()).load()
        return records.withColumn("upload_id", F.lit(event.upload_id).cast("bigint"))

    def read_current(self) -> DataFrame:
        """Union the latest snapshot of every location, converting missing values to null."""
        schema = "upload_id bigint, row_position bigint, source string, " + ", ".join(
            f"{column} string" for column in RAW_COLUMNS
        )
        snapshots = [
            nullify_missing_values(self.read(event)).withColumn(
                "source", F.lit(event.source)
            )
            for event in collect_upload_events(self.latest_notices())
        ]
        union_by_name = functools.partial(
            DataFrame.unionByName, allowMissingColumns=True
        )
        return functools.reduce(
            union_by_name, snapshots, create_local_df(self.spark, [], schema)
        )


def _event_file_name(event: UploadEvent) -> str:
    return f"{event.landed_at:%Y%m%dT%H%M%S%f}-{event.upload_id}.json"


def _sanitize_path_segment(name: str) -> str:
    """Return the name if it is a safe, portable path segment, else a slug with a hash suffix."""
    slug = re.sub(r"[^\w.-]+", "-", name, flags=re.ASCII).lstrip("._-")[:100]
    if name and slug == name:
        return name
    return f"{slug}~{hashlib.sha256(name.encode()).hexdigest()[:16]}"
