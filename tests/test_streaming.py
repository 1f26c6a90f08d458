"""Tests for streaming jobs covering late data, duplicate input and mid-batch failures."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from larder.plans.backlog import PendingFile, process_backlog
from larder.plans.refresh import refresh_stores
from larder.queries import streams
from larder.sources.journal import open_rejected_uploads_journal
from larder.sources.landing import LandingZone
from larder.sources.stores import Stores
from larder.sources.tables import TABLE_SCHEMAS, read_table
from larder.streaming.arrivals import (
    UploadWatcher,
    make_table_snapshot_reader,
    make_zone_snapshot_reader,
)
from larder.streaming.file_drops import FileWatcher
from larder.streaming.recipes import DietAverages, ProteinLeaderboard
from larder.streaming.requests import RecipeViews, SearchTraffic
from larder.workspace import create_local_df
from tests.comparison import assert_matches_sql
from tests.tables import HEADER, recipe_rows, stored_recipes


class Inbox:
    """A Parquet streaming source that tests feed by appending rows of one table."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.path = str(folder / "inbox")
        self.schema = TABLE_SCHEMAS[table]

    def deliver(self, rows):
        create_local_df(self.spark, rows, self.schema).coalesce(2).write.parquet(
            self.path, "append"
        )
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def stop(*_args):
    raise RuntimeError("stopped by the test")


def list_parquet_files(*folders: Path) -> set[Path]:
    return {path for folder in folders for path in folder.rglob("*.parquet")}


def test_upload_watcher_handles_restarts_and_late_events(spark, tmp_path, monkeypatch):
    zone = LandingZone(spark, f"{tmp_path}/zone")
    stores = Stores(spark, f"{tmp_path}/stores")
    watcher = UploadWatcher(
        spark, make_zone_snapshot_reader(zone), f"{tmp_path}/state", stores
    )

    def publish(day, *rows, **location):
        raw_df = recipe_rows(
            spark,
            *((diet, "Stew", "thai", protein_g, 1, 1) for diet, protein_g in rows),
        )
        zone.publish(raw_df, landed_at=datetime(2024, 6, day), **location)

    def process_pending_events():
        watcher.start(zone.notice_stream()).awaitTermination()

    def get_protein_by_id():
        return {row.id: row.protein_g for row in stores.recipes.read().collect()}

    process_pending_events()
    publish(2, ("vegan", 40))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(stores.recipes, "upsert_newer", stop)
        process_pending_events()
    assert (
        stores.diets.read().count(),
        get_protein_by_id(),
        watcher.receipts().count(),
    ) == (1, {}, 0)

    publish(1, ("vegan", 20), ("keto", 90))
    publish(3, ("vegan", 99), container="staging")
    process_pending_events()
    assert get_protein_by_id() == {"vegan-0": 40.0, "keto-1": 90.0}
    assert sorted(row.total_recipes for row in watcher.receipts().collect()) == [1, 2]

    files_before = list_parquet_files(tmp_path)
    process_pending_events()
    assert list_parquet_files(tmp_path) == files_before

    # A late event must not overwrite rows written by a newer on-demand refresh.
    refresh_stores(spark, zone.locate("staging"), stores, datetime(2024, 6, 9))
    publish(4, ("vegan", 5), ("keto", 6))
    process_pending_events()
    assert get_protein_by_id() == {"vegan-0": 99.0, "keto-1": 6.0}


def test_out_of_order_events_produce_same_store_contents(spark, odd_tables, tmp_path):
    stores = Stores(spark, f"{tmp_path}/stores")
    stores.diets.upsert(read_table(spark, odd_tables, "stored_diets"))
    stores.recipes.upsert(read_table(spark, odd_tables, "stored_recipes"))
    snapshot_reader = make_table_snapshot_reader(
        read_table(spark, odd_tables, "upload_rows")
    )
    watcher = UploadWatcher(spark, snapshot_reader, f"{tmp_path}/state", stores)
    events_by_id = {
        row.upload_id: row for row in read_table(spark, odd_tables, "uploads").collect()
    }
    source = Inbox(spark, tmp_path, "uploads")

    for upload_ids in ([3, 4], [2, 5, 3], [6], [1, 7]):
        watcher.start(
            source.deliver(map(events_by_id.get, upload_ids))
        ).awaitTermination()
    files_before = list_parquet_files(tmp_path / "stores", tmp_path / "state")
    watcher.start(source.deliver(events_by_id.values())).awaitTermination()

    assert list_parquet_files(tmp_path / "stores", tmp_path / "state") == files_before
    assert_matches_sql(stores.diets.read(), streams.REFRESH_ON_ARRIVAL_SQL, odd_tables)
    assert_matches_sql(
        stores.recipes.read(), streams.REFRESH_AFTER_RESTART_SQL, odd_tables
    )
    assert_matches_sql(
        watcher.receipts(), streams.STREAM_REFRESH_RECEIPTS_SQL, odd_tables
    )


@pytest.mark.parametrize(
    ("job_type", "table", "statement"),
    [
        (DietAverages, "recipe_rows", streams.STREAM_DIET_AVERAGES_SQL),
        (ProteinLeaderboard, "recipe_rows", streams.STREAM_TOP_PROTEIN_SQL),
        (SearchTraffic, "search_requests", streams.STREAM_SEARCH_TRAFFIC_SQL),
        (RecipeViews, "lookup_requests", streams.STREAM_RECIPE_VIEWS_SQL),
    ],
    ids=["averages", "board", "traffic", "views"],
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, odd_tables, tmp_path, monkeypatch, job_type, table, statement
):
    spark_or_store = spark
    if job_type is RecipeViews:
        spark_or_store = Stores(spark, f"{tmp_path}/stores").recipes
        spark_or_store.upsert(read_table(spark, odd_tables, "stored_recipes"))
    job = job_type(spark_or_store, str(tmp_path / "job"))
    rows = read_table(spark, odd_tables, table).collect()
    source = Inbox(spark, tmp_path, table)
    original_replace = job.table.replace

    # The request logs end with duplicates of their first rows, so those arrive after the restart.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            job.table,
            "replace",
            lambda df, **kwargs: stop(original_replace(df, **kwargs)),
        )
        job.start(source.deliver(rows[:200])).awaitTermination()
    assert job.table.read().count() > 0
    job.start(source.deliver(rows[200:])).awaitTermination()
    assert_matches_sql(job.table.read(), statement, odd_tables)


def test_job_with_trigger_interval_keeps_running(spark, tmp_path):
    job = ProteinLeaderboard(spark, str(tmp_path / "job"))
    source = Inbox(spark, tmp_path, "recipe_rows")
    first_row, second_row = recipe_rows(
        spark, *[("keto", "Stew", "thai", 9, 1, 1)] * 2
    ).collect()
    query = job.start(source.deliver([second_row]), interval="100 milliseconds")
    try:
        query.processAllAvailable()
        source.deliver([first_row])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(job.table.read().select("place", "record_id").collect()) == [
        (1, 0),
        (2, 1),
    ]


def test_views_batch_rewrites_only_affected_date_partition(spark, tmp_path):
    store = Stores(spark, f"{tmp_path}/stores").recipes
    store.upsert(
        stored_recipes(
            spark, *((d, "Stew", "", 1.0, 1.0, 1.0) for d in ("keto", "dash"))
        )
    )
    job = RecipeViews(store, f"{tmp_path}/job")
    source = Inbox(spark, tmp_path, "lookup_requests")
    views = [(1, datetime(2024, 6, 1), "keto-0"), (2, datetime(2024, 6, 2), "dash-1")]
    job.start(source.deliver(views)).awaitTermination()
    # Corrupt the other diet's file so the next batch fails unless it prunes that partition.
    next(tmp_path.glob("stores/**/diet=dash/*/*.parquet")).write_text("unreadable")
    job.start(source.deliver([(3, datetime(2024, 6, 1), "keto-0")])).awaitTermination()
    rewritten_partitions = Path(job.table.current_path()).glob("view_date=*")
    assert [partition.name for partition in rewritten_partitions] == [
        "view_date=2024-06-01"
    ]
    assert dict(job.table.read().select("id", "view_count").collect()) == {
        "keto-0": 2,
        "dash-1": 1,
    }


def test_invalid_upload_is_logged_once_and_does_not_block_later_uploads(
    spark, tmp_path
):
    zone = LandingZone(spark, f"{tmp_path}/zone")
    stores = Stores(spark, f"{tmp_path}/stores")
    valid_df = recipe_rows(spark, ("keto", "Stew", "thai", 9, 1, 1))
    for upload_df in (valid_df.drop("fat_g"), valid_df):
        zone.publish(upload_df)
        watcher = UploadWatcher(
            spark, make_zone_snapshot_reader(zone), f"{tmp_path}/state", stores
        )
        watcher.start(zone.notice_stream()).awaitTermination()
    (rejected,) = watcher.rejected.read().collect()
    assert "missing columns: ['fat_g']" in rejected.reason
    assert watcher.receipts().count() == stores.recipes.read().count() == 1


def test_file_watcher_processes_each_write_exactly_once(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path))
    stores = Stores(spark, f"{tmp_path}/stores")
    (tmp_path / "datasets").mkdir()
    valid_csv = f"{HEADER}\nketo,Stew,thai,9,1,1\n"
    for text in (valid_csv, f'{valid_csv}dash,"cut', valid_csv):
        (tmp_path / "datasets" / "recipes.csv").write_text(text)
        watcher = FileWatcher(zone, f"{tmp_path}/state", stores)
        assert (watcher.poll() is not None, watcher.poll()) == (text == valid_csv, None)
    assert sorted(row.refresh_no for row in watcher.receipts.read().collect()) == [1, 2]
    assert watcher.rejected.read().count() == stores.recipes.read().count() == 1
    published_event = zone.publish(
        recipe_rows(spark, ("keto", "Stew", "thai", 9, 1, 1))
    )
    assert zone.locate() == zone.path_of(published_event)


def test_backlog_resumes_after_failure_without_duplicate_log_entries(
    spark, tmp_path, monkeypatch
):
    texts = [
        f"{HEADER}\nketo,a,b,1,1,1",
        f'{HEADER}\n\nx,"',
        "",
        f'{HEADER}\nketo,"c\nd",e,2,2,2',
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.csv").write_text(text)
    backlog = [
        PendingFile(f"{tmp_path}/{index}.csv", f"file {index}") for index in range(4)
    ]
    stores = Stores(spark, f"{tmp_path}/stores")
    state_dir = f"{tmp_path}/state"
    process_backlog(spark, backlog[:2], stores, state_dir)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(stores.recipes, "upsert", stop)
        process_backlog(spark, backlog, stores, state_dir)
    log_entries = sorted(process_backlog(spark, backlog, stores, state_dir).collect())
    assert [row.outcome for row in log_entries] == [
        "refreshed",
        "malformed",
        "bad_header",
        "refreshed",
    ]
    reasons = [
        row.reason
        for row in sorted(
            open_rejected_uploads_journal(spark, state_dir).read().collect()
        )
    ]
    assert reasons == ["malformed at line 3", "bad_header at line 1"]
    assert stores.recipes.read().select("recipe_name", "source").collect() == [
        ("c\nd", "file 3")
    ]
