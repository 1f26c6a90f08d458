"""Tests that rows sorted per task stay bounded, even with few shuffle partitions configured."""

from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.refresh import refresh_stores
from larder.queries.stores import recipe_documents
from larder.schema import MACROS, UPLOAD_EVENT_SCHEMA
from larder.sources.landing import LandingZone
from larder.sources.stores import Stores
from larder.streaming.arrivals import UploadWatcher, make_table_snapshot_reader
from larder.streaming.running import await_all, replay
from larder.workspace import create_local_df
from tests.task_metrics import measure_shuffles

NUM_RECORDS = 120_000


@pytest.fixture
def session(spark):
    """Return a session with two shuffle partitions and ``NUM_RECORDS // 12`` rows per task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.larder.documentsPerTask", NUM_RECORDS // 12)
    session.conf.set("spark.larder.sortedRowsPerTask", NUM_RECORDS // 12)
    return session


@pytest.fixture
def stores(session, tmp_path):
    return Stores(session, str(tmp_path / "stores"))


def make_reversed_recipes(session) -> DataFrame:
    """Build synthetic recipes in reverse order, with macros set to the expected row position."""
    return session.range(NUM_RECORDS - 1, -1, -1).selectExpr(
        "id * 50 AS record_id",
        "'keto' AS diet_type",
        "'Stew' AS recipe_name",
        "'thai' AS cuisine_type",
        *(f"string(id) AS {macro}" for macro in MACROS),
    )


def assert_numbered_in_order(stores: Stores) -> None:
    stored_df = stores.recipes.read()
    assert (
        stored_df.count()
        == stored_df.filter("row_position = protein_g").count()
        == NUM_RECORDS
    )


def test_row_numbering_is_distributed_on_upsert(session, stores, tmp_path):
    make_reversed_recipes(session).write.parquet(str(tmp_path / "recipe_rows.parquet"))
    documents_df = recipe_documents(session, str(tmp_path))
    metrics = measure_shuffles(session, lambda: stores.recipes.upsert(documents_df))
    assert metrics.most_rows_in_a_task < 0.25 * NUM_RECORDS
    assert_numbered_in_order(stores)


def test_row_numbering_is_distributed_with_sparse_ids(session, stores, tmp_path):
    session.conf.set("spark.larder.smallSummaryBytes", 64 * 1024)
    sparse_df = make_reversed_recipes(session).withColumn(
        "record_id", F.expr("(record_id - 9999) * 1000003")
    )
    sparse_df.write.parquet(str(tmp_path / "recipe_rows.parquet"))
    metrics = measure_shuffles(
        session, lambda: stores.recipes.upsert(recipe_documents(session, str(tmp_path)))
    )
    assert metrics.most_rows_in_a_task < 0.25 * NUM_RECORDS
    assert_numbered_in_order(stores)


def notices(session, *upload_ids: int) -> DataFrame:
    rows = [(n, "datasets", "recipes.csv", datetime(2024, 7, n)) for n in upload_ids]
    return create_local_df(session, rows, UPLOAD_EVENT_SCHEMA)


def make_two_upload_watcher(
    session, stores: Stores, state_dir: str, max_task_rows: list[int]
) -> UploadWatcher:
    """Build a watcher that appends each recipe upsert's peak rows per task to ``max_task_rows``."""
    recipes_df = make_reversed_recipes(session).selectExpr(
        "*", "explode(array(1L, 2L)) AS upload_id"
    )
    instrumented_stores = Stores(
        session, stores.recipes.table.path.removesuffix("/recipes")
    )
    upsert = instrumented_stores.recipes.upsert_newer

    def instrumented_upsert(df: DataFrame) -> None:
        max_task_rows.append(
            measure_shuffles(session, lambda: upsert(df)).most_rows_in_a_task
        )

    instrumented_stores.recipes.upsert_newer = instrumented_upsert
    return UploadWatcher(
        session, make_table_snapshot_reader(recipes_df), state_dir, instrumented_stores
    )


def test_row_numbering_is_distributed_for_uploads_in_one_batch(
    session, stores, tmp_path
):
    max_task_rows = []
    watcher = make_two_upload_watcher(
        session, stores, str(tmp_path / "state"), max_task_rows
    )
    replay(notices(session, 1, 2), watcher.start, instalments=1)
    assert len(max_task_rows) == 1 and max(max_task_rows) < 0.25 * NUM_RECORDS
    assert_numbered_in_order(stores)


def test_row_numbering_is_distributed_after_restart(session, stores, tmp_path):
    input_dir = str(tmp_path / "inbox")
    max_task_rows = []
    for upload_id in (1, 2):
        notices(session, upload_id).write.parquet(input_dir, mode="append")
        watcher = make_two_upload_watcher(
            session, stores, str(tmp_path / "state"), max_task_rows
        )
        await_all(
            watcher.start(
                session.readStream.schema(UPLOAD_EVENT_SCHEMA).parquet(input_dir)
            )
        )
    assert len(max_task_rows) == 2 and max(max_task_rows) < 0.25 * NUM_RECORDS
    assert_numbered_in_order(stores)


def test_shuffle_partitions_are_not_coalesced_into_large_sorts(
    session, stores, tmp_path
):
    session.conf.set("spark.sql.shuffle.partitions", 200)
    input_dir = str(tmp_path / "inbox")
    max_task_rows = []
    for upload_id in (1, 2):
        notices(session, upload_id).write.parquet(input_dir, mode="append")
        watcher = make_two_upload_watcher(
            session, stores, str(tmp_path / "state"), max_task_rows
        )
        await_all(
            watcher.start(
                session.readStream.schema(UPLOAD_EVENT_SCHEMA).parquet(input_dir)
            )
        )
    assert len(max_task_rows) == 2 and max(max_task_rows) < 0.25 * NUM_RECORDS
    assert_numbered_in_order(stores)


def test_publish_and_refresh_are_distributed(session, stores, tmp_path):
    zone = LandingZone(session, str(tmp_path / "landing"))
    publish_metrics = measure_shuffles(
        session, lambda: zone.publish(make_reversed_recipes(session))
    )
    assert publish_metrics.most_rows_in_a_task < 0.25 * NUM_RECORDS
    refresh_metrics = measure_shuffles(
        session, lambda: refresh_stores(session, zone.locate(), stores)
    )
    assert refresh_metrics.most_rows_in_a_task < 0.4 * NUM_RECORDS
    assert_numbered_in_order(stores)
