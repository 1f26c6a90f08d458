"""Tests that every write path splits a large diet or file across multiple tasks."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from larder.plans.backlog import PendingFile, process_backlog
from larder.plans.refresh import refresh_stores
from larder.schema import UPLOAD_EVENT_SCHEMA
from larder.sources.plain_files import write_files
from larder.sources.stores import Stores
from larder.streaming.arrivals import UploadWatcher, make_table_snapshot_reader
from larder.streaming.running import replay
from larder.workspace import create_local_df
from tests.tables import stored_recipes
from tests.task_metrics import measure_shuffles

NUM_RECORDS = 3000


@pytest.fixture
def session(spark):
    """Return a session configured for ``NUM_RECORDS // 3`` documents per task."""
    session = spark.newSession()
    session.conf.set("spark.larder.documentsPerTask", NUM_RECORDS // 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def stores(session, tmp_path):
    return Stores(session, str(tmp_path / "stores"))


def write_keto_csv(path: Path, protein: int) -> str:
    path.write_text(
        "Diet_type,Protein(g),Carbs(g),Fat(g)\n" + f"keto,{protein},1,1\n" * NUM_RECORDS
    )
    return str(path)


def assert_merged_in_parts(stores: Stores, protein: int) -> None:
    stored_df = stores.recipes.read()
    expected = sorted((f"keto-{position}", protein) for position in range(NUM_RECORDS))
    assert sorted(stored_df.select("id", "protein_g").collect()) == expected
    rows_per_file = stored_df.groupBy(F.input_file_name()).count().collect()
    assert max(row_count for _, row_count in rows_per_file) < 0.4 * NUM_RECORDS


def test_merge_is_distributed_for_single_diet_backlog(session, stores, tmp_path):
    pending = [
        PendingFile(write_keto_csv(tmp_path / f"{n}.csv", n), "test", False)
        for n in (1, 2)
    ]
    process_backlog(session, pending, stores, str(tmp_path / "state"))
    assert_merged_in_parts(stores, protein=2)


def watch_two_uploads(
    session, stores: Stores, state_dir: Path, instalments: int
) -> None:
    recipes_df = session.range(2 * NUM_RECORDS).selectExpr(
        "id AS record_id",
        "id % 2 + 1 AS upload_id",
        "'keto' AS diet_type",
        *(
            f"string(id % 2 + 1) AS {macro}"
            for macro in ("protein_g", "carbs_g", "fat_g")
        ),
    )
    events = [(n, "datasets", "recipes.csv", datetime(2024, 7, n)) for n in (1, 2)]
    watcher = UploadWatcher(
        session, make_table_snapshot_reader(recipes_df), str(state_dir), stores
    )
    replay(
        create_local_df(session, events, UPLOAD_EVENT_SCHEMA),
        watcher.start,
        instalments,
    )


def test_merge_is_distributed_for_uploads_in_one_batch(session, stores, tmp_path):
    watch_two_uploads(session, stores, tmp_path / "state", instalments=1)
    assert_merged_in_parts(stores, protein=2)


def test_merge_is_distributed_after_restart(session, stores, tmp_path):
    watch_two_uploads(session, stores, tmp_path / "state", instalments=2)
    assert_merged_in_parts(stores, protein=2)


def test_plain_file_sort_is_distributed(session, tmp_path):
    headers = create_local_df(
        session, [(1, "n"), (2, "empty")], "file_id long, header_line string"
    )
    lines = session.range(NUM_RECORDS).selectExpr(
        "1L file_id", "-id line_id", "string(id) line_text"
    )
    paths, out_dir = {}, str(tmp_path / "files")
    metrics = measure_shuffles(
        session, lambda: paths.update(write_files(headers, lines, out_dir))
    )
    assert Path(paths[1].removeprefix("file://")).read_text().split() == [
        "n",
        *map(str, reversed(range(NUM_RECORDS))),
    ]
    assert Path(paths[2].removeprefix("file://")).read_text() == "empty\n"
    assert metrics.most_rows_in_a_task < 0.4 * NUM_RECORDS


def test_merge_is_distributed_for_single_diet_refresh(session, stores, tmp_path):
    result = refresh_stores(
        session, write_keto_csv(tmp_path / "recipes.csv", 5), stores
    )
    assert result.stored_recipe_count == NUM_RECORDS
    assert_merged_in_parts(stores, protein=5)


def test_merge_is_distributed_for_small_upsert_into_large_diet(session, stores):
    documents_df = stored_recipes(
        session, *[("keto", "Stew", "", 7.0, 1.0, 1.0)] * NUM_RECORDS
    )
    stores.recipes.upsert(documents_df)
    metrics = measure_shuffles(
        session, lambda: stores.recipes.upsert(documents_df.filter("id = 'keto-0'"))
    )
    assert metrics.most_rows_in_a_task < 0.4 * NUM_RECORDS
    assert_merged_in_parts(stores, protein=7)
