"""Tests for partitioning and skew-handling operators, and for the physical plans that use them."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from larder import workspace
from larder.operators.ordering import RangePartitionedRows, with_positions
from larder.operators.partitioning import salted_join
from larder.operators.summary import (
    MAX_COLLECT_ROWS,
    SLICE_COLUMN,
    SMALL_BYTES_SETTING,
    Summary,
)
from larder.queries.catalog import QUERIES
from larder.sources import files
from larder.workspace import create_local_df
from tests.comparison import assert_same_rows


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def largest_share(df, group_col) -> float:
    sizes = [row["count"] for row in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_with_positions_handles_sparse_and_negative_ids(either_spark):
    rng = random.Random(4)
    ids = [
        *range(-9000, 9000, 7),
        *rng.sample(range(10**6, 2**62), 300),
        -(2**63),
        2**63 - 1,
    ]
    rows = [(record_id, rng.choice("aab")) for record_id in rng.sample(ids, len(ids))]
    numbered_df = with_positions(
        create_local_df(either_spark, rows, "record_id long, g string"), by=["g"]
    )
    expected = [
        (record_id, group, position)
        for group in "ab"
        for position, record_id in enumerate(sorted(n for n, g in rows if g == group))
    ]
    assert_same_rows(
        numbered_df.select("record_id", "g", "row_position").collect(), expected
    )


def test_running_aggregates_span_partitions(either_spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaab"), n, rng.randint(-9, 99)) for n in range(500)]
    summary = Summary.fetch(
        create_local_df(either_spark, rows, "g string, n int, v long")
    )
    ordered = RangePartitionedRows.of(summary, F.desc("n")).with_running_sums(
        ["g"], total="v"
    )
    result = (
        ordered.with_running_maxima([], top="v")
        .with_place()
        .frame.orderBy("place")
        .collect()
    )
    assert [row.n for row in result] == list(range(499, -1, -1))
    assert [row.top for row in result] == list(
        itertools.accumulate((r.v for r in result), max)
    )
    for group in "ab":
        group_rows = [row for row in result if row.g == group]
        assert [r.total for r in group_rows] == list(
            itertools.accumulate(r.v for r in group_rows)
        )


def test_range_partitions_stay_balanced_with_skewed_leading_sort_key(spark):
    skewed_df = spark.range(40_000).withColumn("position", F.least("id", F.lit(5)))
    assert (
        largest_share(
            RangePartitionedRows.of(skewed_df, "position", "id").sliced, SLICE_COLUMN
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 3 == 1, F.col("id") % 90
    )
    skewed_df = spark.range(0, 900, 1, 6).withColumn("key", join_key.cast("int"))
    lookup_df = spark.range(120).select(
        (F.col("id") % 60).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], how).collect(),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 60_000, 1, 16).withColumn(
        "key", F.greatest("id", F.lit(54_000))
    )
    joined_df = salted_join(skewed_df, session.range(60_000).toDF("key"), ["key"])
    assert (
        largest_share(joined_df.select(F.spark_partition_id().alias("task")), "task")
        < 0.4
    )


def test_only_summaries_within_size_threshold_are_broadcast(spark, capsys):
    session = spark.newSession()
    session.conf.set(SMALL_BYTES_SETTING, "30000")
    small_df = session.range(10)
    wide_df = small_df.withColumn("text", F.repeat(F.lit("x"), 20_000))
    large_df = session.range(2 * MAX_COLLECT_ROWS)
    for df, is_small in [(small_df, True), (large_df, False), (wide_df, False)]:
        summary = Summary.fetch(df)
        assert (summary.is_small, summary.frame.count()) == (is_small, df.count())
        assert (
            "SortMergeJoin"
            in get_physical_plan(summary.join_to(small_df, ["id"]), capsys)
        ) != is_small


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "spark.unset.folder")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors"):
        workspace.new_scratch_path(spark, "anything")


@pytest.mark.parametrize(
    "name", ["impute_recipes", "trim_outliers", "macro_ratios", "inject_nulls"]
)
def test_cleaning_queries_do_not_shuffle_recipes(spark, small_tables, capsys, name):
    plan = get_physical_plan(QUERIES[name].run(spark, small_tables), capsys)
    assert not re.search(r"\bExchange\b", plan)


def test_top_recipes_are_limited_and_pruned_before_shuffle(spark, small_tables, capsys):
    plan = get_physical_plan(
        QUERIES["top_protein_per_diet"].run(spark, small_tables), capsys
    )
    assert "row_number(), 5, Partial" in plan
    assert "fat_g:string" not in plan


def test_search_filters_are_pushed_down_to_scan(spark, small_tables, capsys):
    plan = get_physical_plan(QUERIES["page_totals"].run(spark, small_tables), capsys)
    assert (
        "EqualTo(diet_type,vegan)" in plan
        and "StringContains(recipe_name_lower,bowl)" in plan
    )
    assert "ReadSchema: struct<diet_type:string,recipe_name_lower:string>" in plan


def test_temporary_scope_deletes_only_files_materialized_inside_it(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.temporary_stashes(spark):
        temp_files = workspace.materialize(spark.range(3)).inputFiles()
        assert files.exists(spark, temp_files[0])
    assert not files.exists(spark, temp_files[0])
    assert retained_df.count() == 3
