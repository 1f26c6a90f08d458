from collections import Counter

import pyarrow.parquet as pq
import pytest

from larder.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpora import documents, generate_text

EDGE_CASE_ROWS = [
    (None, None),
    (None, "no id"),
    (1, ""),
    (2, "é" * 500_000),
    (3, "twin"),
    (3, "twin"),
]
ROWS = EDGE_CASE_ROWS + [
    (n, "same" if n % 3 == 0 else generate_text(n, 5)) for n in range(10, 505)
]


def collect_shard_assignments(df):
    return {(row.shard, row.slot): (row.doc_id, row.text) for row in df.collect()}


def test_written_shards_are_balanced_complete_and_sorted_by_slot(spark, tmp_path):
    output_dir = tmp_path / "shards [1]"
    written_df = write_shards(
        documents(spark, ROWS), str(output_dir), 4, bucket_bytes=150_000
    )
    assignments = collect_shard_assignments(written_df)
    assert Counter(assignments.values()) == Counter(ROWS)
    assert set(assignments) == {
        (s, slot) for s in range(4) for slot in range(126 if s == 0 else 125)
    }
    assert written_df.first()["bucket"] == "extra"
    part_files = sorted((output_dir / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for path in part_files
        for slot in pq.ParquetFile(path).read()["slot"].to_pylist()
    ]
    assert len(part_files) > 1 and slots == list(range(125))
    duplicates_per_shard = Counter(
        shard for (shard, _), (_, text) in assignments.items() if text == "same"
    )
    assert min(duplicates_per_shard.values()) > 25


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs_df = documents(spark, ROWS)
    baseline = collect_shard_assignments(shuffle_into_shards(docs_df, 3, seed=-1))
    assert baseline == collect_shard_assignments(
        shuffle_into_shards(docs_df.repartition(7), 3, seed=-1)
    )
    assert baseline != collect_shard_assignments(
        shuffle_into_shards(docs_df, 3, seed=2)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_handles_fewer_rows_than_shards(spark, tmp_path, count):
    written_df = write_shards(
        documents(spark, ROWS[:count]), str(tmp_path / "shards"), 5
    )
    assert set(collect_shard_assignments(written_df)) == {
        (shard, 0) for shard in range(count)
    }


def test_bucket_permutations_are_uniformly_distributed():
    permutation_counts = Counter(
        tuple(fisher_yates(4, seed, bucket=3)) for seed in range(12_000)
    )
    assert len(permutation_counts) == 24
    assert sum((count - 500) ** 2 / 500 for count in permutation_counts.values()) < 50
