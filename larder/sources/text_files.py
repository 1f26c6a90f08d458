"""Line and record numbering for text formats, which have no built-in row index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary
from larder.workspace import materialize

_SPLIT_COLUMNS = ("_path", "_offset")

# ``monotonically_increasing_id`` puts a row counter in the low bits and the partition ID above it.
_COUNTER_BITS = 33


def with_file_positions(
    scan_df: DataFrame, path_column: str | None = None
) -> DataFrame:
    """Add a 0-based ``row_position`` in file order to a projection of a CSV or text scan.

    Rows are materialized with a counter that is consecutive within each file split, then numbered
    from the cumulative split sizes without a shuffle. Later passes read the materialized data
    instead of reparsing the text. If set, ``path_column`` holds each row's source file path.
    """
    metadata = scan_df.metadataColumn("_metadata")
    split_columns = {
        "_path": metadata["file_path"],
        "_offset": metadata["file_block_start"],
    }
    df = materialize(
        scan_df.withColumns(
            {**split_columns, "_counter": F.monotonically_increasing_id()}
        )
    )
    offsets = _compute_split_offsets(df)
    df = df.withColumns(_split_key("_counter")).join(
        offsets.join_side, ["_task", "_split"]
    )
    df = df.withColumn("row_position", F.col("_counter") + F.col("_shift"))
    if path_column:
        df = df.withColumn(path_column, F.col("_path"))
    return df.drop(*_SPLIT_COLUMNS, "_counter", *offsets.frame.columns)


def _split_key(counter_column: str) -> dict[str, Column]:
    """Build a split's join key, hashing the path so that a million splits fit in a broadcast."""
    return {
        "_task": F.shiftright(counter_column, _COUNTER_BITS),
        "_split": F.xxhash64(*_SPLIT_COLUMNS),
    }


def _compute_split_offsets(df: DataFrame) -> Summary:
    """Compute each split's ``_shift``, the offset that converts row counters to row positions."""
    aggregations = F.count("*").alias("_rows"), F.min("_counter").alias("_first")
    split_sizes = Summary.fetch(df.groupBy(*_SPLIT_COLUMNS).agg(*aggregations))
    # Sort part numbers numerically: Spark only pads to five digits, so "part-100000" missorts as text.
    part_pattern = r"/part-(\d{1,18})[^/]*\z"
    file_order = (
        F.regexp_replace("_path", part_pattern, "/part-"),
        F.regexp_extract("_path", part_pattern, 1).try_cast("bigint"),
        *_SPLIT_COLUMNS,
    )
    cumulative_df = (
        RangePartitionedRows.of(split_sizes, *file_order)
        .with_running_sums((), _end="_rows")
        .frame
    )
    offsets_df = cumulative_df.withColumns(_split_key("_first"))
    offsets_df = offsets_df.selectExpr(
        "_task", "_split", "_end - _rows - _first AS _shift"
    )
    return (
        split_sizes.with_frame(offsets_df)
        if split_sizes.can_broadcast
        else Summary.store(offsets_df)
    )
