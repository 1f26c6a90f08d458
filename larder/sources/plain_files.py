"""Write DataFrames as single CSV files, for consumers that cannot read Spark part files."""

import re
import shutil
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain
from urllib.parse import quote, unquote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.csv_cells import join_cells
from larder.operators.summary import Summary
from larder.schema import COLUMN_HEADERS, RAW_COLUMNS
from larder.sources import files


def write_files(headers: DataFrame, lines: DataFrame, folder: str) -> dict[int, str]:
    """Write one file per ``file_id`` and ``header_line`` in a new directory and return the paths.

    ``lines`` has ``file_id``, ``line_id`` and ``line_text``. A large file is sorted and written as
    part files in parallel. A single task then concatenates them, streaming as ``copy_file`` does,
    so prefer the landing zone for datasets that can remain as part files.
    """
    spark = lines.sparkSession
    header_lines = headers.select(
        "file_id", F.coalesce("header_line", F.lit("")).alias("line_text")
    )
    matched_lines = Summary.fetch(header_lines.select("file_id")).join_to(
        lines, ["file_id"], "left_semi"
    )
    output_df = header_lines.unionByName(matched_lines, allowMissingColumns=True)
    output_df = output_df.orderBy("file_id", F.asc_nulls_first("line_id"))
    output_df.select("file_id", "line_text").write.partitionBy("file_id").text(folder)

    parts_by_file = defaultdict(list)
    part_paths = map(unquote, spark.read.text(files.escape_glob(folder)).inputFiles())
    for path in sorted(
        part_paths, key=lambda path: int(re.findall(r"/part-(\d+)", path)[-1])
    ):
        parts_by_file[int(path.split("/")[-2].removeprefix("file_id="))].append(path)
    merged_paths = {
        file_id: f"{paths[0].rpartition('/')[0]}/whole.txt"
        for file_id, paths in parts_by_file.items()
        if len(paths) > 1
    }
    if merged_paths:
        _concatenate(
            spark,
            {
                target: parts_by_file[file_id]
                for file_id, target in merged_paths.items()
            },
        )
    return {
        file_id: paths[0] for file_id, paths in parts_by_file.items()
    } | merged_paths


def write_upload_files(
    uploads: DataFrame, upload_rows: DataFrame, folder: str
) -> dict[int, str]:
    """Write one CSV file per ``upload_id``, ordered by ``record_id``, and return the paths."""
    header = F.lit(",".join(COLUMN_HEADERS.values()))
    headers = (
        uploads.select("upload_id", header).distinct().toDF("file_id", "header_line")
    )
    lines = upload_rows.select("upload_id", "record_id", join_cells(RAW_COLUMNS))
    return write_files(headers, lines.toDF("file_id", "line_id", "line_text"), folder)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file in a Spark task, overwriting the target if it exists.

    The bytes are streamed through PyArrow, which supports fewer file systems than Spark.
    """
    _concatenate(spark, {target: [source]})


def _concatenate(
    spark: SparkSession, sources_by_target: Mapping[str, Sequence[str]]
) -> None:
    """Concatenate each target's sources in order, in one task per target with bounded memory."""

    def write_target(uris: list[str]) -> None:
        (target_fs, target_path), *sources = map(FileSystem.from_uri, uris)
        target_fs.create_dir(target_path.rpartition("/")[0])
        readers = (fs.open_input_stream(path, compression=None) for fs, path in sources)
        # Open the first source eagerly so that a missing file fails before the target is overwritten.
        readers = chain([next(readers)], readers)
        with target_fs.open_output_stream(target_path, compression=None) as writer:
            for reader in readers:
                with reader:
                    shutil.copyfileobj(reader, writer)

    copy_tasks = [
        [
            quote(files.qualify_path(spark, path), safe="/:@")
            for path in (target, *paths)
        ]
        for target, paths in sources_by_target.items()
    ]
    spark.sparkContext.parallelize(copy_tasks, len(copy_tasks)).foreach(write_target)
