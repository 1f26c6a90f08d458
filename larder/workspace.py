"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staging_dir: ContextVar[str | None] = ContextVar("stash_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_temp_dir()


@functools.cache
def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="larder-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly compute ``frame`` and truncate its lineage. Best for narrow rows reread in full."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return frame.checkpoint()


def pin_plan(frame: DataFrame) -> DataFrame:
    """Pin the plan of ``frame`` so all passes reuse its range partition bounds and shuffle files.

    Unlike a checkpoint, this does not store an extra copy of the data.
    """
    spark, jdf = frame.sparkSession, frame._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back. Best for wide rows that allow column pruning."""
    spark = frame.sparkSession
    path = f"{_staging_dir.get() or get_checkpoint_dir(spark)}/stash-{uuid.uuid4().hex}"
    frame.write.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(files.escape_glob(path))


def materialize_and_clean_shuffle(
    frame: DataFrame, compression: str | None = None
) -> DataFrame:
    """Materialize ``frame`` and delete its upstream shuffle files without waiting for GC."""
    materialized_df = materialize(pin_plan(frame), compression)
    frame._jdf.rdd().cleanShuffleDependencies(True)
    return materialized_df


@contextmanager
def temporary_stashes(spark: SparkSession) -> Iterator[None]:
    """Redirect ``materialize`` output to a temporary staging directory that is deleted on exit.

    Intended for jobs that write all their results before leaving the block.
    """
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        token = _staging_dir.set(temp_dir)
        try:
            yield
        finally:
            _staging_dir.reset(token)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and starts no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
