"""Append-only tables in which jobs record completed or rejected work."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder.sources import files
from larder.workspace import create_local_df


class Journal:
    """An append-only Parquet table keyed by its first column. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def read(self) -> DataFrame:
        """Return all entries, or an empty DataFrame if the table does not exist."""
        if not files.exists(self.spark, self.path):
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(files.escape_glob(self.path))

    def append(self, entries: Iterable[Sequence]) -> None:
        """Append a small batch as one file. Existing keys are skipped, so this is idempotent."""
        if entries := list(entries):
            new_df = create_local_df(self.spark, entries, self.schema)
            new_df = new_df.join(self.read(), new_df.columns[0], "left_anti")
            new_df.coalesce(1).write.parquet(self.path, mode="append")


def open_rejected_uploads_journal(spark: SparkSession, state_dir: str) -> Journal:
    """Open the journal of unreadable uploads, with each one's ID, source URI and reason."""
    return Journal(
        spark, f"{state_dir}/rejected", "upload string, source string, reason string"
    )
