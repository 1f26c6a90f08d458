"""A versioned Parquet table that supports full or partition overwrites during concurrent reads."""

import json
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources import files
from larder.workspace import create_local_df

# Readers must finish before this many subsequent writes, or their files may be deleted.
RETAINED_VERSIONS = 4

_COMMIT_MARKER = "_COMPLETE"


class VersionedTable:
    """A table that writes each version to a new directory and reads the latest committed one.

    Plain Parquet cannot merge, or overwrite the path it is reading. With versioning, an interrupted
    write leaves the previous version current. Each commit marker holds a manifest mapping
    partitions to version directories, so unchanged partitions are not copied. Partitions are named
    like ``diet=keto/bucket=0``, and their values must not require escaping. Concurrent writers are
    not supported.

    A writer only deletes superseded data that it wrote itself. Use ``superseded_paths`` to list
    data left by earlier writers.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self._written: set[str] = set()

    def current_path(self) -> str | None:
        """Return the current version's directory, or ``None`` before the first write."""
        return next((f"{self.path}/{version}" for version in self._latest(1)), None)

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        segments = (
            F.concat_ws("=", F.lit(column), column) for column in self.partition_by
        )
        return F.concat_ws("/", *segments).alias("partition")

    def partitions(self) -> dict[str, str]:
        """Map each current partition to the version that wrote it."""
        return next(iter(self._latest(1).values()), {})

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version or selected partitions of it. Empty before the first write."""
        paths = [
            files.escape_glob(self._folder(version, name))
            for name, version in self.partitions().items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def replace(self, df: DataFrame, keep_others: bool = False) -> None:
        """Overwrite the table with ``df``, which may be derived from ``read``.

        With ``keep_others``, only the partitions present in ``df`` are overwritten.
        """
        max_version = max(
            (int(name.partition("=")[2]) for name in self._versions()), default=0
        )
        version = f"version={max_version + 1:012d}"
        df.to(self.schema).write.partitionBy(self.partition_by).parquet(
            self._folder(version)
        )
        new_partitions = dict.fromkeys(self._stored_partitions(version), version)
        self._written.update(self._folder(version, name) for name in new_partitions)
        manifest_json = json.dumps(
            self.partitions() | new_partitions if keep_others else new_partitions
        )
        files.write_text(
            self.spark, self._folder(version, _COMMIT_MARKER), manifest_json
        )
        self.release()

    def release(self, kept_versions: int = RETAINED_VERSIONS) -> None:
        """Delete data written by this instance that no retained version references."""
        for path in self._written - self._in_use(max(kept_versions, 1)):
            files.delete_owned_dir(self.spark, path)
            self._written.remove(path)

    def superseded_paths(self) -> list[str]:
        """List older versions' data directories that the current version does not reference."""
        current_version = max(self._latest(1), default="")
        referenced_paths = self._in_use(1)
        older_versions = (
            version for version in self._versions() if version < current_version
        )
        paths = (
            self._folder(v, name)
            for v in older_versions
            for name in self._stored_partitions(v)
        )
        return [path for path in paths if path not in referenced_paths]

    def _in_use(self, num_versions: int) -> set[str]:
        manifests = self._latest(num_versions).values()
        return {
            self._folder(v, name)
            for manifest in manifests
            for name, v in manifest.items()
        }

    def _latest(self, count: int) -> dict[str, dict[str, str]]:
        """Return the manifests of the latest ``count`` committed versions, newest first."""
        manifests = {}
        for version in reversed(self._versions()):
            if files.exists(
                self.spark, marker_path := self._folder(version, _COMMIT_MARKER)
            ):
                manifests[version] = json.loads(
                    files.read_text(self.spark, marker_path)
                )
                if len(manifests) == count:
                    break
        return manifests

    def _stored_partitions(self, version: str) -> list[str]:
        names = [""]
        for column in self.partition_by:
            names = [
                f"{parent}/{child}".lstrip("/")
                for parent in names
                for child in files.list_child_names(
                    self.spark, self._folder(version, parent)
                )
                if child.startswith(f"{column}=")
            ]
        return names

    def _versions(self) -> list[str]:
        names = files.list_child_names(self.spark, self.path)
        if any(re.fullmatch(r"v\d{12}", name) for name in names):
            raise ValueError(
                f"{self.path} has an older layout; load its rows into a new table"
            )
        return [name for name in names if re.fullmatch(r"version=\d{12}", name)]

    def _folder(self, version: str, name: str = "") -> str:
        return f"{self.path}/{version}/{name}".rstrip("/")
