"""The diet and recipe document stores, keyed by (diet_type, id).

Both are partitioned by diet, then by ranges of the ID's numeric position suffix. A write only
rewrites the partitions containing its keys, and partition size stays bounded as a diet grows.
"""

import logging
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.text import as_column
from larder.operators.ordering import top_per_group
from larder.operators.partitioning import shuffle_partitions
from larder.schema import DIET_DOCUMENT_SCHEMA, DOCUMENT_KEY, RECIPE_DOCUMENT_SCHEMA
from larder.sources.versioned import VersionedTable
from larder.workspace import create_local_df

log = logging.getLogger(__name__)

# Identify the upload that wrote each document. ``generated_at`` is too coarse to order uploads.
REVISION_COLUMNS = {"landed_at": "timestamp_ntz", "upload_id": "bigint"}

# Size of each partition's position range. Changing it breaks existing stores.
POSITIONS_PER_BUCKET = 2**23

# Approximate number of documents (existing plus incoming) that one task merges into one file.
DOCUMENTS_PER_TASK_KEY = "spark.larder.documentsPerTask"
DEFAULT_DOCUMENTS_PER_TASK = 250_000

_PARTITION_COLUMN = "diet"
_BUCKET_COLUMN = "bucket"
_IS_NEW_COLUMN = "_is_new"
_TASK_COLUMN = "_task"


def diet_partition_value(diet_type: Column | str) -> Column:
    """Return a diet's partition value: its label if path-safe, otherwise the label's MD5 hash.

    The label is also stored in the data files, because an empty or very long label cannot be used
    as a directory name.
    """
    diet_type = as_column(diet_type)
    return F.when(diet_type.rlike(r"\A[a-z0-9-]{1,64}\z"), diet_type).otherwise(
        F.md5(diet_type)
    )


def _with_partition_columns(documents: DataFrame) -> DataFrame:
    """Add the partition columns derived from the document key."""
    position = F.zeroifnull(F.substring_index("id", "-", -1).try_cast("bigint"))
    bucket = F.floor(position / POSITIONS_PER_BUCKET)
    return documents.withColumns(
        {_PARTITION_COLUMN: diet_partition_value("diet_type"), _BUCKET_COLUMN: bucket}
    )


class DocumentStore:
    """A document collection with atomic writes."""

    def __init__(self, spark: SparkSession, path: str, document_schema: str):
        self.document = document_schema
        self.fields = StructType.fromDDL(document_schema).names
        revision_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in REVISION_COLUMNS.items()
        )
        table_schema = f"{document_schema}, {revision_ddl}, {_PARTITION_COLUMN} string, {_BUCKET_COLUMN} bigint"
        self.table = VersionedTable(
            spark, path, table_schema, [_PARTITION_COLUMN, _BUCKET_COLUMN]
        )

    def exists(self) -> bool:
        """Return whether the store has been created."""
        return self.table.current_path() is not None

    def create(self) -> None:
        """Create an empty store if it does not exist."""
        if not self.exists():
            self.table.replace(self.table.read())

    def read(self, diet_type: str | None = None) -> DataFrame:
        """Read all documents, or one diet's documents using partition pruning."""
        documents = self.table.read()
        if diet_type is not None:
            partition_filter = F.col(_PARTITION_COLUMN) == diet_partition_value(
                F.lit(diet_type)
            )
            documents = documents.filter(
                partition_filter & (F.col("diet_type") == diet_type)
            )
        return documents.select(*self.fields)

    def read_near(self, recipe_ids: DataFrame) -> DataFrame:
        """Read only the partitions that could contain the positional IDs in the ``id`` column."""
        keys = recipe_ids.select(
            "id", F.regexp_replace("id", r"-[0-9]+\z", "").alias("diet_type")
        )
        requested_df = (
            _with_partition_columns(keys).select(self.table.partition_name()).distinct()
        )
        existing_df = create_local_df(
            self.table.spark, zip(self.table.partitions()), "partition string"
        )
        partitions = {
            name for (name,) in requested_df.join(existing_df, "partition").collect()
        }
        return self.table.read(partitions).select(*self.fields)

    def upsert(self, documents: DataFrame) -> int:
        """Upsert documents by key and return the number of incoming documents.

        Incoming documents with the same key are deduplicated, keeping the highest ``upload_id``.
        """
        return self._merge(documents, [F.desc(_IS_NEW_COLUMN), F.desc("upload_id")])

    def upsert_newer(self, documents: DataFrame) -> int:
        """Upsert documents that have ``REVISION_COLUMNS`` and return the incoming count.

        Each key keeps the version from its latest upload, so calls are idempotent and
        order-independent. Documents without a revision have the lowest precedence.
        """
        return self._merge(
            documents,
            [F.desc_nulls_last(name) for name in (*REVISION_COLUMNS, _IS_NEW_COLUMN)],
        )

    def purge_stale(self) -> str | None:
        """Delete documents not written by the latest refresh and return its timestamp."""
        existing_df = self.table.read()
        earliest, latest = existing_df.agg(
            F.min("generated_at"), F.max("generated_at")
        ).first()
        if earliest != latest:
            self.table.replace(existing_df.filter(F.col("generated_at") == latest))
        return latest

    def _merge(self, documents: DataFrame, precedence: list[Column]) -> int:
        """Rewrite the affected partitions, keeping the first document per key by ``precedence``.

        Each file is sorted by key. Large partitions are split into several files, one per task.
        """
        incoming_df = _with_partition_columns(documents).withColumn(
            _IS_NEW_COLUMN, F.lit(1)
        )
        incoming_sizes = self._partition_sizes(incoming_df)
        existing_df = self.table.read(incoming_sizes)
        versions_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        versions_df = self._dealt(
            versions_df, incoming_sizes + self._partition_sizes(existing_df)
        )
        merged_df = top_per_group(
            versions_df,
            [_PARTITION_COLUMN, _BUCKET_COLUMN, *DOCUMENT_KEY, _TASK_COLUMN],
            precedence,
            1,
        )
        self.table.replace(merged_df, keep_others=True)
        incoming_count = incoming_sizes.total()
        log.info("Wrote %d documents to %s", incoming_count, self.table.path)
        return incoming_count

    def _partition_sizes(self, documents: DataFrame) -> Counter[str]:
        return Counter(
            dict(documents.groupBy(self.table.partition_name()).count().collect())
        )

    def _dealt(
        self, versions_df: DataFrame, partition_sizes: Counter[str]
    ) -> DataFrame:
        """Repartition documents into tasks of bounded size, colocating all versions of a key.

        Large partitions are split by key hash in proportion to their size; small ones share a task.
        """
        spark = self.table.spark
        max_task_size = int(
            spark.conf.get(DOCUMENTS_PER_TASK_KEY, str(DEFAULT_DOCUMENTS_PER_TASK))
        )
        target_task_size = min(
            partition_sizes.total() / shuffle_partitions(spark), max_task_size
        )
        assignments = []
        num_tasks = 0
        remaining_capacity = 0
        for name, size in partition_sizes.most_common():
            num_splits = math.ceil(size / max_task_size)
            if size > remaining_capacity:
                num_tasks = num_tasks + num_splits
                remaining_capacity = target_task_size
            assignments.append((name, num_tasks - num_splits, num_splits))
            remaining_capacity -= size
        assignments = F.broadcast(
            create_local_df(spark, assignments, "_name string, _first int, _ways int")
        )
        task_id = F.col("_first") + F.pmod(F.hash(*DOCUMENT_KEY), "_ways")
        assigned_df = versions_df.withColumn("_name", self.table.partition_name())
        assigned_df = assigned_df.join(assignments, "_name", "left")
        assigned_df = assigned_df.withColumn(_TASK_COLUMN, F.zeroifnull(task_id)).drop(
            *assignments.columns
        )
        return assigned_df.repartitionById(max(num_tasks, 1), _TASK_COLUMN)


class Stores:
    """The diet and recipe stores under one root directory. Writes are not atomic across stores."""

    def __init__(self, spark: SparkSession, root: str):
        self.diets = DocumentStore(spark, f"{root}/diets", DIET_DOCUMENT_SCHEMA)
        self.recipes = DocumentStore(spark, f"{root}/recipes", RECIPE_DOCUMENT_SCHEMA)

    def by_name(self) -> dict[str, DocumentStore]:
        """Return both stores keyed by name, in write order."""
        return {"diets": self.diets, "recipes": self.recipes}
