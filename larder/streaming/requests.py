"""Streaming traffic aggregates built from the search and lookup logs.

Requests can be duplicated and arrive arbitrarily late, so no watermark is set and all seen ids stay
in Spark's state store, evenly hash-partitioned. ``build_session`` keeps that state on disk.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import format_iso_hour
from larder.operators.ordering import top_per_group
from larder.operators.search_log import normalize_requests
from larder.operators.summary import Summary
from larder.sources.stores import DocumentStore
from larder.sources.versioned import VersionedTable
from larder.streaming.running import for_each_batch

MOST_VIEWED_LIMIT = 10


class SearchTraffic:
    """Counts of searches, rejected searches and distinct terms per hour and diet filter."""

    KEY = ["hour_start", "diet_filter"]
    LAYOUT = (
        "hour_start string, diet_filter string, request_count bigint, rejected_count bigint, "
        "distinct_terms bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.progress_dir = f"{folder}/progress"
        self.table = VersionedTable(spark, f"{folder}/hours", self.LAYOUT)

    def start(self, requests: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query that aggregates search requests.

        Streaming aggregations do not support distinct counts, so each request is exploded into a
        request event and a term event, which are deduplicated and then counted.
        """
        request_event = F.struct("request_id", "is_valid", F.lit("").alias("term"))
        term_event = F.struct(
            F.lit(None).alias("request_id"), F.lit(True).alias("is_valid"), "term"
        )
        searches = normalize_requests(requests).withColumn(
            "hour_start", format_iso_hour("requested_at")
        )
        events = searches.select(
            *self.KEY, F.inline(F.array(request_event, term_event))
        ).dropDuplicates()
        hourly_counts = events.groupBy(*self.KEY).agg(
            F.count("request_id").alias("request_count"),
            F.count_if(~F.col("is_valid")).alias("rejected_count"),
            F.count_if(F.col("term") != "").alias("distinct_terms"),
        )
        return for_each_batch(
            hourly_counts, self._correct, self.progress_dir, interval, "update"
        )

    def _correct(self, hourly_counts: DataFrame) -> None:
        updates = Summary.store(hourly_counts)
        unchanged = self.table.read().join(updates.join_side, self.KEY, "left_anti")
        self.table.replace(unchanged.unionByName(updates.frame).hint("rebalance"))


class RecipeViews:
    """Most viewed recipes per day and diet. Each batch processes only its own dates and ids."""

    KEY = ["view_date", "diet_type"]
    LAYOUT = (
        "view_date date, diet_type string, place bigint, id string, recipe_name string, "
        "view_count bigint"
    )

    def __init__(self, recipes: DocumentStore, folder: str):
        self.recipes = recipes
        self.progress_dir = f"{folder}/progress"
        spark = recipes.table.spark
        self.table = VersionedTable(
            spark, f"{folder}/ranking", self.LAYOUT, ["view_date"]
        )

    def start(self, lookups: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the ranking query. Lookups are aggregated before the join to avoid hot-key skew."""
        view_counts = (
            lookups.dropDuplicates(["request_id"])
            .groupBy(F.col("requested_at").cast("date").alias("view_date"), "recipe_id")
            .agg(F.count("*").alias("view_count"))
            .withColumnRenamed("recipe_id", "id")
        )
        return for_each_batch(
            view_counts, self._merge, self.progress_dir, interval, "update"
        )

    def _merge(self, view_counts: DataFrame) -> None:
        # Counts only increase, so a recipe can enter the ranking only when its own count changes.
        counts = Summary.store(view_counts)
        recipes = self.recipes.read_near(counts.frame).select(
            "id", "diet_type", "recipe_name"
        )
        updates = recipes.join(counts.join_side, "id")
        affected_partitions = (
            counts.frame.select(self.table.partition_name()).distinct().collect()
        )
        candidates = (
            self.table.read({name for (name,) in affected_partitions})
            .drop("place")
            .unionByName(updates)
            .groupBy(*self.KEY, "id", "recipe_name")
            .agg(F.max("view_count").alias("view_count"))
        )
        order_by = [F.desc("view_count"), "id"]
        ranking = top_per_group(candidates, self.KEY, order_by, MOST_VIEWED_LIMIT)
        self.table.replace(ranking, keep_others=True)
