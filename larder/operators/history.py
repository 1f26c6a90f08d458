"""Track changes to the dataset across uploads.

Every upload is a full snapshot. All snapshots are processed in one pass, keyed by ``upload_id``.
Window partition sizes are bounded by the number of uploads, not the number of recipes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import fold, or_unknown
from larder.functions.times import format_iso_timestamp
from larder.operators.aggregates import explode_macro_values
from larder.operators.documents import finalize_means, recipe_id
from larder.operators.imputation import diet_means
from larder.operators.ordering import RangePartitionedRows, with_positions
from larder.operators.parsing import parse
from larder.operators.summary import Summary
from larder.schema import (
    AVG_MACROS,
    DATASET_CONTAINER,
    DATASET_FILE,
    LABEL_COLUMNS,
    MACROS,
)

LANDING_ORDER = ("landed_at", "upload_id")

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def filter_notifications(
    notifications: DataFrame,
    container: str = DATASET_CONTAINER,
    blob_name: str = DATASET_FILE,
) -> DataFrame:
    """Return the notifications for a single blob. Supports streaming DataFrames."""
    return notifications.filter(
        (F.col("container") == container) & (F.col("blob_name") == blob_name)
    )


def deduplicate_uploads(notifications: DataFrame) -> Summary:
    """Return each upload's ID and landing time, dropping duplicate notifications."""
    return Summary.fetch(notifications.select("upload_id", "landed_at").distinct())


def build_diet_history(uploads: Summary, raw_df: DataFrame) -> DataFrame:
    """Build each upload's diet documents, valid until the next upload that contains the diet."""
    by = ["upload_id", "landed_at"]
    diets = finalize_means(
        diet_means(uploads.join_to(raw_df, ["upload_id"]), by), by
    ).frame
    replaced_at = F.lead("landed_at").over(
        Window.partitionBy("diet_type").orderBy(*LANDING_ORDER)
    )
    return diets.select(
        "upload_id",
        "diet_type",
        *AVG_MACROS,
        "recipe_count",
        "is_highest_protein",
        format_iso_timestamp("landed_at").alias("valid_from"),
        format_iso_timestamp(replaced_at).alias("valid_to"),
    )


def diets_as_of(history: DataFrame, timestamp: str) -> DataFrame:
    """Return the ``build_diet_history`` rows that were valid at the given ISO timestamp."""
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
    return history.filter((F.col("valid_from") <= timestamp) & not_expired)


def build_document_versions(uploads: Summary, raw_df: DataFrame) -> DataFrame:
    """Return every version of each positional recipe ID, with its first and last upload."""
    tracked_cols = ("recipe_name", "cuisine_type", *MACROS)
    numbered_df = with_positions(
        uploads.join_to(raw_df, ["upload_id"]), by=["upload_id"]
    )
    recipes = parse(numbered_df, group_unknown=True).withColumns(
        {"id": recipe_id(), "recipe_name": or_unknown("recipe_name")}
    )
    history_window = Window.partitionBy("id").orderBy(*LANDING_ORDER)
    cumulative_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged_df = recipes.select(
        "id", *LANDING_ORDER, F.struct(*tracked_cols).alias("content")
    )
    flagged_df = flagged_df.withColumns(
        {
            "starts": ~F.lag("content")
            .over(history_window)
            .eqNullSafe(F.col("content")),
            "following": F.lead("content").over(history_window),
        }
    )
    first_upload = F.last(F.when(F.col("starts"), F.col("upload_id")), ignorenulls=True)
    versions = flagged_df.withColumns(
        {
            "version_no": F.count_if("starts").over(cumulative_window).cast("int"),
            "first_upload_id": first_upload.over(cumulative_window),
        }
    )
    return versions.filter(~F.col("following").eqNullSafe(F.col("content"))).select(
        "id",
        "version_no",
        "content.*",
        "first_upload_id",
        F.col("upload_id").alias("last_upload_id"),
        F.col("following").isNull().alias("is_current"),
    )


def _align_with_previous_upload(
    uploads: Summary, raw_df: DataFrame, values: DataFrame
) -> DataFrame:
    """Assign each row of ``values`` to the comparisons for its own upload and the next one.

    In the result, ``upload_id`` and ``previous_upload_id`` identify the comparison, and
    ``is_after`` marks the row's side. Uploads with no rows in ``raw_df`` are skipped.
    """
    non_empty_uploads = Summary.fetch(
        uploads.join_to(raw_df.select("upload_id").distinct(), ["upload_id"])
    )
    numbered_df = (
        RangePartitionedRows.of(non_empty_uploads, *LANDING_ORDER).with_place().frame
    )
    previous_df = numbered_df.select(
        (F.col("place") + 1).alias("place"),
        F.col("upload_id").alias("previous_upload_id"),
    )
    snapshot_lookup = numbered_df.join(previous_df, "place", "left").select(
        F.explode(F.array_compact(F.array("upload_id", "previous_upload_id"))).alias(
            "snapshot"
        ),
        "upload_id",
        "previous_upload_id",
    )
    values = values.withColumnRenamed("upload_id", "snapshot")
    aligned_df = Summary.fetch(snapshot_lookup).join_to(values, ["snapshot"])
    return aligned_df.withColumn(
        "is_after", F.col("snapshot") == F.col("upload_id")
    ).drop("snapshot")


def _count_before_after(aligned_df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in the ``before`` and ``after`` snapshots."""
    return aligned_df.groupBy(*aligned_df.drop("is_after").columns).agg(
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    )


def diff_uploads(uploads: Summary, raw_df: DataFrame) -> DataFrame:
    """Count added, removed and unchanged recipes per upload and diet, ignoring row order."""
    recipes = parse(raw_df, group_unknown=True).select(
        "upload_id", *LABEL_COLUMNS, fold("recipe_name").alias("name_key"), *MACROS
    )
    counts = _count_before_after(_align_with_previous_upload(uploads, raw_df, recipes))
    unchanged_count = F.least("before", "after")
    return counts.groupBy("upload_id", "diet_type", "previous_upload_id").agg(
        F.sum(F.col("after") - unchanged_count).alias("added_count"),
        F.sum(F.col("before") - unchanged_count).alias("removed_count"),
        F.sum(unchanged_count).alias("kept_count"),
    )


def macro_drift(uploads: Summary, raw_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between successive uploads by diet and macro."""
    values = parse(raw_df, group_unknown=True).select(
        "upload_id", "diet_type", explode_macro_values()
    )
    aligned_df = _align_with_previous_upload(
        uploads, raw_df, values.filter(F.col("grams").isNotNull())
    )
    counts = Summary.store(
        _count_before_after(aligned_df.filter(F.col("previous_upload_id").isNotNull()))
    )
    group_cols = ["upload_id", "diet_type", "macro"]
    counts = counts.with_totals(
        group_cols, count_before=F.sum("before"), count_after=F.sum("after")
    )
    counts = counts.transform(
        lambda df: df.filter(F.least("count_before", "count_after") > 0)
    )
    sorted_counts = RangePartitionedRows.of(counts, *group_cols, "grams")
    cumulative_df = sorted_counts.with_running_sums(
        group_cols, up_to_before="before", up_to_after="after"
    ).frame
    sides = ("before", "after")
    cdf_before, cdf_after = (F.col(f"up_to_{s}") / F.col(f"count_{s}") for s in sides)
    return cumulative_df.groupBy(
        *group_cols, "previous_upload_id", "count_before", "count_after"
    ).agg(
        *(
            (F.sum(F.col("grams") * F.col(s)) / F.sum(s)).alias(f"mean_{s}")
            for s in sides
        ),
        F.max(F.abs(cdf_before - cdf_after)).alias("ks_distance"),
    )


def estimate_distinct_recipes(uploads: Summary, raw_df: DataFrame) -> DataFrame:
    """Estimate each diet's distinct recipe name count, per upload and cumulatively.

    HyperLogLog sketches are mergeable, so the names are read once and never shuffled.
    """
    parsed_df = parse(uploads.join_to(raw_df, ["upload_id"]), group_unknown=True)
    name_key = F.nullif(fold("recipe_name"), F.lit(""))
    sketches = parsed_df.groupBy("diet_type", *LANDING_ORDER).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(name_key, _SKETCH_BITS).alias("names"),
    )
    cumulative_window = Window.partitionBy("diet_type").orderBy(*LANDING_ORDER)
    return sketches.select(
        "upload_id",
        "diet_type",
        "row_count",
        F.hll_sketch_estimate("names").alias("distinct_recipes"),
        F.hll_sketch_estimate(F.hll_union_agg("names").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )
