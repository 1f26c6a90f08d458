"""Jobs that write cleaned recipes and quarantined rows as tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.functions.text import is_missing, label, or_unknown, quoted
from larder.learning import macros
from larder.learning.features import is_held_out
from larder.operators import archive, trimming
from larder.operators.aggregates import merge_totals, round_means
from larder.operators.documents import flag_highest_protein
from larder.operators.imputation import (
    diet_totals,
    fill_null_macros,
    compute_imputed_means,
)
from larder.operators.misspellings import find_label_corrections
from larder.operators.parsing import parse
from larder.operators.partitioning import repartition_small_scan
from larder.operators.repeated_trimming import ROUND_SCHEMA, trim_until_stable
from larder.operators.summary import Summary
from larder.schema import AVG_MACROS, RAW_COLUMNS
from larder.sources.csv_archive import CsvArchive
from larder.sources.exports import write_recipes_csv, write_table
from larder.workspace import create_local_df

log = logging.getLogger(__name__)


def quarantine_rejects(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Quarantine the raw rows rejected by strict cleaning, with the reason, for correction."""
    return write_table(trimming.rejected(raw_df), f"{output_dir}/quarantine")


def write_iteratively_trimmed(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Trim outliers until convergence, write the remaining rows, and return one row per round."""
    rounds, limits = trim_until_stable(parse(raw_df))
    trimmed = trimming.filter_within_limits(
        parse(repartition_small_scan(raw_df, "record_id")), limits
    )
    write_table(trimmed, f"{output_dir}/survivors")
    return create_local_df(raw_df.sparkSession, rounds, ROUND_SCHEMA)


def write_model_imputed(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Impute null macros with model estimates, and write the recipes and the test-set errors.

    Returns the estimate for every missing or held-out value.
    """
    estimated = macros.with_estimates(parse(raw_df, group_unknown=True), ~is_held_out())
    _, errors = run_concurrently(
        raw_df.sparkSession,
        lambda: write_table(
            macros.impute_with_estimates(estimated), f"{output_dir}/recipes"
        ),
        lambda: write_table(macros.held_out_errors(estimated), f"{output_dir}/errors"),
    )
    for error in errors.collect():
        log.info("%s on %d test rows: mean absolute error %s, baseline %s", *error)
    return macros.held_out_estimates(estimated)


def write_corrected_diets(
    raw_df: DataFrame, output_dir: str, order_by: str = "record_id"
) -> DataFrame:
    """Write raw rows as a CSV dataset with misspelt diets corrected and other columns unchanged.

    Returns each original label with its corrected diet and that diet's overall imputed means.
    """
    totals = diet_totals(parse(raw_df, group_unknown=True)).withColumnRenamed(
        "diet_type", "label"
    )
    labels = find_label_corrections(
        Summary.fetch(totals.withColumn("label_rows", F.col("recipe_count")))
    )

    # Pad labels such as the empty string so they are not read back as missing values.
    padded_label = F.when(is_missing("diet_type"), F.concat("diet_type", F.lit(" ")))
    lookup = labels.frame.select("label", F.coalesce(padded_label, "diet_type")).toDF(
        "_label", "_cell"
    )
    labelled = raw_df.withColumn("_label", or_unknown(label("diet_type")))
    corrected = labels.with_frame(lookup).join_to(labelled, ["_label"])
    corrected = corrected.withColumn("diet_type", F.col("_cell")).select(
        *map(quoted, raw_df.columns)
    )
    write_recipes_csv(corrected.orderBy(order_by), f"{output_dir}/recipes")

    means = flag_highest_protein(
        compute_imputed_means(labels.frame.groupBy("diet_type").agg(*merge_totals()))
    )
    label_columns = ("label", "label_rows", "diet_type")
    report = means.join_to(labels.frame.select(*label_columns), ["diet_type"])
    return report.select(
        *label_columns, "recipe_count", *AVG_MACROS, "is_highest_protein"
    )


def load_archive(source: CsvArchive, output_dir: str) -> DataFrame:
    """Return the typed records of usable files; quarantine unusable files and rejected lines."""
    layouts = archive.detect_file_layouts(source.files)
    records, *_ = run_concurrently(
        source.lines.sparkSession,
        lambda: archive.parse_records(source.lines, layouts),
        *_quarantine_writers(source, layouts, output_dir),
    )
    return records


def consolidate_archive(source: CsvArchive, output_dir: str) -> DataFrame:
    """Impute all usable files as one dataset, write it as a table, and return its diet means."""
    layouts = archive.detect_file_layouts(source.files)
    records = archive.filter_records(archive.parse_lines(source.lines, layouts))
    parsed = parse(
        records.select("file_id", "source", "line_id", *RAW_COLUMNS), group_unknown=True
    )
    by_diet = diet_totals(parsed, by=["file_id"]).groupBy("diet_type")
    means = compute_imputed_means(
        by_diet.agg(*merge_totals(), F.count("*").alias("file_count"))
    )
    run_concurrently(
        source.lines.sparkSession,
        lambda: write_table(fill_null_macros(parsed, means), f"{output_dir}/recipes"),
        *_quarantine_writers(source, layouts, output_dir),
    )
    return round_means(means.frame).select(
        "diet_type", "recipe_count", "file_count", *AVG_MACROS
    )


def _quarantine_writers(
    source: CsvArchive, layouts: Summary, output_dir: str
) -> list[Callable[[], DataFrame]]:
    rejects = {
        "unusable_files": archive.unusable_files(source.files, layouts),
        "set_aside_lines": archive.get_rejected_lines(
            archive.parse_lines(source.lines, layouts)
        ),
    }
    return [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in rejects.items()
    ]
