"""Reports on a recipe dataset, one per cleaning profile: imputed, trimmed and raw."""

import functools
import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.functions.times import as_utc
from larder.operators import charts, insights, trimming
from larder.operators.aggregates import merge_totals, round_means
from larder.operators.documents import flag_highest_protein, build_results_envelope
from larder.operators.imputation import fill_null_macros, compute_imputed_means
from larder.operators.ordering import RangePartitionedRows
from larder.operators.parsing import parse
from larder.operators.profiling import dataset_profile, build_load_report
from larder.operators.summary import Summary
from larder.schema import (
    AVG_MACROS,
    COLUMN_HEADERS,
    LABEL_COLUMNS,
    MACROS,
    REPORT_INPUT_COLUMNS,
    get_nutrient_name,
)
from larder.sources import exports
from larder.sources.csv_dataset import CsvDataset
from larder.sources.landing import LandingZone
from larder.workspace import create_local_df, materialize

log = logging.getLogger(__name__)


class AnalysisReport(NamedTuple):
    """Results of the main analysis."""

    profile: DataFrame
    diets: DataFrame
    top_protein: DataFrame
    ratio_preview: DataFrame


class TrimmedReport(NamedTuple):
    """The load report, the strict cleaning audit, and the diet and cuisine sections."""

    loaded: DataFrame
    audit: DataFrame
    sections: DataFrame


def _materialize_with_ids(
    dataset: CsvDataset, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize transformed records for reuse, defaulting ``record_id`` to the row position."""
    if "record_id" in dataset.columns:
        return materialize(transform(dataset.scan()))
    return dataset.load(transform).withColumnRenamed("row_position", "record_id")


def _write_report(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Collect a small result once, log it, and write it as CSV."""
    rows = df.collect()
    log.info("%s: %s", name, [row.asDict() for row in rows])
    local_df = create_local_df(df.sparkSession, rows, df.schema)
    exports.write_csv(local_df.coalesce(1), f"{output_dir}/{name}")
    return local_df


def run_analysis(
    spark: SparkSession, input_path: str, output_dir: str, id_column: str | None = None
) -> AnalysisReport:
    """Impute a CSV dataset, summarize its diets, and export recipes, means and chart data."""
    dataset = CsvDataset(spark, input_path, REPORT_INPUT_COLUMNS, id_column)
    parsed = _materialize_with_ids(dataset, lambda df: parse(df, group_unknown=True))
    totals = insights.aggregate_by_diet_cuisine(parsed).frame
    means = compute_imputed_means(totals.groupBy("diet_type").agg(*merge_totals()))
    with_names = enriched = insights.with_ratios(fill_null_macros(parsed, means))
    if "recipe_name" not in with_names.columns:
        with_names = with_names.withColumn("recipe_name", F.lit(None).cast("string"))
    top = Summary.fetch(insights.top_protein(with_names)).frame

    # Unlike the stored documents, this report picks the highest-protein diet before rounding.
    diets = round_means(flag_highest_protein(means).frame)
    profile = dataset_profile(means.frame, len(set(dataset.columns) - {"record_id"}))
    preview = insights.ratio_preview(with_names).drop("record_id")
    profile, preview, *_ = run_concurrently(
        spark,
        lambda: _write_report(profile, output_dir, "profile"),
        lambda: _write_report(preview, output_dir, "ratio_preview"),
        lambda: exports.write_recipes_csv(enriched, f"{output_dir}/enriched_recipes"),
        lambda: exports.write_means_csv(diets, f"{output_dir}/avg_macros_by_diet"),
        lambda: exports.write_csv(
            charts.macro_series(diets), f"{output_dir}/macro_series"
        ),
        lambda: exports.write_csv(
            top.orderBy("diet_type", "place"), f"{output_dir}/top_protein"
        ),
    )
    log.info("Wrote the analysis of %s to %s", input_path, output_dir)

    top_ids = top.filter(F.col("place") == 1).select(
        "diet_type", top.record_id.alias("top_record_id")
    )
    diets = diets.join(insights.common_cuisines(totals), "diet_type").join(
        top_ids, "diet_type"
    )
    insight_columns = ("common_cuisine", "top_record_id", "is_highest_protein")
    return AnalysisReport(
        profile,
        diets.select(
            "diet_type", "recipe_count", *AVG_MACROS, *insight_columns
        ).orderBy("diet_type"),
        top.orderBy("diet_type", "place"),
        preview,
    )


def run_trimmed_report(
    spark: SparkSession, input_path: str, output_dir: str, id_column: str | None = None
) -> TrimmedReport:
    """Apply strict cleaning to a CSV dataset, rank diets and cuisines, and export chart data."""
    dataset = CsvDataset(spark, input_path, REPORT_INPUT_COLUMNS, id_column)
    unused_columns = set(dataset.columns) - {"record_id", *REPORT_INPUT_COLUMNS}
    parsed = _materialize_with_ids(dataset, lambda df: parse(df.drop(*unused_columns)))
    limits = trimming.compute_trim_limits(parsed)
    trimmed = trimming.filter_within_limits(parsed, limits)
    totals = insights.aggregate_by_diet_cuisine(trimmed).frame
    diets, cuisines = (
        Summary.fetch(insights.group_means(totals, label)) for label in LABEL_COLUMNS
    )

    frequent = insights.top_cuisines(
        cuisines.frame, "recipe_count", insights.FREQUENT_CUISINES
    )
    chart_data = {
        "bar_chart": charts.macro_series(diets.frame),
        "cuisine_heatmap": charts.macro_series(frequent, "cuisine_type"),
        "scatter_plot": charts.protein_fat_points(trimmed),
    }
    load_report, audit, *_ = run_concurrently(
        spark,
        lambda: _write_report(
            build_load_report(parsed, dataset.headers), output_dir, "load_report"
        ),
        lambda: _write_report(
            trimming.audit(parsed, limits), output_dir, "cleaning_audit"
        ),
        *(
            functools.partial(exports.write_csv, df, f"{output_dir}/{name}")
            for name, df in chart_data.items()
        ),
    )
    log.info("Wrote the chart data of %s to %s", input_path, output_dir)

    diet_shares = insights.macro_shares(
        RangePartitionedRows.of(diets, "diet_type").with_place().frame
    )
    top_cuisines_by = functools.partial(
        insights.top_cuisines, cuisines.frame, count=insights.TOP_CUISINES
    )
    sections = [
        _build_section("diet", diet_shares),
        _build_section(
            "diet_share",
            diet_shares,
            tuple(f"{get_nutrient_name(macro)}_pct" for macro in MACROS),
        ),
        _build_section("cuisine_protein", top_cuisines_by("avg_protein_g")),
        _build_section("cuisine_carbs", top_cuisines_by("avg_carbs_g")),
        _build_section("cuisine_frequent", frequent),
    ]
    return TrimmedReport(
        load_report, audit, functools.reduce(DataFrame.union, sections)
    )


def _build_section(
    name: str, groups: DataFrame, measures: tuple[str, ...] = AVG_MACROS
) -> DataFrame:
    return groups.select(
        F.lit(name).alias("section"),
        F.col(groups.columns[0]).alias("label"),
        "place",
        "recipe_count",
        *(
            F.col(measure).alias(get_nutrient_name(macro))
            for measure, macro in zip(measures, MACROS)
        ),
    )


def run_raw_report(
    zone: LandingZone,
    container: str,
    blob_name: str,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write a landed dataset's raw diet means as one JSON document; return the saved document."""
    parsed = parse(CsvDataset(zone.spark, zone.locate(container, blob_name)).scan())
    generated_at = as_utc(run_time).isoformat(sep=" ", timespec="seconds")
    envelope = build_results_envelope(parsed, container, blob_name, generated_at)
    saved = exports.write_json(envelope, f"{output_dir}/results")
    if log.isEnabledFor(logging.INFO):
        diets = F.col("results")[COLUMN_HEADERS["diet_type"]]
        log.info(
            "Read %d rows; diets: %s",
            *saved.select("total_recipes_processed", diets).first(),
        )
    return saved
