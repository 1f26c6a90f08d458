"""Parse CSV files with different headers in a single pass over all their lines.

Each header is parsed into a layout that holds the position of every known column. Each line is
joined to its file's layout, split, and classified as blank, malformed or a valid record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.csv_cells import is_blank, split_cells, unquote
from larder.functions.text import BYTE_ORDER_MARK, fold, label
from larder.operators import documents
from larder.operators.imputation import (
    diet_totals,
    fill_null_macros,
    compute_imputed_means,
)
from larder.operators.ordering import with_positions
from larder.operators.parsing import (
    all_of,
    nullify_missing_values,
    is_complete,
    filter_without_pushdown,
    parse,
    parse_macros,
)
from larder.operators.summary import Summary
from larder.schema import (
    RAW_COLUMNS,
    DOCUMENT_INPUT_COLUMNS,
    HEADER_ALIASES,
    MACROS,
    REPORT_INPUT_COLUMNS,
)
from larder.workspace import checkpoint

# Possible outcomes of parsing a line.
BLANK = "blank"
UNUSABLE_FILE = "unusable_file"
MALFORMED = "malformed"
LOADED = "loaded"


def _with_header_columns(files: DataFrame) -> DataFrame:
    """Add ``found`` (all header cells) and ``known`` (each cell's canonical name, or null)."""
    line = F.regexp_replace("header_line", f"^{BYTE_ORDER_MARK}", "")
    cells = F.coalesce(
        F.when(~is_blank(line), split_cells(line)), F.array().cast("array<string>")
    )
    alias_map = F.create_map(
        *(F.lit(text) for pair in HEADER_ALIASES.items() for text in pair)
    )

    def resolve_column_name(header: Column) -> Column:
        return F.try_element_at(alias_map, F.replace(fold(header), F.lit(" ")))

    headers_df = files.withColumn("found", F.transform(cells, unquote))
    return headers_df.withColumn("known", F.transform("found", resolve_column_name))


def _count_header_matches(column: str) -> Column:
    return F.array_size(F.filter("known", lambda name: name == column))


def validate_headers(files: DataFrame) -> DataFrame:
    """List each file's found, missing and duplicate columns against the report input schema."""
    missing = [
        F.when(_count_header_matches(column) == 0, column)
        for column in REPORT_INPUT_COLUMNS
    ]
    duplicates = [
        F.when(_count_header_matches(column) > 1, column)
        for column in sorted(RAW_COLUMNS)
    ]
    found = F.zip_with("known", "found", lambda name, text: F.coalesce(name, text))
    validation_df = _with_header_columns(files).select(
        "file_id",
        F.array_size("found").cast("bigint").alias("column_count"),
        F.array_join(found, "|").alias("found_columns"),
        F.concat_ws("|", *missing).alias("missing_columns"),
        F.concat_ws("|", *duplicates).alias("doubled_columns"),
    )
    return validation_df.withColumn(
        "is_valid", F.concat("missing_columns", "doubled_columns") == ""
    )


def detect_file_layouts(files: DataFrame) -> Summary:
    """Return each file's column count and the 1-based position of each column (0 if absent).

    A file is usable if it has the diet and macro columns and no known column is duplicated.
    """
    is_usable = all_of(
        _count_header_matches(column).between(int(column in DOCUMENT_INPUT_COLUMNS), 1)
        for column in RAW_COLUMNS
    )
    positions = (
        F.array_position("known", column).cast("int").alias(f"at_{column}")
        for column in RAW_COLUMNS
    )
    layouts = _with_header_columns(files).select(
        "file_id",
        "source",
        is_usable.alias("is_usable"),
        F.array_size("found").alias("width"),
        *positions,
    )
    return Summary.fetch(layouts)


def parse_lines(lines: DataFrame, layouts: Summary) -> DataFrame:
    """Add each line's file layout, ``outcome`` and ``cell_count``, plus raw columns for records.

    Supports streaming DataFrames.
    """
    split_df = layouts.join_to(lines, ["file_id"], "left")
    split_df = split_df.withColumn(
        "_cells", F.when(F.col("is_usable"), split_cells("line_text"))
    )
    outcome = (
        F.when(is_blank("line_text"), BLANK)
        .when(~F.col("is_usable").eqNullSafe(True), UNUSABLE_FILE)
        .when(F.array_size("_cells") <= F.col("width"), LOADED)
        .otherwise(MALFORMED)
    )
    classified_df = split_df.withColumns(
        {"outcome": outcome, "cell_count": F.array_size("_cells")}
    )
    is_record = F.col("outcome") == LOADED
    raw_cols = {
        c: F.when(is_record, unquote(F.get("_cells", F.col(f"at_{c}") - 1)))
        for c in RAW_COLUMNS
    }
    return classified_df.withColumns(raw_cols).drop("_cells")


def filter_records(parsed_lines: DataFrame) -> DataFrame:
    """Filter ``parse_lines`` output to valid records from usable files."""
    return filter_without_pushdown(parsed_lines, F.col("outcome") == LOADED)


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the non-blank lines from ``parse_lines`` that cannot be loaded, with the reason."""
    rejected_df = filter_without_pushdown(
        parsed_lines, F.col("outcome").isin(UNUSABLE_FILE, MALFORMED)
    )
    return rejected_df.select("line_id", "file_id", "source", "outcome", "line_text")


def unusable_files(files: DataFrame, layouts: Summary) -> DataFrame:
    """Return the files that cannot be loaded, with their header validation errors."""
    unusable_df = layouts.frame.filter(~F.col("is_usable")).select("file_id", "source")
    return unusable_df.join(validate_headers(files).drop("is_valid"), "file_id")


def parse_records(lines: DataFrame, layouts: Summary) -> DataFrame:
    """Combine all usable files into one recipe table, parsing only the macro columns."""
    raw_df = filter_records(parse_lines(lines, layouts)).select(
        "file_id", "line_id", *RAW_COLUMNS
    )
    # Checkpoint because row numbering reads the records twice and splitting lines is expensive.
    typed_df = with_positions(
        checkpoint(nullify_missing_values(parse_macros(raw_df))), "line_id", ["file_id"]
    )
    return layouts.join_to(typed_df, ["file_id"]).select(
        "file_id", "row_position", "source", *RAW_COLUMNS
    )


def build_file_documents(
    lines: DataFrame, layouts: Summary, generated_at: Column
) -> DataFrame:
    """Build recipe documents, imputing and numbering each usable file independently."""
    return build_store_documents(lines, layouts, generated_at)[1]


def build_store_documents(
    lines: DataFrame, layouts: Summary, generated_at: Column
) -> tuple[DataFrame, DataFrame]:
    """Build diet and recipe documents, treating each usable file as a separate dataset."""
    parsed_df = parse(filter_records(parse_lines(lines, layouts)), group_unknown=True)
    parsed_df = checkpoint(
        parsed_df.select(
            "file_id", "line_id", "diet_type", "recipe_name", "cuisine_type", *MACROS
        )
    )
    by = ["file_id"]
    means = compute_imputed_means(diet_totals(parsed_df, by), by)
    cleaned_df = layouts.join_to(
        fill_null_macros(with_positions(parsed_df, "line_id", by), means, by), by
    )
    cleaned_df = cleaned_df.withColumns(
        {
            column: F.when(F.col(f"at_{column}") > 0, F.col(column)).otherwise(default)
            for column, default in documents.missing_column_defaults().items()
        }
    )
    final_means = documents.finalize_means(means, by).frame.join(layouts.join_side, by)
    return (
        documents.diet_documents(final_means, generated_at, F.col("source"), keep=by),
        documents.build_recipe_documents(
            cleaned_df, generated_at, F.col("source"), keep=by
        ),
    )


def profile_file_quality(lines: DataFrame, layouts: Summary) -> DataFrame:
    """Count each file's lines by outcome, short and incomplete records, and distinct diets."""
    outcome = F.col("outcome")
    conditions = {
        "blank_lines": outcome == BLANK,
        "malformed_lines": outcome == MALFORMED,
        "record_count": outcome == LOADED,
        "short_records": (outcome == LOADED) & (F.col("cell_count") < F.col("width")),
        "incomplete_records": (outcome == LOADED) & ~is_complete(),
    }
    by_diet = (
        parse_macros(parse_lines(lines, layouts))
        .groupBy("file_id", label("diet_type").alias("diet"))
        .agg(
            F.count("*").alias("line_count"),
            *(F.count_if(v).alias(n) for n, v in conditions.items()),
        )
    )
    by_file = by_diet.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in ("line_count", *conditions)),
        F.count("diet").alias("diet_count"),
    )
    return layouts.frame.join(by_file, "file_id", "left").select(
        "file_id",
        "is_usable",
        F.zeroifnull("line_count").alias("line_count"),
        *(
            F.when(F.col("is_usable"), F.zeroifnull(n)).alias(n)
            for n in (*conditions, "diet_count")
        ),
    )
