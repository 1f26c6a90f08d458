"""Export results as CSV, JSON and Parquet. Each write overwrites the same job's previous output."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.text import to_json_with_nulls
from larder.schema import COLUMN_HEADERS, MACROS, RATIO_HEADERS
from larder.sources import files

# Lossless, standard CSV. By default, Spark trims whitespace and escapes with backslashes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the path contains anything but Spark output."""
    if files.has_non_spark_content(rows.sparkSession, path):
        raise FileExistsError(f"{path} holds files that no export wrote")
    return rows.write.mode("overwrite")


def with_csv_headers(recipes_df: DataFrame) -> DataFrame:
    """Rename the recipe and ratio columns to their CSV headers."""
    return recipes_df.withColumnsRenamed(COLUMN_HEADERS | RATIO_HEADERS)


def write_csv(rows: DataFrame, path: str, replace: bool = True) -> None:
    """Write a directory of CSV part files with headers, preserving the DataFrame's sort order."""
    (_create_overwrite_writer(rows, path) if replace else rows.write).csv(
        path, **CSV_OPTIONS
    )


def write_recipes_csv(recipes_df: DataFrame, path: str, replace: bool = True) -> None:
    """Write recipes with the original CSV headers, dropping ``record_id`` and ``row_position``."""
    write_csv(
        with_csv_headers(recipes_df.drop("record_id", "row_position")), path, replace
    )


def write_means_csv(
    means_df: DataFrame, path: str, group_column: str = "diet_type"
) -> None:
    """Write ``group_column`` followed by each group's macro means, sorted by group."""
    columns = [means_df[f"avg_{macro}"].alias(macro) for macro in MACROS]
    write_csv(
        with_csv_headers(means_df.select(group_column, *columns).orderBy(group_column)),
        path,
    )


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV export, applying the schema by position. Only empty fields are read as null."""
    return spark.read.csv(
        files.escape_glob(path), schema=schema, multiLine=True, **CSV_OPTIONS
    )


def write_json(documents_df: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row, with explicit nulls, and read the output back."""
    _create_overwrite_writer(documents_df, path).json(path, ignoreNullFields=False)
    return documents_df.sparkSession.read.json(
        files.escape_glob(path), schema=documents_df.schema
    )


def iter_json_rows(rows: DataFrame) -> Iterator[str]:
    """Iterate over rows as JSON strings with explicit nulls, for responses sent in full."""
    return (
        json_row
        for (json_row,) in rows.select(
            to_json_with_nulls(F.struct("*"))
        ).toLocalIterator()
    )


def to_json_array(rows: DataFrame) -> str:
    """Serialize the rows as a JSON array, preserving their order."""
    return f"[{','.join(iter_json_rows(rows))}]"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    _create_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
