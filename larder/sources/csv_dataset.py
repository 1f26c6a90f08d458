"""Read a recipe dataset from a CSV file or a directory of part files with the same header.

Headers are normalized before matching and unknown columns pass through. Blank lines are skipped and
short records are padded with nulls. Records end at LF or CRLF, and line breaks inside quotes are
preserved. Malformed quoting or extra fields fail the entire read.

Spark's CSV reader silently repairs malformed records, and supports multiline fields only by reading
each file in a single task. This reader instead scans files of any size as text lines in parallel,
then reassembles the multiline records.
"""

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.functions.csv_cells import (
    ends_inside_quotes,
    is_blank,
    split_cells,
    unquote,
    strip_carriage_return,
)
from larder.functions.text import BYTE_ORDER_MARK
from larder.operators.line_breaks import merge_multiline_records, quote_state_columns
from larder.operators.ordering import with_positions
from larder.operators.parsing import HeaderError, check_columns, column_names
from larder.operators.summary import Summary
from larder.schema import DOCUMENT_INPUT_COLUMNS
from larder.sources import files
from larder.sources.text_files import with_file_positions
from larder.workspace import materialize

_RESERVED_COLUMNS = {"record_id", "row_position", "upload_id", "_line"}


class MalformedRecordError(ValueError):
    """Raised when a record has malformed quoting or more fields than the header."""


class CsvDataset:
    """A CSV dataset with validated ``headers``. ``id_column``, if set, is read as ``record_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        required: Sequence[str] = DOCUMENT_INPUT_COLUMNS,
        id_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.headers = _read_header(spark, path)
        self.columns = column_names(self.headers, reserved=_RESERVED_COLUMNS)
        if id_column is not None:
            check_columns(self.headers, [id_column])
            self.columns[self.headers.index(id_column)] = "record_id"
        check_columns(self.columns, required)

    def scan(self) -> DataFrame:
        """Return the records as raw string columns. All files are read and validated eagerly."""
        return self._records().drop("_line")

    def load(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Materialize the validated records for reuse and add a zero-based ``row_position``.

        ``transform`` is applied once. It may parse and drop CSV columns, but must preserve all rows
        and any other columns.
        """
        return with_positions(materialize(transform(self._records())), "_line").drop(
            "_line"
        )

    def _records(self) -> DataFrame:
        """Return the validated records, with ``_line`` increasing in file order."""
        raw_df = self.spark.read.text(files.escape_glob(self.path), lineSep="\n").toDF(
            "text"
        )
        lines_df = with_file_positions(
            raw_df.withColumns(quote_state_columns() | self._flags()), "file"
        )
        lines_df = lines_df.withColumnRenamed("row_position", "number")
        first_lines_df = (
            lines_df.filter(~F.col("is_blank"))
            .groupBy("file")
            .agg(F.min("number"), F.lit(True))
        )
        (single_line_df, multiline_df), header_positions = run_concurrently(
            self.spark,
            lambda: merge_multiline_records(lines_df),
            lambda: Summary.fetch(
                first_lines_df.drop("file").toDF("number", "is_header")
            ),
        )
        records_df = single_line_df.unionByName(
            multiline_df.withColumns(self._flags()), allowMissingColumns=True
        )
        records_df = records_df.filter(~F.col("is_blank")).join(
            header_positions.join_side, "number", "left"
        )
        self._check(records_df)

        fields = {
            name: F.nullif(unquote(F.get("cells", index)), F.lit(""))
            for index, name in enumerate(self.columns)
        }
        if "record_id" in fields:
            fields["record_id"] = fields["record_id"].cast("bigint")
        # Wrap the split in explode so it runs once per line, however its fields are referenced.
        split_fields = F.explode(
            F.array(split_cells(strip_carriage_return("text")))
        ).alias("cells")
        return (
            records_df.filter("is_header IS NULL")
            .select(F.col("number").alias("_line"), split_fields)
            .select("_line", *(field.alias(name) for name, field in fields.items()))
        )

    def _flags(self) -> dict[str, Column]:
        """Return validation columns to compute during the scan, avoiding a second parse."""
        text = strip_carriage_return("text")
        return {"is_blank": is_blank(text), "width": F.array_size(split_cells(text))}

    def _check(self, records_df: DataFrame) -> None:
        """Raise an error for the first mismatched header or malformed record."""
        text = strip_carriage_return("text")
        column_count = len(self.columns)
        header_matches = F.transform(split_cells(text), unquote) == F.lit(self.headers)
        is_valid = F.when(F.col("is_header"), header_matches).otherwise(
            F.col("width") <= column_count
        )
        first_invalid_df = (
            records_df.filter(~is_valid.eqNullSafe(True)).orderBy("number").limit(1)
        )
        for row in first_invalid_df.withColumn(
            "is_open", ends_inside_quotes(text)
        ).collect():
            excerpt = repr(row.text[:200])
            if row.is_header:
                raise HeaderError(f"{row.file} has another header: {excerpt}")
            reason = (
                f"expected at most {column_count} cells"
                if row.width
                else "a quote is broken"
            )
            reason = "a quoted cell is still open" if row.is_open else reason
            location = f"Line {row.number + 1} of {self.path}"
            raise MalformedRecordError(f"{location}: {reason} in {excerpt}")


def _read_header(spark: SparkSession, path: str) -> list[str]:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No dataset at {path}")
    header_row = (
        spark.read.text(files.escape_glob(path)).filter(~is_blank("value")).first()
    )
    if header_row is None:
        raise HeaderError(f"The dataset at {path} has no header")
    try:
        return next(
            csv.reader([header_row.value.removeprefix(BYTE_ORDER_MARK)], strict=True)
        )
    except csv.Error as error:
        raise HeaderError(f"The header of {path} cannot be read: {error}") from error
