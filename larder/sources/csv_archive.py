"""Load CSV files from different exporters into two DataFrames: headers and unparsed lines."""

from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.csv_cells import strip_carriage_return
from larder.functions.text import blob_address
from larder.operators.line_breaks import merge_multiline_records, quote_state_columns
from larder.operators.summary import Summary
from larder.sources import files
from larder.sources.landing import LandingZone, build_source_uri
from larder.sources.tables import read_table
from larder.sources.text_files import with_file_positions
from larder.workspace import create_local_df


class CsvArchive(NamedTuple):
    """CSV data as ``files`` (file_id, source, header_line) and ``lines`` (line_id, file_id, line_text)."""

    files: DataFrame
    lines: DataFrame


def archive_from_tables(spark: SparkSession, data_dir: str) -> CsvArchive:
    """Load an archive from the existing ``csv_files`` and ``csv_lines`` tables."""
    source = blob_address("container", "blob_name").alias("source")
    headers_df = read_table(spark, data_dir, "csv_files").select(
        "file_id", source, "header_line"
    )
    return CsvArchive(headers_df, read_table(spark, data_dir, "csv_lines"))


def archive_from_paths(spark: SparkSession, paths: Iterable[str]) -> CsvArchive:
    """Load an archive recursively from the given paths, using each file's URI as its source."""
    return archive_from_files(spark, dict.fromkeys(paths))


def archive_from_landing(
    zone: LandingZone, blobs: Iterable[tuple[str, str]]
) -> CsvArchive:
    """Load an archive from landing zone files, given as (container, file name) pairs."""
    sources = {zone.locate(*blob): build_source_uri(*blob) for blob in blobs}
    return archive_from_files(zone.spark, sources)


def archive_from_files(
    spark: SparkSession,
    sources: Mapping[str, str | None],
    multiline_file_ids: Collection[int] = (),
) -> CsvArchive:
    """Load an archive from a path-to-source mapping, adding zero-based file ids and ``line_no``.

    Each line is one record, except in ``multiline_file_ids``, where quoted fields may span lines.
    """

    def read_lines(*paths: str) -> DataFrame:
        escaped_paths = [files.escape_glob(path) for path in paths]
        return spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)

    source_by_uri = {}
    for path, source in sources.items():
        if not files.exists(spark, path):
            raise FileNotFoundError(f"No CSV file at {path}")
        for uri in sorted(read_lines(path).inputFiles()):
            if uri in source_by_uri:
                raise ValueError(f"{unquote(uri)} is given more than once")
            source_by_uri[uri] = source or unquote(uri)
    entries = [
        (file_id, uri, source)
        for file_id, (uri, source) in enumerate(source_by_uri.items())
    ]
    manifest_df = create_local_df(
        spark, entries, "file_id bigint, uri string, source string"
    )

    lines_df = with_file_positions(
        read_lines(*sources), path_column="uri"
    ).withColumnsRenamed({"row_position": "number", "value": "text"})
    header_positions = lines_df.groupBy("uri").agg(F.min("number").alias("header_id"))
    file_ids_df = manifest_df.select("file_id", _normalized_file_uri().alias("address"))
    header_positions = Summary.fetch(
        header_positions.withColumn("address", _normalized_file_uri()).join(
            file_ids_df, "address"
        )
    )

    lines_df = header_positions.join_to(lines_df, ["uri"]).withColumn(
        "file", F.struct("file_id", "header_id")
    )
    if multiline_file_ids:
        allows_multiline = F.col("file_id").isin(*multiline_file_ids) & (
            F.col("number") > F.col("header_id")
        )
        single_line_df, multiline_df = merge_multiline_records(
            lines_df.filter(allows_multiline).withColumns(quote_state_columns())
        )
        lines_df = lines_df.filter(~allows_multiline).unionByName(
            single_line_df, allowMissingColumns=True
        )
        lines_df = lines_df.unionByName(multiline_df, allowMissingColumns=True)
    line_no = F.col("number") - F.col("file.header_id") + 1
    lines_df = lines_df.select(
        "number", "file.file_id", strip_carriage_return("text"), line_no
    )
    lines_df = lines_df.toDF("line_id", "file_id", "line_text", "line_no")
    headers_df = lines_df.filter("line_no = 1").select(
        "file_id", F.col("line_text").alias("header_line")
    )
    return CsvArchive(
        manifest_df.drop("uri").join(headers_df, "file_id", "left"),
        lines_df.filter("line_no > 1"),
    )


def _normalized_file_uri() -> Column:
    """Normalize ``uri`` for use as a join key.

    File listings and scans format the same URI differently: ``file:///a%20b`` and ``file:/a%20b``.
    """
    decoded_uri = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded_uri, "/+", "/")
