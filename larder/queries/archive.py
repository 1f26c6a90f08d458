"""Queries that validate, read and consolidate CSV files from multiple exporters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import archive
from larder.operators.history import filter_notifications
from larder.operators.ordering import RangePartitionedRows
from larder.plans import backlog, curation
from larder.queries import sql
from larder.queries.common import RUN_TIME, provenance, create_seeded_stores
from larder.schema import DATASET_CONTAINER, DATASET_FILE
from larder.sources.csv_archive import archive_from_tables
from larder.sources.landing import collect_upload_events
from larder.sources.plain_files import write_files, write_upload_files
from larder.sources.tables import read_table
from larder.streaming.recipes import CsvIngest
from larder.streaming.running import replay
from larder.workspace import create_local_df, new_scratch_path

_HEADER = r"regexp_replace(header_line, '^\x{feff}', '')"
_BLANK = r"'[ \t]*'"
_NAME = f"replace({sql.normalize_text('h')}, ' ', '')"
_PICKED = ", ".join(
    f"cells[list_position(known, '{column}')] AS {column}" for column in sql.RAW_COLUMNS
)
_ARCHIVE = f"""
    headers AS (
        SELECT file_id, 'blob://' || container || '/' || blob_name AS source,
            if(regexp_full_match({_HEADER}, {_BLANK}), [], coalesce({sql.split_csv_line(_HEADER)}, []))
                AS found
        FROM csv_files),
    named AS (
        SELECT *, list_transform(found, lambda h: CASE
            WHEN list_contains({list(sql.RAW_COLUMNS)}, {_NAME}) THEN {_NAME}
            {sql.format_per_macro("WHEN " + _NAME + " = '{m}(g)' THEN '{m}_g'", " ")} END) AS known
        FROM headers),
    checked AS (
        SELECT *, list_filter({sorted(sql.RAW_COLUMNS)},
            lambda cell: len(list_filter(known, lambda k: k = cell)) > 1) AS doubled
        FROM named),
    files AS (
        SELECT *, len(doubled) = 0
            AND list_has_all(known, ['diet_type', 'protein_g', 'carbs_g', 'fat_g']) AS is_usable
        FROM checked),
    lines AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, {_BLANK}) THEN 'blank'
            WHEN len(cells) <= len(found) THEN 'record' ELSE 'malformed' END AS kind
        FROM (SELECT *, {sql.split_csv_line("line_text")} AS cells FROM csv_lines)
        JOIN files USING (file_id) WHERE is_usable),
    records AS (SELECT *, {_PICKED} FROM lines WHERE kind = 'record')"""


def validate_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detected, missing and duplicate columns of each file."""
    return archive.validate_headers(archive_from_tables(spark, data_dir).files)


VALIDATE_HEADERS_SQL = f"""
    WITH {_ARCHIVE}
    SELECT file_id, len(found) AS column_count,
        coalesce(array_to_string(renamed, '|'), '') AS found_columns,
        coalesce(array_to_string(missing, '|'), '') AS missing_columns,
        coalesce(array_to_string(doubled, '|'), '') AS doubled_columns,
        len(missing) + len(doubled) = 0 AS is_valid
    FROM (
        SELECT *, list_transform(found, lambda h, i: coalesce(known[i], h)) AS renamed,
            list_filter(['diet_type', 'cuisine_type', 'protein_g', 'carbs_g', 'fat_g'],
                lambda cell: NOT list_contains(known, cell)) AS missing
        FROM files)"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of all usable files, and quarantine unreadable input."""
    source = archive_from_tables(spark, data_dir)
    return curation.load_archive(source, new_scratch_path(spark, "archive"))


CSV_SCAN_SQL = f"""
    WITH {_ARCHIVE}
    SELECT file_id, row_position, source,
        {", ".join(sql.null_if_missing(column) + " AS " + column for column in sql.RAW_COLUMNS[:3])},
        {sql.format_per_macro(sql.parse_number("{m}_g") + " AS {m}_g")},
        {", ".join(sql.null_if_missing(column) + " AS " + column for column in sql.RAW_COLUMNS[6:])}
    FROM {sql.add_positional_ids("records", "file_id", "line_id")}"""


def csv_recipe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build recipe documents, treating each usable file as a separate dataset."""
    files, lines = archive_from_tables(spark, data_dir)
    generated_at, _ = provenance()
    documents = archive.build_file_documents(
        lines, archive.detect_file_layouts(files), generated_at
    )
    return documents.drop("generated_at", "row_position")


CSV_RECIPE_DOCUMENTS_SQL = f"""
    WITH {_ARCHIVE}
    SELECT file_id, {sql.RECIPE_FIELDS}, source FROM (
        SELECT * REPLACE (
            if(list_contains(known, 'recipe_name'), recipe_name, 'recipe-' || row_position)
                AS recipe_name,
            if(list_contains(known, 'cuisine_type'), cuisine_type, '') AS cuisine_type)
        FROM {sql.add_positional_ids(sql.impute_table("records", "file_id"), "file_id", "line_id")})"""


def csv_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, malformed, short and incomplete lines in each file."""
    files, lines = archive_from_tables(spark, data_dir)
    return archive.profile_file_quality(lines, archive.detect_file_layouts(files))


def _file_metric_sql(count_expr: str, table: str, condition: str = "true") -> str:
    subquery = f"SELECT count({count_expr}) FROM {table} t WHERE t.file_id = f.file_id AND ({condition})"
    return f"if(is_usable, ({subquery}), NULL)"


CSV_FILE_QUALITY_SQL = f"""
    WITH {_ARCHIVE}, typed AS {sql.parse_table("records", "NULL")}
    SELECT file_id, is_usable,
        (SELECT count(*) FROM csv_lines t WHERE t.file_id = f.file_id) AS line_count,
        {_file_metric_sql("*", "lines", "kind = 'blank'")} AS blank_lines,
        {_file_metric_sql("*", "lines", "kind = 'malformed'")} AS malformed_lines,
        {_file_metric_sql("*", "records")} AS record_count,
        {_file_metric_sql("*", "records", "len(cells) < len(t.found)")} AS short_records,
        {_file_metric_sql("*", "typed", sql.format_per_macro("{m}_g IS NULL", " OR "))} AS incomplete_records,
        {_file_metric_sql("DISTINCT diet_type", "typed")} AS diet_count
    FROM files f"""


def csv_archive_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all usable files into one cleaned table and return its diet means."""
    source = archive_from_tables(spark, data_dir)
    return curation.consolidate_archive(source, new_scratch_path(spark, "archive"))


CSV_ARCHIVE_AVERAGES_SQL = f"""
    WITH {_ARCHIVE}
    SELECT diet_type, count(*) AS recipe_count, count(DISTINCT file_id) AS file_count,
        {sql.ROUNDED_MEANS}
    FROM {sql.impute_table("records")} GROUP BY ALL"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lines as a stream and return the union of the recipe and quarantine tables."""
    files, lines = archive_from_tables(spark, data_dir)
    job = CsvIngest(files, new_scratch_path(spark, "ingest"))
    replay(lines, job.start)
    combined = job.recipes().unionByName(job.quarantine(), allowMissingColumns=True)
    return combined.drop("source", "line_text", "extraction_day", "extraction_time")


STREAM_CSV_INGEST_SQL = f"""
    WITH {_ARCHIVE}
    SELECT line_id, c.file_id,
        CASE l.kind WHEN 'record' THEN 'loaded' WHEN 'malformed' THEN 'malformed'
            ELSE 'unusable_file' END AS outcome,
        diet_type, recipe_name, cuisine_type, protein_g, carbs_g, fat_g
    FROM csv_lines c LEFT JOIN lines l USING (line_id)
    LEFT JOIN {sql.parse_table("records", "NULL")} USING (line_id)
    WHERE NOT regexp_full_match(c.line_text, {_BLANK})"""


def _stage_pending_files(
    spark: SparkSession, data_dir: str
) -> dict[tuple, backlog.PendingFile]:
    """Stage archive files, then dataset uploads, as plain files keyed by origin and id."""
    source = archive_from_tables(spark, data_dir)
    paths = write_files(*source, new_scratch_path(spark, "files"))
    # Enable multiline parsing only for files with newlines embedded in their fields.
    multiline_files = (
        source.lines.filter(F.col("line_text").contains("\n"))
        .select("file_id")
        .distinct()
    )
    multiline_ids = {row.file_id for row in multiline_files.collect()}
    pending = {
        ("file", file_id): backlog.PendingFile(
            paths[file_id], source_uri, file_id in multiline_ids
        )
        for file_id, source_uri in sorted(
            source.files.select("file_id", "source").collect()
        )
    }
    uploads, rows = (
        read_table(spark, data_dir, name) for name in ("uploads", "upload_rows")
    )
    uploads = filter_notifications(uploads, DATASET_CONTAINER, DATASET_FILE)
    paths = write_upload_files(uploads, rows, new_scratch_path(spark, "uploads"))
    return pending | {
        ("upload", event.upload_id): backlog.PendingFile(
            paths[event.upload_id], event.source
        )
        for event in collect_upload_events(uploads)
    }


def refresh_past_bad_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject every file and upload in the backlog, and return the outcome of each."""
    pending = _stage_pending_files(spark, data_dir)
    stores = create_seeded_stores(spark, data_dir, "diets", "recipes")
    state_dir = new_scratch_path(spark, "backlog")
    outcomes = backlog.process_backlog(
        spark, list(pending.values()), stores, state_dir, RUN_TIME
    )

    origins = ((*origin, entry.path) for origin, entry in pending.items())
    origins = create_local_df(
        spark, origins, "origin string, origin_id bigint, path string"
    )
    line_count = (F.regexp_count("line_text", F.lit("\n")) + 1).alias("height")
    lines = read_table(spark, data_dir, "csv_lines").select(
        "file_id", "line_id", line_count
    )
    lines = RangePartitionedRows.of(lines, "file_id", "line_id").with_running_sums(
        ["file_id"], end="height"
    )
    line_ids = lines.frame.select(
        F.col("file_id").alias("origin_id"),
        (F.col("end") - F.col("height") + 2).alias("first_bad_line"),
        F.col("line_id").alias("first_bad_line_id"),
    )
    entries = origins.join(outcomes, "path").join(
        line_ids, ["origin_id", "first_bad_line"], "left"
    )
    count_columns = outcomes.drop("path", "source", "outcome", "first_bad_line").columns
    return entries.select(
        "origin", "origin_id", "outcome", "first_bad_line_id", *count_columns
    )


REFRESH_PAST_BAD_UPLOADS_SQL = f"""
    WITH {_ARCHIVE}, {sql.UPLOADED_CTE},
    waiting AS (
        SELECT 'file' AS origin, file_id AS origin_id, NULL AS landed_at, is_usable,
            min(line_id) FILTER (kind = 'malformed') AS first_bad_line_id
        FROM files LEFT JOIN lines USING (file_id, is_usable) GROUP BY ALL
        UNION ALL SELECT 'upload', upload_id, landed_at, true, NULL FROM dataset_uploads),
    entries AS (
        SELECT *, row_number() OVER (ORDER BY origin, landed_at, origin_id) AS turn FROM waiting),
    contents AS (
        SELECT 'file' AS origin, file_id AS origin_id, line_id AS record_id, diet_type
        FROM {sql.parse_table("records")}
        UNION ALL SELECT 'upload', upload_id, record_id, diet_type FROM {sql.parse_table("uploaded")}),
    written AS (
        FROM {sql.add_positional_ids("contents", "origin, origin_id")} JOIN entries USING (origin, origin_id)
        WHERE first_bad_line_id IS NULL)
    SELECT origin, origin_id,
        CASE WHEN NOT is_usable THEN 'bad_header'
            WHEN first_bad_line_id IS NOT NULL THEN 'malformed'
            WHEN turn IN (SELECT turn FROM written) THEN 'refreshed' ELSE 'empty' END AS outcome,
        first_bad_line_id, {sql.BATCH_WRITE_COUNTS}, {sql.STORE_COUNTS_AFTER_BATCH}
    FROM entries e"""
