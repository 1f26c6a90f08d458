"""DuckDB SQL fragments used to build the reference queries.

They express each rule directly and share no code with the Spark operators they validate. The
trailing constants are common table expressions (CTEs); their comments list the names they define.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
_NULL_MARKERS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_NUMBER_PATTERN = r"[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'

RAW_COLUMNS = (
    "diet_type",
    "recipe_name",
    "cuisine_type",
    "protein_g",
    "carbs_g",
    "fat_g",
    "extraction_day",
    "extraction_time",
)
PROVENANCE = "'2024-07-01T00:00:00+00:00' AS generated_at, 'blob://datasets/recipes.csv' AS source"


def format_per_macro(template: str, separator: str = ", ") -> str:
    """Render the template with ``{m}`` set to protein, carbs and fat, and join the results."""
    return separator.join(
        template.replace("{m}", macro) for macro in ("protein", "carbs", "fat")
    )


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text(expr: str) -> str:
    """Return SQL that strips and lowercases a string."""
    return f"lower({strip_whitespace(expr)})"


def null_if_missing(expr: str) -> str:
    """Return SQL that converts missing-value markers to null."""
    return f"CASE WHEN {expr} NOT IN ({_NULL_MARKERS}) THEN {expr} END"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a double, yielding null if invalid or non-finite."""
    value = f"TRY_CAST({strip_whitespace(expr)} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_NUMBER_PATTERN}') AND isfinite({value}), {value}, NULL)"


def round_half_even(expr: str, decimals: int = 2) -> str:
    """Return SQL that scales a value, rounds half to even and scales it back."""
    return f"round_even(({expr}) * {10**decimals}, 0) / {10**decimals}"


def exact_mean(expr: str, over: str = "") -> str:
    """Return SQL for a mean that is summed in two exact parts to be independent of row order."""
    high_part = f"round({expr} * 4096) / 4096"
    total = f"sum({high_part}) {over} + sum({expr} - {high_part}) {over}"
    return f"({total}) / count({expr}) {over}"


def format_iso_timestamp(timestamp: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 string."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S+00:00')"


def explode_words(expr: str) -> str:
    """Return SQL that explodes a string into one row per distinct word (sequence of letters)."""
    return rf"unnest(list_distinct(regexp_extract_all({expr}, '\p{{L}}+')))"


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, or null if quoting is malformed."""
    return f"""CASE WHEN regexp_full_match({line}, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda c: if(starts_with(c, '"'), replace(c[2:-2], '""', '"'), c)) END"""


def parse_table(table: str, missing_label: str = "'nan'") -> str:
    """Return a subquery that normalizes labels, parses macros and nulls other missing values."""
    label_columns = ("diet_type", "cuisine_type")
    text_columns = ("recipe_name", "extraction_day", "extraction_time")
    columns = [
        *(
            f"coalesce({normalize_text(null_if_missing(name))}, {missing_label}) AS {name}"
            for name in label_columns
        ),
        *(f"{null_if_missing(name)} AS {name}" for name in text_columns),
        format_per_macro(parse_number("{m}_g") + " AS {m}_g"),
    ]
    return f"(SELECT * REPLACE ({', '.join(columns)}) FROM {table})"


def impute_table(table: str, dataset: str = "NULL") -> str:
    """Return a subquery that parses a raw table and imputes null macros per ``dataset``.

    Nulls are filled with the diet mean, falling back to the column mean.
    """

    def fill_with_mean(partition_keys: str) -> str:
        mean = exact_mean("{m}_g", f"OVER (PARTITION BY {partition_keys})")
        return format_per_macro(f"coalesce({{m}}_g, {mean}) AS {{m}}_g")

    imputed_by_diet = f"SELECT * REPLACE ({fill_with_mean(f'{dataset}, diet_type')}) FROM {parse_table(table)}"
    return f"(SELECT * REPLACE ({fill_with_mean(dataset)}) FROM ({imputed_by_diet}))"


def add_positional_ids(
    table: str, dataset: str = "NULL", order_by: str = "record_id"
) -> str:
    """Return a subquery that adds each row's position in its ``dataset`` and derived recipe id."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {dataset} ORDER BY {order_by}) - 1 AS row_position,
            diet_type || '-' || row_position AS id
        FROM {table})"""


def is_top_diet(mean: str = "avg_protein_g", dataset: str = "NULL") -> str:
    """Return SQL that flags the diet with the highest mean in each ``dataset``."""
    rank = f"row_number() OVER (PARTITION BY {dataset} ORDER BY {mean} DESC NULLS LAST, diet_type)"
    return f"{mean} IS NOT NULL AND {rank} = 1 AS is_highest_protein"


def unpivot_macros(table: str) -> str:
    """Return a subquery that unpivots the three macro columns into ``macro`` and ``grams``."""
    union_sql = format_per_macro(
        f"SELECT *, '{{m}}_g' AS macro, {{m}}_g AS grams FROM {table}", " UNION ALL "
    )
    return f"({union_sql})"


def _trim_outliers_ctes(macro: str, input_cte: str, output_cte: str) -> str:
    max_deviation = f"3 * stddev_samp({macro}_g)"
    is_constant = f"count(*) > 1 AND min({macro}_g) = max({macro}_g)"
    return f"""
    {macro}_limits AS (
        SELECT if({is_constant}, min({macro}_g), avg({macro}_g) - {max_deviation}) AS lower_bound,
            if({is_constant}, max({macro}_g), avg({macro}_g) + {max_deviation}) AS upper_bound
        FROM {input_cte}),
    {output_cte} AS (
        SELECT {input_cte}.* FROM {input_cte}
        JOIN {macro}_limits ON {macro}_g BETWEEN lower_bound AND upper_bound)"""


MEANS = format_per_macro("avg({m}_g) AS avg_{m}_g")
ROUNDED_MEANS = format_per_macro(round_half_even(exact_mean("{m}_g")) + " AS avg_{m}_g")
RATIOS = (
    f"{round_half_even('protein_g / nullif(carbs_g + 1e-9, 0)', 3)} AS protein_to_carbs_ratio, "
    f"{round_half_even('carbs_g / nullif(fat_g + 1e-9, 0)', 3)} AS carbs_to_fat_ratio"
)
RECIPE_FIELDS = """id, diet_type, coalesce(recipe_name, 'nan') AS recipe_name,
    lower(coalesce(recipe_name, 'nan')) AS recipe_name_lower, cuisine_type,
    protein_g, carbs_g, fat_g"""

# Counts for refresh ``e`` in a sequence of refreshes, based on the recipes ``written`` per batch.
BATCH_WRITE_COUNTS = """
    (SELECT count(DISTINCT diet_type) FROM written WHERE turn = e.turn) AS documents_written,
    (SELECT count(*) FROM written WHERE turn = e.turn) AS recipe_documents_written"""
STORE_COUNTS_AFTER_BATCH = ", ".join(
    f"""(SELECT count(DISTINCT id) FROM (
        SELECT id, 0 AS turn FROM stored_{store}s UNION ALL SELECT {key}, turn FROM written)
    WHERE turn <= e.turn) AS stored_{store}_count"""
    for store, key in (("diet", "diet_type"), ("recipe", "id"))
)

# Defines: parsed
PARSED_CTE = f"parsed AS {parse_table('recipe_rows')}"
# Defines: imputed
IMPUTED_CTE = f"imputed AS {impute_table('recipe_rows')}"
# Defines: unfilled, complete, after_protein, after_carbs, trimmed, <macro>_limits
TRIMMED_CTE = f"""
    unfilled AS {parse_table("recipe_rows", missing_label="NULL")},
    complete AS (FROM unfilled WHERE {format_per_macro("{m}_g IS NOT NULL", " AND ")}),
    {_trim_outliers_ctes("protein", "complete", "after_protein")},
    {_trim_outliers_ctes("carbs", "after_protein", "after_carbs")},
    {_trim_outliers_ctes("fat", "after_carbs", "trimmed")}"""
# Defines: dataset_uploads, uploaded
UPLOADED_CTE = """
    dataset_uploads AS (
        SELECT DISTINCT upload_id, landed_at FROM uploads
        WHERE container = 'datasets' AND blob_name = 'recipes.csv'),
    uploaded AS (FROM upload_rows JOIN dataset_uploads USING (upload_id))"""
# Defines: everything in UPLOADED_CTE, plus upload_diets
UPLOAD_DIETS_CTE = f"""{UPLOADED_CTE},
    upload_diets AS (
        SELECT *, {is_top_diet(dataset="upload_id")} FROM (
            SELECT upload_id, landed_at, diet_type, {ROUNDED_MEANS}, count(*) AS recipe_count
            FROM {impute_table("uploaded", "upload_id")} GROUP BY ALL))"""
# Defines: searches
SEARCHES_CTE = f"""
    searches AS (
        SELECT request_id, requested_at, coalesce({normalize_text("q")}, '') AS term,
            coalesce({normalize_text("diet_type")}, '') AS diet_filter,
            regexp_full_match(page_text, '[+-]?[0-9]{{1,15}}')
                AND regexp_full_match(size_text, '[+-]?[0-9]{{1,15}}') AS is_valid,
            greatest(TRY_CAST(page_text AS BIGINT), 1) AS page,
            least(greatest(TRY_CAST(size_text AS BIGINT), 1), 100) AS page_size
        FROM (
            SELECT DISTINCT * EXCLUDE (page, page_size),
                coalesce({strip_whitespace("page")}, '1') AS page_text,
                coalesce({strip_whitespace("page_size")}, '20') AS size_text
            FROM search_requests))"""
