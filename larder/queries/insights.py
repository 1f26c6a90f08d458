"""Averages, top-N queries and rankings by diet and cuisine, and the reports that combine them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import insights
from larder.operators.aggregates import round_means
from larder.operators.documents import explode_results_envelope
from larder.operators.imputation import diet_means
from larder.operators.ordering import RangePartitionedRows
from larder.operators.summary import Summary
from larder.plans import reports
from larder.queries import sql
from larder.queries.common import (
    RUN_TIME,
    export_dataset_csv,
    imputed_recipes,
    create_landing_zone,
    parsed_recipes,
    raw_recipes,
    trimmed_recipes,
)
from larder.schema import (
    AVG_MACROS,
    DATASET_CONTAINER,
    DATASET_FILE,
    LABEL_COLUMNS,
    MACROS,
    RATIO_HEADERS,
)
from larder.workspace import new_scratch_path


def avg_macros_by_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean macros per diet using the default cleaning rules."""
    means = diet_means(raw_recipes(spark, data_dir)).frame
    return round_means(means).select("diet_type", *AVG_MACROS)


AVG_MACROS_BY_DIET_SQL = f"""
    WITH {sql.IMPUTED_CTE} SELECT diet_type, {sql.ROUNDED_MEANS} FROM imputed GROUP BY ALL"""


def recipe_count_by_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipes per diet, including those with missing values."""
    return insights.recipe_counts(parsed_recipes(spark, data_dir), "diet_type")


RECIPE_COUNT_BY_DIET_SQL = f"""
    WITH {sql.PARSED_CTE} SELECT diet_type, count(*) AS recipe_count FROM parsed GROUP BY ALL"""


def highest_protein_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diet with the highest unrounded mean protein."""
    return insights.highest_protein_diet(diet_means(raw_recipes(spark, data_dir)).frame)


HIGHEST_PROTEIN_DIET_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT diet_type, avg(protein_g) AS avg_protein_g FROM imputed WHERE protein_g IS NOT NULL
    GROUP BY ALL ORDER BY avg_protein_g DESC, diet_type LIMIT 1"""


def common_cuisine_by_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent cuisine for each diet."""
    grouped = parsed_recipes(spark, data_dir).groupBy(*LABEL_COLUMNS)
    return insights.common_cuisines(grouped.agg(F.count("*").alias("recipe_count")))


COMMON_CUISINE_BY_DIET_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT diet_type, cuisine_type AS common_cuisine FROM parsed GROUP BY diet_type, cuisine_type
    QUALIFY row_number() OVER (PARTITION BY diet_type ORDER BY count(*) DESC, cuisine_type) = 1"""


def top_protein_per_diet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recipes by protein for each diet, including imputed values."""
    return insights.top_protein(imputed_recipes(spark, data_dir))


TOP_PROTEIN_PER_DIET_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT diet_type, row_number() OVER (
            PARTITION BY diet_type ORDER BY protein_g DESC NULLS LAST, record_id) AS place,
        record_id, recipe_name, cuisine_type, protein_g
    FROM imputed QUALIFY place <= 5"""


def sort_top_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and number the top recipes of all diets, by diet and then by descending protein."""
    top_recipes = Summary.fetch(top_protein_per_diet(spark, data_dir))
    return (
        RangePartitionedRows.of(top_recipes, "diet_type", "place")
        .with_place("line_no")
        .frame.orderBy("line_no")
    )


SORT_TOP_PROTEIN_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY diet_type, place) AS line_no
    FROM ({TOP_PROTEIN_PER_DIET_SQL})"""


def macro_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the protein-to-carbs and carbs-to-fat ratios for each recipe."""
    enriched = insights.with_ratios(imputed_recipes(spark, data_dir))
    return enriched.select("record_id", *RATIO_HEADERS)


MACRO_RATIOS_SQL = f"WITH {sql.IMPUTED_CTE} SELECT record_id, {sql.RATIOS} FROM imputed"


def ratio_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diet, name and both macro ratios of the first five recipes in the file."""
    return insights.ratio_preview(
        insights.with_ratios(imputed_recipes(spark, data_dir))
    )


RATIO_PREVIEW_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT record_id, diet_type, recipe_name, {sql.RATIOS} FROM imputed ORDER BY 1 LIMIT 5"""


def best_ratio_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five recipes by protein-to-carbs ratio for each diet and cuisine pair."""
    return insights.best_ratio_recipes(imputed_recipes(spark, data_dir))


BEST_RATIO_RECIPES_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT diet_type, cuisine_type,
        row_number() OVER (
            PARTITION BY diet_type, cuisine_type
            ORDER BY protein_to_carbs_ratio DESC, record_id) AS place,
        record_id, recipe_name, protein_to_carbs_ratio
    FROM (SELECT *, {sql.RATIOS} FROM imputed WHERE protein_g IS NOT NULL AND carbs_g > 0)
    QUALIFY place <= 5"""


def diet_cuisine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of counts and means by diet and cuisine, with subtotals and a grand total."""
    return insights.diet_cuisine_totals(raw_recipes(spark, data_dir))


DIET_CUISINE_TOTALS_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT ['pair', 'diet', 'cuisine', 'total'][grouping(diet_type, cuisine_type) + 1]
            AS total_level,
        diet_type, cuisine_type, count(*) AS recipe_count, {sql.MEANS}
    FROM imputed GROUP BY CUBE (diet_type, cuisine_type) HAVING count(*) > 0"""

_SHARE = sql.round_half_even(
    "avg_{m}_g / nullif(avg_protein_g + avg_carbs_g + avg_fat_g, 0) * 100"
)
_GROUPS = f"""{sql.TRIMMED_CTE},
    diets AS (
        SELECT *, {sql.format_per_macro(_SHARE + " AS {m}_pct")} FROM (
            SELECT diet_type, count(*) AS recipe_count, {sql.ROUNDED_MEANS}
            FROM trimmed WHERE diet_type IS NOT NULL GROUP BY ALL)),
    cuisines AS (
        SELECT cuisine_type, count(*) AS recipe_count, {sql.ROUNDED_MEANS}
        FROM trimmed WHERE cuisine_type IS NOT NULL GROUP BY ALL)"""


def _top_cuisines_sql(metric: str, count: int) -> str:
    rank_expr = f"row_number() OVER (ORDER BY {metric} DESC, cuisine_type)"
    return f"(SELECT *, {rank_expr} AS place FROM cuisines QUALIFY place <= {count})"


def _cuisine_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.average_macros(trimmed_recipes(spark, data_dir), "cuisine_type")


def macro_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed macro means per diet and each mean's percentage of their sum."""
    return insights.macro_shares(
        insights.average_macros(trimmed_recipes(spark, data_dir))
    )


MACRO_SHARES_SQL = f"WITH {_GROUPS} FROM diets"


def avg_macros_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cuisine's trimmed macro means, recipe count and rank by recipe count."""
    cuisines = Summary.fetch(_cuisine_means(spark, data_dir))
    ordered_by_count = RangePartitionedRows.of(
        cuisines, F.desc("recipe_count"), "cuisine_type"
    )
    return ordered_by_count.with_place("size_place").frame


AVG_MACROS_BY_CUISINE_SQL = f"""
    WITH {_GROUPS}
    SELECT *, row_number() OVER (ORDER BY recipe_count DESC, cuisine_type) AS size_place
    FROM cuisines"""


def cuisine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipes per cuisine after trimming."""
    return insights.recipe_counts(trimmed_recipes(spark, data_dir), "cuisine_type")


CUISINE_COUNTS_SQL = f"WITH {_GROUPS} SELECT cuisine_type, recipe_count FROM cuisines"


def most_frequent_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cuisines by recipe count after trimming."""
    counts = cuisine_counts(spark, data_dir)
    return insights.top_cuisines(counts, "recipe_count", insights.FREQUENT_CUISINES)


MOST_FREQUENT_CUISINES_SQL = f"""
    WITH {_GROUPS}
    SELECT cuisine_type, recipe_count, place FROM {_top_cuisines_sql("recipe_count", 10)}"""


def top_cuisine_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed macro means of the ten most frequent cuisines."""
    cuisines = _cuisine_means(spark, data_dir)
    return insights.top_cuisines(cuisines, "recipe_count", insights.FREQUENT_CUISINES)


TOP_CUISINE_MACROS_SQL = f"WITH {_GROUPS} FROM {_top_cuisines_sql('recipe_count', 10)}"


def top_cuisine_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the trimmed recipes to the ten most frequent cuisines."""
    recipes = trimmed_recipes(spark, data_dir).select(
        "record_id", *LABEL_COLUMNS, *MACROS
    )
    return insights.filter_to_top_cuisines(recipes)


TOP_CUISINE_RECIPES_SQL = f"""
    WITH {_GROUPS}
    SELECT record_id, diet_type, cuisine_type, protein_g, carbs_g, fat_g
    FROM trimmed SEMI JOIN {_top_cuisines_sql("recipe_count", 10)} USING (cuisine_type)"""


def top_cuisines_by_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cuisines by trimmed mean protein."""
    cuisines = _cuisine_means(spark, data_dir)
    return insights.top_cuisines(cuisines, "avg_protein_g", insights.TOP_CUISINES)


TOP_CUISINES_BY_PROTEIN_SQL = (
    f"WITH {_GROUPS} FROM {_top_cuisines_sql('avg_protein_g', 5)}"
)


def top_cuisines_by_carbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cuisines by trimmed mean carbs."""
    cuisines = _cuisine_means(spark, data_dir)
    return insights.top_cuisines(cuisines, "avg_carbs_g", insights.TOP_CUISINES)


TOP_CUISINES_BY_CARBS_SQL = f"WITH {_GROUPS} FROM {_top_cuisines_sql('avg_carbs_g', 5)}"


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main analysis from CSV input to exports and return the per-diet summary."""
    dataset_path = export_dataset_csv(spark, data_dir)
    output_dir = new_scratch_path(spark, "analysis")
    return reports.run_analysis(
        spark, dataset_path, output_dir, id_column="record_id"
    ).diets


ANALYSIS_REPORT_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT diet_type, count(*) AS recipe_count, {sql.ROUNDED_MEANS},
        first(cuisine_type ORDER BY in_cuisine DESC, cuisine_type) AS common_cuisine,
        first(record_id ORDER BY protein_g DESC NULLS LAST, record_id) AS top_record_id,
        {sql.is_top_diet("avg(protein_g)")}
    FROM (SELECT *, count(*) OVER (PARTITION BY diet_type, cuisine_type) AS in_cuisine FROM imputed)
    GROUP BY diet_type"""


def trimmed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trimmed report from CSV to chart data and return its diet and cuisine sections."""
    dataset_path = export_dataset_csv(spark, data_dir)
    output_dir = new_scratch_path(spark, "charts")
    return reports.run_trimmed_report(
        spark, dataset_path, output_dir, id_column="record_id"
    ).sections


_CUISINE_LINE = (
    "cuisine_type, place, recipe_count, avg_protein_g, avg_carbs_g, avg_fat_g"
)
TRIMMED_REPORT_SQL = f"""
    WITH {_GROUPS}, placed AS (SELECT *, row_number() OVER (ORDER BY diet_type) AS place FROM diets)
    SELECT 'diet' AS section, diet_type AS label, place, recipe_count,
        {sql.format_per_macro("avg_{m}_g AS {m}")} FROM placed
    UNION ALL
    SELECT 'diet_share', diet_type, place, recipe_count, {sql.format_per_macro("{m}_pct")} FROM placed
    UNION ALL
    SELECT 'cuisine_protein', {_CUISINE_LINE} FROM {_top_cuisines_sql("avg_protein_g", 5)}
    UNION ALL
    SELECT 'cuisine_carbs', {_CUISINE_LINE} FROM {_top_cuisines_sql("avg_carbs_g", 5)}
    UNION ALL
    SELECT 'cuisine_frequent', {_CUISINE_LINE} FROM {_top_cuisines_sql("recipe_count", 10)}"""


def raw_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed dataset's uncleaned diet means to JSON and read them back."""
    zone = create_landing_zone(spark, data_dir)
    output_dir = new_scratch_path(spark, "results")
    saved_envelope = reports.run_raw_report(
        zone, DATASET_CONTAINER, DATASET_FILE, output_dir, RUN_TIME
    )
    return explode_results_envelope(saved_envelope)


RAW_REPORT_SQL = f"""
    SELECT diet_type, row_number() OVER (ORDER BY diet_type) AS place, {sql.ROUNDED_MEANS},
        (SELECT count(*) FROM recipe_rows) AS total_recipes_processed,
        'datasets' AS source_container, 'recipes.csv' AS source_file,
        '2024-07-01 00:00:00' AS generated_at,
        'Mean grams of protein, carbs and fat by diet in recipes.csv' AS description
    FROM {sql.parse_table("recipe_rows", "NULL")} WHERE diet_type IS NOT NULL GROUP BY diet_type"""
