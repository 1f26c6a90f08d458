"""Dashboard queries: KPIs, tables and listings built from the stored documents."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import dashboard
from larder.plans import serving
from larder.queries import sql, stores
from larder.sources import files
from larder.sources.tables import read_table
from larder.workspace import new_scratch_path

_WIDTHS = sql.format_per_macro(
    "round(avg_{m}_g / nullif(max(avg_{m}_g) OVER shown, 0) * 70)::BIGINT AS {m}_width"
)
# Display formatting rounds the exact binary value half to even. Ties only occur at multiples of
# 0.25, which can be scaled without floating-point error.
_DISPLAYED = sql.format_per_macro(
    "coalesce(if({m}_g % 0.25 = 0, round({m}_g * 10) / 10, printf('%.1f', {m}_g)::DOUBLE), 0)"
    " AS {m}_g"
)
_DISPLAY_COLUMNS = f"""coalesce(recipe_name, '') AS recipe_name, diet_type,
    coalesce(cuisine_type, '') AS cuisine_type, {_DISPLAYED}"""


def _overview_sql(diets: str) -> str:
    return f"""
        SELECT coalesce(sum(recipe_count), 0)::BIGINT AS total_recipes,
            first(diet_type ORDER BY avg_protein_g DESC, diet_type)
                FILTER (avg_protein_g IS NOT NULL) AS highest_protein_diet,
            first(diet_type ORDER BY avg_carbs_g, diet_type)
                FILTER (avg_carbs_g IS NOT NULL) AS lowest_carb_diet,
            count(*) AS diet_count
        FROM {diets}"""


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview KPIs across all stored diet documents."""
    return dashboard.overview(read_table(spark, data_dir, "stored_diets"))


DASHBOARD_OVERVIEW_SQL = _overview_sql("stored_diets")


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current dataset's overview KPIs, excluding documents from earlier refreshes."""
    return dashboard.overview(stores.diet_documents(spark, data_dir))


OVERVIEW_KPIS_SQL = _overview_sql(f"({stores.DIET_DOCUMENTS_SQL})")


def dashboard_diet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored diet documents as JSON and return the diet table for every filter value."""
    diets = read_table(spark, data_dir, "stored_diets")
    path = f"{new_scratch_path(spark, 'dashboard')}/diets.json"
    files.write_text(spark, path, serving.diets_json(diets))
    return dashboard.diet_table(diets)


DASHBOARD_DIET_TABLE_SQL = f"""
    SELECT *, {_WIDTHS} FROM (
        SELECT 'all' AS selection, * FROM stored_diets
        UNION ALL SELECT diet_type, * FROM stored_diets WHERE diet_type <> 'all')
    WINDOW shown AS (PARTITION BY selection)"""


def filter_insights(
    spark: SparkSession, data_dir: str, selection: str = "keto"
) -> DataFrame:
    """Filter the current dataset's diet documents by the selected diet."""
    return dashboard.select_diets(stores.diet_documents(spark, data_dir), selection)


FILTER_INSIGHTS_SQL = f"FROM ({stores.DIET_DOCUMENTS_SQL}) WHERE diet_type = 'keto'"


def scale_to_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add bar widths, scaled to each macro's maximum, to the current dataset's diet documents."""
    return dashboard.with_bar_widths(stores.diet_documents(spark, data_dir))


SCALE_TO_MAX_SQL = (
    f"SELECT *, {_WIDTHS} FROM ({stores.DIET_DOCUMENTS_SQL}) WINDOW shown AS ()"
)


def recipe_display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all stored recipes for display in the recipe explorer."""
    return read_table(spark, data_dir, "stored_recipes").select(
        "id", *dashboard.display_columns()
    )


RECIPE_DISPLAY_ROWS_SQL = f"SELECT id, {_DISPLAY_COLUMNS} FROM stored_recipes"


def recipe_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages of the recipe explorer, both unfiltered and per diet."""
    return dashboard.recipe_listing(read_table(spark, data_dir, "stored_recipes"))


RECIPE_LISTING_SQL = f"""
    SELECT id, n // 15 + 1 AS page, n % 15 + 1 AS slot,
        in_diet // 15 + 1 AS diet_page, in_diet % 15 + 1 AS diet_slot, {_DISPLAY_COLUMNS}
    FROM (
        SELECT *, row_number() OVER (ORDER BY row_position, id) - 1 AS n,
            row_number() OVER (PARTITION BY diet_type ORDER BY row_position, id) - 1 AS in_diet
        FROM stored_recipes)"""
