"""Queries that produce chart series and scatter plot data."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import charts
from larder.queries import insights, sql
from larder.queries.common import trimmed_recipes


def macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean grams per diet and macro for the bar, stacked, heatmap and radar charts."""
    return charts.macro_series(insights.avg_macros_by_diet(spark, data_dir))


MACRO_SERIES_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT *, sum(coalesce(grams, 0)) OVER (
        PARTITION BY diet_type
        ORDER BY list_position(['protein_g', 'carbs_g', 'fat_g'], macro)) AS stack_top
    FROM (
        SELECT diet_type, macro, {sql.round_half_even(sql.exact_mean("grams"))} AS grams
        FROM {sql.unpivot_macros("imputed")} GROUP BY ALL)"""


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points for both scatter plots: top-protein recipes by cuisine, and protein vs. fat."""
    top_points = charts.top_protein_points(
        insights.top_protein_per_diet(spark, data_dir)
    )
    return top_points.union(charts.protein_fat_points(trimmed_recipes(spark, data_dir)))


SCATTER_POINTS_SQL = f"""
    WITH {sql.TRIMMED_CTE}
    SELECT 'top_protein' AS chart, record_id, diet_type AS series, cuisine_type AS x_label,
        NULL::DOUBLE AS x_value, protein_g AS y_value
    FROM ({insights.TOP_PROTEIN_PER_DIET_SQL})
    UNION ALL
    SELECT 'protein_vs_fat', record_id, diet_type, NULL, protein_g, fat_g
    FROM trimmed WHERE diet_type IS NOT NULL"""


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each diet's trimmed recipes in 10 g bins of protein and fat."""
    return charts.scatter_density(trimmed_recipes(spark, data_dir))


SCATTER_DENSITY_SQL = f"""
    WITH {sql.TRIMMED_CTE}
    SELECT diet_type, floor(protein_g / 10)::BIGINT * 10 AS protein_from,
        floor(fat_g / 10)::BIGINT * 10 AS fat_from, count(*) AS recipe_count,
        count(*) / sum(count(*)) OVER (PARTITION BY diet_type) AS diet_share
    FROM trimmed WHERE diet_type IS NOT NULL GROUP BY 1, 2, 3"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of up to 500 trimmed recipes per diet, with sampling weights."""
    return charts.scatter_sample(trimmed_recipes(spark, data_dir))
