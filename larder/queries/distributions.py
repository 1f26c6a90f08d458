"""Queries for macro distributions within diets and cuisines, and correlations between macros."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import distributions
from larder.queries import sql
from larder.queries.common import parsed_recipes, trimmed_recipes


def protein_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact protein rank and percentile of each recipe."""
    return distributions.protein_percentiles(parsed_recipes(spark, data_dir))


PROTEIN_PERCENTILES_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT record_id, diet_type, protein_g,
        rank() OVER (PARTITION BY diet_type ORDER BY protein_g DESC) AS diet_rank,
        rank() OVER (ORDER BY protein_g DESC) AS overall_rank,
        100 * cume_dist() OVER (PARTITION BY diet_type ORDER BY protein_g) AS diet_percentile
    FROM parsed WHERE protein_g IS NOT NULL"""


def macro_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics for each macro per diet."""
    return distributions.macro_distribution(parsed_recipes(spark, data_dir))


MACRO_DISTRIBUTION_SQL = f"""
    WITH {sql.PARSED_CTE}
    SELECT diet_type, macro, count(grams) AS value_count, min(grams) AS min_g,
        quantile_cont(grams, 0.25) AS q1_g, quantile_cont(grams, 0.5) AS median_g,
        quantile_cont(grams, 0.75) AS q3_g, quantile_cont(grams, 0.99) AS p99_g,
        max(grams) AS max_g, stddev_samp(grams) AS stddev_g
    FROM {sql.unpivot_macros("parsed")} GROUP BY ALL"""


def approx_macro_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each macro per cuisine."""
    return distributions.approx_macro_quantiles(parsed_recipes(spark, data_dir))


def macro_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression line for each macro pair per diet, after trimming."""
    return distributions.macro_correlations(trimmed_recipes(spark, data_dir))


MACRO_CORRELATIONS_SQL = f"""
    WITH {sql.TRIMMED_CTE},
    points (diet_type, x_macro, y_macro, x, y) AS (
        SELECT diet_type, 'protein_g', 'carbs_g', protein_g, carbs_g FROM trimmed
        UNION ALL SELECT diet_type, 'protein_g', 'fat_g', protein_g, fat_g FROM trimmed
        UNION ALL SELECT diet_type, 'carbs_g', 'fat_g', carbs_g, fat_g FROM trimmed)
    SELECT diet_type, x_macro, y_macro, count(*) AS recipe_count,
        if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
        if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
        if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
    FROM points WHERE diet_type IS NOT NULL GROUP BY 1, 2, 3"""


def protein_carb_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed recipes on each diet's Pareto frontier of high protein and low carbs."""
    return distributions.protein_carb_frontier(trimmed_recipes(spark, data_dir))


PROTEIN_CARB_FRONTIER_SQL = f"""
    WITH {sql.TRIMMED_CTE},
    candidates AS (
        SELECT record_id, diet_type, recipe_name, protein_g, carbs_g FROM trimmed
        WHERE diet_type IS NOT NULL AND least(protein_g, carbs_g, fat_g) >= 0)
    FROM candidates c WHERE NOT EXISTS (
        FROM candidates b
        WHERE b.diet_type = c.diet_type AND b.protein_g >= c.protein_g AND b.carbs_g <= c.carbs_g
            AND (b.protein_g > c.protein_g OR b.carbs_g < c.carbs_g))"""
