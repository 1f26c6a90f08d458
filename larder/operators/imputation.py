"""Mean imputation, the default cleaning strategy: fill missing macros without dropping rows.

A null is filled with its diet's mean. If the diet has no observed values, the fallback is the
column mean after that first fill, which weights each diet's mean by its total row count. Both
derive from diet totals, so per-diet results need one aggregation and never scan the imputed rows.

``by`` names the columns that identify independent datasets, such as an upload or a file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import quoted
from larder.operators.aggregates import imputed_sum, macro_totals, observed_mean
from larder.operators.parsing import parse
from larder.operators.summary import Summary
from larder.schema import MACROS, get_nutrient_name


def diet_totals(parsed_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each diet's row count and per-macro sum and count. Supports streaming DataFrames."""
    return parsed_df.groupBy(*by, "diet_type").agg(*macro_totals())


def compute_fill_values(totals: DataFrame) -> Summary:
    """Add ``fill_<macro>``, the mean of each diet's observed values, to the diet totals."""
    return Summary.fetch(
        totals.withColumns({f"fill_{m}": observed_mean(m) for m in MACROS})
    )


def compute_imputed_means(totals: DataFrame, by: Sequence[str] = ()) -> Summary:
    """Add the fill value ``fill_<macro>`` and post-imputation mean ``avg_<macro>`` to diet totals."""
    weighted_totals, fill_values = {}, {}
    for macro in MACROS:
        fill_col = f"fill_{macro}"
        weighted_totals[f"_grams_{macro}"] = F.sum(F.expr(f"{fill_col} * recipe_count"))
        weighted_totals[f"_rows_{macro}"] = F.sum(
            F.expr(f"if({fill_col} IS NULL, 0, recipe_count)")
        )
        fill_values[fill_col] = F.expr(
            f"coalesce({fill_col}, try_divide(_grams_{macro}, _rows_{macro}))"
        )
    means = {
        f"avg_{macro}": imputed_sum(macro) / F.col("recipe_count") for macro in MACROS
    }
    diets = compute_fill_values(totals).with_totals(by, **weighted_totals)
    return diets.transform(
        lambda df: df.withColumns(fill_values).withColumns(means).drop(*weighted_totals)
    )


def diet_means(raw_df: DataFrame, by: Sequence[str] = ()) -> Summary:
    """Compute unrounded, post-imputation means per diet from raw rows."""
    return compute_imputed_means(diet_totals(parse(raw_df, group_unknown=True), by), by)


def fill_null_macros(
    parsed_df: DataFrame,
    means: Summary,
    by: Sequence[str] = (),
    with_origins: bool = False,
) -> DataFrame:
    """Fill null macros from ``means``, optionally recording each value's origin."""
    join_keys = [*by, "diet_type"]
    # Use a single struct to avoid name collisions with any extra columns in the input.
    diet_stats = F.struct(
        *(f"{prefix}_{macro}" for prefix in ("fill", "count") for macro in MACROS)
    )
    lookup = means.transform(
        lambda df: df.select(*join_keys, diet_stats.alias("_diet"))
    )
    origin_cols = {
        f"{get_nutrient_name(macro)}_origin": F.when(
            F.col(macro).isNotNull(), "observed"
        )
        .when(F.col(f"_diet.count_{macro}") > 0, "diet_mean")
        .when(F.col(f"_diet.fill_{macro}").isNotNull(), "column_mean")
        .otherwise("none")
        for macro in MACROS
        if with_origins
    }
    imputed_cols = {macro: F.coalesce(macro, f"_diet.fill_{macro}") for macro in MACROS}
    joined_df = lookup.join_to(parsed_df, join_keys, "left").withColumns(
        origin_cols | imputed_cols
    )
    return joined_df.select(*map(quoted, parsed_df.columns), *origin_cols)


def impute(
    raw_df: DataFrame, by: Sequence[str] = (), with_origins: bool = False
) -> DataFrame:
    """Parse and impute raw rows with one aggregation and a lookup that avoids shuffling them."""
    parsed_df = parse(raw_df, group_unknown=True)
    return fill_null_macros(
        parsed_df,
        compute_imputed_means(diet_totals(parsed_df, by), by),
        by,
        with_origins,
    )
