"""Least-squares model of protein as a grand mean plus diet and cuisine fixed effects.

The count and mean of each diet-cuisine pair are sufficient statistics, so the recipes are read
once. The normal equations have one unknown per label and are solved by preconditioned conjugate
gradients: on the driver if the pair table is small, otherwise with one join per iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.learning.features import label_trait
from larder.operators.summary import Summary
from larder.schema import LABEL_COLUMNS
from larder.workspace import checkpoint

# Convergence threshold for the squared residual, relative to the data's sum of squares.
_TOLERANCE = 1e-24


def fit_diet_cuisine_effects(parsed_df: DataFrame) -> DataFrame:
    """Return observed and fitted mean protein for each diet-cuisine pair.

    Diet and cuisine effects each have a row-weighted mean of zero.
    """
    count = F.col("recipe_count")
    mean = F.col("avg_protein_g")
    pairs = parsed_df.groupBy(*LABEL_COLUMNS).agg(
        F.count("protein_g").alias("recipe_count"),
        F.avg("protein_g").alias("avg_protein_g"),
    )
    pairs = Summary.fetch(pairs.filter(count > 0))
    totals_df = pairs.frame.agg(
        F.sum(count * mean) / F.sum(count), F.sum(count * mean * mean)
    )
    grand_mean, sum_of_squares = (total or 0.0 for total in totals_df.first())

    diet, cuisine = map(label_trait, LABEL_COLUMNS)
    edges = F.array(_edge_struct(diet, cuisine), _edge_struct(cuisine, diet))
    weighted_deviation = (count * (mean - grand_mean)).alias("excess")
    links = pairs.frame.select(
        F.inline(edges), count.alias("weight"), weighted_deviation
    )
    solve = _solve_in_memory if pairs.is_small else _solve_with_joins
    effects = pairs.with_frame(solve(links, _TOLERANCE * sum_of_squares))

    def with_effects(df: DataFrame) -> DataFrame:
        for name, label in {"diet_effect": diet, "cuisine_effect": cuisine}.items():
            df = effects.join_to(df.withColumn("label", label), ["label"])
            df = df.withColumnRenamed("effect", name).drop("label")
        return df

    # Center the effects: shifting a constant between the two sets does not change the fit.
    fitted = pairs.transform(with_effects)
    fitted = fitted.with_totals(
        [], grams=F.sum(count * F.col("diet_effect")), rows=F.sum(count)
    )
    shift = F.col("grams") / F.col("rows")
    return fitted.frame.select(
        *pairs.frame.columns,
        (F.col("diet_effect") - shift).alias("diet_effect"),
        (F.col("cuisine_effect") + shift).alias("cuisine_effect"),
        (grand_mean + F.col("diet_effect") + F.col("cuisine_effect")).alias(
            "fitted_protein_g"
        ),
    )


def _edge_struct(label: Column, neighbor: Column) -> Column:
    return F.struct(label.alias("label"), neighbor.alias("other"))


def _solve_in_memory(links: DataFrame, tolerance: float) -> DataFrame:
    table = links.toArrow()
    labels, label_idx = np.unique(table["label"].to_numpy(), return_inverse=True)
    neighbor_idx = np.searchsorted(labels, table["other"].to_numpy())
    weights = table["weight"].to_numpy()
    row_counts = np.bincount(label_idx, weights)

    effect = np.zeros(len(labels))
    residual = np.bincount(label_idx, table["excess"].to_numpy())
    direction = residual / row_counts
    error = residual @ direction
    while error > tolerance:
        matvec = np.bincount(
            label_idx, weights * (direction[label_idx] + direction[neighbor_idx])
        )
        step = error / (direction @ matvec)
        effect += step * direction
        residual -= step * matvec
        error, prev_error = residual @ (residual / row_counts), error
        direction = residual / row_counts + error / prev_error * direction
    solution = pa.table({"label": pa.array(labels, pa.string()), "effect": effect})
    return links.sparkSession.createDataFrame(solution)


def _solve_with_joins(links: DataFrame, tolerance: float) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    row_count = F.col("rows")

    def collect_sum(df: DataFrame, value: Column) -> float:
        return df.agg(F.sum(value)).first()[0] or 0.0

    state = links.groupBy("label").agg(
        F.sum("weight").alias("rows"),
        F.sum("excess").alias("residual"),
        F.lit(0.0).alias("effect"),
    )
    state = Summary.store(state.withColumn("direction", residual / row_count))
    error = collect_sum(state.frame, residual * direction)
    while error > tolerance:
        neighbors = state.transform(
            lambda df: df.select(F.col("label").alias("other"), direction)
        )
        neighbor_sums = neighbors.join_to(links, ["other"]).groupBy("label")
        neighbor_sums = neighbor_sums.agg(
            F.sum(F.col("weight") * direction).alias("pull")
        )
        joined_df = checkpoint(state.frame.join(neighbor_sums, "label"))
        matvec = row_count * direction + F.col("pull")
        step = error / collect_sum(joined_df, direction * matvec)
        updated_df = joined_df.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "residual": residual - step * matvec,
            }
        )
        error, prev_error = (
            collect_sum(updated_df, residual * residual / row_count),
            error,
        )
        updated_df = updated_df.withColumn(
            "direction", residual / row_count + error / prev_error * direction
        )
        state = state.with_frame(updated_df.drop("pull"))
    return state.frame.select("label", "effect")
