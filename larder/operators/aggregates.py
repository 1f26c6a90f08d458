"""Aggregate expressions for the macronutrient columns.

Means are stored as mergeable sums and counts ("totals"), so a single pass over the recipes can be
rolled up to any coarser grouping.

The mean of a small group often lies exactly halfway between two hundredths, where the last bit of
the sum determines how it is rounded. To keep that bit independent of row order and partitioning,
each value is split into a coarse and a fine part, which sum without floating-point error in all
but very large groups.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import round_half_even
from larder.functions.text import as_column
from larder.schema import AVG_MACROS, MACROS

MACRO_TOTALS = tuple(
    f"{part}_{macro}" for part in ("coarse", "fine", "count") for macro in MACROS
)


def _split_value_sql(column: str) -> tuple[str, str]:
    """Return SQL expressions for a value's nearest multiple of 2**-16 and for the remainder."""
    coarse = f"({column} + {2**36}D - {2**36}D)"
    return coarse, f"({column} - {coarse})"


def macro_totals() -> list[Column]:
    """Return aggregates for ``recipe_count`` and each macro's two-part sum and non-null count."""
    totals = ["count(*) AS recipe_count"]
    for macro in MACROS:
        coarse, fine = _split_value_sql(macro)
        totals += [f"sum({coarse}) AS coarse_{macro}", f"sum({fine}) AS fine_{macro}"]
        totals += [f"count({macro}) AS count_{macro}"]
    return [F.expr(total) for total in totals]


def merge_totals() -> list[Column]:
    """Return aggregates that roll up ``macro_totals`` rows to a coarser grouping."""
    return [
        F.expr(f"sum({name}) AS {name}") for name in ("recipe_count", *MACRO_TOTALS)
    ]


def observed_mean(macro: str) -> Column:
    """Compute a macro's unrounded mean from a group's totals, or null if it has no values."""
    return F.expr(f"try_divide(coarse_{macro} + fine_{macro}, count_{macro})")


def means_from_totals() -> dict[str, Column]:
    """Return the ``observed_mean`` of each macro, keyed by output column name."""
    return {f"avg_{macro}": observed_mean(macro) for macro in MACROS}


def imputed_sum(macro: str) -> Column:
    """Compute a macro's sum from a group's totals, imputing nulls with ``fill_<macro>``."""
    null_count = f"(recipe_count - count_{macro})"
    coarse, fine = _split_value_sql(f"fill_{macro}")
    return F.expr(
        f"(zeroifnull(coarse_{macro}) + {null_count} * {coarse})"
        f" + (zeroifnull(fine_{macro}) + {null_count} * {fine})"
    )


def gap_count(macro: str) -> Column:
    """Compute a macro's null count from a group's totals."""
    return F.expr(f"recipe_count - count_{macro}")


def round_means(means: DataFrame) -> DataFrame:
    """Round the three macro means to their published precision of two decimal places."""
    return means.withColumns({name: round_half_even(name, 2) for name in AVG_MACROS})


def argmax_label(label: Column | str, measure: Column | str) -> Column:
    """Aggregate to the label with the largest measure, ignoring nulls. Ties use the smallest label."""
    label = as_column(label)
    measure = as_column(measure)
    is_valid = label.isNotNull() & measure.isNotNull()
    return F.min_by(label, F.when(is_valid, F.struct(-measure, label)))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def explode_macros(get_fields: Callable[[str], dict[str, Column]]) -> Column:
    """Explode into one row per macro, with ``macro`` and the columns from ``get_fields(macro)``."""
    structs = [
        F.struct(
            F.lit(macro).alias("macro"),
            *(col.alias(name) for name, col in get_fields(macro).items()),
        )
        for macro in MACROS
    ]
    return F.inline(F.array(*structs))


def explode_macro_values() -> Column:
    """Unpivot a recipe's three macro columns into (``macro``, ``grams``) rows."""
    return explode_macros(lambda macro: {"grams": F.col(macro)})
