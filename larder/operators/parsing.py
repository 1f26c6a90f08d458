"""Parse raw recipe fields into typed columns. All cleaning profiles share this step."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import finite_or_null, parse_decimal
from larder.functions.text import label, or_unknown, null_if_missing, quoted
from larder.schema import HEADER_ALIASES, LABEL_COLUMNS, MACROS


class HeaderError(ValueError):
    """Raised when a column that the job needs is missing or duplicated."""


def column_names(headers: Sequence[str], reserved: Iterable[str] = ()) -> list[str]:
    """Map headers to canonical column names, ignoring case and spaces.

    Unrecognized headers are kept, with underscores appended if empty, duplicated or reserved.
    """
    canonical_names = [
        HEADER_ALIASES.get(header.strip().lower().replace(" ", ""))
        for header in headers
    ]
    duplicates = sorted(
        {name for name in canonical_names if name and canonical_names.count(name) > 1}
    )
    if duplicates:
        raise HeaderError(f"doubled columns: {duplicates}; found: {list(headers)}")
    names = []
    used_names = {"", *reserved}
    for header, canonical_name in zip(headers, canonical_names):
        name = canonical_name or header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        names.append(name)
    return names


def normalize_headers(rows: DataFrame) -> DataFrame:
    """Rename columns such as ``Protein (g)`` to their canonical names and keep the rest."""
    return rows.toDF(*column_names(rows.columns))


def check_columns(columns: Sequence[str], required: Sequence[str]) -> None:
    """Raise a ``HeaderError`` listing missing and actual columns if a required one is absent."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise HeaderError(f"missing columns: {missing}; found: {list(columns)}")


def require_columns(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Validate that the required columns exist and return the DataFrame unchanged."""
    check_columns(rows.columns, required)
    return rows


def nullify_missing_values(rows: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Replace missing-value tokens with null in every string column not in ``skip``."""
    string_columns = [
        name for name, dtype in rows.dtypes if dtype == "string" and name not in skip
    ]
    return rows.withColumns(
        {name: null_if_missing(quoted(name)) for name in string_columns}
    )


def normalize_labels(rows: DataFrame, group_unknown: bool = False) -> DataFrame:
    """Trim and lowercase diet and cuisine. Missing labels are null, or 'nan' if ``group_unknown``."""
    labels = {name: label(name) for name in LABEL_COLUMNS if name in rows.columns}
    if group_unknown:
        labels = {name: or_unknown(value) for name, value in labels.items()}
    return rows.withColumns(labels)


def parse_macros(rows: DataFrame) -> DataFrame:
    """Convert the macro columns to finite doubles; anything else becomes null."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            macro: (
                parse_decimal(macro)
                if dtypes[macro] == "string"
                else finite_or_null(macro)
            )
            for macro in MACROS
            if macro in dtypes
        }
    )


def parse(rows: DataFrame, group_unknown: bool = False) -> DataFrame:
    """Normalize labels, parse macros and set other missing values to null, keeping every row.

    Not idempotent, so apply it only to raw data: a second pass would treat empty labels as missing.
    """
    rows = nullify_missing_values(rows, skip=(*LABEL_COLUMNS, *MACROS))
    return parse_macros(normalize_labels(rows, group_unknown))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def is_complete() -> Column:
    """Return whether all three macros of a parsed row are non-null."""
    return all_of(F.col(macro).isNotNull() for macro in MACROS)


def filter_without_pushdown(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter on computed columns without predicate pushdown, so each is evaluated only once.

    Catalyst pushes ``where`` below a projection by inlining the projected expression at every
    reference in the condition, which would parse each value several times. Generators are not
    pushed down. Use plain ``where`` for predicates that can be pushed to a file scan.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return parsed.select("*", filter_generator.alias("_kept")).drop("_kept")
