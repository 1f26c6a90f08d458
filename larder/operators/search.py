"""Paginated search and id lookups over the recipe documents."""

from __future__ import annotations

import re
from dataclasses import dataclass
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.numbers import INTEGER_PATTERN, integer_divide
from larder.operators.ordering import RangePartitionedRows
from larder.operators.partitioning import salted_join

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100

# Positions repeat across refreshes, so the id is the tiebreaker.
LISTING_ORDER = ("row_position", "id")

# A top-k query sends k rows from every task to a single task, so it only suits the first pages.
_MAX_TOP_K = 1000


@dataclass(frozen=True)
class SearchParams:
    """Normalized search parameters. An empty string means no filter."""

    term: str = ""
    diet_type: str = ""
    page: int = 1
    page_size: int = DEFAULT_PAGE_SIZE

    @classmethod
    def parse(
        cls,
        q: str | None = None,
        diet_type: str | None = None,
        page: int | str | None = None,
        page_size: int | str | None = None,
    ) -> SearchParams:
        """Normalize raw request parameters. Raise ``ValueError`` for a non-integer page or size."""
        requested_size = _parse_int_param("page_size", page_size, DEFAULT_PAGE_SIZE)
        return cls(
            *((text or "").strip().lower() for text in (q, diet_type)),
            page=max(1, _parse_int_param("page", page, 1)),
            page_size=max(1, min(requested_size, MAX_PAGE_SIZE)),
        )

    @property
    def offset(self) -> int:
        """The number of matches before the requested page."""
        return (self.page - 1) * self.page_size


def _parse_int_param(name: str, value: int | str | None, default: int) -> int:
    text = str(default if value is None else value).strip()
    if not re.fullmatch(INTEGER_PATTERN, text):
        raise ValueError(f"{name} is not an integer: {value!r}")
    return int(text)


def filter_recipes(recipes: DataFrame, params: SearchParams) -> DataFrame:
    """Filter recipes by diet and by a literal substring match on the name."""
    if params.diet_type:
        recipes = recipes.filter(F.col("diet_type") == params.diet_type)
    if params.term:
        recipes = recipes.filter(F.col("recipe_name_lower").contains(params.term))
    return recipes


def total_pages(total_count: Column, page_size: Column | int) -> Column:
    """Return the number of pages. An empty result counts as one page."""
    return F.greatest(integer_divide(total_count + page_size - 1, page_size), F.lit(1))


def page_of(matches: DataFrame, params: SearchParams) -> DataFrame:
    """Return the matches on the requested page."""
    end = params.offset + params.page_size
    if end <= _MAX_TOP_K:
        return (
            matches.orderBy(*LISTING_ORDER)
            .offset(params.offset)
            .limit(params.page_size)
        )
    ranked = (
        RangePartitionedRows.of(matches.select(*LISTING_ORDER), *LISTING_ORDER)
        .with_place()
        .frame
    )
    page_keys = ranked.filter(F.col("place").between(params.offset + 1, end))
    return matches.join(F.broadcast(page_keys), "id", "left_semi").select(
        *matches.columns
    )


def page_totals(matches: DataFrame, params: SearchParams) -> DataFrame:
    """Return one row with the normalized page and page size, and the match and page counts."""
    return matches.agg(
        F.lit(params.page).cast("bigint").alias("page"),
        F.lit(params.page_size).cast("bigint").alias("page_size"),
        F.count("*").alias("total_count"),
        total_pages(F.count("*"), params.page_size).alias("total_pages"),
    )


def build_search_envelope(recipes: DataFrame, params: SearchParams) -> DataFrame:
    """Build a one-row response with the page's sorted documents in ``data``, then ``page_totals``."""
    matches = filter_recipes(recipes, params)
    totals = page_totals(matches, params).first()
    page = (
        page_of(matches, params)
        if params.offset < totals.total_count
        else matches.limit(0)
    )
    entry = F.struct(*LISTING_ORDER, F.struct(*recipes.columns).alias("document"))
    return page.agg(
        F.sort_array(F.collect_list(entry))["document"].alias("data"),
        *(
            F.lit(value).cast("bigint").alias(name)
            for name, value in totals.asDict().items()
        ),
    )


def explode_search_envelope(envelope: DataFrame) -> DataFrame:
    """Explode an envelope into one row per document, ranked in ``place`` (0 for an empty page)."""
    pagination_columns = envelope.drop("data").columns
    rows = envelope.select(
        F.posexplode_outer("data").alias("slot", "document"), *pagination_columns
    )
    rank = (F.col("page") - 1) * F.col("page_size") + F.col("slot") + 1
    return rows.select(
        F.zeroifnull(rank).alias("place"), "document.*", *pagination_columns
    )


def find_recipe(recipes: DataFrame, recipe_id: str) -> DataFrame:
    """Look up a document by exact id across all diets. Return no rows if it is not found."""
    return recipes.filter(F.col("id") == recipe_id)


def resolve_lookups(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Deduplicate logged lookups and add an HTTP status and the matching document, if any."""
    unique_requests = requests.select("request_id", "recipe_id").distinct()
    joined = salted_join(
        unique_requests,
        recipes.withColumn("recipe_id", F.col("id")),
        ["recipe_id"],
        "left",
    )
    status = F.when(F.col("id").isNull(), HTTPStatus.NOT_FOUND.value).otherwise(
        HTTPStatus.OK.value
    )
    return joined.select(
        "request_id", "recipe_id", status.alias("status"), *recipes.columns
    )
