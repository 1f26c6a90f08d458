"""Batch evaluation of a search request log. Each distinct term is matched only once."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.numbers import parse_integer
from larder.functions.text import fold, or_empty, words
from larder.operators.aggregates import argmax_label
from larder.operators.ordering import RangePartitionedRows
from larder.operators.partitioning import salted_join, repartition_small_scan
from larder.operators.search import (
    DEFAULT_PAGE_SIZE,
    LISTING_ORDER,
    MAX_PAGE_SIZE,
    total_pages,
)
from larder.operators.spelling import suggest_corrections
from larder.operators.substrings import TermIndex
from larder.operators.summary import SLICE_COLUMN, Summary
from larder.workspace import checkpoint

_SEARCH_KEYS = ["term", "diet_filter"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Normalize each request's ``term`` and ``diet_filter`` (empty if unset) and clamp pagination.

    ``is_valid`` is false if the page or page size is not an integer. Supports streaming input.
    """
    page = parse_integer(F.coalesce("page", F.lit("1")))
    page_size = parse_integer(F.coalesce("page_size", F.lit(str(DEFAULT_PAGE_SIZE))))
    return requests.select(
        "request_id",
        "requested_at",
        or_empty(fold("q")).alias("term"),
        or_empty(fold("diet_type")).alias("diet_filter"),
        (page.isNotNull() & page_size.isNotNull()).alias("is_valid"),
        F.greatest(page, F.lit(1)).alias("page"),
        F.least(F.greatest(page_size, F.lit(1)), F.lit(MAX_PAGE_SIZE)).alias(
            "page_size"
        ),
    )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return normalize_requests(requests).drop("requested_at").distinct()


def _page_offset() -> Column:
    return (F.col("page") - 1) * F.col("page_size")


def _match_terms(index: TermIndex, recipes: DataFrame) -> DataFrame:
    """Return one row per document and matching term. The empty term matches every document."""
    matches = index.matches(recipes, "recipe_name_lower")
    return matches.union(recipes.withColumn("term", F.lit("")))


def _explode_diet_filters(matches: DataFrame) -> DataFrame:
    """Emit each row once per diet filter it satisfies: the empty filter and its own diet."""
    filters = F.array_distinct(F.array(F.lit(""), "diet_type"))
    return matches.withColumn("diet_filter", F.explode(filters))


def _match_counts(matches: DataFrame, *group_cols: str) -> DataFrame:
    diet_counts = matches.groupBy("term", "diet_type", *group_cols).count()
    by_search = _explode_diet_filters(diet_counts).groupBy(*_SEARCH_KEYS, *group_cols)
    return by_search.agg(F.sum("count").alias("total_count"))


def request_totals(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return each request's status, match count, page count and number of documents on its page."""
    index = TermIndex(normalize_requests(requests))
    counts = Summary.store(
        _match_counts(_match_terms(index, repartition_small_scan(recipes, "id")))
    )
    total_count = F.zeroifnull("total_count")
    page_size = F.col("page_size")
    response_cols = {
        "page": F.col("page"),
        "page_size": page_size,
        "total_count": total_count,
        "total_pages": total_pages(total_count, page_size),
        "returned_count": F.least(
            F.greatest(total_count - _page_offset(), F.lit(0)), page_size
        ),
    }
    is_valid = F.col("is_valid")
    status = F.when(is_valid, HTTPStatus.OK.value).otherwise(
        HTTPStatus.BAD_REQUEST.value
    )
    return counts.join_to(_deduplicate_requests(requests), _SEARCH_KEYS, "left").select(
        "request_id",
        status.alias("status"),
        *(F.when(is_valid, value).alias(name) for name, value in response_cols.items()),
    )


def request_pages(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the documents on each valid request's page, with their result rank as ``place``.

    A common term has far too many matches to sort. The first pass only counts the matches in each
    range slice of the listing order, to identify the slices that overlap a requested page. The
    second pass sorts only the matches in those slices.
    """
    valid_requests = checkpoint(
        _deduplicate_requests(requests)
        .filter("is_valid")
        .select(
            "request_id", *_SEARCH_KEYS, _page_offset().alias("offset"), "page_size"
        )
    )
    index = TermIndex(valid_requests)
    output_cols = ("id", "diet_type", "recipe_name")
    documents = recipes.select(*output_cols, "recipe_name_lower", "row_position")
    # Most requests are for the first pages, so subdivide the slices by log2 of the row position.
    log2_bucket = F.floor(F.log2(F.greatest("row_position", F.lit(1))))
    sliced = RangePartitionedRows.of(documents, *LISTING_ORDER).sliced
    matches = _match_terms(
        index, sliced.withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) + log2_bucket)
    )

    preceding_window = (
        Window.partitionBy(*_SEARCH_KEYS)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offset = F.zeroifnull(F.sum("total_count").over(preceding_window))
    slices = _match_counts(matches, SLICE_COLUMN).join(
        valid_requests.select(*_SEARCH_KEYS).distinct(), _SEARCH_KEYS
    )
    slices = Summary.store(slices.withColumn("before", slice_offset))
    first_rank = F.col("offset") + 1
    last_rank = F.col("offset") + F.col("page_size")
    required_slices = Summary.store(
        slices.join_to(valid_requests.drop("request_id").distinct(), _SEARCH_KEYS)
        .filter(
            (F.col("before") < last_rank)
            & (first_rank <= F.col("before") + F.col("total_count"))
        )
        .select(*_SEARCH_KEYS, SLICE_COLUMN, "before")
        .distinct()
    )

    rank_in_slice = F.row_number().over(
        Window.partitionBy(*_SEARCH_KEYS, SLICE_COLUMN).orderBy(*LISTING_ORDER)
    )
    ranked = _explode_diet_filters(matches).join(
        required_slices.join_side, [*_SEARCH_KEYS, SLICE_COLUMN]
    )
    ranked = ranked.select(
        *_SEARCH_KEYS, (F.col("before") + rank_in_slice).alias("place"), *output_cols
    )
    page_ranks = valid_requests.select(
        "request_id",
        *_SEARCH_KEYS,
        F.explode(F.sequence(first_rank, last_rank)).alias("place"),
    )
    return salted_join(page_ranks, ranked, [*_SEARCH_KEYS, "place"]).select(
        "request_id", "place", *output_cols
    )


def facets(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return the match count, most common cuisine and mean protein per search term and diet."""
    index = TermIndex(normalize_requests(requests))
    cuisine_totals = (
        index.matches(repartition_small_scan(recipes, "id"), "recipe_name_lower")
        .groupBy("term", "diet_type", "cuisine_type")
        .agg(
            F.count("*").alias("matches"),
            F.sum("protein_g").alias("grams"),
            F.count("protein_g").alias("values"),
        )
    )
    return cuisine_totals.groupBy("term", "diet_type").agg(
        F.sum("matches").alias("match_count"),
        argmax_label("cuisine_type", "matches").alias("common_cuisine"),
        F.try_divide(F.sum("grams"), F.sum("values")).alias("avg_protein_g"),
    )


def unmatched_terms(requests: DataFrame, recipes: DataFrame) -> DataFrame:
    """Return zero-result terms with their request count and the closest word in recipe names."""
    term_requests = _deduplicate_requests(requests).filter(F.col("term") != "")
    request_counts = checkpoint(
        term_requests.groupBy("term").agg(F.count("*").alias("request_count"))
    )
    names = repartition_small_scan(recipes, "id").select("recipe_name_lower")
    matched = (
        TermIndex(request_counts)
        .matches(names, "recipe_name_lower")
        .select("term")
        .distinct()
    )
    unmatched = checkpoint(request_counts.join(matched, "term", "left_anti"))
    vocabulary = names.select(
        F.explode(words("recipe_name_lower")).alias("word")
    ).groupBy("word")
    return unmatched.join(
        suggest_corrections(unmatched, vocabulary.count()), "term", "left"
    )
