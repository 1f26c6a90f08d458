"""JSON responses for a web front end, served from the stores without recomputation."""

from pyspark.sql import DataFrame

from larder.operators.dashboard import SHOW_ALL, select_diets
from larder.operators.search import SearchParams, find_recipe, build_search_envelope
from larder.schema import RECIPE_DOCUMENT_SCHEMA
from larder.sources.exports import to_json_array, iter_json_rows

SEARCH_ENVELOPE_SCHEMA = (
    f"data array<struct<{RECIPE_DOCUMENT_SCHEMA}>>, "
    "page bigint, page_size bigint, total_count bigint, total_pages bigint"
)


def search_json(recipes: DataFrame, params: SearchParams) -> str:
    """Return one page of matching recipes with totals, as ``SEARCH_ENVELOPE_SCHEMA`` JSON."""
    (envelope,) = iter_json_rows(build_search_envelope(recipes, params))
    return envelope


def recipe_json(recipes: DataFrame, recipe_id: str) -> str:
    """Return the recipe with this exact id as JSON. Raises ``LookupError`` if not found."""
    matches = list(iter_json_rows(find_recipe(recipes, recipe_id).limit(1)))
    if not matches:
        raise LookupError(f"no recipe has the id {recipe_id!r}")
    return matches[0]


def diets_json(diets: DataFrame, selection: str = SHOW_ALL) -> str:
    """Return the diet documents matching the filter selection as a JSON array."""
    return to_json_array(select_diets(diets, selection).orderBy("id"))
