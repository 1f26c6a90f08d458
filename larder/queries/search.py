"""Search and lookup queries over the stored recipes, for single requests and request logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import to_json_with_nulls
from larder.operators import search, search_log
from larder.operators.search import SearchParams
from larder.plans import serving
from larder.queries import sql
from larder.sources.tables import read_table


def _read_stored_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_recipes")


def _read_requests_and_recipes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_requests"), _read_stored_recipes(
        spark, data_dir
    )


_VEGAN_BOWLS = SearchParams.parse(q=" BOWL ", diet_type="Vegan", page=2, page_size=15)
_VEGAN_BOWLS_SQL = """
    matches AS (
        SELECT row_number() OVER (ORDER BY row_position, id) AS place, * FROM stored_recipes
        WHERE diet_type = 'vegan' AND contains(recipe_name_lower, 'bowl')),
    totals AS (
        SELECT 2::BIGINT AS page, 15::BIGINT AS page_size, count(*) AS total_count,
            greatest(ceil(count(*) / 15), 1)::BIGINT AS total_pages
        FROM matches)"""


def filter_by_diet(
    spark: SparkSession, data_dir: str, diet_type: str = " Keto "
) -> DataFrame:
    """Filter the stored recipes by the given diet, ignoring its case and surrounding whitespace."""
    return search.filter_recipes(
        _read_stored_recipes(spark, data_dir), SearchParams.parse(diet_type=diet_type)
    )


FILTER_BY_DIET_SQL = "FROM stored_recipes WHERE diet_type = 'keto'"


def search_by_name(spark: SparkSession, data_dir: str, q: str = " BOWL ") -> DataFrame:
    """Return the stored recipes whose name contains the search term, ignoring case."""
    return search.filter_recipes(
        _read_stored_recipes(spark, data_dir), SearchParams.parse(q)
    )


SEARCH_BY_NAME_SQL = "FROM stored_recipes WHERE contains(recipe_name_lower, 'bowl')"


def paginate(spark: SparkSession, data_dir: str, page: int = 3) -> DataFrame:
    """Return one page of the stored recipes, using the default page size."""
    return search.page_of(
        _read_stored_recipes(spark, data_dir), SearchParams.parse(page=page)
    )


PAGINATE_SQL = "FROM stored_recipes ORDER BY row_position, id LIMIT 20 OFFSET 40"


def page_totals(
    spark: SparkSession, data_dir: str, params: SearchParams = _VEGAN_BOWLS
) -> DataFrame:
    """Return the match count and page count for a search."""
    return search.page_totals(
        search.filter_recipes(_read_stored_recipes(spark, data_dir), params), params
    )


PAGE_TOTALS_SQL = f"WITH {_VEGAN_BOWLS_SQL} FROM totals"


def search_recipes(
    spark: SparkSession, data_dir: str, params: SearchParams = _VEGAN_BOWLS
) -> DataFrame:
    """Round-trip a search response through JSON and return the page's documents with totals."""
    response = search.build_search_envelope(
        _read_stored_recipes(spark, data_dir), params
    )
    envelope = F.from_json(
        to_json_with_nulls(F.struct("*")), serving.SEARCH_ENVELOPE_SCHEMA
    )
    return search.explode_search_envelope(response.select(F.inline(F.array(envelope))))


SEARCH_RECIPES_SQL = f"""
    WITH {_VEGAN_BOWLS_SQL}
    SELECT matches.* REPLACE (coalesce(place, 0) AS place), totals.*
    FROM totals LEFT JOIN matches ON place BETWEEN 16 AND 30"""


def recipe_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored document for each logged lookup, or a 404 status if none exists."""
    requests = read_table(spark, data_dir, "lookup_requests")
    return search.resolve_lookups(requests, _read_stored_recipes(spark, data_dir))


RECIPE_BY_ID_SQL = """
    SELECT request_id, recipe_id, if(id IS NULL, 404, 200) AS status, stored_recipes.*
    FROM (SELECT DISTINCT * FROM lookup_requests) LEFT JOIN stored_recipes ON id = recipe_id"""

_MATCHES = f"""{sql.SEARCHES_CTE},
    matches AS (
        SELECT *,
            row_number() OVER (PARTITION BY term, diet_filter ORDER BY row_position, id) AS place
        FROM (SELECT DISTINCT term, diet_filter FROM searches)
        JOIN stored_recipes ON (term = '' OR contains(recipe_name_lower, term))
            AND diet_filter IN ('', diet_type))"""


def search_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged search and compute its match count and page totals."""
    return search_log.request_totals(*_read_requests_and_recipes(spark, data_dir))


SEARCH_REQUEST_TOTALS_SQL = f"""
    WITH {_MATCHES}
    SELECT request_id, 200 AS status, page, page_size, coalesce(found, 0) AS total_count,
        greatest(ceil(total_count / page_size), 1)::BIGINT AS total_pages,
        least(greatest(total_count - (page - 1) * page_size, 0), page_size) AS returned_count
    FROM searches
    LEFT JOIN (SELECT term, diet_filter, count(*) AS found FROM matches GROUP BY ALL)
        USING (term, diet_filter)
    WHERE is_valid
    UNION ALL BY NAME SELECT request_id, 400 AS status FROM searches WHERE NOT is_valid"""


def search_request_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents on the requested page of each logged search."""
    return search_log.request_pages(*_read_requests_and_recipes(spark, data_dir))


SEARCH_REQUEST_PAGES_SQL = f"""
    WITH {_MATCHES}
    SELECT request_id, place, id, diet_type, recipe_name
    FROM searches JOIN matches USING (term, diet_filter)
    WHERE is_valid AND place > (page - 1) * page_size AND place <= page * page_size"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the matches for each search term by diet."""
    return search_log.facets(*_read_requests_and_recipes(spark, data_dir))


SEARCH_FACETS_SQL = f"""
    WITH {sql.SEARCHES_CTE}
    SELECT term, diet_type, count(*) AS match_count,
        first(cuisine_type ORDER BY in_cuisine DESC, cuisine_type)
            FILTER (cuisine_type IS NOT NULL) AS common_cuisine,
        avg(protein_g) AS avg_protein_g
    FROM (
        SELECT *, count(*) OVER (PARTITION BY term, diet_type, cuisine_type) AS in_cuisine
        FROM (SELECT DISTINCT term FROM searches WHERE term <> '')
        JOIN stored_recipes ON contains(recipe_name_lower, term))
    GROUP BY term, diet_type"""


def unmatched_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched search terms with their request counts and spelling suggestions."""
    return search_log.unmatched_terms(*_read_requests_and_recipes(spark, data_dir))
