"""Corpus table readers and helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.summary import Summary

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Optional scheme and user info, then a bracketed IP address or a hostname up to the port or path.
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of plain-text documents."""
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of raw web pages."""
    return spark.read.schema(PAGE_SCHEMA).parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id``, ``text``) to exclude from the training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def extract_host(column: str) -> Column:
    """Extract the lowercase host from a URL or hostname, without ``www.``; null if absent."""
    return F.nullif(F.regexp_extract(F.lower(column), _HOST_PATTERN, 1), F.lit(""))


def filter_documents(
    docs: DataFrame, results: DataFrame, condition: Column, once: bool = False
) -> DataFrame:
    """Return the rows of ``docs`` whose results satisfy ``condition``, with columns unchanged.

    ``results`` has a result for each row, joined on ``doc_id``. Rows with a null id are dropped,
    and rows that share an id are kept only if all of them pass; ``once`` also deduplicates them by
    id. Document text is shuffled only if the measured set of excluded ids is too large to broadcast.
    """
    id_stats = results.groupBy("doc_id")
    id_stats = id_stats.agg(
        F.every(condition).alias("passes"), F.count("*").alias("rows")
    )
    needs_dedup = F.lit(once) & (F.col("rows") > 1)
    flagged_ids = Summary.store(
        id_stats.filter(~F.col("passes") | needs_dedup).drop("rows")
    )

    def join_on_doc_id(ids: Summary, how: str) -> DataFrame:
        return docs.join(ids.join_side, docs["doc_id"] == ids.frame["doc_id"], how)

    valid_docs = join_on_doc_id(flagged_ids, "left_anti").filter("doc_id IS NOT NULL")
    if not once:
        return valid_docs
    duplicates = join_on_doc_id(
        flagged_ids.transform(lambda df: df.filter("passes")), "left_semi"
    )
    return valid_docs.union(duplicates.dropDuplicates(["doc_id"]))
