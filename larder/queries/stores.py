"""Queries that build documents and refresh, validate and purge the document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.concurrency import run_concurrently
from larder.operators import documents, store_checks
from larder.operators.imputation import diet_means, fill_null_macros
from larder.operators.ordering import with_positions
from larder.operators.parsing import parse
from larder.plans import backup, refresh
from larder.queries import sql
from larder.queries.common import (
    RUN_TIME,
    SOURCE,
    create_landing_zone,
    provenance,
    raw_recipes,
    create_seeded_stores,
)
from larder.sources.stores import Stores
from larder.sources.tables import read_table
from larder.workspace import create_local_df, new_scratch_path


def _published_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.finalize_means(diet_means(raw_recipes(spark, data_dir))).frame


def _build_upsert_sql(target_table: str, incoming_sql: str) -> str:
    return f"""
        WITH incoming AS ({incoming_sql})
        FROM incoming UNION ALL FROM {target_table} ANTI JOIN incoming USING (diet_type, id)"""


def diet_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per diet with its mean macros, recipe count and highest-protein flag."""
    return documents.diet_documents(_published_means(spark, data_dir), *provenance())


DIET_DOCUMENTS_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT diet_type AS id, *, {sql.is_top_diet()}, {sql.PROVENANCE} FROM (
        SELECT diet_type, {sql.ROUNDED_MEANS}, count(*) AS recipe_count
        FROM imputed GROUP BY ALL)"""


def flag_highest_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each diet's rounded mean protein and whether it is the highest."""
    means_df = _published_means(spark, data_dir)
    return means_df.select("diet_type", "avg_protein_g", "is_highest_protein")


FLAG_HIGHEST_PROTEIN_SQL = f"""
    SELECT diet_type, avg_protein_g, is_highest_protein FROM ({DIET_DOCUMENTS_SQL})"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a run: recipe and diet counts, highest-protein diet, timestamp and source."""
    provenance_columns = dict(zip(("generated_at", "source"), provenance()))
    return documents.summarize_run(_published_means(spark, data_dir)).withColumns(
        provenance_columns
    )


RUN_SUMMARY_SQL = f"""
    SELECT coalesce(sum(recipe_count), 0)::BIGINT AS total_recipes, count(*) AS diet_count,
        max(diet_type) FILTER (is_highest_protein) AS highest_protein_diet, {sql.PROVENANCE}
    FROM ({DIET_DOCUMENTS_SQL})"""


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a consecutive, zero-based position in file order."""
    return with_positions(raw_recipes(spark, data_dir).select("record_id"))


ROW_POSITION_SQL = """
    SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_position FROM recipe_rows"""


def recipe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one searchable document with a positional id for each row of the dataset."""
    raw_df = raw_recipes(spark, data_dir)
    cleaned_df = fill_null_macros(
        parse(with_positions(raw_df), group_unknown=True), diet_means(raw_df)
    )
    return documents.build_recipe_documents(cleaned_df, *provenance())


RECIPE_DOCUMENTS_SQL = f"""
    WITH {sql.IMPUTED_CTE}
    SELECT {sql.RECIPE_FIELDS}, {sql.PROVENANCE}, row_position FROM {sql.add_positional_ids("imputed")}"""


def stored_insights_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dataset's diet documents to a new store and read them back."""
    store = Stores(spark, new_scratch_path(spark, "stores")).diets
    store.upsert(diet_documents(spark, data_dir))
    return store.read()


STORED_INSIGHTS_SCAN_SQL = DIET_DOCUMENTS_SQL


def upsert_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dataset's diet documents into the diet store and return its contents."""
    store = create_seeded_stores(spark, data_dir, "diets").diets
    store.upsert(diet_documents(spark, data_dir))
    return store.read()


UPSERT_INSIGHTS_SQL = _build_upsert_sql("stored_diets", DIET_DOCUMENTS_SQL)


def upsert_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dataset's recipe documents into the recipe store and return its contents."""
    stores, incoming_df = run_concurrently(
        spark,
        lambda: create_seeded_stores(spark, data_dir, "recipes"),
        lambda: recipe_documents(spark, data_dir),
    )
    stores.recipes.upsert(incoming_df)
    return stores.recipes.read()


UPSERT_RECIPES_SQL = _build_upsert_sql("stored_recipes", RECIPE_DOCUMENTS_SQL)


def _prepare_dataset_and_stores(
    spark: SparkSession, data_dir: str, *store_names: str
) -> tuple[str, Stores]:
    dataset_path, stores = run_concurrently(
        spark,
        lambda: create_landing_zone(spark, data_dir).locate(),
        lambda: create_seeded_stores(spark, data_dir, *store_names),
    )
    return dataset_path, stores


def refresh_diet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dataset in a landing zone, refresh only the diet store and return its contents."""
    dataset_path, stores = _prepare_dataset_and_stores(spark, data_dir, "diets")
    refresh.refresh_stores(
        spark, dataset_path, stores, RUN_TIME, SOURCE, diets_only=True
    )
    return stores.diets.read()


REFRESH_DIET_TABLE_SQL = UPSERT_INSIGHTS_SQL


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the dataset in a landing zone, refresh both stores and return the refresh result."""
    dataset_path, stores = _prepare_dataset_and_stores(
        spark, data_dir, "diets", "recipes"
    )
    result = refresh.refresh_stores(spark, dataset_path, stores, RUN_TIME, SOURCE)
    return create_local_df(spark, [result], refresh.REFRESH_RESULT_SCHEMA)


REFRESH_TABLES_SQL = f"""
    SELECT diet_count AS documents_written, total_recipes AS recipe_documents_written,
        total_recipes, highest_protein_diet,
        (SELECT count(*) FROM ({UPSERT_INSIGHTS_SQL})) AS stored_diet_count,
        (SELECT count(*) FROM ({UPSERT_RECIPES_SQL})) AS stored_recipe_count, generated_at, source
    FROM ({RUN_SUMMARY_SQL})"""


def refresh_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-diet changes a refresh would make to the recipe store, without writing."""
    incoming_df = with_positions(raw_recipes(spark, data_dir))
    return store_checks.preview_refresh(
        incoming_df, read_table(spark, data_dir, "stored_recipes")
    )


REFRESH_DRY_RUN_SQL = f"""
    SELECT coalesce(n.diet_type, s.diet_type) AS diet_type,
        count(*) FILTER (s.id IS NULL) AS inserted, count(*) FILTER (s.id = n.id) AS replaced,
        count(*) FILTER (s.id = n.id AND s.recipe_name IS DISTINCT FROM n.recipe_name) AS renamed,
        count(*) FILTER (n.id IS NULL) AS left_behind
    FROM ({RECIPE_DOCUMENTS_SQL}) n
    FULL JOIN stored_recipes s ON s.diet_type = n.diet_type AND s.id = n.id GROUP BY 1"""


def purge_stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge all but each store's latest refresh and return kept and deleted counts per diet."""
    return refresh.purge_stores(
        create_seeded_stores(spark, data_dir, "diets", "recipes")
    )


PURGE_STALE_DOCUMENTS_SQL = """
    WITH documents AS (
        SELECT 'recipes' AS store, diet_type, generated_at FROM stored_recipes
        UNION ALL SELECT 'diets', diet_type, generated_at FROM stored_diets)
    SELECT store, diet_type, count(*) FILTER (generated_at = latest_refresh) AS kept_count,
        count(*) FILTER (generated_at <> latest_refresh) AS deleted_count, latest_refresh
    FROM (SELECT *, max(generated_at) OVER (PARTITION BY store) AS latest_refresh FROM documents)
    GROUP BY ALL"""


def export_restore_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both stores as JSON, restore them to a new path and return the restored documents."""
    export_dir = new_scratch_path(spark, "export")
    restored_stores = Stores(spark, new_scratch_path(spark, "stores"))
    backup.export_stores(
        spark, create_seeded_stores(spark, data_dir, "diets", "recipes"), export_dir
    )
    backup.restore_stores(spark, export_dir, restored_stores)
    diets_df, recipes_df = (
        store.read().select(F.lit(name).alias("store"), "*")
        for name, store in restored_stores.by_name().items()
    )
    combined_df = recipes_df.unionByName(diets_df, allowMissingColumns=True)
    provenance_columns = ("generated_at", "source")
    return combined_df.select(
        *combined_df.drop(*provenance_columns).columns, *provenance_columns
    )


EXPORT_RESTORE_STORES_SQL = """
    SELECT * EXCLUDE (generated_at, source), generated_at, source
    FROM (
        SELECT 'recipes' AS store, * FROM stored_recipes
        UNION ALL BY NAME SELECT 'diets' AS store, * FROM stored_diets)"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each diet document against the recipe documents for that diet."""
    return store_checks.reconcile(
        read_table(spark, data_dir, "stored_diets"),
        read_table(spark, data_dir, "stored_recipes"),
    )


RECONCILE_STORES_SQL = f"""
    WITH compared AS (
        SELECT coalesce(d.id, r.diet_type) AS diet_type, d.recipe_count AS listed_count, r.id,
            protein_g, carbs_g, fat_g, coalesce(r.generated_at < d.generated_at, false) AS is_stale
        FROM stored_diets d FULL JOIN stored_recipes r ON r.diet_type = d.id)
    SELECT diet_type,
        CASE WHEN listed_count IS NULL THEN 'no_diet_document'
            WHEN current_count = 0 THEN 'no_recipes'
            WHEN current_count <> listed_count THEN 'count_differs'
            ELSE 'counts_agree' END AS status,
        * EXCLUDE (diet_type)
    FROM (
        SELECT diet_type, listed_count, count(id) FILTER (NOT is_stale) AS current_count,
            count(id) FILTER (is_stale) AS stale_count,
            {sql.format_per_macro("avg({m}_g) FILTER (NOT is_stale) AS avg_{m}_g")}
        FROM compared GROUP BY ALL)"""
