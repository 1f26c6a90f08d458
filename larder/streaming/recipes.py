"""Tables updated incrementally as a dataset's rows arrive in micro-batches, in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators import archive, trimming
from larder.operators.aggregates import gap_count
from larder.operators.documents import finalize_means
from larder.operators.imputation import diet_totals, compute_imputed_means
from larder.operators.insights import top_protein
from larder.operators.parsing import filter_without_pushdown, parse, parse_macros
from larder.schema import RAW_COLUMNS, LABEL_COLUMNS, MACROS
from larder.sources.versioned import VersionedTable
from larder.streaming.running import append_to_table, for_each_batch
from larder.workspace import checkpoint


class DietAverages:
    """Maintains the imputed means per diet and flags the highest-protein diet.

    The streaming state is a sum and a count per diet and macro. Missing values are imputed from
    the updated means after each batch, never from earlier means.
    """

    LAYOUT = (
        "diet_type string, recipe_count bigint, filled_cells bigint, avg_protein_g double, "
        "avg_carbs_g double, avg_fat_g double, is_highest_protein boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.progress_dir = f"{folder}/progress"
        self.table = VersionedTable(spark, f"{folder}/averages", self.LAYOUT)

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over raw recipe rows."""
        totals_df = diet_totals(parse(raw_df, group_unknown=True))
        return for_each_batch(
            totals_df, self._publish, self.progress_dir, interval, "complete"
        )

    def _publish(self, totals_df: DataFrame) -> None:
        # Checkpoint because a stateful micro-batch must be evaluated once and in full.
        means_df = finalize_means(compute_imputed_means(checkpoint(totals_df))).frame
        self.table.replace(
            means_df.withColumn("filled_cells", sum(map(gap_count, MACROS)))
        )


class ProteinLeaderboard:
    """Maintains the highest-protein recipes per diet and cuisine, using its output as state."""

    LAYOUT = (
        "diet_type string, cuisine_type string, place bigint, record_id bigint, "
        "recipe_name string, protein_g double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.progress_dir = f"{folder}/progress"
        self.table = VersionedTable(spark, f"{folder}/board", self.LAYOUT)

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a streaming query over raw recipe rows."""
        eligible_df = filter_without_pushdown(
            parse(raw_df, group_unknown=True), F.col("protein_g").isNotNull()
        )
        return for_each_batch(eligible_df, self._merge, self.progress_dir, interval)

    def _merge(self, batch_df: DataFrame) -> None:
        candidates_df = top_protein(batch_df, LABEL_COLUMNS).unionByName(
            self.table.read()
        )
        # Deduplicate because a replayed batch can contain records already on the leaderboard.
        self.table.replace(
            top_protein(candidates_df.drop("place").distinct(), LABEL_COLUMNS)
        )


class OutlierAlerts:
    """Emits alerts for incoming values outside the trim limits of a static dataset."""

    LAYOUT = (
        "record_id bigint, macro string, upload_id bigint, grams double, "
        "lower_bound double, upper_bound double"
    )

    def __init__(self, dataset: DataFrame, folder: str):
        self.spark = dataset.sparkSession
        self.folder = folder
        self.limits = trimming.compute_trim_limits(parse_macros(dataset))

    def start(
        self, upload_rows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over raw upload rows."""
        alerts = trimming.outlier_alerts(
            upload_rows, self.limits, ["record_id", "upload_id"]
        )
        return append_to_table(
            alerts, f"{self.folder}/alerts", f"{self.folder}/progress", interval
        )

    def read(self) -> DataFrame:
        """Return all alerts written so far."""
        return self.spark.read.schema(self.LAYOUT).parquet(f"{self.folder}/alerts")


class CsvIngest:
    """Loads CSV lines into a typed table and a quarantine table, using known file headers."""

    _LINE = "line_id bigint, file_id bigint, source string, outcome string"
    _TYPED_CELLS = ", ".join(
        f"{c} {'double' if c in MACROS else 'string'}" for c in RAW_COLUMNS
    )

    def __init__(self, files: DataFrame, folder: str):
        self.spark = files.sparkSession
        self.folder = folder
        self.layouts = archive.detect_file_layouts(files)

    def start(
        self, lines: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start one streaming query per output table. Each processes every line exactly once."""
        parsed_df = archive.parse_lines(lines, self.layouts)
        records = archive.filter_records(parsed_df).select(
            "line_id", "file_id", "source", "outcome", *RAW_COLUMNS
        )
        tables = {
            "recipes": parse(records),
            "quarantine": archive.get_rejected_lines(parsed_df),
        }
        checkpoint_dir = f"{self.folder}/progress"
        return [
            append_to_table(
                df, f"{self.folder}/{name}", f"{checkpoint_dir}/{name}", interval
            )
            for name, df in tables.items()
        ]

    def recipes(self) -> DataFrame:
        """Return the ingested recipe records."""
        schema = f"{self._LINE}, {self._TYPED_CELLS}"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/recipes")

    def quarantine(self) -> DataFrame:
        """Return rejected non-blank lines, with their raw text and the reason in ``outcome``."""
        schema = f"{self._LINE}, line_text string"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/quarantine")
