"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input columns, regardless of their names, and empty input produces
empty output. Text is never truncated. The three filter stages are keyed on ``doc_id`` and drop rows
where it is null; the later stages keep every row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import settings
from larder.llm.corpus import read_benchmark, read_documents
from larder.llm.decontamination import drop_contaminated
from larder.llm.jaccard import drop_near_duplicates
from larder.llm.packing import pack_documents
from larder.llm.pii import replace_personal_data
from larder.llm.quality import drop_low_quality
from larder.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from mostly low-quality sources."""
    return drop_low_quality(docs, origin="source")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(
        docs, read_benchmark(spark, sf_dir), window_words=13, percent=5
    )


def replace_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``."""
    pseudonymized_df = replace_personal_data(
        docs, settings.get_surrogate_secret(spark), spans=None
    )
    return pseudonymized_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, their checksum and its sequence position."""
    packed_df = pack_documents(
        docs,
        settings.get_tokenizer_path(),
        settings.SEQUENCE_TOKENS,
        settings.END_OF_DOCUMENT_ID,
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", replace_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
