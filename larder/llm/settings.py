"""Production parameters shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import SparkSession

NUM_SHARDS = 24
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_KEY_SETTING = "spark.larder.llm.surrogateSecret"
_DEMO_KEY = "for trials only"


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def get_surrogate_secret(spark: SparkSession) -> bytes:
    """Return the session's secret key for generating surrogates, falling back to the demo key.

    Set your own key for real data: the public demo key lets anyone verify a guessed original value.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_KEY).encode()
