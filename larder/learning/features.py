"""Feature extraction and the train/test split for parsed recipes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import or_empty, words

HOLDOUT_MODULUS = 5

_BANDS_PER_DOUBLING = 1.5


def is_held_out() -> Column:
    """Return whether a record belongs to the held-out test set."""
    return F.col("record_id") % HOLDOUT_MODULUS == 0


def tokens(*extra_tokens: Column) -> Column:
    """Tokenize the lowercased recipe name and append any extra tokens."""
    name_words = words(F.lower("recipe_name"))
    return F.concat(name_words, F.array(*extra_tokens)) if extra_tokens else name_words


def label_trait(column: str) -> Column:
    """Encode a diet or cuisine as a token. The colon prevents collisions with word tokens."""
    return F.concat(F.lit(f"{column}:"), or_empty(column))


def macro_balance_token() -> Column:
    """Encode the bucketed macro ratios, which are independent of recipe size, as one token."""

    def bucket_ratio(numerator: str, denominator: str) -> Column:
        log_ratio = F.log2(F.col(numerator) + 1) - F.log2(F.col(denominator) + 1)
        return F.concat(
            F.lit(f"{numerator}/{denominator}:"),
            F.floor(log_ratio * _BANDS_PER_DOUBLING),
        )

    carbs_bucket = F.coalesce(
        bucket_ratio("carbs_g", "fat_g"), bucket_ratio("carbs_g", "protein_g")
    )
    return F.concat_ws(
        " ", F.lit("balance:"), bucket_ratio("protein_g", "fat_g"), carbs_bucket
    )
