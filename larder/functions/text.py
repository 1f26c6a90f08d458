"""String expressions for missing values, label normalization, tokenization and source URIs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schema import UNKNOWN_LABEL

# Strings treated as missing values, matching the pandas defaults.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All characters that ``str.strip`` removes; U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
BYTE_ORDER_MARK = chr(0xFEFF)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, since CSV headers may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def last_byte(text: Column) -> Column:
    """Return the last byte as a string. It equals the last character if that character is ASCII."""
    return F.substring(text.cast("binary"), -1, 1).cast("string")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only spaces."""
    text = as_column(text)
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    ends = text, last_byte(text)
    is_trimmed = (F.least(*ends) >= "!") & (F.greatest(*ends) <= "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def fold(text: Column | str) -> Column:
    """Strip and lowercase text so that comparisons ignore case and surrounding whitespace."""
    return F.lower(strip(text))


def is_missing(cell: Column | str) -> Column:
    """Check whether the cell is null or exactly matches a missing-value token."""
    return F.array_contains(
        F.split(F.lit(",".join(MISSING_TOKENS)), ","), or_empty(cell)
    )


def null_if_missing(cell: Column | str) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~is_missing(cell), as_column(cell))


def label(cell: Column | str) -> Column:
    """Return the stripped, lowercased label: null if missing, empty if only whitespace."""
    return F.when(~is_missing(cell), fold(cell))


def or_unknown(text: Column | str) -> Column:
    """Replace null with ``UNKNOWN_LABEL``, which groups unlabeled rows."""
    return F.coalesce(text, F.lit(UNKNOWN_LABEL))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Tokenize text into distinct words (runs of letters). Return an empty array for null."""
    return F.array_distinct(F.regexp_extract_all(or_empty(text), F.lit(r"\p{L}+"), 0))


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest, matching chart captions."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def blob_address(container: Column | str, blob_name: Column | str) -> Column:
    """Build the blob URI stored in a document's ``source`` field."""
    return F.concat(F.lit("blob://"), container, F.lit("/"), blob_name)


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
