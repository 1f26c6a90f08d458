"""Correct misspelled diet labels by mapping rare labels to similar, frequent ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.summary import Summary
from larder.schema import UNKNOWN_LABEL

# A label is corrected to one at edit distance 1 that has at least this many times its row count.
MIN_FREQUENCY_RATIO = 20


def find_label_corrections(labels: Summary) -> Summary:
    """Add the corrected ``diet_type`` for each ``label``, defaulting to the label itself.

    The candidate with the highest ``label_rows`` is chosen, with ties going to the smallest label.
    Corrections are resolved transitively. Unknown and empty labels are excluded from matching.
    """
    known_labels = labels.frame.filter(~F.col("label").isin("", UNKNOWN_LABEL))
    # Only the best target per key matters, which avoids joining a label to all its neighbours.
    rank = F.struct((-F.col("label_rows")).alias("minus_rows"), "label")
    targets = (
        _edit_keys(known_labels, "shorter", "longer")
        .groupBy("key")
        .agg(F.min(rank).alias("best"))
    )
    matches = Summary.fetch(targets).join_to(
        _edit_keys(known_labels, "longer", "shorter"), ["key"]
    )
    matches = matches.filter(
        -F.col("best.minus_rows") >= MIN_FREQUENCY_RATIO * F.col("label_rows")
    )
    mapping = Summary.fetch(
        matches.groupBy("label").agg(F.min("best")["label"].alias("diet_type"))
    )

    # Each pass halves the chains, which are short as row counts grow geometrically along them.
    while True:
        next_hop = mapping.with_frame(mapping.frame.toDF("diet_type", "further"))
        joined = next_hop.join_to(mapping.frame, ["diet_type"], "left")
        if joined.filter("further IS NOT NULL").isEmpty():
            break
        mapping = Summary.fetch(
            joined.selectExpr("label", "coalesce(further, diet_type) diet_type")
        )
    corrected = labels.frame.join(mapping.join_side, "label", "left")
    return Summary.fetch(
        corrected.withColumn("diet_type", F.coalesce("diet_type", "label"))
    )


def _edit_keys(labels: DataFrame, full_tag: str, deletion_tag: str) -> DataFrame:
    """Generate join keys that match labels one code point substitution, insertion or deletion apart.

    The tags mark the target as the longer or the shorter label. ``full_tag`` applies to this side's
    full label, and ``deletion_tag`` to its variants with one code point deleted.
    """

    def hash_key(tag: Column, text: Column) -> Column:
        return F.sha2(F.concat_ws(":", tag, text), 256)

    position, label = F.col("place"), F.col("label")
    variant = F.overlay(label, F.lit(""), position, 1)
    keys = F.array(
        hash_key(position, variant),
        hash_key(F.lit(full_tag), label),
        hash_key(F.lit(deletion_tag), variant),
    )
    positions = labels.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(label)))
    )
    return positions.select("label", "label_rows", F.explode(keys).alias("key"))
