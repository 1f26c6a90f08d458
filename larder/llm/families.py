"""Pre-cluster very large families of near-duplicates to avoid all-pairs comparison.

Each text in such a family is assigned to two random groups, one per MinHash, and compared only
within them. The groups overlap, so these few links are enough to connect almost the whole family
into one *cluster*. Further links within a cluster cannot change the connected components.

Those links still affect link counts. However, texts close enough to their cluster's *center* (the
tokens present in most of its texts) are guaranteed to form a clique, whose size gives the counts.

Neither step affects the result: any unresolved pairs are compared using the token-group matrix.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import Columns, map_batches
from larder.llm.components import connected_components
from larder.llm.token_groups import (
    assign_parts,
    find_large_families,
    links_within_parts,
)
from larder.operators.summary import Summary
from larder.workspace import materialize

# Up to this many groups, comparing all of them costs about as much as pre-clustering the family.
_SMALL_FAMILY_MAX_PARTS = 8

_CENTRAL_SET_SCHEMA = "doc_id bigint, twin_key binary, cluster bigint, n_twins bigint"


def with_clusters(
    shingle_sets: DataFrame, percent: int, group_tokens: int, cliques: bool
) -> DataFrame:
    """Add a ``cluster`` column: the id of a text connected to every set in the cluster, or null.

    With ``cliques``, all sets in a cluster are directly linked, and ``cluster_links`` counts the
    documents in the cluster's other sets. Otherwise it is 0. It is null for unclustered sets.
    """
    null_bigint = F.lit(None).cast("bigint")
    unclustered = shingle_sets.withColumns(
        {"cluster": null_bigint, "cluster_links": null_bigint}
    )
    exploded = unclustered.withColumn(
        "sketch", F.explode(F.array("sketch", "second_sketch"))
    )
    families = find_large_families(exploded, group_tokens, _SMALL_FAMILY_MAX_PARTS)
    if families.frame.isEmpty():
        return unclustered

    links = links_within_parts(
        assign_parts(exploded, families, "inner"), percent, group_tokens
    )
    clusters = connected_components(links.select("node", "root")).toDF(
        "doc_id", "cluster"
    )
    members = shingle_sets.join(clusters, "doc_id").withColumn(
        "sketch", F.col("cluster")
    )
    members = assign_parts(members, find_large_families(members, group_tokens), "inner")
    members = (
        _find_cliques(members, percent)
        if cliques
        else members.withColumn("links", F.lit(0))
    )
    links = F.col("links").cast("bigint").alias("cluster_links")
    assignments = materialize(
        members.select("doc_id", "twin_key", "cluster", links).distinct()
    )
    return shingle_sets.join(assignments, ["doc_id", "twin_key"], "left")


def _find_cliques(members: DataFrame, percent: int) -> DataFrame:
    """Return the sets near their cluster's center, with their link counts.

    Any center gives correct results, so it is estimated from a single part of the cluster.
    """
    samples = members.filter("part = 0").select("cluster", "tokens").groupBy("cluster")
    centers = Summary.store(
        samples.applyInArrow(_compute_centre, "cluster bigint, centre binary")
    )
    candidates = members.select(
        "doc_id", "twin_key", "cluster", "n_twins", "n_shingles", "tokens"
    )
    filter_fn = partial(_filter_central_sets, percent=percent)
    central_sets = materialize(
        map_batches(
            centers.join_to(candidates, ["cluster"]), filter_fn, _CENTRAL_SET_SCHEMA
        )
    )
    sizes = Summary.store(
        central_sets.groupBy("cluster").agg(F.sum("n_twins").alias("size"))
    )
    return sizes.join_to(central_sets, ["cluster"]).withColumn(
        "links", F.expr("size - n_twins")
    )


def _compute_centre(sample: pa.Table) -> pa.Table:
    all_tokens = np.frombuffer(b"".join(sample["tokens"].to_pylist()), np.int64)
    tokens, counts = np.unique(all_tokens, return_counts=True)
    center = tokens[2 * counts > len(sample)].tobytes()
    return pa.table(
        {"cluster": sample["cluster"][:1], "centre": pa.array([center], pa.binary())}
    )


def _filter_central_sets(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[Columns]:
    for batch in batches:
        rows = zip(
            *(batch[name].to_pylist() for name in ("tokens", "n_shingles", "centre"))
        )
        central_mask = [
            is_central(
                np.frombuffer(tokens, np.int64),
                size,
                np.frombuffer(center, np.int64),
                percent,
            )
            for tokens, size, center in rows
        ]
        projected = batch.select(["doc_id", "twin_key", "cluster", "n_twins"])
        yield projected.filter(pa.array(central_mask, pa.bool_())).columns


def is_central(
    tokens: np.ndarray, set_size: int, center: np.ndarray, percent: int
) -> bool:
    """Return whether a set is close enough to ``center`` to link to every other central set.

    ``tokens`` holds the known subset of its ``set_size`` tokens. The intersection of two sets
    contains the center minus the tokens either is missing, and their union exceeds the center by
    at most their extra tokens. They therefore link if neither uses more than half of the slack
    allowed by the Jaccard threshold.
    """
    overlap = len(np.intersect1d(tokens, center, assume_unique=True))
    slack_used = 100 * (len(center) - overlap) + percent * (set_size - overlap)
    return 2 * slack_used <= (100 - percent) * len(center)
