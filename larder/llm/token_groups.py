"""Set similarity join using a token-group matrix: group similar sets and prune by their unions.

A *set* is a row with a text's ``doc_id``, ``twin_key``, ``n_twins`` and ``n_shingles``, its shared
``tokens`` ordered rarest first, the prefix filter length ``n_probes`` (any match must contain one of
those leading tokens), a MinHash ``sketch`` and a ``cluster``. Sets with the same sketch form a
*family*. Sets in the same non-null cluster are not compared, because the caller knows their links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays
from larder.llm.batches import Columns, map_batches, rows_to_columns
from larder.llm.components import min_reachable_ids
from larder.operators.partitioning import repartition_by_key
from larder.operators.summary import Summary
from larder.workspace import materialize

GROUP_TOKENS = 1 << 17

_MOST_MEMBERS = 1024
_MULTIPLIED_AT_ONCE = 4096

_MEMBER = np.dtype(
    [("doc_id", "i8"), ("copies", "i8"), ("size", "i8"), ("tokens", "i8")]
)
_SETS = "struct<tokens: binary, members: binary, columns: binary>"
_GROUP = f"sets {_SETS}, least_size bigint, most_tokens bigint, probes array<bigint>, cluster bigint"


def find_links(sets_df: DataFrame, percent: int, group_tokens: int) -> DataFrame:
    """Find all links not within a cluster, as a ``node``/``root`` forest with ``links`` counts."""
    sets_df = sets_df.withColumn("sketch", F.coalesce("cluster", "sketch"))
    salted_df = assign_parts(
        sets_df, find_large_families(sets_df, group_tokens), "left"
    )
    groups_df = _build_groups(salted_df, F.col("n_probes"), group_tokens)
    groups_df = materialize(
        groups_df.withColumn("group", F.monotonically_increasing_id())
    )
    return _search_groups(groups_df, candidate_groups(groups_df), percent)


def links_within_parts(
    salted_df: DataFrame, percent: int, group_tokens: int
) -> DataFrame:
    """Find a subset of the links in linear time by comparing only within each family's groups."""
    groups_df = _build_groups(salted_df, F.xxhash64("twin_key", "sketch"), group_tokens)
    return _compare_groups(
        groups_df.select("sets", F.lit(None).cast(_SETS).alias("queries")), percent
    )


def find_large_families(
    sets_df: DataFrame, group_tokens: int, parts_threshold: int = 1
) -> Summary:
    """Return each ``sketch`` needing over ``parts_threshold`` groups, with that count as ``parts``."""
    estimated_groups = F.greatest(
        F.sum("n_shingles") / group_tokens, F.count("*") / _MOST_MEMBERS
    )
    num_parts = F.least(F.ceil(1.1 * estimated_groups), F.count("*")).alias("parts")
    return Summary.store(
        sets_df.groupBy("sketch")
        .agg(num_parts)
        .filter(F.col("parts") > parts_threshold)
    )


def assign_parts(sets_df: DataFrame, families: Summary, how: str) -> DataFrame:
    """Salt each set with a hash-based ``part`` of its family. A left join keeps small families too."""
    salt = F.pmod(F.hash("twin_key", "sketch"), F.coalesce("parts", F.lit(1)))
    return (
        families.join_to(sets_df, ["sketch"], how)
        .withColumn("part", salt)
        .drop("parts")
    )


def candidate_groups(groups_df: DataFrame) -> DataFrame:
    """Return (``asker``, ``group``) pairs that share a probe token, excluding same-cluster pairs."""
    probes_df = groups_df.select("group", "cluster", F.explode("probes").alias("token"))
    query_group = F.col("group").alias("asker")
    unclustered_pairs_df = (
        probes_df.filter("cluster IS NULL")
        .select(query_group, "token")
        .join(probes_df, "token")
    )
    unclustered_pairs_df = unclustered_pairs_df.filter(
        "asker < group OR cluster IS NOT NULL"
    )
    # Join to the other clusters containing each token first to avoid generating intra-cluster pairs.
    clustered_df = probes_df.filter("cluster IS NOT NULL")
    cluster_tokens_df = clustered_df.select(
        F.col("cluster").alias("other"), "token"
    ).distinct()
    lookups_df = clustered_df.join(cluster_tokens_df, "token").filter("cluster < other")
    cross_cluster_df = lookups_df.select(
        query_group, "token", F.col("other").alias("cluster")
    )
    cross_cluster_df = cross_cluster_df.join(clustered_df, ["token", "cluster"])
    return materialize(
        unclustered_pairs_df.unionByName(cross_cluster_df)
        .select("asker", "group")
        .distinct()
    )


def _build_groups(salted_df: DataFrame, order: Column, group_tokens: int) -> DataFrame:
    sorted_df = repartition_by_key(salted_df, "sketch", "part")
    sorted_df = sorted_df.sortWithinPartitions("sketch", "cluster", order, "twin_key")
    return map_batches(
        sorted_df, partial(_form_groups, group_tokens=group_tokens), _GROUP
    )


def _search_groups(
    groups_df: DataFrame, candidates_df: DataFrame, percent: int
) -> DataFrame:
    """Compare groups with queries passing the similarity bound; self-compare unclustered groups."""
    queries_df = groups_df.select(
        F.col("group").alias("asker"), F.col("sets").alias("queries")
    )
    unions_df = groups_df.select("group", "sets.tokens", "least_size", "most_tokens")
    pairs_df = candidates_df.join(unions_df, "group").join(queries_df, "asker")
    filter_queries = partial(_filter_candidate_queries, percent=percent)
    filtered_df = map_batches(
        pairs_df, filter_queries, f"group bigint, queries {_SETS}"
    )
    comparisons_df = filtered_df.join(groups_df.select("group", "sets"), "group")
    unclustered_df = groups_df.filter("cluster IS NULL").select("group", "sets")
    return _compare_groups(
        comparisons_df.unionByName(unclustered_df, allowMissingColumns=True), percent
    )


def _compare_groups(comparisons_df: DataFrame, percent: int) -> DataFrame:
    compare = partial(_compare_group_batches, percent=percent)
    return map_batches(
        comparisons_df, compare, "node bigint, root bigint, links bigint"
    )


@dataclass(frozen=True)
class _TokenSets:
    """Sparse token sets: ``columns`` holds each member's indices into the sorted union ``tokens``."""

    tokens: np.ndarray
    members: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, tokens: np.ndarray) -> _TokenSets:
        union, columns = np.unique(tokens, return_inverse=True)
        return cls(union, members, columns.astype(np.int32))

    @classmethod
    def load(cls, serialized: dict[str, bytes]) -> _TokenSets:
        return cls(
            *map(np.frombuffer, serialized.values(), (np.int64, _MEMBER, np.int32))
        )

    def dump(self) -> tuple[bytes, ...]:
        return self.tokens.tobytes(), self.members.tobytes(), self.columns.tobytes()

    def only(self, mask: np.ndarray) -> _TokenSets:
        columns = self.columns[np.repeat(mask, self.members["tokens"])]
        return _TokenSets(self.tokens, self.members[mask], columns)

    def overlap_with(self, union: np.ndarray) -> np.ndarray:
        """Count each member's tokens that occur in another group's token union."""
        in_union = np.isin(self.tokens, union, assume_unique=True)
        return arrays.segment_sums(
            in_union[self.columns], arrays.lengths_to_offsets(self.members["tokens"])
        )

    def overlaps(self, other: _TokenSets) -> np.ndarray:
        """Return the pairwise intersection sizes between these members and those of ``other``."""
        common_tokens = np.intersect1d(self.tokens, other.tokens, assume_unique=True)
        overlap = np.zeros((len(self.members), len(other.members)), np.int64)
        for start in range(0, len(common_tokens), _MULTIPLIED_AT_ONCE):
            tokens = common_tokens[start : start + _MULTIPLIED_AT_ONCE]
            overlap += (self._incidence(tokens) @ other._incidence(tokens).T).astype(
                np.int64
            )
        return overlap

    def _incidence(self, tokens: np.ndarray) -> np.ndarray:
        column_map = np.full(len(self.tokens), len(tokens))
        column_map[np.searchsorted(self.tokens, tokens)] = np.arange(len(tokens))
        matrix = np.zeros((len(self.members), len(tokens) + 1), np.float32)
        matrix[
            arrays.lengths_to_segment_ids(self.members["tokens"]),
            column_map[self.columns],
        ] = 1
        return matrix[:, :-1]


def _form_groups(
    batches: Iterator[pa.RecordBatch], group_tokens: int
) -> Iterator[Columns]:
    members, token_count = [], 0
    for batch in batches:
        groups = []
        for row in batch.to_pylist():
            is_full = token_count >= group_tokens or len(members) == _MOST_MEMBERS
            if members and (is_full or _family_key(row) != _family_key(members[0])):
                groups.append(_build_group_row(members))
                members, token_count = [], 0
            members.append(row)
            token_count += row["n_shingles"]
        yield rows_to_columns(groups)
    if members:
        yield rows_to_columns([_build_group_row(members)])


def _family_key(row: dict) -> tuple:
    return row["sketch"], row["cluster"]


def _build_group_row(rows: list[dict]) -> tuple:
    tokens = [np.frombuffer(row["tokens"], np.int64) for row in rows]
    member_records = [
        (r["doc_id"], r["n_twins"], r["n_shingles"], len(t))
        for r, t in zip(rows, tokens)
    ]
    members = np.array(member_records, _MEMBER)
    probes = np.unique(
        np.concatenate([t[: row["n_probes"]] for row, t in zip(rows, tokens)])
    )
    sets = _TokenSets.of(members, np.concatenate(tokens))
    return (
        sets.dump(),
        members["size"].min(),
        members["tokens"].max(),
        probes,
        rows[0]["cluster"],
    )


def _filter_candidate_queries(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[Columns]:
    for batch in batches:
        candidates = []
        for row in batch.to_pylist():
            queries = _TokenSets.load(row["queries"])
            max_overlap = queries.overlap_with(np.frombuffer(row["tokens"], np.int64))
            max_overlap = np.minimum(max_overlap, row["most_tokens"])
            min_union_size = queries.members["size"] + np.maximum(
                row["least_size"] - max_overlap, 0
            )
            is_candidate = 100 * max_overlap >= percent * min_union_size
            if is_candidate.any():
                candidates.append((row["group"], queries.only(is_candidate).dump()))
        yield rows_to_columns(candidates)


def _compare_group_batches(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[Columns]:
    """Yield each linked document's minimum reachable ID and link count within each comparison."""
    for batch in batches:
        results = [np.empty((3, 0), np.int64)]
        for row in batch.to_pylist():
            group = _TokenSets.load(row["sets"])
            queries = _TokenSets.load(row["queries"]) if row["queries"] else group
            query_members = queries.members
            members = group.members
            overlap = queries.overlaps(group)
            adjacency = 100 * overlap >= percent * (
                query_members["size"][:, None] + members["size"] - overlap
            )
            if queries is group:
                adjacency = np.triu(adjacency, 1)
            query_roots, member_roots = min_reachable_ids(
                adjacency, query_members["doc_id"], members["doc_id"]
            )
            results.append(
                [query_members["doc_id"], query_roots, adjacency @ members["copies"]]
            )
            results.append(
                [members["doc_id"], member_roots, query_members["copies"] @ adjacency]
            )
        nodes = np.hstack(results)
        yield list(nodes[:, nodes[2] > 0])
