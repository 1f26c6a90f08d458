"""An exact Jaccard similarity self-join on word shingles, using a token-group matrix.

1. Deduplicate identical texts and count shingles (the *tokens*) across the corpus. Keep only tokens
   shared with another text; a text with too few cannot link to any other. Texts with equal set size
   and shared tokens, such as filled-in copies of a form, collapse into one set per ``twin_key``.
2. Bucket the remaining sets by MinHash into bounded-size groups of similar texts. Each group stores
   the union of its members' tokens, which is its row of the token-group matrix.
3. Find candidate groups by prefix filtering: linked texts must share one of their rarest tokens.
   Skip comparisons within a very large family if ``families`` has already resolved its links.
4. Use a query's overlap with a group's union as an upper bound on its overlap with each member.
   Compare members only against the queries whose bound reaches the threshold.
5. Emit link counts and a spanning forest for each compared group, rather than all matching pairs.

Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm import arrays
from larder.llm.batches import Columns, rows_to_columns
from larder.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Blocks,
    Frequencies,
    first_occurrence_mask,
)
from larder.llm.components import connected_components
from larder.llm.corpus import filter_documents
from larder.llm.families import with_clusters
from larder.llm.token_groups import GROUP_TOKENS, find_links
from larder.llm.words import WHITE_SPACE, split_words, slice_text_batches
from larder.operators.partitioning import salted_join
from larder.workspace import materialize

_SLICE_BYTES = 1 << 20

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, text_key bigint, n_shingles bigint, twin_key binary, twins_link boolean, "
    "tokens binary, n_probes int, sketch bigint, second_sketch bigint"
)


def link_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    *,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Link the documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``n_links`` (the number of other rows linked to it directly).
    Words are split on ASCII whitespace, and A to Z are lowercased. ``block_bytes`` and
    ``group_tokens`` do not affect the result. Disabling ``count_links`` omits ``n_links``, which
    avoids most comparisons in very large families.

    A text shorter than ``shingle_words`` forms one shingle. Null or blank texts have no shingles or
    links. Rows with a null id have no links and a null component. Duplicate rows count as exact
    copies, and different texts with the same minimum id have their links merged. Texts are never
    truncated, and an empty input produces no rows.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the percentage must be from 1 to 100"
        )
    blocks = Blocks.of(docs, block_bytes)
    shingle_counts = blocks.repeated(
        lambda block: _hash_shingles(block, shingle_words)[0]
    )
    build_sets = partial(
        _build_shingle_sets,
        words=shingle_words,
        percent=percent,
        block_count=blocks.count,
    )
    shingle_sets = materialize(
        blocks.visit(shingle_counts, build_sets, _SHINGLE_SET_SCHEMA)
    )

    doc_metadata = _with_set_metadata(blocks.copies, shingle_sets)
    candidates = doc_metadata.filter("twin_key IS NOT NULL")
    representatives = candidates.groupBy("twin_key")
    representatives = materialize(
        representatives.agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_twins")
        )
    )
    shingle_sets = shingle_sets.filter("twin_key IS NOT NULL").join(
        representatives, ["doc_id", "twin_key"]
    )
    shingle_sets = with_clusters(
        shingle_sets, percent, group_tokens, cliques=count_links
    )
    cluster_links = shingle_sets.filter("cluster IS NOT NULL").select(
        "doc_id", "cluster", "cluster_links"
    )
    links = materialize(
        find_links(shingle_sets, percent, group_tokens).union(cluster_links)
    )
    results = _build_document_results(doc_metadata, representatives, links)
    return results if count_links else results.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, with all its columns.

    Rows with a null id are dropped, and rows that share an id are deduplicated.
    """
    components = link_near_duplicates(docs, shingle_words, percent, count_links=False)
    return filter_documents(
        docs, components, F.col("doc_id") == F.col("component_id"), once=True
    )


def _with_set_metadata(copies: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Join each document to the set size and ``twin_key`` computed for its text's first copy."""
    metadata_columns = ("text_key", "n_shingles", "twin_key", "twins_link")
    # Use the hash of the id as the join key because the id itself may be null.
    set_metadata = shingle_sets.select(
        F.xxhash64("doc_id").alias("original"), *metadata_columns
    )
    docs = copies.withColumn("original", F.xxhash64("first_id"))
    docs = salted_join(docs, set_metadata, ["original", "text_key"]).drop(
        "original", "text_key"
    )
    return materialize(
        docs.withColumn("twin_key", F.expr("if(doc_id IS NULL, NULL, twin_key)"))
    )


def _build_document_results(
    docs: DataFrame, representatives: DataFrame, links: DataFrame
) -> DataFrame:
    components = connected_components(links.select("node", "root"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = representatives.withColumnRenamed("doc_id", "node").join(
        degrees, "node", "left"
    )
    nodes = nodes.join(components, "node", "left")
    candidates = salted_join(docs.filter("twin_key IS NOT NULL"), nodes, ["twin_key"])
    docs = candidates.unionByName(
        docs.filter("twin_key IS NULL"), allowMissingColumns=True
    )

    is_isolated = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    # Texts with the same twin_key share all external links, even if they do not link to each other.
    is_connected = F.col("twins_link") | F.col("links").isNotNull()
    component_id = F.when(is_isolated, F.col("doc_id")).when(
        is_connected, F.coalesce("root", "node")
    )
    clique_size = F.when(F.col("twins_link"), F.col("n_twins")).otherwise(
        F.col("n_copies")
    )
    return docs.select(
        "doc_id",
        "n_shingles",
        component_id.otherwise(F.col("first_id")).alias("component_id"),
        F.when(is_isolated, 0)
        .otherwise(F.zeroifnull("links") + clique_size - 1)
        .alias("n_links"),
    )


def _hash_shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each original text's distinct shingle hashes, concatenated, and the count per text."""
    shingle_batches = [np.empty(0, np.uint64)]
    sizes = [np.empty(0, np.int64)]
    for batch in slice_text_batches([block.originals], _SLICE_BYTES):
        words = split_words(batch["text"], WHITE_SPACE, lower=True)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        # Zero-pad each text so that a short text still produces one full-width shingle.
        starts = words.bounds[:-1] + np.arange(len(batch)) * width
        padded = np.zeros(len(words.ids) + len(batch) * width, np.uint64)
        padded[arrays.concat_ranges(starts, words.counts)] = word_hashes[words.ids]
        window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = arrays.mix64(
            arrays.rolling_hashes(padded, width)[
                arrays.concat_ranges(starts, window_counts)
            ]
        )
        is_first = first_occurrence_mask(
            arrays.lengths_to_segment_ids(window_counts), shingles
        )
        shingle_batches.append(shingles[is_first])
        sizes.append(
            arrays.segment_sums(is_first, arrays.lengths_to_offsets(window_counts))
        )
    return np.concatenate(shingle_batches), np.concatenate(sizes)


def _build_shingle_sets(
    block: Block, shingle_counts: pa.Table, words: int, percent: int, block_count: int
) -> Columns:
    """Return each text's set size and, if it can link, its shared tokens sorted rarest first."""
    shingles, sizes = _hash_shingles(block, words)
    frequencies = Frequencies(shingle_counts, block_count).of(shingles)
    offsets = arrays.lengths_to_offsets(sizes)
    # A matching set lacks at most size - ceil(threshold * size) tokens, including all unshared ones.
    prefix_lengths = (
        arrays.segment_sums(frequencies > 1, offsets) + (-percent * sizes // 100) + 1
    )
    keys = zip(
        block.originals["doc_id"].to_pylist(), block.originals["text_key"].to_pylist()
    )
    rows = {}
    for index, (doc_id, text_key) in enumerate(keys):
        token_summary = (None,) * 6
        if prefix_lengths[index] > 0 and sizes[index]:
            doc_slice = slice(offsets[index], offsets[index + 1])
            token_summary = _summarize_shared_tokens(
                shingles[doc_slice],
                frequencies[doc_slice],
                prefix_lengths[index],
                percent,
            )
        rows[doc_id, text_key] = (doc_id, text_key, sizes[index], *token_summary)
    return rows_to_columns(rows.values())


def _summarize_shared_tokens(
    shingles: np.ndarray, frequencies: np.ndarray, prefix_length: int, percent: int
) -> tuple:
    size, is_shared = len(shingles), frequencies > 1
    tokens = shingles[is_shared]
    tokens = tokens[np.lexsort((tokens, frequencies[is_shared]))]
    fingerprint = xxhash.xxh3_128_digest(tokens.tobytes(), seed=size)
    meets_threshold = 100 * len(tokens) >= percent * (2 * size - len(tokens))
    # Near-duplicates differ in their rarest tokens, so exclude those from the MinHashes.
    token_hashes = arrays.mix64(tokens[prefix_length - 1 :])
    min_hashes = (
        int(hashes.min() >> 1) for hashes in (token_hashes, arrays.mix64(token_hashes))
    )
    return fingerprint, meets_threshold, tokens.tobytes(), prefix_length, *min_hashes
