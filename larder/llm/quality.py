"""Rule-based quality filtering for documents and their source hosts.

If most of a host's documents fail a rule, its remaining documents are likely to be low quality too.
Raw failure rates are noisy for small hosts, so each rate is shrunk towards a beta prior fitted to
all hosts (empirical Bayes smoothing).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import mix64, segment_sums, rolling_hashes
from larder.llm.batches import Columns, map_batches
from larder.llm.corpus import extract_host, filter_documents
from larder.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    flatten_bytes,
    split_words,
    slice_text_batches,
    encode_utf8,
)
from larder.operators.summary import Summary
from larder.workspace import materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 8
_SLICE_BYTES = 1 << 20

# Lower and upper bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are *base* rules: failing either rejects the document."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    mean_word_chars: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5
    host_deviations: float = 2.0

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition as an expression over the metric columns."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        min_mean_chars, max_mean_chars = self.mean_word_chars
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * F.col("n_symbols")
            > self.max_symbol_percent * n_chars,
            "odd_words": ~n_chars.between(
                min_mean_chars * n_words, max_mean_chars * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterized by its mean and strength (alpha + beta)."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute metrics and apply the quality rules. ``origin`` names a URL or hostname column.

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``base_failed``, ``kept``, ``host``, the smoothed
    ``host_failure_rate`` and ``host_rejected``. A document is kept unless it fails a base rule or
    its host is rejected.

    Null and empty texts have no words and fail as too short. Rows without an origin have no host,
    so only the base rules apply. IDs are passed through and duplicate rows are counted separately.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    metrics_df = materialize(compute_document_metrics(docs, origin))
    hosts_df = evaluate_hosts(metrics_df, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    host_rejected = F.coalesce("host_rejected", F.lit(False))
    joined_df = Summary.store(hosts_df).join_to(metrics_df, ["host"], "left")
    return joined_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def drop_low_quality(
    docs: DataFrame, origin: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep documents that pass ``evaluate_documents``; see ``filter_documents`` for ID handling."""
    return filter_documents(
        docs, evaluate_documents(docs, origin, rules), F.col("kept")
    )


def compute_document_metrics(docs: DataFrame, origin: str = "source") -> DataFrame:
    """Return each row's ``doc_id``, ``host`` and ``METRIC_COLUMNS``, computed in a single pass."""
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        extract_host(origin).alias("host"),
        encode_utf8("text"),
    )
    metrics_schema = ", ".join(f"{name} bigint" for name in METRIC_COLUMNS)
    return map_batches(
        texts_df,
        _compute_batch_metrics,
        f"doc_id bigint, host string, {metrics_schema}",
    )


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's document and failure counts, smoothed failure rate and rejection flag.

    Failures are counted per rule and overall. A host is rejected if its smoothed rate is above the
    threshold and also exceeds the corpus rate by ``host_deviations`` posterior standard deviations,
    so no host is rejected in a uniformly low-quality corpus.
    """
    failures = rules.failures()
    by_host = metrics_df.where("host IS NOT NULL").groupBy("host")
    hosts_df = materialize(
        by_host.agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.greatest(*failures.values())).alias("n_failed"),
            *(
                F.count_if(condition).alias(f"n_{rule}")
                for rule, condition in failures.items()
            ),
        )
    )
    prior = fit_prior(hosts_df)
    posterior_strength = F.col("n_documents") + prior.strength
    rate = (F.col("n_failed") + prior.mean * prior.strength) / posterior_strength
    margin = rules.host_deviations * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_rejected = (rate > rules.max_host_failure_rate) & (rate - margin > prior.mean)
    return hosts_df.withColumns(
        {"host_failure_rate": F.round(rate, 6), "host_rejected": is_rejected}
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to ``n_documents`` and ``n_failed`` by the method of moments.

    The prior's variance is the variance in host failure rates not explained by sampling noise.
    """
    n_docs = F.col("n_documents").cast("double")
    n_failed = F.col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, sum_sq_docs, weighted_sum_sq_rates = (
        hosts_df.agg(
            F.count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs * n_docs),
            F.sum(n_failed * n_failed / n_docs),
        ).first()
    )
    mean = total_failed / total_docs if n_hosts else 0.0
    if n_hosts < 2 or n_hosts == total_docs or mean in (0, 1):
        return BetaPrior(mean, _WEAKEST_PRIOR)
    overdispersion = (weighted_sum_sq_rates - total_docs * mean**2) / (
        mean * (1 - mean)
    ) - (n_hosts - 1)
    correlation = overdispersion / (
        total_docs - sum_sq_docs / total_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _compute_batch_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"], WHITE_SPACE, lower=False)
        vocab_bytes, offsets = flatten_bytes(words.vocabulary)
        is_char_start = (vocab_bytes & 0xC0) != 0x80
        n_chars, n_symbols = (
            segment_sums(segment_sums(mask, offsets)[words.ids], words.bounds)
            for mask in (is_char_start, np.isin(vocab_bytes, list(_SYMBOLS)))
        )
        n_dup_lines = [
            _count_duplicate_lines(text) for text in batch["text"].to_pylist()
        ]
        yield batch["doc_id"], batch[
            "host"
        ], words.counts, n_chars, n_symbols, n_dup_lines, _repeats(words)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _repeats(words: TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices, starts = words.windows(_REPEAT_WORDS)
    hashes = rolling_hashes(mix64(words.ids), _REPEAT_WORDS)[starts] ^ mix64(
        ~text_indices
    )
    is_duplicate = pd.Index(hashes).duplicated(keep=False)
    n_covered = np.minimum(
        np.diff(starts[is_duplicate], append=len(words.ids)), _REPEAT_WORDS
    )
    return np.bincount(text_indices[is_duplicate], n_covered, len(words.counts)).astype(
        np.int64
    )
