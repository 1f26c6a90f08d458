import re
from collections import Counter

import numpy as np
import pytest

from larder.llm.quality import METRIC_COLUMNS, fit_prior, evaluate_documents
from larder.workspace import create_local_df
from tests.llm.corpora import generate_text, with_conflicting_columns


def collect_quality_results(spark, rows):
    docs = create_local_df(spark, rows, "doc_id bigint, text string, source string")
    return evaluate_documents(with_conflicting_columns(docs.repartition(3))).collect()


def brute_force(text: str | None) -> tuple:
    text, word_pattern = text or "", re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_metrics_match_brute_force(spark):
    repeated_phrase = generate_text(1, 15)
    texts = [None, "", " \n \n", "é€𝄞 <a> #\n\nx\nx\r\nx\n\x1c\n\x1c", "la " * 200_000]
    texts += [
        generate_text(2, 19),
        generate_text(2, 20),
        generate_text(2, 20),
        f"{repeated_phrase} {repeated_phrase.upper()}",
    ]
    texts += [
        f"{repeated_phrase} {generate_text(3, gap)} {repeated_phrase}"
        for gap in (69, 70)
    ]
    texts += [generate_text(seed, seed, vocabulary=2) for seed in range(60)]
    rows = collect_quality_results(
        spark, [(doc_id, text, "one") for doc_id, text in enumerate(texts)]
    )
    actual = {
        row.doc_id: (*(row[name] for name in METRIC_COLUMNS), row.base_failed)
        for row in rows
    }
    assert actual == dict(enumerate(map(brute_force, texts)))
    assert all(row.kept != row.base_failed for row in rows)


def test_drops_clean_documents_from_spam_host_but_not_small_sample_host(spark):
    hosts = {f"good{n}.example": (40, n % 5) for n in range(30)}
    hosts |= {"https://user@WWW.Spam.example:80/a?b": (5, 45)}
    hosts |= {"tiny.example": (1, 2), None: (2, 30)}
    docs = [
        (generate_text(n, 30) if n < num_clean else "buy now", host)
        for host, (num_clean, num_spam) in hosts.items()
        for n in range(num_clean + num_spam)
    ]
    rows = collect_quality_results(spark, [(None, *doc) for doc in docs])
    kept_counts = Counter(row.host for row in rows if row.kept)
    assert len(rows) == len(docs)
    assert (
        kept_counts["spam.example"],
        kept_counts["tiny.example"],
        kept_counts[None],
    ) == (0, 1, 2)
    assert {row.host for row in rows if row.host_rejected} == {"spam.example"}
    failure_rates = {row.host: row.host_failure_rate for row in rows}
    assert (
        failure_rates["good0.example"] > 0
        and failure_rates["tiny.example"] < 0.5 < failure_rates["spam.example"] < 0.9
    )


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(1)
    doc_counts = rng.integers(1, 200, 3000)
    hosts = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(4, 16, 3000)).tolist()
    )
    prior = fit_prior(
        create_local_df(spark, hosts, "n_documents bigint, n_failed bigint")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_empty_corpus_returns_no_rows(spark):
    assert collect_quality_results(spark, []) == []
