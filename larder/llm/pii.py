"""Pseudonymize personal data (PII) with realistic surrogates that are consistent across the corpus.

All mentions of an entity map to the same surrogate, regardless of document or formatting, and
distinct entities map to distinct surrogates. Candidates are checked against each other and against
every real value in the corpus, and are regenerated on collision. Intermediate tables store keyed
digests and shapes, never raw values.

A surrogate is determined by the key, the entity and the attempt number, so the rewrite pass only
needs a lookup of the entities that were retried. Texts are shuffled only if the measured number of
rows containing such entities is too large for a broadcast join.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import compress, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.llm.batches import (
    Columns,
    arrow_schema,
    map_batches,
    to_batch,
    rows_to_columns,
)
from larder.llm.entities import PREFILTERS, Mention, find_mentions
from larder.llm.surrogates import Surrogates, get_shape, match_formatting
from larder.operators.summary import Summary
from larder.workspace import materialize

_MENTION_SCHEMA = "row_key bigint, entity binary, kind string, shape string"
_PROPOSAL_SCHEMA = "entity binary, kind string, shape string, claim binary"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_REWRITTEN_SCHEMA = f"text string, spans {_SPANS_TYPE}"


def replace_personal_data(
    docs: DataFrame, key: bytes, spans: str | None = "spans"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates.

    If ``spans`` is set, the surrogates' code point offsets are written to that column, overwriting
    it if it exists.

    Names keep their gender and script. Street, email and IP addresses, phone, card, account and
    identity numbers, and secrets keep their format. The same ``key`` produces the same surrogates
    across runs, except for entities whose first candidate collides in one of the runs.

    All rows are preserved, including those with null or duplicate IDs. Texts without PII, including
    null and empty texts, are unchanged, as are all other columns. Texts are never truncated, and
    empty input returns an empty DataFrame.
    """
    if not key:
        raise ValueError("Surrogates need a key")
    keyed = Surrogates(key)
    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    detect = partial(_extract_entities, keyed=keyed)
    mentions_df = materialize(
        map_batches(docs.select(row_key, "text"), detect, _MENTION_SCHEMA)
    )
    retries = Summary.store(
        resolve_collisions(mentions_df.drop("row_key").distinct(), keyed)
    )
    retries_by_row = retries.join_to(mentions_df, ["entity"]).groupBy("row_key")
    retries_by_row = Summary.store(
        retries_by_row.agg(F.collect_set(F.struct("entity", "attempt")).alias("draws"))
    )

    joined_df = retries_by_row.join_to(
        docs.select(row_key, F.struct("*").alias("row")), ["row_key"], "left"
    )
    rewrite = partial(
        _replace_mentions, keyed=keyed, schema=arrow_schema(_REWRITTEN_SCHEMA)
    )

    @F.arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite_udf(texts: pa.Array, draws: pa.Array) -> pa.Array:
        return rewrite(texts, draws)

    joined_df = joined_df.withColumn("new", rewrite_udf("row.text", "draws"))
    row = F.col("row").withField("text", F.coalesce("new.text", "row.text"))
    if spans:
        row = row.withField(spans, F.col("new.spans"))
    return joined_df.select(row.alias("row")).select("row.*")


def resolve_collisions(entities_df: DataFrame, keyed: Surrogates) -> DataFrame:
    """Return the ``attempt`` at which each ``entity`` gets a collision-free surrogate.

    A surrogate must differ from all other surrogates and all real values. Entities that succeed on
    attempt 0 are omitted, as are given names, which form a small set and are permuted instead.
    """
    entities_df = materialize(entities_df)
    resolved_dfs = []
    reserved_df = entities_df.select(F.col("entity").alias("claim"))
    pending_df = entities_df.filter(F.col("kind") != "given_name")
    for attempt in count():
        propose = partial(_propose_surrogates, keyed=keyed, attempt=attempt)
        candidates_df = map_batches(pending_df, propose, _PROPOSAL_SCHEMA)
        # Break ties by smallest entity digest. Reserved values use an empty digest to sort first.
        claims_df = candidates_df.select("claim", "entity").union(
            reserved_df.withColumn("entity", F.lit(b""))
        )
        winners_df = claims_df.groupBy("claim").agg(F.min("entity").alias("winner"))
        observation = Observation()
        is_winner = F.col("entity") == F.col("winner")
        results_df = candidates_df.join(winners_df, "claim")
        results_df = materialize(
            results_df.observe(observation, F.count_if(~is_winner).alias("collisions"))
        )
        resolved_dfs.append(
            results_df.filter(is_winner).select(
                "entity", F.lit(attempt).alias("attempt")
            )
        )
        if not observation.get.get("collisions"):
            return reduce(DataFrame.union, resolved_dfs).filter("attempt > 0")
        reserved_df = reserved_df.union(results_df.filter(is_winner).select("claim"))
        pending_df = results_df.filter(~is_winner).select(*entities_df.columns)


def _find_mentions_by_row(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the index, text and mentions of each row with PII. Regex prefilters skip most rows."""
    prefilter_matches = np.array(
        [
            pc.match_substring_regex(texts, pattern).fill_null(False).to_numpy(False)
            for pattern in PREFILTERS
        ]
    )
    for row in np.flatnonzero(prefilter_matches.any(axis=0)):
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        if mentions := find_mentions(
            text, tuple(compress(PREFILTERS, prefilter_matches[:, row]))
        ):
            yield row, text, mentions


def _extract_entities(
    batches: Iterator[pa.RecordBatch], keyed: Surrogates
) -> Iterator[Columns]:
    for batch in batches:
        yield rows_to_columns(
            (
                batch["row_key"][row].as_py(),
                keyed.digest(kind, value),
                kind,
                get_shape(kind, value),
            )
            for row, text, mentions in _find_mentions_by_row(batch["text"])
            for kind, value in {
                (kind, text[start:end]) for start, end, kind in mentions
            }
        )


def _propose_surrogates(
    batches: Iterator[pa.RecordBatch], keyed: Surrogates, attempt: int
) -> Iterator[Columns]:
    for batch in batches:
        entities, kinds, shapes = (column.to_pylist() for column in batch.columns)
        surrogates = [
            keyed.propose(*entity, attempt) for entity in zip(entities, kinds, shapes)
        ]
        yield entities, kinds, shapes, list(map(keyed.digest, kinds, surrogates))


def _replace_mentions(
    texts: pa.Array, draws: pa.Array, keyed: Surrogates, schema: pa.Schema
) -> pa.Array:
    given_names = keyed.given_names()
    new_texts = [None] * len(texts)
    new_spans = [[] for _ in range(len(texts))]
    for row, text, mentions in _find_mentions_by_row(texts):
        attempts = {
            retry["entity"]: retry["attempt"] for retry in draws[row].as_py() or ()
        }
        segments, prev_end, shift = [], 0, 0
        for start, end, kind in mentions:
            value = text[start:end]
            if kind == "given_name":
                surrogate = given_names[value]
            else:
                entity = keyed.digest(kind, value)
                raw_surrogate = keyed.propose(
                    entity, kind, get_shape(kind, value), attempts.get(entity, 0)
                )
                surrogate = match_formatting(kind, raw_surrogate, value)
            segments += [text[prev_end:start], surrogate]
            new_spans[row].append((start + shift, start + shift + len(surrogate), kind))
            prev_end = end
            shift = shift + len(surrogate) - len(value)
        new_texts[row] = "".join(segments) + text[prev_end:]
    return to_batch([new_texts, new_spans], schema).to_struct_array()
