"""Deduplicate passages across documents using seed-and-extend matching.

Documents are joined on anchors selected by winnowing. Each occurrence is paired only with the earliest one,
avoiding an all-pairs join. Both sides carry the anchor's context, and the match is extended left and right.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from xxhash import xxh3_128_digest

from ledgersieve.llm.documents import select_text_bytes, ensure_parallelism
from ledgersieve.llm.hashing import word_run_hashes
from ledgersieve.llm.spans import iter_uncovered_segments, merge_spans, with_span_bounds
from ledgersieve.llm.tasks import map_rows
from ledgersieve.llm.winnowing import (
    MAX_WINDOW_LENGTH,
    unpack_runs,
    runs_of,
    find_shared_runs,
    with_runs,
)
from ledgersieve.sources.storage import ScratchSpace, stage

_SEED_SCHEMA = (
    "key long, tied long, doc_id long, start long, anchor long, context binary"
)
_MATCH_SCHEMA = "doc_id long, start long, end long, source_id long, digest binary"


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from each text.

    No words are removed from null, empty or short texts. See :mod:`ledgersieve.llm.documents` for other edge cases.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by single spaces.
    """

    def remove_spans(doc_id: int, text: bytes, bounds: np.ndarray) -> Iterator[tuple]:
        words = text.split()
        retained_segments = [
            segment
            for segment in iter_uncovered_segments(words, bounds.tolist())
            if segment
        ]
        yield doc_id, len(words), len(words) - sum(
            map(len, retained_segments)
        ), b" ".join(map(b" ".join, retained_segments))

    texts_with_bounds = with_span_bounds(
        select_text_bytes(documents), find_repeated_passages(documents, length)
    )
    return map_rows(
        texts_with_bounds,
        remove_spans,
        "doc_id long, n_words long, n_removed long, kept string",
    )


def find_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Find maximal passages covered by ``length``-word windows that also occur in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Repeats within a single document are ignored.
    Returns ``doc_id``, the word offsets ``start`` and ``end``, and ``source_id``, the earliest document matched.

    When an anchor occurs more than twice, a window missing from the earliest occurrence may still match another.
    A second pass joins those windows on their 128-bit digests, so no duplicates are missed.
    """
    if not 1 <= length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"length must be from 1 to {MAX_WINDOW_LENGTH} words, got {length}"
        )
    texts = select_text_bytes(documents)
    seed_length = max(1, length // 3)
    with ScratchSpace(documents.sparkSession, "substring-dedup") as scratch:
        runs = find_shared_runs(
            ensure_parallelism(texts),
            lambda text: runs_of(text.split(), word_run_hashes, seed_length, length),
        )
        texts_with_runs = with_runs(texts, scratch.stage(runs, "runs"))
        seeds = scratch.stage(
            map_rows(
                texts_with_runs, partial(_extract_contexts, length=length), _SEED_SCHEMA
            ),
            "seeds",
        )
        pairs = seeds.join(
            scratch.stage(_earliest_occurrences(seeds), "sources"), "key"
        )
        pairs = pairs.filter("doc_id > source.doc_id OR contested").selectExpr(
            "doc_id",
            "start",
            "anchor",
            "context",
            "contested",
            "source.doc_id AS source_id",
            "source.anchor AS source_anchor",
            "source.context AS source_context",
        )
        extended = scratch.stage(
            map_rows(pairs, partial(_extend_match, length=length), _MATCH_SCHEMA),
            "extended",
        )

        unmatched_windows = extended.filter("digest IS NOT NULL").drop("source_id")
        window_sources = unmatched_windows.groupBy("digest").agg(
            F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")
        )
        window_sources = scratch.stage(
            window_sources.filter("last_id > source_id").drop("last_id"), "owners"
        )
        digest_matches = unmatched_windows.join(window_sources, "digest").filter(
            "doc_id > source_id"
        )
        matches = extended.filter("digest IS NULL").unionByName(digest_matches)
        return stage(merge_spans(matches, F.min("source_id").alias("source_id")))


def _extract_contexts(
    doc_id: int, text: bytes, runs: np.ndarray, length: int
) -> Iterator[tuple]:
    words = text.split()
    for key, start, num_windows, anchor, tied in unpack_runs(runs).tolist():
        yield key, tied, doc_id, start, anchor, b" ".join(
            words[start : start + num_windows + length - 1]
        )


def _earliest_occurrences(seeds: DataFrame) -> DataFrame:
    """Return the first occurrence of each cross-document anchor, flagging those whose windows may match elsewhere."""
    sources = seeds.groupBy("key").agg(
        F.min(struct("doc_id", "start", "anchor", "context")).alias("source"),
        expr("count(*) > 2 OR max(tied) = 1 AS contested"),
        F.max("doc_id").alias("last_id"),
    )
    return sources.filter("last_id > source.doc_id").drop("last_id")


def _extend_match(
    doc_id: int,
    start: int,
    anchor: int,
    context: bytes,
    contested: bool,
    source_id: int,
    source_anchor: int,
    source_context: bytes,
    length: int,
) -> Iterator[tuple]:
    """Yield the extended match if it has at least ``length`` words, plus unmatched window digests if ``contested``."""
    if doc_id > source_id and context == source_context:
        yield doc_id, start, start + context.count(b" ") + 1, source_id, None
        return
    words = context.split()
    match_start = anchor
    match_end = anchor
    if doc_id > source_id:
        source_words = source_context.split()
        match_start -= _common_prefix_length(
            words[:anchor][::-1], source_words[:source_anchor][::-1]
        )
        match_end += _common_prefix_length(words[anchor:], source_words[source_anchor:])
    if match_end - match_start >= length:
        yield doc_id, start + match_start, start + match_end, source_id, None
    for window_start in range(len(words) - length + 1 if contested else 0):
        if not match_start <= window_start <= match_end - length:
            digest = xxh3_128_digest(
                b" ".join(words[window_start : window_start + length])
            )
            yield doc_id, start + window_start, start + window_start + length, None, digest


def _common_prefix_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    mismatch_indices = (
        index
        for index, (left_word, right_word) in enumerate(zip(left, right))
        if left_word != right_word
    )
    return next(mismatch_indices, min(len(left), len(right)))
