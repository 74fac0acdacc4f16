"""Exact substring deduplication: remove repeated byte strings of a given length using suffix sorting.

Building one suffix array over the whole corpus would be a sequential job. Instead, windows are shuffled
as short document fragments, partitioned by winnowing anchor so that equal windows are co-located. Each
task sorts the suffixes of bounded batches of fragments column by column (:mod:`ledgersieve.llm.bwt`)
and uses the common prefixes to find the first occurrence of each window.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, lit, struct

from ledgersieve.llm.bwt import RoundFiles, compute_window_ids
from ledgersieve.llm.documents import select_text_bytes, ensure_parallelism
from ledgersieve.llm.hashing import byte_run_hashes
from ledgersieve.llm.spans import iter_uncovered_segments, merge_spans, with_span_bounds
from ledgersieve.llm.tasks import (
    map_groups,
    map_rows,
    ragged_indices,
    run_bounds,
    unpack_binary_column,
)
from ledgersieve.llm.winnowing import (
    MAX_WINDOW_LENGTH,
    unpack_runs,
    run_field,
    runs_of,
    find_shared_runs,
    with_runs,
)
from ledgersieve.sources.storage import ScratchSpace, stage

_FRAGMENT_SCHEMA = "key long, tied long, content binary, doc_id long, start long"
_RUN_SCHEMA = "doc_id long, start long, windows long"


def remove_repeated_bytes(
    documents: DataFrame, length: int = 100, whole_characters: bool = False
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_byte_spans` from every text.

    With ``whole_characters``, characters only partly covered by a span are kept, so the output is
    valid UTF-8. Nothing is removed from null, empty or short texts. For other edge cases see
    :mod:`ledgersieve.llm.documents`.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes as ``kept``.
    """

    def remove_spans(doc_id: int, text: bytes, bounds: np.ndarray) -> Iterator[tuple]:
        bounds = (
            _align_to_char_boundaries(text, bounds)
            if whole_characters
            else bounds.tolist()
        )
        remaining = b"".join(iter_uncovered_segments(text, bounds))
        yield doc_id, len(text), len(text) - len(remaining), len(bounds) // 2, remaining

    with_spans = with_span_bounds(
        select_text_bytes(documents), find_repeated_byte_spans(documents, length)
    )
    return map_rows(
        with_spans,
        remove_spans,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def find_repeated_byte_spans(
    documents: DataFrame, length: int = 100, skew_threshold: int = 1024
) -> DataFrame:
    """Return the maximal spans covered by ``length``-byte strings that also start earlier, as doc_id, start, end.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same document.
    Strings may overlap and never cross document boundaries.

    Fragments are deduplicated before sorting, and one that then has a unique anchor skips the sort.
    An anchor with more than ``skew_threshold`` distinct fragments is split by winnowing them again with
    longer seeds, up to the full window length. These optimisations do not change the result.
    """
    if not 8 <= length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"length must be from 8 to {MAX_WINDOW_LENGTH} bytes, got {length}"
        )
    seed_lengths = sorted({max(8, length // 24 * 8), max(8, length * 3 // 4), length})
    texts = select_text_bytes(documents)
    with ScratchSpace(documents.sparkSession, "suffix-dedup") as scratch:
        folder = scratch.path("rounds")
        dedup = partial(
            _find_earliest_windows,
            length=length,
            folder=folder if RoundFiles.can_use(folder) else None,
        )
        find_runs = partial(
            runs_of, hashes=byte_run_hashes, seed=seed_lengths[0], length=length
        )
        candidates = scratch.stage(
            find_shared_runs(ensure_parallelism(texts), find_runs), "candidates"
        )
        fragments = map_rows(
            with_runs(texts, candidates),
            partial(_extract_fragments, length=length),
            _FRAGMENT_SCHEMA,
        )
        distinct = _split_skewed_fragments(
            fragments, seed_lengths[1:], length, skew_threshold, scratch
        )
        is_singleton = expr("peers = 1 AND tied = 0")
        singletons = distinct.where(is_singleton).select(
            "doc_id", "start", F.length("content") - (length - 1)
        )
        first_occurrences = map_groups(
            distinct.where(~is_singleton), "key", dedup, _RUN_SCHEMA
        ).union(singletons)
        return stage(
            merge_spans(_duplicate_window_spans(candidates, first_occurrences, length))
        )


def _slice_runs(
    doc_id: int, offset: int, text: bytes, runs: np.ndarray, length: int
) -> Iterator[tuple]:
    for key, start, num_windows, _, tied in runs.tolist():
        yield key, tied, text[
            start : start + num_windows + length - 1
        ], doc_id, offset + start


def _extract_fragments(
    doc_id: int, text: bytes, runs: np.ndarray, length: int
) -> Iterator[tuple]:
    return _slice_runs(doc_id, 0, text, unpack_runs(runs), length)


def _split_fragment(
    doc_id: int, start: int, content: bytes, seed: int, length: int
) -> Iterator[tuple]:
    return _slice_runs(
        doc_id, start, content, runs_of(content, byte_run_hashes, seed, length), length
    )


def _split_skewed_fragments(
    fragments: DataFrame,
    seed_lengths: Sequence[int],
    length: int,
    skew_threshold: int,
    scratch: ScratchSpace,
) -> DataFrame:
    distinct = _deduplicate_fragments(fragments, scratch)
    skewed = distinct.where(col("peers") > skew_threshold).select(
        "doc_id", "start", "content"
    )
    if not seed_lengths or skewed.isEmpty():
        return distinct
    subfragments = map_rows(
        skewed,
        partial(_split_fragment, seed=seed_lengths[0], length=length),
        _FRAGMENT_SCHEMA,
    )
    subfragments = _split_skewed_fragments(
        subfragments, seed_lengths[1:], length, skew_threshold, scratch
    )
    return distinct.where(col("peers") <= skew_threshold).union(subfragments)


def _deduplicate_fragments(fragments: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Keep each fragment's first occurrence and add ``peers``, the number of distinct fragments with its anchor."""
    earliest = fragments.groupBy("key", "tied", "content").agg(
        F.min(struct("doc_id", "start")).alias("place")
    )
    distinct = scratch.stage(
        earliest.select("key", "tied", "content", "place.*"), "distinct"
    )
    key_counts = scratch.stage(
        distinct.groupBy("key").agg(count("*").alias("peers")), "peers"
    )
    return scratch.stage(
        distinct.join(key_counts.hint("shuffle_hash"), "key"), "counted"
    )


def _find_earliest_windows(
    fragments: pa.RecordBatch, length: int, folder: str | None
) -> Iterator[Sequence]:
    """Yield the runs of windows that are the first occurrence of their bytes in a batch.

    Many fragments share little more than their anchor. If no window in a fragment has both halves
    duplicated, the fragment cannot contain a repeat and skips the suffix sort.
    """
    (data, offsets), half_len = unpack_binary_column(fragments["content"]), max(
        8, length // 2
    )
    window_counts = np.diff(offsets) - length + 1
    hashes = byte_run_hashes(data, half_len)
    frag_idx, pos = ragged_indices(window_counts)
    left, right = (
        pd.Index(hashes[offsets[frag_idx] + pos + i]).duplicated(False)
        for i in (0, length - half_len)
    )
    may_repeat = np.bincount(frag_idx, left & right) > 0
    yield *fragments.select(["doc_id", "start"]).filter(
        ~may_repeat
    ).columns, window_counts[~may_repeat]
    if may_repeat.any():
        yield _find_earliest_by_suffix_order(
            fragments.filter(may_repeat), length, folder
        )


def _find_earliest_by_suffix_order(
    fragments: pa.RecordBatch, length: int, folder: str | None
) -> Sequence[np.ndarray]:
    fragments = fragments.take(
        pc.array_sort_indices(
            pc.binary_length(fragments["content"]), order="descending"
        )
    )
    doc_ids = fragments["doc_id"].to_numpy()
    starts = fragments["start"].to_numpy()
    data, offsets = unpack_binary_column(fragments["content"])
    window_ids = compute_window_ids(data, offsets, length, folder)
    frag_idx, pos = ragged_indices(np.diff(offsets) - length + 1)
    # Each window belongs to exactly one fragment, so windows can be ordered by fragment rank, then position.
    sort_keys = np.argsort(np.lexsort((starts, doc_ids)))[frag_idx] * (length + 1) + pos
    min_sort_keys = np.full(window_ids.max() + 1, sort_keys.max())
    np.minimum.at(min_sort_keys, window_ids, sort_keys)
    first_occurrences = np.flatnonzero(min_sort_keys[window_ids] == sort_keys)
    bounds = run_bounds(
        sort_keys[first_occurrences] - np.arange(len(first_occurrences))
    )
    run_starts = first_occurrences[bounds[:-1]]
    return (
        doc_ids[frag_idx[run_starts]],
        starts[frag_idx[run_starts]] + pos[run_starts],
        np.diff(bounds),
    )


def _duplicate_window_spans(
    candidates: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Return the byte spans of the candidate windows that are not first occurrences."""
    candidate_runs = candidates.select(
        "doc_id", run_field("start"), run_field("windows"), lit(1)
    )
    runs = (
        first_occurrences.withColumn("sign", lit(-1))
        .union(candidate_runs)
        .repartition("doc_id")
    )
    endpoints = runs.selectExpr(
        "doc_id", "stack(2, start, sign, start + windows, -sign) AS (start, step)"
    )
    deltas = endpoints.groupBy("doc_id", "start").agg(F.sum("step").alias("step"))
    end = lead("start").over(Window.partitionBy("doc_id").orderBy("start")) + length - 1
    return deltas.where("step != 0").withColumn("end", end).where("step > 0")


def _align_to_char_boundaries(text: bytes, bounds: np.ndarray) -> list[int]:
    """Move span starts forward and span ends backward to the nearest UTF-8 character boundary."""
    aligned = bounds.tolist()
    for i in range(len(aligned)):
        while aligned[i] < len(text) and text[aligned[i]] & 0xC0 == 0x80:
            aligned[i] += -1 if i % 2 else 1
    return aligned
