"""Find candidate duplicate windows by winnowing, with no false negatives (Schleimer et al., 2003).

A window's anchor is its seed (k-gram) with the minimum hash. Equal windows have equal anchors, so a window
whose anchor occurs nowhere else is unique, and grouping by anchor hash co-locates all copies of a window.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, collect_list, count, expr, flatten

from ledgersieve.llm.tasks import (
    Batches,
    map_batches,
    ragged_indices,
    iter_rows,
    run_bounds,
    split_batches,
)

RUN_COLUMNS = ("key", "start", "windows", "anchor", "tied")
MAX_WINDOW_LENGTH = (1 << 15) - 1

# Runs far outnumber documents, so all run fields except the key are packed into one integer for the shuffle.
_RUN_LIMITS = (1 << 31, MAX_WINDOW_LENGTH + 1, MAX_WINDOW_LENGTH + 1, 2)
_SEGMENT_WINDOWS = 1 << 18
_POSITION_MASK = np.uint64((1 << 20) - 1)
_TEXT_BYTES = 16 << 20


def winnow(seed_hashes: np.ndarray, width: int) -> np.ndarray:
    """Group sliding windows of ``width`` seed hashes into runs of at most ``width`` that share an anchor hash.

    Returns one row of ``RUN_COLUMNS`` per run: the hash, the first window, the number of windows, the
    anchor's offset in the first window, and whether the hash is the anchor at multiple positions. Only
    such a tied run can contain the same window twice.
    """
    rolling_min = seed_hashes & ~_POSITION_MASK | np.arange(
        len(seed_hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        covered += shift
    anchors = (rolling_min & _POSITION_MASK).view(np.int64)
    keys = seed_hashes.view(np.int64)[anchors]
    bounds = run_bounds(keys)
    starts, ends = bounds[:-1], bounds[1:]
    if (ends - starts).max() > width:
        run_idx, chunk_idx = ragged_indices(-((starts - ends) // width))
        starts = starts[run_idx] + chunk_idx * width
        ends = np.minimum(ends[run_idx], starts + width)
    first_anchors = anchors[starts]
    return np.array(
        (
            keys[starts],
            starts,
            ends - starts,
            first_anchors - starts,
            first_anchors != anchors[ends - 1],
        )
    ).T


def runs_of(
    symbols: Sequence,
    hashes: Callable[[Sequence, int], np.ndarray],
    seed: int,
    length: int,
) -> np.ndarray:
    """Apply :func:`winnow` to a text's windows of ``length`` symbols, one bounded segment at a time."""
    chunks = [np.empty((0, len(RUN_COLUMNS)), np.int64)]
    for offset in range(0, len(symbols) - length + 1, _SEGMENT_WINDOWS):
        runs = winnow(
            hashes(symbols[offset : offset + _SEGMENT_WINDOWS + length - 1], seed),
            length - seed + 1,
        )
        runs[:, 1] += offset
        chunks.append(runs)
    return np.concatenate(chunks)


def find_shared_runs(
    texts: DataFrame, find_runs: Callable[[bytes], np.ndarray]
) -> DataFrame:
    """Return runs that are tied or have a duplicate key, as ``doc_id``, ``key`` and ``run``. No text is shuffled.

    Two runs are enough to show that a key is duplicated. Its other runs in a batch are salted to avoid skew,
    so even a hot key in every document sends only two rows per batch to any one task. The texts are sorted
    first, so the salts are deterministic across task retries.
    """

    def compute_runs(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, _TEXT_BYTES):
            runs_per_doc = [find_runs(text) for _, text in iter_rows(batch)]
            runs = np.concatenate(runs_per_doc)
            keys = runs[:, 0].copy()
            order = np.argsort(keys)
            salts = np.empty(len(runs), np.int32)
            salts[order] = ragged_indices(np.diff(run_bounds(keys[order])))[1] // 2
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), list(map(len, runs_per_doc))
            )
            yield doc_ids, keys, salts, np.ravel_multi_index(runs[:, 1:].T, _RUN_LIMITS)

    runs = map_batches(
        texts.sortWithinPartitions("doc_id"),
        compute_runs,
        "doc_id long, key long, salt int, run long",
    )
    runs = runs.withColumn("peers", count("*").over(Window.partitionBy("key", "salt")))
    return runs.filter(
        (col("peers") > 1) | (col("salt") > 0) | (run_field("tied") == 1)
    ).drop("salt", "peers")


def run_field(name: str) -> Column:
    """Extract the named field from the packed ``run`` column."""
    index = RUN_COLUMNS.index(name)
    return expr(f"run div {math.prod(_RUN_LIMITS[index:])} % {_RUN_LIMITS[index - 1]}")


def with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner-join each text to its runs, collected into one flat array for :func:`unpack_runs`."""
    runs_per_doc = runs.groupBy("doc_id").agg(
        flatten(collect_list(array("key", "run"))).alias("runs")
    )
    return texts.join(runs_per_doc.hint("shuffle_hash"), "doc_id")


def unpack_runs(runs: np.ndarray) -> np.ndarray:
    """Unpack an array produced by :func:`with_runs` into rows of ``RUN_COLUMNS``."""
    return np.array((runs[::2], *np.unravel_index(runs[1::2], _RUN_LIMITS))).T
