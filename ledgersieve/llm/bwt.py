"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a collection of strings.

This is the method of Bauer, Cox, Rosone and Sciortino (2012). The sorted suffixes of all strings are the
rows of a file. Each row stores the symbol preceding its suffix and the length of the longest common prefix
(LCP) with the previous row. Each round inserts one more suffix per string, from the last column to the
first, in a single sequential rewrite of the file. Only one chunk of the file is in memory at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from ledgersieve.llm.tasks import lengths_to_offsets

# Sentinel that precedes the first symbol of a string. UTF-8 never uses this byte.
START_SYMBOL = 0xFF
CHUNK_ROWS = 1 << 18

_LEVELS = 8
_BLOCK_SIZE = 1 << _LEVELS - 1
_LEVEL_LOOKUP = np.array([size.bit_length() - 1 for size in range(1, _BLOCK_SIZE + 1)])
_OFFSET_LOOKUP = (1 << _LEVEL_LOOKUP) - 1


class RoundFiles:
    """Temporary files for consecutive rounds, stored in a new subfolder of ``folder``, or in memory if it is unset."""

    def __init__(self, folder: str | None):
        self._file_system = None
        self._rounds = 0
        self._content = b""
        if folder:
            self._file_system, self._folder = FileSystem.from_uri(
                quote(f"{folder}/{uuid.uuid4().hex}", ":/@")
            )
            self._file_system.create_dir(self._folder)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._file_system:
            self._file_system.delete_dir(self._folder)

    @staticmethod
    def can_use(folder: str) -> bool:
        """Return whether Arrow supports the folder's file system."""
        try:
            FileSystem.from_uri(quote(folder, ":/@"))
        except (pa.ArrowException, OSError):
            return False
        return True

    def read(self) -> pa.NativeFile:
        """Open the latest round's file for reading."""
        if self._file_system and self._rounds:
            return self._file_system.open_input_stream(f"{self._folder}/{self._rounds}")
        return pa.BufferReader(self._content)

    @contextmanager
    def rewrite(self) -> Iterator[tuple[pa.NativeFile, pa.NativeFile]]:
        """Yield an input stream for the latest round's file and an output stream for its replacement."""
        if self._file_system:
            target = self._file_system.open_output_stream(
                f"{self._folder}/{self._rounds + 1}"
            )
            with target, self.read() as source:
                yield source, target
            if self._rounds:
                self._file_system.delete_file(f"{self._folder}/{self._rounds}")
        else:
            yield self.read(), (target := pa.BufferOutputStream())
            self._content = target.getvalue()
        self._rounds += 1


class _Insertions(NamedTuple):
    """The sorted suffixes to insert in one round, with their LCP lengths against the rows above and below."""

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


class _RangeMinimumQuery:
    """Vectorised range minimum queries in constant time per range.

    Short ranges use two overlapping sparse table entries. Long ranges also query the blocks in between.
    """

    def __init__(self, values: np.ndarray):
        self._table = np.empty((_LEVELS, len(values)), values.dtype)
        self._table[0] = values
        for level in range(1, _LEVELS):
            half = 1 << level - 1
            prev_level = self._table[level - 1]
            np.minimum(
                prev_level[:-half], prev_level[half:], out=self._table[level, :-half]
            )
        self._blocks = (
            _RangeMinimumQuery(self._table[-1, ::_BLOCK_SIZE])
            if len(values) > 2 * _BLOCK_SIZE
            else None
        )

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        width, entries = last - first, self._table.ravel()
        base = _LEVEL_LOOKUP.take(width, mode="clip") * self._table.shape[1]
        offset = _OFFSET_LOOKUP.take(width, mode="clip")
        minima = np.minimum(
            entries.take(base + first), entries.take(base + last - offset)
        )
        if (long := np.flatnonzero(width >= 2 * _BLOCK_SIZE)).size:
            minima[long] = np.minimum(
                minima[long],
                self._blocks(
                    first[long] // _BLOCK_SIZE + 1, last[long] // _BLOCK_SIZE - 1
                ),
            )
        return minima


class _RoundScan:
    """Accumulates the ranks and LCP lengths of the next round's suffixes during one pass over the file.

    Suffixes extended by the same symbol keep their relative row order. The LCP of two such adjacent
    suffixes is one plus the minimum LCP between their original rows.
    """

    def __init__(self, symbols: np.ndarray, max_lcp: int):
        self.symbols = symbols
        self.limit = np.min_scalar_type(max_lcp + 1).type(max_lcp)
        self.rank = np.zeros(len(symbols), np.int64)
        self.seen = np.zeros(START_SYMBOL, np.int64)
        self.above, self.below = np.zeros((2, len(symbols) + 1), self.limit.dtype)
        self._shared_since = np.zeros(START_SYMBOL, self.limit.dtype)
        self._awaiting = np.full(START_SYMBOL, -1)

    def advance(self, chunk: np.ndarray, is_new: np.ndarray, first_new: int) -> None:
        """Process the next chunk. ``is_new`` marks the inserted rows, starting at insertion index ``first_new``."""
        bwt = chunk.astype(np.uint8)
        extended_lcp = np.append((chunk >> 8).astype(self.limit.dtype), self.limit) + 1
        range_min = _RangeMinimumQuery(extended_lcp)
        order = np.argsort(bwt, kind="stable")
        bounds = np.searchsorted(
            bwt, np.arange(START_SYMBOL + 1, dtype=np.uint8), sorter=order
        )
        slots = np.flatnonzero(is_new.take(order, mode="clip"))
        new_ids = first_new + np.argsort(
            self.symbols[first_new : first_new + len(slots)], kind="stable"
        )
        symbol = self.symbols.take(new_ids).astype(np.intp)
        row = order.take(slots)
        self.rank[new_ids] = slots + (self.seen - bounds[:-1]).take(symbol)

        # A symbol's first occurrence is queried from the chunk start. Its last is resolved in a later chunk.
        firsts = np.flatnonzero(slots == bounds.take(symbol))
        lasts = np.flatnonzero(slots + 1 == bounds[1:].take(symbol))
        prev_row = order.take(slots - 1)
        next_row = order.take(slots + 1, mode="clip")
        prev_row[firsts], next_row[lasts] = -1, len(chunk)
        present = np.flatnonzero(counts := np.diff(bounds))
        chunk_start = np.zeros_like(present)
        ranges = (
            (prev_row, row),
            (row, next_row),
            (chunk_start - 1, order[bounds[present]]),
            (order[bounds[present + 1] - 1], chunk_start + len(chunk)),
        )
        lower, upper = map(np.concatenate, zip(*ranges))
        above, below, heads, tails = np.split(
            range_min(lower + 1, upper),
            np.cumsum([len(new_ids), len(new_ids), len(present)]),
        )
        above[firsts] = np.minimum(above[firsts], self._shared_since[symbol[firsts]])
        below[lasts] = 0
        self.above[new_ids], self.below[new_ids] = above, below

        self.below[self._awaiting[present]] = np.minimum(
            self._shared_since[present], heads
        )
        self._awaiting[present] = -1
        self._awaiting[symbol[lasts]] = new_ids[lasts]
        self._shared_since = np.minimum(self._shared_since, extended_lcp.min())
        self._shared_since[present] = tails
        self.seen += counts


def build_bwt(
    data: np.ndarray,
    offsets: np.ndarray,
    max_lcp: int,
    folder: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and the LCP array, capped at ``max_lcp``, of strings sorted by descending length.

    The first rows are the empty suffixes, in input order. Ties between equal suffixes also keep input order.
    """
    lengths, num_active = np.diff(offsets), 0
    record_dtype = np.min_scalar_type(max_lcp << 8 | START_SYMBOL)
    num_rows = 0
    pending = _Insertions(*np.zeros((2, 0), np.int64), *np.zeros((2, 0), record_dtype))
    with RoundFiles(folder) as files:
        for column in range(lengths.max(initial=0), -1, -1):
            new_strings = np.arange(
                num_active, num_active := np.count_nonzero(lengths >= column)
            )
            empty_suffixes = _Insertions(
                new_strings, new_strings, *np.zeros((2, len(new_strings)), record_dtype)
            )
            pending = _Insertions(
                *map(
                    np.concatenate,
                    zip(
                        empty_suffixes, pending._replace(rows=pending.rows + num_active)
                    ),
                )
            )
            symbols = (
                data.take(offsets[:num_active] + column - 1)
                if column
                else np.full(num_active, START_SYMBOL, np.uint8)
            )
            symbols = symbols.take(pending.strings)
            num_rows += num_active
            scan = _RoundScan(symbols, max_lcp)
            with files.rewrite() as (source, target):
                for start in range(0, num_rows, chunk_rows):
                    merged = _merge_insertions(
                        source,
                        record_dtype,
                        start,
                        min(num_rows, start + chunk_rows),
                        pending,
                        symbols,
                    )
                    target.write(merged[0])
                    if column:
                        scan.advance(*merged)
            if column:
                order = np.argsort(symbols, kind="stable")
                rows = lengths_to_offsets(scan.seen).take(symbols) + scan.rank
                extended = (
                    pending.strings,
                    rows,
                    *np.minimum((scan.above, scan.below), max_lcp).astype(record_dtype),
                )
                pending = _Insertions(*(values.take(order) for values in extended))
        with files.read() as source:
            records = np.frombuffer(
                source.read_buffer(num_rows * record_dtype.itemsize), record_dtype
            )
    return records.astype(np.uint8), records >> 8


def _merge_insertions(
    source: pa.NativeFile,
    record_dtype: np.dtype,
    start: int,
    end: int,
    pending: _Insertions,
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the merged rows in ``[start, end)``, a mask of the inserted rows, and the first insertion's index."""
    in_chunk = slice(*np.searchsorted(pending.rows, (start, end)))
    predecessors = slice(*np.searchsorted(pending.rows, (start - 1, end - 1)))
    chunk = np.empty(end - start, record_dtype)
    is_new = np.zeros(end - start, bool)
    new_rows = pending.rows[in_chunk] - start
    next_rows = pending.rows[predecessors] + 1 - start
    is_new[new_rows] = True
    chunk[~is_new] = np.frombuffer(
        source.read_buffer((len(chunk) - len(new_rows)) * record_dtype.itemsize),
        record_dtype,
    )
    chunk[next_rows] = pending.below[predecessors] << 8 | chunk[next_rows] & 0xFF
    chunk[new_rows] = pending.above[in_chunk] << 8 | symbols[in_chunk]
    return chunk, is_new, in_chunk.start


def compute_window_ids(
    data: np.ndarray, offsets: np.ndarray, length: int, folder: str | None = None
) -> np.ndarray:
    """Return an id for each window of ``length`` symbols, in string order. Only identical windows share an id.

    Suffixes that start with the same window are adjacent rows. Following the LF mapping from the end of
    each string gives the row of every suffix, which is the inverse suffix array.
    """
    bwt, lcp = build_bwt(data, offsets, length, folder)
    lengths = np.diff(offsets)
    window_id_by_row = np.cumsum(lcp < length, dtype=np.int32)
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(
        len(bwt), dtype=np.int32
    ) + len(lengths)
    window_ends = lengths_to_offsets(np.maximum(lengths - length + 1, 0))[1:]
    window_ids = np.empty(window_ends[-1], np.int32)
    rows = np.arange(len(lengths))
    for suffix_length in range(1, lengths[0] + 1):
        rows = lf_mapping[rows[: np.count_nonzero(lengths >= suffix_length)]]
        if suffix_length >= length:
            window_ids[window_ends[: len(rows)] - 1 - (suffix_length - length)] = (
                window_id_by_row[rows]
            )
    return window_ids
