"""A static range asymmetric numeral system (rANS) codec (Duda, 2013) with interleaved lanes (Giesen, 2014).

Token ``i`` of a block belongs to lane ``i mod lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words, so each step is vectorised across the lanes.

Block layout (little-endian)::

    header       magic, token count, lane count, steps per segment, CRC-32 of the frequency table
    checkpoints  per segment: word offset, CRC-32 of its token ids, the state of every lane
    words
    CRC-32 of all the above

Each segment can be decoded independently, starting from its checkpoint.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

_MAGIC = b"rAN1"
_HEADER = struct.Struct("<4sIIII")
_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 31)
_MAX_LANES = 1024
_SEGMENT_STEPS = 1024


class CorruptBlockError(ValueError):
    """A block is damaged, or was encoded with another frequency table."""


class FrequencyTable:
    """Token frequencies that sum to a power of two."""

    def __init__(self, frequencies):
        self.frequencies = np.asarray(frequencies, np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        self.bits = np.uint64(int(self.frequencies.sum()).bit_length() - 1)
        self.checksum = zlib.crc32(self.frequencies.astype("<u4"))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Scale counts to a power-of-two total, giving every observed token a frequency of at least 1."""
        total = 1 << (len(counts).bit_length() + 4)
        present = counts > 0
        frequencies = present + (
            counts / max(1, counts.sum()) * (total - present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += total - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def id_at(self) -> np.ndarray:
        """Lookup table from cumulative frequency slot to token id."""
        token_ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(token_ids, self.frequencies.astype(np.int64))


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def encode_block(
    token_ids: np.ndarray, table: FrequencyTable, segment_steps: int = _SEGMENT_STEPS
) -> bytes:
    """Encode token ids in reverse so that they decode in order. Short blocks use fewer lanes."""
    num_lanes = max(1, min(_MAX_LANES, -(-len(token_ids) // segment_steps)))
    segment_size = num_lanes * segment_steps
    checkpoints = np.zeros(
        -(-len(token_ids) // segment_size), _checkpoint_dtype(num_lanes)
    )
    states = np.full(num_lanes, _MIN_STATE)
    words = np.empty(len(token_ids), "<u4")
    word_offset = len(token_ids)
    overflow_bits = np.uint64(63) - table.bits
    for offset in reversed(range(0, len(token_ids), num_lanes)):
        step_ids = token_ids[offset : offset + num_lanes].astype(np.intp)
        state = states[: len(step_ids)]
        frequency = table.frequencies[step_ids]
        if not frequency.all():
            raise ValueError("an id is missing from the frequency table")
        overflow_lanes = np.flatnonzero(state >> overflow_bits >= frequency)
        word_offset -= len(overflow_lanes)
        words[word_offset : word_offset + len(overflow_lanes)] = overflow_states = (
            state[overflow_lanes]
        )
        state[overflow_lanes] = overflow_states >> _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        np.add(quotient << table.bits, remainder + table.starts[step_ids], out=state)
        if offset % segment_size == 0:
            checkpoints[offset // segment_size] = (
                word_offset,
                zlib.crc32(token_ids[offset : offset + segment_size].astype("<u4")),
                states,
            )
    checkpoints["word"] -= word_offset
    header = _HEADER.pack(
        _MAGIC, len(token_ids), num_lanes, segment_steps, table.checksum
    )
    body = header + checkpoints.tobytes() + words[word_offset:].tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the token ids in ``[start, end)`` as 32-bit integers, decoding only the segments that contain them."""
    if (
        len(block) < _HEADER.size + 4
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlockError("the block does not match its checksum")
    magic, num_tokens, num_lanes, segment_steps, table_checksum = _HEADER.unpack_from(
        block
    )
    if magic != _MAGIC or table_checksum != table.checksum:
        raise CorruptBlockError("the block was not encoded with this frequency table")
    segment_size = num_lanes * segment_steps
    end = num_tokens if end is None else min(end, num_tokens)
    checkpoints = np.frombuffer(
        block,
        _checkpoint_dtype(num_lanes),
        -(-num_tokens // segment_size),
        _HEADER.size,
    )
    words = np.frombuffer(block, "<u4", offset=_HEADER.size + checkpoints.nbytes)
    token_ids = np.empty(num_tokens, "<u4")
    for offset in range(start - start % segment_size, end, segment_size):
        word_offset, checksum, states = checkpoints[offset // segment_size]
        _decode_segment(
            states.copy(),
            words[word_offset:],
            table,
            token_ids[offset : offset + segment_size],
        )
        if zlib.crc32(token_ids[offset : offset + segment_size]) != checksum:
            raise CorruptBlockError("the decoded ids do not match their checksum")
    return token_ids[start:end]


def _decode_segment(
    states: np.ndarray, words: np.ndarray, table: FrequencyTable, output_ids: np.ndarray
) -> None:
    slot_mask = np.uint64(len(table.id_at) - 1)
    word_offset = 0
    for offset in range(0, len(output_ids), len(states)):
        state = states[: len(output_ids) - offset]
        slot = state & slot_mask
        output_ids[offset : offset + len(state)] = step_ids = table.id_at[
            slot.view(np.int64)
        ].astype(np.intp)
        np.add(
            table.frequencies[step_ids] * (state >> table.bits),
            slot - table.starts[step_ids],
            out=state,
        )
        underflow_lanes = np.flatnonzero(state < _MIN_STATE)
        state[underflow_lanes] = (
            state[underflow_lanes] << _WORD_BITS
            | words[word_offset : word_offset + len(underflow_lanes)]
        )
        word_offset += len(underflow_lanes)
