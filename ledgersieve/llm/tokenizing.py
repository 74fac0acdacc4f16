"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus repeat, so texts are split at boundaries where the tokenizer would split them anyway.
Each distinct piece is encoded once, and the ids are reassembled with Arrow.
"""

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgersieve.llm.tasks import (
    Batches,
    lengths_to_offsets,
    pack,
    split_batches,
    unpack_binary_column,
)

_TEXT_BYTES = 12 << 20
_MAX_CACHE_BYTES = 48 << 20
_MAX_CACHED_PIECE_BYTES = 48
_ENCODE_BYTES = 1 << 18
_SPACE, _LINE_BREAK, _COMMA, _STOP = b" \n,."
_PROBE_TEXT = "It's a test,  isn't it?\nYes. \n\n Déjà, vu, 12.5%...\nÉtÉ\t x  y ,z.\n"


def _build_byte_pair_mask(wanted) -> np.ndarray:
    """Build a lookup mask of the byte pairs that end with a one- or two-byte character satisfying ``wanted``."""
    mask = np.zeros((256, 256), bool)
    for char in filter(wanted, map(chr, range(0x21, 0x500))):
        *lead_bytes, last_byte = char.encode()
        mask[lead_bytes or slice(None), last_byte] = True
    return mask.ravel()


_ENDS_WITH_PRINTABLE = _build_byte_pair_mask(str.isprintable)
# A lowercased letter can end in a combining mark, which would merge with the following punctuation.
_ENDS_WITH_LETTER = _build_byte_pair_mask(lambda char: char.lower().isalpha())


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the directory set in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer that is loaded once from a local file and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self._end_id = end_id
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the doc ids, token ids and document offsets per batch, with the end id appended to each text."""
        encoder = _get_encoder(self._definition.value, self.dtype)
        for batch in split_batches(batches, _TEXT_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            yield batch["doc_id"].to_numpy(), terminated_ids, offsets + np.arange(
                len(offsets)
            )


class CachingEncoder:
    """Encodes texts without adding special tokens, using a bounded cache of encoded pieces.

    Falls back to encoding whole texts if splitting a probe text changes the tokenizer's output.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self._tokenizer, self._dtype = tokenizer, dtype
        self._memo = pa.record_batch(
            {"piece": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())}
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        unsplit, split = (
            unpack_binary_column(self._encode_each(texts), dtype)[0]
            for texts in (probe, _cut(probe)[0])
        )
        self.cuts_texts = np.array_equal(unsplit, split) and _splits_words(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self.cuts_texts:
            return unpack_binary_column(self._encode_each(texts), self._dtype)
        pieces, text_offsets = _cut(texts)
        pieces = pieces.dictionary_encode()
        ids, offsets = unpack_binary_column(
            self._recall(pieces.dictionary).take(pieces.indices), self._dtype
        )
        return ids, offsets[text_offsets]

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the token ids of distinct pieces, encoding cache misses. Short pieces are kept in an LRU cache."""
        piece_idx = pc.index_in(self._memo["piece"], pieces).fill_null(-1).to_numpy()
        cache_idx = np.full(len(pieces), -1)
        cache_idx[piece_idx[piece_idx >= 0]] = np.flatnonzero(piece_idx >= 0)
        is_miss = cache_idx < 0
        cache_idx[is_miss] = len(self._memo) + np.arange(is_miss.sum())
        ids = pa.concat_arrays(
            [self._memo["ids"], self._encode_each(pieces.filter(is_miss))]
        ).take(cache_idx)
        is_cacheable = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_BYTES)
        recent_entries = pa.record_batch({"piece": pieces, "ids": ids}).filter(
            is_cacheable
        )
        cache = pa.concat_batches([recent_entries, self._memo.filter(piece_idx < 0)])
        self._memo = cache[
            : len(cache) * _MAX_CACHE_BYTES // max(cache.nbytes, _MAX_CACHE_BYTES)
        ]
        return ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.binary())]
        for batch in split_batches(
            [pa.record_batch({"text": texts.cast(pa.string())})], _ENCODE_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings],
                pa.list_(pa.from_numpy_dtype(self._dtype)),
            )
            chunks.append(
                pack(
                    ids.values.to_numpy(),
                    lengths_to_offsets(ids.value_lengths().to_numpy()),
                )
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_encoder(definition: str, dtype: np.dtype) -> CachingEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(Tokenizer.from_str(definition), dtype)


def _splits_words(tokenizer: Tokenizer) -> bool:
    """Check whether the pre-tokenizer separates words, punctuation and line breaks before any merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    starts = (
        {start for _, (start, _) in pre_tokenizer.pre_tokenize_str("ab cd,\nef.")}
        if pre_tokenizer
        else set()
    )
    return {0, 5, 7, 9} < starts


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning the pieces and each text's offset into them.

    A piece starts at a space or line break after a visible character, at a visible character after such
    a line break, and at a comma or full stop after a letter.
    """
    data, offsets = unpack_binary_column(texts)
    is_start = np.zeros(len(data) + 1, bool)
    inner = data[2:-1]

    def mark_starts(is_delimiter: np.ndarray, pair_mask: np.ndarray) -> np.ndarray:
        pair_starts = np.flatnonzero(is_delimiter)
        positions = (
            pair_starts[
                pair_mask[
                    data[pair_starts].astype(np.uint16) << 8 | data[1:][pair_starts]
                ]
            ]
            + 2
        )
        is_start[positions] = True
        return positions

    mark_starts(inner == _SPACE, _ENDS_WITH_PRINTABLE)
    mark_starts((inner == _COMMA) | (inner == _STOP), _ENDS_WITH_LETTER)
    line_starts = mark_starts(inner == _LINE_BREAK, _ENDS_WITH_PRINTABLE) + 1
    lead_byte = data[line_starts]
    is_start[
        line_starts[
            (lead_byte > _SPACE) & (lead_byte < 0x7F)
            | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        ]
    ] = True
    is_start[offsets] = True
    boundaries = np.flatnonzero(is_start)
    return pack(data, boundaries), np.searchsorted(boundaries, offsets)
