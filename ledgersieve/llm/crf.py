"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001).

All operations are vectorised over a batch of texts. Features are computed once per distinct word, and
forward-backward processes all chains in lockstep.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from ledgersieve.llm.hashing import mix64
from ledgersieve.llm.tasks import lengths_to_offsets, ragged_indices

NUM_FEATURES = 1 << 18
CHUNK_WORDS = 256
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_TOLERANCE = 1e-13


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
        np.uint32,
    )


class WordBatch:
    """A batch of texts tokenised into words (runs of letters).

    ``counts`` has one entry per text. ``starts``, ``lengths`` and ``kinds`` have one per word. ``kinds`` is
    the word's index into ``hashes``, which has one entry per distinct word.
    """

    def __init__(self, texts: Sequence[str]):
        self._letters = _build_lowercase_table()[
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
        ]
        is_letter = self._letters > 0
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        self._firsts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.counts = np.diff(np.searchsorted(self._firsts, text_offsets))
        self.starts = self._firsts - np.repeat(text_offsets[:-1], self.counts)
        char_keys = (
            ragged_indices(self.lengths)[1].view(np.uint64) << np.uint64(32)
            | self._letters[is_letter]
        )
        hashes = pa.array(
            np.add.reduceat(
                mix64(mix64(char_keys)), lengths_to_offsets(self.lengths)[:-1]
            )
        ).dictionary_encode()
        self.kinds = hashes.indices.to_numpy()
        self.hashes = hashes.dictionary.to_numpy().view(np.int64)

    def spellings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the distinct words, each zero-padded on both sides, and the padded lengths."""
        occurrence = np.empty(len(self.hashes), np.int64)
        occurrence[self.kinds] = np.arange(len(self.kinds))
        lengths = self.lengths[occurrence] + 2
        word_ids, positions = ragged_indices(lengths)
        return (
            self._letters[self._firsts[occurrence][word_ids] - 1 + positions].astype(
                np.uint64
            ),
            lengths,
        )


@dataclass
class Crf:
    """A linear-chain CRF that labels words with their language.

    ``weights`` has one row per language, with a column per hashed feature followed by a transition weight per
    next language. ``lexicon`` holds sorted word hashes, and ``bands`` each word's frequency band per language, or 0.
    """

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    bands: np.ndarray

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's marginal probability for each language, conditioned on its whole text."""
        potentials = self._potentials(len(words.hashes), *self._features(words))
        return chunked_marginals(
            potentials[words.kinds],
            np.exp(self.weights[:, NUM_FEATURES:]),
            words.counts,
        )

    def gradient(
        self,
        words: WordBatch,
        word_ids: np.ndarray,
        labels: np.ndarray,
        chain_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the log-likelihood gradient for labelled chains. ``word_ids`` indexes the batch's distinct words."""
        feature_word_ids, features = self._features(words)
        potentials = self._potentials(len(words.hashes), feature_word_ids, features)
        marginals, expected_transitions = forward_backward(
            potentials[word_ids], np.exp(self.weights[:, NUM_FEATURES:]), chain_lengths
        )
        gradient = np.zeros_like(self.weights)
        for language, row in enumerate(gradient):
            residual = np.bincount(
                word_ids,
                (labels == language) - marginals[:, language],
                len(words.hashes),
            )
            row[:NUM_FEATURES] = np.bincount(
                features, residual[feature_word_ids], NUM_FEATURES
            )
        successors = np.flatnonzero(ragged_indices(chain_lengths)[1])
        np.add.at(
            gradient, (labels[successors - 1], NUM_FEATURES + labels[successors]), 1
        )
        gradient[:, NUM_FEATURES:] -= expected_transitions
        return gradient

    def _potentials(
        self, words: int, feature_word_ids: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        scores = np.array(
            [
                np.bincount(feature_word_ids, row[features], words)
                for row in self.weights
            ]
        )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T)

    def _features(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word ids and hashed features: character n-grams, affixes and lexicon entries."""
        letters, lengths = words.spellings()
        word_ids, positions = ragged_indices(lengths)
        remaining = lengths[word_ids] - positions
        feature_word_ids = []
        features = []
        ngrams = np.zeros(len(letters) + 1, np.uint64)
        for size in range(1, _LONGEST_AFFIX + 2):
            ngrams = mix64(ngrams[:-1] + letters[size - 1 :] + np.uint64(size))
            mask = remaining >= size
            if size > _LONGEST_NGRAM:
                mask &= (positions == 0) | (remaining == size)
            feature_word_ids.append(word_ids[mask])
            features.append(ngrams[mask[: len(ngrams)]])
        entries = np.searchsorted(self.lexicon, words.hashes)
        known_ids = np.flatnonzero(
            entries < np.searchsorted(self.lexicon, words.hashes, side="right")
        )
        for language, bands in enumerate(self.bands[entries[known_ids]].T):
            feature_word_ids.append(known_ids[bands > 0])
            features.append(mix64(bands[bands > 0] + np.uint64(language + 1 << 32)))
        return (
            np.concatenate(feature_word_ids),
            np.concatenate(features).view(np.int64) & NUM_FEATURES - 1,
        )


def chunked_marginals(
    potentials: np.ndarray,
    transitions: np.ndarray,
    chain_lengths: np.ndarray,
    chunk_words: int = CHUNK_WORDS,
) -> np.ndarray:
    """Compute the marginals of :func:`forward_backward` in a number of steps independent of chain length.

    Chains are split into chunks that are processed in lockstep. The incoming forward and backward messages are
    multiplied into the potentials of each chunk's first and last word, so chunking does not change the result.
    """
    chain_ids, chunk_indices = ragged_indices(-(-chain_lengths // chunk_words))
    remaining = chain_lengths[chain_ids] - chunk_indices * chunk_words
    chunk_lengths = np.minimum(chunk_words, remaining)
    forward = _forward_messages(
        potentials, transitions, chunk_lengths, remaining > chunk_words
    )
    backward = _forward_messages(
        potentials[::-1].copy(),
        transitions.T,
        chunk_lengths[::-1],
        chunk_indices[::-1] > 0,
    )[::-1]
    offsets = lengths_to_offsets(chunk_lengths)
    adjusted_potentials = potentials.copy()
    adjusted_potentials[offsets[:-1]] *= forward
    adjusted_potentials[offsets[1:] - 1] *= backward
    return forward_backward(adjusted_potentials, transitions, chunk_lengths)[0]


def _forward_messages(
    potentials: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    has_next: np.ndarray,
) -> np.ndarray:
    """Compute the forward message into each chunk. ``has_next`` marks chunks whose chain continues in the next chunk.

    A chunk is recomputed until its incoming message converges. The influence of the initial message decays
    quickly, so two passes are usually enough.
    """
    offsets = lengths_to_offsets(lengths)
    ones = np.ones((len(transitions), 1))
    messages = np.ones((len(lengths), len(transitions)))
    stale = np.flatnonzero(has_next)
    while len(stale):
        stale = stale[np.argsort(-lengths[stale], kind="stable")]
        outgoing = messages[stale]
        for rows in _word_indices_by_step(offsets[stale], lengths[stale]):
            unnormalised = (
                outgoing[: len(rows)] * potentials.take(rows, axis=0) @ transitions
            )
            outgoing[: len(rows)] = unnormalised / (unnormalised @ ones)
        changed = ~np.isclose(outgoing, messages[stale + 1], _TOLERANCE, 0).all(axis=1)
        messages[stale + 1] = outgoing
        stale = stale[changed & has_next[stale + 1]] + 1
    return messages


def _word_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the word indices of the active chains at each step. ``starts`` must be ordered longest chain first."""
    return [
        starts[: np.count_nonzero(lengths > step)] + step
        for step in range(lengths.max(initial=0))
    ]


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label marginals of each word and the expected count of each transition."""
    steps = _word_indices_by_step(
        lengths_to_offsets(chain_lengths)[np.argsort(-chain_lengths, kind="stable")],
        chain_lengths,
    )
    ones = np.ones((len(transitions), 1))
    forward, scaled = [], []
    for rows in steps:
        emissions = potentials.take(rows, axis=0)
        incoming = forward[-1][: len(rows)] @ transitions if forward else 1
        scaled.append(emissions / (incoming * emissions @ ones))
        forward.append(incoming * scaled[-1])
    marginals = np.empty_like(potentials)
    pairwise = np.zeros(transitions.shape)
    backward = np.empty((0, len(transitions)))
    for rows, alpha, emissions in zip(
        reversed(steps), reversed(forward), reversed(scaled)
    ):
        beta = np.ones_like(alpha)
        beta[: len(backward)] = backward @ transitions.T
        pairwise += alpha[: len(backward)].T @ backward
        marginals[rows], backward = alpha * beta, emissions * beta
    return marginals, pairwise * transitions
