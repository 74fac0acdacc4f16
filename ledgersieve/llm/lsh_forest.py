"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005): task-local signature computation and sorted trie search."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from ledgersieve.llm.components import merge_roots
from ledgersieve.llm.hashing import mix64

_SHINGLE_BATCH_SIZE = 2048
_ROW_BATCH_SIZE = 64
_PREFILTER_BITS = 4
# Probability that the full-signature prefilter rejects a pair at the similarity threshold.
_PREFILTER_MISS_RATE = 1e-7


@dataclass(frozen=True)
class LshForest:
    """A forest of ``trees`` tries whose labels have ``depth`` digits, one per MinHash value.

    Two sets with similarity ``s`` share a label's first ``d`` digits with probability ``s ** d``. A pair exactly
    at ``threshold`` is found with probability at least ``recall``, and more similar pairs are missed far less often.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    depth: int = 8

    @cached_property
    def shortest_prefix(self) -> int:
        """The shortest prefix length that must be searched to reach the target recall."""
        for prefix_length in range(self.depth, 0, -1):
            if (
                1 - self.threshold**prefix_length
            ) ** self.trees + _PREFILTER_MISS_RATE <= 1 - self.recall:
                return prefix_length
        raise ValueError(
            f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (
            np.random.default_rng(0).integers(
                1 << 32, size=(self.trees * self.depth, 1), dtype=np.uint32
            )
            | 1
        )

    @cached_property
    def _most_differences(self) -> int:
        num_hashes = self.trees * self.depth
        p_mismatch = (1 - self.threshold) * (1 - 0.5**_PREFILTER_BITS)
        pmf = (
            math.comb(num_hashes, n)
            * p_mismatch**n
            * (1 - p_mismatch) ** (num_hashes - n)
            for n in range(num_hashes + 1)
        )
        return sum(cdf < 1 - _PREFILTER_MISS_RATE for cdf in accumulate(pmf))

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Return each tree's shortest-prefix hash and the full signature (all labels, one byte per digit)."""
        values = shingles.astype(np.uint32)
        batches = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        min_hashes = np.minimum.reduce(
            [(self._permutations * batch).min(axis=1) for batch in batches]
        )
        digits = mix64(
            mix64(
                min_hashes.astype(np.uint64) << np.uint64(32) | self._permutations[:, 0]
            )
        )
        prefixes = digits.reshape(self.trees, self.depth)[
            :, : self.shortest_prefix
        ].sum(axis=1)
        return prefixes.view(np.int64), digits.astype(np.uint8).tobytes()

    def gather(
        self, subtree_ids: np.ndarray, labels: np.ndarray, signatures: np.ndarray
    ) -> np.ndarray:
        """Cluster rows with similar signatures within each subtree, and return each row's component root.

        Rows must be sorted by subtree and label, so each trie node is a contiguous range. Adjacent rows share
        the longest prefixes and are compared first. The prefix is then shortened one digit at a time, but only
        in nodes that still span multiple components, so a dense cluster takes linear time.
        """
        planes = _bit_planes(signatures)
        match_lengths = np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1) * (
            subtree_ids[1:] == subtree_ids[:-1]
        )
        close_rows = np.flatnonzero(
            (match_lengths > 0) & self._are_close(planes[..., 1:], planes[..., :-1])
        )
        roots = merge_roots(np.arange(len(labels)), close_rows, close_rows + 1)
        for prefix_length in range(self.depth, self.shortest_prefix - 1, -1):
            starts = np.flatnonzero(np.append(True, match_lengths < prefix_length))
            ends = np.append(starts[1:], len(labels))
            has_grown = np.logical_or.reduceat(
                np.append(match_lengths == prefix_length, False), starts
            )
            has_multiple_roots = np.minimum.reduceat(
                roots, starts
            ) < np.maximum.reduceat(roots, starts)
            merge_targets = np.arange(len(labels))
            for node in np.flatnonzero(
                has_grown & has_multiple_roots & (ends - starts > 2)
            ):
                rows = slice(starts[node], ends[node])
                merge_targets[rows] = rows.start + self._join_node(
                    planes[..., rows], roots[rows]
                )
            roots = merge_roots(roots, np.arange(len(labels)), merge_targets)
        return roots

    def _join_node(self, planes: np.ndarray, initial_roots: np.ndarray) -> np.ndarray:
        """Compare rows outside the node's largest cluster against all its rows, and return the merged roots."""
        _, first_rows, cluster_ids, sizes = np.unique(
            initial_roots, return_index=True, return_inverse=True, return_counts=True
        )
        roots = first_rows[cluster_ids]
        remaining_rows = np.flatnonzero(cluster_ids != sizes.argmax())
        for start in range(0, len(remaining_rows), _ROW_BATCH_SIZE):
            rows = remaining_rows[start : start + _ROW_BATCH_SIZE]
            is_close = self._are_close(planes[..., rows, None], planes[..., None, :])
            left, right = np.nonzero(is_close & (roots[rows, None] != roots))
            roots = merge_roots(roots, rows[left], right)
        return roots

    def _are_close(
        self, left_planes: np.ndarray, right_planes: np.ndarray
    ) -> np.ndarray:
        differences = (
            np.bitwise_count(np.bitwise_or.reduce(left ^ right))
            for left, right in zip(left_planes, right_planes)
        )
        return sum(differences, np.uint16(0)) <= self._most_differences


def _bit_planes(signatures: np.ndarray) -> np.ndarray:
    """Pack the low bits of the signature digits into bit planes, 64 digits per word, indexed by (word, bit, row)."""
    padded = np.pad(signatures, ((0, 0), (0, -signatures.shape[1] % 64)))
    planes = [
        np.packbits(padded >> bit & 1, axis=1).view(np.uint64)
        for bit in range(_PREFILTER_BITS)
    ]
    return np.ascontiguousarray(np.transpose(planes, (2, 0, 1)))
