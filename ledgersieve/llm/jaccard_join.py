"""Self-join documents on the Jaccard similarity of their word shingles.

An LSH forest groups documents into candidate components, and exact similarities are then computed within
each component. No step emits pairs: each task processes a tile (see :mod:`ledgersieve.llm.tiles`) and
returns one row per document.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    posexplode,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from ledgersieve.llm.components import connected_components, merge_roots
from ledgersieve.llm.documents import ensure_parallelism, select_texts
from ledgersieve.llm.hashing import word_run_hashes
from ledgersieve.llm.lsh_forest import LshForest
from ledgersieve.llm.tasks import (
    iter_groups,
    map_groups,
    map_rows,
    binary_column_to_matrix,
    run_bounds,
)
from ledgersieve.llm.tiles import block_count, replicate_to_tiles, plan_tiles
from ledgersieve.sources.storage import ScratchSpace, stage
from ledgersieve.validation import require_fraction

_SIGNATURE_SCHEMA = (
    "doc_id long, digest binary, size long, prefixes array<long>, signature binary"
)
_MAX_MATRIX_CELLS = 1 << 22


def hash_shingles(text: str, words: int) -> np.ndarray:
    """Return sorted 64-bit hashes of the distinct shingles. Text shorter than a shingle counts as one shingle."""
    tokens = text.lower().encode().split()
    hashes = np.sort(word_run_hashes(tokens, min(words, len(tokens))))
    return hashes[run_bounds(hashes)[:-1]] if tokens else hashes


def cluster_by_jaccard(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    words: int = 5,
    block_rows: int = 256,
) -> DataFrame:
    """Cluster documents by linking those with a Jaccard similarity of at least ``forest.threshold``.

    Text is lowercased, split on ASCII whitespace and converted to shingles of ``words`` words. Null texts and
    texts without words are never linked. See :mod:`ledgersieve.llm.documents` for other edge cases. Identical
    shingle sets are indexed only once. ``block_rows`` controls task size and does not affect the result.

    Returns ``doc_id``, ``class_id`` (the minimum id in its connected component), ``n_links`` (the number of
    other documents linked to it, including exact duplicates) and ``is_duplicate`` (whether its cluster
    contains a smaller id).
    """
    require_fraction(forest.threshold, "threshold")
    texts = select_texts(documents)
    with ScratchSpace(documents.sparkSession, "jaccard-join") as scratch:
        signatures = map_rows(
            ensure_parallelism(texts),
            partial(_compute_signature, forest=forest, words=words),
            _SIGNATURE_SCHEMA,
        )
        signatures = scratch.stage(signatures, "signed")
        unique_docs = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        unique_docs = scratch.stage(
            signatures.join(unique_docs.drop("digest"), "doc_id"), "originals"
        )

        candidates = _find_candidate_components(
            unique_docs, forest, 16 * block_rows, scratch
        )
        members = candidates.join(
            unique_docs.select("doc_id", "copies", "size"), "doc_id"
        )
        members = scratch.stage(
            texts.join(members.hint("shuffle_hash"), "doc_id"), "members"
        )
        edges = _find_verified_edges(
            members, forest.threshold, words, block_rows, scratch
        )

        clusters = connected_components(edges.select("doc_id", "least_id"), scratch)
        link_counts = edges.groupBy("doc_id").agg(F.sum("links").alias("links"))
        assignments = (
            unique_docs.join(clusters, "doc_id", "left")
            .join(link_counts, "doc_id", "left")
            .selectExpr(
                "digest",
                "coalesce(root, doc_id) AS class_id",
                "coalesce(links, 0) + copies - 1 AS n_links",
            )
        )
        all_docs = signatures.join(scratch.stage(assignments, "judged"), "digest")
        return stage(
            all_docs.selectExpr(
                "doc_id", "class_id", "n_links", "doc_id > class_id AS is_duplicate"
            )
        )


def _compute_signature(
    doc_id: int, text: str, forest: LshForest, words: int
) -> Iterator[tuple]:
    shingles = hash_shingles(text, words)
    if len(shingles):
        yield doc_id, xxh3_128_digest(shingles), len(text), *forest.sign(shingles)
    else:
        yield doc_id, doc_id.to_bytes(8, signed=True), 0, None, None


def _find_candidate_components(
    unique_docs: DataFrame, forest: LshForest, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Find the connected components of the LSH candidates, using Spark to sort the tries by subtree.

    A subtree too large for one task is first searched block by block. Each tree partitions its blocks
    differently, so a cluster still merges into one component. Only rows outside the subtree's largest
    component are then compared against all blocks.
    """

    def find_candidate_edges(rows: pa.RecordBatch) -> Iterator[Sequence]:
        doc_ids = rows["doc_id"].to_numpy()
        labels = binary_column_to_matrix(rows["label"], np.uint8)
        signatures = binary_column_to_matrix(rows["signature"], np.uint8)
        min_ids = _min_id_per_component(
            doc_ids, forest.gather(rows["tile"].to_numpy(), labels, signatures)
        )
        yield doc_ids[doc_ids > min_ids], min_ids[doc_ids > min_ids]

    def search_tiles(tiles: DataFrame) -> DataFrame:
        label = substring(
            "signature", col("tree") * forest.depth + 1, forest.depth
        ).alias("label")
        rows = tiles.join(signatures, "doc_id").select(
            "tile", label, "doc_id", "signature"
        )
        return map_groups(
            rows,
            "tile",
            find_candidate_edges,
            "doc_id long, root long",
            order=["label"],
        )

    signatures = unique_docs.select("doc_id", "signature")
    leaves = unique_docs.select(
        "doc_id", posexplode("prefixes").alias("tree", "prefix")
    )
    subtrees = leaves.groupBy("prefix").count().filter("count > 1")
    subtrees = scratch.stage(
        subtrees.selectExpr("prefix", f"ceil(count / {block_rows}) AS blocks"),
        "subtrees",
    )
    leaves = leaves.join(subtrees, "prefix")
    salted_key = xxhash64("prefix", pmod(xxhash64("prefix", "doc_id"), "blocks"))
    components = connected_components(
        search_tiles(leaves.withColumn("tile", salted_key)), scratch
    )
    if not subtrees.filter("blocks > 1").count():
        return components

    oversized = leaves.filter("blocks > 1").join(components, "doc_id", "left")
    oversized = scratch.stage(
        oversized.withColumns({"root": coalesce("root", "doc_id"), "size": lit(1)}),
        "crowded",
    )
    component_sizes = oversized.groupBy("prefix", "root").count()
    largest = component_sizes.groupBy("prefix").agg(
        max_by("root", "count").alias("largest")
    )
    oversized = oversized.join(scratch.stage(largest, "largest"), "prefix").withColumn(
        "is_core", expr("root = largest")
    )
    tiles = replicate_to_tiles(
        plan_tiles(oversized, "prefix", block_rows, scratch), "prefix"
    )
    return connected_components(components.union(search_tiles(tiles)), scratch)


def _find_verified_edges(
    members: DataFrame,
    threshold: float,
    words: int,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges from ``doc_id`` to a connected ``least_id``, with partial ``links`` counts to sum per document."""
    cores = _find_core_cliques(members, threshold, words, block_rows, scratch)
    flagged = members.drop("text").join(
        cores.selectExpr("doc_id", "true AS is_core"), "doc_id", "left"
    )
    tile_plan = plan_tiles(
        flagged.fillna({"is_core": False}), "root", block_rows, scratch
    )
    tiles = replicate_to_tiles(
        members.select("doc_id", "text").join(tile_plan.hint("shuffle_hash"), "doc_id"),
        "root",
    )
    verify = partial(_verify_tiles, threshold=threshold, words=words)
    tile_edges = map_groups(
        tiles, "tile", verify, "doc_id long, least_id long, links long"
    )
    core_totals = cores.groupBy("root").agg(
        F.min("doc_id").alias("least_id"), F.sum("copies").alias("all_copies")
    )
    core_edges = cores.join(scratch.stage(core_totals, "totals"), "root")
    return scratch.stage(
        tile_edges.union(
            core_edges.selectExpr("doc_id", "least_id", "all_copies - copies")
        ),
        "verified",
    )


def _find_core_cliques(
    members: DataFrame,
    threshold: float,
    words: int,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the members of each large component that are close enough to its centroid to guarantee a clique.

    If two sets together miss ``m`` of a centroid's ``c`` shingles and have ``e`` extra ones, their intersection
    has at least ``c - m`` shingles and their union at most ``c + e``. The bound holds for any centroid; here it
    is the set of shingles found in a majority of one block's documents.
    """

    def compute_centroids(rows: pa.RecordBatch) -> Iterator[Sequence]:
        for block in iter_groups(rows, "root"):
            shingle_sets = [
                hash_shingles(text, words) for text in block["text"].to_pylist()
            ]
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            yield block["root"][:1], [shingles[2 * counts > len(block)].tobytes()]

    def filter_near_centroid(
        root: int, doc_id: int, copies: int, text: str, centroid: bytes
    ) -> Iterator[tuple]:
        shingles = hash_shingles(text, words)
        centroid = np.frombuffer(centroid, np.uint64)
        num_common = len(np.intersect1d(shingles, centroid, assume_unique=True))
        num_missing = len(centroid) - num_common
        num_extra = len(shingles) - num_common
        if (len(centroid) - 2 * num_missing) / (
            len(centroid) + 2 * num_extra
        ) >= threshold:
            yield root, doc_id, copies

    large_components = (
        members.groupBy("root")
        .agg(block_count(block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    oversized = members.join(scratch.stage(large_components, "large"), "root")
    sample = oversized.filter("pmod(hash(doc_id), blocks) = 0")
    centroids = scratch.stage(
        map_groups(sample, "root", compute_centroids, "root long, centre binary"),
        "centres",
    )
    with_centroids = members.join(centroids, "root").select(
        "root", "doc_id", "copies", "text", "centre"
    )
    return scratch.stage(
        map_rows(
            with_centroids, filter_near_centroid, "root long, doc_id long, copies long"
        ),
        "cores",
    )


def _verify_tiles(
    rows: pa.RecordBatch, threshold: float, words: int
) -> Iterator[Sequence]:
    """Compute each document's minimum connected id and link count per tile, using exact Jaccard similarity."""
    results = []
    for tile in iter_groups(rows, "tile"):
        doc_ids, copies, block, other_block = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "block", "other")
        )
        shingle_sets = [hash_shingles(text, words) for text in tile["text"].to_pylist()]
        sizes = np.array(list(map(len, shingle_sets)))
        left = np.flatnonzero(block <= other_block)
        right = np.flatnonzero(block >= other_block)
        overlap = _intersection_sizes(shingle_sets, left, right)
        adjacency = (
            overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
        ) & (left[:, None] != right)
        link_counts = np.zeros(len(tile), np.int64)
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        row, column = np.nonzero(adjacency)
        roots = merge_roots(np.arange(len(tile)), left[row], right[column])
        results.append((doc_ids, _min_id_per_component(doc_ids, roots), link_counts))
    yield list(map(np.concatenate, zip(*results)))


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the ``left`` and ``right`` sets by multiplying 0/1 matrices."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    counts = np.diff(run_bounds(elements[order]))
    set_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order][
        np.repeat(counts > 1, counts)
    ]
    shared_counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)
    overlap = np.zeros((len(left), len(right)))
    chunk_size = _MAX_MATRIX_CELLS // len(sets)
    for start in range(0, len(shared_counts), chunk_size):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_size)))
        matrix = np.zeros(
            (len(sets), min(chunk_size, len(shared_counts) - start)), np.float32
        )
        matrix[set_indices[chunk], columns[chunk] - start] = 1
        overlap += matrix[left] @ matrix[right].T
    return overlap


def _min_id_per_component(doc_ids: np.ndarray, roots: np.ndarray) -> np.ndarray:
    min_ids = doc_ids.copy()
    np.minimum.at(min_ids, roots, doc_ids)
    return min_ids[roots]
