"""Approximate nearest neighbour search by cosine similarity, using a k-means tree with distributed leaves."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ledgersieve.llm.documents import deduplicate_by_key
from ledgersieve.llm.kmeans_tree import KMeansTree
from ledgersieve.llm.tasks import (
    Batches,
    iter_groups,
    map_batches,
    map_groups,
    lengths_to_offsets,
    ragged_indices,
    run_bounds,
    split_batches,
)
from ledgersieve.operators.skew import join_lookup
from ledgersieve.sources.storage import create_local_df, stage
from ledgersieve.validation import require_columns, require_fraction

_PAIR_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_PROBE_SCHEMA = "vec_id long, vector array<double>, cell long, leaves array<int>"
_VECTOR_BYTES = 1 << 20
_QUERY_BATCH_SIZE = 256
_GROWTH_FACTOR = 1.1
_TOLERANCE = 1e-12


class RecallCalibration(NamedTuple):
    """The number of leaves to probe per query and the resulting recall against brute-force search."""

    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An index of valid vectors, each with its assigned leaf and a 128-bit digest that identifies duplicates.

    Input tables need ``vec_id`` and ``embedding`` columns; others are ignored. Vectors are dropped if they are
    null or zero, contain a null or non-finite component, or do not have the most common dimension. Rows with a
    null id are dropped, and the rest are deduplicated by id. An index of an empty table returns no results.
    """

    tree: KMeansTree
    rows: DataFrame
    dimensions: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_size: int = 20_000,
        branching: int = 32,
        leaf_size: int = 24,
    ) -> "VectorIndex":
        """Fit the tree on at most ``sample_size`` vectors, with ``leaf_size`` per leaf, then index all rows."""
        vectors = _select_valid_vectors(embeddings)
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dimensions, row_count = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dimensions)
        tree = KMeansTree.fit(
            _l2_normalize(
                _sample_vectors(vectors, row_count, sample_size)["vector"], dimensions
            ),
            branching,
            leaf_size,
        )
        broadcast_tree = embeddings.sparkSession.sparkContext.broadcast(tree)

        def assign_leaves(batches: Batches) -> Iterator[Sequence]:
            for batch in split_batches(batches, 16 * _VECTOR_BYTES):
                yield *batch.columns, broadcast_tree.value.leaves_of(
                    _l2_normalize(batch["vector"], dimensions)
                )

        indexed = map_batches(
            vectors, assign_leaves, "vec_id long, vector array<double>, leaf int"
        )
        digest = array(*[xxhash64(lit(seed), "vector") for seed in (0, 1)])
        return cls(tree, stage(indexed.withColumn("digest", digest)), dimensions)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.95,
        sample_size: int = 256,
    ) -> RecallCalibration:
        """Increase the number of probed leaves until a query sample reaches ``target_recall``.

        The sample has at most ``sample_size`` queries. The ground truth comes from one full scan of the index.
        """
        require_fraction(target_recall, "recall")
        queries = self._comparable(queries)
        sample = _sample_vectors(queries, queries.count(), sample_size)
        query_ids = sample["vec_id"].to_numpy()
        query_vectors = _l2_normalize(sample["vector"], self.dimensions)

        def search_brute_force(batches: Batches) -> Iterator[Sequence]:
            for batch in split_batches(batches, 16 * _VECTOR_BYTES):
                yield _search_leaf(
                    query_ids,
                    query_vectors,
                    batch,
                    _l2_normalize(batch["vector"], query_vectors.shape[1]),
                    k,
                )

        ground_truth = (
            _top_k_per_query(
                map_batches(self.rows, search_brute_force, _PAIR_SCHEMA), k
            )
            .select("query_id", "leaf")
            .collect()
        )
        leaf_ranks = {
            query_id: np.argsort(list(self.tree.best_bins(vector)))
            for query_id, vector in zip(query_ids, query_vectors)
        }
        required_visits = np.array(
            [leaf_ranks[query_id][leaf] + 1 for query_id, leaf in ground_truth] or [1]
        )
        visits = 1
        while np.mean(required_visits <= visits) < target_recall:
            visits = min(self.tree.leaves, math.ceil(visits * _GROWTH_FACTOR))
        return RecallCalibration(visits, float(np.mean(required_visits <= visits)))

    def search(
        self, queries: DataFrame, k: int, visits: int, block_bytes: int = 8 << 20
    ) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by probing ``visits`` leaves, or more if they have too few rows.

        Rows with the query's own id are excluded. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and
        the exact cosine similarity as ``score``. Ties are broken by ``vec_id``.

        Consecutive leaves are grouped into cells of about ``block_bytes``, and a query is sent once to each cell
        it probes. Cells whose rows or queries exceed that size are split into row blocks and query blocks.
        Cells that no query probes are not shuffled.
        """
        spark = queries.sparkSession
        rows_per_block = max(1, block_bytes // (8 * self.dimensions))
        candidates = self.contenders(k)
        leaf_sizes = np.zeros(self.tree.leaves, np.int64)
        for leaf, size in candidates.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        leaf_to_cell = lengths_to_offsets(leaf_sizes)[:-1] // rows_per_block
        broadcast_routing = spark.sparkContext.broadcast(
            (self.tree, leaf_sizes, leaf_to_cell)
        )
        route_queries = partial(
            _route_queries,
            shared=broadcast_routing,
            dimensions=self.dimensions,
            visits=visits,
            least_rows=k + 1,
        )
        probes = stage(
            map_batches(self._comparable(queries), route_queries, _PROBE_SCHEMA)
        )

        queries_per_cell = dict(probes.groupBy("cell").count().collect())
        rows_per_cell = np.bincount(leaf_to_cell, leaf_sizes)
        cells = [
            (
                leaf,
                cell,
                max(1, int(rows_per_cell[cell]) // rows_per_block),
                math.ceil(queries_per_cell[cell] / rows_per_block),
            )
            for leaf, cell in enumerate(leaf_to_cell.tolist())
            if cell in queries_per_cell
        ]
        cells = create_local_df(
            spark, cells, "leaf int, cell long, row_blocks long, query_blocks long"
        )
        probes = probes.join(
            broadcast(cells.drop("leaf").distinct()), "cell"
        ).withColumns(
            {
                "row_block": explode(sequence(lit(0), col("row_blocks") - 1)),
                "query_block": pmod(xxhash64("vec_id"), "query_blocks"),
            }
        )
        rows = candidates.join(broadcast(cells), "leaf").withColumns(
            {
                "row_block": pmod(xxhash64("vec_id"), "row_blocks"),
                "query_block": explode(sequence(lit(0), col("query_blocks") - 1)),
            }
        )
        tiles = rows.unionByName(probes, allowMissingColumns=True).select(
            xxhash64("cell", "row_block", "query_block").alias("tile"),
            "leaf",
            "vec_id",
            "vector",
            "leaves",
        )
        search_tiles = partial(_search_tiles, dimensions=self.dimensions, k=k)
        scored_pairs = map_groups(
            tiles, "tile", search_tiles, _PAIR_SCHEMA, order=["leaf"]
        )
        return _top_k_per_query(scored_pairs, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def contenders(self, k: int) -> DataFrame:
        """Return the candidate rows that can appear in a query's top ``k``.

        Duplicate vectors have equal scores, ties go to the smaller id, and one duplicate may be the query itself.
        Only the first ``k + 1`` can therefore rank, which avoids all-pairs comparison in large duplicate groups.
        Spark applies the limit in each task before the shuffle, which carries only digests and ids.
        """
        duplicate_rank = row_number().over(
            Window.partitionBy("digest").orderBy("vec_id")
        )
        ranked = self.rows.select(
            "digest", col("vec_id").alias("last_id"), duplicate_rank.alias("turn")
        )
        with_cutoff = join_lookup(
            self.rows, ranked.filter(col("turn") == k + 1).drop("turn"), ["digest"]
        )
        return with_cutoff.filter("last_id IS NULL OR vec_id <= last_id").select(
            "vec_id", "vector", "leaf"
        )

    def _comparable(self, queries: DataFrame) -> DataFrame:
        return _select_valid_vectors(queries).filter(
            F.size("vector") == self.dimensions
        )


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    require_columns(embeddings, ["vec_id", "embedding"], "the embeddings table")
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    return deduplicate_by_key(
        vectors.filter(f"{is_finite} AND exists(vector, x -> x != 0)"),
        "vec_id",
        "vector",
    )


def _sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int
) -> pa.RecordBatch:
    """Sample the ``sample_size`` rows with the smallest id hashes, prefiltering at the scan to keep the sort small."""
    normalized_hash = xxhash64("vec_id") / 2.0**64 + 0.5
    sample = (
        vectors.filter(normalized_hash * row_count <= 1.1 * sample_size + 50)
        .orderBy(normalized_hash, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns], sample.column_names
    )


def _l2_normalize(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Scale vectors to unit length, avoiding intermediate overflow and underflow."""
    matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _route_queries(
    batches: Batches, shared: Broadcast, dimensions: int, visits: int, least_rows: int
) -> Iterator[Sequence]:
    """Emit one row per query and cell, listing the leaves to probe in that cell."""
    tree, leaf_sizes, leaf_to_cell = shared.value
    for batch in split_batches(batches, _VECTOR_BYTES):
        leaves_per_query = []
        for query_vector in _l2_normalize(batch["vector"], dimensions):
            probe_order = tree.best_bins(query_vector)
            leaves = list(islice(probe_order, visits))
            while leaf_sizes[leaves].sum() < least_rows and len(leaves) < tree.leaves:
                leaves.append(next(probe_order))
            leaves_per_query.append(np.sort(leaves).astype(np.int32))
        query_indices = ragged_indices(list(map(len, leaves_per_query)))[0]
        leaves = np.concatenate(leaves_per_query)
        bounds = run_bounds(
            query_indices * (leaf_to_cell[-1] + 1) + leaf_to_cell[leaves]
        )
        starts = bounds[:-1]
        yield *batch.take(query_indices[starts]).columns, leaf_to_cell[
            leaves[starts]
        ], pa.ListArray.from_arrays(bounds, leaves)


def _search_tiles(tiles: pa.RecordBatch, dimensions: int, k: int) -> Iterator[Sequence]:
    """Score each leaf against the queries that probe it. Within a tile, queries must precede the indexed rows."""
    for tile in iter_groups(tiles, "tile"):
        queries = tile[: tile["leaf"].null_count]
        rows = tile[tile["leaf"].null_count :]
        if not len(queries) or not len(rows):
            continue
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = _l2_normalize(queries["vector"], dimensions)
        leaves = queries["leaves"].flatten().to_numpy()
        leaf_order = np.argsort(leaves)
        leaves = leaves[leaf_order]
        query_indices = ragged_indices(queries["leaves"].value_lengths().to_numpy())[0][
            leaf_order
        ]
        results = []
        for leaf_rows in iter_groups(rows, "leaf"):
            leaf = leaf_rows["leaf"][0].as_py()
            leaf_query_indices = query_indices[
                slice(*np.searchsorted(leaves, (leaf, leaf + 1)))
            ]
            vectors = _l2_normalize(leaf_rows["vector"], dimensions)
            for batch_indices in np.array_split(
                leaf_query_indices, 1 + len(leaf_query_indices) // _QUERY_BATCH_SIZE
            ):
                results.append(
                    _search_leaf(
                        query_ids[batch_indices],
                        query_vectors[batch_indices],
                        leaf_rows,
                        vectors,
                        k,
                    )
                )
            if len(results) > _QUERY_BATCH_SIZE:
                results = [_top_k_arrays(*map(np.concatenate, zip(*results)), k)]
        yield _top_k_arrays(*map(np.concatenate, zip(*results)), k)


def _search_leaf(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    rows: pa.RecordBatch,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Select top-k candidates with a matrix product, then rescore them because its rounding varies by row position."""
    vec_ids = rows["vec_id"].to_numpy()
    approx_scores = np.where(
        query_ids[:, None] == vec_ids, -np.inf, query_vectors @ vectors.T
    )
    thresholds = np.partition(approx_scores, -min(k, len(rows)), axis=1)[
        :, -min(k, len(rows)), None
    ]
    query_indices, row_indices = np.nonzero(
        (approx_scores >= thresholds - _TOLERANCE) & (approx_scores > -np.inf)
    )
    chunks = np.array_split(
        np.arange(len(row_indices)),
        1 + len(row_indices) * vectors.shape[1] // _VECTOR_BYTES,
    )
    scores = np.concatenate(
        [
            (query_vectors[query_indices[chunk]] * vectors[row_indices[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
    )
    return _top_k_arrays(
        query_ids[query_indices],
        vec_ids[row_indices],
        scores,
        rows["leaf"].to_numpy()[row_indices],
        k,
    )


def _top_k_arrays(
    query_ids: np.ndarray,
    vec_ids: np.ndarray,
    scores: np.ndarray,
    leaves: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_indices = order[ragged_indices(np.diff(run_bounds(query_ids[order])))[1] < k]
    return (
        query_ids[top_indices],
        vec_ids[top_indices],
        scores[top_indices],
        leaves[top_indices],
    )


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= k)
