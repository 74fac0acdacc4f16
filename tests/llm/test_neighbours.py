"""Tests that tree search matches brute force when probing all leaves and meets its calibrated recall with fewer."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ledgersieve.llm import queries
from ledgersieve.llm.neighbours import VectorIndex
from ledgersieve.sources.storage import create_local_df
from tests.comparing import assert_same_rows

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [1.0] * 7 + [math.nan],
    [1.0] * 7 + [-math.inf],
    [1.0] * 3,
]


def create_embeddings_df(spark, rows) -> DataFrame:
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    def cosine_similarity(left: int, right: int) -> float:
        return (
            math.sumprod(vectors[left], vectors[right])
            / math.hypot(*vectors[left])
            / math.hypot(*vectors[right])
        )

    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(query_id, vec_id), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def compute_recall(result_df: DataFrame, ground_truth: list[tuple]) -> float:
    pairs = set(map(tuple, result_df.select("query_id", "vec_id").collect()))
    return sum(
        (query_id, vec_id) in pairs for query_id, _, vec_id, _ in ground_truth
    ) / len(ground_truth)


@pytest.mark.parametrize("block_bytes", [8 << 20, 1000])
def test_exhaustive_search_is_exact_with_ties_and_invalid_rows(spark, block_bytes):
    points = np.random.default_rng(16).normal(size=(300, 8))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    invalid_rows = [
        *[(1000 + 10 * n, embedding) for n, embedding in enumerate(INVALID_EMBEDDINGS)],
        (None, vectors[1]),
        (1, vectors[1]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*vectors.items(), *invalid_rows]
    ).selectExpr("*", "1 AS vector", "1 AS leaf")
    index = VectorIndex.build(embeddings_df, sample_size=100, branching=3, leaf_size=5)
    result_df = index.search(
        embeddings_df.filter("vec_id % 10 = 0"), 5, index.tree.leaves, block_bytes
    )
    assert_same_rows(result_df, find_nearest_neighbours(vectors, range(0, 300, 10), 5))


def test_pruning_duplicate_candidates_preserves_search_results(spark, both_plans):
    vectors = {
        n: [1.0, 2.0] if n % 3 else [math.cos(n**2), math.sin(n**2)] for n in range(90)
    }
    embeddings_df = create_embeddings_df(spark, vectors.items()).repartition(4)
    index = VectorIndex.build(embeddings_df)
    assert index.rows.count() == 90
    assert_same_rows(
        index.contenders(k=2).select("vec_id"),
        [(n,) for n in (1, 2, 4, *range(0, 90, 3))],
    )
    assert_same_rows(
        index.search(embeddings_df, 2, index.tree.leaves),
        find_nearest_neighbours(vectors, vectors, 2),
    )


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    rng = np.random.default_rng(17)
    points = (
        rng.normal(size=(40, 16))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 16)) / 4
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index = VectorIndex.build(embeddings_df, sample_size=1500)
    num_probes, recall = index.calibrate(embeddings_df.filter("vec_id % 20 != 0"), 5)
    assert recall >= 0.95 and num_probes < index.tree.leaves / 10
    result_df = index.search(embeddings_df.filter("vec_id % 20 = 0"), 5, num_probes)
    assert (
        compute_recall(
            result_df, find_nearest_neighbours(vectors, range(0, 3000, 20), 5)
        )
        >= 0.9
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {n: [math.cos(n**2), math.sin(n**2)] for n in range(count)}
    embeddings_df = create_embeddings_df(
        spark, [(n, [1e200 * x for x in vector]) for n, vector in vectors.items()]
    )
    index = VectorIndex.build(embeddings_df, leaf_size=1)
    assert index.calibrate(embeddings_df, 5).recall == 1
    assert_same_rows(
        index.search(embeddings_df, 5, visits=1),
        find_nearest_neighbours(vectors, vectors, 5),
    )


def test_query_reaches_target_recall_on_sample_vectors(spark, small_dir):
    table = pq.read_table(f"{small_dir}/embeddings.parquet")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    ground_truth = find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert (
        compute_recall(queries.nearest_neighbours(spark, small_dir), ground_truth)
        >= 0.9
    )
