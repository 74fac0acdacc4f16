"""Tests that the similarity join's clusters and edge counts match an all-pairs comparison."""

import random

import numpy as np
import pytest

from ledgersieve.llm import queries
from ledgersieve.llm.components import connected_components
from ledgersieve.llm.jaccard_join import cluster_by_jaccard
from ledgersieve.llm.lsh_forest import LshForest
from ledgersieve.llm.tiles import replicate_to_tiles, plan_tiles
from ledgersieve.sources.storage import ScratchSpace, create_local_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    load_texts,
    generate_words,
)


def generate_clustered_texts() -> dict[int, str | None]:
    """Generate a large, loosely connected cluster, duplicates, a chain of edits, shared boilerplate and edge cases."""
    rng = random.Random(5)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *[base] * 60,
        base.upper(),
        base.replace(" ", "\n  "),
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(70)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ]
    return assign_random_ids(rng, texts)


@pytest.mark.parametrize("block_rows", [1024, 6, 1])
def test_clusters_and_edge_counts_are_independent_of_block_size(spark, block_rows):
    texts = generate_clustered_texts()
    result_df = cluster_by_jaccard(
        create_documents_df(spark, texts), block_rows=block_rows
    )
    assert_same_rows(result_df, brute_force.jaccard_classes(texts))


def test_core_rows_are_replicated_only_to_pair_with_non_core_rows(spark):
    members_df = spark.range(2003).selectExpr(
        "id AS doc_id", "least(id div 1000, 1) AS root", "id < 2000 AS is_core"
    )
    with ScratchSpace(spark, "test") as scratch:
        tiles_df = replicate_to_tiles(
            plan_tiles(members_df.selectExpr("*", "1 AS size"), "root", 100, scratch),
            "root",
        )
        assert_same_rows(
            tiles_df.groupBy("root", "is_core").count(),
            [(1, True, 1000), (1, False, 3 * 11)],
        )


def test_matches_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(6), {}
    for pair_id in range(200):
        words = generate_words(rng, 104)
        texts |= {
            2 * pair_id: " ".join(words),
            2 * pair_id + 1: " ".join(words[: 84 - pair_id % 2]),
        }
    duplicates_df = (
        cluster_by_jaccard(create_documents_df(spark, texts))
        .filter("is_duplicate")
        .select("doc_id", "class_id")
    )
    assert_same_rows(
        duplicates_df,
        [(original_id + 1, original_id) for original_id in range(0, 400, 4)],
    )


def test_query_matches_brute_force_on_sample_documents(spark, tiny_dir):
    expected = brute_force.jaccard_classes(load_texts(tiny_dir))
    assert_same_rows(queries.near_duplicate_classes(spark, tiny_dir), expected)


def test_prefix_length_decreases_as_target_recall_increases():
    assert [
        LshForest(recall=recall).shortest_prefix
        for recall in (0.9, 0.999, 0.9999, 0.999999)
    ] == [8, 7, 6, 4]
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=2).sign(np.arange(3, dtype=np.uint64))


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(7).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(500, leaf) for leaf in range(400, 450)],
        (900, 900),
    ]
    with ScratchSpace(spark, "test") as scratch:
        result_df = connected_components(
            create_local_df(spark, edges, "one long, other long"), scratch
        )
        assert_same_rows(
            result_df,
            [
                *[(node, 0) for node in path],
                *[(node, 400) for node in (*range(400, 450), 500)],
            ],
        )
