"""Tests for sharding and sequence packing: plans match item-by-item packing and assign each row exactly once."""

import bisect
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersieve.llm import queries
from ledgersieve.llm.balanced_tree import AVLTree
from ledgersieve.llm.bins import Bins, best_fit_decreasing, bin_count
from ledgersieve.llm.configurations import linear_grouping_plan, round_up_in_groups
from ledgersieve.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from ledgersieve.llm.sharding import assign_shards
from ledgersieve.llm.tokenizing import resolve_tokenizer_path
from ledgersieve.sources.storage import create_local_df
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_text,
    load_texts,
)


def count_items_by_size(plan: list[Bins]) -> Counter:
    return Counter(
        layer.size
        for bins in plan
        for layer in bins.layers()
        for _ in range(bins.count * layer.copies)
    )


def test_avl_tree_stays_balanced_and_matches_sorted_list():
    rng, tree, keys = random.Random(9), AVLTree(), []
    for i in range(3000):
        tree.add(i // 3, i // 3)
        keys.append(i // 3)
        if i % 3 == 0:
            position = bisect.bisect_left(
                keys, lower_bound := rng.randrange(i // 2 + 1)
            )
            assert tree.pop_at_least(lower_bound) == (
                keys.pop(position) if position < len(keys) else None
            )
    assert list(tree) == keys and tree.height <= 1.45 * math.log2(len(keys) + 2)


@given(st.lists(st.integers(1, 24), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in loads if load + size <= 20]:
            loads[loads.index(max(feasible_loads))] += size
        else:
            loads.append(size)
    plan = best_fit_decreasing(Counter(sizes), 20)
    assert sorted(bins.load for bins in plan for _ in range(bins.count)) == sorted(
        loads
    )
    assert count_items_by_size(plan) == Counter(sizes)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 64), st.integers(1, 40)), st.sampled_from([1, 4, 50])
)
def test_linear_grouping_packs_all_items_within_capacity(histogram, num_groups):
    plan = linear_grouping_plan(histogram, 64, num_groups, 1 / 8)
    assert count_items_by_size(plan) == histogram and all(
        0 < bins.load <= 64 for bins in plan
    )


def test_equal_cardinality_groups_round_up_to_largest_item():
    assert round_up_in_groups({9: 1, 8: 3, 5: 1, 4: 1, 3: 2}, 3) == {9: 3, 8: 3, 3: 2}


def test_linear_grouping_is_optimal_on_best_fit_worst_case():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert bin_count(best_fit_decreasing(histogram, 1000)) == 1100
    assert bin_count(linear_grouping_plan(histogram, 1000, 100, 1 / 8)) == 900


def test_sharding_colocates_duplicates_and_balances_remaining_rows(spark, both_plans):
    rng = random.Random(10)
    hot_text = generate_text(rng, 40)
    texts = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *[hot_text] * 200,
            *[generate_text(rng, rng.randint(1, 80)) for _ in range(200)] * 2,
        ],
    )
    result = assign_shards(create_documents_df(spark, texts), shards=5).toPandas()
    text_bytes = result.doc_id.map(lambda doc_id: (texts[doc_id] or "").encode())
    assert (
        sorted(result.doc_id) == sorted(texts)
        and (result.groupby(text_bytes).shard.nunique() == 1).all()
    )
    assert (result["size"] == text_bytes.map(len) + 1).all() and (
        result.text_crc32 == text_bytes.map(zlib.crc32)
    ).all()
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )
    *other_sizes, max_size = sorted(result.groupby("shard")["size"].sum())
    assert (
        max_size == 200 * (len(hot_text.encode()) + 1)
        and len(other_sizes) == 4
        and other_sizes[-1] < 1.01 * other_sizes[0]
    )


def test_fixed_capacity_minimizes_shard_count(spark):
    documents_df = create_documents_df(
        spark, {size: "x" * (size - 1) for size in (70, 60, 50, 40, 30, 26, 24)}
    )
    shard_sizes_df = (
        assign_shards(documents_df, capacity=100).groupBy("shard").sum("size")
    )
    assert_same_rows(shard_sizes_df, [(0, 100), (1, 100), (2, 100)])
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents_df, capacity=100, shards=2)


def test_sample_documents_split_into_sixteen_balanced_shards(spark, small_dir):
    shard_sizes = dict(
        queries.document_shards(spark, small_dir).groupBy("shard").sum("size").collect()
    )
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())


def test_documents_round_trip_through_chunking_and_packing(spark, both_plans):
    rng = random.Random(11)
    boundary_texts = [" a" * 63, " a" * 64, " a" * 127]
    texts = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *boundary_texts,
            generate_text(rng, 3000),
            *[generate_text(rng, n % 20) for n in range(150)],
        ],
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(
            create_documents_df(spark, texts),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            64,
            2,
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert restored == brute_force.tokenize_texts(texts, "byte_bpe_50k.json")
    assert max(map(len, sequences.values())) == 64


def test_rejects_chunk_longer_than_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_chunks(
            create_local_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"),
            8,
        )


def test_sample_documents_are_packed_densely(spark, small_dir):
    token_ids = brute_force.tokenize_texts(load_texts(small_dir), "byte_bpe_50k.json")
    sequence_lengths = Counter()
    for row in queries.packed_sequences(spark, small_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total() == sum(map(len, token_ids.values()))
        and max(sequence_lengths.values()) == 1024
    )
    assert len(sequence_lengths) < 1.01 * sequence_lengths.total() / 1024
