"""Piecewise tokenisation matches the library, and token ids round-trip through the entropy coder and the store."""

import random
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from ledgersieve.llm import queries
from ledgersieve.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from ledgersieve.llm.token_store import read_token_store, write_token_store
from ledgersieve.llm.tokenizing import CachingEncoder, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    assign_random_ids,
    generate_text,
    load_texts,
)

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r,.'sAéΣİ×1²日🙂\u0301\u00a0\u2003\x85\x1c\u00ad",
    "'ll",
    "word",
    "<|endoftext|>",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


@cache
def encoders(name: str) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return tokenizer, CachingEncoder(tokenizer, np.dtype("<u2"))


def generate_skewed_token_ids(count: int) -> tuple[np.ndarray, FrequencyTable]:
    ids = np.random.default_rng(count).zipf(1.3, count) % 5000
    return ids, FrequencyTable.from_counts(np.bincount(ids, minlength=5000))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(deadline=None, max_examples=400)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_piecewise_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = encoders(name)
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.cuts_texts
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_encoder_falls_back_to_full_text_for_cross_word_merges():
    tokenizer = Tokenizer(
        models.BPE({"q": 0, " ": 1, "q ": 2, "q q": 3}, [("q", " "), ("q ", "q")])
    )
    assert CachingEncoder(tokenizer, np.dtype("<u2")).encode(pa.array(["qq qq"]))[
        0
    ].tolist() == [0, 3, 0]


@pytest.mark.parametrize("count", [0, 1, 7, 1025, 70_001])
@pytest.mark.parametrize("segment_steps", [3, 1024])
def test_block_decodes_in_full_and_from_any_checkpoint(count, segment_steps):
    ids, table = generate_skewed_token_ids(count)
    block = encode_block(ids, table, segment_steps)
    assert np.array_equal(decode_block(block, table), ids)
    assert np.array_equal(
        decode_block(block, table, count // 2, count // 2 + 9),
        ids[count // 2 : count // 2 + 9],
    )


def test_block_size_is_close_to_entropy_bound():
    ids, table = generate_skewed_token_ids(1 << 20)
    entropy = -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    assert 8 * len(encode_block(ids, table)) < 1.02 * entropy
    zeros = np.zeros(5000, int)
    zeros_table = FrequencyTable.from_counts(np.array([5000, 0]))
    assert (
        np.array_equal(
            decode_block(block := encode_block(zeros, zeros_table), zeros_table), zeros
        )
        and len(block) < 100
    )


def test_detects_corrupt_blocks_and_mismatched_frequency_table():
    ids, table = generate_skewed_token_ids(500)
    block = encode_block(ids, table)
    # The blocks below are corrupted on purpose.
    for corrupt_block in (
        b"",
        block[:-1],
        block[:50] + bytes([block[50] ^ 1]) + block[51:],
    ):
        with pytest.raises(CorruptBlockError, match="checksum"):
            decode_block(corrupt_block, table)
    with pytest.raises(CorruptBlockError, match="frequency table"):
        decode_block(block, generate_skewed_token_ids(600)[1])
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.flatnonzero(table.frequencies == 0), table)


def test_store_round_trips_token_ids_and_writes_ordered_files(spark, out):
    rng = random.Random(8)
    texts = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            generate_text(rng, 30_000),
            *[generate_text(rng, rng.randint(1, 90)) for _ in range(80)],
        ],
    )
    write_args = (
        create_documents_df(spark, texts),
        out,
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    write_token_store(*write_args, block_tokens=300)
    ids = brute_force.tokenize_texts(texts, "word_bpe_49k.json")
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc, start, len(ids[doc]), np.array(ids[doc], "<u4").tobytes())
        for doc, start in zip(ids, starts)
    ]
    assert_same_rows(read_token_store(spark, out), expected)

    blocks = [
        row
        for file in sorted(Path(out).glob("blocks/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(blocks) > 20 and [
        doc_id for block in blocks for doc_id in block["doc_ids"]
    ] == list(ids)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*write_args)


def test_stored_tokens_query_matches_brute_force(spark, tiny_dir):
    ids = brute_force.tokenize_texts(load_texts(tiny_dir), "word_bpe_49k.json")
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc, start, len(ids[doc]), zlib.crc32(np.array(ids[doc], "<u4")))
        for doc, start in zip(ids, starts)
    ]
    assert_same_rows(queries.stored_tokens(spark, tiny_dir), expected)
