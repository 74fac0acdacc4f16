"""End-to-end tests for each CLI job, using synthetic documents, pages and vectors."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from ledgersieve.llm.cli import main
from ledgersieve.llm.sharding import assign_shards, write_shards
from ledgersieve.llm.token_store import read_token_store
from ledgersieve.llm.tokenizing import resolve_tokenizer_path
from tests.building import settings
from tests.comparing import assert_same_rows
from tests.llm.building import create_documents_df, generate_text

LATIN = generate_text(random.Random(1), 60)
CYRILLIC = generate_text(random.Random(2), 60, "абвгдеж")
TEXTS = {1: LATIN, 2: LATIN, 3: CYRILLIC, 4: None}
DOCUMENTS = {
    "doc_id": list(TEXTS),
    "text": list(TEXTS.values()),
    "lang": ["west", None, "east", None],
}


@pytest.fixture
def table(tmp_path):
    def write_parquet(name: str, columns: dict) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("label-languages", "lang_pred", {1: "west", 2: "west", 3: "east", 4: "und"}),
        ("drop-near-duplicates", "text", {1: LATIN, 3: CYRILLIC, 4: None}),
        ("cut-bytes", "text", {1: LATIN, 3: CYRILLIC, 4: None}),
        ("cut-passages", "kept", {1: LATIN, 2: "", 3: CYRILLIC, 4: ""}),
    ],
)
def test_document_only_jobs_write_expected_output(
    spark, table, out, job, column, expected
):
    main([job, table("documents", DOCUMENTS), out])
    assert dict(spark.read.parquet(out).select("doc_id", column).collect()) == expected


def test_decontaminate_drops_documents_containing_benchmark_items(spark, table, out):
    benchmark_path = table("benchmark", {"item_id": [1], "text": [LATIN]})
    main(
        [
            "decontaminate",
            table("documents", DOCUMENTS),
            out,
            "--benchmark",
            benchmark_path,
        ]
    )
    assert_same_rows(spark.read.parquet(out), [(3, CYRILLIC, "east"), (4, None, None)])


def test_filter_urls_accepts_host_and_path_rules(spark, table, out):
    urls = ["http://a.test/ads/1", "http://a.test/news/1"]
    pages_path = table("pages", {"page_id": [1, 2], "url": urls, "bad": [False, True]})
    main(["filter-urls", pages_path, out, "--allow", "test", "--block", "A.test/ads/"])
    expected = [(1, "a.test/ads/", "block"), (2, "test/", "allow")]
    assert_same_rows(
        spark.read.parquet(out).select("page_id", "rule", "verdict"), expected
    )


def test_find_neighbours_accepts_separate_query_table(spark, table, out):
    embeddings_path = table(
        "embeddings", {"vec_id": [1, 2], "embedding": [[1.0, 0.0], [0.0, 1.0]]}
    )
    queries_path = table("queries", {"vec_id": [9], "embedding": [[3.0, 4.0]]})
    main(
        ["find-neighbours", embeddings_path, out, "--queries", queries_path, "--k", "1"]
    )
    assert_same_rows(spark.read.parquet(out), [(9, 1, 2, 0.8)])


@pytest.mark.parametrize("job", ["pack", "store-tokens"])
def test_writes_all_tokens(spark, table, out, job):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    main(
        [
            job,
            table("documents", DOCUMENTS),
            out,
            "--tokenizer",
            tokenizer_path,
            "--end-id",
            "2",
        ]
    )
    output_df = (
        spark.read.parquet(out) if job == "pack" else read_token_store(spark, out)
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in output_df.collect()), "<u4")
    texts = [text or "" for text in TEXTS.values()]
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert sorted(token_ids) == sorted(
        token for encoding in encodings for token in [*encoding.ids, 2]
    )


def test_shard_files_are_sorted_by_slot(spark, table, out):
    ids = [*range(60), 7, None]
    texts = [None if not doc_id else "x" * (doc_id % 20) for doc_id in ids]
    input_path = table(
        "documents", {"doc_id": ids, "text": texts, "shard": ids, "size": ids}
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        main(["shard", input_path, out, "--shards", "2"])
    assignments = assign_shards(spark.read.parquet(input_path), shards=2).collect()
    expected = [
        (row.doc_id, texts[row.doc_id], row.doc_id, row.slot, row.shard)
        for row in assignments
    ]
    assert_same_rows(spark.read.parquet(out), expected)
    for shard in range(2):
        files = sorted(Path(out).glob(f"shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))


def test_empty_input_writes_no_shards(spark, out):
    write_shards(create_documents_df(spark, {}), out, capacity=10)
    assert [path.name for path in Path(out).glob("[!.]*")] == ["_SUCCESS"]


def test_existing_output_is_not_overwritten(spark, table):
    input_path = table("documents", DOCUMENTS)
    with pytest.raises(FileExistsError):
        main(["cut-bytes", input_path, input_path])
    assert pq.read_table(input_path).to_pydict() == DOCUMENTS
