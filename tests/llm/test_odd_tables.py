"""Tests that every document query and pipeline stage handles empty tables and edge-case rows."""

import random
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgersieve.llm import queries
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import stage
from tests.comparing import assert_same_table
from tests.llm.building import EDGE_CASE_TEXTS, apply_random_edits, generate_text

QUERIES = [
    queries.stored_tokens,
    queries.repeated_bytes,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.repeated_words,
    queries.near_duplicate_classes,
    queries.document_shards,
    queries.packed_sequences,
    corpus_pipeline.run,
]
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "n_chars": pa.int64(),
    }
)
CONFLICTING_COLUMN_NAMES = "count row preference key start size digest score kept tokens shard length offset rank a.b".split()

RNG = random.Random(18)
ORIGINAL = generate_text(RNG, 200)
PASSAGE = generate_text(RNG, 60)
ITEM = generate_text(RNG, 15)
TEXTS = {
    **dict(enumerate(EDGE_CASE_TEXTS)),
    10: ORIGINAL,
    11: ORIGINAL,
    12: apply_random_edits(RNG, ORIGINAL, 2),
    13: f"{generate_text(RNG, 100)}.{PASSAGE}.",
    14: f"before:{PASSAGE}:after {generate_text(RNG, 100)}",
    15: PASSAGE[:150],
    16: f"{generate_text(RNG, 50)} {ITEM}",
    17: generate_text(RNG, 20_000),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    rows = [
        (doc_id, text, "xx" if doc_id % 4 else None, len(text) if text else None)
        for doc_id, text in TEXTS.items()
    ]
    datasets = {
        "plain": rows,
        "empty": [],
        "odd": [*rows, *rows, (None, "no id", "yy", 5), (17, "", "xx", 0)],
    }
    data_dirs = {}
    for name, dataset_rows in datasets.items():
        table = pa.Table.from_pylist(
            [dict(zip(SCHEMA.names, row, strict=True)) for row in dataset_rows], SCHEMA
        )
        for column in CONFLICTING_COLUMN_NAMES if name == "odd" else ():
            table = table.append_column(column, pa.array(["extra"] * len(table)))
        data_dirs[name] = str(tmp_path_factory.mktemp(name))
        pq.write_table(table, f"{data_dirs[name]}/documents.parquet")
        pq.write_table(
            pa.table({"item_id": [1], "text": [ITEM]}),
            f"{data_dirs[name]}/benchmark.parquet",
        )
    return data_dirs


@pytest.fixture(scope="module")
def results(spark, folders) -> dict[tuple, Future]:
    """Run every query on every dataset concurrently, since queries this small spend most of their time waiting."""

    def run_query(query, name: str) -> pa.Table:
        return query(spark, folders[name]).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            (query, name): pool.submit(run_query, query, name)
            for query in reversed(QUERIES)
            for name in folders
        }


@pytest.mark.parametrize("query", QUERIES)
def test_duplicate_rows_null_ids_and_conflicting_columns_do_not_affect_results(
    results, query
):
    assert_same_table(results[query, "odd"].result(), results[query, "plain"].result())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(results, query):
    assert_same_table(
        results[query, "empty"].result(), results[query, "plain"].result()[:0]
    )


@pytest.mark.parametrize("query", QUERIES[:-1])
def test_result_includes_null_empty_and_long_texts(results, query):
    assert set(results[query, "plain"].result()["doc_id"].to_pylist()) == set(TEXTS)


def test_each_stage_processes_previous_stage_output(spark, folders):
    documents_df = load(spark, folders["odd"], "documents")
    input_dtypes = documents_df.dtypes
    rows_by_stage = {}
    for name, stage_fn in corpus_pipeline.CLEANING_STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = stage(stage_fn(spark, documents_df, folders["odd"]))
        rows_by_stage[name] = {row.doc_id: row for row in documents_df.collect()}
    assert {name: sorted(rows) for name, rows in rows_by_stage.items()} == {
        "language_id": [3, 5, 6, 7, 10, 11, 12, 13, 14, 15, 16, 17],
        "jaccard_join": [3, 5, 6, 7, 10, 13, 14, 15, 16, 17],
        "suffix_array_dedup": [3, 5, 6, 7, 10, 13, 14, 16, 17],
        "decontamination": [3, 5, 6, 7, 10, 13, 14, 17],
        "best_fit_packing": [3, 5, 6, 7, 10, 13, 14, 17],
    }
    for doc_id, row in rows_by_stage["decontamination"].items():
        assert row.text == (
            TEXTS[doc_id].replace(PASSAGE, "") if doc_id == 14 else TEXTS[doc_id]
        )
        assert row.n_chars == len(row.text) and row["kept"] == "extra"
