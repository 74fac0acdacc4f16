"""Tests for benchmark contamination detection, using synthetic questions."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgersieve.llm import decontamination, queries
from ledgersieve.llm.decontamination import (
    find_contamination,
    normalize_tokens,
    tokenize_text,
)
from ledgersieve.sources.storage import ScratchSpace, create_local_df
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    load_texts,
)

QUESTION_TEMPLATE = "{} walks {} {} to the mill with {}. Then {} walks another {} {} alone. How far did {} walk in total?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", 12, "km", "Tom", "Mira", 12, "km", "Mira"
)
SHORT_QUESTION = "Name the largest moon known."
NUMERIC_QUESTION = "Sort 4 9 1 7 3 8 2 6 5 0 11 15 13 12"
BOILERPLATE_PHRASE = "which of the following statements is true about all the"


def create_benchmark_df(spark, *items: tuple) -> DataFrame:
    return create_local_df(spark, items, "item_id long, text string")


def test_normalizes_numbers_names_and_units_to_typed_placeholders(spark):
    normalized_col = normalize_tokens(
        tokenize_text(lit("If Zoë buys two 1,250.5 kg bags for $3, is THAT cheap?"))
    )
    assert " ".join(spark.range(1).select(normalized_col).first()[0]) == (
        "if <name> buys <number> <number> <unit> bags for <unit> <number> is that cheap"
    )


@pytest.mark.parametrize("crowd", [0, 16])
def test_flags_only_copies_and_consistent_variants(spark, both_plans, crowd):
    rng = random.Random(15)
    cases = [
        (
            f"{generate_text(rng, 30_000)} {ORIGINAL_QUESTION} {generate_text(rng, 5)}",
            [1, 4],
            False,
        ),
        (ORIGINAL_QUESTION.upper(), [1, 4], False),
        (
            ORIGINAL_QUESTION.lower().replace(" ", "\n").replace(".", " ;"),
            [1, 4],
            False,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[4:17]), [1, 4], False),
        (
            QUESTION_TEMPLATE.format(
                "Omar", 7.5, "miles", "Lena", "Omar", 7.5, "miles", "Omar"
            ),
            [1, 4],
            True,
        ),
        (
            QUESTION_TEMPLATE.format(
                "Tom", "nine", "km", "Mira", "Tom", "nine", "km", "Tom"
            ),
            [1, 4],
            True,
        ),
        (
            f"{SHORT_QUESTION} {NUMERIC_QUESTION} {ORIGINAL_QUESTION} {ORIGINAL_QUESTION}",
            [1, 2, 3, 4],
            False,
        ),
        (" ".join(ORIGINAL_QUESTION.split()[4:16]), [], False),
        (
            QUESTION_TEMPLATE.format("Omar", 5, "km", "Lena", "Ivo", 6, "miles", "Ana"),
            [],
            False,
        ),
        (
            QUESTION_TEMPLATE.format("Omar", 5, "km", "Omar", "Omar", 5, "km", "Omar"),
            [],
            False,
        ),
        ("Total " + " ".join(map(str, range(20, 40))), [], False),
        *[
            (text, [], False)
            for text in (*EDGE_CASE_TEXTS, "Yes", generate_text(rng, 500))
        ],
    ]
    items = (
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, NUMERIC_QUESTION),
        (4, ORIGINAL_QUESTION),
        (5, None),
        (6, "Yes"),
        (None, SHORT_QUESTION),
    )
    documents_df = create_documents_df(
        spark, {doc_id: text for doc_id, (text, *_) in enumerate(cases)}
    )
    result_df = find_contamination(
        documents_df, create_benchmark_df(spark, *items), crowd=crowd
    ).drop("coverage")
    assert_same_rows(
        result_df,
        [
            (doc_id, bool(ids), ids, is_variant)
            for doc_id, (_, ids, is_variant) in enumerate(cases)
        ],
    )


def generate_boilerplate_questions(count: int) -> list[tuple[int, str]]:
    rng = random.Random(16)
    return [
        (
            item_id,
            f"{BOILERPLATE_PHRASE} {'q' * (item_id + 1)} {generate_text(rng, 11, 'bdfjx')}",
        )
        for item_id in range(count)
    ]


def test_boilerplate_counts_towards_match_but_is_insufficient_alone(spark):
    items = generate_boilerplate_questions(40)
    texts = {
        1: items[7][1],
        2: " ".join(items[8][1].split()[:13]),
        3: " ".join(items[9][1].split()[:12]),
        4: " ".join(BOILERPLATE_PHRASE.split()[:8]),
        5: " ".join(BOILERPLATE_PHRASE.split()[:7]),
    }
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, *items, (99, BOILERPLATE_PHRASE)),
    )
    assert_same_rows(
        result_df.select("doc_id", "item_ids"),
        [(1, [7, 99]), (2, [8, 99]), (3, [99]), (4, [99]), (5, [])],
    )


def test_boilerplate_does_not_cause_join_explosion(spark):
    rng = random.Random(17)
    items = generate_boilerplate_questions(200)
    documents_df = create_documents_df(
        spark,
        {
            doc_id: f"{generate_text(rng, 5)} {BOILERPLATE_PHRASE}"
            for doc_id in range(300)
        }
        | {300: items[7][1]},
    )
    with ScratchSpace(spark, "test") as scratch:
        distinct_items_df = decontamination.deduplicate_items(
            create_benchmark_df(spark, *items)
        )
        index_df = scratch.stage(
            decontamination.build_window_index(distinct_items_df, window=8), "index"
        )
        boilerplate = decontamination.find_boilerplate_windows(
            index_df, least_tokens=13, least_share=0.8, crowd=16
        )
        pairs_df = decontamination.join_windows(
            decontamination.find_candidate_windows(documents_df, index_df),
            index_df,
            boilerplate,
            scratch,
        )
        assert_same_rows(
            pairs_df.select("doc_id", "item", "at", "item_at"),
            [(300, 7, pos, pos) for pos in range(15)],
        )


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        create_documents_df(spark, {1: ORIGINAL_QUESTION}), create_benchmark_df(spark)
    )
    assert_same_rows(result_df, [(1, False, [], 0.0, False)])


def test_query_matches_substring_search_on_sample_documents(spark, small_dir):
    items = pq.read_table(f"{small_dir}/benchmark.parquet").to_pylist()
    expected = [
        (doc_id, [item["item_id"] for item in items if item["text"] in text])
        for doc_id, text in load_texts(small_dir).items()
    ]
    result_df = queries.benchmark_leaks(spark, small_dir)
    assert any(ids for _, ids in expected)
    assert_same_rows(result_df.select("doc_id", "item_ids"), expected)
