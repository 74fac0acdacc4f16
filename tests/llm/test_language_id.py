"""Tests for CRF inference against brute-force enumeration and for held-out accuracy, using synthetic languages."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ledgersieve.llm import queries
from ledgersieve.llm.crf import Crf, WordBatch, forward_backward, chunked_marginals
from ledgersieve.llm.language_id import identify_languages, train_language_model
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.building import create_documents_df, generate_text

ALPHABETS = {"north": "aeiktlmns", "south": "aeiobrdgé", "east": "абвгдеж"}


@pytest.fixture(scope="module")
def model(spark) -> Crf:
    rng = random.Random(12)
    rows = [
        (f"{generate_text(rng, 40, alphabet)} aei", lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(30)
    ]
    rows += [(None, "north"), ("123", "digits"), (generate_text(rng, 40), None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return train_language_model(
        create_local_df(spark, rows_with_ids, "doc_id long, text string, lang string")
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(13)
    chain_lengths = np.array([2, 4, 1])
    potentials = rng.random((7, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for rows in np.split(np.arange(7), [2, 6]):
        paths = np.array(list(itertools.product(range(3), repeat=len(rows))))
        weights = potentials[rows, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[rows, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    result = forward_backward(potentials, transitions, chain_lengths)
    assert np.allclose(result[0], marginals) and np.allclose(
        result[1], transition_counts
    )


@pytest.mark.parametrize("piece_words", [1, 3, 256])
@pytest.mark.parametrize("chains", [[0], [1], [700, 0, 256, 257, 2]])
def test_chunked_marginals_match_forward_backward(chains, piece_words):
    rng = np.random.default_rng(15)
    # Near-uniform potentials and strong self-transitions propagate a word's influence across many chunks.
    args = (
        10 + rng.random((sum(chains), 3)),
        rng.random((3, 3)) + 1000 * np.eye(3),
        np.array(chains),
    )
    assert np.allclose(
        chunked_marginals(*args, piece_words), forward_backward(*args)[0], 1e-9, 0
    )


def test_word_batch_extracts_case_insensitive_alphabetic_tokens():
    words = WordBatch(["Été, 4x été", "", "?", "x"])
    assert words.counts.tolist() == [3, 0, 0, 1]
    assert (words.starts.tolist(), words.kinds.tolist()) == ([0, 6, 8, 0], [0, 1, 0, 1])


def test_detects_language_switches_and_labels_shared_words_by_context(spark, model):
    text = "kitel manis aei tilka smen, bogré drogo aei gobor dérob orgod. жвад гдеба"
    (row,) = identify_languages(create_documents_df(spark, {1: text}), model).collect()
    assert [(text[span.start : span.end], span.lang) for span in row.spans] == [
        ("kitel manis aei tilka smen", "north"),
        ("bogré drogo aei gobor dérob orgod", "south"),
        ("жвад гдеба", "east"),
    ]
    assert row.lang_pred == "south" and row.score == pytest.approx(6 / 13, abs=0.03)


def test_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(14)
    text = f"{generate_text(rng, 20_000, ALPHABETS['north'])} {generate_text(rng, 60_000, ALPHABETS['east'])} {'к' * 50_000}"
    (row,) = identify_languages(create_documents_df(spark, {1: text}), model).collect()
    assert row.lang_pred == "east" and row.score == pytest.approx(0.75, abs=0.01)


def test_language_is_undetermined_without_letters_or_training_labels(spark, model):
    assert model.languages == sorted(ALPHABETS)
    result_df = identify_languages(
        create_documents_df(spark, {1: None, 2: "", 3: "12 + 3 🙂"}), model
    )
    assert_same_rows(result_df, [(doc_id, "und", 0.0, []) for doc_id in (1, 2, 3)])
    unlabelled_df = create_documents_df(spark, {1: "word"}).withColumn(
        "lang", lit(None).cast("string")
    )
    assert_same_rows(
        identify_languages(unlabelled_df, train_language_model(unlabelled_df)),
        [(1, "und", 0.0, [])],
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    documents_df = load(spark, small_dir, "documents")
    masked_df = documents_df.withColumn(
        "lang", when(queries.is_held_out(), "secret").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions = (
        queries.document_languages(spark, str(tmp_path))
        .join(documents_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == documents_df.count()
        and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.95
    assert predictions.score.between(0, 1).all() and "secret" not in set(
        predictions.lang_pred
    )
