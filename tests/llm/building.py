"""Test data builders. All texts defined here are synthetic."""

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgersieve.sources.storage import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 345 !!",
    "naïve café 日本語 🙂",
    "nul\x00inside",
    "a\u00a0b\u2003c\x85d\x1ce",
]


def create_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return create_local_df(
        spark, texts.items(), "doc_id long, text string"
    ).repartition(3)


def load_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def generate_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    return " ".join(generate_words(rng, num_words, alphabet))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1)
    return " ".join(words)


def assign_random_ids(
    rng: random.Random, texts: list[str | None]
) -> dict[int, str | None]:
    """Assign each text a unique random ID. IDs are unordered, have gaps and may be negative."""
    return dict(
        zip(
            rng.sample(range(-len(texts), 3 * len(texts)), len(texts)),
            texts,
            strict=True,
        )
    )


def generate_texts_with_duplicates(seed: int) -> dict[int, str | None]:
    """Generate exact and near duplicates, texts sharing all or part of a passage, periodic texts and edge cases."""
    rng = random.Random(seed)
    base = generate_text(rng, 200)
    passage = generate_words(rng, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *[base] * 5,
        *[apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(10)],
    ]
    for _ in range(40):
        excerpt = passage[rng.randint(0, 25) : rng.randint(55, 90)]
        words = [
            *generate_words(rng, rng.randint(0, 30), "ab"),
            *excerpt,
            generate_text(rng, 9, "ab"),
        ]
        texts.append(rng.choice([" ", " ", "\n"]).join(words))
    repeated = generate_text(rng, 60)
    texts += [
        "a" * 100,
        "b" * 101,
        "c" * 900,
        "é" * 130,
        "la " * 70,
        "la " * 49,
        "so " + "la " * 300,
    ]
    texts += [
        " ".join(rng.choices(["yes", "yes", "yes", "yes", "no"], k=150))
        for _ in range(10)
    ]
    return assign_random_ids(
        rng,
        [
            *texts,
            f"{repeated} {repeated}",
            *[generate_text(rng, 80) for _ in range(10)],
        ],
    )
