"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads the previous one's output."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.llm import cleaning
from ledgersieve.llm.language_id import train_language_model
from ledgersieve.llm.queries import is_held_out, sequence_layout
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import ScratchSpace, stage


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language the model cannot identify."""
    return cleaning.keep_known_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return cleaning.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings, keeping the first occurrence."""
    return cleaning.remove_duplicate_substrings(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return cleaning.drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return sequence_layout(docs)


CLEANING_STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = CLEANING_STAGES
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for name, transform in intermediate_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir), name)
        return stage(final_transform(spark, docs, sf_dir))
