"""Corpus cleaning pipeline steps. Each takes documents and returns the retained rows with the same columns.

Every step drops rows with a null ``doc_id`` and deduplicates on ``doc_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull

from ledgersieve.llm.crf import Crf
from ledgersieve.llm.decontamination import find_contamination
from ledgersieve.llm.documents import deduplicate_by_key
from ledgersieve.llm.jaccard_join import cluster_by_jaccard
from ledgersieve.llm.language_id import identify_languages
from ledgersieve.llm.suffix_dedup import remove_repeated_bytes
from ledgersieve.sources.storage import stage


def keep_known_languages(
    documents: DataFrame, model: Crf, min_score: float = 0.4
) -> DataFrame:
    """Drop documents that have no letters, or in which no language covers at least ``min_score`` of the words.

    The default keeps a document that is evenly split between two languages.
    """
    identified = identify_languages(documents, model).filter(
        (col("score") > 0) & (col("score") >= min_score)
    )
    return _semi_join_documents(documents, identified)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return _semi_join_documents(
        documents, cluster_by_jaccard(documents).filter("NOT is_duplicate")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _semi_join_documents(
        documents, find_contamination(documents, benchmark).filter("NOT contaminated")
    )


def remove_duplicate_substrings(documents: DataFrame, length: int = 100) -> DataFrame:
    """Remove previously seen substrings of ``length`` bytes, and drop documents reduced to whitespace.

    Multi-byte characters are never split. Texts without repeats, including nulls, are unchanged.
    ``n_chars``, if present, is recomputed for modified texts.
    """
    modified = remove_repeated_bytes(documents, length, whole_characters=True).filter(
        "n_removed > 0"
    )
    modified = stage(modified.selectExpr("doc_id", "string(kept) AS text"))
    unique_docs = deduplicate_by_key(documents, "doc_id", "text")
    updates = {"text": modified.text, "n_chars": F.length(modified.text)}
    columns = [
        (
            coalesce(updates[name].cast(dtype), unique_docs[name]).alias(name)
            if name in updates
            else unique_docs[f"`{name}`"]
        )
        for name, dtype in unique_docs.dtypes
    ]
    joined = unique_docs.join(modified, unique_docs.doc_id == modified.doc_id, "left")
    return joined.filter(isnull(modified.text) | modified.text.rlike(r"\S")).select(
        columns
    )


def _semi_join_documents(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_key(documents, "doc_id", "text")
    ids = stage(wanted.select("doc_id"))
    return unique_docs.join(
        ids.hint("shuffle_hash"), unique_docs.doc_id == ids.doc_id, "left_semi"
    )
