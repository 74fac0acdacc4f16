"""Document input conventions shared by all operators in this package.

A document is identified by its integer ``doc_id``. Rows with a null id are dropped, and rows with the same
id are deduplicated, keeping the text that sorts last. Null text is treated as an empty string. Other
columns are ignored regardless of name, and empty input produces an empty result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from ledgersieve.validation import require_columns


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``order_col`` for each key.

    Checks the key column for duplicates first, so full rows are not shuffled when the keys are unique.
    """
    keyed = df.filter(col(key).isNotNull())
    if not keyed.groupBy(key).count().filter("count > 1").count():
        return keyed
    row_struct = struct("*")
    sort_key = struct(order_col, to_json(row_struct))
    packed = keyed.select(key, row_struct.alias("row"), sort_key.alias("preference"))
    return (
        packed.groupBy(key)
        .agg(max_by("row", "preference").alias("row"))
        .select("row.*")
    )


def select_texts(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``text`` and ``extra_cols``. Invalid UTF-8 becomes U+FFFD."""
    require_columns(documents, ["doc_id", "text", *extra_cols], "the documents table")
    text = make_valid_utf8(coalesce("text", lit("")))
    return deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), text.alias("text"), *extra_cols),
        "doc_id",
        "text",
    )


def select_text_bytes(documents: DataFrame) -> DataFrame:
    """Return the result of :func:`select_texts` with ``text`` encoded as UTF-8 bytes."""
    return select_texts(documents).withColumn("text", col("text").cast("binary"))


def ensure_parallelism(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a small single-file input so that expensive per-row work does not run in one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) != 1:
        return df
    size_bytes = (
        df.sparkSession.read.load(files, format="binaryFile")
        .select("length")
        .first()
        .length
    )
    return (
        df.repartition(min(parallelism, size_bytes >> 20), key)
        if 2 << 20 <= size_bytes <= 128 << 20
        else df
    )
