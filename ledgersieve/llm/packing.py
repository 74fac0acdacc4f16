"""Pack tokenised documents into training sequences, splitting only those longer than one sequence."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_list, isnull, struct

from ledgersieve.llm.bins import bin_count, assign_bins, size_histogram
from ledgersieve.llm.configurations import linear_grouping_plan
from ledgersieve.llm.documents import ensure_parallelism, select_texts
from ledgersieve.llm.tasks import Batches, map_batches, pack, ragged_indices
from ledgersieve.llm.tokenizing import BroadcastTokenizer
from ledgersieve.sources.storage import stage


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, eos_token_id: int
) -> DataFrame:
    """Tokenise each full text, append ``eos_token_id``, and split documents longer than ``max_tokens`` into chunks.

    Only a document's first chunk can be shorter than ``max_tokens``. A null or empty text yields just the EOS
    token. See :mod:`ledgersieve.llm.documents` for other input edge cases.

    Returns ``doc_id``, ``piece`` (the 0-based chunk index), ``start`` (the token offset in the document),
    ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, eos_token_id)

    def chunk_documents(batches: Batches) -> Iterator[Sequence]:
        for doc_ids, token_ids, offsets in tokenizer.encode(batches):
            chunk_counts = -(-np.diff(offsets) // max_tokens)
            doc_indices, chunk_indices = ragged_indices(chunk_counts)
            bounds = np.concatenate(
                (
                    [0],
                    offsets[doc_indices + 1]
                    - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_tokens,
                )
            )
            starts = bounds[:-1] - offsets[doc_indices]
            yield doc_ids[doc_indices], chunk_indices.astype(np.int32), starts, np.diff(
                bounds
            ), pack(token_ids.astype("<u4"), bounds)

    texts = ensure_parallelism(select_texts(documents))
    return map_batches(
        texts,
        chunk_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    max_tokens: int,
    num_groups: int = 128,
    small_chunk_thresholds: Sequence[float] = (1 / 8, 1 / 4, 1 / 3),
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``, using a near-minimal number of sequences.

    Linear grouping rounds up large chunk lengths within ``num_groups`` groups of equal cardinality. The packing
    is optimised for those few lengths, actual chunks fill the rounded slots, and small chunks are added by best
    fit. Each of ``small_chunk_thresholds`` is tried as the maximum size of a small chunk, as a fraction of
    ``max_tokens``, and the plan with the fewest sequences is used. Chunks of equal length are assigned in
    ``doc_id`` and ``piece`` order. Other columns are preserved.
    """
    chunks = stage(chunks.drop("sequence_id", "offset"))
    lengths = chunks.select("doc_id", "piece", "length")
    if not lengths.filter(
        ~col("length").between(1, max_tokens) | isnull("length")
    ).isEmpty():
        raise ValueError(f"every piece must have a length from 1 to {max_tokens}")
    histogram = size_histogram(lengths, "length")
    plan = min(
        (
            linear_grouping_plan(histogram, max_tokens, num_groups, threshold)
            for threshold in small_chunk_thresholds
        ),
        key=bin_count,
    )
    assignments = assign_bins(lengths, "length", ["doc_id", "piece"], plan)
    return chunks.join(
        assignments.selectExpr("doc_id", "piece", "bin AS sequence_id", "offset"),
        ["doc_id", "piece"],
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
