"""Shard documents by best-fit-decreasing bin packing, keeping duplicate texts in the same shard."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, greatest, length, lit

from ledgersieve.llm.bins import (
    Bins,
    best_fit_decreasing,
    bin_count,
    assign_bins,
    size_histogram,
)
from ledgersieve.llm.documents import select_text_bytes, deduplicate_by_key
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.sources.storage import SMALL_ROW_GROUP_OPTIONS, ScratchSpace

# Group sizes are rounded up to this many significant bits (by at most 0.1%), leaving under 55,000 distinct sizes.
_SIZE_BITS = 11
_CAPACITY_PRECISION = 1e-4


def assign_shards(
    documents: DataFrame, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Assign documents by best fit to shards of ``capacity`` bytes, or balance them across ``shards`` shards.

    A document's size is its UTF-8 byte length plus one. Documents with identical text form a group that is never
    split; null and empty texts count as identical. An oversized group gets its own shard, and the remaining
    groups are balanced across the others. With fewer groups than ``shards``, the last shards stay empty.
    Groups of equal size are assigned in digest order. See :mod:`ledgersieve.llm.documents` for other
    input edge cases.

    Returns ``doc_id``, ``size``, ``text_crc32``, a 0-based ``shard``, and ``slot``, the document's 0-based
    position in its shard when ordered by ``doc_id``. No text is shuffled.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    with ScratchSpace(documents.sparkSession, "sharding") as scratch:
        metadata_exprs = [
            "length(text) + 1L AS size",
            "crc32(text) AS text_crc32",
            "unhex(sha2(text, 256)) AS digest",
        ]
        doc_metadata = scratch.stage(
            select_text_bytes(documents).selectExpr("doc_id", *metadata_exprs),
            "members",
        )
        groups = scratch.stage(
            doc_metadata.groupBy("digest").agg(
                _round_up_size(F.sum("size")).alias("weight")
            ),
            "groups",
        )
        histogram = size_histogram(groups, "weight")
        plan = (
            best_fit_decreasing(histogram, capacity)
            if capacity
            else plan_balanced_shards(histogram, shards)
        )
        group_assignments = scratch.stage(
            assign_bins(groups, "weight", ["digest"], plan), "homes"
        )
        doc_assignments = doc_metadata.join(group_assignments, "digest").selectExpr(
            "doc_id", "size", "text_crc32", "int(bin) AS shard"
        )
        ranked = rank_rows(
            scratch.stage(doc_assignments, "placed"), [col("doc_id")], ["shard"], "slot"
        )
        return ranked.withColumn("slot", col("slot") - 1)


def write_shards(
    documents: DataFrame,
    path: str,
    capacity: int | None = None,
    shards: int | None = None,
) -> None:
    """Write the shards from :func:`assign_shards` to a new Parquet dataset, partitioned as ``shard=N``.

    Input columns are preserved, and ``shard`` and ``slot`` are added or overwritten. The number of tasks
    writing a shard scales with its size. Reading a shard's files in filename order yields rows in slot order.
    """
    assignments = assign_shards(documents, capacity, shards).select(
        "doc_id", "shard", "slot"
    )
    sharded_docs = (
        deduplicate_by_key(documents, "doc_id", "text")
        .drop("shard", "slot")
        .join(assignments.hint("shuffle_hash"), "doc_id")
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
        path, partitionBy="shard"
    )


def plan_balanced_shards(histogram: Mapping[int, int], shards: int) -> list[Bins]:
    """Binary search for a best-fit plan with near-minimal capacity that uses at most ``shards`` bins."""
    lower_bound = 0
    upper_bound = max(
        1,
        2 * math.ceil(sum(size * count for size, count in histogram.items()) / shards),
    )
    plan = best_fit_decreasing(histogram, upper_bound)
    while upper_bound - lower_bound > max(
        1, _CAPACITY_PRECISION * upper_bound / shards
    ):
        capacity = (lower_bound + upper_bound) // 2
        candidate_plan = best_fit_decreasing(histogram, capacity)
        if bin_count(candidate_plan) <= shards:
            upper_bound, plan = capacity, candidate_plan
        else:
            lower_bound = capacity
    return plan


def _round_up_size(size: Column) -> Column:
    shift_bits = greatest(length(F.bin(size)) - _SIZE_BITS, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", size - 1, shift_bits) + 1, shift_bits
    )
