"""Partition the pairwise document comparisons within a group into tiles of bounded size.

A group's ``is_core`` documents are already known to match, so they are only compared with the rest, the
fringe. Core and fringe are hash-partitioned into blocks, and a tile pairs a fringe block with any block of
the group. A group that is mostly core thus has linear cost at any size, and a small group is a single tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from ledgersieve.sources.storage import ScratchSpace

_BLOCK_SIZE = 4 << 20


def block_count(block_rows: int, condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks needed, based on row count and total ``size`` in characters."""
    size = col("size") if condition is None else when(condition, col("size"))
    row_count = count(size)
    return least(
        row_count, ceil(greatest(row_count / block_rows, F.sum(size) / _BLOCK_SIZE))
    )


def plan_tiles(
    members: DataFrame, group_col: str, block_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add each member's ``block`` and ``meets``, the number of blocks to compare it with. Drop members with none."""
    core = col("is_core")
    counts = block_count(block_rows, ~core).alias("fringe_blocks"), block_count(
        block_rows, core
    ).alias("core_blocks")
    planned = members.join(
        scratch.stage(members.groupBy(group_col).agg(*counts), "blocks"), group_col
    ).withColumns(
        {
            "block": expr(
                "if(is_core, fringe_blocks, 0) + pmod(hash(doc_id), if(is_core, core_blocks, fringe_blocks))"
            ),
            "meets": expr("fringe_blocks + if(is_core, 0, core_blocks)"),
        }
    )
    return planned.filter("meets > 0").drop("fringe_blocks", "core_blocks")


def replicate_to_tiles(planned: DataFrame, group_col: str) -> DataFrame:
    """Explode each member into one row per ``other`` block to compare with, and add the block pair's ``tile`` key."""
    exploded = planned.withColumn("other", explode(sequence(lit(0), col("meets") - 1)))
    return exploded.withColumn(
        "tile", xxhash64(group_col, least("block", "other"), greatest("block", "other"))
    )
