"""Exact row numbers and running totals without shuffling a whole table or group into a single task.

Both use the same approach: split the sort order into blocks, process the blocks in parallel, and
combine each with the aggregate of the preceding blocks, joined from a table with one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from ledgersieve.operators.skew import join_lookup, join_null_safe
from ledgersieve.sources.storage import checkpoint_df
from ledgersieve.tuning import block_rows, task_count, task_rows

_SAMPLE_ROWS_PER_BLOCK = 20

# Combine the running aggregate within a block with that of the preceding blocks. Either may be null.
_COMBINE_FUNCTIONS = {
    "sum": lambda local, prefix: coalesce(local + prefix, local, prefix),
    "min": least,
    "max": greatest,
}


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    by: Sequence[str] = (),
    name: str = "rank",
    at_most: int | None = None,
) -> DataFrame:
    """Add a 1-based row number per ``by`` group, sorted by ``order``. Ties get consecutive numbers.

    ``at_most`` is an optional upper bound on the row count. If that many rows fit in one task, a plain
    window is used and no Spark job runs until the result is evaluated.
    """
    spark = df.sparkSession
    if at_most is not None and at_most <= task_rows(spark):
        return df.withColumn(
            name,
            row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"),
        )

    # Appending the source partition id to the range key lets even identical rows span several blocks.
    # Such rows compress so well that Spark would coalesce them again without an explicit partition count.
    # Range bounds are sampled, so checkpoint the blocks before counting their rows.
    blocks = checkpoint_df(
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(
            task_count(spark, at_most or df.count()), *by, *order, "_source"
        )
        .sortWithinPartitions(*by, *order)
        .drop("_source")
        .withColumns(
            {"_block": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    offsets = (
        blocks.groupBy(*by, "_block")
        .agg(count("*").alias("_rows"), F.max("_slot").alias("_last_slot"))
        .withColumn(
            "_last_rank", F.sum("_rows").over(Window.partitionBy(*by).orderBy("_block"))
        )
        .select(*by, "_block", expr("_last_rank - _last_slot AS _offset"))
    )
    joined_df = _join_block_totals(blocks, offsets, by, few_groups=False)
    return joined_df.withColumn(name, expr("_slot + _offset")).drop(
        "_block", "_slot", "_offset"
    )


def running_totals(
    df: DataFrame,
    position_col: str,
    max_position: int,
    totals: Mapping[str, str],
    by: Sequence[str] = (),
    agg_func: str = "sum",
) -> DataFrame:
    """Add running sums, minima or maxima, including the current row. ``totals`` maps new columns to SQL expressions.

    Rows are ordered by the integer column ``position_col``, whose values are at most ``max_position``.
    """
    block_size = block_rows(df.sparkSession, max_position)
    block_id = (
        expr(f"{position_col} div {block_size}") if max_position > block_size else None
    )
    return running_totals_in_blocks(
        df, asc(position_col), block_id, totals, by, agg_func
    )


def running_totals_in_blocks(
    df: DataFrame,
    order: Column,
    block_id: Column | None,
    totals: Mapping[str, str],
    by: Sequence[str] = (),
    agg_func: str = "sum",
    few_groups: bool = False,
) -> DataFrame:
    """Like :func:`running_totals`, but for any ``order``. ``block_id`` must be non-decreasing in that order.

    ``block_id`` can be None for a small table. Set ``few_groups`` only if the ``by`` groups are a
    fixed set: the totals per group and block are then broadcast without a size check.
    """
    aggregates = {
        name: expr(f"{agg_func}({source})") for name, source in totals.items()
    }

    def build_running_columns(*partition_cols: str) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {name: total.over(running_window) for name, total in aggregates.items()}

    if block_id is None:
        return df.withColumns(build_running_columns(*by))

    blocks = df.withColumn("_block", block_id)
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_totals = (
        blocks.groupBy(*by, "_block")
        .agg(*[total.alias(name) for name, total in aggregates.items()])
        .select(
            *by,
            "_block",
            *[
                expr(f"{agg_func}({name})").over(prefix_window).alias(f"_{name}")
                for name in totals
            ],
        )
    )
    joined_df = _join_block_totals(
        blocks.withColumns(build_running_columns(*by, "_block")),
        prefix_totals,
        by,
        few_groups,
    )
    combined_totals = {
        name: _COMBINE_FUNCTIONS[agg_func](col(name), col(f"_{name}"))
        for name in totals
    }
    return joined_df.withColumns(combined_totals).drop(
        "_block", *[f"_{name}" for name in totals]
    )


def sample_range_bounds(df: DataFrame, column: str, row_count: int) -> list[float]:
    """Return ascending bounds that split a numeric column of ``row_count`` rows into blocks.

    As in range partitioning, the bounds come from a fixed-size sample per block, so sampling only
    affects how evenly the blocks are sized. Sampled values are deduplicated.
    """
    block_size = block_rows(df.sparkSession, row_count)
    samples_per_block = min(block_size, _SAMPLE_ROWS_PER_BLOCK)
    sample = (
        df.select(column)
        .sample(samples_per_block / block_size, seed=0)
        .distinct()
        .toArrow()
    )
    return sample.sort_by(column)[column].to_pylist()[::samples_per_block]


def _join_block_totals(
    df: DataFrame, totals: DataFrame, by: Sequence[str], few_groups: bool
) -> DataFrame:
    """Join per-block totals. The shuffle partition count bounds the blocks, but unbounded groups need a size check."""
    join_keys = [*by, "_block"]
    if few_groups or not by:
        return join_null_safe(df, broadcast(totals), join_keys, "left")
    return join_lookup(df, totals, join_keys)
