"""Scalable bin packing using a histogram of item sizes.

Items of equal size are interchangeable, as are bins with the same contents. The packing plan is therefore
built over groups of identical bins, so its cost scales with the number of distinct sizes rather than the
row count. Spark then ranks the rows within each size and assigns them to the plan's slots for that size.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ledgersieve.llm.balanced_tree import AVLTree
from ledgersieve.operators.ranking import rank_rows
from ledgersieve.sources.storage import create_local_df


class Bins(NamedTuple):
    """A group of ``count`` identical bins, each with the contents of ``before`` plus ``copies`` items of ``size``."""

    count: int
    load: int = 0
    size: int = 0
    copies: int = 0
    before: "Bins | None" = None

    def add(self, count: int, size: int, copies: int = 1) -> "Bins":
        """Return a group of ``count`` of these bins with ``copies`` items of ``size`` added to each."""
        return Bins(count, self.load + size * copies, size, copies, self)

    def layers(self) -> list["Bins"]:
        """Return the layers of items added to these bins, most recent first."""
        layers, layer = [], self
        while layer.before is not None:
            layers.append(layer)
            layer = layer.before
        return layers


def bin_count(plan: Iterable[Bins]) -> int:
    """Return the total number of bins in a plan."""
    return sum(bins.count for bins in plan)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int, initial_bins: Iterable[Bins] = ()
) -> list[Bins]:
    """Pack items, largest first, into the fullest bin they fit in, opening a new bin when needed.

    ``histogram`` maps each size to its item count. An item larger than ``capacity`` gets its own bin.
    """
    bins_by_free_space = AVLTree()

    def add_bins(bins: Bins) -> None:
        if bins.count:
            bins_by_free_space.add(capacity - bins.load, bins)

    for bins in initial_bins:
        add_bins(bins)
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            # The best-fit bin remains the best fit while this size still fits, so add as many items as possible.
            best_fit = bins_by_free_space.pop_at_least(size) or Bins(remaining)
            copies = min(remaining, max(1, (capacity - best_fit.load) // size))
            bins_used = min(best_fit.count, remaining // copies)
            add_bins(best_fit.add(bins_used, size, copies))
            if best_fit.load:
                add_bins(best_fit._replace(count=best_fit.count - bins_used))
            remaining -= bins_used * copies
    return list(bins_by_free_space)


def size_histogram(items: DataFrame, size_col: str) -> dict[int, int]:
    """Collect the row count per size to the driver. The caller must bound the number of distinct sizes."""
    return dict(items.groupBy(size_col).count().collect())


def assign_bins(
    items: DataFrame, size_col: str, key_cols: Sequence[str], plan: Sequence[Bins]
) -> DataFrame:
    """Add each item's ``bin`` (zero-based, in plan order) and its ``offset`` within that bin.

    ``plan`` must be built from the histogram of ``size_col``. ``key_cols`` must uniquely identify each item.
    """
    slots = []
    assigned_counts = Counter()
    first_bin = 0
    for bins in plan:
        for layer in bins.layers():
            rank_offset = assigned_counts[layer.size]
            assigned_counts[layer.size] += bins.count * layer.copies
            slots.append(
                (
                    layer.size,
                    rank_offset,
                    assigned_counts[layer.size],
                    first_bin,
                    layer.copies,
                    layer.before.load,
                )
            )
        first_bin += bins.count
    schema = (
        "_size long, _after long, _last long, _bin long, _copies long, _offset long"
    )
    slots = broadcast(create_local_df(items.sparkSession, slots, schema))
    ranked = rank_rows(
        items,
        list(map(col, key_cols)),
        [size_col],
        "_rank",
        at_most=assigned_counts.total(),
    )
    assignments = ranked.join(
        slots, expr(f"`{size_col}` = _size AND _rank > _after AND _rank <= _last")
    )
    return assignments.select(
        *items.columns,
        expr("_bin + (_rank - _after - 1) div _copies AS bin"),
        expr("_offset + (_rank - _after - 1) % _copies * _size AS offset"),
    )
