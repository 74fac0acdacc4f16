"""The linear grouping scheme for bin packing (Fernandez de la Vega and Lueker, 1981).

It operates on the length histogram, which has at most ``capacity`` entries regardless of corpus size.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

from ledgersieve.llm.bins import Bins, best_fit_decreasing

Configuration = tuple[int, ...]

# Column generation stops once the bin count is within this relative gap of the lower bound.
_OPTIMALITY_GAP = 2e-4
_PIVOTS_PER_SIZE = 20


def linear_grouping_plan(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Bins]:
    """Pack large items by linear grouping, then add the remaining items with best-fit decreasing.

    Items above ``small_fraction`` of the capacity are large. Items that fill a whole bin skip the optimisation.
    """
    large_items = {
        size: count
        for size, count in histogram.items()
        if small_fraction * capacity < size < capacity
    }
    configurations = optimise_configurations(
        round_up_in_groups(large_items, num_groups), capacity
    )
    open_bins, unplaced = fill_configurations(configurations, large_items, capacity)
    other_items = {
        size: count for size, count in histogram.items() if size not in large_items
    }
    return best_fit_decreasing(other_items | unplaced, capacity, open_bins)


def round_up_in_groups(histogram: Mapping[int, int], num_groups: int) -> Counter:
    """Split the sorted items into groups of equal cardinality and round each up to its group's largest size."""
    sizes = sorted(histogram, reverse=True)
    cumulative_counts = np.cumsum([histogram[size] for size in sizes])
    total = sum(histogram.values())
    rounded = Counter()
    cardinality = max(1, -(-total // num_groups))
    for start in range(0, total, cardinality):
        rounded[sizes[np.searchsorted(cumulative_counts, start, side="right")]] += min(
            cardinality, total - start
        )
    return rounded


def optimise_configurations(
    demand: Mapping[int, int], capacity: int
) -> dict[Configuration, int]:
    """Minimise the bins needed to cover the demand and return the count per configuration, rounded down.

    Solves the linear program of Gilmore and Gomory (1961) by column generation. At each simplex pivot,
    the configuration with the highest value at the current dual prices enters the basis.
    """
    if not demand:
        return {}
    sizes = np.array(sorted(demand, reverse=True))
    demand_counts = np.array([demand[size] for size in sizes], float)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    bin_counts = inverse @ demand_counts
    lower_bound = sizes @ demand_counts / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (dual_prices @ entering))
        if bin_counts.sum() <= (1 + _OPTIMALITY_GAP) * lower_bound:
            break
        direction = inverse @ entering
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(sizes), np.inf),
            where=direction > 1e-9,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
        basis[leaving], inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )
    integer_counts = (bin_counts + 1e-6).astype(np.int64).tolist()
    return {
        tuple(np.repeat(sizes, row).tolist()): count
        for row, count in zip(basis, integer_counts)
        if count
    }


def _solve_unbounded_knapsack(
    sizes: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item count per size that maximises total value. ``sizes`` must be in descending order."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in reversed(range(len(sizes))):
        size, value = int(sizes[item]), values[item]
        if value <= best_value[size]:
            continue
        while size <= capacity:
            with_item = best_value[:-size] + value
            last_item[size:][with_item > best_value[size:]] = item
            np.maximum(best_value[size:], with_item, out=best_value[size:])
            size, value = 2 * size, 2 * value
    item_counts = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while last_item[free_capacity] >= 0:
        item_counts[last_item[free_capacity]] += 1
        free_capacity -= sizes[last_item[free_capacity]]
    return item_counts


def fill_configurations(
    configurations: Mapping[Configuration, int],
    histogram: Mapping[int, int],
    capacity: int,
) -> tuple[list[Bins], dict[int, int]]:
    """Assign actual items to the slots of the rounded configurations. Return the bins and the unplaced items.

    Each slot takes the largest item that leaves room for the bin's remaining slots. This reclaims the slack
    from rounding and concentrates the free capacity in a few bins, where small items can fit.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    filled = []
    pending = [(Bins(count), slots) for slots, count in sorted(configurations.items())]
    while pending:
        bins, slots = pending.pop()
        if not slots:
            filled += [bins] if bins.load else []
            continue
        feasible_sizes = np.flatnonzero(
            remaining[: capacity - bins.load - sum(slots[1:]) + 1]
        )
        if feasible_sizes.size:
            size = int(feasible_sizes[-1])
            num_placed = min(bins.count, int(remaining[size]))
            remaining[size] -= num_placed
            if num_placed < bins.count:
                pending.append((bins._replace(count=bins.count - num_placed), slots))
            bins = bins.add(num_placed, size)
        pending.append((bins, slots[1:]))
    return filled, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }
