"""Exact order statistics of very large columns, without sorting or shuffling their rows.

Each pass is one ``groupBy`` that computes the count, min and max per bin. Bins that contain a target
position are then split into up to a few thousand sub-bins, until the position lies on a bin edge or
the bin has one distinct value. Two passes are typical, and a trillion distinct values take four.
Only bin aggregates leave the executors, and ties speed up convergence.

Multiple columns or tables can share the same passes. Each is a series with an integer id.
"""

import bisect
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from ledgersieve.sources.storage import create_local_df

# Log-scale binning with 16 bins per power of two. This suits any scale and covers all doubles in
# under 70,000 bins; zero, NaN and each infinity get their own bin.
MAGNITUDE_BIN_SQL = """
CASE WHEN {value} = 0 THEN 0 WHEN isnan({value}) THEN 1
     ELSE int(signum({value}) * least(log2(abs({value})) + 1100, 2200) * 16) END"""

_MAX_BINS_PER_PASS = 2**18
_MAX_SUB_BINS = 4096
_MAX_SPLITS_PER_PASS = 1024


class Bin(NamedTuple):
    """A bin with observed minimum ``low``, observed maximum ``high`` and cumulative totals of all lower bins.

    ``marked`` is the sum of the ``mark`` expression over the bin's rows. ``root`` is the id of the
    first-pass bin that it was split from.
    """

    low: float
    high: float
    rows: int
    marked: int
    root: int
    rows_below: int = 0
    marked_below: int = 0


def stack_columns(df: DataFrame, expressions: Mapping[int, str]) -> DataFrame:
    """Unpivot SQL expressions, keyed by series id, into ``series`` and ``value`` columns."""
    pairs = ", ".join(f"{series}, {value}" for series, value in expressions.items())
    return df.selectExpr(f"stack({len(expressions)}, {pairs}) AS (series, value)")


class Histogram:
    """A histogram over one or more series of values, refined on demand.

    ``values`` has an integer ``series`` and a double or bigint ``value``; nulls are ignored. It is
    scanned once per pass. ``mark`` is a SQL expression to sum per bin, such as a label. If the grain
    of the data is known, passing a binning expression as ``first_bins`` can save the second pass.
    That expression is ignored if it produces too many bins.
    """

    def __init__(
        self, values: DataFrame, mark: str = "0", first_bins: str | None = None
    ):
        self._values, self._mark = values, mark
        self._bins: dict[int, list[Bin]] = defaultdict(list)
        self._root = first_bins
        bin_stats = (
            _aggregate_bins(self._with_roots(values)).take(_MAX_BINS_PER_PASS)
            if first_bins
            else None
        )
        if bin_stats is None or len(bin_stats) == _MAX_BINS_PER_PASS:
            self._root = MAGNITUDE_BIN_SQL.format(value="value")
            bin_stats = _collect_bins(_aggregate_bins(self._with_roots(values)))
        self._replace(set(), bin_stats)

    def bins(self, series: int) -> list[Bin]:
        """Return the current bins of a series in ascending order."""
        return self._bins[series]

    def rows(self, series: int) -> int:
        """Return the number of non-null values in a series."""
        return sum(
            last_bin.rows_below + last_bin.rows for last_bin in self._bins[series][-1:]
        )

    def marked(self, series: int) -> int:
        """Return the sum of the ``mark`` expression over a series."""
        return sum(
            last_bin.marked_below + last_bin.marked
            for last_bin in self._bins[series][-1:]
        )

    def bin_at(self, series: int, position: int) -> Bin:
        """Return the bin containing the value at the 0-based ``position`` in ascending order."""
        bins = self._bins[series]
        return bins[
            bisect.bisect_right(bins, position, key=lambda bin_: bin_.rows_below) - 1
        ]

    def refine(self, select_bins: Callable[[int], Iterable[Bin]]) -> None:
        """Split the bins that ``select_bins`` returns for each series until none has multiple distinct values."""
        while True:
            bins_to_split = [
                (series, bin_)
                for series in list(self._bins)
                for bin_ in dict.fromkeys(select_bins(series))
                if bin_.low < bin_.high
            ]
            if not bins_to_split:
                return
            self._cut(bins_to_split[:_MAX_SPLITS_PER_PASS])

    def quantiles(
        self, probabilities: Sequence[float | Fraction], of: Iterable[int] | None = None
    ) -> dict[int, list[float]]:
        """Compute exact, linearly interpolated quantiles for all non-empty series, or only those in ``of``.

        The quantile q lies at position q * (n - 1). A float q is parsed from its decimal representation.
        Quantiles of integer series are rounded to the nearest integer.
        """
        positions = {
            series: [Fraction(str(q)) * (self.rows(series) - 1) for q in probabilities]
            for series in (list(self._bins) if of is None else of)
            if self.rows(series)
        }

        def find_unresolved_bins(series: int) -> list[Bin]:
            adjacent_positions = [
                round_fn(pos)
                for pos in positions.get(series, ())
                for round_fn in (math.floor, math.ceil)
            ]
            return [
                self.bin_at(series, pos)
                for pos in adjacent_positions
                if self._value_at(series, pos) is None
            ]

        self.refine(find_unresolved_bins)
        return {
            series: [self._interpolate(series, pos) for pos in targets]
            for series, targets in positions.items()
        }

    def _value_at(self, series: int, position: int) -> float | None:
        """Return the value at ``position``, or None if the current bins are too coarse to determine it."""
        bin_ = self.bin_at(series, position)
        if bin_.low == bin_.high or position == bin_.rows_below:
            return bin_.low
        return bin_.high if position == bin_.rows_below + bin_.rows - 1 else None

    def _interpolate(self, series: int, position: Fraction) -> float:
        """Interpolate the value at a fractional position, using rational arithmetic to round only once."""
        lower, upper = (
            self._value_at(series, round_fn(position))
            for round_fn in (math.floor, math.ceil)
        )
        if lower == upper:
            return lower
        if math.isinf(lower) or math.isinf(upper):
            return lower + upper
        interpolated = Fraction(lower) + (Fraction(upper) - Fraction(lower)) * (
            position % 1
        )
        return round(interpolated) if isinstance(lower, int) else float(interpolated)

    def _values_of(self, wanted: Sequence[int]) -> DataFrame:
        """Filter to the ``wanted`` series. If each series is a separate table, the others are not scanned."""
        return self._values.filter(f"series IN ({', '.join(map(str, wanted))})")

    def _with_roots(self, values: DataFrame) -> DataFrame:
        non_null_values = values.filter("value IS NOT NULL")
        return non_null_values.selectExpr(
            "series", "value", f"{self._mark} AS mark", f"{self._root} AS root"
        )

    def _cut(self, bins_to_split: Sequence[tuple[int, Bin]]) -> None:
        values = self._with_roots(
            self._values_of(sorted({series for series, _ in bins_to_split}))
        )
        types = dict(values.dtypes)
        ranges = create_local_df(
            values.sparkSession,
            [
                (series, bin_.root, bin_.low, bin_.high)
                for series, bin_ in bins_to_split
            ],
            f"series int, root {types['root']}, low {types['value']}, high {types['value']}",
        )
        values_in_range = values.join(broadcast(ranges), ["series", "root"]).filter(
            "value >= low AND value <= high"
        )
        num_sub_bins = min(_MAX_SUB_BINS, _MAX_BINS_PER_PASS // len(bins_to_split))
        sub_bin_index = expr(f"int((value - low) / (high - low) * {num_sub_bins - 1})")
        self._replace(
            set(bins_to_split),
            _collect_bins(_aggregate_bins(values_in_range, col("low"), sub_bin_index)),
        )

    def _replace(
        self, bins_to_remove: set[tuple[int, Bin]], bin_stats: Iterable[Sequence]
    ) -> None:
        new_bins = defaultdict(list)
        for series, *fields in bin_stats:
            new_bins[series].append(Bin(*fields))
        for series, series_bins in new_bins.items():
            series_bins += [
                bin_
                for bin_ in self._bins[series]
                if (series, bin_) not in bins_to_remove
            ]
            bins, rows_below, marked_below = [], 0, 0
            for bin_ in sorted(series_bins):
                bins.append(
                    Bin(
                        bin_.low,
                        bin_.high,
                        bin_.rows,
                        bin_.marked,
                        bin_.root,
                        rows_below,
                        marked_below,
                    )
                )
                rows_below = rows_below + bin_.rows
                marked_below = marked_below + bin_.marked
            self._bins[series] = bins


class ColumnHistogram(Histogram):
    """A histogram whose series are SQL expressions over one table. Each pass reads only the columns it refines."""

    def __init__(self, df: DataFrame, expressions: Sequence[str]):
        self._frame, self._expressions = df, expressions
        super().__init__(self._values_of(range(len(expressions))))

    def _values_of(self, wanted: Sequence[int]) -> DataFrame:
        return stack_columns(
            self._frame, {series: self._expressions[series] for series in wanted}
        )


def _aggregate_bins(values: DataFrame, *sub_bin_keys: Column) -> DataFrame:
    """Aggregate to one row per bin: the series id, followed by the leading fields of :class:`Bin`."""
    totals = expr(
        "struct(min(value), max(value), count(*), coalesce(sum(mark), 0)) AS totals"
    )
    return (
        values.groupBy("series", "root", *sub_bin_keys)
        .agg(totals)
        .select("series", "totals.*", "root")
    )


def _collect_bins(bins: DataFrame) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in bins.toArrow().columns), strict=True)
