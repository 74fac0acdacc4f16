"""Labelled scores from several models or splits, unioned so they can be processed in a single pass."""

import math
from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, desc

from ledgersieve.functions.sql import literal_at, quoted
from ledgersieve.operators.histogram import Bin, Histogram
from ledgersieve.validation import require_columns

# Break score ties by earliest transaction time, then by lowest id.
DEFAULT_TIE_BREAKERS = ("event_time", "event_id")


def select_scores(
    predictions: DataFrame,
    score_col: str,
    tie_breakers: Sequence[str] = (),
    label_col: str = "y_true",
) -> DataFrame:
    """Select ``score``, ``y_true`` and the tie-breaker columns in the schema that :class:`Scores` expects."""
    require_columns(
        predictions, [score_col, label_col, *tie_breakers], "the prediction table"
    )
    return predictions.selectExpr(
        f"double({quoted(score_col)}) AS score",
        f"bigint({quoted(label_col)}) AS y_true",
        *[f"{quoted(name)} AS tie_{index}" for index, name in enumerate(tie_breakers)],
    )


class Scores:
    """Named :func:`select_scores` results unioned into one DataFrame, ``rows``, and indexed by ``series``.

    Construction runs the first pass of ``histogram``, with fraud rows as its marked rows. That pass also
    rejects empty tables, null or non-finite scores, and labels other than 0 or 1.
    """

    def __init__(self, tables: Mapping[Hashable, DataFrame]):
        self.names = list(tables)
        series_dfs = [
            df.selectExpr(f"{series} AS series", "*")
            for series, df in enumerate(tables.values())
        ]
        self.rows = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            series_dfs,
        )
        self.spark = self.rows.sparkSession
        score_or_nan = (
            "if(score IS NOT NULL AND y_true IN (0, 1), score, double('NaN')) AS value"
        )
        self.histogram = Histogram(
            self.rows.selectExpr("series", score_or_nan, "y_true"), mark="y_true"
        )
        for name in self.names:
            if not self.bins(name):
                raise ValueError(f"the predictions {name!r} are empty")
            if not all(math.isfinite(bin_.low) for bin_ in self.bins(name)):
                raise ValueError(
                    f"the predictions {name!r} need finite scores and labels of 0 or 1"
                )

    def series(self, name: Hashable) -> int:
        """Return the index that identifies ``name`` in the ``series`` column."""
        return self.names.index(name)

    def size(self, name: Hashable) -> int:
        """Return the number of rows in a series."""
        return self.histogram.rows(self.series(name))

    def frauds(self, name: Hashable) -> int:
        """Return the number of fraud rows in a series."""
        return self.histogram.marked(self.series(name))

    def bins(self, name: Hashable) -> list[Bin]:
        """Return the current score bins of a series in ascending order."""
        return self.histogram.bins(self.series(name))

    def bin_at_rank(self, name: Hashable, rank: int) -> Bin:
        """Return the bin containing the ``rank``-th highest score of a series."""
        return self.histogram.bin_at(self.series(name), self.size(name) - rank)

    def above(self, name: Hashable, bin_: Bin) -> tuple[int, int]:
        """Return the row count and fraud count for scores above a bin."""
        return (
            self.size(name) - bin_.rows_below - bin_.rows,
            self.frauds(name) - bin_.marked_below - bin_.marked,
        )

    def only(self, names: Iterable[Hashable]) -> DataFrame:
        """Filter to the given series. The other tables are not scanned."""
        return self.rows.filter(
            f"series IN ({', '.join(str(self.series(name)) for name in names)})"
        )

    def review_order(self) -> list[Column]:
        """Return the review sort order: score descending, then tie-breakers, then non-fraud before fraud."""
        tie_breakers = [name for name in self.rows.columns if name.startswith("tie_")]
        return [desc("score"), *map(asc_nulls_last, tie_breakers), asc("y_true")]

    def with_names(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ``series`` index with its name. Tuple names expand into multiple columns."""
        names = [name if isinstance(name, tuple) else (name,) for name in self.names]
        column_values = zip(columns, zip(*names, strict=True), strict=True)
        name_exprs = [
            f"{literal_at(values, 'series')} AS {column}"
            for column, values in column_values
        ]
        return df.selectExpr(*name_exprs, "* EXCEPT (series)")
