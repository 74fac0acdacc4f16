"""Chronological train, validation and test splits. Rows with equal timestamps always share a split."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from ledgersieve.functions.clock import (
    MICROS_PER_STEP,
    first_step_at_or_after,
    step_to_timestamp,
    timestamp_literal,
    format_timestamp,
    to_micros,
)
from ledgersieve.functions.sql import literal_at
from ledgersieve.operators.histogram import Histogram
from ledgersieve.validation import require_columns

SPLITS = ("train", "valid", "test")
SPLIT_QUANTILES = (0.70, 0.85)


def time_quantiles(
    df: DataFrame, quantiles: Sequence[float]
) -> tuple[int, list[int | None]]:
    """Return the non-null count of ``event_time`` and its exact quantiles in epoch microseconds."""
    histogram, quantile_micros = _compute_time_distribution(df, quantiles)
    return histogram.rows(0), quantile_micros


def _compute_time_distribution(
    df: DataFrame, quantiles: Sequence[float]
) -> tuple[Histogram, list[int | None]]:
    """Return the ``event_time`` histogram and quantiles, marking rows whose timestamp does not match their step."""
    require_columns(df, ["event_time"], "the table")
    if not all(0 <= q <= 1 for q in quantiles):
        raise ValueError(f"quantiles must be in [0, 1], got {list(quantiles)}")
    time = col("event_time").cast("timestamp_ntz")
    matches_step = (
        time.eqNullSafe(step_to_timestamp(col("step")))
        if ("step", "int") in df.dtypes
        else lit(False)
    )
    times_df = df.select(
        lit(0).alias("series"),
        to_micros(time).alias("value"),
        matches_step.alias("on_step"),
    )
    histogram = Histogram(
        times_df, mark="int(NOT on_step)", first_bins=f"value div {MICROS_PER_STEP}"
    )
    return histogram, histogram.quantiles(quantiles).get(0, [None] * len(quantiles))


@dataclass(frozen=True)
class Cutoffs:
    """Validation starts at ``t1`` and test at ``t2``, in epoch microseconds; ``rows`` counts non-null timestamps.

    Parquet predicate pushdown works on integers but not on ``timestamp_ntz``. When every timestamp
    matches its row's step, ``by_step`` is set and the splits filter on ``step`` instead.
    """

    rows: int
    t1: int | None
    t2: int | None
    by_step: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, quantiles: tuple[float, float] = SPLIT_QUANTILES
    ) -> "Cutoffs":
        """Compute the cutoffs at two exact quantiles of ``event_time``."""
        histogram, (t1, t2) = _compute_time_distribution(df, quantiles)
        return cls(
            histogram.rows(0),
            t1,
            t2,
            by_step=t1 is not None and histogram.marked(0) == 0,
        )

    def require_increasing(self) -> "Cutoffs":
        """Raise unless the validation period starts before the test period."""
        if self.t1 is None or self.t1 >= self.t2:
            raise ValueError(
                f"the validation period must start before the test period, got {self}"
            )
        return self

    def holds(self, split: str) -> Column:
        """Return a predicate for the rows in ``split`` that can be pushed down to the file scan."""
        if self.by_step:
            time = col("step")
            t1 = first_step_at_or_after(self.t1)
            t2 = first_step_at_or_after(self.t2)
        else:
            time = col("event_time").cast("timestamp_ntz")
            t1 = timestamp_literal(self.t1)
            t2 = timestamp_literal(self.t2)
        predicates = {
            "train": time < t1,
            "valid": (time >= t1) & (time < t2),
            "test": time >= t2,
        }
        return col("event_time").isNotNull() & predicates[split]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split`` column, dropping rows with a null ``event_time``."""
        split = (
            when(self.holds("train"), "train")
            .when(self.holds("test"), "test")
            .otherwise("valid")
        )
        return df.filter("event_time IS NOT NULL").withColumn("split", split)

    def labelled(self, df: DataFrame, split: str | None = None) -> DataFrame:
        """Return the labelled rows of one split, or of all three, with a ``split`` column."""
        labelled_df = df.filter("label IS NOT NULL")
        return (
            labelled_df.filter(self.holds(split)).withColumn("split", lit(split))
            if split
            else self.assign(labelled_df)
        )


def summarize_splits(df: DataFrame) -> DataFrame:
    """Return the row count, fraud rate and time range of all three splits, including empty ones."""
    rows = df.selectExpr("split AS name", "1L AS n", "label", "event_time")
    split_ids = df.sparkSession.range(len(SPLITS), numPartitions=1)
    placeholder_rows = split_ids.selectExpr(
        f"{literal_at(SPLITS, 'int(id)')} AS name", "0L AS n"
    )
    agg_exprs = (
        "sum(n) AS n",
        "coalesce(avg(label), 0D) AS fraud_rate",
        "min(event_time) AS tmin",
        "max(event_time) AS tmax",
    )
    return (
        rows.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("name")
        .agg(*map(expr, agg_exprs))
    )


def validate_splits(summary: DataFrame) -> dict[str, dict]:
    """Raise if the splits overlap in time; otherwise return the summary as a dict keyed by split name."""
    tmin, tmax = col("tmin"), col("tmax")
    entry = struct(
        "name",
        "n",
        "fraud_rate",
        format_timestamp(tmin).alias("tmin"),
        format_timestamp(tmax).alias("tmax"),
    )
    ranges_df = summary.select(
        entry.alias("entry"),
        to_micros(tmin).alias("start"),
        to_micros(tmax).alias("end"),
    )
    splits = sorted(
        ranges_df.collect(), key=lambda split: SPLITS.index(split.entry.name)
    )
    for earlier, later in pairwise(split for split in splits if split.entry.n):
        if earlier.end >= later.start:
            raise ValueError(
                f"the splits overlap in time: {earlier.entry} and {later.entry}"
            )
    return {split.entry.name: split.entry.asDict() for split in splits}
