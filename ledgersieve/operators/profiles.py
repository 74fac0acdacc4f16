"""Data profiling for event and feature tables: row counts, ranges, missing values and drift."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    nullifzero,
    row_number,
    when,
)

from ledgersieve.functions.sql import literal, literal_array, numeric, quoted
from ledgersieve.operators.features import feature_columns
from ledgersieve.operators.histogram import Histogram
from ledgersieve.operators.history import RECEIVER, SENDER
from ledgersieve.operators.splits import SPLITS
from ledgersieve.sources.storage import create_local_df

_COLUMN_PROFILE_SQL = """
    struct(
      {name} AS column_name,
      count(*) AS n,
      count(*) - count({column}) AS n_null,
      double(min({column})) AS min_value,
      double(max({column})) AS max_value,
      try_divide(sum(double({column})), count({column})) AS mean_value)"""


def event_quality_metrics() -> list[Column]:
    """Return event aggregates: row count, fraud rate, and null counts for amounts and accounts."""
    return _quality_metrics(
        {f"miss_{name}": name for name in ("amount", "entity_orig", "entity_dest")}
    )


def event_profile_metrics() -> list[Column]:
    """Return the :func:`event_quality_metrics` aggregates plus the event time range."""
    count, fraud_rate, *null_counts = event_quality_metrics()
    time_range = F.min("event_time").alias("first_time"), F.max("event_time").alias(
        "last_time"
    )
    return [count, fraud_rate, *time_range, *null_counts]


def feature_quality_metrics() -> list[Column]:
    """Return model table aggregates: row count, fraud rate, and null counts for amount and recency."""
    return _quality_metrics(
        {
            f"null_{name}": name
            for name in ("amount", SENDER.recency_column, RECEIVER.recency_column)
        }
    )


def _quality_metrics(columns_by_alias: Mapping[str, str]) -> list[Column]:
    null_count_exprs = [
        f"count_if({column} IS NULL) AS {alias}"
        for alias, column in columns_by_alias.items()
    ]
    return [
        expr(sql)
        for sql in ("count(*) AS n", "avg(label) AS fraud_rate", *null_count_exprs)
    ]


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with its null count, range and mean, computed in a single pass."""
    profiles = [
        expr(_COLUMN_PROFILE_SQL.format(name=literal(name), column=quoted(name)))
        for name in columns
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def top_event_types(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent event types. Values are not normalized, so misspellings stay visible."""
    order = [desc("n"), asc_nulls_last("event_type")]
    top_types = (
        events.groupBy("event_type")
        .agg(F.count("*").alias("n"))
        .orderBy(*order)
        .limit(limit)
    )
    return top_types.select(
        row_number().over(Window.orderBy(*order)).alias("rank"), "event_type", "n"
    )


def feature_drift(labelled_df: DataFrame) -> DataFrame:
    """Compute the null fraction, mean, standard deviation and median of each feature per ``split``.

    ``shift`` is the difference from the training mean, in training standard deviations.
    """
    features = feature_columns(labelled_df.drop("split"))
    feature_values = labelled_df.selectExpr(
        f"int(array_position({literal_array(SPLITS)}, split)) - 1 AS split_no",
        f"posexplode(array({', '.join(map(numeric, features))})) AS (feature_no, value)",
    ).selectExpr(f"split_no * {len(features)} + feature_no AS series", "value")

    median_by_series = {
        series: median
        for series, (median,) in Histogram(feature_values).quantiles([0.5]).items()
    }
    medians = create_local_df(
        labelled_df.sparkSession,
        [
            (series, *names, median_by_series.get(series))
            for series, names in enumerate(product(SPLITS, features))
        ],
        "series int, split string, feature string, median_value double",
    )
    # Special-case constant features so rounding error cannot produce a nonzero standard deviation.
    moments = feature_values.groupBy("series").agg(
        expr("avg(int(value IS NULL)) AS missing_frac"),
        expr("if(min(value) = max(value), min(value), avg(value)) AS mean_value"),
        expr("if(min(value) = max(value), 0D, stddev_pop(value)) AS std_value"),
    )

    def get_train_stat(name: str) -> Column:
        return F.max(when(col("split") == "train", col(name))).over(
            Window.partitionBy("feature")
        )

    scale = coalesce(nullifzero(get_train_stat("std_value")), lit(1.0))
    return (
        moments.join(broadcast(medians), "series")
        .select(
            "split",
            "feature",
            "missing_frac",
            "mean_value",
            "std_value",
            "median_value",
        )
        .withColumn("shift", (col("mean_value") - get_train_stat("mean_value")) / scale)
    )
