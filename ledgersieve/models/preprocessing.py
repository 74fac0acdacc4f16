"""Imputation, scaling and class weights, all fitted on the training period only.

MLlib's ``Imputer`` uses an approximate median without interpolation, and its ``StandardScaler`` uses the
sample standard deviation. These implementations are exact and are applied as plain column expressions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgersieve.functions.sql import literal, numeric
from ledgersieve.operators.histogram import ColumnHistogram
from ledgersieve.sources.storage import collect_single_row


@dataclass(frozen=True)
class MedianImputer:
    """Imputes missing values with the median. ``medians`` omits features with no training values."""

    medians: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "MedianImputer":
        """Compute the exact median of each feature, ignoring null and NaN."""
        quantiles = ColumnHistogram(
            train_df, [numeric(name) for name in features]
        ).quantiles([0.5])
        return cls(
            {
                name: quantiles[series][0]
                for series, name in enumerate(features)
                if series in quantiles
            }
        )

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that imputes each fitted feature."""
        return {
            name: f"coalesce({numeric(name)}, {literal(median)})"
            for name, median in self.medians.items()
        }

    def transform(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace ``features`` with their imputed values. Features with no fitted median become null."""
        return _replace_features(df, features, self.expressions())


@dataclass(frozen=True)
class Standardizer:
    """Imputes missing values, then centres and scales. Constant features use a scale of 1."""

    medians: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Standardizer":
        """Compute the medians, then the mean and population standard deviation of the imputed values."""
        imputer = MedianImputer.fit(train_df, features)
        medians, means, scales = imputer.medians, {}, {}
        if medians:
            # Moments about the median make a constant feature's stddev exactly zero. The mean lies within
            # one stddev of the median, so subtracting its square from the mean square loses no precision.
            offsets = [
                f"{imputed_expr} - {literal(medians[name])}"
                for name, imputed_expr in imputer.expressions().items()
            ]
            sum_exprs = [
                f"array(sum({offset}), sum(({offset}) * ({offset})))"
                for offset in offsets
            ]
            row_count, *moments = collect_single_row(
                train_df.selectExpr("count(*)", *sum_exprs)
            )
            for name, (total, sum_squares) in zip(medians, moments, strict=True):
                offset = total / row_count
                stddev = math.sqrt(max(sum_squares / row_count - offset * offset, 0.0))
                means[name], scales[name] = medians[name] + offset, stddev or 1.0
        return cls(medians, means, scales)

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that imputes and scales each fitted feature."""
        return {
            name: f"(({imputed_expr} - {literal(self.means[name])}) / {literal(self.scales[name])})"
            for name, imputed_expr in MedianImputer(self.medians).expressions().items()
        }

    def transform(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Replace ``features`` with their z-scores. Features with no fitted median become null."""
        return _replace_features(df, features, self.expressions())


def _replace_features(
    df: DataFrame, features: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    return df.withColumns(
        {name: expr(expressions.get(name, "double(NULL)")) for name in features}
    )


class ClassSizes(NamedTuple):
    """Training row counts per class, indexed by label."""

    honest: int
    frauds: int

    @classmethod
    def of(cls, train_df: DataFrame) -> "ClassSizes":
        """Count the rows in each class."""
        return cls(
            *collect_single_row(
                train_df.selectExpr("count_if(label = 0)", "count_if(label = 1)")
            )
        )

    @property
    def rows(self) -> int:
        return self.honest + self.frauds

    def balanced_weight(self, label: int) -> float | None:
        """Return the weight that gives each class half of the total, or ``None`` if the class is absent."""
        return self.rows / (2 * self[label]) if self[label] else None

    def tree_weight(self, label: int) -> float:
        """Return the class weight that upweights fraud rows to match the total weight of non-fraud rows."""
        return self.honest / max(self.frauds, 1) if label else 1.0

    def require_both(self) -> "ClassSizes":
        """Raise ``ValueError`` unless both classes are present."""
        if not all(self):
            raise ValueError(f"training needs both classes, got {self}")
        return self
