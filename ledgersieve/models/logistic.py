"""Baseline model: class-balanced logistic regression with an L2 penalty on standardised features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, rand

from ledgersieve.functions.probability import sigmoid
from ledgersieve.functions.sql import literal, literal_at
from ledgersieve.models.calibration import Calibrator, fit_calibrator, load_calibrator
from ledgersieve.models.newton import MAX_ITERATIONS, minimise_log_loss
from ledgersieve.models.preprocessing import ClassSizes, Standardizer
from ledgersieve.sources.predictions import LOGISTIC, RAW_SCORE
from ledgersieve.sources.storage import checkpoint_df, read_json, write_json
from ledgersieve.validation import require_columns

# With at least this many rows, warm-start the solver on data downsampled by ``_DOWNSAMPLE_FACTOR``.
_THIN_FROM_ROWS = 500_000
_DOWNSAMPLE_FACTOR = 16


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model with its preprocessing. Scoring uses column expressions, for both batch and streaming."""

    standardizer: Standardizer
    coefficients: dict[str, float]
    intercept: float
    objective: float
    calibrator: Calibrator | None = None

    @property
    def features(self) -> list[str]:
        """The names of the model's input features."""
        return list(self.coefficients)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the log-odds ``s_raw``, the probability ``p_uncal`` and, if calibrated, ``p_cal``."""
        require_columns(df, self.coefficients, "the table to score")
        feature_exprs = self.standardizer.expressions()
        terms = [
            f"{literal(weight)} * {feature_exprs[name]}"
            for name, weight in self.coefficients.items()
        ]
        df = df.withColumn(
            RAW_SCORE, F.expr(" + ".join([literal(self.intercept), *terms]))
        )
        df = df.withColumn("p_uncal", sigmoid(col(RAW_SCORE)))
        return self.calibrator.transform(df) if self.calibrator else df

    def calibrated(self, valid: DataFrame, method: str = "sigmoid") -> "LogisticModel":
        """Return a copy with the same coefficients and a calibrator fitted on the labelled rows of ``valid``."""
        scores_df = checkpoint_df(self.score(valid).select(RAW_SCORE, "label"))
        return replace(
            self, calibrator=fit_calibrator(scores_df, method, label_col="label")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model, with its preprocessing and calibrator, to ``folder``."""
        if self.calibrator:
            self.calibrator.save(spark, folder)
        fields = asdict(replace(self, calibrator=None)) | {
            "calibrator": self.calibrator is not None
        }
        write_json(spark, f"{folder}/model.json", {"kind": LOGISTIC, **fields})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        """Load a model written by :meth:`save`. The loaded model produces identical scores."""
        fields = read_json(spark, f"{folder}/model.json")
        return cls(
            Standardizer(**fields["standardizer"]),
            fields["coefficients"],
            fields["intercept"],
            fields["objective"],
            load_calibrator(spark, folder) if fields["calibrator"] else None,
        )


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    c: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticModel:
    """Fit on labelled rows by minimising the class-balanced log loss plus the L2 penalty ``||w||^2 / (2 * c)``."""
    return fit_logistic_path(train, features, [c], max_iterations)[0]


def fit_logistic_path(
    train: DataFrame,
    features: Sequence[str],
    cs: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
) -> list[LogisticModel]:
    """Fit one model per value in ``cs``, sharing the passes over the data."""
    if min(cs) <= 0:
        raise ValueError(f"c must be positive, got {list(cs)}")
    class_sizes = ClassSizes.of(train).require_both()
    standardizer = Standardizer.fit(train, features)
    feature_exprs = standardizer.expressions()
    examples_df = train.selectExpr(
        "double(label) AS target",
        f"{literal_at(map(class_sizes.balanced_weight, (0, 1)), 'int(label)')} AS weight",
        *[f"{expr} AS input_{i}" for i, expr in enumerate(feature_exprs.values())],
    )
    models = []
    sample_df = (
        _downsample_by_weight(examples_df)
        if class_sizes.rows >= _THIN_FROM_ROWS
        else None
    )
    for solution in minimise_log_loss(
        examples_df, [1 / c for c in cs], max_iterations, rough=sample_df
    ):
        intercept, *coefficients = solution.weights.tolist()
        coefficients_by_feature = dict(zip(feature_exprs, coefficients, strict=True))
        models.append(
            LogisticModel(
                standardizer, coefficients_by_feature, intercept, solution.objective
            )
        )
    return models


def _downsample_by_weight(examples_df: DataFrame) -> DataFrame:
    """Sample rows in proportion to their weights (mean 1) and reweight them. A rare class is kept in full."""
    sample_df = examples_df.filter(rand(0) * _DOWNSAMPLE_FACTOR < col("weight"))
    return sample_df.withColumn("weight", greatest("weight", lit(_DOWNSAMPLE_FACTOR)))
