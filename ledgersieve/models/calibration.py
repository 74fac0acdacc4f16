"""Calibrators that map a frozen model's raw scores to probabilities, fitted on the validation set."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgersieve.functions.probability import sigmoid
from ledgersieve.functions.sql import literal, literal_at
from ledgersieve.models.newton import minimise_log_loss
from ledgersieve.operators.scores import Scores, select_scores
from ledgersieve.sources.predictions import RAW_SCORE
from ledgersieve.sources.storage import read_json, write_json
from ledgersieve.validation import require_choice


@dataclass(frozen=True)
class SigmoidCalibrator:
    """Platt scaling: ``p_cal`` is the sigmoid of ``slope * s_raw + intercept``."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, validation_df: DataFrame, label_col: str = "y_true"
    ) -> "SigmoidCalibrator":
        """Fit against Platt's smoothed targets, which keep the slope finite on separable data."""
        scores = Scores(
            {"valid": select_scores(validation_df, RAW_SCORE, label_col=label_col)}
        )
        num_rows = scores.size("valid")
        num_frauds = scores.frauds("valid")
        targets = 1 / (num_rows - num_frauds + 2), (num_frauds + 1) / (num_frauds + 2)
        bins = scores.bins("valid")
        min_score = bins[0].low
        score_range = bins[-1].high - bins[0].low
        base_rate = (
            targets[0] * (num_rows - num_frauds) + targets[1] * num_frauds
        ) / num_rows
        base_log_odds = math.log(base_rate / (1 - base_rate))
        if score_range == 0:
            return cls(0.0, base_log_odds)
        # Min-max scale the scores to [0, 1] so their magnitude cannot hurt the numerical precision of the fit.
        examples = scores.rows.selectExpr(
            f"{literal_at(targets, 'int(y_true)')} AS target",
            "1D AS weight",
            f"(score - {literal(min_score)}) / {literal(score_range)} AS input",
        )
        scaled_intercept, scaled_slope = minimise_log_loss(
            examples, first_intercept=base_log_odds
        )[0].weights.tolist()
        return cls(
            scaled_slope / score_range,
            scaled_intercept - scaled_slope / score_range * min_score,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the calibrated probability ``p_cal``, computed from ``s_raw``."""
        return df.withColumn(
            "p_cal", sigmoid(col(RAW_SCORE) * self.slope + self.intercept)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the calibrator in the format read by :func:`load_calibrator`."""
        write_json(
            spark, f"{folder}/calibrator.json", {"method": "sigmoid", **asdict(self)}
        )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Isotonic regression, interpolated linearly between validation scores and constant outside their range."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(
        cls, validation_df: DataFrame, label_col: str = "y_true"
    ) -> "IsotonicCalibrator":
        """Fit an exact isotonic regression, without binning.

        Rows are aggregated by score first, so tied scores cannot skew a task. MLlib then fits each
        score range in parallel and merges only the breakpoints of those fits, which are few.
        """
        scores_df = Scores(
            {"valid": select_scores(validation_df, RAW_SCORE, label_col=label_col)}
        ).rows
        agg_df = scores_df.groupBy(col("score").alias(RAW_SCORE)).agg(
            expr("avg(y_true) AS label"), expr("double(count(*)) AS weight")
        )
        return cls(
            IsotonicRegression(
                featuresCol=RAW_SCORE, weightCol="weight", predictionCol="p_cal"
            ).fit(agg_df)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the calibrated probability ``p_cal``, computed from ``s_raw``."""
        return self.model.transform(df.drop("p_cal"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the calibrator in the format read by :func:`load_calibrator`."""
        self.model.write().overwrite().save(f"{folder}/isotonic")
        write_json(spark, f"{folder}/calibrator.json", {"method": "isotonic"})


Calibrator = SigmoidCalibrator | IsotonicCalibrator
CALIBRATORS = {"sigmoid": SigmoidCalibrator, "isotonic": IsotonicCalibrator}


def fit_calibrator(
    validation_df: DataFrame, method: str, label_col: str = "y_true"
) -> Calibrator:
    """Fit the calibrator named by ``method`` on the ``s_raw`` scores and labels in ``validation_df``."""
    require_choice(method, CALIBRATORS, "the calibration")
    return CALIBRATORS[method].fit(validation_df, label_col)


def load_calibrator(spark: SparkSession, folder: str) -> Calibrator:
    """Load a saved sigmoid or isotonic calibrator."""
    metadata = read_json(spark, f"{folder}/calibrator.json")
    if metadata.pop("method") == "sigmoid":
        return SigmoidCalibrator(**metadata)
    return IsotonicCalibrator(IsotonicRegressionModel.load(f"{folder}/isotonic"))
