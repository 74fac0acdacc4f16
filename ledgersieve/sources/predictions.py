"""Prediction tables written by training and read by evaluation, one per model and held-out split."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersieve.sources.storage import read_table, write_table
from ledgersieve.validation import require_choice

LOGISTIC, TREES = "logistic", "hgb"
HELD_OUT_SPLITS = ("valid", "test")

ROW_COLUMNS = ("event_id", "event_time", "y_true")
RAW_SCORE = "s_raw"
SCORE_COLUMNS = {LOGISTIC: ("p_uncal", "p_cal"), TREES: ("p_uncal", RAW_SCORE)}
# Default ranking score for each model.
MAIN_SCORE = {LOGISTIC: "p_cal", TREES: RAW_SCORE}
# Features included in tree predictions as context for analysts reviewing the queue.
CONTEXT_COLUMNS = ("amount", "orig_cnt_24h", "pair_cnt_24h")

_FILE_PREFIX = {LOGISTIC: "logit", TREES: "tree"}


def union_splits(dfs_by_split: Mapping[str, DataFrame]) -> DataFrame:
    """Union one model's per-split DataFrames, adding a leading ``split`` column."""
    return reduce(
        DataFrame.union,
        [
            df.select(lit(split).alias("split"), "*")
            for split, df in dfs_by_split.items()
        ],
    )


@dataclass
class PredictionFolder:
    """A directory containing ``logit_preds_<split>.parquet`` and ``tree_preds_<split>.parquet``."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def path(self, model: str, split: str) -> str:
        """Return the table path for a model and split."""
        require_choice(model, _FILE_PREFIX, "the model")
        return f"{self.folder}/{_FILE_PREFIX[model]}_preds_{split}.parquet"

    def read(self, model: str, split: str) -> DataFrame:
        """Read the table for a model and split. Raises if it is missing."""
        path = self.path(model, split)
        if path not in self._opened:
            self._opened[path] = read_table(self.spark, path)
        return self._opened[path]

    def read_splits(self, model: str) -> dict[str, DataFrame]:
        """Read a model's validation and test tables, keyed by split."""
        return {split: self.read(model, split) for split in HELD_OUT_SPLITS}

    def read_all(self) -> dict[str, dict[str, DataFrame]]:
        """Read all four tables, keyed by model and then by split."""
        return {model: self.read_splits(model) for model in SCORE_COLUMNS}

    def write(self, scored_df: DataFrame, model: str, split: str) -> DataFrame:
        """Overwrite one table with the prediction columns of scored, labelled feature rows."""
        context_exprs = (
            [f"double({name}) AS {name}" for name in CONTEXT_COLUMNS]
            if model == TREES
            else []
        )
        predictions_df = scored_df.selectExpr(
            "event_id",
            "event_time",
            "bigint(label) AS y_true",
            *SCORE_COLUMNS[model],
            *context_exprs,
        )
        path = self.path(model, split)
        self._opened[path] = write_table(predictions_df, path)
        return self._opened[path]
