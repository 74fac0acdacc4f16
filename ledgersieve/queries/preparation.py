"""Queries that split a feature table by time and preprocess it for training."""

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.functions.clock import timestamp_literal
from ledgersieve.models.preprocessing import ClassSizes, MedianImputer, Standardizer
from ledgersieve.operators import features, profiles
from ledgersieve.operators.splits import Cutoffs
from ledgersieve.plans.training import write_split_summary, write_splits
from ledgersieve.queries.tables import load, load_events
from ledgersieve.sources.storage import create_local_df, scratch_folder


def time_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cutoff times that assign 70% of transactions to training and 15% to validation."""
    cutoffs = Cutoffs.of(load_events(spark, data_dir)).require_increasing()
    cutoff_cols = {
        "t1": timestamp_literal(cutoffs.t1),
        "t2": timestamp_literal(cutoffs.t2),
    }
    return create_local_df(spark, [(cutoffs.rows,)], "n bigint").withColumns(
        cutoff_cols
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, fraud rate and time range of the three splits, and check that they do not overlap."""
    events_df = load_events(spark, data_dir)
    return write_split_summary(
        events_df,
        Cutoffs.of(events_df),
        f"{scratch_folder(spark, 'splits')}/split_summary.json",
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write time-based splits of the custom feature table and return each row's split assignment."""
    splits_df = write_splits(
        load(spark, data_dir, "custom_features"), scratch_folder(spark, "splits")
    )
    return splits_df.select("split", "event_id", "event_time", "label")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the numeric feature matrix from the table's available feature columns."""
    return features.feature_matrix(load(spark, data_dir, "custom_features"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training weights that correct for class imbalance."""
    features_df = load(spark, data_dir, "custom_features")
    sizes = ClassSizes.of(Cutoffs.of(features_df).labelled(features_df, "train"))
    rows = [
        (label, sizes[label], sizes.balanced_weight(label), sizes.tree_weight(label))
        for label in (0, 1)
    ]
    return create_local_df(
        spark,
        rows,
        "label int, n_class bigint, balanced_weight double, tree_weight double",
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in all splits with the training medians."""
    return _preprocess(load(spark, data_dir, "custom_features"), MedianImputer)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values, then standardize all splits with the training means and standard deviations."""
    return _preprocess(load(spark, data_dir, "custom_features"), Standardizer)


def _preprocess(
    table: DataFrame, step: type[MedianImputer | Standardizer]
) -> DataFrame:
    cutoffs = Cutoffs.of(table)
    feature_cols = features.feature_columns(table)
    transformer = step.fit(cutoffs.labelled(table, "train"), feature_cols)
    return transformer.transform(cutoffs.labelled(table), feature_cols).select(
        "split", "event_id", *feature_cols
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training split to the validation and test splits."""
    features_df = load(spark, data_dir, "custom_features")
    return profiles.feature_drift(Cutoffs.of(features_df).labelled(features_df))
