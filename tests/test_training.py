"""Test the training job's outputs and input validation."""

import pandas as pd
import pytest
from pyspark.sql.functions import lit
from ledgersieve.plans.training import TrainingOptions, write_splits, train_models
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import exists, read_table
from tests.building import settings


def test_train_models_rejects_invalid_input_before_writing(spark, awkward_dir, out):
    features_df = load(spark, awkward_dir, "custom_features")
    with pytest.raises(ValueError, match="no feature"):
        train_models(features_df.select("event_id", "event_time", "label", "step"), out)
    with pytest.raises(ValueError, match="pair_cnt_24h"):
        train_models(features_df.drop("pair_cnt_24h"), out)
    with pytest.raises(ValueError, match="must start before"):
        train_models(features_df, out, options=TrainingOptions(quantiles=(0.8, 0.8)))
    with pytest.raises(ValueError, match="forest"):
        train_models(features_df, out, ["forest"])
    with pytest.raises(ValueError, match="numeric.*remark"):
        train_models(features_df.withColumn("remark", lit("text")), out)
    assert not exists(spark, out)


def test_write_splits_partitions_by_split_and_preserves_columns(
    spark, awkward_dir, out
):
    features_df = load(spark, awkward_dir, "custom_features")
    row_counts = dict(write_splits(features_df, out).groupBy("split").count().collect())
    assert len(row_counts) == 3
    for split, row_count in row_counts.items():
        split_df = read_table(spark, f"{out}/split={split}")
        assert (split_df.columns, split_df.count()) == (features_df.columns, row_count)
