"""Test boosted trees: holdout accuracy, missing values, boosting rounds and model persistence."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from ledgersieve.queries import modelling
from ledgersieve.queries.tables import load
from ledgersieve.sources.storage import create_local_df
from tests import by_hand


def create_examples_df(spark, rows: list[tuple]) -> DataFrame:
    rows_with_ids = [(f"e{index}", *row) for index, row in enumerate(rows)]
    return create_local_df(spark, rows_with_ids, "event_id string, label int, x double")


def test_weighted_trees_balance_classes_and_meet_min_average_precision(
    spark, small_dir
):
    predictions_pdf = modelling.train_weighted_trees(spark, small_dir).toPandas()
    features_pdf = by_hand.add_split_column(
        pd.read_parquet(f"{small_dir}/custom_features.parquet")
    ).query("split != ''")
    assert sorted(predictions_pdf.split + predictions_pdf.event_id) == sorted(
        features_pdf.split + features_pdf.event_id
    )

    train_pdf = predictions_pdf[predictions_pdf.split == "train"]
    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    assert train_pdf.weight[train_pdf.y_true == 1].sum() == pytest.approx(
        (train_pdf.y_true == 0).sum()
    )
    assert predictions_pdf.weight[predictions_pdf.split != "train"].isna().all()
    assert 0.4 < np.average(train_pdf.p_uncal, weights=train_pdf.weight) < 0.6
    assert by_hand.average_precision(test_pdf.y_true, test_pdf.s_raw) >= 0.35
