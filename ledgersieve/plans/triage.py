"""Resumable end-to-end pipeline from raw transactions to the review queue."""

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.plans.evaluation import Policy
from ledgersieve.plans.features import store_features
from ledgersieve.plans.ingest import ingest_csv, ingest_table
from ledgersieve.plans.release import FINAL_POLICY, package_release
from ledgersieve.plans.training import TrainingOptions, train_models
from ledgersieve.sources.predictions import TREES, PredictionFolder
from ledgersieve.sources.storage import (
    fingerprint_files,
    read_marker,
    read_table,
    write_json,
)

log = logging.getLogger(__name__)


def run_triage(
    spark: SparkSession,
    source: str,
    out: str,
    options: TrainingOptions = TrainingOptions(),
    policy: Policy = FINAL_POLICY,
    csv: bool = False,
    separator: str | None = None,
) -> DataFrame:
    """Ingest ``source``, build features, train the tree model and package its review queue, all under ``out``.

    Each stage writes a completion marker to ``out/stages`` once its output is complete. A later run skips a stage
    if its input and settings are unchanged, and otherwise reruns it and all downstream stages.
    """
    ingest = partial(ingest_csv, separator=separator) if csv else ingest_table

    def read_output(table_name: str) -> DataFrame:
        return read_table(spark, f"{out}/{table_name}")

    stages = (
        ("ingest", (csv, separator), lambda: ingest(spark, source, out)),
        (
            "features",
            None,
            lambda: store_features(read_output("events"), f"{out}/features"),
        ),
        (
            "train",
            options,
            lambda: train_models(read_output("features"), out, [TREES], options),
        ),
        (
            "package",
            policy,
            lambda: package_release(
                PredictionFolder(spark, out).read(TREES, "test"), out, policy
            ),
        ),
    )
    upstream_version = fingerprint_files(spark, source)
    for stage_name, settings, action in stages:
        upstream_version = _run_stage_once(
            spark,
            f"{out}/stages/{stage_name}.json",
            f"{upstream_version} {settings}",
            action,
        )
    return read_output("review_queue")


def _run_stage_once(
    spark: SparkSession, marker_path: str, inputs: str, action: Callable[[], object]
) -> str:
    """Run ``action`` unless it has already completed for these ``inputs``, and return the completed run's id."""
    marker = read_marker(spark, marker_path)
    if marker.get("inputs") == inputs:
        log.info("skipping the finished stage %s", marker_path)
        return marker["run"]
    log.info("running the stage %s", marker_path)
    write_json(spark, marker_path, {})
    action()
    run_id = uuid.uuid4().hex
    write_json(spark, marker_path, {"inputs": inputs, "run": run_id})
    return run_id
