"""Test marker files and checkpoint storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from ledgersieve.sources.storage import (
    checkpoint_df,
    read_marker,
    shared_folder,
    write_table,
)


def test_truncated_marker_reads_as_empty(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "marker.json").write_text('{"inputs": "ra')
    assert read_marker(spark, str(tmp_path / "marker.json")) == {}


def test_checkpoint_df_writes_to_shared_directory(spark):
    checkpoint_dir = Path(shared_folder(spark).removeprefix("file:"))
    existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
    checkpointed_df = checkpoint_df(spark.range(10, numPartitions=2))
    assert len(set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files) == 2
    assert checkpointed_df.count() == 10


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
