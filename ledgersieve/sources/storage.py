"""I/O helpers for tables, JSON documents and scratch space on any Hadoop-compatible file system."""

import json
import math
import tempfile
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_PROFILE_FORMAT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# Expected entries in a table directory: data files, partitions, and marker files that readers skip.
_TABLE_ENTRY_GLOB = "{part-*,*=*,_*,.*}"
_SHARED_FOLDER_LOCK = threading.Lock()
# Keep row groups small even when individual rows are large, since readers and writers buffer a whole group.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Unlike Snappy, zstd compresses hexadecimal IDs to half their size.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_STAGING_WRITE_OPTIONS = COMPRESSION_OPTIONS | SMALL_ROW_GROUP_OPTIONS
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, which may be a glob pattern."""
    return bool(_glob(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob(spark, pattern)]


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``path`` is added, removed or rewritten."""
    if not exists(spark, path):
        raise FileNotFoundError(f"nothing at {path}")
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    file_count, listing_hash = collect_single_row(
        files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
    )
    return f"{path} files={file_count} listing={listing_hash}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document as a single JSON file, overwriting any existing one."""
    write_bytes(
        spark, path, f"{json.dumps(_to_json_safe(document), indent=2)}\n".encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no document at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict:
    """Read a progress marker, returning an empty dict if it is missing or was truncated by an interrupted write."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return {}


def _to_json_safe(value: Any) -> Any:
    """Convert non-finite floats, which JSON does not support, to strings, matching Spark's JSON writer."""
    if isinstance(value, dict):
        return {key: _to_json_safe(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [_to_json_safe(item) for item in value]
    if isinstance(value, float) and not math.isfinite(value):
        return json.dumps(value)
    return value


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(path)


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything but a Spark-written table, to prevent data loss from a mistyped path."""
    if is_file(spark, path) or len(_glob(spark, f"{path}/*")) > len(
        _glob(spark, f"{path}/{_TABLE_ENTRY_GLOB}")
    ):
        raise FileExistsError(
            f"{path} is not replaced, because it holds something other than a table"
        )


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if overwriting the table at ``target`` would delete the input at ``source``."""
    if f"{_qualify_path(spark, source)}/".startswith(
        f"{_qualify_path(spark, target)}/"
    ):
        raise ValueError(
            f"{target} cannot be replaced, because the input {source} is read from it"
        )


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, partitionBy=partition_by)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.to(df.schema.toNullable()) if partition_by else written_df


def write_table_with_profile(
    df: DataFrame, path: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Write a table with :func:`write_table` and save aggregates from the same pass to its ``_profile.json``."""
    observation = Observation()
    profile = to_json(struct(*aggregates), _PROFILE_FORMAT).alias("profile")
    written_df = write_table(df.observe(observation, profile), path)
    write_json(
        df.sparkSession, f"{path}/_profile.json", json.loads(observation.get["profile"])
    )
    return written_df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of parameters or totals, using Arrow to avoid starting a Python worker.

    Each row is either a sequence of all values in schema order, or a mapping in which omitted columns are null.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_single_row(df: DataFrame) -> Row:
    """Collect a DataFrame that must contain exactly one row and return that row."""
    (row,) = df.collect()
    return row


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a fixed-size summary on the driver so it can be reused without recomputation."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster must name one, because
    its executors share no disk.
    """
    sc = spark.sparkContext
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not (
                sc.master == "local" or sc.master.startswith("local[")
            ):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="ledgersieve-")
            )
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Stage a large DataFrame as Parquet. Like :func:`checkpoint_df`, but with compression and column pruning.

    Upstream shuffle files are no longer needed after the write, so they are cleaned up.
    """
    spark = df.sparkSession
    path = path or scratch_folder(spark, "staged")
    cleanup_was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true"
    if not cleanup_was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        df.write.options(**_STAGING_WRITE_OPTIONS).parquet(path)
    finally:
        if not cleanup_was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)
    return spark.read.schema(df.schema).parquet(path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


class ScratchSpace:
    """A temporary directory under the shared directory for a job's intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        self._folder = scratch_folder(spark, prefix)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        remove_temp_folder(self.spark, self._folder)

    def path(self, name: str) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as a staging table that is deleted with the scratch directory."""
        return stage(df, self.path(name))
