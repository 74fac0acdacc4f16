"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.sources.storage import scratch_folder, write_bytes
from ledgersieve.tuning import num_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()
_PYTHON_ROW_BYTES = 1 << 20
_OUTPUT_ROWS = 10_000


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. No-op if it was already submitted as an archive."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = f"{scratch_folder(spark, 'code')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It yields the columns of each output batch."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row's values. It yields zero or more rows. Rows are serialised with Arrow."""

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in split_batches(batches, _PYTHON_ROW_BYTES):
            rows = []
            for values in iter_rows(batch):
                for row in func(*values):
                    rows.append(row)
                    if len(rows) == _OUTPUT_ROWS:
                        yield list(zip(*rows))
                        rows = []
            if rows:
                yield list(zip(*rows))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    order: Sequence[str] = (),
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Apply ``func`` to sorted batches of complete groups, grouped by the integer column ``key``.

    Small groups are batched into one call. The caller must first split any group that is too large for a task.
    """

    def process_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in _rebatch_by_group(batches, key, batch_bytes):
            yield from func(batch)

    partitioned = df.repartition(
        num_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key, *order)
    return map_batches(partitioned, process_partition, schema)


def _rebatch_by_group(batches: Batches, key: str, batch_bytes: int) -> Batches:
    buffered, buffered_bytes = [], 0
    for batch in split_batches(batches, batch_bytes // 4):
        buffered_bytes += batch.nbytes
        last_group_start = run_bounds(batch[key].to_numpy())[-2]
        if buffered_bytes >= batch_bytes and last_group_start:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
            buffered_bytes = 0
            batch = batch[last_group_start:]
        buffered.append(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def split_batches(batches: Batches, target_bytes: int) -> Batches:
    """Split batches into even slices of at most ``target_bytes`` plus one row, however skewed the row sizes are."""
    for batch in filter(len, batches):
        offsets = lengths_to_offsets(sum(map(_row_bytes, batch.columns)))
        num_slices = -(-offsets[-1] // target_bytes)
        yield from (
            batch[start:end]
            for start, end in pairwise(
                run_bounds(offsets[:-1] * num_slices // offsets[-1])
            )
        )


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.full(len(column), 8)
    if pa.types.is_list(column.type):
        return 8 + 8 * column.value_lengths().fill_null(0).to_numpy()
    return 8 + pc.binary_length(column).fill_null(0).to_numpy()


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over rows as tuples of Python values, with lists as NumPy arrays. Numeric values must not be null."""
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def iter_groups(batch: pa.RecordBatch, key: str) -> Batches:
    """Iterate over slices of consecutive rows with the same ``key``."""
    return (
        batch[start:end] for start, end in pairwise(run_bounds(batch[key].to_numpy()))
    )


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row of each element of a ragged array with these row lengths."""
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    return row_idx, np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]


def unpack_binary_column(
    column: pa.Array, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat, zero-copy ``dtype`` view of a binary column without nulls, and its row offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. Inverse of :func:`unpack_binary_column`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def binary_column_to_matrix(column: pa.Array, dtype) -> np.ndarray:
    """Convert a binary column with equal-length rows to a matrix."""
    return unpack_binary_column(column, dtype)[0].reshape(len(column), -1)
