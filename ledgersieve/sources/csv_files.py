"""Read CSV files with varying separators, line endings, compression and column order.

Each file's layout is detected from its header. Files with the same layout are then read together by
Spark's CSV reader, which supports line breaks in quoted fields. Invalid data in any file fails the read.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    when,
)

from ledgersieve.operators.events import RAW_FIELDS, RawField, resolve_fields
from ledgersieve.sources.storage import exists

SEPARATORS = (",", ";", "\t", "|")

_MAX_HEADER_CHARS = 1 << 16
_HEADER_ALIASES = {alias.lower() for field in RAW_FIELDS for alias in field.spellings}


class CsvLayout(NamedTuple):
    """A file's CSV dialect, column count (``width``) and the column indices of the eleven fields (``places``)."""

    separator: str
    line_end: str
    width: int
    places: tuple[int, ...]


def read_transactions(
    spark: SparkSession, path: str, separator: str | None = None, multiline: bool = True
) -> DataFrame:
    """Read a file, glob or directory (recursively) into the eleven typed fields plus a ``separator`` column.

    Empty fields become null, and steps and flags may be formatted like ``1.0``. Raises immediately if no file
    is found or a file is missing a field. In multiline mode each file is read by a single task; disable
    ``multiline`` to let Spark split very large uncompressed files.
    """
    files_by_layout = defaultdict(list)
    for first_line, files in _group_files_by_first_line(spark, path).items():
        try:
            files_by_layout[
                detect_layout(first_line, [separator] if separator else SEPARATORS)
            ] += files
        except ValueError as error:
            raise ValueError(
                f"{unquote(min(files))} cannot be loaded: {error}"
            ) from None
    return reduce(
        DataFrame.union,
        [
            _read_csv_files(spark, files, layout, multiline)
            for layout, files in files_by_layout.items()
        ],
    )


def detect_layout(first_line: str, separators: Sequence[str] = SEPARATORS) -> CsvLayout:
    """Detect the layout using the separator that matches the most fields. ``first_line`` excludes the line feed."""
    header, _, after_cr = first_line.partition("\r")
    columns_by_sep = {
        sep: next(csv.reader([header], delimiter=sep, skipinitialspace=True))
        for sep in separators
    }
    separator = max(
        columns_by_sep,
        key=lambda sep: len(
            _HEADER_ALIASES & {name.strip().lower() for name in columns_by_sep[sep]}
        ),
    )
    columns = columns_by_sep[separator]
    field_indices = tuple(map(columns.index, resolve_fields(columns).values()))
    return CsvLayout(
        separator,
        "\r" if after_cr else "\n" if header == first_line else "\r\n",
        len(columns),
        field_indices,
    )


def _group_files_by_first_line(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group non-empty files by first line. Collecting the paths is safe, as Spark's file index already holds them."""
    files_by_line = {}
    if exists(spark, path):
        lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
            "_metadata.file_block_start = 0"
        )
        lines_df = lines_df.selectExpr(
            "_metadata.file_path AS file", f"left(value, {_MAX_HEADER_CHARS}) AS line"
        )

        def extract_first_lines(batches):
            last_file = None
            for batch in batches:
                for file in batch["file"].unique():
                    if file.as_py() != last_file:
                        yield batch.slice(batch["file"].index(file).as_py(), 1)
                    last_file = file.as_py()

        files_by_line = dict(
            lines_df.mapInArrow(extract_first_lines, lines_df.schema)
            .groupBy("line")
            .agg(collect_list("file"))
            .collect()
        )
    if not files_by_line:
        raise FileNotFoundError(f"no CSV file at {path}")
    return files_by_line


def _read_csv_files(
    spark: SparkSession, files: Sequence[str], layout: CsvLayout, multiline: bool
) -> DataFrame:
    columns = [f"c{index}" for index in range(layout.width)]
    df = spark.read.option("columnPruning", False).csv(
        [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files],
        schema=", ".join(f"{name} string" for name in [*columns, "malformed"]),
        sep=layout.separator,
        # Pass only the last character: with a full CRLF, the parser also rewrites line breaks in quoted fields.
        lineSep=layout.line_end[-1],
        header=True,
        multiLine=multiline,
        escape='"',
        columnNameOfCorruptRecord="malformed",
        unescapedQuoteHandling="RAISE_ERROR",
    )
    is_blank = concat_ws("", *columns) == "\r"
    malformed_error = raise_error(
        format_string("malformed record in %s: %s", "_metadata.file_path", "malformed")
    )
    df = df.filter(
        when(isnull("malformed"), True).when(is_blank, False).otherwise(malformed_error)
    )
    if layout.line_end == "\r\n":
        df = df.withColumn(columns[-1], regexp_replace(columns[-1], r"\r\z", ""))
    fields = [
        _cast_field(nullif(columns[index], lit("")), field)
        for field, index in zip(RAW_FIELDS, layout.places)
    ]
    return df.select(*fields, lit(layout.separator).alias("separator"))


def _cast_field(raw_col: Column, field: RawField) -> Column:
    if field.type == "string":
        return raw_col.alias(field.name)
    double_col = raw_col.try_cast("double")
    typed_col = double_col.try_cast(field.type)
    error_message = format_string(
        f"'%s' is no valid {field.name}, in %s", raw_col, col("_metadata.file_path")
    )
    return (
        when(raw_col.isNull() | (typed_col - double_col == 0), typed_col)
        .otherwise(raise_error(error_message))
        .alias(field.name)
    )
