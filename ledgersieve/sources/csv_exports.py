"""Line-level validation of CSV exports with headers, so invalid files can be rejected and the rest loaded.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. This module
instead reads the files as a table of lines: ``file_name``, 1-based ``line_no`` and ``line_text``. Each
header becomes a row of column positions that is joined to the file's lines, so one large file is parsed
with the same parallelism as many small ones. Multiline records are not supported.
"""

import re
import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, expr

from ledgersieve.functions.sql import literal
from ledgersieve.operators.events import RAW_FIELDS, RawField
from ledgersieve.operators.skew import join_lookup
from ledgersieve.sources.storage import ScratchSpace, exists

_INTEGER_PATTERN = literal(r"^ *[+-]?[0-9]+ *\z")
_DECIMAL_PATTERN = literal(
    r"^ *[+-]?(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)

# All header aliases are ASCII. Spark's lower() would spend seconds loading Unicode tables on every executor.
_LOWERCASE_NAME_SQL = (
    f"translate(name, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)

# A line's first validation error, as [reason, field].
_LINE_ERROR_SQL = """
CASE WHEN missing IS NOT NULL THEN array('missing_field', missing)
     WHEN cells IS NULL THEN array('quoting', NULL)
     WHEN array_size(cells) != width THEN array('field_count', NULL)
     WHEN bad IS NOT NULL THEN array('bad_value', bad)
END"""


def read_lines(scratch: ScratchSpace, path: str) -> DataFrame:
    """Read a file, glob or directory (recursively) as numbered lines. Raises if there is no input file."""
    if (
        not exists(scratch.spark, path)
        or (
            text_df := scratch.spark.read.text(path, recursiveFileLookup=True)
        ).isEmpty()
    ):
        raise FileNotFoundError(f"no CSV file at {path}")

    # Large files are read in multiple input splits. Lines are numbered within each split, then offset
    # by the line count of the file's preceding splits. Staging keeps those numbers stable, and allows
    # parallel parsing of a compressed file that is not splittable.
    indexed_df = text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS slot",
        "value AS line_text",
    )
    staged_df = scratch.stage(indexed_df, "lines")
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = (
        staged_df.groupBy("file_name", "split_start")
        .agg(expr("count(*) AS lines"), expr("max(slot) AS last_slot"))
        .select(
            "file_name", "split_start", (last_line_no - col("last_slot")).alias("shift")
        )
    )
    joined_df = join_lookup(staged_df, offsets_df, ["file_name", "split_start"])
    return joined_df.selectExpr("file_name", "slot + shift AS line_no", "line_text")


def resolve_headers(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Return the source ``header_name`` and ``column_no`` for each file and field, or nulls if the field is missing."""
    field_structs = [
        f"struct('{field.name}' AS field, {_get_cell_sql('names', field)} AS header_name, {_position_column(field)} AS column_no)"
        for field in RAW_FIELDS
    ]
    return _parse_header_layouts(lines_df, separator).selectExpr(
        "file_name", f"inline(array({', '.join(field_structs)}))"
    )


def parse_lines(lines_df: DataFrame, separator: str = ",") -> DataFrame:
    """Parse lines into the eleven typed fields, setting ``reason`` on lines that fail validation.

    A file that lacks a required field yields only its header, with reason ``missing_field``. Other files
    yield their non-empty data lines, which may fail with ``quoting``, ``field_count`` or ``bad_value``.
    ``field`` names the first missing or invalid field.
    """
    first_missing_field = _first_matching_field(
        {field.name: f"{_position_column(field)} IS NULL" for field in RAW_FIELDS}
    )
    layouts_df = (
        _parse_header_layouts(lines_df, separator)
        .withColumns({"width": array_size("names"), "missing": first_missing_field})
        .drop("names")
    )
    text_exprs = [
        f"nullif({_unquote_sql(_get_cell_sql('cells', field))}, '') AS {field.name}"
        for field in RAW_FIELDS
    ]
    first_invalid_field = _first_matching_field(
        {
            field.name: _is_invalid_sql(field)
            for field in RAW_FIELDS
            if field.type != "string"
        }
    )
    cast_exprs = [
        f"try_cast({field.name} AS {field.type}) AS {field.name}"
        for field in RAW_FIELDS
    ]

    # The generators (explode, inline) ensure each step is evaluated once per line. With plain aliases,
    # predicate pushdown would duplicate the expressions in every downstream filter.
    return (
        join_lookup(lines_df, layouts_df, ["file_name"])
        .filter("if(missing IS NULL, line_no > 1 AND line_text != '', line_no = 1)")
        .selectExpr("*", f"explode(array({_split_cells_sql(separator)})) AS cells")
        .selectExpr("*", f"inline(array(struct({', '.join(text_exprs)})))")
        .withColumn("bad", first_invalid_field)
        .withColumn("verdict", expr(_LINE_ERROR_SQL))
        .selectExpr(
            "file_name",
            "line_no",
            "verdict[0] AS reason",
            "verdict[1] AS field",
            "line_text",
            *cast_exprs,
        )
    )


def select_bad_lines(parsed_df: DataFrame) -> DataFrame:
    """Select the lines from :func:`parse_lines` that cause their file to be rejected."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "field", "line_text"
    )


def summarize_rejected_files(bad_lines_df: DataFrame) -> DataFrame:
    """Aggregate :func:`select_bad_lines` output to one row per file, with its bad line count and first error."""
    first_error = expr("min(struct(line_no AS first_line_no, reason, field)) AS first")
    summary_df = bad_lines_df.groupBy("file_name").agg(
        expr("count(*) AS bad_lines"), first_error
    )
    return summary_df.select("file_name", "bad_lines", "first.*")


def select_accepted_rows(
    parsed_df: DataFrame, rejected_files_df: DataFrame
) -> DataFrame:
    """Select the raw transactions from all files that were not rejected."""
    accepted_df = join_lookup(
        parsed_df, rejected_files_df.select("file_name"), ["file_name"], "left_anti"
    )
    return accepted_df.select(*[field.name for field in RAW_FIELDS])


def _parse_header_layouts(lines_df: DataFrame, separator: str) -> DataFrame:
    """Return one row per file with its header ``names`` and the column position of each field."""
    cells_sql = _split_cells_sql(separator, padded=True)
    position_exprs = []
    for field in RAW_FIELDS:
        alias_positions_sql = ", ".join(
            f"nullif(array_position(folded, '{alias.lower()}'), 0)"
            for alias in field.spellings
        )
        position_exprs.append(
            f"int(coalesce({alias_positions_sql})) AS {_position_column(field)}"
        )
    return (
        lines_df.filter("line_no = 1")
        .selectExpr(
            "file_name",
            f"transform({cells_sql}, cell -> trim({_unquote_sql('trim(cell)')})) AS names",
        )
        .selectExpr("*", f"transform(names, name -> {_LOWERCASE_NAME_SQL}) AS folded")
        .selectExpr("file_name", "names", *position_exprs)
    )


def _split_cells_sql(separator: str, padded: bool = False) -> str:
    """Build SQL that splits ``line_text`` into cells, preserving quotes, or yields null if quoting is malformed.

    If ``padded`` is true, spaces are allowed around quoted cells.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"the separator must be one character other than a quote, got {separator!r}"
        )
    sep_pattern = re.escape(separator)
    pad_pattern = " *+" if padded and separator != " " else ""
    # Match a quoted cell with doubled inner quotes, or a cell that does not start with a quote. Possessive
    # quantifiers keep matching linear in time and avoid stack overflow on long cells.
    cell_pattern = f'({pad_pattern}"[^"]*+(?:""[^"]*+)*+"{pad_pattern}|(?!{pad_pattern}")[^{sep_pattern}]*+){sep_pattern}'
    valid_line_pattern = literal(rf"^(?:{cell_pattern})*+\z")
    next_cell_pattern = literal(rf"\G{cell_pattern}")
    terminated_line_sql = f"concat(line_text, {literal(separator)})"
    return f"""
        CASE WHEN NOT contains(line_text, '"') THEN split(line_text, {literal(sep_pattern)})
             WHEN {terminated_line_sql} RLIKE {valid_line_pattern} THEN regexp_extract_all({terminated_line_sql}, {next_cell_pattern})
        END"""


def _position_column(field: RawField) -> str:
    """Return the name of the layout column that holds a field's 1-based position in the header."""
    return f"{field.name}_column"


def _get_cell_sql(cells_col: str, field: RawField) -> str:
    return f"get({cells_col}, {_position_column(field)} - 1)"


def _first_matching_field(conditions: Mapping[str, str]) -> Column:
    """Return a column with the name of the first field whose SQL condition is true, or null if none is."""
    return coalesce(
        *[
            expr(f"if({condition}, '{name}', NULL)")
            for name, condition in conditions.items()
        ]
    )


def _unquote_sql(cell: str) -> str:
    return f"""if(startswith({cell}, '"'), replace(substring({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""


def _is_invalid_sql(field: RawField) -> str:
    """Build a SQL predicate for invalid numbers. Uses a regex because Spark's casts accept text like ``NaN`` or ``1d``."""
    pattern = _INTEGER_PATTERN if field.type == "int" else _DECIMAL_PATTERN
    in_range_sql = (
        f"try_cast({field.name} AS int) IS NOT NULL" if field.type == "int" else "true"
    )
    return f"{field.name} IS NOT NULL AND NOT ({field.name} RLIKE {pattern} AND {in_range_sql})"
