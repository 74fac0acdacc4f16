"""Transaction ingestion jobs. Each load overwrites the ``raw`` and ``events`` tables in its output directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgersieve.operators.events import (
    SAMPLE_SEED,
    resolve_fields,
    sort_by_time,
    sample_rows,
    to_events,
)
from ledgersieve.operators.profiles import event_profile_metrics
from ledgersieve.sources.csv_exports import (
    select_accepted_rows,
    select_bad_lines,
    parse_lines,
    read_lines,
    summarize_rejected_files,
)
from ledgersieve.sources.csv_files import read_transactions
from ledgersieve.sources.storage import (
    ScratchSpace,
    read_table,
    require_disjoint_paths,
    write_json,
    write_table_with_profile,
    write_table,
)
from ledgersieve.validation import require_fraction

log = logging.getLogger(__name__)

ORDERED_VIEW = "events_ordered"


def ingest(
    raw_df: DataFrame, out: str, fraction: float = 1.0, seed: float = SAMPLE_SEED
) -> DataFrame:
    """Write a raw copy and the canonical events, with optional deterministic sampling, and return the events.

    Writes the load settings to ``ingest.json``, and the row count, fraud rate, time range and null counts to
    ``events/_profile.json``. Registers the temporary view ``events_ordered``. Nothing is written if a
    field is missing.
    """
    fields = resolve_fields(raw_df.columns)
    raw_copy = write_table(sample_rows(raw_df, fraction, seed), f"{out}/raw")
    events = write_table_with_profile(
        to_events(raw_copy), f"{out}/events", event_profile_metrics()
    )
    write_json(
        raw_df.sparkSession,
        f"{out}/ingest.json",
        {"fields": fields, "fraction": fraction, "seed": seed},
    )
    sort_by_time(events).createOrReplaceTempView(ORDERED_VIEW)
    return events


def ingest_table(
    spark: SparkSession,
    source: str,
    out: str,
    fraction: float = 1.0,
    seed: float = SAMPLE_SEED,
) -> DataFrame:
    """Run :func:`ingest` on a Parquet table."""
    for table_name in ("raw", "events"):
        require_disjoint_paths(spark, source, f"{out}/{table_name}")
    return ingest(read_table(spark, source), out, fraction, seed)


def ingest_csv(
    spark: SparkSession,
    source: str,
    out: str,
    fraction: float = 1.0,
    seed: float = SAMPLE_SEED,
    separator: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Run :func:`ingest` on a CSV file, glob or directory (read recursively). The load is all-or-nothing.

    If ``separator`` is omitted, it is inferred from each file's header. The files are parsed once, in full,
    before any table is overwritten.
    """
    require_fraction(fraction, "the sample fraction")
    transactions = read_transactions(spark, source, separator, multiline)
    with ScratchSpace(spark, "csv") as scratch:
        return ingest(scratch.stage(transactions, "parsed"), out, fraction, seed)


def ingest_usable_files(
    spark: SparkSession,
    source: str,
    out: str,
    fraction: float = 1.0,
    seed: float = SAMPLE_SEED,
    separator: str = ",",
) -> DataFrame:
    """Run :func:`ingest_lines` on files. If all are rejected, raise and leave ``raw`` and ``events`` unchanged."""
    with ScratchSpace(spark, "csv") as scratch:
        return ingest_lines(
            read_lines(scratch, source),
            out,
            fraction,
            seed,
            separator,
            require_usable=True,
        )


def ingest_lines(
    lines: DataFrame,
    out: str,
    fraction: float = 1.0,
    seed: float = SAMPLE_SEED,
    separator: str = ",",
    require_usable: bool = False,
) -> DataFrame:
    """Run :func:`ingest` on CSV lines, parsing each file with its own header.

    A file with any invalid line is rejected entirely. Its invalid lines are written to ``quarantine``, and
    the file and rejection reason are recorded in ``refused_files``.
    """
    require_fraction(fraction, "the sample fraction")
    if lines.isEmpty():
        raise FileNotFoundError("there is no CSV file to load")
    with ScratchSpace(lines.sparkSession, "csv") as scratch:
        invalid_line_text = expr("if(reason IS NULL, NULL, line_text)")
        parsed_df = scratch.stage(
            parse_lines(lines, separator).withColumn("line_text", invalid_line_text),
            "parsed",
        )
        rejected_files = write_table(
            summarize_rejected_files(quarantine(parsed_df, out)), f"{out}/refused_files"
        )
        if rejected_count := rejected_files.count():
            if require_usable and rejected_count == lines.filter("line_no = 1").count():
                raise ValueError(
                    f"no CSV file is usable; the reasons are in {out}/refused_files"
                )
            log.warning(
                "%d CSV files were refused; they are listed in %s/refused_files",
                rejected_count,
                out,
            )
        return ingest(
            select_accepted_rows(parsed_df, rejected_files), out, fraction, seed
        )


def quarantine(parsed_df: DataFrame, out: str) -> DataFrame:
    """Write invalid lines to the quarantine table so that upstream producers can fix them."""
    return write_table(select_bad_lines(parsed_df), f"{out}/quarantine")
