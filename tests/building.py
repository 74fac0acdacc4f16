"""Test data builders. All transactions, accounts and scores are synthetic."""

import datetime
import math
import pickle
import random
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgersieve.operators.events import to_events
from ledgersieve.operators.history import PAIR, RECEIVER, SENDER
from ledgersieve.sources.storage import create_local_df
from ledgersieve.streaming.runtime import DELIVERY_SCHEMA, RAW_SCHEMA, prediction_schema
from ledgersieve.tuning import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

LARGE_TABLE_CONF = {TASK_ROWS_KEY: "2", BROADCAST_BYTES_KEY: "0"}
START = datetime.datetime(2020, 1, 1)
HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
)
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
SETTINGS_SCHEMA = """
    setting_id bigint, model string, score_col string, policy string, k_frac double,
    cost_fp double, cost_fn double, adjust_prior boolean, pi_train double, pi_deploy double"""
CUSTOM_SCHEMA = """
    event_id string, event_time timestamp_ntz, step int, label int, event_type string,
    amount double, orig_cnt_24h bigint, pair_cnt_24h bigint, account_age_days int, device_changes_30d int,
    pin_failures_24h int, is_new_payee int, distance_km double, extract_version int, sim_age_days int"""


class Txn(NamedTuple):
    step: int | None = 1
    type: str | None = "PAYMENT"
    amount: float | None = 10.0
    name_orig: str | None = "A"
    oldbalance_org: float | None = 100.0
    newbalance_org: float | None = 90.0
    name_dest: str | None = "X"
    oldbalance_dest: float | None = 0.0
    newbalance_dest: float | None = 10.0
    is_fraud: int | None = 0
    is_flagged_fraud: int | None = 0


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def step_to_timestamp(step: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=step)


def make_events(spark: SparkSession, txns: list[Txn]) -> DataFrame:
    return to_events(create_local_df(spark, txns, RAW_SCHEMA))


def make_predictions(
    spark: SparkSession, scores, labels, score_col: str = "s_raw"
) -> DataFrame:
    """Build predictions with the same event time and IDs that ascend in input order."""
    rows = [
        (f"e{i:06d}", START, label, score)
        for i, (score, label) in enumerate(zip(scores, labels, strict=True))
    ]
    return create_local_df(spark, rows, prediction_schema(score_col))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


@contextmanager
def bytes_collected() -> Iterator[list[int]]:
    """Yield a list that records the pickled size of each ``RDD.collect`` result in the block."""
    sizes, original_collect = [], RDD.collect

    def collect_and_record_size(rdd: RDD) -> list:
        items = original_collect(rdd)
        sizes.append(len(pickle.dumps(items)))
        return items

    with mock.patch.object(RDD, "collect", collect_and_record_size):
        yield sizes


def write_parquet(path: Path, rows: list[tuple], schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def make_edge_case_txns(rng: random.Random, num_rows: int, steps: range) -> list[Txn]:
    """Generate transactions with skewed sender, receiver and pair keys, and random nulls in every field."""

    def make_random_txn() -> Txn:
        txn = Txn(
            step=rng.choice(steps),
            type=rng.choice(
                [
                    "PAYMENT",
                    "TRANSFER",
                    "CASH_OUT",
                    "CASH_IN",
                    "DEBIT",
                    "transfer",
                    " DEBIT",
                    "DÉBIT",
                ]
            ),
            amount=rng.choice(
                [0.0, -1.0, -7.5, 1e7, *[rng.randrange(10**6) / 100] * 6]
            ),
            name_orig=rng.choice(
                ["busy"] * 6
                + ["a", "A", "a ", "щ", "b", "c", f"rare{rng.randrange(40)}"]
            ),
            oldbalance_org=rng.choice([-1.0, 0.0, 123456789.25, 50.0]),
            newbalance_org=rng.randrange(10**8) / 100,
            name_dest=rng.choice(
                ["shop"] * 6 + ["busy", "a", "x", "y", "z", f"rare{rng.randrange(40)}"]
            ),
            oldbalance_dest=rng.choice([-1.0, 0.0, 20.5]),
            is_fraud=int(rng.random() < 0.2),
            is_flagged_fraud=int(rng.random() < 0.1),
        )
        return Txn(*[None if rng.random() < 0.08 else value for value in txn])

    return [make_random_txn() for _ in range(num_rows)]


def make_edge_case_csv_files() -> dict[str, list[str]]:
    """Return CSV lines by file name, covering parsing edge cases. The malformed lines are intentional."""
    valid_line = "1,PAYMENT,181.00,C1,1.0E7,+.5,M1,0,0.,0,0"
    return {
        "plain.csv": [
            HEADER,
            valid_line,
            "",
            valid_line,
            ' 2 , pad ,"3.5","C,""2""",,"",x"y,-1, 1e2 ,+1,',
        ],
        "reversed.csv": [
            ",".join(HEADER.upper().split(",")[::-1]),
            ",".join(valid_line.split(",")[::-1]),
        ],
        "extra.csv": [
            f'is_fraud," memo ",{HEADER}, STEP ',
            f'oops,"{"long, " * 3000}",{valid_line},oops',
        ],
        "header_only.csv": [HEADER],
        "no_amount.csv": [
            HEADER.replace("amount", "sum").replace("isFraud", "verdict"),
            valid_line,
            "junk",
        ],
        "broken_header.csv": [f'"{HEADER}', valid_line],
        "empty_header.csv": ["", valid_line],
        "bad.csv": [
            *(
                HEADER,
                valid_line,
                f'"{valid_line}',
                f'"1"x{valid_line[1:]}',
                f'{valid_line[:-1]}"0""',
                f"{valid_line},",
                valid_line[2:],
                " ",
            ),
            *[
                f"{step}{valid_line[1:]}"
                for step in ("1.0", "2147483648", "7h", "-2147483648")
            ],
            *[
                valid_line.replace("181.00", amount)
                for amount in ("NaN", "Infinity", "1d", "1.2.3", ".", "1e", " ")
            ],
        ],
    }


def write_edge_case_dataset(folder: Path) -> None:
    """Write small versions of all standard tables. Where possible, a third of the rows are duplicates of one row."""
    rng = random.Random(7)
    stored_txns = make_edge_case_txns(rng, 400, range(-30, 110))
    stored_txns += [
        stored_txns[0]._replace(is_fraud=1),
        *stored_txns[:20],
        *[Txn(step=40, name_orig="busy", name_dest="shop")] * 210,
    ]
    rng.shuffle(stored_txns)
    write_parquet(folder / "raw_txns.parquet", stored_txns, RAW_SCHEMA)

    incoming_txns = make_edge_case_txns(rng, 80, range(70, 140)) + stored_txns[:30]
    incoming_txns += [
        txn._replace(is_fraud=rng.choice([0, 1, None]))
        for txn in rng.sample(incoming_txns, 40)
    ]
    deliveries = [
        (3 * i, step_to_timestamp(140 + rng.randrange(40) / 8), *txn)
        for i, txn in enumerate(incoming_txns)
    ]
    write_parquet(
        folder / "txn_deliveries.parquet", deliveries + deliveries[::7], DELIVERY_SCHEMA
    )

    lines = [
        (name, *line)
        for name, file_lines in make_edge_case_csv_files().items()
        for line in enumerate(file_lines, 1)
    ]
    write_parquet(folder / "csv_lines.parquet", lines, LINES_SCHEMA)
    write_parquet(
        folder / "custom_features.parquet", _make_feature_rows(rng), CUSTOM_SCHEMA
    )
    write_parquet(folder / "eval_settings.parquet", _make_requests(), SETTINGS_SCHEMA)
    _write_corrupted_archive(folder, stored_txns, random.Random(8))
    for split, first_step, num_rows in (("valid", 1560, 211), ("test", 1600, 300)):
        _write_predictions(folder, split, rng, first_step, num_rows)


def _write_corrupted_archive(folder: Path, txns: list[Txn], rng: random.Random) -> None:
    """Write events and an intentionally corrupted feature table with random values, missing rows and duplicates."""
    events = [
        (txns.index(txn) % 40, txn.step, txn.amount, txn.name_orig, txn.name_dest)
        for txn in txns
    ]
    schema = "event_id bigint, step int, amount double, entity_orig string, entity_dest string"
    write_parquet(folder / "archive_events.parquet", events, schema)
    feature_types = {
        name: "bigint" if "cnt" in name else "double"
        for name in SENDER.columns + RECEIVER.columns + PAIR.columns
    }
    values_by_type = {
        "bigint": [0, 0, 1, 2, None],
        "double": [0.0, 0.0, -1.0, 3600.0, math.nan, None],
    }
    keys = [event[:2] for event in [*events[20:], *events[-30:], (-1, 5)]]
    rows = [
        (*key, *[rng.choice(values_by_type[dtype]) for dtype in feature_types.values()])
        for key in keys
    ]
    feature_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in feature_types.items()
    )
    write_parquet(
        folder / "archive_features.parquet",
        rows,
        f"event_id bigint, step int, {feature_schema}",
    )


def _make_feature_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(120):
        step = rng.randrange(1580, 1640)
        counts = [rng.randrange(5) for _ in range(6)]
        features = (
            rng.lognormvariate(3, 2),
            *counts,
            rng.choice([math.nan, rng.gauss(0, 9)]),
            3,
            step // 1635 or None,
        )
        values = (
            step_to_timestamp(step + rng.choice([0, 1e-7])),
            step,
            int(rng.random() < 0.3),
            "PAYMENT",
            *features,
        )
        rows.append(
            (f"e{i}", *[None if rng.random() < 0.1 else value for value in values])
        )
    return rows + rows[:15]


def _make_requests() -> list[tuple]:
    requests = [
        (None, None, None, None, None, None, None, None, None),
        ("hgb", "s_raw", "topk_strict", 0.2, 2.0, 5.0, False, 7.0, None),
        ("hgb", "p_uncal", "topk", 1.0, None, None, True, None, 0.04),
        ("hgb", "s_raw", "cost_threshold", 0.0, 1.0, 0.0, None, None, None),
        ("logistic", "p_cal", "cost_threshold", None, 0.0, 3.0, True, None, None),
        ("logistic", "p_uncal", "topk_strict", 0.03, 1.0, 20.0, True, 0.5, 0.01),
        ("HGB", "s_raw", None, None, None, None, None, None, None),
        ("hgb", None, None, None, None, None, None, None, None),
        (None, None, "topk ", None, None, None, None, None, None),
        (None, None, "topk", 0.0, None, None, None, None, None),
        ("hgb", "s_raw", None, None, None, None, True, None, None),
        (None, None, None, None, None, None, True, None, 1.0),
    ]
    return [(setting_id, *request) for setting_id, request in enumerate(requests)]


def _write_predictions(
    folder: Path, split: str, rng: random.Random, first_step: int, num_rows: int
) -> None:
    """Write both models' predictions. Steps 1608 to 1632 cover the day North American DST began in 2020."""
    tree_rows, logistic_rows = [], []
    for _ in range(num_rows * 2 // 3):
        score = rng.choice([800.0, 40.0, -800.0, 0.0, 1.5, *[rng.gauss(-2, 3)] * 6])
        p = 1 / (1 + math.exp(-max(score, -700)))
        row = (
            f"id{rng.randrange(150)}",
            step_to_timestamp(first_step + rng.randrange(200) / 4),
            int(rng.random() < 0.1 + p / 2),
        )
        tree_rows.append(
            (
                *row,
                p,
                score,
                rng.choice([None, 5.0, rng.random()]),
                1.0,
                float(rng.randrange(3)),
            )
        )
        logistic_rows.append((*row, min(1.0, round(2 * p, 2)), p * p))
    schema = prediction_schema("p_uncal")
    context_schema = (
        "s_raw double, amount double, orig_cnt_24h double, pair_cnt_24h double"
    )
    top_index = max(range(len(tree_rows)), key=lambda i: tree_rows[i][4])
    num_duplicates = num_rows - len(tree_rows)
    write_parquet(
        folder / f"tree_preds_{split}.parquet",
        tree_rows + [tree_rows[top_index]] * num_duplicates,
        f"{schema}, {context_schema}",
    )
    logistic_rows = logistic_rows[9:] + [logistic_rows[top_index]] * num_duplicates
    write_parquet(
        folder / f"logit_preds_{split}.parquet",
        logistic_rows,
        f"{schema}, p_cal double",
    )
