"""Tests for converting raw transactions to events: ids, column names, row features, sampling and ingestion."""

import hashlib
import random
from decimal import Decimal

import pytest

from ledgersieve.functions.fingerprint import format_plain_decimal
from ledgersieve.operators.events import conform_columns, sample_rows, to_events
from ledgersieve.plans.ingest import ORDERED_VIEW, ingest, ingest_table
from ledgersieve.queries.loading import ingest_sampled
from ledgersieve.sources.storage import exists, create_local_df, read_json, read_table
from ledgersieve.streaming.runtime import RAW_SCHEMA
from tests.building import HEADER, Txn, make_events
from tests.comparing import assert_same_rows, get_sorted_rows


def test_amounts_are_formatted_as_shortest_plain_decimal(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        0.07,
        1e7,
        -1e7,
        12345678.9,
        1e13,
        1e15,
        1e16,
        2e23,
        1e-3,
        9.99e-4,
        1e-300,
        1.7e308,
        0.1 + 0.2,
    ]
    values += [
        rng.randrange(-(10**digits), 10**digits) / 100
        for digits in range(1, 16)
        for _ in range(100)
    ]
    values += [
        float(f"{rng.uniform(-9, 9):.{rng.randrange(14)}f}e{rng.randrange(-30, 30)}")
        for _ in range(1500)
    ]
    values += [rng.uniform(0, 10**digits) for digits in range(13) for _ in range(50)]
    formatted_df = create_local_df(
        spark, [(value,) for value in values], "x double"
    ).select("x", format_plain_decimal("x"))
    for value, text in formatted_df.collect():
        plain = format(Decimal(repr(value)), "f")
        assert text == (plain if "." in plain else f"{plain}.0")


@pytest.mark.parametrize(
    ("txn", "text"),
    [
        (
            Txn(1, "TRANSFER", 181.0, "C1", 181.0, 0.0, "C2", 0.0, 0.0),
            "1|TRANSFER|181.0|C1|C2|181.0|0.0|0.0|0.0",
        ),
        (
            Txn(-3, "é ", 1e7, None, 2.5, None, "щ", -1.0, 0.1, None, 1),
            "-3|é |10000000.0|щ|2.5|-1.0|0.1",
        ),
        (Txn(*[None] * 11), ""),
    ],
)
def test_event_id_hashes_nine_fields_and_skips_nulls(spark, txn, text):
    assert (
        make_events(spark, [txn]).first().event_id
        == hashlib.md5(text.encode()).hexdigest()
    )


def test_columns_resolve_case_insensitively_by_preferred_alias(spark):
    raw_df = create_local_df(
        spark, [(9, *Txn(is_fraud=1))], f"extra bigint, {RAW_SCHEMA}"
    )
    renamed_df = raw_df.toDF("is_fraud", *HEADER.upper().split(","))
    assert_same_rows(to_events(renamed_df), make_events(spark, [Txn(is_fraud=1)]))
    with pytest.raises(ValueError, match="name_dest"):
        conform_columns(renamed_df.drop("NAMEDEST"))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000)
    sample = get_sorted_rows(sample_rows(df, 0.1))
    assert len(sample) == pytest.approx(2000, abs=200)
    assert sample == get_sorted_rows(sample_rows(df.repartition(3), 0.1))
    assert len(
        set(sample) & set(get_sorted_rows(sample_rows(df, 0.1, seed=0.43)))
    ) == pytest.approx(200, abs=70)
    assert sample_rows(df, 1.0).count() == 20_000


@pytest.mark.parametrize("fraction", [0.0, -0.1, 1.01])
def test_sample_rejects_out_of_range_fraction(spark, fraction):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(1), fraction)


def test_sampled_ingest_keeps_ten_percent_of_each_label(spark, small_dir):
    totals = dict(
        read_table(spark, f"{small_dir}/raw_txns.parquet")
        .groupBy("is_fraud")
        .count()
        .collect()
    )
    for label, sampled_count in (
        ingest_sampled(spark, small_dir).groupBy("label").count().collect()
    ):
        assert abs(sampled_count - totals[label] / 10) <= 5 + 1.5 * totals[label] ** 0.5


def test_second_ingest_overwrites_tables_profile_and_view(spark, out):
    ingest(create_local_df(spark, [Txn()] * 5, RAW_SCHEMA), out)
    ingest(
        create_local_df(
            spark,
            [Txn(None, is_fraud=None), Txn(26, amount=None), Txn(2, is_fraud=1)],
            RAW_SCHEMA,
        ),
        out,
    )
    assert (
        read_table(spark, f"{out}/raw").count()
        == read_table(spark, f"{out}/events").count()
        == 3
    )
    assert [row.step for row in spark.table(ORDERED_VIEW).collect()] == [2, 26, None]
    assert read_json(spark, f"{out}/events/_profile.json") == {
        "n": 3,
        "fraud_rate": 0.5,
        "first_time": "2020-01-01T02:00:00",
        "last_time": "2020-01-02T02:00:00",
        "miss_amount": 1,
        "miss_entity_orig": 0,
        "miss_entity_dest": 0,
    }


def test_ingest_profiles_timestamps_beyond_python_datetime_range(spark, out):
    ingest(create_local_df(spark, [Txn(), Txn(2**31 - 1)], RAW_SCHEMA), out)
    assert read_json(spark, f"{out}/events/_profile.json")["last_time"].startswith(
        "+247003-"
    )


def test_ingest_of_empty_input_produces_empty_table(spark, out):
    assert ingest(create_local_df(spark, [], RAW_SCHEMA), out).count() == 0
    assert read_json(spark, f"{out}/events/_profile.json")["n"] == 0


def test_ingest_does_not_overwrite_its_input(spark, out):
    ingest(create_local_df(spark, [Txn()], RAW_SCHEMA), out)
    with pytest.raises(ValueError, match="cannot be replaced"):
        ingest_table(spark, f"file://{out}/raw/", out)
    assert read_table(spark, f"{out}/raw").count() == 1


def test_ingest_writes_nothing_if_input_or_column_is_missing(spark, out):
    with pytest.raises(FileNotFoundError):
        ingest_table(spark, f"{out}/absent", out)
    with pytest.raises(ValueError, match="amount"):
        ingest(create_local_df(spark, [Txn()], RAW_SCHEMA).drop("amount"), out)
    assert not exists(spark, out)
