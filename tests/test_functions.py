from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aeromart.functions import capacity, parsing, text, times
from aeromart.rules import FEEDBACK_SCALE


def assert_maps(spark, column_fn, expected: dict, data_type: str = "string"):
    input_df = spark.createDataFrame(
        pa.table({"value": list(expected)}), f"value {data_type}"
    )
    result = (
        input_df.select("value", column_fn(F.col("value")).alias("result"))
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(result["value"], result["result"])) == expected


def map_to_null(*values) -> dict:
    return dict.fromkeys((*values, "", None))


@pytest.fixture(params=["true", "false"], autouse=True)
def ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_timestamp_is_day_first_and_ignores_dst(spark):
    valid = {
        "05-03-2024 09:07": datetime(2024, 3, 5, 9, 7),
        "5-3-2024 9:7": datetime(2024, 3, 5, 9, 7),
        "10-03-2024 02:30": datetime(2024, 3, 10, 2, 30),
        "29-02-2024 23:59": datetime(2024, 2, 29, 23, 59),
    }
    out_of_range = map_to_null(
        "29-02-2023 10:00",
        "05-03-2024 24:00",
        "05-13-2024 09:07",
        "05-03-0000 09:07",
        "0-3-2024 9:7",
    )
    malformed = map_to_null(
        "05-03-2024 09:07:11",
        "2024-03-05 09:07",
        "05-03-24 09:07",
        "5-3-2024 9:7\n",
        "٥-3-2024 9:7",
    )
    assert_maps(spark, parsing.parse_timestamp, valid | out_of_range | malformed)


def test_parse_date_requires_full_iso_date(spark):
    invalid = map_to_null(
        "1990-1-31",
        "1990-02-30",
        "1990-01",
        "1990-01-31 ",
        "1990-01-31T00",
        "0000-01-01",
        "junk",
    )
    assert_maps(spark, parsing.parse_date, {"1990-01-31": date(1990, 1, 31)} | invalid)


def test_parse_date_accepts_custom_format(spark):
    expected = {"31/01/1990": date(1990, 1, 31)} | map_to_null(
        "1990-01-31", "31/02/1990"
    )
    assert_maps(spark, lambda value: parsing.parse_date(value, "dd/MM/yyyy"), expected)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "2.5": 2.5,
        "1e2": 100.0,
        ".75": 0.75,
        "-2": -2.0,
        "+3.": 3.0,
        " 4E-1 ": 0.4,
    }
    invalid = map_to_null(
        "abc", "NaN", "Infinity", "1,000", "2d", "2f", "0x1p3", "1e999", ".", "1e", "٣"
    )
    invalid |= map_to_null(" ", "\t1", "1\n")
    assert_maps(spark, parsing.parse_number, valid | invalid)


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {"12": 12, " +012 ": 12, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    assert_maps(
        spark,
        parsing.parse_integer,
        valid | map_to_null("12.0", "1e2", str(2**63), "1 2", "-", "12L"),
    )


def test_normalize_phone_keeps_digits_before_extension(spark):
    # These phone numbers are synthetic.
    expected = {
        "(555) 010-2030x44": "+5550102030",
        "+5550102030": "+5550102030",
        "001-555": "+001555",
        "555.010X9": "+5550109",
        "555 ext 12": "+555",
        "٥٥٥": "+٥٥٥",
    }
    assert_maps(
        spark, text.normalize_phone, expected | map_to_null("fax 555", "n/a", " ", "²")
    )


def test_encode_labels_requires_exact_match(spark):
    assert_maps(
        spark,
        lambda label: text.encode_labels(label, FEEDBACK_SCALE),
        FEEDBACK_SCALE | map_to_null("good", "Good "),
    )


def test_blank_to_null_converts_only_empty_strings(spark):
    assert_maps(spark, text.blank_to_null, {" ": " ", "a": "a"} | map_to_null())


def test_cabin_fills_before_overflowing_to_next_departure(spark):
    seats = capacity.cabin_seats(F.lit("Business"))
    expected_buckets = {1: 1, 80: 1, 81: 2, 80 * 2**55 + 1: 2**55 + 1}
    assert_maps(
        spark,
        lambda position: capacity.capacity_bucket(position, seats),
        expected_buckets,
        "bigint",
    )
    assert_maps(
        spark,
        lambda position: capacity.seat_number(position, seats),
        {1: 1, 80: 80, 81: 1},
        "bigint",
    )


def test_time_arithmetic_ignores_dst(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    timestamps = (dst_gap, dst_overlap, pre_epoch)
    start = times.timestamp_ntz_literal(datetime(2024, 3, 10))
    assert_maps(
        spark,
        times.hour_start,
        {ts: ts.replace(minute=0) for ts in timestamps},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        lambda ts: times.instant_to_ntz(times.ntz_to_instant(ts)),
        dict(zip(timestamps, timestamps)),
        "timestamp_ntz",
    )
    expected_minutes = {
        dst_gap: 150,
        datetime(2024, 3, 11): 1440,
        datetime(2024, 3, 9, 23, 59, 59): -1,
    }
    assert_maps(
        spark,
        lambda ts: times.minutes_between(start, ts),
        expected_minutes,
        "timestamp_ntz",
    )
