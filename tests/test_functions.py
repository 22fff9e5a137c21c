"""Test time arithmetic, string parsing and safe numeric helpers. Malformed inputs are synthetic."""

import datetime as dt
import math

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from tests.support import frame, rows
from ticklab.functions import clock, hashing, numeric, text

TIMESTAMPS = [
    dt.datetime(1, 1, 1),
    dt.datetime(1969, 12, 31, 23, 59, 59, 999_999),
    dt.datetime(1970, 1, 1, 0, 0, 0, 1500),
    dt.datetime(2011, 3, 13, 2, 30, 0, 1000),
    dt.datetime(2011, 11, 6, 1, 30, 1, 100_000),
    dt.datetime(9999, 12, 31, 23, 59, 59, 999_000),
]


def evaluate_expression(
    spark, values: list, data_type: str, expression: Column
) -> list:
    """Evaluate ``expression`` with ``values`` as column ``x`` and return results in input order."""
    indexed_df = frame(spark, enumerate(values), f"n int, x {data_type}")
    return [result for _, result in rows(indexed_df.select("n", expression))]


@pytest.mark.parametrize(
    ("count", "unit_ms"), [(clock.epoch_ms, 1), (clock.epoch_seconds, 1000)]
)
def test_epoch_conversion_rounds_down_and_ignores_dst(spark, count, unit_ms):
    unit = dt.timedelta(milliseconds=unit_ms)
    expected = [(ts - dt.datetime(1970, 1, 1)) // unit for ts in TIMESTAMPS]
    assert (
        evaluate_expression(spark, TIMESTAMPS, "timestamp_ntz", count("x")) == expected
    )


def test_timestamp_format_round_trips_with_millisecond_precision(spark):
    parsed = text.timestamp_from_digits(
        text.parse_timestamp_digits(text.format_timestamp("x"))
    )
    expected = [
        ts.replace(microsecond=ts.microsecond // 1000 * 1000) for ts in TIMESTAMPS
    ]
    assert evaluate_expression(spark, TIMESTAMPS, "timestamp_ntz", parsed) == expected


def test_invalid_timestamps_parse_to_null(spark):
    inputs = [
        "20110229120000000",
        "20110111240000000",
        "20110111120060000",
        "0" * 17,
        "2011",
        "",
    ]
    parsed = text.timestamp_from_digits(text.parse_timestamp_digits(F.col("x")))
    assert evaluate_expression(spark, inputs, "string", parsed) == [None] * len(inputs)


def test_numbers_are_parsed_strictly(spark):
    expected = {"+1": 1.0, "-2.50": -2.5, "1E3": 1000.0}
    expected |= dict.fromkeys(
        [" 1", "1\n", ".5", "5.", "NaN", "Infinity", "1d", "0x1", "٧", ""]
    )
    parsed = evaluate_expression(
        spark, list(expected), "string", text.parse_number(F.col("x"))
    )
    assert parsed == list(expected.values())


@pytest.mark.parametrize("spelling", [-1, 60, 1875, 2400])
def test_parse_time_ms_rejects_invalid_times(spelling):
    with pytest.raises(ValueError, match="HHmm"):
        clock.parse_time_ms(spelling)


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    values = [-(2**62) - 1, -7, -1, 0, 6, 2**62 + 1]
    assert evaluate_expression(spark, values, "bigint", numeric.floor_div("x", 7)) == [
        v // 7 for v in values
    ]


def test_is_finite_excludes_infinity_and_nan(spark):
    values = [0.0, -1e308, math.inf, -math.inf, math.nan, None]
    expected = [True, True, False, False, False, None]
    assert (
        evaluate_expression(spark, values, "double", numeric.is_finite("x")) == expected
    )


def test_hash_normal_has_zero_mean_and_unit_variance(spark):
    samples_df = spark.range(20_000).select(hashing.hash_normal("id").alias("x"))
    assert samples_df.agg(F.avg("x"), F.var_pop("x")).first() == pytest.approx(
        (0, 1), abs=0.03
    )
