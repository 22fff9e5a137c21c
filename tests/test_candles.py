"""Tests for trade selection and candle aggregation against hand-computed results."""

import datetime as dt
import random

import pytest

from tests.support import at, make_deal, create_deals_df, rows
from ticklab.functions.clock import DAY_MS, MINUTE_MS
from ticklab.functions.ohlc import PRICE_COLUMNS
from ticklab.operators import candles
from ticklab.operators.selection import MAIN_SESSION, Selection

SESSION_GRID = MAIN_SESSION.grid("session")


def trades(spark, *ticks: tuple[dt.datetime, float]):
    return create_deals_df(
        spark, (make_deal(n, "X", ts, price) for n, (ts, price) in enumerate(ticks))
    )


def test_timestamp_ties_are_broken_by_id_then_price(spark):
    prices = [(5, 2.0), (3, 99.5), (3, 100.0), (10, 4.0), (10, 3.0), (9, 1.0)]
    deals = create_deals_df(
        spark,
        (make_deal(deal_id, "X", at("10:00"), price) for deal_id, price in prices),
    )
    assert rows(candles.candles(deals, [1000]), *PRICE_COLUMNS) == [
        (99.5, 100.0, 1.0, 4.0)
    ]


def test_single_negative_price_trade_sets_all_ohlc_values(spark):
    bars = candles.candles(trades(spark, (at("10:00"), -1.5)), [1000], SESSION_GRID)
    assert rows(bars, "bucket", *PRICE_COLUMNS) == [(0, -1.5, -1.5, -1.5, -1.5)]


def test_session_bounds_are_inclusive_at_microsecond_precision(spark):
    times = ["09:59:59.999999", "10:00", "17:59:59.999999", "18:00", "18:00:00.000001"]
    filtered_deals = MAIN_SESSION.apply(
        trades(spark, *((at(time), 1.0) for time in times))
    )
    bars = candles.candles(filtered_deals, [5 * MINUTE_MS], SESSION_GRID)
    assert rows(bars, "bucket", "start") == [
        (0, at("10:00")),
        (95, at("17:55")),
        (96, at("18:00")),
    ]


def test_date_bounds_are_inclusive(spark):
    selection = Selection(
        date_from=20110111, date_to=20110112, time_from=0, time_to=2359
    )
    timestamps = [at("23:59", 10), at("00:00", 11), at("23:59", 12), at("00:00", 13)]
    filtered_deals = selection.apply(trades(spark, *((ts, 1.0) for ts in timestamps)))
    assert rows(filtered_deals, "deal_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    "selection",
    [
        Selection(pattern="SRZ1|SPZ1"),
        Selection(pattern=r"SRZ1|\QSPZ1"),
        Selection(pattern="(?x) S.Z1 # both contracts"),
        Selection(symbols=("SRZ1", "SPZ1")),
    ],
)
def test_symbol_filter_requires_full_match(spark, selection):
    symbols = ["SRZ1", "SPZ1", "SRZ1X", "XSPZ1", "srz1", "SPZ1 ", "SRZ1\n"]
    deals = create_deals_df(
        spark, (make_deal(1, symbol, at("12:00"), 1.0) for symbol in symbols)
    )
    assert rows(selection.apply(deals), "symbol") == [("SPZ1",), ("SRZ1",)]


def test_rejects_pattern_that_bypasses_regex_anchors(spark):
    with pytest.raises(ValueError, match="regular expression"):
        Selection(pattern="A)|(B").predicate()


def test_millisecond_buckets_are_exact(spark):
    offsets = range(990, 1020)
    ticks = (
        (at("10:00") + dt.timedelta(milliseconds=offset), 1.0) for offset in offsets
    )
    bars = candles.candles(trades(spark, *ticks), [1], SESSION_GRID)
    assert rows(bars, "bucket") == [(offset,) for offset in offsets]


@pytest.mark.parametrize(
    ("anchor", "expected"),
    [
        ("session", [(at("10:00", day), 0) for day in (10, 11, 12)]),
        (
            "global",
            [(at("09:58", 10), -206), (at("10:00", 11), 0), (at("09:55", 12), 205)],
        ),
    ],
)
def test_seven_minute_buckets_reset_only_on_session_grid(spark, anchor, expected):
    opening_deals = trades(spark, *((at("10:00", day), 1.0) for day in (10, 11, 12)))
    bars = candles.candles(
        opening_deals, [7 * MINUTE_MS], Selection(date_from=20110111).grid(anchor)
    )
    assert rows(bars, "start", "bucket") == expected


def test_multi_day_candle_orders_by_full_timestamp(spark):
    deals = trades(spark, (at("17:00", 11), 1.0), (at("10:30", 12), 2.0))
    bars = candles.candles(
        deals, [2 * DAY_MS], Selection(date_from=20110111).grid("global")
    )
    assert rows(bars, "open", "close") == [(1.0, 2.0)]


@pytest.mark.parametrize(
    ("widths", "partitions"), [((5, 10, 40), 1), ((4, 6), 2), ((5, 10), 40)]
)
def test_multi_width_candles_match_single_width_results(spark, widths, partitions):
    rng = random.Random(1)
    deals = create_deals_df(
        spark,
        [
            make_deal(
                rng.randrange(9),
                rng.choice("XY"),
                at(f"10:00:00.0{ms % 60:02d}"),
                price,
            )
            for ms, price in ((rng.randrange(999), rng.random()) for _ in range(400))
        ],
    )
    expected = [
        row for width in widths for row in rows(candles.candles(deals, [width]))
    ]
    assert rows(candles.candles(deals.repartition(partitions), widths)) == sorted(
        expected
    )


@pytest.mark.parametrize("widths", [[], [0], [5, None]])
def test_widths_must_be_positive(widths):
    with pytest.raises(ValueError, match="at least 1 ms"):
        candles.validate_widths(widths)


def test_gaps_are_forward_filled_to_session_close_but_not_overnight(spark):
    sparse_deals = trades(
        spark, (at("17:44"), 1.0), (at("17:44:01"), 2.0), (at("17:55", 12), 3.0)
    )
    bars = candles.candles(sparse_deals, [5 * MINUTE_MS])
    filled_bars = candles.fill_gaps(bars, 5 * MINUTE_MS, MAIN_SESSION.close_ms)
    assert rows(filled_bars, "start", "open", "traded") == [
        (at("17:40"), 1.0, True),
        *((at(time), 2.0, False) for time in ("17:45", "17:50", "17:55", "18:00")),
        (at("17:55", 12), 3.0, True),
        (at("18:00", 12), 3.0, False),
    ]


def test_large_trade_skips_volume_bar_indices(spark):
    volumes = [4, 5, 0, 31, None, 1]
    deals = create_deals_df(
        spark,
        (make_deal(n, "X", at("10:00"), 1.0, volume=v) for n, v in enumerate(volumes)),
    )
    assert rows(candles.volume_bars(deals, 10), "bar", "volume") == [(0, 40), (4, 1)]
