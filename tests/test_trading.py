"""Tests for continuous contracts, the pairs backtest and price impact. Small inputs are synthetic."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    approx_rows,
    at,
    make_deal,
    create_deals_df,
    frame,
    rows,
    run_duckdb_sql,
)
from ticklab.functions.clock import MINUTE_MS
from ticklab.jobs import trading as jobs
from ticklab.operators.backtest import Strategy
from ticklab.operators.impact import price_impact
from ticklab.operators.tiles import members_from_symbols
from ticklab.plans import sql_parts as sql
from ticklab.plans import trading

STEP = dt.timedelta(minutes=5)


def date(day: int) -> dt.date:
    return at("00:00", day).date()


def test_contract_rolls_use_previous_trading_day_volume(spark, either_size, tmp_path):
    trades = [
        # Negative volume counts as zero, so A and B tie and the symbol that sorts first is selected.
        ("A", 10, 100.0, 5),
        ("A", 10, 101.0, -9),
        ("B", 10, 110.0, 5),
        # The active contract has no trades, so its last price is carried forward from the 10th.
        ("B", 11, 112.0, 1),
        ("B", 13, 113.0, 1),
        ("C", 13, 120.0, 2**63 - 1),
        ("C", 13, 121.0, 1),
        ("A", 13, 1.0, None),
        ("C", 14, 122.0, 1),
        ("UNLISTED", 14, 1.0, 9),
        ("LOOSE", 14, 1.0, 9),
    ]
    deals = [
        make_deal(deal_id, symbol, at("12:00", day), price, volume=volume)
        for deal_id, (symbol, day, price, volume) in enumerate(trades)
    ]
    amended_out_of_session = [
        make_deal(99, "B", at(time, 10), 110.0, volume=50)
        for time in ("12:00", "19:00")
    ]
    security_rows = [*((symbol, "U") for symbol in "ABC"), ("LOOSE", None)]
    securities = frame(spark, security_rows, "symbol string, underlying string")
    feed = create_deals_df(spark, [*deals, deals[2], *amended_out_of_session])
    assert rows(jobs.build_continuous_contracts(feed, securities, str(tmp_path))) == [
        ("U", at("12:00", 13), "B", 121.0, 121.0, 121.0, 121.0, 8.0),
        ("U", at("12:00", 14), "C", 122.0, 122.0, 122.0, 122.0, 0.0),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/rolls")) == [
        ("U", date(13), "A", "B", 11.0),
        ("U", date(14), "B", "C", 8.0),
    ]


def test_price_impact_horizon_is_inclusive_and_capped_at_end_of_day(spark):
    deals = [
        make_deal(1, "X", at("11:59:59.500"), 10.0, volume=3, direction="b"),
        make_deal(3, "X", at("12:00:00.500"), 12.0, volume=0),
        make_deal(2, "X", at("12:00:00.500"), 11.0, direction=None),
        make_deal(4, "X", at("12:00:00.500001"), 50.0, direction=""),
        make_deal(5, "X", at("23:59:59.900"), 20.0, direction="S"),
        make_deal(6, "X", at("23:59:59.900"), 21.0, direction="s"),
        make_deal(7, "X", at("00:00", 12), 99.0, volume=None),
    ]
    assert rows(price_impact(create_deals_df(spark, deals), [1000, MINUTE_MS])) == [
        ("X", date(11), 1000, 3, 5, 1, 1, (3 * 2 - 1) / 5),
        ("X", date(11), MINUTE_MS, 3, 5, 1, 1, (3 * 40 - 1) / 5),
    ]


def test_price_impact_plan_has_single_scan_and_no_joins(
    spark, generated_tables, capsys
):
    trading.trade_price_impact(spark, generated_tables).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("Window [") == 1
    assert "Join" not in plan and "Python" not in plan


def reference_daily_positions(
    points: list[tuple], mean: float, stddev: float
) -> list[tuple]:
    positions, entry, side = [], None, 0
    for point in points:
        start, x, y = point
        z_score = (np.log(x / y) - mean) / stddev
        is_last = point is points[-1]
        if entry and (side * z_score >= 0 or is_last):
            positions.append(
                (entry[0], start, side, side * (x / entry[1] - y / entry[2]))
            )
            entry = None
        elif not entry and abs(z_score) >= 2 and not is_last:
            entry, side = point, -int(np.sign(z_score))
    return positions


def reference_backtest(aligned_closes: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Return the selected pairs and positions, recomputing statistics from the full history each day."""
    series = defaultdict(list)
    selected_pairs = []
    positions = []
    for sec1, sec2, start, x, y in sorted(aligned_closes):
        if x > 0 and y > 0:
            series[sec1, sec2].append((start, x, y))
    for pair, points in series.items():
        for day, day_points in itertools.groupby(points, lambda point: point[0].date()):
            history = np.array([point[1:] for point in points if point[0].date() < day])
            returns = history[1:] / history[:-1] - 1
            if len(returns) < 20 or not np.ptp(returns, axis=0).all():
                continue
            correlation = np.corrcoef(returns.T)[0, 1]
            spreads = np.log(history[:, 0] / history[:, 1])
            if correlation >= 0.7 and spreads.std() >= 1e-9:
                spread_stats = spreads.mean(), spreads.std()
                selected_pairs.append(
                    (day, *pair, len(returns), correlation, *spread_stats)
                )
                positions += [
                    (*pair, *position)
                    for position in reference_daily_positions(
                        [*day_points], *spread_stats
                    )
                ]
    return sorted(selected_pairs), sorted(positions)


def generate_correlated_walks() -> dict[str, dict[dt.datetime, float]]:
    """Generate close series with gaps and a common market factor, plus symbols that must never be traded."""
    rng = np.random.default_rng(0)
    starts = [
        at("10:00", day) + n * STEP for day in (10, 11, 12, 17, 18) for n in range(30)
    ]
    market = np.cumsum(rng.normal(0, 0.02, len(starts)))
    closes = {}
    for index, trade_probability in enumerate((1.0, 0.9, 0.9, 0.6, 0.3)):
        noise = rng.normal(0, 0.003, (2, len(starts)))
        prices = 100 * np.exp(market + noise[0] * 2 + np.cumsum(noise[1]) / 3)
        has_trade = rng.random(len(starts)) < trade_probability
        closes[f"S{index}"] = dict(
            itertools.compress(zip(starts, prices.tolist()), has_trade)
        )
    closes["S1"] = {
        start: price for start, price in closes["S1"].items() if start.day != 12
    }
    closes["S2"] |= {starts[40]: 0.0, starts[89]: -1.0}
    doubled_closes = {start: 2 * price for start, price in closes["S0"].items()}
    return closes | {"TWICE": doubled_closes, "FLAT": dict.fromkeys(starts, 7.0)}


def test_backtest_matches_reference_implementation(spark, either_size, tmp_path):
    closes = generate_correlated_walks()
    trades = [
        (symbol, *point)
        for symbol, series in closes.items()
        for point in series.items()
    ]
    deals = create_deals_df(
        spark, 2 * [make_deal(deal_id, *trade) for deal_id, trade in enumerate(trades)]
    )
    expected_pairs, expected_positions = reference_backtest(
        [
            (a, b, start, closes[a][start], closes[b][start])
            for a, b in itertools.combinations(sorted(closes), 2)
            for start in closes[a].keys() & closes[b].keys()
        ]
    )
    result = jobs.backtest_pairs(
        deals, members_from_symbols(spark, list(closes)), str(tmp_path)
    )
    assert len(expected_positions) > 20 and rows(result) == approx_rows(
        expected_positions
    )
    assert rows(spark.read.parquet(f"{tmp_path}/pairs")) == approx_rows(expected_pairs)


def test_backtest_does_not_enter_in_exit_interval_or_last_interval(spark, tmp_path):
    closes_by_day = {
        10: [(101.0, 100.0), (198.0, 200.0)] * 11,
        11: [(price, 100.0) for price in (110.0, 105.0, 80.0, 90.0, 95.0)],
        12: [(100.0, 100.0), (500.0, 100.0)],
    }
    deals = [
        make_deal(0, symbol, at("10:00", day) + n * STEP, price)
        for day, closes in closes_by_day.items()
        for n, pair_closes in enumerate(closes)
        for symbol, price in zip("AB", pair_closes)
    ]
    result = jobs.backtest_pairs(
        create_deals_df(spark, deals), members_from_symbols(spark, "AB"), str(tmp_path)
    )
    assert rows(result, "entry_start", "exit_start", "side", "pnl") == approx_rows(
        [
            (at("10:00"), at("10:10"), -1, 30 / 110),
            (at("10:15"), at("10:20"), 1, 5 / 90),
        ]
    )


def test_backtest_query_matches_reference_implementation(spark, tables):
    aligned_sql = sql.aligned_closes(sql.candles(5 * MINUTE_MS), "sector")
    aligned_closes = run_duckdb_sql(
        tables, f"SELECT sec1, sec2, start, c1, c2 FROM {aligned_sql}"
    ).to_pydict()
    _, expected_positions = reference_backtest(list(zip(*aligned_closes.values())))
    assert rows(trading.pairs_backtest_job(spark, tables)) == approx_rows(
        expected_positions
    )


def test_empty_feed_returns_empty_results(spark, tmp_path):
    deals = create_deals_df(spark, [])
    securities = frame(spark, [("A", "U")], "symbol string, underlying string")
    assert not rows(price_impact(deals))
    assert not rows(jobs.build_continuous_contracts(deals, securities, str(tmp_path)))
    assert not rows(
        jobs.backtest_pairs(deals, members_from_symbols(spark, "AB"), str(tmp_path))
    )


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="horizons"):
        price_impact(create_deals_df(spark, []), [0])
    with pytest.raises(ValueError, match="entry_z"):
        Strategy(entry_z=0)
