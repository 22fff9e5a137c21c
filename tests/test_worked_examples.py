"""Tests for the predefined queries, using small synthetic inputs and hand-calculated results."""

import datetime as dt
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    approx_rows,
    at,
    make_deal,
    create_deals_df,
    frame,
    read_lines,
    rows,
    write_tables,
)
from ticklab.functions.clock import MINUTE_MS
from ticklab.jobs import candle_store
from ticklab.jobs.return_export import export_returns
from ticklab.plans.catalog import ready_made_queries

DAY = at("00:00").date()
# Returns alternate between +100% and -50%.
ALTERNATING_PRICES = [1.0, 2.0] * 11


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables) -> list[tuple]:
        return rows(ready_made_queries()[name](spark, write_tables(tmp_path, **tables)))

    return run_query


def make_trade_series(
    minutes: int, start: str = "10:00", **prices_by_symbol: list[float | None]
) -> list[tuple]:
    """Build trades for each symbol, spaced ``minutes`` apart. A ``None`` price skips that interval."""
    return [
        make_deal(step, symbol, at(start) + dt.timedelta(minutes=minutes * step), price)
        for symbol, prices in prices_by_symbol.items()
        for step, price in enumerate(prices)
        if price is not None
    ]


def make_related_securities(symbols: str, group: str | None = "oil") -> list[tuple]:
    return [(symbol, group, group, None, 0.01) for symbol in symbols]


def cells(**matrices: dict[tuple, float]) -> list[tuple]:
    return [
        (tag, *coords, v)
        for tag, entries in matrices.items()
        for coords, v in entries.items()
    ]


def make_tape_rows(*lines: str) -> list[tuple]:
    return [("a.csv", *line) for line in enumerate(lines, 1)]


def test_daily_candles_skip_days_without_trades_and_have_null_returns_after_zero_close(
    run,
):
    trades = [
        ("10:00", 10, 0.0),
        ("18:00", 11, -4.0),
        ("11:00", 14, -5.0),
        ("12:00", 14, -2.0),
    ]
    deals = [make_deal(1, "X", at(time, day), price) for time, day, price in trades]
    actual = run(
        "daily_candles", deals=[*deals, make_deal(2, "X", at("18:00:00.001"), 9.0)]
    )
    assert [row[2:] for row in actual] == [
        (0, 0, 0, 0, None, None, None),
        (-4, -4, -4, -4, 0, None, None),
        (-5, -2, -5, -2, -4, 0.25, -0.5),
    ]


def test_volume_candles_use_latest_trade_version_and_positive_volumes(run):
    deals = [
        make_deal(1, "X", at("10:00"), 99.0, volume=50),
        make_deal(1, "X", at("10:00"), 10.0, at("11:00"), volume=3, direction="b"),
        make_deal(2, "X", at("10:01"), 20.0, volume=1, open_pos=7, direction="S"),
        make_deal(3, "X", at("10:02"), 30.0, volume=-5),
        make_deal(4, "X", at("10:05"), 1.0, volume=None),
    ]
    assert [row[2:] for row in run("volume_candles", deals=deals)] == [
        (10, 30, 10, 30, 3, 4, 3, 1, 12.5, 7),
        (1, 1, 1, 1, 1, 0, 0, 0, None, None),
    ]


def test_top_movers_break_ties_by_symbol_and_require_positive_open(run):
    flat_prices = {f"F{n}": [1.0] for n in range(9)}
    deals = make_trade_series(
        1, a=[2.0, 3.0], B=[2.0, 1.0], Z=[0.0, 9.0], N=[-1.0, 9.0], **flat_prices
    )
    actual = [
        (rank, symbol, move)
        for _, rank, symbol, *_, move in run("top_movers", deals=deals)
    ]
    assert actual == [
        (1, "B", -0.5),
        (2, "a", 0.5),
        *((n + 3, f"F{n}", 0) for n in range(8)),
    ]


def test_realized_volatility_skips_gaps_and_returns_from_zero_price(run):
    deals = make_trade_series(1, X=[4.0, None, 7.0, 0.0, 3.0], Y=[-1.0])
    expected = [("X", DAY, 2, 1.25, 1.0), ("Y", DAY, 0, None, None)]
    assert run("realized_volatility", deals=deals) == expected


def test_range_volatility_includes_evening_session_and_requires_positive_prices(run):
    deals = make_trade_series(1, "21:00", X=[1.0, math.e, 1.0]) + make_trade_series(
        1, X=[0.0, 5.0]
    )
    expected = [("X", DAY, 1, math.sqrt(1 / math.log(16)), math.sqrt(0.5))]
    assert run("range_volatility", deals=deals) == approx_rows(expected)


def test_lead_lag_identifies_leading_symbol(run):
    prices = list(10 + np.random.default_rng(0).random(25))
    deals = make_trade_series(
        1,
        A=[None, None, *prices],
        B=prices,
        C=ALTERNATING_PRICES * 2,
        D=ALTERNATING_PRICES * 2,
    )
    actual = run(
        "lead_lag",
        deals=deals,
        securities=make_related_securities("AB") + make_related_securities("CD", "gas"),
    )
    assert actual == approx_rows(
        [("A", "B", -2, 1.0, 24, "B"), ("C", "D", 0, 1.0, 43, None)]
    )


def test_previous_tick_correlation_forward_fills_to_session_end(run):
    # From 17:45 on, the returns are 1, 0, 0 for A and 0, 1, 0 for B.
    deals = make_trade_series(5, "17:40", A=[1.0, None, 2.0], B=[None, 3.0, None, 6.0])
    actual = run(
        "previous_tick_correlation",
        deals=deals,
        securities=make_related_securities("AB"),
    )
    assert actual == approx_rows([("A", "B", -0.5, 3)])


def test_peers_are_ranked_by_signed_correlation_and_then_by_name(run):
    deals = make_trade_series(
        5,
        A=ALTERNATING_PRICES,
        B=ALTERNATING_PRICES[::-1],
        C=ALTERNATING_PRICES,
        D=ALTERNATING_PRICES,
    )
    deals += make_trade_series(5, FLAT=[1.0] * 22, NEW=ALTERNATING_PRICES[:20])
    actual = [
        row for row in run("top_correlated_peers", deals=deals) if row[0] not in "BCD"
    ]
    expected_peers = [(1, "C", 1.0), (2, "D", 1.0), (3, "B", -1.0)]
    assert actual == approx_rows(("A", *peer, 21) for peer in expected_peers)


def test_pair_return_moments_and_hedge_ratio(run):
    deals = make_trade_series(
        5, A=[1.0, 2.0, 1.0], B=[2.0, 3.0, 3.0], C=[5.0] * 3, D=[0.0, 1.0, 2.0]
    )
    assert run(
        "pair_return_moments", deals=deals, securities=make_related_securities("ABCD")
    ) == approx_rows(
        [
            ("A", "B", 2, 0.25, 0.25, 0.5625, 0.0625, 0.1875, 3.0),
            ("A", "C", 2, 0.25, 0.0, 0.5625, 0.0, 0.0, None),
            ("B", "C", 2, 0.25, 0.0, 0.0625, 0.0, 0.0, None),
        ]
    )


def test_aligned_closes_keep_intervals_where_only_one_symbol_trades(run):
    deals = make_trade_series(
        1, A=[1.0, None, 3.0], B=[None, None, 4.0], C=[5.0], E=[6.0], a=[7.0]
    )
    securities = (
        make_related_securities("AB")
        + make_related_securities("CD", "gas")
        + make_related_securities("EF", None)
    )
    assert run("pair_closes_aligned", deals=deals, securities=securities) == [
        ("A", "B", at("10:00"), 1.0, None),
        ("A", "B", at("10:02"), 3.0, 4.0),
        ("C", "D", at("10:00"), 5.0, None),
    ]


def test_market_beta_regresses_on_median_return(run):
    # B has the median (market) return. C's fit through (1, 3) and (-0.5, -0.75) is 0.5 + 2.5 x.
    deals = make_trade_series(5, A=[1.0] * 22, B=ALTERNATING_PRICES, C=[1.0, 4.0] * 11)
    assert run("market_beta_fit", deals=deals) == approx_rows(
        [("A", 21, 0.0, 0.0, None), ("B", 21, 0.0, 1.0, 1.0), ("C", 21, 0.5, 2.5, 1.0)]
    )


def test_basket_returns_keep_zero_sums_and_use_max_duplicate_weight(run):
    deals = make_trade_series(60, A=[1.0, 2.0, 3.0], B=[2.0, 3.0], C=[1.0, 5.0])
    weights = [
        (1, "A", 0.1),
        (1, "A", 1.0),
        (1, "B", -2.0),
        (1, "C", 0.0),
        (2, "C", None),
    ]
    actual = run("basket_returns", deals=deals, basket_weights=weights)
    assert actual == [(1, at("11:00"), 0.0, 3), (1, at("12:00"), 0.5, 1)]


def test_candle_rollup_counts_base_candles(run):
    actual = run("candle_rollup", deals=make_trade_series(2, X=[3.0, 1.0, 2.0, 9.0]))
    assert [row[1:] for row in actual] == [
        (300_000, at("10:00"), 3, 3, 1, 2, 3),
        (300_000, at("10:05"), 9, 9, 9, 9, 1),
        (900_000, at("10:00"), 3, 9, 1, 9, 4),
        (3_600_000, at("10:00"), 3, 9, 1, 9, 4),
    ]


def test_candle_rollup_is_partitioned_by_width(spark, tmp_path):
    candle_store.store_base_candles(
        create_deals_df(spark, make_trade_series(1, X=[1.0])), MINUTE_MS, str(tmp_path)
    )
    candle_store.roll_up_stored(
        spark, str(tmp_path), MINUTE_MS, [120_000, 180_000], str(tmp_path)
    )
    assert sorted(
        str(partition_dir.relative_to(tmp_path))
        for partition_dir in tmp_path.glob("*/*=*")
    ) == [
        "base_candles/session_date=2011-01-11",
        "wider_candles/width_ms=120000",
        "wider_candles/width_ms=180000",
    ]


def test_lag_flips_correlation_sign_for_alternating_prices(run):
    lines = [
        f"{symbol},F,20110111100000{5 * step:03d},1,{price}"
        for symbol in ("SPZ1", "SRZ1")
        for step, price in enumerate(ALTERNATING_PRICES[:5])
    ]
    actual = [
        row[2:]
        for row in run("shifted_correlation_job", tape_lines=make_tape_rows(*lines))
    ]
    expected_5ms = [(5, 0, 1.0, 4), (5, 1, -1.0, 3), (5, 2, 1.0, 2)]
    assert actual == approx_rows(
        [*expected_5ms, (10, 0, 1.0, 2), (10, 1, None, 1), (10, 2, None, 0)]
    )


def test_zero_returns_are_indexed_but_omitted_from_sparse_matrix(run):
    actual = run(
        "return_matrix_export",
        deals=make_trade_series(5, a=[1.0, 1.0, 3.0], B=[2.0, 2.0], C=[7.0]),
    )
    assert actual == [(1, 1, at("10:10"), "a", 2.0)]


def test_matrix_export_writes_size_and_index_mappings(spark, tmp_path):
    records = [("B", 1, 0.0), ("A", 2, 0.5), ("A", 3, 0.0)]
    returns = frame(spark, records, "symbol string, bucket long, r double")
    export_returns(returns, 1000, str(tmp_path))
    assert read_lines(tmp_path / "data") == ["A\t1\t0\t0.5"]
    assert (tmp_path / "size").read_text() == "3\t2\n"
    assert pq.read_table(tmp_path / "columns").sort_by("j")["symbol"].to_pylist() == [
        "A",
        "B",
    ]
    starts = pq.read_table(tmp_path / "rows").sort_by("i")["start"].to_pylist()
    assert [start.second for start in starts] == [1, 2, 3]


def test_matrix_shapes_are_inferred_from_nonzero_cells(run):
    matrix = cells(
        A={(0, 0): 1, (0, 4): 2, (1, 4): 3, (0, 2): 4, (9, 9): 0, (8, 8): None}
    )
    assert run("matrix_shapes", matrix_cells=matrix * 2) == [("A", 2, 5, 4, 3, 2, 0.4)]


def test_block_loads_include_empty_blocks(run):
    matrices = cells(
        A={(0, 0): 1.0, (5, 1): 1.0, (-1, 0): 1.0}, B={(0, 0): 1.0, (0, 1): 1.0}
    )
    loads = {
        row[:3]: row[3:] for row in run("matrix_block_loads", matrix_cells=matrices)
    }
    assert len(loads) == 1 + 25 + 144
    assert loads[1, 0, 0] == (2, 2, 2)
    assert [loads[5, row_block, 1] for row_block in range(3)] == [
        (1, 1, 1),
        (0, 1, 0),
        (1, 1, 0),
    ]
    assert loads[12, 11, 11] == (0, 0, 0)


def test_matrix_chain_product_drops_cells_that_sum_to_zero(run):
    b = {(1, 0): 3.0, (1, 1): -1.0}
    g = {(0, 0): 1.0, (1, 0): 3.0, (1, 7): 0.5}
    actual = run("matrix_chain_product", matrix_cells=cells(A={(4, 1): 2.0}, B=b, G=g))
    assert actual == [(4, 7, -1.0)]


def test_row_top_k_ranks_by_signed_value_and_breaks_ties_by_column(run):
    b = {(0, j): v for j, v in enumerate([-9.0, 2.0, -1.0, 2.0, 0.0, 3.0, -1.0])}
    actual = run("product_row_top_k", matrix_cells=cells(A={(0, 0): 1.0}, B=b))
    assert [row[1:] for row in actual] == [
        (1, 5, 3),
        (2, 1, 2),
        (3, 3, 2),
        (4, 2, -1),
        (5, 6, -1),
    ]


def test_feed_delivery_audit(run):
    deals = [
        make_deal(1, "X", at("10:00"), 1.0, at("10:10")),
        make_deal(1, "X", at("10:00"), 1.0, at("10:10:00.001")),
        make_deal(2, "X", at("23:59", 10), 1.0, at("00:01")),
        make_deal(2, None, at("10:00", 3), 1.0, at("12:00")),
    ]
    assert run("feed_delivery_audit", deals=deals) == [
        (DAY, 4, 1, 1, 1, 1, at("00:00", 10).date())
    ]


def test_tape_file_audit(run):
    lines = make_tape_rows(
        "X,F,20110111100001000,1,2.0",
        "X,F,20110111100001000,+1,2",
        " \t",
        "#PRICE_DEAL,SYMBOL",
        "3,X,20110111100000000,2",
        "# a remark",
        "junk",
    )
    assert run("tape_file_audit", tape_lines=lines) == [
        ("a.csv", 7, 1, 2, 3, 1, 1, 1, at("10:00"), at("10:00:01"), 1, 2, 3, 0)
    ]


def test_matrix_folder_audit(run):
    raw_lines = ["A 0 0 1", "B 0 0 1.0", "A 1 2 0", "A 1 2 5", "A 2 0 1", "A 0 x 1", ""]
    lines = [
        ("a", "part", n, text.replace(" ", "\t")) for n, text in enumerate(raw_lines)
    ]
    actual = run(
        "matrix_folder_audit",
        matrix_lines=[*lines, ("c", "part", 1, "A\t7\t0\t1")],
        matrix_sizes=[("a", "2\t9"), ("b", "0\t3")],
    )
    assert actual == [
        ("a", "valid", 2, 9, 1, 1, 1, 4, 2, 1, 2, 3),
        ("b", "malformed", None, None, 0, 0, 0, 0, 0, 0, 0, 0),
        ("c", "missing", None, None, 0, 0, 0, 1, 1, 0, 8, 1),
    ]
