"""Check that incremental jobs recover from crashes, are idempotent and skip unaffected data."""

import os
from functools import partialmethod
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    approx_rows,
    to_arrow_table,
    assert_same_table,
    at,
    make_deal,
    create_deals_df,
    frame,
    reference_pair_correlation,
    rows,
    scans,
    stopping_at_commit,
    to_dense_array,
    to_coo_df,
)
from ticklab.cli import main
from ticklab.functions.clock import HOUR_MS, MINUTE_MS
from ticklab.jobs.candle_store import CandleStore, RestatedCandleStore
from ticklab.jobs.correlation_history import CorrelationHistory
from ticklab.jobs.product_store import ProductStore
from ticklab.jobs.trade_store import TradeStore
from ticklab.operators.selection import Selection
from ticklab.operators.tiles import members_from_symbols
from ticklab.plans import stores
from ticklab.plans.inputs import load_sector_members
from ticklab.sources.tables import SCHEMAS, load
from ticklab.storage.table import StoredTable

# The delivery of the 12th amends trade 2 and moves it from the 10th to the 12th.
DEALS = [
    make_deal(1, "X", at("10:00:30", 10), 5.0),
    make_deal(2, "X", at("10:00:40", 10), 9.0),
    make_deal(3, "X", at("10:00", 11), 6.0),
    make_deal(3, "X", at("10:00", 11), 6.0),
    make_deal(4, None, at("10:00", 11), 6.0),
    make_deal(0, "X", at("10:00:10", 10), 4.0, at("09:00", 12)),
    make_deal(2, "X", at("10:00", 12), 7.0),
]


def test_merge_resumes_after_crash_without_earlier_deliveries(spark, tmp_path):
    with stopping_at_commit(3), pytest.raises(SimulatedCrash):
        CandleStore(spark, str(tmp_path), MINUTE_MS).merge(
            create_deals_df(spark, DEALS)
        )
    store = CandleStore(spark, str(tmp_path), MINUTE_MS)
    unaffected_folders = store.table.folders(["2011-01-11"])
    store.merge(create_deals_df(spark, DEALS[-2:]))
    store.merge(create_deals_df(spark, DEALS))
    assert (
        store.table.version == 3
        and store.table.folders(["2011-01-11"]) == unaffected_folders
    )
    assert rows(store.read(), "start", "open", "high", "n_deliveries") == [
        (at("10:00", 10), 4.0, 9.0, 2),
        (at("10:00", 11), 6.0, 6.0, 1),
        (at("10:00", 12), 7.0, 7.0, 1),
    ]


def test_store_rejects_mismatched_parameters(spark, tmp_path):
    CandleStore(spark, str(tmp_path), MINUTE_MS).merge(
        create_deals_df(spark, DEALS[:1])
    )
    for parameters in ((HOUR_MS,), (MINUTE_MS, Selection(time_to=1900))):
        with pytest.raises(ValueError, match="other parameters"):
            CandleStore(spark, str(tmp_path), *parameters)


def test_upsert_counts_each_message_once_regardless_of_order(spark, tmp_path):
    TradeStore(spark, str(tmp_path)).upsert(create_deals_df(spark, DEALS[-2:]))
    with stopping_at_commit(2), pytest.raises(SimulatedCrash):
        TradeStore(spark, str(tmp_path)).upsert(create_deals_df(spark, DEALS))
    store = TradeStore(spark, str(tmp_path))
    for _ in range(2):
        store.upsert(create_deals_df(spark, DEALS))
    expected = [(0, 4.0, 1), (1, 5.0, 1), (2, 7.0, 2), (3, 6.0, 2)]
    assert rows(store.read(), "deal_id", "price", "n_messages") == expected
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects")
    assert rows(rejects_df, "deal_id", "reason") == [(4, "no_symbol")]


def test_backlog_scans_staged_deliveries_once_per_commit(spark, tmp_path):
    trade_store = TradeStore(spark, f"{tmp_path}/trades")
    candle_store = CandleStore(spark, f"{tmp_path}/candles", MINUTE_MS)
    for write, table in (
        (trade_store.upsert, trade_store.table),
        (candle_store.merge, candle_store.table),
    ):
        with scans() as scanned_paths:
            write(create_deals_df(spark, DEALS), per_commit=2)
        assert sum("/stage-" in path for path in scanned_paths) == table.version == 2


def test_upsert_rewrites_only_affected_ranges_despite_outlier_ids(spark, tmp_path):
    days = range(10, 15)
    deals = [
        make_deal((day << 30) + n, "X", at("11:00", day), 5.0)
        for day in days
        for n in range(40)
    ]
    outliers = [make_deal(n, "X", at("11:00", 10), 5.0) for n in (-(2**62), 2**63 - 1)]
    invalid_deals = [make_deal(2**60, None, at("11:00", 10), 5.0)] * 50
    store = TradeStore(spark, str(tmp_path))
    store.upsert(create_deals_df(spark, deals + outliers + invalid_deals), per_commit=5)
    folders_before = set(store.table.folders())
    store.upsert(
        create_deals_df(spark, [make_deal(11 << 30, "X", at("11:00", 15), 6.0)])
    )
    assert (
        len(folders_before) >= 5
        and len(folders_before - set(store.table.folders())) == 1
    )
    assert store.read().count() == 202
    assert rows(store.read().where("n_messages > 1"), "deal_id", "price") == [
        (11 << 30, 6.0)
    ]


def test_upsert_handles_empty_input_and_null_fields(spark, tmp_path):
    store = TradeStore(spark, str(tmp_path))
    for deals in ([], [make_deal(1, "X", at("10:00", 9), float("nan"))]):
        store.upsert(create_deals_df(spark, deals))
    assert store.table.version == 0

    without_id = [make_deal(None, "X", at("10:00", day), 1.0) for day in (10, 10, 11)]
    without_received_at = (*make_deal(3, "X", at("10:00"), 3.0)[:-1], None)
    without_volume = make_deal(2, "", at("10:00"), 2.0, volume=None)
    store.upsert(
        create_deals_df(spark, [*without_id, without_received_at, without_volume])
    )
    expected = [(None, 1, 1), (None, 1, 2), (2, None, 1)]
    assert rows(store.read(), "deal_id", "volume", "n_messages") == expected
    assert rows(spark.read.parquet(f"{tmp_path}/rejects"), "reason") == [("bad_price",)]


def test_restate_retracts_superseded_high(spark, tmp_path):
    store = RestatedCandleStore(spark, str(tmp_path), MINUTE_MS)
    store.restate(create_deals_df(spark, DEALS), received_before=at("00:00", 12))
    rows_before = rows(store.read())
    unaffected_folders = store.table.folders(["2011-01-11"])
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        store.restate(create_deals_df(spark, DEALS))

    store = RestatedCandleStore(spark, str(tmp_path), MINUTE_MS)
    assert rows(store.read()) == rows_before
    for _ in range(2):
        store.restate(create_deals_df(spark, DEALS))
    assert (
        store.table.version == 2
        and store.table.folders(["2011-01-11"]) == unaffected_folders
    )
    assert rows(store.changes_since(1), "start", "status", "high") == [
        (at("10:00", 10), "changed", 5.0),
        (at("10:00", 11), "kept", 6.0),
        (at("10:00", 12), "added", 7.0),
    ]


def test_initial_load_copies_trades_once_and_records_id_ranges(spark, tmp_path):
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        RestatedCandleStore(spark, str(tmp_path), MINUTE_MS).restate(
            create_deals_df(spark, DEALS)
        )
    with scans() as scanned_paths:
        RestatedCandleStore(spark, str(tmp_path), MINUTE_MS).restate(
            create_deals_df(spark, DEALS)
        )
    assert sum("/stage-" in path for path in scanned_paths) == 1
    metadata = RestatedCandleStore(spark, str(tmp_path), MINUTE_MS).trades.notes
    assert metadata["id_ranges"] == {f"2011-01-{day}": [0] for day in (10, 11, 12)}


def test_changes_since_compares_only_restated_dates(spark, tmp_path):
    store = RestatedCandleStore(spark, str(tmp_path), MINUTE_MS)
    for deals in (
        DEALS[:3],
        [make_deal(3, "X", at("10:00", 11), 8.0, at("09:00", 12))],
    ):
        store.restate(create_deals_df(spark, deals))
    with scans() as scanned_paths:
        changes = rows(store.changes_since(1), "start", "status", "high")
    assert changes == [
        (at("10:00", 10), "kept", 9.0),
        (at("10:00", 11), "changed", 8.0),
    ]
    assert sum(path.endswith("2011-01-10") for path in scanned_paths) == 1
    assert rows(store.changes_since(0), "status") == [("added",)] * 2
    assert rows(store.changes_since(2), "status") == [("kept",)] * 2


def test_restate_handles_empty_input_nulls_and_stale_messages(
    spark, either_size, tmp_path
):
    initial = [
        make_deal(None, "X", at("10:00", 10), 1.0),
        make_deal(1, "X", at("10:00", 11), 5.0),
    ] * 2
    stale = [
        make_deal(1, "X", at("10:00", 9), 9.0),
        make_deal(2, "X", None, 9.0, at("09:00", 12)),
    ]
    updates = [
        make_deal(None, "X", at("10:00:30", 10), 2.0),
        make_deal(1, "X", at("10:00", 12), 6.0),
    ]
    store = RestatedCandleStore(spark, str(tmp_path), MINUTE_MS)
    for deals in ([], initial, [], stale, updates):
        store.restate(create_deals_df(spark, deals))
    assert store.trades.version == 2
    assert rows(store.changes_since(1), "start", "status", "open", "close") == [
        (at("10:00", 10), "changed", 1.0, 2.0),
        (at("10:00", 11), "removed", None, None),
        (at("10:00", 12), "added", 6.0, 6.0),
    ]


def test_correlation_history_update_requires_only_new_day(spark, tmp_path):
    rng = np.random.default_rng(1)
    hours = [(day, hour) for day in (10, 11, 12) for hour in (10, 11, 12)]
    closes = {
        symbol: {
            24 * day + hour: 1 + rng.random()
            for day, hour in hours
            if day != halted_day
        }
        for symbol, halted_day in (("A", None), ("B", 11))
    }

    def extend_history(*days: int) -> CorrelationHistory:
        trades = [
            make_deal(0, symbol, at(f"{bucket % 24}:00", bucket // 24), close)
            for symbol, series in closes.items()
            for bucket, close in series.items()
            if bucket // 24 in days
        ]
        history = CorrelationHistory(
            spark, str(tmp_path), members_from_symbols(spark, "AB"), HOUR_MS
        )
        history.extend(create_deals_df(spark, trades))
        return history

    with stopping_at_commit(3), pytest.raises(SimulatedCrash):
        extend_history(10, 11, 12)
    extend_history(12)
    history = extend_history(10, 11, 12)
    first_day_closes = {
        bucket: close for bucket, close in closes["A"].items() if bucket < 24 * 11
    }
    assert history.table.version == 3
    assert rows(
        history.read(), "session_date", "correlation", "n_returns"
    ) == approx_rows(
        (
            at("00:00", day).date(),
            *reference_pair_correlation(closes_to_date, closes["B"]),
        )
        for day, closes_to_date in ((10, first_day_closes), (12, closes["A"]))
    )


def test_product_store_recovers_from_crash_between_table_commits(
    spark, either_size, tmp_path
):
    deletion = (2, 0, 0, 0.0, at("11:00"))
    stale_update = (1, 0, 0, 8.0, at("10:00"))
    changes = [deletion, (3, 9, 1, 2.0, at("10:00")), (4, 1, 1, None, at("10:00"))]
    store = ProductStore(spark, str(tmp_path))
    store.initialise(to_coo_df(spark, np.eye(3)), to_coo_df(spark, np.diag([1, 2, 3])))
    folders_before = set(store.product.table.folders())
    with stopping_at_commit(2), pytest.raises(SimulatedCrash):
        store.apply(frame(spark, changes, SCHEMAS["matrix_changes"]))

    store = ProductStore(spark, str(tmp_path))
    for delivery in (changes, [stale_update]):
        store.apply(frame(spark, delivery, SCHEMAS["matrix_changes"]))
    assert rows(store.read_left()) == [(1, 1, 1.0), (2, 2, 1.0), (9, 1, 2.0)]
    assert rows(store.read_product()) == [(1, 1, 2.0), (2, 2, 3.0), (9, 1, 4.0)]
    assert folders_before < set(store.product.table.folders())


def test_matrix_updates_write_only_affected_rows_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        StoredTable, "compact", partialmethod(StoredTable.compact, max_folders=1)
    )
    left = np.ones((200, 2))
    right = np.array([[1.0, 2.0, 0.0], [0.0, 1.0, 3.0]])
    store = ProductStore(spark, str(tmp_path))
    store.initialise(to_coo_df(spark, left), to_coo_df(spark, right))
    for change_id, (i, j, value) in enumerate(
        [(7, 0, 0.0), (7, 1, 0.0), (8, 1, 5.0), (7, 0, 2.0)]
    ):
        store.apply(
            frame(
                spark,
                [(change_id, i, j, value, at("10:00"))],
                SCHEMAS["matrix_changes"],
            )
        )
        left[i, j] = value
        np.testing.assert_array_equal(
            to_dense_array(store.read_product().toArrow()), left @ right
        )
    assert store.left.table.read().count() == 400 + 3
    assert store.product.table.read().count() == 600 + 7


def land_feed_file(feed_dir: Path, name: str, deals: list[tuple]) -> None:
    """Write a feed file and corrupt the existing ones so that rereading them would fail.

    The second part of a delivery (b.parquet) gets a very old modification time, as if it had
    been restored from a backup.
    """
    for existing_file in feed_dir.rglob("*.parquet"):
        existing_file.write_bytes(b"made-up junk")
    (feed_dir / name).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(deals, SCHEMAS["deals"]), feed_dir / name)
    if "b.parquet" in name:
        os.utime(feed_dir / name, (1e9, 1e9))


@pytest.mark.parametrize(
    ("command", "stored", "expected"),
    [
        (
            "upsert-trades",
            lambda *args: TradeStore(*args)
            .read()
            .select("deal_id", "price", "n_messages"),
            [(0, 4.0, 1), (1, 5.0, 1), (2, 7.0, 2), (3, 6.0, 2)],
        ),
        (
            "merge-candles",
            lambda *args: CandleStore(*args, MINUTE_MS)
            .read()
            .select("high", "n_deliveries"),
            [(6.0, 1), (7.0, 1), (9.0, 2)],
        ),
        (
            "restate-candles",
            lambda *args: RestatedCandleStore(*args, MINUTE_MS)
            .read()
            .select("open", "high"),
            [(4.0, 5.0), (6.0, 6.0), (7.0, 7.0)],
        ),
    ],
)
def test_split_delivery_is_fully_loaded_without_rereading_files(
    spark, tmp_path, command, stored, expected
):
    feed_files = {
        "10/a.parquet": DEALS[:1],
        "10/b.parquet": DEALS[1:3],
        "11/a.parquet": DEALS[3:],
    }
    for name, deals in feed_files.items():
        land_feed_file(tmp_path / "feed", name, deals)
        main([command, f"{tmp_path}/feed", f"{tmp_path}/store"])
    assert rows(stored(spark, f"{tmp_path}/store")) == expected


@pytest.mark.parametrize("rest", [DEALS[1:2], DEALS[:2]], ids=["the rest", "all of it"])
def test_partial_delivery_is_completed_by_later_upsert(spark, tmp_path, rest):
    store = TradeStore(spark, str(tmp_path))
    for deals in (DEALS[:1], rest, DEALS[:2]):
        store.upsert(create_deals_df(spark, deals))
    assert rows(store.read(), "deal_id", "n_messages") == [(1, 1), (2, 1)]


def test_out_of_order_partial_delivery_is_merged_or_raises(spark, tmp_path):
    candle_store = CandleStore(spark, f"{tmp_path}/candles", MINUTE_MS)
    for deals in (DEALS[1:2], DEALS[:1]):
        candle_store.merge(create_deals_df(spark, deals))
    assert rows(candle_store.read(), "open", "close", "n_deliveries") == [(5.0, 9.0, 1)]

    trade_store = TradeStore(spark, f"{tmp_path}/trades")
    trade_store.upsert(create_deals_df(spark, DEALS[1:2]))
    with pytest.raises(ValueError, match="as a part"):
        trade_store.upsert(create_deals_df(spark, DEALS[:1]))


def test_upsert_is_idempotent_for_replayed_parts(spark, tmp_path):
    with stopping_at_commit(2), pytest.raises(SimulatedCrash):
        TradeStore(spark, str(tmp_path)).upsert(
            create_deals_df(spark, DEALS[:3]), part=0
        )
    store = TradeStore(spark, str(tmp_path))
    for part, deals in (
        (0, DEALS[:3]),
        (1, DEALS[3:4]),
        (1, DEALS[3:4]),
        (0, DEALS[:3]),
    ):
        store.upsert(create_deals_df(spark, deals), part=part)
    assert rows(store.read(), "deal_id", "n_messages") == [(1, 1), (2, 1), (3, 2)]


def test_restate_prunes_date_partitions_by_trade_id_range(spark, tmp_path):
    store = RestatedCandleStore(spark, str(tmp_path), MINUTE_MS)
    deals = [make_deal(day << 30, "X", at("11:00", day), 5.0) for day in range(10, 15)]
    store.restate(create_deals_df(spark, deals))
    for day in (10, 12, 13, 14):
        for part_file in Path(*store.trades.folders([f"2011-01-{day}"])).glob("part-*"):
            part_file.write_bytes(b"made-up junk")
    store.restate(
        create_deals_df(spark, [make_deal(11 << 30, "X", at("11:00", 15), 6.0)])
    )
    changed_df = store.changes_since(1).where("status <> 'kept'")
    expected = [(at("11:00"), "removed"), (at("11:00", 15), "added")]
    assert rows(changed_df, "start", "status") == expected


def test_incremental_correlation_history_matches_full_build(
    spark, generated_tables, tmp_path
):
    deals_df = load(spark, generated_tables, "deals")
    members_df = load_sector_members(spark, generated_tables)
    history = CorrelationHistory(spark, str(tmp_path), members_df, 5 * MINUTE_MS)
    future_dated_deal = make_deal(
        0, members_df.first().symbol, at("12:00").replace(year=2031), 1.0
    )
    history.extend(create_deals_df(spark, [future_dated_deal]))
    for (day,) in rows(deals_df.select(F.to_date("received_at")).distinct()):
        history.extend(deals_df.where(F.to_date("received_at") == day), per_commit=99)
    expected_df = stores.correlation_daily_update(spark, generated_tables)
    assert_same_table(history.read().toArrow(), expected_df.toArrow())
