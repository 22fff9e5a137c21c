"""Check that streaming jobs neither lose nor duplicate rows after a mid-batch crash."""

import datetime as dt
import uuid
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.support import (
    SimulatedCrash,
    approx_rows,
    to_arrow_table,
    at,
    make_deal,
    find_shuffle_exchanges,
    create_deals_df,
    frame,
    rows,
    scans,
    settings,
    to_coo_df,
    write_lines,
    write_tables,
    written_plans,
)
from ticklab.functions.clock import MINUTE_MS
from ticklab.operators.skew import BROADCAST_BYTES
from ticklab.sources.tables import load
from ticklab.streaming.base import StreamJob
from ticklab.streaming.candles import ClosedCandles, LiveCandles, TapeCandles
from ticklab.streaming.correlation import LiveCorrelations
from ticklab.streaming.matrix import LiveProduct
from ticklab.streaming.trades import DistinctTrades, PriceBoard


def deliver_with_replay(
    make_job: Callable[[str], StreamJob], base_dir: Path, records: list
) -> StreamJob:
    """Land a file and process it twice, crashing the first job before Spark commits the batch."""
    landing_dir = base_dir / "landing"
    root = str(base_dir / "job")
    landing_dir.mkdir(exist_ok=True)
    failing_job = make_job(root)
    file_path = landing_dir / uuid.uuid4().hex
    if isinstance(failing_job, TapeCandles):
        write_lines(file_path, records)
    else:
        pq.write_table(to_arrow_table(records, failing_job.schema), file_path)

    original_process = failing_job.process

    def process_and_crash(batch_df: DataFrame, batch_id: int) -> None:
        original_process(batch_df, batch_id)
        raise SimulatedCrash("stopped on purpose")

    failing_job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        failing_job.start(str(landing_dir), availableNow=True).awaitTermination()
    job = make_job(root)
    job.start(str(landing_dir), availableNow=True).awaitTermination()
    return job


def test_late_trades_update_live_candles(spark, tmp_path):
    def make_job(root):
        return LiveCandles(spark, root, [MINUTE_MS, 7 * MINUTE_MS])

    deliver_with_replay(make_job, tmp_path, [make_deal(2, "X", at("10:01"), 5.0)])
    job = deliver_with_replay(
        make_job, tmp_path, [make_deal(1, "X", at("10:00"), 3.0, at("10:00", 20))]
    )
    assert rows(job.read(), "width_ms", "start", "open", "close") == [
        (MINUTE_MS, at("10:00"), 3.0, 3.0),
        (MINUTE_MS, at("10:01"), 5.0, 5.0),
        (7 * MINUTE_MS, at("10:00"), 3.0, 5.0),
    ]


def test_late_trade_appends_one_state_row_without_rewriting_partition(spark, tmp_path):
    job = LiveCandles(spark, str(tmp_path), [MINUTE_MS])
    job.process(
        create_deals_df(
            spark, [make_deal(n, "X", at(f"10:{n:02d}"), 5.0) for n in range(60)]
        ),
        0,
    )
    folders_before = set(job.candles.folders())
    job.process(create_deals_df(spark, [make_deal(99, "X", at("10:30:30"), 7.0)]), 1)
    assert (
        folders_before < set(job.candles.folders()) and job.candles.read().count() == 61
    )
    assert job.read().count() == 60
    assert rows(job.read().where("high > 5"), "start", "open", "close") == [
        (at("10:30"), 5.0, 7.0)
    ]


def test_tape_headers_are_resolved_per_file(spark, tmp_path):
    def make_job(root):
        return TapeCandles(spark, root, [MINUTE_MS])

    # The malformed line is synthetic test data.
    deliver_with_replay(
        make_job, tmp_path, ["#PRICE_DEAL,SYMBOL", "5,X,20110111100030000,2", "junk"]
    )
    job = deliver_with_replay(make_job, tmp_path, ["X,F,20110111100000000,1,3"])
    assert rows(job.read(), "start", "open", "close") == [(at("10:00"), 3.0, 5.0)]
    assert rows(spark.read.parquet(f"{job.root}/rejects"), "line_no", "line_text") == [
        (3, "junk")
    ]


def test_candles_are_emitted_when_watermark_reaches_window_end(spark, tmp_path):
    def make_job(root):
        return ClosedCandles(spark, root, MINUTE_MS, 10 * MINUTE_MS)

    cutoff = at("10:10:59")
    job = deliver_with_replay(
        make_job,
        tmp_path,
        [make_deal(1, "X", at("10:00"), 1.0), make_deal(2, "X", cutoff, 2.0)],
    )
    assert rows(job.read()) == []

    on_time = make_deal(3, "X", at("10:00:59"), 3.0, cutoff)
    late = make_deal(4, "X", at("10:00"), 9.0, cutoff)
    job = deliver_with_replay(
        make_job, tmp_path, [on_time, late, make_deal(5, None, at("10:11"), None)]
    )
    assert rows(job.read(), "start", "high") == [(at("10:00"), 3.0)]
    assert rows(spark.read.parquet(f"{job.root}/late"), "deal_id") == [(4,)]
    job.close_all()
    assert rows(job.read(), "start", "high") == [(at("10:00"), 3.0), (at("10:10"), 2.0)]


def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path):
    def make_job(root):
        return DistinctTrades(spark, root)

    first_ts, later_ts = at("10:00"), at("10:00", 20)
    deliver_with_replay(
        make_job,
        tmp_path,
        [make_deal(1, "X", first_ts, 0.0), make_deal(2, "X", None, 1.0, first_ts)],
    )
    job = deliver_with_replay(
        make_job,
        tmp_path,
        [make_deal(1, "X", first_ts, price, later_ts) for price in (-0.0, 2.0)],
    )
    assert rows(job.read(), "price", "first_received_at") == [
        (0.0, first_ts),
        (2.0, later_ts),
    ]
    assert rows(spark.read.parquet(f"{job.root}/rejects"), "reason") == [("no_moment",)]


def test_batch_spanning_many_minutes_needs_no_extra_scan(spark, tmp_path):
    deals = [
        make_deal(n, "X", at("00:00") + dt.timedelta(minutes=n), 1.0)
        for n in range(2000)
    ]
    batch_df = load(spark, write_tables(tmp_path, deals=deals), "deals")
    job = DistinctTrades(spark, f"{tmp_path}/job")
    with scans() as scanned_paths:
        job.process(batch_df, 0)
    assert len(scanned_paths) == 2 and job.read().count() == 2000


def test_large_batch_with_late_duplicate_uses_one_shuffle(spark, tmp_path):
    job = DistinctTrades(spark, str(tmp_path))
    job.process(
        create_deals_df(
            spark, [make_deal(n, "X", at("10:00"), 1.0) for n in range(100)]
        ),
        0,
    )
    next_day_deals = [make_deal(n, "X", at("10:00", 12), 1.0) for n in range(100, 200)]
    late_duplicate = make_deal(7, "X", at("10:00"), 1.0, at("10:00", 12))
    with settings(spark, {BROADCAST_BYTES: 1000}), written_plans() as plans:
        job.process(create_deals_df(spark, [*next_day_deals, late_duplicate]), 1)
    assert (
        len(list(find_shuffle_exchanges(plans[-1]))) == 1 and job.read().count() == 200
    )


def test_deduplication_handles_nulls_and_empty_batches(spark, either_size, tmp_path):
    first_ts = at("10:00")
    later_ts = at("10:00", 20)
    future_ts = dt.datetime(2031, 1, 1)
    trades = [
        (None, "X", first_ts, 1.0),
        (1, "", first_ts, -0.0),
        (2, "X", future_ts, 2.0),
    ]
    extra_trades = [
        (1, "", first_ts, 0.0),
        (1, " ", first_ts, 0.0),
        (2, "X", later_ts, 2.0),
        (3, None, future_ts, 1.0),
    ]
    sent = [make_deal(*t, first_ts) for t in trades]
    resent = [make_deal(*t, later_ts) for t in trades + extra_trades]
    job = DistinctTrades(spark, str(tmp_path))
    for batch_id, deals in enumerate(([], sent, [], resent)):
        job.process(create_deals_df(spark, deals * 2), batch_id)
    assert rows(job.read()) == [
        (None, "X", first_ts, 1.0, first_ts),
        (None, "X", first_ts, 1.0, later_ts),
        (1, "", first_ts, 0.0, first_ts),
        (1, " ", first_ts, 0.0, later_ts),
        (2, "X", later_ts, 2.0, later_ts),
        (2, "X", future_ts, 2.0, first_ts),
    ]
    assert (
        rows(spark.read.parquet(f"{job.root}/rejects"), "reason")
        == [("no_symbol",)] * 2
    )


def test_price_board_ignores_trades_from_earlier_days(spark, tmp_path):
    def make_job(root):
        return PriceBoard(spark, root, shards=4)

    deliver_with_replay(
        make_job,
        tmp_path,
        [make_deal(3, "X", at("12:00"), 5.0), make_deal(4, "Y", at("12:00"), 1.0)],
    )
    late_deals = [
        make_deal(2, "X", at("11:00"), 7.0),
        make_deal(1, "X", at("23:00", 10), 99.0),
    ]
    assert rows(deliver_with_replay(make_job, tmp_path, late_deals).read()) == [
        ("X", at("12:00"), 3, 5.0, 7.0, 7.0, 5.0),
        ("Y", at("12:00"), 4, 1.0, 1.0, 1.0, 1.0),
    ]


def test_late_close_updates_only_affected_pairs(spark, tmp_path):
    def make_job(root):
        pairs_df = frame(spark, [("A", "B"), ("B", "C")], "sec1 string, sec2 string")
        return LiveCorrelations(spark, root, pairs_df, MINUTE_MS)

    closes = {"10:00": 2.0, "10:01": 4.0, "10:02": 2.0}
    deliver_with_replay(
        make_job,
        tmp_path,
        [make_deal(1, s, at(t), closes[t]) for s in "ABC" for t in closes],
    )
    job = deliver_with_replay(
        make_job, tmp_path, [make_deal(2, "A", at("10:01:30"), 1.0)]
    )
    assert rows(job.read(), "sec1", "sec2", "correlation", "n_returns") == approx_rows(
        [("A", "B", -1.0, 2), ("B", "C", 1.0, 2)]
    )


def test_stale_update_does_not_restore_deleted_matrix_row(spark, tmp_path):
    def make_job(root):
        vector_df = frame(spark, [(0, 10.0), (1, 20.0)], "i bigint, v double")
        return LiveProduct(spark, root, to_coo_df(spark, np.eye(3)), vector_df)

    deliver_with_replay(make_job, tmp_path, [(2, 0, 0, 0.0, at("11:00"))])
    job = deliver_with_replay(
        make_job, tmp_path, [(1, 0, 0, 5.0, at("10:00")), (3, 1, 0, 2.0, at("10:00"))]
    )
    assert rows(job.read()) == [(1, 40.0, 2), (2, 0.0, 1)]
