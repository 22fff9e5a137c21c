"""Tests for tape job output. The malformed lines are synthetic test data."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedCrash,
    at,
    make_deal,
    create_deals_df,
    frame,
    read_lines,
    rows,
    stopping_at_commit,
    write_lines,
    written_plans,
)
from ticklab.jobs import runs, tape
from ticklab.jobs.tape_store import ingest
from ticklab.operators.selection import Selection
from ticklab.sources.tables import SCHEMAS


def make_tape_line(
    symbol: str, offset_ms: int, price: float | str, day: int = 11
) -> str:
    return f"{symbol},F,201101{day}1000{offset_ms:05d},1,{price}"


@pytest.fixture
def paths(tmp_path) -> tuple[str, str]:
    return str(tmp_path / "in"), str(tmp_path / "out")


@pytest.mark.parametrize("partitions", [None, 1, 3])
def test_candle_output_is_rounded_and_partitioned_by_symbol(
    spark, tmp_path, paths, partitions
):
    prices = ["0.25", "1234567.85", "-0.04", "10.15"]
    lines = [
        make_tape_line("SRZ1", 60_000 // 2, 1),
        *(make_tape_line("SRZ1", *trade) for trade in enumerate(prices)),
    ]
    write_lines(tmp_path / "in/a.csv", [*lines, make_tape_line("../Ä", 0, 2), "junk"])
    assert (
        tape.build_session_candles(spark, *paths, 1000, partitions=partitions).rejected
        == 1
    )
    assert read_lines(tmp_path / "out/candles/symbol=SRZ1") == [
        "SRZ1,20110111100000000,0.3,1234567.9,-0.0,10.2",
        "SRZ1,20110111100030000,1.0,1.0,1.0,1.0",
    ]
    (sanitized_dir,) = (tmp_path / "out/candles").glob("symbol=*~*")
    assert read_lines(sanitized_dir) == ["../Ä,20110111100000000,2.0,2.0,2.0,2.0"]


@pytest.mark.parametrize(
    ("job", "widths"),
    [
        (tape.build_session_candles, 5),
        (tape.build_multi_width_candles, (5, 10)),
        (tape.correlate_returns, (5, 10)),
    ],
)
def test_partition_count_applies_to_aggregation_shuffle(
    spark, tmp_path, paths, job, widths
):
    write_lines(tmp_path / "in/a.csv", [make_tape_line("SRZ1", 0, 1)])
    with written_plans() as plans:
        job(spark, *paths, widths, partitions=3)
    plan_text = "".join(plan.toString() for plan in plans)
    partition_counts = re.findall(
        r"hashpartitioning\((?:_grouping|start_ms).*, (\d+)\), ENSURE", plan_text
    )
    assert set(partition_counts) == {"3"}
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"


def test_widths_need_not_be_multiples_of_each_other(spark, tmp_path, paths):
    write_lines(
        tmp_path / "in/a.csv", [make_tape_line("SRZ1", ms, ms) for ms in range(12)]
    )
    candles_df = tape.build_multi_width_candles(
        spark, *paths, (4, 6), partitions=2
    ).output
    assert rows(candles_df, "width_ms", "open", "close") == [
        (4, 0, 3),
        (4, 4, 7),
        (4, 8, 11),
        (6, 0, 5),
        (6, 6, 11),
    ]


@pytest.mark.parametrize("idle", [1, 9])
def test_correlations_cover_all_pairs_and_overwrite_previous_output(
    spark, tmp_path, paths, idle
):
    lines = [
        make_tape_line(symbol, 5 * n, price)
        for symbol in "AB"
        for n, price in enumerate([1, 2, 1, 2])
    ]
    write_lines(tmp_path / "in/a.csv", lines)
    tape.correlate_returns(spark, *paths)
    symbols = ("B", "A", *(f"IDLE{n}" for n in range(idle)))
    tape.correlate_returns(
        spark, *paths, [5], Selection(symbols=symbols, date_from=20110111)
    )

    traded_line, untraded_line, *other_lines = sorted(read_lines(tmp_path / "out/text"))
    assert float(traded_line.removeprefix("A,B,5,")) == pytest.approx(1)
    assert untraded_line == "A,IDLE0,5,"
    table = pq.read_table(tmp_path / "out/corr.parquet")
    assert (
        table.num_rows == len(other_lines) + 2 == len(symbols) * (len(symbols) - 1) // 2
    )
    column_names = ("sec1", "sec2", "Width", "Correlation")
    assert table.schema == pa.schema((name, pa.string()) for name in column_names)


def test_ingest_loads_each_file_name_once_despite_crash(spark, tmp_path, paths):
    write_lines(
        tmp_path / "in/a.csv",
        [make_tape_line("X", 0, 1), make_tape_line("X", 0, 1), "junk"],
    )
    assert ingest(spark, *paths).rejected == 1
    write_lines(tmp_path / "in/a.csv", [make_tape_line("X", 0, 999)])
    write_lines(tmp_path / "in/b [1]+.csv", [make_tape_line("X", 0, 2, day=12), "junk"])
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        ingest(spark, *paths)

    for expected_rejects in (1, 0):
        result = ingest(spark, *paths)
        assert result.rejected == expected_rejects
        assert rows(result.output, "price", "trade_date") == [
            (price, at("10:00", day).date())
            for price, day in ((1, 11), (1, 11), (2, 12))
        ]
    assert spark.read.parquet(f"{paths[1]}/rejects").count() == 2


def test_ingest_commits_file_backlog_in_batches(spark, tmp_path, paths):
    for index in range(9):
        write_lines(
            tmp_path / f"in/{index} %.csv", [make_tape_line("X", 0, index), "junk"]
        )
    with stopping_at_commit(4), pytest.raises(SimulatedCrash):
        ingest(spark, *paths, files_per_load=3)
    result = ingest(spark, *paths)
    assert 0 < result.rejected < 9 == spark.read.parquet(f"{paths[1]}/rejects").count()
    assert rows(result.output, "price") == [(index,) for index in range(9)]


def test_extract_writes_header_and_rejects_invalid_symbols(spark, tmp_path):
    valid_deals = [make_deal(1, "X", at("12:00", day), 1e-7) for day in (11, 11, 12)]
    invalid_deals = [
        make_deal(2, symbol, at("12:00"), 1.0) for symbol in ("A,B", "#A", "")
    ]
    tape.extract(
        create_deals_df(spark, [make_deal(9, "OLD", at("12:00", 20), 1.0)]),
        str(tmp_path),
        Selection(),
    )
    result = tape.extract(
        create_deals_df(spark, valid_deals + invalid_deals), str(tmp_path), Selection()
    )
    assert result.rejected == 3
    assert rows(result.output) == [
        ("X", at("12:00", day), 1, 1e-7) for day in (11, 11, 12)
    ]
    assert read_lines(tmp_path / "tape/trade_date=2011-01-12") == [
        "#SYMBOL,MOMENT,ID_DEAL,PRICE_DEAL",
        "X,20110112120000000,1,1.0E-7",
    ]


def test_extract_writes_or_quarantines_every_deal(spark, tmp_path):
    valid_ids = [1 - 10**18, 10**18 - 1]
    oversized_ids = [-(10**18), 10**18, 10**18]
    deals = [
        make_deal(n, "X", at("12:00:00.001999"), 1.0) for n in valid_ids + oversized_ids
    ]
    result = tape.extract(create_deals_df(spark, deals), str(tmp_path), Selection())
    quarantined_df = tape.get_quarantined_deals(spark, str(tmp_path))
    assert result.rejected == len(oversized_ids)
    for actual_df, expected_ids in (
        (result.output, valid_ids),
        (quarantined_df, oversized_ids),
    ):
        assert rows(actual_df) == [
            ("X", at("12:00:00.001"), n, 1.0) for n in expected_ids
        ]


@pytest.mark.parametrize("partitions", [None, 1])
def test_extract_writes_symbols_verbatim_in_time_order(spark, tmp_path, partitions):
    symbols = ['"A"', 'A"', " A ", "A\\", "A#", "\0", "\tÄ"]
    deals = [
        make_deal(n, symbol, at(f"12:0{n}"), 1.0) for n, symbol in enumerate(symbols)
    ]
    tape.extract(
        create_deals_df(spark, deals[::-1]).coalesce(1),
        str(tmp_path),
        Selection(),
        partitions,
    )
    written_symbols = [line.split(",")[0] for line in read_lines(tmp_path / "tape")]
    assert written_symbols == ["#SYMBOL", *symbols]


def test_invalid_runs_are_reported_and_valid_runs_are_built(
    spark, either_size, tmp_path
):
    times = ["10:14:59.999", "10:15", "10:15:00.001"]
    deals_df = create_deals_df(
        spark, (make_deal(n, "X", at(time), float(n)) for n, time in enumerate(times))
    )
    run_configs = [
        (1, None, None, None, 1000, 1015, 3_600_000, None),
        (2, ".*", None, None, None, 1015, 3_600_000, "session"),
        (3, "X", None, None, 1015, None, 7, None),
        (4, "(", None, None, None, None, 1000, None),
        (5, None, None, None, None, None, None, None),
    ]
    result = runs.build_runs(
        deals_df, frame(spark, run_configs, SCHEMAS["candle_runs"]), str(tmp_path)
    )
    assert rows(result.output, "run_id", "open", "close") == [
        (1, 0, 1),
        (2, 0, 1),
        (3, 1, 2),
    ]
    assert len(list(tmp_path.glob("candles/run_id=*"))) == 3
    reasons = dict(rows(spark.read.parquet(f"{tmp_path}/refused")))
    assert (
        result.rejected == 2
        and "regular expression" in reasons[4]
        and "width" in reasons[5]
    )
