"""Tests for reading tape files. Malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    at,
    find_shuffle_exchanges,
    frame,
    rows,
    settings,
    write_lines,
    written_plans,
)
from ticklab.operators.skew import BROADCAST_BYTES
from ticklab.sources import tape
from ticklab.sources.archive import restore_tape
from ticklab.sources.lines import group_splits_by_file, numbered_lines
from ticklab.sources.tables import SCHEMAS

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 0,
}
LAYOUTS = [
    ("#SYMBOL,SYSTEM,MOMENT,ID_DEAL,PRICE_DEAL", "X,F,20110111100000080,{},10.5"),
    ("#MOMENT,SYMBOL,PRICE_DEAL,ID_DEAL", "20110111100000080,X,10.5,{}"),
]


def generate_mixed_layout_lines(num_lines: int, header_interval: int) -> list[str]:
    """Generate tape lines that switch layout every ``header_interval`` lines.

    Trade IDs and malformed lines contain their own line number.
    """
    lines = []
    for line_no in range(1, num_lines + 1):
        header, trade_template = LAYOUTS[line_no // header_interval % 2]
        line = (
            f"junk {line_no}" if line_no % 50 == 1 else trade_template.format(line_no)
        )
        lines.append(line if line_no % header_interval else header)
    return lines


def assert_all_lines_parsed(
    parsed: tape.ParsedTape, file_name: str, lines: list[str]
) -> None:
    numbered = list(enumerate(lines, 1))
    assert rows(parsed.trades) == [
        (file_name, "X", at("10:00:00.080"), line_no, 10.5)
        for line_no, line in numbered
        if "10.5" in line
    ]
    assert rows(parsed.rejects) == [
        (file_name, line_no, line, "short_line")
        for line_no, line in numbered
        if "junk" in line
    ]


@pytest.mark.parametrize("stretch", [2, 170])
def test_headers_apply_across_file_splits(spark, either_size, tmp_path, stretch):
    lines = generate_mixed_layout_lines(600, stretch)
    write_lines(tmp_path / "day 1/100%+.csv", lines)
    with settings(spark, SMALL_SPLITS_CONF):
        assert (
            tape.scan_tape_files(spark, str(tmp_path))
            .select("split_start")
            .distinct()
            .count()
            > 5
        )
        assert_all_lines_parsed(
            tape.read_tape(spark, str(tmp_path)), "day 1/100%+.csv", lines
        )


def test_line_numbering_fails_if_split_boundaries_change(spark, tmp_path):
    write_lines(tmp_path / "a.csv", generate_mixed_layout_lines(600, 170))
    splits = tape.scan_tape_files(spark, str(tmp_path))
    with numbered_lines(splits, str(tmp_path), F.lit(False)) as numbered:
        with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
            PySparkException, match="differently"
        ):
            numbered.lines.collect()


def test_file_restored_in_chunks_is_read_as_single_file(spark, tmp_path):
    file_name = "_a/b=c.csv"
    lines = generate_mixed_layout_lines(600, 170)
    archived = frame(
        spark,
        [(file_name, *line) for line in enumerate(lines, 1)],
        SCHEMAS["tape_lines"],
    )
    restored_dir = restore_tape(archived, str(tmp_path / "tape"), piece_lines=50)
    assert_all_lines_parsed(tape.read_tape(spark, restored_dir), file_name, lines)


@pytest.mark.parametrize("name", ["", "__HIVE_DEFAULT_PARTITION__", "a~"])
def test_restore_preserves_file_names_and_lines(spark, tmp_path, name):
    trade = LAYOUTS[0][1].format(1)
    lines = [f"\ufeff{trade}", f"{trade}\r{trade}" * 9, f"{trade}\r", "\x1bQQ=="]
    archived = frame(
        spark, [(name, *line) for line in enumerate(lines, 1)], SCHEMAS["tape_lines"]
    )
    parsed = tape.read_tape(spark, restore_tape(archived, str(tmp_path / "tape")))
    assert rows(parsed.trades, "file_name", "symbol") == [(name, "\ufeffX")]
    assert rows(parsed.rejects, "line_no", "line_text") == list(enumerate(lines[1:], 2))


def test_raw_trade_lines_are_not_shuffled_when_index_exceeds_broadcast_limit(
    spark, tmp_path
):
    mixed_layout_lines = generate_mixed_layout_lines(600, 3)
    write_lines(tmp_path / "restless.csv", mixed_layout_lines)
    for file_no in range(150):
        write_lines(
            tmp_path / f"{file_no}.csv", [LAYOUTS[1][0], LAYOUTS[1][1].format(-file_no)]
        )
    broadcast_conf = {
        BROADCAST_BYTES: 100_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, broadcast_conf), written_plans() as plans:
        parsed = tape.read_tape(spark, str(tmp_path))

    expected_ids = [
        *range(-149, 1),
        *(n for n, line in enumerate(mixed_layout_lines, 1) if "10.5" in line),
    ]
    assert rows(parsed.trades, "deal_id", "price") == [
        (deal_id, 10.5) for deal_id in expected_ids
    ]
    parsing_plans = [plan for plan in plans if "deal_id" in plan.output().toString()]
    assert len(parsing_plans) > 1
    for shuffle in (
        shuffle for plan in parsing_plans for shuffle in find_shuffle_exchanges(plan)
    ):
        assert "FileScan text" not in shuffle.toString()


def test_file_group_scans_only_its_own_files(spark, tmp_path):
    for file_no in range(12):
        write_lines(tmp_path / f"{file_no}.csv", ["junk"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        groups = group_splits_by_file(
            tape.scan_tape_files(spark, str(tmp_path)), 3, seed=0
        )
        assert sum(group.rdd.getNumPartitions() for group in groups) == 12


def test_headers_do_not_apply_to_other_files(spark, tmp_path):
    write_lines(tmp_path / "a.csv", [LAYOUTS[1][0], LAYOUTS[1][1].format(1)])
    (tmp_path / "b.csv").write_bytes(f"\r\n{LAYOUTS[0][1].format(2)}\r\n".encode())
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(LAYOUTS[0][1].format(3).encode()))
    (tmp_path / "empty.csv").touch()
    parsed = tape.read_tape(spark, str(tmp_path))
    expected = [("a.csv", 1), ("b.csv", 2), ("c.csv.gz", 3)]
    assert rows(parsed.trades, "file_name", "deal_id") == expected
    assert parsed.rejects.isEmpty()


def test_malformed_line_is_rejected_with_first_matching_reason(spark, tmp_path):
    reason_by_line = {
        ",F,x,x": "short_line",
        ",F,x,x,": "empty_symbol",
        "X,F,20110231100000000,x,x": "bad_moment",
        "X,F,20110111100000000,1.0,x": "bad_id",
        "X,F,20110111100000000,1,1e999": "bad_price",
        "X,F,20110111100000000,1,": "bad_price",
    }
    write_lines(tmp_path / "bad.csv", reason_by_line)
    parsed = tape.read_tape(spark, str(tmp_path / "bad.csv"))
    assert rows(parsed.rejects) == [
        ("bad.csv", line_no, *reject)
        for line_no, reject in enumerate(reason_by_line.items(), 1)
    ]
