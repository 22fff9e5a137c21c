"""Tests for the command-line interface. The malformed input line is synthetic."""

import shutil

import pytest

from tests.support import read_lines, write_lines
from ticklab.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def test_candles_command_applies_filters(tmp_path, capsys):
    trades = [f"{symbol},F,20240105093000000,1,2.5" for symbol in ("GAZ", "GAZP")]
    write_lines(tmp_path / "in/a.csv", [*trades, "junk"])
    options = "--width 60000 --pattern GAZ --date-to 20240131 --time-from 0930".split()
    main(["candles", f"{tmp_path}/in", f"{tmp_path}/out", *options])
    assert read_lines(tmp_path / "out/candles") == [
        "GAZ,20240105093000000,2.5,2.5,2.5,2.5"
    ]
    assert "rejected: 1" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("query matrix_shapes {tables}", "part-*"),
        ("splice {landing} {tables}/securities.parquet", "rolls/part-*"),
        (
            "backtest --min-correlation 0 {landing} {tables}/securities.parquet",
            "positions/part-*",
        ),
        ("price-impact --horizons 5,1000 {landing}", "part-*"),
        ("merge-candles --per-commit 99 {landing}", "manifests/*.json"),
        (
            "extend-correlations --per-commit 99 {landing} {tables}/securities.parquet",
            "data/*",
        ),
        (
            "stream-candles --once --widths 1000,5000 {landing}",
            "candles/manifests/*.json",
        ),
    ],
)
def test_subcommands_write_expected_output_files(
    awkward_tables, tmp_path, command, written
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    landing_dir.mkdir()
    shutil.copy(f"{awkward_tables}/deals.parquet", landing_dir)
    main(
        [
            *command.format(tables=awkward_tables, landing=landing_dir).split(),
            str(output_dir),
        ]
    )
    assert any(output_dir.glob(written))


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("candles in out --width 1 --time-from 1900", "is after time_to"),
        ("query nothing in out", "there is no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
    assert complaint in capsys.readouterr().err
