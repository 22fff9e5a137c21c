"""Small edge-case tables. All rows, including the corrupt ones, are synthetic test data."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import to_arrow_table, at, make_deal
from ticklab.sources.tables import SCHEMAS

# U+FF21 sorts before U+1D400 by UTF-8 bytes, but after it by UTF-16 code units.
EDGE_CASE_SYMBOLS = [
    "SRZ1",
    "SPZ1",
    "srz1",
    "SPZ1 ",
    "QÄH1",
    "A/B=1%",
    "Ａ",
    "\U0001d400",
    "ZERO",
    "PEG",
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, 0.0]


def _random_price(rng: random.Random, symbol: str) -> float:
    if symbol == "PEG":
        return 10.0
    return (
        rng.randint(-12, 12) / 4 if symbol == "ZERO" else rng.randint(1980, 2020) / 20
    )


def _random_timestamp(rng: random.Random) -> dt.datetime:
    day = rng.choice([10, 11, 11, 12, 19, 20, 21])
    base_time = at(
        rng.choice(["09:59", "10:00", "10:00", "10:14", "13:00", "17:45"]), day
    )
    minutes = rng.randrange(16)
    milliseconds = rng.choice([0, 0, 7])
    return base_time + dt.timedelta(minutes=minutes, milliseconds=milliseconds)


def _generate_deals(rng: random.Random) -> list[tuple]:
    deals = []
    for deal_id in range(-5, 3000):
        symbol = rng.choice(EDGE_CASE_SYMBOLS)
        event_time = _random_timestamp(rng)
        delay_ms = rng.choice(
            [0, 0, 0, 1, 600_000, 600_001, -3_600_000, 2 * 86_400_000]
        )
        deals.append(
            make_deal(
                deal_id if rng.random() < 0.9 else rng.randrange(3000),
                symbol if rng.random() < 0.98 else None,
                event_time if rng.random() < 0.98 else None,
                (
                    _random_price(rng, symbol)
                    if rng.random() < 0.98
                    else rng.choice(EDGE_CASE_VALUES[:4])
                ),
                event_time + dt.timedelta(milliseconds=delay_ms),
                rng.choice([None, -3, 0, 1, 40, 1700]),
                rng.choice([None, 5, 9]),
                rng.choice([None, "", "B", "b", "S", "s"]),
            )
        )
    received_at = at("12:00", 21)
    return [
        *deals,
        *deals[:100],
        *[deals[200]] * 1500,
        make_deal(2**63 - 1, "SRZ1", at("18:00:00.000500"), 500.0),
        make_deal(-(2**63), "SRZ1", at("12:00:00.000999"), 100.0),
        make_deal(4001, "", at("12:00"), 1e-7),
        make_deal(
            4002, "OLD", dt.datetime(1969, 12, 31, 10, 0, 59, 500_000), 1.0, received_at
        ),
        make_deal(4003, "OLD", dt.datetime(1899, 12, 31, 18), 2.0, received_at),
        make_deal(4004, "DST", dt.datetime(2011, 3, 13, 2, 30), 3.0, received_at),
        make_deal(4005, "ONCE", dt.datetime(2031, 1, 1, 12), 1e12, received_at),
    ]


def _generate_tape_lines(rng: random.Random) -> list[tuple]:
    def make_trade_lines(
        count: int, template: str = "{symbol},F,{moment},{id},{price},1,2,B"
    ) -> list[str]:
        symbols = rng.choices(EDGE_CASE_SYMBOLS[:2] * 4 + EDGE_CASE_SYMBOLS, k=count)
        return [
            template.format(
                symbol=symbol,
                moment=f"{_random_timestamp(rng):%Y%m%d%H%M%S%f}"[:17],
                id=rng.randint(-20, 120),
                price=_random_price(rng, symbol),
            )
            for symbol in symbols
        ]

    timestamps = [
        "20110229120000000",
        "20110111240000000",
        "20110111126000000",
        "20110111120060000",
        "00000101120000000",
        "2011011112000000",
        "201101111200000000",
        "+0110111120000000",
        "00010101120000001",
        "99991231120000999",
        "19691231100000500",
        "20110313023000000",
    ]
    ids = ["+7", "007", "7.0", " 7", "", "9" * 18, "9" * 19, "٧"]
    prices = [
        "0.25",
        "10.15",
        "-0.04",
        "1e3",
        "1234567.85",
        ".5",
        "5.",
        "1e999",
        "NaN",
        "1d",
        "",
    ]
    edge_case_lines = [
        *(f"ODD,F,{timestamp},1,1" for timestamp in timestamps),
        *(f"ODD,F,20110111120000000,{text},2" for text in ids),
        *(f"P{n},F,20110111120000000,1,{text}" for n, text in enumerate(prices)),
        *(
            "",
            " \t ",
            ",,,,",
            "ODD,F,20110111120000000,1",
            "ODD;F;1",
            " #SYMBOL",
            "x" * 5000,
        ),
        f"{'L' * 400},F,20110111120000000,1,1",
        "ODD,F,20110111120000000,1,1 ",
    ]
    files = {
        "plain.csv": [*make_trade_lines(300), *edge_case_lines],
        "moved 100%+.csv": [
            *make_trade_lines(5),
            "#MOMENT,SYMBOL,PRICE_DEAL,ID_DEAL",
            *make_trade_lines(200, "{moment},{symbol},{price},{id}"),
            "# a comment about a symbol",
            "#SYMBOL,x,x,x,<SEC_SYMBOL>",
            *make_trade_lines(200, "{moment},x,{price},{id},{symbol}"),
        ],
        "_idle.csv": ["#SYMBOL_MOMENT", ""],
        "restless.csv": [
            line
            for _ in range(70)
            for line in (
                "#ID_DEAL,SYMBOL",
                *make_trade_lines(1, "{id},{symbol},{moment},x,{price}"),
                "#SYMBOL,ID_DEAL",
                *make_trade_lines(1, "{symbol},{id},{moment},x,{price}"),
            )
        ],
    }
    files["again.csv"] = files["plain.csv"]
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def _random_cells(
    rng: random.Random, n_rows: int, n_cols: int, count: int, low: int = -4
) -> list[tuple]:
    return [
        (
            rng.randrange(n_rows) if rng.random() < 0.67 else 0,
            rng.randrange(n_cols) if rng.random() < 0.67 else 0,
            (
                rng.randint(low, 4) / 16
                if rng.random() < 0.95
                else rng.choice(EDGE_CASE_VALUES)
            ),
        )
        for _ in range(count)
    ]


def _generate_matrix_cells(rng: random.Random) -> list[tuple]:
    matrix_specs = {
        "A": (30, 20, 150),
        "B": (20, 30, 120),
        "G": (30, 30, 50, 0),
        "V": (18, 2, 30),
        "D": (7, 25, 300),
        "E": (25, 27, 900),
        "X": (40, 16, 900),
        "Y": (45, 1, 60),
        "W": (16, 6, 150),
        "a": (3, 3, 5),
    }
    cells = [
        (tag, *cell)
        for tag, spec in matrix_specs.items()
        for cell in _random_cells(rng, *spec)
    ]
    out_of_bounds = ((-1, 2), (2, -1), (2**40, 1))
    return [*cells, *((tag, i, j, 1.0) for tag in "ABDEG" for i, j in out_of_bounds)]


def _generate_matrix_lines(rng: random.Random) -> list[tuple]:
    edge_cases = [
        "",
        "\t \t",
        "{}\t1\t2",
        "{} 1 2 3",
        "{}\t1.0\t2\t3",
        "{}\t-1\t2\t3",
        "{}\t99\t2\t3",
        "{}\t+1\t02\t1E-4\textra",
        "x\t1\t2\t9",
        "\t1\t2\t9",
        "{}\t1\t2\t1,5",
    ]
    lines = []
    for folder, tag in (
        ("mat_a", "A"),
        ("mat_b", "B"),
        ("no size", "C"),
        ("bad=size", "C"),
    ):
        texts = [f"{tag}\t{i}\t{j}\t{v}" for i, j, v in _random_cells(rng, 40, 40, 120)]
        texts += [template.format(tag) for template in edge_cases]
        lines += [(folder, f"part{n % 2}", n, text) for n, text in enumerate(texts, 1)]
    return lines


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all input tables to ``output_dir`` in random row order and return its path."""
    rng = random.Random(7)
    changes = [
        (n, i, j, v, at(f"10:00:0{rng.randrange(3)}"))
        for n, (i, j, v) in enumerate(_random_cells(rng, 34, 22, 200))
    ]
    tables = {
        "deals": _generate_deals(rng),
        "tape_lines": _generate_tape_lines(rng),
        "securities": [
            (
                symbol,
                [None, "U1", "U2"][min(n, 1 + n % 2)],
                "S" if n != 2 else None,
                None,
                0.05,
            )
            for n, symbol in enumerate([*EDGE_CASE_SYMBOLS, "IDLE"])
        ],
        "candle_runs": [
            (1, None, None, None, None, None, 420_000, None),
            (2, "S.Z1", 20110111, 20110112, 1000, 1015, 7, "global"),
            (3, "S.Z1", 20110111, 20110112, 1000, 1015, 7, "global"),
            (-4, "DST|OLD", None, None, 0, 2359, 1_800_000, "global"),
            (5, "(", None, None, None, None, 1000, None),
            (6, None, 20110230, None, None, None, 1000, None),
            (7, None, None, None, 1900, None, 1000, None),
            (8, None, None, None, None, None, -1, None),
            (9, None, None, None, None, None, 1000, "Session"),
            (10, "", None, None, None, None, 1000, "session"),
        ],
        "basket_weights": [
            (rng.randrange(12), rng.choice([*EDGE_CASE_SYMBOLS, "IDLE", None]), weight)
            for weight in [
                *EDGE_CASE_VALUES,
                *(rng.randint(-8, 8) / 4 for _ in range(60)),
            ]
        ]
        + [(20, "IDLE", 1.0), (21, "PEG", 1.0), (22, None, 1.0)],
        "matrix_lines": _generate_matrix_lines(rng),
        "matrix_sizes": [
            ("mat_a", "38\t39\tnote"),
            ("mat_b", "+39\t40"),
            ("bad=size", "0\t4"),
            ("no data", "2\t2"),
        ],
        "matrix_cells": _generate_matrix_cells(rng),
        "matrix_changes": [*changes, *changes[:20]],
    }
    for name, records in tables.items():
        rng.shuffle(records)
        pq.write_table(
            to_arrow_table(records, SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
