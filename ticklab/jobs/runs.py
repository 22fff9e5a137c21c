"""Build candles for a batch of submitted parameter sets.

Valid runs are converted to rows and joined to the trades on symbol. Each pattern is evaluated once
per symbol rather than once per trade, and the number of scans is independent of the number of runs.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ticklab.functions import clock, ohlc
from ticklab.functions.clock import DAY_MS, MINUTE_MS, BucketGrid
from ticklab.functions.columns import explode_literals
from ticklab.functions.numeric import floor_div
from ticklab.jobs.result import JobResult
from ticklab.operators.candles import candle_states, validate_widths
from ticklab.operators.selection import WHOLE_MARKET, Selection, anchor_pattern
from ticklab.operators.skew import balanced_join
from ticklab.operators.trades import filter_usable
from ticklab.sinks.layout import write_quarantine, write_table
from ticklab.sources.tables import from_records

_RUN_SCHEMA = (
    "run_id bigint, pattern string, first_day int, last_day int, open_ms bigint, close_ms bigint,"
    " origin_ms bigint, daily boolean, width_ms bigint"
)
_CANDLE_SCHEMA = (
    "run_id bigint, symbol string, start timestamp_ntz, open double, high double, low double,"
    " close double"
)


@dataclass(frozen=True)
class Run:
    """The validated parameters of one run."""

    selection: Selection
    grid: BucketGrid
    width_ms: int

    @classmethod
    def from_row(cls, row: Row) -> "Run":
        """Parse a submission and apply defaults. Raises ``ValueError`` with the reason if invalid."""
        filters = {
            name: row[name] for name in ("date_from", "date_to", "time_from", "time_to")
        }
        filters["pattern"] = row["symbol_pattern"]
        overrides = {
            name: value for name, value in filters.items() if value is not None
        }
        selection = replace(WHOLE_MARKET, **overrides)
        anchor_pattern(selection.pattern)
        grid = selection.grid("session" if row["anchor"] is None else row["anchor"])
        return cls(selection, grid, *validate_widths([row["width_ms"]]))

    def as_record(self, run_id: int) -> tuple:
        """Return the run as a tuple matching ``_RUN_SCHEMA``."""
        selection = self.selection
        days = map(clock.epoch_day, (selection.first_day, selection.last_day))
        hours = (selection.open_ms, selection.close_ms)
        grid = (self.grid.origin_ms, self.grid.daily)
        return (
            run_id,
            anchor_pattern(selection.pattern),
            *days,
            *hours,
            *grid,
            self.width_ms,
        )


def _trades_to_states(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade candle state."""
    states = trades.select(
        "symbol", ohlc.trade_struct(), "price", "price", ohlc.trade_struct()
    )
    return states.toDF("symbol", "opening", "high", "low", "closing")


def _aggregate_minute_states(trades: DataFrame) -> DataFrame:
    """Aggregate by minute, keeping trades exactly on the minute separate: a session may end there."""
    flagged = trades.withColumn("first_instant", clock.is_minute_boundary("moment"))
    return candle_states(flagged, [MINUTE_MS], by=["first_instant"]).drop("width_ms")


def _build_run_candles(
    trades: DataFrame, run_ids: Mapping[Run, int], whole_minutes: bool
) -> DataFrame:
    """Build candles for each run in ``run_ids``, which maps runs to their ids."""
    first_day = min(run.selection.first_day for run in run_ids)
    last_day = max(run.selection.last_day for run in run_ids)
    trades = trades.where(clock.within_dates("moment", first_day, last_day))

    records = [run.as_record(run_id) for run, run_id in run_ids.items()]
    patterns = sorted({pattern for _, pattern, *_ in records})
    symbols = (
        trades.select("symbol")
        .distinct()
        .withColumn("pattern", explode_literals(patterns, "string"))
    )
    runs_by_symbol = balanced_join(
        symbols.where("symbol RLIKE pattern"),
        from_records(trades.sparkSession, records, _RUN_SCHEMA),
        ["pattern"],
    )

    states = (
        _aggregate_minute_states(trades) if whole_minutes else _trades_to_states(trades)
    )
    timestamped = states.withColumn("at_ms", clock.epoch_ms("opening.moment"))
    at_ms, origin_ms, width_ms = map(F.col, ("at_ms", "origin_ms", "width_ms"))
    daily_bucket, global_bucket = (
        BucketGrid(origin_ms, daily).start(at_ms, width_ms) for daily in (True, False)
    )
    return (
        balanced_join(timestamped, runs_by_symbol, ["symbol"])
        .where(floor_div(at_ms, DAY_MS).between(F.col("first_day"), F.col("last_day")))
        .where(
            clock.within_hours("opening.moment", F.col("open_ms"), F.col("close_ms"))
        )
        .withColumn(
            "start_ms", F.when(F.col("daily"), daily_bucket).otherwise(global_bucket)
        )
        .groupBy("start_ms", "run_id", "symbol")
        .agg(*ohlc.state_merge_aggregates())
        .select(
            "run_id",
            "symbol",
            clock.timestamp_from_epoch_ms("start_ms").alias("start"),
            *ohlc.price_columns(),
        )
    )


def build_runs(deals: DataFrame, submissions: DataFrame, output: str) -> JobResult:
    """Write each valid run's candles to ``<output>/candles/run_id=<id>``.

    Invalid runs are written to ``<output>/refused`` with the reason. Submissions are configuration
    and are validated on the client. Runs with identical parameters are computed once.
    """
    spark = deals.sparkSession
    run_ids: dict[Run, int] = {}
    id_pairs, invalid_runs = [], []
    for row in submissions.toLocalIterator():
        try:
            id_pairs.append(
                (run_ids.setdefault(Run.from_row(row), row["run_id"]), row["run_id"])
            )
        except ValueError as error:
            invalid_runs.append((row["run_id"], str(error)))
    rejects = from_records(
        spark, invalid_runs, "run_id bigint, reason string"
    ).frame.coalesce(1)
    rejected_count = write_quarantine(rejects, f"{output}/refused")

    candle_dfs = [from_records(spark, [], _CANDLE_SCHEMA).frame]
    for whole_minutes in (True, False):
        run_group = {
            run: run_ids[run]
            for run in run_ids
            if (run.width_ms % MINUTE_MS == 0) == whole_minutes
        }
        if run_group:
            candle_dfs.append(
                _build_run_candles(filter_usable(deals), run_group, whole_minutes)
            )
    id_mapping = from_records(spark, id_pairs, "run_id bigint, submitted_id bigint")
    candles = balanced_join(
        reduce(DataFrame.unionByName, candle_dfs), id_mapping, ["run_id"]
    )
    candles = candles.withColumn("run_id", F.col("submitted_id")).drop("submitted_id")
    return JobResult(
        write_table(candles, f"{output}/candles", "run_id"), rejected_count
    )
