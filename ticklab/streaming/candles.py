"""Streaming candle aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import (
    EPOCH_GRID,
    BucketGrid,
    epoch_ms,
    millisecond_interval,
)
from ticklab.jobs.candle_store import STATE_SCHEMA, with_session_date, merged
from ticklab.jobs.tape import parse_to_candles
from ticklab.operators.candles import candle_states, validate_widths, flatten_states
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.operators.trades import is_usable, filter_usable
from ticklab.sources.lines import with_split_metadata
from ticklab.storage.scratch import observe_metrics
from ticklab.streaming.base import StreamJob


class LiveCandles(StreamJob):
    """Maintain candles of several widths in ``<root>/candles``, accepting arbitrarily late trades.

    With unbounded lateness, Spark's state store would have to retain every candle indefinitely.
    State is kept in the table instead: each batch appends partial candle states, which are merged
    on read or compaction. Unless ``grid`` is given, buckets are aligned to each session's open.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        widths_ms: Sequence[int],
        selection: Selection = MAIN_SESSION,
        grid: BucketGrid | None = None,
    ):
        super().__init__(spark, root)
        self.widths_ms = validate_widths(widths_ms)
        self.selection = selection
        self.grid = grid or selection.grid("session")
        parameters = {
            "widths_ms": self.widths_ms,
            "selection": selection,
            "grid": self.grid,
        }
        self.candles = self.open_table(
            "candles", STATE_SCHEMA, "session_date", sort_by="symbol", **parameters
        )

    def states_of(self, batch: DataFrame) -> DataFrame:
        """Aggregate a micro-batch into candle states with a ``session_date`` column."""
        return with_session_date(
            candle_states(
                self.selection.apply(filter_usable(batch)), self.widths_ms, self.grid
            )
        )

    def revise(self, states: DataFrame) -> None:
        """Append candle states, which must include ``session_date``, and compact the table."""
        self.candles.commit(states)
        self.candles.compact(merged)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.revise(self.states_of(batch))

    def read(self) -> DataFrame:
        return flatten_states(merged(self.candles.read()), self.grid)


class TapeCandles(LiveCandles):
    """Run ``LiveCandles`` on tape files, writing malformed lines to ``<root>/rejects``."""

    def source(self, landing_dir: str) -> DataFrame:
        self._landing = landing_dir
        return with_split_metadata(
            self.spark.readStream.text(landing_dir, recursiveFileLookup=True)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        states, rejects = parse_to_candles(
            batch, self._landing, self.selection, self.widths_ms, self.grid
        )
        self.set_aside(rejects, "rejects", batch_id)
        self.revise(with_session_date(states))


class ClosedCandles(StreamJob):
    """Publish each epoch-aligned candle once, when no more on-time trades can arrive for it.

    Trades received more than ``lateness_ms`` after their event time go to ``<root>/late``. The feed
    is ordered by ``received_at``, so that column tracks progress: a watermark on ``moment`` would
    drop on-time trades after one bad timestamp, and could not output the late ones.

    The table is partitioned by ``day`` (days since the Unix epoch). Open candles are kept in a
    sentinel partition, and one commit per batch moves finalized candles to their day partitions.
    """

    _OPEN = 2**31 - 1

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        width_ms: int,
        lateness_ms: int,
        selection: Selection = MAIN_SESSION,
    ):
        super().__init__(spark, root)
        self.width_ms = width_ms
        self.lateness_ms = lateness_ms
        self.selection = selection
        parameters = {
            "width_ms": width_ms,
            "lateness_ms": lateness_ms,
            "selection": selection,
        }
        self.table = self.open_table(
            "candles", f"{STATE_SCHEMA}, day int", "day", **parameters
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.table.notes.get("batch_id", -1):
            return
        is_late = (
            F.expr("received_at - moment") > millisecond_interval() * self.lateness_ms
        )
        if (published_through := self.table.notes.get("final_through")) is not None:
            # Keep published candles immutable even if the feed arrives out of order.
            is_late |= (
                EPOCH_GRID.start(epoch_ms("moment"), self.width_ms) <= published_through
            )
        is_selected = is_usable() & self.selection.predicate()
        observed_df, observation = observe_metrics(
            batch, clock_ms=epoch_ms(F.max("received_at"))
        )
        self.set_aside(observed_df.where(is_selected & is_late), "late", batch_id)
        if not observation.get["rows"]:
            return

        final_through = observation.get["clock_ms"] - self.lateness_ms - self.width_ms
        new_states = with_session_date(
            candle_states(batch.where(is_selected & ~is_late), [self.width_ms])
        )
        self._publish(
            merged(self._open().unionByName(new_states)),
            final_through,
            batch_id=batch_id,
        )

    def close_all(self) -> None:
        """Publish the remaining open candles. Call after the feed ends and the query is stopped."""
        (last_start,) = self._open().agg(F.max("start_ms")).first()
        if last_start is not None:
            self._publish(self._open(), last_start)

    def _open(self) -> DataFrame:
        return self.table.read([self._OPEN]).drop("day")

    def _publish(self, states: DataFrame, final_through: int, **metadata: int) -> None:
        final_through = max(
            final_through, self.table.notes.get("final_through", final_through)
        )
        is_final = F.col("start_ms") <= final_through
        day = F.when(is_final, F.unix_date("session_date")).otherwise(self._OPEN)
        output_df = states.withColumn("day", day)
        self.table.commit(
            output_df, [self._OPEN], final_through=final_through, **metadata
        )
        self.table.compact()

    def read(self) -> DataFrame:
        return flatten_states(self.table.read().where(F.col("day") != self._OPEN))
