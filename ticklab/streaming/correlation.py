"""Streaming intraday correlations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.functions.clock import EPOCH_GRID
from ticklab.jobs.candle_store import merged
from ticklab.operators import moments, pairs
from ticklab.operators.candles import flatten_states
from ticklab.operators.pairs import PAIR_KEY
from ticklab.operators.selection import MAIN_SESSION, Selection
from ticklab.storage.lookup import build_pushdown_filter
from ticklab.storage.scratch import stage
from ticklab.streaming.base import get_latest_records
from ticklab.streaming.candles import LiveCandles

SCHEMA = (
    "sec1 string, sec2 string, session_date date, correlation double, n_returns bigint"
)

_KEY = (*PAIR_KEY, "session_date")


class LiveCorrelations(LiveCandles):
    """Maintain the correlation of returns per requested pair and date in ``<root>/correlations``.

    A late trade can change an intraday close, so a pair and date is recomputed from both symbols'
    stored candles whenever a batch contains a trade in either symbol on that date.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        pairs_df: DataFrame,
        width_ms: int,
        selection: Selection = MAIN_SESSION,
    ):
        super().__init__(spark, root, [width_ms], selection, EPOCH_GRID)
        self.listed = stage(pairs_df.select(*PAIR_KEY))
        self.table = self.open_table(
            "correlations", f"{SCHEMA}, batch_id bigint", "session_date"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        states = stage(self.states_of(batch), dates=self.candles.partition_names())
        self.revise(states.frame)
        dates = states.facts["dates"]
        affected_keys = (
            pairs.with_pairs(states.frame, self.listed).select(*_KEY).distinct()
        )
        sized_keys = self.listed.repeated(affected_keys, len(dates))

        symbol_filter = build_pushdown_filter(
            "symbol", affected_keys.select(F.explode(F.array(*PAIR_KEY)))
        )
        candles = flatten_states(merged(self.candles.read(dates).where(symbol_filter)))
        closes = candles.select("symbol", "session_date", "bucket", "close")
        summaries = pairs.summarise(pairs.align(closes, sized_keys), ["session_date"])
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch_id")
        updates = summaries.select(
            *_KEY, moments.correlation(), "n_returns", batch_id_col
        )
        self.table.commit(updates, n_appended=len(dates))
        self.table.compact(lambda df: get_latest_records(df, *_KEY))

    def read(self) -> DataFrame:
        return get_latest_records(self.table.read(), *_KEY).drop("batch_id")
