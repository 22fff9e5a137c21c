"""One-pass summaries of trades, built on mergeable sketches of bounded size."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.clock import EPOCH_GRID, epoch_ms
from ticklab.operators.candles import validate_widths


def price_quantiles(
    trades: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.001
) -> DataFrame:
    """Compute ``n_rows`` and each named approximate price quantile per symbol and date."""
    prices = F.percentile_approx(
        "price", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        trades.groupBy("symbol", F.to_date("moment").alias("session_date"))
        .agg(F.count("*").alias("n_rows"), prices.alias("prices"))
        .withColumns(
            {name: F.get("prices", index) for index, name in enumerate(quantiles)}
        )
        .drop("prices")
    )


def estimate_candle_counts(
    trades: DataFrame, widths_ms: Iterable[int], sketch_bits: int = 13
) -> DataFrame:
    """Estimate the number of time-based candles per symbol and width, without building them.

    The HyperLogLog sketches have ``2 ** sketch_bits`` registers; 13 bits give about 1.2% error.
    """

    def estimate_count(width_ms: int) -> Column:
        sketch = F.hll_sketch_agg(
            EPOCH_GRID.start(F.col("at_ms"), width_ms), sketch_bits
        )
        return F.struct(
            F.lit(width_ms).cast("bigint").alias("width_ms"),
            F.hll_sketch_estimate(sketch).alias("estimate"),
        )

    estimates = F.array(*map(estimate_count, validate_widths(widths_ms)))
    return (
        trades.withColumn("at_ms", epoch_ms("moment"))
        .groupBy("symbol")
        .agg(F.count("*").alias("n_rows"), estimates.alias("estimates"))
        .select("symbol", "n_rows", F.inline("estimates"))
        .selectExpr(
            "symbol", "width_ms", "n_rows", "least(estimate, n_rows) AS est_candles"
        )
    )
