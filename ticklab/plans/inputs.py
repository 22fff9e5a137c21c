"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from ticklab.matrix.cells import matrix
from ticklab.operators import candles, indicators, tiles
from ticklab.operators.selection import MAIN_SESSION
from ticklab.operators.trades import filter_usable
from ticklab.sources.tables import load


def load_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid trades, including those outside the main session."""
    return filter_usable(load(spark, data_dir, "deals"))


def load_session_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid trades in the main session (10:00 to 18:00)."""
    return MAIN_SESSION.apply(load_valid_trades(spark, data_dir))


def load_session_closes(spark: SparkSession, data_dir: str, width_ms: int) -> DataFrame:
    """Compute closing prices per clock-aligned interval from ``load_session_trades``."""
    return candles.closes(load_session_trades(spark, data_dir), width_ms)


def load_session_returns(
    spark: SparkSession, data_dir: str, width_ms: int
) -> DataFrame:
    """Compute returns between consecutive closes from ``load_session_closes``."""
    return indicators.returns(load_session_closes(spark, data_dir, width_ms))


def load_sector_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listed symbols, grouped by sector."""
    return tiles.members_by(load(spark, data_dir, "securities"), "sector")


def load_related_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pairs of contracts on the same underlying asset."""
    return tiles.symbol_pairs(
        tiles.members_by(load(spark, data_dir, "securities"), "underlying")
    )


def load_matrices(spark: SparkSession, data_dir: str, tags: str) -> list[DataFrame]:
    """Load the typed matrices with the given one-letter tags."""
    cells = load(spark, data_dir, "matrix_cells")
    return [matrix(cells, tag) for tag in tags]
