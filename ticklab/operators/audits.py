"""Data quality reports for the trade feed, raw tape files and text matrices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.functions.clock import millisecond_interval
from ticklab.functions.numeric import or_zero, has_multiple_values
from ticklab.operators.series import with_previous
from ticklab.operators.trades import is_usable
from ticklab.sources import matrix_text, tape
from ticklab.storage.scratch import stage


def audit_deliveries(deals: DataFrame, lateness_ms: int) -> DataFrame:
    """Count unusable, duplicate, late and backdated messages per delivery date.

    A duplicate shares its id with another usable message in the same delivery. ``first_trade_date``
    shows how far back the delivery revises stored candles.
    """
    usable = is_usable()
    delivery_date = F.to_date("received_at")
    trade_date = F.when(usable, F.to_date("moment"))
    is_late = usable & (
        F.expr("received_at - moment") > millisecond_interval() * lateness_ms
    )
    n_trades = F.count_distinct(F.when(usable, F.col("deal_id")))
    return deals.groupBy(delivery_date.alias("delivery")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(~usable).alias("n_unusable"),
        (F.count_if(usable) - n_trades).alias("n_repeats"),
        F.count_if(is_late).alias("n_late"),
        F.count_if(trade_date < delivery_date).alias("n_backdated"),
        F.min(trade_date).alias("first_trade_date"),
    )


def audit_tape(parsed: DataFrame) -> DataFrame:
    """Summarise parsed tape lines per file.

    Reports line counts by kind, duplicate and out-of-order trades, the time range and the final
    column layout.
    """
    lines = stage(parsed.drop("line_text")).frame
    kind, is_trade = F.col("kind"), tape.is_trade()
    trade_time = F.when(is_trade, F.col("moment"))
    totals = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(kind == "blank").alias("n_blank"),
        F.count_if(kind == "header").alias("n_headers"),
        F.count_if(is_trade).alias("n_valid"),
        F.count_if(tape.is_malformed()).alias("n_malformed"),
        F.min(trade_time).alias("first_moment"),
        F.max(trade_time).alias("last_moment"),
        *(F.max_by(position, "line_no").alias(position) for position in tape.POSITIONS),
    )
    trades = lines.where(is_trade)
    distinct_counts = trades.groupBy("file_name").agg(
        F.count_distinct(*tape.TRADE_COLUMNS).alias("n_distinct")
    )
    timestamps = trades.select("file_name", "line_no", "moment")
    out_of_order_counts = (
        with_previous(timestamps, ["file_name"], ["moment"], order="line_no")
        .groupBy("file_name")
        .agg(F.expr("count_if(moment < previous_moment) AS n_out_of_order"))
    )
    return (
        totals.join(distinct_counts, "file_name", "left")
        .join(out_of_order_counts, "file_name", "left")
        .fillna(0, ["n_distinct", "n_out_of_order"])
        .selectExpr(
            "file_name",
            "n_lines",
            "n_blank",
            "n_headers",
            "n_valid",
            "n_malformed",
            "n_valid - n_distinct AS n_repeated",
            "n_out_of_order",
            "first_moment",
            "last_moment",
            *tape.POSITIONS,
        )
    )


def audit_matrices(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Report each matrix folder's declared and observed shape, bad lines and conflicting cells."""
    is_cell = F.col("kind") == "cell"
    index_cols = [F.when(is_cell, F.col(index)).alias(index) for index in ("i", "j")]
    position_stats = (
        matrix_text.parse_lines(lines.select("folder", "line_text"), sizes)
        .groupBy("folder", "kind", *index_cols)
        .agg(
            F.count("*").alias("n_lines"), has_multiple_values("v").alias("conflicting")
        )
    )

    def count_lines(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n_lines")))

    metrics = {
        "n_blank": count_lines("blank"),
        "n_malformed": count_lines("malformed"),
        "n_out_of_range": count_lines("out_of_range"),
        "n_valid": count_lines("cell"),
        "n_positions": F.count_if(is_cell),
        "n_conflicts": F.count_if(is_cell & F.col("conflicting")),
        "used_rows": F.max("i") + 1,
        "used_cols": F.max("j") + 1,
    }
    folder_stats = position_stats.groupBy("folder").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return folder_stats.join(matrix_text.parse_sizes(sizes), "folder", "full").select(
        "folder",
        F.coalesce("size_status", F.lit("missing")).alias("size_status"),
        "n_rows",
        "n_cols",
        *(or_zero(name).alias(name) for name in metrics),
    )
