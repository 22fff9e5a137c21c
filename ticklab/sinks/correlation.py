"""Sink that writes pair correlations as text and as a Parquet table with string columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.sinks.layout import repartition_by_keys, write_table


def write_correlations(
    correlations: DataFrame, path: str, partitions: int | None = None
) -> None:
    """Write correlations to ``<path>/corr.parquet`` and ``<path>/text``, overwriting both.

    Each text line is ``sec1,sec2,width,correlation``, with null correlations left empty. If the
    DataFrame has a ``shift`` column, it is appended as a fifth field.
    """
    columns = [
        "sec1",
        "sec2",
        "string(width) AS Width",
        "string(correlation) AS Correlation",
    ]
    if "shift" in correlations.columns:
        columns.append("string(shift) AS Shift")
    formatted = correlations.selectExpr(*columns)
    if partitions is not None:
        formatted = repartition_by_keys(formatted, partitions, "sec1", "sec2")
    table = write_table(formatted, f"{path}/corr.parquet")
    lines = table.fillna("").select(F.concat_ws(",", *table.columns))
    lines.write.mode("overwrite").text(f"{path}/text")
