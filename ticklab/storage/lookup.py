"""Predicate pushdown for looking up a small batch of keys in a large table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest IN list worth pushing down. A batch with more values reads most Parquet pages anyway.
_MAX_IN_LIST_VALUES = 1000


def build_pushdown_filter(column: str, values_df: DataFrame, about: int = 0) -> Column:
    """Build a filter that keeps at least the rows whose ``column`` is in ``values_df``.

    ``values_df`` must have a single column. Unlike a join, the filter is pushed down to the Parquet
    reader, which then skips row groups and pages. ``about`` is the estimated distinct count; if it
    exceeds the limit, the values are not collected and the filter keeps every row.
    """
    if about > _MAX_IN_LIST_VALUES:
        return F.lit(True)
    distinct_rows = values_df.distinct().limit(_MAX_IN_LIST_VALUES + 1).collect()
    if len(distinct_rows) > _MAX_IN_LIST_VALUES:
        return F.lit(True)
    return F.col(column).isin([value for (value,) in distinct_rows])
