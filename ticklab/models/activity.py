"""Clustering of symbols by their intraday trading activity."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.models.kmeans import fit_centres
from ticklab.storage.scratch import stage


def hourly_profiles(
    deals: DataFrame, hours: range = range(10, 18), min_trades: int = 50
) -> DataFrame:
    """Return each symbol's ``n_trades`` and ``profile``, its share of distinct trades by hour."""
    n_trades = F.count("*")
    hourly_fractions = F.array(
        *(F.count_if(F.col("hour") == hour) / n_trades for hour in hours)
    )
    return (
        deals.select("deal_id", "symbol", "moment", F.hour("moment").alias("hour"))
        .where(F.isnotnull("symbol") & F.col("hour").isin(*hours))
        .distinct()
        .groupBy("symbol")
        .agg(n_trades.alias("n_trades"), hourly_fractions.alias("profile"))
        .where(F.col("n_trades") >= min_trades)
    )


def _assign_clusters(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    def build_candidate(centre: Column, cluster_no: Column) -> Column:
        diffs = F.zip_with("profile", centre, lambda fraction, mean: fraction - mean)
        squared_distance = F.aggregate(
            diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff
        )
        return F.struct(
            F.sqrt(squared_distance).alias("distance"), cluster_no.alias("cluster_no")
        )

    nearest = F.array_min(F.transform(F.lit(centres.tolist()), build_candidate))
    assigned = profiles.withColumn("nearest", nearest)
    return assigned.select(*profiles.columns, "nearest.cluster_no", "nearest.distance")


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` of each ``profile`` from its cluster centre.

    Produces ``n_clusters`` clusters, or one per distinct profile if there are fewer.
    """
    profiles = stage(profiles).frame
    centres = fit_centres(profiles.select("profile"), n_clusters)
    if not len(centres):
        return profiles.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    return _assign_clusters(profiles, centres)
