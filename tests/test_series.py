"""Check that splitting a time series into short segments does not change the results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    create_closes_df,
    frame,
    random_closes,
    rows,
)
from ticklab.models.garch import fit_garch
from ticklab.operators import indicators, series

CLOSES = random_closes(6, range(-40, 80))


@pytest.mark.parametrize("span", [1, 7])
def test_lag_skips_empty_segments(spark, span):
    expected = [
        (symbol, bucket, previous_bucket)
        for symbol, closes in sorted(CLOSES.items())
        for previous_bucket, bucket in zip([None, *closes], closes)
    ]
    lagged_df = indicators.with_returns(create_closes_df(spark, CLOSES), span)
    assert rows(lagged_df, "symbol", "bucket", "previous_bucket") == expected


@pytest.mark.parametrize(("length", "span"), [(1, 4), (10, 3), (10, 32)])
def test_moving_bands_window_can_span_multiple_segments(spark, length, span):
    bands_pdf = indicators.moving_bands(
        create_closes_df(spark, CLOSES), length, 2.0, span
    ).toPandas()
    assert len(bands_pdf) == sum(map(len, CLOSES.values()))
    for symbol, symbol_pdf in bands_pdf.sort_values("bucket").groupby("symbol"):
        window = pd.Series(CLOSES[symbol]).rolling(length)
        expected = window.mean() + 2 * window.std(ddof=0)
        np.testing.assert_allclose(symbol_pdf["upper_band"], expected, atol=1e-9)


def test_exponential_averages_propagate_state_across_segments(spark):
    alphas = {"fast": 0.5, "slow": 0.01, "none": 1.0}
    ema_df = indicators.exponential_averages(
        create_closes_df(spark, CLOSES), alphas, span=5
    )
    for symbol, symbol_pdf in ema_df.toPandas().sort_values("bucket").groupby("symbol"):
        for name, alpha in alphas.items():
            expected = pd.Series(CLOSES[symbol]).ewm(alpha=alpha, adjust=False).mean()
            np.testing.assert_allclose(symbol_pdf[name], expected, atol=1e-10)


def test_garch_fit_is_independent_of_segment_size(spark):
    returns_df = indicators.returns(create_closes_df(spark, CLOSES))
    segmented, unsegmented = (
        fit_garch(returns_df, 30, span=span).toArrow() for span in (8, 1 << 20)
    )
    assert "FLAT" not in unsegmented["symbol"].to_pylist() and unsegmented.num_rows == 5
    assert_same_table(segmented, unsegmented)


def test_forward_fill_does_not_leak_across_keys(spark):
    known_values = {("a", 3): 30, ("a", 17): 170, ("b", 9): 90}
    records = [(key, n, known_values.get((key, n))) for key in "ab" for n in range(20)]
    sparse_df = frame(spark, records, "key string, n bigint, value int")
    filled_df = series.forward_fill(sparse_df, ["key"], "n", ["value"], span=4)
    expected = [None] * 3 + [30] * 14 + [170] * 3 + [None] * 9 + [90] * 11
    assert [value for _, _, value in rows(filled_df)] == expected


def test_exclusive_prefix_sum_handles_single_hot_key(spark):
    numbers_df = spark.range(5000).selectExpr("'hot' AS key", "id")
    totals_df = series.with_exclusive_prefix_sum(
        numbers_df, ["key"], ["id"], F.col("id"), "before"
    )
    assert rows(totals_df, "id", "before") == [
        (n, n * (n - 1) // 2) for n in range(5000)
    ]
