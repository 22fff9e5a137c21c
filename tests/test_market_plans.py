"""Test market queries with no SQL equivalent against brute-force pandas and NumPy references."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.support import approx_rows, rows, run_duckdb_sql
from ticklab.plans import candles, correlations, indicators, models, risk
from ticklab.plans import sql_parts as sql


def query(tables: str, statement: str) -> pd.DataFrame:
    return run_duckdb_sql(tables, statement).to_pandas()


def reference_returns(tables: str, width: int) -> dict[str, np.ndarray]:
    returns_pdf = query(tables, f"SELECT * FROM {sql.returns(width)} ORDER BY start")
    return {
        symbol: group["r"].to_numpy() for symbol, group in returns_pdf.groupby("symbol")
    }


def reference_grid_correlations(tables: str, width: int) -> pd.DataFrame:
    returns_pdf = query(tables, f"SELECT * FROM {sql.returns(width)}")
    grid = returns_pdf.pivot(index="start", columns="symbol", values="r").fillna(0)
    return grid.loc[:, grid.nunique() > 1].corr()


def test_ema_matches_recurrence(spark, tables):
    closes_pdf = query(
        tables, f"SELECT * FROM {sql.candles(60000)} ORDER BY symbol, start"
    )
    result = (
        indicators.candle_ema(spark, tables).toPandas().sort_values(["symbol", "start"])
    )
    np.testing.assert_array_equal(result["start"], closes_pdf["start"])
    for column, alpha in (("ema_fast", 2 / 13), ("ema_slow", 2 / 27)):
        expected = []
        for _, series in closes_pdf.groupby("symbol")["close"]:
            ema = series.iloc[0]
            for close in series:
                ema += alpha * (close - ema)
                expected.append(ema)
        np.testing.assert_allclose(result[column], expected, rtol=0, atol=1e-9)


def test_price_quantile_rank_error_is_within_one_percent(spark, tables):
    trades_pdf = query(
        tables, f"SELECT *, CAST(moment AS DATE) AS day FROM {sql.SESSION_TRADES}"
    )
    prices = {
        key: group.to_numpy()
        for key, group in trades_pdf.groupby(["symbol", "day"])["price"]
    }
    result = rows(candles.approx_price_quantiles(spark, tables))
    assert [row[:3] for row in result] == [
        (*key, len(prices[key])) for key in sorted(prices)
    ]
    for symbol, day, count, *estimates in result:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            assert estimate in prices[symbol, day]
            assert (prices[symbol, day] < estimate).sum() <= (
                quantile + 0.01
            ) * count + 1
            assert (prices[symbol, day] <= estimate).sum() >= (
                quantile - 0.01
            ) * count - 1


def test_candle_counts_are_within_five_percent(spark, tables):
    exact_counts_pdf = query(
        tables,
        f"""SELECT symbol, width, count(*) AS n, count(DISTINCT {sql.start("width")}) AS candles
            FROM (SELECT *, {sql.unnest_values((5, 10, 1000, 60000, 300000), "width")}
                  FROM {sql.SESSION_TRADES})
            GROUP BY ALL ORDER BY ALL""",
    )
    assert rows(candles.approx_candle_counts(spark, tables)) == [
        (symbol, width, n_trades, pytest.approx(n_candles, rel=0.05, abs=2))
        for symbol, width, n_trades, n_candles in exact_counts_pdf.itertuples(
            index=False
        )
    ]


def test_spanning_tree_matches_kruskal(spark, tables):
    edges_pdf = query(
        tables,
        f"{correlations.RELIABLE_CORRELATIONS_SQL} ORDER BY round(correlation, 9) DESC, sec1, sec2",
    )
    component_by_symbol = {
        symbol: {symbol} for symbol in {*edges_pdf["sec1"], *edges_pdf["sec2"]}
    }
    expected = []
    for sec1, sec2, correlation, _ in edges_pdf.itertuples(index=False):
        if sec2 not in component_by_symbol[sec1]:
            merged = component_by_symbol[sec1] | component_by_symbol[sec2]
            component_by_symbol.update(dict.fromkeys(merged, merged))
            expected.append((sec1, sec2, correlation))
    result = correlations.correlation_spanning_tree(spark, tables)
    assert rows(result) == approx_rows(sorted(expected))


def test_principal_components_are_the_leading_eigenvectors(spark, tables):
    corr_matrix = reference_grid_correlations(tables, 300000)
    result = risk.return_principal_components(spark, tables).toPandas()
    eigenvectors = result.pivot(index="symbol", columns="component", values="loading")
    eigenvalues = result.groupby("component")["eigenvalue"].max().to_numpy()
    assert list(eigenvectors.index) == list(corr_matrix.index) and list(
        eigenvectors.columns
    ) == [1, 2, 3]
    w = eigenvectors.to_numpy()
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(corr_matrix)[:-4:-1])
    np.testing.assert_allclose(corr_matrix.to_numpy() @ w, eigenvalues * w, atol=1e-8)
    np.testing.assert_allclose(w.T @ w, np.eye(3), atol=1e-8)


def test_screening_has_high_recall_and_no_false_positives(spark, tables):
    corr_matrix = reference_grid_correlations(tables, 3600000)
    expected_pairs = {
        pair
        for pair in itertools.combinations(corr_matrix.index, 2)
        if corr_matrix.at[pair] >= 0.7
    }
    result = rows(risk.approx_correlated_pairs(spark, tables))
    assert len({row[:2] for row in result} & expected_pairs) >= int(
        0.9 * len(expected_pairs)
    )
    for sec1, sec2, estimate in result:
        assert (sec1, sec2) in expected_pairs
        assert estimate == pytest.approx(corr_matrix.at[sec1, sec2])


def test_autoregression_matches_least_squares(spark, tables):
    expected = []
    for symbol, r in reference_returns(tables, 60000).items():
        if len(r) - 2 >= 30:
            design = np.column_stack([np.ones(len(r) - 2), r[1:-1], r[:-2]])
            coefficients, _, rank, _ = np.linalg.lstsq(design, r[2:])
            values = (
                (*coefficients, coefficients @ [1, r[-1], r[-2]])
                if rank == 3
                else (None,) * 4
            )
            expected.append((symbol, len(r) - 2, *values))
    assert rows(models.return_autoregression(spark, tables)) == approx_rows(expected)


def garch_loss(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray):
    long_run_variance = np.mean(returns**2)
    variance, loss = long_run_variance, 0.0
    for r in returns:
        loss += np.log(variance) + r**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * r**2 + beta * variance
        )
    return loss / len(returns), variance


def test_garch_is_consistent_and_no_worse_than_coarse_grid_search(spark, tables):
    returns_by_symbol = {
        s: r
        for s, r in reference_returns(tables, 300000).items()
        if len(r) >= 100 and r.any()
    }
    param_grid = np.array(
        [pair for pair in itertools.product(range(20), repeat=2) if sum(pair) < 20]
    )
    result = rows(models.volatility_forecast(spark, tables))
    assert [row[:2] for row in result] == [
        (symbol, len(r)) for symbol, r in returns_by_symbol.items()
    ]
    for symbol, _, alpha, beta, loss, next_variance in result:
        assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
        expected = garch_loss(returns_by_symbol[symbol], alpha, beta)
        np.testing.assert_allclose((loss, next_variance), expected, rtol=1e-8)
        assert (
            loss
            <= garch_loss(returns_by_symbol[symbol], *(param_grid.T / 20))[0].min()
            + 1e-9
        )


def test_direction_forecast_matches_reference_logistic_regression(spark, tables):
    examples_pdf = query(
        tables,
        f"""SELECT symbol, start, share, lead(close) OVER w > close AS went_up
            FROM (SELECT symbol, {sql.start(300000)} AS start, {sql.CLOSE},
                         count(*) FILTER (direction = 'B') / count(*) AS share
                  FROM {sql.SESSION_TRADES} GROUP BY ALL)
            WINDOW w AS (PARTITION BY symbol, CAST(start AS DATE) ORDER BY start)
            QUALIFY lead(close) OVER w <> close ORDER BY symbol, start""",
    )
    design = np.column_stack([np.ones(len(examples_pdf)), examples_pdf["share"]])
    labels = examples_pdf["went_up"].to_numpy()
    train_mask = (examples_pdf["start"] < "2011-01-19").to_numpy()
    weights = np.zeros(2)
    for _ in range(25):
        x = design[train_mask]
        p = 1 / (1 + np.exp(-design[train_mask] @ weights))
        weights += np.linalg.solve(
            (x.T * p * (1 - p)) @ x, x.T @ (labels[train_mask] - p)
        )
    result = (
        models.next_candle_direction(spark, tables)
        .toPandas()
        .sort_values(["symbol", "start"])
    )
    np.testing.assert_array_equal(result["start"], examples_pdf["start"][~train_mask])
    np.testing.assert_array_equal(result["went_up"], labels[~train_mask])
    expected = 1 / (1 + np.exp(-design[~train_mask] @ weights))
    np.testing.assert_allclose(result["p_up"], expected, atol=1e-3)


def test_activity_clusters_converge_with_low_inertia(spark, tables):
    trades_pdf = query(
        tables,
        """SELECT DISTINCT symbol, deal_id, moment, hour(moment) AS hour FROM deals
           WHERE symbol IS NOT NULL AND hour(moment) BETWEEN 10 AND 17""",
    )
    counts = pd.crosstab(trades_pdf["symbol"], trades_pdf["hour"]).loc[
        lambda c: c.sum(axis=1) >= 50
    ]
    points = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    result = models.activity_clusters(spark, tables).toPandas().sort_values("symbol")
    assert (
        dict(zip(result["symbol"], result["n_trades"])) == counts.sum(axis=1).to_dict()
    )

    def compute_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    labels = result["cluster_no"].to_numpy()
    assert set(labels) == {0, 1, 2}
    np.testing.assert_array_equal(compute_distances(labels).argmin(axis=1), labels)
    np.testing.assert_allclose(
        result["distance"], compute_distances(labels).min(axis=1), atol=1e-9
    )
    for trial_labels in np.random.default_rng(0).integers(3, size=(200, len(points))):
        for _ in range(20):
            trial_labels = compute_distances(trial_labels).argmin(axis=1)
        assert (result["distance"] ** 2).sum() <= 1.05 * (
            compute_distances(trial_labels).min(axis=1) ** 2
        ).sum()
