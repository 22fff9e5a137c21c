"""Test pair correlations against reference results, using very small tiles and segments."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    approx_rows,
    create_closes_df,
    frame,
    reference_pair_correlation,
    random_closes,
    rows,
)
from ticklab.operators import correlation, covariance, pairs, screening, tiles
from ticklab.operators.baskets import basket_risk
from ticklab.operators.covariance import ReturnGrid

CLOSES = random_closes(7, range(-30, 50))
ALL_PAIRS = list(itertools.combinations(sorted(CLOSES), 2))


def test_paired_returns_use_common_buckets_in_numeric_order(spark):
    closes = {
        "X": {9: 10.0, 10: 99.0, 11: 20.0, 100: 10.0},
        "Y": {9: 4.0, 11: 5.0, 100: 0.0},
    }
    aligned_df = pairs.align(
        create_closes_df(spark, closes), pairs.pairs_from_symbols(spark, ["Y", "X"])
    )
    assert rows(pairs.paired_returns(aligned_df, span=2)) == [
        ("X", "Y", 11, 9, 1.0, 0.25),
        ("X", "Y", 100, 11, -0.5, -1.0),
    ]


@pytest.mark.parametrize(("span", "block_size"), [(2, 100), (16, 2), (1000, 4)])
def test_tiled_correlations_match_reference(spark, span, block_size):
    shifts = (-3, 0, 1)
    summaries_df = correlation.segment_summaries(
        create_closes_df(spark, CLOSES), shifts=shifts, span=span, block_size=block_size
    )
    assert rows(correlation.correlations(summaries_df, ["shift"])) == approx_rows(
        (
            sec1,
            sec2,
            shift,
            *reference_pair_correlation(CLOSES[sec1], CLOSES[sec2], shift),
        )
        for sec1, sec2 in ALL_PAIRS
        for shift in shifts
    )


def test_aligned_correlations_match_reference(spark, either_size):
    aligned_df = pairs.align(
        create_closes_df(spark, CLOSES), pairs.pairs_from_symbols(spark, list(CLOSES))
    )
    assert rows(correlation.aligned_correlations(aligned_df)) == approx_rows(
        (sec1, sec2, *reference_pair_correlation(CLOSES[sec1], CLOSES[sec2]))
        for sec1, sec2 in ALL_PAIRS
        if CLOSES[sec1].keys() & CLOSES[sec2].keys()
    )


def test_align_widths_matches_per_width_alignment(spark):
    expected = []
    for factor, (sec1, sec2) in itertools.product((1, 2, 3, 12), ALL_PAIRS):
        x, y = (
            {bucket // factor: v for bucket, v in CLOSES[symbol].items()}
            for symbol in (sec1, sec2)
        )
        expected += [
            (sec1, sec2, 5 * factor, bucket, x[bucket], y[bucket])
            for bucket in x.keys() & y.keys()
        ]
    pairs_df = pairs.pairs_from_symbols(spark, list(CLOSES))
    aligned_df = pairs.align_widths(
        create_closes_df(spark, CLOSES), pairs_df, 5, (5, 10, 15, 60)
    )
    assert rows(aligned_df) == sorted(expected)


def test_rolling_correlation_uses_only_rows_in_window(spark):
    expected = []
    for sec1, sec2 in ALL_PAIRS:
        common_buckets = sorted(CLOSES[sec1].keys() & CLOSES[sec2].keys())
        for end in range(4, len(common_buckets)):
            window_closes = {
                bucket: CLOSES[sec1][bucket]
                for bucket in common_buckets[end - 4 : end + 1]
            }
            corr, _ = reference_pair_correlation(window_closes, CLOSES[sec2])
            expected.append((sec1, sec2, common_buckets[end], corr))
    aligned_df = pairs.align(
        create_closes_df(spark, CLOSES), pairs.pairs_from_symbols(spark, list(CLOSES))
    )
    assert rows(pairs.rolling_correlation(aligned_df, 4, span=3)) == approx_rows(
        expected
    )


def test_each_pair_in_group_belongs_to_exactly_one_tile(spark):
    groups = {
        "large": [f"S{n:02d}" for n in range(25)],
        "pair": ["A", "a"],
        "alone": ["Z"],
    }
    records = [
        (group, symbol) for group, symbols in groups.items() for symbol in symbols
    ]
    members_df = tiles.with_group_sizes(
        frame(spark, records, "peer_group string, symbol string")
    )
    assert rows(tiles.symbol_pairs(members_df, 4)) == [
        (group, *pair)
        for group in groups
        for pair in itertools.combinations(groups[group], 2)
    ]


@pytest.fixture(scope="module")
def market(spark):
    """Generate three-factor returns with drift and gaps, as a zero-filled table and a ReturnGrid."""
    rng = np.random.default_rng(3)
    values = rng.normal(size=(90, 3))[:, np.arange(30) % 3] + 0.4 * rng.normal(
        size=(90, 30)
    )
    values[:, ::2] += 2
    returns_pdf = pd.DataFrame(values, range(-40, 50), [f"S{n:02d}" for n in range(30)])
    returns_pdf = returns_pdf.mask(rng.random(values.shape) < 0.03).assign(
        STEADY=0.5, STILL=0.0
    )
    records = (
        (symbol, bucket, r)
        for (bucket, symbol), r in returns_pdf.stack().dropna().items()
    )
    returns_df = frame(spark, records, "symbol string, bucket bigint, r double")
    return returns_pdf.fillna(0), ReturnGrid.of(returns_df)


def test_covariances_treat_missing_returns_as_zero(either_size, market):
    returns_pdf, grid = market
    expected = returns_pdf.cov(ddof=0)
    result = covariance.covariances(grid, span=16, block_size=8)
    assert rows(result, "sec1", "sec2", "covariance") == approx_rows(
        (*pair, expected.at[pair])
        for pair in itertools.combinations_with_replacement(returns_pdf, 2)
    )


def test_iterative_pca_matches_numpy_for_large_market(market):
    returns_pdf, grid = market
    corr_matrix = returns_pdf.drop(columns=["STEADY", "STILL"]).corr().to_numpy()
    result = covariance.principal_components(grid, 3).toPandas()
    eigenvectors = result.pivot(
        index="symbol", columns="component", values="loading"
    ).to_numpy()
    eigenvalues = result.groupby("component")["eigenvalue"].max().to_numpy()
    np.testing.assert_allclose(eigenvalues, np.linalg.eigvalsh(corr_matrix)[:-4:-1])
    np.testing.assert_allclose(
        corr_matrix @ eigenvectors, eigenvalues * eigenvectors, atol=1e-5
    )


def test_components_beyond_rank_have_zero_eigenvalues(spark):
    slopes = {"A": 1, "B": 2, "C": -1, "D": 3}
    records = [
        (symbol, bucket, r * bucket)
        for symbol, r in slopes.items()
        for bucket in (1, 2)
    ]
    grid = ReturnGrid.of(
        frame(spark, records, "symbol string, bucket bigint, r double")
    )
    result = covariance.principal_components(grid, 3).toPandas()
    eigenvectors = result.pivot(
        index="symbol", columns="component", values="loading"
    ).to_numpy()
    eigenvalues = result.groupby("component")["eigenvalue"].max()
    np.testing.assert_allclose(eigenvalues, [4, 0, 0], atol=1e-9)
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(3), atol=1e-9)


def test_screening_evaluates_small_fraction_of_pairs(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(400, 100))
    values[1:40:2] = values[:40:2] + 0.7 * rng.normal(size=(20, 100))
    records = ((f"S{n:03d}", bucket, r) for (n, bucket), r in np.ndenumerate(values))
    grid = ReturnGrid.of(
        frame(spark, records, "symbol string, bucket bigint, r double")
    )
    candidates = rows(screening.evaluate_candidates(grid, 0.7), "correlation")
    assert sum(corr >= 0.7 for (corr,) in candidates) >= 19
    assert len(candidates) < 0.05 * 400 * 399 / 2


def test_screening_mean_centres_series_and_merges_segments(either_size, market):
    returns_pdf, grid = market
    corr_matrix = returns_pdf.corr()
    expected_pairs = {
        pair
        for pair in itertools.combinations(returns_pdf, 2)
        if corr_matrix.at[pair] >= 0.7
    }
    result = rows(screening.screen_correlated(grid, 0.7, span=32))
    assert {row[:2] for row in result} <= expected_pairs and len(result) >= 0.97 * len(
        expected_pairs
    ) > 50
    assert result == approx_rows((*row[:2], corr_matrix.at[row[:2]]) for row in result)


def test_basket_risk_matches_quadratic_form_of_weights(spark, either_size, market):
    returns_pdf, grid = market
    weights = pd.Series(np.linspace(-1, 2, returns_pdf.shape[1]), returns_pdf.columns)
    records = [
        *((1, *holding) for holding in weights.items()),
        (1, "IDLE", 9.0),
        (2, "IDLE", 1.0),
    ]
    holdings_df = frame(
        spark, records, "basket_id bigint, symbol string, weight double"
    )
    volatility = np.sqrt(weights @ returns_pdf.cov(ddof=0) @ weights)
    assert rows(basket_risk(holdings_df, grid)) == approx_rows(
        [(1, 33, 32, volatility), (2, 1, 0, 0.0)]
    )
