"""Test models on synthetic market data with known expected results."""

import datetime as dt

import numpy as np
import pytest

from tests.support import at, make_deal, create_deals_df, frame, rows, write_tables
from ticklab.functions.clock import MINUTE_MS
from ticklab.models import activity, direction
from ticklab.models.anomalies import detect_candle_anomalies
from ticklab.operators.candles import candles
from ticklab.operators.trades import filter_usable
from ticklab.plans import models


def test_detects_bad_prints_and_broken_correlations(spark, either_size):
    rng = np.random.default_rng(2)
    sector_factor = rng.normal(size=200).cumsum()
    prices = {
        symbol: 100 + sector_factor + 0.2 * rng.normal(size=200).cumsum()
        for symbol in "ABCDEFG"
    }
    prices |= {
        "FLAT": np.zeros(200),
        "NEW": np.array([1.0, 500.0, 1.0]),
        "VOID": [np.nan] * 200,
    }
    prices["A"][50] += 40
    prices["B"][120:] += 7
    timestamps = [at("10:00") + dt.timedelta(minutes=n) for n in range(200)]
    deals_df = create_deals_df(
        spark,
        (make_deal(0, s, *tick) for s in prices for tick in zip(timestamps, prices[s])),
    )
    security_rows = [(symbol, "metals", 0.01) for symbol in "ABCDEF"] + [
        ("FLAT", None, 0.01)
    ]
    securities_df = frame(
        spark, security_rows, "symbol string, sector string, tick_size double"
    )

    anomalies_df = detect_candle_anomalies(
        candles(filter_usable(deals_df), [MINUTE_MS]), securities_df
    )
    assert rows(anomalies_df, "symbol", "start", "kind") == [
        ("A", timestamps[50], "bad_print"),
        ("B", timestamps[120], "broken_correlation"),
        ("NEW", timestamps[1], "bad_print"),
    ]
    assert rows(anomalies_df.where("thin"), "symbol") == [("NEW",)]


def test_anomaly_query_flags_evening_bad_print(spark, tmp_path):
    timestamps = [at("17:00") + dt.timedelta(minutes=5 * n) for n in range(70)]
    prices = 100 + np.random.default_rng(0).normal(size=70).cumsum()
    prices[timestamps.index(at("21:00"))] *= 2
    deals = [make_deal(0, "X", *tick) for tick in zip(timestamps, prices)]
    write_tables(tmp_path, deals=deals, securities=[])
    anomalies_df = models.candle_anomalies(spark, str(tmp_path))
    assert rows(anomalies_df, "start", "kind") == [(at("21:00"), "bad_print")]


def create_profiles_df(spark, points):
    return frame(spark, enumerate(map(list, points)), "n int, profile array<double>")


def test_clustering_recovers_well_separated_groups(spark):
    points = (
        np.eye(3)[np.arange(90) % 3] + np.random.default_rng(0).random((90, 3)) / 10
    )
    clustered_df = activity.cluster_profiles(create_profiles_df(spark, points), 3)
    labels = [label for _, label in rows(clustered_df, "n", "cluster_no")]
    assert set(labels) == {0, 1, 2} and labels == labels[:3] * 30


def test_clustering_isolates_small_outlier_group_in_large_dataset(spark):
    rng = np.random.default_rng(0)
    labels = np.append(np.arange(60_000) % 2, [2] * 5)
    points = np.array([[0.5, 0.5, 0], [0.49, 0.51, 0], [0, 0, 1]])[labels]
    points += rng.normal(0, 0.002, points.shape)
    reference_inertia = sum(
        points[labels == k].var(axis=0).sum() * (labels == k).sum() for k in range(3)
    )
    clustered_df = activity.cluster_profiles(create_profiles_df(spark, points), 3)
    assert (
        clustered_df.selectExpr("sum(distance * distance)").first()[0]
        <= 1.01 * reference_inertia
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    clustered_df = activity.cluster_profiles(
        create_profiles_df(spark, [(1.0, 0.0), (0.0, 1.0)] * 4), 3
    )
    assert set(rows(clustered_df, "cluster_no", "distance")) == {(0, 0.0), (1, 0.0)}


EXAMPLE_SCHEMA = "symbol string, start timestamp_ntz, went_up boolean, buy_share double"


def test_held_out_labels_do_not_leak_into_direction_model(spark):
    train_rows = [
        ("X", at("10:00", 10), n % 10 < n // 10, n // 10 / 10) for n in range(100)
    ]

    def run_forecast(went_up: bool) -> direction.DirectionForecast:
        labelled_df = frame(
            spark, [*train_rows, ("X", at("10:00", 11), went_up, 0.9)], EXAMPLE_SCHEMA
        )
        return direction.forecast_direction(labelled_df, dt.date(2011, 1, 11))

    correct_forecast = run_forecast(True)
    incorrect_forecast = run_forecast(False)
    assert correct_forecast.scored.first()["p_up"] == pytest.approx(
        incorrect_forecast.scored.first()["p_up"]
    )
    assert correct_forecast.log_loss < 0.2 < 1.5 < incorrect_forecast.log_loss


def test_single_class_training_data_falls_back_to_base_rate(spark):
    positive_rows = [("X", at("10:00", day), True, 1.0) for day in (10, 11)]
    labelled_df = frame(spark, positive_rows, EXAMPLE_SCHEMA)
    predictions_df = direction.forecast_direction(
        labelled_df, dt.date(2011, 1, 11)
    ).scored
    assert rows(predictions_df, "p_up") == [(pytest.approx(2 / 3),)]
