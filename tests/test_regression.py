"""The weather regression against a brute-force least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest

from turfline.plans import weather


def test_regression_matches_numpy(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fit = {r.term: (r.coefficient, r.rows) for r in
           weather.weather_passing_regression(spark, root).collect()}
    rows = weather.match_logs_to_own_game(spark, root).where(
        "passing_yards IS NOT NULL AND weather_temperature IS NOT NULL "
        "AND weather_wind_mph IS NOT NULL").collect()
    x = np.array([[1.0, r.weather_temperature, r.weather_wind_mph,
                   1.0 if r.weather_detail == "DOME" else 0.0] for r in rows])
    y = np.array([float(r.passing_yards) for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    names = ["intercept", "weather_temperature", "weather_wind_mph", "dome"]
    for name, b in zip(names, beta):
        assert fit[name][0] == pytest.approx(b, rel=1e-7, abs=1e-7)
        assert fit[name][1] == len(rows)


def test_fit_recovers_known_coefficients(spark):
    # Made-up training rows lying exactly on a known plane.
    rows = [(50 + 2 * t - 3 * w + 7 * d, t, w, "DOME" if d else "Rain")
            for t, w, d in [(30, 5, 0), (40, 10, 1), (55, 2, 0), (70, 15, 1), (20, 8, 0),
                            (65, 1, 1)]]
    df = spark.createDataFrame(rows, "passing_yards bigint, weather_temperature bigint, "
                                     "weather_wind_mph bigint, weather_detail string")
    fit = {r.term: r.coefficient for r in weather.fit_passing_yards(df).collect()}
    assert fit == pytest.approx({"intercept": 50.0, "weather_temperature": 2.0,
                                 "weather_wind_mph": -3.0, "dome": 7.0}, abs=1e-8)


def test_collinear_features_fail(spark):
    # Made-up rows without any dome game: the dome feature is constant.
    rows = [(100 + t, t, w, None) for t, w in [(30, 5), (40, 10), (55, 2), (70, 15)]]
    df = spark.createDataFrame(rows, "passing_yards bigint, weather_temperature bigint, "
                                     "weather_wind_mph bigint, weather_detail string")
    with pytest.raises(Exception, match="collinear"):
        weather.fit_passing_yards(df).collect()
