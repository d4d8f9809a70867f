"""Forecasts of rushing yards: what they may know, how good they are, and small or missing histories."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.test_seasons import Tables
from turfline.plans import forecasts
from turfline.plans.forecasts import ERRORS, FEATURES, MODEL, forecast_rushing_yards
from turfline.sources.layers import as_layers

SCHEMA = "player_id string, year long, season string, week long, opponent string, home_or_away string, " \
         "rushing_yards long"


class Changed:
    """The cleaned logs of another source, with other yards from ``week`` of the latest season on."""

    def __new__(cls, spark, root, week):
        layers = as_layers(spark, root)
        cleaned = layers.cleaned

        def changed(name):
            rows = cleaned(name)
            latest = rows.where("season = 'Regular Season'").agg(F.max("year")).first()[0]
            later = (F.col("year") == latest) & (F.col("week") >= week)
            return rows.withColumn("rushing_yards", F.when(later, F.col("week") * 17).otherwise(F.col("rushing_yards")))
        layers.cleaned = changed
        return layers


def test_forecasts_know_nothing_of_their_own_week_or_later_ones(spark, data_dir):
    root = f"{data_dir}/sf0.001"

    def up_to(forecasts, week):
        return sorted((r.player_id, r.week, r.opponent, round(r.forecast_yards, 6))
                      for r in forecasts.where(F.col("week") <= week).collect())
    before, after = forecast_rushing_yards(spark, root), forecast_rushing_yards(spark, Changed(spark, root, 6))
    assert up_to(before, 6) == up_to(after, 6) != []
    assert up_to(before, 17) != up_to(after, 17)


def test_forecasts_beat_the_season_average(spark, data_dir):
    found = forecast_rushing_yards(spark, f"{data_dir}/sf0.01", "forecast_test")
    assert found.where("forecast_yards IS NULL").isEmpty()
    errors = spark.table(f"forecast_test.{ERRORS}").first()
    assert errors.games >= 300 and errors.forecast_error < errors.season_average_error
    assert {r.feature for r in spark.table(f"forecast_test.{MODEL}").collect()} == {"constant", *FEATURES}


def test_a_first_season_is_forecast_from_its_own_weeks(spark):
    tables = Tables(spark, rb_game_logs=(
        [("a", 2000, "Regular Season", 1, "T", "Home", 10), ("a", 2000, "Regular Season", 2, "U", "Away", None),
         ("a", 2000, "Regular Season", 2, "U", "Away", None), ("a", 2000, "Preseason", 1, "T", "Home", 99)], SCHEMA))
    found = sorted((r.week, r.forecast_yards) for r in forecast_rushing_yards(spark, tables).collect())
    assert found == [(1, 0.0), (2, 2.0), (2, 2.0)]


def test_raw_logs_are_cleaned_once(spark, data_dir, monkeypatch):
    root, read = f"{data_dir}/sf0.001", {}
    for step in ("known_before", "fit_weights"):
        def noted(games, *rest, step=step, run=getattr(forecasts, step)):
            read[step] = set(games.inputFiles())
            return run(games, *rest)
        monkeypatch.setattr(forecasts, step, noted)
    forecast_rushing_yards(spark, root)
    raw = set(as_layers(spark, root).staging("rb_game_logs").inputFiles())
    assert read["known_before"] and not read["known_before"] & raw
    # The features are saved too, as the fit goes over them more than once.
    assert read["fit_weights"] and not read["fit_weights"] & (raw | read["known_before"])


def test_no_rows_give_no_forecasts(spark):
    assert forecast_rushing_yards(spark, Tables(spark, rb_game_logs=([], SCHEMA))).isEmpty()
