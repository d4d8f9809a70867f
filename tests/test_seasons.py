"""Season reports on small tables made up for the test, with the expected rows written by hand."""

from __future__ import annotations

from turfline.plans.seasons import (rushing_season_to_date, season_leaders_by_position,
                                    weather_coverage_by_season)
from turfline.sources.layers import Layers


class Tables(Layers):
    """Layers that hold given tables, whatever the layer."""

    def __init__(self, spark, **tables):
        self.spark, self.tables = spark, tables

    def staging(self, name):
        return self.spark.createDataFrame(*self.tables[name])

    modeled = cleaned = staging


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_season_leaders_add_up_teams_and_break_ties_by_id(spark):
    schema = "player_id string, year long, team string, {}_yards long"
    tables = Tables(
        spark,
        players=([("a", "Ann", "RB"), ("a", "Ann", "RB"), ("b", "Bo", "RB"), ("c", "Cy", "RB"),
                  ("d", "Di", "RB"), ("e", "Ed", None)], "player_id string, name string, position string"),
        # "a" was traded: both teams count. "x" has no profile, "e" no position.
        rushing_stats=([("a", 2000, "T", 60), ("a", 2000, "U", 50), ("b", 2000, "T", 100),
                        ("c", 2000, "T", 90), ("d", 2000, "T", 90), ("e", 2000, "T", 5),
                        ("x", 2000, "T", 7), ("b", 2001, "T", 0), ("c", 2001, "T", None)],
                       schema.format("rushing")),
        passing_stats=([("b", 2001, "T", 3)], schema.format("passing")),
        receiving_stats=([], schema.format("receiving")))
    assert rows(season_leaders_by_position(spark, tables)) == [
        ("passing", 2001, "RB", 1, "b", "Bo", 3),
        ("rushing", 2000, None, 1, "x", None, 7),
        ("rushing", 2000, None, 2, "e", "Ed", 5),
        ("rushing", 2000, "RB", 1, "a", "Ann", 110),
        ("rushing", 2000, "RB", 2, "b", "Bo", 100),
        ("rushing", 2000, "RB", 3, "c", "Cy", 90)]


def test_rushing_season_to_date_counts_weeks_whole(spark):
    tables = Tables(spark, rb_game_logs=(
        [("a", 2000, "Regular Season", 1, "T", 10), ("a", 2000, "Regular Season", 1, "U", 20),
         ("a", 2000, "Regular Season", 3, "V", None), ("a", 2000, "Regular Season", 4, "W", 6),
         ("a", 2000, "Preseason", 2, "T", 99), ("b", 2000, "Regular Season", 1, "T", None)],
        "player_id string, year long, season string, week long, opponent string, rushing_yards long"))
    found = {(r.player_id, r.season[0], r.opponent): (r.yards_to_date, r.earlier_average)
             for r in rushing_season_to_date(spark, tables).collect()}
    assert found == {("a", "R", "T"): (30, None), ("a", "R", "U"): (30, None),
                     ("a", "R", "V"): (30, 15.0), ("a", "R", "W"): (36, 15.0),
                     ("a", "P", "T"): (99, None), ("b", "R", "T"): (None, None)}


def test_weather_coverage_counts_each_played_game_once(spark):
    game = (2000, "Dome", 10, 7, 70, 0, None)
    tables = Tables(
        spark,
        game_scores=([game, game, (2000, "Dome", 3, 7, None, None, None), (2000, "Dome", None, None, 1, 1, 1),
                      (2001, "Unknown", 1, 2, 50, 5, 60)],
                     "schedule_season long, stadium string, score_home long, score_away long, "
                     "weather_temperature long, weather_wind_mph long, weather_humidity long"),
        stadiums=([("Dome", "indoor"), ("Field", "cold")], "stadium_name string, stadium_weather_type string"))
    assert rows(weather_coverage_by_season(spark, tables)) == [
        (2000, "indoor", 2, 1, 1, 0), (2001, None, 1, 1, 1, 1)]
