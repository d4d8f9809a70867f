"""Ordered reports come back in their stated order (the SQL comparisons ignore order)."""

from __future__ import annotations

import pytest

from turfline.plans import games, reports, weather


def asc(column):
    return lambda row: (row[column] is not None, row[column])


def desc(column, nulls_last=True):
    def key(row):
        value = row[column]
        return (value is None) if nulls_last else (value is not None), \
            -value if value is not None else 0
    return key


CASES = [
    (reports.players_from_college, [asc("name")]),
    (reports.full_season_defenders, [asc("name")]),
    (reports.away_wins, [asc("name")]),
    (reports.four_touchdown_games, [asc("name")]),
    (reports.high_rated_passers, [desc("passer_rating")]),
    (reports.high_yardage_receivers, [desc("yards_per_game")]),
    (reports.high_volume_rushers, [desc("rushing_attempts_per_game")]),
    (reports.college_top_passers, [desc("passer_rating")]),
    (reports.short_busy_rushers, [asc("height__inches")]),
    (reports.heavy_top_passers, [desc("passer_rating")]),
    (reports.veteran_games_played, [desc("age")]),
    (reports.heavy_player_rushing, [desc("rushing_attempts_per_game")]),
    (reports.quarterback_receiving, [desc("yards_per_game")]),
    (reports.players_per_college, [desc("players"), asc("college")]),
    (reports.players_per_high_school, [desc("players"), asc("high_school")]),
    (reports.weight_by_position, [desc("avg_weight")]),
    (reports.career_rushing_leaders, [desc("career_rushing_yards"), asc("name")]),
    (reports.career_touchdown_leaders, [desc("total_tds"), asc("name")]),
    (reports.career_rushing_leaders_by_player, [desc("career_rushing_yards"), asc("player_id")]),
    (reports.above_average_passers, [desc("passer_rating")]),
    (reports.young_above_average_tacklers, [desc("solo_tackles")]),
    (reports.below_average_rush_attempts, [desc("rushing_yards")]),
    (reports.above_average_receptions, [desc("receiving_yards")]),
    (weather.dome_passing_yards, [desc("avg_passing_yards")]),
    (weather.dome_passing_yards_same_season, [desc("avg_passing_yards")]),
    (reports.top_rushing_seasons_by_position, [asc("year"), asc("position"), asc("rank")]),
    (games.team_season_records, [asc("schedule_season"), asc("team_id")]),
    (games.favorite_cover_rate, [asc("schedule_season")]),
    (games.weather_coverage_by_stadium, [asc("stadium_name")]),
]


@pytest.mark.parametrize("query,keys", CASES, ids=[q.__name__ for q, _ in CASES])
def test_rows_come_in_order(spark, data_dir, query, keys):
    rows = query(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    keyed = [tuple(key(r) for key in keys) for r in rows]
    assert keyed == sorted(keyed)
