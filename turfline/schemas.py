"""Declared schemas of the three layers.

Staging schemas are the types the raw files load with; modeled schemas are
projections of them; cleaned schemas are the declared, typed sinks. Every
field is nullable. Schemas are written as DDL so they read like the table
definitions they stand for.
"""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType, LongType,
                               StringType, StructField, StructType)

# The column types the tables use, by their SQL names.
TYPES: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "double": DoubleType(),
    "date": DateType(), "boolean": BooleanType(),
}


def ddl(text: str) -> StructType:
    """``'a string, b bigint'`` as a StructType of nullable fields."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, TYPES[type_name], True))
    return StructType(fields)


# --- staging ---------------------------------------------------------------

STAGING = {
    "players": ddl(
        "player_id string, age bigint, birth_place string, birthday string, college string, "
        "current_status string, current_team string, experience string, height__inches bigint, "
        "high_school string, high_school_location string, name string, number bigint, "
        "position string, weight__lbs bigint, years_played string"),
    "defense_stats": ddl(
        "player_id string, name string, position string, year bigint, team string, "
        "games_played bigint, total_tackles string, solo_tackles string, assisted_tackles string, "
        "sacks string, safties string, passes_defended string, ints string, ints_for_tds string, "
        "int_yards string, yards_per_int double, longest_int_return string"),
    "passing_stats": ddl(
        "player_id string, name string, position string, year bigint, team string, "
        "games_played bigint, passes_attempted string, passes_completed string, "
        "completion_percentage string, pass_attempts_per_game double, passing_yards string, "
        "passing_yards_per_attempt string, passing_yards_per_game string, td_passes string, "
        "percentage_of_tds_per_attempts string, ints string, int_rate string, longest_pass string, "
        "passes_longer_than_20_yards string, passes_longer_than_40_yards string, sacks string, "
        "sacked_yards_lost string, passer_rating double"),
    "receiving_stats": ddl(
        "player_id string, name string, position string, year bigint, team string, "
        "games_played bigint, receptions string, receiving_yards string, yards_per_reception string, "
        "yards_per_game double, longest_reception string, receiving_tds string, "
        "receptions_longer_than_20_yards string, receptions_longer_than_40_yards string, "
        "first_down_receptions string, fumbles string"),
    "rushing_stats": ddl(
        "player_id string, name string, position string, year bigint, team string, "
        "games_played bigint, rushing_attempts string, rushing_attempts_per_game double, "
        "rushing_yards string, yards_per_carry string, rushing_yards_per_game string, "
        "rushing_tds string, longest_run string, rushing_first_downs string, "
        "percentage_of_rushing_first_downs string, rushing_more_than_20_yards string, "
        "rushing_more_than_40_yards string, fumbles string"),
    "qb_game_logs": ddl(
        "player_id string, name string, position string, year bigint, season string, week bigint, "
        "game_date string, home_or_away string, opponent string, outcome string, score string, "
        "games_played bigint, games_started string, passes_completed string, "
        "passes_attempted string, completion_percentage string, passing_yards string, "
        "passing_yards_per_attempt string, td_passes string, ints string, sacks string, "
        "sacked_yards_lost string, passer_rating double, rushing_attempts string, "
        "rushing_yards string, yards_per_carry string, rushing_tds string, fumbles string, "
        "fumbles_lost string"),
    "rb_game_logs": ddl(
        "player_id string, name string, position string, year bigint, season string, week bigint, "
        "game_date string, home_or_away string, opponent string, outcome string, score string, "
        "games_played bigint, games_started string, rushing_attempts string, rushing_yards string, "
        "yards_per_carry string, longest_run string, rushing_tds string, receptions string, "
        "receiving_yards string, yards_per_reception string, longest_reception string, "
        "receiving_tds string, fumbles string, fumbles_lost string"),
    "game_scores": ddl(
        "schedule_date string, schedule_season bigint, schedule_week string, "
        "schedule_playoff boolean, team_home string, score_home bigint, score_away bigint, "
        "team_away string, team_favorite_id string, spread_favorite double, "
        "over_under_line string, stadium string, stadium_neutral boolean, "
        "weather_temperature bigint, weather_wind_mph bigint, weather_humidity bigint, "
        "weather_detail string"),
    "stadiums": ddl(
        "stadium_name string, stadium_location string, stadium_open bigint, stadium_close bigint, "
        "stadium_type string, stadium_address string, stadium_weather_station_code string, "
        "stadium_weather_type string, stadium_capacity string, stadium_surface string, "
        "STATION string, NAME string, LATITUDE double, LONGITUDE double, ELEVATION double"),
    "teams": ddl(
        "team_name string, team_name_short string, team_id string, team_id_pfr string, "
        "team_conference string, team_division string, team_conference_pre2002 string, "
        "team_division_pre2002 string"),
}

PLAYER_TABLES = ("players", "defense_stats", "passing_stats", "receiving_stats",
                 "rushing_stats", "qb_game_logs", "rb_game_logs")
STAT_TABLES = PLAYER_TABLES[1:]
SEASON_TABLES = ("defense_stats", "passing_stats", "receiving_stats", "rushing_stats")
GAME_LOG_TABLES = ("qb_game_logs", "rb_game_logs")
WEATHER_TABLES = ("game_scores", "teams", "stadiums")

# Intended keys: profiles by player, season tables by player and season,
# game logs by player, season, season part and week.
KEYS = {
    "players": ("player_id",),
    "defense_stats": ("player_id", "year"),
    "passing_stats": ("player_id", "year"),
    "receiving_stats": ("player_id", "year"),
    "rushing_stats": ("player_id", "year"),
    "qb_game_logs": ("player_id", "year", "season", "week"),
    "rb_game_logs": ("player_id", "year", "season", "week"),
}

# Short names of the modeled and cleaned tables, by staging name.
SHORT_NAMES = {
    "players": "players",
    "defense_stats": "defense",
    "passing_stats": "passing",
    "receiving_stats": "receiving",
    "rushing_stats": "rushing",
    "qb_game_logs": "qb_games",
    "rb_game_logs": "rb_games",
}

# --- modeled: column lists kept from staging, in order ----------------------

MODELED_COLUMNS = {
    "players": [f.name for f in STAGING["players"].fields],
    "defense_stats": [
        "player_id", "year", "total_tackles", "solo_tackles", "assisted_tackles", "sacks",
        "safties", "passes_defended", "ints", "ints_for_tds", "int_yards", "yards_per_int",
        "longest_int_return"],
    "passing_stats": [
        "player_id", "year", "passes_attempted", "passes_completed", "completion_percentage",
        "pass_attempts_per_game", "passing_yards", "passing_yards_per_attempt",
        "passing_yards_per_game", "td_passes", "percentage_of_tds_per_attempts", "ints",
        "int_rate", "longest_pass", "passes_longer_than_20_yards",
        "passes_longer_than_40_yards", "sacks", "sacked_yards_lost", "passer_rating"],
    "receiving_stats": [
        "player_id", "year", "receptions", "receiving_yards", "yards_per_reception",
        "yards_per_game", "longest_reception", "receiving_tds",
        "receptions_longer_than_20_yards", "receptions_longer_than_40_yards",
        "first_down_receptions", "fumbles"],
    "rushing_stats": [
        "player_id", "year", "position", "rushing_attempts", "rushing_attempts_per_game",
        "rushing_yards", "yards_per_carry", "rushing_yards_per_game", "rushing_tds",
        "longest_run", "rushing_first_downs", "percentage_of_rushing_first_downs",
        "rushing_more_than_20_yards", "rushing_more_than_40_yards", "fumbles"],
    "qb_game_logs": [
        "player_id", "year", "season", "week", "game_date", "home_or_away", "opponent",
        "outcome", "score", "games_started", "passes_completed", "passes_attempted",
        "completion_percentage", "passing_yards", "passing_yards_per_attempt", "td_passes",
        "ints", "sacks", "sacked_yards_lost", "passer_rating", "rushing_attempts",
        "rushing_yards", "yards_per_carry", "rushing_tds", "fumbles", "fumbles_lost"],
    "rb_game_logs": [
        "player_id", "year", "season", "week", "game_date", "home_or_away", "opponent",
        "outcome", "score", "games_started", "rushing_attempts", "rushing_yards",
        "yards_per_carry", "longest_run", "rushing_tds", "receptions", "receiving_yards",
        "yards_per_reception", "longest_reception", "receiving_tds", "fumbles",
        "fumbles_lost"],
}

SEASONS = ddl("player_id string, year bigint, games_played bigint")

# --- cleaned: declared sink schemas ------------------------------------------

CLEANED = {
    "players": ddl(
        "player_id string, age bigint, birth_place string, birthday date, college string, "
        "current_status string, current_team string, experience string, height__inches bigint, "
        "high_school string, high_school_location string, name string, number bigint, "
        "position string, weight__lbs bigint, years_played string, year_started bigint, "
        "year_ended bigint"),
    "defense_stats": ddl(
        "player_id string, year bigint, total_tackles bigint, solo_tackles bigint, "
        "assisted_tackles bigint, sacks double, safties bigint, passes_defended bigint, "
        "ints bigint, ints_for_tds bigint, int_yards bigint, yards_per_int double, "
        "longest_int_return bigint"),
    "passing_stats": ddl(
        "player_id string, year bigint, passes_attempted bigint, passes_completed bigint, "
        "completion_percentage double, pass_attempts_per_game double, passing_yards bigint, "
        "passing_yards_per_attempt double, passing_yards_per_game double, td_passes bigint, "
        "percentage_of_tds_per_attempts double, ints bigint, int_rate double, "
        "longest_pass bigint, passes_longer_than_20_yards bigint, "
        "passes_longer_than_40_yards bigint, sacks bigint, sacked_yards_lost bigint, "
        "passer_rating double"),
    "receiving_stats": ddl(
        "player_id string, year bigint, season string, receptions bigint, "
        "receiving_yards bigint, yards_per_reception double, yards_per_game double, "
        "longest_reception bigint, receiving_tds bigint, "
        "receptions_longer_than_20_yards bigint, receptions_longer_than_40_yards bigint, "
        "first_down_receptions bigint, fumbles bigint"),
    "rushing_stats": ddl(
        "player_id string, year bigint, position string, rushing_attempts bigint, "
        "rushing_attempts_per_game double, rushing_yards bigint, yards_per_carry double, "
        "rushing_yards_per_game double, rushing_tds bigint, longest_run bigint, "
        "rushing_first_downs bigint, percentage_of_rushing_first_downs double, "
        "rushing_more_than_20_yards bigint, rushing_more_than_40_yards bigint, fumbles bigint"),
    "qb_game_logs": ddl(
        "player_id string, year bigint, season string, week bigint, game_date date, "
        "home_or_away string, opponent string, outcome string, score string, "
        "games_started bigint, passes_completed bigint, passes_attempted bigint, "
        "completion_percentage double, passing_yards bigint, passing_yards_per_attempt double, "
        "td_passes bigint, ints bigint, sacks bigint, sacked_yards_lost bigint, "
        "passer_rating double, rushing_attempts bigint, rushing_yards bigint, "
        "yards_per_carry double, rushing_tds bigint, fumbles bigint, fumbles_lost bigint"),
    "rb_game_logs": ddl(
        "player_id string, year bigint, season string, week bigint, game_date date, "
        "home_or_away string, opponent string, outcome string, score string, "
        "games_started bigint, rushing_attempts bigint, rushing_yards bigint, "
        "yards_per_carry double, longest_run bigint, rushing_tds bigint, receptions bigint, "
        "receiving_yards bigint, yards_per_reception double, longest_reception bigint, "
        "receiving_tds bigint, fumbles bigint, fumbles_lost bigint"),
    "stadiums": ddl(
        "stadium_name string, stadium_city string, stadium_state string, stadium_open bigint, "
        "stadium_close bigint, stadium_type string, stadium_address string, "
        "stadium_weather_station_code string, stadium_weather_type string, "
        "stadium_capacity bigint, stadium_surface string, station_id string, "
        "station_name string, latitude double, longitude double, elevation double"),
    "seasons": SEASONS,
}
