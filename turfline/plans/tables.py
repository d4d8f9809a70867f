"""The modeled and cleaned tables as reports of their own.

Each function returns one layer's table, derived from ``source`` (a folder of
staging tables or a :class:`~turfline.sources.layers.Layers`). The refresh
jobs in :mod:`turfline.plans.jobs` write the same plans to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turfline.plans import clean
from turfline.plans.clean import THOUSANDS_MARKED, TOUCHDOWN_MARKED
from turfline.schemas import CLEANED, KEYS, MODELED_COLUMNS, STAGING
from turfline.sources.layers import Layers, as_layers


def modeled_players(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Profiles, a full copy of staging with repeats kept."""
    return as_layers(spark, source).modeled("players")


def modeled_defense(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Defensive seasons: NULL keys dropped, 13 columns, exact repeats removed."""
    return as_layers(spark, source).modeled("defense_stats")


def modeled_passing(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Passing seasons: NULL keys dropped, 19 columns, exact repeats removed."""
    return as_layers(spark, source).modeled("passing_stats")


def modeled_receiving(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Receiving seasons: NULL keys dropped, 12 columns, exact repeats removed."""
    return as_layers(spark, source).modeled("receiving_stats")


def modeled_rushing(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Rushing seasons: NULL keys dropped, 15 columns, exact repeats removed."""
    return as_layers(spark, source).modeled("rushing_stats")


def modeled_qb_games(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Quarterback games: NULL keys dropped, 26 columns, exact repeats removed."""
    return as_layers(spark, source).modeled("qb_game_logs")


def modeled_rb_games(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Running-back games: NULL keys dropped, 22 columns, exact repeats removed."""
    return as_layers(spark, source).modeled("rb_game_logs")


def modeled_seasons(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Player, season and games played stacked from the six statistics tables."""
    return as_layers(spark, source).modeled("seasons")


def modeled_game_scores(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Game scores with the schedule date typed as a date, repeats kept."""
    return as_layers(spark, source).modeled("game_scores")


def cleaned_players(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Profiles with experience normalised, birthday parsed and career years split."""
    return as_layers(spark, source).cleaned("players")


def cleaned_defense(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Typed defensive seasons under the declared schema."""
    return as_layers(spark, source).cleaned("defense_stats")


def cleaned_passing(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Typed passing seasons under the declared schema."""
    return as_layers(spark, source).cleaned("passing_stats")


def cleaned_receiving(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Typed receiving seasons under the declared schema."""
    return as_layers(spark, source).cleaned("receiving_stats")


def cleaned_rushing(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Typed rushing seasons under the declared schema."""
    return as_layers(spark, source).cleaned("rushing_stats")


def cleaned_qb_games(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Typed quarterback games, dated with the season year."""
    return as_layers(spark, source).cleaned("qb_game_logs")


def cleaned_qb_games_calendar_dates(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Quarterback games with January and February games in the next calendar year."""
    return clean.clean_qb_games(as_layers(spark, source).modeled("qb_game_logs"),
                                rollover_months=2)


def cleaned_rb_games(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Typed running-back games, dated with the season year."""
    return as_layers(spark, source).cleaned("rb_game_logs")


def cleaned_seasons(spark: SparkSession, source: str | Layers) -> DataFrame:
    """One seasons row per player: the latest season, then the most games."""
    return as_layers(spark, source).cleaned("seasons")


def cleaned_seasons_by_year(spark: SparkSession, source: str | Layers) -> DataFrame:
    """One seasons row per player and season, with the most games played."""
    return clean.clean_seasons(as_layers(spark, source).modeled("seasons"), by_year=True)


def cleaned_stadiums(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Stadiums with city and state split and station columns renamed."""
    return as_layers(spark, source).cleaned("stadiums")



# --- SQL statements of the layers ------------------------------------------------
#
# DuckDB SQL over the staging tables, registered under their given names. They
# state what each layer holds independently of the DataFrame code and are the
# building blocks of the report statements that the tests compare with.

def _number_sql(column: str, type_name: str, strip_t: bool, strip_commas: bool,
                null_is_zero: bool) -> str:
    expr = f"CASE WHEN {column} = '--' THEN '0' ELSE {column} END"
    if null_is_zero:
        expr = f"COALESCE({expr}, '0')"
    if strip_t:
        expr = f"replace({expr}, 'T', '')"
    if strip_commas:
        expr = f"replace({expr}, ',', '')"
    return f"CAST(trim({expr}) AS {type_name}) AS {column}"


def modeled_sql(table: str) -> str:
    """SELECT of a modeled table: NULL keys dropped, projected, exact repeats removed."""
    cols = ", ".join(MODELED_COLUMNS[table])
    if table == "players":
        return f"SELECT {cols} FROM players"
    keys = " AND ".join(f"{k} IS NOT NULL" for k in KEYS[table])
    return f"SELECT DISTINCT {cols} FROM {table} WHERE {keys}"


def _game_date_sql(rollover: bool) -> str:
    month = "CAST(split_part(game_date, '/', 1) AS INTEGER)"
    day = "CAST(split_part(game_date, '/', 2) AS INTEGER)"
    year = f"year + CASE WHEN {month} <= 2 THEN 1 ELSE 0 END" if rollover else "year"
    return f"make_date(CAST({year} AS INTEGER), {month}, {day}) AS game_date"


def cleaned_sql(table: str, rollover: bool = False, text_dates: bool = False,
                source: str | None = None) -> str:
    """SELECT of a cleaned table, over the modeled statement of the same table
    (or over ``source``)."""
    source = f"({source or modeled_sql(table)})"
    if table == "players":
        exprs = {
            "birthday": ("CASE WHEN birthday IS NULL THEN NULL "
                         "WHEN length(split_part(birthday, '/', 3)) <> 4 "
                         "OR split_part(birthday, '/', 2) = '' THEN NULL "
                         "ELSE make_date(CAST(split_part(birthday, '/', 3) AS INTEGER), "
                         "CAST(split_part(birthday, '/', 1) AS INTEGER), "
                         "CAST(split_part(birthday, '/', 2) AS INTEGER)) END AS birthday"),
            "experience": ("CASE WHEN experience IS NULL THEN NULL ELSE "
                           "rpad(left(replace(split_part(experience, ' ', 1), 'st', ''), 1), "
                           "1, ' ') || ' Season(s)' END AS experience"),
            "years_played": "'' AS years_played",
            "year_started": ("CAST(trim(split_part(years_played, ' - ', 1)) AS BIGINT) "
                             "AS year_started"),
            "year_ended": "CAST(trim(split_part(years_played, ' - ', 2)) AS BIGINT) AS year_ended",
        }
    else:
        staged = {f.name: f.dataType.simpleString() for f in STAGING[table].fields}
        exprs = {}
        for f in CLEANED[table].fields:
            kind = f.dataType.simpleString()
            if staged.get(f.name) == "string" and kind in ("bigint", "double"):
                exprs[f.name] = _number_sql(
                    f.name, "BIGINT" if kind == "bigint" else "DOUBLE",
                    f.name in TOUCHDOWN_MARKED[table], f.name in THOUSANDS_MARKED[table],
                    table == "defense_stats")
        if table == "receiving_stats":
            exprs["season"] = "CAST(NULL AS VARCHAR) AS season"
        if table in ("qb_game_logs", "rb_game_logs"):
            exprs["game_date"] = ("year || '-' || replace(game_date, '/', '-') AS game_date"
                                  if text_dates else _game_date_sql(rollover))
    cols = ", ".join(exprs.get(f.name, f.name) for f in CLEANED[table].fields)
    return f"SELECT {cols} FROM {source}"


MODELED_SEASONS_SQL = " UNION ALL ".join(
    f"SELECT player_id, year, games_played FROM {t}" for t in (
        "defense_stats", "passing_stats", "receiving_stats", "rushing_stats",
        "rushing_stats", "qb_game_logs", "rb_game_logs"))

CLEANED_SEASONS_SQL = f"""
SELECT player_id, year, games_played FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id
    ORDER BY year DESC NULLS LAST, games_played DESC NULLS LAST) AS rank
  FROM ({MODELED_SEASONS_SQL})) WHERE rank = 1
"""

CLEANED_SEASONS_BY_YEAR_SQL = f"""
SELECT player_id, year, max(games_played) AS games_played
FROM ({MODELED_SEASONS_SQL}) GROUP BY player_id, year
"""

MODELED_GAME_SCORES_SQL = """
SELECT * REPLACE (make_date(TRY_CAST(split_part(schedule_date, '/', 3) AS INTEGER),
                            TRY_CAST(split_part(schedule_date, '/', 1) AS INTEGER),
                            TRY_CAST(split_part(schedule_date, '/', 2) AS INTEGER))
                  AS schedule_date)
FROM game_scores
"""

CLEANED_STADIUMS_SQL = """
SELECT stadium_name,
       CASE WHEN stadium_location IS NULL THEN NULL
            ELSE split_part(stadium_location, ',', 1) END AS stadium_city,
       CASE WHEN stadium_location IS NULL THEN NULL
            ELSE split_part(stadium_location, ',', 2) END AS stadium_state,
       stadium_open, stadium_close, stadium_type, stadium_address,
       stadium_weather_station_code, stadium_weather_type,
       CAST(replace(stadium_capacity, ',', '') AS BIGINT) AS stadium_capacity,
       stadium_surface, STATION AS station_id, NAME AS station_name,
       LATITUDE AS latitude, LONGITUDE AS longitude, ELEVATION AS elevation
FROM stadiums
"""

MODELED_PLAYERS_SQL = modeled_sql("players")
MODELED_DEFENSE_SQL = modeled_sql("defense_stats")
MODELED_PASSING_SQL = modeled_sql("passing_stats")
MODELED_RECEIVING_SQL = modeled_sql("receiving_stats")
MODELED_RUSHING_SQL = modeled_sql("rushing_stats")
MODELED_QB_GAMES_SQL = modeled_sql("qb_game_logs")
MODELED_RB_GAMES_SQL = modeled_sql("rb_game_logs")
CLEANED_PLAYERS_SQL = cleaned_sql("players")
CLEANED_DEFENSE_SQL = cleaned_sql("defense_stats")
CLEANED_PASSING_SQL = cleaned_sql("passing_stats")
CLEANED_RECEIVING_SQL = cleaned_sql("receiving_stats")
CLEANED_RUSHING_SQL = cleaned_sql("rushing_stats")
CLEANED_QB_GAMES_SQL = cleaned_sql("qb_game_logs")
CLEANED_QB_GAMES_CALENDAR_DATES_SQL = cleaned_sql("qb_game_logs", rollover=True)
CLEANED_RB_GAMES_SQL = cleaned_sql("rb_game_logs")
CLEANED_RB_GAMES_TEXT_DATES_SQL = cleaned_sql("rb_game_logs", text_dates=True)
