"""Reports on the game scores themselves: team records, scoring by stadium
type, how favourites and totals fared against the betting lines, and how
well each stadium's games are covered by weather readings.

Game scores carry a few exact repeats of a row; these reports count each game
once by removing exact repeats of the columns they use. Teams are named as of
the season in the scores and mapped to their franchise id through the teams
table; stadiums are matched by name. Both lookup tables hold one row per name,
a few dozen rows, so the joins never multiply rows and Spark broadcasts them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.plans.tables import CLEANED_STADIUMS_SQL, MODELED_GAME_SCORES_SQL
from turfline.sources.layers import Layers, as_layers

GAME_COLUMNS = ["schedule_date", "schedule_season", "schedule_week", "team_home", "team_away",
                "score_home", "score_away"]


def _played_games(layers: Layers, *extra: str) -> DataFrame:
    """Games with both scores, each game once."""
    games = layers.modeled("game_scores")
    return games.where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull()) \
                .select(*GAME_COLUMNS, *extra).distinct()


def team_season_records(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Games, wins, losses, ties and points for and against per franchise and season."""
    layers = as_layers(spark, source)
    games = _played_games(layers)
    sides = F.array(
        F.struct(F.col("team_home").alias("team_name"), F.col("score_home").alias("points_for"),
                 F.col("score_away").alias("points_against")),
        F.struct(F.col("team_away").alias("team_name"), F.col("score_away").alias("points_for"),
                 F.col("score_home").alias("points_against")))
    rows = games.select("schedule_season", F.explode(sides).alias("side")).select(
        "schedule_season", "side.team_name", "side.points_for", "side.points_against")
    ids = layers.modeled("teams").select("team_name", "team_id")
    margin = F.col("points_for") - F.col("points_against")
    return rows.join(ids, "team_name", "inner").groupBy("team_id", "schedule_season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(margin > 0, 1)).alias("wins"),
        F.count(F.when(margin < 0, 1)).alias("losses"),
        F.count(F.when(margin == 0, 1)).alias("ties"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    ).orderBy("schedule_season", "team_id")


def points_by_stadium_type(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Games and mean combined points and home margin per stadium type and
    weather type (NULL types form their own groups)."""
    layers = as_layers(spark, source)
    games = _played_games(layers, "stadium")
    stadiums = layers.cleaned("stadiums").select(
        F.col("stadium_name").alias("stadium"), "stadium_type", "stadium_weather_type")
    return games.join(stadiums, "stadium", "inner") \
        .groupBy("stadium_type", "stadium_weather_type").agg(
            F.count(F.lit(1)).alias("games"),
            F.avg(F.col("score_home") + F.col("score_away")).alias("avg_total_points"),
            F.avg(F.col("score_home") - F.col("score_away")).alias("avg_home_margin"))


def favorite_cover_rate(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Per season, how often the favourite beat the spread and the total went over.

    A game counts when it has both scores, a favourite that is one of its two
    teams and a spread. The favourite covers when its winning margin plus the
    (negative) spread is above zero, and pushes when it is exactly zero;
    ``cover_rate`` is covers over games that did not push. Totals count when
    the over/under line parses as a number.
    """
    layers = as_layers(spark, source)
    games = _played_games(layers, "team_favorite_id", "spread_favorite", "over_under_line")
    ids = layers.modeled("teams").select("team_name", "team_id")
    home = ids.select(F.col("team_name").alias("team_home"), F.col("team_id").alias("home_id"))
    away = ids.select(F.col("team_name").alias("team_away"), F.col("team_id").alias("away_id"))
    games = games.join(home, "team_home", "left").join(away, "team_away", "left")
    margin = F.when(F.col("team_favorite_id") == F.col("home_id"),
                    F.col("score_home") - F.col("score_away")) \
              .when(F.col("team_favorite_id") == F.col("away_id"),
                    F.col("score_away") - F.col("score_home"))
    result = margin + F.col("spread_favorite")
    line = F.trim(F.col("over_under_line")).try_cast("double")
    total = F.col("score_home") + F.col("score_away")
    lined = games.select("schedule_season", result.alias("result"), line.alias("line"),
                         total.alias("total"))
    out = lined.groupBy("schedule_season").agg(
        F.count("result").alias("games"),
        F.count(F.when(F.col("result") > 0, 1)).alias("covers"),
        F.count(F.when(F.col("result") == 0, 1)).alias("pushes"),
        F.count(F.when(F.col("total") > F.col("line"), 1)).alias("overs"),
        F.count(F.when(F.col("total") < F.col("line"), 1)).alias("unders"))
    return out.where(F.col("games") > 0).select(
        "schedule_season", "games", "covers", "pushes",
        F.try_divide(F.col("covers"), F.col("games") - F.col("pushes")).alias("cover_rate"),
        "overs", "unders").orderBy("schedule_season")


def weather_coverage_by_stadium(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Per stadium and its weather station: games played there, how many carry
    temperature, wind and humidity readings, and the first and last season.

    Every stadium is listed, with zero games when none was played there; a
    game counts once however often its row repeats.
    """
    layers = as_layers(spark, source)
    games = layers.modeled("game_scores").distinct()
    per_stadium = games.groupBy("stadium").agg(
        F.count(F.lit(1)).alias("games"),
        F.count("weather_temperature").alias("games_with_temperature"),
        F.count("weather_wind_mph").alias("games_with_wind"),
        F.count("weather_humidity").alias("games_with_humidity"),
        F.min("schedule_season").alias("first_season"),
        F.max("schedule_season").alias("last_season"))
    stadiums = layers.cleaned("stadiums").select(
        "stadium_name", "station_id", F.col("stadium_name").alias("stadium"))
    counts = ["games", "games_with_temperature", "games_with_wind", "games_with_humidity"]
    return stadiums.join(per_stadium, "stadium", "left").select(
        "stadium_name", "station_id",
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
        "first_season", "last_season").orderBy("stadium_name")


def franchise_games(layers: Layers) -> DataFrame:
    """Played games between two known franchises, each once: (season, date, home, away, margin),
    the margin being the home side's."""
    ids = layers.modeled("teams").select("team_name", "team_id")
    return _played_games(layers).drop("schedule_week").distinct() \
        .join(ids.toDF("team_home", "home"), "team_home").join(ids.toDF("team_away", "away"), "team_away") \
        .where("home <> away").select(F.col("schedule_season").alias("season"), F.col("schedule_date").alias("date"),
                                      "home", "away", (F.col("score_home") - F.col("score_away")).alias("margin"))


def _by_side(games: DataFrame) -> DataFrame:
    """Each game once for either side: (season, date, team_id, opponent, margin)."""
    home = games.select("season", "date", F.col("home").alias("team_id"), F.col("away").alias("opponent"), "margin")
    away = games.select("season", "date", F.col("away"), F.col("home"), -F.col("margin"))
    return home.union(away)


def team_winning_streaks(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Every franchise's runs of won match days, with their dates, and whether it has no longer one.

    Days without a game, a change of name and the end of a season do not end a streak; draws and
    defeats do. A day with several games is won if all of them are.
    """
    days = _by_side(franchise_games(as_layers(spark, source))).where(F.col("date").isNotNull()) \
        .groupBy("team_id", "date").agg((F.min("margin") > 0).alias("won"), F.count(F.lit(1)).alias("games"))
    # Won days with as many lost or drawn ones before them lie next to each other.
    so_far = Window.partitionBy("team_id").orderBy("date")
    runs = days.withColumn("run", F.count_if(~F.col("won")).over(so_far)).where("won") \
        .groupBy("team_id", "run").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                       F.sum("games").alias("wins"))
    most = F.max("wins").over(Window.partitionBy("team_id"))
    return runs.select("team_id", "first_date", "last_date", "wins", (F.col("wins") == most).alias("longest"))


def team_strength_ratings(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Each franchise's strength per season in points, with the strength of its opponents allowed for.

    The ratings are the least-squares fit of the games' margins by differences of two ratings. They
    add up to 0 among franchises that games link. Games are summed per pair of franchises first, so
    a season's system has no more rows than pairs, and every season is solved in a task of its own.
    """
    pairs = _by_side(franchise_games(as_layers(spark, source))).groupBy("season", "team_id", "opponent") \
        .agg(F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin"))
    return pairs.groupBy("season").applyInPandas(
        rated_season, "season long, team_id string, games long, rating double")


def rated_season(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solves the normal equations of one season, whose matrix is that of the graph of games."""
    games = pairs.pivot_table(index="team_id", columns="opponent", values="games", fill_value=0, aggfunc="sum")
    played, margin = games.sum(axis=1), pairs.groupby("team_id")["margin"].sum()
    # The shortest of all solutions is the one that adds up to 0 among linked franchises.
    solved = np.linalg.pinv(np.diag(played) - games.to_numpy(), hermitian=True) @ margin.to_numpy(float)
    return pd.DataFrame({"season": pairs["season"].iloc[0], "team_id": games.index, "games": played.to_numpy(),
                         "rating": solved})


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the given tables stating each report's result.

_PLAYED_SQL = f"""SELECT DISTINCT {', '.join(GAME_COLUMNS)}{{extra}} FROM ({MODELED_GAME_SCORES_SQL})
WHERE score_home IS NOT NULL AND score_away IS NOT NULL"""

TEAM_SEASON_RECORDS_SQL = f"""
WITH g AS ({_PLAYED_SQL.format(extra='')}),
s AS (
  SELECT schedule_season, team_home AS team_name, score_home AS pf, score_away AS pa FROM g
  UNION ALL
  SELECT schedule_season, team_away, score_away, score_home FROM g)
SELECT t.team_id, s.schedule_season, count(*) AS games,
       count(*) FILTER (WHERE pf > pa) AS wins, count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties,
       CAST(sum(pf) AS BIGINT) AS points_for, CAST(sum(pa) AS BIGINT) AS points_against
FROM s JOIN teams t ON s.team_name = t.team_name
GROUP BY t.team_id, s.schedule_season ORDER BY s.schedule_season, t.team_id"""

POINTS_BY_STADIUM_TYPE_SQL = f"""
WITH g AS ({_PLAYED_SQL.format(extra=', stadium')})
SELECT s.stadium_type, s.stadium_weather_type, count(*) AS games,
       avg(g.score_home + g.score_away) AS avg_total_points,
       avg(g.score_home - g.score_away) AS avg_home_margin
FROM g JOIN ({CLEANED_STADIUMS_SQL}) s ON g.stadium = s.stadium_name
GROUP BY s.stadium_type, s.stadium_weather_type"""

FAVORITE_COVER_RATE_SQL = f"""
WITH g AS ({_PLAYED_SQL.format(extra=', team_favorite_id, spread_favorite, over_under_line')}),
r AS (
  SELECT g.schedule_season,
         CASE WHEN g.team_favorite_id = h.team_id THEN g.score_home - g.score_away
              WHEN g.team_favorite_id = a.team_id THEN g.score_away - g.score_home END
           + g.spread_favorite AS result,
         TRY_CAST(trim(g.over_under_line) AS DOUBLE) AS line,
         g.score_home + g.score_away AS total
  FROM g LEFT JOIN teams h ON g.team_home = h.team_name
         LEFT JOIN teams a ON g.team_away = a.team_name),
c AS (
  SELECT schedule_season, count(result) AS games,
         count(*) FILTER (WHERE result > 0) AS covers,
         count(*) FILTER (WHERE result = 0) AS pushes,
         count(*) FILTER (WHERE total > line) AS overs,
         count(*) FILTER (WHERE total < line) AS unders
  FROM r GROUP BY schedule_season)
SELECT schedule_season, games, covers, pushes,
       CASE WHEN games - pushes = 0 THEN NULL ELSE covers / (games - pushes) END AS cover_rate,
       overs, unders
FROM c WHERE games > 0 ORDER BY schedule_season"""

WEATHER_COVERAGE_BY_STADIUM_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM ({MODELED_GAME_SCORES_SQL})),
c AS (
  SELECT stadium, count(*) AS games, count(weather_temperature) AS games_with_temperature,
         count(weather_wind_mph) AS games_with_wind, count(weather_humidity) AS games_with_humidity,
         min(schedule_season) AS first_season, max(schedule_season) AS last_season
  FROM g GROUP BY stadium)
SELECT s.stadium_name, s.station_id, coalesce(c.games, 0) AS games,
       coalesce(c.games_with_temperature, 0) AS games_with_temperature,
       coalesce(c.games_with_wind, 0) AS games_with_wind,
       coalesce(c.games_with_humidity, 0) AS games_with_humidity,
       c.first_season, c.last_season
FROM ({CLEANED_STADIUMS_SQL}) s LEFT JOIN c ON c.stadium = s.stadium_name
ORDER BY s.stadium_name"""

_FRANCHISE_GAMES_SQL = f"""
SELECT DISTINCT g.schedule_date AS date, g.schedule_season AS season, g.team_home, g.team_away, g.score_home,
       g.score_away, h.team_id AS home, a.team_id AS away
FROM ({MODELED_GAME_SCORES_SQL}) g JOIN teams h ON g.team_home = h.team_name
JOIN teams a ON g.team_away = a.team_name
WHERE h.team_id <> a.team_id AND g.score_home IS NOT NULL AND g.score_away IS NOT NULL"""

TEAM_WINNING_STREAKS_SQL = f"""
WITH g AS ({_FRANCHISE_GAMES_SQL}),
s AS (SELECT home AS team_id, date, score_home > score_away AS won FROM g
      UNION ALL SELECT away, date, score_away > score_home FROM g),
d AS (SELECT team_id, date, bool_and(won) AS won, count(*) AS games FROM s
      WHERE date IS NOT NULL GROUP BY team_id, date),
n AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY date)
                - row_number() OVER (PARTITION BY team_id, won ORDER BY date) AS run FROM d),
r AS (SELECT team_id, min(date) AS first_date, max(date) AS last_date, CAST(sum(games) AS BIGINT) AS wins
      FROM n WHERE won GROUP BY team_id, run)
SELECT *, wins = max(wins) OVER (PARTITION BY team_id) AS longest FROM r"""
