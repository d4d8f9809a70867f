"""Reports that follow seasons: their leaders per position, a running back's
yards as a season goes on, and from when on games carry weather readings.

Totals are summed per key before any join or window, so a player id or a game
day that holds a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.operators.tables import union_all
from turfline.plans.saving import new_namespace
from turfline.plans.tables import (CLEANED_PASSING_SQL, CLEANED_RB_GAMES_SQL,
                                   CLEANED_RECEIVING_SQL, CLEANED_RUSHING_SQL,
                                   MODELED_GAME_SCORES_SQL)
from turfline.sources.io import qualified, read_partitioned, replace_partition, store_partitioned
from turfline.sources.layers import Layers, as_layers


def season_totals(layers: Layers) -> DataFrame:
    """The passing, receiving and rushing yards above 0 of each player season: (category, year,
    position, player_id, name, yards).

    A season's yards add up over all teams of the player. Position and name are the profile's;
    players without a profile or position form the NULL position.
    """
    totals = union_all(*[
        layers.cleaned(f"{category}_stats").groupBy("player_id", "year")
              .agg(F.sum(f"{category}_yards").alias("yards"))
              .select(F.lit(category).alias("category"), "player_id", "year", "yards")
        for category in ("passing", "receiving", "rushing")]).where(F.col("yards") > 0)
    profiles = layers.staging("players").select("player_id", "name", "position").distinct()
    return totals.join(profiles, "player_id", "left") \
                 .select("category", "year", "position", "player_id", "name", "yards")


def season_leaders_by_position(spark: SparkSession, source: str | Layers,
                               k: int = 3) -> DataFrame:
    """The ``k`` largest passing, receiving and rushing seasons per position and year, of those in
    :func:`season_totals`. Ties go to the smaller player id."""
    largest = Window.partitionBy("category", "year", "position") \
                    .orderBy(F.desc("yards"), F.asc("player_id"))
    ranked = season_totals(as_layers(spark, source)).withColumn("rank", F.row_number().over(largest))
    return ranked.where(F.col("rank") <= k).select(
        "category", "year", "position", F.col("rank").cast("long").alias("rank"),
        "player_id", "name", "yards").orderBy("category", "year", "position", "rank")


SUMMARIES, PERCENTILES = "season_summaries", "season_percentiles"
SUMMARY_SIZE = 4096  # size of a sketch, whose ranks err by about 0.1 %
STEPS = 400          # quantiles that a season is compared with


def _summaries(totals: DataFrame) -> DataFrame:
    """A mergeable quantile sketch and the exact count per category, position and year."""
    return totals.groupBy("category", "position", "year").agg(
        F.kll_sketch_agg_bigint("yards", SUMMARY_SIZE).alias("sketch"), F.count(F.lit(1)).alias("seasons"))


def _ranked(totals: DataFrame, summaries: DataFrame) -> DataFrame:
    """Each season's percentile in the summary of its category, position and year."""
    middles = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    summaries = summaries.select(*[F.col(c).alias(f"_{c}") for c in ("category", "position", "year")], "seasons",
                                 F.kll_sketch_get_quantile_bigint("sketch", middles).alias("_steps"))
    same = (F.col("category") == F.col("_category")) & (F.col("year") == F.col("_year")) \
        & F.col("position").eqNullSafe(F.col("_position"))
    return totals.join(summaries, same).select(
        "category", "year", "position", "player_id", "yards", "seasons",
        (F.size(F.filter("_steps", lambda step: step <= F.col("yards"))) / STEPS).alias("percentile"))


def store_percentiles(totals: DataFrame, namespace: str) -> None:
    """Stores the summary and the percentiles of every year of ``totals``, in one pass."""
    so_far = Window.partitionBy("category", "position").orderBy("year")
    summaries = _summaries(totals).select(
        "category", "position", "year", F.kll_merge_agg_bigint("sketch", SUMMARY_SIZE).over(so_far).alias("sketch"),
        F.sum("seasons").over(so_far).alias("seasons"))
    summaries = store_partitioned(summaries, namespace, SUMMARIES, "year")
    store_partitioned(_ranked(totals, summaries), namespace, PERCENTILES, "year")


def add_season_percentiles(totals: DataFrame, year: int, namespace: str) -> None:
    """Adds (or replaces) the latest season, from its own ``totals`` and the stored summaries.

    No row of an earlier season is read or changed. Only the latest season can be added, as every
    summary covers all years up to its own.
    """
    spark = totals.sparkSession
    stored = spark.table(qualified(namespace, SUMMARIES))
    if stored.where(F.col("year") > year).limit(1).count():
        raise ValueError(f"season {year} is not the latest; store the percentiles anew")
    earlier = stored.where(F.col("year") < year).groupBy("category", "position") \
                    .agg(F.max_by("sketch", "year").alias("sketch"), F.max_by("seasons", "year").alias("seasons"))
    both = earlier.unionByName(_summaries(totals).drop("year")).groupBy("category", "position").agg(
        F.kll_merge_agg_bigint("sketch", SUMMARY_SIZE).alias("sketch"), F.sum("seasons").alias("seasons"))
    replace_partition(both.withColumn("year", F.lit(year).cast("long")), namespace, SUMMARIES, year)
    summaries = spark.table(qualified(namespace, SUMMARIES)).where(F.col("year") == year)
    replace_partition(_ranked(totals, summaries), namespace, PERCENTILES, year)


def season_percentiles(spark: SparkSession, source: str | Layers, namespace: str | None = None) -> DataFrame:
    """Where each season's yards stand among those of its position up to that year.

    ``seasons`` counts the player seasons of the same category and position in this or an earlier year;
    ``percentile`` is the share of them with at most as many yards, from quantile sketches. The
    earlier seasons are stored first and the latest is added to them. Without a namespace a new one is made.
    """
    totals = season_totals(as_layers(spark, source)).drop("name")
    namespace = namespace or new_namespace("percentiles")
    latest = totals.agg(F.max("year")).first()[0]
    store_percentiles(totals.where(F.col("year") < latest), namespace)
    if latest is not None:
        add_season_percentiles(totals.where(F.col("year") == latest), latest, namespace)
    return read_partitioned(spark, namespace, PERCENTILES, [
        "category", "year", "position", "player_id", "yards", "seasons", "percentile"])


def rushing_season_to_date(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Every running-back game with the season's yards so far and the average before it.

    Preseason, regular season and postseason count apart. ``yards_to_date``
    includes all games of the same week, ``earlier_average`` only earlier weeks.
    """
    games = as_layers(spark, source).cleaned("rb_game_logs").select(
        "player_id", "year", "season", "week", "opponent", "rushing_yards")
    season = ["player_id", "year", "season"]
    weeks = games.groupBy(*season, "week").agg(F.sum("rushing_yards").alias("yards"),
                                               F.count("rushing_yards").alias("games"))
    so_far = Window.partitionBy(*season).orderBy("week")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    weeks = weeks.select(
        *season, "week", F.sum("yards").over(so_far).alias("yards_to_date"),
        F.try_divide(F.sum("yards").over(before), F.sum("games").over(before))
         .alias("earlier_average"))
    return games.join(weeks, [*season, "week"], "left").select(
        *games.columns, "yards_to_date", "earlier_average")


def weather_coverage_by_season(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Per season and stadium weather type, the games played and how many carry
    temperature, wind and humidity readings. Games at unlisted stadiums have the
    NULL weather type; a game counts once however often its row repeats."""
    layers = as_layers(spark, source)
    games = layers.modeled("game_scores") \
                  .where(F.col("score_home").isNotNull() & F.col("score_away").isNotNull()).distinct()
    stadiums = layers.staging("stadiums").select(
        F.col("stadium_name").alias("stadium"), "stadium_weather_type")
    return games.join(stadiums, "stadium", "left") \
        .groupBy("schedule_season", "stadium_weather_type").agg(
            F.count(F.lit(1)).alias("games"),
            F.count("weather_temperature").alias("temperature_games"),
            F.count("weather_wind_mph").alias("wind_games"),
            F.count("weather_humidity").alias("humidity_games")) \
        .orderBy("schedule_season", "stadium_weather_type")


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the given tables stating each report's result.

SEASON_LEADERS_BY_POSITION_SQL = f"""
WITH t AS (
  SELECT 'passing' AS category, player_id, year, sum(passing_yards) AS yards
  FROM ({CLEANED_PASSING_SQL}) GROUP BY player_id, year
  UNION ALL
  SELECT 'receiving', player_id, year, sum(receiving_yards)
  FROM ({CLEANED_RECEIVING_SQL}) GROUP BY player_id, year
  UNION ALL
  SELECT 'rushing', player_id, year, sum(rushing_yards)
  FROM ({CLEANED_RUSHING_SQL}) GROUP BY player_id, year),
r AS (
  SELECT t.category, t.year, p.position,
         row_number() OVER (PARTITION BY t.category, t.year, p.position
                            ORDER BY t.yards DESC, t.player_id) AS rank,
         t.player_id, p.name, CAST(t.yards AS BIGINT) AS yards
  FROM t LEFT JOIN (SELECT DISTINCT player_id, name, position FROM players) p
    ON t.player_id = p.player_id
  WHERE t.yards > 0)
SELECT * FROM r WHERE rank <= 3
ORDER BY category, year NULLS FIRST, position NULLS FIRST, rank"""

RUSHING_SEASON_TO_DATE_SQL = f"""
SELECT player_id, year, season, week, opponent, rushing_yards,
       CAST(sum(rushing_yards) OVER (
         PARTITION BY player_id, year, season ORDER BY week
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS yards_to_date,
       avg(rushing_yards) OVER (
         PARTITION BY player_id, year, season ORDER BY week
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_average
FROM ({CLEANED_RB_GAMES_SQL})"""

WEATHER_COVERAGE_BY_SEASON_SQL = f"""
SELECT g.schedule_season, s.stadium_weather_type, count(*) AS games,
       count(g.weather_temperature) AS temperature_games, count(g.weather_wind_mph) AS wind_games,
       count(g.weather_humidity) AS humidity_games
FROM (SELECT DISTINCT * FROM ({MODELED_GAME_SCORES_SQL})
      WHERE score_home IS NOT NULL AND score_away IS NOT NULL) g
LEFT JOIN stadiums s ON g.stadium = s.stadium_name
GROUP BY g.schedule_season, s.stadium_weather_type
ORDER BY g.schedule_season NULLS FIRST, s.stadium_weather_type NULLS FIRST"""
