"""Forecasts of running backs' rushing yards from what was known before each game."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.plans.saving import new_namespace
from turfline.sources.io import replace_table, saved
from turfline.sources.layers import Layers, as_layers

MODEL, FORECASTS, ERRORS = "rushing_forecast_model", "rushing_forecasts", "rushing_forecast_errors"
FEATURES = ("season_form", "last_season", "career", "home")
STEADY = 4.0  # games of the wider average that a player's own average is mixed with
DIGITS = 6    # of a weight, so that the order in which Spark adds up rows leaves no trace


def _mixed(yards: str, games: str, wider: Column) -> Column:
    """The average of so many yards in so many games, drawn towards ``wider`` if they are few."""
    return (F.coalesce(yards, F.lit(0)) + STEADY * wider) / (F.coalesce(games, F.lit(0)) + STEADY)


def known_before(games: DataFrame, league_average: float) -> DataFrame:
    """``games`` with :data:`FEATURES` and ``earlier_average``, each from strictly earlier weeks and years.

    Yards are summed per player and week before any window, so a player id with very many rows
    has no more than one row per week in it.
    """
    weeks = games.groupBy("player_id", "year", "week").agg(
        F.sum("rushing_yards").alias("yards"), F.count("rushing_yards").alias("games"))
    before = Window.partitionBy("player_id", "year").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks_before = weeks.select("player_id", "year", "week", F.sum("yards").over(before).alias("season_yards"),
                                F.sum("games").over(before).alias("season_games"))
    years = weeks.groupBy("player_id", "year").agg(F.sum("yards").alias("yards"), F.sum("games").alias("games"))
    career = Window.partitionBy("player_id").orderBy("year")
    earlier, last = career.rowsBetween(Window.unboundedPreceding, -1), career.rowsBetween(-1, -1)
    years_before = years.select(
        "player_id", "year", F.sum("yards").over(earlier).alias("career_yards"),
        F.sum("games").over(earlier).alias("career_games"), F.sum("yards").over(last).alias("last_yards"),
        F.sum("games").over(last).alias("last_games"))
    return games.join(weeks_before, ["player_id", "year", "week"], "left") \
        .join(years_before, ["player_id", "year"], "left") \
        .withColumn("career", _mixed("career_yards", "career_games", F.lit(league_average))) \
        .withColumn("last_season", _mixed("last_yards", "last_games", F.col("career"))) \
        .withColumn("season_form", _mixed("season_yards", "season_games", F.col("last_season"))) \
        .withColumn("home", F.coalesce((F.col("home_or_away") == "Home").cast("double"), F.lit(0.0))) \
        .select(*games.columns, *FEATURES, F.try_divide("season_yards", "season_games").alias("earlier_average"))


def fit_weights(games: DataFrame) -> dict[str, float]:
    """Least-squares weights of :data:`FEATURES`, and ``constant``, for the yards of ``games``.

    Without a game to learn from, the season's form is the forecast.
    """
    known = games.where(F.col("rushing_yards").isNotNull())
    if known.isEmpty():
        return {"constant": 0.0} | {name: float(name == "season_form") for name in FEATURES}
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        known.select(*FEATURES, F.col("rushing_yards").cast("double").alias("label")))
    model = LinearRegression(regParam=1e-3).fit(rows)
    return {"constant": round(model.intercept, DIGITS)} | {
        name: round(float(weight), DIGITS) for name, weight in zip(FEATURES, model.coefficients)}


def forecast_rushing_yards(spark: SparkSession, source: str | Layers, namespace: str | None = None) -> DataFrame:
    """A forecast for every running-back row of the latest regular season.

    The weights are fitted on earlier seasons only, and a row's features look at earlier weeks only, so
    what happens in a week changes no forecast for it or for a week before. Saved in ``namespace``
    (without one, in a new one): the weights, the forecasts, and their mean squared error beside that of the
    season's average so far, over the games that have such an average.
    """
    namespace = namespace or new_namespace("forecasts")
    # Cleaned once: every later step reads the six columns that it needs, not the raw rows.
    games = saved(as_layers(spark, source).cleaned("rb_game_logs").where(F.col("season") == "Regular Season")
                  .select("player_id", "year", "week", "opponent", "home_or_away", "rushing_yards"), "forecast_games")
    latest = games.agg(F.max("year")).first()[0]
    earlier = F.col("year") < F.lit(latest)
    league_average = games.where(earlier).agg(F.avg("rushing_yards")).first()[0] or 0.0
    rows = saved(known_before(games, league_average), "forecast_rows")
    weights = replace_table(
        spark.createDataFrame(list(fit_weights(rows.where(earlier)).items()), "feature string, weight double"),
        namespace, MODEL)
    weight = {row.feature: row.weight for row in weights.collect()}
    forecast = sum((F.col(name) * weight[name] for name in FEATURES), F.lit(weight["constant"]))
    forecasts = replace_table(rows.where(F.col("year") == F.lit(latest)).select(
        "player_id", "year", "week", "opponent", "rushing_yards", forecast.alias("forecast_yards"),
        "earlier_average"), namespace, FORECASTS)
    error = lambda guess: F.avg(F.pow(F.col(guess) - F.col("rushing_yards"), 2))
    replace_table(forecasts.where("rushing_yards IS NOT NULL AND earlier_average IS NOT NULL").agg(
        F.count(F.lit(1)).alias("games"), error("forecast_yards").alias("forecast_error"),
        error("earlier_average").alias("season_average_error")), namespace, ERRORS)
    return forecasts.drop("earlier_average")
