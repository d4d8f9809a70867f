"""Reports that join quarterback games to game scores and weather.

A game-log row is paired with games by date (and season): it matches *every*
game played that day, not only the player's own, so averages are taken over
(log row, game) pairs. Cleaned game dates carry the season year, so January
and February games fall a year early and the season check drops them;
:func:`match_logs_to_own_game` corrects the date and also matches the
opponent, finding the player's own game.

Scale notes. The games table has one row per game ever played (tens of
thousands of rows, growing by a few hundred a season), so Spark's size check
broadcasts it and the log side is never shuffled for these joins. Reports that
only need averages first count qualifying games per day and join that,
weighting each log row by its number of pairs instead of building the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.operators.tables import games_per_day, join_on_date, pair_mean, weighted_pairs
from turfline.plans.tables import (CLEANED_QB_GAMES_SQL, CLEANED_RB_GAMES_SQL,
                                   MODELED_GAME_SCORES_SQL)
from turfline.sources.layers import Layers, as_layers


def _inputs(spark: SparkSession, source: str | Layers) -> tuple[DataFrame, DataFrame]:
    layers = as_layers(spark, source)
    return layers.cleaned("qb_game_logs"), layers.modeled("game_scores")


def player_game_context(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Each quarterback game row with every game of the same date and season."""
    logs, games = _inputs(spark, source)
    games = games.select("schedule_date", "schedule_season", "stadium", "team_home",
                         "team_away", "score_home", "score_away")
    pairs = join_on_date(logs.select("player_id", "game_date", "year"), games)
    return pairs.select("player_id", "stadium", "team_home", "team_away", "score_home",
                        "score_away", "schedule_season")


def _per_player_mean(spark: SparkSession, source: str | Layers, condition: Column,
                     value: str, alias: str, same_season: bool = True,
                     round_to: int | None = None) -> DataFrame:
    logs, games = _inputs(spark, source)
    days = games_per_day(games, condition, same_season)
    logs = logs.select("player_id", "game_date", "year", value)
    mean = pair_mean(value, scale=round_to)
    return weighted_pairs(logs, days, same_season).groupBy("player_id").agg(mean.alias(alias))


def windy_completion_rate(spark: SparkSession, source: str | Layers,
                          wind_mph: int = 20) -> DataFrame:
    """Per quarterback, mean completion percentage over same-day games with
    wind above ``wind_mph``, rounded to 2 places."""
    return _per_player_mean(spark, source, F.col("weather_wind_mph") > wind_mph,
                            "completion_percentage", "avg_completion_percentage", round_to=2)


def cold_rushing_yards(spark: SparkSession, source: str | Layers,
                       temperature: int = 20) -> DataFrame:
    """Per quarterback, mean rushing yards over same-day games colder than
    ``temperature`` degrees, rounded to 2 places."""
    return _per_player_mean(spark, source, F.col("weather_temperature") < temperature,
                            "rushing_yards", "avg_rushing_yards", round_to=2)


def dome_passing_yards(spark: SparkSession, source: str | Layers,
                       same_season: bool = False) -> DataFrame:
    """Per quarterback, mean passing yards over same-date dome games, highest first.

    By default there is no season check, so January and February rows, dated a
    year early, can match the previous season's games.
    """
    out = _per_player_mean(spark, source, F.col("weather_detail") == "DOME",
                           "passing_yards", "avg_passing_yards", same_season=same_season)
    return out.orderBy(F.desc("avg_passing_yards"))


def dome_passing_yards_same_season(spark: SparkSession, source: str | Layers) -> DataFrame:
    """As :func:`dome_passing_yards`, with the season check."""
    return dome_passing_yards(spark, source, same_season=True)


def rain_passing_effect(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Passing in rain against passing in other games, over same-day pairs.

    A pair is rain when the game's weather detail contains ``'Rain'``.
    """
    logs, games = _inputs(spark, source)
    games = games.withColumn("rain", F.coalesce(F.contains("weather_detail", F.lit("Rain")),
                                                F.lit(False)))
    days = games.where(F.col("schedule_date").isNotNull()) \
                .groupBy("schedule_date", "schedule_season", "rain") \
                .agg(F.count(F.lit(1)).alias("_pairs"))
    logs = logs.select("game_date", "year", "passing_yards", "completion_percentage")
    return weighted_pairs(logs, days).groupBy("rain").agg(
        F.sum("_pairs").alias("pairs"),
        pair_mean("passing_yards").alias("avg_passing_yards"),
        pair_mean("completion_percentage").alias("avg_completion_percentage"))


def unmatched_game_logs(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Cleaned quarterback game rows that no game of the same date and season matches.

    Rows with a NULL date or year never match, so they are listed.
    """
    logs, games = _inputs(spark, source)
    days = games.select("schedule_date", "schedule_season")
    cond = (logs["game_date"] == days["schedule_date"]) & (logs["year"] == days["schedule_season"])
    return logs.join(days, cond, "left_anti") \
               .select("player_id", "year", "season", "week", "game_date")


def own_games(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Each game twice, once per side, with the opposing team's id.

    The ``side`` is where the player played (``'Home'`` or ``'Away'``); the
    opponent is the other team, named as of that season and mapped to its
    franchise id through the teams table.
    """
    sides = F.array(
        F.struct(F.lit("Home").alias("side"), F.col("team_away").alias("opponent_name")),
        F.struct(F.lit("Away").alias("side"), F.col("team_home").alias("opponent_name")))
    expanded = games.where(F.col("schedule_date").isNotNull()) \
                    .withColumn("_side", F.explode(sides)) \
                    .select("*", "_side.side", "_side.opponent_name").drop("_side")
    ids = teams.select(F.col("team_name").alias("opponent_name"),
                       F.col("team_id").alias("opponent_id"))
    return expanded.join(ids, "opponent_name", "inner")


def with_own_game(logs: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Cleaned game rows joined to their own game; rows without one are left out.

    ``game_date`` becomes the row's calendar date, its cleaned date plus a year for January and
    February. The game has that date, the row's season, and the row's opponent on the other side.
    """
    calendar = F.when(F.month("game_date") <= 2, F.add_months("game_date", 12)) \
                .otherwise(F.col("game_date"))
    logs = logs.withColumn("game_date", calendar)
    games = own_games(games, teams)
    cond = ((logs["game_date"] == games["schedule_date"])
            & (logs["year"] == games["schedule_season"])
            & (logs["home_or_away"] == games["side"])
            & (logs["opponent"] == games["opponent_id"]))
    return logs.join(games, cond, "inner")


def match_logs_to_own_game(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Each quarterback game row matched to its own game, with score and weather."""
    layers = as_layers(spark, source)
    pairs = with_own_game(layers.cleaned("qb_game_logs"), layers.modeled("game_scores"),
                          layers.modeled("teams"))
    return pairs.select(
        "player_id", "year", "week", "passing_yards", "completion_percentage", "game_date",
        "team_home", "team_away", "score_home", "score_away", "weather_temperature",
        "weather_wind_mph", "weather_detail")


CONDITIONS = {
    "all": "true",
    "cold": "weather_temperature < 20",
    "windy": "weather_wind_mph > 20",
    "rain": "contains(weather_detail, 'Rain')",
    "dome": "weather_detail = 'DOME'",
}


def rushing_by_conditions(spark: SparkSession, source: str | Layers,
                          conditions: dict[str, str] = CONDITIONS) -> DataFrame:
    """Running backs' attempts, yards and fumbles per playing surface and weather condition.

    A game counts for every condition that it meets. All conditions are summed side by side in one
    aggregation over the game rows, and only its few result rows are turned into one per condition.
    """
    layers = as_layers(spark, source)
    measures = ["rushing_attempts", "rushing_yards", "fumbles"]
    surfaces = layers.staging("stadiums").select(F.col("stadium_name").alias("stadium"), "stadium_surface")
    pairs = with_own_game(layers.cleaned("rb_game_logs"), layers.modeled("game_scores").distinct(),
                          layers.modeled("teams")).join(surfaces, "stadium", "left")
    sums = [F.struct(F.lit(name).alias("condition"), F.count_if(F.expr(met)).alias("games"),
                     *[F.sum(F.when(F.expr(met), F.col(m))).alias(m) for m in measures])
            for name, met in conditions.items()]
    return pairs.groupBy("stadium_surface").agg(F.array(*sums).alias("sums")) \
        .select("stadium_surface", F.inline("sums")).where("games > 0") \
        .select("stadium_surface", "condition", *measures,
                F.try_divide("rushing_yards", "rushing_attempts").alias("yards_per_carry"))


FEATURES = ("weather_temperature", "weather_wind_mph", "dome")


def weather_passing_regression(spark: SparkSession, source: str | Layers,
                               tolerance: float = 1e-12) -> DataFrame:
    """Least-squares fit of passing yards on temperature, wind and dome over
    quarterback games matched to their own game; see :func:`fit_passing_yards`."""
    rows = match_logs_to_own_game(spark, source).where(
        F.col("passing_yards").isNotNull() & F.col("weather_temperature").isNotNull()
        & F.col("weather_wind_mph").isNotNull())
    return fit_passing_yards(rows, tolerance)


def fit_passing_yards(rows: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Ordinary least squares with an intercept: passing yards on temperature,
    wind and dome (1.0 when the weather detail is exactly ``'DOME'``).

    One aggregation computes the means and the population covariances of the
    label and the three features (Spark's covariance aggregates merge partial
    results stably); the 3x3 normal equations of the centred problem are then
    solved by Cramer's rule in column expressions, so the fit never leaves
    the DataFrame plan. Collinear features (a determinant of the correlation
    matrix below ``tolerance``, which includes a constant feature) fail the job.
    Returns (term, coefficient, rows).
    """
    data = rows.select(F.col("passing_yards").cast("double").alias("y"),
                       F.col("weather_temperature").cast("double").alias("t"),
                       F.col("weather_wind_mph").cast("double").alias("w"),
                       F.when(F.col("weather_detail") == "DOME", 1.0).otherwise(0.0).alias("d"))
    xs = ("t", "w", "d")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("y").alias("my")]
    aggs += [F.avg(x).alias(f"m{x}") for x in xs]
    for i, a in enumerate(xs):
        for b in xs[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c{a}{b}"))
        aggs.append(F.covar_pop(a, "y").alias(f"c{a}y"))
    m = data.agg(*aggs)

    def c(a: str, b: str) -> Column:
        return F.col(f"c{a}{b}") if f"c{a}{b}" in m.columns else F.col(f"c{b}{a}")

    def det3(r0, r1, r2) -> Column:
        return (r0[0] * (r1[1] * r2[2] - r1[2] * r2[1])
                - r0[1] * (r1[0] * r2[2] - r1[2] * r2[0])
                + r0[2] * (r1[0] * r2[1] - r1[1] * r2[0]))

    rows3 = [[c(a, b) for b in xs] for a in xs]
    rhs = [F.col(f"c{a}y") for a in xs]
    det = det3(*rows3)
    scale = c("t", "t") * c("w", "w") * c("d", "d")
    singular = F.coalesce(det <= F.lit(tolerance) * scale, F.lit(True))
    guard = F.when(singular, F.raise_error(F.lit(
        "features are collinear: the least-squares fit has no unique solution")))
    betas = []
    for j in range(3):
        replaced = [[rhs[i] if k == j else rows3[i][k] for k in range(3)] for i in range(3)]
        betas.append(det3(*replaced) / det)
    solved = m.select(
        "n", guard.alias("_guard"),
        *[b.alias(f"b{x}") for b, x in zip(betas, xs)],
        *[F.col(f"m{x}") for x in xs], "my")
    intercept = F.col("my") - sum((F.col(f"b{x}") * F.col(f"m{x}") for x in xs), F.lit(0.0))
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), intercept.alias("coefficient")),
        *[F.struct(F.lit(name).alias("term"), F.col(f"b{x}").alias("coefficient"))
          for name, x in zip(FEATURES, xs)])
    return solved.where(F.col("_guard").isNull()) \
                 .select(F.explode(terms).alias("t"), F.col("n").alias("rows")) \
                 .select("t.term", "t.coefficient", "rows")


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the given tables, written the direct way: every (game row,
# game) pair is built and averaged. The tests compare the reports with them.

def rounded_mean_sql(expr: str, places: int = 2) -> str:
    """Mean of ``expr`` (at most four decimals) rounded half away from zero,
    computed in integers so that no binary fraction disturbs the rounding."""
    units = f"sum(CAST(round({expr} * 10000) AS HUGEINT))"
    n = f"count({expr})"
    step = 10 ** (4 - places)
    half = step // 2
    return (f"CAST(CASE WHEN {units} >= 0 THEN ({units} + {half} * {n}) // ({step} * {n}) "
            f"ELSE -((-{units} + {half} * {n}) // ({step} * {n})) END AS DOUBLE) / {10 ** places}")


_PAIRS = f"""({CLEANED_QB_GAMES_SQL}) q JOIN ({MODELED_GAME_SCORES_SQL}) g
  ON q.game_date = g.schedule_date AND q.year = g.schedule_season"""

PLAYER_GAME_CONTEXT_SQL = f"""
SELECT q.player_id, g.stadium, g.team_home, g.team_away, g.score_home, g.score_away,
       g.schedule_season
FROM {_PAIRS}"""

WINDY_COMPLETION_RATE_SQL = f"""
SELECT q.player_id, {rounded_mean_sql('q.completion_percentage')} AS avg_completion_percentage
FROM {_PAIRS} WHERE g.weather_wind_mph > 20 GROUP BY q.player_id"""

COLD_RUSHING_YARDS_SQL = f"""
SELECT q.player_id, {rounded_mean_sql('q.rushing_yards')} AS avg_rushing_yards
FROM {_PAIRS} WHERE g.weather_temperature < 20 GROUP BY q.player_id"""

DOME_PASSING_YARDS_SQL = f"""
SELECT q.player_id, avg(q.passing_yards) AS avg_passing_yards
FROM ({CLEANED_QB_GAMES_SQL}) q JOIN ({MODELED_GAME_SCORES_SQL}) g
  ON q.game_date = g.schedule_date
WHERE g.weather_detail = 'DOME' GROUP BY q.player_id ORDER BY avg_passing_yards DESC"""

DOME_PASSING_YARDS_SAME_SEASON_SQL = f"""
SELECT q.player_id, avg(q.passing_yards) AS avg_passing_yards
FROM {_PAIRS} WHERE g.weather_detail = 'DOME' GROUP BY q.player_id
ORDER BY avg_passing_yards DESC"""

RAIN_PASSING_EFFECT_SQL = f"""
SELECT coalesce(contains(g.weather_detail, 'Rain'), false) AS rain, count(*) AS pairs,
       avg(q.passing_yards) AS avg_passing_yards,
       avg(q.completion_percentage) AS avg_completion_percentage
FROM {_PAIRS} GROUP BY 1"""

UNMATCHED_GAME_LOGS_SQL = f"""
SELECT q.player_id, q.year, q.season, q.week, q.game_date FROM ({CLEANED_QB_GAMES_SQL}) q
WHERE NOT EXISTS (SELECT 1 FROM ({MODELED_GAME_SCORES_SQL}) g
                  WHERE g.schedule_date = q.game_date AND g.schedule_season = q.year)"""

MATCH_LOGS_TO_OWN_GAME_SQL = f"""
WITH q AS (
  SELECT *, CAST(CASE WHEN month(game_date) <= 2 THEN game_date + INTERVAL 1 YEAR
                      ELSE game_date END AS DATE) AS calendar_date
  FROM ({CLEANED_QB_GAMES_SQL}))
SELECT q.player_id, q.year, q.week, q.passing_yards, q.completion_percentage,
       q.calendar_date AS game_date, g.team_home, g.team_away, g.score_home, g.score_away,
       g.weather_temperature, g.weather_wind_mph, g.weather_detail
FROM q JOIN ({MODELED_GAME_SCORES_SQL}) g
  ON g.schedule_date = q.calendar_date AND g.schedule_season = q.year
JOIN teams t
  ON t.team_name = CASE WHEN q.home_or_away = 'Home' THEN g.team_away
                        WHEN q.home_or_away = 'Away' THEN g.team_home END
 AND t.team_id = q.opponent"""

RUSHING_BY_CONDITIONS_SQL = f"""
WITH q AS (
  SELECT *, CAST(CASE WHEN month(game_date) <= 2 THEN game_date + INTERVAL 1 YEAR
                      ELSE game_date END AS DATE) AS calendar_date
  FROM ({CLEANED_RB_GAMES_SQL})),
p AS (
  SELECT q.*, g.weather_temperature, g.weather_wind_mph, g.weather_detail, s.stadium_surface
  FROM q JOIN (SELECT DISTINCT * FROM ({MODELED_GAME_SCORES_SQL})) g
    ON g.schedule_date = q.calendar_date AND g.schedule_season = q.year
  JOIN teams t
    ON t.team_name = CASE WHEN q.home_or_away = 'Home' THEN g.team_away
                          WHEN q.home_or_away = 'Away' THEN g.team_home END
   AND t.team_id = q.opponent
  LEFT JOIN stadiums s ON s.stadium_name = g.stadium),
c AS (
  SELECT 'all' AS condition, * FROM p
  UNION ALL SELECT 'cold', * FROM p WHERE weather_temperature < 20
  UNION ALL SELECT 'windy', * FROM p WHERE weather_wind_mph > 20
  UNION ALL SELECT 'rain', * FROM p WHERE contains(weather_detail, 'Rain')
  UNION ALL SELECT 'dome', * FROM p WHERE weather_detail = 'DOME')
SELECT stadium_surface, condition, CAST(sum(rushing_attempts) AS BIGINT) AS rushing_attempts,
       CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards, CAST(sum(fumbles) AS BIGINT) AS fumbles,
       CAST(sum(rushing_yards) AS DOUBLE) / nullif(sum(rushing_attempts), 0) AS yards_per_carry
FROM c GROUP BY stadium_surface, condition"""
