"""Player reports over the three layers.

Every report takes ``(spark, source)``: ``source`` is a folder of staging
tables or a :class:`~turfline.sources.layers.Layers`. Thresholds are keyword
arguments with the usual values as defaults.

Scale notes. Joins of profiles to statistics are equi-joins on ``player_id``;
Spark picks broadcast or sort-merge from measured sizes and splits skewed
partitions at run time. Where a report only needs totals, both sides are
aggregated per player first, so the join sees one row per key whatever the
skew and repeated profile rows act as a multiplier, not as extra rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.operators.tables import above_mean, top_k
from turfline.plans.tables import (CLEANED_DEFENSE_SQL, CLEANED_PASSING_SQL, CLEANED_PLAYERS_SQL,
                                   CLEANED_RECEIVING_SQL, CLEANED_RUSHING_SQL,
                                   CLEANED_SEASONS_SQL, MODELED_PASSING_SQL, MODELED_PLAYERS_SQL,
                                   MODELED_RECEIVING_SQL, MODELED_RUSHING_SQL)
from turfline.sources.layers import Layers, as_layers


# Further sort keys of statistics rows: they let the range partitioning of a sort spread the rows
# that share one value of a coarse measure over many tasks.
SEASON = ("player_id", "year", "team")


# --- filters on staging ---------------------------------------------------------

def _by_name(rows: DataFrame, *tie_break: str) -> DataFrame:
    """The ``name`` column of ``rows`` in name order.

    The extra sort keys make the order total, so the range partitioning of the
    sort spreads the rows of one very common name over many tasks.
    """
    return rows.orderBy("name", *tie_break).select("name")


def players_from_college(spark: SparkSession, source: str | Layers,
                         college: str = "Texas") -> DataFrame:
    """Names of profiles from one college, by name."""
    players = as_layers(spark, source).staging("players")
    return _by_name(players.where(F.col("college") == college), "player_id")


def full_season_defenders(spark: SparkSession, source: str | Layers,
                          games: int = 16) -> DataFrame:
    """Names on defensive seasons with exactly ``games`` games played, by name."""
    defense = as_layers(spark, source).staging("defense_stats")
    return _by_name(defense.where(F.col("games_played") == games), "player_id", "year", "team")


def high_rated_passers(spark: SparkSession, source: str | Layers,
                       rating: float = 80) -> DataFrame:
    """Passing seasons rated above ``rating``, highest first."""
    passing = as_layers(spark, source).staging("passing_stats")
    return passing.where(F.col("passer_rating") > rating) \
                  .orderBy(F.desc("passer_rating"), *SEASON).select("name", "passer_rating")


def away_wins(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Names on quarterback games won away from home, by name."""
    games = as_layers(spark, source).staging("qb_game_logs")
    won_away = games.where((F.col("outcome") == "W") & (F.col("home_or_away") == "Away"))
    return _by_name(won_away, "player_id", "year", "season", "week")


def high_yardage_receivers(spark: SparkSession, source: str | Layers,
                           yards: float = 100) -> DataFrame:
    """Receiving seasons of at least ``yards`` yards per game, highest first."""
    receiving = as_layers(spark, source).staging("receiving_stats")
    return receiving.where(F.col("yards_per_game") >= yards) \
                    .orderBy(F.desc("yards_per_game"), *SEASON).select("name", "yards_per_game")


def four_touchdown_games(spark: SparkSession, source: str | Layers,
                         touchdowns: str = "4") -> DataFrame:
    """Names on running-back games whose rushing-touchdown text is exactly ``'4'``.

    The comparison is on the raw text: ``' 4 '`` and ``'--'`` do not match.
    """
    games = as_layers(spark, source).staging("rb_game_logs")
    return _by_name(games.where(F.col("rushing_tds") == F.lit(touchdowns)),
                    "player_id", "year", "season", "week")


def high_volume_rushers(spark: SparkSession, source: str | Layers,
                        attempts: float = 20) -> DataFrame:
    """Rushing seasons above ``attempts`` attempts per game, highest first."""
    rushing = as_layers(spark, source).staging("rushing_stats")
    return rushing.where(F.col("rushing_attempts_per_game") > attempts) \
                  .orderBy(F.desc("rushing_attempts_per_game"), *SEASON) \
                  .select("name", "rushing_attempts_per_game")


# --- profiles joined to modeled statistics ------------------------------------

def _profile_pairs(layers: Layers, stats: str, player_cond, stat_cond, columns,
                   order) -> DataFrame:
    players = layers.modeled("players").where(player_cond)
    table = layers.modeled(stats).where(stat_cond)
    return players.alias("p").join(table.alias("s"), F.col("p.player_id") == F.col("s.player_id"),
                                   "inner") \
                  .orderBy(order, "p.player_id", "s.year").select(*columns)


def college_top_passers(spark: SparkSession, source: str | Layers, college: str = "Texas",
                        rating: float = 100) -> DataFrame:
    """Passing seasons rated above ``rating`` by players of one college."""
    return _profile_pairs(as_layers(spark, source), "passing_stats",
                          F.col("college") == college, F.col("passer_rating") > rating,
                          ["p.name", "s.passer_rating"], F.desc("passer_rating"))


def short_busy_rushers(spark: SparkSession, source: str | Layers, attempts: float = 15,
                       height: int = 72) -> DataFrame:
    """Rushing seasons above ``attempts`` per game by players under ``height`` inches."""
    return _profile_pairs(as_layers(spark, source), "rushing_stats",
                          F.col("height__inches") < height,
                          F.col("rushing_attempts_per_game") > attempts,
                          ["p.name", "p.height__inches", "s.rushing_attempts_per_game"],
                          F.asc("height__inches"))


def heavy_top_passers(spark: SparkSession, source: str | Layers, rating: float = 100,
                      weight: int = 220) -> DataFrame:
    """Passing seasons rated above ``rating`` by players of at least ``weight`` pounds."""
    return _profile_pairs(as_layers(spark, source), "passing_stats",
                          F.col("weight__lbs") >= weight, F.col("passer_rating") > rating,
                          ["p.name", "p.weight__lbs", "s.passer_rating"],
                          F.desc("passer_rating"))


def _profiles_with_stats(players: DataFrame, stats: DataFrame, columns,
                         order) -> DataFrame:
    """Each kept profile row with each matching statistics row, or one NULL row.

    The outer side is the profile table, so statistics rows without a profile
    never appear.
    """
    return players.alias("p").join(stats.alias("s"),
                                   F.col("p.player_id") == F.col("s.player_id"),
                                   "left") \
                  .orderBy(order, "p.player_id", "s.year").select(*columns)


def veteran_games_played(spark: SparkSession, source: str | Layers,
                         age: int = 35) -> DataFrame:
    """Players aged ``age`` or more with the games played of each passing season.

    Games played exists only in staging, so the staging passing table is used.
    """
    layers = as_layers(spark, source)
    players = layers.modeled("players").where(F.col("age") >= age)
    return _profiles_with_stats(players, layers.staging("passing_stats"),
                                ["p.name", "p.age", "s.games_played"], F.desc("age"))


def heavy_player_rushing(spark: SparkSession, source: str | Layers,
                         weight: int = 220) -> DataFrame:
    """Players of at least ``weight`` pounds with attempts per game of each rushing season."""
    layers = as_layers(spark, source)
    players = layers.modeled("players").where(F.col("weight__lbs") >= weight)
    return _profiles_with_stats(players, layers.modeled("rushing_stats"),
                                ["p.name", "p.weight__lbs", "s.rushing_attempts_per_game"],
                                F.desc_nulls_last("rushing_attempts_per_game"))


def quarterback_receiving(spark: SparkSession, source: str | Layers,
                          position: str = "QB") -> DataFrame:
    """Quarterback profiles with receiving yards per game of each receiving season."""
    layers = as_layers(spark, source)
    players = layers.modeled("players").where(F.col("position") == position)
    return _profiles_with_stats(players, layers.modeled("receiving_stats"),
                                ["p.name", "s.yards_per_game"],
                                F.desc_nulls_last("yards_per_game"))


# --- profile summaries --------------------------------------------------------

def _players_per(players: DataFrame, column: str) -> DataFrame:
    return players.where(F.col(column).isNotNull()) \
                  .groupBy(column).agg(F.count_distinct("player_id").alias("players")) \
                  .orderBy(F.desc("players"), F.asc(column))


def players_per_college(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Distinct players per college, most first."""
    return _players_per(as_layers(spark, source).staging("players"), "college")


def players_per_high_school(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Distinct players per high school, most first."""
    return _players_per(as_layers(spark, source).staging("players"), "high_school")


def average_height_weight_by_position(spark: SparkSession,
                                      source: str | Layers) -> DataFrame:
    """Mean height and weight per position, each player counted once.

    Repeated profile rows are identical, so removing exact repeats of the few
    needed columns leaves one row per player.
    """
    players = as_layers(spark, source).staging("players") \
        .select("player_id", "position", "height__inches", "weight__lbs").distinct()
    return players.groupBy("position").agg(
        F.count("player_id").alias("players"),
        F.avg("height__inches").alias("avg_height_inches"),
        F.avg("weight__lbs").alias("avg_weight_lbs"))


def weight_by_position(spark: SparkSession, source: str | Layers,
                       status: str = "Active") -> DataFrame:
    """Mean weight of active players per position, heaviest first (repeats count)."""
    players = as_layers(spark, source).cleaned("players")
    return players.where(F.col("current_status") == status).groupBy("position") \
                  .agg(F.avg("weight__lbs").alias("avg_weight")) \
                  .orderBy(F.desc("avg_weight"))


# --- seasons ------------------------------------------------------------------

def full_season_count(spark: SparkSession, source: str | Layers, games: int = 16) -> DataFrame:
    """Players whose one kept season row shows exactly ``games`` games."""
    seasons = as_layers(spark, source).cleaned("seasons")
    return seasons.where(F.col("games_played") == games) \
                  .agg(F.count("player_id").alias("player_count"))


def short_season_max_rushing(spark: SparkSession, source: str | Layers, games: int = 10,
                             since: int = 2000) -> DataFrame:
    """Largest rushing-yards season per year since ``since`` among players whose
    kept season shows at most ``games`` games; the year is not output.

    The kept seasons hold one row per player, so pairing a rushing row with
    its player's season never multiplies it: a semi-join is exact.
    """
    layers = as_layers(spark, source)
    seasons = layers.cleaned("seasons").where(F.col("games_played") <= games) \
                    .select("player_id")
    rushing = layers.cleaned("rushing_stats").where(F.col("year") >= since)
    return rushing.join(seasons, "player_id", "left_semi").groupBy("year") \
                  .agg(F.max("rushing_yards").alias("max_rushing_yards")) \
                  .select("max_rushing_yards")


# --- cleaned statistics -------------------------------------------------------

POSITIONS = ("RB", "WR", "TE")


def reception_yards_by_position(spark: SparkSession, source: str | Layers,
                                positions: tuple[str, ...] = POSITIONS,
                                match_year: bool = False) -> DataFrame:
    """Mean receiving yards per reception by rushing-table position.

    Every rushing row pairs with every receiving row of the same player (and
    season, with ``match_year``). Instead of building those pairs, each side
    is summed per key first: the pairs' mean is
    sum(rushing rows x receiving total) / sum(rushing rows x receiving count).
    """
    layers = as_layers(spark, source)
    keys = ["player_id"] + (["year"] if match_year else [])
    key_ok = F.col("player_id").isNotNull() & (F.col("year").isNotNull() if match_year
                                               else F.lit(True))
    rushing = layers.cleaned("rushing_stats").where(F.col("position").isin(*positions) & key_ok) \
        .groupBy(*keys, "position").agg(F.count(F.lit(1)).alias("rows"))
    receiving = layers.cleaned("receiving_stats").where(key_ok).groupBy(*keys).agg(
        F.sum("yards_per_reception").alias("total"),
        F.count("yards_per_reception").alias("values"))
    return rushing.join(receiving, keys, "inner").groupBy("position").agg(
        F.try_divide(F.sum(F.col("rows") * F.col("total")),
                     F.sum(F.col("rows") * F.col("values"))).alias("avg_yards_per_reception"))


def reception_yards_by_position_same_year(spark: SparkSession,
                                          source: str | Layers) -> DataFrame:
    """As :func:`reception_yards_by_position`, pairing rows of the same season only."""
    return reception_yards_by_position(spark, source, match_year=True)


def _name_totals(players: DataFrame, stats: DataFrame, column: str) -> DataFrame:
    """Sum of ``column`` over the profile-statistics join, grouped by profile name.

    Both sides are reduced to one row per key before the join: statistics to a
    total per player, profiles to a row count per (player, name). A repeated
    profile row then multiplies its player's total, as the row-level join does.
    """
    totals = stats.where(F.col("player_id").isNotNull()).groupBy("player_id") \
                  .agg(F.sum(column).alias("total"))
    names = players.where(F.col("player_id").isNotNull()).groupBy("player_id", "name") \
                   .agg(F.count(F.lit(1)).alias("copies"))
    return names.join(totals, "player_id", "inner").groupBy("name") \
                .agg(F.sum(F.col("copies") * F.col("total")).alias("total"))


def career_rushing_leaders(spark: SparkSession, source: str | Layers, k: int = 25) -> DataFrame:
    """Top ``k`` career rushing-yard totals, grouped by player name.

    Namesakes merge; ties are broken by name.
    """
    layers = as_layers(spark, source)
    totals = _name_totals(layers.cleaned("players"), layers.cleaned("rushing_stats"),
                          "rushing_yards")
    out = totals.where(F.col("total") > 0) \
                .select("name", F.col("total").alias("career_rushing_yards"))
    return top_k(out, "career_rushing_yards", k, "name")


def career_touchdown_leaders(spark: SparkSession, source: str | Layers, k: int = 25,
                             position: str = "QB") -> DataFrame:
    """Top ``k`` career touchdown-pass totals of quarterbacks, grouped by name."""
    layers = as_layers(spark, source)
    players = layers.cleaned("players").where(F.col("position") == position)
    totals = _name_totals(players, layers.cleaned("passing_stats"), "td_passes")
    out = totals.where(F.col("total") > 0).select("name", F.col("total").alias("total_tds"))
    return top_k(out, "total_tds", k, "name")


def career_rushing_leaders_by_player(spark: SparkSession, source: str | Layers,
                                     k: int = 25) -> DataFrame:
    """Top ``k`` career rushing-yard totals per player id, with the profile name.

    Namesakes stay apart and repeated profile rows do not double. The name is
    looked up for the ``k`` winners only.
    """
    layers = as_layers(spark, source)
    totals = layers.cleaned("rushing_stats").where(F.col("player_id").isNotNull()) \
        .groupBy("player_id").agg(F.sum("rushing_yards").alias("career_rushing_yards")) \
        .where(F.col("career_rushing_yards") > 0)
    leaders = top_k(totals, "career_rushing_yards", k, "player_id")
    # Only the winners' names are looked up: the semi-join builds on the k ids,
    # so the profile table is scanned once and never shuffled whole.
    names = layers.staging("players").select("player_id", "name") \
        .join(leaders.select("player_id"), "player_id", "left_semi").distinct()
    return leaders.join(names, "player_id", "left") \
                  .select("player_id", "name", "career_rushing_yards") \
                  .orderBy(F.desc("career_rushing_yards"), F.asc("player_id"))


def top_rushing_seasons_by_position(spark: SparkSession, source: str | Layers,
                                    k: int = 3) -> DataFrame:
    """The ``k`` largest rushing-yards seasons per position and year.

    Ranked with ``row_number`` over (position, year), ties broken by player id;
    seasons without yards are not ranked. Spark applies the rank limit inside
    each task before the shuffle, so a position holding most of the rows
    still sends at most ``k`` rows per task and group.
    """
    rushing = as_layers(spark, source).cleaned("rushing_stats") \
        .where(F.col("rushing_yards").isNotNull())
    order = Window.partitionBy("position", "year") \
        .orderBy(F.desc("rushing_yards"), F.asc("player_id"))
    ranked = rushing.select("position", "year", "player_id", "rushing_yards",
                            F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= k) \
        .select("position", "year", "rank", "player_id", "rushing_yards") \
        .orderBy("year", "position", "rank")


def above_average_passers(spark: SparkSession, source: str | Layers,
                          status: str = "Active", position: str = "QB") -> DataFrame:
    """Passing seasons of active quarterbacks rated above the all-seasons mean."""
    layers = as_layers(spark, source)
    passing = layers.cleaned("passing_stats")
    players = layers.cleaned("players").where(
        (F.col("current_status") == status) & (F.col("position") == position)) \
        .select("player_id")
    rated = above_mean(passing, "passer_rating").select("player_id", "passer_rating", "year")
    return rated.join(players, "player_id", "inner") \
                .orderBy(F.desc("passer_rating"), "player_id", "year") \
                .select("player_id", "passer_rating")


def young_above_average_tacklers(spark: SparkSession, source: str | Layers,
                                 age: int = 25) -> DataFrame:
    """Defensive seasons above the mean solo tackles by players aged ``age`` or less."""
    layers = as_layers(spark, source)
    defense = layers.cleaned("defense_stats")
    players = layers.cleaned("players").where(F.col("age") <= age).select("player_id", "position")
    busy = above_mean(defense, "solo_tackles").select("player_id", "solo_tackles", "year")
    return busy.join(players, "player_id", "inner") \
               .orderBy(F.desc("solo_tackles"), "player_id", "year") \
               .select("player_id", "solo_tackles", "position")


def below_average_rush_attempts(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Rushing seasons with fewer attempts than the mean, most yards first."""
    rushing = as_layers(spark, source).cleaned("rushing_stats")
    return above_mean(rushing, "rushing_attempts", below=True) \
        .orderBy(F.desc("rushing_yards"), "player_id", "year").select("player_id", "rushing_yards")


def above_average_receptions(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Receiving seasons with more receptions than the mean, most yards first."""
    receiving = as_layers(spark, source).cleaned("receiving_stats")
    return above_mean(receiving, "receptions") \
        .orderBy(F.desc("receiving_yards"), "player_id", "year") \
        .select("player_id", "receptions", "yards_per_reception", "receiving_yards")


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the staging tables that states what each report returns,
# written the direct way (row-level joins, plain averages); the tests compare
# the reports with them.

PLAYERS_FROM_COLLEGE_SQL = "SELECT name FROM players WHERE college = 'Texas' ORDER BY name"
FULL_SEASON_DEFENDERS_SQL = "SELECT name FROM defense_stats WHERE games_played = 16 ORDER BY name"
HIGH_RATED_PASSERS_SQL = """
SELECT name, passer_rating FROM passing_stats WHERE passer_rating > 80
ORDER BY passer_rating DESC"""
AWAY_WINS_SQL = """
SELECT name FROM qb_game_logs WHERE outcome = 'W' AND home_or_away = 'Away' ORDER BY name"""
HIGH_YARDAGE_RECEIVERS_SQL = """
SELECT name, yards_per_game FROM receiving_stats WHERE yards_per_game >= 100
ORDER BY yards_per_game DESC"""
FOUR_TOUCHDOWN_GAMES_SQL = "SELECT name FROM rb_game_logs WHERE rushing_tds = '4' ORDER BY name"
HIGH_VOLUME_RUSHERS_SQL = """
SELECT name, rushing_attempts_per_game FROM rushing_stats WHERE rushing_attempts_per_game > 20
ORDER BY rushing_attempts_per_game DESC"""

COLLEGE_TOP_PASSERS_SQL = f"""
SELECT p.name, s.passer_rating FROM ({MODELED_PLAYERS_SQL}) p JOIN ({MODELED_PASSING_SQL}) s
  ON p.player_id = s.player_id
WHERE s.passer_rating > 100 AND p.college = 'Texas' ORDER BY s.passer_rating DESC"""
SHORT_BUSY_RUSHERS_SQL = f"""
SELECT p.name, p.height__inches, s.rushing_attempts_per_game
FROM ({MODELED_PLAYERS_SQL}) p JOIN ({MODELED_RUSHING_SQL}) s ON p.player_id = s.player_id
WHERE s.rushing_attempts_per_game > 15 AND p.height__inches < 72
ORDER BY p.height__inches"""
HEAVY_TOP_PASSERS_SQL = f"""
SELECT p.name, p.weight__lbs, s.passer_rating
FROM ({MODELED_PLAYERS_SQL}) p JOIN ({MODELED_PASSING_SQL}) s ON p.player_id = s.player_id
WHERE s.passer_rating > 100 AND p.weight__lbs >= 220 ORDER BY s.passer_rating DESC"""
VETERAN_GAMES_PLAYED_SQL = f"""
SELECT p.name, p.age, s.games_played
FROM ({MODELED_PLAYERS_SQL}) p LEFT JOIN passing_stats s ON p.player_id = s.player_id
WHERE p.age >= 35 ORDER BY p.age DESC"""
HEAVY_PLAYER_RUSHING_SQL = f"""
SELECT p.name, p.weight__lbs, s.rushing_attempts_per_game
FROM ({MODELED_PLAYERS_SQL}) p LEFT JOIN ({MODELED_RUSHING_SQL}) s ON p.player_id = s.player_id
WHERE p.weight__lbs >= 220 ORDER BY s.rushing_attempts_per_game DESC NULLS LAST"""
QUARTERBACK_RECEIVING_SQL = f"""
SELECT p.name, s.yards_per_game
FROM ({MODELED_PLAYERS_SQL}) p LEFT JOIN ({MODELED_RECEIVING_SQL}) s ON p.player_id = s.player_id
WHERE p.position = 'QB' ORDER BY s.yards_per_game DESC NULLS LAST"""

PLAYERS_PER_COLLEGE_SQL = """
SELECT college, count(DISTINCT player_id) AS players FROM players WHERE college IS NOT NULL
GROUP BY college ORDER BY players DESC, college"""
PLAYERS_PER_HIGH_SCHOOL_SQL = """
SELECT high_school, count(DISTINCT player_id) AS players FROM players
WHERE high_school IS NOT NULL GROUP BY high_school ORDER BY players DESC, high_school"""
AVERAGE_HEIGHT_WEIGHT_BY_POSITION_SQL = """
SELECT position, count(DISTINCT player_id) AS players,
       avg(height__inches) AS avg_height_inches, avg(weight__lbs) AS avg_weight_lbs
FROM (SELECT DISTINCT player_id, position, height__inches, weight__lbs FROM players)
GROUP BY position"""
WEIGHT_BY_POSITION_SQL = f"""
SELECT position, avg(weight__lbs) AS avg_weight FROM ({CLEANED_PLAYERS_SQL})
WHERE current_status = 'Active' GROUP BY position ORDER BY avg_weight DESC"""

FULL_SEASON_COUNT_SQL = f"""
SELECT count(player_id) AS player_count FROM ({CLEANED_SEASONS_SQL}) WHERE games_played = 16"""
SHORT_SEASON_MAX_RUSHING_SQL = f"""
SELECT max(r.rushing_yards) AS max_rushing_yards
FROM ({CLEANED_RUSHING_SQL}) r JOIN ({CLEANED_SEASONS_SQL}) s ON r.player_id = s.player_id
WHERE s.games_played <= 10 AND r.year >= 2000 GROUP BY r.year"""

RECEPTION_YARDS_BY_POSITION_SQL = f"""
SELECT r.position, avg(c.yards_per_reception) AS avg_yards_per_reception
FROM ({CLEANED_RUSHING_SQL}) r JOIN ({CLEANED_RECEIVING_SQL}) c ON r.player_id = c.player_id
WHERE r.position IN ('RB', 'WR', 'TE') GROUP BY r.position"""
RECEPTION_YARDS_BY_POSITION_SAME_YEAR_SQL = f"""
SELECT r.position, avg(c.yards_per_reception) AS avg_yards_per_reception
FROM ({CLEANED_RUSHING_SQL}) r JOIN ({CLEANED_RECEIVING_SQL}) c
  ON r.player_id = c.player_id AND r.year = c.year
WHERE r.position IN ('RB', 'WR', 'TE') GROUP BY r.position"""

CAREER_RUSHING_LEADERS_SQL = f"""
SELECT p.name, CAST(sum(r.rushing_yards) AS BIGINT) AS career_rushing_yards
FROM ({CLEANED_PLAYERS_SQL}) p JOIN ({CLEANED_RUSHING_SQL}) r ON p.player_id = r.player_id
GROUP BY p.name HAVING sum(r.rushing_yards) > 0
ORDER BY career_rushing_yards DESC, p.name NULLS FIRST LIMIT 25"""
CAREER_TOUCHDOWN_LEADERS_SQL = f"""
SELECT p.name, CAST(sum(s.td_passes) AS BIGINT) AS total_tds
FROM ({CLEANED_PLAYERS_SQL}) p JOIN ({CLEANED_PASSING_SQL}) s ON p.player_id = s.player_id
WHERE p.position = 'QB'
GROUP BY p.name HAVING sum(s.td_passes) > 0
ORDER BY total_tds DESC, p.name NULLS FIRST LIMIT 25"""
CAREER_RUSHING_LEADERS_BY_PLAYER_SQL = f"""
WITH totals AS (
  SELECT player_id, CAST(sum(rushing_yards) AS BIGINT) AS career_rushing_yards
  FROM ({CLEANED_RUSHING_SQL}) WHERE player_id IS NOT NULL GROUP BY player_id
  HAVING sum(rushing_yards) > 0 ORDER BY career_rushing_yards DESC, player_id LIMIT 25)
SELECT t.player_id, n.name, t.career_rushing_yards
FROM totals t LEFT JOIN (SELECT DISTINCT player_id, name FROM players) n
  ON t.player_id = n.player_id
ORDER BY t.career_rushing_yards DESC, t.player_id"""

ABOVE_AVERAGE_PASSERS_SQL = f"""
WITH s AS ({CLEANED_PASSING_SQL})
SELECT s.player_id, s.passer_rating FROM s JOIN ({CLEANED_PLAYERS_SQL}) p
  ON s.player_id = p.player_id
WHERE p.current_status = 'Active' AND p.position = 'QB'
  AND s.passer_rating > (SELECT avg(passer_rating) FROM s)
ORDER BY s.passer_rating DESC"""
YOUNG_ABOVE_AVERAGE_TACKLERS_SQL = f"""
WITH d AS ({CLEANED_DEFENSE_SQL})
SELECT d.player_id, d.solo_tackles, p.position FROM d JOIN ({CLEANED_PLAYERS_SQL}) p
  ON d.player_id = p.player_id
WHERE d.solo_tackles > (SELECT avg(solo_tackles) FROM d) AND p.age <= 25
ORDER BY d.solo_tackles DESC"""
BELOW_AVERAGE_RUSH_ATTEMPTS_SQL = f"""
WITH r AS ({CLEANED_RUSHING_SQL})
SELECT player_id, rushing_yards FROM r
WHERE rushing_attempts < (SELECT avg(rushing_attempts) FROM r)
ORDER BY rushing_yards DESC"""
ABOVE_AVERAGE_RECEPTIONS_SQL = f"""
WITH c AS ({CLEANED_RECEIVING_SQL})
SELECT player_id, receptions, yards_per_reception, receiving_yards FROM c
WHERE receptions > (SELECT avg(receptions) FROM c)
ORDER BY receiving_yards DESC"""

TOP_RUSHING_SEASONS_BY_POSITION_SQL = f"""
SELECT position, year, rank, player_id, rushing_yards FROM (
  SELECT position, year, player_id, rushing_yards,
         row_number() OVER (PARTITION BY position, year
                            ORDER BY rushing_yards DESC, player_id NULLS FIRST) AS rank
  FROM ({CLEANED_RUSHING_SQL}) WHERE rushing_yards IS NOT NULL)
WHERE rank <= 3 ORDER BY year NULLS FIRST, position NULLS FIRST, rank"""
