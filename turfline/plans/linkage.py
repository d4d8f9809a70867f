"""Links between the player tables: profiles for statistics whose player id has none, whole player
seasons, season statistics checked against games, and estimates of how many players two tables share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.functions.cleaners import split_year_range
from turfline.operators.tables import union_all
from turfline.plans.tables import (CLEANED_DEFENSE_SQL, CLEANED_PASSING_SQL, CLEANED_QB_GAMES_SQL,
                                   CLEANED_RB_GAMES_SQL, CLEANED_RECEIVING_SQL, CLEANED_RUSHING_SQL)
from turfline.schemas import PLAYER_TABLES, STAT_TABLES
from turfline.sources.io import replace_table
from turfline.sources.layers import Layers, as_layers


def match_orphans_to_profiles(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Proposes profiles for player ids of the statistics that have none.

    A row supports a profile of the same name, surrounding spaces apart, whose career covers the
    row's year. Returns each orphan with every supported profile, or with NULL if there is none,
    how many of its rows support it, all its rows, and its number of candidates.

    Rows are counted per id, name and year before the join, and profiles are joined by name and each
    year of their career, so even the commonest name is spread over as many tasks as there are years.
    """
    layers = as_layers(spark, source)
    players = layers.staging("players")
    rows = union_all(*[layers.staging(t).select("player_id", F.trim("name").alias("name"), "year")
                       for t in STAT_TABLES]).where(F.col("player_id").isNotNull()) \
        .groupBy("player_id", "name", "year").agg(F.count(F.lit(1)).alias("n")) \
        .join(players.select("player_id").distinct(), "player_id", "left_anti")
    start, end = split_year_range("years_played", strict=False)
    careers = players.select(F.col("player_id").alias("candidate_id"), F.trim("name").alias("name"),
                             start.alias("start"), end.alias("end")).distinct() \
        .where("start <= end").select("candidate_id", "name", F.explode(F.sequence("start", "end")).alias("year"))
    supported = rows.join(careers, ["name", "year"]).groupBy("player_id", "candidate_id") \
        .agg(F.sum("n").alias("supporting_rows")) \
        .withColumn("candidates", F.count(F.lit(1)).over(Window.partitionBy("player_id")))
    orphans = rows.groupBy("player_id").agg(F.sum("n").alias("orphan_rows"))
    none = F.lit(0).cast("long")
    return orphans.join(supported, "player_id", "left").select(
        "player_id", "candidate_id", F.coalesce("supporting_rows", none).alias("supporting_rows"),
        "orphan_rows", F.coalesce("candidates", none).alias("candidates"))


# The totals of a player season: column, cleaned table and column there.
SEASON_TOTALS = {
    "passing_yards": ("passing_stats", "passing_yards"),
    "td_passes": ("passing_stats", "td_passes"),
    "ints_thrown": ("passing_stats", "ints"),
    "rushing_attempts": ("rushing_stats", "rushing_attempts"),
    "rushing_yards": ("rushing_stats", "rushing_yards"),
    "rushing_tds": ("rushing_stats", "rushing_tds"),
    "receptions": ("receiving_stats", "receptions"),
    "receiving_yards": ("receiving_stats", "receiving_yards"),
    "receiving_tds": ("receiving_stats", "receiving_tds"),
    "total_tackles": ("defense_stats", "total_tackles"),
    "sacks": ("defense_stats", "sacks"),
    "ints_caught": ("defense_stats", "ints"),
}


def player_seasons(spark: SparkSession, source: str | Layers) -> DataFrame:
    """One row per player and year with passing, rushing, receiving and defence totals.

    The teams of a traded player add up. A total is NULL where its table has no value for the season.
    Name and position are the profile's. The four tables are stacked and summed in one aggregation,
    not joined with each other.
    """
    layers = as_layers(spark, source)
    stacked = None
    for table in dict.fromkeys(t for t, _ in SEASON_TOTALS.values()):
        rows = layers.cleaned(table).select("player_id", "year", *[
            F.col(column).alias(total) for total, (t, column) in SEASON_TOTALS.items() if t == table])
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    totals = stacked.groupBy("player_id", "year").agg(*[F.sum(c).alias(c) for c in SEASON_TOTALS])
    profiles = layers.staging("players").select("player_id", "name", "position").distinct()
    return totals.join(profiles, "player_id", "left") \
                 .select("player_id", "year", "name", "position", *SEASON_TOTALS)


def player_season_summary(spark: SparkSession, source: str | Layers, namespace: str = "reporting") -> DataFrame:
    """Saves :func:`player_seasons` as ``player_seasons``, replacing its rows, and returns the table."""
    return replace_table(player_seasons(spark, source), namespace, "player_seasons")


# What season statistics and game logs both record: the season table and the logs with the same column.
MEASURES = {
    "passing_yards": ("passing_stats", ("qb_game_logs",)),
    "td_passes": ("passing_stats", ("qb_game_logs",)),
    "rushing_yards": ("rushing_stats", ("qb_game_logs", "rb_game_logs")),
    "rushing_tds": ("rushing_stats", ("qb_game_logs", "rb_game_logs")),
    "receiving_yards": ("receiving_stats", ("rb_game_logs",)),
    "receiving_tds": ("receiving_stats", ("rb_game_logs",)),
}


def reconcile_season_totals(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Season statistics beside the sums of the regular-season games, per measure, player and year.

    There is a row wherever either side has one. A total is NULL if its side has no value, and so is
    then the difference. All tables are stacked and summed in one aggregation, not joined.
    """
    layers = as_layers(spark, source)
    stacked = None
    for table in dict.fromkeys(t for season, logs in MEASURES.values() for t in (season, *logs)):
        rows = layers.cleaned(table)
        if table.endswith("_game_logs"):
            rows = rows.where(F.col("season") == "Regular Season")
        rows = rows.select("player_id", "year", F.lit(table).alias("source"), *[
            F.col(m).alias(f"{'season' if table == season else 'game'}_{m}")
            for m, (season, logs) in MEASURES.items() if table in (season, *logs)])
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    totals = stacked.groupBy("player_id", "year").agg(
        F.collect_set("source").alias("sources"),
        *[F.sum(f"{side}_{m}").alias(f"{side}_{m}") for m in MEASURES for side in ("season", "game")])
    measures = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"season_{m}").alias("season_total"),
                 F.col(f"game_{m}").alias("game_total"),
                 F.arrays_overlap("sources", F.array(*map(F.lit, (season, *logs)))).alias("recorded"))
        for m, (season, logs) in MEASURES.items()])
    return totals.select("player_id", "year", F.inline(measures)).where("recorded").select(
        "measure", "player_id", "year", "season_total", "game_total",
        (F.col("season_total") - F.col("game_total")).alias("difference"))


SKETCH_SIZE = 16  # log2 of the ids a summary keeps: an error of about 0.4 %


def save_player_sketches(spark: SparkSession, source: str | Layers, namespace: str = "reporting") -> DataFrame:
    """Saves a summary of the distinct player ids of each player table: (table_name, sketch)."""
    layers = as_layers(spark, source)
    ids = union_all(*[layers.staging(t).select(F.lit(t).alias("table_name"), "player_id") for t in PLAYER_TABLES])
    return replace_table(ids.groupBy("table_name").agg(
        F.theta_sketch_agg("player_id", SKETCH_SIZE).alias("sketch")), namespace, "player_sketches")


def shared_players(spark: SparkSession, source: str | Layers, namespace: str = "reporting") -> DataFrame:
    """How many players each two tables share and have together, estimated from saved summaries.

    The summaries are theta sketches of a fixed size. They are made in one pass over each table and
    answer every pair without another one.
    """
    a = save_player_sketches(spark, source, namespace)
    b = a.select(F.col("table_name").alias("table_b"), F.col("sketch").alias("sketch_b"))
    both = F.theta_sketch_estimate(F.theta_intersection("sketch", "sketch_b"))
    either = F.theta_sketch_estimate(F.theta_union("sketch", "sketch_b", SKETCH_SIZE))
    return a.join(b, F.col("table_name") < F.col("table_b")).select(
        F.col("table_name").alias("table_a"), "table_b", F.least(both, either).alias("in_both"),
        either.alias("in_either"))


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the given tables stating each report's result.

MATCH_ORPHANS_TO_PROFILES_SQL = f"""
WITH s AS (
  {" UNION ALL ".join(f"SELECT player_id, name, year FROM {t}" for t in STAT_TABLES)}),
o AS (
  SELECT * FROM s WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)),
p AS (
  SELECT DISTINCT player_id AS candidate_id, trim(name) AS name,
         CAST(split_part(years_played, ' - ', 1) AS BIGINT) AS first_year,
         CAST(split_part(years_played, ' - ', 2) AS BIGINT) AS last_year
  FROM players WHERE years_played IS NOT NULL),
m AS (
  SELECT o.player_id, p.candidate_id, count(*) AS supporting_rows
  FROM o JOIN p ON trim(o.name) = p.name AND o.year BETWEEN p.first_year AND p.last_year
  GROUP BY ALL)
SELECT t.player_id, m.candidate_id, coalesce(m.supporting_rows, 0) AS supporting_rows, t.orphan_rows,
       (SELECT count(*) FROM m n WHERE n.player_id = t.player_id) AS candidates
FROM (SELECT player_id, count(*) AS orphan_rows FROM o GROUP BY player_id) t
LEFT JOIN m ON m.player_id = t.player_id"""

_CLEANED_SQL = {"passing_stats": CLEANED_PASSING_SQL, "rushing_stats": CLEANED_RUSHING_SQL,
                "receiving_stats": CLEANED_RECEIVING_SQL, "defense_stats": CLEANED_DEFENSE_SQL}

PLAYER_SEASON_SUMMARY_SQL = f"""
WITH k AS (
  {" UNION ".join(f"SELECT player_id, year FROM ({sql})" for sql in _CLEANED_SQL.values())})
SELECT k.player_id, k.year, p.name, p.position, {", ".join(
    f"(SELECT CAST(sum({column}) AS {'DOUBLE' if total == 'sacks' else 'BIGINT'}) FROM ({_CLEANED_SQL[table]}) t "
    f"WHERE t.player_id = k.player_id AND t.year = k.year) AS {total}"
    for total, (table, column) in SEASON_TOTALS.items())}
FROM k LEFT JOIN (SELECT DISTINCT player_id, name, position FROM players) p ON p.player_id = k.player_id"""

_CLEANED_LOGS_SQL = {"qb_game_logs": CLEANED_QB_GAMES_SQL, "rb_game_logs": CLEANED_RB_GAMES_SQL}

RECONCILE_SEASON_TOTALS_SQL = " UNION ALL ".join(f"""
SELECT '{measure}' AS measure, player_id, year, s.total AS season_total, g.total AS game_total,
       s.total - g.total AS difference
FROM (SELECT player_id, year, CAST(sum({measure}) AS BIGINT) AS total
      FROM ({_CLEANED_SQL[season]}) GROUP BY ALL) s
FULL JOIN (SELECT player_id, year, CAST(sum({measure}) AS BIGINT) AS total FROM ({" UNION ALL ".join(
    f"SELECT player_id, year, {measure} FROM ({_CLEANED_LOGS_SQL[log]}) WHERE season = 'Regular Season'"
    for log in logs)}) GROUP BY ALL) g USING (player_id, year)"""
    for measure, (season, logs) in MEASURES.items())
