"""Stored tables that are brought up to date from deliveries, season by season.

Game logs are stored cleaned with a folder per season, so a delivery of one season replaces that
season and leaves the files of all others alone. Rows that cannot be used are set aside with a
reason instead of stopping the job. The history of players' teams is updated from each season's
statistics, in whatever order they arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.functions.cleaners import compose_date
from turfline.operators.tables import union_all
from turfline.plans import clean
from turfline.plans.saving import new_namespace
from turfline.schemas import (CLEANED, GAME_LOG_TABLES, KEYS, MODELED_COLUMNS, SEASON_TABLES,
                              SHORT_NAMES)
from turfline.sources.io import (qualified, read_partitioned, replace_partition, replace_table, saved,
                                 store_partitioned)
from turfline.sources.layers import Layers, as_layers

BY_SEASON = "cleaned_by_season"


# --- one season at a time ------------------------------------------------------------

def store_game_logs(spark: SparkSession, source: str | Layers, namespace: str = BY_SEASON) -> None:
    """Stores the cleaned game logs of both kinds with a folder per season."""
    layers = as_layers(spark, source)
    for table in GAME_LOG_TABLES:
        store_partitioned(layers.cleaned(table), namespace, SHORT_NAMES[table], "year")


def stored_game_logs(spark: SparkSession, table: str, namespace: str = BY_SEASON) -> DataFrame:
    """The stored rows of ``qb_game_logs`` or ``rb_game_logs``."""
    return read_partitioned(spark, namespace, SHORT_NAMES[table], CLEANED[table].fieldNames())


def refresh_season(spark: SparkSession, delivery: str | Layers, year: int,
                   namespace: str = BY_SEASON) -> DataFrame:
    """Replaces season ``year`` of the stored game logs by the cleaned rows of ``delivery``.

    The delivery holds all raw rows of that season and no others; it is modeled and cleaned like a
    whole table. Nothing is stored before it has been written completely, and running the same
    delivery again leaves the same tables. Returns, for each table and stored season, the rows before and after,
    the rushing yards now stored, and whether it was replaced.
    """
    layers = as_layers(spark, delivery)
    reports = []
    for table in GAME_LOG_TABLES:
        before = stored_game_logs(spark, table, namespace).where(F.col("year") == year).count()
        replace_partition(layers.cleaned(table), namespace, SHORT_NAMES[table], year)
        replaced = F.col("year") == year
        reports.append(
            stored_game_logs(spark, table, namespace).groupBy("year")
            .agg(F.count(F.lit(1)).alias("rows_after"), F.sum("rushing_yards").alias("rushing_yards"))
            .select(F.lit(table).alias("table_name"), "year",
                    F.when(replaced, F.lit(before)).otherwise(F.col("rows_after")).cast("long").alias("rows_before"),
                    "rows_after", "rushing_yards", replaced.alias("replaced")))
    return union_all(*reports)


# --- rows that cannot be used ----------------------------------------------------------

QUARANTINE_COLUMNS = ["player_id", "year", "season", "week", "game_date", "opponent"]
COPIES = 10_000  # repeats written by one step of a task


def _malformed(table: str) -> Column:
    """Whether the strict cleaner would fail on one of the row's values."""
    rules = clean.number_rules(table, CLEANED[table], strict=False)
    unparsed = [F.col(c).isNotNull() & rule.isNull() for c, rule in rules.items()]
    date = compose_date("year", "game_date", strict=False)
    unparsed.append(F.col("game_date").isNotNull() & F.col("year").isNotNull() & date.isNull())
    return reduce(lambda a, b: a | b, unparsed)


def judged_game_logs(logs: DataFrame, players: DataFrame, table: str) -> DataFrame:
    """The modeled columns of every row of ``logs`` with the ``reason`` against using it, or NULL.

    The first that applies: ``missing_key`` (a key column is NULL), ``malformed`` (cleaning would
    fail on a value), ``no_profile`` (no such player), ``conflicting_key`` (a different row has the
    same key), ``repeat`` (all but one of equal rows). Equal rows are counted before anything is
    joined and written out again at the end, so a row repeated very often is no burden.

    The counted rows are saved, and what is wrong with a key is found from the key columns alone. Whole
    rows are thus shuffled to count them, and once more only if too many keys are faulty to broadcast.
    """
    keys, columns = list(KEYS[table]), MODELED_COLUMNS[table]
    rows = saved(logs.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")), "counted_game_logs")
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    known = players.select("player_id").distinct().withColumn("_known", F.lit(True))
    faulty = rows.where(~missing).groupBy(*keys).agg((F.count(F.lit(1)) > 1).alias("_shared")) \
                 .join(known, "player_id", "left").where(F.col("_shared") | F.col("_known").isNull())
    reason = F.when(missing, "missing_key").when(_malformed(table), "malformed") \
              .when(F.col("_shared").isNotNull() & F.col("_known").isNull(), "no_profile") \
              .when(F.col("_shared"), "conflicting_key")
    # Of the copies of a row without a reason, the first is used and the others are repeats.
    parts = F.transform(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPIES)),
                        lambda i: F.least(F.lit(COPIES), F.col("_copies") - i * COPIES).cast("int"))
    again = F.when((F.col("_part") > 0) | (F.col("_copy") > 0), "repeat")
    return rows.join(faulty, keys, "left").select(*columns, reason.alias("reason"), "_copies") \
               .select("*", F.posexplode(parts).alias("_part", "_size")) \
               .select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("_size"))).alias("_copy", "_")) \
               .select(*columns, F.coalesce("reason", again).alias("reason"))


def quarantine_game_logs(spark: SparkSession, source: str | Layers, cleaned_ns: str = "cleaned_accepted",
                         quarantine_ns: str = "quarantine") -> DataFrame:
    """Splits the raw game logs into cleaned rows and quarantined rows with a reason.

    Writes the accepted rows, cleaned, to ``cleaned_ns`` and the others, unchanged, to
    ``quarantine_ns``; together they are the input. Accepted rows hold each key once. Returns the
    table name, reason and identifying columns of all quarantined rows.
    """
    layers = as_layers(spark, source)
    reports = []
    for table in GAME_LOG_TABLES:
        judged = saved(judged_game_logs(layers.staging(table), layers.staging("players"), table), "judged_game_logs")
        accepted = judged.where(F.col("reason").isNull()).drop("reason")
        replace_table(clean.CLEANERS[table](accepted), cleaned_ns, SHORT_NAMES[table])
        refused = replace_table(judged.where(F.col("reason").isNotNull()), quarantine_ns, SHORT_NAMES[table])
        reports.append(refused.select(F.lit(table).alias("table_name"), "reason", *QUARANTINE_COLUMNS))
    return union_all(*reports)


# --- teams of players over the years -----------------------------------------------------

HISTORY, TEAM_YEARS = "player_team_history", "player_team_years"


def team_years(rows: DataFrame) -> DataFrame:
    """(player_id, year, teams): the player's teams of each year, sorted and joined by commas."""
    rows = rows.where(F.col("player_id").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("player_id", "year").agg(
        F.array_join(F.array_sort(F.collect_set("team")), ",").alias("teams"))


def spells(years: DataFrame) -> DataFrame:
    """(player_id, teams, valid_from, valid_to): runs of years with the same teams.

    A spell lasts until the year before the next one begins, the last one has no end.
    """
    career = Window.partitionBy("player_id").orderBy("year")
    begins = years.withColumn("_before", F.lag("teams").over(career)) \
                  .where(~F.col("teams").eqNullSafe(F.col("_before")))
    return begins.select("player_id", "teams", F.col("year").alias("valid_from"),
                         (F.lead("year").over(career) - 1).alias("valid_to"))


def deliver_team_years(spark: SparkSession, delivery: DataFrame, namespace: str = "history") -> DataFrame:
    """Brings the stored team history up to date from the statistics rows of one or more years.

    ``delivery`` (player_id, year, team) holds all rows of each of its years. A year that was
    delivered before is replaced, and one that comes late takes its place between the others, so
    order and repeats make no difference. Returns the history.
    """
    target = f"{namespace}.{TEAM_YEARS}"
    new = team_years(delivery)
    if not spark.catalog.tableExists(target):
        store_partitioned(new, namespace, TEAM_YEARS, "year")
    else:
        new = saved(new, "team_years")
        for year, in new.select("year").distinct().orderBy("year").collect():
            replace_partition(new.where(F.col("year") == year), namespace, TEAM_YEARS, year)
    stored = spark.table(qualified(namespace, TEAM_YEARS)).select("player_id", "year", "teams")
    return replace_table(spells(stored), namespace, HISTORY)


def player_team_history(spark: SparkSession, source: str | Layers, namespace: str | None = None) -> DataFrame:
    """The team history from the four season tables: all earlier years at once, then the latest
    year as a delivery of its own. Without a namespace a new one is made."""
    layers = as_layers(spark, source)
    rows = union_all(*[layers.staging(t).select("player_id", "year", "team") for t in SEASON_TABLES])
    latest = rows.agg(F.max("year")).first()[0]
    namespace = namespace or new_namespace("history")
    history = deliver_team_years(spark, rows.where(F.col("year") < latest), namespace)
    return history if latest is None else deliver_team_years(spark, rows.where(F.col("year") == latest), namespace)


# --- SQL statements ----------------------------------------------------------------------
#
# DuckDB SQL over the given tables stating each job's result. Their numbers and dates are well
# formed, so no row is malformed.

def _quarantined_sql(table: str) -> str:
    keys, columns = KEYS[table], ", ".join(MODELED_COLUMNS[table])
    missing = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS table_name, coalesce(reason, 'repeat') AS reason, {", ".join(QUARANTINE_COLUMNS)}
FROM (
  SELECT *, unnest(range(copies)) AS copy,
         CASE WHEN {missing} THEN 'missing_key'
              WHEN player_id NOT IN (SELECT player_id FROM players) THEN 'no_profile'
              WHEN count(*) OVER (PARTITION BY {", ".join(keys)}) > 1 THEN 'conflicting_key' END AS reason
  FROM (SELECT {columns}, count(*) AS copies FROM {table} GROUP BY ALL))
WHERE reason IS NOT NULL OR copy > 0"""


QUARANTINE_GAME_LOGS_SQL = " UNION ALL ".join(map(_quarantined_sql, GAME_LOG_TABLES))

PLAYER_TEAM_HISTORY_SQL = """
WITH s AS (
  SELECT player_id, year, team FROM defense_stats UNION SELECT player_id, year, team FROM passing_stats
  UNION SELECT player_id, year, team FROM receiving_stats UNION SELECT player_id, year, team FROM rushing_stats),
y AS (
  SELECT player_id, year, string_agg(team, ',' ORDER BY team) AS teams
  FROM s WHERE player_id IS NOT NULL AND year IS NOT NULL GROUP BY player_id, year),
b AS (
  SELECT *, lag(teams) OVER (PARTITION BY player_id ORDER BY year) AS before FROM y)
SELECT player_id, teams, year AS valid_from,
       lead(year) OVER (PARTITION BY player_id ORDER BY year) - 1 AS valid_to
FROM b WHERE before IS DISTINCT FROM teams"""
