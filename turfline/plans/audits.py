"""Key and row-count audits of the loaded tables.

The tables promise keys only in prose, so these reports measure how far the
data keeps them: row counts, key uniqueness, references from statistics to
profiles, and the keys that hold conflicting modeled rows.

Scale notes. Every audit aggregates per key within each task first, so a player
id holding a large share of a table contributes one partial row per task, and
the profile table is read once for all six child tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.operators.tables import union_all
from turfline.plans.tables import modeled_sql
from turfline.schemas import KEYS, PLAYER_TABLES, SEASON_TABLES, STAT_TABLES
from turfline.sources.layers import Layers, as_layers

ROW_COUNT_TABLES = PLAYER_TABLES + ("game_scores", "stadiums", "teams")


def audit_row_counts(spark: SparkSession, source: str | Layers,
                     tables: tuple[str, ...] = ROW_COUNT_TABLES) -> DataFrame:
    """Row count of each table, repeats and NULL rows included."""
    layers = as_layers(spark, source)
    return union_all(*[
        layers.staging(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables])


def audit_primary_key(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Rows, non-NULL player ids and distinct intended keys of each table.

    ``distinct_key_count`` counts key tuples whose columns are all non-NULL;
    ``key_holds`` is true when it equals the row count.
    """
    layers = as_layers(spark, source)
    parts = []
    for t in PLAYER_TABLES:
        counts = layers.staging(t).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("player_id").alias("id_count"),
            F.count_distinct(*[F.col(k) for k in KEYS[t]]).alias("distinct_key_count"))
        parts.append(counts.select(
            F.lit(t).alias("table_name"), "row_count", "id_count", "distinct_key_count",
            (F.col("distinct_key_count") == F.col("row_count")).alias("key_holds")))
    return union_all(*parts)


def approx_distinct_keys(spark: SparkSession, source: str | Layers,
                         lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL player ids per table, from HyperLogLog sketches.

    Each task builds a fixed-size sketch (2^14 buckets by default, a relative
    standard error near 0.8%, so a 5% error is some six standard errors away)
    and the sketches are merged, with no shuffle of the ids themselves.
    """
    layers = as_layers(spark, source)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_config_k))
    return union_all(*[
        layers.staging(t).agg(estimate.alias("approx_distinct_players"))
              .select(F.lit(t).alias("table_name"), "approx_distinct_players")
        for t in PLAYER_TABLES])


def _id_uses(layers: Layers) -> DataFrame:
    """One row per non-NULL player id: its ``profiles`` and its rows in each child table.

    All tables are counted in one aggregation, so the ids are neither sorted nor joined, and each
    crosses the network once per task that read it.
    """
    tables = ("players",) + STAT_TABLES
    uses = union_all(*[layers.staging(t).select("player_id", F.lit(t).alias("_table")) for t in tables])
    return uses.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        *[F.expr(f"count(1) FILTER (WHERE _table = '{t}')").alias("profiles" if t == "players" else t)
          for t in tables])


def audit_foreign_keys(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Matched and orphan references from each statistics table to the profiles.

    ``joined_count`` is the row count of the child-profile inner join, computed
    as the sum over ids of (child rows x profile rows) without building it.
    The sums are global, so a child table has its row even when it is empty.
    """
    counts = {"id_count": lambda rows: rows,
              "joined_count": lambda rows: rows * F.col("profiles"),
              "orphan_count": lambda rows: F.when(F.col("profiles") == 0, rows)}
    sums = _id_uses(as_layers(spark, source)).agg(*[
        F.struct(F.lit(t).alias("table_name"), *[
            F.coalesce(F.sum(count(F.col(t))), F.lit(0)).cast("bigint").alias(name)
            for name, count in counts.items()]).alias(t) for t in STAT_TABLES])
    return sums.select(F.inline(F.array(*STAT_TABLES)))


def orphan_stat_rows(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Player ids used by statistics rows that have no profile, with their row counts."""
    orphans = _id_uses(as_layers(spark, source)).where(F.col("profiles") == 0)
    tables = F.array(*[F.struct(F.lit(t).alias("table_name"), F.col(t).alias("rows")) for t in STAT_TABLES])
    return orphans.select("player_id", F.inline(tables)).where(F.col("rows") > 0) \
                  .select("table_name", "player_id", "rows")


def key_conflicts(spark: SparkSession, source: str | Layers) -> DataFrame:
    """Season keys held by two or more distinct modeled rows."""
    layers = as_layers(spark, source)
    return union_all(*[
        layers.modeled(t).groupBy("player_id", "year").agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("rows") >= 2)
              .select(F.lit(t).alias("table_name"), "player_id", "year", "rows")
        for t in SEASON_TABLES])


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the given tables that states each audit's result.

AUDIT_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in ROW_COUNT_TABLES)

AUDIT_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS row_count, count(player_id) AS id_count,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(KEYS[t])} FROM {t}
                              WHERE {' AND '.join(f'{k} IS NOT NULL' for k in KEYS[t])}))
         AS distinct_key_count,
       (SELECT count(*) FROM (SELECT DISTINCT {', '.join(KEYS[t])} FROM {t}
                              WHERE {' AND '.join(f'{k} IS NOT NULL' for k in KEYS[t])}))
         = count(*) AS key_holds
FROM {t}""" for t in PLAYER_TABLES)

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name,
       (SELECT count(player_id) FROM {t}) AS id_count,
       (SELECT count(*) FROM {t} c JOIN players p ON c.player_id = p.player_id) AS joined_count,
       (SELECT count(*) FROM {t} c WHERE c.player_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM players p WHERE p.player_id = c.player_id)) AS orphan_count"""
    for t in STAT_TABLES)

ORPHAN_STAT_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, player_id, count(*) AS rows FROM {t} c
WHERE player_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = c.player_id)
GROUP BY player_id""" for t in STAT_TABLES)

KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, player_id, year, count(*) AS rows
FROM ({modeled_sql(t)}) GROUP BY player_id, year HAVING count(*) >= 2""" for t in SEASON_TABLES)
