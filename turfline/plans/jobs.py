"""End-to-end jobs that write the layers to the catalog.

Every job replaces the tables it writes (``overwrite``), so it can simply be
run again after a failure or a stop midway and leaves the same tables. Each
layer is read back from the table just written, which cuts the lineage: a
lost executor recomputes from saved Parquet, not from the raw inputs.

Namespaces default to ``staging``, ``modeled``, ``cleaned`` and
``reporting`` in the session catalog; the warehouse location is the
cluster's ``spark.sql.warehouse.dir``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.functions.cleaners import normalize_experience, split_year_range
from turfline.operators.tables import union_all
from turfline.plans import clean, model
from turfline.plans.tables import MODELED_SEASONS_SQL, cleaned_sql, modeled_sql
from turfline.plans.weather import (COLD_RUSHING_YARDS_SQL, DOME_PASSING_YARDS_SQL,
                                    PLAYER_GAME_CONTEXT_SQL)
from turfline.schemas import CLEANED, PLAYER_TABLES, SHORT_NAMES, STAGING, STAT_TABLES
from turfline.session import run_folder
from turfline.sources.io import (create_table_as, create_view, ensure_namespace, load_csv,
                                 qualified, replace_table, rewrite_table, write_snapshot,
                                 write_typed)
from turfline.sources.layers import CLEANED as CLEANED_LAYER
from turfline.sources.layers import MODELED as MODELED_LAYER
from turfline.sources.layers import CatalogLayers, Layers, as_layers


def run_all(tasks: list, workers: int = 4) -> list:
    """Runs independent write steps as concurrent Spark jobs, in task order.

    Small tables leave most of a cluster idle when written one after another;
    submitting them together lets the scheduler fill it. Every step is
    awaited, and the first failure is raised after all have finished, so a
    rerun finds each table either replaced or untouched.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(task) for task in tasks]
        wait(futures)
    return [future.result() for future in futures]


def _save(layers: Layers, layer: str, table: str, namespace: str, name: str) -> None:
    """Saves a layer's table as ``namespace.name`` unless it already is that table."""
    if isinstance(layers, CatalogLayers) and layers.namespaces[layer] == namespace \
            and SHORT_NAMES.get(table, table) == name:
        return
    df = layers.cleaned(table) if layer == CLEANED_LAYER else layers.modeled(table)
    replace_table(df, namespace, name)


def _count(table: DataFrame, **labels: str) -> DataFrame:
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        *[F.lit(v).alias(k) for k, v in labels.items()], "row_count")


def refresh_player_stats(spark: SparkSession, source: str | Layers,
                         modeled_ns: str = "modeled", cleaned_ns: str = "cleaned") -> DataFrame:
    """Staging to modeled to cleaned for profiles, the six statistics tables
    and seasons; returns (layer, table_name, row_count) for the 16 tables.

    Each cleaned table is read from the modeled table just saved, which cuts
    the lineage; the eight table chains are independent and run concurrently.
    """
    layers = as_layers(spark, source)
    for namespace in (modeled_ns, cleaned_ns):
        ensure_namespace(spark, namespace)

    def refresh(table: str) -> tuple[DataFrame, DataFrame]:
        name = SHORT_NAMES[table]
        modeled = replace_table(model.MODELERS[table](layers.staging(table)), modeled_ns, name)
        return modeled, replace_table(clean.CLEANERS[table](modeled), cleaned_ns, name)

    def refresh_seasons() -> tuple[DataFrame, DataFrame]:
        seasons = replace_table(model.model_seasons(*[layers.staging(t) for t in STAT_TABLES]),
                                modeled_ns, "seasons")
        return seasons, write_typed(clean.clean_seasons(seasons), cleaned_ns, "seasons",
                                    CLEANED["seasons"])

    tasks = [lambda t=t: refresh(t) for t in PLAYER_TABLES] + [refresh_seasons]
    names = [SHORT_NAMES[t] for t in PLAYER_TABLES] + ["seasons"]
    counts = []
    for name, (modeled, cleaned) in zip(names, run_all(tasks, workers=len(tasks))):
        counts += [_count(modeled, layer="modeled", table_name=name),
                   _count(cleaned, layer="cleaned", table_name=name)]
    return union_all(*counts)


def load_staging_files(spark: SparkSession, files: Mapping[str, str],
                       namespace: str = "staging") -> DataFrame:
    """Loads raw CSV files (display headers such as ``'Player Id'``) into
    staging tables with snake-case names and the staging types.

    Returns (table_name, row_count, column_count) per file. A header or row
    that does not fit the table's schema fails the job. Files load concurrently.
    """
    ensure_namespace(spark, namespace)

    def load(table: str, path: str) -> DataFrame:
        return replace_table(load_csv(spark, path, STAGING[table]), namespace, table)

    tables = list(files.items())
    saved = run_all([lambda t=t, p=p: load(t, p) for t, p in tables])
    return union_all(*[
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count",
            F.lit(len(STAGING[t].fields)).cast("bigint").alias("column_count"))
        for (t, _), df in zip(tables, saved)])


def refresh_weather_tables(spark: SparkSession, files: Mapping[str, str],
                           staging_ns: str = "staging", modeled_ns: str = "modeled",
                           cleaned_ns: str = "cleaned") -> DataFrame:
    """Loads the game-scores, teams and stadiums CSV files (headers equal to the
    column names) into staging, replaces the modeled copies (game dates typed)
    and the cleaned stadiums; returns (layer, table_name, row_count)."""
    for namespace in (staging_ns, modeled_ns, cleaned_ns):
        ensure_namespace(spark, namespace)

    def refresh(table: str) -> list[DataFrame]:
        staged = replace_table(load_csv(spark, files[table], STAGING[table], normalize=False),
                               staging_ns, table)
        modeled = model.model_game_scores(staged) if table == "game_scores" else staged
        out = [staged, replace_table(modeled, modeled_ns, table)]
        if table == "stadiums":
            out.append(replace_table(clean.clean_stadiums(out[1]), cleaned_ns, table))
        return out

    tables = ("game_scores", "teams", "stadiums")
    counts = []
    for table, written in zip(tables, run_all([lambda t=t: refresh(t) for t in tables])):
        for layer, df in zip(("staging", "modeled", "cleaned"), written):
            counts.append(_count(df, layer=layer, table_name=table))
    return union_all(*counts)


# Stored views of the reporting namespace. They are written in SQL because a
# catalog view must stand on saved tables. The averaging views count the
# qualifying games per day first and weight each game row by that count,
# which equals averaging over every (game row, game) pair.
PLAYER_GAME_CONTEXT_VIEW = """
SELECT q.player_id, g.stadium, g.team_home, g.team_away, g.score_home, g.score_away,
       g.schedule_season
FROM {logs} q JOIN {games} g
  ON q.game_date = g.schedule_date AND q.year = g.schedule_season
"""

COLD_RUSHING_YARDS_VIEW = """
SELECT q.player_id,
       SIGN(q.total) * ((2 * ABS(q.total) + 100 * q.weight) DIV (200 * q.weight)) / 100
         AS avg_rushing_yards
FROM (
SELECT q.player_id,
       SUM(CAST(CAST(q.rushing_yards AS DECIMAL(18,4)) * 10000 AS DECIMAL(19,0))
           * CAST(d.pairs AS DECIMAL(18,0))) AS total,
       SUM(CASE WHEN q.rushing_yards IS NOT NULL THEN CAST(d.pairs AS DECIMAL(18,0)) END) AS weight
FROM {logs} q JOIN (
  SELECT schedule_date, schedule_season, COUNT(*) AS pairs FROM {games}
  WHERE weather_temperature < 20 GROUP BY schedule_date, schedule_season) d
  ON q.game_date = d.schedule_date AND q.year = d.schedule_season
GROUP BY q.player_id) q
"""

DOME_PASSING_YARDS_VIEW = """
SELECT q.player_id,
       CAST(SUM(q.passing_yards * d.pairs) AS DOUBLE)
         / SUM(CASE WHEN q.passing_yards IS NOT NULL THEN d.pairs END) AS avg_passing_yards
FROM {logs} q JOIN (
  SELECT schedule_date, COUNT(*) AS pairs FROM {games}
  WHERE weather_detail = 'DOME' GROUP BY schedule_date) d
  ON q.game_date = d.schedule_date
GROUP BY q.player_id
"""

REPORTING_VIEWS = {
    "v_players_who_played_all_games": PLAYER_GAME_CONTEXT_VIEW,
    "v_average_rushing_yards_in_cold_weather": COLD_RUSHING_YARDS_VIEW,
    "v_average_passing_yards_in_dome": DOME_PASSING_YARDS_VIEW,
}


def publish_reporting_views(spark: SparkSession, source: str | Layers,
                            modeled_ns: str = "modeled", cleaned_ns: str = "cleaned",
                            reporting_ns: str = "reporting") -> DataFrame:
    """Saves cleaned quarterback games and modeled game scores, then publishes
    three stored views over them; returns (view_name, row_count)."""
    layers = as_layers(spark, source)
    _save(layers, CLEANED_LAYER, "qb_game_logs", cleaned_ns, "qb_games")
    _save(layers, MODELED_LAYER, "game_scores", modeled_ns, "game_scores")
    names = {"logs": qualified(cleaned_ns, "qb_games"),
             "games": qualified(modeled_ns, "game_scores")}
    counts = []
    for view, sql in REPORTING_VIEWS.items():
        published = create_view(spark, reporting_ns, view, sql.format(**names))
        counts.append(published.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(view).alias("view_name"), "row_count"))
    return union_all(*counts)


def snapshot_stage_rows(spark: SparkSession, source: str | Layers,
                        dump_root: str | None = None, cleaned_ns: str = "cleaned",
                        started: dt.datetime | None = None) -> DataFrame:
    """Cleans the profiles and dumps each stage's rows as JSON lines.

    Dumps go to ``<dump_root>/<YYYY_MM_DD_HH_MM_SS>/{read,normalized,cleaned}``
    (``dump_root`` defaults to a new folder below the checkpoint root). Returns
    (stage, row_count) counted from the dumps; the cleaned table is written
    as by :func:`refresh_player_stats`.
    """
    layers = as_layers(spark, source)
    started = started or dt.datetime.now(dt.timezone.utc)
    root = dump_root or run_folder(spark, "stage_dumps")
    folder = f"{root.rstrip('/')}/{started.strftime('%Y_%m_%d_%H_%M_%S')}"
    read = layers.modeled("players")
    start, end = split_year_range("years_played")
    normalized = read.withColumn("experience", normalize_experience("experience")) \
                     .withColumn("year_started", start).withColumn("year_ended", end) \
                     .withColumn("years_played", F.lit(""))
    cleaned = clean.clean_players(read)
    stages = {"read": read, "normalized": normalized, "cleaned": cleaned}
    for stage, df in stages.items():
        write_snapshot(df, folder, stage)
    replace_table(cleaned, cleaned_ns, "players")
    return union_all(*[
        spark.read.text(f"{folder}/{stage}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(stage).alias("stage"), "row_count") for stage in stages])


def preview_rows(spark: SparkSession, source: str | Layers, n: int = 100,
                 namespace: str = "cleaned", table: str = "players_trial") -> DataFrame:
    """Trial run of profile cleaning on the first ``n`` rows by player id.

    The rows are ordered by ``player_id`` (binary order, that is by code
    point) and written to a separate trial table, never to the full one.
    """
    players = as_layers(spark, source).staging("players")
    first = players.orderBy(F.col("player_id").asc_nulls_last()).limit(n)
    return replace_table(clean.clean_players(first), namespace, table)


def clean_table_in_place(spark: SparkSession, namespace: str = "modeled",
                         table: str = "rb_games") -> DataFrame:
    """Replaces the modeled running-back games with their cleaned form,
    ``game_date`` kept as ``'YYYY-MM-DD'`` text.

    A table that is already typed is refused and left unchanged.
    """
    _refuse_typed(spark, namespace, table)
    return rewrite_table(spark, namespace, table, clean.clean_rb_games_text_dates)


def clean_rb_games_in_place(spark: SparkSession, source: str | Layers,
                            namespace: str | None = None, table: str = "rb_games") -> DataFrame:
    """Models the running-back games into the catalog, then cleans that table in place.

    Without a namespace a new one is made. A table that is there and already typed is refused and
    left unchanged.
    """
    namespace = namespace or f"modeled_{uuid.uuid4().hex[:12]}"
    layers = as_layers(spark, source)
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        _refuse_typed(spark, namespace, table)
    replace_table(model.model_rb_games(layers.staging("rb_game_logs")), namespace, table)
    return clean_table_in_place(spark, namespace, table)


def _refuse_typed(spark: SparkSession, namespace: str, table: str) -> None:
    if dict(spark.table(qualified(namespace, table)).dtypes).get("rushing_attempts") != "string":
        raise ValueError(f"{namespace}.{table} is already cleaned; refusing to clean it again")


def create_modeled_tables(spark: SparkSession, source: str | Layers,
                          namespace: str = "modeled") -> DataFrame:
    """First creation of the modeled layer: each table is created new, and the
    job fails, leaving existing tables untouched, if one already exists.
    Returns (table_name, row_count)."""
    layers = as_layers(spark, source)
    counts = []
    plans = {SHORT_NAMES[t]: model.MODELERS[t](layers.staging(t)) for t in PLAYER_TABLES}
    plans["seasons"] = model.model_seasons(*[layers.staging(t) for t in STAT_TABLES])
    for name, plan in plans.items():
        counts.append(_count(create_table_as(plan, namespace, name), table_name=name))
    return union_all(*counts)


def model_weather_tables(spark: SparkSession, source: str | Layers,
                         namespace: str = "modeled") -> DataFrame:
    """Replaces the modeled game scores (dates typed), teams and stadiums with
    copies of staging; returns the modeled game scores."""
    layers = as_layers(spark, source)
    for table in ("teams", "stadiums", "game_scores"):
        _save(layers, MODELED_LAYER, table, namespace, table)
    return spark.table(qualified(namespace, "game_scores"))


# --- SQL statements ----------------------------------------------------------------
#
# DuckDB SQL over the given tables that states what each job reports.

def _counts_sql(rows: list[tuple[str, ...]], count_sql: list[str], names: list[str]) -> str:
    parts = []
    for labels, count in zip(rows, count_sql):
        cols = ", ".join(f"'{v}' AS {n}" for v, n in zip(labels, names))
        parts.append(f"SELECT {cols}, ({count}) AS row_count")
    return " UNION ALL ".join(parts)


REFRESH_PLAYER_STATS_SQL = _counts_sql(
    [(layer, SHORT_NAMES[t]) for t in PLAYER_TABLES for layer in ("modeled", "cleaned")]
    + [("modeled", "seasons"), ("cleaned", "seasons")],
    [f"SELECT count(*) FROM ({modeled_sql(t)})" for t in PLAYER_TABLES for _ in (0, 1)]
    + [f"SELECT count(*) FROM ({MODELED_SEASONS_SQL})",
       f"SELECT count(*) FROM (SELECT DISTINCT player_id FROM ({MODELED_SEASONS_SQL}))"],
    ["layer", "table_name"])

LOAD_STAGING_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"CAST({len(STAGING[t].fields)} AS BIGINT) AS column_count FROM {t}" for t in PLAYER_TABLES)

REFRESH_WEATHER_TABLES_SQL = _counts_sql(
    [("staging", t) for t in ("game_scores", "teams", "stadiums")]
    + [("modeled", t) for t in ("game_scores", "teams", "stadiums")] + [("cleaned", "stadiums")],
    [f"SELECT count(*) FROM {t}" for t in ("game_scores", "teams", "stadiums")] * 2
    + ["SELECT count(*) FROM stadiums"],
    ["layer", "table_name"])

PUBLISH_REPORTING_VIEWS_SQL = _counts_sql(
    [("v_players_who_played_all_games",), ("v_average_rushing_yards_in_cold_weather",),
     ("v_average_passing_yards_in_dome",)],
    [f"SELECT count(*) FROM ({PLAYER_GAME_CONTEXT_SQL})",
     f"SELECT count(*) FROM ({COLD_RUSHING_YARDS_SQL})",
     f"SELECT count(*) FROM ({DOME_PASSING_YARDS_SQL})"],
    ["view_name"])

SNAPSHOT_STAGE_ROWS_SQL = _counts_sql(
    [("read",), ("normalized",), ("cleaned",)], ["SELECT count(*) FROM players"] * 3, ["stage"])

PREVIEW_ROWS_SQL = cleaned_sql(
    "players", source="SELECT * FROM players ORDER BY player_id LIMIT 100")
