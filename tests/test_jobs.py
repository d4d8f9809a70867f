"""Writing jobs: creation that refuses to overwrite, rerunnable refreshes,
in-place cleaning that refuses a second run, views that follow their tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from turfline.plans import jobs
from turfline.sources.io import create_table_as, qualified, replace_table


def _ns(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_create_modeled_tables_fails_when_a_table_exists(spark, data_dir):
    ns = _ns("modeled")
    root = f"{data_dir}/sf0.001"
    first = {r.table_name: r.row_count for r in jobs.create_modeled_tables(spark, root, ns).collect()}
    assert first["players"] == spark.read.parquet(f"{root}/players.parquet").count()
    with pytest.raises(Exception):
        jobs.create_modeled_tables(spark, root, ns)
    assert spark.table(qualified(ns, "players")).count() == first["players"]


def test_create_table_as_leaves_existing_table_untouched(spark):
    ns = _ns("modeled")
    create_table_as(spark.range(3), ns, "t")
    with pytest.raises(Exception):
        create_table_as(spark.range(5), ns, "t")
    assert spark.table(qualified(ns, "t")).count() == 3


def test_refresh_player_stats_is_repeatable(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    mod, cln = _ns("modeled"), _ns("cleaned")
    first = sorted(jobs.refresh_player_stats(spark, root, mod, cln).collect())
    # A stop midway: one cleaned table is gone before the rerun.
    spark.sql(f"DROP TABLE {qualified(cln, 'rushing')}")
    second = sorted(jobs.refresh_player_stats(spark, root, mod, cln).collect())
    assert first == second and len(first) == 16
    counts = {(r.layer, r.table_name): r.row_count for r in first}
    assert counts[("cleaned", "rushing")] == counts[("modeled", "rushing")]
    assert counts[("cleaned", "seasons")] == \
        spark.table(qualified(mod, "seasons")).select("player_id").distinct().count()


def test_in_place_cleaning_refuses_a_typed_table(spark, data_dir):
    ns = _ns("modeled")
    out = jobs.clean_rb_games_in_place(spark, f"{data_dir}/sf0.001", ns)
    assert dict(out.dtypes)["game_date"] == "string"
    assert dict(out.dtypes)["rushing_attempts"] == "bigint"
    before = out.count()
    with pytest.raises(ValueError):
        jobs.clean_table_in_place(spark, ns, "rb_games")
    with pytest.raises(ValueError):
        jobs.clean_rb_games_in_place(spark, f"{data_dir}/sf0.001", ns)
    assert spark.table(qualified(ns, "rb_games")).count() == before
    sample = spark.table(qualified(ns, "rb_games")).where(F.col("game_date").isNotNull()).first()
    assert sample.game_date.startswith(f"{sample.year}-")


def test_views_follow_their_tables(spark, data_dir):
    mod, cln, rep = _ns("modeled"), _ns("cleaned"), _ns("reporting")
    counts = {r.view_name: r.row_count for r in jobs.publish_reporting_views(
        spark, f"{data_dir}/sf0.001", mod, cln, rep).collect()}
    assert counts["v_players_who_played_all_games"] > 0
    # Emptying the games table empties the views: they are evaluated on read.
    games = spark.table(qualified(mod, "game_scores"))
    replace_table(spark.createDataFrame([], games.schema), mod, "game_scores")
    assert spark.table(qualified(rep, "v_players_who_played_all_games")).count() == 0


def test_preview_writes_a_separate_trial_table(spark, data_dir):
    ns = _ns("cleaned")
    out = jobs.preview_rows(spark, f"{data_dir}/sf0.001", namespace=ns)
    assert out.count() == 100
    ids = [r.player_id for r in out.select("player_id").collect()]
    first = sorted(r.player_id for r in spark.read.parquet(
        f"{data_dir}/sf0.001/players.parquet").select("player_id").collect())[:100]
    assert sorted(ids) == first
    assert spark.catalog.tableExists(f"{ns}.players_trial")
    assert not spark.catalog.tableExists(f"{ns}.players")


def test_snapshot_dumps_three_stages(spark, data_dir, scratch):
    root = f"{scratch}/dumps_{uuid.uuid4().hex[:8]}"
    ns = _ns("cleaned")
    out = {r.stage: r.row_count for r in jobs.snapshot_stage_rows(
        spark, f"{data_dir}/sf0.001", root, ns).collect()}
    n = spark.read.parquet(f"{data_dir}/sf0.001/players.parquet").count()
    assert out == {"read": n, "normalized": n, "cleaned": n}
    import os
    (run,) = os.listdir(root)
    assert len(run) == len("YYYY_MM_DD_HH_MM_SS")
    assert sorted(os.listdir(f"{root}/{run}")) == ["cleaned", "normalized", "read"]
    assert spark.table(qualified(ns, "players")).count() == n


def test_approx_distinct_keys_within_five_percent(spark, data_dir):
    from turfline.plans import audits
    root = f"{data_dir}/sf0.01"
    for row in audits.approx_distinct_keys(spark, root).collect():
        exact = spark.read.parquet(f"{root}/{row.table_name}.parquet") \
                     .select("player_id").dropna().distinct().count()
        assert abs(row.approx_distinct_players - exact) <= 0.05 * exact


def test_reports_from_saved_tables_equal_reports_from_folder(spark, data_dir):
    from tests.compare import normalized
    from turfline.plans import reports, weather
    from turfline.sources.layers import CatalogLayers
    root = f"{data_dir}/sf0.001"
    mod, cln = _ns("modeled"), _ns("cleaned")
    jobs.refresh_player_stats(spark, root, mod, cln).collect()
    jobs.model_weather_tables(spark, root, mod)
    jobs.publish_reporting_views(spark, root, mod, cln, _ns("reporting")).collect()
    saved = CatalogLayers(spark, {"modeled": mod, "cleaned": cln})
    for query in (reports.career_rushing_leaders, reports.reception_yards_by_position,
                  reports.above_average_passers, reports.full_season_count,
                  weather.cold_rushing_yards):
        assert normalized(query(spark, saved).collect()) == \
            normalized(query(spark, root).collect()), query.__name__


def test_replace_table_when_the_catalog_forgot_the_table(spark):
    ns = _ns("modeled")
    replace_table(spark.range(3), ns, "t")
    # The catalog entry goes, the folder stays: as after a session whose
    # catalog was not kept.
    spark.sql(f"DROP TABLE {qualified(ns, 't')}")
    assert replace_table(spark.range(5), ns, "t").count() == 5


def test_views_return_the_rows_of_their_reports(spark, data_dir):
    from tests.compare import normalized
    from turfline.plans import weather
    root = f"{data_dir}/sf0.001"
    mod, cln, rep = _ns("modeled"), _ns("cleaned"), _ns("reporting")
    jobs.publish_reporting_views(spark, root, mod, cln, rep).collect()
    for view, query in (("v_players_who_played_all_games", weather.player_game_context),
                        ("v_average_rushing_yards_in_cold_weather", weather.cold_rushing_yards),
                        ("v_average_passing_yards_in_dome", weather.dome_passing_yards)):
        published = spark.table(qualified(rep, view))
        expected = query(spark, root)
        assert published.columns == expected.columns
        assert normalized(published.collect()) == normalized(expected.collect()), view


def test_a_failed_replace_keeps_the_old_table(spark):
    ns = _ns("modeled")
    replace_table(spark.range(4), ns, "t")
    failing = spark.range(8).select(F.expr("IF(id = 7, raise_error('made up'), id)").alias("id"))
    with pytest.raises(Exception, match="made up"):
        replace_table(failing, ns, "t")
    assert spark.table(qualified(ns, "t")).count() == 4


def test_rewrites_in_a_row_and_with_another_schema(spark):
    from turfline.sources.io import rewrite_table
    ns = _ns("modeled")
    replace_table(spark.range(4), ns, "t")
    rewrite_table(spark, ns, "t", lambda df: df.where("id < 3"))
    rewrite_table(spark, ns, "t", lambda df: df.where("id < 2"))
    assert spark.table(qualified(ns, "t")).count() == 2
    out = rewrite_table(spark, ns, "t", lambda df: df.select(F.col("id").cast("string").alias("name")))
    assert sorted(r.name for r in out.collect()) == ["0", "1"]


def test_saved_tables_have_the_declared_schema(spark, data_dir):
    from turfline.plans import saving
    from turfline.schemas import CLEANED
    root, ns = f"{data_dir}/sf0.001", _ns("saved")
    made = saving.create_rushing(spark, root, ns)
    assert spark.table(qualified(ns, "rushing")).count() == made.count() > 0
    with pytest.raises(Exception, match="ALREADY_EXISTS|already exists"):
        saving.create_rushing(spark, root, ns)
    written = saving.write_rushing(spark, root, _ns("cleaned"))
    assert written.dtypes == [(f.name, f.dataType.simpleString())
                              for f in CLEANED["rushing_stats"].fields]
    assert written.count() == made.count()


def test_layers_as_sql_views(spark, data_dir):
    from pyspark.sql import functions as F
    from turfline.plans import tables
    from turfline.sources.layers import register_views
    root = f"{data_dir}/sf0.001"
    names = register_views(spark, root)
    assert {"staging_players", "modeled_rushing_stats", "cleaned_seasons"} <= set(names)
    by_sql = spark.sql("SELECT sum(rushing_yards), count(*) FROM cleaned_rushing_stats").first()
    by_df = tables.cleaned_rushing(spark, root).agg(F.sum("rushing_yards"), F.count("*")).first()
    assert tuple(by_sql) == tuple(by_df)


def test_views_skip_tables_a_catalog_lacks(spark, data_dir):
    from turfline.sources.layers import CatalogLayers, register_views
    mod, cln = _ns("modeled"), _ns("cleaned")
    jobs.refresh_player_stats(spark, f"{data_dir}/sf0.001", mod, cln).collect()
    names = register_views(spark, CatalogLayers(spark, {"staging": _ns("staging"),
                                                        "modeled": mod, "cleaned": cln}))
    assert "cleaned_rushing_stats" in names and "modeled_seasons" in names
    assert "staging_players" not in names and "cleaned_stadiums" not in names
