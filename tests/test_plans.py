"""Physical plans: no Python evaluation, no Cartesian products, no shuffle in
the cleaners, and filters and column pruning that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from turfline.plans import audits, reports, tables, weather


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


CLEANERS = [tables.cleaned_players, tables.cleaned_stadiums]
EVERYTHING = [
    tables.cleaned_defense, tables.cleaned_rb_games, tables.cleaned_seasons,
    reports.career_rushing_leaders, reports.reception_yards_by_position,
    reports.above_average_passers, reports.heavy_player_rushing,
    weather.windy_completion_rate, weather.player_game_context,
    weather.match_logs_to_own_game, weather.weather_passing_regression,
    audits.audit_foreign_keys, audits.orphan_stat_rows,
]


@pytest.mark.parametrize("query", CLEANERS + EVERYTHING, ids=lambda q: q.__name__)
def test_no_python_or_cartesian(spark, data_dir, query):
    text = plan(query(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in text, node


@pytest.mark.parametrize("query", CLEANERS, ids=lambda q: q.__name__)
def test_cleaners_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in plan(query(spark, f"{data_dir}/sf0.001"))


def test_filters_and_pruning_reach_the_scan(spark, data_dir):
    text = plan(reports.high_rated_passers(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(passer_rating), GreaterThan(passer_rating,80.0)]" in text
    # The shown columns and those that put equal ratings in order, and no others.
    read = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    assert sorted(read.split(",")) == ["name:string", "passer_rating:double", "player_id:string",
                                       "team:string", "year:bigint"]


def test_pair_reports_do_not_build_pairs(spark, data_dir):
    # The averaging weather reports join per-day game counts, so the only
    # aggregation input is one row per game row.
    text = plan(weather.cold_rushing_yards(spark, f"{data_dir}/sf0.001"))
    assert "count(1)" in text and "weather_temperature" in text


@pytest.mark.parametrize("query,partial", [
    (tables.cleaned_seasons, "partial_max(struct("),
    (tables.cleaned_seasons_by_year, "partial_max(games_played"),
    (reports.career_rushing_leaders, "partial_sum(rushing_yards"),
    (reports.reception_yards_by_position, "partial_count(1)"),
    (audits.audit_foreign_keys, "partial_count(1)"),
], ids=lambda v: getattr(v, "__name__", "partial"))
def test_keyed_aggregates_combine_before_the_shuffle(spark, data_dir, query, partial):
    # A player id holding a large share of the rows must be reduced map-side:
    # the partial aggregate sits below the exchange on the key.
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query(spark, f"{data_dir}/sf0.001").explain()
    tree = out.getvalue()
    exchange = tree.index("Exchange hashpartitioning")
    assert partial in tree[exchange:], "no partial aggregate below the first exchange"


@pytest.mark.parametrize("query", [audits.audit_foreign_keys, audits.orphan_stat_rows], ids=lambda q: q.__name__)
def test_id_audits_neither_sort_nor_join(spark, data_dir, query):
    # Sorting all profiles once per child table took memory that grew with the profiles.
    text = plan(query(spark, f"{data_dir}/sf0.001"))
    assert "Sort" not in text and "Join" not in text


def test_ranked_top_k_limits_each_task_before_the_shuffle(spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        reports.top_rushing_seasons_by_position(spark, f"{data_dir}/sf0.001").explain()
    tree = out.getvalue()
    exchange = tree.index("Exchange hashpartitioning(position")
    assert "WindowGroupLimit" in tree[exchange:] and "Partial" in tree[exchange:]


@pytest.mark.parametrize("table", ["players", "defense_stats", "passing_stats",
                                   "receiving_stats", "rushing_stats", "qb_game_logs",
                                   "rb_game_logs"])
def test_every_cleaner_is_one_projection(spark, data_dir, table):
    from turfline.plans.clean import CLEANERS
    from turfline.schemas import MODELED_COLUMNS
    rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet") \
                .select(*MODELED_COLUMNS[table])
    text = plan(CLEANERS[table](rows))
    assert "Exchange" not in text and "* Project" in text
