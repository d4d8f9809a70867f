"""Every report, layer and job compared with a DuckDB statement of its result,
on the shared tables and on the odd tables (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from turfline.plans import (audits, deliveries, games, jobs, linkage, reports, seasons, tables,
                            weather)
from turfline.streaming import ingest

CASES = [
    (tables.modeled_players, tables.MODELED_PLAYERS_SQL),
    (tables.modeled_defense, tables.MODELED_DEFENSE_SQL),
    (tables.modeled_passing, tables.MODELED_PASSING_SQL),
    (tables.modeled_receiving, tables.MODELED_RECEIVING_SQL),
    (tables.modeled_rushing, tables.MODELED_RUSHING_SQL),
    (tables.modeled_qb_games, tables.MODELED_QB_GAMES_SQL),
    (tables.modeled_rb_games, tables.MODELED_RB_GAMES_SQL),
    (tables.modeled_seasons, tables.MODELED_SEASONS_SQL),
    (tables.modeled_game_scores, tables.MODELED_GAME_SCORES_SQL),
    (tables.cleaned_players, tables.CLEANED_PLAYERS_SQL),
    (tables.cleaned_defense, tables.CLEANED_DEFENSE_SQL),
    (tables.cleaned_passing, tables.CLEANED_PASSING_SQL),
    (tables.cleaned_receiving, tables.CLEANED_RECEIVING_SQL),
    (tables.cleaned_rushing, tables.CLEANED_RUSHING_SQL),
    (tables.cleaned_qb_games, tables.CLEANED_QB_GAMES_SQL),
    (tables.cleaned_qb_games_calendar_dates, tables.CLEANED_QB_GAMES_CALENDAR_DATES_SQL),
    (tables.cleaned_rb_games, tables.CLEANED_RB_GAMES_SQL),
    (tables.cleaned_seasons, tables.CLEANED_SEASONS_SQL),
    (tables.cleaned_seasons_by_year, tables.CLEANED_SEASONS_BY_YEAR_SQL),
    (tables.cleaned_stadiums, tables.CLEANED_STADIUMS_SQL),
    (audits.audit_row_counts, audits.AUDIT_ROW_COUNTS_SQL),
    (audits.audit_primary_key, audits.AUDIT_PRIMARY_KEY_SQL),
    (audits.audit_foreign_keys, audits.AUDIT_FOREIGN_KEYS_SQL),
    (audits.key_conflicts, audits.KEY_CONFLICTS_SQL),
    (audits.orphan_stat_rows, audits.ORPHAN_STAT_ROWS_SQL),
    (reports.players_from_college, reports.PLAYERS_FROM_COLLEGE_SQL),
    (reports.full_season_defenders, reports.FULL_SEASON_DEFENDERS_SQL),
    (reports.high_rated_passers, reports.HIGH_RATED_PASSERS_SQL),
    (reports.away_wins, reports.AWAY_WINS_SQL),
    (reports.high_yardage_receivers, reports.HIGH_YARDAGE_RECEIVERS_SQL),
    (reports.four_touchdown_games, reports.FOUR_TOUCHDOWN_GAMES_SQL),
    (reports.high_volume_rushers, reports.HIGH_VOLUME_RUSHERS_SQL),
    (reports.college_top_passers, reports.COLLEGE_TOP_PASSERS_SQL),
    (reports.short_busy_rushers, reports.SHORT_BUSY_RUSHERS_SQL),
    (reports.heavy_top_passers, reports.HEAVY_TOP_PASSERS_SQL),
    (reports.veteran_games_played, reports.VETERAN_GAMES_PLAYED_SQL),
    (reports.heavy_player_rushing, reports.HEAVY_PLAYER_RUSHING_SQL),
    (reports.quarterback_receiving, reports.QUARTERBACK_RECEIVING_SQL),
    (reports.players_per_college, reports.PLAYERS_PER_COLLEGE_SQL),
    (reports.players_per_high_school, reports.PLAYERS_PER_HIGH_SCHOOL_SQL),
    (reports.average_height_weight_by_position, reports.AVERAGE_HEIGHT_WEIGHT_BY_POSITION_SQL),
    (reports.weight_by_position, reports.WEIGHT_BY_POSITION_SQL),
    (reports.full_season_count, reports.FULL_SEASON_COUNT_SQL),
    (reports.reception_yards_by_position, reports.RECEPTION_YARDS_BY_POSITION_SQL),
    (reports.reception_yards_by_position_same_year,
     reports.RECEPTION_YARDS_BY_POSITION_SAME_YEAR_SQL),
    (reports.short_season_max_rushing, reports.SHORT_SEASON_MAX_RUSHING_SQL),
    (reports.career_rushing_leaders, reports.CAREER_RUSHING_LEADERS_SQL),
    (reports.career_rushing_leaders_by_player, reports.CAREER_RUSHING_LEADERS_BY_PLAYER_SQL),
    (reports.career_touchdown_leaders, reports.CAREER_TOUCHDOWN_LEADERS_SQL),
    (reports.above_average_passers, reports.ABOVE_AVERAGE_PASSERS_SQL),
    (reports.young_above_average_tacklers, reports.YOUNG_ABOVE_AVERAGE_TACKLERS_SQL),
    (reports.below_average_rush_attempts, reports.BELOW_AVERAGE_RUSH_ATTEMPTS_SQL),
    (reports.above_average_receptions, reports.ABOVE_AVERAGE_RECEPTIONS_SQL),
    (weather.player_game_context, weather.PLAYER_GAME_CONTEXT_SQL),
    (weather.windy_completion_rate, weather.WINDY_COMPLETION_RATE_SQL),
    (weather.cold_rushing_yards, weather.COLD_RUSHING_YARDS_SQL),
    (weather.dome_passing_yards, weather.DOME_PASSING_YARDS_SQL),
    (weather.dome_passing_yards_same_season, weather.DOME_PASSING_YARDS_SAME_SEASON_SQL),
    (weather.rain_passing_effect, weather.RAIN_PASSING_EFFECT_SQL),
    (weather.unmatched_game_logs, weather.UNMATCHED_GAME_LOGS_SQL),
    (weather.match_logs_to_own_game, weather.MATCH_LOGS_TO_OWN_GAME_SQL),
    (reports.top_rushing_seasons_by_position, reports.TOP_RUSHING_SEASONS_BY_POSITION_SQL),
    (games.team_season_records, games.TEAM_SEASON_RECORDS_SQL),
    (games.points_by_stadium_type, games.POINTS_BY_STADIUM_TYPE_SQL),
    (games.favorite_cover_rate, games.FAVORITE_COVER_RATE_SQL),
    (games.weather_coverage_by_stadium, games.WEATHER_COVERAGE_BY_STADIUM_SQL),
    (seasons.season_leaders_by_position, seasons.SEASON_LEADERS_BY_POSITION_SQL),
    (seasons.rushing_season_to_date, seasons.RUSHING_SEASON_TO_DATE_SQL),
    (seasons.weather_coverage_by_season, seasons.WEATHER_COVERAGE_BY_SEASON_SQL),
    (weather.rushing_by_conditions, weather.RUSHING_BY_CONDITIONS_SQL),
    (games.team_winning_streaks, games.TEAM_WINNING_STREAKS_SQL),
    (linkage.match_orphans_to_profiles, linkage.MATCH_ORPHANS_TO_PROFILES_SQL),
    (linkage.player_season_summary, linkage.PLAYER_SEASON_SUMMARY_SQL),
    (linkage.reconcile_season_totals, linkage.RECONCILE_SEASON_TOTALS_SQL),
]

JOB_CASES = [
    (jobs.model_weather_tables, tables.MODELED_GAME_SCORES_SQL),
    (jobs.clean_rb_games_in_place, tables.CLEANED_RB_GAMES_TEXT_DATES_SQL),
    (jobs.refresh_player_stats, jobs.REFRESH_PLAYER_STATS_SQL),
    (jobs.publish_reporting_views, jobs.PUBLISH_REPORTING_VIEWS_SQL),
    (jobs.snapshot_stage_rows, jobs.SNAPSHOT_STAGE_ROWS_SQL),
    (jobs.preview_rows, jobs.PREVIEW_ROWS_SQL),
    (ingest.stream_game_log_ingest, tables.CLEANED_QB_GAMES_SQL),
    (deliveries.quarantine_game_logs, deliveries.QUARANTINE_GAME_LOGS_SQL),
    (deliveries.player_team_history, deliveries.PLAYER_TEAM_HISTORY_SQL),
]

FOLDERS = ["sf0.01", "odd"]


def _folder(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, folder, query, sql):
    root = _folder(data_dir, folder)
    assert_same(query(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
def test_job_matches_sql(spark, data_dir, folder, query, sql):
    root = _folder(data_dir, folder)
    assert_same(query(spark, root), duck(root), sql)
