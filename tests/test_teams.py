"""Winning streaks, strength ratings, percentiles and shared players on small tables made up for the
tests, against results by hand or by plain definition."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tests.test_seasons import Tables
from turfline.plans.games import team_strength_ratings, team_winning_streaks
from turfline.plans.linkage import match_orphans_to_profiles, shared_players
from turfline.plans.seasons import add_season_percentiles, store_percentiles
from turfline.schemas import PLAYER_TABLES

GAMES = "schedule_date date, schedule_season long, schedule_week string, team_home string, team_away string, " \
    "score_home long, score_away long"
TEAMS = ([("Ants", "A"), ("Old Ants", "A"), ("Bees", "B"), ("Cats", "C"), ("Dogs", "D"), ("Emus", "E")],
         "team_name string, team_id string")


def day(n: int) -> dt.date:
    return dt.date(2000, 9, 1) + dt.timedelta(days=7 * n)


def test_streaks_cross_seasons_and_names_but_not_draws(spark):
    games = [(day(0), 2000, "1", "Ants", "Bees", 7, 3), (day(0), 2000, "1", "Ants", "Bees", 7, 3),
             (day(1), 2000, "2", "Cats", "Ants", 7, 7), (day(2), 2000, "3", "Cats", "Old Ants", 0, 1),
             (day(3), 2000, "4", "Ants", "Cats", None, None), (day(40), 2001, "1", "Ants", "Bees", 9, 0),
             (day(41), 2001, "2", "Ants", "Old Ants", 0, 9), (day(41), 2001, "2", "Ants", "Unknown", 0, 9),
             (day(42), 2001, "3", "Ants", "Bees", 1, 0), (day(42), 2001, "3", "Cats", "Ants", 2, 1),
             (None, 2001, "4", "Bees", "Cats", 5, 0)]
    out = team_winning_streaks(spark, Tables(spark, game_scores=(games, GAMES), teams=TEAMS))
    assert sorted(map(tuple, out.collect())) == [
        ("A", day(0), day(0), 1, False), ("A", day(2), day(40), 2, True), ("C", day(42), day(42), 1, True)]


def test_ratings_balance_every_franchise(spark):
    random.seed(1)
    pairs = [("Ants", "Bees"), ("Bees", "Cats"), ("Old Ants", "Cats"), ("Dogs", "Emus")]  # two groups without a link
    games = [(day(i), 2000 + i % 2, str(i), *random.choice(pairs), random.randint(0, 40), random.randint(0, 40))
             for i in range(60)]
    swapped = [(d, s, w, away, home, b, a) for d, s, w, home, away, a, b in games]
    ids = dict(TEAMS[0])
    results = []
    for given in (games, swapped):
        out = team_strength_ratings(spark, Tables(spark, game_scores=(given, GAMES), teams=TEAMS)).collect()
        results.append({(r.season, r.team_id): r.rating for r in out})
    assert results[0] == pytest.approx(results[1], abs=1e-9)
    rating = results[0]
    for season in (2000, 2001):
        # At the minimum the errors of each franchise's games add up to 0.
        error = dict.fromkeys("ABCDE", 0.0)
        for _, s, _, home, away, a, b in games:
            if s == season:
                left = a - b - rating[s, ids[home]] + rating[s, ids[away]]
                error[ids[home]] += left
                error[ids[away]] -= left
        assert np.abs(list(error.values())).max() < 1e-9
        assert abs(sum(rating[season, t] for t in "ABC")) < 1e-9 and abs(rating[season, "D"] + rating[season, "E"]) < 1e-9


def test_percentiles_from_summaries(spark):
    random.seed(2)
    rows = [("rushing", year, random.choice(["RB", None]), f"p{i}", random.randint(1, 300))
            for year in (2000, 2001, 2003) for i in range(400)]
    schema = "category string, year long, position string, player_id string, yards long"
    store_percentiles(spark.createDataFrame([r for r in rows if r[1] < 2003], schema), "percentiles_test")
    stored = set(map(tuple, spark.table("percentiles_test.season_percentiles").collect()))
    latest = spark.createDataFrame([r for r in rows if r[1] == 2003], schema)
    add_season_percentiles(latest, 2003, "percentiles_test")
    add_season_percentiles(latest, 2003, "percentiles_test")
    out = spark.table("percentiles_test.season_percentiles").collect()
    assert len(out) == len(rows) and stored <= set(map(tuple, out))
    for r in out:
        peers = [y for _, year, position, _, y in rows if year <= r.year and position == r.position]
        assert r.seasons == len(peers)
        assert np.mean([y < r.yards for y in peers]) - 0.01 <= r.percentile <= np.mean([y <= r.yards for y in peers]) + 0.01
    with pytest.raises(ValueError):
        add_season_percentiles(latest, 2002, "percentiles_test")


def test_shared_players_are_estimated(spark):
    ids = {t: [f"{i}" for i in range(3000 * k, 3000 * k + 9000)] + [None] for k, t in enumerate(PLAYER_TABLES)}
    tables = Tables(spark, **{t: ([(i,) for i in held * 2], "player_id string") for t, held in ids.items()})
    out = shared_players(spark, tables, "shared_test").collect()
    assert len(out) == 21
    for r in out:
        a, b = (set(ids[t]) - {None} for t in (r.table_a, r.table_b))
        assert r.table_a < r.table_b and r.in_both <= r.in_either
        assert abs(r.in_both - len(a & b)) <= 0.02 * len(a | b) >= abs(r.in_either - len(a | b))


def test_orphans_match_by_name_and_career(spark):
    schema = "player_id string, name string, year long"
    stats = dict.fromkeys(PLAYER_TABLES, ([], schema))
    stats["rushing_stats"] = ([("x", " Ann ", 2001), ("x", "Ann", 2001), ("x", "Ann", 2009), ("y", "Bo", 2001),
                               ("a1", "Ann", 2001), (None, "Ann", 2001), ("z", "Ann", None)], schema)
    stats["qb_game_logs"] = ([("x", "Ann", 2005)], schema)
    stats["players"] = ([("a1", "Ann", "1999 - 2001"), ("a1", "Ann", "1999 - 2001"), ("a2", "Ann ", "2001 - 2005"),
                         ("a3", "ann", "1999 - 2010"), ("b", "Bo", None)],
                        "player_id string, name string, years_played string")
    out = match_orphans_to_profiles(spark, Tables(spark, **stats)).collect()
    assert sorted(map(tuple, out), key=str) == [
        ("x", "a1", 2, 4, 2), ("x", "a2", 3, 4, 2), ("y", None, 0, 1, 0), ("z", None, 0, 1, 0)]
