"""Property tests: the aggregate-first formulations against brute force in Python
on small generated rows, NULLs and repeats included."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from turfline.operators.tables import pair_mean
from turfline.plans import clean

ids = st.sampled_from(["p1", "p2", "p3", None])
years = st.one_of(st.none(), st.integers(1990, 1994))
games = st.one_of(st.none(), st.integers(0, 17))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ids, years, games), min_size=0, max_size=25))
def test_latest_season_per_player_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "player_id string, year bigint, games_played bigint")
    got = sorted(clean.clean_seasons(df).collect(), key=repr)
    best = {}
    rank = lambda r: ((r[1] is not None, r[1] or 0), (r[2] is not None, r[2] or 0))
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    assert [tuple(r) for r in got] == sorted(best.values(), key=repr)


values = st.one_of(st.none(), st.integers(-50, 400).map(lambda v: v / 10))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ab"), values, st.integers(1, 4)), max_size=20))
def test_weighted_mean_equals_mean_over_repeated_rows(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double, w bigint")
    exact = df.groupBy("k").agg(pair_mean("v", "w", scale=2).alias("m"))
    got = {r.k: (None if r.m is None else float(r.m)) for r in exact.collect()}
    expanded = defaultdict(list)
    for k, v, w in rows:
        expanded[k].extend([v] * w)
    for k, vs in expanded.items():
        present = [v for v in vs if v is not None]
        if not present:
            assert got[k] is None
        else:
            # Values have one decimal, so tenths summed as integers are exact.
            tenths = sum(round(v * 10) for v in present)
            mean_cents = abs(tenths) * 10 / len(present)
            cents = int(mean_cents) + (1 if mean_cents - int(mean_cents) >= 0.5 else 0)
            assert got[k] == pytest.approx((cents if tenths >= 0 else -cents) / 100)
