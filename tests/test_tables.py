"""Table operators, modeling and cleaning on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from turfline.operators.tables import above_mean, model_entity, pair_mean, union_distinct
from turfline.plans import clean, model


def test_model_entity_keeps_rows_that_differ_and_drops_null_keys(spark):
    # Two rows differing only in a dropped column, two differing in a kept one,
    # a NULL year and an exact repeat.
    rows = [("p1", 2010, "A", "5"), ("p1", 2010, "B", "5"), ("p1", 2011, "A", "5"),
            ("p1", 2011, "A", "6"), ("p2", None, "A", "1"), ("p3", 2010, "A", None),
            ("p3", 2010, "A", None)]
    df = spark.createDataFrame(rows, "player_id string, year bigint, team string, x string")
    out = model_entity(df, ["player_id", "year"], ["player_id", "year", "x"])
    assert sorted(out.collect(), key=str) == sorted(
        [("p1", 2010, "5"), ("p1", 2011, "5"), ("p1", 2011, "6"), ("p3", 2010, None)], key=str)


def test_latest_per_key(spark):
    rows = [("p1", 2010, 16), ("p1", 2011, 9), ("p1", 2011, 1), ("p2", None, 4),
            ("p2", None, 7), (None, 2000, 3), (None, 2001, None), ("p3", 2001, None),
            ("p3", 2001, 0)]
    df = spark.createDataFrame(rows, "player_id string, year bigint, games_played bigint")
    out = {r.player_id: (r.year, r.games_played) for r in clean.clean_seasons(df).collect()}
    assert out == {"p1": (2011, 9), "p2": (None, 7), None: (2001, None), "p3": (2001, 0)}
    # Stable under repartitioning.
    again = clean.clean_seasons(df.repartition(5))
    assert sorted(again.collect(), key=str) == sorted(clean.clean_seasons(df).collect(), key=str)


def test_seasons_by_year(spark):
    rows = [("p1", 2010, 16), ("p1", 2010, None), ("p1", 2011, None), (None, None, 2)]
    df = spark.createDataFrame(rows, "player_id string, year bigint, games_played bigint")
    out = sorted(clean.clean_seasons(df, by_year=True).collect(), key=str)
    assert out == sorted([("p1", 2010, 16), ("p1", 2011, None), (None, None, 2)], key=str)


def test_above_mean_uses_population(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "x bigint")
    assert sorted(r.x for r in above_mean(df, "x").collect()) == [3]
    assert sorted(r.x for r in above_mean(df, "x", below=True).collect()) == [1]
    population = spark.createDataFrame([(0,), (0,)], "x bigint")
    assert sorted(r.x for r in above_mean(df, "x", population).collect()) == [1, 2, 3]


def test_pair_mean_equals_mean_over_repeated_rows(spark):
    rows = [("a", 1.25, 3), ("a", None, 2), ("a", 2.5, 1), ("b", None, 4)]
    df = spark.createDataFrame(rows, "k string, v double, w bigint")
    out = {r.k: r.m for r in df.groupBy("k").agg(pair_mean("v", "w").alias("m")).collect()}
    assert out["a"] == pytest.approx((1.25 * 3 + 2.5) / 4)
    assert out["b"] is None
    exact = df.groupBy("k").agg(pair_mean("v", "w", scale=2).alias("m"))
    assert {r.k: float(r.m) if r.m is not None else None for r in exact.collect()} == {
        "a": 1.56, "b": None}


def test_students_union_text_dates(spark):
    import datetime as dt
    current = spark.createDataFrame([("1", "A", "B", "1990-01-02"), ("2", "C", "D", "1990-01-03")],
                                    "sid string, fname string, lname string, dob string")
    new = spark.createDataFrame([("1", "A", "B", dt.date(1990, 1, 2)),
                                 ("3", "E", "F", dt.date(1990, 1, 4)),
                                 ("3", "E", "F", dt.date(1990, 1, 4))],
                                "sid string, fname string, lname string, dob date")
    out = sorted(tuple(r) for r in model.model_students(current, new).collect())
    assert out == [("1", "A", "B", "1990-01-02"), ("2", "C", "D", "1990-01-03"),
                   ("3", "E", "F", "1990-01-04")]
    assert union_distinct(current, current).count() == 2


def test_teachers(spark):
    rows = [("t1", "c1"), ("t1", "c1"), (None, "c2"), ("t2", None), ("T1", "c1")]
    classes = spark.createDataFrame(rows, "tid string, cno string")
    assert sorted(tuple(r) for r in model.model_teachers(classes).collect()) == [
        ("T1", "c1"), ("t1", "c1")]


def test_cleaners_keep_row_counts_and_schema(spark, data_dir):
    from turfline.schemas import CLEANED
    from turfline.sources.layers import FolderLayers
    layers = FolderLayers(spark, f"{data_dir}/sf0.001")
    for table in ("players", "defense_stats", "passing_stats", "receiving_stats",
                  "rushing_stats", "qb_game_logs", "rb_game_logs"):
        cleaned = layers.cleaned(table)
        assert [(f.name, f.dataType) for f in cleaned.schema.fields] == \
            [(f.name, f.dataType) for f in CLEANED[table].fields]
        assert cleaned.count() == layers.modeled(table).count()


def test_rounded_pair_mean_with_very_many_pairs(spark):
    df = spark.sql("SELECT 'a' AS k, 1.25D AS v, 100000000000L AS w UNION ALL SELECT 'a', 1.24D, 1L "
                   "UNION ALL SELECT 'b', 0.0049D, 29999L UNION ALL SELECT 'b', 0.0051D, 29998L "
                   "UNION ALL SELECT 'c', NULL, 3L UNION ALL SELECT 'd', -0.005D, 1L")
    out = {r.k: r.m for r in df.groupBy("k").agg(pair_mean("v", "w", scale=2).alias("m")).collect()}
    assert out == {"a": 1.25, "b": 0.0, "c": None, "d": -0.01}
