"""Tables that are replaced whole or season by season, rows set aside with a reason, and histories."""

from __future__ import annotations

import glob
import os
import random
import uuid

import pytest
from pyspark.sql import functions as F

from turfline.plans import deliveries
from turfline.plans.deliveries import (deliver_team_years, judged_game_logs, quarantine_game_logs,
                                       refresh_season, store_game_logs, stored_game_logs)
from turfline.plans.tables import cleaned_qb_games
from turfline.schemas import MODELED_COLUMNS, STAGING
from turfline.sources import io
from turfline.sources.io import read_table, replace_table
from turfline.sources.layers import FolderLayers


def new(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


class OneSeason(FolderLayers):
    """The raw rows of one season only."""

    def __init__(self, spark, root, year):
        super().__init__(spark, root)
        self.year = year

    def staging(self, name):
        return super().staging(name).where(F.col("year") == self.year)


def files(warehouse: str, namespace: str) -> dict[str, float]:
    found = glob.glob(f"{warehouse}/{namespace}.db/**/*.parquet", recursive=True)
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_a_delivery_replaces_its_season_only(spark, data_dir, scratch, monkeypatch):
    root, namespace = f"{data_dir}/sf0.001", new("seasons")
    store_game_logs(spark, root, namespace)
    before, table = files(f"{scratch}/warehouse", namespace), stored_game_logs(spark, "qb_game_logs", namespace)
    rows = sorted(map(str, table.collect()))
    assert rows == sorted(map(str, cleaned_qb_games(spark, root).collect()))

    # Rows of 2001 delivered as a season that is not theirs are refused, and nothing changes.
    with pytest.raises(Exception, match="another year"):
        refresh_season(spark, OneSeason(spark, root, 2001), 2002, namespace)
    # Made up for the test: the season's delivery arrives with one opponent only.
    monkeypatch.setattr(OneSeason, "staging", lambda self, name: FolderLayers.staging(self, name)
                        .where((F.col("year") == 2001) & (F.col("week") == 3)))
    for _ in range(2):
        report = refresh_season(spark, OneSeason(spark, root, 2001), 2001, namespace).collect()
        left = stored_game_logs(spark, "qb_game_logs", namespace).collect()
        assert sorted(map(str, left)) == sorted(
            r for r in rows if "year=2001" not in r or "week=3," in r)
    assert [r.year for r in report if r.replaced] == [2001] * len([r for r in report if r.replaced])
    assert all(r.rows_before == r.rows_after for r in report)
    after = files(f"{scratch}/warehouse", namespace)
    assert before.items() <= after.items()


def test_a_stopped_replacement_leaves_the_table(spark, monkeypatch):
    namespace = new("stopped")
    replace_table(spark.range(3), namespace, "t")
    typed = spark.range(5).select(F.col("id").cast("string"))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark.catalog), "createTable", stop)
        with pytest.raises(RuntimeError):
            replace_table(typed, namespace, "t")
    assert spark.table(f"{namespace}.t").count() == 3
    # The process ended after the old entry had given up its name.
    spark.sql(f"ALTER TABLE {namespace}.t RENAME TO {namespace}.t__old")
    assert replace_table(typed, namespace, "t").dtypes == [("id", "string")]
    assert [t.name for t in spark.catalog.listTables(namespace)] == ["t"]
    # An entry that owns its files keeps them under another name.
    typed.write.saveAsTable(f"{namespace}.own")
    assert io.replace_table(spark.range(2), namespace, "own").count() == 2
    kept, = [t.name for t in spark.catalog.listTables(namespace) if t.name.startswith("own__old")]
    assert spark.table(f"{namespace}.{kept}").count() == 5


def test_each_reason_for_quarantine(spark):
    # Rows made up for the test; only the named columns differ.
    base = {"player_id": "a", "year": 2001, "season": "Regular Season", "week": 1, "game_date": "09/09",
            "opponent": "T", "passing_yards": "10", "passer_rating": 1.5}
    cases = [({}, None), ({"week": 2}, None), ({"week": 2}, "repeat"), ({"week": 2}, "repeat"),
             ({"player_id": None}, "missing_key"), ({"season": None, "passing_yards": "x"}, "missing_key"),
             ({"passing_yards": "1O", "player_id": "z"}, "malformed"), ({"game_date": "13/45", "week": 3}, "malformed"),
             ({"player_id": "z"}, "no_profile"), ({"player_id": "z"}, "no_profile"),
             ({"week": 4}, "conflicting_key"), ({"week": 4, "opponent": "U"}, "conflicting_key"),
             ({"week": 4, "opponent": "U"}, "conflicting_key"), ({"week": 5, "game_date": None}, None),
             ({"week": 6, "passing_yards": "--"}, None), ({"week": 7, "passing_yards": " 12 "}, None)]
    schema = STAGING["qb_game_logs"]
    logs = spark.createDataFrame([[(base | c).get(f) for f in schema.fieldNames()] for c, _ in cases], schema)
    players = spark.createDataFrame([("a",), ("a",)], "player_id string")
    out = judged_game_logs(logs, players, "qb_game_logs")
    columns = ["player_id", "season", "week", "game_date", "opponent", "passing_yards", "reason"]
    assert sorted(map(str, out.select(columns).collect())) == sorted(
        str(spark_row) for spark_row in spark.createDataFrame(
            [[(base | c | {"reason": r})[k] for k in columns] for c, r in cases], out.select(columns).schema).collect())
    assert out.columns == MODELED_COLUMNS["qb_game_logs"] + ["reason"]


def test_many_repeats_are_all_set_aside(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "COPIES", 7)
    schema = STAGING["rb_game_logs"]
    row = {"player_id": "a", "year": 2001, "season": "Preseason", "week": 1}
    logs = spark.createDataFrame([[row.get(f) for f in schema.fieldNames()]] * 100, schema)
    out = judged_game_logs(logs, spark.createDataFrame([("a",)], "player_id string"), "rb_game_logs")
    assert {r.reason: r["count"] for r in out.groupBy("reason").count().collect()} == {None: 1, "repeat": 99}


def test_raw_logs_are_shuffled_once_to_judge_them(spark, data_dir):
    logs, players = (read_table(spark, f"{data_dir}/sf0.001", t) for t in ("rb_game_logs", "players"))
    judged = judged_game_logs(logs, players, "rb_game_logs")
    assert judged.inputFiles() and not set(judged.inputFiles()) & set(logs.inputFiles())


def test_quarantine_splits_the_input(spark, data_dir):
    root, accepted, refused = f"{data_dir}/sf0.001", new("accepted"), new("refused")
    quarantine_game_logs(spark, root, accepted, refused)
    for table, name in (("qb_game_logs", "qb_games"), ("rb_game_logs", "rb_games")):
        kept = spark.table(f"{accepted}.{name}")
        assert kept.count() + spark.table(f"{refused}.{name}").count() == read_table(spark, root, table).count()
        assert kept.count() == kept.select("player_id", "year", "season", "week").distinct().count()


def test_team_history_in_any_order(spark):
    # Made-up careers: a return to an old team, a year off, a trade, and a year without rows for "b".
    rows = [("a", 2001, "T"), ("a", 2002, "T"), ("a", 2003, "U"), ("a", 2003, "T"), ("a", 2005, "T"),
            ("a", 2006, "T"), ("b", 2002, "U"), ("b", 2006, "U"), (None, 2002, "V"), ("c", None, "V")]
    expected = [("a", "T", 2001, 2002), ("a", "T", 2005, None), ("a", "T,U", 2003, 2004), ("b", "U", 2002, None)]
    for seed in range(2):
        years, namespace = [2001, 2002, 2003, 2005, 2006], new("history")
        random.Random(seed).shuffle(years)
        for year in years + years[:2]:
            delivery = [r for r in rows if r[1] in (year, None)]
            history = deliver_team_years(
                spark, spark.createDataFrame(delivery * 2, "player_id string, year long, team string"), namespace)
        assert sorted(map(tuple, history.collect()), key=str) == sorted(expected, key=str)
