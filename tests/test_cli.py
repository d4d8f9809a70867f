"""The command line runs a report into a new folder and refuses an existing one."""

from __future__ import annotations

import uuid

import pytest

from turfline import cli
from turfline.plans import reports


def test_report_to_a_new_folder(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/cli_{uuid.uuid4().hex[:8]}"
    cli.main(["report", "players_per_college", "--source", root, "--output", out])
    assert spark.read.parquet(out).count() == reports.players_per_college(spark, root).count()
    with pytest.raises(Exception):
        cli.main(["report", "players_per_college", "--source", root, "--output", out])


def test_every_report_is_listed():
    names = cli._reports()
    assert {"career_rushing_leaders", "cleaned_rb_games", "audit_foreign_keys",
            "team_season_records", "weather_passing_regression"} <= set(names)
