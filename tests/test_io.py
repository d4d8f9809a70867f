"""CSV loading: header normalisation, NULL against empty text, spaces kept,
malformed files refused."""

from __future__ import annotations

import os
import uuid

import pytest

from turfline.schemas import ddl
from turfline.sources.io import load_csv, snake_case


def test_snake_case_headers():
    assert snake_case("Player Id") == "player_id"
    assert snake_case("Height (inches)") == "height__inches"
    assert snake_case("Weight (lbs)") == "weight__lbs"
    assert snake_case("Passes Longer Than 20 Yards") == "passes_longer_than_20_yards"


@pytest.fixture
def folder(scratch):
    path = os.path.join(scratch, f"csv_{uuid.uuid4().hex[:8]}")
    os.makedirs(path)
    return path


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as handle:
        handle.write(text)
    return path


def test_typed_load_keeps_text_and_tells_null_from_empty(spark, folder):
    # Made-up rows: a quoted empty name, an unquoted empty name, padded text
    # and a quoted comma.
    path = write(folder, "p.csv", 'Player Id,Full Name,Height (inches)\n'
                                  'a/1,"",70\nb/2,,\nc/3," 12 ",71\nd/4,"Smith, Jr.",72\n')
    df = load_csv(spark, path, ddl("player_id string, full_name string, height__inches bigint"))
    assert df.collect() == [("a/1", "", 70), ("b/2", None, None), ("c/3", " 12 ", 71),
                            ("d/4", "Smith, Jr.", 72)]


def test_inferred_load_normalises_headers(spark, folder):
    path = write(folder, "p.csv", "Player Id,Weight (lbs)\na/1,200\n")
    df = load_csv(spark, path)
    assert df.columns == ["player_id", "weight__lbs"]
    assert df.dtypes[1][1] == "int"


@pytest.mark.parametrize("text", [
    "Player Id,Other\na/1,70\n",             # header names a different column
    "Player Id,Height (inches)\na/1\n",      # short row
    "Player Id,Height (inches)\na/1,tall\n",  # text in a number column
])
def test_malformed_files_fail(spark, folder, text):
    path = write(folder, f"{uuid.uuid4().hex[:6]}.csv", text)
    with pytest.raises(Exception):
        load_csv(spark, path, ddl("player_id string, height__inches bigint")).collect()
