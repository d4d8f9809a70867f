"""Modeling: staging tables to modeled tables.

A modeled statistics table keeps the rows whose intended key columns are all
non-NULL, projects them onto the modeled columns and removes exact repeats.
The key is *not* enforced: rows that share a key but differ in a kept column
all survive (see the key audits for how often that happens).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfline.functions.cleaners import date_to_string, standardize_date
from turfline.operators.tables import model_entity, union_all, union_distinct
from turfline.schemas import KEYS, MODELED_COLUMNS


def model_players(staging: DataFrame) -> DataFrame:
    """A full copy of the profiles, repeats kept."""
    return staging.select(*MODELED_COLUMNS["players"])


def _model(table: str, staging: DataFrame) -> DataFrame:
    return model_entity(staging, KEYS[table], MODELED_COLUMNS[table])


def model_defense(staging: DataFrame) -> DataFrame:
    return _model("defense_stats", staging)


def model_passing(staging: DataFrame) -> DataFrame:
    return _model("passing_stats", staging)


def model_receiving(staging: DataFrame) -> DataFrame:
    return _model("receiving_stats", staging)


def model_rushing(staging: DataFrame) -> DataFrame:
    return _model("rushing_stats", staging)


def model_qb_games(staging: DataFrame) -> DataFrame:
    return _model("qb_game_logs", staging)


def model_rb_games(staging: DataFrame) -> DataFrame:
    return _model("rb_game_logs", staging)


MODELERS = {
    "players": model_players,
    "defense_stats": model_defense,
    "passing_stats": model_passing,
    "receiving_stats": model_receiving,
    "rushing_stats": model_rushing,
    "qb_game_logs": model_qb_games,
    "rb_game_logs": model_rb_games,
}


def model_seasons(defense: DataFrame, passing: DataFrame, receiving: DataFrame,
                  rushing: DataFrame, qb_games: DataFrame, rb_games: DataFrame) -> DataFrame:
    """Stacks (player_id, year, games_played) from the six staging statistics tables.

    Nothing is filtered or deduplicated. The seasons table is defined with the
    rushing table stacked twice, so rushing rows appear twice; game-log rows
    carry their per-game count (0 or 1) beside the per-season counts of the
    season tables.
    """
    cols = ["player_id", "year", "games_played"]
    parts = [t.select(*cols) for t in (defense, passing, receiving, rushing, rushing,
                                       qb_games, rb_games)]
    return union_all(*parts)


def model_game_scores(staging: DataFrame) -> DataFrame:
    """Game scores with ``schedule_date`` typed as a date (M/D/YYYY); repeats kept."""
    if dict(staging.dtypes)["schedule_date"] == "date":
        return staging
    return staging.withColumn("schedule_date", standardize_date("schedule_date"))


def model_students(current: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct students across two feeds, birth dates as ``'YYYY-MM-DD'`` text.

    The feeds disagree on the type of ``dob``; both are turned into text before
    the union, since a union of text and date would try to parse the text.
    """
    cols = ["sid", "fname", "lname", "dob"]

    def as_text(df: DataFrame) -> DataFrame:
        return df.select(*[date_to_string(c).alias(c) if c == "dob" else F.col(c).cast("string")
                           for c in cols])

    return union_distinct(as_text(current), as_text(new))


def model_teachers(classes: DataFrame) -> DataFrame:
    """Distinct (teacher, course) pairs with neither missing."""
    return classes.where(F.col("tid").isNotNull() & F.col("cno").isNotNull()) \
                  .select("tid", "cno").distinct()
