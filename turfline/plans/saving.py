"""Jobs that save one table of a layer in the catalog and return it.

``create_*`` jobs make a modeled table for the first time and fail, leaving it as it is, if it
exists. Without a namespace they create a new one, so that every run stands by itself. ``write_*``
jobs replace a cleaned table under its declared schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from turfline.plans import tables
from turfline.schemas import CLEANED, SHORT_NAMES
from turfline.sources.io import create_table_as, write_typed
from turfline.sources.layers import Layers

Job = Callable[..., DataFrame]


def new_namespace(layer: str) -> str:
    return f"{layer}_{uuid.uuid4().hex[:12]}"


def _creates(derive: Job, table: str) -> Job:
    def create(spark: SparkSession, source: str | Layers, namespace: str | None = None) -> DataFrame:
        return create_table_as(derive(spark, source), namespace or new_namespace("modeled"),
                               SHORT_NAMES.get(table, table))
    create.__doc__ = f"Creates the modeled table of {table} and returns it."
    return create


def _writes(derive: Job, table: str, layer: str = "cleaned") -> Job:
    def write(spark: SparkSession, source: str | Layers, namespace: str = layer) -> DataFrame:
        return write_typed(derive(spark, source), namespace, SHORT_NAMES.get(table, table),
                           CLEANED[table])
    write.__doc__ = f"Replaces the cleaned table of {table} and returns it."
    return write


create_players = _creates(tables.modeled_players, "players")
create_defense = _creates(tables.modeled_defense, "defense_stats")
create_passing = _creates(tables.modeled_passing, "passing_stats")
create_receiving = _creates(tables.modeled_receiving, "receiving_stats")
create_rushing = _creates(tables.modeled_rushing, "rushing_stats")
create_qb_games = _creates(tables.modeled_qb_games, "qb_game_logs")
create_rb_games = _creates(tables.modeled_rb_games, "rb_game_logs")
create_seasons = _creates(tables.modeled_seasons, "seasons")

write_players = _writes(tables.cleaned_players, "players")
write_defense = _writes(tables.cleaned_defense, "defense_stats")
write_passing = _writes(tables.cleaned_passing, "passing_stats")
write_receiving = _writes(tables.cleaned_receiving, "receiving_stats")
write_rushing = _writes(tables.cleaned_rushing, "rushing_stats")
write_qb_games = _writes(tables.cleaned_qb_games, "qb_game_logs")
write_rb_games = _writes(tables.cleaned_rb_games, "rb_game_logs")
write_seasons = _writes(tables.cleaned_seasons, "seasons")
write_stadiums = _writes(tables.cleaned_stadiums, "stadiums")
# Variants of a standard table have namespaces of their own, so they never replace it.
write_qb_games_calendar_dates = _writes(tables.cleaned_qb_games_calendar_dates, "qb_game_logs",
                                        "cleaned_calendar_dates")
write_seasons_by_year = _writes(tables.cleaned_seasons_by_year, "seasons", "cleaned_by_year")
