"""Cleaning: modeled tables to typed tables under the declared schemas.

Every cleaner is one projection (a ``select`` of column expressions), so it
runs inside whole-stage code generation, needs no shuffle and keeps the row
count. Number rule for the statistics: a value exactly ``'--'`` becomes 0,
surrounding spaces are ignored, NULL stays NULL (``defense`` turns NULL into 0
too) and any other unparsable text fails the job (``strict=False`` gives NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from turfline.functions.cleaners import (compose_date, fill_sentinel, fill_sentinel_or_null,
                                         normalize_experience, parse_us_date, split_location,
                                         split_year_range, strip_marker, strip_thousands,
                                         to_double, to_long)
from turfline.operators.tables import apply_rules, latest_per_key
from turfline.schemas import CLEANED, STAGING

# Longest-play columns carry a trailing 'T' for a touchdown.
TOUCHDOWN_MARKED = {
    "defense_stats": ("longest_int_return",),
    "passing_stats": ("longest_pass",),
    "receiving_stats": ("longest_reception",),
    "rushing_stats": ("longest_run",),
    "qb_game_logs": (),
    "rb_game_logs": ("longest_run", "longest_reception"),
}

# Season yardage columns carry thousands separators.
THOUSANDS_MARKED = {
    "defense_stats": (),
    "passing_stats": ("passing_yards",),
    "receiving_stats": ("receiving_yards",),
    "rushing_stats": ("rushing_yards",),
    "qb_game_logs": (),
    "rb_game_logs": (),
}


def number_rule(c: str, to_type, strip_t: bool = False, strip_commas: bool = False,
                null_is_zero: bool = False, strict: bool = True,
                missing: str | None = "0") -> Column:
    """The statistics number rule for one text column.

    ``missing`` is what the ``'--'`` marker becomes: 0 by default, so that
    unrecorded statistics count as zeros in averages; ``None`` keeps them out.
    """
    if null_is_zero and missing is not None:
        expr = fill_sentinel_or_null(c, missing)
    else:
        expr = fill_sentinel(c, missing)
    if strip_t:
        expr = strip_marker(expr)
    if strip_commas:
        expr = strip_thousands(expr)
    return to_long(expr, strict) if isinstance(to_type, LongType) else to_double(expr, strict)


def number_rules(table: str, schema: StructType, strict: bool = True,
                 null_is_zero: bool = False, missing: str | None = "0") -> dict[str, Column]:
    """Number rules for every column that is text in staging and numeric in ``schema``."""
    staged = {f.name: f.dataType for f in STAGING[table].fields}
    rules = {}
    for field in schema.fields:
        if isinstance(staged.get(field.name), StringType) and \
                isinstance(field.dataType, (LongType, DoubleType)):
            rules[field.name] = number_rule(
                field.name, field.dataType,
                strip_t=field.name in TOUCHDOWN_MARKED[table],
                strip_commas=field.name in THOUSANDS_MARKED[table],
                null_is_zero=null_is_zero, strict=strict, missing=missing)
    return rules


def clean_players(modeled: DataFrame, strict: bool = True,
                  full_experience: bool = False) -> DataFrame:
    """Normalises experience, parses birthday, splits years_played into two years."""
    start, end = split_year_range("years_played", strict)
    rules = {
        "experience": normalize_experience("experience", full_experience),
        "birthday": parse_us_date("birthday", strict),
        "years_played": F.lit(""),
        "year_started": start,
        "year_ended": end,
    }
    return apply_rules(modeled, rules, CLEANED["players"])


def clean_defense(modeled: DataFrame, strict: bool = True,
                  missing: str | None = "0") -> DataFrame:
    """Typed defensive seasons; here NULL statistics become 0 as well.

    With ``missing=None`` the ``'--'`` marker becomes NULL and NULLs stay NULL.
    """
    schema = CLEANED["defense_stats"]
    rules = number_rules("defense_stats", schema, strict, True, missing)
    return apply_rules(modeled, rules, schema)


def clean_passing(modeled: DataFrame, strict: bool = True,
                  missing: str | None = "0") -> DataFrame:
    schema = CLEANED["passing_stats"]
    rules = number_rules("passing_stats", schema, strict, missing=missing)
    return apply_rules(modeled, rules, schema)


def clean_receiving(modeled: DataFrame, strict: bool = True,
                    missing: str | None = "0") -> DataFrame:
    """Typed receiving seasons; gains an always-NULL ``season`` column."""
    schema = CLEANED["receiving_stats"]
    rules = number_rules("receiving_stats", schema, strict, missing=missing)
    return apply_rules(modeled, rules, schema)


def clean_rushing(modeled: DataFrame, strict: bool = True,
                  missing: str | None = "0") -> DataFrame:
    schema = CLEANED["rushing_stats"]
    rules = number_rules("rushing_stats", schema, strict, missing=missing)
    return apply_rules(modeled, rules, schema)


def clean_qb_games(modeled: DataFrame, strict: bool = True, rollover_months: int = 0,
                   missing: str | None = "0", extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed quarterback games, and the text columns ``extra`` as they are.

    ``game_date`` is dated with the row's season year, so a January game lands
    a year early; ``rollover_months=2`` dates January and February games in the
    next calendar year instead.
    """
    schema = CLEANED["qb_game_logs"]
    rules = number_rules("qb_game_logs", schema, strict, missing=missing)
    rules["game_date"] = compose_date("year", "game_date", rollover_months, strict)
    added = [StructField(name, StringType()) for name in extra]
    return apply_rules(modeled, rules, StructType(schema.fields + added))


def clean_rb_games(modeled: DataFrame, strict: bool = True,
                   rollover_months: int = 0, missing: str | None = "0") -> DataFrame:
    """Typed running-back games; see :func:`clean_qb_games` for ``game_date``."""
    schema = CLEANED["rb_game_logs"]
    rules = number_rules("rb_game_logs", schema, strict, missing=missing)
    rules["game_date"] = compose_date("year", "game_date", rollover_months, strict)
    return apply_rules(modeled, rules, schema)


def clean_rb_games_text_dates(modeled: DataFrame, strict: bool = True) -> DataFrame:
    """As :func:`clean_rb_games`, but ``game_date`` stays text: ``'2015-01-03'``."""
    fields = [f if f.name != "game_date" else f.__class__("game_date", StringType(), True)
              for f in CLEANED["rb_game_logs"].fields]
    schema = StructType(fields)
    rules = number_rules("rb_game_logs", schema, strict)
    rules["game_date"] = F.concat(F.col("year").cast("string"), F.lit("-"),
                                  F.replace(F.col("game_date"), F.lit("/"), F.lit("-")))
    return apply_rules(modeled, rules, schema)


def clean_seasons(modeled: DataFrame, by_year: bool = False) -> DataFrame:
    """One seasons row per player: the latest year, then the most games played.

    With ``by_year`` every season is kept: one row per (player, year) with the
    most games played in it.
    """
    if by_year:
        return modeled.groupBy("player_id", "year") \
                      .agg(F.max("games_played").alias("games_played"))
    return latest_per_key(modeled, ["player_id"], ["year", "games_played"])


def clean_stadiums(modeled: DataFrame, strict: bool = True, trim: bool = False) -> DataFrame:
    """Splits the location into city and state, renames the station columns and
    types the capacity."""
    city, state = split_location("stadium_location", trim, strict)
    rules = {
        "stadium_city": city,
        "stadium_state": state,
        "stadium_capacity": to_long(strip_thousands("stadium_capacity"), strict),
        "station_id": F.col("STATION"),
        "station_name": F.col("NAME"),
        "latitude": F.col("LATITUDE"),
        "longitude": F.col("LONGITUDE"),
        "elevation": F.col("ELEVATION"),
    }
    return apply_rules(modeled, rules, CLEANED["stadiums"])


CLEANERS = {
    "players": clean_players,
    "defense_stats": clean_defense,
    "passing_stats": clean_passing,
    "receiving_stats": clean_receiving,
    "rushing_stats": clean_rushing,
    "qb_game_logs": clean_qb_games,
    "rb_game_logs": clean_rb_games,
}
