"""Table-level operators shared by the modeling, cleaning and report jobs.

Each takes and returns DataFrames and is made only of built-in operators, so
Catalyst plans it as a whole: projections fuse, filters reach the scan and
aggregations split into partial and final steps around one exchange.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turfline.functions.cleaners import rounded_mean, ten_thousandths


def apply_rules(df: DataFrame, rules: Mapping[str, Column], schema: StructType) -> DataFrame:
    """Projects ``df`` onto ``schema`` in one ``select``.

    A field with a rule takes the rule's expression; other fields pass through
    from ``df`` or, when ``df`` lacks them, are NULL. Every field is cast to its
    declared type, so the result has exactly the declared schema.
    """
    present = set(df.columns)
    exprs = []
    for field in schema.fields:
        if field.name in rules:
            expr = rules[field.name]
        elif field.name in present:
            expr = F.col(field.name)
        else:
            expr = F.lit(None)
        exprs.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*exprs)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Casts ``df``'s columns to ``schema`` (missing fields become NULL)."""
    return apply_rules(df, {}, schema)


def model_entity(df: DataFrame, keys: Iterable[str], columns: Iterable[str]) -> DataFrame:
    """Drops rows with a NULL key, projects, and removes exact repeats.

    Repeats are judged on the whole projected row (NULLs equal), never on the
    key alone, so rows that share a key but differ elsewhere all survive.
    """
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return df.where(cond).select(*columns).distinct()


def latest_per_key(df: DataFrame, keys: Iterable[str], order: Iterable[str]) -> DataFrame:
    """Keeps, per key, the row that is greatest on ``order`` (NULL lowest).

    Written as a grouped ``max`` of a struct rather than a ranked window: the
    hash aggregate combines rows map-side before the shuffle, so a key holding
    a large share of the rows costs one partial row per task instead of one
    oversized sort in a single task. Rows that tie on every ``order`` column
    must be identical in the remaining columns for the result to be determined.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]) \
              .select(*df.columns)


def above_mean(df: DataFrame, column: str, population: DataFrame | None = None,
               below: bool = False) -> DataFrame:
    """Rows strictly above (or below) the mean of ``column`` over ``population``.

    The mean is an uncorrelated scalar subquery: Spark computes it once with a
    partial/final aggregate and compares every row to it, with no join and no
    round trip through the driver.
    """
    population = df if population is None else population
    mean = population.select(F.avg(column)).scalar()
    cond = F.col(column) < mean if below else F.col(column) > mean
    return df.where(cond)


def top_k(df: DataFrame, by: str, k: int, tie_break: str) -> DataFrame:
    """The ``k`` rows largest on ``by``, ties broken by ``tie_break`` ascending.

    Plans as a per-partition top-k followed by one merge of ``k`` rows per
    partition (``TakeOrderedAndProject``), never a full sort.
    """
    return df.orderBy(F.col(by).desc(), F.col(tie_break).asc()).limit(k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenates by column name, keeping repeats."""
    return reduce(DataFrame.unionByName, dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Concatenates by column name and removes exact repeats."""
    return union_all(*dfs).distinct()


def join_on_date(logs: DataFrame, games: DataFrame, same_season: bool = True,
                 log_date: str = "game_date", game_date: str = "schedule_date") -> DataFrame:
    """Pairs every log row with every game on the same date (and season).

    A row matches all games of that day, not only its own. NULL never matches.
    """
    cond = logs[log_date] == games[game_date]
    if same_season:
        cond = cond & (logs["year"] == games["schedule_season"])
    return logs.join(games, cond, "inner")


def games_per_day(games: DataFrame, condition: Column | None = None,
                  same_season: bool = True) -> DataFrame:
    """Counts games per date (and season) that meet ``condition``.

    Report queries that average a log statistic over every (log row, game)
    pair can join to this instead of to the games themselves: each log row
    then carries its number of pairs as a weight, and the join never
    multiplies rows.
    """
    if condition is not None:
        games = games.where(condition)
    keys = ["schedule_date"] + (["schedule_season"] if same_season else [])
    return games.where(F.col("schedule_date").isNotNull()) \
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("_pairs"))


def weighted_pairs(logs: DataFrame, day_counts: DataFrame, same_season: bool = True) -> DataFrame:
    """Log rows that have at least one matching game, with their pair count."""
    cond = logs["game_date"] == day_counts["schedule_date"]
    if same_season:
        cond = cond & (logs["year"] == day_counts["schedule_season"])
    return logs.join(day_counts, cond, "inner")


def pair_mean(value: Column | str, weight: Column | str = "_pairs",
              scale: int | None = None) -> Column:
    """Mean of ``value`` over weighted rows, ignoring NULL values.

    Equal to the plain mean over the rows repeated ``weight`` times. With
    ``scale`` it is summed exactly and rounded once to so many decimals.
    """
    value = F.col(value) if isinstance(value, str) else value
    weight = F.col(weight) if isinstance(weight, str) else weight
    if scale is not None:
        whole = weight.cast("decimal(18,0)")
        return rounded_mean(F.sum(ten_thousandths(value) * whole),
                            F.sum(F.when(value.isNotNull(), whole)), scale)
    return F.sum(value * weight).cast("double") / F.sum(F.when(value.isNotNull(), weight))
