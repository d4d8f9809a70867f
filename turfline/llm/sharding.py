"""Shards of near-equal byte size by a histogram sort.

Rows are ordered by a key, and the limits between shards are found without sorting them: every
step counts the exact bytes below evenly spaced candidate limits in each interval still open, over
all partitions, and narrows the interval to the candidates around the wanted total. When the best
candidates meet the tolerance the rows are exchanged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.storage import saved

PROBES = 1024          # candidate limits per interval and step
SLOT_ROWS = 100_000    # rows of a shard that are numbered together


def _between(low: int, high: int) -> Column:
    return (F.col("_key") >= low) & (F.col("_key") < high)


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The ``shards - 1`` keys at which new shards begin.

    ``rows`` has ``_key`` (long, 0 or more) and ``_bytes``. Only interval limits and one count per
    interval and candidate, at most ``shards * PROBES`` numbers, reach the driver.
    """
    total, top = rows.agg(F.sum("_bytes"), F.max("_key")).first()
    if total is None:
        return []
    wanted = [total * (i + 1) / shards for i in range(shards - 1)]
    allowed = tolerance * total / shards
    # Per limit: its interval of keys and the bytes below the interval's start.
    state = [(0, top + 1, 0)] * (shards - 1)
    found: dict[int, int] = {}
    while len(found) < shards - 1:
        intervals = sorted({state[i] for i in range(shards - 1) if i not in found})
        steps = [max(1, -(-(high - low) // PROBES)) for low, high, _ in intervals]
        cell = reduce(lambda other, x: F.when(_between(x[1][0], x[1][1]), F.struct(
            F.lit(x[0]).alias("interval"),
            F.floor((F.col("_key") - x[1][0]) / F.lit(steps[x[0]])).alias("probe"))).otherwise(other),
            enumerate(intervals), F.lit(None))
        counts = rows.groupBy(cell.alias("cell")).agg(F.sum("_bytes").alias("bytes")) \
            .where("cell IS NOT NULL").select("cell.*", "bytes").collect()
        by_interval: dict[int, list] = {}
        for row in sorted(counts):
            by_interval.setdefault(row["interval"], []).append((row["probe"], row["bytes"]))
        for i in range(shards - 1):
            if i in found:
                continue
            k = intervals.index(state[i])
            low, high, below = intervals[k]
            for probe, size in by_interval.get(k, []):
                start, end = low + probe * steps[k], min(high, low + (probe + 1) * steps[k])
                if below + size >= wanted[i]:
                    break
                below += size
            under, over = wanted[i] - below, below + size - wanted[i]
            if min(under, over) <= allowed or end - start == 1:
                found[i] = start if under < over else end
            else:
                state[i] = (start, end, below)
    return [found[i] for i in range(shards - 1)]


def sharded(rows: DataFrame, size: str, key: Column, shards: int, tolerance: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2 ... in each shard).

    The shards take consecutive ranges of ``key`` and have near-equal sums of ``size``: each limit
    is off by at most ``tolerance`` of a shard's size or half a row. ``key`` must be a long of 0 to
    2^52; rows of equal key stay in one shard, so it should tell rows apart. NULL sizes count as 0,
    NULL keys as the key 0. An empty table gives no row.
    """
    rows = saved(rows.withColumn("_key", F.coalesce(key, F.lit(0)).cast("long"))
                 .withColumn("_bytes", F.coalesce(F.col(size), F.lit(0)).cast("long")), "shard_rows")
    limits = splitters(rows.select("_key", "_bytes"), shards, tolerance)
    shard = reduce(lambda a, b: a + b, [(F.col("_key") >= x).cast("int") for x in limits], F.lit(0))
    rows = rows.withColumn("shard", shard)
    # Slots are numbered in parts of bounded size, so that no task holds a whole shard.
    parts = rows.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / SLOT_ROWS).alias("_parts"))
    return numbered(rows.join(F.broadcast(parts), "shard")
                    .withColumn("_part", F.pmod(F.xxhash64("_key"), "_parts"))) \
        .drop("_key", "_bytes", "_parts", "_part")


def numbered(rows: DataFrame) -> DataFrame:
    """Adds ``slot``: a number within the shard, from its ``_part`` and the place in that."""
    counts = rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = counts.select(
        F.col("shard"), F.col("_part"),
        F.expr("sum(_rows) OVER (PARTITION BY shard ORDER BY _part) - _rows").alias("_before"))
    place = F.expr("row_number() OVER (PARTITION BY shard, _part ORDER BY _key) - 1")
    return rows.withColumn("_place", place).join(before, ["shard", "_part"]) \
        .withColumn("slot", (F.col("_before") + F.col("_place")).cast("long")).drop("_before", "_place")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a table folder in 24 shards of near-equal byte size.

    A document weighs its text's UTF-8 bytes plus 8. The key is the hash of the text followed by
    that of the ``doc_id``, so copies lie side by side and yet can be split between shards.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    key = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text_crc32", "size"), 40), 28) \
        + F.shiftrightunsigned(F.xxhash64("doc_id"), 36)
    return sharded(docs, "size", key, shards=24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
