"""Exact copies of texts, found by merging sorted runs of digests in a tree.

Every part of the table gives a run: its distinct digests in order, each with the smallest
identifier and a count. In each round the runs of ``FAN_IN`` neighbours meet and are merged into
one, until a single run, spread over many tasks, is left. A digest has at most one entry in every
run, so no task ever gathers the copies of a common text, neither on the way up nor when the
results go down the same tree to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.storage import saved

FAN_IN = 16
TEXT = ["text_sha256", "check"]  # what tells texts apart


def normalized(text: Column) -> Column:
    """``text`` with every run of ASCII white space as one space; NULL becomes empty."""
    # A single space is left alone, which spares a replacement per word.
    runs = r"\x20[\x20\x09-\x0D]+|[\x09-\x0D][\x20\x09-\x0D]*"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def merged(entries: DataFrame) -> DataFrame:
    """One entry per run and text from entries with ``run``, the text's keys, ``first``, ``copies``."""
    return entries.groupBy("run", *TEXT).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def exact_copies(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """A row per document: doc_id, keep_id, group_size (long), kept, text_sha256.

    Texts are equal when they are identical after every run of ASCII white space is replaced by one
    space; NULL counts as empty. Texts with equal SHA-256 digests are verified at every level by
    a second, independent hash and their length: where these differ, they stay apart. Of equal
    texts the row with the smallest doc_id is kept, rows without an id come last, and of rows with
    the same id exactly one is kept. Other columns are ignored.
    """
    text = normalized(F.col("text"))
    rows = saved(docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.xxhash64("text", F.length("text")).alias("check"),
        F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("run")), "digests")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    levels = [_run_table(rows.select("run", *TEXT, first.alias("first"), F.lit(1).cast("long").alias("copies")))]
    while runs > 1:
        runs = -(-runs // fan_in)
        levels.append(_run_table(levels[-1].withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))))

    # Only texts with copies go down again; a text without any is its own first.
    found = levels.pop().where("copies > 1")
    while levels:
        below = levels.pop().select("run", *TEXT, F.floor(F.col("run") / fan_in).cast("int").alias("above"))
        found = below.join(found.withColumnRenamed("run", "above"), ["above", *TEXT]).drop("above")
    return rows.join(found, ["run", *TEXT], "left").select(
        "doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def _run_table(entries: DataFrame) -> DataFrame:
    return saved(merged(entries).sortWithinPartitions("run", *TEXT), "digest_runs")


def exact_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The kept document for every document of a table folder, and how many share its text."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))
