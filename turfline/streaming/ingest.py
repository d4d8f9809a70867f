"""Streaming ingest of quarterback game logs into the cleaned table.

New files of raw game logs arrive in a landing folder. Each micro-batch is modeled (NULL keys
dropped, projected) and cleaned exactly as the batch jobs do. Rows that the table already holds
are found by their fingerprint among the seasons of the batch, so nothing is kept in memory
between batches, and only those seasons' folders are read. A batch is written to a folder named by
its number: when it is repeated after a stop it replaces itself, so no row is lost or doubled.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from turfline.plans.clean import clean_qb_games
from turfline.schemas import CLEANED, KEYS, MODELED_COLUMNS, STAGING
from turfline.session import checkpoint_root
from turfline.sources.io import create_view

TABLE = "qb_game_logs"


def _write_batch(rows: DataFrame, number: int, target: str) -> None:
    """Adds the rows of one micro-batch that no other batch has brought."""
    spark = rows.sparkSession
    columns = MODELED_COLUMNS[TABLE]
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in KEYS[TABLE]])
    modeled = rows.where(has_key).select(*columns).distinct()
    # The fingerprint is taken before cleaning, which can make different rows equal.
    fingerprint = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    prints = modeled.withColumn("_row", fingerprint)
    try:
        known = _stored(spark, target).where(F.col("batch") != number)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None  # the first batch finds no table yet
    if known is not None:
        seasons = [r[0] for r in modeled.select("year").distinct().collect()]
        known = known.where(F.col("year").isin(seasons)).select("year", "_row")
        prints = prints.join(known, ["year", "_row"], "left_anti")
    cleaned = clean_qb_games(prints, extra=("_row",))
    cleaned.write.mode("overwrite").partitionBy("year").parquet(f"{target}/batch={number}")


def _stored(spark: SparkSession, target: str) -> DataFrame:
    """The table so far, with each row's fingerprint, season folder and batch."""
    added = [StructField("_row", StringType()), StructField("batch", LongType())]
    return spark.read.schema(StructType(CLEANED[TABLE].fields + added)).parquet(target)


def start_game_log_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the stream from ``landing`` (a folder or glob of Parquet files)
    into the Parquet table folder ``target``, keeping progress in ``checkpoint``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(STAGING[TABLE])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda rows, number: _write_batch(rows, number, target))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_game_logs(spark: SparkSession, landing: str, target: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Runs the ingest over everything that has landed and returns the cleaned table."""
    query = start_game_log_ingest(spark, landing, target, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return _stored(spark, target).select(*CLEANED[TABLE].fieldNames())


def stream_game_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streams the quarterback game logs of a table folder into their cleaned table.

    Table and progress lie below the checkpoint root under a name derived from ``root``, so a
    later call goes on where an earlier one stopped. The table can be read in the catalog as
    ``streamed.qb_games``.
    """
    name = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    folder = f"{checkpoint_root(spark)}/qb_game_log_ingest/{name}"
    # A glob makes the file source accept a single-file table as well as a folder.
    landing = f"{root.rstrip('/')}/{TABLE}.parquet*"
    table = ingest_game_logs(spark, landing, f"{folder}/table", f"{folder}/checkpoint")
    columns = ", ".join(f"CAST({name} AS {kind}) AS {name}" for name, kind in table.dtypes)
    create_view(spark, "streamed", "qb_games", f"SELECT {columns} FROM parquet.`{folder}/table`")
    return table
