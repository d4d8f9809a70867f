"""Saving intermediate tables on storage that every executor shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turfline.sources.io import saved


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``: a number of its own for every row, also where ``doc_id`` is repeated or
    NULL. It grows with ``doc_id``; rows without one come last.

    Where every row has a ``doc_id`` of its own, that is the number. Only otherwise are the rows
    sorted, numbered and saved.
    """
    number = F.col("doc_id").cast("long")
    shared = docs.groupBy(number.alias("id")).count().where("id IS NULL OR count > 1")
    if shared.isEmpty():
        return docs.withColumn("_row", number)
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return saved(ordered.withColumn("_row", F.monotonically_increasing_id()), "keyed_rows")
