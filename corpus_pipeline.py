"""From raw documents to training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.line_chunks import without_repeated_chunks
from turfline.llm.near_duplicates import near_duplicates
from turfline.llm.packing import packed
from turfline.llm.quality_rules import good_documents
from turfline.llm.repeated_passages import repeated_passages, without_passages
from turfline.llm.storage import keyed, saved


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Removes blocks of lines that an earlier document has, and documents of which nothing is left."""
    cut = without_repeated_chunks(docs)
    return _recounted(cut.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")).drop("lines_removed"))


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    docs = keyed(docs)
    rows = docs.select(F.col("_row").alias("doc_id"), "text")
    kept = near_duplicates(rows).where("kept").select(F.col("doc_id").alias("_row"))
    return docs.join(kept, "_row", "left_semi").drop("_row")


def passage_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts out passages that an earlier document has, word for word or nearly so."""
    docs = keyed(docs).withColumnRenamed("doc_id", "_id").withColumnRenamed("_row", "doc_id")
    cut = without_passages(docs, repeated_passages(docs))
    return _recounted(cut.drop("doc_id").withColumnRenamed("_id", "doc_id"))


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the tokens of what is left into sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(docs, tokenizer, end_id=1, keep_ids=True)


STAGES = [("quality_rules", quality), ("line_dedup", line_dedup), ("near_dedup", near_dedup),
          ("passage_dedup", passage_dedup), ("packing", packing)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents of a table folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name)
    return docs
