"""Removal of multi-line chunks that repeat over the corpus.

Every two (or more, if asked) successive lines of a text that are not blank, with the blank ones between them, form a
chunk, so chunks overlap and depend on no other lines. Of equal chunks all but the first are removed. Their union is every run of lines that occurs earlier, from its first
to its last line, wherever it lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.repeated_passages import rewritten
from turfline.llm.storage import keyed


def chunks(text: str, least_lines: int = 2) -> Iterator[tuple[int, int, str]]:
    """(first line, lines, text) of every chunk of ``least_lines`` lines that are not blank."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    for first, last in zip(filled, filled[least_lines - 1:]):
        yield first, last + 1 - first, "\n".join(lines[first:last + 1])


def repeated_chunks(docs: DataFrame, least_lines: int = 2) -> DataFrame:
    """(doc_id, first_line, n_lines) of every chunk that also occurs earlier: in a smaller
    ``doc_id`` or further up, not overlapping it.

    What a batch of documents holds several times is settled there, byte by byte, so a chunk is
    shuffled once per batch however many documents have it. Between batches the SHA-256 digests of
    the bytes are compared, and no text is moved.
    """
    found = "chunk binary, doc_id long, first_line int, n_lines int"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[str, tuple] = {}
            rows, open_rows = [], []
            ids = batch.column(0).to_pylist()
            for i in sorted(range(len(ids)), key=ids.__getitem__):
                text = batch.column(1)[i].as_py()
                if not text or "\n" not in text:
                    continue
                for start, count, body in chunks(text, least_lines):
                    doc, end = first.setdefault(body, (ids[i], start + count))
                    if doc == ids[i] and start < end:
                        open_rows.append((body, doc, start, count))
                    else:
                        rows.append((None, ids[i], start, count))
            for body, doc, start, count in open_rows:
                rows.append((hashlib.sha256(body.encode()).digest(), doc, start, count))
            yield _batch(rows, [pa.binary(), pa.int64(), pa.int32(), pa.int32()],
                         ["chunk", "doc_id", "first_line", "n_lines"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, end = None, None, 0
        for batch in batches:
            rows = []
            for chunk, doc, start, count in zip(*(c.to_pylist() for c in batch.columns)):
                if chunk is None:
                    rows.append((doc, start, count))
                    continue
                if chunk != key:
                    key, first, end = chunk, doc, start + count
                if doc != first or start >= end:
                    rows.append((doc, start, count))
            yield _batch(rows, [pa.int64(), pa.int32(), pa.int32()],
                         ["doc_id", "first_line", "n_lines"])

    parts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(split, found)
    spread = F.when(F.col("chunk").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("chunk"))
    return parts.repartition(spread).sortWithinPartitions("chunk", "doc_id", "first_line") \
        .mapInArrow(compare, "doc_id long, first_line int, n_lines int")


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def without_repeated_chunks(docs: DataFrame, least_lines: int = 2) -> DataFrame:
    """``docs`` with repeated multi-line chunks removed, and ``lines_removed`` (long).

    Of equal chunks the one in the document with the smallest ``doc_id`` stays, further up first.
    A copy of a whole text loses all its chunks of several lines and may end up empty; its row
    stays. NULL stays NULL, texts of one line never change, single lines are never removed.
    Rows with the same ``doc_id`` are told apart, those without one come last. All columns are kept as they are but for ``text``.
    """
    docs = keyed(docs)
    rows = docs.select(F.col("_row").alias("doc_id"), "text")
    removed = repeated_chunks(rows, least_lines).groupBy(F.col("doc_id").alias("_holder")).agg(
        F.sort_array(F.collect_list(F.struct("first_line", "n_lines"))).alias("_chunks"))
    joined = docs.join(removed, F.col("_row") == F.col("_holder"), "left").drop("_holder", "_row")
    joined = joined.withColumn("lines_removed", F.coalesce(
        F.expr("""aggregate(_chunks, struct(0L AS n, 0 AS at), (s, c) -> struct(
            s.n + greatest(0, c.first_line + c.n_lines - greatest(s.at, c.first_line)) AS n,
            greatest(s.at, c.first_line + c.n_lines) AS at), s -> s.n)"""), F.lit(0).cast("long")))
    return rewritten(joined, "_chunks", _cut_lines)


def _cut_lines(texts: pa.Array, chunks_removed: list[list[dict]]) -> list[str]:
    out = []
    for text, cuts in zip(texts.to_pylist(), chunks_removed):
        lines, kept, at = text.split("\n"), [], 0
        for cut in cuts:
            kept += lines[at:cut["first_line"]]
            at = max(at, cut["first_line"] + cut["n_lines"])
        out.append("\n".join(kept + lines[at:]))
    return out


def documents_without_repeated_chunks(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a table folder without the line chunks that earlier ones hold."""
    return without_repeated_chunks(spark.read.parquet(f"{root}/documents.parquet"))
