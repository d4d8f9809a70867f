"""Ranked lexical search: the best documents for each query by exact integer scores, with NRA.

The index is split by document: a task holds the postings of its documents, a list per term,
sorted by impact. Lists are only read in that order, never by document (no random access). What
has been read gives every document an interval for its score: at least the impacts seen, at most
these plus the next unread impact of each list in which it has not turned up. Reading goes on
until no other document can enter the best and the intervals of the best have closed, so
membership, order, ties and scores are all final. The bests of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turfline.llm.storage import saved

QUERY_BYTES = 1 << 24   # text of queries answered in one pass over the index
POSTINGS = 1 << 22      # postings that a task sorts and searches at once
PIECE = 1 << 20         # bytes of a text that are cut into terms at once
DEPTH = 256             # postings first read from each list; doubles from then on

# Terms are runs of ASCII letters and digits and all characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32
                   for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, piece by piece."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def indexed(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts): all terms of each text counted, those in ``numbers`` listed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                size, held = 0, Counter()
                for piece in terms(text.as_py() or b""):
                    size += len(piece)
                    held.update(filter(numbers.__contains__, piece))
                sizes.append(size)
                found.append([numbers[t] for t in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


class Lists:
    """The postings of some documents: a list per term with the highest impacts first."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: pa.ListArray, counts: pa.ListArray,
                 total: int, length: int):
        self.ids = ids  # in ascending order, so that the place of a document settles ties
        lists = np.diff(terms.offsets.to_numpy())
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), lists)
        held = counts.flatten().to_numpy().astype(np.int64)
        norm = 100 - 90 + 90 * sizes * total // length
        gains = 1_000_000_000 * held // (1000 * held + 8 * norm[docs])
        term = terms.flatten().to_numpy()
        order = np.lexsort((-gains, term))
        self.docs, self.gains = docs[order], gains[order]
        self.limits = np.flatnonzero(np.append(True, np.diff(term[order]) != 0)) if len(order) else order
        self.at = {t: i for i, t in enumerate(term[order][self.limits].tolist())}
        self.limits = np.append(self.limits, len(order))

    def best(self, weights: dict[int, int], count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``count`` best documents for a query, of those that reach ``floor``."""
        found = np.array([self.at[t] for t in weights if t in self.at], dtype=np.int64)
        weight = np.array([w for t, w in weights.items() if t in self.at], dtype=np.int64)
        begins, ends = self.limits[found], self.limits[found + 1]
        low = np.zeros(len(self.ids), dtype=np.int64)
        alive = np.ones(len(self.ids), dtype=bool)
        read, depth = begins.copy(), DEPTH
        docs, lists = [], []   # what has been read of documents that may still be among the best
        while len(found):
            until = np.minimum(read + depth, ends)
            for i, (a, b) in enumerate(zip(read.tolist(), until.tolist())):
                new, gains = self.docs[a:b], self.gains[a:b]
                if not alive.all():
                    new, gains = new[alive[new]], gains[alive[new]]
                low[new] += weight[i] * gains   # a list holds a document once
                docs.append(new)
                lists.append(np.full(len(new), i, dtype=np.int32))
            read, depth = until, 2 * depth
            bound = np.where(read < ends, weight * self.gains[np.minimum(read, ends - 1)], 0)
            seen, where = np.concatenate(docs), np.concatenate(lists)
            rest = np.full(len(low), bound.sum())
            np.subtract.at(rest, seen, bound[where])
            least = floor
            if len(low) >= count:
                least = max(floor, int(np.partition(low, -count)[-count]))
            alive &= (low + rest >= max(least, 1))
            if not rest[alive].any():
                break
            keep = alive[seen]
            docs, lists = [seen[keep]], [where[keep]]
        places = np.flatnonzero(alive & (low >= max(floor, 1)))
        order = np.lexsort((places, -low[places]))[:count]
        return places[order], low[places[order]]


def _searched(index: DataFrame, queries: list[dict[int, int]], total: int, length: int,
              count: int) -> DataFrame:
    """(query, doc_id, score): the best documents of every task for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).sort_by("doc_id").combine_chunks()
            ids, sizes = table["doc_id"].to_numpy(), table["n_terms"].to_numpy()
            lists = Lists(ids, sizes, *(table[c].chunk(0) for c in ("terms", "counts")), total, length)
            for i, weights in enumerate(queries):
                best, scores = tops[i]
                floor = int(scores[-1]) if len(scores) == count else 0
                places, more = lists.best(weights, count, floor)
                if len(places):
                    best, scores = np.append(best, ids[places]), np.append(scores, more)
                    order = np.lexsort((best, -scores))[:count]
                    tops[i] = best[order], scores[order]

        held, postings = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                postings += len(batch.column(2).flatten())
            if postings >= POSTINGS:
                search(held)
                held, postings = [], 0
        if held:
            search(held)
        found = [(i, doc, score) for i, top in enumerate(tops) for doc, score in zip(*map(np.ndarray.tolist, top))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[k] for row in found], pa.int64()) for k in range(3)], ["query", "doc_id", "score"])

    return index.mapInArrow(run, "query long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[dict[int | None, set[bytes]]]:
    """The terms of the queries, for as many queries at a time as have ``QUERY_BYTES`` of text."""
    block, size = {}, 0
    for item, text in items.orderBy("item_id").toLocalIterator():
        if size >= QUERY_BYTES and item not in block:
            yield block
            block, size = {}, 0
        raw = (text or "").encode()
        block.setdefault(item, set()).update(*terms(raw))
        size += len(raw)
    yield block


def ranked(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``count`` best documents for each item's text.

    With N documents that have a term, L terms in all and df documents with a term, the term's weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. A document with n terms, m = 10 + 90nN div L and tf
    occurrences gets ``weight * (10^9 tf div (1000 tf + 8m))`` for each of the item's distinct terms. Only
    scores above 0 count; ties go to the smaller doc_id. Items without terms have no rows, rows of the same
    item_id are one item with the terms of all. Documents without terms are never found, those
    without a doc_id are not ranked but count in N, L and df; each of repeated rows is ranked.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    answers = None
    for block in _blocks(items.select("item_id", "text")):
        numbers = {term: i for i, term in enumerate(sorted(set().union(*block.values())))}
        index = saved(indexed(docs, numbers), "postings").where("n_terms > 0")
        total, length = index.agg(F.count("*"), F.sum("n_terms")).first()
        holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for t, df in holders.items()}
        queries = [{numbers[t]: weight[numbers[t]] for t in held if numbers[t] in weight}
                   for held in block.values()]
        item_type = items.schema["item_id"].dataType.simpleString()
        names = spark.createDataFrame(list(enumerate(block)), f"query long, item_id {item_type}")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = _searched(index.where("doc_id IS NOT NULL"), queries, total, length or 1, count) \
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        answer = best.join(names, "query").select("item_id", "rank", "doc_id", "score")
        answers = answer if answers is None else answers.union(answer)
    return answers


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents of a table folder that are closest to each benchmark item."""
    return ranked(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
