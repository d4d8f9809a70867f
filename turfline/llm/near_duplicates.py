"""Near-duplicate documents: SetSketch registers, banded, estimated jointly, then verified.

Each document's set of word shingles is summarised by registers that hold exponentially spaced,
truncated minima (a SetSketch). Sketches of parts merge by a maximum, and equal registers are as
likely as the sets are similar, so bands of registers bring similar documents together. Within a
band's bucket a joint likelihood estimate of the similarity sorts out most pairs, and what is
left is confirmed on the full shingle sets.

Documents with equal sets are one node from the start. Buckets of any size are compared in
blocks of bounded size. The first round takes only as many links from a block as join its groups,
so a large group of copies grows together with few verifications. The last round gathers the full
sets of all documents that may still have a link to another group and compares them where they
lie, so no link that could join two groups is left out and no list of pairs is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.graph import components
from turfline.llm.storage import saved
from turfline.llm.words import BASE, distinct, mix, shingle_sets

BAND_ROWS, BANDS = 5, 30
REGISTERS = BAND_ROWS * BANDS
SPACING = 1.1          # base of the register scale
TOP = 3.0              # registers are 0 for minima above exp(TOP)
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 32, REGISTERS, dtype=np.uint32) | np.uint32(1)
BLOCK = 1024           # documents of a bucket that one comparison takes from either side
PAIRS = 1 << 16        # pairs estimated at once
MARGIN = 0.13          # about four standard errors of the estimate
CELL = 1 << 20         # shingles, twice as many of which are compared in full at a time


def sketch(shingle_hashes: np.ndarray) -> np.ndarray:
    """The SetSketch registers (bytes) of a set of 64-bit shingle hashes.

    The minimum of hashed shingles is exponential with the set's size as its rate; the register
    is its place on a logarithmic scale. The registers of a union are the larger ones of the
    parts' registers.
    """
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    low = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, np.min(low[i:i + 512, None] * MULTIPLIERS, axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip((TOP - np.log(exponential)) / np.log(SPACING), 0, 255).astype(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches with known set sizes.

    With sizes scaled to ``u + v = 1``, a register of the first set is larger with probability
    ``p(u - v J)`` and smaller with ``p(v - u J)``, where ``p(x) = -log_b(1 - x (b-1)/b)``.
    """
    more, less = np.sum(a > b, axis=1)[:, None], np.sum(a < b, axis=1)[:, None]
    same = a.shape[1] - more - less
    u = (n_a / (n_a + n_b))[:, None]
    rows, tiny = np.arange(len(a)), 1e-12

    def p(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)

    def best(grid: np.ndarray) -> np.ndarray:
        first, second = p(u - (1 - u) * grid), p(1 - u - u * grid)
        fit = more * np.log(first + tiny) + less * np.log(second + tiny) \
            + same * np.log(np.maximum(1 - first - second, tiny))
        return grid[rows, np.argmax(fit, axis=1)][:, None]

    # The likelihood has one peak, so a coarse grid and a fine one around its best value find it.
    most = np.minimum(u / (1 - u), (1 - u) / u)
    coarse = best(np.linspace(0, 1, 11)[None, :] * most)
    return best(np.clip(coarse + np.linspace(-0.1, 0.1, 21)[None, :] * most, 0, most))[:, 0]


def forest(a: np.ndarray, b: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Indices of the links of a spanning forest that prefers heavy links.

    In each round every group takes its heaviest link to another one (Boruvka's method).
    """
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    order = np.argsort(-weight, kind="stable")
    a, b = ends[:len(weight)][order], ends[len(weight):][order]
    group, left, chosen = np.arange(len(names)), np.arange(len(order)), []
    while True:
        left = left[group[a[left]] != group[b[left]]]
        if not len(left):
            return order[np.concatenate(chosen)] if chosen else order[:0]
        first = np.full(len(names), len(order))
        np.minimum.at(first, group[a[left]], left)
        np.minimum.at(first, group[b[left]], left)
        links = np.unique(first[first < len(order)])
        chosen.append(links)
        while True:  # spread the smallest name over the links just taken
            x, y = group[a[links]], group[b[links]]
            if np.array_equal(x, y):
                break
            parent = np.arange(len(names))
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            group = parent[group]


# --- documents to nodes ---------------------------------------------------------

def document_sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, registers) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, marks, registers = [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                marks.append(int(np.sum(mix(found ^ np.uint64(BASE)))) ^ len(found))
                registers.append(sketch(found).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.array(np.array(marks, dtype=np.uint64).view(np.int64)),
                 pa.array(registers, pa.binary())],
                ["doc_id", "n_shingles", "set_hash", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash long, registers binary")


def _buckets(nodes: DataFrame) -> DataFrame:
    """(node, band, bucket, blocks, block) for every band bucket that holds two nodes or more."""
    bands = F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", i * BAND_ROWS + 1, BAND_ROWS))
        for i in range(BANDS)])
    keys = nodes.select("node", F.posexplode(bands).alias("band", "bucket"))
    held = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    return keys.join(held, "bucket").select(
        "node", "band", "bucket", blocks.alias("blocks"),
        F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))


def _undecided(members: DataFrame) -> DataFrame:
    """The buckets whose members are not all in one group yet."""
    return members.groupBy("bucket").agg(F.min("component").alias("least"),
                                         F.max("component").alias("most")) \
        .where("least < most").select("bucket")


# --- comparing a bucket's members ---------------------------------------------------

def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Joins and cuts sorted batches so that each table holds whole groups of ``keys``."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        last = np.ones(table.num_rows, dtype=bool)
        for key in keys:
            column = table.column(key).to_numpy()
            last &= column == column[-1]
        cut = table.num_rows - int(np.argmin(last[::-1])) if not last.all() else 0
        if cut:
            yield table.slice(0, cut).combine_chunks()
        rest = table.slice(cut)
    if rest is not None:
        yield rest.combine_chunks()


def _pairs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i < j) of rows within groups, at most about ``PAIRS`` + one row's at a time."""
    rows = int(np.sum(sizes))
    ends = np.repeat(starts + sizes, sizes)
    left = ends - np.arange(rows) - 1
    total = np.cumsum(left)
    begin = 0
    while begin < rows:
        before = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, before + PAIRS, "right")))
        count = left[begin:end]
        i = np.repeat(np.arange(begin, end), count)
        yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)
        begin = end


def _dealt(members: DataFrame) -> DataFrame:
    """The rows of ``members`` once for each pair of blocks (low, high) that they take part in,
    each bucket and pair of blocks whole and in one task.

    ``members`` has node, component, n_shingles, registers, band, bucket, blocks and block.
    """
    other = F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    dealt = members.select("*", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    return dealt.select("bucket", "low", "high", "block", "band", "node", "component",
                        "n_shingles", "registers") \
        .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")


def likely_pairs(table: pa.Table, threshold: float, least: float, first_band: bool) \
        -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows (i, j) of one bucket and different groups whose estimated similarity is ``least`` or
    more: the table's columns, the number of each row's bucket, i, j and the estimates.

    With ``first_band`` a pair counts only in the first band that the two share.
    """
    col = {c: table.column(c).to_numpy() for c in table.column_names if c != "registers"}
    regs = np.frombuffer(b"".join(table.column("registers").to_pylist()), dtype=np.uint8) \
        .reshape(-1, REGISTERS)
    new = np.append(True, np.any([np.diff(col[k]) != 0 for k in ("bucket", "low", "high")], axis=0))
    starts = np.flatnonzero(new)
    none = np.zeros(0, dtype=np.int64)
    out = [(none, none, none.astype(float))]
    for i, j in _pairs(starts, np.diff(np.append(starts, table.num_rows))):
        n_i, n_j = col["n_shingles"][i], col["n_shingles"][j]
        keep = (col["component"][i] != col["component"][j]) \
            & ((col["low"][i] == col["high"][i]) | (col["block"][i] != col["block"][j])) \
            & (np.minimum(n_i, n_j) >= threshold * np.maximum(n_i, n_j))
        i, j = i[keep], j[keep]
        same = regs[i] == regs[j]
        keep = np.sum(same, axis=1) >= (least - 0.1) * REGISTERS
        i, j, same = i[keep], j[keep], same[keep]
        if not len(i):
            continue
        near = similarity(regs[i], regs[j], col["n_shingles"][i], col["n_shingles"][j])
        keep = near >= least
        if first_band:
            shared = np.all(same.reshape(len(i), BANDS, BAND_ROWS), axis=2)
            keep &= np.argmax(shared, axis=1) == col["band"][i]
        out.append((i[keep], j[keep], near[keep]))
    return col, np.cumsum(new) - 1, *(np.concatenate(x) for x in zip(*out))


def likely_links(members: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of nodes that look similar: of each block only as many as join its groups, the
    most similar ones first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            col, bucket, i, j, near = likely_pairs(table, threshold, threshold, False)
            # Groups of different buckets have nothing to do with each other.
            _, group = np.unique(col["component"], return_inverse=True)
            group = group + bucket * np.int64(table.num_rows)
            links = forest(group[i], group[j], near)
            a, b = col["node"][i[links]], col["node"][j[links]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                             ["a", "b"])

    return _dealt(members).mapInArrow(run, "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, width: int, threshold_percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough: 100 |A and B| >= percent |A or B|."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), width),
                            shingle_sets(batch.column(3), width)):
                either = len(distinct(np.concatenate([x, y])))
                keep.append(100 * (len(x) + len(y) - either) >= threshold_percent * either > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(run, "a long, b long")


# --- what the estimate leaves open ---------------------------------------------------

def undecided_nodes(members: DataFrame, threshold: float) -> DataFrame:
    """(cell, node, component): nodes with a partner in another group that the estimate does not
    rule out, up to ``MARGIN`` below the threshold.

    Both nodes of such a pair are in one ``cell``. A cell takes its nodes from one bucket and has
    about ``2 * CELL`` shingles at most, or two nodes. The pairs themselves are not returned: a
    dense group has far more of them than nodes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket", "low", "high"]):
            col, _, i, j, _ = likely_pairs(table, threshold, threshold - MARGIN, True)
            part = np.cumsum(col["n_shingles"]).astype(np.uint64) // np.uint64(CELL)
            block = mix((col["low"].astype(np.int64) << 32 | col["high"]).astype(np.uint64))
            cell = mix(mix(col["bucket"].view(np.uint64)[i] + block[i] + part[i]) + part[j])
            cells, number = np.unique(cell, return_inverse=True)
            ends = np.unique(np.concatenate([number, number]) * table.num_rows + np.concatenate([i, j]))
            row = ends % table.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(cells[ends // table.num_rows].view(np.int64)), pa.array(col["node"][row]),
                 pa.array(col["component"][row])], ["cell", "node", "component"])

    return _dealt(members).mapInArrow(run, "cell long, node long, component long")


def joining_pairs(sets: list[np.ndarray], group: np.ndarray, threshold_percent: int) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets that join all groups that similar sets can join."""
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    mark, group, links = np.zeros(len(known), dtype=bool), group.copy(), []
    for i in range(len(sets) - 1):
        if np.all(group[i + 1:] == group[i]):
            continue
        mine, later = numbers[starts[i]:starts[i + 1]], starts[i + 1]
        mark[mine] = True
        common = np.add.reduceat(mark[numbers[later:]], starts[i + 1:] - later, dtype=np.int64)
        mark[mine] = False
        near = 100 * common >= threshold_percent * (sizes[i] + sizes[i + 1:] - common)
        for j in (np.flatnonzero(near) + i + 1).tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def remaining_links(nodes: DataFrame, texts: DataFrame, width: int, threshold_percent: int) -> DataFrame:
    """Links (a, b) that join the groups of ``nodes`` (cell, node, component) wherever two of a
    cell are similar by their full shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell"]):
            cell, node, component = (table.column(i).to_numpy() for i in range(3))
            limits = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            sets = list(shingle_sets(table.column(3).combine_chunks(), width))
            links = [(low + i, low + j) for low, high in zip(limits[:-1], limits[1:])
                     for i, j in joining_pairs(sets[low:high], component[low:high], threshold_percent)]
            ends = np.array(links, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(node[ends[:, 0]]), pa.array(node[ends[:, 1]])],
                                             ["a", "b"])

    return nodes.join(texts, "node").select("cell", "node", "component", "text") \
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold_percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents: (doc_id, n_shingles, component_id, kept).

    Two documents are linked when at least ``threshold_percent`` % of the distinct shingles that
    either has are common to both; a shingle is ``width`` successive words, A-Z as a-z. A text
    with fewer words has its whole sequence as its one shingle. A NULL text or one without words
    has no shingle and stays alone. ``component_id`` is the smallest ``doc_id`` reachable by
    links, and only that document is ``kept``. ``doc_id`` must be unique and not NULL; other
    columns are ignored. An empty table gives an empty result.
    """
    threshold = threshold_percent / 100
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(document_sketches(docs, width), "document_sketches")
    with_words = sketches.where("n_shingles > 0")
    nodes = with_words.groupBy("set_hash", "n_shingles").agg(
        F.min(F.struct("doc_id", "registers")).alias("first")) \
        .select("set_hash", "n_shingles", F.col("first.doc_id").alias("node"), "first.registers")
    nodes = saved(nodes, "document_sets")
    buckets = saved(_buckets(nodes), "sketch_buckets")
    shared = buckets.select("node").distinct()
    texts = saved(docs.join(shared.withColumnRenamed("node", "doc_id"), "doc_id")
                  .withColumnRenamed("doc_id", "node"), "candidate_texts")

    members = buckets.join(nodes.drop("set_hash"), "node")
    links = saved(confirmed(likely_links(members.withColumn("component", F.col("node")), threshold),
                            texts, width, threshold_percent), "similar_documents")
    groups = saved(components(links), "document_groups")
    members = members.join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    open_nodes = undecided_nodes(members.join(_undecided(members), "bucket"), threshold)
    more = saved(remaining_links(open_nodes, texts, width, threshold_percent), "similar_documents")
    groups = saved(components(links.union(more)), "document_groups")

    members = with_words.join(nodes.select("set_hash", "n_shingles", "node"), ["set_hash", "n_shingles"]) \
        .join(groups, "node", "left") \
        .select("doc_id", F.coalesce("component", "node").alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(members, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents in a table folder, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), width=4)
