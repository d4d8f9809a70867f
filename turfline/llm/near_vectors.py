"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has a codebook of its own, and every pair of codewords is a cell of a
grid, so few codewords make many cells. Every vector is stored in its cell and visits the nearest
cells in the order of their distance, as many as a near-duplicate needs to be met with the target
recall. Vectors that meet are compared exactly. Two near-duplicates are found when either of them
visits the other's cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.graph import components
from turfline.llm.near_duplicates import forest, whole_groups
from turfline.llm.storage import saved

SAMPLE = 10_000        # vectors that the codebooks are fitted on, at most
CELL = 800             # vectors in a cell, on average
MOST_WORDS = 1024      # codewords of a half
RECALL = 0.95          # for a pair just at the threshold, from either side
BLOCK = 2048           # vectors that one comparison takes from either side
RANKED = 1 << 21       # distances to cells that are ranked at once


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of unit length, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centres of ``size`` clusters by Lloyd's algorithm."""
    random = np.random.default_rng(3)
    centres = points[random.choice(len(points), min(size, len(points)), replace=False)]
    for _ in range(15):
        nearest = np.argmin(squared(points, centres), axis=1)
        for k in range(len(centres)):
            if np.any(nearest == k):
                centres[k] = points[nearest == k].mean(axis=0)
    return centres


def squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.sum(points ** 2, axis=1)[:, None] - 2 * points @ centres.T + np.sum(centres ** 2, axis=1)


def nearest_cells(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """The ``count`` nearest cells of every vector, nearest first.

    With both halves' codewords sorted by distance, the cell of the i-th and j-th (from 1) has
    ``i * j - 1`` cells before it, so only pairs with ``i * j <= count`` can be among them.
    """
    i, j = np.array([(i, j) for i in range(min(count, len(books[0])))
                     for j in range(min(count // (i + 1), len(books[1])))]).T
    step = max(1, RANKED // len(i))
    return np.concatenate([_ranked(rows[low:low + step], books, i, j, count) for low in range(0, len(rows), step)])


def _ranked(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], i: np.ndarray, j: np.ndarray,
            count: int) -> np.ndarray:
    half = rows.shape[1] // 2
    far = [squared(part, book) for part, book in zip((rows[:, :half], rows[:, half:]), books)]
    order = [np.argsort(d, axis=1, kind="stable") for d in far]
    at = np.arange(len(rows))[:, None]
    first, second = order[0][:, i], order[1][:, j]
    best = np.argsort(far[0][at, first] + far[1][at, second], axis=1, kind="stable")[:, :count]
    return (first * len(books[1]) + second)[at, best]


def visits_needed(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], threshold: float) -> int:
    """How many cells to visit so that vectors just similar enough are met with ``RECALL``,
    measured on vectors moved away in random directions."""
    noise = np.random.default_rng(4).standard_normal(rows.shape)
    noise -= np.sum(noise * rows, axis=1, keepdims=True) * rows
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    moved = threshold * rows + np.sqrt(1 - threshold ** 2) * noise
    home, half = nearest_cells(moved, books, 1)[:, 0], rows.shape[1] // 2
    first, second = squared(rows[:, :half], books[0]), squared(rows[:, half:], books[1])
    place = []
    for a, b, cell in zip(first, second, home):
        cells = np.add.outer(a, b).ravel()
        place.append(np.count_nonzero(cells < cells[cell]))
    return int(np.quantile(place, RECALL, method="higher")) + 1


def compare(table: pa.Table, threshold: float) -> tuple[np.ndarray, ...]:
    """Links in one block: (node, linked vectors) and a spanning forest of the links."""
    member = table.column("is_member").to_numpy(zero_copy_only=False)
    stored, visitors = table.filter(pa.array(member)), table.filter(pa.array(~member))
    ids, weight, home = ([t.column(c).to_numpy() for t in (stored, visitors)]
                         for c in ("node", "copies", "home"))
    if not stored.num_rows or not visitors.num_rows:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    near = matrix(visitors.column("embedding")) @ matrix(stored.column("embedding")).T >= threshold
    q, m = np.nonzero(near)
    q, m = q[ids[1][q] != ids[0][m]], m[ids[1][q] != ids[0][m]]
    # A stored vector counts this link itself if it visits the other's cell.
    seen = stored.column("visits").combine_chunks()
    cells = seen.flatten().to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(seen)), len(cells) // len(seen))
    alone = ~np.isin(m * (1 << 32) + home[1][q], owner * (1 << 32) + cells)
    nodes = np.concatenate([ids[1][q], ids[0][m[alone]]])
    linked = np.concatenate([weight[0][m], weight[1][q[alone]]])
    names, at = np.unique(nodes, return_inverse=True)
    counts = np.bincount(at, linked, len(names)).astype(np.int64)
    links = forest(ids[1][q], ids[0][m], np.zeros(len(q)))
    return names, counts, ids[1][q[links]], ids[0][m[links]]


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Groups of near-duplicate vectors: (vec_id, n_links, component_id, kept).

    Vectors of the same length are linked when their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reachable by links and only that vector is ``kept``. Vectors that are NULL or
    zero, that hold NULL or non-finite numbers or that have no ``vec_id`` link with nothing. Rows with
    the same ``vec_id`` count as vectors of their own. Equal vectors are compared once; other columns
    are ignored. Every length has an index of its own, fitted on at most ``SAMPLE`` vectors, but every
    vector is stored, visits and is visited. Vectors of a rare length share one cell.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = vectors.where("vec_id IS NOT NULL").where(F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) "
        "AND exists(embedding, x -> x <> 0)"))
    nodes = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"),
                                                  F.count(F.lit(1)).alias("copies")), "distinct_vectors")
    # Only lengths whose vectors fill more than a cell come to the driver.
    common = nodes.groupBy(F.size("embedding").alias("length")).count().where(F.col("count") > CELL).collect()
    grids = {}
    for length, number in common:
        rows = matrix(nodes.where(F.size("embedding") == length).orderBy(F.xxhash64("node")).limit(SAMPLE)
                      .select("embedding").toArrow().column(0))
        size = min(MOST_WORDS, int(np.ceil(np.sqrt(number / CELL))))
        books = (codebook(rows[:, :length // 2], size), codebook(rows[:, length // 2:], size))
        grids[length] = len(grids) * MOST_WORDS ** 2, books, visits_needed(rows[:2000], books, threshold)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                cells = np.full((part.num_rows, 1), -length)
                if length in grids:
                    first, books, count = grids[length]
                    cells = first + nearest_cells(matrix(part.column(0)), books, count)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))],
                    ["embedding", "node", "copies", "visits"])

    kind = dict(nodes.dtypes)["embedding"]
    placed = saved(nodes.mapInArrow(
        visit, f"embedding {kind}, node long, copies long, visits array<int>")
        .withColumn("home", F.col("visits")[0]), "placed_vectors")
    met = _blocks(placed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell", "stored", "visiting"]):
            keys = np.stack([table.column(i).to_numpy() for i in range(3)])
            first = np.append(np.flatnonzero(np.append(True, np.any(np.diff(keys) != 0, axis=0))),
                              table.num_rows)
            for low, high in zip(first[:-1], first[1:]):
                names, counts, a, b = compare(table.slice(low, high - low), threshold)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([names, a])), pa.array(np.append(counts, np.zeros_like(a))),
                     pa.array(np.append(names, b))], ["a", "links", "b"])

    found = saved(met.mapInArrow(run, "a long, links long, b long"), "vector_links")
    totals = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = components(found.where("a <> b").select("a", "b"))
    judged = nodes.join(totals, F.col("node") == F.col("a"), "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    return vectors.withColumn("embedding", F.when(F.col("vec_id").isNotNull(), F.col("embedding"))) \
        .join(judged, "embedding", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _blocks(placed: DataFrame) -> DataFrame:
    """Stored and visiting vectors of each cell in blocks of bounded size, every pair once."""
    rows = placed.select(F.col("home").alias("cell"), F.lit(True).alias("is_member"), "*") \
        .unionByName(placed.select(F.explode("visits").alias("cell"), F.lit(False).alias("is_member"), "*"))
    # At most MOST_WORDS squared cells per length.
    sizes = placed.select("home", "visits").select(F.explode("visits").alias("cell"), "home") \
        .groupBy("cell").agg(F.count(F.lit(1)).alias("visitors"),
                             F.count_if(F.col("cell") == F.col("home")).alias("members")) \
        .select("cell", F.ceil(F.col("visitors") / BLOCK).cast("int").alias("v"),
                F.greatest(F.ceil(F.col("members") / BLOCK), F.lit(1)).cast("int").alias("m"))
    own = F.expr("CAST(pmod(xxhash64(node), IF(is_member, m, v)) AS INT)")
    dealt = rows.join(sizes, "cell").withColumn("own", own).select(
        "*", F.explode(F.expr("sequence(0, IF(is_member, v, m) - 1)")).alias("other"))
    return dealt.select("cell", F.expr("IF(is_member, own, other)").alias("stored"),
                        F.expr("IF(is_member, other, own)").alias("visiting"), "is_member", "node",
                        "copies", "home", "visits", "embedding") \
        .repartition("cell", "stored", "visiting").sortWithinPartitions("cell", "stored", "visiting")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the embeddings in a table folder."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
