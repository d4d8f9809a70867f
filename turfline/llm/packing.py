"""Packing documents into fixed-length token sequences with a bounded number of open windows.

Each task keeps a fixed number of open windows. A document fills as many whole windows as it can;
the rest goes to the open window that it fills best. When none has room, the fullest is closed.
Windows still open when a task ends are leftovers: they are packed again in the same way by ever
fewer tasks, until one task has merged the last of them.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.near_duplicates import whole_groups
from turfline.llm.storage import saved

LENGTH = 2048
OPEN_WINDOWS = 64
MERGED = 64            # tasks whose leftovers one task of the next step merges
KNOWN_UNITS = 1_000_000 # encoded units that a task remembers
# How the byte-level BPE splits a text before it merges bytes, and its special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# White space by Unicode. The tokenizer never joins a character to white space after it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


class Encoder(dict):
    """Token ids (little-endian 32-bit) of units of text, encoded when first met."""

    def __init__(self, ranks: bytes):
        super().__init__()
        pairs = map(bytes.split, ranks.splitlines())
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, special_tokens=SPECIAL,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})

    def __missing__(self, unit: str) -> bytes:
        ids = np.array(self.encoding.encode(unit, allowed_special="all"), dtype="<u4").tobytes()
        if len(self) >= KNOWN_UNITS:
            self.clear()
        self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


class Windows:
    """A bounded set of open windows, each with a number and the tokens it holds."""

    def __init__(self, length: int, limit: int, first: int = 0):
        self.length, self.limit, self.next = length, limit, first
        self.open: list[tuple[int, int]] = []  # (tokens, window), the emptiest first

    def place(self, size: int) -> tuple[int, int]:
        """The window and offset for ``size`` tokens: the fullest window with room for them. If
        there is none a new one is opened, for which the fullest is closed at the limit."""
        fit = bisect_right(self.open, (self.length - size, sys.maxsize)) - 1
        if fit >= 0:
            at, window = self.open.pop(fit)
        else:
            if len(self.open) >= self.limit:
                self.open.pop()
            at, window = 0, self.next
            self.next += 1
        if at + size < self.length:
            insort(self.open, (at + size, window))
        return window, at


def packed(docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH,
           keep_ids: bool = False) -> DataFrame:
    """Packs the tokens of all documents into sequences of at most ``length``.

    ``tokenizer`` is the path of a byte-level BPE's vocabulary, a line per token with its rank; ``end_id`` follows every
    document, so NULL and empty texts have that one token. Returns a row per piece: doc_id, start
    (tokens of the document before it), length, ids_crc32 (of the ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id, offset (in the sequence, without gaps) and, with
    ``keep_ids``, the ids. Only documents longer than a sequence are cut. Repeated rows are packed
    each by itself; other columns are ignored.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "window", "at", "is_open"]
    ends = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        windows = Windows(length, OPEN_WINDOWS, TaskContext.get().partitionId() << 32)
        held: dict[int, list[tuple]] = {}

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * (len(names) + keep_ids)
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.bool_())]
            if keep_ids:
                arrays.append(pa.array(columns[8], pa.binary()))
            return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * keep_ids)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + ends
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    window, at = windows.place(len(piece) // 4)
                    row = (doc, start, len(piece) // 4, zlib.crc32(piece), total, window, at)
                    held.setdefault(window, []).append(row + ((piece,) if keep_ids else ()))
            still = {window for _, window in windows.open}
            done = [w for w in held if w not in still]
            yield batch_of([r[:7] + (False,) + r[7:] for w in done for r in held.pop(w)])
        yield batch_of([r[:7] + (True,) + r[7:] for rows in held.values() for r in rows])

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, window long, " \
        "at long, is_open boolean" + ", ids binary" * keep_ids
    pieces = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, schema),
                   "packed_pieces")
    moves = merged_windows(pieces.where("is_open").groupBy("window").agg(F.sum("length").alias("size")),
                           length)
    moved = pieces.join(moves, "window", "left")
    return moved.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("target", "window").alias("sequence_id"),
        (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset"), *["ids"] * keep_ids)


def merged_windows(windows: DataFrame, length: int) -> DataFrame:
    """Where each leftover (window, size) goes: (window, target, shift).

    Leftovers of ``MERGED`` tasks at a time are packed largest first. The ``OPEN_WINDOWS``
    emptiest windows of each such group go on to the next step, in ``MERGED`` times fewer groups.
    """
    names = ["window", "target", "shift", "size", "goes_on"]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["owner"]):
            owner, sizes, old = (table.column(i).to_numpy() for i in range(3))
            limits = np.append(np.flatnonzero(np.append(True, np.diff(owner) != 0)), len(owner))
            rows = []
            for low, high in zip(limits[:-1], limits[1:]):
                windows, target = Windows(length, sys.maxsize), {}
                placed = [windows.place(size) for size in sizes[low:high].tolist()]
                goes_on = {w for _, w in windows.open[:OPEN_WINDOWS]}
                for window, size, (number, at) in zip(old[low:high].tolist(), sizes[low:high].tolist(), placed):
                    rows.append((window, target.setdefault(number, window), at, size, number in goes_on))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    zero = F.lit(0).cast("long")
    moves = windows.select("window", F.col("window").alias("target"), zero.alias("shift"), "size",
                           F.lit(True).alias("goes_on"))
    tasks = (windows.agg(F.max(F.shiftright("window", 32))).first()[0] or 0) + 1
    step = MERGED
    while True:
        left = moves.where("goes_on").groupBy("target").agg(F.sum("size").alias("size"))
        again = left.select(F.floor(F.shiftright("target", 32) / step).alias("owner"), "size", "target") \
            .repartition("owner").sortWithinPartitions("owner", F.desc("size"), "target") \
            .mapInArrow(merge, "window long, target long, shift long, size long, goes_on boolean") \
            .select(F.col("window").alias("old"), F.col("target").alias("new"),
                    F.col("shift").alias("more"), F.col("goes_on").alias("still"))
        moves = saved(moves.join(again, F.col("target") == F.col("old"), "left").select(
            "window", F.coalesce("new", "target").alias("target"),
            (F.col("shift") + F.coalesce("more", zero)).alias("shift"), "size",
            F.coalesce("still", F.lit(False)).alias("goes_on")), "packed_windows")
        if step >= tasks:
            return moves.select("window", "target", "shift")
        step *= MERGED


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a table folder in sequences of 2048 tokens, with the byte-level BPE of
    50k tokens in the folder that the environment variable TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(spark.read.parquet(f"{root}/documents.parquet"), path, end_id=1)
