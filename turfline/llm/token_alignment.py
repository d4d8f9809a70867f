"""Alignment of two tokenizers' tokens over the same bytes of each text.

Per batch, and keyed by document, an as-of join finds for each token start of one side the token
of the other side that covers it. Both directions together give all overlaps; where both sides
begin a token at the same byte, a new group starts. Tokens of one group are linked, and how many
documents of the whole corpus link a pair of ids tells the usual partners from chance ones.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from turfline.llm.packing import PATTERN, WHITE
from turfline.llm.sentence_pieces import NO_PREFIX
from turfline.llm.storage import saved
from turfline.llm.words import small_batches

TEXT_BYTES = 1 << 20     # of a batch that are aligned at once, or one text
KNOWN_UNITS = 500_000    # encoded units of text that a task remembers
KNOWN_PAIRS = 1 << 21    # id pairs that a task counts before it passes them on
TABLE_PAIRS = 1 << 21    # id pairs whose counts a task looks up in one pass

class Side:
    """The ids that one tokenizer gives for numbered units of text, one after the other."""

    def __init__(self, size: np.ndarray):
        self.size = size  # bytes of every token
        self.clear()

    def clear(self) -> None:
        self.ids, self.limits = array("q"), array("q", [0])

    def add(self, ids: list[int]) -> None:
        self.ids.extend(ids)
        self.limits.append(len(self.ids))

    def tokens(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``units`` in a row, and how many each has."""
        limits = np.array(self.limits)
        counts = np.diff(limits)[units]
        first = limits[units] - (np.cumsum(counts) - counts)
        return np.array(self.ids, np.int64)[np.repeat(first, counts) + np.arange(counts.sum())], counts


class Units(dict):
    """Numbers of the units of text met so far, with their ids on both sides.

    A unit is text between two places where neither tokenizer joins what lies on either side:
    before white space that follows another character.
    """

    def __init__(self, ranks: bytes, pieces: bytes):
        super().__init__()
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=pieces + NO_PREFIX)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.piece_bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
                            for i, n in enumerate(names)]
        self.left = Side(np.array([len(t) for t, _ in sorted(tokens.items(), key=itemgetter(1))]))
        self.right = Side(np.array([len(t) for t in self.piece_bytes]))
        self.kept = array("b")   # whether the pieces keep the unit's bytes
        self.new: list[str] = []
        joined = {m.replace("▁", " ") for n in names for m in re.findall(f"(?<=[^{WHITE}▁])[{WHITE}▁]", n)}
        more = f"(?:[{re.escape(''.join(joined))}][{WHITE}]*[^{WHITE}]*)*" if joined else ""
        self.pattern = re.compile(f"[{WHITE}]*[^{WHITE}]+{more}|[{WHITE}]+")

    def __missing__(self, unit: str) -> int:
        self.new.append(unit)
        self[unit] = len(self)
        return self[unit]

    def numbers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The units of space+text for all texts in a row, and each one's text. Texts whose bytes
        the pieces do not keep have none."""
        if len(self) > KNOWN_UNITS:
            self.clear()
            self.left.clear()
            self.right.clear()
            self.kept = array("b")
        found, counts = array("q"), []
        for text in texts:
            before = len(found)
            if text:
                found.extend(map(self.__getitem__, self.pattern.findall(" " + text)))
            counts.append(len(found) - before)
        for unit, right in zip(self.new, self.pieces.encode(self.new, num_threads=1)):
            self.left.add(self.encoding.encode_ordinary(unit))
            self.right.add(right)
            self.kept.append(b"".join(map(self.piece_bytes.__getitem__, right)) == unit.encode())
        self.new = []
        units, where = np.array(found, np.int64), np.repeat(np.arange(len(texts)), counts)
        lost = np.zeros(len(texts), bool)
        lost[where[np.array(self.kept, bool)[units] == 0]] = True
        return units[~lost[where]], where[~lost[where]]


def overlaps(docs_a: np.ndarray, starts_a: np.ndarray, docs_b: np.ndarray, starts_b: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """For each token of A the covering token of B at its start, and for each of B that of A."""
    a = pd.DataFrame({"doc": docs_a, "start": starts_a, "a": np.arange(len(docs_a)), "a_start": starts_a})
    b = pd.DataFrame({"doc": docs_b, "start": starts_b, "b": np.arange(len(docs_b)), "b_start": starts_b})
    over_a = pd.merge_asof(a[["doc", "start"]], b, on="start", by="doc")
    over_b = pd.merge_asof(b[["doc", "start"]], a, on="start", by="doc")
    return over_a["b"].to_numpy(), over_b["a"].to_numpy()


def grouped(docs_a: np.ndarray, starts_a: np.ndarray, docs_b: np.ndarray, starts_b: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B, numbered from 0 over all documents.

    Starts count over the whole batch, so a document's first tokens begin a group as well.
    """
    b_over_a, a_over_b = overlaps(docs_a, starts_a, docs_b, starts_b)
    group_a = np.cumsum(starts_b[b_over_a] == starts_a) - 1
    return group_a, group_a[a_over_b]


def linked_pairs(ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times): the linked id pairs of each group, as ``a << 32 | b``.

    Equal ids of a group are counted first, so a group of one long repetitive string stays small.
    """
    sides = []
    for ids, group in ((ids_a, group_a), (ids_b, group_b)):
        keys = group << 32 | ids
        if (np.bincount(group) > 1).any():
            keys, times = np.unique(keys, return_counts=True)
        else:
            times = np.ones(len(keys), np.int64)
        sides.append((keys >> 32, keys & 0xFFFFFFFF, times))
    (where_a, a, times_a), (where_b, b, times_b) = sides
    size_b = np.bincount(where_b)
    first_b = np.cumsum(size_b) - size_b
    repeats = size_b[where_a]
    left = np.repeat(np.arange(len(a)), repeats)
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeats) - repeats, repeats) + first_b[where_a][left]
    return where_a[left], a[left] << 32 | b[right], times_a[left] * times_b[right]


class Writer:
    """Writes groups as text, ``a1,a2|b1;a3|b2,b3``, from the texts of all ids and what follows them."""

    def __init__(self, size_a: int, size_b: int):
        self.size_a, self.size_b = size_a, size_b
        self.parts = [f"{i}{end}" for size, ends in ((size_a, ",|"), (size_b, ",;"))
                      for end in ends for i in range(size)]

    def order(self, ids_a: np.ndarray, ids_b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> np.ndarray:
        """Numbers of the parts, each group's A tokens before its B tokens."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (group_a, group_b))
        out = np.empty(len(ids_a) + len(ids_b), np.int64)
        out[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = ids_a + self.size_a * last_a
        out[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = \
            2 * self.size_a + ids_b + self.size_b * last_b
        return out


@lru_cache(maxsize=1)
def loaded(ranks: bytes, pieces: bytes) -> tuple[Units, Writer]:
    units = Units(ranks, pieces)
    return units, Writer(len(units.left.size), len(units.right.size))


def aligned(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """The aligned tokens of each text, for :func:`token_alignment`.

    Columns: doc_id, n_a, n_b, n_groups, n_links, groups_sha256, and the distinct linked id pairs
    with how often each occurs in the text (``pairs`` and ``times``, little-endian 64-bit numbers).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", TEXT_BYTES):
            yield _aligned_batch(*loaded(ranks, pieces), batch)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "pairs binary, times binary")


def _aligned_batch(known: Units, writer: Writer, batch: pa.RecordBatch) -> pa.RecordBatch:
    count = batch.num_rows
    units, where = known.numbers(batch.column(1).to_pylist())
    (ids_a, counts_a), (ids_b, counts_b) = known.left.tokens(units), known.right.tokens(units)
    doc_a, doc_b = np.repeat(where, counts_a), np.repeat(where, counts_b)
    sizes = [np.bincount(doc, minlength=count) for doc in (doc_a, doc_b)]
    size_a, size_b = known.left.size[ids_a], known.right.size[ids_b]
    group_a, group_b = grouped(doc_a, np.cumsum(size_a) - size_a, doc_b, np.cumsum(size_b) - size_b)
    group, pair, times = linked_pairs(ids_a, ids_b, group_a, group_b)
    first_a, first_b = (np.append(0, np.cumsum(s)) for s in sizes)
    group_doc = doc_a[np.flatnonzero(np.append(True, np.diff(group_a) != 0))] if len(ids_a) else doc_a
    in_doc = np.searchsorted(group_doc[group], np.arange(count + 1))
    parts = writer.order(ids_a, ids_b, group_a, group_b).tolist()
    rows = []
    for i in range(count):
        low, high = in_doc[i], in_doc[i + 1]
        held, where = np.unique(pair[low:high], return_inverse=True)
        often = np.bincount(where, times[low:high], len(held)).astype("<i8")
        text = "".join(map(writer.parts.__getitem__, parts[first_a[i] + first_b[i]:first_a[i + 1] + first_b[i + 1]]))
        rows.append((int(times[low:high].sum()), hashlib.sha256(text[:-1].encode()).hexdigest() if text else "",
                     held.astype("<i8").tobytes(), often.tobytes()))
    links, digests, held, often = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(sizes[0]), pa.array(sizes[1]), pa.array(np.bincount(group_doc, minlength=count)),
         pa.array(links, pa.int64()), pa.array(digests), pa.array(held, pa.binary()), pa.array(often, pa.binary())],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])


def pair_counts(texts: DataFrame) -> DataFrame:
    """(pair, docs, usual): how many texts link each id pair, and whether no other pair of its A id
    is linked by more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in small_batches(batches, "pairs", TEXT_BYTES):
            new = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i8")
            pairs, where = np.unique(np.append(pairs, new), return_inverse=True)
            docs = np.bincount(where, np.append(docs, np.ones(len(new)))).astype(np.int64)
            if len(pairs) > KNOWN_PAIRS:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])
                pairs, docs = pairs[:0], docs[:0]
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])

    most = Window.partitionBy(F.shiftright("pair", 32))  # as many rows as B has ids, at most
    return texts.select("doc_id", "pairs").mapInArrow(count, "pair long, docs long") \
        .groupBy("pair").agg(F.sum("docs").alias("docs")) \
        .select("pair", "docs", (F.col("docs") == F.max("docs").over(most)).alias("usual"))


def _looked_up(texts: DataFrame, counts: pa.Table) -> DataFrame:
    """Adds the counts of a part of all pairs to ``n_best`` and ``count_sum``."""
    known, docs, usual = (counts[c].to_numpy() for c in ("pair", "docs", "usual"))
    order = np.argsort(known)
    known, docs, usual = known[order], docs[order], usual[order]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "pairs", TEXT_BYTES):
            best, total = (batch.column(c).to_numpy().copy() for c in ("n_best", "count_sum"))
            pairs, times = (batch.column(c).to_pylist() for c in ("pairs", "times"))
            for i in range(len(pairs) if len(known) else 0):
                pair, often = np.frombuffer(pairs[i], "<i8"), np.frombuffer(times[i], "<i8")
                at = np.minimum(np.searchsorted(known, pair), len(known) - 1)
                often = often * (known[at] == pair)
                best[i] += int((often * usual[at]).sum())
                total[i] += int((often * docs[at]).sum())
            yield batch.set_column(batch.schema.get_field_index("n_best"), "n_best", pa.array(best)) \
                .set_column(batch.schema.get_field_index("count_sum"), "count_sum", pa.array(total))

    return texts.mapInArrow(add, texts.schema)


def token_alignment(docs: DataFrame, ranks: bytes, pieces: bytes) -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a SentencePiece model (B) match in each text.

    ``ranks`` are the bytes of a byte-level BPE's vocabulary, a line per token with its id;
    ``pieces`` are those of a model file that puts a space before a text. Both encode
    space+text, and byte offsets where tokens of both sides end cut them into groups. Every A token
    of a group is linked with every B token of it. Returns per document: doc_id, n_a, n_b, n_groups,
    n_links; n_best, the links whose id pair is linked in the most documents for its A id, ties
    included; count_sum, the documents that link the pair, summed over the links; groups_sha256, of
    the ids in order as ``a1,a2|b1;a3|b2,b3``. Texts that are NULL, empty or whose bytes a side does
    not keep have no tokens: zeros and an empty groups_sha256. Repeated rows and rows without an id
    are documents like all others; other columns are ignored.

    The counts of at most ``TABLE_PAIRS`` id pairs are sent to the tasks at a time. The number of
    pairs is bound by the vocabularies, so a few passes over the saved links do for any corpus.
    """
    zero = F.lit(0).cast("long")
    texts = saved(aligned(docs, ranks, pieces), "aligned_tokens")
    counts = saved(pair_counts(texts), "pair_counts")
    passes = -(-counts.count() // TABLE_PAIRS)
    texts = texts.withColumns({"n_best": zero, "count_sum": zero})
    for i in range(passes):
        part = counts.where(F.pmod(F.xxhash64("pair"), F.lit(passes)) == i)
        texts = _looked_up(texts, part.toArrow())
    return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Alignment of all documents of a table folder between the byte-level BPE of 50k tokens and the
    32k-piece model in ``folder``, by default the one that the variable TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as ranks, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        return token_alignment(spark.read.parquet(f"{root}/documents.parquet"), ranks.read(), pieces.read())
