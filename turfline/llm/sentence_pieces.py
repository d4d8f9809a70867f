"""SentencePiece encoding and decoding of texts of any length.

A text longer than a chunk is encoded in parallel. The state at a chunk's limit is the piece that
lies over it; only pieces that some encoding of the surroundings puts there can be in the whole
text's encoding. Each chunk yields a transfer matrix: the score of its best pieces from every
state at its start to every state at its end, or minus infinity. Matrices combine by (max, +),
which is associative, into the best states at all limits, and from these every chunk's pieces
follow by themselves. The result is the same as encoding the whole text at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from turfline.llm.near_duplicates import whole_groups
from turfline.llm.storage import saved

CHUNK = 1 << 16        # characters
ROWS = 128             # texts that are turned into lists of ids at once
AROUND = 64            # characters on either side of a limit that decide on its states
# Appended to a model file, this sets normalizer_spec.add_dummy_prefix to false.
NO_PREFIX = b"\x1a\x02\x18\x00"

State = tuple[int, int, tuple[int, ...]]  # first and end character from the limit, ids


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts batches small, as ids take far more memory in lists than in a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


@lru_cache(maxsize=4)
def processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=4)
def _longest(model: bytes) -> int:
    pieces = processor(model)
    return max(len(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size()))


def limits(length: int, chunk: int) -> list[int]:
    """Where the chunks of a text begin, and its end; the last chunk takes the remainder."""
    return [chunk * i for i in range(max(1, length // chunk))] + [length]


def states(plain: SentencePieceProcessor, window: str, longest: int) -> list[State]:
    """All pieces that can lie over the middle of ``window`` in an encoding of the whole text.

    Some piece ends among any ``longest`` characters on the left and on the right, and between two
    such ends the whole text's encoding is that of the part alone.
    """
    middle, found = len(window) // 2, set()
    for low in range(longest):
        for high in range(len(window) - longest + 1, len(window) + 1):
            part = window[low:high]
            raw, at, ids = part.encode(), low, []
            for piece in plain.encode(part, return_type="proto").pieces:
                ids.append(piece.id)
                if piece.end > piece.begin:  # the bytes of one character come together
                    end = at + len(raw[piece.begin:piece.end].decode())
                    if at <= middle < end:
                        found.add((at - middle, end - middle, tuple(ids)))
                        break
                    at, ids = end, []
    return sorted(found)


def transfer(plain: SentencePieceProcessor, text: str, left: int, right: int,
             starts: list[State], ends: list[State]) -> np.ndarray:
    """Best score of ``text`` from each state at ``left`` to each at ``right``."""
    out = np.full((len(starts), len(ends)), -np.inf)
    for i, (low, _, first) in enumerate(starts):
        for j, (_, high, last) in enumerate(ends):
            ids = plain.encode(text[left + low:right + high])
            if tuple(ids[:len(first)]) == first and tuple(ids[len(ids) - len(last):]) == last:
                out[i, j] = sum(map(plain.get_score, ids[len(first):]))
    return out


def combined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product of two transfer matrices."""
    return np.max(a[:, :, None] + b[None, :, :], axis=1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each chunk's end on the best way through all chunks."""
    before = list(accumulate(matrices, combined))
    chosen = [int(np.argmax(before[-1][0]))]
    for k in range(len(matrices) - 1, 0, -1):
        chosen.append(int(np.argmax(before[k - 1][0] + matrices[k][:, chosen[-1]])))
    return chosen[::-1]


def encoded(docs: DataFrame, model: bytes, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, chunk, ids): the SentencePiece ids of each text, a row per chunk in order.

    Together the rows of a document hold exactly the ids that ``model``, the bytes of a model file
    with byte fallback, gives for the whole text. Texts of fewer than two chunks have one row, so
    have NULL and empty ones, without ids. ``doc_id`` must be unique; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") >= 2 * chunk - 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            ids = processor(model).encode(batch.column(1).to_pylist(), num_threads=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([0] * len(ids), pa.int32()), pa.array(ids, pa.list_(pa.int32()))],
                ["doc_id", "chunk", "ids"])

    schema = "doc_id long, chunk int, ids array<int>"
    return docs.where(~long).mapInArrow(encode, schema) \
        .union(_encoded_in_chunks(docs.where(long), model, chunk))


def _encoded_in_chunks(docs: DataFrame, model: bytes, chunk: int) -> DataFrame:
    unprefixed = model + NO_PREFIX

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = processor(model).normalize(text.as_py())
                cuts = limits(len(text), chunk)
                for k, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    last = high == len(text)
                    body = text[max(0, low - AROUND):high + AROUND * (not last)]
                    yield pa.RecordBatch.from_pylist(
                        [{"doc_id": doc, "chunk": k, "is_last": last, "body": body}],
                        pa.schema([("doc_id", pa.int64()), ("chunk", pa.int32()),
                                   ("is_last", pa.bool_()), ("body", pa.string())]))

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain, longest = processor(unprefixed), _longest(model)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, first = row["body"], row["chunk"] == 0
                left, right = 0 if first else AROUND, len(text) - (0 if row["is_last"] else AROUND)
                starts = [(0, 0, ())] if first else states(plain, text[:2 * AROUND], longest)
                ends = [(0, 0, ())] if row["is_last"] else states(plain, text[-2 * AROUND:], longest)
                rows.append({"doc_id": row["doc_id"], "chunk": row["chunk"],
                             "scores": transfer(plain, text, left, right, starts, ends).ravel().tolist(),
                             "lows": [left + s[0] for s in starts], "skips": [len(s[2]) for s in starts],
                             "highs": [right + s[1] for s in ends]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("doc_id", pa.int64()), ("chunk", pa.int32()), ("scores", pa.list_(pa.float64()))]
                + [(c, pa.list_(pa.int32())) for c in ("lows", "skips", "highs")]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A string holds less than 2^31 bytes, so a document has few and small matrices.
        for table in whole_groups(batches, ["doc_id"]):
            documents: dict[int, list[dict]] = {}
            for row in table.to_pylist():
                documents.setdefault(row["doc_id"], []).append(row)
            out = []
            for rows in documents.values():
                ends = best_states([np.reshape(r["scores"], (len(r["lows"]), -1)) for r in rows])
                for row, i, j in zip(rows, [0] + ends, ends):
                    out.append({"doc_id": row["doc_id"], "chunk": row["chunk"], "low": row["lows"][i],
                                "high": row["highs"][j], "skip": row["skips"][i]})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("doc_id", pa.int64())] + [(c, pa.int32()) for c in ("chunk", "low", "high", "skip")]))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            ids = [processor(unprefixed).encode(r["body"][r["low"]:r["high"]])[r["skip"]:]
                   for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(ids, pa.list_(pa.int32()))],
                                             ["doc_id", "chunk", "ids"])

    bodies = saved(docs.mapInArrow(split, "doc_id long, chunk int, is_last boolean, body string"),
                   "text_chunks").repartition("doc_id", "chunk")
    ways = bodies.mapInArrow(
        cross, "doc_id long, chunk int, scores array<double>, lows array<int>, skips array<int>, highs array<int>") \
        .repartition("doc_id").sortWithinPartitions("doc_id", "chunk") \
        .mapInArrow(choose, "doc_id long, chunk int, low int, high int, skip int")
    return bodies.join(ways, ["doc_id", "chunk"]).select("doc_id", "chunk", "body", "low", "high", "skip") \
        .mapInArrow(trace, "doc_id long, chunk int, ids array<int>")


def decoded(pieces: DataFrame, model: bytes) -> DataFrame:
    """Adds ``text`` to the rows of :func:`encoded`: each chunk's part of the document.

    Joined in order they give the text as the model normalises it.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            chunks, ids = batch.column("chunk").to_pylist(), batch.column("ids").to_pylist()
            texts = processor(model).decode(ids) if ids else []
            for i, number in enumerate(chunks):
                if number:  # only a text's first chunk begins with the prefix
                    texts[i] = processor(model + NO_PREFIX).decode(ids[i])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.mapInArrow(decode, f"{columns}, text string")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of all documents of a table folder, and the texts decoded from them, with the 32k-piece
    model in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return decoded(encoded(spark.read.parquet(f"{root}/documents.parquet"), model), model)
