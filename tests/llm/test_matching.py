"""Exact copies, ranked search and token alignment against plain definitions on small texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.brute import LOWER, odd_documents, prose
from turfline.llm import ranked_search, token_alignment
from turfline.llm.exact_copies import exact_copies
from turfline.llm.ranked_search import ranked

DOCS = "doc_id long, text string"


@pytest.mark.parametrize("parts", [1, 23])
def test_copies_keep_the_smallest_id(spark, parts):
    rows = odd_documents() + [(200 + i, "a\t\tcommon  text") for i in range(300)] \
        + [(7000, "A common text"), (7001, " a common text"), (7002, "a\x0bcommon text"), (7003, "a common\ntext")]
    out = exact_copies(spark.createDataFrame(rows, DOCS).repartition(parts), fan_in=3).collect()
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    assert sorted(map(tuple, out)) == sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids)


def test_copies_of_repeated_and_missing_ids(spark):
    rows = [(5, "x"), (5, "x"), (None, "x"), (None, "y"), (None, "y"), (9, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], f"{DOCS}, text_sha256 string")
    out = exact_copies(docs).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in out) == [
        ("5", "5", 3, False), ("5", "5", 3, True), ("9", "9", 1, True),
        ("None", "5", 3, False), ("None", "None", 2, False), ("None", "None", 2, True)]
    assert exact_copies(docs.limit(0)).count() == 0


def plain_ranking(docs, items, count=10):
    """All scores of all documents, straight from the formula."""
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    held = [(i, Counter(terms(text))) for i, text in docs]
    held = [(i, c) for i, c in held if c]
    total, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            scores.append((-score, i))
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:count])}
    return out


@pytest.mark.parametrize("postings, depth", [(1 << 22, 256), (500, 1)])
def test_search_finds_the_best_documents(spark, monkeypatch, postings, depth):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "DEPTH", depth)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 3000)
    random.seed(3)
    common = prose(4, 60)
    docs = odd_documents() + [(1000 + i, " ".join(random.choices(common, k=random.randint(1, 80)))) for i in range(600)] \
        + [(3000 + i, "Straße_x 1 ÉTÉ " + common[i % 3]) for i in range(40)]
    items = [(i, " ".join(random.choices(common, k=12))) for i in range(30)] \
        + [(100, None), (101, "?!"), (102, "straße été ÉTÉ "), (103, "absent"), (104, common[0].upper())]
    frames = spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string")
    assert set(map(tuple, ranked(*frames).collect())) == plain_ranking(docs, items)
    if depth == 1:
        assert ranked(frames[0].limit(0), frames[1]).count() == ranked(frames[0], frames[1].limit(0)).count() == 0


def plain_alignment(texts, byte_level, pieces):
    """Groups of each text as lists of ids, by walking both token lists."""
    left, right = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_proto=pieces)
    left.encode_special_tokens = True
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    table = {chr(b): b for b in plain} \
        | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    for text in texts:
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        bytes_a = [bytes(table[c] for c in left.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                   else right.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            i = j = at_a = at_b = 0
            while i < len(a):
                group = [a[i]], [b[j]]
                at_a, at_b, i, j = at_a + len(bytes_a[i]), at_b + len(bytes_b[j]), i + 1, j + 1
                while at_a != at_b:
                    if at_a < at_b:
                        group[0].append(a[i])
                        at_a, i = at_a + len(bytes_a[i]), i + 1
                    else:
                        group[1].append(b[j])
                        at_b, j = at_b + len(bytes_b[j]), j + 1
                groups.append(group)
        yield groups


@pytest.mark.parametrize("pairs", [1 << 21, 200])
def test_tokens_are_aligned(spark, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "TABLE_PAIRS", pairs)
    monkeypatch.setattr(token_alignment, "KNOWN_PAIRS", pairs)
    monkeypatch.setattr(token_alignment, "TEXT_BYTES", 10 * pairs)
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    random.seed(5)
    texts = [t for _, t in odd_documents()] + [
        "".join(random.choice(" \t\r\n 　\x00é漢☃ab;)'s12<>") for _ in range(200)) for _ in range(40)] + [
        "<|endoftext|> and </s> are plain text;\r\n", "U+2581 ▁ is lost", "a" * 3000, "0123456789" * 300]
    expected = list(plain_alignment(texts, os.path.join(folder, "byte_bpe_50k.json"), pieces))
    count = Counter(pair for groups in expected for pair in {(a, b) for x, y in groups for a in x for b in y})
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    out = token_alignment.token_alignment(docs.repartition(3), ranks, pieces).orderBy("doc_id").collect()
    for row, groups in zip(out, expected, strict=True):
        links = [(a, b) for x, y in groups for a in x for b in y]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(row)[1:] == (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(count[p] == most[p[0]] for p in links), sum(count[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "")
    assert token_alignment.token_alignment(docs.limit(0), ranks, pieces).count() == 0
