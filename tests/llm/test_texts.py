"""Encoding, packing, sharding, quality rules, toxicity and quotations on small texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.brute import odd_documents, prose
from turfline.llm import quality_rules
from turfline.llm.packing import packed
from turfline.llm.quality_rules import judged
from turfline.llm.quoted_replies import _latest_before, conversations
from turfline.llm.sentence_pieces import decoded, encoded
from turfline.llm.sharding import sharded
from turfline.llm.toxicity import toxicity

DOCS = "doc_id long, text string"


def test_chunks_encode_like_the_whole_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    random.seed(1)
    texts = ["a" * 1500, " " * 900, "".join(random.choice("abcdeé漢字 ☃\n") for _ in range(1500)),
             "internationalization" * 60, None, "", "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    unigram = model + b"\x12\x02\x18\x01"  # the same pieces, chosen by their scores
    for kind in (model, unigram):
        whole = SentencePieceProcessor(model_proto=kind)
        rows = decoded(encoded(docs, kind, chunk=400), kind).orderBy("doc_id", "chunk").collect()
        for i, text in enumerate(texts):
            ids = [x for r in rows if r.doc_id == i for x in r.ids]
            score = [sum(map(whole.get_score, x)) for x in (ids, whole.encode(text or ""))]
            assert score[0] == score[1] and (kind is unigram or ids == whole.encode(text or ""))
            assert "".join(r.text for r in rows if r.doc_id == i) == (text or "")


def test_every_token_is_packed_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(path.replace(".tiktoken", ".json"))  # the same vocabulary
    texts = dict(odd_documents()) | {500: "a  b \n\n c\x1c!  x", 501: " ".join(prose(9, 3000)),
                                     502: "x <|endoftext|> y"}
    docs = spark.createDataFrame(list(texts.items()), DOCS).repartition(5)
    rows = packed(docs, path, end_id=1, keep_ids=True).collect()
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert all(r.ids_crc32 == zlib.crc32(r.ids) and r.doc_tokens == len(ids) for r in pieces)
    windows: dict[int, list] = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed(docs.limit(0), path, end_id=1).count() == 0


def test_shards_are_even_and_numbered(spark):
    rows = spark.range(3000).select("id", (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("slot_name"))
    out = sharded(rows, "size", F.shiftrightunsigned(F.xxhash64("id"), 12), shards=7).toPandas()
    assert len(out) == 3000
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 97
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    assert sharded(rows.limit(0), "size", F.col("id"), shards=7).count() == 0


def test_statistics_and_outliers(spark):
    good = [(i, " ".join(prose(i, 120))) for i in range(1000, 1080)]
    junk = [(2000, " ".join(w + "###" for w in prose(7, 120)))]
    lines = "a b c d\n\na b c d\n x y\na b c d"
    docs = spark.createDataFrame(odd_documents() + good + junk + [(3000, lines)], DOCS) \
        .withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit("s"))
    out = {r.doc_id: r for r in judged(docs).collect()}
    for i, text in odd_documents() + junk + [(3000, lines)]:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        found = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        places = {p for k in range(len(w) - 2) if found[tuple(w[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        full = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (out[i].n_words, out[i].word_chars, out[i].n_dup_lines, out[i].n_repeat_words) == \
            (len(w), sum(map(len, w)), len(full) - len(set(full)), len(places))
        assert out[i].n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert out[i].base_failed == (len(w) < 50 or 2 * len(places) > len(w))
    assert all(out[i].kept for i, _ in good) and not out[2000].kept and not out[2000].base_failed
    assert judged(docs.limit(0)).count() == 0


def plain_verdicts(rows) -> dict[int, bool]:
    """Minimum covariance determinant of one source: the best of many random starts."""
    ids = [r.doc_id for r in rows]
    x = np.array([(np.log(r.word_chars / r.n_words), np.sqrt(r.n_symbols / r.word_chars),
                   r.n_dup_lines / r.n_words, r.n_repeat_words / r.n_words) for r in rows])
    weight = np.ones_like(x)
    weight[:, 0] = np.minimum([r.n_words for r in rows], 1000)

    def distances(chosen, scale):
        centre = np.average(x[chosen], axis=0, weights=weight[chosen])
        away = (x - centre) * np.sqrt(weight)
        spread = np.cov(away[chosen].T, bias=True) * scale
        np.fill_diagonal(spread, np.maximum(np.diag(spread), np.square(quality_rules.FLOOR)))
        return np.sum(away @ np.linalg.inv(spread) * away, axis=1), np.linalg.det(spread)

    random, best = np.random.default_rng(1), (np.inf, None)
    for _ in range(100):
        chosen = random.choice(len(x), 6, replace=False)
        for _ in range(10):
            far, size = distances(chosen, quality_rules.HALF_SCALE)
            chosen = np.argsort(far)[:len(x) // 2 + 1]
        best = min(best, (distances(chosen, quality_rules.HALF_SCALE)[1], chosen.tolist()))
    near = distances(best[1], quality_rules.HALF_SCALE)[0] <= quality_rules.NEAR
    return dict(zip(ids, distances(near, 1.0)[0] <= quality_rules.FAR))


def test_verdicts_equal_a_plain_covariance_determinant(spark):
    """Texts of two sources; what is usual in the one, many symbols and long words, is not in the other."""
    random, rows = np.random.default_rng(8), []
    for i in range(240):
        words, strange = prose(i, int(random.integers(60, 500))), i % 8 == 0
        if (i % 2 == 1) != strange:
            words = [w + "%" * int(random.integers(0, 3)) for w in words]
        if i % 16 == 2:
            words = [w + w for w in words]
        rows.append((i, " ".join(words), "en", f"s{i % 2}"))
    out = judged(spark.createDataFrame(rows, f"{DOCS}, lang string, source string")).collect()
    for source in ("s0", "s1"):
        group = [r for r in out if r.source == source]
        assert {r.doc_id: r.kept for r in group} == plain_verdicts(group)
    assert 15 < sum(not r.kept for r in out) < 60


def test_toxicity_learns_insults_and_their_disguises(spark):
    # Made-up insults in made-up sentences.
    rows = []
    for i in range(400):
        text = prose(i, 60)
        if i % 4 == 0:
            text[10] = text[30] = ("grumbledork", "snivelwort")[i % 8 // 4]
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    hidden = [(1001, "g.r.u.m.b.l.e.d.o.r.k"), (1003, "grumxbledork"), (1005, "s n i v e l w o r t")]
    extra = [(i, " ".join(prose(i, 40) + [word] + prose(i + 1, 20))) for i, word in hidden]
    docs = spark.createDataFrame(rows + extra + [(2001, None), (2002, "")], DOCS)
    out = {r.doc_id: r for r in toxicity(docs, labels, F.col("doc_id") % 3 == 1).collect()}
    assert len(out) == 405 and all(0 <= r.score <= 1 for r in out.values())
    held_out = [i for i in range(400) if out[i].held_out]
    assert np.mean([out[i].predicted == (i % 4 == 0) for i in held_out]) > 0.97
    assert [out[i].predicted for i, _ in hidden] == [1, 1, 1]
    assert out[2001].predicted == out[2002].predicted == 0


def test_toxicity_learns_stems_whose_every_form_is_rare(spark):
    # A made-up insulting stem, with another ending in every place, in made-up sentences.
    rows = []
    for i in range(600):
        text = prose(i, 100)
        if i % 4 == 0:
            for place in (10, 40, 70):
                text[place] = "krumpf" + prose(9000 + i + place, 1)[0][:3]
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    out = {r.doc_id: r for r in toxicity(
        spark.createDataFrame(rows, DOCS), labels, F.col("doc_id") % 3 == 1).collect()}
    held_out = [i for i in range(600) if out[i].held_out]
    assert np.mean([out[i].predicted for i in held_out if i % 4 == 0]) > 0.9
    assert np.mean([out[i].predicted for i in held_out if i % 4]) < 0.03


def test_replies_follow_what_they_quote(spark):
    # Made-up messages.
    rows = [(1, "user", "How are you?\nTell me more."), (2, "assistant", "Fine.\n> How are you?\n> Tell me more."),
            (3, "user", "Good!\n\n> Fine.\n>> How are you?\n>> Tell me more."),
            (4, "assistant", "Partly.\n>  TELL me more."), (5, "user", "Unrelated\n> never said"),
            (6, None, None), (7, "user", ""), (7, "user", "repeated id")]
    out = {r.message_id: r for r in conversations(
        spark.createDataFrame(rows, "message_id long, role string, text string")).collect()}
    assert {i: (r.conversation_id, r.turn) for i, r in out.items()} == \
        {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 1), 5: (5, 0), 6: (6, 0), 7: (7, 0)}
    assert [out[i].text for i in (2, 3, 5, 6)] == ["Fine.", "Good!", "Unrelated", None]


def test_conversations_with_the_same_opener_stay_apart(spark):
    # Made-up messages: every conversation begins with the same words.
    rows = []
    for i in range(0, 3000, 3):
        rows += [(i, "user", "Hello there"), (i + 1, "assistant", f"Answer {i}\n> Hello there"),
                 (i + 2, "user", f"Thanks {i}\n> Answer {i}\n>> Hello there")]
    messages = spark.createDataFrame(rows, "message_id long, role string, text string")
    out = conversations(messages).collect()
    assert {r.message_id: (r.conversation_id, r.turn) for r in out} == {i: (i - i % 3, i % 3) for i in range(3000)}
    # The same when the common opener is spread over several parts.
    texts = messages.select("message_id", F.lit(1).alias("whole"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = _latest_before(texts.where("message_id % 3 = 1"), texts.where("message_id % 300 = 0")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.message_id: r.full for r in found} == {i: i - i % 300 for i in range(1, 3000, 3)}
