"""Near duplicates, repeated passages and line chunks against their plain definitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import line_dedup, near_dedup, passage_dedup, quality
from tests.llm.brute import groups, odd_documents, prose, shingle_set
from turfline.llm.line_chunks import without_repeated_chunks
from turfline.llm.near_duplicates import forest, near_duplicates
from turfline.llm.near_vectors import near_vectors

DOCS = "doc_id long, text string"


def test_near_duplicates_equal_brute_force(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))
    out = {r.doc_id: r for r in near_duplicates(docs, width=4).collect()}
    sets = {i: shingle_set(t, 4) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    expected = groups(sets, links)
    assert {i: r.component_id for i, r in out.items()} == expected
    assert {i: r.n_shingles for i, r in out.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == expected[i]) for i, r in out.items())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_dense_group_around_the_threshold_equals_brute_force(spark, monkeypatch):
    """Every pair of these texts is about as similar as the threshold asks."""
    monkeypatch.setattr("turfline.llm.near_duplicates.CELL", 2000)  # several cells in a bucket
    base, random = prose(21, 300), np.random.default_rng(6)
    rows = []
    for i in range(90):
        places = set(random.choice(300, int(random.integers(3, 12)), replace=False).tolist())
        rows.append((i, " ".join(f"new{i}" if at in places else w for at, w in enumerate(base))))
    sets = {i: shingle_set(t, 4) for i, t in rows}
    links = [(i, j) for i in sets for j in sets if i < j
             and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    out = near_duplicates(spark.createDataFrame(rows, DOCS), width=4).collect()
    assert {r.doc_id: r.component_id for r in out} == groups(sets, links)
    assert 1 < len(set(groups(sets, links).values())) < 90


def test_forest_joins_what_the_links_join():
    random = np.random.default_rng(5)
    a, b = random.integers(0, 60, (2, 80))
    a, b = a[a != b], b[a != b]
    kept = forest(a, b, random.random(len(a)))
    names = range(60)
    assert groups(names, zip(a[kept].tolist(), b[kept].tolist())) \
        == groups(names, zip(a.tolist(), b.tolist()))


def test_repeated_line_chunks_go_but_for_the_first(spark):
    block = "\n".join(f"shared line number {i}" for i in range(40))
    rows = [(3, f"a\n{block}\nb"), (1, block), (2, f"{block}\nlast"), (4, None), (5, ""), (6, "x\ny"),
            (7, "x\ny"), (8, "single"), (9, "single")]
    docs = spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit(0))
    out = {r.doc_id: r for r in without_repeated_chunks(docs).collect()}
    expected = dict(rows) | {2: "last", 3: "a\nb", 7: ""}
    assert {i: r.text for i, r in out.items()} == expected
    assert {i: r.lines_removed for i, r in out.items() if r.lines_removed} == {2: 40, 3: 40, 7: 2}
    assert without_repeated_chunks(docs.limit(0)).count() == 0


def test_short_shared_blocks_go_whole(spark):
    rows, expected = [], {}
    for i, size in enumerate((2, 3, 5, 10, 20)):
        block = [f"block {i} line {n}" + "\n" * (n % 3 == 1) for n in range(size)]
        own = [f"own {i} line {n}" for n in range(12)]
        block[-1] = block[-1].strip()
        rows += [(2 * i, "\n".join([f"start {i}", *block, f"end {i}"])),
                 (2 * i + 1, "\n".join(own[:6] + block + own[6:]))]
        expected[2 * i + 1] = "\n".join(own)
    rows += [(20, "again\n" * 5 + "x"), (21, "y\nagain\nagain\nagain\nz")]
    out = {r.doc_id: r.text for r in without_repeated_chunks(spark.createDataFrame(rows, DOCS)).collect()}
    assert out == dict(rows) | expected | {20: "again\nagain\nx", 21: "y\nz"}


def test_rows_with_the_same_id_or_none_keep_one_copy(spark):
    text = "\n".join(" ".join(prose(70 + i, 12)) for i in range(10))
    other = "\n".join(" ".join(prose(90 + i, 12)) for i in range(10))
    rows = [(5, text, "en", "a"), (5, text, "en", "a"), (None, text, "en", "a"), (None, other, "en", "a")]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string, source string")
    out = without_repeated_chunks(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in out) == sorted([(5, text), (5, ""), (0, ""), (0, other)])
    for stage in (quality, line_dedup, near_dedup, passage_dedup):
        docs = stage(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect() if r.text) == [(0, other), (5, text)]


def test_near_vectors_equal_brute_force(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((40, 16))
    rows = [(i, (centres[i % 40] + random.standard_normal(16) * 0.15 * (i % 3)).tolist()) for i in range(400)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [1.0, 2.0]),
           (904, [None] + [1.0] * 15), (None, rows[0][1]), (905, [])]
    out = {r.vec_id: r for r in near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = groups(range(400), np.argwhere(near).tolist())
    assert [out[i].n_links for i in range(400)] == (near.sum(axis=1) - 1).tolist()
    assert {i: out[i].component_id for i in range(400)} == expected
    assert all(out[i].n_links == 0 and out[i].kept for i, _ in odd)


def test_index_of_near_vectors_finds_nearly_all_links(spark, monkeypatch):
    """Pairs around the threshold, spread over some hundred cells; two lengths, and some rare ones."""
    monkeypatch.setattr("turfline.llm.near_vectors.CELL", 20)
    random, rows = np.random.default_rng(5), []
    for length, count in ((24, 2400), (16, 900), (3, 12)):
        centres = random.standard_normal((count // 6, length))
        rows += [centres[i % len(centres)] + random.standard_normal(length) * 0.15 for i in range(count)]
    out = {r.vec_id: r for r in near_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()}
    found = expected = 0
    for length in (24, 16, 3):
        ids = [i for i, v in enumerate(rows) if len(v) == length]
        unit = np.array([rows[i] / np.linalg.norm(rows[i]) for i in ids])
        links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
        assert all(out[i].n_links <= n for i, n in zip(ids, links))
        assert length > 3 or all(out[i].n_links == n for i, n in zip(ids, links))
        found, expected = found + sum(out[i].n_links for i in ids), expected + links.sum()
    assert expected > 3000 and found >= 0.9 * expected
