"""Toxicity scores from a support vector machine with a gap-weighted subsequence kernel.

Two strings are similar when they share subsequences of three letters; the further a subsequence
is stretched, the less it counts. ``i.d.i.o.t`` and ``idiiot`` therefore stay close to ``idiot``.
One machine learns the insults that many toxic texts share and their disguises. A second one learns
from all strings of the labelled texts: each toxic text stands for the strings in it that look worst,
so words that share no more than a stem add up. Kernel values with a set of landmark strings (the Nystroem method) make the
problem linear. As every landmark is itself a sum of subsequence features, the trained machine
folds into one weight per letter triple, and a text is scored without comparing it to landmarks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLE = 3000          # labelled documents that the machine is fitted on, at most
LANDMARKS = 256
NEGATIVES = 4000       # harmless strings per training round
TELLING = 20           # times as frequent in toxic texts as in others
ROUNDS, WORST = 4, 3   # training rounds over whole texts, and the strings that stand for each text
PENALTY = 1e-5         # on the machine's squared weights
DECAY, REACH = 0.6, 9  # weight per letter that a subsequence spans, and its longest span
PART = 24              # letters of one string; longer ones are scored in overlapping parts
KNOWN_STRINGS = 1_000_000
THRESHOLD = 0.7
LETTERS = {**{chr(97 + i): i for i in range(26)},
           # Digits and signs that stand in for letters.
           "0": 14, "1": 8, "3": 4, "4": 0, "5": 18, "7": 19, "$": 18, "@": 0, "!": 8,
           "^": 26}    # stands before every string
OTHER = 27
TRIPLES = OTHER ** 3
# A string is a run without white space, or single letters set apart.
STRING = re.compile(r"(?:(?<![^\W_])[^\W\d_][ .\-_*]+){3,}[^\W\d_](?![^\W_])|\S+")
SIGNS = re.compile(r"[^\w$@!]+|_")
SENTENCE = re.compile(r"[.!?]\s|\n")


@lru_cache(maxsize=PART + 1)
def _triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Letter positions of all subsequences of a string, and their weights, scaled to norm 1."""
    places = [t for t in combinations(range(length), 3) if t[2] - t[0] < REACH]
    at = np.array(places, dtype=np.int64).reshape(-1, 3)
    weight = DECAY ** (at[:, 2] - at[:, 0] + 1.0)
    return at, weight / max(np.sqrt(np.sum(weight ** 2)), 1e-9)


def features(strings: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(indices, triple codes, weights) for the strings of each length; other characters are gaps."""
    by_length: dict[int, list[int]] = {}
    for i, text in enumerate(strings):
        by_length.setdefault(len(text), []).append(i)
    for length, rows in by_length.items():
        codes = np.array([[LETTERS.get(c, OTHER) for c in strings[i]] for i in rows],
                         dtype=np.int64).reshape(len(rows), length)
        at, weight = _triples(length)
        a, b, c = (codes[:, at[:, k]] for k in range(3))
        gap = (a == OTHER) | (b == OTHER) | (c == OTHER)
        code = np.where(gap, TRIPLES, (a * OTHER + b) * OTHER + c)
        yield np.array(rows), code, weight


def _plain(text: str) -> str:
    """A string in lower case, without accents and the signs between its letters."""
    text = text.lower().rstrip("!")
    return SIGNS.sub("", text if text.isascii() else normalize("NFKD", text))


def _parts(text: str) -> list[str]:
    """The letters of a string, behind a mark for its start, in overlapping parts."""
    text = "^" + _plain(text)
    return [text[i:i + PART] for i in range(0, max(1, len(text) - PART // 2), PART // 2)]


def _with_inserted(text: str) -> list[str]:
    """A string and its forms with one letter put in."""
    return [text] + [text[:i] + letter + text[i:] for i in range(1, len(text)) for letter in "xe"]


def margins(strings: list[str], weights: np.ndarray) -> np.ndarray:
    """Distance of strings from the boundary of each machine, a row of ``weights``; above 0 is
    toxic."""
    parts, owner = [], []
    for i, text in enumerate(strings):
        found = _parts(text)
        parts += found
        owner += [i] * len(found)
    out, value = np.full((len(strings), len(weights)), -np.inf), np.zeros((len(parts), len(weights)))
    for low in range(0, len(parts), 20_000):
        for rows, code, weight in features(parts[low:low + 20_000]):
            for i, machine in enumerate(weights):
                value[rows + low, i] = machine[code] @ weight
    np.maximum.at(out, np.array(owner, dtype=np.int64), value)
    return out + weights[:, -1]


def _dense(strings: list[str]) -> np.ndarray:
    out = np.zeros((len(strings), TRIPLES + 1), dtype=np.float32)
    for rows, code, weight in features([_parts(s)[0] for s in strings]):
        for k in range(code.shape[1]):
            out[rows, code[:, k]] += weight[k]
    out[:, -1] = 0
    return out


def _machine(toxic: dict[str, float], harmless: dict[str, float]) -> np.ndarray:
    """Weights per triple, then the bias, of a linear machine over the Nystroem features.

    Both sides tell how much each string counts, and have the same weight together.
    """
    weight, other = (np.array(list(side.values()), dtype=float) for side in (toxic, harmless))
    toxic, harmless = list(toxic), list(harmless)
    step = max(1, len(harmless) // (LANDMARKS // 2))
    # Toxic landmarks at even steps of the weight, so that strings which count much are among them.
    steps = (np.arange(LANDMARKS // 2) + 0.5) / (LANDMARKS // 2)
    heavy = np.unique(np.searchsorted(np.cumsum(weight) / np.sum(weight), steps))
    landmarks = _dense([toxic[min(i, len(toxic) - 1)] for i in heavy] + harmless[::step][:LANDMARKS // 2])
    value, vectors = np.linalg.eigh(landmarks @ landmarks.T + 1e-3 * np.eye(len(landmarks)))
    root = vectors / np.sqrt(value) @ vectors.T
    x = np.vstack([_dense(toxic[i:i + 500]) @ landmarks.T @ root for i in range(0, len(toxic), 500)]
                  + [_dense(harmless[i:i + 500]) @ landmarks.T @ root for i in range(0, len(harmless), 500)])
    y = np.repeat([1.0, -1.0], [len(toxic), len(harmless)])
    share = 0.5 * np.append(weight / np.sum(weight), other / np.sum(other))
    x = np.hstack([x, np.ones((len(x), 1))])
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), dtype=bool)
    for _ in range(30):  # Newton steps on the squared hinge loss: only examples inside count
        active = x[inside] * share[inside, None]
        w = np.linalg.solve(active.T @ x[inside] + PENALTY * np.eye(len(w)), active.T @ y[inside])
        now = y * (x @ w) < 1
        if np.array_equal(now, inside):
            break
        inside = now
    return np.append(np.append((root @ w[:-1]) @ landmarks[:, :-1], 0.0), w[-1])


def _insults(sentences: Counter, seen: dict[bool, Counter], count: Counter) -> np.ndarray | None:
    """A machine for the strings that many toxic texts share, weighted by their sentences."""
    telling = [s for s, n in seen[True].items() if n >= max(3, 0.15 * count[True])
               and n * count[False] >= TELLING * seen[False][s] * count[True]]
    others = [s for s, _ in seen[False].most_common() if s not in set(telling)]
    if not telling or not others:
        return None
    telling.sort(key=lambda s: (-seen[True][s], s))
    examples = {form: sentences[s] for s in telling for form in _with_inserted(s)}
    harmless = others[:NEGATIVES // 2] \
        + others[NEGATIVES // 2::max(1, len(others) // (NEGATIVES // 2))]
    weights = _machine(examples, dict.fromkeys(harmless, 1))
    for _ in range(2):  # train again with the harmless strings that look worst
        worst = np.argsort(-margins(others, weights[None])[:, 0])[:NEGATIVES // 4]
        harmless = list(dict.fromkeys(harmless + [others[i] for i in worst]))
        weights = _machine(examples, dict.fromkeys(harmless, 1))
    return weights


def _stems(bags: list[set[str]], seen: dict[bool, Counter]) -> np.ndarray | None:
    """A machine for whatever strings of toxic texts have in common, however rare each one is.

    ``bags`` are the strings of each toxic text. Harmless strings count as often as they occur, so
    a stem that harmless texts have now and then stays toxic if toxic texts have it far more often.
    """
    total = {label: sum(strings.values()) for label, strings in seen.items()}
    stands = {s: n for s, n in seen[True].items()
              if n >= 3 and n * total[False] >= TELLING * seen[False][s] * total[True]}
    others = [s for s, _ in seen[False].most_common() if s not in stands]
    if not stands or not others:
        return None
    strings, hard, weights = sorted(seen[True].keys() | others), set(others[:NEGATIVES // 2]), None
    for _ in range(ROUNDS):
        if weights is not None:
            margin = dict(zip(strings, margins(strings, weights[None])[:, 0].tolist()))
            hard.update(sorted(others, key=lambda s: -margin[s])[:NEGATIVES // 4])
            stands = Counter(s for bag in bags for s in sorted(bag, key=lambda s: (-margin[s], s))[:WORST])
        rest = [s for s in others if s not in hard]
        some = rest[::max(1, len(rest) // (NEGATIVES // 2))]
        scale = sum(seen[False][s] for s in rest) / max(1, sum(seen[False][s] for s in some))
        harmless = {s: seen[False][s] for s in hard} | {s: seen[False][s] * scale for s in some}
        examples: dict[str, float] = {}
        for s, n in sorted(stands.items(), key=lambda s: (-s[1], s[0])):
            for form in _with_inserted(s) if n >= 5 else [s]:
                examples.setdefault(form, n)
        weights = _machine(examples,
                           dict(sorted(harmless.items(), key=lambda s: zlib.crc32(s[0].encode()))))
    return weights


def fit(texts: list[str], toxic: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """Learns from labelled texts.

    Returns the weights of the machines, a row each, and those of the logistic curve that turns a
    document's margins into a score. Where there is nothing to learn from, every score is the
    share of toxic texts, 0.6 at most."""
    seen, count = {True: Counter(), False: Counter()}, Counter(toxic)
    sentences: Counter = Counter()
    bags = []
    for text, label in zip(texts, toxic):
        found = [{p for p in map(_plain, STRING.findall(part)) if len(p) > 2}
                 for part in SENTENCE.split(text)]
        strings = set().union(*found)
        seen[label].update(sorted(strings))
        if label:
            sentences.update(s for part in found for s in part)
            bags.append(strings)
    machines = [_insults(sentences, seen, count), _stems(bags, seen)]
    none = np.append(np.zeros(TRIPLES + 1), -1.0)
    weights = np.array([none if m is None else m for m in machines])
    if all(m is None for m in machines):
        share = min(max(count[True] / max(1, len(toxic)), 0.01), 0.6)
        return weights, np.array([0.0, 0.0, 0.0, 0.0, np.log(share / (1 - share))])
    known = Margins(weights)
    x = np.array([_summary(known, t) for t in texts])
    x = np.hstack([x, np.ones((len(x), 1))])
    y, curve = np.array(toxic, dtype=float), np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps on the logistic loss
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(curve)),
                                 x.T @ (p - y) + 1e-2 * curve)
    return weights, curve


class Margins(dict):
    """Margins of strings, computed when first met."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def learn(self, strings: set[str]) -> None:
        if len(self) + len(strings) > KNOWN_STRINGS:
            self.clear()
        new = [s for s in strings if s not in self]
        self.update(zip(new, margins(new, self.weights).tolist()))


def _summary(known: Margins, text: str) -> tuple[float, float, float, float]:
    """The largest margin of a text's strings as insults and how many distinct ones are insults,
    then their largest margin by stems and how many in a hundred have a toxic stem."""
    strings = set(STRING.findall(text))
    if not strings <= known.keys():
        known.learn(strings)
    found = [known[s] for s in strings]
    stems = 100 * sum(v[1] > 0 for v in found) / (len(found) + 30)  # short texts tell less
    return (max(-2.0, min(2.0, max((v[0] for v in found), default=-2.0))),
            min(3.0, sum(v[0] > 0 for v in found)),
            max(-2.0, min(2.0, max((v[1] for v in found), default=-2.0))), min(3.0, stems))


def scored(docs: DataFrame, weights: np.ndarray, curve: np.ndarray) -> DataFrame:
    """(doc_id, score): how likely each whole text is toxic, from 0 to 1. NULL counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Margins(weights)
        for batch in batches:
            x = np.array([_summary(known, t.as_py() or "") for t in batch.column(1)]).reshape(-1, 4)
            score = 1 / (1 + np.exp(-np.clip(x @ curve[:-1] + curve[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, sample: int = SAMPLE) -> DataFrame:
    """Scores every document: (doc_id, held_out, score, predicted).

    The machine learns from ``labels`` (doc_id, toxic) of documents for which ``held_out``, an
    expression on ``doc_id``, is false: at most ``sample`` of them, taken by the hash of their
    id, reach the driver. NULL labels and texts are not learned from. Without toxic examples every
    document gets the same low score. ``predicted`` is 1 from a score of 0.7 on. Repeated rows
    are scored each; other columns are ignored.
    """
    learned = labels.where(~held_out & F.col("toxic").isNotNull()) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", "toxic")
    rows = docs.join(F.broadcast(learned), "doc_id").where("text IS NOT NULL") \
        .select("text", (F.col("toxic") == 1).alias("toxic")).collect()
    rows.sort()
    weights, curve = fit([r[0] for r in rows], [r[1] for r in rows])
    return scored(docs, weights, curve).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents of a table folder; a third of the ids is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return toxicity(spark.read.parquet(f"{root}/documents.parquet"),
                    spark.read.parquet(f"{root}/labels.parquet"), held_out)
