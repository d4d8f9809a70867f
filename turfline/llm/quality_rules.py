"""Quality rules for documents: fixed limits, then robust multivariate outliers.

Statistics of every text are turned into a short vector. Per language and source the minimum
covariance determinant gives a centre and a covariance that bad documents cannot pull along: it
starts from medians, then repeatedly takes the half of the documents nearest to the centre and
estimates both anew. Documents far from the centre by Mahalanobis distance are rejected. All of
it is DataFrame expressions and aggregates.

The mean word length of a short text varies more than that of a long one. Its deviation is therefore
measured in units that a text's number of words allows for, and a source's spread holds for all lengths.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turfline.llm.storage import keyed, saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
FEATURES = ("_word_length", "_symbols", "_repeated_lines", "_repeated_words")
# Least standard deviations, for sources whose own are near zero: where no text has a symbol or repeats a
# line, a single one is no reason to reject. That of single words' lengths is a third of the mean.
FLOOR = (0.33, 0.04, 0.02, 0.08)
MOST_WORDS = 1000                  # longer texts differ among themselves as much as these
STEPS = 4                          # concentration steps
HALF_SCALE = 2.11                  # covariance of a normal sample over that of its nearer half
NEAR, FAR = 11.14, 30.0            # squared distances: 97.5 % of normal vectors; rejected beyond


def text_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long) of ``text``.

    A word is a run without ASCII white space. ``word_chars`` counts the characters in words,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words that lie in a window of three successive words
    found twice or more in the text. NULL and empty texts have 0 throughout.
    """
    text = F.coalesce("text", F.lit(""))
    words = docs.withColumn("_words", F.filter(F.split(text, SPACE), lambda w: w != "")) \
        .withColumn("n_words", F.size("_words").cast("long"))
    windows = words.withColumn("_windows", F.expr("""
        CASE WHEN n_words < 3 THEN array() ELSE transform(sequence(0, CAST(n_words AS INT) - 3),
             i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"""))
    sorted_ = windows.withColumn("_sorted", F.sort_array("_windows"))
    twice = sorted_.withColumn("_twice", F.expr(
        "exists(sequence(1, greatest(size(_sorted) - 1, 1)), i -> get(_sorted, i) = get(_sorted, i - 1))"))
    # Only texts with a repeated window need their windows' places.
    placed = twice.withColumn("_placed", F.expr("""
        CASE WHEN _twice THEN array_sort(transform(_windows, (h, i) -> struct(h, i))) END"""))
    repeated = placed.withColumn("_repeated", F.expr("""
        filter(_placed, (x, i) -> x.h = get(_placed, i - 1).h OR x.h = get(_placed, i + 1).h)"""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return repeated.withColumn("_lines", lines).withColumns({
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.expr("""
            size(array_distinct(flatten(transform(_repeated, x -> array(x.i, x.i + 1, x.i + 2)))))"""),
            F.lit(0)).cast("long"),
    }).drop("_words", "_windows", "_sorted", "_twice", "_placed", "_repeated", "_lines")


def _vectors(stats: DataFrame) -> DataFrame:
    """Adds the transformed statistics; a square root spreads out small shares of symbols."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns({
        "_word_length": F.log(chars / words), "_symbols": F.sqrt(F.col("n_symbols") / chars),
        "_repeated_lines": F.col("n_dup_lines") / words, "_repeated_words": F.col("n_repeat_words") / words,
        "_weight": F.least(words, F.lit(MOST_WORDS)).cast("double")})


def _estimate(measured: DataFrame, scale: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance per group, of vectors with their deviations."""
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    centre = [F.sum(F.col(x) * F.col("_weight")) / F.sum("_weight") if i == 0 else F.avg(x)
              for i, x in enumerate(FEATURES)]
    table = measured.groupBy("_group").agg(
        *[m.alias(f"m{i}") for i, m in enumerate(centre)],
        *[(F.covar_pop(f"_d{i}", f"_d{j}") * scale).alias(f"c{j}{i}") for i, j in pairs])
    return _cholesky(table.withColumns({
        f"c{i}{i}": F.greatest(f"c{i}{i}", F.lit(least ** 2)) for i, least in enumerate(FLOOR)}))


def _cholesky(table: DataFrame) -> DataFrame:
    for i, j in combinations_with_replacement(range(len(FEATURES)), 2):
        rest = F.col(f"c{j}{i}")
        for k in range(i):
            rest = rest - F.col(f"l{j}{k}") * F.col(f"l{i}{k}")
        table = table.withColumn(f"l{j}{i}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j
                                 else rest / F.col(f"l{i}{i}"))
    return table.select("_group", *[c for c in table.columns if c[0] in "ml"])


def _distances(vectors: DataFrame, estimate: DataFrame) -> DataFrame:
    """Adds the deviations from the group's centre and ``distance``, the squared Mahalanobis distance.

    ``estimate`` is a saved table with a row per source, so Spark knows its size and need not
    bring the documents of a source together.
    """
    out = vectors.join(estimate, "_group", "left").withColumns({
        f"_d{i}": (F.col(x) - F.col(f"m{i}")) * (F.sqrt("_weight") if i == 0 else 1)
        for i, x in enumerate(FEATURES)})
    total: Column = F.lit(0.0)
    for i in range(len(FEATURES)):
        rest = F.col(f"_d{i}")
        for k in range(i):
            rest = rest - F.col(f"l{i}{k}") * F.col(f"y{k}")
        out = out.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
        total = total + F.col(f"y{i}") * F.col(f"y{i}")
    return out.withColumn("distance", total).select(
        *vectors.columns, *[f"_d{i}" for i in range(len(FEATURES))], "distance")


def _few_files(table: DataFrame, purpose: str) -> DataFrame:
    """Saves a table with a row per source in few files, whose size then is that of its rows: Spark
    broadcasts it while it is small."""
    return saved(table.hint("rebalance"), purpose)


def judged(docs: DataFrame) -> DataFrame:
    """Judges every document: its statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` holds for fewer than 50 words or more than half of them in repeated windows.
    The others are kept unless their statistics lie far from those of their language and source,
    as the minimum covariance determinant sees them. Only where a statistic hardly varies within a
    source a least spread takes the place of the estimated one. NULL languages and sources form
    groups of their own. All columns of ``docs`` but the text are returned as they are; an empty
    table gives no row.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = saved(text_statistics(docs).drop("text").withColumn("base_failed", base), "text_statistics")
    vectors = _vectors(stats.withColumn("_group", F.to_json(F.struct("lang", "source"))))
    sound = vectors.where("NOT base_failed")

    middle = sound.groupBy("_group").agg(*[F.percentile_approx(x, 0.5).alias(f"m{i}")
                                           for i, x in enumerate(FEATURES)])
    estimate = _few_files(middle.withColumns({
        f"l{j}{i}": F.lit(FLOOR[i] if i == j else 0.0)
        for i, j in combinations_with_replacement(range(len(FEATURES)), 2)}), "source_estimates")
    for _ in range(STEPS):
        measured = _distances(sound, estimate)
        half = _few_files(measured.groupBy("_group").agg(F.percentile_approx("distance", 0.5).alias("half")),
                          "source_medians")
        nearest = measured.join(half, "_group").where("distance <= half")
        estimate = _few_files(_estimate(nearest, HALF_SCALE), "source_estimates")
    estimate = _few_files(_estimate(_distances(sound, estimate).where(F.col("distance") <= NEAR), 1.0),
                          "source_estimates")
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FAR)
    return _distances(vectors, estimate).withColumn("kept", kept).select(
        *[c for c in stats.columns if c not in ("distance", "kept")], "distance", "kept")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns. Every row is judged by itself, also where
    ``doc_id`` is repeated or NULL."""
    docs = keyed(docs)
    kept = judged(docs.select("_row", "text", "lang", "source")).where("kept").select("_row")
    return docs.join(kept, "_row", "left_semi").drop("_row")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document of a table folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang", "source")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                               "n_repeat_words", "base_failed", "kept", "distance")
