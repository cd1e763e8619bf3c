"""Quality rules: a few plain statistics per text and robust outliers among them.

Texts of one language and source are compared with each other.  Their
statistics are made comparable, and a minimum-covariance-determinant estimate
of centre and spread is found by concentration steps: measure every text's
distance, keep the nearest three quarters, estimate again.  Texts far from the
final estimate are rejected.

A step aggregates moments by group and distance bin, so any group, however
large, is reduced where its rows lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import stored, window_hashes, word_hashes, words_of

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
GROUP = ["lang", "source"]
# Spread that each statistic has in any ordinary group of texts; it steadies
# the estimate of small groups and of statistics that are nearly always zero.
USUAL_SPREAD = {"word_length": 0.1, "symbols": 0.05, "dup_lines": 0.5, "repeats": 0.2}
FEATURES = list(USUAL_SPREAD)
PRIOR_ROWS = 20.0
SUBSET = 0.75
# Covariance of the nearest 75 % of normal data in four dimensions, times this, is that of all.
CONSISTENCY = 1.486
_STATS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text."""
    text = text or ""
    words = words_of(text)
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += bool(words_of(line))
        seen.add(line)
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        dup_lines,
        repeated_words(words),
    )


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    windows = window_hashes(word_hashes(words), width)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, again))
    edges[starts] += 1
    edges[starts + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def _features() -> list[Column]:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log(chars / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / chars).alias("symbols"),
        F.log1p("n_dup_lines").alias("dup_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
    ]


def _distance(centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance of a row's features."""
    d = len(FEATURES)
    off = [F.col(f) - centre[i] for i, f in enumerate(FEATURES)]
    return sum(off[i] * off[j] * precision[i * d + j] for i in range(d) for j in range(d))


def _estimate(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group from its count, sums and products."""
    d = len(FEATURES)
    usual = np.diag(np.square(list(USUAL_SPREAD.values())))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            centres, precisions = [], []
            for n, sums, products in zip(b["n"], b["sums"], b["products"]):
                mean = np.asarray(sums) / n
                spread = np.asarray(products).reshape(d, d) / n - np.outer(mean, mean)
                spread = (n * CONSISTENCY * spread + PRIOR_ROWS * usual) / (n + PRIOR_ROWS)
                centres.append(mean)
                precisions.append(np.linalg.inv(np.maximum(spread, spread.T) + 0.25 * usual).ravel())
            yield b[GROUP].assign(centre=centres, precision=precisions)

    return moments.mapInPandas(solve, "lang string, source string, centre array<double>, precision array<double>")


def _with_estimate(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    e = estimate.select(F.col("lang").alias("l"), F.col("source").alias("s"), "centre", "precision")
    return rows.join(e, F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "distance", _distance(F.col("centre"), F.col("precision"))
    )


def robust_estimate(rows: DataFrame, steps: int) -> DataFrame:
    """Centre and inverse covariance per language and source after ``steps`` concentration steps."""
    d = len(FEATURES)
    quarters = [F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f) for f in FEATURES]
    variance = [
        F.pow(F.greatest((F.col(f)[2] - F.col(f)[0]) / 1.349, F.lit(s)), 2) for f, s in USUAL_SPREAD.items()
    ]
    precision = [1 / variance[i] if i == j else F.lit(0.0) for i in range(d) for j in range(d)]
    estimate = rows.groupBy(*GROUP).agg(*quarters).select(
        *GROUP, F.array(*[F.col(f)[1] for f in FEATURES]).alias("centre"), F.array(*precision).alias("precision")
    )
    total, running = Window.partitionBy(*GROUP), Window.partitionBy(*GROUP).orderBy("bin")
    sums = [F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)]
    products = [F.sum(F.col(f) * F.col(g)).alias(f"p{i}_{j}") for i, f in enumerate(FEATURES) for j, g in enumerate(FEATURES)]
    for _ in range(steps):
        # Bins of an eighth of a power of two put equal distances together.
        bins = F.floor(8 * F.log2(F.greatest(F.col("distance"), F.lit(1e-3))))
        moments = (
            _with_estimate(rows, estimate)
            .groupBy(*GROUP, bins.alias("bin"))
            .agg(F.count(F.lit(1)).alias("n"), *sums, *products)
            .withColumn("before", F.sum("n").over(running) - F.col("n"))
            .withColumn("all", F.sum("n").over(total))
            .where(F.col("before") < SUBSET * F.col("all"))
            .groupBy(*GROUP)
            .agg(
                F.sum("n").alias("n"),
                F.array(*[F.sum(f"s{i}") for i in range(d)]).alias("sums"),
                F.array(*[F.sum(f"p{i}_{j}") for i in range(d) for j in range(d)]).alias("products"),
            )
        )
        estimate = stored(_estimate(moments), "quality")
    return estimate


def judge_quality(docs: DataFrame, steps: int = 4, most_distance: float = 60.0) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (under 20 words, or over 30 % of them in
    repeated windows), distance (squared, from the texts of the same language
    and source) and kept.  NULL and empty texts have zero words and fail; NULL
    languages and sources are groups of their own; repeated rows are judged
    alike; other columns are ignored.
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        for b in batches:
            found = pd.DataFrame([text_statistics(t) for t in b["text"]], columns=names, index=b.index, dtype="int64")
            yield pd.concat([b[["doc_id", *GROUP]], found], axis=1)

    stats = stored(docs.select("doc_id", *GROUP, "text").mapInPandas(measure, _STATS), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stats.select("*", failed.alias("base_failed"), *_features())
    judged = _with_estimate(rows, robust_estimate(rows, steps))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.col("distance") <= most_distance)).alias("kept"),
    )
