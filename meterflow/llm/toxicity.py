"""Toxicity scores from a logistic regression over hashed word n-grams.

Features are a text's words, their stems, pairs of neighbours and pairs with
one word between them, each present or absent, hashed into a fixed number of
slots.
FTRL-proximal learning gives every slot its own rate and keeps most weights at
exactly zero, so the whole model is a short list that fits any broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import word_hashes

SLOT_BITS = 20
# Lengths of the beginnings that stand for a word's stem, so that inflected forms share what is learned.
STEMS = (3, 4, 5, 6)
_TOKEN = re.compile(r"\w+")


def hashed_features(text: str | None) -> np.ndarray:
    """Slots of a text's words, word stems, word pairs and skip pairs, in order and with repeats."""
    words = _TOKEN.findall((text or "").lower())
    if not words:
        return np.empty(0, np.int64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    h = word_hashes(words)
    grams = [h, (h[:-1] * odd) ^ h[1:], (h[:-2] * odd * odd) ^ h[2:]]
    letters = np.array(words, f"U{STEMS[-1]}").view("u4").reshape(len(words), -1).astype(np.uint64)
    stem, at = np.zeros(len(words), np.uint64), 0
    for length in STEMS:
        for at in range(at, length):
            stem = (stem ^ letters[:, at]) * odd
            stem ^= stem >> np.uint64(31)
        at = length
        grams.append(stem + np.uint64(length))
    return np.concatenate([(g * odd) >> np.uint64(64 - SLOT_BITS) for g in grams]).astype(np.int64)


def fit_ftrl(
    rows: list[np.ndarray],
    labels: list[int],
    steps: int = 12_000,
    alpha: float = 1.0,
    beta: float = 1.0,
    l1: float = 6.0,
    l2: float = 0.1,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots with a weight, their weights and the intercept, learned row by row.

    Rows are gone through in random order, as often as it takes to make about
    ``steps`` steps, so few rows are learned as well as many.
    """
    z, n = np.zeros(1 << SLOT_BITS), np.zeros(1 << SLOT_BITS)

    def weights(idx):
        zi = z[idx]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[idx])) / alpha + l2))

    share = min(max(np.mean(labels), 1e-3), 1 - 1e-3) if labels else 0.5
    bias, bias_n = float(np.log(share / (1 - share))), 1.0
    order = np.random.default_rng(7)
    for _ in range(min(60, -(-steps // max(1, len(rows))))):
        for i in order.permutation(len(rows)):
            idx = rows[i]
            w = weights(idx)
            gradient = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - labels[i]
            step = (np.sqrt(n[idx] + gradient**2) - np.sqrt(n[idx])) / alpha
            z[idx] += gradient - step * w
            n[idx] += gradient**2
            bias_n += gradient**2
            bias -= alpha * gradient / np.sqrt(bias_n)
    w = weights(np.arange(1 << SLOT_BITS))
    kept = np.flatnonzero(w)
    return kept, w[kept], bias


def train_toxicity(labelled: DataFrame, sample_rows: int = 12_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Model from rows (doc_id, text, toxic), fitted on at most ``sample_rows`` of them, chosen by a hash of the id.

    Texts are turned into features where they lie; one task fits the model, so
    the bound on the sample also bounds its memory.  Rows without a label are
    left out; without any row the model scores every text 0.5.
    """
    known = labelled.where("toxic IS NOT NULL")
    chosen = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = known.join(chosen.distinct(), "doc_id", "left_semi")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            slots = [np.unique(hashed_features(t)).astype(np.int32).tobytes() for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "toxic": b["toxic"], "slots": slots})

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["doc_id", "toxic"])
        rows = [np.frombuffer(s, np.int32) for s in batch["slots"]]
        slots, weights, bias = fit_ftrl(rows, batch["toxic"].astype(int).tolist())
        return pd.DataFrame({"slot": np.append(slots, -1), "weight": np.append(weights, bias)})

    model = (
        sample.select("doc_id", "text", F.col("toxic").cast("int"))
        .mapInPandas(features, "doc_id long, toxic int, slots binary")
        .groupBy(F.lit("all"))
        .applyInPandas(fit, "slot long, weight double")
        .toPandas()
    )
    own = model["slot"] >= 0
    return model["slot"][own].to_numpy(), model["weight"][own].to_numpy(), float(model["weight"][~own].sum())


def toxicity_score(spark: SparkSession, text: Column, model: tuple[np.ndarray, np.ndarray, float]) -> Column:
    """Score of a text, 0 to 1; higher means toxic is likelier.  NULL and empty texts get the intercept's."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        slots, weights, bias = sent.value
        table = np.zeros(1 << SLOT_BITS)
        table[slots] = weights
        for texts in batches:
            sums = []
            for text in texts:
                found = hashed_features(text)
                sums.append(table[np.unique(found[table[found] != 0])].sum())
            yield pd.Series(1 / (1 + np.exp(-np.clip(bias + np.array(sums, float), -35, 35))))

    return score(text)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """doc_id and score of every document; equal texts score equally, and other columns are ignored."""
    return docs.select("doc_id", toxicity_score(docs.sparkSession, F.col("text"), model).alias("score"))
