"""Periodic runs against a search of every period."""

import numpy as np

from meterflow.llm.repetition import find_runs, run_digests


def all_runs(words, least_length=6, least_repeats=4):
    runs = {}
    for period in range(1, len(words) // least_repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if i > start and length >= max(least_length, least_repeats * period):
                    runs.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def test_runs_equal_a_search_of_every_period(spark):
    # Made-up texts: random words of few kinds, many with stretches that repeat a few words.
    rng, texts = np.random.default_rng(2), [None, "", " \n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "a b " * 2000]
    for _ in range(400):
        words = rng.choice(["x", "y", "z", "ß"], rng.integers(0, 40)).tolist()
        for _ in range(rng.integers(0, 3)):
            at, block = rng.integers(0, len(words) + 1), rng.choice(["x", "y", "z"], rng.integers(1, 12)).tolist()
            words[at:at] = (block * 9)[: rng.integers(1, 9 * len(block))]
        texts.append(" \n"[rng.integers(2)].join(words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in find_runs(docs).collect()}
    total = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        repeats = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs, text
        assert found[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in repeats)
        total += len(runs)
    assert total > 200


def test_longest_run_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b"), (2, "a b"), (2, "a b")], "doc_id long, text string")
    rows = sorted(run_digests(find_runs(docs)).select("doc_id", "n_runs", "start", "length", "period", "exponent_milli").collect())
    assert [tuple(r) for r in rows] == [(1, 2, 6, 9, 2, 4500), (2, 0, None, None, None, None), (2, 0, None, None, None, None)]
    assert find_runs(docs.limit(0)).count() == 0
