"""Periodic runs: stretches of a text that repeat the same words over and over.

Runs are found with a dictionary of basic factors.  For every power of two it
names the runs of that many words, so that equal ones share a name.  A factor
that comes again within its own length does so at the period of the text
around it, and neighbouring factors that come again at the same distance form
one periodic stretch, which ends where the distance changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.common import word_hashes, words_of

# Characters of text that a task looks at in one go; a longer text goes alone.
SLICE_CHARS = 4_000_000


def periodic_runs(words: np.ndarray, text: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``words`` holds word numbers of texts one after another and ``text`` the
    text that each belongs to; no run goes over the end of a text.
    """
    places = np.arange(len(words))
    names = np.unique(text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ words, return_inverse=True)[1]
    found, width = [np.empty((0, 3), np.int64)], 1
    while len(places):
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        distance = np.zeros(len(places), np.int64)
        distance[order[:-1][again]] = (places[order[1:]] - places[order[:-1]])[again]
        # Shorter periods were found with shorter factors.
        periodic = np.flatnonzero((distance > width // 2) & (distance <= width))
        if len(periodic):
            at, period = places[periodic], distance[periodic]
            first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(period) != 0)])
            count = np.diff(np.r_[first, len(at)])
            length = count - 1 + width + period[first]
            long = (length >= least_length) & (length >= least_repeats * period[first])
            found.append(np.column_stack([at[first], length, period[first]])[long])
        # A factor that occurs once is part of no longer one that occurs twice.
        repeated = np.zeros(len(places), bool)
        repeated[order[1:][again]] = repeated[order[:-1][again]] = True
        places, names = places[repeated], names[repeated]
        second = np.searchsorted(places, places + width)
        inside = second < len(places)
        inside[inside] = places[second[inside]] == places[inside] + width
        inside[inside] = text[places[inside]] == text[places[inside] + width]
        pairs = names[inside].astype(np.int64) * (int(names.max(initial=0)) + 1) + names[second[inside]]
        places, names, width = places[inside], np.unique(pairs, return_inverse=True)[1], 2 * width
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[str | None], least_length: int, least_repeats: int) -> Iterator[tuple]:
    """Runs, and the text without their repeats, of every text."""
    words = [words_of(t) for t in texts]
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    text = np.repeat(np.arange(len(words)), ends - starts)
    runs = periodic_runs(word_hashes([w for part in words for w in part]), text, least_length, least_repeats)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(edges)[:-1] == 0
    parts = np.searchsorted(runs[:, 0], [*starts, len(text)])
    for i, own in enumerate(words):
        of_text = runs[parts[i] : parts[i + 1]] - [starts[i], 0, 0]
        if len(of_text):
            own = [w for w, k in zip(own, keep[starts[i] : ends[i]]) if k]
        yield [dict(zip(("start", "length", "period"), run)) for run in of_text.tolist()], b" ".join(own).decode("utf-8", "replace")


def find_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut to its first period.

    A run is a stretch of words with smallest period ``period``, at least
    ``least_length`` words and ``least_repeats`` periods long, that no
    neighbouring word continues.  Returns doc_id, runs (start, length, period;
    words count from 0; by start and period) and collapsed (words joined by
    one space, without those that a run holds after its first period).  NULL
    and empty texts have no runs and collapse to an empty text; repeated rows
    are answered each; other columns are ignored; an empty table gives no rows.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            part = b["text"].str.len().fillna(0).cumsum() // SLICE_CHARS
            for _, rows in b.groupby(part):
                runs, collapsed = zip(*_collapse(list(rows["text"]), least_length, least_repeats))
                yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "runs": runs, "collapsed": collapsed})

    return docs.select("doc_id", "text").mapInPandas(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, for every text."""
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.try_element_at(F.array_sort(ranked), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shortness")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shortness") / F.col("longest.period")).alias("exponent_milli"),
        digest(F.array_join(lines, "")).alias("runs_sha256"),
        digest(F.col("collapsed")).alias("collapsed_sha256"),
    )
