"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors is joined to its nearest neighbours, and that
graph is cut into partitions of equal size with few edges between them.  A
softmax classifier learns from the graph how likely a vector's neighbours lie
in each partition.  It then places every vector in its likeliest partition and
sends every query to its likeliest ones, until they hold nearly all of the
expected neighbours; there, candidates are ranked by their exact cosine.  The
partitions of a large table are cut again, each by a classifier of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Indexes of each row's k nearest other rows, found in blocks."""
    k, found = min(k, len(vectors) - 1), []
    for at in range(0, len(vectors), 256):
        near = vectors[at : at + 256] @ vectors.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k].copy())  # a view would hold the whole block
    return np.concatenate(found)


def partition_graph(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Part of every row: equal halves along random directions, then moves that keep neighbours together."""
    rng, part, n = np.random.default_rng(5), np.zeros(len(vectors), np.int64), len(vectors)
    order = [np.arange(n)]
    while len(order) < parts:
        rows = order.pop(int(np.argmax([len(r) for r in order])))
        ranked = rows[np.argsort(vectors[rows] @ rng.normal(size=vectors.shape[1]))]
        order += [ranked[: len(rows) // 2], ranked[len(rows) // 2 :]]
    for i, rows in enumerate(order):
        part[rows] = i
    most, sizes = int(np.ceil(1.1 * n / parts)), np.bincount(part, minlength=parts)
    for _ in range(rounds):
        links = neighbour_shares(graph, part, parts) + rng.random((n, parts)) * 1e-6
        gain = links.max(axis=1) - links[np.arange(n), part]
        moved = 0
        for row in np.argsort(-gain):
            if gain[row] <= 1e-5:
                break
            to = int(np.argmax(np.where(sizes < most, links[row], -1.0)))
            if links[row, to] > links[row, part[row]] + 1e-5:
                sizes[part[row]] -= 1
                sizes[to] += 1
                part[row], moved = to, moved + 1
        if not moved:
            break
    return part


def neighbour_shares(graph: np.ndarray, part: np.ndarray, parts: int) -> np.ndarray:
    """Share of each row's neighbours that lies in each part."""
    shares = np.zeros((len(graph), parts))
    np.add.at(shares, (np.arange(len(graph))[:, None], part[graph]), 1 / graph.shape[1])
    return shares


def fit_router(vectors: np.ndarray, shares: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Softmax weights (features and a constant by parts) that predict the shares."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    weights = np.zeros((x.shape[1], shares.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = x.T @ (route(vectors, weights) - shares) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def route(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of every partition for each row."""
    scores = vectors @ weights[:-1] + weights[-1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _matrix(column: pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind, copy=False)


def train_routers(vectors: DataFrame, parts: int, rows: int, sample_rows: int, k: int = 10) -> dict[int, np.ndarray]:
    """Router of each value of ``part``, fitted in a task of its own on about ``sample_rows`` of its vectors.

    ``rows`` is the number of rows that a value of ``part`` has on average.
    """
    bound = F.lit(2.0**63) * (2 * min(1.0, sample_rows / max(rows, 1)) - 1)

    def fit(key: tuple, sample: pd.DataFrame) -> pd.DataFrame:
        sample = sample.sort_values("vec_id").iloc[: 2 * sample_rows]
        vectors = unit(_matrix(sample["embedding"]))
        weights = np.zeros((vectors.shape[1] + 1, 1))
        if 1 < parts < len(vectors):
            graph = neighbour_graph(vectors.astype(np.float32), k)
            weights = fit_router(vectors, neighbour_shares(graph, partition_graph(vectors, graph, parts), parts))
        return pd.DataFrame({"part": key[0], "weights": [weights.ravel()], "width": weights.shape[1]})

    sample = vectors.where(F.xxhash64("vec_id") <= bound)
    fitted = sample.groupBy("part").applyInPandas(fit, "part int, weights array<double>, width int").collect()
    return {r["part"]: np.array(r["weights"]).reshape(-1, r["width"]) for r in fitted}


def likeliest(vectors: np.ndarray, levels: list[dict[int, np.ndarray]], coverage: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and partition of every visit: each row's likeliest partitions until they hold ``coverage`` of its neighbours.

    With ``coverage`` 0 each row has one partition.  The routers of a further level choose among the parts of a partition.
    """
    row, part = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level in levels:
        width = max(weights.shape[1] for weights in level.values())
        rows, parts = [], []
        for one in np.unique(part):
            own = row[part == one]
            if one not in level:  # too few rows to be in the sample
                rows, parts = [*rows, own], [*parts, np.full(len(own), one * width)]
                continue
            chances = route(vectors[own], level[one])
            order = np.argsort(-chances, axis=1)
            ranked = np.take_along_axis(chances, order, axis=1)
            visited = np.cumsum(ranked, axis=1) - ranked < coverage
            visited[:, 0] = True
            rows.append(np.repeat(own, visited.sum(axis=1)))
            parts.append(one * width + order[visited])
        row, part = np.concatenate(rows), np.concatenate(parts)
    return row, part


def _nearest(k: int):
    """Function from one block of the index and the queries sent to it to each query's k nearest there."""

    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(index) and len(queries):
            index = index.sort_values("vec_id")
            ids, rows = index["vec_id"].to_numpy(), _matrix(index["embedding"], np.float32)
            units = unit(rows.astype(np.float64)).astype(np.float32).T
            for at in range(0, len(queries), 64):
                part = queries.iloc[at : at + 64]
                asked = _matrix(part["embedding"])
                near = unit(asked).astype(np.float32) @ units
                near[part["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                kth = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
                for query_id, vector, scores, least in zip(part["vec_id"], asked, near, kth):
                    # Single precision is off by less than 1e-5; whatever may be among the nearest is scored again.
                    close = np.flatnonzero((scores >= least - 2e-5) & (scores > -np.inf))
                    exact = rows[close].astype(np.float64)
                    exact = (exact * vector).sum(axis=1) / (np.sqrt((exact * exact).sum(axis=1)) * np.sqrt((vector * vector).sum()))
                    best = np.argsort(-exact, kind="stable")[:k]
                    found.append((np.full(len(best), query_id), ids[close[best]], exact[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: no NULL or non-finite component, and not all zero."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    partition_rows: int = 4096,
    most_partitions: int = 256,
    sample_rows: int = 16_384,
    coverage: float = 0.98,
    block_rows: int = 16_384,
) -> DataFrame:
    """The k nearest other vectors, by cosine, of every row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  A query visits its likeliest partitions until their probabilities
    reach ``coverage``.  A table that needs more than ``most_partitions``
    partitions has two levels of them.  Routers are fitted on about
    ``sample_rows`` vectors each; every vector is indexed.  Vectors that are
    NULL, zero or hold NULL or non-finite components take no part; of equal
    vectors only the k + 1 smallest ids can be among the k nearest, so only
    those are indexed; other columns are ignored; an empty table gives no rows.
    """
    known = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding", is_query.alias("is_query"))
    context, total = known.sparkSession.sparkContext, known.count()
    wanted = max(1, round(total / partition_rows))
    parts = wanted if wanted <= most_partitions else math.ceil(math.sqrt(wanted))

    def visits(levels: Broadcast, coverage: float, rows: DataFrame) -> DataFrame:
        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                if len(b):
                    row, part = likeliest(unit(_matrix(b["embedding"])), levels.value, coverage)
                    yield b.iloc[row].assign(part=part)

        return rows.mapInPandas(visit, "vec_id long, embedding array<float>, part int")

    rows = known.select("vec_id", "embedding")
    levels = [train_routers(rows.withColumn("part", F.lit(0)), parts, total, sample_rows)]
    if parts < wanted and levels[0]:
        placed = visits(context.broadcast(levels), 0.0, rows)
        levels.append(train_routers(placed, math.ceil(wanted / parts), total // parts, sample_rows))
    routers = context.broadcast(levels)

    equal = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).drop("copy")
    placed = visits(routers, 0.0, distinct)
    blocks = placed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    index = placed.join(blocks, "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    queries = (
        visits(routers, coverage, known.where("is_query").select("vec_id", "embedding"))
        .join(blocks, "part")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    found = index.drop("blocks").groupBy("part", "block").cogroup(queries.drop("blocks").groupBy("part", "block")).applyInPandas(
        _nearest(k), "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
