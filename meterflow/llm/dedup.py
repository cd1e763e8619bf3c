"""Near duplicates by an LSH forest of MinHash signatures.

Each text is a set of word shingles.  Texts with equal sets form one class, and
only its first document goes on.  A class has one short signature per tree; a
tree puts all of them in order, so that texts with a long common prefix are
neighbours, and neighbours are candidates.  A crowded region of a tree is told
apart by a longer prefix than a sparse one.

In a large group of variants of one text, many variants are close enough only
to the original.  So candidates first form clusters, and every member is
compared with the one whose signature agrees best with the whole cluster; after
that, only pairs that could still join two groups are compared.  Every link is
confirmed on the full shingle sets.

Where more texts share a signature value than a tree has neighbours, as form
letters do, a text's only link may be to one that isn't near it in any tree.
There every text outside the largest group is compared with all that share the
value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import stored, window_hashes, word_hashes, words_of

HASHES, TREES, DEPTH = 64, 16, 8
NEIGHBOURS = 3
# A signature misses a similarity of 0.8 by more than 0.3 about twice in a hundred million times.
MARGIN = 0.3
CLUSTER_MARGIN = 0.1
# Sets with a similarity of 0.8 differ in all of 12 values about four times in a billion.
SURE = 12
# Shingles that one task compares at a time, of each of two parts of a crowd.
PART_SHINGLES = 1_000_000
_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``words`` words, A-Z in lower case; of all words if there are fewer."""
    hashes = word_hashes(words_of(text, lower=True))
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least = np.full(HASHES, np.iinfo(np.int32).max, np.int32)
    for at in range(0, len(shingles), 4096):
        values = (shingles[at : at + 4096, None] * _FACTORS + _OFFSETS) >> np.uint64(33)
        least = np.minimum(least, values.min(axis=0).astype(np.int32))
    return least


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, set size, two checksums that name the set, and the signature."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            sets = [shingle_set(t, words) for t in b["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": b["doc_id"].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "set_sum": [s.sum(dtype=np.uint64).astype(np.int64) for s in sets],
                    "set_mix": [(s * (s >> np.uint64(31))).sum(dtype=np.uint64).astype(np.int64) for s in sets],
                    "signature": [minhash(s) for s in sets],
                }
            )

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_sum long, set_mix long, signature array<int>"
    )


def _shingle_table(docs: DataFrame, words: int) -> DataFrame:
    """Full shingle sets as (doc_id, shingles)."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), 500):
                part = b.iloc[at : at + 500]
                sets = [shingle_set(t, words).view(np.int64) for t in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "shingles": sets})

    return docs.select("doc_id", "text").mapInPandas(shingles, "doc_id long, shingles array<long>")


def _perhaps_in(docs: DataFrame, ids: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """The documents whose doc_id is in ``ids``, and a few others.

    Ids are looked up in a bitmap of their hashes, at most ``bits`` / 8 bytes
    however many there are, so the texts aren't shuffled.
    """

    def bit(doc_id: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(bits))

    bitmap = ids.select(bit(F.col("doc_id")).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")
    )
    place = F.bitmap_bit_position(bit(F.col("doc_id"))).cast("int")
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bucket = F.bitmap_bucket_number(bit(F.col("doc_id")))
    return docs.join(F.broadcast(bitmap), bucket == F.col("bucket")).where(F.getbit(byte, place % 8) == 1).select(docs.columns)


def _agreement(a: Column, b: Column) -> Column:
    """Share of equal places of two signatures."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / HASHES


def forest_pairs(reps: DataFrame, most_region: int) -> DataFrame:
    """Candidate pairs (a, b), a < b: neighbours in any tree that share a prefix of their signatures."""
    # Each tree reads the signature from another place on, going round at its end.
    ring = F.concat("signature", "signature")
    starts = range(1, HASHES + 1, HASHES // TREES)
    trees = [F.struct(F.lit(at).alias("tree"), F.slice(ring, at, DEPTH).alias("key")) for at in starts]
    rows = reps.select("doc_id", F.inline(F.array(*trees))).withColumn("first", F.col("key")[0])
    # Regions with too many rows to sort in one task are told apart by the whole key.  Too many equal keys are
    # sorted in parts, which their first document ties together.  Neighbours that this parts are still compared
    # as members of one crowd, so the size of a region doesn't change the groups.
    crowded = rows.groupBy("tree", "first").agg(F.count(F.lit(1)).alias("near")).where(F.col("near") > most_region)
    equal = (
        rows.groupBy("tree", "key")
        .agg(F.count(F.lit(1)).alias("same"), F.min("doc_id").alias("leader"))
        .where(F.col("same") > most_region)
    )
    placed = rows.join(crowded, ["tree", "first"], "left").join(equal, ["tree", "key"], "left").select(
        "doc_id",
        "tree",
        "key",
        "first",
        "leader",
        F.when(F.col("near").isNotNull(), F.xxhash64("key")).alias("deep"),
        F.pmod(F.xxhash64("doc_id"), F.coalesce(F.ceil(F.col("same") / most_region), F.lit(1))).alias("part"),
    )
    order = Window.partitionBy("tree", "first", "deep", "part").orderBy("key", "doc_id")
    before = [f"n{n}" for n in range(1, NEIGHBOURS + 1)]
    return (
        placed.select("doc_id", "leader", *[F.lag("doc_id", i + 1).over(order).alias(n) for i, n in enumerate(before)])
        .select("doc_id", F.explode(F.array("leader", *before)).alias("other"))
        .where("other <> doc_id")
        .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b"))
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round ties all neighbours of a node to the smallest of them, first
    the larger ones and then the smaller ones, until only stars are left.
    """
    stars, before = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"), None
    while True:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        stars = stored(small.where("u <> v").distinct(), "links")
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct()
            )
        before = now


def _hubs(clusters: DataFrame, reps: DataFrame) -> DataFrame:
    """Edges (a, b) from each cluster's members to the one that agrees best with the cluster's commonest values."""
    members = clusters.join(reps.select(F.col("doc_id").alias("node"), "signature"), "node")
    values = members.select("component", F.posexplode("signature").alias("place", "value"))
    counts = values.groupBy("component", "place", "value").count()
    common = counts.groupBy("component", "place").agg(F.max(F.struct("count", "value"))["value"].alias("value"))
    wanted = common.groupBy("component").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))), lambda p: p["value"]).alias("wanted")
    )
    ranked = members.join(wanted, "component").select("component", "node", _agreement(F.col("signature"), F.col("wanted")).alias("fit"))
    hubs = ranked.groupBy("component").agg((-F.max(F.struct("fit", -F.col("node")))["col2"]).alias("hub"))
    return clusters.join(hubs, "component").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * union).select("a", "b")


def _crowds(reps: DataFrame) -> DataFrame:
    """Values (place, value) that more documents share than a tree has neighbours, for each document with many of them.

    A document with at least ``SURE`` values of its own or of few others meets
    all that it is linked to as neighbours, so it is left out.
    """
    firsts = F.array(*[F.col("signature")[at] for at in range(0, HASHES, HASHES // TREES)])
    values = reps.select("doc_id", "n_shingles", F.posexplode(firsts).alias("place", "value"))
    shared = values.groupBy("place", "value").count().where(F.col("count") > NEIGHBOURS + 1).drop("count")
    return (
        values.join(shared, ["place", "value"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.collect_list(F.struct("place", "value")).alias("values"))
        .where(F.size("values") > TREES - SURE)
        .select("doc_id", "n_shingles", F.inline(F.filter("values", lambda v: v["place"] < SURE)))
    )


def joining_links(groups: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of groups that similar sets join; as many as it takes to join all that can be."""
    names, group = np.unique(groups, return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    ends = np.cumsum(np.bincount(codes))
    starts, at = ends - np.bincount(codes), np.cumsum(sizes) - sizes
    # Of two groups one isn't the largest, so the members of that one need no search of their own.
    largest, links, first = np.bincount(group).argmax(), [], group.copy()
    for i in np.flatnonzero(group != largest):
        if group[i] == largest:
            continue
        own = codes[at[i] : at[i] + sizes[i]]
        common = np.bincount(np.concatenate([holders[starts[c] : ends[c]] for c in own]), minlength=len(sets))
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(similar & (group != group[i])):
            if group[j] != group[i]:
                links.append((int(names[first[i]]), int(names[first[j]])))
                low, high = (group[i], group[j]) if group[j] != largest else (group[j], group[i])
                group[group == high] = low
    return links


def _crowd_links(crowds: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between groups, from comparing all documents of a crowd; large crowds in pairs of parts."""
    rows = crowds.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", "place", "value", F.coalesce("component", "doc_id").alias("group")
    )
    open_crowds = (
        rows.groupBy("place", "value")
        .agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias("parts"), F.min("group").alias("low"), F.max("group").alias("high"))
        .where("low < high")
        .select("place", "value", "parts")
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: (o != part) | (F.col("parts") == 1))
    dealt = rows.join(open_crowds, ["place", "value"]).select("*", part.alias("part"), F.explode(others).alias("other"))

    def compare(crowd: pd.DataFrame) -> pd.DataFrame:
        links = joining_links(crowd["group"].to_numpy(), list(crowd["shingles"]), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (
        dealt.select("doc_id", "group", "place", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(sets, "doc_id")
        .groupBy("place", "value", "low", "high")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, most_region: int = 20_000) -> DataFrame:
    """Groups of documents that are linked by similar shingle sets.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` / 100.  Returns doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (the document is that one).  NULL and empty texts are linked with
    nothing and kept; rows that repeat a doc_id count as one document; other
    columns are ignored; an empty table gives no rows.
    """
    sketches = stored(_sketches(docs, words), "sketches")
    classes = (
        sketches.where("n_shingles > 0")
        .groupBy("set_sum", "set_mix", "n_shingles")
        .agg(F.min("doc_id").alias("rep"))
    )
    reps = stored(
        classes.join(sketches, ["set_sum", "set_mix", "n_shingles"]).where("rep = doc_id").select("doc_id", "n_shingles", "signature").dropDuplicates(["doc_id"]),
        "sketches",
    )
    a, b = (reps.select(F.col("doc_id").alias(n), F.col("signature").alias(f"signature_{n}")) for n in "ab")
    likeness = _agreement(F.col("signature_a"), F.col("signature_b"))
    candidates = stored(
        forest_pairs(reps, most_region).join(a, "a").join(b, "b").select("a", "b", likeness.alias("likeness"))
        .where(F.col("likeness") >= percent / 100 - MARGIN),
        "candidates",
    )
    crowds = stored(_crowds(reps), "crowds")
    involved = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).union(crowds.select("doc_id")).distinct()
    sets = stored(_shingle_table(_perhaps_in(docs.select("doc_id", "text"), involved), words), "shingles")

    clusters = components(candidates.where(F.col("likeness") >= percent / 100 - CLUSTER_MARGIN))
    to_hubs = stored(_confirmed(_hubs(clusters, reps), sets, percent), "links")
    hub_a, hub_b = (to_hubs.select(F.col("a").alias(n), F.col("b").alias(f"hub_{n}")) for n in "ab")
    open_pairs = (
        candidates.join(hub_a, "a", "left").join(hub_b, "b", "left")
        .where(F.coalesce("hub_a", "a") != F.coalesce("hub_b", "b"))
        .select("a", "b")
    )
    linked = components(to_hubs.union(_confirmed(open_pairs, sets, percent)))
    joined = components(_crowd_links(crowds, linked, sets, percent)).toDF("part", "whole")
    groups = (
        classes.join(linked, F.col("rep") == F.col("node"), "left")
        .withColumn("part", F.coalesce("component", "rep"))
        .join(joined, "part", "left")
        .select("set_sum", "set_mix", "n_shingles", F.coalesce("whole", "part").alias("group"))
    )
    component = F.coalesce("group", "doc_id")
    return sketches.join(groups, ["set_sum", "set_mix", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
