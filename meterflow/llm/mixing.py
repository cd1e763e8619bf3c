"""Mixing text sources to target weights.

Every source gets a share of all words in proportion to its weight, but at
most ``max_repeats`` times its own size; what a capped source leaves over is
shared again by weight.  Within a source, documents are put in the order of a
hash-random key and taken from the front: whole passes over the source first,
then the last pass up to the exact budget.

The order is built by range buckets of the key: bucket totals give each
bucket's start, and a running sum inside a bucket gives each document's, so no
task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.common import word_count

# The top 12 bits of the random key name a range bucket.
BUCKET_SHIFT = 52


def source_targets(source_words: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target words per source from rows (source, source_size), one per source.

    Weights go to sources in code-point order of their name, NULL last, and
    repeat.  With sources sorted by cap/weight, the common level at which the
    uncapped ones are filled is the largest level any suffix of them would get.
    One task handles this table, which has a row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    position = F.row_number().over(by_name) - 1
    ranked = source_words.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), position % len(weights) + 1).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("cap"),
    )
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    carry: Sequence[str] = ("doc_id",),
    max_repeats: int = 3,
    cut_documents: bool = True,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes.

    Returns a struct ``doc`` with the carried columns, then size (words of the
    document), source_size, target and taken.  With ``cut_documents`` the last
    document of a source counts up to the budget exactly; without it, that
    document is taken whole if at least half of it fits.

    NULL and empty texts have size 0 and are never taken; NULL is a source of
    its own; equal rows are mixed as separate documents; an empty table gives
    no rows.  Other columns may have any name, since they stay inside ``doc``.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.select(
        F.struct(*carry).alias("doc"),
        F.col("source").alias("source"),
        F.col("doc_id").alias("id"),
        word_count(F.col("text")).alias("size"),
        key.alias("key"),
        F.shiftright(key, BUCKET_SHIFT).alias("bucket"),
    )
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    per_source = Window.partitionBy("source")
    starts = buckets.select(
        F.col("source").alias("s"),
        F.col("bucket").alias("b"),
        (F.sum("bucket_size").over(per_source.orderBy("bucket")) - F.col("bucket_size")).alias("bucket_start"),
    )
    targets = source_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, max_repeats
    ).withColumnRenamed("source", "t")
    plan = starts.join(targets, F.col("s").eqNullSafe(F.col("t"))).drop("t")

    in_bucket = Window.partitionBy("source", "bucket").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("bucket_start") + F.col("running") - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = F.col("budget") - F.col("passes") * F.col("source_size") - F.col("before")
    if cut_documents:
        last = F.greatest(F.lit(0), F.least("size", left))
    else:
        last = F.when(left * 2 >= F.col("size"), F.col("size")).otherwise(0)
    return (
        sized.withColumn("running", F.sum("size").over(in_bucket))
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumns({"before": before, "budget": budget, "passes": passes})
        .select("doc", "size", "source_size", "target", (F.col("passes") * F.col("size") + last).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself: each taken document whole, as many times as the mix takes it, in the columns of ``docs``."""
    mixed = mix_sources(docs, weights, docs.columns, max_repeats, cut_documents=False)
    times = (F.col("taken") / F.col("size")).cast("int")
    return mixed.where("taken > 0").select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")
