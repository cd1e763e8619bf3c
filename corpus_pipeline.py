"""From raw documents to packed training sequences.

Documents pass five stages: toxic ones go, one of each group of near
duplicates stays, secrets are masked, sources are mixed to their weights, and
the result is tokenized and packed.  Each stage's table is written before the
next one reads it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.common import stored
from meterflow.llm.dedup import near_duplicates
from meterflow.llm.mixing import mixed_documents
from meterflow.llm.packing import pack_documents
from meterflow.llm.secret_scan import redact_secrets
from meterflow.llm.toxicity import toxicity_score, train_toxicity
from meterflow.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't call toxic."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity_score(spark, F.col("text"), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near duplicates, and all others that have none; repeated rows stay once."""
    repeated = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id"])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return redact_secrets(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as a 1:2:3 mix of their sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents, placed in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents in a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
