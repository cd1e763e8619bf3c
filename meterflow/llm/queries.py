"""The text operators applied to whole tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import dedup, language_model, mixing, neighbours, packing, page_text, personal_data, quality, secret_scan, toxicity
from meterflow.llm.common import id_remainder
from meterflow.sources.tables import read_table


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 1:2:3 mix of sources takes from every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken")


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, encoded ones too."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail and network addresses, cards, phone numbers and other personal data of every document."""
    return personal_data.personal_data_digests(personal_data.find_personal_data(read_table(spark, tables_dir, "documents")))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    labelled = labels.select("doc_id", "toxic").where(id_remainder(F.col("doc_id"), 3) != 1)
    model = toxicity.train_toxicity(docs.select("doc_id", "text").join(labelled, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def pack_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict on every document."""
    return quality.judge_quality(read_table(spark, tables_dir, "documents"))


def score_document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is held out of training."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles."""
    return dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
