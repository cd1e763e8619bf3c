"""Whole jobs on small tables, and their plain counts and spans against brute force."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd

import corpus_pipeline
from meterflow.llm import queries, quality, secret_scan

# All texts and credentials in this module are made up for the tests.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SECRET = 'api_key = "made-up-key-123456"'


def small_tables(folder, flip=False):
    """Documents of ordinary words, a fifth of them toxic, and their labels; ``flip`` turns those of held-out rows round."""
    rng = np.random.default_rng(12)
    texts = [" ".join(rng.choice([f"w{j}" for j in range(300)], 40)) + (" vile vile" if i % 5 == 0 else "") for i in range(200)]
    texts[1] = texts[2] + " end"
    texts[3] += " " + SECRET
    docs = pd.DataFrame({"doc_id": range(200), "text": texts, "lang": "en", "source": [f"s{i % 2}" for i in range(200)]})
    docs["n_chars"] = docs["text"].str.len()
    docs = pd.concat([docs, docs[docs.doc_id.isin([7, 8])]])
    toxic = [int((i % 5 == 0) != (flip and zlib.crc32(str(i).encode()) % 3 == 1)) for i in range(200)]
    docs.to_parquet(os.path.join(folder, "documents.parquet"), index=False)
    pd.DataFrame({"doc_id": range(200), "toxic": toxic}).to_parquet(os.path.join(folder, "labels.parquet"), index=False)
    return str(folder), docs


def test_pipeline_keeps_each_clean_document_once(spark, tmp_path):
    folder, docs = small_tables(tmp_path)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        kept.append(Counter(r["doc_id"] for r in docs.select("doc_id").collect()))
    clean = {i for i in range(200) if i % 5}
    assert set(kept[0]) == clean and kept[0][7] == 2
    assert kept[1] == kept[2] == Counter(clean - {2})
    masked = docs.where("doc_id = 3").first()["text"]
    assert "made-up-key" not in masked and "[secret]" in masked
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    assert set(pieces.doc_id) <= clean - {2} and pieces.groupby("sequence_id").length.sum().max() <= 2048


def test_held_out_documents_teach_nothing(spark, tmp_path):
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    (folder, docs), (flipped, _) = small_tables(tmp_path / "a"), small_tables(tmp_path / "b", flip=True)
    scores, others = ({r["doc_id"]: r for r in queries.score_document_toxicity(spark, f).collect()} for f in (folder, flipped))
    assert scores == others and all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in scores.items())
    trained = [t for i, t in zip(docs.doc_id, docs.text) if zlib.crc32(str(i).encode()) % 7 != 2]
    row = queries.score_document_likelihood(spark, folder).first()
    assert row["train_tokens"] == sum(len(WORD.findall(t)) + 1 for t in trained)


def test_text_statistics_equal_brute_force():
    rng = random.Random(13)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b ", "c ", " ", "\n", "\n", "#é ", "a b c d e f g h ", "x\t"], k=rng.randint(0, 60)))
        words, lines = WORD.findall(text), text.split("\n")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated))
        assert quality.text_statistics(text) == expected, text


def test_plain_secrets_equal_their_patterns():
    patterns = {
        "assign": (r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII, 2, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 0, 16),
        "hex": (r"[0-9a-f]+", 0, 0, 32),
    }
    rng = random.Random(14)
    parts = ["password", "Token", "api_key", "apikey", "secret", "=", ":", " ", '"', "'", "abc", "12345678", "AKIA", "ABCDEFGH12", "0123456789abcdef", "é", "\n", "-"]
    found = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = [
            (*m.span(), kind)
            for kind, (pattern, flags, group, least) in patterns.items()
            for m in re.finditer(pattern, text, flags)
            if len(m[group]) >= least
        ]
        assert sorted(secret_scan.scan_layer(text)) == sorted(expected), text
        found += len(expected)
    assert found > 1000
