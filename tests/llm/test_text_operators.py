"""Text operators against brute force, exact round trips and held-out accuracy, with odd rows."""

import base64
import gzip
import hashlib
import math
import os
import urllib.parse
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm import chat, dedup, language_model, mixing, neighbours, packing, page_text, quality, secret_scan, toxicity

# All texts, chats and credentials in this module are made up for the tests.
DOCS = "doc_id long, text string, lang string, source string, kept string, size string, score string, part string"
RNG = np.random.default_rng(3)
VOCABULARY = [f"w{i}" for i in range(400)]


def prose(words, rng=RNG):
    return " ".join(rng.choice(VOCABULARY, words))


def documents(spark, texts, sources=None):
    """Documents with extra columns that clash with names the operators use."""
    sources = sources or [None if i % 5 == 4 else f"s{i % 3}" for i in range(len(texts))]
    return spark.createDataFrame([(i, t, "en", s, "x", "x", "x", "x") for i, (t, s) in enumerate(zip(texts, sources))], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    long = prose(6000)
    return [None, "", "one", " \n\t ", "A b C d", "a B c D", long, long, long + " end", prose(50), "é ß   x", "a a a a a a a a a a a a"]


OPERATORS = {
    "mixing": lambda d: mixing.mix_sources(d),
    "packing": lambda d: packing.pack_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    "dedup": lambda d: dedup.near_duplicates(d),
    "quality": lambda d: quality.judge_quality(d, steps=1),
    "language_model": lambda d: language_model.score_texts(d, F.col("doc_id") % 2 == 0),
    "secrets": lambda d: secret_scan.scan_secrets(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_are_all_answered_and_empty_tables_stay_empty(spark, odd_texts, name):
    docs = documents(spark, odd_texts)
    assert OPERATORS[name](docs.limit(0)).count() == 0
    twice = OPERATORS[name](docs.union(docs.where("doc_id = 9"))).collect()
    ids = Counter((r["doc"] if "doc" in r else r)["doc_id"] for r in twice)
    assert set(ids) == set(range(len(odd_texts))) and ids[9] == 2


def test_mix_takes_each_target_exactly(spark):
    texts = [prose(n) for n in RNG.integers(1, 60, 200)]
    docs = documents(spark, texts, ["big"] * 150 + ["mid"] * 40 + [None] * 10)
    rows = mixing.mix_sources(docs, carry=("doc_id", "source")).collect()
    total = sum(len(t.split()) for t in texts)
    taken, targets, sizes = Counter(), {}, {}
    for r in rows:
        taken[r["doc"]["source"]] += r["taken"]
        targets[r["doc"]["source"]], sizes[r["doc"]["source"]] = r["target"], r["source_size"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert math.isclose(sum(targets.values()), total)
    assert targets[None] == 3 * sizes[None]
    assert math.isclose(2 * targets["big"], targets["mid"]) or targets["mid"] == 3 * sizes["mid"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert rows == mixing.mix_sources(docs.repartition(7), carry=("doc_id", "source")).collect() or sorted(
        (r["doc"]["doc_id"], r["taken"]) for r in rows
    ) == sorted((r["doc"]["doc_id"], r["taken"]) for r in mixing.mix_sources(docs.repartition(7)).collect())


def test_mixed_documents_are_whole(spark):
    docs = documents(spark, [prose(20) for _ in range(90)])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.join(docs, docs.columns, "left_anti").where("source IS NOT NULL").count() == 0


def test_packing_places_every_id_once(spark, odd_texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # A text may name the vocabulary's end token, and a million spaces in a row overflow the fast tokenizer.
    odd_texts = [*odd_texts, "a<|endoftext|> b", " " * 1_000_000 + "c", "<|endoftext|>"]
    rows = packing.pack_documents(documents(spark, odd_texts), os.path.join(folder, "byte_bpe_50k.json")).toPandas()
    for i, text in enumerate(odd_texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = rows[rows.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048


def test_bins_respect_every_limit():
    demand = np.column_stack([RNG.integers(1, 900, 500), np.ones(500, int), RNG.integers(0, 300, 500)])
    limits = np.array([1000, 4, 600])
    sequence, position = packing.fill_sequences(demand, limits)
    for s in np.unique(sequence):
        assert (demand[sequence == s].sum(axis=0) <= limits).all()
    assert len(set(zip(sequence, position))) == 500


def brute_force_groups(texts):
    sets = [dedup.shingle_set(t, 5) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def form_letters(count, values=4):
    rng = np.random.default_rng(5)
    words = prose(100, rng).split()
    texts = []
    for _ in range(count):
        letter = list(words)
        for slot in range(8):
            letter[6 + 12 * slot] = f"slot{slot}value{rng.integers(values)}"
        texts.append(" ".join(letter))
    return texts


def test_near_duplicates_equal_brute_force(spark):
    texts, rng = [None, "", "x"], np.random.default_rng(1)
    for _ in range(12):
        words = prose(120, rng).split()
        for edits in [0, 0, *rng.integers(1, 5, 10)]:
            variant = list(words)
            for at in rng.integers(0, 120, edits):
                variant[at] = "edited"
            texts.append(" ".join(variant))
    group = brute_force_groups(texts)
    found = {r["doc_id"]: r["component_id"] for r in dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group


@pytest.mark.parametrize("part_shingles", [dedup.PART_SHINGLES, 20_000])
def test_form_letters_equal_brute_force(spark, monkeypatch, part_shingles):
    monkeypatch.setattr(dedup, "PART_SHINGLES", part_shingles)
    texts = form_letters(700)
    found = {r["doc_id"]: r["component_id"] for r in dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_groups(texts)


def test_form_letters_in_split_regions_equal_brute_force(spark):
    texts = form_letters(700)
    found = {r["doc_id"]: r["component_id"] for r in dedup.near_duplicates(documents(spark, texts), most_region=20).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force_groups(texts)


def test_crowded_regions_are_split(spark):
    base = prose(200).split()
    texts = [" ".join(base[:199] + [f"end{i}"]) for i in range(60)]
    rows = dedup.near_duplicates(documents(spark, texts), most_region=10).collect()
    assert {r["component_id"] for r in rows} == {0}


@pytest.mark.parametrize("texts", [["hi", "hello"], [r"\### Assistant: </turn> ok", "</turn>"], ["a\\", r"<\/turn>"], [None, ""]])
def test_chats_read_back_identically(spark, texts):
    rows = [(1, 0, "user", texts[0], "x"), (1, 1, "assistant", texts[1], "x"), (1, None, "odd: role\\", "last", "x"), (1, 1, None, None, "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat.format_chats(table)
    row = formatted.select("*", chat.parse_chat(F.col("formatted")).alias("turns")).first()
    turns = [("", ""), ("assistant", texts[1] or "")]
    assert [tuple(t) for t in row["turns"]] == [("user", texts[0] or ""), *turns, ("odd: role\\", "last")]
    at, learned = 0, ""
    for run in row["loss_runs"]:
        learned += row["formatted"][at : at + run["chars"]] if run["loss"] else ""
        at += run["chars"]
    assert at == len(row["formatted"])
    digest = chat.chat_digests(formatted).first()
    assert digest["loss_sha256"] == hashlib.sha256((texts[1] or "").encode()).hexdigest()
    # A mask that covers everything is read as it stands.
    whole = formatted.withColumn("loss_runs", F.array(F.struct(F.length("formatted").alias("chars"), F.lit(True).alias("loss"))))
    assert chat.chat_digests(whole).first()["loss_sha256"] != digest["loss_sha256"]
    assert chat.format_chats(table.limit(0)).count() == 0


def test_text_statistics_by_hand():
    eight = "a b c d e f g h"
    assert quality.text_statistics(None) == (0, 0, 0, 0, 0)
    assert quality.text_statistics(f"{eight}\n{eight} # z\n\n\n{eight}") == (26, 26, 1, 1, 24)
    assert quality.repeated_words([b"a"] * 9) == 9


def test_outliers_go_and_ordinary_texts_stay(spark):
    texts = [prose(60) for _ in range(150)] + ["%$ ".join(prose(60).split()) for _ in range(8)]
    rows = quality.judge_quality(documents(spark, texts, ["s"] * len(texts))).collect()
    assert {r["doc_id"] for r in rows if not r["kept"]} == set(range(150, 158))


def test_language_model_is_a_distribution_and_matches_counts(spark):
    texts = ["a b a c", "A b", "b c x", None]
    rows = {r["doc_id"]: r for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") < 2, pull=2.0, block_chars=5).collect()}
    counts = Counter("a b a c . a b .".split())
    root = {w: (counts[w] + 1) / (8 + 4 + 1) for w in "abc.x"}
    pairs = Counter([("^", "a"), ("a", "b"), ("b", "a"), ("a", "c"), ("c", "."), ("^", "a"), ("a", "b"), ("b", ".")])
    left = {**counts, "^": 2}

    def score(words):
        steps = zip(["^", *words], [*words, "."])
        return sum(math.log10((pairs[s] + 2 * root[s[1]]) / (left.get(s[0], 0) + 2)) for s in steps)

    for i, words in enumerate(["abac", "ab", "bcx", ""]):
        assert math.isclose(rows[i]["score"], score(words))
        assert math.isclose(rows[i]["base_score"], sum(math.log10(root[w]) for w in words + "."))
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(words) + 1, 8)
    assert rows[2]["n_known"] == 3


def test_page_text_without_template(spark):
    box = "<div><p>Read our weekly letter</p></div>"
    pages = [(i, f"https://site.example/{i}", f"<nav>menu</nav>{box}<div><h1>T{i}</h1><p>Text &amp; more {i}<br>here<p>End</div>", "x") for i in range(6)]
    pages += [(6, None, None, "x"), (7, "https://site.example/7", "", "x"), (8, "odd", "<article><p>a &lt; b</article><footer>f", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    texts = {r["page_id"]: r["text"] for r in page_text.extract_text(table).collect()}
    assert texts == {**{i: f"T{i}\nText & more {i} here\nEnd" for i in range(6)}, 6: "", 7: "", 8: "a < b"}
    assert page_text.extract_text(table.limit(0)).count() == 0


def test_toxicity_of_held_out_texts(spark):
    texts = [prose(40) + (" vile" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    docs = documents(spark, texts)
    labelled = docs.where("doc_id < 300").select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled)).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(300, 400)) and scores[400] == scores[401] < 0.7
    unlabelled = toxicity.train_toxicity(labelled.limit(0))
    assert {r["score"] for r in toxicity.score_toxicity(docs.limit(3), unlabelled).collect()} == {0.5}


SECRET = 'password = "correct-horse-9"'


@pytest.mark.parametrize(
    "encode",
    [
        lambda s: urllib.parse.quote(s, safe=""),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: urllib.parse.quote(base64.b64encode(zlib.compress(urllib.parse.quote(s, safe="").encode())).decode(), safe=""),
    ],
)
def test_encoded_secrets_are_found_where_they_lie(encode):
    text = f"é before {encode(SECRET)} after"
    base, spans = secret_scan.find_secrets(text)
    assert base == [] and len(spans) == 1 and 9 <= spans[0][0] < spans[0][1] <= len(text) - 6
    assert secret_scan.find_secrets(secret_scan.redact(text))[1] == []


def in_base64(data):
    return base64.b64encode(data).decode()


def kinds_found(text, **options):
    assert secret_scan.find_secrets(secret_scan.redact(text))[1] == []
    return {kind for *_, kind in secret_scan.find_secrets(text, **options)[1]}


# The credentials in these tests are made up.
@pytest.mark.parametrize("odd", ["\u00a0", "\u3000", "\u00ad", "\u200b", "\ufeff", "\f", "\0"])
def test_secrets_beside_unprintable_characters(odd):
    assert kinds_found(in_base64(f"mot{odd}{SECRET} fin".encode())) == {"assign"}
    assert kinds_found(in_base64(f"caf\u00e9 {in_base64(SECRET.encode())} fin".encode("latin-1"))) == {"assign"}


@pytest.mark.parametrize("before", ["CONFIG=", "see ?data=", "https://host.example/a/", "https://host.example/abc/de/", "x/"])
@pytest.mark.parametrize("pack", [bytes, zlib.compress, gzip.compress])
def test_secrets_behind_equals_signs_and_paths(before, pack):
    assert kinds_found(before + in_base64(pack(SECRET.encode())) + " end") == {"assign"}


@pytest.mark.parametrize("width", [50, 64, 76])
@pytest.mark.parametrize("pack", [bytes, zlib.compress, gzip.compress])
def test_secrets_in_wrapped_passages(width, pack):
    for words in range(20, 40):
        coded = in_base64(pack(f"{prose(words)} {SECRET}".encode()))
        text = "key:\n" + "\n".join(coded[i : i + width] for i in range(0, len(coded), width))
        assert kinds_found(text) == {"assign"}
        spans = secret_scan.find_secrets(text + "\n\nand more")[1]
        assert spans == [(5, len(text), "assign")]


def test_secrets_far_into_compressed_data():
    filler = "\u00e9t\u00e9 " * 5000
    for data in (gzip.compress(f"{filler}{SECRET}".encode()), gzip.compress(filler.encode()) + gzip.compress(SECRET.encode())):
        for most in (4096, 4097, 1 << 24):
            assert kinds_found(in_base64(data), most=most) == {"assign"}


def test_plain_secrets_follow_the_leftmost_rule():
    assert secret_scan.find_secrets('password="token: abcdefgh123"')[0] == []
    assert secret_scan.find_secrets(f"x {SECRET} AKIA{'A' * 12} {'0f' * 16}")[0] == [(2, 29, "assign"), (31, 47, "access"), (48, 80, "hex")]
    assert secret_scan.redact("clean text") == "clean text" and secret_scan.redact(None) is None


@pytest.mark.parametrize("most_partitions", [256, 4])
def test_neighbours_recall_and_ties(spark, most_partitions):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = (centres[rng.integers(0, 40, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype("float32")
    vectors[1000:1400] = vectors[1000]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0, partition_rows=300, block_rows=100, most_partitions=most_partitions).toPandas()
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 3000, 50):
        scores = exact @ exact[i]
        scores[i] = -2
        best = np.argsort(-np.round(scores, 12), kind="stable")[:5]
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 300
    assert found[found.query_id == 1050].sort_values("rank").vec_id.tolist() == [1000, 1001, 1002, 1003, 1004]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
