"""Personal data in texts against the plain patterns, and what checksums and context decide."""

import random
import re

from meterflow.llm.personal_data import PLAIN_KINDS, find_personal_data, personal_data, personal_data_digests

# All addresses and numbers in this module are made up for the tests or published examples.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Leftmost matches of the plain patterns, without those that fail their check."""
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and sum(doubled) % 10 == 0):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            yield kind, *match.span()


def test_plain_kinds_equal_their_patterns_on_random_texts():
    parts = ["a", "Z.", "@", "@", ".", "1", "255", "3", "0", "+", "-", " ", "(", "%", "_b", "12345678", "4111", "é", "\n"]
    rng, found = random.Random(1), 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 30)))
        spans = [span[:3] for span in personal_data(text) if span[0] in PLAIN_KINDS]
        assert spans == list(plain_spans(text)), text
        found += len(spans)
    assert found > 1000


def kinds(text):
    return [(kind, text[start:end]) for kind, start, end, _ in personal_data(text)]


def test_checksums_confirm_account_numbers_of_the_right_length():
    assert kinds("to DE89 3704 0044 0532 0130 00 TODAY") == [("iban", "DE89 3704 0044 0532 0130 00")]
    assert kinds("GB29NWBK60161331926819, DE89370400440532013000") == [("iban", "GB29NWBK60161331926819"), ("iban", "DE89370400440532013000")]
    assert not kinds("DE88370400440532013000") and not kinds("DE8937040044053201300")


def test_words_nearby_decide_about_open_numbers():
    assert kinds("social security 123-45-6789") == [("ssn", "123-45-6789")]
    assert not kinds("part 123-45-6789") and not kinds("social security 666-45-6789")
    assert kinds("Teléfono: 912 345 678") == [("local_phone", "912 345 678")] and not kinds("Total: 912 345 678")
    assert not kinds("invoice 123-45-6789, not a social security number")
    # Part of a number that is reported anyway.
    assert kinds("call +1 (523) 555-1055") == [("phone", "+1 (523) 555-1055")]


def test_long_runs_take_linear_time_and_odd_rows_are_answered(spark):
    texts = [None, "", "a" * 1_000_000, "1" * 1_000_000, "a." * 300_000 + "@b.c", "é me@here.org"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    rows = {r["doc_id"]: r for r in personal_data_digests(find_personal_data(docs.union(docs.where("doc_id = 5")))).collect()}
    assert [rows[i]["n_email"] for i in range(6)] == [0, 0, 0, 0, 1, 1]
    assert rows[5]["spans"] == "email:2:13" and rows[0]["spans"] == ""
    assert find_personal_data(docs.limit(0)).count() == 0
