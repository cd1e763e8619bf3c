"""Personal data in texts.

Regular expressions propose spans; checksums and number ranges confirm them;
words nearby raise or lower the score of what they leave open.  Addresses,
cards and international phone numbers are reported on their form alone, other
kinds from a score of 0.5 on.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]
REPORTED = 0.5
# What words nearby add to a score, and how many characters before and after a span are near.
SUPPORT, DOUBT, NEAR = 0.4, -0.4, 60
# Words (in English, German, French and Spanish) before numbers that name things and not people.
OTHER_NUMBERS = set("order invoice serial isbn version bestellung rechnung seriennummer commande facture pedido factura".split())
# Length of an IBAN by country.
IBAN_LENGTH = {
    "AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
    "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IS": 26, "IT": 27, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MT": 31, "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24,
}
# Check letter of a Spanish identity number, by the number's remainder modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_IBAN_HEAD = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?=[ -]?[A-Z0-9])")
_IBANS = {c: re.compile(rf"..(?:[ -]?[A-Z0-9]){{{n - 2}}}(?![A-Za-z0-9])") for c, n in IBAN_LENGTH.items()}
# Part of everything but addresses and numbers with a plus sign.
_SEVEN_DIGITS = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6}")
_WORDS = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an IBAN without separators has valid check digits (letters count as 10 to 35)."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts)


def _is_social_security(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def _is_tax_id(text: str) -> bool:
    """German tax id: an eleventh digit by ISO 7064, MOD 11,10."""
    rest = 10
    for digit in map(int, text[:10]):
        rest = ((rest + digit) % 10 or 10) * 2 % 11
    return (11 - rest) % 10 == int(text[10])


def _is_insurance_number(text: str) -> bool:
    """French social security number: its last two digits complete the others to a multiple of 97."""
    digits = _digits(text)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def emails(text: str) -> Iterator[Span]:
    """Mail addresses, found from their @ so that long runs of other characters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, low, local = _DOMAIN.match(text, at + 1), at, 0
        while domain and local == at - low and low > done:
            low = max(done, at - 64 - 4 * local)
            local = _LOCAL.match(text[low:at][::-1]).end()
        if local:
            done = domain.end()
            yield at - local, done
        at = text.find("@", at + 1)


def ibans(text: str) -> Iterator[Span]:
    """Bank account numbers of the right length for their country."""
    for head in _IBAN_HEAD.finditer(text):
        found = _IBANS.get(head[0][:2]) and _IBANS[head[0][:2]].match(text, head.start())
        if found and mod_97(re.sub("[ -]", "", found[0])):
            yield found.span()


def _spans(pattern: str, confirmed: Callable[[str], bool] = lambda text: True) -> Callable[[str], Iterator[Span]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if confirmed(m[0]))


class Kind(NamedTuple):
    """How a kind of data is found and confirmed, its score without context, and the words that support it."""

    find: Callable[[str], Iterator[Span]]
    score: float
    words: str


# Possessive patterns that start where a run of digits starts find the leftmost matches in linear time.  They look
# behind only after their first character, since a search is much faster when a pattern begins with one.
PLAIN_KINDS = {
    "email": Kind(emails, 0.9, "mail email contact contacto kontakt courriel correo"),
    "ip": Kind(_spans(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip), 0.6, "ip address server host adresse dirección"),
    "card": Kind(_spans(r"[0-9](?:[ -]?[0-9]){12,}+", _is_card), 0.7, "card visa mastercard amex karte carte tarjeta"),
    "phone": Kind(
        _spans(r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(_digits(text)) <= 15),
        0.7,
        "phone tel call mobile fax telefon handy téléphone portable teléfono móvil",
    ),
}
OTHER_KINDS = {
    "iban": Kind(ibans, 0.9, "iban account konto compte cuenta"),
    "insurance": Kind(
        _spans(r"[12](?<![0-9]{2})(?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}(?![0-9])", _is_insurance_number),
        0.6,
        "sécurité sociale nir insee assuré",
    ),
    "ssn": Kind(_spans(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])", _is_social_security), 0.3, "ssn social security"),
    "tax": Kind(_spans(r"[1-9](?<![0-9]{2})[0-9]{10}(?![0-9])", _is_tax_id), 0.2, "steuer id idnr steuernummer identifikationsnummer tax"),
    "dni": Kind(
        _spans(r"[0-9](?<![A-Za-z0-9][0-9])[0-9]{7}-?[A-Z](?![A-Za-z0-9])", lambda text: DNI_LETTERS[int(text[:8]) % 23] == text[-1]),
        0.3,
        "dni nif identidad documento",
    ),
    "local_phone": Kind(
        _spans(r"[(0-9](?<![0-9+(-][(0-9])(?:(?<=\()[0-9]{2,5}\)|(?<=[0-9])[0-9]{1,4})[ /.-]{1,2}[0-9]{3}(?:[ .-]?[0-9]{2,4}){1,2}(?![0-9-])"), 0.2,
        PLAIN_KINDS["phone"].words,
    ),
}
KINDS = PLAIN_KINDS | OTHER_KINDS
_SUPPORT = {name: set(kind.words.split()) for name, kind in KINDS.items()}


def context_score(text: str, start: int, end: int, name: str) -> float:
    """Score of a span of kind ``name``, by the words next to it."""
    near = set(_WORDS.findall(f"{text[max(0, start - NEAR) : start]} {text[end : end + NEAR]}".lower()))
    score = KINDS[name].score + SUPPORT * (not near.isdisjoint(_SUPPORT[name])) + DOUBT * (not near.isdisjoint(OTHER_NUMBERS))
    return round(min(1.0, max(0.0, score)), 2)


def personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of the personal data in a text, by kind and start."""
    text = text or ""
    numbers, found = _SEVEN_DIGITS.search(text) is not None, []
    for name, kind in PLAIN_KINDS.items():
        if numbers or name != "card":
            found += [(name, *span, context_score(text, *span, name)) for span in kind.find(text)]
    plain = sorted(span[1:3] for span in found)
    starts, reach = [start for start, _ in plain], [0, *accumulate((end for _, end in plain), max)]
    for name, kind in OTHER_KINDS.items() if numbers else ():
        for start, end in kind.find(text):
            score = context_score(text, start, end, name)
            if score >= REPORTED and reach[bisect_right(starts, start)] < end:  # not part of a plain one
                found.append((name, start, end, score))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document: doc_id and found (kind, start, end, score).

    Places count code points, ends are exclusive.  NULL and empty texts hold
    none; each row is scanned on its own, so repeated rows give equal results;
    other columns are ignored; an empty table gives no rows.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "score")
        for b in batches:
            found = [[dict(zip(names, span)) for span in personal_data(text)] for text in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "found": found})

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, found array<struct<kind: string, start: long, end: long, score: double>>"
    )


def personal_data_digests(found: DataFrame) -> DataFrame:
    """Counts and a digest of the plain kinds, and all spans as kind:start:end, for every document."""

    def rendered(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select(
        "doc_id",
        *[F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}") for name in PLAIN_KINDS],
        F.sha2(rendered(plain).cast("binary"), 256).alias("base_sha256"),
        rendered(F.col("found")).alias("spans"),
    )
