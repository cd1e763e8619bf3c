"""Secret scans that also look inside encoded text.

A text is scanned, then every encoded passage in it (percent escapes, \\u and
\\x escapes, base64, and gzip or zlib data inside base64) is replaced by what
it decodes to, and the result is scanned again, until nothing is left to
decode or a layer comes back.  Passages that decode to something else than clean
text stay in place, and what they decode to is scanned on its own.  Each layer
keeps a map to the original text, so a secret found at any depth is reported
where it lies in the source.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which equal starts are listed: pattern, the group whose length counts, its least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # The leftmost 32 digits in a row start where their run starts, so shorter runs need not be visited.
    "hex": (re.compile(r"[0-9a-f][0-9a-f]{31,}"), 0, 32),
}
# One of these is part of every name that an assignment starts with.
_NAMES = ("passw", "secret", "token", "api")
_ORDER = {kind: i for i, kind in enumerate(KINDS)}
_CODED = re.compile(
    r"(?P<percent>(?:%[0-9A-Fa-f]{2})+)"
    r"|(?P<escape>(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+)"
    r"|(?P<base64>(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2})"
)
_URL_BASE64 = bytes.maketrans(b"-_", b"+/")
_MORE_WORDS = re.compile(r"[^\S\n]+\S")
_NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*([A-Za-z0-9+/_-]+={0,2}|={1,2})(?![A-Za-z0-9+/_=-])")
# Spans, as (start, end, kind).
Span = tuple[int, int, str]


def scan_layer(text: str) -> list[Span]:
    """Spans of one layer: per kind the leftmost matches that don't overlap, without the short ones."""
    found, lower = [], text.lower()
    for kind, (pattern, group, least) in KINDS.items():
        if kind == "assign" and not any(name in lower for name in _NAMES):
            continue
        found += [(*m.span(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found, key=_by_start)


def _by_start(span: Span) -> tuple[int, int, int]:
    return span[0], _ORDER[span[2]], span[1]


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0


def _members(data: bytes, most: int) -> Iterator[bytes]:
    """What compressed data unfolds to, through all its members, in chunks of up to ``most`` bytes."""
    while _is_compressed(data):
        unfold = zlib.decompressobj(wbits=47)
        try:
            while not unfold.eof and (chunk := unfold.decompress(data, most)):
                yield chunk
                data = unfold.unconsumed_tail
        except zlib.error:
            return
        data = unfold.unused_data.lstrip(b"\0")


def _inflated(data: bytes, most: int) -> Iterator[bytes]:
    """The same in pieces of ``most`` bytes or somewhat more, each with the end of the one before."""
    piece, new = b"", False
    for chunk in _members(data, most):
        piece, new = piece + chunk, True
        if len(piece) >= most:
            yield piece
            piece, new = piece[-(most // 16) :], False
    if new:
        yield piece


def _from_base64(body: bytes) -> bytes:
    """The bytes of a base64 passage; a last character that stands for less than a byte is left out."""
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + b"=" * (-len(body) % 4))


def _clean_text(body: bytes, most: int) -> str | None:
    """What a base64 passage says if all of it is text, else None."""
    if len(body) % 4 == 1:
        return None
    data = _from_base64(body)
    if _is_compressed(data):
        pieces = list(islice(_inflated(data, most), 2))
        if len(pieces) > 1:
            return None
        data = pieces[0] if pieces else data
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if text.isprintable() or all(c.isprintable() or c in "\t\n\r" for c in text) else None


def _other_contents(body: bytes, most: int) -> Iterator[str]:
    """All that may lie in a base64 run which isn't clean text as a whole.

    The passage can start behind other characters of the run, such as a path,
    so the run is read from each of its first four places.
    """
    for shift in range(4):
        data = _from_base64(body[shift:])
        yield data.decode("utf-8", "replace")
        for magic in re.finditer(rb"\x1f\x8b\x08", data):
            for piece in _inflated(data[magic.start() :], most):
                yield piece.decode("utf-8", "replace")
    for start in (0, *(m.end() for m in re.finditer(rb"/", body))):
        if body[start : start + 1] == b"e" and _is_compressed(_from_base64(body[start : start + 4])):
            for piece in _inflated(_from_base64(body[start:]), most):
                yield piece.decode("utf-8", "replace")


def _wrapped(text: str, match: re.Match) -> list[int]:
    """Ends of the lines of a base64 passage that is wrapped at a fixed width, from its first line on."""
    ends, full = [match.end()], 0
    while text[ends[-1] - 1] != "=" and (line := _NEXT_LINE.match(text, ends[-1])):
        # The first line may start behind other text, so the second one can be longer.
        full = full or max(len(line[1]), len(match[0]))
        if len(line[1]) > full:
            break
        ends.append(line.end(1))
        if len(line[1]) < full:
            break
    return ends


def _body(coded: str) -> bytes:
    return "".join(coded.split()).rstrip("=").encode().translate(_URL_BASE64)


def _passages(text: str, most: int) -> Iterator[tuple[int, int, str, bool]]:
    """Encoded passages: start, end, what they decode to, and whether that can take their place."""
    if "%" not in text and "\\" not in text and all(len(token) < 16 for token in text.split()):
        return
    done = joined = 0
    for match in _CODED.finditer(text):
        (start, end), coded = match.span(), match.group()
        if start < done:
            continue
        if match.lastgroup == "percent":
            yield start, end, bytes.fromhex(coded.replace("%", "")).decode("utf-8", "replace"), True
            continue
        if match.lastgroup == "escape":
            units = re.sub(r"\\x(..)", r"\\u00\1", coded).split("\\u")[1:]
            yield start, end, b"".join(bytes.fromhex(u) for u in units).decode("utf-16-be", "replace"), True
            continue
        ends = _wrapped(text, match) if start >= joined else [end]
        for last in dict.fromkeys((*ends[:-3:-1], end)):
            clean = _clean_text(_body(text[start:last]), most)
            if clean is not None:
                break
        # A last line that only spoils a clean passage is taken for an ordinary word below it if more words follow.
        word = clean is not None and last in ends[-2:] and _MORE_WORDS.match(text, ends[-1]) and text[ends[-1] - 1] != "="
        if start >= joined and not word and (clean is None or last < ends[-1]):
            for content in _other_contents(_body(text[start : ends[-1]]), most):
                yield start, ends[-1], content, False
            joined = ends[-1]
        if clean is not None:
            yield start, last, clean, True
            done = last


class _Layer:
    """A text and, for each piece of it, the span of the layer above that it came from."""

    def __init__(self, text: str, above: _Layer | None = None, starts: Sequence[int] = (), sources: Sequence[tuple] = ()):
        self.text, self.above, self.starts, self.sources = text, above, starts, sources

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Span in the original text that holds [start, end) of this one."""
        layer = self
        while layer.above is not None:
            i, j = bisect_right(layer.starts, start) - 1, bisect_right(layer.starts, end - 1) - 1
            first, last = layer.sources[i], layer.sources[j]
            start, end = (
                first[0] + (start - layer.starts[i] if first[2] else 0),
                last[0] + end - layer.starts[j] if last[2] else last[1],
            )
            layer = layer.above
        return start, end


def _layers_below(above: _Layer, most: int) -> Iterator[_Layer]:
    """Contents that are scanned on their own, then the text with all clean passages decoded."""
    parts, at, length, starts, sources = [], 0, 0, [], []

    def add(part: str, start: int, end: int, verbatim: bool) -> None:
        nonlocal length
        if part:
            parts.append(part)
            starts.append(length)
            sources.append((start, end, verbatim))
            length += len(part)

    for start, end, text, clean in _passages(above.text, most):
        if not clean:
            yield _Layer(text, above, [0], [(start, end, False)])
            continue
        add(above.text[at:start], at, start, True)
        if above.text[start] == "%" and 3 * len(text) == end - start:
            for i, char in enumerate(text):
                add(char, start + 3 * i, start + 3 * i + 3, False)
        else:
            add(text, start, end, False)
        at = end
    if at:
        add(above.text[at:], at, len(above.text), True)
        yield _Layer("".join(parts), above, starts, sources)


def find_secrets(text: str | None, most: int = 1 << 24) -> tuple[list[Span], list[Span]]:
    """Spans in the text as it stands, and those together with the ones found in decoded layers.

    Compressed passages that unfold to over ``most`` bytes are scanned in
    pieces of about that size, so a few crafted bytes can't exhaust a task's memory.
    """
    text = text or ""
    spans, seen, waiting = set(), set(), [iter([_Layer(text)])]
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
        elif layer.text:
            digest = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest()
            key = digest, layer.source(0, len(layer.text))
            if key not in seen:
                seen.add(key)
                spans.update((*layer.source(start, end), kind) for start, end, kind in scan_layer(layer.text))
                waiting.append(_layers_below(layer, most))
    return scan_layer(text), sorted(spans, key=_by_start)


def render_spans(spans: list[Span]) -> str:
    """Spans as text: kind:start:end, comma-joined."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document, in code points, ends exclusive.

    Returns doc_id, the counts n_assign, n_access and n_hex of the text as it
    stands, base_sha256 (of those spans) and spans (all, decoded layers too).
    NULL and empty texts hold none; each row is scanned on its own, so repeated
    rows give equal results; other columns are ignored.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                base, spans = find_secrets(text)
                kinds = [kind for *_, kind in base]
                digest = hashlib.sha256(render_spans(base).encode()).hexdigest()
                rows.append((doc_id, *(kinds.count(kind) for kind in KINDS), digest, render_spans(spans)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def redact(text: str | None, mask: str = "[secret]") -> str | None:
    """The text with every secret replaced; overlapping ones become one mask."""
    if not text:
        return text
    parts, at = [], 0
    for start, end, _ in find_secrets(text)[1]:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in text masked; all rows, other columns and clean texts stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(redact, na_action="ignore")

    return docs.withColumn("text", masked("text"))
