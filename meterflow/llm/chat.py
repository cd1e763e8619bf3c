"""Chat formatting that can be read back exactly.

A conversation becomes one text of turns ``### role: text</turn>``.  A small
grammar reads it back: turns end at ``</turn>``, a role ends at the first bare
``: ``, and a backslash makes the next character ordinary.  Each conversation
is rendered as it is, parsed again and compared with its turns; if anything
differs, its control strings are escaped, which always reads back identically.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, END = "### ", ": ", "</turn>"
# A role as written in a header: any characters but a bare colon.
_HEADER = r"(?s)^### ([^\\:]*+(?:\\.[^\\:]*+)*+): "


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape_text(text: Column) -> Column:
    """Text in which no end mark is left and every backslash is doubled."""
    return _replace(_replace(text, "\\", "\\\\"), END, "<\\/turn>")


def escape_role(role: Column) -> Column:
    """Role in which colons are escaped as well."""
    return _replace(escape_text(role), ":", "\\:")


def unescape(text: Column) -> Column:
    """The text before escaping: a backslash goes, the character after it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _render(turns: Column, escaped: bool) -> Column:
    role, text = (escape_role, escape_text) if escaped else (lambda c: c, lambda c: c)
    return F.transform(
        turns,
        lambda t: F.struct(
            F.concat(F.lit(OPEN), role(t["role"]), F.lit(MIDDLE)).alias("header"), text(t["text"]).alias("body")
        ),
    )


def _joined(parts: Column) -> Column:
    return F.array_join(F.transform(parts, lambda p: F.concat(p["header"], p["body"], F.lit(END))), "")


def parse_chat(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation."""
    pieces = F.split(formatted, END)
    return F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.regexp_extract(p, _HEADER, 1)).alias("role"),
            unescape(p.substr(F.length(F.regexp_extract(p, _HEADER, 0)) + 1, F.length(p))).alias("text"),
        ),
    )


def format_chats(conversations: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted text and its loss mask.

    ``loss_runs`` covers the formatted text from its start with runs
    (chars, loss); loss is TRUE exactly on the texts of ``learn_role``.

    Rows are ordered by turn, NULL last, rows of equal turn by role and text, and repeated
    rows stay separate turns.  A NULL role or text counts as empty.  An empty
    table gives no rows, and columns besides the four used are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unplaced"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    grouped = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("rows"))
    turns = F.transform("rows", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    same = parse_chat(F.col("plain")) == F.col("turns")
    runs = F.flatten(
        F.transform(
            F.arrays_zip("turns", "parts"),
            lambda t: F.array(
                F.struct(F.length(t["parts"]["header"]).alias("chars"), F.lit(False).alias("loss")),
                F.struct(F.length(t["parts"]["body"]).alias("chars"), (t["turns"]["role"] == learn_role).alias("loss")),
                F.struct(F.lit(len(END)).alias("chars"), F.lit(False).alias("loss")),
            ),
        )
    )
    return (
        grouped.select("conv_id", turns.alias("turns"))
        .withColumn("plain", _joined(_render(F.col("turns"), escaped=False)))
        .withColumn("parts", F.when(same, _render(F.col("turns"), escaped=False)).otherwise(_render(F.col("turns"), escaped=True)))
        .select("conv_id", _joined(F.col("parts")).alias("formatted"), runs.alias("loss_runs"))
    )


def learned_texts(formatted: Column, loss_runs: Column) -> Column:
    """The pieces of a formatted conversation that its loss mask covers, unescaped."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))
    cut = F.aggregate(
        loss_runs,
        start,
        lambda done, run: F.struct(
            (done["at"] + run["chars"]).alias("at"),
            F.when(run["loss"], F.array_append(done["texts"], formatted.substr(done["at"], run["chars"]))).otherwise(done["texts"]).alias("texts"),
        ),
    )
    return F.transform(cut["texts"], unescape)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Digests of formatted conversations as the grammar reads them back and as their masks cut them, to compare with their source."""
    read = formatted.withColumn("turns", parse_chat(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(learned_texts(F.col("formatted"), F.col("loss_runs")), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
