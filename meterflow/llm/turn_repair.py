"""Repair of conversations whose turns are lost, repeated, cut or mislabelled.

A grammar says which roles may follow each other.  A generalised LR parser
reads the turns and may also drop a turn, give it another role or put an empty
one in, each at a cost.  It follows all ways of reading at once: their stacks
share what lies below the tops, and of equal stacks only the one with the
least cost, and then the least list of edits, goes on.  Edits on which all ways
agree are settled and written out, so that only the open end of a long
conversation is held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Nothing, or a system turn at most and then exchanges of user and assistant.  One letter stands for a role.
CHAT_GRAMMAR = (
    ("", ("Chat",)),
    ("Chat", ()),
    ("Chat", ("Turns",)),
    ("Turns", ("Turns", "Exchange")),
    ("Turns", ("Start", "Exchange")),
    ("Start", ()),
    ("Start", ("s",)),
    ("Exchange", ("u", "a")),
)
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# Any way of reading can go on as any other does once it puts one role in and drops one turn.
SLACK = INSERT + DELETE
_SPACE = " \t\n\x0b\x0c\r"
_EDITS = "conv_id long, edit string, cost long, fault string, turn long, old_role string, role string, text string"


class RoleParser:
    """LR automaton of a grammar.  A stack is a pair of its top state and the stack below."""

    def __init__(self, grammar: tuple):
        self.grammar = grammar
        self.start = (self._closed({(0, 0)}), None)
        self.moves = lru_cache(maxsize=None)(self._moves)
        self.endings = lru_cache(maxsize=None)(self._endings)

    def _closed(self, items: set) -> frozenset:
        while True:
            wanted = {self.grammar[r][1][dot] for r, dot in items if dot < len(self.grammar[r][1])}
            more = items | {(r, 0) for r, (head, _) in enumerate(self.grammar) if head in wanted}
            if more == items:
                return frozenset(items)
            items = more

    def _shift(self, stack: tuple, symbol: str) -> list[tuple]:
        moved = {(r, dot + 1) for r, dot in stack[0] if self.grammar[r][1][dot : dot + 1] == (symbol,)}
        return [(self._closed(moved), stack)] if moved else []

    def _reduce(self, stack: tuple, rule: int) -> list[tuple]:
        head, body = self.grammar[rule]
        for _ in body:
            stack = stack[1]
        return self._shift(stack, head)

    def _readings(self, stack: tuple) -> list[tuple]:
        """The stack and all that rules read to their end make of it."""
        found = [stack]
        for at in found:
            for rule, dot in at[0]:
                if rule and dot == len(self.grammar[rule][1]):
                    found += [s for s in self._reduce(at, rule) if s not in found]
        return found

    def after(self, stack: tuple, role: str) -> list[tuple]:
        """Stacks once a role was read; a rule that can only end there is reduced at once, so equal ones meet."""
        found = []
        for reading in self._readings(stack):
            for top in self._shift(reading, role):
                while len(top[0]) == 1 and all(dot == len(self.grammar[rule][1]) for rule, dot in top[0]):
                    (top,) = self._reduce(top, min(top[0])[0])
                found.append(top)
        return found

    def _inserted(self, stack: tuple) -> dict[tuple, str]:
        """Each stack that inserted roles lead to, with the fewest that do."""
        found, todo = {stack: ""}, [stack]
        for at in todo:
            for role in ROLES:
                for top in self.after(at, role):
                    if top not in found:
                        found[top] = found[at] + role
                        todo.append(top)
        return found

    def _moves(self, stack: tuple, role: str, fault: str | None) -> list[tuple]:
        """Best way over one turn to each next stack: (cost, edits, inserted roles, new role, stack)."""
        best: dict[tuple, tuple] = {}
        for middle, inserted in self._inserted(stack).items():
            ways = [(DELETE, "D", None, middle)]
            if fault not in ("blank", "duplicate"):
                cut = TRUNCATED if fault else 0
                ways += [(cut, "K", role, top) for top in self.after(middle, role)]
                ways += [(cut + REROLE, "R", new, top) for new in ROLES for top in self.after(middle, new)]
            for cost, edit, new, top in ways:
                way = (cost + INSERT * len(inserted), "I" * len(inserted) + edit, inserted, new, top)
                if top not in best or way[:2] < best[top][:2]:
                    best[top] = way
        return list(best.values())

    def _endings(self, stack: tuple) -> list[tuple]:
        """Ways to a whole conversation: (cost, edits, inserted roles)."""
        return [
            (INSERT * len(inserted), "I" * len(inserted), inserted)
            for top, inserted in self._inserted(stack).items()
            if any((0, 1) in reading[0] for reading in self._readings(top))
        ]


def turn_fault(text: str, copy: int) -> str | None:
    """First fault of a turn: blank, duplicate (a later copy of role and text) or truncated."""
    end = text.rstrip(_SPACE)[-1:]
    return "blank" if not end else "duplicate" if copy > 1 else None if end in ".!?" else "truncated"


def _written(step: list) -> Iterator[tuple]:
    """Edits of one step: (edit, cost, fault, turn, old_role, role, text)."""
    _, inserted, new, turn, fault = step
    yield from (("I", INSERT, None, None, None, ROLES[role], "") for role in inserted)
    if turn is not None:
        number, role, text = turn
        cut = TRUNCATED if fault == "truncated" else 0
        if new is None:
            yield "D", DELETE, fault, number, role, None, None
        elif new == role[:1]:
            yield "K", cut, fault, number, role, role, text
        else:
            yield "R", REROLE + cut, fault, number, role, ROLES[new], text


def cheapest_edits(turns: Iterable[tuple], parser: RoleParser, look: int = 512) -> Iterator[tuple]:
    """Edits that make ``turns`` (turn, role, text, copy) a text of the grammar, at the least cost.

    Of equally cheap lists of edits the one whose letters (D, I, K, R) come first in order is taken.
    """
    # Ways: stack -> (cost, place of its edits in alphabetical order, last step).  A step names the one before it.
    root: list = [None]
    ways, steps = {parser.start: (0, 0, root)}, 0
    for number, role, text, copy in turns:
        fault, best = turn_fault(text, copy), {}
        for stack, (cost, place, last) in ways.items():
            for more, edits, inserted, new, top in parser.moves(stack, role[:1], fault):
                key = (cost + more, place, edits)
                if top not in best or key < best[top][0]:
                    best[top] = (key, [last, inserted, new, (number, role, text), fault])
        most = min(key[0] for key, _ in best.values()) + SLACK
        best = {top: way for top, way in best.items() if way[0][0] <= most}
        places = {edits: i for i, edits in enumerate(sorted({key[1:] for key, _ in best.values()}))}
        ways = {top: (key[0], places[key[1:]], step) for top, (key, step) in best.items()}
        steps += 1
        if steps >= look:
            agreed, open_steps = {id(step): step for _, _, step in ways.values()}, 0
            while len(agreed) > 1:
                agreed, open_steps = {id(step[0]): step[0] for step in agreed.values()}, open_steps + 1
            (last,) = agreed.values()
            yield from _settled(last, root)
            last[:], root, steps, look = [None], last, open_steps, max(look, 2 * open_steps)
    _, _, inserted, last = min(
        ((cost + more, (place, edits), inserted, last) for stack, (cost, place, last) in ways.items() for more, edits, inserted in parser.endings(stack)),
        key=lambda way: way[:2],
    )
    yield from _settled([last, inserted, None, None, None], root)


def _settled(last: list, root: list) -> Iterator[tuple]:
    steps = []
    while last is not root:
        steps.append(last)
        last = last[0]
    for step in reversed(steps):
        yield from _written(step)


def _rows(batches: Iterator[pd.DataFrame], names: list[str]) -> Iterator[tuple]:
    return (row for b in batches for row in zip(*[b[n].astype(object).where(b[n].notna(), None) for n in names]))


def _in_frames(rows: Iterator[tuple], schema: str, size: int = 4096) -> Iterator[pd.DataFrame]:
    columns, part = [column.split()[0] for column in schema.split(", ")], []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pd.DataFrame(part, columns=columns)
            part = []
    yield pd.DataFrame(part, columns=columns)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """The edits that repair every conversation, in order within a partition that holds all of it.

    Columns: conv_id; edit (K keep, R rerole, D delete, I insert); cost; fault
    of the turn (blank, duplicate, truncated or NULL); turn and old_role as
    given; role and text after the repair, NULL where deleted.

    Turns are read by turn (NULL first), then role and text.  A NULL role or
    text counts as empty.  A row without turn, role and text stands for a
    conversation that has no turns, as left joins give it; such a conversation
    has one row without an edit.  Repeated rows are duplicates; other columns
    are ignored; an empty table gives no rows.
    """
    missing = F.col("turn").isNull() & F.col("role").isNull() & F.col("text").isNull()
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), missing.alias("missing")
    )
    copies = Window.partitionBy("conv_id", "role", "text", "missing").orderBy("turn")
    ordered = (
        turns.withColumn("copy", F.row_number().over(copies))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.desc("missing"), "turn", "role", "text", "copy")
    )

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parser = RoleParser(CHAT_GRAMMAR)
        rows = _rows(batches, ["conv_id", "turn", "role", "text", "copy", "missing"])

        def edits() -> Iterator[tuple]:
            for conv_id, own in groupby(rows, key=lambda row: row[0]):
                found = False
                for edit in cheapest_edits((row[1:5] for row in own if not row[5]), parser):
                    found = True
                    yield conv_id, *edit
                if not found:
                    yield (conv_id, *[None] * 7)

        for frame in _in_frames(edits(), _EDITS):
            yield frame.astype({"cost": "Int64", "turn": "Int64"})

    return ordered.mapInPandas(repair, _EDITS)


def repair_digests(edits: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation and a digest of its repaired turns, read as ``repair_turns`` leaves them.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` counts neighbouring turns whose roles may not follow each other.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = _rows(batches, ["conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text"])

        def conversations() -> Iterator[tuple]:
            for conv_id, own in groupby(rows, key=lambda row: row[0]):
                counts, cost, illegal, audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
                first = last = before = None
                numbers, lines, text_hash = 0, 0, hashlib.sha256()
                for _, edit, price, fault, turn, old_role, role, text in own:
                    if edit is None:
                        continue
                    audit.append(edit)
                    cost += int(price)
                    if fault:
                        counts[fault] += 1
                    if edit != "I":
                        illegal += before is not None and before[:1] + old_role[:1] not in ("su", "ua", "au")
                        before = old_role
                        if turn is not None and turn != last:
                            first, last, numbers = turn if first is None else first, turn, numbers + 1
                    if role is not None:
                        text_hash.update(f"{chr(10) if lines else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                        lines += 1
                gaps = int(last - first) + 1 - numbers if numbers else 0
                yield conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), text_hash.hexdigest()

        yield from _in_frames(conversations(), schema)

    return edits.mapInPandas(digest, schema)
