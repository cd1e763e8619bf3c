"""Conversation repair against trying all edits, and settling edits early."""

import random
from itertools import groupby, product

from meterflow.llm.turn_repair import CHAT_GRAMMAR, RoleParser, cheapest_edits, repair_digests, repair_turns

# All turns in this module are made up for the tests.
PARSER = RoleParser(CHAT_GRAMMAR)
NAMES = {"u": "user", "a": "assistant"}


def is_chat(roles):
    return not roles or (roles.removeprefix("s") and roles.removeprefix("s") == "ua" * (len(roles) // 2))


def all_edits(turns, most_inserted=2):
    """Cheapest (cost, edits, roles) of all ways to edit a short conversation."""
    best = None
    for ways in product(*[["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in turns]):
        for before in product(*[["", "u", "a", "ua", "au"]] * (len(turns) + 1)):
            if sum(map(len, before)) > most_inserted:
                continue
            roles, edits, cost = before[0], "I" * len(before[0]), 5 * sum(map(len, before))
            for way, inserted, (role, fault) in zip(ways, before[1:], turns):
                roles += {"D": "", "K": role}.get(way, way[1:]) + inserted
                edits += way[0] + "I" * len(inserted)
                cost += {"D": 2, "K": 0, "R": 1}[way[0]] + 5 * (fault == "truncated" and way != "D")
            if is_chat(roles) and (best is None or (cost, edits) < best[:2]):
                best = cost, edits, roles
    return best


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(4)
    texts = {None: "Fine.", "truncated": "Cut off", "blank": " \t", "duplicate": "Fine."}
    for _ in range(120):
        turns = [(rng.choice("suaax"), rng.choice([None, None, None, *texts])) for _ in range(rng.randint(0, 4))]
        rows = [(i, role, texts[fault], 2 if fault == "duplicate" else 1) for i, (role, fault) in enumerate(turns)]
        edits = list(cheapest_edits(rows, PARSER))
        cost, letters, roles = all_edits(turns)
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == (cost, letters), turns
        assert "".join(e[5][0] for e in edits if e[5]) == roles


def test_settling_edits_early_changes_nothing():
    rng = random.Random(5)
    for roles in (["user"], ["user", "assistant"], ["user", "assistant", "system", "tool"]):
        rows = [(i, rng.choice(roles), rng.choice(["Yes.", "Cut", ""]), 1) for i in range(3000)]
        assert list(cheapest_edits(rows, PARSER, look=4)) == list(cheapest_edits(rows, PARSER, look=10_000))


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "assistant", "More."),
        (2, None, None, None),
        (3, None, "user", "Hm."), (3, 7, None, None),
        (4, 0, "system", "Be kind."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    edits = repair_turns(turns)
    texts = {k: [(r["edit"], r["role"]) for r in own] for k, own in groupby(edits.collect(), key=lambda r: r["conv_id"])}
    assert texts[1] == [("K", "user"), ("D", None), ("D", None), ("K", "assistant")]
    assert texts[2] == [(None, None)] and texts[4] == [("D", None)]
    found = {r["conv_id"]: r for r in repair_digests(edits).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 0, 2, 4, "KDDK")
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert tuple(found[3])[1:8] == (0, 1, 0, 0, 1, 4, "DD")
    assert repair_digests(repair_turns(turns.limit(0))).count() == 0
