"""Repairing conversations, compared with a search through all edits of small ones."""

import hashlib
import itertools
import random
import re

from shopvalue.llm import conversations
from shopvalue.llm.edit_paths import COST, Edit, RoleRepair, _earlier

SCHEMA = "conv_id long, turn long, role string, text string, edit string, _repeat int"
LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest_edits(rows):
    """All edits tried one by one: (cost, letters, repaired lines) of the best."""
    found = []

    def extend(i, cost, letters, roles, lines):
        if cost > 4 * len(rows) + 6:
            return
        if i == len(rows) and LEGAL.fullmatch(roles):
            found.append((cost, letters, lines))
        if len(letters) < 2 * len(rows) + 2 and "II" not in letters[-2:]:
            for role in ("user", "assistant"):
                extend(i, cost + 3, letters + "I", roles + role[0], [*lines, f"{role}:"])
        if i == len(rows):
            return
        role, text, deletable_only, truncated = rows[i]
        extend(i + 1, cost + 4, letters + "D", roles, lines)
        if not deletable_only:
            more = 3 if truncated else 0
            extend(i + 1, cost + more, letters + "K", roles + (role[:1] or "?"), [*lines, f"{role}:{text}"])
            for new in ("user", "assistant"):
                extend(i + 1, cost + 3 + more, letters + "R", roles + new[0], [*lines, f"{new}:{text}"])

    extend(0, 0, "", "", [])
    return min(found)


def expected(rows):
    """The summary of one conversation by plain loops; rows are (turn, role, text)."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    counts, seen, judged = dict.fromkeys(("blank", "duplicate", "truncated"), 0), set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, letters, lines = cheapest_edits(judged)
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *counts.values(), sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, digest


def test_summaries_equal_a_search_through_all_edits(spark):
    # made-up turns
    draw = random.Random(3)
    given = {}
    for conv in range(150):
        given[conv] = [
            (draw.choice([None, 0, 1, 2, 3, 5]), draw.choice(["user", "assistant", "assistant", "system", "tool", "", None]),
             draw.choice(["Yes.", "No!", "Well", "", None, " \t", "Same. "]))
            for _ in range(draw.randint(1, 4))
        ]
    rows = [(conv, t, r, x, "mine", 1) for conv, turns in given.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {r[0]: tuple(r[1:]) for r in conversations.summaries(conversations.repair(df)).collect()}
    assert found == {conv: expected(turns) for conv, turns in given.items()}


def test_edits_are_the_repaired_conversation(spark):
    # made-up turns
    rows = [(1, 0, "user", "Hello.", None, None), (1, 1, "user", "Are you there?", None, None), (1, 1, "user", "Are you there?", None, None),
            (1, 3, "assistant", "Yes", None, None), (None, 0, "assistant", "Good morning.", None, None)]
    edits = conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    of_one = [r for r in edits if r.conv_id == 1]
    assert [r.position for r in of_one] == list(range(5))
    assert [(r.edit, r.role, r.text) for r in of_one] == [
        ("K", "user", "Hello."), ("I", "assistant", ""), ("K", "user", "Are you there?"),
        ("D", None, "Are you there?"), ("K", "assistant", "Yes"),
    ]
    assert [(r.edit, r.role) for r in edits if r.conv_id is None] == [("I", "user"), ("K", "assistant")]
    assert [r.fault for r in edits if r.conv_id == 1 and r.turn == 1] == [None, "duplicate"]


def test_no_rows(spark):
    assert conversations.summaries(conversations.repair(spark.createDataFrame([], SCHEMA))).collect() == []


def plain_best(rows):
    """Best (cost, letters) of a long conversation, with whole strings in place of linked edits."""
    best = {"": (0, "")}

    def with_inserts(best):
        for source, role in (("", "u"), ("s", "u"), ("a", "u"), ("u", "a"), ("", "u"), ("u", "a")):
            if source in best:
                cost, letters = best[source]
                best[role] = min(best.get(role, (9**9, "")), (cost + 3, letters + "I"))
        return best

    best = with_inserts(best)
    for role, _, deletable_only, truncated in rows:
        new = {state: (c + 4, s + "D") for state, (c, s) in best.items()}
        for state, (c, s) in best.items():
            for letter, to in [("K", role[:1]), ("R", "u"), ("R", "a")]:
                legal = {"s": "", "u": " sa", "a": "u"}.get(to)
                if not deletable_only and legal is not None and (state in legal if to != "s" else state == ""):
                    if to == "a" and state != "u":
                        continue
                    new[to] = min(new.get(to, (9**9, "")), (c + COST[letter] + 3 * truncated, s + letter))
        best = with_inserts(new)
    return min(best[state] for state in ("", "a") if state in best)


def test_long_conversations_are_decided_as_they_are_read():
    draw = random.Random(8)
    for roles in (["user", "assistant"], ["user", "assistant", "system", "tool"], ["system"], ["tool"]):
        for blank in (0.1, 0.7, 1.0):
            rows = [(draw.choice(roles), "x", draw.random() < blank, draw.random() < 0.2) for _ in range(700)]
            repair, edits, early = RoleRepair(), [], 0
            for i, (role, _, deletable_only, truncated) in enumerate(rows):
                edits += repair.add(i, role, deletable_only, truncated)
                early = len(edits)
            edits += repair.end()
            assert (sum(e.paid for e in edits), "".join(e.letter for e in edits)) == plain_best(rows)
            if blank < 0.5 and "user" in roles:
                assert early > 500


def test_colliding_hashes_do_not_change_the_order():
    def chain(letters, root):
        for letter in letters:
            root = Edit(root, letter, paid=1)
        return root

    for a, b in itertools.permutations(["KKDK", "KKKK", "DKKK", "KKDR"], 2):
        root = Edit(None)
        x, y = chain(a, root), chain(b, root)
        at = (x, y)
        while at[0]:  # give every edit the same hash
            at[0].hash = at[1].hash = 7
            at = (at[0].parent, at[1].parent)
        assert _earlier(x, y) == (a < b)
