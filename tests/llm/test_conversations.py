"""Conversation repair against trying all edits, on chat turns made up for these tests."""

import hashlib
import random

from fieldfacts.llm.conversations import Repair, repair_conversations, summarize_repairs

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, edits and repaired turns of the best repair, with whole edit strings for every last initial."""
    best = {"": (0, "", ())}

    def offer(found, last, option):
        if last not in found or option[:2] < found[last][:2]:
            found[last] = option

    def with_inserts(found):
        for _ in range(3):
            for last, (cost, edits, turns) in list(found.items()):
                for new in FOLLOWS[last].replace("s", ""):
                    offer(found, new, (cost + 5, edits + "I", (*turns, (ROLES[new], ""))))
        return found

    for role, text, fault in turns:
        found = {}
        for last, (cost, edits, done) in with_inserts(dict(best)).items():
            offer(found, last, (cost + 2, edits + "D", done))
            for new in FOLLOWS[last] if fault not in ("blank", "duplicate") else "":
                extra = 5 * (fault == "truncated")
                if role[:1] == new:
                    offer(found, new, (cost + extra, edits + "K", (*done, (role, text))))
                if new in ROLES:
                    offer(found, new, (cost + extra + 1, edits + "R", (*done, (ROLES[new], text))))
        best = found
    return min(option for last, option in with_inserts(best).items() if last in ("", "a"))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for _, t, r, x, _ in rows), key=lambda v: (v[0] is not None, v[0] or 0, v[1].encode(), v[2].encode()))
    seen, turns = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        turns.append((role, text, "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None))
        seen.add((role, text))
    cost, edits, repaired = cheapest(turns)
    numbers = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    draw, rows = random.Random(3), []
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Well. \t", "\x1c", "é."] + [f"Part {k}." for k in range(30)]
    for conversation in [None, *range(150)]:
        roles = draw.choice([["user", "assistant"], ["user", "assistant", "system", None, "tool", "", "User"]])
        rows += [(conversation, draw.choice([None, k, k, k + 3]), roles[k % 2] if draw.random() < 0.6 else draw.choice(roles), draw.choice(texts), "x")
                 for k in range(draw.randrange(1, 14))]
    rows += [(900, 0, "user", "long " * 200_000 + "end.", None), (900, 1, "assistant", "Fine.", None)]
    got = {r[0]: tuple(r)[1:] for r in summarize_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {c: expected([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_repaired_turns_are_given_out_in_order(spark):
    rows = [(1, 0, "user", "Hi.", None), (1, 1, "user", "Hello.", None), (1, 2, "assistant", "", None), (1, 3, "user", "Bye.", None)]
    got = [tuple(r)[1:5] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()]
    assert got == [(1, "DK", "user", "Hello."), (2, "DR", "assistant", "Bye."), (3, "", None, None)]
    nothing = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert nothing.count() == summarize_repairs(nothing).count() == 0


def test_decided_turns_leave_memory():
    repair, undecided = Repair(), 0
    for k in range(5000):
        list(repair.add(("user", "assistant")[k % 2], f"{k}.", k % 7 == 3, k % 11 == 5))
        choices, waiting = 0, [repair.root]
        while waiting:
            choice = waiting.pop()
            choices += 1
            waiting.extend(choice.heirs)
        undecided = max(undecided, choices)
    assert undecided < 60
