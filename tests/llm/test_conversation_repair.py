"""Repair of conversations against trying all edits. Turns are made up."""

import random
import re

import pytest

from shopflow.llm import conversation_repair, role_grammar
from shopflow.llm.role_grammar import CUT_OFF, LEGAL, UNWANTED

IN_ORDER = re.compile("(s?(ua)+)?")
SYMBOLS = "suao" * 3 + "SUAO0123"


def cheapest(symbols, inserts=2):
    """The least (cost, audit) of all edits with up to ``inserts`` inserts."""
    found = []

    def edit(rest, roles, cost, audit, inserts):
        if not rest and IN_ORDER.fullmatch(roles):
            found.append((cost, audit))
        if inserts:
            for role in "ua":
                edit(rest, roles + role, cost + 5, audit + "I", inserts - 1)
        if rest:
            edit(rest[1:], roles, cost + 2, audit + "D", inserts)
            if rest[0] not in UNWANTED:
                extra = 5 * (rest[0] in CUT_OFF)
                edit(rest[1:], roles + rest[0].lower(), cost + extra, audit + "K", inserts)
                for role in "ua":
                    edit(rest[1:], roles + role, cost + 1 + extra, audit + "R", inserts)

    edit(symbols, "", 0, "", inserts)
    return min(found)


@pytest.fixture(scope="module")
def rules():
    """Random rules over symbols and earlier rules."""
    draw, names, pairs = random.Random(6), list(SYMBOLS), {}
    for k in range(300):
        pair = draw.choice(names) + draw.choice(names)
        if pair not in pairs:
            pairs[pair] = chr(0x100 + k)
            names.append(pairs[pair])
    return list(pairs.items())


def test_audits_equal_trying_all_edits(rules):
    repaired, draw = role_grammar.repairer(rules), random.Random(7)
    for _ in range(1500):
        symbols = "".join(draw.choices(SYMBOLS, k=draw.randint(1, 5)))
        cost, illegal, audits = repaired((symbols,))
        assert (cost, audits[0]) == cheapest(symbols), symbols
        roles = "".join(map(role_grammar.role_of, symbols))
        assert illegal == sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))


def test_rules_and_cuts_change_nothing(rules):
    repaired, plain, draw = role_grammar.repairer(rules), role_grammar.repairer([]), random.Random(8)
    for _ in range(500):
        symbols = "".join(draw.choices(SYMBOLS, k=draw.randint(3, 80)))
        cut = draw.randint(1, len(symbols) - 1)
        whole, parts = repaired((symbols,)), plain((symbols[:cut], symbols[cut:]))
        assert whole[:2] == parts[:2] and whole[2] == ["".join(parts[2])]


SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"


def test_repaired_turns_and_report(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", 4)
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "user", "Still there?"), (1, 5, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "assistant", " \n"), (2, 2, "assistant", "Two."),
        (3, None, None, None), (3, 4, "user", "No end"),
        (None, 0, "user", "Lost?"), (None, 1, "assistant", "Found!"),
        *((4, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(30)),
    ]
    table = spark.createDataFrame([(*t, "x", "y") for t in turns], SCHEMA).repartition(4)
    report, left = conversation_repair.repair_conversations(table)
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        1: (2, 0, 0, 0, 1, 2, "KDKK"),
        2: (0, 1, 1, 0, 2, 4, "KDDK"),
        3: (0, 1, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 0, 0, 0, "K" * 30),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    found = {}
    for row in sorted(left.collect(), key=lambda r: r.place):
        found.setdefault(row.conv_id, []).append((row.role, row.text))
    assert found[1] == [("system", "Be brief."), ("user", "Still there?"), ("assistant", "Yes.")]
    assert found[2] == [("user", "One."), ("assistant", "Two.")] and 3 not in found
    assert found[4] == [(("user", "assistant")[k % 2], f"Turn {k}.") for k in range(30)]


def test_missing_answer_is_inserted_when_that_is_cheapest(spark):
    kept = [(1, k, role, f"{k}.") for k, role in enumerate(["user", "assistant", "system"])]
    report, left = conversation_repair.repair_conversations(spark.createDataFrame(kept, "conv_id long, turn long, role string, text string"))
    assert [tuple(r)[5:] for r in report.collect()] == [(1, 2, "KKD")] and left.count() == 2


def test_no_conversations(spark):
    report, left = conversation_repair.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == left.count() == 0
