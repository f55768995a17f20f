"""The cheapest edits that put the turns of a conversation in order, found on compressed sequences.

A turn is one symbol: the initial of its role (``o`` for any other than s, u, a), in upper case if its text is cut off,
or a digit if it has to be deleted. Turns left in a conversation must read: nothing, or user and assistant in turn
from a user to an assistant, after a system turn or none. Edits are K (keep, free), R (give it the role of user or
assistant, 1), D (delete, 2) and I (insert an empty turn of user or assistant, 5); a cut off turn that is not deleted
costs 5 more. Of equally cheap edits, those whose letters come first in ASCII order are taken.

Frequent pairs of symbols are replaced by rules, these again by others. Each rule has one matrix: for two states, the
least cost of getting from one to the other over all of the rule's turns, and the state between its two halves. The
audit, which is the string of edits, is read from these on demand. The matrix also ranks the audits that start in one
state, so that ties are settled without writing them out: all audits of some turns hold one letter for each turn and
end with the last one's, so none begins another, and what comes first decides.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

#: Symbols by role (s, u, a, other) of turns that are whole, cut off, or to be deleted.
WHOLE, CUT_OFF, UNWANTED = "suao", "SUAO", "0123"

START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Inserts needed at the end.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
RENAME, DELETE, INSERT, KEEP_CUT_OFF = 1, 2, 5, 5
#: Neighbours that are in order.
LEGAL = {"su", "ua", "au"}

#: (from, to): cost, rank among the audits with the same start, and the state between the halves or the audit itself.
Matrix = dict[tuple[int, int], tuple[int, int, int | str]]


def role_of(symbol: str) -> str:
    return WHOLE[next(kind.index(symbol) for kind in (WHOLE, CUT_OFF, UNWANTED) if symbol in kind)]


def other_role(state: int) -> str:
    """The role of user and assistant that may follow."""
    return "a" if state == USER else "u"


def _ranked(found: dict[tuple[int, int], tuple]) -> Matrix:
    """Found entries are (cost, what orders them, between)."""
    matrix = {}
    for start in range(4):
        ends = sorted((entry[1], end) for (a, end), entry in found.items() if a == start)
        matrix |= {(start, end): (found[start, end][0], rank, found[start, end][2]) for rank, (_, end) in enumerate(ends)}
    return matrix


def turn_matrix(symbol: str) -> Matrix:
    """The edits of one turn, with inserts before it."""
    role, found = role_of(symbol), {}
    extra = KEEP_CUT_OFF if symbol in CUT_OFF else 0
    for start in range(4):
        state = start
        for inserts in range(3):  # more come back to the same state
            edits = [(DELETE, "D", state)]
            if symbol not in UNWANTED:
                edits.append((RENAME + extra, "R", NEXT[state, other_role(state)]))
                if (state, role) in NEXT:
                    edits.append((extra, "K", NEXT[state, role]))
            for cost, letter, end in edits:
                audit = "I" * inserts + letter
                entry = (INSERT * inserts + cost, audit, audit)
                found[start, end] = min(found.get((start, end), entry), entry)
            state = NEXT[state, other_role(state)]
    return _ranked(found)


def product(left: Matrix, right: Matrix) -> Matrix:
    """The edits of two parts in a row."""
    found = {}
    for (start, middle), (cost, rank, _) in left.items():
        for (begin, end), (more, further, _) in right.items():
            if begin == middle:
                entry = (cost + more, (rank, further), middle)
                found[start, end] = min(found.get((start, end), entry), entry)
    return _ranked(found)


def compress(symbols: str, rules: list[tuple[str, str]]) -> str:
    """The symbols with pairs replaced; rules are (pair, name), in order."""
    for pair, name in rules:
        if len(symbols) == 1:
            break
        symbols = symbols.replace(pair, name)
    return symbols


def repairer(rules: list[tuple[str, str]]) -> Callable[[tuple[str, ...]], tuple[int, int, list[str]]]:
    """A function from a conversation's symbols, in one or more parts, to its least cost, the number of neighbours
    out of order, and the audit of each part. Every rule's matrix is built once, from those of its halves."""
    matrices = {symbol: turn_matrix(symbol) for symbol in WHOLE + CUT_OFF + UNWANTED}
    halves = {name: pair for pair, name in rules}
    ends = {symbol: (role_of(symbol), role_of(symbol), 0) for symbol in matrices}  # first and last role, disorder
    for name, (a, b) in halves.items():
        matrices[name] = product(matrices[a], matrices[b])
        ends[name] = (ends[a][0], ends[b][1], ends[a][2] + ends[b][2] + (ends[a][1] + ends[b][0] not in LEGAL))
    compressed = lru_cache(50_000)(lambda part: compress(part, rules))

    @lru_cache(100_000)
    def audit(symbol: str, start: int, end: int) -> str:
        between = matrices[symbol][start, end][2]
        if isinstance(between, str):
            return between
        a, b = halves[symbol]
        return audit(a, start, between) + audit(b, between, end)

    @lru_cache(20_000)
    def repaired(parts: tuple[str, ...]) -> tuple[int, int, list[str]]:
        shorter = [compressed(part) for part in parts]
        reached, steps, disorder, last = {START: (0, 0)}, [], 0, ""
        for symbol in "".join(shorter):
            disorder += ends[symbol][2] + (last != "" and last + ends[symbol][0] not in LEGAL)
            last = ends[symbol][1]
            so_far = {(START, state): (*entry, state) for state, entry in reached.items()}
            longer = product(so_far, matrices[symbol])
            steps.append({end: entry[2] for (_, end), entry in longer.items()})
            reached = {end: entry[:2] for (_, end), entry in longer.items()}
        cost, _, state = min((cost + INSERT * MISSING[s], rank, s) for s, (cost, rank) in reached.items())
        audits, missing = [], "I" * MISSING[state]
        for part in reversed(shorter):
            pieces = []
            for symbol in reversed(part):
                before = steps.pop()[state]
                pieces.append(audit(symbol, before, state))
                state = before
            audits.append("".join(reversed(pieces)) + missing)
            missing = ""
        return cost, disorder, audits[::-1]

    return repaired


def edits_of(symbols: str, audit: str, state: int = START) -> tuple[list[tuple[int | None, str, str]], int]:
    """The turns that an audit leaves, as (number of the turn or None, edit, role's initial), and the last state."""
    left, turn = [], 0
    for edit in audit:
        if edit != "D":
            role = role_of(symbols[turn]) if edit == "K" else other_role(state)
            left.append((None if edit == "I" else turn, edit, role))
            state = NEXT[state, role]
        turn += edit != "I"
    return left, state
