"""Cheapest repair of one stretch of turns, each given as a letter.

A turn's letter tells its role (system, user, assistant or another) and its fault
(none, blank, duplicate, truncated). Costs are kept per state of the conversation
so far: nothing yet, a system turn, a user turn, an assistant turn. All costs
before a turn follow from those behind it, so they are worked out backwards.
"""

from __future__ import annotations

from functools import lru_cache

ROLES = "sua-"
FAULTS = ("none", "blank", "duplicate", "truncated")
LETTERS = "ABCDEFGHIJKLMNOP"

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

Costs = tuple[int, int, int, int]

# The state that a user or assistant turn leads to; which of the two may come is settled by the state.
_AFTER_TURN = (2, 2, 3, 2)
_AFTER_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# A conversation may end empty or with an assistant turn; elsewhere turns are inserted.
ENDS = ("", "ua", "a", "")
END: Costs = tuple(INSERT * len(turns) for turns in ENDS)


def _turn(letter: str) -> tuple[str, str]:
    at = LETTERS.index(letter)
    return ROLES[at // 4], FAULTS[at % 4]


@lru_cache(None)
def _costs_before(letter: str, behind: Costs) -> Costs:
    role, fault = _turn(letter)
    costs = []
    for state in range(4):
        choices = [DELETE + behind[state]]
        if fault in ("none", "truncated"):
            extra = TRUNCATED if fault == "truncated" else 0
            choices.append(REROLE + extra + behind[_AFTER_TURN[state]])
            if (state, role) in _AFTER_KEPT:
                choices.append(extra + behind[_AFTER_KEPT[state, role]])
        costs.append(min(choices))
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_AFTER_TURN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def step(letter: str, behind: Costs) -> Costs:
    """Costs before a turn, as their differences from the least one."""
    costs = _costs_before(letter, behind)
    return tuple(c - min(costs) for c in costs)


def _reachable() -> list[Costs]:
    found = [END]
    for costs in found:
        found += {step(letter, costs) for letter in LETTERS} - set(found)
    return found


# All cost differences that can stand behind a stretch of turns.
VECTORS = _reachable()


def speculate(letters: str) -> list[int]:
    """The vector before a stretch of turns for each one of ``VECTORS`` that may stand behind it.

    One vector is carried through the whole stretch. The run of another one ends
    where it differs from the first only by a constant, mostly after a few turns.
    """
    backwards = letters[::-1]
    path = [VECTORS[0]]
    for letter in backwards:
        path.append(step(letter, path[-1]))
    before = []
    for costs in VECTORS:
        for known, letter in zip(path, backwards, strict=False):
            if costs == known:
                costs = path[-1]
                break
            costs = step(letter, costs)
        before.append(VECTORS.index(costs))
    return before


@lru_cache(None)
def _edit(letter: str, behind: Costs, state: int) -> tuple[str, int, int]:
    """Cheapest edits at a turn, first in the alphabet among equals; their cost and the state after them."""
    role, fault = _turn(letter)
    costs = _costs_before(letter, behind)
    extra = TRUNCATED if fault == "truncated" else 0
    inserted, paid = "", 0
    while costs[state] != DELETE + behind[state]:
        following = _AFTER_TURN[state]
        if costs[state] == INSERT + costs[following]:
            inserted += "ua"[following - 2]
            paid, state = paid + INSERT, following
            continue
        kept = _AFTER_KEPT.get((state, role))
        if kept is not None and fault in ("none", "truncated") and costs[state] == extra + behind[kept]:
            return inserted + "K", paid + extra, kept
        return inserted + "UA"[following - 2], paid + REROLE + extra, following
    return inserted + "D", paid + DELETE, state


def trace(letters: str, behind: int, state: int) -> tuple[str, int, int]:
    """Edits of a stretch of turns, their cost, and the state they lead to.

    ``behind`` numbers the vector behind the stretch and ``state`` is the one before
    it. A turn is deleted (D), kept (K), or becomes a user's (U) or assistant's (A);
    small letters are turns inserted before it.
    """
    vectors = [VECTORS[behind]]
    for letter in reversed(letters):
        vectors.append(step(letter, vectors[-1]))
    vectors.reverse()
    edits, paid = [], 0
    for letter, costs in zip(letters, vectors[1:], strict=True):
        edit, cost, state = _edit(letter, costs, state)
        edits.append(edit)
        paid += cost
    return "".join(edits), paid, state
