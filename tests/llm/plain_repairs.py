"""Pure-Python reference implementation of conversation repair, by search over edit scripts."""

import heapq
import re
from hashlib import sha256
from itertools import pairwise

from tallyard.llm.turn_decoder import EditCosts

WHITESPACE = " \t\n\x0b\x0c\r"


def find_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """Return the first fault of each (role, text) turn, or None if it has none."""

    def detect_fault(index: int, text: str) -> str | None:
        if not text.strip(WHITESPACE):
            return "blank"
        if turns[index] in turns[:index]:
            return "duplicate"
        return None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"

    return [detect_fault(index, text) for index, (_, text) in enumerate(turns)]


def find_min_cost_repair(
    turns: list[tuple[str, str]], costs: EditCosts, exhaustive: bool = False
) -> tuple[int, str, tuple]:
    """Return the cost, edit codes and repaired turns of the cheapest valid edit script.

    Ties are broken lexicographically by edit codes. Unless ``exhaustive`` is set, each search state
    (number of turns consumed, last role) is expanded only once.
    """
    faults = find_turn_faults(turns)
    heap = [(0, "", 0, ())]
    visited = set()
    while True:
        cost, edits, position, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, edits, repaired
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        if not exhaustive:
            visited.add((position, role_codes[-1:]))
        steps = [("I", costs.insert, 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            steps.append(("D", costs.delete, 1, []))
        if position < len(turns) and faults[position] in (None, "truncated"):
            penalty, text = costs.truncated if faults[position] else 0, turns[position][
                1
            ]
            steps.append(("K", penalty, 1, [turns[position]]))
            steps += [
                ("R", penalty + costs.rerole, 1, [(role, text)])
                for role in ("user", "assistant")
            ]
        for edit_code, step_cost, consumed, added in steps:
            candidate = (
                cost + step_cost,
                edits + edit_code,
                position + consumed,
                (*repaired, *added),
            )
            heapq.heappush(heap, candidate)


def sort_turns(rows: list[tuple]) -> list[tuple[str, str]]:
    """Sort (turn, role, text) rows, nulls first, and return their (role, text) pairs."""
    keyed = [
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    ]
    return [(role, text) for *_, role, text in sorted(keyed)]


def reference_report(rows: list[tuple], costs: EditCosts = EditCosts()) -> tuple:
    """Return a conversation's gap, fault and invalid-transition counts, cost, edits and digest."""
    turns = sort_turns(rows)
    turn_numbers = {turn for turn, *_ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
    )
    cost, edits, repaired = find_min_cost_repair(turns, costs)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return gaps, *fault_counts, invalid_transitions, cost, edits, digest
