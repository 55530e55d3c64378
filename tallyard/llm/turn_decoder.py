"""Online Viterbi decoding of the minimum-cost edits that give a conversation a valid role order.

A four-state automaton defines the valid role sequences, so the Viterbi algorithm keeps one survivor
path of edits per state. The paths form a reference-counted tree of backpointers. A branch that no
survivor uses is freed immediately, and the prefix shared by all survivors is final and is emitted
(Šrámek, Brejová and Vinař, "On-line Viterbi Algorithm", 2007). Memory use therefore scales with
the number of unresolved turns, not the length of the conversation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
USER, ASSISTANT = "user", "assistant"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# The sequence of role initials must match ``(s?(ua)+)?``.
STATES = EMPTY, PRIMED, ASKED, ANSWERED = range(4)
TRANSITIONS = {
    (EMPTY, "s"): PRIMED,
    (EMPTY, "u"): ASKED,
    (PRIMED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_MISSING_AT_END = {PRIMED: (USER, ASSISTANT), ASKED: (ASSISTANT,)}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus the penalty for keeping a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert <= 0:
            raise ValueError(
                "no cost may be negative, and inserting must cost something"
            )

    @property
    def hopeless_lag(self) -> int:
        """The pruning threshold: a path trailing the best one by more can never be optimal.

        The best path can follow any other path's continuation for at most this extra cost.
        """
        return 2 * self.insert + self.delete


class TurnFeatures(NamedTuple):
    """The features of a turn that determine which edits are chosen."""

    initial: str
    fault: str | None
    is_last: bool


class Repair(NamedTuple):
    """The edit applied to one turn, with the roles of the empty turns inserted around it."""

    before: tuple[str, ...]
    edit: str
    new_role: str | None
    after: tuple[str, ...]
    cost: int

    @property
    def letters(self) -> str:
        """The edit script, with one letter per edit."""
        return INSERT * len(self.before) + self.edit + INSERT * len(self.after)


@lru_cache(maxsize=1 << 12)
def _candidate_repairs(
    state: int, turn: TurnFeatures, costs: EditCosts
) -> list[tuple[Repair, int]]:
    """Return a turn's candidate repairs and their next states, sorted by edit script.

    Two consecutive inserts are omitted because they only return to the starting state. An insert
    before a deletion is omitted because it is equivalent to one after it, which sorts first.
    """

    def get_expected_role(from_state: int) -> str:
        return ASSISTANT if from_state == ASKED else USER

    def make_candidate(
        before: tuple, edit: str, role: str | None, cost: int, next_state: int
    ) -> tuple:
        after = _MISSING_AT_END.get(next_state, ()) if turn.is_last else ()
        cost += costs.insert * (len(before) + len(after))
        return Repair(before, edit, role, after, cost), (
            ANSWERED if after else next_state
        )

    candidates = [make_candidate((), DELETE, None, costs.delete, state)]
    if turn.fault not in (BLANK, DUPLICATE):
        penalty = costs.truncated if turn.fault == TRUNCATED else 0
        for before, from_state in (
            ((), state),
            (
                (get_expected_role(state),),
                TRANSITIONS[state, get_expected_role(state)[0]],
            ),
        ):
            next_state = TRANSITIONS[from_state, get_expected_role(from_state)[0]]
            candidates.append(
                make_candidate(
                    before,
                    REROLE,
                    get_expected_role(from_state),
                    penalty + costs.rerole,
                    next_state,
                )
            )
            if (from_state, turn.initial) in TRANSITIONS:
                candidates.append(
                    make_candidate(
                        before,
                        KEEP,
                        None,
                        penalty,
                        TRANSITIONS[from_state, turn.initial],
                    )
                )
    return sorted(candidates, key=lambda candidate: candidate[0].letters)


class _PathNode:
    """One repair in the backpointer tree, referenced by its children and a survivor ending here."""

    __slots__ = ("parent", "repair", "children", "references")

    def __init__(
        self, parent: _PathNode | None = None, repair: Repair | None = None
    ) -> None:
        self.parent = parent
        self.repair = repair
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1

    def release(self) -> None:
        """Release the survivor's reference and prune any nodes left unreferenced."""
        node = self
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class ViterbiDecoder:
    """Consumes turns in order and emits each turn's repair as soon as it is final.

    Cost ties go to the lexicographically smallest edit script. Survivors are kept sorted by the
    edit scripts of their full unresolved suffixes. Extending them in order preserves this, so a
    tie-break accounts for every edit since the paths diverged without rescanning them.
    """

    def __init__(self, costs: EditCosts, state: int = EMPTY) -> None:
        self._costs, self._root = costs, _PathNode()
        self._survivors = {state: (0, self._root)}

    @property
    def outcomes(self) -> list[tuple[int, int]]:
        """Each surviving state and its cumulative cost, ordered by the edit script of its path."""
        return [(state, cost) for state, (cost, _) in self._survivors.items()]

    def read(self, turn: TurnFeatures) -> list[Repair]:
        """Consume the next turn and return any repairs that become final."""
        best = {}
        for state, (cost, node) in self._survivors.items():
            for repair, next_state in _candidate_repairs(state, turn, self._costs):
                if next_state not in best or cost + repair.cost < best[next_state][0]:
                    best.pop(next_state, None)
                    best[next_state] = cost + repair.cost, node, repair
        max_cost = min(cost for cost, _, _ in best.values()) + self._costs.hopeless_lag
        previous_nodes = [node for _, node in self._survivors.values()]
        self._survivors = {
            state: (cost, _PathNode(node, repair))
            for state, (cost, node, repair) in best.items()
            if cost <= max_cost
        }
        return self._settled_without(previous_nodes)

    def finish(self, state: int | None = None) -> list[Repair]:
        """Return the remaining repairs of the minimum-cost path, or the one ending in ``state``."""
        if state is None:
            state, _ = min(self.outcomes, key=lambda outcome: outcome[1])
        pruned_nodes = [
            node
            for end_state, (_, node) in self._survivors.items()
            if end_state != state
        ]
        self._survivors = {state: self._survivors[state]}
        return self._settled_without(pruned_nodes)

    def _settled_without(self, nodes: Sequence[_PathNode]) -> list[Repair]:
        for node in nodes:
            node.release()
        final_repairs = []
        while self._root.references == 1 and self._root.children:
            (self._root,) = self._root.children
            self._root.parent = None
            final_repairs.append(self._root.repair)
        return final_repairs


def compute_boundary_states(
    chunks: Sequence[Mapping[int, Sequence[tuple[int, int]]]],
) -> list[int]:
    """Return the optimal path's state before, between and after consecutive chunks of turns.

    Each chunk maps every possible start state to its :attr:`ViterbiDecoder.outcomes`.
    """
    backward_costs = [dict.fromkeys(STATES, 0)]
    for outcomes in reversed(chunks):
        cost_to_go = backward_costs[-1]
        backward_costs.append(
            {
                start: min(cost + cost_to_go[end] for end, cost in outcomes[start])
                for start in STATES
            }
        )
    states = [EMPTY]
    for outcomes, cost_to_go in zip(chunks, reversed(backward_costs[:-1])):
        total_costs = {
            end: cost + cost_to_go[end] for end, cost in outcomes[states[-1]]
        }
        states.append(min(total_costs, key=total_costs.get))
    return states
