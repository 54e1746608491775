"""Find the minimum-cost edits that make a role sequence valid, as a shortest path through a layered graph.

A path's weight is packed into one big integer. The high bits hold the cost, and a fixed number of low bytes hold the
audit string, left-aligned and zero-padded. Comparing weights therefore orders paths by cost and breaks ties by the
audit in ASCII order. Each step adds its cost and edit codes at their offsets, each node keeps the minimum weight, and
the result is decoded from the final minimum, so no backtracking is needed.

The role initials must match ``(s?(ua)+)?``: an optional system turn followed by user/assistant pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, BRIEFED, ASKED, ANSWERED, DONE = range(5)
TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# Single-character fault codes. SOUND marks a row with no fault.
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"

# Number of turns needed to reach a valid end of the conversation from each state.
_TURNS_TO_COMPLETE = {START: 0, BRIEFED: 2, ASKED: 1, ANSWERED: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; ``truncated`` is added for each truncated row that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


class Step(NamedTuple):
    """An edge between two states. ``digits`` must contain no zero bytes and must be prefix-free within a layer,
    except for steps that end the conversation."""

    entry: int
    exit: int
    cost: int
    digits: bytes


def find_shortest_paths(
    layers: Sequence[Sequence[Step]], entry: int
) -> dict[int, Step]:
    """Return the shortest path from ``entry`` through all layers to each reachable state, collapsed into one step."""
    num_bytes = sum(max(len(step.digits) for step in layer) for layer in layers)
    # A sentinel byte of 1 between the cost and the audit lets us count trailing zeros even when the audit is empty.
    cost_shift, weights = 8 * (num_bytes + 1), {entry: 1 << 8 * num_bytes}
    for layer in layers:
        free_bytes = {
            state: ((weight & -weight).bit_length() - 1) // 8
            for state, weight in weights.items()
        }
        next_weights = {}
        for source, target, cost, digits in layer:
            if source in weights:
                audit_bits = int.from_bytes(digits) << 8 * (
                    free_bytes[source] - len(digits)
                )
                weight = weights[source] + (cost << cost_shift) + audit_bits
                next_weights[target] = min(weight, next_weights.get(target, weight))
        weights = next_weights
    return {
        state: Step(
            entry,
            state,
            weight >> cost_shift,
            (weight % (1 << 8 * num_bytes)).to_bytes(num_bytes).rstrip(b"\0"),
        )
        for state, weight in weights.items()
    }


def find_shortest_path(
    layers: Sequence[Sequence[Step]], entry: int, exit: int, costs: EditCosts
) -> Step:
    """Return the shortest path between two states. A path to ``DONE`` includes any insertions needed for a valid end."""
    final_steps = [
        Step(state, DONE, num_turns * costs.insert, b"I" * num_turns)
        for state, num_turns in _TURNS_TO_COMPLETE.items()
    ]
    return find_shortest_paths(
        [*layers, final_steps] if exit == DONE else layers, entry
    )[exit]


def build_row_steps(initial: str, fault: str, costs: EditCosts) -> list[Step]:
    """Build the edges for one row: delete it, or keep it or assign the expected role, optionally after an insertion.

    Consecutive insertions and insertions before a deletion are omitted, as inserting later or not at all is never worse.
    """
    steps = [Step(state, state, costs.delete, b"D") for state in _TURNS_TO_COMPLETE]
    penalty = costs.truncated if fault == TRUNCATED else 0
    for entry in _TURNS_TO_COMPLETE if fault not in (BLANK, DUPLICATE) else ():
        for state, cost, prefix in (
            (entry, penalty, b""),
            (_expected_transition(entry)[1], penalty + costs.insert, b"I"),
        ):
            if (state, initial) in TRANSITIONS:
                steps.append(
                    Step(entry, TRANSITIONS[state, initial], cost, prefix + b"K")
                )
            if TRANSITIONS.get((state, initial)) != _expected_transition(state)[1]:
                steps.append(
                    Step(
                        entry,
                        _expected_transition(state)[1],
                        cost + costs.rerole,
                        prefix + b"R",
                    )
                )
    return steps


def replay_edits(
    audit: str, initials: str, state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield the source row index (None if inserted) and new role (None if unchanged) of each repaired turn."""
    row_indices = iter(range(len(initials)))
    for edit_code in audit:
        row_index = None if edit_code == "I" else next(row_indices)
        if edit_code == "K":
            state = TRANSITIONS[state, initials[row_index]]
            yield row_index, None
        elif edit_code != "D":
            role, state = _expected_transition(state)
            yield row_index, role


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the only role an edit can assign in ``state``, and the resulting state."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)
