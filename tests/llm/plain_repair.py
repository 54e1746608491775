"""Reference implementation of conversation repair, using a shortest-path search independent of the library's."""

import hashlib
import heapq
from itertools import pairwise

import regex

from gleanery.llm.edit_paths import EditCosts

VALID_ROLE_PATTERN = regex.compile("(s?(ua)+)?")


def detect_turn_faults(turns):
    seen = set()
    for role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        if not stripped:
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"
        seen.add((role, text))


def find_min_cost_repair(turns, faults, costs):
    """Run Dijkstra's algorithm over all edits at all positions, validating roles only with VALID_ROLE_PATTERN."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, repaired_turns = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in repaired_turns)
        if (
            position,
            role_initials[-1:],
        ) in visited or not VALID_ROLE_PATTERN.fullmatch(role_initials, partial=True):
            continue
        if position == len(turns) and VALID_ROLE_PATTERN.fullmatch(role_initials):
            return cost, edit_script, repaired_turns
        visited.add((position, role_initials[-1:]))
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(turns):
            edits.append((costs.delete, "D", 1, []))
        if position < len(turns) and faults[position] in (None, "truncated"):
            penalty = costs.truncated * (faults[position] == "truncated")
            edits.append((penalty, "K", 1, [turns[position]]))
            edits += [
                (penalty + costs.rerole, "R", 1, [(role, turns[position][1])])
                for role in ("user", "assistant")
            ]
        for edit_cost, op_code, num_consumed, new_turns in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + op_code,
                    position + num_consumed,
                    (*repaired_turns, *new_turns),
                ),
            )


def repair_conversation(rows, costs=EditCosts()):
    """Return the repair report and repaired turns for one conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    )
    turn_numbers = {turn for is_numbered, turn, *_ in rows if is_numbered}
    turns = [row[2:] for row in rows]
    faults = list(detect_turn_faults(turns))
    num_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    num_invalid_transitions = sum(
        prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    cost, edit_script, repaired_turns = find_min_cost_repair(turns, faults, costs)
    digest = hashlib.sha256(
        "\n".join(map(":".join, repaired_turns)).encode()
    ).hexdigest()
    return (
        num_missing_turns,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        num_invalid_transitions,
        cost,
        edit_script,
        digest,
    ), repaired_turns
