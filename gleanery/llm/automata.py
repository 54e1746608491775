"""Probabilistic automata for string formats, inferred by state merging (ALERGIA; Carrasco and Oncina, 1994).

The examples form a prefix tree. Where significantly many share the next character, the tree branches on that literal
character, which preserves stems such as a vendor prefix. Below a stem it branches on character classes, and
statistically compatible states are merged. Merging introduces cycles, which lose string length information, so each
stem's automaton also has a length distribution.

Input strings must be encoded with :func:`characters`.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

# Placeholder for all non-ASCII characters.
OTHER_CHAR_CODE = 127
# Each class is one symbol, and its members are equally likely. The last class is the catch-all for unlisted characters.
CHARACTER_CLASSES = (
    "0123456789",
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
    "+/",
    *(char for char in string.punctuation if char not in "+/"),
    chr(OTHER_CHAR_CODE),
)
MERGE_SIGNIFICANCE = 1e-3
STEM_SIGNIFICANCE = 1e-6

_CHAR_TO_CLASS = {
    ord(member): symbol
    for symbol, members in enumerate(CHARACTER_CLASSES)
    for member in members
}
_SYMBOL_TABLE = bytes(
    _CHAR_TO_CLASS.get(byte, _CHAR_TO_CLASS[OTHER_CHAR_CODE]) for byte in range(256)
)
_CLIPPED = bytes(min(byte, OTHER_CHAR_CODE) for byte in range(256))
_CONTINUATIONS = bytes(range(0x80, 0xC0))
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_PUNCTUATION = string.punctuation.encode()
# Number of upcoming characters per example to consider when deciding whether to extend a stem by one character.
_LOOKAHEAD = 64

# The subtree below a prefix tree state: (symbol sequence, position, count) for each sequence that passes through it.
_Subtree = list[tuple[bytes, int, int]]


def characters(text: str) -> bytes:
    """Encode text as one byte per code point, mapping non-ASCII characters to ``OTHER_CHAR_CODE``."""
    return text.encode().translate(_CLIPPED, _CONTINUATIONS)


class Automaton(NamedTuple):
    """A model of strings that consist of the literal ``stem`` followed by a path from state 0.

    In a state, a character of class ``symbol`` has log2 probability ``bits[state][symbol]`` and transitions to
    ``moves[state][symbol]``. Each length in ``[lengths[i], lengths[i + 1])`` has log2 probability ``length_bits[i]``,
    which includes the stem's share of the examples. The capture group of ``pattern`` matches candidate strings.
    """

    stem: bytes
    moves: list[list[int]]
    bits: list[list[float]]
    lengths: list[int]
    length_bits: list[float]
    pattern: bytes

    def log2_probabilities(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the log2 probability of each exact string, or negative infinity if it cannot be generated."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        log_probs = np.append(-np.inf, self.length_bits)[
            np.searchsorted(self.lengths, sizes, "right")
        ]
        joined = b"".join(strings)
        end_offsets = np.cumsum(sizes)
        chars, symbols = (
            np.frombuffer(data, np.uint8)
            for data in (joined, joined.translate(_SYMBOL_TABLE))
        )
        transitions = np.array(self.moves)
        char_log_probs = np.array(self.bits)
        states = np.zeros(len(strings), np.int64)
        # Advance all strings in lockstep until each has ended or reached zero probability.
        active = np.flatnonzero((log_probs > -np.inf) & (sizes > 0))
        depth = 0
        while len(active):
            positions = end_offsets[active] - sizes[active] + depth
            if depth < len(self.stem):
                log_probs[active[chars[positions] != self.stem[depth]]] = -np.inf
            else:
                log_probs[active] += char_log_probs[states[active], symbols[positions]]
                states[active] = transitions[states[active], symbols[positions]]
            depth += 1
            active = active[(log_probs[active] > -np.inf) & (sizes[active] > depth)]
        return log_probs


def infer_automata(examples: Sequence[bytes]) -> list[Automaton]:
    """Infer one automaton per stem from distinct, non-empty examples. Together they form a single distribution."""
    automata = []
    for stem, group in sorted(_group_by_stem(examples).items()):
        transitions, counts = _merge_states(
            example[len(stem) :].translate(_SYMBOL_TABLE) for example in group
        )
        class_sizes = np.array([len(members) for members in CHARACTER_CLASSES])
        lengths, length_probs = _estimate_length_distribution(
            [len(example) for example in group], max(1, len(stem))
        )
        with np.errstate(divide="ignore"):
            char_log_probs = np.log2(
                counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) / class_sizes
            )
            length_log_probs = np.log2(
                np.array(length_probs) * len(group) / len(examples)
            )
        automata.append(
            Automaton(
                stem,
                transitions,
                char_log_probs.tolist(),
                lengths,
                length_log_probs.tolist(),
                _build_candidate_pattern(group),
            )
        )
    return automata


def _group_by_stem(examples: Sequence[bytes]) -> dict[bytes, list[bytes]]:
    """Group examples by the longest prefix that each shares with a statistically significant number of others."""
    groups = defaultdict(list)
    stack = [(b"", examples)]
    while stack:
        stem, stem_examples = stack.pop()
        branches, depth = defaultdict(list), len(stem)
        for example in stem_examples:
            branches[example[depth : depth + 1]].append(example)
        background = b"".join(
            example[depth : depth + _LOOKAHEAD] for example in stem_examples
        )
        groups[stem] += branches.pop(b"", [])
        for char, branch in branches.items():
            shared_prefix = commonprefix(
                [example[depth : depth + _LOOKAHEAD] for example in branch]
            )
            char_prob, *lookahead_probs = (
                background.count(byte) / len(background) for byte in shared_prefix
            )
            if char.isalnum():
                char_class = CHARACTER_CLASSES[_CHAR_TO_CLASS[char[0]]]
                class_count = sum(
                    len(branches.get(member.encode(), ())) for member in char_class
                )
                char_prob = max(
                    char_prob, class_count / len(stem_examples) / len(char_class)
                )
            log_p_value = _log_chernoff_bound(
                len(branch), len(stem_examples), char_prob
            ) + (len(branch) - 1) * sum(map(math.log, lookahead_probs))
            if log_p_value < math.log(STEM_SIGNIFICANCE):
                stack.append((stem + char, branch))
            else:
                groups[stem] += branch
    return {stem: group for stem, group in groups.items() if group}


def _log_chernoff_bound(successes: int, trials: int, success_prob: float) -> float:
    """Return the log of the Chernoff bound on the probability of at least ``successes`` in ``trials``."""
    outcomes = (successes, success_prob), (trials - successes, 1 - success_prob)
    return (
        sum(n * math.log(trials * p / n) for n, p in outcomes if n)
        if successes > success_prob * trials
        else 0
    )


def _merge_states(sequences: Iterable[bytes]) -> tuple[list[list[int]], np.ndarray]:
    """Return the transition table and transition counts of the merged prefix tree.

    States are processed from the root outwards, most frequent first. Each is merged into the most frequent retained
    state with a compatible suffix distribution, or else is retained itself. Only retained states are materialized,
    so examples of any length fit in memory.
    """
    counts = [Counter()]
    transitions = [{}]
    frontier = defaultdict(list)

    def fold_subtree(subtree: _Subtree, target_state: int) -> None:
        for sequence, start, count in subtree:
            state = target_state
            for position in range(start, len(sequence)):
                counts[state][sequence[position]] += count
                if sequence[position] not in transitions[state]:
                    frontier[state, sequence[position]].append(
                        (sequence, position + 1, count)
                    )
                    break
                state = transitions[state][sequence[position]]

    fold_subtree(
        [(sequence, 0, count) for sequence, count in Counter(sequences).items()],
        target_state=0,
    )
    while frontier:
        parent, symbol = max(frontier, key=lambda edge: counts[edge[0]][edge[1]])
        subtree, states_by_frequency = frontier.pop((parent, symbol)), sorted(
            range(len(counts)), key=lambda n: -counts[n].total()
        )
        merge_target = next(
            (
                state
                for state in states_by_frequency
                if _are_states_compatible(state, subtree, counts, transitions)
            ),
            len(counts),
        )
        if merge_target == len(counts):
            counts.append(Counter())
            transitions.append({})
        transitions[parent][symbol] = merge_target
        fold_subtree(subtree, merge_target)
    symbols = range(len(CHARACTER_CLASSES))
    return [[row.get(s, 0) for s in symbols] for row in transitions], np.array(
        [[row[s] for s in symbols] for row in counts]
    )


def _are_states_compatible(
    target_state: int,
    subtree: _Subtree,
    counts: list[Counter],
    transitions: list[dict[int, int]],
) -> bool:
    """Check that symbol frequencies agree within the Hoeffding bound, at this state and after every shared suffix."""
    stack = [(target_state, subtree)]
    tolerance = math.sqrt(math.log(2 / MERGE_SIGNIFICANCE) / 2)
    while stack:
        state, subtree = stack.pop()
        subtree_counts, children = Counter(), defaultdict(list)
        for sequence, position, count in subtree:
            if position < len(sequence):
                subtree_counts[sequence[position]] += count
                children[sequence[position]].append((sequence, position + 1, count))
        state_visits, subtree_visits = counts[state].total(), subtree_counts.total()
        # Visit counts never grow with depth, so prune once they are too low to show a significant difference.
        if subtree_visits <= tolerance**2:
            continue
        bound = tolerance * (state_visits**-0.5 + subtree_visits**-0.5)
        if any(
            abs(counts[state][s] / state_visits - subtree_counts[s] / subtree_visits)
            > bound
            for s in counts[state] | subtree_counts
        ):
            return False
        stack += [
            (transitions[state][s], child)
            for s, child in children.items()
            if s in transitions[state]
        ]
    return True


def _estimate_length_distribution(
    lengths: list[int], min_length: int
) -> tuple[list[int], list[float]]:
    """Return a piecewise-constant length distribution as breakpoints and the probability starting at each.

    Following Good-Turing smoothing, unseen lengths get roughly the probability mass of those seen once. A fixed-length
    format therefore allows no other length, while a variable-length one allows those in between and slightly beyond.
    """
    length_counts = Counter(lengths)
    unseen_mass = list(length_counts.values()).count(1) / len(lengths)
    margin = math.ceil(unseen_mass * (max(length_counts) - min(length_counts)))
    support = range(
        max(min_length, min(length_counts) - margin), max(length_counts) + margin + 1
    )
    breakpoints = sorted(
        {
            support.start,
            support.stop,
            *length_counts,
            *(length + 1 for length in length_counts),
        }
    )
    return breakpoints, [
        (1 - unseen_mass) * length_counts[n] / len(lengths)
        + unseen_mass * (n in support) / len(support)
        for n in breakpoints
    ]


def _build_candidate_pattern(examples: list[bytes]) -> bytes:
    """Build a regex for alphanumeric runs, with other characters only where examples have them: first, inside or last."""

    def build_char_class(
        parts: Iterable[bytes], base_chars: bytes = b"A-Za-z0-9"
    ) -> bytes:
        members = base_chars + re.escape(
            bytes(sorted(set(b"".join(parts).translate(None, _ALPHANUMERIC))))
        )
        return b"[%s]" % members if members else b"(?:)"

    bodies = [example.rstrip(_PUNCTUATION) for example in examples]
    first = build_char_class(example[:1] for example in examples)
    last = build_char_class(body[-1:] for body in bodies)
    padding = build_char_class(
        (example[len(body) :] for example, body in zip(examples, bodies)),
        base_chars=b"",
    )
    # Consume the entire run, however much of it the group captures, to keep the search linear.
    return b"(?=(%s(?:%s*%s)?%s*)).%s*" % (
        first,
        build_char_class(bodies),
        last,
        padding,
        build_char_class(bodies),
    )
