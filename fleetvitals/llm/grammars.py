"""Infer a probabilistic automaton that models the format of a set of strings.

Implements ALERGIA (Carrasco and Oncina, "Learning stochastic regular grammars by means of a state
merging method", 1994). States emit single characters, so fixed prefixes are learned. Transitions
use character classes, so random strings share enough of the prefix tree for statistical testing.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from fleetvitals.llm.batches import compute_offsets

# Character classes. Two implicit classes follow: all other bytes, then end of string.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "-_",
    "+/",
)
_END_SYMBOL = 256
_CLASS_BY_SYMBOL = [
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars),
        len(_CHAR_CLASSES),
    )
    for byte in range(_END_SYMBOL)
] + [len(_CHAR_CLASSES) + 1]

# Pseudocounts added to a state's observed counts, per class and per symbol within a class.
_CLASS_SMOOTHING = 0.02
_SYMBOL_SMOOTHING = 0.5

# With fewer strings than this, a scalar loop is faster than vectorized scoring.
_MIN_VECTORIZED_BATCH = 32


@dataclass(frozen=True)
class Automaton:
    """Log probabilities and transitions, indexed by state and symbol. The start state is 0."""

    log_chances: np.ndarray
    successors: np.ndarray

    def log_likelihoods(self, strings: Sequence[bytes]) -> np.ndarray:
        """Return the natural log probability of each complete string."""
        symbols = np.frombuffer(b"".join(strings), np.uint8)
        offsets = compute_offsets([len(text) for text in strings])
        positions, ends = offsets[:-1].copy(), offsets[1:]
        states = np.zeros(len(strings), np.int64)
        log_probs = np.zeros(len(strings))
        active = np.flatnonzero(positions < ends)
        while len(active) >= _MIN_VECTORIZED_BATCH:
            transition_indices = (
                states[active] * (_END_SYMBOL + 1) + symbols[positions[active]]
            )
            log_probs[active] += self.log_chances.ravel()[transition_indices]
            states[active] = self.successors.ravel()[transition_indices]
            positions[active] += 1
            active = active[positions[active] < ends[active]]
        for index in active:
            state, log_prob = int(states[index]), 0.0
            for symbol in symbols[positions[index] : ends[index]].tobytes():
                log_prob += self.log_chances.item(state, symbol)
                state = self.successors.item(state, symbol)
            states[index] = state
            log_probs[index] += log_prob
        return log_probs + self.log_chances[states, _END_SYMBOL]


class _State:
    __slots__ = ("visits", "emitted", "next")

    def __init__(self) -> None:
        self.visits = 0
        self.emitted: Counter[int] = Counter()
        self.next: dict[int, _State] = {}

    def counts(self) -> np.ndarray:
        return np.bincount(
            list(self.emitted), list(self.emitted.values()), _END_SYMBOL + 1
        )

    def log_chances(self) -> np.ndarray:
        symbol_counts = self.counts() + _SYMBOL_SMOOTHING
        class_counts = np.bincount(_CLASS_BY_SYMBOL, self.counts()) + _CLASS_SMOOTHING
        class_scale = (
            class_counts
            / class_counts.sum()
            / np.bincount(_CLASS_BY_SYMBOL, symbol_counts)
        )
        return np.log(symbol_counts * class_scale[_CLASS_BY_SYMBOL])


def infer_automaton(examples: Iterable[bytes], significance: float = 0.05) -> Automaton:
    """Infer an automaton by merging prefix tree states that a Hoeffding test cannot distinguish.

    Each step merges the most visited frontier state into the compatible red (confirmed) state that
    maximizes its likelihood, or promotes it to red if there is none. Requires at least one example.
    """
    red_states = [_build_prefix_tree(examples)]
    while frontier := [
        (state, parent, char_class)
        for parent in red_states
        for char_class, state in parent.next.items()
        if state not in red_states
    ]:
        state, parent, char_class = max(frontier, key=lambda entry: entry[0].visits)
        compatible_states = [
            other for other in red_states if _are_compatible(other, state, significance)
        ]
        if compatible_states:
            parent.next[char_class] = max(
                compatible_states,
                key=lambda other: state.counts() @ other.log_chances(),
            )
            _merge_subtree(state, parent.next[char_class])
        else:
            red_states.append(state)

    fallback_state = max(red_states, key=lambda state: state.visits)
    index_by_state = {state: index for index, state in enumerate(red_states)}
    return Automaton(
        np.array([state.log_chances() for state in red_states]),
        np.array(
            [
                [
                    index_by_state[state.next.get(char_class, fallback_state)]
                    for char_class in _CLASS_BY_SYMBOL
                ]
                for state in red_states
            ]
        ),
    )


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, _END_SYMBOL):
            state.visits += 1
            state.emitted[symbol] += 1
            if symbol != _END_SYMBOL:
                char_class = _CLASS_BY_SYMBOL[symbol]
                state = state.next.get(char_class) or state.next.setdefault(
                    char_class, _State()
                )
    return root


def _are_compatible(red_state: _State, candidate: _State, significance: float) -> bool:
    """Check if two states and their matching successors have similar symbol and class frequencies."""
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(red_state, candidate)]
    while stack:
        left, right = stack.pop()
        tolerance = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        freq_diff = left.counts() / left.visits - right.counts() / right.visits
        if (
            max(
                abs(freq_diff).max(),
                abs(np.bincount(_CLASS_BY_SYMBOL, freq_diff)).max(),
            )
            > tolerance
        ):
            return False
        stack += [
            (left.next[char_class], child)
            for char_class, child in right.next.items()
            if char_class in left.next and child.visits > hoeffding_factor**2
        ]
    return True


def _merge_subtree(subtree: _State, target: _State) -> None:
    """Merge a prefix subtree's counts and transitions into ``target`` and its successors."""
    stack = [(subtree, target)]
    while stack:
        source, target = stack.pop()
        target.visits += source.visits
        target.emitted.update(source.emitted)
        for char_class, child in source.next.items():
            if target.next.setdefault(char_class, child) is not child:
                stack.append((child, target.next[char_class]))
