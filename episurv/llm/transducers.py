"""Weighted finite-state transducers that emit one output symbol per input symbol (Mohri, 1997).

Weights are multiplied along a path and summed across paths.
"""

from collections.abc import Collection, Hashable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

State = Hashable


class Arc(NamedTuple):
    """A transition to state ``to`` that emits ``output``."""

    output: int
    to: State
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with ``arcs`` keyed by (state, input symbol). Missing keys default to an identity self-loop."""

    start: State
    arcs: Mapping[tuple[State, int], Sequence[Arc]]
    final_weights: Mapping[State, float]

    def moves(self, state: State, symbol: int) -> Sequence[Arc]:
        """Return the outgoing arcs for a state and input symbol."""
        return self.arcs.get((state, symbol), [Arc(symbol, state)])

    def compose(self, other: "Transducer", alphabet: Collection[int]) -> "Transducer":
        """Return the composition that feeds this transducer's output to ``other``. Only reachable states are built."""
        start = (self.start, other.start)
        arcs, final_weights, stack = {}, {}, [start]
        while stack:
            left_state, right_state = pair = stack.pop()
            if pair in final_weights:
                continue
            final_weights[pair] = (
                self.final_weights[left_state] * other.final_weights[right_state]
            )
            for symbol in alphabet:
                arcs[pair, symbol] = [
                    Arc(
                        right_arc.output,
                        (left_arc.to, right_arc.to),
                        left_arc.weight * right_arc.weight,
                    )
                    for left_arc in self.moves(left_state, symbol)
                    for right_arc in other.moves(right_state, left_arc.output)
                ]
                stack += [arc.to for arc in arcs[pair, symbol]]
        return Transducer(start, arcs, final_weights)


class PathScorer:
    """A transducer compiled to transition tables, for running the forward algorithm on a batch of sequences."""

    def __init__(
        self,
        transducer: Transducer,
        alphabet: Sequence[int],
        match_symbols: Collection[int],
    ) -> None:
        """Build the transition tables. ``alphabet`` must be numbered from 0.

        An arc that emits one of ``match_symbols`` is also multiplied by the weight of its input.
        """
        state_ids = {
            state: state_id for state_id, state in enumerate(transducer.final_weights)
        }
        self._start = state_ids[transducer.start]
        self._final_weights = np.array(list(transducer.final_weights.values()))
        shape = (
            len(state_ids),
            len(alphabet),
            max(map(len, transducer.arcs.values()), default=1),
        )
        self._to = np.zeros(shape, np.int32)
        self._weights = np.zeros(shape)
        self._marks = np.zeros(shape, bool)
        for state, state_id in state_ids.items():
            for symbol in alphabet:
                for arc_idx, arc in enumerate(transducer.moves(state, symbol)):
                    idx = state_id, symbol, arc_idx
                    self._to[idx], self._weights[idx], self._marks[idx] = (
                        state_ids[arc.to],
                        arc.weight,
                        arc.output in match_symbols,
                    )
        self.can_mark = self._marks.any(axis=(0, 2))

    def weigh(
        self,
        symbols: np.ndarray,
        weights: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the total path weight for each given range of the weighted ``symbols``.

        Only the active states of each sequence are stored, each with the summed weight of the paths that reach it.
        """
        totals = np.zeros(len(starts))
        state_count = len(self._final_weights)
        seq_ids = np.arange(len(starts))
        states = np.full(len(starts), self._start)
        forward = np.ones(len(starts))
        for step in range(lengths.max(initial=0) + 1):
            ended = lengths[seq_ids] == step
            np.add.at(
                totals,
                seq_ids[ended],
                forward[ended] * self._final_weights[states[ended]],
            )
            seq_ids = seq_ids[~ended]
            states = states[~ended]
            forward = forward[~ended]
            positions = starts[seq_ids] + step
            arcs = states, symbols[positions]
            scores = (
                forward[:, None]
                * self._weights[arcs]
                * np.where(self._marks[arcs], weights[positions, None], 1)
            )
            active_keys, inverse = np.unique_inverse(
                (seq_ids[:, None] * state_count + self._to[arcs])[scores > 0]
            )
            (seq_ids, states), forward = np.divmod(
                active_keys, state_count
            ), np.bincount(inverse, scores[scores > 0])
        return totals
