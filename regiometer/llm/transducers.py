"""Deterministic weighted finite-state transducers, with weights multiplied along a path."""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    target: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer with initial state `start` and transition function `step(state, symbol)`."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def step(states: tuple, symbol: Hashable) -> Arc:
            first = self.step(states[0], symbol)
            second = other.step(states[1], first.output)
            return Arc(
                (first.target, second.target),
                second.output,
                first.weight * second.weight,
            )

        return Transducer((self.start, other.start), step)

    def tabulate(self, alphabet: Iterable[Hashable]) -> list[dict[Hashable, Arc]]:
        """Build the transition table for all reachable states, numbering the start state 0."""
        alphabet, states, table = list(alphabet), [self.start], []
        while len(table) < len(states):
            arcs = {
                symbol: self.step(states[len(table)], symbol) for symbol in alphabet
            }
            states += dict.fromkeys(
                a.target for a in arcs.values() if a.target not in states
            )
            table.append(
                {s: a._replace(target=states.index(a.target)) for s, a in arcs.items()}
            )
        return table
