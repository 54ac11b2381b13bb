"""Pattern grammar for abusive clauses, composed of five weighted finite-state transducers.

The transducers read a clause as a sequence of word classes and rewrite it symbol by symbol. The insult and threat
transducers select the head word of a match; the target, negation and reported-speech transducers score its context.
Weights are log odds summed along a path, and a clause's score is the weight of its best path.
"""

import functools
import math
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

SYMBOLS = WORD, INSULT, HARM, INTENT, TARGET, NEGATION, REPORT, QUOTE, PAUSE, HEAD = (
    range(10)
)

# Each arc is (next state, output symbol, weight).
Arcs = Iterable[tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """A weighted transducer that emits one output symbol per input symbol."""

    start: Hashable
    arcs: Callable[[Hashable, int], Arcs]
    accepts: Callable[[Hashable], bool] = lambda state: True

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def arcs(state: tuple, symbol: int) -> Arcs:
            for next_state, intermediate, weight in self.arcs(state[0], symbol):
                for other_next_state, output, other_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield (next_state, other_next_state), output, weight + other_weight

        return Transducer(
            (self.start, other.start),
            arcs,
            lambda s: self.accepts(s[0]) and other.accepts(s[1]),
        )


@dataclass(frozen=True)
class Grammar:
    """Pattern weights and the context window, ``reach``: the number of words within which a cue affects a head."""

    harm_without_intent: float = -4.0
    target: float = 2.5
    negated: float = -9.0
    reported: float = -8.0
    reach: int = 3

    def _reach_left(self, remaining: int, symbol: int, cue: int) -> int:
        """Return the number of words left in the cue's scope after ``symbol``. A pause ends the scope."""
        return (
            self.reach
            if symbol == cue
            else 0 if symbol == PAUSE else max(remaining - 1, 0)
        )

    def insults(self) -> Transducer:
        """Build the transducer that marks each insult as a candidate head."""

        def arcs(state: None, symbol: int) -> Arcs:
            yield state, symbol, 0.0
            if symbol == INSULT:
                yield state, HEAD, 0.0

        return Transducer(None, arcs)

    def threats(self) -> Transducer:
        """Build the transducer that marks each harm word as a candidate head.

        The match is penalized unless the word follows an intent cue, as in "will hurt".
        """

        def arcs(remaining: int, symbol: int) -> Arcs:
            next_state = self._reach_left(remaining, symbol, INTENT)
            yield next_state, symbol, 0.0
            if symbol == HARM:
                yield next_state, HEAD, 0.0 if remaining else self.harm_without_intent

        return Transducer(0, arcs)

    def targets(self) -> Transducer:
        """Build the transducer that requires exactly one head and boosts clauses that address someone."""

        def arcs(state: tuple[bool, bool], symbol: int) -> Arcs:
            has_head, has_target = state
            if not (has_head and symbol == HEAD):
                weight = self.target if symbol == TARGET and not has_target else 0.0
                yield (
                    has_head or symbol == HEAD,
                    has_target or symbol == TARGET,
                ), symbol, weight

        return Transducer((False, False), arcs, lambda state: state[0])

    def negations(self) -> Transducer:
        """Build the transducer that penalizes a head shortly after a negation, as in "not an idiot"."""

        def arcs(scope: int, symbol: int) -> Arcs:
            yield self._reach_left(scope, symbol, NEGATION), symbol, (
                self.negated if scope and symbol == HEAD else 0.0
            )

        return Transducer(0, arcs)

    def reports(self) -> Transducer:
        """Build the transducer that penalizes reported speech: a head after a reporting verb or inside quotes."""

        def arcs(state: tuple[bool, bool], symbol: int) -> Arcs:
            is_reported, in_quotes = state
            weight = (
                self.reported if symbol == HEAD and (is_reported or in_quotes) else 0.0
            )
            yield (
                is_reported or symbol == REPORT,
                in_quotes != (symbol == QUOTE),
            ), symbol, weight

        return Transducer((False, False), arcs)

    def composed(self) -> Transducer:
        """Compose all five transducers into a cascade."""
        return (
            self.insults()
            .then(self.threats())
            .then(self.targets())
            .then(self.negations())
            .then(self.reports())
        )


class Matcher:
    """A transducer compiled into a transition table over its reachable states."""

    def __init__(self, transducer: Transducer):
        states, self._arcs = [transducer.start], []
        for state in states:
            row = [list(transducer.arcs(state, symbol)) for symbol in SYMBOLS]
            states += dict.fromkeys(
                dst for arcs in row for dst, _, _ in arcs if dst not in states
            )
            self._arcs.append(
                [
                    [
                        (states.index(dst), out == HEAD, weight)
                        for dst, out, weight in arcs
                    ]
                    for arcs in row
                ]
            )
        self._accepting = [transducer.accepts(state) for state in states]

    def best_weight(self, symbols: Sequence[int], strengths: Sequence[float]) -> float:
        """Return the weight of the best accepting path, including its head's strength, or -inf if there is none."""
        scores = {0: 0.0}
        for symbol, strength in zip(symbols, strengths):
            prev_scores, scores = scores, {}
            for state, path_weight in prev_scores.items():
                for dst, is_head, weight in self._arcs[state][symbol]:
                    scores[dst] = max(
                        scores.get(dst, -math.inf),
                        path_weight + weight + is_head * strength,
                    )
        return max(
            (weight for state, weight in scores.items() if self._accepting[state]),
            default=-math.inf,
        )


@functools.cache
def matcher(grammar: Grammar) -> Matcher:
    """Return the matcher for the composed grammar, cached per process."""
    return Matcher(grammar.composed())
