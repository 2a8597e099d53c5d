"""Weighted finite-state grammar for detecting abusive clauses.

Five small transducers rewrite a clause's word classes in sequence. They are composed into a single
transition table, and running it over a clause sums the weights of all abusive patterns found.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

# Word classes. END terminates a clause, and SPEAKER is a first-person pronoun.
CLASSES = range(12)
(
    OTHER,
    END,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    OPEN_QUOTE,
    CLOSE_QUOTE,
    COMMA,
    SPEAKER,
) = CLASSES
PUNCTUATION = (END, OPEN_QUOTE, CLOSE_QUOTE, COMMA)
# Internal symbols, produced only by transducers.
NEUTRAL, THREAT, AIMED_INSULT, AIMED_THREAT, AIMED_HARM = range(12, 17)

# Scope of each cue, in words.
NEGATION_REACH = 3
INTENT_REACH = 3
TARGET_REACH = 4


@dataclass(frozen=True)
class GrammarWeights:
    """Pattern weights, relative to an untargeted insult. The last three fields are multipliers."""

    insult: float = 1.0
    threat: float = 1.0
    aimed_harm: float = 0.25
    aimed: float = 3.0
    negated: float = 0.2
    reported: float = 0.25


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]

    def then(self, other: Transducer) -> Transducer:
        """Compose two transducers, feeding this one's output to ``other`` and multiplying their weights."""

        def step(state: tuple, symbol: int) -> tuple[tuple, int, float]:
            first_state, intermediate, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(state[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def table(self) -> list[list[tuple[int, float]]]:
        """Return the next state and weight for each reachable state and word class. State 0 is the start state."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            transitions = [self.step(state, symbol) for symbol in CLASSES]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            rows.append(
                [
                    (state_ids[next_state], weight)
                    for next_state, _, weight in transitions
                ]
            )
        return rows


def build_transition_table(
    weights: GrammarWeights = GrammarWeights(),
) -> list[list[tuple[int, float]]]:
    """Compose the grammar's transducers into a single transition table."""
    factories = (reported_speech, negation, threat, target, insult)
    return reduce(Transducer.then, (factory(weights) for factory in factories)).table()


def score_clause(table: list[list[tuple[int, float]]], classes: Iterable[int]) -> float:
    state, total = 0, 0.0
    for symbol in classes:
        state, weight = table[state][symbol]
        total += weight
    return total


def reported_speech(weights: GrammarWeights) -> Transducer:
    """Down-weight text in quotes or after a reporting verb, unless the verb directly follows a first-person pronoun."""

    def step(
        state: tuple[bool, bool], symbol: int
    ) -> tuple[tuple[bool, bool], int, float]:
        in_report, after_speaker = state
        starts_report = symbol == OPEN_QUOTE or (symbol == REPORT and not after_speaker)
        in_report = starts_report or (in_report and symbol not in (CLOSE_QUOTE, END))
        return (
            (in_report, symbol == SPEAKER),
            symbol,
            weights.reported if in_report else 1.0,
        )

    return Transducer((False, False), step)


def negation(weights: GrammarWeights) -> Transducer:
    """Down-weight the words after a negation. Harm and intent words extend the scope to cover their target.

    A pronoun or intent word after a comma starts a new statement, which ends the negation's scope.
    """

    def step(
        state: tuple[int, bool], symbol: int
    ) -> tuple[tuple[int, bool], int, float]:
        countdown, after_comma = state
        if after_comma and symbol in (SPEAKER, TARGET, INTENT):
            countdown = 0
        should_reset = symbol == NEGATION or (
            countdown > 0 and symbol in (HARM, INTENT)
        )
        next_countdown = _update_countdown(
            countdown, symbol, should_reset, NEGATION_REACH
        )
        return (
            (next_countdown, symbol == COMMA),
            symbol,
            weights.negated if countdown else 1.0,
        )

    return Transducer((0, False), step)


def threat(weights: GrammarWeights) -> Transducer:
    """Rewrite a harm verb that follows an intent word as a threat."""

    def step(countdown: int, symbol: int) -> tuple[int, int, float]:
        output = THREAT if countdown and symbol == HARM else symbol
        return (
            _update_countdown(countdown, symbol, symbol == INTENT, INTENT_REACH),
            output,
            1.0,
        )

    return Transducer(0, step)


def target(weights: GrammarWeights) -> Transducer:
    """Mark targeted abuse: an insult after a target pronoun, or a target pronoun after a threat or harm verb."""
    rewrite_rules = {
        (TARGET, INSULT): AIMED_INSULT,
        (THREAT, TARGET): AIMED_THREAT,
        (HARM, TARGET): AIMED_HARM,
    }

    def step(state: tuple[int, int], symbol: int) -> tuple[tuple[int, int], int, float]:
        cue, countdown = state
        output = rewrite_rules.get((cue, symbol), symbol)
        is_cue = symbol in (TARGET, THREAT, HARM)
        countdown = _update_countdown(countdown, symbol, is_cue, TARGET_REACH)
        cue = symbol if is_cue else cue if countdown else NEUTRAL
        return (cue, countdown), output, weights.aimed if output != symbol else 1.0

    return Transducer((NEUTRAL, 0), step)


def insult(weights: GrammarWeights) -> Transducer:
    """Assign base weights to insults and to targeted threats and harm. All other symbols get zero."""
    symbol_weights = {
        INSULT: weights.insult,
        AIMED_INSULT: weights.insult,
        AIMED_THREAT: weights.threat,
        AIMED_HARM: weights.aimed_harm,
    }
    return Transducer(
        None, lambda state, symbol: (state, symbol, symbol_weights.get(symbol, 0.0))
    )


def _update_countdown(
    countdown: int, symbol: int, should_reset: bool, scope: int
) -> int:
    return (
        scope
        if should_reset
        else (
            0
            if symbol == END
            else countdown if symbol == COMMA else max(countdown - 1, 0)
        )
    )
