"""Search for many terms at once: a tree of their letters with links to the
longest ending that is itself the beginning of a term."""

from __future__ import annotations

from collections import Counter, deque
from typing import NamedTuple


class Automaton(NamedTuple):
    steps: list[dict[str, int]]
    fallback: list[int]
    found: list[list[str]]


def build(terms: list[str]) -> Automaton:
    """``found`` lists, per state, all terms that end there."""
    machine = Automaton([{}], [0], [[]])
    for term in terms:
        state = 0
        for letter in term:
            if letter not in machine.steps[state]:
                machine.steps[state][letter] = len(machine.steps)
                for column, empty in zip(machine, ({}, 0, [])):
                    column.append(empty)
            state = machine.steps[state][letter]
        machine.found[state].append(term)
    waiting = deque(machine.steps[0].values())
    while waiting:
        state = waiting.popleft()
        for letter, following in machine.steps[state].items():
            shorter = step(machine, machine.fallback[state], letter)
            machine.fallback[following] = shorter
            machine.found[following].extend(machine.found[shorter])
            waiting.append(following)
    return machine


def step(machine: Automaton, state: int, letter: str) -> int:
    """The state after ``letter``."""
    while state and letter not in machine.steps[state]:
        state = machine.fallback[state]
    return machine.steps[state].get(letter, 0)


def count(machine: Automaton, text: str) -> Counter[str]:
    """How often each term occurs in ``text``, overlaps included."""
    counts: Counter[str] = Counter()
    state = 0
    for letter in text:
        state = step(machine, state, letter)
        if machine.found[state]:
            counts.update(machine.found[state])
    return counts
