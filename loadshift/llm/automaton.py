"""Generalised suffix automaton over multiple sequences (Blumer et al., 1985)."""

from collections.abc import Hashable, Iterable
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every substring of its input sequences. State 0 is the initial state.

    Fields are indexed by state: ``moves`` holds its transitions by symbol, ``link`` its suffix link, ``length``
    the length of its longest string, and ``first`` the lowest owner ID of any sequence containing its strings.
    """

    moves: list[dict[Hashable, int]]
    link: list[int]
    length: list[int]
    first: list[int]


def build_automaton(
    sequences: Iterable[tuple[int, Iterable[Hashable]]],
) -> SuffixAutomaton:
    """Build a suffix automaton from ``(owner_id, symbols)`` pairs, which must be in ascending ID order."""
    transitions, link, length, first_owner = automaton = SuffixAutomaton(
        [{}], [-1], [0], [0]
    )

    def get_or_clone_target(state: int, symbol: Hashable) -> int:
        """Return the transition's target state, cloning it if it also represents longer strings."""
        target = transitions[state][symbol]
        if length[target] == length[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_owner.append(first_owner[target])
        link[target] = clone
        while state >= 0 and transitions[state][symbol] == target:
            transitions[state][symbol] = clone
            state = link[state]
        return clone

    for owner_id, symbols in sequences:
        last = 0
        for symbol in symbols:
            if symbol in transitions[last]:
                last = get_or_clone_target(last, symbol)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            first_owner.append(owner_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, symbol)
    return automaton


def matching_statistics(
    automaton: SuffixAutomaton, symbols: Iterable[Hashable], before: int
) -> list[int]:
    """Return the longest match length ending at each position, among sequences with owner ID below ``before``."""
    transitions, link, length, first_owner = automaton
    match_lengths = []
    state = match_length = 0
    for symbol in symbols:
        while True:
            target = transitions[state].get(symbol)
            if target is not None and first_owner[target] < before:
                state, match_length = target, match_length + 1
                break
            if state == 0:
                break
            state = link[state]
            match_length = length[state]
        match_lengths.append(match_length)
    return match_lengths
