"""Probabilistic automata learned from example strings by state merging (ALERGIA; Carrasco and Oncina 1994)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

END = ""


@dataclass(eq=False)
class _State:
    """An automaton state with its next-symbol counts (including ``END``) and outgoing transitions."""

    counts: Counter[str] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)
    visits: int = 0


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, END):
            state.counts[symbol] += 1
            state.visits += 1
            if symbol != END:
                state.children[symbol] = state.children.get(symbol) or _State()
                state = state.children[symbol]
    return root


def _are_compatible(existing: _State, candidate: _State, significance: float) -> bool:
    """Check that the symbol frequencies of both states and their common successors agree within the Hoeffding bound."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    stack = [(existing, candidate)]
    while stack:
        left, right = stack.pop()
        bound = bound_factor * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            for symbol in left.counts.keys() | right.counts.keys():
                if (
                    abs(
                        left.counts[symbol] / left.visits
                        - right.counts[symbol] / right.visits
                    )
                    > bound
                ):
                    return False
        if right.visits > bound_factor**2:
            stack += [
                (left.children[sym], child)
                for sym, child in right.children.items()
                if sym in left.children
            ]
    return True


def _merge_score(state: _State, candidate: _State) -> float:
    """Return the log-likelihood of the candidate's counts under ``state``, used to rank compatible states."""
    return sum(
        count * math.log((state.counts[symbol] + 0.01) / (state.visits + 1))
        for symbol, count in candidate.counts.items()
    )


def _merge_states(existing: _State, candidate: _State) -> None:
    """Fold the subtree rooted at ``candidate`` into ``existing``, keeping the automaton deterministic."""
    stack = [(existing, candidate)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        target.visits += source.visits
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


@dataclass(frozen=True)
class Automaton:
    """A probabilistic deterministic finite automaton.

    For each state, ``transitions`` maps observed symbols to their log2 probability and next state, and
    ``unseen`` holds the log2 probability of any other symbol.
    """

    transitions: list[dict[str, tuple[float, int]]]
    unseen: list[float]

    @classmethod
    def learn(
        cls,
        examples: Iterable[str],
        symbols: int,
        smoothing: float,
        significance: float = 0.01,
    ) -> Automaton:
        """Learn an automaton by merging prefix tree states, most visited first.

        ``symbols`` is the alphabet size. ``smoothing`` is a pseudocount added to every symbol and to ``END``.
        """
        states = [_build_prefix_tree(examples)]
        while frontier := [
            (state, sym)
            for state in states
            for sym, dst in state.children.items()
            if dst not in states
        ]:
            parent, symbol = max(
                frontier, key=lambda edge: edge[0].children[edge[1]].visits
            )
            candidate = parent.children[symbol]
            if matches := [
                state
                for state in states
                if _are_compatible(state, candidate, significance)
            ]:
                parent.children[symbol] = max(
                    matches, key=lambda state: _merge_score(state, candidate)
                )
                _merge_states(parent.children[symbol], candidate)
            else:
                states.append(candidate)

        def log_probability(state: _State, count: int) -> float:
            return math.log2(
                (count + smoothing) / (state.visits + smoothing * (symbols + 1))
            )

        transitions = [
            {
                symbol: (
                    log_probability(state, count),
                    states.index(state.children.get(symbol, state)),
                )
                for symbol, count in state.counts.items()
            }
            for state in states
        ]
        return cls(transitions, [log_probability(state, 0) for state in states])

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of the whole string. An unseen symbol leaves the state unchanged."""
        state, total = 0, 0.0
        for symbol in (*text, END):
            log_prob, state = self.transitions[state].get(symbol) or (
                self.unseen[state],
                state,
            )
            total += log_prob
        return total
