"""Shortest paths through a layered lattice using the auction algorithm (Bertsekas 1991).

Each node has a price that never exceeds any outgoing arc's bid: the arc's cost plus the price of its head. The
algorithm maintains a single path from the origin. If the last node's price is below every bid, the price is raised
and the path contracts; otherwise the path extends along a *tight* arc, one whose bid equals the price. Once the path
reaches the goal, prices along it are shortest distances, and every shortest path consists of tight arcs. The path
always takes the first tight arc and skipped arcs stay slack, so following the first tight arcs afterwards yields
the shortest path with the lexicographically smallest labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf
from typing import NamedTuple

# The path contracts back to its origin on every price increase there. Processing this many layers at a time, from
# last to first and against prices that are already final, keeps the runtime linear in the number of layers.
STRIDE = 6


class Arc(NamedTuple):
    """A labelled, weighted edge to a ``state`` in the next layer."""

    label: str
    cost: int
    state: int


# The outgoing arcs of each state, sorted by label. A state's labels must be prefix-free.
Layer = Sequence[Sequence[Arc]]
Prices = list[list[float]]


def _run_auction(
    layers: Sequence[Layer], prices: Prices, start_layer: int, origin: int
) -> None:
    path = [origin]
    end_layer = min(start_layer + STRIDE, len(layers))
    while (
        prices[start_layer][origin] < inf
        and (depth := start_layer + len(path) - 1) < end_layer
    ):
        state = path[-1]
        next_prices = prices[depth + 1]
        min_bid = inf
        for _, cost, head in layers[depth][state]:
            if cost + next_prices[head] < min_bid:
                min_bid = cost + next_prices[head]
                best_head = head
        if prices[depth][state] == min_bid:
            path.append(best_head)
        else:
            prices[depth][state] = min_bid
            if depth > start_layer:
                path.pop()


def compute_prices(layers: Sequence[Layer], goal: int) -> Prices:
    """Compute prices by layer and state for reaching ``goal`` after the last layer.

    The prices of the first layer are shortest-path distances.
    """
    states = range(len(layers[0]))
    prices = [[0] * len(states) for _ in layers] + [
        [0 if state == goal else inf for state in states]
    ]
    for start_layer in reversed(range(0, len(layers), STRIDE)):
        for origin in states:
            _run_auction(layers, prices, start_layer, origin)
    return prices


def trace_path(layers: Sequence[Layer], prices: Prices, state: int) -> list[Arc]:
    """Follow the first tight arc in each layer, starting from a first-layer state with a finite price."""
    path = []
    for layer, layer_prices, next_prices in zip(layers, prices, prices[1:]):
        path.append(
            next(
                arc
                for arc in layer[state]
                if arc.cost + next_prices[arc.state] == layer_prices[state]
            )
        )
        state = path[-1].state
    return path


def shortest_path(layers: Sequence[Layer], origin: int, goal: int) -> list[Arc]:
    """Return the minimum-cost path between two connected states, breaking ties by label order."""
    return trace_path(layers, compute_prices(layers, goal), origin)


def condense_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse the layers into one equivalent layer with an arc per shortest path, labelled by lexicographic rank."""
    paths = [[] for _ in layers[0]]
    for goal in range(len(paths)):
        prices = compute_prices(layers, goal)
        for origin, distance in enumerate(prices[0]):
            if distance < inf:
                paths[origin].append(
                    (
                        [arc.label for arc in trace_path(layers, prices, origin)],
                        distance,
                        goal,
                    )
                )
    return [
        [
            Arc(chr(ord("0") + rank), *path[1:])
            for rank, path in enumerate(sorted(outgoing))
        ]
        for outgoing in paths
    ]
