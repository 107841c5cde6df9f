"""Find the runs (maximal repetitions) in a sequence using a suffix automaton with a link-cut tree over its suffix links.

Each automaton state (Blumer et al., 1985) represents the substrings with the same set of end positions, and is coloured
with the latest of those positions. Appending a symbol recolours every state on the path from the last state to the root.
This is the ``access`` operation of a link-cut tree (Sleator and Tarjan, 1983): each preferred path has a single colour,
and an access visits amortized O(log n) of them.
"""

from collections.abc import Hashable, Iterable
from typing import NamedTuple

_NONE, _ROOT = 0, 1


class Run(NamedTuple):
    """A substring with smallest period ``period`` that cannot be extended in either direction with that period."""

    start: int
    length: int
    period: int


class _ColouredPaths:
    """A link-cut tree whose preferred paths each have one colour. Each path is a splay tree ordered by depth.

    The root of a splay tree stores the path's colour, and its ``_up`` entry is the path-parent pointer.
    """

    def __init__(self) -> None:
        self._up, self._left, self._right, self._colour = (
            [_NONE, _NONE] for _ in range(4)
        )

    def add_node(self) -> None:
        """Allocate the next node without linking it into the tree."""
        self._up.append(_NONE)
        self._left.append(_NONE)
        self._right.append(_NONE)
        self._colour.append(0)

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, with the same colour as ``node``."""
        self._splay(node)
        left_child = self._left[new_node] = self._left[node]
        self._up[left_child], self._up[new_node], self._left[node] = (
            new_node,
            node,
            new_node,
        )

    def access(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Link ``leaf`` to ``parent`` and recolour its path to the root.

        Returns the deepest node and previous colour of each single-colour segment of that path.
        """
        up = self._up
        right = self._right
        colours = self._colour
        segments = []
        up[leaf], child, node = parent, leaf, parent
        while node:
            self._splay(node)
            segments.append((node, colours[node]))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, up[node]
        colours[child] = colour
        self._splay(leaf)
        return segments

    def _splay(self, node: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        top = node
        while left[parent := up[node]] == node or right[parent] == node:
            top = up[parent]
            if left[top] == parent or right[top] == parent:
                self._rotate(
                    parent if (left[top] == parent) == (left[parent] == node) else node
                )
            else:
                top = parent
            self._rotate(node)
        self._colour[node] = self._colour[top]

    def _rotate(self, node: int) -> None:
        up = self._up
        left = self._left
        right = self._right
        parent = up[node]
        grandparent = up[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node], up[inner_child], up[parent], up[node] = (
            parent,
            parent,
            node,
            grandparent,
        )
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node


class SuffixAutomaton:
    """An online suffix automaton that tracks the latest end position of every substring."""

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}, {}]
        self._longest = [0, 0]
        self._link = [_NONE, _NONE]
        self._newest = _ROOT
        self._paths = _ColouredPaths()

    def append(self, symbol: Hashable) -> list[tuple[int, int]]:
        """Append a symbol. Return each position where a suffix last ended previously, with the longest such suffix's length."""
        transitions = self._moves
        max_length = self._longest
        link = self._link
        state = self._newest
        length = max_length[self._newest] + 1
        new_state = self._newest = self._add_state({}, length, _ROOT)
        while state and symbol not in transitions[state]:
            transitions[state][symbol] = new_state
            state = link[state]
        if state:
            target = link[new_state] = transitions[state][symbol]
            if max_length[target] > max_length[state] + 1:
                clone = self._add_state(
                    transitions[target].copy(), max_length[state] + 1, link[target]
                )
                self._paths.insert_above(target, clone)
                link[target] = link[new_state] = clone
                while state and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = link[state]
        return [
            (end, max_length[deepest])
            for deepest, end in self._paths.access(new_state, link[new_state], length)
        ]

    def _add_state(
        self, transitions: dict[Hashable, int], max_length: int, link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(max_length)
        self._link.append(link)
        self._paths.add_node()
        return len(self._link) - 1


def find_runs(symbols: Iterable[Hashable]) -> list[Run]:
    """Return all runs of at least two full periods, sorted by start and then by period.

    If the distance to a suffix's previous occurrence is at most its length, the suffix ends a square (tandem repeat) whose
    smallest period is that distance. The longest such suffix gives the start of the run, and each later square extends it.
    """
    automaton, run_stops = SuffixAutomaton(), {}
    for stop, symbol in enumerate(symbols, 1):
        for previous_stop, length in automaton.append(symbol):
            if stop - previous_stop <= length:
                run_stops[previous_stop - length, stop - previous_stop] = stop
    return [
        Run(start, stop - start, period)
        for (start, period), stop in sorted(run_stops.items())
    ]
