"""Find periodic runs in a sequence using a suffix automaton and a link-cut tree of suffix links.

Each automaton state is coloured with the end position of its substrings' last occurrence. Appending
a word assigns the new position to every state on its suffix link path. Before that update, the path
consists of single-colour segments. These are the preferred paths traversed by a link-cut access
(Sleator and Tarjan, 1985), so there are amortized O(log n) of them.

A segment means that the previous occurrence of the last ``length`` words ended ``distance`` words
ago. If ``distance <= length``, the two occurrences overlap or are adjacent: the sequence ends in a
square (tandem repeat) with smallest period ``distance``, and the repetition spans exactly
``length + distance`` words. Each run is detected at every word from the end of its first square to
the end of the run.
"""

from array import array
from collections.abc import Hashable, Iterable

# State 0 is a null sentinel, so following a missing child or link needs no special case.
_ROOT = 1
_NO_EDGES: dict = {}


def find_maximal_runs(
    words: Iterable[Hashable], min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run meeting both minimums, in any order."""
    automaton, run_lengths = SuffixAutomaton(), {}
    for end, word in enumerate(words, start=1):
        for period, match_length in automaton.append(word):
            length = match_length + period
            if length >= min_length and length >= min_repeats * period:
                run_lengths[end - length, period] = length
    return [(start, length, period) for (start, period), length in run_lengths.items()]


class SuffixAutomaton:
    """Suffix automaton (Blumer et al., 1985), built incrementally one word at a time.

    Most states have a single transition, stored in flat arrays. Only additional ones use a dict.
    """

    def __init__(self):
        self._length = array("i", (0, 0))
        self._link = array("i", (0, 0))
        self._word: list[Hashable] = [None, None]
        self._target = array("i", (0, 0))
        self._further: dict[int, dict[Hashable, int]] = {}
        self._paths = LastOccurrenceTree()
        self._last = _ROOT

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return (period, match length) for each square ending at it."""
        length = self._length
        link = self._link
        label = self._word
        target = self._target
        state = self._last
        end = length[state] + 1
        new_state = self._last = self._add_state(end)
        next_state = 0
        while state:
            if not target[state]:
                label[state], target[state] = word, new_state
            elif next_state := self._follow(state, word):
                break
            else:
                self._further.setdefault(state, {})[word] = new_state
            state = link[state]
        if next_state and length[next_state] > length[state] + 1:
            next_state = self._split(next_state, state, word)
        link[new_state] = next_state or _ROOT
        return [
            (end - previous_end, length[deepest])
            for deepest, previous_end in self._paths.access(
                new_state, link[new_state], end
            )
            if end - previous_end <= length[deepest]
        ]

    def _follow(self, state: int, word: Hashable) -> int:
        if self._word[state] == word:
            return self._target[state]
        return self._further.get(state, _NO_EDGES).get(word, 0)

    def _add_state(self, length: int, like: int = 0) -> int:
        self._length.append(length)
        self._link.append(self._link[like])
        self._word.append(self._word[like])
        self._target.append(self._target[like])
        return self._paths.add_node()

    def _split(self, next_state: int, state: int, word: Hashable) -> int:
        """Clone ``next_state`` for the substrings reached from ``state`` and return the clone."""
        clone = self._add_state(self._length[state] + 1, like=next_state)
        if next_state in self._further:
            self._further[clone] = self._further[next_state].copy()
        self._link[next_state] = clone
        self._paths.insert_above(next_state, clone)
        while state and self._follow(state, word) == next_state:
            if self._word[state] == word:
                self._target[state] = clone
            else:
                self._further[state][word] = clone
            state = self._link[state]
        return clone


class LastOccurrenceTree:
    """Link-cut tree with one colour per preferred path. Initially contains only node 1.

    Each path is a splay tree ordered by depth, whose root stores the colour and the path-parent
    pointer.
    """

    def __init__(self):
        self._up, self._left, self._right, self._colour = (
            array("i", (0, 0)) for _ in range(4)
        )

    def add_node(self) -> int:
        """Allocate a detached node and return its index."""
        self._up.append(0)
        self._left.append(0)
        self._right.append(0)
        self._colour.append(0)
        return len(self._up) - 1

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, on ``node``'s preferred path."""
        parents, left = self._up, self._left
        self._splay(node)
        left[new_node], parents[left[node]] = left[node], new_node
        left[node], parents[new_node] = new_node, node

    def access(self, leaf: int, parent: int, new_colour: int) -> list[tuple[int, int]]:
        """Attach ``leaf`` to ``parent``, then make its path to the root preferred and recolour it.

        Returns the deepest node and previous colour of each segment along that path.
        """
        parents = self._up
        right = self._right
        colour = self._colour
        parents[leaf] = parent
        segments, child, node = [], leaf, parent
        while node:
            self._splay(node)
            old_colour = colour[right[node]] = colour[node]
            segments.append((node, old_colour))
            right[node] = child
            child, node = node, parents[node]
        colour[child] = new_colour
        return segments

    def _splay(self, node: int) -> None:
        parents = self._up
        left = self._left
        right = self._right
        while left[parent := parents[node]] == node or right[parent] == node:
            grandparent = parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                is_zig_zig = (left[grandparent] == parent) == (left[parent] == node)
                self._rotate(parent if is_zig_zig else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        parents = self._up
        left = self._left
        right = self._right
        parent = parents[node]
        grandparent = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        else:
            self._colour[node] = self._colour[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        inner_child = same_side[parent] = opposite_side[node]
        opposite_side[node] = parent
        parents[inner_child], parents[parent], parents[node] = parent, node, grandparent
