"""A generalized suffix automaton (Blumer et al., 1985) over the words of benchmark items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognizes every token substring of the `items`, using linear space.

    A state represents the substrings with the same set of end positions: the suffixes of its
    longest substring that are longer than the longest substring of its suffix link. A *window* is
    `width` consecutive tokens of an item, or the whole item if it is shorter.
    """

    def __init__(self, items: Sequence[Sequence[int]], width: int) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [_ROOT]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for token in item:
                state = self._extend(state, token)

        self._windows: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for item_idx, item in enumerate(items):
            size = min(width, len(item))
            for state in self._window_states(item, size):
                self._windows[state].setdefault(size, set()).add(item_idx)
        # For each state, the nearest state with a window on its suffix link path, itself included.
        self._nearest = [_ROOT] * len(self._next)
        for state in sorted(range(len(self._next)), key=self._longest.__getitem__):
            has_window = state in self._windows
            self._nearest[state] = (
                state if has_window else self._nearest[self._link[state]]
            )

    def find_windows(
        self, tokens: Iterable[int]
    ) -> Iterator[tuple[int, int, int, set[int]]]:
        """Scan tokens for windows, tracking the longest match that ends at each position.

        For every occurrence of a window, yield its exclusive end, its size, the longest match
        length, and the indices of the items that contain the window.
        """
        transitions = self._next
        link = self._link
        longest = self._longest
        nearest = self._nearest
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = link[state]
                match_length = longest[state]
            state = transitions[state].get(token, _ROOT)
            match_length = match_length + 1 if state else 0
            window_state = nearest[state]
            while window_state:
                for size, item_indices in self._windows[window_state].items():
                    if size <= match_length:
                        yield end, size, match_length, item_indices
                window_state = nearest[link[window_state]]

    def _window_states(self, item: Sequence[int], size: int) -> Iterator[int]:
        state = _ROOT
        for end, token in enumerate(item, 1):
            state = self._next[state][token]
            while self._longest[self._link[state]] >= size:
                state = self._link[state]
            if end >= size:
                yield state

    def _extend(self, last: int, token: int) -> int:
        """Add `token` after the longest substring of `last` and return the resulting state."""
        if token in self._next[last]:
            return self._split(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        state = last
        while token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if self._next[state][token] != new_state:
            self._link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Follow a transition, first cloning its target if it also represents longer substrings."""
        target = self._next[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._next[target])
        self._link[target] = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        while self._next[state].get(token) == target:
            self._next[state][token] = self._link[target]
            state = self._link[state]
        return self._link[target]

    def _add_state(
        self, transitions: dict[int, int], link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._next) - 1
