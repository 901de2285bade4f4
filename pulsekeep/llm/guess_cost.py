"""Estimate the guesses needed to crack a password (based on Wheeler, USENIX 2016).

A value is split into the minimum-cost sequence of dictionary words, dates, repeats, keyboard walks
and brute-force spans. Costs are log10 of the guess count, so they are additive across segments.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise
from typing import NamedTuple

# Common passwords and placeholders, in roughly descending order of likelihood.
COMMON_WORDS = tuple(
    "password admin secret test example changeme default user root token key pass login welcome"
    " letmein guest master your here my api access auth private public dummy sample placeholder"
    " redacted hidden none null true false required optional string value empty todo insert enter"
    " change me new old temp demo local host server database production dev iloveyou love dragon"
    " monkey football baseball soccer sunshine princess shadow superman batman starwars trustno"
    " hello world freedom whatever computer internet summer winter spring autumn flower cookie"
    " pepper ginger orange purple silver tiger hunter ranger killer michael jennifer jordan thomas"
    " charlie robert daniel jessica ashley passwd incorrect invalid expired missing unknown".split()
)

_KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_KEY_POSITIONS = {
    key: (y, x) for y, row in enumerate(_KEYBOARD_ROWS) for x, key in enumerate(row)
}
# Rows are staggered, so a key is adjacent to two keys in the row above and two in the row below.
_ADJACENT_KEY_OFFSETS = frozenset([(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)])
_UNSHIFT_TABLE = str.maketrans(
    string.ascii_uppercase + "!@#$%^&*()", string.ascii_lowercase + "1234567890"
)
_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "4@310$57", string.ascii_lowercase + "aaeiosst"
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DAY_AND_MONTH = rf"(?:{_DAY}[-/.]?{_MONTH}|{_MONTH}[-/.]?{_DAY})"
_DATE_GUESSES = {
    re.compile(f"(?=({pattern}))", re.ASCII): guesses
    for pattern, guesses in (
        (_YEAR, 100),
        (rf"{_YEAR}[-/.]?{_MONTH}[-/.]?{_DAY}", 36_500),
        (rf"{_DAY_AND_MONTH}[-/.]?{_YEAR}", 36_500),
        (rf"{_DAY_AND_MONTH}[-/.]?\d\d", 36_500),
    )
}
_MAX_REPEAT_UNIT = 32

_BRUTE_FORCE = "brute force"
_BRUTE_FORCE_COST = 1.0
_PATTERN_COST = 0.5
_MIN_WALK_KEYS = 3
_CHUNK_CHARS = 4096


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Models an attacker who knows the patterns and tries `words` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        ranked_words = reversed(list(enumerate(words, 1)))
        self._ranks = {
            word.translate(_UNLEET_TABLE): rank for rank, word in ranked_words
        }
        self._prefixes = {
            word[:size] for word in self._ranks for size in range(len(word) + 1)
        }

    def cost(self, value: str) -> float:
        return sum(segment.cost for segment in self.cheapest_reading(value))

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield all pattern matches in `value`, including overlapping ones."""
        for matcher in (
            self._words,
            _match_dates,
            self._repeats,
            _match_keyboard_walks,
        ):
            yield from matcher(value)

    def cheapest_reading(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of `value`.

        Long values are processed in chunks of `_CHUNK_CHARS` characters to bound memory use.
        """
        segment_chunk = cache(self._cheapest_chain)
        return [
            segment._replace(start=offset + segment.start, end=offset + segment.end)
            for offset in range(0, len(value), _CHUNK_CHARS)
            for segment in segment_chunk(value[offset : offset + _CHUNK_CHARS])
        ]

    def _cheapest_chain(self, value: str) -> list[Segment]:
        """Segment one chunk by dynamic programming over the best last segment of each prefix."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        min_cost, last_segment = [0.0], [None]
        for end in range(1, len(value) + 1):
            candidates = [
                Segment(_BRUTE_FORCE, end - 1, end, _BRUTE_FORCE_COST),
                *matches_by_end[end],
            ]
            last_segment.append(
                min(
                    candidates,
                    key=lambda candidate: min_cost[candidate.start] + candidate.cost,
                )
            )
            min_cost.append(min_cost[last_segment[end].start] + last_segment[end].cost)

        segments: list[Segment] = []
        while segment := last_segment[segments[-1].start if segments else len(value)]:
            if segments and segment.pattern == segments[-1].pattern == _BRUTE_FORCE:
                next_segment = segments.pop()
                segment = segment._replace(
                    end=next_segment.end, cost=segment.cost + next_segment.cost
                )
            segments.append(segment)
        return segments[::-1]

    def _words(self, value: str) -> Iterator[Segment]:
        """Yield dictionary matches.

        Each uppercase letter or leetspeak substitution doubles the guesses. An all-uppercase word
        counts as a single case change.
        """
        normalized = value.translate(_UNLEET_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    original = value[start:end]
                    is_upper = original.isupper()
                    n_changes = sum(
                        map(
                            str.__ne__, word, original.lower() if is_upper else original
                        )
                    )
                    yield _make_segment(
                        "word", start, end, self._ranks[word] << (n_changes + is_upper)
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for period in range(1, min(len(value) // 2, _MAX_REPEAT_UNIT) + 1):
            match_mask = bytes(map(str.__eq__, value, value[period:]))
            for run in re.finditer(b"\x01{%d,}" % period, match_mask):
                start = run.start()
                n_repeats = 1 + len(run[0]) // period
                unit = value[start : start + period]
                if (unit * 2).find(unit, 1) == period:
                    guesses = n_repeats * 10 ** self.cost(unit)
                    yield _make_segment(
                        "repeat", start, start + n_repeats * period, guesses
                    )


def _make_segment(pattern: str, start: int, end: int, guesses: float) -> Segment:
    return Segment(pattern, start, end, _PATTERN_COST + math.log10(guesses))


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, guesses in _DATE_GUESSES.items():
        yield from (
            _make_segment("date", *match.span(1), guesses)
            for match in pattern.finditer(value)
        )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys and their straight sections. Each turn multiplies the guesses."""
    coords = [_KEY_POSITIONS.get(key) for key in value.translate(_UNSHIFT_TABLE)]
    moves = [
        (b[0] - a[0], b[1] - a[1]) if a and b else None for a, b in pairwise(coords)
    ]
    position = 0
    for is_walk, run in groupby(moves, key=_ADJACENT_KEY_OFFSETS.__contains__):
        run_start, sections = position, []
        for _, section_moves in groupby(run):
            start = position
            position = position + len(list(section_moves))
            sections.append((start, position + 1, 1))
        for start, end, n_sections in [
            *sections,
            (run_start, position + 1, len(sections)),
        ]:
            if is_walk and end - start >= _MIN_WALK_KEYS:
                yield _make_segment(
                    "walk",
                    start,
                    end,
                    len(_KEY_POSITIONS) * len(_ADJACENT_KEY_OFFSETS) ** n_sections,
                )
