"""Estimate how many guesses an attacker who knows common password patterns needs to crack a password.

Each substring that matches a dictionary word, date, repeat or keyboard walk is assigned a cost, and all other
characters are brute-forced. Dynamic programming finds the minimum-cost segmentation of the value (based on Wheeler,
"Low-Budget Password Strength Estimation", 2016). Costs are base-10 logarithms of guess counts, so they are additive.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from math import comb, inf, log10
from typing import NamedTuple

# Words commonly used in passwords and placeholders, in roughly descending order of likelihood.
COMMON_WORDS = tuple("""
    password admin test secret changeme example default root user pass token key your here my the api access
    welcome login guest letmein dummy sample demo none null true false string value redacted placeholder insert
    replace todo master hello love iloveyou dragon monkey sunshine princess football baseball soccer shadow
    summer winter spring autumn january february march april may june july august september october november
    december monday friday sunday red blue green black orange purple dog cat tiger horse apple banana coffee
    cookie cheese flower happy lucky magic money star moon sun king queen angel super power secure private
    public server system database office company manager service backup local dev prod temp new old home work
    """.split())
# US keyboard rows, unshifted and shifted. A key in column c sits below columns c and c + 1 of the row above.
_KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+"),
    (" qwertyuiop[]\\", " QWERTYUIOP{}|"),
    (" asdfghjkl;'", ' ASDFGHJKL:"'),
    (" zxcvbnm,./", " ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD)
    for layer in layers
    for column, key in enumerate(layer)
    if key != " "
}
_UNSHIFTED = {key for unshifted, _ in _KEYBOARD for key in unshifted.strip()}
_NEIGHBOURS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ@431!0$57", "abcdefghijklmnopqrstuvwxyzaaeiiosst"
)

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DAY_AND_MONTH = f"(?:{_DAY}[-./_]?{_MONTH}|{_MONTH}[-./_]?{_DAY})[-./_]?"
# Each date pattern with the number of dates it can represent. The lookahead allows overlapping matches.
_DATES = tuple(
    (re.compile(f"(?=({pattern}))"), num_dates)
    for pattern, num_dates in (
        (_YEAR, 200),
        (f"{_YEAR}[-./_]?{_MONTH}[-./_]?{_DAY}", 200 * 366),
        (f"{_DAY_AND_MONTH}{_YEAR}", 2 * 200 * 366),
        (f"{_DAY_AND_MONTH}[0-9]{{2}}", 2 * 100 * 366),
    )
)
# A repeated unit longer than 32 characters is already infeasible to guess, unless it consists of the other patterns.
_REPEAT = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_PATTERN_CHOICE_COST = log10(4)


class Segment(NamedTuple):
    """The substring ``value[start:end]`` with its kind (word, date, repeat, walk or brute_force) and cost."""

    start: int
    end: int
    kind: str
    cost: float


class GuessCostEstimator:
    """Estimates password guess costs using a dictionary of lowercase words, ordered most likely first."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS) -> None:
        self._ranks = {
            word: rank
            for rank, word in enumerate(
                dict.fromkeys(w.translate(_LEET_TRANSLATION) for w in words), 1
            )
        }
        self._beginnings = {
            word[:end] for word in self._ranks for end in range(1, len(word) + 1)
        }

    def cost(self, value: str) -> float:
        """Return the minimum segmentation cost of ``value``, or 0 if it is empty."""
        return sum(segment.cost for segment in self.cheapest(value))

    def cheapest(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value``, in time linear in its length."""
        segments_by_end: dict[int, list[Segment]] = {}
        for segment in self.patterns(value):
            segments_by_end.setdefault(segment.end, []).append(segment)

        min_cost = [0.0] + [inf] * len(value)
        backpointers = {}
        for end, character in enumerate(value, 1):
            min_cost[end] = min_cost[end - 1] + character_cost(character)
            for segment in segments_by_end.get(end, ()):
                if min_cost[segment.start] + segment.cost < min_cost[end]:
                    min_cost[end], backpointers[end] = (
                        min_cost[segment.start] + segment.cost,
                        segment,
                    )

        segments, end = [], len(value)
        while end:
            start = next(
                pos for pos in range(end, -1, -1) if pos in backpointers or not pos
            )
            segments.append(
                backpointers[end]
                if start == end
                else Segment(start, end, "brute_force", min_cost[end] - min_cost[start])
            )
            end = segments[-1].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Yield a segment for each pattern match. Its cost includes choosing among the four pattern types."""
        for segment in chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        ):
            yield segment._replace(cost=segment.cost + _PATTERN_CHOICE_COST)

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (word := normalized[start:end]) in self._beginnings
            ):
                if word in self._ranks:
                    substitutions = sum(a != b for a, b in zip(word, value[start:end]))
                    variants = (
                        2 * comb(len(word), substitutions) if substitutions else 1
                    )
                    yield Segment(
                        start, end, "word", log10(self._ranks[word] * variants)
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for match in _REPEAT.finditer(value):
            yield Segment(
                *match.span(),
                "repeat",
                self.cost(match[1]) + log10(len(match[0]) // len(match[1])),
            )


def character_cost(character: str) -> float:
    """Return the brute-force cost for a character's class: digits, single-case letters, symbols or common non-ASCII."""
    if not character.isascii():
        return log10(100)
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, num_dates in _DATES:
        for match in pattern.finditer(value):
            yield Segment(
                *match.span(1),
                "date",
                log10(num_dates if match[1].isdigit() else 4 * num_dates),
            )


def _match_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield maximal runs of three or more adjacent keys. Each direction change or shifted key multiplies the guesses."""
    positions = [_KEY_POSITIONS.get(character) for character in value]
    moves = [
        (b[0] - a[0], b[1] - a[1]) if a and b else None
        for a, b in zip(positions, positions[1:])
    ]
    start = 0
    for is_walk, run in groupby(moves, _NEIGHBOURS.__contains__):
        steps = list(run)
        if is_walk and len(steps) >= 2:
            end, num_straight_runs = start + len(steps) + 1, sum(
                1 for _ in groupby(steps)
            )
            cost_per_run = log10(len(_NEIGHBOURS) * len(steps) / num_straight_runs)
            num_shifted = sum(key not in _UNSHIFTED for key in value[start:end])
            yield Segment(
                start,
                end,
                "walk",
                log10(len(_UNSHIFTED))
                + num_straight_runs * cost_per_run
                + num_shifted * log10(2),
            )
        start += len(steps)
