"""Detection of keys and passwords in text.

Matches of three patterns are always reported. User-chosen passwords have no fixed format, so any value after
a keyword such as "password" is scored by how hard it is to guess. The score separates real passwords from
placeholders such as ``changeme`` or ``xxxxxxxx``, and strong passwords from weak ones.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.guess_cost import COMMON_WORDS, GuessCostEstimator
from tallyhouse.llm.tasks import map_blobs, text_bytes

SHAPES = ("assign", "access", "hex")
KINDS = (*SHAPES, "strong", "weak")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_LENGTH = 12
_AWS_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")

_CREDENTIAL = "password|passwd|passphrase|passcode|pwd|secret|token|credential|(?:api|access|auth|private)[_-]?key"
_CREDENTIAL_CONTEXT = re.compile(
    rf"""(?ai:(?:{_CREDENTIAL})(?:[_-]key|s)?["']?(?:[ \t]*+(?:=>|:=|[:=])|(?P<prose> (?:is|was):? )))[ \t]*+"""
    r"""(?:"(?P<double>[^"\n]++)"|'(?P<single>[^'\n]++)'|(?P<bare>[^\s"']*[^\s"'.,;)]))"""
)
# Prefilter with Arrow: its regex engine is much faster than Python's, and most texts contain no candidates.
_PREFILTER_PATTERN = f"(?i:{_CREDENTIAL})|AKIA|[0-9a-f]{{16}}"

_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "guess_cost": pa.float64(),
    }
)


def find_secrets(
    docs: DataFrame,
    common_words: Iterable[str] = COMMON_WORDS,
    weak_from: float = 4,
    strong_from: float = 10,
) -> DataFrame:
    """Return each row's doc_id and spans of (kind, start, end, guess_cost), sorted by start and then kind.

    - assign: a credential name, ``=`` or ``:``, and a value of 12 or more characters, as one span;
    - access: an AWS access key id of 18 or more characters;
    - hex: 16 or more lowercase hexadecimal digits;
    - strong, weak: a value after a credential keyword that takes at least 10 ** ``strong_from``, or else
      10 ** ``weak_from``, guesses given the ``common_words`` dictionary. Only these kinds have a guess_cost.

    Offsets are in code points and the end is exclusive. Spans of different kinds may overlap. Null or empty
    texts have no spans, and texts are never truncated. Null and duplicate doc_ids pass through;
    other columns are ignored.
    """
    scan = partial(
        _scan,
        guesser=GuessCostEstimator(common_words),
        weak_from=weak_from,
        strong_from=strong_from,
    )
    return_type = (
        "array<struct<kind: string, start: bigint, end: bigint, guess_cost: double>>"
    )
    return docs.select(
        "doc_id",
        map_blobs(docs.sparkSession, text_bytes(), scan, return_type).alias("spans"),
    )


def _scan(
    texts: pa.Array, guesser: GuessCostEstimator, weak_from: float, strong_from: float
) -> pa.Array:
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
        text = texts[row].as_py().decode(errors="replace")
        spans = [
            (kind, *match.span(), None) for kind, match in _match_secret_patterns(text)
        ]
        for start, end in _find_credential_spans(text):
            if (cost := guesser.cost(text[start:end])) >= weak_from:
                spans.append(
                    ("strong" if cost >= strong_from else "weak", start, end, cost)
                )
        spans_by_row[row] = sorted(
            spans, key=lambda span: (span[1], KINDS.index(span[0]))
        )
    return pa.array(spans_by_row, pa.list_(_SPAN))


def _match_secret_patterns(text: str) -> Iterator[tuple[str, re.Match]]:
    yield from (
        ("assign", match)
        for match in _ASSIGN.finditer(text)
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH
    )
    yield from (("access", match) for match in _AWS_ACCESS_KEY.finditer(text))
    yield from (("hex", match) for match in _HEX.finditer(text))


def _find_credential_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _CREDENTIAL_CONTEXT.finditer(text):
        # Skip unquoted alphabetic words in prose to avoid false positives like "the password is required".
        if not (match["prose"] and match["bare"] and match["bare"].isalpha()):
            yield match.span(match.lastgroup)
