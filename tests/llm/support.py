"""Helpers for building small test corpora and the edge cases that every operator must handle."""

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = (
    "row",
    "ROW_KEY",
    "cut_lines",
    "line_hash",
    "site",
    "position",
    "spans",
    "mentions",
    "quotes",
    "score",
    "ids",
    "held_out",
    "term",
    "terms",
    "weight",
    "fingerprint",
    "stretch",
    "first_slot",
    "count",
    "length",
    "start",
    "rank",
    "quality",
    "digest",
    "shingles",
    "n_shingles",
    "component_id",
    "n_removed",
    "a.b",
    "back`tick",
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", ascii_lower(text))


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate text by sampling uniformly from a vocabulary of synthetic alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans(string.digits, "aeioukmnst")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE two\tThree\nfour\r\nfive\vsix\fseven",
    "École ÉCOLE école J̌ İstanbul ΟΔΟΣ no break wide　space 😀😀 中文 nul\x00byte \x1c\x85",
    "it's <|endoftext|> 1,234.50 -- done...",
    "x" * 30_000,
    "again " * 5_000,
    generate_text(99, 60_000),
)


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], sources: Sequence[str | None] = ()
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0, coalesced to two partitions."""
    sources = sources or ["site"] * len(texts)
    rows = [
        (i, text, "en", sources[i], None if text is None else len(text))
        for i, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMAS["documents"], rows).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build six rows covering a duplicate, an ID with two texts, nulls in each field and column name collisions."""
    text = generate_text(1, 40)
    rows = [
        (1, text, "en", "a", len(text)),
        (1, text, "en", "a", len(text)),
        (2, text, None, None, None),
        (2, "another text", "en", "b", 12),
        (None, text, "en", "c", len(text)),
        (3, None, None, None, None),
    ]
    return make_df(spark, SCHEMAS["documents"], rows).select(
        "*", *(lit("mine").alias(name) for name in CLASHING_NAMES)
    )


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(
        df.collect(), key=lambda row: -1 if row.doc_id is None else row.doc_id
    )


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
