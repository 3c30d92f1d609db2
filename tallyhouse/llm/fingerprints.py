"""Weighted MinHash fingerprints for estimating the generalised Jaccard similarity of two bags of words.

That similarity is the sum of per-word minimum counts divided by the sum of maximum counts. Each sample of a
fingerprint follows Ioffe, "Improved Consistent Sampling" (2010): a term of weight w draws r and c from
Gamma(2, 1) and b from Uniform(0, 1), all seeded by its hash, and sets

    t = floor(ln(w) / r + b),    a = c / exp(r * (t - b + 1)).

The sample is the term with the minimum a. Since the term and t determine a, it also identifies the sample.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    col,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import unique_column_name, text_or_empty

SAMPLES = 64
# Two different samples collide with a probability of 1 in 65,536.
_SAMPLE_BYTES = 2
# The minimum a is exponential with the total weight as its rate, so P(min a > threshold / total) is about 1e-9.
_PRUNING_THRESHOLD = 21


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """Return the keys and a binary fingerprint for each distinct combination of keys and text.

    Terms are lower-cased, whitespace-separated words, weighted by their counts over the whole text.
    Null, empty and blank texts share one fingerprint. Null keys are kept, rows are deduplicated and
    other columns are ignored. Words are counted within each row, so only aggregated samples are shuffled.
    """
    row_key = struct(
        *keys, xxhash64("text").alias(unique_column_name(docs, "text_hash"))
    )
    words = array_remove(split(lower(text_or_empty()), r"\s+"), "")
    hashes = transform(words, lambda word: xxhash64(word))
    # Exploding a single-element array keeps Catalyst from inlining the sort into each use of its result.
    sorted_terms = docs.select(
        row_key.alias("row"), explode(array(sort_array(hashes))).alias("terms")
    )
    terms, n_words = col("terms"), size("terms")
    run_offsets = F.filter(
        sequence(lit(0), n_words),
        lambda i: ~get(terms, i).eqNullSafe(get(terms, i - 1)),
    )
    runs = sorted_terms.select(
        "row", "terms", explode(array(run_offsets)).alias("edges")
    )
    runs = runs.select("*", posexplode_outer("edges").alias("run", "start"))
    term_weights = runs.select(
        "row",
        get(terms, "start").alias("term"),
        (get("edges", col("run") + 1) - col("start")).alias("weight"),
        n_words.alias("words"),
    )
    fingerprints = fingerprint_weights(term_weights, ["row"], samples, total="words")
    return fingerprints.select(
        *(col("row")[name].alias(name) for name in keys), "fingerprint"
    )


def fingerprint_weights(
    term_weights: DataFrame,
    keys: Sequence[str],
    samples: int = SAMPLES,
    total: str | None = None,
) -> DataFrame:
    """Return the keys and a binary fingerprint, given term and weight columns with one row per key and term.

    Weights may be any real numbers, such as TF-IDF. Terms with a null or non-positive weight are ignored.
    ``total`` may name a column with the sum of the key's weights, which lets pruning skip most of the logarithms.
    """
    weight = when(col("weight") > 0, col("weight").cast("double"))
    cutoff = lit(1.0) if total is None else _PRUNING_THRESHOLD * weight / col(total)
    hashed = term_weights.select(
        *keys,
        xxhash64("term").alias("term"),
        weight.alias("weight"),
        cutoff.alias("reach"),
    )
    min_values = array(
        *(F.min(expr(_sample_value_sql(sample_idx))) for sample_idx in range(samples))
    )
    hex_digits = 2 * _SAMPLE_BYTES

    def hash_to_hex(value: Column) -> Column:
        # Cast to float to absorb rounding differences between the two formulas for the same value.
        return lpad(
            F.hex(pmod(xxhash64(value.cast("float")), lit(16**hex_digits))),
            hex_digits,
            "0",
        )

    return hashed.groupBy(*keys).agg(
        unhex(array_join(transform(min_values, hash_to_hex), "")).alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two equal-length fingerprints, or null if either is null."""
    starts = sequence(lit(1), length(left), lit(_SAMPLE_BYTES))
    width = lit(_SAMPLE_BYTES)
    matches = F.filter(
        starts, lambda start: substr(left, start, width) == substr(right, start, width)
    )
    return when(right.isNotNull(), array_size(matches) / array_size(starts))


def _sample_value_sql(sample_idx: int) -> str:
    """Build the SQL expression for a term's ``1 - exp(-a)``, which has the same sort order as a.

    The gamma variables are built from exponential ones: c = e1 + e2, r * (1 - b) = ln(c / e1) and
    r * b = e3. This has the same joint distribution and gives a = e1 * exp(-r * t). At weight 1, which
    most words have, t is 0 and the value is the uniform draw used for e1, so no logarithm is needed.
    At any weight, u1 * u3 / w is a lower bound on a, which allows most terms to be pruned.
    """
    hashes = (f"xxhash64(term ^ {3 * sample_idx + draw}L)" for draw in range(3))
    u1, u2, u3 = (
        f"((shiftrightunsigned({bits}, 12) + 0.5D) * {2**-52}D)" for bits in hashes
    )
    e1, e2 = f"(-log1p(-{u1}))", f"(-ln({u2}))"
    exp_r = f"((1 + {e2} / {e1}) / {u3})"
    t = f"floor(ln(weight / {u3}) / ln({exp_r}))"
    value = f"-expm1(-{e1} * pow({exp_r}, -{t}))"
    return f"CASE WHEN weight = 1 THEN {u1} WHEN {u1} * {u3} <= reach THEN {value} END"
