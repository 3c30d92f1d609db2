"""Detect personal data (PII), including identifiers with no predefined format.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and serve as seeds.
Their surrounding words become context patterns, such as "reach me at _". Patterns and candidate identifiers form
a bipartite graph that is scored iteratively: a pattern's confidence is the fraction of its distinct instances that
are personal data, and an instance takes the confidence of its best trusted pattern. Each iteration can therefore
bootstrap patterns that never occur around a seed (based on Agichtein and Gravano, "Snowball", 2000).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.spans import find_matches, let, prefix_scan
from tallyhouse.operators.joins import Lookup
from tallyhouse.scratch import materialize

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "identifier")

# Lookbehinds and possessive quantifiers don't affect matches. They keep time linear and stack depth constant on long runs.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Six or more characters, including at least one digit, at sign or underscore.
_IDENTIFIER = r"(?<![\w@.+/-])(?=[A-Za-z.+/-]*+[0-9@_])[\w@+][\w@.+/-]{4,}\w"
_PREFILTER_PATTERN = "[0-9@_]"


def find_personal_data(
    docs: DataFrame, min_confidence: float = 0.8, turns: int = 3
) -> DataFrame:
    """Return doc_id and spans of (kind, start, end, confidence) for each row, with spans sorted by start, then kind.

    Kinds are email, ip (octets up to 255), card (12 to 19 digits that pass the Luhn check), phone (a plus sign
    and 9 to 15 digits) and identifier. An identifier is a word matched by a pattern that reaches ``min_confidence``
    within ``turns`` iterations; every occurrence of it is then reported, unless it overlaps another kind.

    Offsets are in code points and end is exclusive. Null or empty texts have no spans, and texts are never
    truncated. Duplicate texts add no evidence. Null and duplicate doc_ids pass through; other columns are
    ignored. Texts are scanned once, and only mentions are shuffled.
    """
    extracted = when(
        col("text").rlike(_PREFILTER_PATTERN), _extract_mentions(col("text"))
    )
    scanned = materialize(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            extracted.alias("mentions"),
        )
    )
    mentions = scanned.select("row", inline("mentions"))
    is_seed = col("rank") < len(PATTERN_KINDS)

    edges = mentions.select(
        explode("patterns").alias("pattern"), "instance", is_seed.alias("is_seed")
    )
    graph = materialize(
        edges.groupBy("pattern", "instance").agg(bool_or("is_seed").alias("is_seed"))
    )
    discovered = discover_instances(graph, min_confidence, turns).join_to(
        mentions.where(~is_seed)
    )
    pii_mentions = (
        mentions.where(is_seed)
        .withColumn("confidence", lit(1.0))
        .unionByName(discovered)
    )

    sorted_spans = sort_array(
        collect_list(struct("start", "rank", "end", "confidence"))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            lit(list(KINDS))[span["rank"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "confidence")),
        ),
    )
    joined = scanned.drop("mentions").join(
        pii_mentions.groupBy("row").agg(spans.alias("spans")), "row", "left"
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def discover_instances(graph: DataFrame, min_confidence: float, turns: int) -> Lookup:
    """Return a lookup of instance and confidence for each non-seed matched by a trusted pattern.

    ``graph`` has one row per pattern and instance, with an is_seed flag. A pattern's confidence is the sum of its
    instances' confidences divided by (instance count + 1), so a pattern seen around only a few seeds is not trusted.
    """
    if turns < 1:
        raise ValueError("At least one turn is needed.")
    scored_edges = graph.withColumn("confidence", lit(0.0))
    for iteration in range(turns):
        support = F.sum(when(col("is_seed"), 1.0).otherwise(col("confidence")))
        patterns = scored_edges.groupBy("pattern").agg(
            (support / (count("*") + 1)).alias("confidence")
        )
        trusted_patterns = Lookup.of(
            patterns.where(col("confidence") >= min_confidence), ["pattern"]
        )
        matched_edges = trusted_patterns.join_to(graph.where(~col("is_seed")))
        discovered = Lookup.of(
            matched_edges.groupBy("instance").agg(
                F.max("confidence").alias("confidence")
            ),
            ["instance"],
        )
        if iteration + 1 == turns or not discovered.size_in_bytes:
            break
        scored_edges = discovered.join_to(graph, "left")
    return discovered


def _extract_mentions(text: Column) -> Column:
    """Extract a text's seed mentions and any candidate identifiers that do not overlap a seed."""
    detectors = (
        (_EMAIL, lambda value: lit(True)),
        (_IP, lambda value: value.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$")),
        (_CARD, lambda value: let(_extract_digits(value), _is_card_number)),
        (_PHONE, lambda value: length(_extract_digits(value)).between(9, 15)),
        (_IDENTIFIER, lambda value: lit(True)),
    )

    def apply_detector(rank: int) -> Column:
        pattern, is_valid = detectors[rank]
        return transform(
            F.filter(
                find_matches(text, pattern), lambda match: is_valid(match["value"])
            ),
            lambda match: struct(
                # This sort key places a candidate identifier after exactly those seeds that start before it ends.
                (
                    match["start"] if rank < len(PATTERN_KINDS) else match["end"] - 1
                ).alias("order"),
                lit(rank).alias("rank"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                xxhash64(match["value"]).alias("instance"),
                _context_patterns(match["before"], match["after"]).alias("patterns"),
            ),
        )

    def drop_overlapping_candidates(mentions: Column) -> Column:
        seed_ends = transform(
            mentions,
            lambda mention: when(
                mention["rank"] < len(PATTERN_KINDS), mention["end"]
            ).otherwise(0),
        )
        return let(
            prefix_scan(seed_ends, greatest),
            lambda max_seed_ends: F.filter(
                mentions,
                lambda mention, i: (mention["rank"] < len(PATTERN_KINDS))
                | (max_seed_ends[i] <= mention["start"]),
            ),
        )

    return let(
        sort_array(concat(*map(apply_detector, range(len(KINDS))))),
        drop_overlapping_candidates,
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's context patterns: the previous word, the previous two words, and the previous and next words."""

    def build_patterns(words: Column) -> Column:
        prev_word = try_element_at(words, lit(-1))
        second_prev_word = try_element_at(words, lit(-2))
        next_word = regexp_substr(lower(after), lit(r"\S+"))
        base_pattern = concat(prev_word, lit(" _"))
        space = lit(" ")
        return array_compact(
            array(
                base_pattern,
                concat(second_prev_word, space, base_pattern),
                concat(base_pattern, space, next_word),
            )
        )

    return let(regexp_extract_all(lower(before), lit(r"\S+"), 0), build_patterns)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        weighted = substr(digits, -pos_from_right, lit(1)).cast("int") * (
            2 - pos_from_right % 2
        )
        return acc + when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
    return when(length(digits).between(12, 19), luhn_sum % 10 == 0).otherwise(False)
