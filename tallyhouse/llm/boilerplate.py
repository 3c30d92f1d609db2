"""Remove boilerplate lines shared by many sites, such as licence notices, banners and footers.

Lines are classified by distinct site count, not frequency: a line that one site repeats a million times is kept.
Each line gets a HyperLogLog sketch of its sites, so memory per line is bounded and sketches from several
crawls can be merged. Sites are counted exactly when the estimate is close to the threshold.
"""

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.corpus import unique_column_name
from tallyhouse.operators.joins import Lookup
from tallyhouse.scratch import materialize

SKETCH_BITS = 10
_RECOUNT_STANDARD_ERRORS = 6


def build_site_sketches(
    docs: DataFrame, site_col: str = "source", sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return one row per distinct line: line_hash, sites (an HLL sketch) and first_doc (the minimum doc_id)."""
    sketch = hll_sketch_agg("site", sketch_bits)
    return (
        _explode_lines(docs, site_col)
        .groupBy("line_hash")
        .agg(sketch.alias("sites"), F.min("doc_id").alias("first_doc"))
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge the unioned :func:`build_site_sketches` outputs of several crawls into one row per line."""
    return sketches.groupBy("line_hash").agg(
        hll_union_agg("sites").alias("sites"), F.min("first_doc").alias("first_doc")
    )


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
    sketches: DataFrame | None = None,
) -> DataFrame:
    """Return line_hash and first_doc for the lines that appear on at least ``min_sites`` sites.

    An estimate within six standard errors of ``min_sites`` is replaced by an exact count. Pass merged
    ``sketches`` of the same documents, built with the same ``sketch_bits``, to avoid recomputing them.
    """
    if sketches is None:
        sketches = build_site_sketches(docs, site_col, sketch_bits)
    error_margin = max(
        1, min_sites * _RECOUNT_STANDARD_ERRORS * 1.04 / sqrt(2**sketch_bits)
    )
    estimates = sketches.select(
        "line_hash", "first_doc", hll_sketch_estimate("sites").alias("estimate")
    )
    candidates = materialize(
        estimates.where(col("estimate") >= min_sites - error_margin)
    )

    is_certain = col("estimate") > min_sites + error_margin
    borderline = Lookup.of(
        candidates.where(~is_certain).drop("estimate"), ["line_hash"]
    )
    grouped = borderline.join_to(_explode_lines(docs, site_col)).groupBy(
        "line_hash", "first_doc"
    )
    confirmed = grouped.agg(count_distinct("site").alias("sites")).where(
        col("sites") >= min_sites
    )
    return (
        candidates.where(is_certain)
        .drop("estimate")
        .unionByName(confirmed.drop("sites"))
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site_col: str = "source",
    keep_first: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines that appear on at least ``min_sites`` sites from each text, keeping every row of ``docs``.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are always kept.
    With ``keep_first``, the document with the smallest doc_id keeps the line, so an article syndicated across
    many sites is not lost from the corpus. ``count_as`` names a column to add or overwrite with the
    number of removed lines. All other columns pass through unchanged, regardless of their names.

    A null text stays null, and a text that loses all its lines becomes empty. A null site is not counted,
    but its documents are still cleaned. A null doc_id never counts as first. Duplicate rows get the same result.
    Runtime is linear in the length of a text.
    """
    key_col = unique_column_name(docs, "row_key")
    positions_col = unique_column_name(docs, "cut_lines")
    boilerplate = Lookup.of(
        find_boilerplate_lines(docs, min_sites, site_col), ["line_hash"]
    )
    matches = boilerplate.join_to(_explode_lines(docs, site_col))
    if keep_first:
        matches = matches.where(
            col("doc_id").isNull() | (col("doc_id") != col("first_doc"))
        )
    removals = matches.groupBy(col("row_key").alias(key_col)).agg(
        collect_set("position").alias(positions_col)
    )
    joined = Lookup.of(removals, [key_col]).join_to(
        docs.withColumn(key_col, _row_key()), "left"
    )

    def drop_matched_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), size(lines) - 1), col(positions_col)
        )
        return array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )

    cleaned = transform(array(split("text", "\n")), drop_matched_lines)[0]
    updates = {
        "text": when(col(positions_col).isNull(), col("text")).otherwise(cleaned)
    }
    if count_as:
        updates[count_as] = zeroifnull(array_size(positions_col)).cast("bigint")
    return joined.withColumns(updates).drop(key_col, positions_col)


def _row_key() -> Column:
    """Build a join key that distinguishes rows even when doc_id is null or reused for a different text."""
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line. Sites are hashed because an HLL sketch would skip an empty string."""
    site_hash = when(docs[site_col].isNotNull(), xxhash64(docs[site_col]))
    keyed = docs.select(
        "doc_id", "text", _row_key().alias("row_key"), site_hash.alias("site")
    )
    lines = keyed.select(
        "doc_id",
        "row_key",
        "site",
        posexplode(split("text", "\n")).alias("position", "line"),
    )
    trimmed = btrim("line", lit(" \t\r"))
    return (
        lines.where(trimmed != "")
        .withColumn("line_hash", unhex(md5(trimmed)))
        .drop("line")
    )
