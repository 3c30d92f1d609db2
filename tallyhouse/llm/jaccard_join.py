"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Given the document-by-shingle incidence matrix A, the product of A and its transpose holds all pairwise overlaps.
It is computed in tiles, each comparing two size-bounded blocks of documents. Filters based on set sizes prune
nearly all of that work up front, without false negatives:

1. Identical sets are deduplicated into one row of A.
2. A set of n shingles shares at least ``min_overlap = ceil(threshold * n)`` with any match. A row is pruned once
   more than ``n - min_overlap`` of its shingles are known to be unique to it. For most rows, probing a subset of
   the columns is enough to show this.
3. With shingles ordered rarest first, matching sets share a shingle in their prefixes, the first
   ``n - min_overlap + 1`` of each. The later the first shared shingle, the smaller the matching set must be.
   Only block pairs that pass these prefix and positional filters form a tile.

Documents are bucketed by the most frequent shingle in their prefix (the ``home`` column), which co-locates near
duplicates. An oversized bucket is split into many blocks. Comparing each with the bucket's first block connects
most of a large cluster, and tiles within one component are then skipped, so the cost of such a cluster is linear
rather than quadratic in its size. Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    distinct,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.overlaps import link_tile
from tallyhouse.llm.tasks import map_blobs, text_bytes
from tallyhouse.llm.words import Words
from tallyhouse.operators.joins import Lookup
from tallyhouse.scratch import materialize, materialize_with_metrics

BLOCK_ENTRIES = 1 << 19
# Fixed overhead added to each document's entry count, which caps a block at about a thousand documents.
_ENTRIES_PER_DOCUMENT = 512
# Extra fraction of columns to probe, beyond the fraction of a row that may be unmatched. It compensates for
# boilerplate phrases that even an original text shares with others, and does not affect results.
_PROBE_MARGIN = 0.15


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_entries: int = BLOCK_ENTRIES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster near duplicates and return one row per doc_id with doc_id, n_shingles and component_id.

    A document's shingles are its distinct n-grams of ``width`` words, split on ASCII whitespace with A to Z
    lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent`` percent (inclusive). component_id is the smallest doc_id in the connected component. ``count_links``
    adds n_links, the number of directly linked documents, which prevents skipping tiles in large clusters.
    ``block_entries`` bounds memory per task and does not affect results.

    Null, empty or blank texts have no shingles and no links. Texts are never truncated. Rows with a null doc_id
    are dropped. Rows with the same doc_id are treated as one document, using the largest shingle set. Other
    columns are ignored.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError(
            "The similarity must be 1 to 100 percent, and a shingle at least one word."
        )
    texts = docs.select(col("doc_id").cast("bigint"), "text").where(
        col("doc_id").isNotNull()
    )
    probed = materialize(
        _with_shingle_sets(texts, width, share=1 - percent / 100 + _PROBE_MARGIN)
    )
    largest_set = F.max(struct("n_shingles", "digest"))
    documents = probed.groupBy("doc_id").agg(
        largest_set.alias("set"), count("*").alias("rows")
    )
    documents = documents.select("doc_id", "set.*", "rows")
    distinct_sets = materialize(
        documents.where(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            F.max("rows").alias("rows"),
        )
    )

    matrix = _build_shingle_matrix(
        texts, _filter_candidates(distinct_sets, probed, percent), width
    )
    roots, link_counts = _find_components(matrix, percent, block_entries, count_links)
    set_results = distinct_sets.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    output_columns = {"component_id": coalesce("root", "first", "doc_id")}
    is_linked = (col("copies") > 1) | col("root").isNotNull()
    if link_counts is not None:
        set_results = set_results.join(link_counts, "doc_id", "left")
        output_columns["n_links"] = zeroifnull(col("copies") - 1) + zeroifnull(
            "partners"
        )
        is_linked |= col("partners").isNotNull()
    linked = (
        set_results.where(is_linked)
        .withColumnRenamed("doc_id", "first")
        .drop("n_shingles", "rows")
    )
    joined = Lookup.of(linked, ["digest"]).join_to(documents, "left")
    return joined.withColumns(output_columns).select(
        "doc_id", "n_shingles", *output_columns
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest doc_id in each component found by :func:`group_near_duplicates`.

    All columns are preserved. Rows with a null doc_id are kept, as are all rows of a retained doc_id.
    """
    duplicates = group_near_duplicates(docs, width, percent).where(
        col("doc_id") != col("component_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return (
        Lookup.of(duplicates.select("doc_id"), ["doc_id"])
        .join_to(rows, "left_anti")
        .select("row.*")
    )


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any match."""
    return expr(f"(n_shingles * {percent} + 99) div 100")


def _filter_candidates(
    distinct_sets: DataFrame, probed: DataFrame, percent: int
) -> DataFrame:
    """Drop sets whose probed columns contain too many unique shingles for a match.

    Partial aggregation reduces hot shingles to one row per task before the shuffle.
    """
    entries = probed.select("doc_id", explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        shingle_stats.where(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )
    # If a doc_id has several rows, its unique count may come from a text other than the one being compared.
    is_candidate = (col("n_shingles") - zeroifnull("own") >= _min_overlap(percent)) | (
        col("rows") > 1
    )
    return distinct_sets.join(unique_counts, "doc_id", "left").where(is_candidate)


def _build_shingle_matrix(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Materialize the incidence matrix rows: doc_id, copies, n_shingles and the full shingle set."""
    candidate_lookup = Lookup.of(
        candidates.select("doc_id", "copies", "rows", col("digest").alias("wanted")),
        ["doc_id"],
    )
    rows = _with_shingle_sets(candidate_lookup.join_to(texts), width, share=1).where(
        col("digest") == col("wanted")
    )
    matrix, metrics = materialize_with_metrics(
        rows.drop("digest", "wanted"), repeats=bool_or(col("rows") > 1)
    )
    return (
        materialize(matrix.dropDuplicates(["doc_id"])) if metrics["repeats"] else matrix
    )


def _find_components(
    matrix: DataFrame, percent: int, block_entries: int, count_links: bool
) -> tuple[DataFrame, DataFrame | None]:
    """Return the component root of each linked matrix row and, if requested, its link count (``partners``)."""
    bucketed = materialize(_assign_buckets(matrix, percent))
    placed, has_oversized_buckets = _with_block_counts(
        bucketed.withColumn("component", lit(None).cast("bigint")), block_entries
    )
    links = materialize(
        _multiply(
            matrix,
            placed,
            _build_tiles(placed, percent, only_first=not count_links),
            percent,
        )
    )
    roots = connected_components(links.select("doc_id", "root"))
    if count_links:
        return roots, links.groupBy("doc_id").agg(F.sum("n_links").alias("partners"))
    if has_oversized_buckets:
        placed, _ = _with_block_counts(
            _split_buckets_by_component(placed.where(col("blocks") > 1), roots),
            block_entries,
        )
        remaining_links = _multiply(
            matrix, placed, _build_tiles(placed, percent), percent
        )
        roots = connected_components(
            roots.union(remaining_links.select("doc_id", "root"))
        )
    return roots, None


def _with_document_frequency(entries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep entries whose shingle is shared, adding its document frequency (``holders``) and ``extra_aggs``."""
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("holders"), *extra_aggs
    )
    return Lookup.of(shingle_stats.where(col("holders") > 1), ["shingle"]).join_to(
        entries
    )


def _shared_prefix_shingles(matrix: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix shingles that also occur in another set.

    ``largest_partner`` is the maximum size of a matching set whose first shared shingle is this one.
    """
    shared = _with_document_frequency(
        matrix.select("doc_id", "n_shingles", explode("shingles").alias("shingle"))
    )
    rarest_first = sort_array(collect_list(struct("holders", "shingle")))["shingle"]
    # A document's entries are spread across partitions, so partial aggregation before the shuffle would only add a sort.
    ordered = (
        shared.repartition("doc_id")
        .groupBy("doc_id", "n_shingles")
        .agg(rarest_first.alias("shared"))
    )
    prefix_length = greatest(size("shared") - _min_overlap(percent) + 1, lit(0)).cast(
        "int"
    )
    entries = ordered.select(
        "*",
        posexplode(F.slice("shared", 1, prefix_length)).alias("position", "shingle"),
    )
    max_overlap = (size("shared") - col("position")).cast("bigint")
    max_match_size = floor((100 + percent) * max_overlap / percent) - col("n_shingles")
    return entries.select(
        "doc_id", "n_shingles", "shingle", max_match_size.alias("largest_partner")
    )


def _assign_buckets(matrix: DataFrame, percent: int) -> DataFrame:
    """Assign a bucket to each set that shares a prefix shingle with a set small enough to match.

    Returns doc_id, n_shingles, home (the bucket key) and prefix.
    """
    prefix_entries = _with_document_frequency(
        materialize(_shared_prefix_shingles(matrix, percent)),
        F.min("n_shingles").alias("smallest"),
    )
    return (
        prefix_entries.where(col("smallest") <= col("largest_partner"))
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.max(struct("holders", "shingle"))["shingle"].alias("home"),
            collect_list(struct("shingle", "largest_partner")).alias("prefix"),
        )
    )


def _with_block_counts(
    bucketed: DataFrame, block_entries: int
) -> tuple[DataFrame, bool]:
    """Add the number of ``blocks`` in each document's bucket, and return whether any bucket has more than one."""
    num_blocks = least(
        count("*"),
        ceil(F.sum(col("n_shingles") + _ENTRIES_PER_DOCUMENT) / block_entries),
    )
    oversized_buckets = Lookup.of(
        bucketed.groupBy("home")
        .agg(num_blocks.alias("blocks"))
        .where(col("blocks") > 1),
        ["home"],
    )
    return (
        oversized_buckets.join_to(bucketed, "left").fillna(1, "blocks"),
        oversized_buckets.size_in_bytes > 0,
    )


def _split_buckets_by_component(placed: DataFrame, roots: DataFrame) -> DataFrame:
    """Label the largest ``component`` in each bucket and move the other documents to a separate bucket."""
    with_roots = placed.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = with_roots.select(
        "doc_id",
        "n_shingles",
        "home",
        "prefix",
        coalesce("root", "doc_id").alias("root"),
    )
    component_sizes = with_roots.groupBy("home", "root").count()
    largest_components = component_sizes.groupBy("home").agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )
    in_largest_component = col("root") == col("largest")
    rebucketed = (
        Lookup.of(largest_components, ["home"])
        .join_to(with_roots)
        .withColumns(
            {
                "component": when(in_largest_component, col("root")),
                "home": struct("home", in_largest_component.alias("is_inside")),
            }
        )
    )
    return materialize(rebucketed.drop("root", "largest"))


def _build_tiles(
    placed: DataFrame, percent: int, only_first: bool = False
) -> DataFrame:
    """Return the left and right block keys of each tile on or above the diagonal that could add a link.

    ``only_first`` restricts the result to tiles in which at least one block is the first of its bucket.
    """
    entries = placed.select(
        "home", "blocks", "component", "n_shingles", inline("prefix")
    )
    size_bounds = materialize(
        entries.groupBy("shingle", "home", "blocks", "component").agg(
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest_partner"),
        )
    )
    # A shingle only maps to buckets whose key is at least as frequent, so hot shingles have low join fan-out.
    candidate_pairs = (
        size_bounds.alias("a")
        .join(size_bounds.alias("b"), "shingle")
        .where(
            (col("a.home") <= col("b.home"))
            & (col("a.smallest") <= col("b.largest_partner"))
            & (col("b.smallest") <= col("a.largest_partner"))
            & ~(col("a.component") == col("b.component")).eqNullSafe(True)
        )
    )
    bucket_pairs = candidate_pairs.select(
        struct("a.home", "a.blocks").alias("a"), struct("b.home", "b.blocks").alias("b")
    ).distinct()
    tile_rows = bucket_pairs.withColumn(
        "row", explode(sequence(lit(0), col("a.blocks") - 1))
    )
    last_column = when(lit(only_first) & (col("row") > 0), 0).otherwise(
        col("b.blocks") - 1
    )
    tiles = tile_rows.withColumn(
        "column", explode(sequence(lit(0), last_column))
    ).select(
        _block_key(col("a.home"), col("row")).alias("left"),
        _block_key(col("b.home"), col("column")).alias("right"),
    )
    return tiles.where(col("left") <= col("right"))


def _multiply(
    matrix: DataFrame, placed: DataFrame, tiles: DataFrame, percent: int
) -> DataFrame:
    """Compute doc_id, root and n_links for each tile. No document pair appears in more than one tile."""
    block_key = explode(array_distinct(array("left", "right")))
    tile_blocks = tiles.select(
        struct("left", "right").alias("tile"), block_key.alias("block")
    )
    doc_blocks = placed.select(
        "doc_id",
        _block_key(col("home"), pmod(xxhash64("doc_id"), "blocks")).alias("block"),
    )
    members = (
        matrix.join(doc_blocks, "doc_id")
        .join(tile_blocks, "block")
        .select(
            "tile",
            "doc_id",
            "copies",
            "shingles",
            (col("block") == col("tile.left")).alias("is_left"),
        )
    )
    return members.groupBy("tile").applyInArrow(
        lambda table: link_tile(table, percent),
        "doc_id bigint, root bigint, n_links bigint",
    )


def _block_key(home: Column, part: Column) -> Column:
    return struct(home.alias("home"), part.alias("part"))


def _with_shingle_sets(texts: DataFrame, width: int, share: float) -> DataFrame:
    """Replace text with n_shingles, a digest of the set, and the shingles in the lowest ``share`` of the hash space."""
    schema = "n_shingles bigint, digest binary, shingles array<bigint>"
    shingle_struct = map_blobs(
        texts.sparkSession,
        text_bytes(),
        partial(_compute_shingle_sets, width=width, share=share),
        schema,
    )
    # Wrapping the UDF in a generator prevents a downstream filter from evaluating it a second time.
    return texts.select(*texts.drop("text").columns, inline(array(shingle_struct)))


def _compute_shingle_sets(texts: pa.Array, width: int, share: float) -> pa.Array:
    hashes, offsets = Words.of(texts).shingles(width)
    shingle_sets = [
        distinct(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    entries = np.concatenate(shingle_sets)
    sampled_indices = np.flatnonzero(entries >> np.uint64(32) < share * 2**32)
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        ),
        shingles=to_list_array(
            entries[sampled_indices].view(np.int64),
            np.searchsorted(sampled_indices, lengths_to_offsets(sizes)),
        ),
    )
