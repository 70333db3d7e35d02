"""Exact Jaccard similarity join on word shingles, using a blocked product of the document-shingle incidence matrix.

Multiplying this sparse matrix by its transpose gives all pairwise overlaps. Bounds derived from the set sizes put
almost all of the product below the threshold, so only some of its blocks are computed:

1. A document with n shingles must share ``t * n`` of them with any match. Columns that occur in only one document
   are dropped, along with rows that have too few columns left. The remaining rows are deduplicated, which handles
   exact duplicates and near duplicates that differ only in words unique to each.
2. With columns sorted by ascending frequency, linked rows must share a column in their prefixes (Xiao et al.,
   "Efficient similarity joins for near duplicate detection", 2008). Rows that share such a column form a block.
3. Blocks are split into size-bounded tiles, which ``beatbook.llm.tiles`` multiplies. Instead of emitting pairs, a
   tile returns each row's link count and a forest with the same connected components as the links.
"""

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.arithmetic import sum_if
from beatbook.llm import parcels
from beatbook.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    dense_rank_rows,
    is_run_start,
)
from beatbook.llm.blocks import (
    BLOCK_WORDS,
    estimate_num_shards,
    build_word_blocks,
    get_word_hashes,
)
from beatbook.llm.documents import KEY_TYPE, arrow_schema, to_keyed_documents
from beatbook.llm.parcels import MESSAGE_SCHEMA, RoutedKeys, route, unpack
from beatbook.llm.staging import materialize
from beatbook.llm.tiles import LINK_SCHEMA, link_tile
from beatbook.llm.words import window_hashes
from beatbook.operators.components import connected_components
from beatbook.storage.scratch import short_lived_scratch

# Approximate entry and row limits for one stripe of a block (half a tile). Stripes are multiplied in bands.
_STRIPE_ENTRIES = 1 << 20
_STRIPE_ROWS = 8192
_BANDS_PER_STRIPE = 16

# Hash table slots per corpus word, used to count column frequencies. Collisions only overestimate a frequency,
# which makes pruning less effective but never loses a link.
_SLOTS_PER_WORD = 64

_INCIDENCE_SCHEMA = f"key {KEY_TYPE}, n_shingles long, n_shared long, fingerprint binary, shared array<long>"


def link_documents(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    block_words: int = BLOCK_WORDS,
    stripe_rows: int = _STRIPE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is represented by its set of ``shingle_size``-word shingles, after splitting on ASCII whitespace and
    lowercasing ASCII letters; a shorter text is a single shingle. Two rows are linked if their Jaccard similarity is
    at least ``threshold_pct`` percent. ``component_id`` is the smallest id in the row's connected component, and
    ``n_links`` is the number of directly linked rows.

    A text that is null or has no words has no shingles and no links. Each row is a separate document, so duplicate
    rows link to each other. Null ids are ignored when choosing the smallest id. Other columns are ignored.
    """
    clusters = _cluster_documents(
        documents, shingle_size, threshold_pct, block_words, stripe_rows
    )
    return clusters.select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep exactly one row per ``link_documents`` component, the one with the smallest id, preserving all columns."""
    clusters = _cluster_documents(
        documents, shingle_size, threshold_pct, BLOCK_WORDS, _STRIPE_ROWS
    )
    duplicate_keys = clusters.filter("key != keeper").select("key").distinct()
    return (
        to_keyed_documents(documents)
        .dropDuplicates(["key"])
        .join(duplicate_keys, "key", "left_anti")
        .select("document.*")
    )


def _cluster_documents(
    documents: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_words: int,
    stripe_rows: int,
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` and ``keeper`` (the smallest key in its component)."""
    if not 0 < threshold_pct <= 100:
        raise ValueError(
            f"percent must be above 0 and at most 100, not {threshold_pct}"
        )
    with short_lived_scratch(documents.sparkSession) as scratch_dir:
        incidence_df = _build_incidence_rows(
            documents, shingle_size, threshold_pct, block_words, scratch_dir
        )
        groups, matrix = _deduplicate_rows(incidence_df, scratch_dir)
        tiles = _build_tiles(
            matrix,
            _assign_blocks(matrix, threshold_pct, scratch_dir),
            stripe_rows,
            scratch_dir,
        ).groupBy("tile")
        band_rows = max(stripe_rows // _BANDS_PER_STRIPE, 4)
        links = materialize(
            tiles.applyInArrow(
                lambda tile: link_tile(tile, threshold_pct, band_rows), LINK_SCHEMA
            ),
            scratch_dir,
        )
        components = materialize(
            _find_components(groups, links, threshold_pct, scratch_dir), scratch_dir
        )

        candidates = incidence_df.drop("shared").join(components, "fingerprint")
        candidates = candidates.selectExpr(
            "key", "n_shingles", "n_links", "if(n_links > 0, keeper, key) AS keeper"
        )
        singletons = incidence_df.filter("fingerprint IS NULL").select(
            "key", "n_shingles", F.lit(0), "key"
        )
        return materialize(candidates.union(singletons))


def _build_incidence_rows(
    documents: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    block_words: int,
    scratch_dir: str,
) -> DataFrame:
    """Assign each document a ``row`` id and, if it could have a link, a ``fingerprint`` of its pruned shingle set.

    Among identical rows in a block, only the first stores ``shared``: its potentially shared columns, sorted by
    ascending frequency.
    """
    schema = arrow_schema(_INCIDENCE_SCHEMA)
    with short_lived_scratch(documents.sparkSession) as blocks_dir:
        blocks = build_word_blocks(documents, block_words, blocks_dir)
        shards = range(estimate_num_shards(blocks, block_words))
        slot_bits = (len(shards) * block_words * _SLOTS_PER_WORD).bit_length()

        def route_slots(shingles: np.ndarray) -> RoutedKeys:
            return route(
                [(shingles >> (64 - slot_bits)).view(np.int64)], shards, hashes=shingles
            )

        def emit_slot_counts(block: dict) -> list[pa.Table]:
            routed = route_slots(_build_shingle_sets(block, shingle_size)[0])
            return [routed.parcels(block["address"], routed.counts(), chained=True)]

        def prune_block(block: dict, received: pa.Table) -> pa.Table:
            shingles, sizes = _build_shingle_sets(block, shingle_size)
            doc_freqs = route_slots(shingles).spread(
                *parcels.decode_replies(received, shards, width=1)
            )
            pruned = zip(
                *_prune_rows(shingles.view(np.int64), sizes, doc_freqs, threshold_pct)
            )
            return pa.table([block["keys"], sizes, *pruned], schema)

        counts = (
            parcels.emit_messages(blocks.drop("keys"), emit_slot_counts)
            .groupBy("target")
            .applyInArrow(_count_document_frequencies, MESSAGE_SCHEMA)
        )
        incidence_df = parcels.deliver(counts, blocks, prune_block, _INCIDENCE_SCHEMA)
        return materialize(
            incidence_df.withColumn("row", F.monotonically_increasing_id()), scratch_dir
        )


def _count_document_frequencies(received: pa.Table) -> pa.Table:
    slots, counts = parcels.decode_messages(received, chained=True)
    ranks, _ = dense_rank_rows(slots)
    return parcels.build_replies(
        received, [np.bincount(ranks, counts).astype(np.int64)[ranks]]
    )


def _build_shingle_sets(
    block: dict, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted distinct shingle hashes as one concatenated array, and the count per document."""
    word_hashes = get_word_hashes(block)
    offsets = lengths_to_offsets(unpack(block["lengths"])).tolist()
    block_shingles = window_hashes(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= shingle_size:
            shingles = np.sort(block_shingles[start : end - shingle_size + 1])
        else:
            shingles = window_hashes(word_hashes[start:end], max(end - start, 1))
        shingle_sets.append(shingles[is_run_start(shingles)])
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets]
    )


def _prune_rows(
    shingles: np.ndarray, sizes: np.ndarray, doc_freqs: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, bytes | None, np.ndarray | None]]:
    """Yield each row's shared column count, fingerprint and shared columns."""
    is_shared = doc_freqs > 1
    seen_fingerprints = set()
    shingles = shingles[is_shared]
    doc_freqs = doc_freqs[is_shared]
    offsets = lengths_to_offsets(segment_sums(is_shared, sizes))
    for size, (start, end) in zip(sizes.tolist(), itertools.pairwise(offsets.tolist())):
        if not size or 100 * (end - start) < threshold_pct * size:
            yield end - start, None, None
            continue
        fingerprint = hashlib.blake2b(
            shingles[start:end], digest_size=16, salt=size.to_bytes(8)
        ).digest()
        freq_order = start + np.argsort(doc_freqs[start:end], kind="stable")
        yield end - start, fingerprint, (
            None if fingerprint in seen_fingerprints else shingles[freq_order]
        )
        seen_fingerprints.add(fingerprint)


def _deduplicate_rows(
    incidence_df: DataFrame, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows by fingerprint, returning the groups and the matrix of their representative rows.

    Each group has a representative ``row``, a row count (``copies``) and a minimum key (``least``).
    """
    groups = incidence_df.filter("fingerprint IS NOT NULL").groupBy(
        "fingerprint", "n_shingles", "n_shared"
    )
    groups = groups.agg(
        F.min("row").alias("row"),
        F.min("key").alias("least"),
        F.count("*").alias("copies"),
    )
    groups = materialize(groups, scratch_dir)
    shingles_df = incidence_df.filter("shared IS NOT NULL").select(
        "row", "n_shingles", "shared"
    )
    return groups, materialize(
        shingles_df.join(groups.select("row", "copies"), "row"), scratch_dir
    )


def _assign_blocks(
    matrix: DataFrame, threshold_pct: int, scratch_dir: str
) -> DataFrame:
    """Assign rows to blocks by prefix filtering, returning ``block``, ``row``, ``entries`` and a ``core`` flag.

    From the first column that two linked rows share, at least ``t * n`` columns remain in each row, and at least
    ``2t / (1 + t) * n`` in the smaller one, which makes it a core row. Columns with the same first core row are
    grouped into one block, so a cluster of near duplicates produces a few blocks instead of one per column.
    """
    prefix_sql = f"slice(shared, 1, cast(size(shared) - ({threshold_pct} * n_shingles + 99) div 100 + 1 AS int))"
    prefixes = matrix.selectExpr(
        "row", "n_shingles", "size(shared) AS entries", f"{prefix_sql} AS prefix"
    ).selectExpr(
        "row", "n_shingles", "entries", "posexplode(prefix) AS (place, shingle)"
    )
    prefixes = prefixes.withColumn(
        "core",
        F.expr(
            f"(entries - place) * {100 + threshold_pct}L >= {2 * threshold_pct} * n_shingles"
        ),
    )
    shingle_blocks = prefixes.groupBy("shingle").agg(
        F.min(F.when(F.col("core"), F.col("row"))).alias("block"),
        F.count("*").alias("rows"),
    )
    shingle_blocks = materialize(
        shingle_blocks.filter("block IS NOT NULL AND rows > 1").drop("rows"),
        scratch_dir,
    )
    members = prefixes.join(shingle_blocks, "shingle").groupBy(
        "block", "row", "entries"
    )
    return materialize(members.agg(F.bool_or("core").alias("core")), scratch_dir)


def _build_tiles(
    matrix: DataFrame, members: DataFrame, stripe_rows: int, scratch_dir: str
) -> DataFrame:
    """Assign rows to tiles. Each ``tile`` pairs a core stripe with a core or non-core stripe of the same block."""
    row_load = F.greatest(F.lit(1 / stripe_rows), F.col("entries") / _STRIPE_ENTRIES)
    block_loads = members.withColumn("load", row_load).groupBy("block")
    block_loads = block_loads.agg(
        F.sum("load").alias("load"), sum_if(F.col("core"), "load").alias("core_load")
    )
    # Blocks that fit in a single tile are not split.
    layouts = block_loads.selectExpr(
        "block",
        "if(load <= 2, 1, ceil(core_load)) AS core_stripes",
        "if(load <= 2, 0, ceil(load - core_load)) AS outer_stripes",
    )
    stripe = F.expr(
        "if(core OR outer_stripes = 0, pmod(xxhash64(row), core_stripes),"
        " core_stripes + pmod(xxhash64(row), outer_stripes))"
    )
    num_partners = F.when(
        F.col("core"), F.col("core_stripes") + F.col("outer_stripes")
    ).otherwise(F.col("core_stripes"))
    assignment = F.struct(
        "block", "core", stripe.alias("stripe"), num_partners.alias("partners")
    )
    # The collected list is bounded, since a row has fewer blocks than shingles.
    assignments = (
        members.join(materialize(layouts, scratch_dir), "block")
        .groupBy("row")
        .agg(F.collect_list(assignment).alias("places"))
    )
    return (
        matrix.join(assignments, "row")
        .selectExpr(
            "*", "places.block AS blocks", "places.core AS cores", "inline(places)"
        )
        .selectExpr("*", "explode(sequence(0, partners - 1)) AS partner")
        .selectExpr(
            "struct(block, least(stripe, partner) AS left, greatest(stripe, partner) AS right) AS tile",
            *(
                "row",
                "stripe",
                "core",
                "copies",
                "n_shingles",
                "shared",
                "blocks",
                "cores",
            ),
        )
    )


def _find_components(
    groups: DataFrame, links: DataFrame, threshold_pct: int, scratch_dir: str
) -> DataFrame:
    """Return ``n_links`` and the component's ``keeper`` per ``fingerprint``. ``keeper`` applies only to linked rows.

    Rows with the same fingerprint overlap in exactly their shared columns, so either all pairs link or none do.
    """
    roots = connected_components(links.select("row", "root")).withColumnRenamed(
        "node", "row"
    )
    degrees = links.groupBy("row").agg(F.sum("links").alias("links"))
    nodes = groups.join(roots, "row", "left").join(degrees, "row", "left")
    nodes = materialize(
        nodes.withColumn("root", F.coalesce("root", "row")), scratch_dir
    )
    canonical_keys = materialize(
        nodes.groupBy("root").agg(F.min("least").alias("keeper")), scratch_dir
    )
    group_links_sql = f"if({100 + threshold_pct} * n_shared >= {2 * threshold_pct} * n_shingles, copies - 1, 0)"
    return nodes.join(canonical_keys, "root").selectExpr(
        "fingerprint", f"coalesce(links, 0) + {group_links_sql} AS n_links", "keeper"
    )
