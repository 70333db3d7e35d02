"""Per-tile multiplication of the document-by-shingle incidence matrix, run within a similarity join task."""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.arrays import lengths_to_segment_ids, concat_ranges, is_run_start
from beatbook.operators.components import find_component_roots

LINK_SCHEMA = "row long, root long, links long"

# Dense multiplication is cheaper for columns shared by more than this fraction of a tile's row pairs.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 2048


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix with ``height`` rows in coordinate (COO) format, sorted by column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray


def build_incidence_matrix(
    height: int, rows: np.ndarray, columns: np.ndarray
) -> IncidenceMatrix:
    order = np.argsort(columns)
    return IncidenceMatrix(height, rows[order], columns[order])


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Compute ``left @ right.T``, accumulating over panels of the columns present in both matrices."""
    columns = left.columns[is_run_start(left.columns)]
    starts = [np.searchsorted(matrix.columns, columns) for matrix in (left, right)]
    sizes = [
        np.searchsorted(matrix.columns, columns, "right") - start
        for matrix, start in zip((left, right), starts)
    ]
    pair_counts = sizes[0] * sizes[1]
    product = np.zeros((left.height, right.height), np.int64)
    is_dense = pair_counts > _DENSITY_THRESHOLD * product.size

    for panel in _split_into_panels(is_dense):
        factors = [
            np.zeros((len(panel), matrix.height), np.float32)
            for matrix in (left, right)
        ]
        for factor, matrix, start, size in zip(factors, (left, right), starts, sizes):
            factor[
                lengths_to_segment_ids(size[panel]),
                matrix.rows[concat_ranges(start[panel], size[panel])],
            ] = 1
        product += (factors[0].T @ factors[1]).astype(np.int64)
    for panel in _split_into_panels(~is_dense & (pair_counts > 0)):
        col_indices = np.repeat(panel, sizes[0][panel])
        left_rows = np.repeat(
            left.rows[concat_ranges(starts[0][panel], sizes[0][panel])],
            sizes[1][col_indices],
        )
        right_rows = right.rows[
            concat_ranges(starts[1][col_indices], sizes[1][col_indices])
        ]
        np.add.at(product.reshape(-1), left_rows * right.height + right_rows, 1)
    return product


class _Band(NamedTuple):
    """A subset of a tile's rows, with incidence matrices for their shingles, earlier blocks and earlier block cores."""

    members: np.ndarray
    shingles: IncidenceMatrix
    blocks: IncidenceMatrix
    cores: IncidenceMatrix


def link_tile(tile: pa.Table, threshold_pct: int, band_size: int) -> pa.Table:
    """Return each linked ``row`` in the tile with its similar-document count (``links``) and component ``root``.

    The product is computed in ``band_size`` by ``band_size`` chunks. A pair of rows can appear in several blocks,
    so its link is counted only in the first one.
    """
    tile_key = tile["tile"][0].as_py()
    row_ids, stripes, is_core, doc_counts, shingle_counts = (
        tile[column].to_numpy()
        for column in ("row", "stripe", "core", "copies", "n_shingles")
    )
    left_bands = _split_into_bands(
        tile, is_core & (stripes == tile_key["left"]), band_size, tile_key["block"]
    )
    right_bands = _split_into_bands(
        tile, stripes == tile_key["right"], band_size, tile_key["block"]
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in itertools.product(left_bands, right_bands):
        left_rows = left.members
        right_rows = right.members
        is_link = (
            np.less.outer(left_rows, right_rows)
            | ~is_core[right_rows]
            | (tile_key["left"] != tile_key["right"])
        )
        for earlier_blocks in ((left.cores, right.blocks), (left.blocks, right.cores)):
            if is_link.any() and all(len(matrix.rows) for matrix in earlier_blocks):
                is_link &= count_overlaps(*earlier_blocks) == 0
        if is_link.any():
            # The union size is |A| + |B| - overlap, so the set sizes alone determine the overlap a link requires.
            min_scaled_overlap = np.add.outer(
                threshold_pct * shingle_counts[left_rows],
                threshold_pct * shingle_counts[right_rows],
            )
            is_link &= (100 + threshold_pct) * count_overlaps(
                left.shingles, right.shingles
            ) >= min_scaled_overlap
            link_counts[left_rows] += is_link @ doc_counts[right_rows]
            link_counts[right_rows] += doc_counts[left_rows] @ is_link
            roots = _merge_components(roots, left_rows, right_rows, is_link)
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "row": row_ids[linked],
            "root": row_ids[roots[linked]],
            "links": link_counts[linked],
        }
    )


def _split_into_panels(
    mask: np.ndarray, size: int = _PANEL_COLUMNS
) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _split_into_bands(
    tile: pa.Table, row_mask: np.ndarray, band_size: int, block: int
) -> list[_Band]:
    def explode(column: str, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = tile[column].take(indices).combine_chunks()
        return lengths_to_segment_ids(
            pc.list_value_length(lists).to_numpy()
        ), lists.flatten().to_numpy(zero_copy_only=False)

    def build_band(indices: np.ndarray) -> _Band:
        (rows, blocks), (_, in_core) = explode("blocks", indices), explode(
            "cores", indices
        )
        earlier_blocks = (
            build_incidence_matrix(len(indices), rows[mask], blocks[mask])
            for mask in (blocks < block, in_core & (blocks < block))
        )
        return _Band(
            indices,
            build_incidence_matrix(len(indices), *explode("shared", indices)),
            *earlier_blocks,
        )

    return [build_band(indices) for indices in _split_into_panels(row_mask, band_size)]


def _merge_components(
    roots: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    is_link: np.ndarray,
) -> np.ndarray:
    """Merge linked components, using one edge per row in each iteration to avoid building the full edge list."""
    while (
        needs_merge := is_link & np.not_equal.outer(roots[left_rows], roots[right_rows])
    ).any():
        rows = np.flatnonzero(needs_merge.any(axis=1))
        columns = np.flatnonzero(needs_merge.any(axis=0))
        src = left_rows[np.concatenate([rows, needs_merge.argmax(axis=0)[columns]])]
        dst = right_rows[np.concatenate([needs_merge.argmax(axis=1)[rows], columns])]
        roots = find_component_roots(len(roots), roots[src], roots[dst])[roots]
    return roots
