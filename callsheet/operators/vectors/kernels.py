"""NumPy kernels that each task runs on a bounded-size block of vectors."""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_TILE_ENTRIES = 2**21
# Tolerance well above the rounding error of a float32 cosine similarity.
_SHORTLIST_MARGIN = 1e-5


class Matches(NamedTuple):
    """Parallel arrays of target index (within its block), candidate id and similarity score."""

    target: np.ndarray
    candidate_id: np.ndarray
    score: np.ndarray


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix, one per row."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return np.asarray(embeddings.flatten(), dtype=np.float64).reshape(
        len(embeddings), -1
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. This is the inverse of :func:`to_matrix`."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def iter_row_tiles(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices that split a ``num_rows`` by ``num_cols`` product into small tiles."""
    tile_rows = max(1, _MAX_TILE_ENTRIES // num_cols)
    return (slice(start, start + tile_rows) for start in range(0, num_rows, tile_rows))


def find_nearest_centroid(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each unit vector's nearest centroid by cosine similarity."""
    tiles = iter_row_tiles(len(unit_vectors), len(centres))
    return np.concatenate(
        [(unit_vectors[tile] @ centres.T).argmax(axis=1) for tile in tiles]
    )


def _positions_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its group of equal keys."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def merge_top_k(partial_matches: list[Matches], k_per_target: np.ndarray) -> Matches:
    """Merge partial results into each target's top k, breaking ties by smallest candidate id."""
    target, candidate_id, score = map(np.concatenate, zip(*partial_matches))
    order = np.lexsort((candidate_id, -score, target))
    top_idx = order[
        _positions_within_group(target[order]) < k_per_target[target[order]]
    ]
    return Matches(target[top_idx], candidate_id[top_idx], score[top_idx])


def _limit_duplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of the ``limit`` smallest ids for each distinct vector."""
    vector_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(vector_bytes, return_inverse=True)[1]
    order = np.lexsort((ids, group_ids))
    return order[_positions_within_group(group_ids[order]) < limit]


def _compute_similarity(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute ``(1 + cosine) / 2`` per row pair, summing in a fixed order so equal vectors tie."""
    dot, left_sq_norm, right_sq_norm = np.zeros((3, len(left_idx)))
    for dimension in range(left.shape[1]):
        x = left[left_idx, dimension]
        y = right[right_idx, dimension]
        dot += x * y
        left_sq_norm += x * x
        right_sq_norm += y * y
    return (1 + np.clip(dot / np.sqrt(left_sq_norm * right_sq_norm), -1, 1)) / 2


def find_nearest_neighbours(
    targets: pa.Table, candidates: pa.Table | pa.RecordBatch
) -> Matches:
    """Find each target's k most similar candidates, reading k from its ``wanted`` column.

    A float32 matrix product selects a shortlist, and only the shortlist is rescored exactly. If
    ``targets`` has a ``floor`` column, candidates clearly below that minimum score are pruned.
    """
    if targets.num_rows == 0 or candidates.num_rows == 0:
        return Matches(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    left = to_matrix(targets["embedding"])
    k_per_target = np.asarray(targets["wanted"])
    right, ids = to_matrix(candidates["embedding"]), np.asarray(candidates["id"])
    candidate_idx = _limit_duplicate_vectors(right, ids, k_per_target.max())
    right, ids = right[candidate_idx], ids[candidate_idx]
    left_f32, right_f32 = (
        normalize_rows(matrix).astype(np.float32) for matrix in (left, right)
    )
    has_min_score = "floor" in targets.column_names
    min_cosines = (
        2 * np.asarray(targets["floor"]) - 1
        if has_min_score
        else np.full(len(left), -1)
    )
    min_cosines = min_cosines.astype(np.float32)
    partial_matches = []
    for tile in iter_row_tiles(len(left), len(right)):
        cosines = left_f32[tile] @ right_f32.T
        active_idx = np.flatnonzero(
            cosines.max(axis=1) >= min_cosines[tile] - _SHORTLIST_MARGIN
        )
        cosines = cosines[active_idx]
        capped_k = np.minimum(k_per_target[tile][active_idx], len(right))
        kth_cosines = np.sort(cosines, axis=1)[np.arange(len(active_idx)), -capped_k]
        thresholds = np.maximum(kth_cosines, min_cosines[tile][active_idx])
        rows, columns = np.nonzero(
            cosines >= thresholds[:, np.newaxis] - _SHORTLIST_MARGIN
        )
        rows = active_idx[rows] + tile.start
        shortlist = Matches(
            rows, ids[columns], _compute_similarity(left, rows, right, columns)
        )
        partial_matches.append(merge_top_k([shortlist], k_per_target))
    return merge_top_k(partial_matches, k_per_target)


def matches_to_table(matches: Matches, targets: pa.Table) -> pa.Table:
    """Convert matches to an Arrow table of ``(target_id, candidate_id, score)``."""
    target_id = np.asarray(targets["id"])[matches.target]
    return pa.table(
        {
            "target_id": target_id,
            "candidate_id": matches.candidate_id,
            "score": matches.score,
        }
    )
