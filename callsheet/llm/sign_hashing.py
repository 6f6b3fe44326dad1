"""Random-hyperplane locality-sensitive hashing (LSH), with exact checks of candidate pairs."""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callsheet.llm.batches import Batches
from callsheet.llm.components import Pairs, build_spanning_links
from callsheet.llm.hashing import mix64
from callsheet.llm.tiles import generate_tile_pairs, rebatch_by_tile

_TABLE_BITS = 12
_MIN_SIGN_BITS = 12
_MAX_VALUES_IN_MEMORY = 2**19
# Well above the floating-point difference between two ways of computing the same cosine.
COSINE_TOLERANCE = 1e-9


def as_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Return the vectors as zero-padded rows, each scaled by a power of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def split_row_chunks(rows: np.ndarray, width: int) -> list[np.ndarray]:
    """Split rows into chunks that bound memory use when each row expands to ``width`` values."""
    return np.array_split(rows, 1 + len(rows) * width // _MAX_VALUES_IN_MEMORY)


@functools.lru_cache(maxsize=2)
def _random_hyperplanes(dimensions: int, num_planes: int) -> np.ndarray:
    # Sampled row by row, so zero-padding a vector does not change its projections.
    return np.random.default_rng(0).standard_normal((dimensions, num_planes))


@dataclass(frozen=True)
class SignHashing:
    """LSH with ``tables`` hash tables of ``bits`` hyperplanes each, for cosines >= ``threshold``.

    Each input row is a graph node: a ``vector``, its number of ``copies``, the ``scope`` within
    which it is compared, and a ``clique`` whose members are already known to match.
    """

    threshold: float
    bits: int
    tables: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_rate: float
    ) -> "SignHashing":
        """Choose enough bits to keep random collisions rare and enough tables for ``miss_rate``."""
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        for bits in range(max(num_vectors.bit_length(), _MIN_SIGN_BITS), 0, -1):
            table_miss_prob = 1 - bit_match_prob**bits
            tables = (
                math.ceil(math.log(miss_rate, table_miss_prob))
                if table_miss_prob
                else 1
            )
            if tables <= 2**_TABLE_BITS:
                break
        return cls(threshold, bits, tables)

    def signatures(self, matrix: np.ndarray) -> np.ndarray:
        """Return the packed sign bits, with one row per table and one column per vector."""
        planes = _random_hyperplanes(matrix.shape[1], self.tables * self.bits)
        bit_weights = 1 << np.arange(self.bits)
        chunk_signatures = (
            (chunk @ planes > 0).reshape(len(chunk), self.tables, self.bits)
            @ bit_weights
            for chunk in split_row_chunks(matrix, planes.shape[1])
        )
        return np.ascontiguousarray(np.concatenate(list(chunk_signatures)).T)

    def file(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield ``(node, clique, bucket)`` per table. A bucket's low bits hold the table index."""
        for batch in batches:
            scopes = batch["scope"].to_numpy()
            nodes = batch.select(["node", "clique"])
            for table, signs in enumerate(
                self.signatures(as_padded_matrix(batch["vector"]))
            ):
                buckets = mix64(scopes ^ signs).view(np.int64) << _TABLE_BITS | table
                yield nodes.append_column("bucket", buckets)

    def _first_meetings(
        self, tiles: pa.RecordBatch, matrix: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs, one per row, that share no clique and no earlier table's bucket."""
        signatures = self.signatures(matrix)
        table_ids = tiles["bucket"].to_numpy() % 2**_TABLE_BITS
        scopes = tiles["scope"].to_numpy()
        cliques = tiles["clique"].to_numpy()
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

        def is_candidate(left_rows: slice, right_rows: slice) -> np.ndarray:
            return (
                unit_vectors[left_rows] @ unit_vectors[right_rows].T
                >= self.threshold - COSINE_TOLERANCE
            )

        for left, right in generate_tile_pairs(tiles, is_candidate):
            is_pending = (scopes[left] == scopes[right]) & (
                cliques[left] != cliques[right]
            )
            candidates = []
            for table, signs in enumerate(signatures):
                left, right = left[is_pending], right[is_pending]
                collides = signs[left] == signs[right]
                in_table = table_ids[left] == table
                candidates.append(
                    np.column_stack(
                        [left[collides & in_table], right[collides & in_table]]
                    )
                )
                is_pending = ~(collides | in_table)
                if not is_pending.any():
                    break
            yield from split_row_chunks(np.concatenate(candidates), matrix.shape[1])

    def _links(
        self, tiles: pa.RecordBatch, match_counts: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield matching clique pairs, adding each row's matches to ``match_counts`` in place."""
        matrix = as_padded_matrix(tiles["vector"])
        norms = np.linalg.norm(matrix, axis=1)
        cliques = tiles["clique"].to_numpy()
        copies = tiles["copies"].to_numpy()
        for pairs in self._first_meetings(tiles, matrix):
            cosines = np.einsum("ij,ij->i", *matrix[pairs.T]) / norms[pairs].prod(
                axis=1
            )
            left, right = pairs[cosines >= self.threshold].T
            np.add.at(match_counts, left, copies[right])
            np.add.at(match_counts, right, copies[left])
            if len(left):
                yield cliques[left], cliques[right]

    def verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs and yield ``(node, root, linked)`` rows.

        Each row is either a spanning edge between matching cliques or a node's match count.
        """
        for tiles in rebatch_by_tile(batches):
            match_counts = np.zeros(len(tiles), np.int64)
            links = build_spanning_links(self._links(tiles, match_counts))
            yield pa.record_batch({**links, "linked": np.zeros_like(links["node"])})
            nodes = tiles["node"].filter(match_counts > 0)
            yield pa.record_batch(
                {"node": nodes, "root": nodes, "linked": match_counts[match_counts > 0]}
            )
