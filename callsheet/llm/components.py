"""Connected components over an edge list of links."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.llm.batches import Batches, rebatch_by_group
from callsheet.llm.grouping import salted_join, store_and_count
from callsheet.llm.hashing import mix64
from callsheet.sources.scratch import release_materialized

LINKS_SCHEMA = "node long, root long"
_LINKS_IN_MEMORY, _PAIRS_PER_MERGE = 2**19, 2**15

Pairs = tuple[np.ndarray, np.ndarray]


def _build_star_links(left: np.ndarray, right: np.ndarray) -> Pairs:
    """Reduce each component to a star by linking its nodes to the lowest-ranked one.

    Nodes are ranked by hash, so convergence on long chains does not depend on node id order.
    """
    endpoints = np.concatenate([left, right])
    _, first_indices, ranks = np.unique(
        mix64(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = np.arange(len(first_indices))
    pending_links = ranks.reshape(2, -1)
    while pending_links.size:
        np.minimum.at(roots, pending_links.max(axis=0), pending_links.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        pending_links = roots[pending_links]
        pending_links = pending_links[:, pending_links[0] != pending_links[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def build_spanning_links(pairs: Iterable[Pairs]) -> dict[str, np.ndarray]:
    """Reduce node pairs to a spanning forest, returned as the columns of ``LINKS_SCHEMA``."""
    buffer = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for left, right in pairs:
        buffer.append((left, right))
        num_pending += len(left)
        if num_pending >= _PAIRS_PER_MERGE:
            buffer = [_build_star_links(*np.hstack(buffer))]
            num_pending = 0
    nodes, roots = _build_star_links(*np.hstack(buffer)) if num_pending else buffer[0]
    return {"node": nodes, "root": roots}


def _merge_roots(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["node"], _LINKS_IN_MEMORY):
        nodes = batch["node"].to_numpy()
        roots = batch["root"].to_numpy()
        root_conflicts = (nodes[1:] == nodes[:-1]) & (roots[1:] != roots[:-1])
        unconverged = root_conflicts.any() or (mix64(roots) > mix64(nodes)).any()
        links = build_spanning_links([(nodes, roots)])
        yield pa.record_batch(
            {**links, "unsettled": np.full(len(links["node"]), unconverged)}
        )


def _merge_links(links: DataFrame) -> DataFrame:
    """Partition links by node and merge each node's roots into the lowest-ranked one."""
    by_node = (
        links.select("node", "root").repartition("node").sortWithinPartitions("node")
    )
    return by_node.mapInArrow(_merge_roots, f"{LINKS_SCHEMA}, unsettled boolean")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, linking each node to its grandparent."""
    parents = forest.select(F.col("node").alias("root"), F.col("root").alias("onward"))
    return salted_join(forest.select("node", "root"), parents, "root", ["node"]).select(
        "node",
        F.coalesce("onward", "root").alias("root"),
        F.col("onward").isNotNull().alias("unsettled"),
    )


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` with one root per undirected component. Roots have no row.

    Links are merged into a forest, then paths are compressed until every node points directly to
    its root. No iteration increases the link count, and each is materialized, so losing an executor
    recomputes only part of one iteration.
    """
    previous = []
    for step in (_merge_links, _compress_paths):
        unconverged = True
        while unconverged:
            links, unconverged = store_and_count(step(links), F.col("unsettled"))
            release_materialized(*previous)
            previous = [links]
    return links.select("node", "root")
