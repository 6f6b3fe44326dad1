"""Estimate the number of persons within a few co-star hops by propagating sketches along edges.

This is HyperANF (Boldi, Rosa and Vigna, 2011) on the bipartite graph. Each HyperLogLog sketch is
sent once to each block of nodes that needs it, regardless of neighbourhood size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.hashing import hash_ids
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.operators.graph.co_stars import CoStarNetwork
from callsheet.operators.graph.relay import Rule, relay

# 2,048 registers: under 1 kB per compressed sketch and a standard error of 2.3%.
SKETCH_PRECISION = 11
_SLICE_REGISTERS = 256
_REGISTER_SUMS_SCHEMA = "person_id bigint, filled bigint, weight double"
_REGISTER_WEIGHTS = np.append(0, 0.5 ** np.arange(1, 256))


def _init_sketches(
    persons: np.ndarray, offset: int, width: int, num_registers: int
) -> np.ndarray:
    """Return ``width`` registers, starting at ``offset``, of each person's single-element sketch."""
    hashes = hash_ids(persons)
    register_idx = (hashes % num_registers).astype(np.int64) - offset
    rows = np.flatnonzero((register_idx >= 0) & (register_idx < width))
    sketches = np.zeros((len(persons), width), np.uint8)
    # Store the position of the first set bit in the upper 40 bits of the hash.
    sketches[rows, register_idx[rows]] = 41 - np.frexp(hashes[rows] >> 24)[1]
    return sketches


def _sum_registers(
    persons: np.ndarray, _: np.ndarray, sketches: np.ndarray
) -> pa.RecordBatch:
    """Return the count and total weight of each sketch's non-zero registers, for the estimator."""
    columns = [
        persons,
        np.count_nonzero(sketches, axis=1),
        _REGISTER_WEIGHTS[sketches].sum(axis=1),
    ]
    return pa.record_batch(columns, ["person_id", "filled", "weight"])


def _estimate_cardinality(precision: int) -> Column:
    """Apply Ertl's estimator (2017), which needs no bias correction for small or medium sets."""
    num_registers = 2**precision
    empty_ratio = 1 - F.col("filled") / num_registers
    series = sum(
        (empty_ratio**2.0**k * 2.0 ** (k - 1) for k in range(1, precision + 6)),
        empty_ratio,
    )
    cardinality = (
        num_registers**2
        / (2 * math.log(2))
        / (num_registers * series + F.col("weight"))
    )
    return F.round(cardinality).cast("bigint")


def estimate_network_reach(
    graph: CastGraph, steps: int = 3, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return each person's ``reach_1`` (exact) through ``reach_<steps>`` (estimated).

    The values never decrease from one step to the next.
    """
    graph = graph.bare()
    reach = (
        graph.edges.select("person_id")
        .distinct()
        .join(CoStarNetwork.of(graph).sizes(), "person_id", "left")
        .select("person_id", F.zeroifnull("co_star_count").alias("reach_1"))
    )
    num_registers = 2**precision
    width = min(num_registers, _SLICE_REGISTERS)

    def init_slice(persons: np.ndarray, slice_idx: int) -> np.ndarray:
        return _init_sketches(persons, slice_idx * width, width, num_registers)

    rule = Rule(init_slice, np.maximum, slices=num_registers // width)
    for step, slice_sums in enumerate(
        relay(graph, rule, steps, _sum_registers, _REGISTER_SUMS_SCHEMA)[1:], start=2
    ):
        totals = (
            slice_sums.groupBy("person_id")
            .sum("filled", "weight")
            .toDF(*slice_sums.columns)
        )
        estimates = totals.select(
            "person_id", (_estimate_cardinality(precision) - 1).alias("others")
        )
        reach = (
            reach.join(estimates, "person_id")
            .withColumn(f"reach_{step}", F.greatest("others", f"reach_{step - 1}"))
            .drop("others")
        )
    return reach
