"""Containers for the DataFrames passed between pipeline stages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Graph:
    """The gold layer: movie nodes, person nodes and at most one acting edge per pair."""

    movies: DataFrame
    persons: DataFrame
    acted_in: DataFrame


@dataclass(frozen=True)
class LoaderBatch:
    """Movies and acting credits staged for merging into the graph.

    Keys may be null or duplicated. There is no persons table; persons are derived from the credits.
    """

    movies: DataFrame
    edges: DataFrame
