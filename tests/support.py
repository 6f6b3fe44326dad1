"""Helpers for writing small tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callsheet.model import Graph
from callsheet.operators.graph.cast_graph import CastGraph
from callsheet.sources import schemas
from callsheet.sources.catalog import TABLE_SCHEMAS


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, filling missing trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir, tables):
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def casts_to_edges(casts):
    return [(person, movie) for movie, members in casts.items() for person in members]


def make_cast_graph(spark, casts):
    return CastGraph.of(make_df(spark, casts_to_edges(casts), schemas.GRAPH_EDGES))


def make_graph(spark, persons, movies, casts):
    return Graph(
        make_df(spark, movies, schemas.GRAPH_MOVIES),
        make_df(spark, persons, schemas.GRAPH_PERSONS),
        make_df(spark, casts_to_edges(casts), schemas.GRAPH_EDGES),
    )


def _comparable(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 8)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_comparable, value)) if isinstance(value, (list, tuple)) else value


def to_multiset(rows):
    """Convert a DataFrame or list of tuples to a multiset, rounding floats to eight decimals."""
    return Counter(
        map(_comparable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def run_sql(statement, data_dir):
    """Run SQL in DuckDB on the tables in ``data_dir``; return column names and a multiset of rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.execute(statement)
        return [column[0] for column in result.description], to_multiset(
            result.fetchall()
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(df):
    """Return the total uncompressed shuffle size of a DataFrame that has already been collected."""
    total_bytes = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(n) for n in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange":
            total_bytes += node.metrics().apply("dataSize").value()
    return total_bytes


@contextmanager
def recorded_writes():
    """Record the ``plan``, ``path`` and row count (``rows``) of each Parquet write in the block."""
    writes = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer, path, *args, **kwargs):
        original_write(writer, path, *args, **kwargs)
        output_dir = Path(path.removeprefix("file:"))
        row_count = sum(
            pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet")
        )
        writes.append(
            SimpleNamespace(
                plan=physical_plan(writer._df), path=output_dir, rows=row_count
            )
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record)
        yield writes


@contextmanager
def stopped_at(target, method_name, should_fail=lambda *args, **kwargs: True):
    """Inject a failure into the first call matching ``should_fail`` and assert the block raises it."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if should_fail(*args, **kwargs):
            raise OSError("simulated stop")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(target, method_name, inject_failure)
        yield
