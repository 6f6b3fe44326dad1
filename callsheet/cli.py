"""The jobs on the command line. Master and sizing come from Spark's own configuration."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from callsheet.model import Graph
from callsheet.operators.recommend.endpoints import ENDPOINTS, STATUS_NOT_FOUND
from callsheet.plans import embeddings, gold, ingest, serving, silver, silver_load
from callsheet.queries.listing import all_queries
from callsheet.session import session_builder
from callsheet.sources import filesystem, schemas
from callsheet.sources.documents import read_documents
from callsheet.sources.graph_store import GraphStore
from callsheet.sources.landing import LandingZone, read_landed_files
from callsheet.sources.marks import MarkStore
from callsheet.sources.parquet import read_parquet

EXIT_NOT_FOUND = 4


def _read_graph(spark: SparkSession, root: str) -> Graph:
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There is no graph at {root}")
    return GraphStore(spark, root).read()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the listings released since the high-water mark, then advance the mark."""
    responses = read_parquet(spark, args.responses, schemas.LISTING_RESPONSES)
    zone = LandingZone(spark, args.bronze)
    marks = MarkStore(spark, args.marks)
    print(ingest.ingest_listings(responses, zone, marks, args.run_date, args.since))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the credits that one month's movies still lack."""
    responses = read_parquet(spark, args.responses, schemas.CREDIT_RESPONSES)
    earlier = args.earlier_files and read_landed_files(
        spark, args.earlier_files, args.month
    )
    done = ingest.backfill_credits(
        responses, LandingZone(spark, args.bronze, earlier), args.month
    )
    print(f"{done.listed} movies listed, {done.saved} credits documents saved")


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the silver tables and the loader's batch from JSON documents."""
    layer = silver.build_silver(
        spark, args.movies, args.persons, args.silver, args.plain
    )
    layer.export_loader_batch()


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the silver layer's batch into the graph."""
    batch = silver.read_loader_batch(spark, args.silver)
    print(gold.load_batch(batch, GraphStore(spark, args.graph)))


def _crew(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all four silver tables into the graph, key crew included."""
    print(silver_load.load_silver(args.silver, GraphStore(spark, args.graph)))


def _month(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one landed month into the graph and show what changed."""
    store = GraphStore(spark, args.graph)
    silver_load.load_landed_month(args.landing, args.persons, store, args.month).show()


def _push(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the silver layer's batch into a graph database, or show what would be sent."""
    batch = silver.read_loader_batch(spark, args.silver)
    gold.push_to_database(batch, args.connect, args.connections).show(truncate=False)


def _embed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Learn actor embeddings from JSON movie documents and publish them in the graph."""
    documents = read_documents(spark, args.movies, schemas.MOVIE_DOCUMENTS)
    print(embeddings.refresh_embeddings(documents, GraphStore(spark, args.graph)))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the graph as CSV files and print their folder."""
    print(gold.export_files(_read_graph(spark, args.graph), args.output))


def _ask(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Print the JSON response for one name."""
    answer = ENDPOINTS[args.endpoint].answer(_read_graph(spark, args.graph), args.name)
    status, response = answer.select("status", "response").first()
    print(response)
    return EXIT_NOT_FOUND if status == STATUS_NOT_FOUND else None


def _answer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the responses for a Parquet table of names."""
    names = read_parquet(spark, args.names, "actor_name string")
    graph = _read_graph(spark, args.graph)
    serving.answer_names(ENDPOINTS[args.endpoint], graph, names, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over a folder of input tables; show its first rows or write all as Parquet."""
    rows = all_queries()[args.name](spark, args.data)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="callsheet", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *locations: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        subparser.set_defaults(run=run)
        for location in locations:
            subparser.add_argument(f"--{location}", required=True, metavar="PATH")
        return subparser

    ingest_options = command(_ingest, "responses", "bronze", "marks")
    ingest_options.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    ingest_options.add_argument(
        "--since", type=date.fromisoformat, help="overrides the mark"
    )
    backfill_options = command(_backfill, "responses", "bronze")
    backfill_options.add_argument(
        "--month", default=f"{date.today():%Y-%m}", help="yyyy-MM"
    )
    backfill_options.add_argument(
        "--earlier-files", help="a tree of <month>/<file>.json"
    )
    silver_options = command(_silver, "movies", "persons", "silver")
    silver_options.add_argument(
        "--plain", action="store_true", help="as new plain Parquet folders"
    )
    command(_gold, "silver", "graph")
    command(_crew, "silver", "graph")
    command(_month, "landing", "persons", "graph").add_argument("month", help="yyyy-MM")
    push_options = command(_push, "silver")
    push_options.add_argument(
        "--connect",
        type=pkgutil.resolve_name,
        help="module:function that opens a connection",
    )
    push_options.add_argument(
        "--connections", type=int, help="the most to open at a time"
    )
    command(_embed, "movies", "graph")
    command(_export, "graph", "output")
    ask_options = command(_ask, "graph")
    ask_options.add_argument("endpoint", choices=ENDPOINTS)
    ask_options.add_argument("name")
    command(_answer, "graph", "names", "output").add_argument(
        "endpoint", choices=ENDPOINTS
    )
    query_options = command(_query, "data")
    query_options.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_options.add_argument(
        "--output", metavar="PATH", help="a folder that does not exist yet"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. A failed job raises."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callsheet").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    return args.run(spark, args) or 0
