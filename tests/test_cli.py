"""End-to-end tests that run the CLI commands in the order a user would."""

import json
from pathlib import Path

from callsheet.cli import EXIT_NOT_FOUND, main


def run(capsys, command, *args, status=0, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    assert main([command, *flags, *args]) == status
    return capsys.readouterr().out.strip()


def test_ingest_then_backfill_saves_credits_once(spark, small_dir, tmp_path, capsys):
    bronze_dir = tmp_path / "bronze"
    watermark_dir = tmp_path / "marks"
    listings_path, credits_path = (
        f"{small_dir}/{kind}_responses.parquet" for kind in ("listing", "credit")
    )
    run(
        capsys,
        "ingest",
        responses=listings_path,
        bronze=bronze_dir,
        marks=watermark_dir,
        run_date="2026-01-05",
    )
    first_output, second_output = (
        run(
            capsys,
            "backfill",
            responses=credits_path,
            bronze=bronze_dir,
            month="2026-01",
        )
        for _ in range(2)
    )
    assert " 0 credits" not in first_output and " 0 credits" in second_output


def test_builds_queries_and_exports_graph_from_documents(spark, tmp_path, capsys):
    movies_path = tmp_path / "movies.json"
    persons_path = tmp_path / "persons.json"
    movies_path.write_text(
        json.dumps({"id": 1, "credits": {"cast": [{"id": 1}, {"id": 2}]}})
    )
    persons_path.write_text(
        json.dumps([{"id": 1, "name": "Ann"}, {"id": 2, "name": "Bob"}])
    )
    silver_dir = tmp_path / "silver"
    graph_dir = tmp_path / "gold"
    run(
        capsys,
        "silver",
        "--plain",
        movies=movies_path,
        persons=persons_path,
        silver=silver_dir,
    )
    assert spark.read.parquet(f"{silver_dir}/edges_acted_in").count() == 2
    push_output = run(
        capsys, "push", silver=silver_dir, connect="unittest.mock:MagicMock"
    )
    assert "CREATE CONSTRAINT" in push_output
    run(capsys, "gold", silver=silver_dir, graph=graph_dir)
    response = json.loads(run(capsys, "ask", "ego-graph", "Ann", graph=graph_dir))
    assert response["ego_network"] == [
        {"movie_title": "Unknown Title", "co_actors": ["Bob"]}
    ]

    run(capsys, "ask", "vector-ai", "Ann", graph=graph_dir, status=EXIT_NOT_FOUND)
    run(capsys, "embed", movies=movies_path, graph=graph_dir)
    response = json.loads(run(capsys, "ask", "vector-ai", "Ann", graph=graph_dir))
    assert response["recommendations"] == [{"actor": "Bob", "score": 1.0}]

    export_dir = Path(run(capsys, "export", graph=graph_dir, output=tmp_path / "csv"))
    assert next(export_dir.glob("persons/*.csv")).read_text().startswith("id,name\n")


def test_query_command_writes_results(spark, small_dir, tmp_path, capsys):
    run(
        capsys,
        "query",
        "document_quality_report",
        data=small_dir,
        output=tmp_path / "report",
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 10
