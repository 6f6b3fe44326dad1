"""Tests for the corpus pipeline stages, query parity with SQL, and empty input tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from callsheet.llm import bpe, queries, queries_sql
from callsheet.llm.grouping import store
from callsheet.sources import filesystem
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_rows, generate_text
from tests.llm.test_toxicity import generate_comment
from tests.support import (
    make_arrow_table,
    to_multiset,
    physical_plan,
    recorded_writes,
    stopped_at,
)

SCHEMAS = {
    "documents": f"{DOCUMENTS_SCHEMA}, n_chars bigint, key int, row int, score int",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
ITEM = generate_text("exam", 40)
STORY = generate_text("story", 300)
JVM_ONLY_QUERIES = [queries.texts_without_boilerplate, queries.shard_placement]
QUERIES = [
    *JVM_ONLY_QUERIES,
    queries.token_digests,
    queries.simhash_groups,
    queries.language_model_scores,
    queries.repeated_passage_counts,
    queries.embedding_groups,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    corpus_pipeline.run,
]


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rows = [(n, f"{generate_comment(n)}\nSubscribe today", "blog") for n in range(400)]
    rows += [(501, STORY, "wiki"), (502, f"{STORY}\nSubscribe today", "blog")]
    rows += [(503, f"{generate_text(503, 80)} {ITEM}", "wiki")]
    rows += [(*row, f"site {n}") for n, row in enumerate(edge_case_rows())]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(data_dir, documents=rows, labels=labels, benchmark=[(1, ITEM)])


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    stage_dfs = [queries.read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids = [to_multiset(df.select("doc_id")) for df in stage_dfs]
    dropped_ids = [range(0, 400, 5), [], [502, 9001, 9002, 9050, None, None], [503], []]
    for before, after, expected in zip(ids, ids[1:], dropped_ids):
        assert before == after + to_multiset(zip(expected))
    assert (
        stage_dfs[2]
        .where("text like '%Subscribe%' or not n_chars <=> length(text)")
        .isEmpty()
    )
    decoded_df = bpe.decode(stage_dfs[5], queries.default_tokenizer_file()).select(
        "doc_id", "text"
    )
    assert to_multiset(decoded_df) == to_multiset(
        stage_dfs[4].select("doc_id", "text").fillna("")
    )
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        stage_dfs[5]
    )


def test_failed_run_resumes_and_new_benchmark_reruns_only_affected_stages(
    spark, tmp_path
):
    rows = [(1, STORY), (2, STORY), (3, f"{generate_text(3, 80)} {ITEM}")]
    data_dir = write_corpus(tmp_path, documents=rows)
    output_dir = tmp_path / "out"

    def count_checkpoints():
        stage_dirs = (output_dir / name for name, _ in corpus_pipeline.STAGES)
        return [len(list(stage_dir.glob("*/_PUBLISHED"))) for stage_dir in stage_dirs]

    def run_and_get_ids():
        return to_multiset(
            corpus_pipeline.run_with_checkpoints(
                spark, data_dir, str(output_dir)
            ).select("doc_id")
        )

    with stopped_at(
        filesystem, "create_marker", lambda _, path: "/decontamination/" in path
    ):
        corpus_pipeline.main(["--data", data_dir, "--output", str(output_dir)])
    assert count_checkpoints() == [1, 1, 1, 0, 0]
    assert run_and_get_ids() == run_and_get_ids() == to_multiset(
        [(1,), (3,)]
    ) and count_checkpoints() == [1, 1, 1, 1, 1]

    pq.write_table(
        make_arrow_table([(1, ITEM)], SCHEMAS["benchmark"]),
        tmp_path / "benchmark.parquet",
    )
    assert run_and_get_ids() == to_multiset([(1,)]) and count_checkpoints() == [
        1,
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize("folder", ["small_dir", "corpus_dir"])
@pytest.mark.parametrize(
    "name", ["texts_without_boilerplate", "repeated_passage_counts"]
)
def test_queries_match_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = getattr(queries, name)(spark, data_dir)
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        expected = conn.execute(getattr(queries_sql, name.upper()))
        assert result_df.columns == [column[0] for column in expected.description]
        assert to_multiset(result_df) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES)
def test_queries_avoid_slow_operators_and_clean_up_temp_tables(spark, small_dir, query):
    with recorded_writes() as writes:
        result_df = query(spark, small_dir)
    plans = "\n".join([physical_plan(result_df), *(write.plan for write in writes)])
    forbidden_operators = [
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ]
    if query in JVM_ONLY_QUERIES:
        forbidden_operators += ["Python", "Arrow", "Pandas", "ExistingRDD"]
    assert [operator for operator in forbidden_operators if operator in plans] == []
    remaining_tables = [w.path.name for w in writes if w.path.exists()]
    input_files = str(result_df.inputFiles())
    assert (
        all(table in input_files for table in remaining_tables) and result_df.collect()
    )


def test_near_duplicate_stage_does_not_broadcast_bucket_table(spark, tmp_path):
    docs_df = spark.range(50).selectExpr("id AS doc_id", "string(id % 40) AS text")
    with recorded_writes() as writes:
        deduplicated_df = corpus_pipeline.remove_near_duplicates(
            spark, docs_df, str(tmp_path)
        )
    (plan,) = [write.plan for write in writes if "_file_under_keys" in write.plan]
    assert "BroadcastExchange" not in plan and deduplicated_df.count() == 40
