"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. See
each operator for how it handles null or empty text, null or duplicate ids, and empty tables.
"""

import argparse
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.llm import bpe
from callsheet.llm.decontamination import drop_contaminated
from callsheet.llm.grouping import store
from callsheet.llm.lines import drop_boilerplate
from callsheet.llm.queries import default_tokenizer_file, prepare_session, read_table
from callsheet.llm.resuming import load_or_build
from callsheet.llm.simhash import drop_near_duplicates
from callsheet.llm.toxicity import drop_toxic, train_from_labels
from callsheet.session import session_builder
from callsheet.sources.scratch import keeping_last_table, release_materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``."""
    return drop_toxic(
        docs, train_from_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute ``n_chars``. No rows are dropped."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumns(
        {
            name: F.length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group. All texts without words form one group."""
    prepare_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids, token count and the SHA-256 of its decoded text."""
    prepare_session(spark)
    encoded = bpe.encode(docs, default_tokenizer_file(), decoded=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe_encoding", tokenize),
]
# Tables that a stage reads in addition to its input documents.
_STAGE_SIDE_INPUTS = {"toxicity": ["labels"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with keeping_last_table():
            docs, previous_docs = store(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline like :func:`run`, checkpointing each stage under ``<output>/<stage>``.

    Intended for long jobs. A stage is skipped if it has already completed on the same input files,
    so an interrupted job resumes where it stopped and a new benchmark reruns only the last two
    stages. Use a new ``output`` after changing a stage's code or the vocabulary.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        inputs = [
            docs,
            *(
                read_table(spark, sf_dir, table)
                for table in _STAGE_SIDE_INPUTS.get(name, [])
            ),
        ]
        docs = load_or_build(
            f"{output}/{name}", inputs, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Call :func:`run_with_checkpoints` from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="gets a folder for each stage's result"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("callsheet").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession()
        or session_builder("corpus-pipeline").getOrCreate()
    )
    run_with_checkpoints(spark, args.data, args.output)


if __name__ == "__main__":
    main()
