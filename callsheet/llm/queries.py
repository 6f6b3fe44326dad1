"""Queries that run each corpus operator on full tables, each taking ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.llm import bpe, sharding, toxicity
from callsheet.llm.decontamination import contamination_report
from callsheet.llm.embeddings import near_duplicate_vectors
from callsheet.llm.lines import boilerplate_report
from callsheet.llm.lm_scoring import score_documents, train_language_model
from callsheet.llm.simhash import near_duplicate_groups
from callsheet.llm.substrings import remove_repeated_passages
from callsheet.session import ship_package
from callsheet.sources.scratch import new_scratch_path

_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and use small Arrow batches unless a size is already set.

    Each task holds several off-heap copies of a batch and gains nothing from larger batches.
    """
    ship_package(spark)
    spark.conf.set(_BATCH_BYTES[0], spark.conf.get(*_BATCH_BYTES))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Prepare the session and read ``<name>.parquet`` from ``data_dir``, inferring its schema."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, out of five folds. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(documents, default_tokenizer_file(), decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 3."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that appear in over 2% of the documents from the same source."""
    return boilerplate_report(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 80% of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1)
    model = train_language_model(documents.where(~held_out))
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a text digest."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine >= 0.93 and flag each cluster's representative."""
    groups = near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the held-out 20% of texts and labels from training."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0)
    model = toxicity.train_from_labels(
        documents.where(~held_out), labels.where(~held_out)
    )
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return contamination_report(*tables).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.zeroifnull(F.array_max("matches.similarity")).alias("similarity"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards of up to 64 MiB of text and read back each document's shard assignment."""
    documents = read_table(spark, data_dir, "documents")
    return sharding.write_shards(documents, new_scratch_path(spark, "shards")).select(
        "doc_id",
        "shard",
        "overflow",
        F.substr(F.bin("shard"), F.lit(2)).alias("hash_prefix"),
        sharding.text_bytes().alias("n_bytes"),
    )
