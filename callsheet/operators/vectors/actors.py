"""Vector similarity search for persons, by id or by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsheet.functions.vectors import DIMENSIONS, embedding_validation_error
from callsheet.operators.recommend.targets import Names, find_targets
from callsheet.operators.rows import top_k_per_key
from callsheet.operators.skew import salted_join
from callsheet.operators.vectors import search
from callsheet.operators.vectors.index import VectorIndex
from callsheet.sources.scratch import materialize

# Fetch one more neighbour than the result limit, because a target normally matches itself.
DEFAULT_NEIGHBOURS = 6
SIMILAR_ACTORS_LIMIT = 5
SCORE_DECIMALS = 4


def filter_valid_embeddings(
    persons: DataFrame, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return ``(id, embedding)`` for persons whose embedding is valid for vector search."""
    is_valid = embedding_validation_error(F.col("embedding"), dimensions).isNull()
    return persons.where(is_valid).select("id", "embedding")


def _get_target_vectors(vectors: DataFrame, targets: DataFrame) -> DataFrame:
    return vectors.join(
        targets.select(F.col("target_id").alias("id")), "id", "left_semi"
    )


def find_nearest_persons(
    persons: DataFrame, targets: DataFrame, k: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Find the exact ``k`` nearest persons for each ``target_id``. A target can match itself."""
    vectors = filter_valid_embeddings(persons)
    return search.ranked(
        search.exact_matches(_get_target_vectors(vectors, targets), vectors, k), k
    )


def find_nearest_persons_approx(
    persons: DataFrame,
    targets: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Approximate :func:`find_nearest_persons` using an index, training one if none is given."""
    vectors = filter_valid_embeddings(persons)
    index = index or search.search_index(vectors, k)
    return search.ranked(
        search.approximate_matches(_get_target_vectors(vectors, targets), index, k), k
    )


def build_knn_graph(persons: DataFrame, k: int = SIMILAR_ACTORS_LIMIT) -> DataFrame:
    """Return approximate k-NN edges ``(person_id, rank, neighbour_id, score)``, no self-loops."""
    vectors = filter_valid_embeddings(persons)
    matches = search.approximate_matches(
        vectors, search.search_index(vectors, k + 1), k + 1
    )
    non_self_matches = matches.where(F.col("candidate_id") != F.col("target_id"))
    return search.ranked(non_self_matches, k).toDF(
        "person_id", "rank", "neighbour_id", "score"
    )


def find_similar_actors(
    persons: DataFrame,
    names: Names | None = None,
    limit: int = SIMILAR_ACTORS_LIMIT,
    num_neighbours: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Return the most similar actors per name as ``(actor_name, rank, actor, score)``.

    All names are searched by default. Each person with a requested name gets a separate search for
    ``num_neighbours`` matches. Matches with a null name or the requested name are filtered out
    afterwards, so a name may have fewer than ``limit`` rows, and an actor may appear repeatedly.
    """
    targets = find_targets(persons, names)
    actors = persons.select(
        F.col("id").alias("candidate_id"), F.col("name").alias("actor")
    )
    nearest = materialize(
        find_nearest_persons(persons, targets, num_neighbours).drop("rank")
    )
    candidates = (
        salted_join(nearest, actors, "candidate_id", ["target_id"])
        .join(targets, "target_id")
        .where(F.col("actor") != F.col("actor_name"))
    )
    top_k = top_k_per_key(
        candidates,
        ["actor_name"],
        [F.desc("score"), "candidate_id", "target_id"],
        limit,
    )
    score = F.round("score", SCORE_DECIMALS).alias("score")
    return top_k.select("actor_name", "rank", "actor", score)


def report_invalid_embeddings(
    persons: DataFrame, edges: DataFrame, requests: DataFrame
) -> DataFrame:
    """List persons with an invalid embedding, with the reason, movie count and request count."""
    invalid_df = persons.select(
        F.col("id").alias("person_id"),
        "name",
        embedding_validation_error(F.col("embedding")).alias("reason"),
    ).where(F.col("reason").isNotNull())
    request_counts = requests.groupBy(F.col("actor_name").alias("name")).agg(
        F.count_distinct("request_id").alias("requests")
    )
    movie_counts = edges.groupBy("person_id").agg(F.count("*").alias("movie_count"))
    return (
        salted_join(invalid_df, request_counts, "name", ["person_id"], "left")
        .join(movie_counts, "person_id", "left")
        .fillna({"movie_count": 0, "requests": 0})
        .select("person_id", "name", "reason", "movie_count", "requests")
    )
