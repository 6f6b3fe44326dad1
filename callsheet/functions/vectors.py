"""Vector operations on embeddings stored as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 32


def embedding_validation_error(
    embedding: Column, dimensions: int = DIMENSIONS
) -> Column:
    """Return the reason an embedding is invalid for vector search, or null if it is valid."""
    # Spark sorts NaN above infinity, so checking the maximum absolute value detects both.
    max_abs = F.greatest(F.abs(F.array_max(embedding)), F.abs(F.array_min(embedding)))
    return (
        F.when(embedding.isNull(), "missing")
        .when(F.array_size(embedding) != dimensions, "wrong_length")
        .when(F.exists(embedding, lambda value: value.isNull()), "null_element")
        .when(max_abs >= float("inf"), "not_finite")
        .when(max_abs == 0, "zero")
    )


def dot(left: Column, right: Column) -> Column:
    """Compute the dot product in double precision, regardless of the element type."""
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def similarity(left: Column, right: Column) -> Column:
    """Compute cosine similarity rescaled to [0, 1] as ``(1 + cosine) / 2``."""
    return (
        1 + F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))
    ) / 2


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length. A zero vector produces null elements."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, value: acc + value.cast("double") * value.cast("double"),
        lambda sum_sq: F.transform(
            vector, lambda value: F.try_divide(value, F.sqrt(sum_sq))
        ),
    )


def vector_sum(
    column: str, dimensions: int = DIMENSIONS, weight_expr: str = "1D"
) -> Column:
    """Aggregate a vector column into an element-wise sum, weighted by the SQL ``weight_expr``.

    Using one built-in sum per dimension preserves codegen and map-side partial aggregation.
    """
    sums = ", ".join(
        f"sum({column}[{index}] * ({weight_expr}))" for index in range(dimensions)
    )
    return F.expr(f"array({sums})")


def divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide each element of the vector by a scalar."""
    return F.transform(vector, lambda value: value / divisor)
