"""Let-binding for intermediate values within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive expression without re-evaluating it on every reference."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
