"""Column expressions for feature vectors stored as ``array<double>``."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from soundshelf.functions.numeric import quoted


def feature_vector(columns: Iterable[str]) -> Column:
    """Assemble the given columns into an unscaled feature vector."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def is_valid_vector(vector: Column) -> Column:
    """Check whether a vector is non-empty and all its elements are finite and non-null."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & is_finite, F.lit(False))


def is_nonzero_vector(vector: Column) -> Column:
    """Check whether a vector has a nonzero element. Cosine similarity is undefined otherwise."""
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between two vectors."""
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def unit_vector(vector: Column) -> Column:
    """Normalize a vector to unit length. The vector must be nonzero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x * x,
        lambda acc: F.transform(vector, lambda x: F.try_divide(x, F.sqrt(acc))),
    )


def mean_vector(name: str, dim: int) -> Column:
    """Aggregate a column of ``dim``-dimensional vectors into their element-wise mean."""
    return F.expr(
        f"array({', '.join(f'avg({quoted(name)}[{i}])' for i in range(dim))})"
    )


def total_variance(name: str, dim: int) -> Column:
    """Aggregate a column of vectors into their mean squared distance from the centroid."""
    return F.expr(" + ".join(f"var_pop({quoted(name)}[{i}])" for i in range(dim)))
