"""Vector column expressions (built-in higher-order functions, evaluated in the JVM).

Similarity is cosine similarity mapped to [0, 1]: ``score = (1 + cos) / 2``, computed in double.
A vector is valid when it is non-NULL, has the expected number of elements, all of them finite, and
has a non-zero norm; invalid vectors never take part in a search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSION = 64


def norm(v: Column) -> Column:
    """Euclidean norm, in double."""
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x))


def is_valid(v: Column, dim: int = DIMENSION) -> Column:
    """Non-NULL, ``dim`` finite elements, non-zero norm."""
    return (v.isNotNull() & (F.size(v) == dim)
            & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
            & (norm(v) > 0))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long arrays, in double."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("double"), lambda acc, x: acc + x)

