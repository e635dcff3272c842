"""Vector arithmetic on numeric array columns, intended for a bounded number of pairs per question."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors in double precision, or 0 if either is a zero vector."""
    return F.coalesce(
        F.try_divide(dot(left, right), F.sqrt(dot(left, left) * dot(right, right))),
        F.lit(0.0),
    )
