"""What the vector operations take for a vector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column | str) -> Column:
    """True for vectors with a component other than zero and none that is null, NaN or infinite."""
    array = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(array, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(array.isNotNull() & finite & F.exists(array, lambda x: x != 0), F.lit(False))


def of_one_length(vectors: DataFrame, vector: str) -> DataFrame:
    """Usable vectors of the most frequent length (the shorter of equally frequent ones)."""
    found = vectors.where(usable(vector))
    lengths = found.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return found.where(F.size(vector) == (lengths["size"] if lengths else 0))
