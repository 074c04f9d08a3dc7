"""Whitening of embeddings from exact covariances.

Components are rounded to integers, and each block of vectors keeps them as bit
planes: bit ``b`` of one dimension for 64 vectors is one machine word.  The
number of ones that two planes have in common, weighted by their bits, adds up to
the exact product of two dimensions over all vectors.  Spark adds up the blocks,
and the sums are centred as integers, so that nothing is lost before the
eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from labourlens.llm.batches import add_columns

#: Steps to which a unit of a component is divided.
STEPS = 1024
_BLOCK_ROWS = 4096
_MOST_STEPS = 1 << 45
#: Words that are compared at a time.
_MOST_WORDS = 1 << 19


def finite(vector: str) -> Column:
    """True for vectors that are there and have no null or non-finite component."""
    entry = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    return F.coalesce(F.forall(vector, entry), F.lit(False))


def rounded(vectors: pa.Array) -> np.ndarray:
    """Integer steps of equally long vectors, one row for each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    steps = np.floor(values * STEPS)
    if len(steps) and np.abs(steps).max(initial=0) >= _MOST_STEPS:
        raise ValueError(f"components must be smaller than {_MOST_STEPS // STEPS}")
    return steps.astype(np.int64)


def cross_products(steps: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, as Python integers."""
    rows, dims = steps.shape
    least = steps.min(axis=0)
    shifted = steps - least
    width = int(shifted.max(initial=0)).bit_length()
    padded = np.zeros((-(-rows // 64) * 64, dims), dtype=np.int64)
    padded[:rows] = shifted
    planes = [np.ascontiguousarray(np.packbits((padded >> b & 1).astype(np.uint8), axis=0).T).view(np.uint64) for b in range(width)]
    some = max(1, _MOST_WORDS // max(1, dims * (len(padded) // 64)))
    total = np.zeros((dims, dims), dtype=object if 2 * width + rows.bit_length() > 62 else np.int64)
    for a, one in enumerate(planes):
        for b, other in enumerate(planes[: a + 1]):
            common = np.concatenate(
                [np.bitwise_count(one[k : k + some, None] & other[None]).sum(axis=2, dtype=np.int64) for k in range(0, dims, some)]
            ).astype(total.dtype)
            total += (common if a == b else common + common.T) * (1 << a + b)
    least, sums = least.astype(object), shifted.sum(axis=0).astype(object)
    moved = np.outer(least, sums)
    return total.astype(object) + moved + moved.T + rows * np.outer(least, least)


@dataclass
class Whitening:
    """Mean and principal components of ``n`` vectors; ``sums`` and ``variances`` are in steps."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float | None]:
        """Share of each component in the total variance; None if there is no variance."""
        return [float(v) / self.total_variance if self.total_variance else None for v in self.variances]


def fit(embeddings: DataFrame, vector: str = "embedding", most: int = 8) -> Whitening | None:
    """The first ``most`` principal components of all finite vectors, or None without any.

    Vectors whose length is not the most frequent one (of several, the largest)
    take no part.  Only sums for each pair of dimensions come to the driver.
    """
    kept = embeddings.where(finite(vector)).select(F.col(vector).alias("vector"))
    lengths = kept.groupBy(F.size("vector").alias("dims")).count()
    common = lengths.where("dims > 0").orderBy(F.desc("count"), F.desc("dims")).first()
    if common is None:
        return None
    dims = common["dims"]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, np.zeros(dims, dtype=object), np.zeros((dims, dims), dtype=object)
        for batch in batches:
            steps = rounded(batch.column("vector"))
            rows += len(steps)
            sums += steps.sum(axis=0).astype(object)
            for start in range(0, len(steps), _BLOCK_ROWS):
                products += cross_products(steps[start : start + _BLOCK_ROWS])
        if rows:
            i, j = np.triu_indices(dims)
            values = [rows, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int64()), pa.array([int(v) for v in values], pa.decimal128(38, 0))], names=["place", "value"]
            )

    parts = kept.where(F.size("vector") == dims).mapInArrow(add_up, "place long, value decimal(38,0)")
    totals = [int(row["value"]) for row in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]
    n, sums, products = totals[0], totals[1 : dims + 1], totals[dims + 1 :]
    i, j = np.triu_indices(dims)
    centred = np.zeros((dims, dims))
    for a, b, product in zip(i.tolist(), j.tolist(), products):
        centred[a, b] = centred[b, a] = (n * product - sums[a] * sums[b]) / (n * n)
    variances, vectors = np.linalg.eigh(centred)
    return Whitening(n, sums, vectors.T[::-1][:most], variances[::-1][:most], float(np.trace(centred)))


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Rows of ``embeddings`` that the model covers, with ``whitened`` and ``deviation``.

    ``whitened`` has one number for each component, with variance 1 over the fitted
    vectors, or null if the component has no variance.  ``deviation`` is the exact
    squared distance from the mean, in steps, times the square of ``n``.  Null,
    non-finite and otherwise long vectors go.  Columns with these names are replaced.
    """
    dims = len(model.sums)
    spread = model.variances > model.total_variance * dims * np.finfo(np.float64).eps
    scaled = model.components[spread] / np.sqrt(model.variances[spread])[:, None] / model.n
    sums = np.array(model.sums, dtype=object)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        steps = rounded(batch.column(vector))
        largest = model.n * int(np.abs(steps).max(initial=0)) + max(map(abs, model.sums))
        kind = np.int64 if largest * largest * dims < 1 << 63 else object
        away = steps.astype(kind) * model.n - sums.astype(kind)
        values = np.full((len(steps), len(spread)), np.nan)
        values[:, spread] = away.astype(np.float64) @ scaled.T
        flat = pa.array(values.ravel(), mask=np.isnan(values.ravel()))
        edges = pa.array(np.arange(len(steps) + 1, dtype=np.int32) * len(spread))
        deviation = [int(v) for v in (away * away).sum(axis=1)]
        return [pa.ListArray.from_arrays(edges, flat), pa.array(deviation, pa.decimal128(38, 0))]

    fields = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))]
    covered = embeddings.where(finite(vector) & (F.size(vector) == dims))
    return add_columns(covered, compute, StructType(fields), text=None)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of ``whitened`` rows and the identity, over components with variance."""
    places = range(len(model.variances))
    pairs = [F.abs(F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) - float(a == b)) for a in places for b in places[: a + 1]]
    errors = whitened.agg(*[p.alias(f"e{k}") for k, p in enumerate(pairs)]).first()
    return max((e for e in errors if e is not None), default=0.0)
