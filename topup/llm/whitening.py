"""Whitening of embedding vectors: uncorrelated components of unit variance.

Three passes over the vectors give their number and sums, the covariance of the centred
vectors, and the covariance of the result, which is reported so that a caller sees how far
it is from the identity. Each task sends one small matrix per pass; their size depends on
the dimension of the vectors alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.llm.eigen import leading_eigenvectors
from topup.llm.staging import staged
from topup.llm.vectors import matrix

COMPONENTS = 32
# Sums of squares from here on may not fit a long.
LARGE = 9.2e18
PARTIAL = "line long, entries array<double>"


def summed_matrix(partial: DataFrame) -> np.ndarray:
    """Add up the matrices that the tasks made, line by line, and fetch the sum."""

    def added(batches):
        import pyarrow as pa

        total = {}
        for batch in batches:
            for line, entries in zip(batch["line"].to_pylist(), batch["entries"]):
                entries = np.asarray(entries.values)
                total[line] = total[line] + entries if line in total else entries
        if total:
            yield pa.RecordBatch.from_pydict({"line": pa.array(list(total), pa.int64()), "entries": pa.array(
                [x.tolist() for x in total.values()], pa.list_(pa.float64()))})

    rows = partial.repartition("line").mapInArrow(added, PARTIAL).toArrow().sort_by("line")
    return np.array(rows["entries"].to_pylist(), float)


def product_sums(vectors: DataFrame, of: callable) -> np.ndarray:
    """Sum of ``of(x).T @ of(x)`` over blocks x of all vectors."""

    def products(batches):
        import pyarrow as pa

        total = 0
        for batch in batches:
            if batch.num_rows:
                x = of(batch["vector"])
                total = total + x.T @ x
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int64()),
                                              "entries": pa.array(total.tolist(), pa.list_(pa.float64()))})

    return summed_matrix(vectors.select("vector").mapInArrow(products, PARTIAL))


def dimension_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and the exact sum of each dimension, for the commonest dimension."""

    def sums(batches):
        import pyarrow as pa

        found = {}
        for batch in batches:
            sizes = np.asarray(batch["vector"].value_lengths())
            for size in np.unique(sizes).tolist():
                x = matrix(batch["vector"].filter(pa.array(sizes == size)), size)
                n, total = found.get(size, (0, [0] * size))
                # Halves of the numbers are added apart, so no sum of a batch overflows.
                high, low = (x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)
                found[size] = n + len(x), [t + (h << 32) + w for t, h, w in zip(total, high.tolist(), low.tolist())]
        for size, (n, total) in found.items():
            yield pa.RecordBatch.from_pydict({
                "size": [size] * (size + 1), "place": range(size + 1),
                "total": pa.array([str(t) for t in [*total, n]])})

    totals = (vectors.select("vector").mapInArrow(sums, "size long, place long, total string")
              .groupBy("size", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    counted = totals.where("place = size").orderBy(F.desc("total"), F.desc("size")).first()
    if counted is None or counted["size"] == 0:
        return 0, []
    rows = totals.where((F.col("size") == counted["size"]) & (F.col("place") < F.col("size"))).orderBy("place")
    return int(counted["total"]), [int(r["total"]) for r in rows.collect()]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the leading components of all vectors, scaled to unit variance.

    ``vectors`` needs vec_id and vector, an array of whole numbers (``fixed_point`` makes them
    of floats); other columns are ignored. Null vectors are left out, as are those of another
    dimension than most. Repeated rows count and come out as often as they occur. Per vector
    and component, numbered from 1 by falling variance: n (vectors), deviation (sum over
    dimensions of the squares of n * x - sum, exact; null from 9.2e18 on),
    whitened, explained (share of the variance) and identity_error (largest entry of the
    result's covariance less the identity). There are as many components as asked for, the
    dimension or the rank of the covariance, whichever is least: equal vectors give no rows.
    """
    vectors = staged(vectors.where("vector is not null").select("vec_id", "vector"), "vectors")
    schema = ("vec_id long, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    n, sums = dimension_sums(vectors)
    vectors = vectors.where(F.size("vector") == len(sums))
    base = np.array([s // n for s in sums] if n else [], np.int64)
    rest = np.array([s % n for s in sums] if n else [], np.int64)

    def centred(column) -> np.ndarray:
        # The whole part of the mean is taken off exactly, before anything is rounded.
        return (matrix(column, len(base)) - base) - rest / n

    covariance = product_sums(vectors, centred) / n if n else np.zeros((0, 0))
    trace = float(np.trace(covariance))
    if not trace:
        return vectors.sparkSession.createDataFrame([], schema)
    values, axes = leading_eigenvectors(covariance, min(components, len(sums)))
    real = values > len(sums) * np.finfo(float).eps * values[0]
    values, axes = values[real], axes[:, real]
    scaled = axes / np.sqrt(values)

    def with_ones(column) -> np.ndarray:
        white = centred(column) @ scaled
        return np.hstack([white, np.ones((len(white), 1))])

    products = product_sums(vectors, with_ones) / n
    means = products[-1, :-1]
    error = float(np.abs(products[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max())

    def projected(batches):
        import pyarrow as pa

        k = len(values)
        for batch in batches:
            x = matrix(batch["vector"], len(base)) - base
            centre = x - rest / n
            size = np.einsum("ij,ij->i", centre, centre) * n * n
            apart = n * np.where((size < LARGE)[:, None], x, 0) - rest
            exact = np.einsum("ij,ij->i", apart, apart)
            white = centre @ scaled
            yield pa.RecordBatch.from_pydict({
                "vec_id": pa.array(np.repeat(np.asarray(batch["vec_id"]), k), pa.int64()),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(k * len(x), n)),
                "deviation": pa.array(np.repeat(exact, k), mask=np.repeat(size >= LARGE, k)),
                "whitened": pa.array(white.ravel()),
                "explained": pa.array(np.tile(values / trace, len(x))),
                "identity_error": pa.array(np.full(k * len(x), error))})

    return vectors.mapInArrow(projected, schema)
