"""Clusters of integer vectors around centroids, with every sum exact.

The squared difference between a component and a centroid depends on two whole
numbers only, and few values occur.  So each task tabulates it once for every
dimension, occurring value and centroid; a distance is then a sum of looked-up
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.workspace import new_run_dir

#: Components further from zero would let a squared distance pass 64 bits.
LARGEST = 1 << 27
#: Vectors whose distances are worked out together.
ROWS_AT_ONCE = 4096


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: float = 64.0) -> DataFrame:
    """vec_id and `values`, each component times `scale` rounded down, of complete vectors.

    Left out are vectors that are NULL, have another number of components, or have
    one that is NULL, not finite or too large for exact sums (see LARGEST).
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            batch = batch.filter(pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(lists), dimensions), False))
            parts = batch.column("embedding").flatten()
            values = np.floor(parts.to_numpy(zero_copy_only=False).astype("f8").reshape(-1, dimensions) * scale)
            known = parts.is_valid().to_numpy(zero_copy_only=False).reshape(-1, dimensions).all(axis=1)
            with np.errstate(invalid="ignore"):
                keep = known & (np.abs(values) <= LARGEST).all(axis=1)
            flat = pa.array(values[keep].astype("i4").ravel())
            ends = pa.array(np.arange(0, len(flat) + 1, dimensions, dtype="i4"))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(keep)), pa.ListArray.from_arrays(ends, flat)],
                                             names=["vec_id", "values"])

    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").mapInArrow(convert, "vec_id bigint, values array<int>")


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smaller one of equals, and the squared distance."""
    occurring, codes = np.unique(values, return_inverse=True)
    distances = np.zeros((len(values), len(centroids)), np.int64)
    for dimension, own in enumerate(codes.reshape(values.shape).T):
        table = (occurring[:, None] - centroids[:, dimension]) ** 2
        distances += table.take(own, axis=0)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(values)), cluster]


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for begin in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.slice(begin, ROWS_AT_ONCE)
            yield rows, rows.column("values").flatten().to_numpy().astype("i8").reshape(-1, dimensions)


def _moved(stored: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; those without any stay."""
    count, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for _, values in _matrices(batches, dimensions):
            cluster, _ = nearest(values, centroids)
            order = np.argsort(cluster, kind="stable")
            own, begins = np.unique(cluster[order], return_index=True)
            totals[own] += np.add.reduceat(values[order], begins, axis=0)
            sizes += np.bincount(cluster, minlength=count)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(count, dtype="i4"), "size": sizes,
                                          **{f"s{k}": totals[:, k].copy() for k in range(dimensions)}})

    columns = [f"s{k}" for k in range(dimensions)]
    parts = stored.mapInArrow(sums, "cluster int, size bigint, " + ", ".join(f"{c} bigint" for c in columns))
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("size"), *[F.sum(F.col(c).cast("decimal(19,0)")) for c in columns]).collect():
        if row[1]:
            moved[row[0]] = [int(total) // row[1] for total in row[2:]]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, dimensions: int = 64,
                    scale: float = 64.0) -> DataFrame:
    """Assign each complete vector of vec_id and embedding to one of `clusters` centroids.

    Vectors are rounded to whole numbers as `whole_vectors` does, which also says
    which are left out.  The first centroids are the vectors whose vec_id, hashed
    with the seed, comes first; in each round every centroid moves to the mean of its
    vectors, rounded down.  Rows without vec_id are clustered but never picked as
    a first centroid, and repeated rows count as often as they occur.  With fewer
    vectors than `clusters` there are fewer centroids; without any vec_id the result is empty.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (the
    distances of the cluster and of all vectors added up) and centroid, its components.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "clusters")
    whole_vectors(vectors, dimensions, scale).write.parquet(f"{folder}/vectors")
    stored = spark.read.schema("vec_id bigint, values array<int>").parquet(f"{folder}/vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.filter("vec_id IS NOT NULL").orderBy(place, "values").limit(clusters).select("values").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, dimensions)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in _matrices(batches, dimensions):
            cluster, distance = nearest(values, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": rows.column("vec_id"), "cluster": cluster.astype("i4"), "distance": distance})

    columns = "vec_id bigint, cluster int, distance bigint"
    if not len(centroids):
        stored = stored.limit(0)
    else:
        for _ in range(rounds):
            centroids = _moved(stored, centroids)
    stored.mapInArrow(assign, columns).write.parquet(f"{folder}/assigned")
    assigned = spark.read.schema(columns).parquet(f"{folder}/assigned")
    # One row for each centroid.
    totals = {row[0]: row[1] for row in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    clusters_found = spark.createDataFrame(
        [(k, totals[k], sum(totals.values()), [int(x) for x in centroids[k]]) for k in sorted(totals)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(clusters_found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
