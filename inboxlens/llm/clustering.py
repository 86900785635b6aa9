"""Clusters of embedding vectors, found exactly: k-means on whole numbers over subvector dictionaries.

Vectors are cut into blocks of a few dimensions.  Each stored chunk of vectors
keeps, for every block, the distinct subvectors that occur in it and a code for
each vector.  A round then works out the distance of each distinct subvector to
the centroids once, and a vector's distance is the sum over its codes.  Nothing is
rounded, so the dictionaries lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.tables import stored
from inboxlens.llm.vectors import usable, whole_numbers

#: Most vectors of a chunk; their codes fit in 16 bits.
CHUNK = 1 << 16
#: Dimensions of a subvector.
BLOCK = 2
ENCODED = "ids array<long>, subvectors array<binary>, codes array<binary>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join the batches of a task to chunks, as few as possible."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, held)) + len(batch) > CHUNK:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def encode_block(part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix, and which of them each row is."""
    part = np.ascontiguousarray(part)
    _, first, codes = np.unique(part.view(f"V{part.itemsize * part.shape[1]}"), return_index=True, return_inverse=True)
    return part[first], codes.ravel()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        ids, column = (c.combine_chunks() for c in chunk.columns)
        values = whole_numbers(column)
        blocks = [encode_block(values[:, k:k + BLOCK]) for k in range(0, values.shape[1], BLOCK)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids.to_pylist()], pa.list_(pa.int64())), pa.array([[part.tobytes() for part, _ in blocks]], pa.list_(pa.binary())),
             pa.array([[codes.astype(np.uint16).tobytes() for _, codes in blocks]], pa.list_(pa.binary()))],
            ["ids", "subvectors", "codes"])


def _nearest(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list, np.ndarray, np.ndarray]]:
    """For each chunk: ids, (distinct subvectors, codes) of its blocks, and each vector's nearest centroid and distance."""
    for batch in batches:
        for row in range(len(batch)):
            ids, blocks, total = batch.column(0)[row].values, [], 0
            for k, (part, codes) in enumerate(zip(batch.column(1)[row].as_py(), batch.column(2)[row].as_py())):
                at = centroids[:, k * BLOCK:(k + 1) * BLOCK]
                part = np.frombuffer(part, np.int32).reshape(-1, at.shape[1]).astype(np.int64)
                codes = np.frombuffer(codes, np.uint16)
                total = total + ((part[:, None] - at) ** 2).sum(2)[codes]
                blocks.append((part, codes))
            cluster = total.argmin(1)
            yield ids, blocks, cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk and cluster, the number of vectors and the sum of each component."""
    count = len(centroids)
    for _, blocks, cluster, _ in _nearest(centroids, batches):
        sums = [np.bincount(cluster * len(part) + codes, minlength=count * len(part)).reshape(count, -1) @ part
                for part, codes in blocks]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(count), pa.int32()), pa.array(np.bincount(cluster, minlength=count), pa.int64()),
             pa.array(list(np.hstack(sums)), pa.list_(pa.int64()))], ["cluster", "n", "sums"])


def _assign(centroids: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, cluster, distance in _nearest(centroids, batches):
        yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                                         ["vec_id", "cluster", "distance"])


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: str = "2",
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors with another number of components than ``dimensions``, or with a
    null, infinite or undefined one, are left out.  Components count as
    floor(256 * x).  The first centroids are the vectors with the smallest SHA-256
    of ``seed:id``.  A round moves every centroid to the mean of its vectors,
    rounded down; one without vectors stays.  Distances are squared, equal ones go
    to the smaller cluster number, and ``cluster_inertia`` and ``inertia`` sum them
    over the cluster and over all (null beyond 64 bits).  Repeated rows are vectors
    of their own; those without an id start no cluster unless ids run out.  Fewer
    vectors than ``clusters`` make as many clusters; an empty table gives no rows.
    """
    kept = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where(
        usable(F.col("vector")) & (F.size("vector") == dimensions))
    encoded = stored(kept.mapInArrow(_encode, ENCODED))
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    centroids = whole_numbers(first.select("vector").toArrow()["vector"].combine_chunks()).astype(np.int64)

    for _ in range(rounds):
        means = (encoded.mapInArrow(partial(_sums, centroids), "cluster int, n long, sums array<long>").where("n > 0")
                 .groupBy("cluster").agg(F.sum("n"), *[F.sum(F.get("sums", F.lit(k))) for k in range(dimensions)]))
        for cluster, n, *sums in means.collect():  # one row for each cluster
            centroids[cluster] = [total // n for total in sums]

    assigned = stored(encoded.mapInArrow(partial(_assign, centroids), "vec_id long, cluster int, distance long"))
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    whole = assigned.agg(F.try_sum("distance").alias("inertia"))
    about = inertia.join(vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster").crossJoin(whole)
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
