"""Clusters of integer vectors, with exact distances from bit planes.

Bit plane ``i`` of a vector holds bit ``i`` of its 64 components in one 64-bit word. The dot
product of two vectors is then a weighted sum of the bits that their planes have in common, so
a distance takes AND and popcount on a few words. The last plane holds the signs.

Every round is one pass over the planes, written once: tasks add up their vectors cluster by
cluster, and only these sums, one row per cluster and task, are shuffled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.graph import stored
from quoteflow.llm.integers import finite, largest_integer, scaled
from quoteflow.session import literal_table

WIDTH = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
ROWS = 4096


def planes_of(values: np.ndarray, count: int) -> np.ndarray:
    """The lowest ``count`` bit planes of rows of 64 integers, one 64-bit word each."""
    bits = (values[:, None, :] >> np.arange(count)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def weights_of(count: int) -> np.ndarray:
    weights = 1 << np.arange(count, dtype=np.int64)
    weights[-1] *= -1
    return weights


def values_of(planes: np.ndarray) -> np.ndarray:
    """The integers that bit planes stand for."""
    count = planes.shape[1]
    octets = np.ascontiguousarray(planes).view(np.uint8).reshape(-1, count, 8)
    bits = np.unpackbits(octets, axis=2, bitorder="little")
    return np.einsum("nbp,b->np", bits, weights_of(count))


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All dot products between two sets of vectors given as bit planes."""
    weights = weights_of(left.shape[1])
    total = np.zeros((len(left), len(right)), np.int64)
    for i, w in enumerate(weights):
        shared = np.zeros_like(total)
        for j, v in enumerate(weights):
            shared += v * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
        total += w * shared
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equals, and its squared distance."""
    centre_planes = planes_of(centroids, planes.shape[1])
    apart = (centroids ** 2).sum(axis=1) - 2 * dot_products(planes, centre_planes)
    cluster = apart.argmin(axis=1)
    norms = (values_of(planes) ** 2).sum(axis=1)
    return cluster, norms + apart[np.arange(len(planes)), cluster]


def _read(column: pa.Array, count: int):
    for start in range(0, len(column), ROWS):
        part = column.slice(start, ROWS)
        yield start, np.frombuffer(b"".join(part.to_pylist()), "<u8").reshape(-1, count)


def cluster_vectors(vectors: DataFrame, column: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, scale: int = SCALE, seed: int = 2
                    ) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every vector, and the final centroids.

    Takes ``vec_id`` and a column of vectors; other columns are ignored. Components are scaled and
    rounded down to integers. Vectors that are null, have other than 64 components or hold a null,
    infinite or undefined one are left out. The ``clusters`` vectors whose id hashes lowest with
    ``seed`` are the first centroids; ``rounds`` times, each becomes the rounded-down mean of the
    vectors nearest to it. Ties go to the smaller number, and a centroid without vectors stays.

    Returns ``vec_id, cluster, distance`` per vector, repeated rows each for itself. A null
    ``vec_id`` can start no cluster. An empty table gives no rows and no centroids; so do fewer
    vectors than ``clusters`` give fewer centroids.
    """
    usable = vectors.select("vec_id", F.when(
        (F.size(column) == WIDTH) & finite(column), F.col(column)).alias("vector")).where("vector is not null")
    count = largest_integer(usable, "vector", scale).bit_length() + 1

    def pack(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                planes = planes_of(scaled(part.column(1), WIDTH, scale), count)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row.tobytes() for row in planes], pa.binary())],
                    ["vec_id", "planes"])

    packed = stored(usable.mapInArrow(pack, "vec_id long, planes binary"), "planes")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.where("vec_id is not null").orderBy(rank, "planes").limit(clusters).collect()
    centroids = values_of(np.frombuffer(b"".join(r.planes for r in first), "<u8").reshape(-1, count))

    def add_up(batches):
        sizes = np.zeros(len(centroids), np.int64)
        sums = np.zeros_like(centroids)
        for batch in batches:
            for _, planes in _read(batch.column(0), count):
                cluster, _ = nearest(planes, centroids)
                sizes += np.bincount(cluster, minlength=len(sizes))
                np.add.at(sums, cluster, values_of(planes))
        met = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), pa.array(sizes[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))],
            ["cluster", "size", "sums"])

    for _ in range(rounds if first else 0):
        totals = (packed.select("planes").mapInArrow(add_up, "cluster long, size long, sums array<long>")
                  .groupBy("cluster").agg(F.sum("size").alias("size"),
                                          F.array(*(F.sum(F.col("sums")[p]) for p in range(WIDTH))).alias("sums")))
        moved = centroids.copy()
        for row in totals.collect():  # one row per cluster
            moved[row["cluster"]] = np.array(row["sums"]) // row["size"]
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches):
        for batch in batches:
            for start, planes in _read(batch.column(1), count):
                cluster, distance = nearest(planes, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(planes)), pa.array(cluster.astype(np.int32)),
                     pa.array(distance)], ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Clusters over the whole ``embeddings`` table, with each cluster's inertia and centroid."""
    assigned, centroids = cluster_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
    assigned = stored(assigned, "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    rows = [(cluster, inertia, sum(sums.values()), hashlib.sha256(
        ",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
        for cluster, inertia in sums.items()]
    described = literal_table(
        spark, rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
