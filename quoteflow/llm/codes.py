"""Compression of vectors to one short code per part, by exact products of integer limbs.

Vectors are cut into equal parts, and every part is replaced by the number of the nearest entry
of its codebook. Distances come from matrix products in double precision, which are exact only
below 2^53. So integers are broken into limbs so short that no sum of their products gets there,
and the products of limbs are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.graph import stored
from quoteflow.llm.integers import finite, largest_integer, scaled

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
ROWS = 4096


def limbs_of(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Limbs of ``bits`` bits as doubles, the lowest first; the last one carries the sign."""
    limbs = []
    while values.size and np.abs(values).max() >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exact wherever the result fits into 64 bits."""
    bits = (53 - (left.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs_of(left, bits)):
        for j, b in enumerate(limbs_of(right, bits)):
            if bits * (i + j) < 64:  # higher products are multiples of 2^64
                total += (a @ b.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equals, and its squared distance."""
    apart = (book ** 2).sum(axis=1) - 2 * exact_products(parts, book)
    code = apart.argmin(axis=1)
    return code, (parts ** 2).sum(axis=1) + apart[np.arange(len(parts)), code]


def compress_vectors(vectors: DataFrame, column: str = "embedding", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
                     ) -> tuple[DataFrame, np.ndarray]:
    """A code of ``parts`` bytes for every vector, and the codebooks (part, entry, component).

    Takes ``vec_id`` and a column of vectors. Components are scaled and rounded down to integers.
    Vectors that are null or empty or hold a null, infinite or undefined component are left out,
    and so are those of another length than the one with the smallest id. That length must be a
    multiple of ``parts``. The vectors with the ``entries`` smallest ids are the first codebooks;
    ``rounds`` times, each entry becomes the rounded-down mean of the parts nearest to it. Ties
    go to the smaller number, and an unused entry stays.

    Returns the other columns with ``code`` and ``error``, the squared distance between a vector
    and what its code stands for; repeated rows each for itself. A null ``vec_id`` comes last. An
    empty table gives no rows and empty codebooks.
    """
    if entries > 256:
        raise ValueError(f"{entries} entries don't fit into one byte")
    rest = [c for c in vectors.columns if c not in (column, "code", "error")]
    usable = vectors.select(*rest, F.when((F.size(column) > 0) & finite(column), F.col(column)).alias(
        "vector")).where("vector is not null")
    first = (usable.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector")
             .limit(1).collect())
    width = len(first[0].vector) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == width)
    largest_integer(usable, "vector", scale)

    def round_down(batches):
        for batch in batches:
            values = scaled(batch.column(len(rest)), width, scale).astype("<i4")
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([row.tobytes() for row in values], pa.binary())],
                [*rest, "values"])

    whole = stored(usable.mapInArrow(
        round_down, usable.select(*rest).schema.add("values", "binary")), "integers")

    def cut(values) -> np.ndarray:
        """Parts first, then vectors, then components."""
        rows = np.frombuffer(b"".join(values), "<i4").astype(np.int64)
        return rows.reshape(-1, parts, width // parts).transpose(1, 0, 2)

    start = (whole.select("vec_id", "values").orderBy(F.col("vec_id").asc_nulls_last(), "values")
             .limit(entries).collect())
    books = cut(row["values"] for row in start)

    def add_up(batches):
        sizes, sums = np.zeros(books.shape[:2], np.int64), np.zeros_like(books)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                for p, rows in enumerate(cut(batch.column(0).slice(at, ROWS).to_pylist())):
                    code, _ = nearest(rows, books[p])
                    sizes[p] += np.bincount(code, minlength=books.shape[1])
                    np.add.at(sums[p], code, rows)
        part, entry = np.nonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(sizes[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "size", "sums"])

    for _ in range(rounds if start else 0):
        totals = (whole.select("values").mapInArrow(
            add_up, "part long, entry long, size long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("size").alias("size"), F.array(
                *(F.sum(F.col("sums")[k]) for k in range(width // parts))).alias("sums")))
        books = books.copy()
        for row in totals.collect():  # one row per codebook entry
            books[row["part"], row["entry"]] = np.array(row["sums"]) // row["size"]

    def encode(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                found = [nearest(rows, books[p]) for p, rows in enumerate(cut(part.column(len(rest)).to_pylist()))]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([row.tobytes() for row in codes], pa.binary()),
                     pa.array(sum(error for _, error in found))], [*rest, "code", "error"])

    schema = usable.select(*rest).schema.add("code", "binary").add("error", "long")
    return whole.mapInArrow(encode, schema), books


def embedding_codes(spark: SparkSession, path: str) -> DataFrame:
    """Codes over the whole ``embeddings`` table, with the error summed per label."""
    vectors = spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, books = compress_vectors(vectors)
    coded = stored(coded, "codes")
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
