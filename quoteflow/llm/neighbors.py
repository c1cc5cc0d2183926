"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside each cell.

Every vector has one home cell, that of its nearest centroid. A vector also visits each other
cell whose border lies within the linking angle, because only there can a linked neighbour be at
home; so comparing visitors with residents, cell by cell, finds every link exactly once per side.
Equal vectors are one class and are compared once. Cells are cut into blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.graph import components, stored
from quoteflow.llm.text import bounded_batches

SAMPLE_ROWS = 20_000
CELL_ROWS = 20_000
MOST_CELLS = 4_096
BLOCK_ROWS = 512


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centroids of spherical k-means over unit vectors."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]].copy()
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1)
        centres[length > 0] = sums[length > 0] / length[length > 0, None]
    return np.unique(centres, axis=0)


def _usable(vectors: DataFrame, column: str, label: str) -> DataFrame:
    """Classes of equal, finite, non-zero vectors under one label, with their unit vector."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    fine = (F.col(label).isNotNull() & (F.size(column) > 0) & finite
            & F.exists(column, lambda x: x != 0))

    def unit(batches):
        for batch in batches:
            rows = [np.asarray(v, np.float64) for v in batch.column(1).to_pylist()]
            rows = [v / np.abs(v).max() for v in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([(v / np.linalg.norm(v)).tobytes() for v in rows],
                                           pa.binary())], ["vec_id", "unit"])

    units = (vectors.select("vec_id", F.when(fine, F.col(column)).alias("v")).where("v is not null")
             .mapInArrow(unit, "vec_id long, unit binary"))
    return units.join(vectors.select("vec_id", F.col(label).alias("label")), "vec_id")


def _matrix(values, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.float64).reshape(-1, width)


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, column: str = "embedding",
                    label: str = "label", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``cosine``.

    Takes ``vec_id`` (unique long), a vector column and a label; other columns are ignored.
    Returns ``vec_id, n_links, component_id, kept`` for every row. A vector that is null, empty,
    zero or has a null or non-finite part, and one without a label, links with nothing; so do
    vectors of different length. Centroids are fitted on at most ``sample_rows`` vectors; they
    decide where vectors are compared, not which links are found.
    """
    vectors = bounded_batches(vectors, *dict.fromkeys(["vec_id", column, label]))  # blocks are large, batches small
    members = stored(_usable(vectors, column, label)
                     .withColumn("kind", F.concat_ws(":", "label", F.octet_length("unit"))), "units")
    classes = stored(members.groupBy("kind", "unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "unit-classes")
    size = classes.count()
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).toPandas()
    centres = {}
    for length, rows in sample.groupby(sample["unit"].map(len)):
        wanted = int(np.clip(size // CELL_ROWS, 1, min(MOST_CELLS, len(rows))))
        centres[length] = fit_cells(_matrix(rows["unit"], length // 8), wanted)
    angle = float(np.sqrt(1 - cosine * cosine)) + 1e-9

    def place(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for length, rows in frame.groupby(frame["unit"].map(len)):
                x = _matrix(rows["unit"], length // 8)
                c = centres.get(length, np.eye(1, length // 8))
                near = x @ c.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 0))[home]
                visits = near[np.arange(len(x)), home][:, None] - near <= angle * apart
                visits[np.arange(len(x)), home] = True
                row, cell = np.nonzero(visits)
                yield pa.RecordBatch.from_pandas(
                    rows.iloc[row].assign(cell=cell, home=cell == home[row]), preserve_index=False)

    placed = stored(classes.mapInArrow(
        place, "kind string, unit binary, id long, copies long, cell long, home boolean"), "cells")
    blocks = placed.groupBy("kind", "cell", "home").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        return pd.DataFrame({
            "kind": [first["kind"]], "cell": [first["cell"]], "home": [first["home"]],
            "ids": [rows["id"].to_numpy(np.int64).tobytes()],
            "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
            "units": [b"".join(rows["unit"])], "width": [len(first["unit"]) // 8]})

    packed = stored(
        placed.join(blocks, ["kind", "cell", "home"])
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .groupBy("kind", "cell", "home", "block").applyInPandas(
            pack, "kind string, cell long, home boolean, ids binary, copies binary, "
                  "units binary, width long"), "blocks")

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                width = row["width"]
                own, others = (np.frombuffer(row[k], np.int64) for k in ("ids", "home_ids"))
                linked = _matrix([row["units"]], width) @ _matrix([row["home_units"]], width).T >= cosine
                counts = linked @ np.frombuffer(row["home_copies"], np.int64)
                root, other_root = own.copy(), others.copy()
                none = np.iinfo(np.int64).max
                while True:
                    reached = np.minimum(root, np.where(linked, other_root, none).min(axis=1))
                    back = np.minimum(other_root, np.where(linked, reached[:, None], none).min(axis=0))
                    if (reached == root).all() and (back == other_root).all():
                        break
                    root, other_root = reached, back
                ids, to = np.concatenate([own, others]), np.concatenate([root, other_root])
                links = np.concatenate([counts, np.zeros(len(others), np.int64)])
                keep = (links > 0) | (ids != to)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[keep]), pa.array(to[keep]), pa.array(links[keep])], ["a", "b", "links"])

    homes = packed.where("home").select("kind", "cell", *(
        F.col(c).alias(f"home_{c}") for c in ("ids", "copies", "units")))
    met = stored(packed.drop("home").join(homes, ["kind", "cell"])
                 .mapInArrow(compare, "a long, b long, links long"), "vector-links")
    counted = met.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = (classes.join(counted, "id", "left").join(components(met.select("a", "b")), "id", "left")
             .select("kind", "unit", "links", F.coalesce("component", "id").alias("component_id")))
    linked = members.join(found, ["kind", "unit"]).select(
        "vec_id", F.greatest(F.col("links") - 1, F.lit(0)).alias("n_links"), "component_id")
    return (vectors.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, path: str) -> DataFrame:
    """Links and groups over the whole ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
