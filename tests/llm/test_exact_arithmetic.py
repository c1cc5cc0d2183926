"""Integer clustering, vector codes and BPE against plain versions, on small odd tables.

All vectors and texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken

from quoteflow.llm import bitplanes, bpe, codes
from quoteflow.llm.integers import largest_integer

VECTORS = "vec_id long, embedding array<float>, label int, cluster string"


def _vectors(seed=5, n=150, width=64):
    rng = np.random.default_rng(seed)
    rows = rng.normal(0, 0.4, (n, width)).astype(np.float32).tolist()
    rows += [rows[3], rows[3], [0.0] * width, [-1.0] * width, [1 / 256] * width]
    rows = [(i * 7 % 1009, v, i % 3 if i % 5 else None, "clash") for i, v in enumerate(rows)]
    hole, endless, undefined = (list(rows[0][1]) for _ in range(3))
    hole[5], endless[6], undefined[7] = None, float("-inf"), float("nan")
    return rows + [(2000 + i, v, 1, None) for i, v in enumerate([None, [], hole, endless, undefined])]


def _whole(rows):
    return {i: [math.floor(256 * float(x)) for x in v] for i, v, *_ in rows
            if v and all(x is not None and math.isfinite(x) for x in v)}


def _nearest(v, entries):
    return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(entries))


def _means(vectors, entries):
    groups = {}
    for v in vectors:
        groups.setdefault(_nearest(v, entries)[1], []).append(v)
    return [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else e
            for k, e in enumerate(entries)]


def test_clusters_equal_plain_rounds(spark):
    rows = _vectors() + [(3000, [0.5] * 63, 1, None)]
    whole = {i: v for i, v in _whole(rows).items() if len(v) == 64}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    centroids = [whole[i] for i in first]
    for _ in range(3):
        centroids = _means(whole.values(), centroids)
    expected = {i: _nearest(v, centroids)[::-1] for i, v in whole.items()}
    got, final = bitplanes.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(4), clusters=9, rounds=3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == expected
    assert final.tolist() == centroids


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(1 << 20), 1 << 20, (30, 64)), rng.integers(-(1 << 20), 1 << 20, (7, 64))
    planes = [bitplanes.planes_of(x, 21) for x in (a, b)]
    assert (bitplanes.values_of(planes[0]) == a).all()
    assert (bitplanes.dot_products(*planes) == a @ b.T).all()


def test_limbs_give_exact_products():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-(1 << 27), 1 << 27, (30, 64)), rng.integers(-(1 << 27), 1 << 27, (7, 64))
    assert (codes.exact_products(a, b) == a @ b.T).all()
    assert not ((a.astype(float) @ b.T.astype(float)).astype(np.int64) == a @ b.T).all()


def test_codes_equal_plain_rounds(spark):
    rows = _vectors(n=60)
    whole = _whole(rows)
    parts = {i: [v[4 * p:4 * p + 4] for p in range(16)] for i, v in whole.items()}
    books = [[parts[i][p] for i in sorted(parts)[:10]] for p in range(16)]
    for _ in range(2):
        books = [_means([v[p] for v in parts.values()], books[p]) for p in range(16)]
    found = {i: [_nearest(v[p], books[p]) for p in range(16)] for i, v in parts.items()}
    expected = {i: (bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}
    coded, got = codes.compress_vectors(
        spark.createDataFrame(rows, VECTORS).withColumnRenamed("cluster", "error").repartition(3), entries=10)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert got.tolist() == books


def test_vectors_without_ids_repeated_or_missing(spark):
    rows = _vectors(n=12)
    table = spark.createDataFrame([*rows, rows[1], (None, *rows[2][1:])], VECTORS)
    clustered, _ = bitplanes.cluster_vectors(table)
    coded, _ = codes.compress_vectors(table)
    assert clustered.count() == coded.count() == 12 + 5 + 2
    assert clustered.where("vec_id is null").count() == coded.where("vec_id is null").count() == 1
    for none in (table.limit(0), table.where("embedding is null")):
        assert bitplanes.cluster_vectors(none)[0].count() == codes.compress_vectors(none)[0].count() == 0
    with pytest.raises(ValueError):
        largest_integer(spark.createDataFrame([(1, [1e30])], "vec_id long, v array<double>"), "v", 256)


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, bpe.TOKENIZER_FILE)


def test_tree_encodes_as_the_library_and_decodes(spark, rank_file):
    rng = random.Random(4)
    texts = [None, "", " ", "a", "It's  two\n\n lines \t", "<|endoftext|>", "naïve 日本語 👩‍👧 ١٢٣", " x\x85"]
    for letters in ("a", "ab", "aeinrst", "äöü", "日本語中国", "=-", "01", " \n\t", "ab c1,"):
        for size in (3, 40, 700, 6000):
            text = "".join(rng.choices(letters, k=size))
            texts += [text, (text[:5] * size)[:size]]
    texts += ["many words, " * 20_000, "x" * 300_000, texts[4]]
    ranks = bpe.codec(rank_file).ranks
    library = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = bpe.encode_documents(table.repartition(3), rank_file)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert got == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: bytes(r.data).decode() for r in bpe.decode_documents(encoded, rank_file).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode_documents(table.limit(0), rank_file).count() == 0


def test_queries_describe_whole_tables(spark, tmp_path, rank_file):
    rows = _vectors()
    spark.createDataFrame(rows, VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    kept = _whole(rows)
    clustered = bitplanes.embedding_clusters(spark, str(tmp_path)).toPandas()
    assert set(clustered["vec_id"]) == set(kept)
    assert set(clustered["inertia"]) == {clustered["distance"].sum()}
    assert (clustered["cluster_inertia"] == clustered.groupby("cluster")["distance"].transform("sum")).all()
    coded = codes.embedding_codes(spark, str(tmp_path)).toPandas().set_index("vec_id")
    labels = {i: label for i, _, label, _ in rows}
    for i, row in coded.iterrows():
        assert row["label_error"] == coded["error"][[labels[k] == labels[i] for k in coded.index]].sum()
        assert len(row["code"]) == 32
    tokens = {r.doc_id: r for r in bpe.document_tokens(spark, str(tmp_path)).collect()}
    assert tokens[1].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
    assert (tokens[2].n_tokens, tokens[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())
