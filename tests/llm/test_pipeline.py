"""The five stages on a small made-up corpus with clashing columns."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, score string, n_entities string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    words = {"en": "the of and house with from under water stone green".split(),
             "es": "el de y casa con desde bajo agua piedra verde".split()}
    texts = [(" ".join(rng.choices(words[lang], k=60)), lang) for lang in ("en", "es") for _ in range(20)]
    item = "what is the green stone under the house made of in winter"
    texts += [(texts[0][0], "en"), (texts[0][0] + " end", None), (" ".join(rng.choices(words["en"], k=30)) + " " + item, "en"), (None, "en"), ("", None),
              ("12 34", "en"), (texts[2][0][::-1][:40] + " the house of Anna Schmidt and the water of Anna", "en")]
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, lang, "own", "mine", len(t or "")) for i, (t, lang) in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_every_stage_decides_and_keeps_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).cache()
        assert docs.schema.simpleString() == f"struct<{SCHEMA.replace(' long', ':bigint').replace(' string', ':string').replace(', ', ',')}>"
        kept.append({r.doc_id for r in docs.collect()})
    languages, single, clean, private = kept
    assert not {43, 44, 45} & languages and {0, 20, 40, 41, 42} <= languages
    assert {0, 20} <= single and not {40, 41} & single
    assert single - clean == {42} and private == clean
    rows = docs.collect()
    assert {(r.score, r.n_entities) for r in rows} == {("own", "mine")}
    assert all(r.n_chars == len(r.text) for r in rows) and not any("Anna" in r.text for r in rows)


def test_whole_run_packs_every_document_left(spark, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert 0 in {p.doc_id for p in pieces} and 42 not in {p.doc_id for p in pieces}
