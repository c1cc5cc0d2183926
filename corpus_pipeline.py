"""The corpus pipeline: from raw documents to packed training windows, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on all rows the stage before it kept. All
but the last return the columns of ``documents``, whatever they are named. A null or text without
letters is in no language and goes in the first stage; an empty table stays empty throughout.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.decontaminate import without_items
from quoteflow.llm.graph import stored
from quoteflow.llm.jaccard import similar_documents
from quoteflow.llm.language import identify, learn_profiles
from quoteflow.llm.packing import TOKENIZER_FILE, pack_documents
from quoteflow.llm.surrogates import session_key, with_surrogates

#: Below this share of the largest possible distance a text fits none of the learned languages.
LEAST_LANGUAGE_SCORE = 0.2


def _apart(docs: DataFrame) -> DataFrame:
    """Documents with their own columns in ``whole``, out of the way of what a stage adds."""
    return docs.select("doc_id", "text", F.struct("*").alias("whole"))


def _changed(docs: DataFrame, found: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` from ``whole``, but for those that a stage changed."""
    return found.select(*(changed.get(c, F.col("whole")[c]).alias(c) for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in none of the labelled languages; fill in missing labels.

    Without any labelled text there is nothing to compare with, and texts with letters stay.
    """
    profiles = learn_profiles(docs)
    if profiles.empty:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(_apart(docs), profiles).where(F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _changed(docs, found, lang=F.coalesce("whole.lang", "lang_pred"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near-duplicates."""
    others = similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(others, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, edited copies included."""
    return without_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Exchange personal data for surrogates; every document stays."""
    found = with_surrogates(_apart(docs), session_key(spark))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return _changed(docs, found, **changed)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokenized documents into training windows; a null or empty text is one end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the whole ``documents`` table; each result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
