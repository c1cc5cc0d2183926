"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three letters, word edges counted
as a letter) by rank. A text is compared with each profile by the out-of-place distance: how far
each of its own most frequent n-grams stands from its rank in the profile.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.text import bounded_batches

PROFILE_SIZE = 400
UNKNOWN = "und"
GRAMS_IN_MEMORY = 1_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint64)
    for c in range(0x110000):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


def grams(text: str) -> np.ndarray:
    """Codes of all n-grams of a text: up to three letters of 21 bits, runs of others as one 0."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = codes > 0
    keep[1:] |= keep[:-1].copy()
    codes = np.concatenate([np.zeros(1, np.uint64), codes[keep], np.zeros(1, np.uint64)])
    if not codes.any():
        return codes[:0]
    edge = np.uint64(1 << 21) - np.uint64(1)
    codes = np.where(codes == 0, edge, codes)
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = two[:-1] << np.uint64(21) | codes[2:]
    return np.concatenate([codes[codes != edge], two, three])


def ranked(text: str, size: int) -> np.ndarray:
    """The most frequent n-grams of a text, ties in code order."""
    found, times = np.unique(grams(text), return_counts=True)
    if len(found) > size:
        least = np.partition(times, len(times) - size)[len(times) - size]
        often = times >= least
        found, times = found[often], times[often]
    return found[np.argsort(-times, kind="stable")][:size]


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> pd.DataFrame:
    """Profiles ``lang, gram, rank`` from every row with a text and a language.

    The result has ``size`` rows per language, whatever the number of documents.
    """
    def count(batches):
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in np.unique(langs.astype(str)):
                texts = batch.column(1).filter(pa.array(langs == lang))
                held: list[np.ndarray] = []
                waiting = 0
                for i, text in enumerate(texts):
                    held.append(grams(text.as_py()))
                    waiting += len(held[-1])
                    if waiting > GRAMS_IN_MEMORY or i + 1 == len(texts):
                        found, times = np.unique(np.concatenate(held), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(found)), pa.array(found.view(np.int64)),
                             pa.array(times)], ["lang", "gram", "n"])
                        held, waiting = [], 0

    counts = (labelled.where("text is not null and lang is not null").select("lang", "text")
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size)
            .select("lang", "gram", "rank").toPandas())


def identify(documents: DataFrame, profiles: pd.DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """The input's columns with ``lang_pred`` and ``score``, from the text alone.

    The score is 1 less the distance to the nearest profile, as a share of the largest distance
    possible. A null text, one without letters, or any text when there are no profiles, gets
    ``und`` and 0. Equal distances go to the language first in alphabetical order. Input columns
    of these names are replaced.
    """
    langs = sorted(profiles["lang"].unique())
    known = np.unique(profiles["gram"].to_numpy(np.int64).view(np.uint64))
    ranks = np.full((len(langs), len(known) + 1), -1, np.int64)
    for i, lang in enumerate(langs):
        own = profiles[profiles["lang"] == lang]
        ranks[i, np.searchsorted(known, own["gram"].to_numpy(np.int64).view(np.uint64))] = own["rank"]

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            own = ranked(text, size) if text and langs else ()
            if not len(own):
                out.append((UNKNOWN, 0.0))
                continue
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            at = np.where(known[at] == own, at, len(known))
            place = ranks[:, at]
            away = np.where(place < 0, size, np.abs(place - np.arange(len(own))))
            totals = np.minimum(away, size).sum(axis=1)
            best = int(totals.argmin())
            out.append((langs[best], 1 - float(totals[best]) / (size * len(own))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    once = nearest.asNondeterministic()  # else a filter on the result has it computed twice
    rest = [c for c in documents.columns if c.lower() not in ("lang_pred", "score")]
    return (bounded_batches(documents, *rest).withColumn("found_language", once("text"))
            .select(*rest, "found_language.lang_pred", "found_language.score"))


def held_out(every: int) -> F.Column:
    """Whether a document is kept out of training: one in ``every``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % every == 1


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    profiles = learn_profiles(documents.where(~held_out(3)))
    return (identify(documents.select("doc_id", "text"), profiles)
            .select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score"))
