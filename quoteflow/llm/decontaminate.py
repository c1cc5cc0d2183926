"""Finding benchmark items inside training documents, edited copies included.

Pairs of neighbouring words of an item are its seeds. Where a document holds enough of them close
together, the words around them are aligned with the whole item by Smith-Waterman, so changed,
dropped and added words lower the score instead of hiding the copy.

Every copy that scores enough is aligned. With m matches and e edits the score is m - e, and the
edits split the matches into at most e + 1 runs, so at least m - e - 1 pairs are intact: one less
than the score. Leaving out fewer seeds than that leaves some of them, whichever are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import text as tx

SEED_WORDS = 2
SEEDS_TOGETHER = 5
LEAST_SCORE = 0.5
BLOCK_ITEMS = 20_000
ALIGNED_AT_ONCE = 2_048


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: score, and its end in the passage.

    Rows are word hashes padded with 0 (items) and 1 (passages). A match counts 1, a changed,
    dropped or added word -1.
    """
    width = passages.shape[1]
    step = np.arange(1, width + 1, dtype=np.int32)
    above = np.zeros((len(items), width + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        same = np.where(items[:, k:k + 1] == passages, 1, -1)
        row = np.maximum(np.maximum(above[:, :-1] + same, above[:, 1:] - 1), 0)
        row = np.maximum.accumulate(row + step, axis=1) - step
        at = row.argmax(axis=1)
        top = row[np.arange(len(row)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
        above[:, 1:] = row
    return best, end


class Matcher:
    """Seeds and words of a block of benchmark items, ready to be looked for in texts."""

    def __init__(self, items: pd.DataFrame, least_score: float = LEAST_SCORE):
        column = pa.array(items["text"], pa.string())
        self.item_ids = items["item_id"].to_numpy(np.int64)
        data, offsets = tx.utf8(column)
        self.words, self.first = tx.word_hashes(data, offsets, tx.SPACE_OR_MARK)
        seeds, starts = tx.shingle_hashes(self.words, self.first, SEED_WORDS)
        sizes = np.diff(starts)
        item = np.repeat(np.arange(len(items)), sizes)
        place = np.arange(len(seeds)) - np.repeat(starts[:-1], sizes)
        self.sizes, self.least_score = np.diff(self.first), least_score
        least = np.ceil(self.sizes * least_score - 1e-9).astype(np.int64)
        self.intact = np.maximum(least - 1, 1)
        self.together = np.minimum(self.intact, SEEDS_TOGETHER)
        self.added = np.maximum(self.sizes - least, 0)  # more added words cost too much
        self._keep(seeds, item, place)

    def _keep(self, seeds, item, place) -> None:
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[(self.seeds >> np.uint64(44)).astype(np.int64)] = True

    def keep_rare(self, seeds: np.ndarray, times: np.ndarray) -> None:
        """Leave out each item's most frequent seeds, given how often seeds occur.

        So many stay that every copy still holds ``together`` of them.
        """
        order = np.argsort(seeds)
        at = np.minimum(np.searchsorted(seeds[order], self.seeds), max(len(seeds) - 1, 0))
        often = (np.where(seeds[order][at] == self.seeds, times[order][at], 0)
                 if len(seeds) else np.zeros(len(self.seeds), np.int64))
        rank = pd.Series(often).groupby(self.item).rank(method="first").to_numpy()
        keep = rank <= np.maximum(self.sizes - 1 - self.intact + self.together, 1)[self.item]
        self._keep(self.seeds[keep], self.item[keep], self.place[keep])

    def hits(self, column: pa.Array) -> Iterator[tuple]:
        """Per piece of a text column: first row, words, row starts, seeds, where those stand."""
        for row, _, data, offsets in tx.pieces(*tx.utf8(column)):
            words, first = tx.word_hashes(data, offsets, tx.SPACE_OR_MARK)
            found, starts = tx.shingle_hashes(words, first, SEED_WORDS)
            maybe = np.flatnonzero(self.marks[(found >> np.uint64(44)).astype(np.int64)])
            if len(self.seeds):
                at = np.minimum(np.searchsorted(self.seeds, found[maybe]), len(self.seeds) - 1)
                maybe = maybe[self.seeds[at] == found[maybe]]
            own = np.searchsorted(starts, maybe, "right") - 1
            yield row, words, first, found[maybe], own, maybe - starts[own] + first[own]

    def _close(self, doc: np.ndarray, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The seeds, in order of their place, that begin a stretch with enough seeds for a copy."""
        pair = doc * len(self.sizes) + item
        order = np.argsort(pair, kind="stable")
        pair, at, item = pair[order], at[order], item[order]
        last = np.arange(len(order)) + self.together[item] - 1
        inside = last < len(order)
        last[~inside] = 0
        return order[inside & (pair[last] == pair) & (at[last] - at <= (self.sizes + self.added)[item])]

    def matches(self, column: pa.Array) -> pd.DataFrame:
        """Aligned copies: ``row, item, score, start, end`` (words of the text, best per item)."""
        out = []
        sizes = self.sizes
        for row, words, first, seeds, own, at in self.hits(column):
            lo, hi = (np.searchsorted(self.seeds, seeds, side) for side in ("left", "right"))
            times = hi - lo
            entry = np.repeat(lo, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            doc, item, at = np.repeat(own, times), self.item[entry], np.repeat(at, times)
            begin = at - self.place[entry]
            close = self._close(doc, item, at)
            doc, item, begin = doc[close], item[close], begin[close]
            # Seeds that put the item at about the same spot share one alignment.
            spots = pd.DataFrame({"doc": doc, "item": item, "spot": begin // np.maximum(sizes[item] // 4, 1),
                                  "begin": begin}).drop_duplicates(["doc", "item", "spot"])
            spots = spots.assign(size=sizes[spots["item"]]).sort_values("size", kind="stable")
            for k in range(0, len(spots), ALIGNED_AT_ONCE):
                part = spots.iloc[k:k + ALIGNED_AT_ONCE]
                size, own_item = part["size"].to_numpy(), part["item"].to_numpy()
                slack = self.added[own_item] + size // 4 + 1
                low = np.maximum(part["begin"].to_numpy() - slack, first[part["doc"]])
                high = np.minimum(part["begin"].to_numpy() + size + slack, first[part["doc"].to_numpy() + 1])
                score, end = align(self._table(self.words, self.first[own_item], size, 0),
                                   self._table(words, low, high - low, 1))
                enough = np.flatnonzero(score / size >= self.least_score)
                if not len(enough):
                    continue
                own_item, size, end = own_item[enough], size[enough], low[enough] + end[enough] + 1
                # Read backwards from its end, the same alignment ends where the copy starts.
                _, back = align(self._table(self.words, self.first[own_item] + size - 1, size, 0, -1),
                                self._table(words, end - 1, end - low[enough], 1, -1))
                doc = part["doc"].to_numpy()[enough]
                out.append(pd.DataFrame({
                    "row": row + doc, "item": self.item_ids[own_item], "score": score[enough] / size,
                    "start": end - 1 - back - first[doc], "end": end - first[doc]}))
        found = pd.concat(out) if out else pd.DataFrame(columns=["row", "item", "score", "start", "end"])
        found = found.sort_values(["row", "item", "score", "start"], ascending=[True, True, False, True])
        return found.drop_duplicates(["row", "item"])

    @staticmethod
    def _table(words, low, size, fill, step=1) -> np.ndarray:
        column = np.arange(size.max())
        inside = column < size[:, None]
        return np.where(inside, words[np.where(inside, low[:, None] + step * column, 0)], np.uint64(fill))


def _matchers(documents: DataFrame, benchmark: DataFrame, least_score: float) -> Iterator[Matcher]:
    """A matcher per block of items; seeds are weighed by their counts over all documents."""
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    blocks = math.ceil(items.count() / BLOCK_ITEMS)
    for block in range(blocks):
        matcher = Matcher(items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                          .orderBy("item_id", "text").toPandas(), least_score)

        def count(batches, matcher=matcher):
            for batch in batches:
                found = [seeds for _, _, _, seeds, _, _ in matcher.hits(batch.column(0))]
                if found:
                    seeds, times = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(seeds.view(np.int64)), pa.array(times)], ["seed", "n"])

        counts = (tx.bounded_batches(documents, "text").mapInArrow(count, "seed long, n long")
                  .groupBy("seed").agg(F.sum("n").alias("n")).toPandas())
        matcher.keep_rare(counts["seed"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(np.int64))
        yield matcher


def contaminated(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, score, start_word, end_word``.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. The score is the
    alignment's share of a verbatim copy; no copy is missed as long as ``least_score`` asks for
    more than one word of an item. Null and empty texts match nothing. An item of
    two words is found verbatim, one of a single word only as a whole text. A repeated row is reported as often as it occurs; an empty table
    on either side gives no rows. Items are taken in blocks of bounded size.
    """
    schema = "doc_id long, item_id long, score double, start_word long, end_word long"

    def scan(matcher):
        def find(batches):
            for batch in batches:
                found = matcher.matches(batch.column(1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(found["row"].to_numpy(np.int64))),
                    pa.array(found["item"].to_numpy(np.int64)), pa.array(found["score"].to_numpy(float)),
                    pa.array(found["start"].to_numpy(np.int64)), pa.array(found["end"].to_numpy(np.int64))],
                    ["doc_id", "item_id", "score", "start_word", "end_word"])
        return tx.bounded_batches(documents, "doc_id", "text").mapInArrow(find, schema)

    found = [scan(matcher) for matcher in _matchers(documents, benchmark, least_score)]
    return reduce(DataFrame.union, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_items(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept; no row is shuffled."""
    place = documents.columns.index("text")

    def drop(matcher):
        def clean(batches):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[matcher.matches(batch.column(place))["row"].to_numpy(np.int64)] = False
                yield batch.filter(pa.array(keep))
        return clean

    kept = documents
    for matcher in _matchers(documents, benchmark, least_score):
        kept = kept.mapInArrow(drop(matcher), documents.schema)
    return kept


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return contaminated(spark.read.parquet(f"{path}/documents.parquet"),
                        spark.read.parquet(f"{path}/benchmark.parquet"))
