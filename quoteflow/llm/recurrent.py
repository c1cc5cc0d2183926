"""Scoring documents with a gated recurrent language model and smoothed word counts.

Word counts come from every training document. A small GRU, written in numpy and trained by
truncated backpropagation, predicts the next word through a class-factored softmax: first the
word's class, then the word within it. Words outside its vocabulary share one symbol, split by
their smoothed counts, so the model gives every text a proper probability. A document is scored
in windows with the state carried over, from its first word to its end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm import text as tx
from quoteflow.llm.graph import stored
from quoteflow.llm.language import held_out

END_WORD = np.uint64(1)
VOCABULARY = 4_000
CLASSES = 64
HIDDEN = 24
COUNTED_WORDS = 1 << 18
WARM_UP_DOCUMENTS = 1_500
WARM_UP_CHARACTERS = 20_000
WINDOW = 32
STREAMS = 256
SCORED_AT_ONCE = 1_024
HELD_WORDS = 4_000_000
#: Sums of exponentials up to this size fit single precision without a shift.
SAFE_LOGIT = 60


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _softmax(logits: np.ndarray, rows: np.ndarray, target: np.ndarray, safe: bool) -> tuple[np.ndarray, ...]:
    """Unscaled odds, their sum, and the log-probability of each row's target.

    ``safe`` says that no logit can exceed ``SAFE_LOGIT`` either way.
    """
    if not safe and max(logits.max(), -logits.min()) > SAFE_LOGIT:
        logits -= logits.max(axis=1, keepdims=True)
    own = logits[rows, target]
    odds = np.exp(logits, out=logits)
    total = odds @ np.ones(odds.shape[1], odds.dtype)
    return odds, total, own - np.log(total)


class RecurrentModel:
    """A GRU over word ids; ids are sorted so that every class is a run of them."""

    def __init__(self, frequencies: np.ndarray, end: int, hidden: int = HIDDEN, seed: int = 11):
        self.end, self.hidden = end, hidden
        share = np.sqrt(frequencies + 0.5)
        place = np.minimum((np.cumsum(share) - share) / share.sum() * CLASSES, CLASSES - 1).astype(int)
        self.starts = np.append(np.unique(place, return_index=True)[1], len(frequencies))
        self.of = np.repeat(np.arange(len(self.starts) - 1, dtype=np.uint16), np.diff(self.starts))
        mass = np.add.reduceat(frequencies + 0.5, self.starts[:-1])
        draw = np.random.default_rng(seed).normal
        shapes = {"embed": (len(frequencies), 3 * hidden), "state": (hidden, 3 * hidden),
                  "classes": (hidden, len(mass)), "words": (len(frequencies), hidden)}
        self.p = {k: draw(0, 0.1, s).astype(np.float32) for k, s in shapes.items()}
        self.p["class_bias"] = np.log(mass / mass.sum()).astype(np.float32)
        self.p["word_bias"] = np.log((frequencies + 0.5) / mass[self.of]).astype(np.float32)
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def step(self, own: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state and the gate values that lead to it, from embedded words."""
        h = self.hidden
        past = state @ self.p["state"]
        gates = _sigmoid(own[:, :2 * h] + past[:, :2 * h])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(own[:, 2 * h:] + reset * past[:, 2 * h:])
        return new + keep * (state - new), keep, reset, new, past[:, 2 * h:]

    def predict(self, states: np.ndarray, target: np.ndarray, gradients: dict | None = None):
        """Natural log-probability of each target, and the loss's slope in the states if asked."""
        order = np.argsort(self.of[target], kind="stable")  # targets of one class side by side
        states, target = states[order], target[order]
        own, rows = self.of[target], np.arange(len(target))
        # States lie between -1 and 1, so the weights alone bound the logits.
        safe = [np.max(np.abs(w).sum(axis=axis) + np.abs(b)) < SAFE_LOGIT for w, axis, b in (
            (self.p["classes"], 0, self.p["class_bias"]), (self.p["words"], 1, self.p["word_bias"]))]
        logits = states @ self.p["classes"]
        logits += self.p["class_bias"]
        odds, total, found = _softmax(logits, rows, own, safe[0])
        result = found
        slope = None
        if gradients is not None:
            odds /= total[:, None]
            odds[rows, own] -= 1
            gradients["classes"] = states.T @ odds
            gradients["class_bias"] = odds.sum(axis=0)
            gradients["words"] = np.zeros_like(self.p["words"])
            gradients["word_bias"] = np.zeros_like(self.p["word_bias"])
            slope = odds @ self.p["classes"].T
        ends = np.searchsorted(own, np.arange(len(self.starts)))
        for c in np.flatnonzero(np.diff(ends)):
            a, b = self.starts[c], self.starts[c + 1]
            if b - a == 1:
                continue
            at = slice(ends[c], ends[c + 1])
            rows, word = np.arange(ends[c + 1] - ends[c]), target[at] - a
            logits = states[at] @ self.p["words"][a:b].T
            logits += self.p["word_bias"][a:b]
            odds, total, found = _softmax(logits, rows, word, safe[1])
            result[at] += found
            if gradients is not None:
                odds /= total[:, None]
                odds[rows, word] -= 1
                gradients["words"][a:b] = odds.T @ states[at]
                gradients["word_bias"][a:b] = odds.sum(axis=0)
                slope[at] += odds @ self.p["words"][a:b]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return result[back], None if slope is None else slope[back]

    def train(self, stream: np.ndarray, rate: float = 0.02, rows: int = STREAMS) -> np.ndarray:
        """One pass over a stream of ids, cut into parallel rows and windows.

        Returns the end of the stream, too short for another word in every row.
        """
        width = (len(stream) - 1) // rows
        if width < 1:
            return stream
        words = stream[:width * rows].reshape(rows, width).T
        targets = stream[1:width * rows + 1].reshape(rows, width).T
        state, h = np.zeros((rows, self.hidden), np.float32), self.hidden
        for begin in range(0, width, WINDOW):
            seen = words[begin:begin + WINDOW]
            inside = (seen != self.end).astype(np.float32)[:, :, None]  # a text's end clears the state
            embedded, steps = self.p["embed"][seen], []
            pasts, states = np.empty((2, *seen.shape, h), np.float32)
            for t in range(len(seen)):
                np.multiply(state, inside[t], out=pasts[t])
                state, *values = self.step(embedded[t], pasts[t])
                states[t] = state
                steps.append(values)
            g: dict[str, np.ndarray] = {}
            _, slope = self.predict(states.reshape(-1, h), targets[begin:begin + WINDOW].ravel(), g)
            slope = slope.reshape(states.shape)
            inputs, through = np.empty((2, *embedded.shape), np.float32)
            back = np.zeros_like(state)
            for t in range(len(seen) - 1, -1, -1):
                keep, reset, new, mixed = steps[t]
                back += slope[t]
                d_new = back * (1 - keep) * (1 - new * new)
                inputs[t, :, :h] = back * (pasts[t] - new) * keep * (1 - keep)
                inputs[t, :, h:2 * h] = d_new * mixed * reset * (1 - reset)
                inputs[t, :, 2 * h:] = d_new
                through[t, :, :2 * h] = inputs[t, :, :2 * h]
                through[t, :, 2 * h:] = d_new * reset
                back = (back * keep + through[t] @ self.p["state"].T) * inside[t]
            g["state"] = pasts.reshape(-1, h).T @ through.reshape(-1, 3 * h)
            order = np.argsort(seen, axis=None, kind="stable")  # a word's places side by side
            met, first = np.unique(seen.ravel()[order], return_index=True)
            g["embed"] = np.add.reduceat(inputs.reshape(-1, 3 * h)[order], first, axis=0)
            self._adjust(g, {"embed": met}, rate / (1 + self.steps / 400), seen.size)
        return stream[width * rows:]

    def _adjust(self, gradients: dict, met: dict, rate: float, size: int) -> None:
        """One step against the gradients; ``met`` names the rows that a partial gradient is for."""
        self.steps += 1
        for k, g in gradients.items():
            g /= size
            at = met.get(k, slice(None))
            first, second = (m[at] for m in self.moments[k])
            change = g - first
            change *= 0.1
            first += change
            np.multiply(g, g, out=change)
            change -= second
            change *= 0.01
            second += change
            if k in met:  # these rows are copies
                self.moments[k][0][at], self.moments[k][1][at] = first, second
            np.divide(second, 1 - 0.99 ** self.steps, out=change)
            np.sqrt(change, out=change)
            change += 1e-6
            np.divide(first, change, out=change)
            change *= rate / (1 - 0.9 ** self.steps)
            self.p[k][at] -= change

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text; every text ends with the end id."""
        out = np.zeros(len(texts))
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        for k in range(0, len(order), SCORED_AT_ONCE):
            part = order[k:k + SCORED_AT_ONCE]
            sizes = np.array([len(texts[i]) for i in part])
            state = np.zeros((len(part), self.hidden), np.float32)
            before = np.full(len(part), self.end)
            for begin in range(0, int(sizes[0]), WINDOW):
                states, targets, rows = [], [], []
                active = int(np.searchsorted(-sizes, -begin, "left"))
                block = np.full((active, WINDOW), self.end)
                for r in range(active):
                    piece = texts[part[r]][begin:begin + WINDOW]
                    block[r, :len(piece)] = piece
                for t in range(min(WINDOW, int(sizes[0]) - begin)):
                    active = int(np.searchsorted(-sizes, -(begin + t), "left"))
                    state = self.step(self.p["embed"][before[:active]], state[:active])[0]
                    before = block[:active, t]
                    states.append(state)
                    targets.append(before)
                    rows.append(np.arange(active))
                found, _ = self.predict(np.concatenate(states), np.concatenate(targets))
                out[part] += np.bincount(np.concatenate(rows), found, len(part))
        return out


def _words(column: pa.Array):
    """Rows' words with the end word after each text, a piece of the column at a time."""
    for row, end, data, offsets in tx.pieces(*tx.utf8(column)):
        words, first = tx.word_hashes(data, offsets)
        words = np.insert(words, first[1:], END_WORD)
        yield row, end, words, first + np.arange(len(first))


def word_counts(documents: DataFrame) -> DataFrame:
    """How often every word, and the end of a text, occurs: ``word, n``."""
    def count(batches):
        for batch in batches:
            for _, _, words, _ in _words(batch.column(0)):
                found, times = np.unique(words, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["word", "n"])

    return (tx.bounded_batches(documents, "text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Lexicon:
    """The most frequent words with their counts, and the model's ids for the first of them."""

    def __init__(self, top: pd.DataFrame, total: int, distinct: int, vocabulary: int = VOCABULARY):
        words, counts = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
        inside = words[:vocabulary]
        if END_WORD not in inside:
            inside = np.append(inside, END_WORD)
        known = dict(zip(words.tolist(), counts.tolist()))
        own = np.array([known.get(int(w), 0) for w in inside], float)
        self.rest = max(total - own.sum(), 0) + 0.5 * (max(distinct - len(inside), 0) + 1)
        mass = np.append(own, self.rest)
        order = np.argsort(-mass, kind="stable")
        rank = np.argsort(order)
        self.frequencies, self.other = mass[order], int(rank[-1])
        self.end = int(rank[np.flatnonzero(inside == END_WORD)[0]])
        ids = dict(zip(inside.tolist(), rank[:-1].tolist()))
        words = np.union1d(words, inside)
        self.words = words
        self.counts = np.array([known.get(w, -1 if w != int(END_WORD) else 0) for w in words.tolist()])
        self.ids = np.array([ids.get(w, self.other) for w in words.tolist()])

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model ids and counts; words not held here get the shared id and count -1."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        hit = self.words[at] == words
        return np.where(hit, self.ids[at], self.other), np.where(hit, self.counts[at], -1)


def train_model(training: DataFrame, lexicon: Lexicon) -> RecurrentModel:
    """A model started on a bounded sample and carried on by every task on its own documents.

    The start uses at most ``WARM_UP_DOCUMENTS`` texts of up to ``WARM_UP_CHARACTERS``, which fit
    on the driver. Then each task trains a copy on all of its
    documents, to their last word, and the copies are averaged by the number of words each has seen.
    """
    def streams(column, keep=None):
        for _, _, words, first in _words(column):
            ids = lexicon.look_up(words)[0]
            yield np.concatenate([[lexicon.end], ids])

    order = F.xxhash64(F.col("doc_id"), F.lit(1))
    start = (training.where(F.length("text") <= WARM_UP_CHARACTERS).orderBy(order, "doc_id")
             .limit(WARM_UP_DOCUMENTS).select("text"))
    model = RecurrentModel(lexicon.frequencies, lexicon.end)
    texts = pa.array([r["text"] for r in start.toLocalIterator()], pa.string())
    if len(texts):
        for _ in range(2):
            for stream in streams(texts):
                model.train(stream)
    names = sorted(model.p)

    def carry_on(batches):
        own, seen, rest = model, 0, np.array([lexicon.end])
        for batch in batches:
            for stream in streams(batch.column(0)):
                rest = own.train(np.concatenate([rest, stream[1:]]), rate=0.003)
                seen += len(stream) - 1
        own.train(rest, rate=0.003, rows=1)
        if seen:
            flat = np.concatenate([own.p[k].ravel() for k in names]).astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], ["n", "w"])

    def add(batches):
        seen, total = 0, 0.0
        for batch in batches:
            for n, w in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen, total = seen + n, total + np.frombuffer(w.as_buffer(), np.float64)
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([total.tobytes()], pa.binary())], ["n", "w"])

    copies = tx.bounded_batches(training, "text").mapInArrow(carry_on, "n long, w binary")
    groups = max(1, int(copies.rdd.getNumPartitions() ** 0.5))
    seen, total = 0, 0.0
    for row in copies.repartition(groups).mapInArrow(add, "n long, w binary").toLocalIterator():
        seen, total = seen + row["n"], total + np.frombuffer(row["w"], np.float64)
    if seen:
        at = 0
        for k in names:
            size = model.p[k].size
            model.p[k] = (total[at:at + size] / seen).reshape(model.p[k].shape).astype(np.float32)
            at += size
    return model


def counted_texts(batches: Iterable[pa.RecordBatch], lexicon: Lexicon, size: int = HELD_WORDS
                  ) -> Iterator[tuple[list[pa.RecordBatch], list[np.ndarray]]]:
    """Counts of ``doc_id, text`` rows, and their texts as model ids, in groups of about ``size`` words.

    A group spans batches: the model takes a step for every word of its longest text, which costs
    little more for many texts than for a few.
    """
    tables, texts, held = [], [], 0
    for batch in batches:
        for row, end, words, first in _words(batch.column(1)):
            ids, seen = lexicon.look_up(words)
            doc = np.repeat(np.arange(end - row), np.diff(first))
            counted = seen >= 0
            logs = np.where(counted, np.log10(np.maximum(seen, 0) + 0.5), 0)
            other = ids == lexicon.other
            sums = [np.bincount(doc, x, end - row) for x in (seen > 0, logs, logs * other, other)]
            rare = np.concatenate([[0], np.cumsum(~counted)])[first]
            texts += np.split(ids.astype(np.int32), first[1:-1])
            tables.append(pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.arange(row, end))),  # a slice would keep the batch's texts
                pa.array(np.diff(first)), pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:]),
                pa.ListArray.from_arrays(pa.array(rare.astype(np.int32)),
                                         pa.array(words[~counted].view(np.int64)))],
                ["doc_id", "n_tokens", "n_known", "logs", "other_logs", "others", "rare"]))
            held += len(words)
            if held >= size:
                yield tables, texts
                tables, texts, held = [], [], 0
    if tables:
        yield tables, texts


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts under word counts and under the recurrent model.

    Takes ``doc_id`` and ``text`` on both sides; other columns are ignored. Returns ``doc_id,
    n_tokens, n_known, train_tokens, base_score, score``. A null text is empty and has one
    token, its end. Repeated rows are scored alike. Without training texts every word is
    unknown. Only the most frequent words travel with the tasks; the others are joined.
    """
    counts = stored(word_counts(training), "word-counts")
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    lexicon = Lexicon(counts.orderBy(F.desc("n"), "word").limit(COUNTED_WORDS).toPandas(), total, distinct)
    model = train_model(training, lexicon)
    model.moments = {}

    def score(batches):
        done = TaskContext.get().partitionId() << 40  # numbers rows, as a doc_id may occur twice
        for tables, texts in counted_texts(batches, lexicon):
            scores, at = model.score(texts) / np.log(10), 0
            for table in tables:
                end = at + table.num_rows
                yield (table.append_column("model", pa.array(scores[at:end]))
                       .append_column("row", pa.array(np.arange(done + at, done + end))))
                at = end
            done += at

    rows = stored(tx.bounded_batches(documents, "doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, logs double, other_logs double, "
               "others double, rare array<long>, model double, row long"), "scores")
    rare = (rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word")
            .agg(F.count("*").alias("times")).join(counts, "word", "left").groupBy("row").agg(
                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
                F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs")))
    all_mass, rest = F.lit(float(total + 0.5 * (distinct + 1))), F.lit(float(lexicon.rest))
    extra = F.coalesce("rare_logs", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + extra - F.col("n_tokens") * F.log10(all_mass)).alias("base_score"),
        (F.col("model") + F.col("other_logs") + extra - F.col("others") * F.log10(rest)).alias("score"))


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from the four fifths not held out."""
    documents = spark.read.parquet(f"{path}/documents.parquet")
    scored = score_documents(documents, documents.where(~held_out(5)))
    return scored.select("doc_id", held_out(5).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
