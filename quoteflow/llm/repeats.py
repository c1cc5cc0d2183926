"""Removing repeated passages: every 100-byte string that also starts earlier in the corpus.

Each string of that length is filed under its smallest 16-byte piece, which depends on its bytes
alone, so equal strings always meet. Neighbouring strings filed together form one fragment of at
most two lengths. Only fragments that could hold a repeat are sorted: a suffix array, built in
linear time by Lyndon grouping, brings equal strings next to each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm import text as tx
from quoteflow.llm.graph import stored

LENGTH = 100
PIECE = 16
SORTED_FRAGMENTS = 2_000


def suffix_array(texts: list[bytes]) -> list[tuple[int, int]]:
    """All suffixes of all texts in order, as ``(text, start)``; equal ones in order of texts.

    Suffixes are grouped by their Lyndon prefix, the part up to the next smaller suffix. Groups
    are taken from the highest down: each of their members refines the group of its previous
    smaller suffix, whose prefix it continues. Once groups are final, a sweep from the lowest
    suffix up puts every suffix into its group's next place, since what follows its Lyndon
    prefix is smaller and already in place.
    """
    bases, total = [], 0
    for text in texts:
        bases.append(total)
        total += len(text) + 1
    after, before = [0] * total, [-1] * total
    members: list[list[int]] = [[] for _ in range(257)]
    group = [0] * total
    for base, text in zip(bases, texts):
        n = len(text)
        ends = [text[i:] for i in range(n + 1)]  # the last one, empty, is smaller than all others
        for i in range(n - 1, -1, -1):
            own, j, at = ends[i], i + 1, base + i
            while ends[j] > own:
                before[base + j] = at
                j = after[base + j] - base
            after[at] = base + j
            group[at] = first = text[i] + 1
            members[first].append(at)
    below, above = list(range(-1, 256)), [*range(1, 257), -1]
    now = 256
    while now > 0:
        times: dict[int, int] = {}
        kept = [i for i in members[now] if group[i] == now]
        members[now] = kept
        for i in kept:
            parent = before[i]
            if parent >= 0:
                times[parent] = times.get(parent, 0) + 1
        if times:
            moved: dict[tuple[int, int], list[int]] = {}
            for parent, n in times.items():
                moved.setdefault((group[parent], n), []).append(parent)
            for old, n in sorted(moved, reverse=True):
                new = len(members)
                members.append(moved[old, n])
                for i in members[new]:
                    group[i] = new
                over = above[old]
                above.append(over)
                below.append(old)
                above[old] = new
                if over >= 0:
                    below[over] = new
        now = below[now]
    place, next_place, g = 0, [0] * len(members), above[0]
    while g >= 0:
        next_place[g] = place
        place += len(members[g])
        g = above[g]
    # Behind the ends of all texts come the suffixes as they find their place.
    ends = [base + len(text) for base, text in zip(bases, texts) if text]
    order = ends + [-1] * place
    next_place = [p + len(ends) for p in next_place]
    for s in order:
        i = s - 1
        while i >= 0 and after[i] == s:
            g = group[i]
            order[next_place[g]] = i
            next_place[g] += 1
            i = before[i]
    order = order[len(ends):]
    owner = np.searchsorted(bases, order, "right") - 1
    return list(zip(owner.tolist(), (np.array(order) - np.array(bases)[owner]).tolist() if place else []))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def fragments(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Fragments of all texts: ``piece, print, doc_id, at, size, mark``.

    ``piece`` is the smallest piece they are filed under, ``print`` a hash of the bytes, and
    ``mark`` the place of the piece, -1 if it occurs twice and the fragment may repeat itself.
    """
    width = length - PIECE + 1

    def cut(batches):
        for batch in batches:
            for row, end, data, offsets in tx.pieces(*tx.utf8(batch.column(1))):
                if len(data) < length:
                    continue
                power, inverse = tx._powers(1 << max(20, len(data).bit_length()))
                sums = np.zeros(len(data) + 1, np.uint64)
                np.cumsum((data.astype(np.uint64) + np.uint64(7)) * power[:len(data)], out=sums[1:])
                starts = np.arange(len(data) - PIECE + 1)
                pieces = tx.mix((sums[PIECE:] - sums[:-PIECE]) * inverse[starts])
                smallest = _smallest(pieces, width)
                doc = np.repeat(np.arange(end - row), np.diff(offsets))[:len(smallest)]
                whole = np.arange(len(smallest)) + length <= offsets[doc + 1]
                fresh = np.ones(len(smallest), bool)
                fresh[1:] = (smallest[1:] != smallest[:-1]) | (doc[1:] != doc[:-1]) | ~whole[:-1]
                first = np.flatnonzero(fresh & whole)
                if not len(first):
                    continue
                stop = np.flatnonzero(np.append(fresh[1:], True) | np.append(~whole[1:], True))
                last = stop[np.searchsorted(stop, first)]
                # Long runs of one piece (a text that repeats itself) are cut at a fixed width.
                made = (last - first) // width + 1
                source = np.repeat(np.arange(len(first)), made)
                begin = first[source] + (np.arange(len(source)) - np.repeat(np.cumsum(made) - made, made)) * width
                size = np.minimum(begin + width - 1, last[source]) - begin + length
                prints = tx.mix((sums[begin + size] - sums[begin]) * inverse[begin])
                spans = size - PIECE + 1
                inside = np.arange(spans.sum()) + np.repeat(begin - np.cumsum(spans) + spans, spans)
                same = pieces[inside] == np.repeat(smallest[begin], spans)
                hits, base = np.flatnonzero(same), np.cumsum(spans) - spans
                times = np.add.reduceat(same.astype(np.int64), base)
                mark = np.where(times > 1, -1, hits[np.cumsum(times) - times] - base)
                yield pa.RecordBatch.from_arrays([
                    pa.array(smallest[begin].view(np.int64)), pa.array(prints.view(np.int64)),
                    batch.column(0).take(pa.array(row + doc[begin])),
                    pa.array((begin - offsets[doc[begin]]).astype(np.int64)), pa.array(size.astype(np.int32)),
                    pa.array(mark.astype(np.int32))], ["piece", "print", "doc_id", "at", "size", "mark"])

    return tx.bounded_batches(documents, "doc_id", "text").mapInArrow(
        cut, "piece long, print long, doc_id long, at long, size int, mark int")


def _narrowed(rows: list[tuple], length: int) -> tuple[list[tuple], list[tuple]]:
    """The parts of fragments that can hold a repeat, each distinct one once, and later copies.

    Equal strings hold the piece at the same place. Whatever place that is, they agree on one of
    a few slices around the piece that are hardly shorter than the string, so bytes that no
    slice shared with another fragment covers need no sorting. Fragments with the piece in two
    places, or with others of their group in other tasks, are kept whole.
    """
    step, rest = 4, length - PIECE
    whole = {r[0] for r in rows if r[1] or r[4] < 0}
    slices: dict[tuple, int] = {}
    for piece, _, _, _, mark, data in rows:
        if piece not in whole:
            for g in range(0, min(mark, rest) + 1, step):
                end = mark + PIECE + max(0, rest - g - step + 1)
                if end <= len(data):
                    key = (piece, g, data[mark - g:end])
                    slices[key] = slices.get(key, 0) + 1
    kept, copies, first = [], [], {}
    for piece, spread, doc, at, mark, data in sorted(rows, key=lambda r: (r[2], r[3])):
        if piece not in whole:
            shared = [g for g in range(0, min(mark, rest) + 1, step) if slices.get(
                (piece, g, data[mark - g:mark + PIECE + max(0, rest - g - step + 1)]), 0) > 1]
            if not shared:
                continue
            low = max(0, mark - shared[-1] - step + 1)
            data, at = data[low:mark + PIECE + rest - shared[0]], at + low
            if len(data) < length:
                continue
            if (piece, data) in first:
                copies.append((doc, at, at + len(data)))
                continue
        first[piece, data] = None
        kept.append((piece, spread, doc, at, data))
    kinds: dict[int, int] = {}
    for row in kept:
        kinds[row[0]] = kinds.get(row[0], 0) + 1
    return [row for row in kept if kinds[row[0]] > 1 or row[0] in whole], copies


def _repeats(batches, length: int):
    """Byte ranges of strings that start earlier in another or the same fragment.

    Fragments arrive ordered by group; groups are sorted many at a time. For groups spread over
    several tasks, the first start of every string is returned as well, with its hash.
    """
    held: list[tuple] = []

    def finish(rows):
        rows, found = _narrowed(rows, length)
        later, firsts, run, last = [], [], [], None
        order = suffix_array([r[4] for r in rows])
        for owner, start in [*((o, s) for o, s in order if len(rows[o][4]) - s >= length), (-1, 0)]:
            own = rows[owner][4][start:start + length] if owner >= 0 else None
            if own != last:
                if run:
                    starts = sorted({(rows[o][2], rows[o][3] + s) for o, s in run})
                    later += starts[1:]
                    if rows[run[0][0]][1]:
                        firsts.append((*starts[0], hashlib.blake2b(last, digest_size=16).digest()))
                run, last = [], own
            run.append((owner, start))
        ranges: list[list[int]] = []
        for doc, at in sorted(later):
            if ranges and ranges[-1][0] == doc and ranges[-1][2] >= at:
                ranges[-1][2] = at + length
            else:
                ranges.append([doc, at, at + length])
        out = [*((*r, None) for r in [*found, *ranges]), *((d, p, p + length, h) for d, p, h in firsts)]
        columns = list(zip(*out)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["doc_id", "begin", "end", "string"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(held) >= SORTED_FRAGMENTS and row[0] != held[-1][0]:
                yield finish(held)
                held = []
            held.append(row)
    if held:
        yield finish(held)


def _shared(rows: DataFrame) -> DataFrame:
    """Fragments that meet others of their piece or may repeat themselves, sorted out in one shuffle.

    Adds ``copy``, whether the same bytes start earlier, and ``parts``, the number of tasks that the
    distinct fragments of the piece are spread over; it is null where these need no comparison.
    """
    same, piece = Window.partitionBy("piece", "print").orderBy("doc_id", "at"), Window.partitionBy("piece")
    rows = rows.repartition("piece").select(
        "*", (F.struct("doc_id", "at") != F.first(F.struct("doc_id", "at")).over(same)).alias("copy"),
        (F.row_number().over(same) == 1).alias("fresh"))
    rows = rows.select("*", F.count_if("fresh").over(piece).alias("kinds"), F.min("mark").over(piece).alias("least"))
    compared = F.col("fresh") & ((F.col("kinds") > 1) | (F.col("least") < 0))
    return rows.where(compared | F.col("copy")).select(
        "piece", "doc_id", "at", "size", "mark", "copy",
        F.when(compared, F.ceil(F.col("kinds") / (4 * SORTED_FRAGMENTS))).alias("parts"))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges to remove, possibly overlapping: ``doc_id, begin, end``."""
    rows = stored(_shared(fragments(documents, length)), "shared-fragments")
    copies = rows.where("copy").select("doc_id", F.col("at").alias("begin"), (F.col("at") + F.col("size")).alias("end"))
    wanted = rows.where("parts is not null").groupBy("doc_id").agg(
        F.collect_list(F.struct("piece", "parts", "at", "size", "mark")).alias("cuts"))

    def take(batches):
        for batch in batches:
            for k in range(0, batch.num_rows, 64):
                part = batch.slice(k, 64)
                out = [(f["piece"], f["parts"], doc, f["at"], f["mark"], data[f["at"]:f["at"] + f["size"]])
                       for doc, text, found in zip(*(c.to_pylist() for c in part.columns)) if found
                       for data in [(text or "").encode()] for f in found]
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                                     ["piece", "parts", "doc_id", "at", "mark", "bytes"])

    # A left join, as when the spans are removed: both then read the texts from one shuffle.
    texts = (documents.select("doc_id", "text").join(wanted, "doc_id", "left")
             .mapInArrow(take, "piece long, parts long, doc_id long, at long, mark long, bytes binary"))
    salt = F.pmod(F.xxhash64("doc_id", "at"), "parts")
    together = (texts.select("piece", (F.col("parts") > 1).alias("spread"), "doc_id", "at", "mark", "bytes",
                             salt.alias("salt"))
                .repartition("piece", "salt").sortWithinPartitions("piece", "salt").drop("salt"))
    found = together.mapInArrow(lambda b: _repeats(b, length), "doc_id long, begin long, end long, string binary")
    # Strings with a hash come once from every task of their group; all but the first start are repeats.
    alone = F.when(F.col("string").isNull(), F.struct("doc_id", "begin"))
    first = F.min(F.struct("doc_id", "begin")).over(Window.partitionBy("string", alone))
    later = found.withColumn("first", first).where("string is null or struct(doc_id, begin) <> first")
    return copies.union(later.select("doc_id", "begin", "end"))


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document less its bytes covered by strings that start earlier in the corpus.

    Takes ``doc_id`` (unique long) and ``text``, whose UTF-8 bytes count; other columns are
    ignored. Earlier means a smaller doc_id, or an earlier start in the same document. Returns
    ``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining bytes. A null text is
    empty; texts shorter than ``length`` stay whole.
    """
    spans = (repeated_spans(documents, length).groupBy("doc_id")
             .agg(F.collect_set(F.struct("begin", "end")).alias("spans")))

    def remove(batches):
        for batch in batches:
            for row, end, data, offsets in tx.pieces(*tx.utf8(batch.column(1))):
                edges = np.zeros(len(data) + 1, np.int64)
                cuts = batch.column(2).slice(row, end - row)
                doc = pc.list_parent_indices(cuts).to_numpy(zero_copy_only=False)
                flat = cuts.flatten()
                for name, by in (("begin", 1), ("end", -1)):
                    np.add.at(edges, offsets[doc] + flat.field(name).to_numpy(zero_copy_only=False), by)
                gone = np.cumsum(edges)[:-1] > 0
                before = np.append(False, gone[:-1])
                before[offsets[:-1][offsets[:-1] < len(data)]] = False
                removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, gone & ~before))
                kept, left = data[~gone], offsets - removed
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(np.diff(offsets)),
                    pa.array(np.diff(removed)), pa.array(np.diff(runs)),
                    pa.array([kept[a:b].tobytes() for a, b in zip(left[:-1], left[1:])], pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, path: str) -> DataFrame:
    """What remains of every text of the whole ``documents`` table, as a checksum."""
    rest = without_repeats(spark.read.parquet(f"{path}/documents.parquet"))
    return stored(rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")),
                  "document-repeats")
