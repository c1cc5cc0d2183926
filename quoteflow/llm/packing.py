"""Packing of tokenized documents into fixed training windows by concatenation and cutting.

Documents are laid end to end in the order their tasks read them. A first pass tokenizes each
one once and sums the tokens of every partition; prefix sums over those totals give each
partition, and so each document, its global offset. A second pass cuts at every multiple of the
window. Only the last window can be short, so padding is below one window for the whole corpus.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.llm.graph import stored
from quoteflow.llm.text import PIECE_BYTES, bounded_batches

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
WINDOW = 2048
#: Ids go to Python and back, so a batch is held several times at once by a task.
BATCH_BYTES = 1 << 20
END_ID = 1
PIECE = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"]

#: How the vocabulary splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def added_tokens(tokenizer_path: str) -> dict[str, int]:
    """Tokens added to the vocabulary of a rank file, which texts may hold too.

    They are listed in the JSON file of the same name beside it. It holds the whole vocabulary
    again and takes much memory to read, so it is read once, not by every task.
    """
    with open(os.path.splitext(tokenizer_path)[0] + ".json", encoding="utf-8") as whole:
        return {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]}


def _encoding(tokenizer_path: str, added: dict[str, int]) -> tiktoken.Encoding:
    """The encoding of a rank file. A task makes its own, so an idle worker holds none."""
    with open(tokenizer_path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def _runs(column: pa.Array, size: int = PIECE_BYTES):
    """Rows of a text column in lists of about ``size`` bytes; nulls become empty texts."""
    column = pc.fill_null(column, "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(column):
        base = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, base + size, "right")))
        yield row, end, column.slice(row, end - row).to_pylist()
        row = end


def token_rows(documents: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, its partition and its offset there: ``doc_id, part, at, size, ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    added = added_tokens(tokenizer_path)

    def encode(batches):
        encoding, part, at = _encoding(tokenizer_path, added), TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, end, texts in _runs(batch.column(1)):
                ids = [np.append(encoding.encode_to_numpy(t, allowed_special="all"), end_id) for t in texts]
                starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])])
                ids = np.concatenate(ids).astype("<u4")
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, end - row), pa.array(np.full(end - row, part)),
                    pa.array(at + starts[:-1]), pa.array(np.diff(starts)),
                    pa.Array.from_buffers(pa.binary(), end - row, [
                        None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(ids)])],
                    ["doc_id", "part", "at", "size", "ids"])
                at += int(starts[-1])

    return bounded_batches(documents, "doc_id", "text", size=BATCH_BYTES).mapInArrow(
        encode, "doc_id long, part long, at long, size long, ids binary")


def cut(batches: Iterable[pa.RecordBatch], window: int, with_ids: bool = True) -> Iterator[pa.RecordBatch]:
    """Pieces of documents, given as ``doc_id, ids, at``, between the multiples of ``window``.

    The pieces of a batch lie end to end in its own bytes, so they share these under new offsets.
    Arrow would never release memoryviews made into an array, and a worker would keep all ids.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, at = batch.column(1).cast(pa.binary()), batch.column(2).to_numpy()
        _, offsets, data = ids.buffers()
        offsets = np.frombuffer(offsets, np.int32)[ids.offset:ids.offset + len(ids) + 1].astype(np.int64)
        size = np.diff(offsets) // 4
        first, last = at // window, (at + size - 1) // window
        made = last - first + 1
        row = np.repeat(np.arange(len(at)), made)
        sequence = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(made) - made, made)
        begin = np.maximum(sequence * window, at[row])
        end = np.minimum((sequence + 1) * window, (at + size)[row])
        start = begin - at[row]
        bounds, whole = np.append(offsets[row] + 4 * start, offsets[-1]), memoryview(data)
        sums = [crc32(whole[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        pieces = [batch.column(0).take(pa.array(row)), *map(pa.array, (
            start, end - begin, size[row], sequence, begin - sequence * window, sums))]
        if with_ids:
            pieces.append(pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(bounds.astype(np.int32)), data]))
        yield pa.RecordBatch.from_arrays(pieces, PIECE[:len(pieces)])


def pack_documents(documents: DataFrame, tokenizer_path: str, window: int = WINDOW,
                   end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Pieces of all documents in windows of ``window`` ids, one boundary record per piece.

    Takes ``doc_id`` and ``text``; other columns are ignored, a null text is empty and still
    yields its end id, repeated rows are packed each for itself. Returns ``doc_id, start,
    length, doc_tokens, sequence_id, offset, ids_crc32, ids``: the piece holds the document's ids
    from ``start`` on and lies at ``offset`` of window ``sequence_id``. Boundary records alone, with
    the checksum of their ids, are much smaller: ``with_ids`` set to false leaves out ``ids``. An
    empty table gives none.
    """
    rows = stored(token_rows(documents, tokenizer_path, end_id), "tokens")
    totals = rows.groupBy("part").agg(F.max(F.col("at") + F.col("size")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))

    placed = (rows.join(F.broadcast(bases), "part")  # one row per task of the first pass
              .select("doc_id", "ids", (F.col("base") + F.col("at")).alias("at")))
    return (bounded_batches(placed, *placed.columns, size=BATCH_BYTES)
            .mapInArrow(lambda batches: cut(batches, window, with_ids),
                        ", ".join(f"{n} long" for n in PIECE[:-1]) + ", ids binary" * with_ids))


def packed_pieces(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of the whole ``documents`` table with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{path}/documents.parquet"),
                          os.path.join(folder, TOKENIZER_FILE), with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
