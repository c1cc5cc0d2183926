"""Byte-level BPE encoding and decoding of whole texts by reduction of a balanced tree.

Encoded pieces form a monoid. A text is halved where a word ends, so the halves' ids only need
laying end to end; a word is halved again, down to short leaves that are merged by rank. Where
two encoded halves of a word meet, the tokens at the border are merged anew in a window that
grows until its outer tokens fit their neighbours. Tokens fit when the two alone encode to
themselves. As merges are local, a sequence in which all neighbours fit is the encoding of the
whole, so nothing outside the window can change. Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.text import bounded_batches

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"

#: How the vocabulary splits texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXT_LEAF = 1 << 16  #: characters of a text, or ids, that one leaf of its tree holds
WORD_LEAF = 128      #: bytes of a word that one leaf of its tree holds
KEPT_WORDS = 1 << 17
KEPT_LENGTH = 64

_words = regex.compile(SPLIT)
#: No match of the split pattern holds white space after another character.
_word_end = regex.compile(r"(?<=\S)\s")


class Codec(dict):
    """Encodes by the ranks of a vocabulary and decodes; as a mapping, the ids of known words."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}

    def merged(self, data: bytes) -> list[bytes]:
        """Tokens of a short run of bytes: the pair of lowest rank merges first, the left one of equals."""
        size, ranks = len(data), self.ranks
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(ranks[data[i:i + 2]], i, i + 2) for i in range(size - 1) if data[i:i + 2] in ranks]
        heapify(pairs)
        while pairs:
            _, i, stop = heappop(pairs)
            j = end[i]
            if not j or j >= size or end[j] != stop:
                continue  # one of the two has merged with another since
            end[i], end[j] = stop, 0
            if stop < size:
                before[stop] = i
            for a, b in ((before[i], stop), (i, end[stop] if stop < size else 0)):
                rank = ranks.get(data[a:b]) if a >= 0 and b else None
                if rank is not None:
                    heappush(pairs, (rank, a, b))
        tokens, i = [], 0
        while i < size:
            tokens.append(data[i:end[i]])
            i = end[i]
        return tokens

    def fit(self, left: bytes, right: bytes) -> bool:
        return self.merged(left + right) == [left, right]

    def joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Tokens of two encoded neighbours laid end to end."""
        if self.fit(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.merged(b"".join(left[-a:] + right[:b]))
            left_fits = a == len(left) or self.fit(left[-a - 1], window[0])
            right_fits = b == len(right) or self.fit(window[-1], right[b])
            if left_fits and right_fits:
                return left[:-a] + window + right[b:]
            a, b = a if left_fits else 2 * a, b if right_fits else 2 * b

    def word(self, data: bytes) -> list[bytes]:
        """Tokens of one word of any length."""
        if len(data) <= WORD_LEAF:
            return self.merged(data)
        half = WORD_LEAF << ((len(data) - 1) // WORD_LEAF).bit_length() - 1
        return self.joined(self.word(data[:half]), self.word(data[half:]))

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        # A word that is itself a token stays whole, even if merges don't lead to it.
        tokens = [data] if data in self.ranks else self.word(data)
        ids = b"".join(self.ranks[token].to_bytes(4, "little") for token in tokens)
        if len(data) <= KEPT_LENGTH:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        cut = _word_end.search(text, len(text) // 2) if len(text) > TEXT_LEAF else None
        if cut:
            return self.encode(text[:cut.start()]) + self.encode(text[cut.start():])
        return b"".join(map(self.__getitem__, _words.findall(text)))

    def decode(self, ids: memoryview) -> bytes:
        """Bytes of a text from its ids."""
        if len(ids) > TEXT_LEAF:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def codec(tokenizer_path: str) -> Codec:
    """The codec of a rank file, kept by a Python worker for its next tasks."""
    with open(tokenizer_path, "rb") as lines:
        return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def _replaced(table: DataFrame, column: str, name: str, tokenizer_path: str, change) -> DataFrame:
    """The table with a binary column ``name`` last in place of another, changed value by value."""
    rest = [c for c in table.columns if c != column]

    def apply(batches):
        own = codec(tokenizer_path)
        for batch in batches:
            made = pa.array([change(own, v.as_py()) for v in batch.column(len(rest))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*rest, name])

    return bounded_batches(table, *rest, column).mapInArrow(
        apply, table.select(*rest).schema.add(name, "binary"))


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids of every document's whole text: ``doc_id, ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers; strings that look like special tokens are
    ordinary text. A null or empty text has no ids. Repeated rows are encoded each for itself,
    other columns are ignored, and an empty table gives none. A text of any length is encoded
    whole, in the memory of one task.
    """
    return _replaced(documents.select("doc_id", "text"), "text", "ids", tokenizer_path,
                     lambda own, text: own.encode(text or ""))


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The table with ``data``, the bytes that ``ids`` stand for, in place of ``ids``.

    Ids may end inside a character, so ``data`` is binary. Null ids stand for no bytes; an id
    outside the vocabulary is an error.
    """
    return _replaced(encoded, "ids", "data", tokenizer_path,
                     lambda own, ids: own.decode(memoryview(ids or b"").cast("I")))


def document_tokens(spark: SparkSession, path: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every text of ``documents``, digests of its ids and of the decoded bytes."""
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoded = encode_documents(spark.read.parquet(f"{path}/documents.parquet"), tokenizer_path)
    digests = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_documents(digests, tokenizer_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))
