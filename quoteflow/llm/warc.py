"""WARC archives of web pages with a two-level capture index.

Tasks write one gzip member per record, so any record can be read by its byte range. The index
sorts captures by reversed-host url key and packs runs of them into compressed blocks; a sparse
directory holds the first key of every block. A lookup searches the directory, opens one block,
searches it, and only then reads the record's range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.graph import stored
from quoteflow.session import new_run_dir

ARCHIVE_BYTES = 1 << 28
BLOCK_CAPTURES = 1_000
CAPTURED = "2024-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNSAFE = re.compile("[\x00-\x20\x7f-\x9f\u2028\u2029]")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 of the SHA-1 of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: host labels reversed, then the rest of the url, then the page.

    The page id makes keys unique, so captures of one url spread over as many blocks as needed.
    """
    url = F.lower(F.coalesce(url, F.lit("")))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(")"), rest,
                    F.lit(" "), F.lpad(page_id.cast("string"), 20, "0"))


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names another record."""
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {CAPTURED}",
             f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if url:
        lines.append("WARC-Target-URI: " + UNSAFE.sub(
            lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url))
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of a record; a response's payload length and digest are taken from its payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    payload = block.partition(b"\r\n\r\n")[2]
    number = lambda name: int(fields[name][len("<urn:page:"):-1]) if name in fields else None
    first = fields["WARC-Type"] == "response"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload": payload if first else None,
            "payload_bytes": len(payload) if first else int(fields["X-Payload-Length"]),
            "payload_digest": payload_digest(payload) if first
            else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` to WARC files in ``folder``; return one capture per row.

    Equal payloads are stored once, under the largest page_id; the others are revisits. Every
    task attempt writes files of its own, and only captures of attempts that finished are
    returned, so a lost executor leaves at most unreferenced files.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    # The digest is the key that brings equal payloads together; the texts stay where they are.
    prints = pages.select("page_id", F.unhex(F.sha1(F.encode("html", "UTF-8"))).alias("print"))
    firsts = prints.groupBy("print").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    revisits = (prints.join(firsts.where("n > 1"), "print").where("page_id <> first")
                .select("page_id", F.col("first").alias("refers_to")))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            names, starts, sizes = [], [], []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if out is None or at >= archive_bytes:
                    if out is not None:
                        out.close()
                    name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    out, at = store.open_output_stream(posixpath.join(root, name), compression=None), 0
                payload = html.encode()
                data = gzip.compress(record(page_id, url, payload, payload_digest(payload), refers_to),
                                     6, mtime=0)
                out.write(data)
                names.append(name)
                starts.append(at)
                sizes.append(len(data))
                at += len(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(4), *map(pa.array, (names, starts, sizes))],
                ["key", "file", "start", "length"])
        if out is not None:
            out.close()

    return stored(pages.join(revisits, "page_id", "left").select(
        "page_id", "url", "html", "refers_to", url_key(F.col("url"), F.col("page_id")).alias("key"))
        .mapInArrow(write, "key string, file string, start long, length long"), "captures")


def build_index(captures: DataFrame, block_captures: int = BLOCK_CAPTURES) -> DataFrame:
    """Compressed blocks of captures in key order: ``first, block``, blocks of one task in a row."""
    def compress(batches):
        held: list[str] = []

        def block(lines):
            return pa.RecordBatch.from_arrays([
                pa.array([lines[0].rpartition("\t")[0].rpartition("\t")[0].rpartition("\t")[0]]),
                pa.array([zlib.compress("\n".join(lines).encode())], pa.binary())], ["first", "block"])

        for batch in batches:
            held += ["\t".join(map(str, row)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            while len(held) >= block_captures:
                yield block(held[:block_captures])
                held = held[block_captures:]
        if held:
            yield block(held)

    safe = F.regexp_replace("key", r"[\t\n]", "%")
    rows = captures.select(safe.alias("key"), "file", "start", "length")
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return stored(rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
                  .mapInArrow(compress, "first string, block binary"), "capture-index")


def find_captures(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Byte ranges of the captures with the given distinct ``key`` values.

    The directory, one key per block, is sent to every task; keys are compared as UTF-8 bytes.
    """
    first = sorted(r["first"].encode() for r in index.select("first").toLocalIterator())
    directory = np.array(first, object)

    @F.pandas_udf("string")
    def block_of(key: pd.Series) -> pd.Series:
        at = np.searchsorted(directory, np.array([k.encode() for k in key], object), "right") - 1
        return pd.Series([directory[max(i, 0)].decode() for i in at])

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in blocks["block"]:
            lines = [line.rsplit("\t", 3) for line in zlib.decompress(block).decode().split("\n")]
            own = np.array([line[0].encode() for line in lines], object)
            asked = np.array([k.encode() for k in wanted["key"]], object)
            at = np.minimum(np.searchsorted(own, asked), len(own) - 1)
            found += [lines[i] for i, hit in zip(at, own[at] == asked) if hit]
        out = pd.DataFrame(found, columns=["key", "file", "start", "length"])
        return out.astype({"start": "int64", "length": "int64"})

    if not len(directory):
        return keys.sparkSession.createDataFrame([], "key string, file string, start long, length long")
    safe = keys.select(F.regexp_replace("key", r"[\t\n]", "%").alias("key"))
    return (safe.withColumn("first", block_of("key")).groupBy("first")
            .cogroup(index.groupBy("first"))
            .applyInPandas(search, "key string, file string, start long, length long"))


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records at the given byte ranges, parsed; without ``payloads`` that column is null."""
    fields = ("page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest")

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for file, start, length in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if file != name:
                        if source is not None:
                            source.close()
                        name, source = file, store.open_input_file(posixpath.join(root, file))
                    rows.append(parse_record(gzip.decompress(source.read_at(length, start))))
                    if not payloads:
                        rows[-1]["payload"] = None
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([(f, pa.binary() if f == "payload" else pa.int64() if f in (
        "page_id", "refers_to", "payload_bytes") else pa.string()) for f in fields])
    kinds = ("long", "string", "string", "long", "binary", "long", "string")
    return (captures.select("file", "start", "length").sortWithinPartitions("file", "start")
            .mapInArrow(read, ", ".join(f"{f} {k}" for f, k in zip(fields, kinds))))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared folder, index them, and read every one back.

    Takes ``page_id`` (unique long), ``url`` and ``html``; other columns are ignored. A null
    html is an empty payload and a null url is left out of the record. Rows without a page_id
    cannot be addressed and are left out; an empty table gives none.
    """
    pages = pages.where("page_id is not null")
    folder = new_run_dir(pages.sparkSession, "archives")
    index = build_index(write_archives(pages, folder))
    keys = pages.select(url_key(F.col("url"), F.col("page_id")).alias("key"))
    return read_records(find_captures(keys, index), folder, payloads=False)


def page_records(spark: SparkSession, path: str) -> DataFrame:
    """Archive the whole ``pages`` table and list its records as read back."""
    return archived_pages(spark.read.parquet(f"{path}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
