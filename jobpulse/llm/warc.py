"""Web archives: write WARC records and read them back in parallel.

An archive is a run of gzip members, one a record.  Spark's text source writes
and reads the bytes as they are, so archives live wherever Spark can store
files, writes commit like any other, and large archives are read in splits:

* Writing, each line is one compressed record and the "line separator" an
  empty gzip member, which readers skip.
* Reading, lines end at the gzip magic.  A task scans its byte range for it
  and owns what starts inside.  The magic can also occur within compressed
  data, so each candidate must decode to the header of a record; otherwise it
  belongs to the record before it.  Where that record started in an earlier
  range, the parts are joined afterwards, file by file."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
_EMPTY = gzip.compress(b"", mtime=0)
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_PART = "file string, block long, place long, part binary"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """A response with its payload, or a revisit that names another record."""
    payload, revisit = row["payload"] or b"", row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(c for c in row["target_uri"] or "" if c > " ")
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else "",
        "WARC-Profile": _REVISIT if revisit else "",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, level: int = 6, date: str | None = None) -> None:
    """Write one record per row of ``records`` (record_id, target_uri, payload
    and refers_to, which is NULL for responses) to archives in ``folder``."""
    date = date or time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200).to_pylist()
                members = [gzip.compress(_record(row, date), level, mtime=0) for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(run, "member binary")
    raw = members.select(F.col("member").cast("string").alias("value"))
    raw.write.option("encoding", "ISO-8859-1").option("lineSep", _EMPTY.decode("latin-1")).option("compression", "none").text(folder)


class Members:
    """Joins the parts between magics to the records they hold."""

    def __init__(self) -> None:
        self.strays: list[bytes] = []  # outside the records found
        self.parts: list[bytes] = []  # of the record begun, or from the first candidate on
        self.candidates: list[tuple] = []  # decompressor, text and first part of each
        self.text = b""
        self.unzip = None
        self.begun = False

    def feed(self, part: bytes) -> bytes | None:
        """The record that ``part`` completes, if any."""
        if self.unzip is not None:
            try:
                self.text += self.unzip.decompress(MAGIC + part)
                self.parts.append(part)
                return self._done()
            except zlib.error:  # damaged: what follows may still be whole
                self.unzip, self.parts = None, []
        self.parts.append(part)
        # The magic can occur before a record's first text comes out, so a
        # candidate stays one until its text or an error decides.
        open_, ended = [], False
        for unzip, text, first in [*self.candidates, (zlib.decompressobj(31), b"", len(self.parts) - 1)]:
            try:
                text += unzip.decompress(MAGIC + part)
            except zlib.error:
                continue
            if text.startswith(b"WARC/"):
                self.strays += self.parts[:first]
                self.unzip, self.text, self.parts, self.candidates, self.begun = unzip, text, self.parts[first:], [], True
                return self._done()
            ended = unzip.eof
            if not ended and b"WARC/".startswith(text):
                open_.append((unzip, text, first))
        if ended and self.begun and not open_:
            self.parts.pop()  # the empty member after a record
        first = open_[0][2] if open_ else len(self.parts)
        self.strays += self.parts[:first]
        self.parts = self.parts[first:]
        self.candidates = [(unzip, text, k - first) for unzip, text, k in open_]
        return None

    def _done(self) -> bytes | None:
        if not self.unzip.eof:
            return None
        self.unzip, self.parts = None, []
        return self.text

    def left(self) -> list[bytes]:
        """Parts that belong to a record of an earlier or later range."""
        return self.strays + self.parts


def parse_record(record: bytes) -> dict:
    """The columns of ``RECORD`` from a record's text."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    block = block[: int(fields.get("content-length") or 0)]
    payload, size = block, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        for line in http.split(b"\r\n")[1:]:
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length" and value.strip().isdigit():
                size = int(value)
    revisit = fields.get("warc-type") == "revisit"
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": size if revisit else len(payload),
        "payload": None if revisit else payload,
    }


_RECORD_TYPE = pa.schema(
    [(c, pa.string()) for c in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
_PART_TYPE = pa.schema([("file", pa.string()), ("block", pa.int64()), ("place", pa.int64()), ("part", pa.binary())])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each byte range, and the parts left at its ends."""
    schema = pa.schema([*_RECORD_TYPE, *_PART_TYPE])
    here, members = None, Members()

    def ends() -> list[dict]:
        return [{"file": here[0], "block": here[1], "place": k, "part": p} for k, p in enumerate(members.left())] if here else []

    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = []
            for part, file, block in zip(*(batch.slice(start, 500).column(c) for c in ("part", "file", "block"))):
                at = (file.as_py(), block.as_py())
                part = part.as_py()
                if at != here:
                    rows += ends()
                    here, members = at, Members()
                    if at[1] == 0:  # what stands before the file's first magic
                        continue
                if record := members.feed(part):
                    rows.append(parse_record(record))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
    if rows := ends():
        yield pa.RecordBatch.from_pylist(rows, schema)


def _join_parts(parts: pd.DataFrame) -> pd.DataFrame:
    members, rows = Members(), []
    for part in parts.sort_values(["block", "place"])["part"]:
        if record := members.feed(part):
            rows.append(parse_record(record))
    return pd.DataFrame(rows, columns=_RECORD_TYPE.names)


def read_archives(spark: SparkSession, folder: str, staging: str) -> DataFrame:
    """The records of all archives in ``folder``, with the columns of
    ``RECORD``: a revisit has the digest and size of the payload it stands
    for, but no payload.  Damaged records are left out.  What was read is kept
    under ``staging``, as the few records cut by ranges are joined later."""
    lines = spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(folder)
    parts = lines.select(
        F.col("value").cast("binary").alias("part"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    parts.mapInArrow(_scan, f"{RECORD}, {_PART}").write.parquet(staging)
    read = spark.read.parquet(staging)
    whole = read.where("file IS NULL").select(*_RECORD_TYPE.names)
    cut = read.where("file IS NOT NULL").select("file", "block", "place", "part")
    return whole.unionByName(cut.groupBy("file").applyInPandas(_join_parts, RECORD))


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Rows for ``write_archives``: of pages with equal payloads the one with
    the largest id is a response and the others revisit it.

    NULL html is an empty payload.  Rows that repeat the largest id are
    responses too; a page without id revisits any that has one."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.alias("payload"))
    named = named.withColumn("digest", F.sha1("payload"))
    last = named.groupBy(F.col("digest").alias("same")).agg(F.max("id").alias("last"))
    joined = named.join(last, F.col("digest") == F.col("same"))
    urn = "urn:page:"
    return joined.select(
        F.concat(F.lit(urn), F.coalesce(F.col("id").cast("string"), F.lit(""))).alias("record_id"),
        "target_uri",
        "payload",
        F.when(~F.col("id").eqNullSafe(F.col("last")), F.concat(F.lit(urn), F.col("last").cast("string"))).alias("refers_to"),
    )
