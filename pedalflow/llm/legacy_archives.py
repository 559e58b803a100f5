"""Convert legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of the header line
above each record. Version 1 has five fields, version 2 has ten; the last is the
record's declared length, which alone tells where the next record begins. WARC
asks for more than ARC has, so record ids, timestamps, record types and payload
digests are made from what is there.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.tables import written

#: Fields of the header line by version, as the format defines them.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORD_SCHEMA = (
    "archive string, offset long, version int, url string, ip string, date string, mime string, "
    "http_headers binary, payload binary, payload_digest string, problem string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, http_headers string, "
    "payload_bytes long, payload_digest string, payload binary, problem string"
)
#: WARC's type for a record that repeats an earlier payload.
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"


def parse_arc(data: bytes) -> Iterator[dict]:
    """The records of one archive, plain or gzipped. What cannot be read ends it with one row that has a ``problem``."""
    at = 0
    try:
        if data[:2] == b"\x1f\x8b":
            data = gzip.decompress(data)
        first, _, rest = data.partition(b"\n")
        version = int(rest[:1])
        fields = ARC_FIELDS[version]
        at = len(first) + 1 + int(first.rsplit(b" ", 1)[1])
        while True:
            while data[at : at + 1] in (b"\n", b"\r"):
                at += 1
            if at >= len(data):
                return
            end = data.index(b"\n", at)
            values = data[at:end].decode("utf-8", "replace").rstrip("\r").rsplit(" ", len(fields) - 1)
            header = dict(zip(fields, values, strict=True))
            begin, length = end + 1, int(header["length"])
            if length < 0 or begin + length > len(data):
                raise ValueError(f"declared length {length} runs past the end")
            body = data[begin : begin + length]
            head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
            yield {"offset": at, "version": version, "http_headers": head + gap, "payload": payload} | {
                k: header[k] for k in ("url", "ip", "date", "mime")
            }
            at = begin + length
    except (ValueError, KeyError, IndexError, EOFError, OSError) as e:
        yield {"offset": at, "problem": f"{type(e).__name__}: {e}"}


def read_arc(archives: DataFrame, name_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row for each record of the archives, whose bytes are in ``content_col``.

    An archive that is damaged gives its good records and then a row with the
    ``problem``. Null content is an empty archive and gives such a row alone.
    """
    names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(RECORD_SCHEMA)
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for r in parse_arc(content or b""):
                    if "payload" in r:
                        r["payload_digest"] = hashlib.sha1(r["payload"]).hexdigest()
                    rows.append([name if n == "archive" else r.get(n) for n in names])
                    if len(rows) == 500:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    return archives.select(F.col(f"`{name_col}`"), F.col(f"`{content_col}`")).mapInArrow(run, RECORD_SCHEMA)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in ddl.split(", "))])


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def find_revisits(records: DataFrame, prefer: Column, least_bytes: int = 1000) -> DataFrame:
    """(archive, offset, first_archive, first_offset) of records whose payload another record holds.

    Of the records with equal payloads of at least ``least_bytes``, the one with
    the largest ``prefer`` keeps its payload and the others refer to it; of equals,
    the last by archive and offset. Only digests are shuffled, and each task
    sends at most one row for a digest when the keeper is chosen.
    """
    small = records.where(F.col("problem").isNull() & (F.length("payload") >= least_bytes)).select(
        "archive", "offset", "payload_digest", F.struct(prefer.alias("prefer"), "archive", "offset").alias("at")
    )
    small = written(small, "payload-digests")  # else the archives would be parsed for either side of the join
    keeper = small.groupBy("payload_digest").agg(F.max("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        small.join(keeper, "payload_digest")
        .where(F.col("at") != F.col("first"))
        .select("archive", "offset", F.col("first.archive").alias("first_archive"), F.col("first.offset").alias("first_offset"))
    )


def _record_id(archive: str, offset: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}>"


def _timestamp(date: str | None) -> str:
    """ARC's YYYYMMDDhhmmss as WARC writes it. Missing parts count as the earliest possible."""
    d = (date or "").strip()
    d = d + "19700101000000"[len(d) :] if d.isdigit() and len(d) <= 14 else "19700101000000"
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(r: dict) -> bytes:
    """One WARC/1.0 record without the empty lines that end it."""
    revisit = r["first_archive"] is not None
    kind = "revisit" if revisit else "response" if r["http_headers"] else "resource"
    digest = base64.b32encode(bytes.fromhex(r["payload_digest"])).decode()
    body = r["http_headers"] + (b"" if revisit else r["payload"])
    head = [
        "WARC/1.0",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {_record_id(r['archive'], r['offset'])}",
        f"WARC-Date: {_timestamp(r['date'])}",
        f"WARC-Target-URI: {r['url']}",
        f"WARC-IP-Address: {r['ip']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {len(r['payload'])}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(r['first_archive'], r['first_offset'])}", f"WARC-Profile: {PROFILE}"]
    mime = "application/http; msgtype=response" if r["http_headers"] else r["mime"]
    head += [f"Content-Type: {mime}", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body


def write_warc(records: DataFrame, revisits: DataFrame, path: str, per_file: int = 4000) -> None:
    """Write the readable records as gzipped WARC files below ``path``, which must not exist yet.

    Files hold at most ``per_file`` records. Spark's text writer commits them, so a lost task leaves no half file.
    """
    joined = records.where(F.col("problem").isNull()).join(revisits, ["archive", "offset"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                made = [warc_record(r) for r in batch.slice(at, 500).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    # The cast keeps the bytes as they are, whatever their encoding.
    lines = joined.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", per_file).text(path, compression="gzip")


def parse_warc(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, found by their declared lengths."""
    at = 0
    try:
        if data[:2] == b"\x1f\x8b":
            data = gzip.decompress(data)
        while at < len(data):
            end = data.index(b"\r\n\r\n", at)
            lines = data[at:end].decode("utf-8", "replace").split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError("no WARC header where a record should begin")
            h = {k.lower(): v for k, _, v in (x.partition(": ") for x in lines[1:])}
            begin, length = end + 4, int(h["content-length"])
            if begin + length > len(data):
                raise ValueError(f"declared length {length} runs past the end")
            body = data[begin : begin + length]
            head, gap, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
            row = {
                "record_id": h["warc-record-id"],
                "record_type": h["warc-type"],
                "refers_to": h.get("warc-refers-to"),
                "target_uri": h.get("warc-target-uri"),
                "date": h.get("warc-date"),
                "http_headers": (head + gap).decode("latin-1"),
            }
            declared = base64.b32decode(h["warc-payload-digest"].partition(":")[2]).hex()
            if row["record_type"] == "revisit":
                row |= {"payload_bytes": int(h["x-payload-length"]), "payload_digest": declared}
            else:
                row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "payload": payload}
                if row["payload_digest"] != declared:
                    row["problem"] = "the payload does not match its digest"
            yield row
            at = begin + length + 4
    except (ValueError, KeyError, EOFError, OSError) as e:
        yield {"problem": f"{type(e).__name__}: {e}"}


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the WARC files below ``path``; what cannot be read gives a ``problem``.

    A revisit has its full payload's length and digest, but no payload.
    """
    names = [f.split()[0] for f in WARC_SCHEMA.split(", ")]
    hidden = set() if with_payload else {"payload"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(WARC_SCHEMA)
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for r in parse_warc(content.as_py()):
                    rows.append([None if n in hidden else r.get(n) for n in names])
                    if len(rows) == 500:
                        yield _batch(rows, schema)
                        rows = []
                if rows:
                    yield _batch(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, WARC_SCHEMA)
