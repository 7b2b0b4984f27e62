"""Write web pages to WARC archives with an index, and read chosen records by byte range.

Each task writes its pages to archives of its own in a shared folder, one gzip member for
each record, and returns an index row for each (archive, offset, length, URL, digest). The
index is written as a table. A task that runs again writes new archives under new names, and
the index names only those of the attempt that counted.

To read, the index rows wanted are sorted by archive and offset; ranges that are close
together are read at once, and each record's payload is checked against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.sources.storage import warehouse

ARCHIVE_BYTES = 256 << 20
# Reads are joined over gaps of up to GAP bytes, up to READ bytes in all.
GAP, READ = 64 << 10, 8 << 20
# Bytes of archives that a task reads.
TASK_BYTES = 16 << 20
_INDEX = "page_id bigint, url string, payload_digest string, archive string, offset bigint, length bigint"
_RECORD = "page_id bigint, record_type string, url string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


_NO_PAGE = 1 << 64


def _record_id(page_id: int | None) -> str:
    """A UUID whose last 64 bits are the page_id; a missing one has a number of its own."""
    return f"<urn:uuid:{uuid.UUID(int=_NO_PAGE if page_id is None else page_id % (1 << 64))}>"


def _page_id(record_id: str) -> int | None:
    number = uuid.UUID(record_id[10:-1]).int
    if number == _NO_PAGE:
        return None
    return number - (1 << 64) if number >> 63 else number


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: {_record_id(refers_to)}",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page (page_id, url, html) and return the index, read back from the
    shared folder.

    Of pages with equal payloads of at least `min_bytes` bytes, the one with the smallest page_id is
    written whole, as a response; the others are revisits that refer to it. Rows that repeat a page_id
    have a record each. A null html is an empty
    payload, a null URL is left out of the record. `date` is the capture date of all pages.
    """
    spark = pages.sparkSession
    folder = folder or f"{warehouse(spark)}/archives/{uuid.uuid4().hex}"
    html = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.where(F.octet_length(html) >= min_bytes).select("page_id", F.sha1(html).alias("sha1"))
    first = payloads.groupBy("sha1").agg(F.min("page_id").alias("refers_to"))
    revisits = payloads.distinct().join(first, "sha1").where("page_id > refers_to").select("page_id", "sha1", "refers_to")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("sha1"))
    rows = rows.join(revisits, ["page_id", "sha1"], "left").drop("sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        archive = out = None
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                digest = _base32(hashlib.sha1(row["payload"]).digest())
                record = _record(row["page_id"], row["url"], row["payload"], digest, row["refers_to"], date)
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                packed = packer.compress(record) + packer.flush()
                if out is None or out.tell() > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    archive = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{base}/{archive}", compression=None)
                index.append(
                    {"page_id": row["page_id"], "url": row["url"], "payload_digest": digest}
                    | {"archive": archive, "offset": out.tell(), "length": len(packed)}
                )
                out.write(packed)
            if index:
                yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)
        if out is not None:
            out.close()

    rows.mapInArrow(write, _INDEX).withColumn("archive", F.concat(F.lit(folder + "/"), "archive")).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


_INDEX_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "payload_digest": pa.string()}
    | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "record_type": pa.string(), "url": pa.string(), "payload": pa.binary()}
    | {"payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64()}
)


def _ranges(rows: Iterator[dict]) -> Iterator[list[dict]]:
    """Index rows, in order, that one read covers."""
    together: list[dict] = []
    for row in rows:
        if together:
            first, last = together[0], together[-1]
            end = last["offset"] + last["length"]
            if row["archive"] != first["archive"] or row["offset"] - end > GAP or row["offset"] + row["length"] - first["offset"] > READ:
                yield together
                together = []
        together.append(row)
    if together:
        yield together


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    whole = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if whole and _base32(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "record_type": fields["WARC-Type"],
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if whole else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "refers_to": None if whole else _page_id(fields["WARC-Refers-To"]),
    }


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that index rows name: page_id, record_type, url, payload (null for
    revisits), payload_bytes and payload_digest (of the full payload), refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for rows in _ranges(row for batch in batches for row in batch.to_pylist()):
            if rows[0]["archive"] != opened:
                opened = rows[0]["archive"]
                store, path = fs.FileSystem.from_uri(opened)
                file = store.open_input_file(path)
            start = rows[0]["offset"]
            data = file.read_at(rows[-1]["offset"] + rows[-1]["length"] - start, start)
            members = (data[r["offset"] - start : r["offset"] - start + r["length"]] for r in rows)
            yield pa.RecordBatch.from_pylist([_parse(zlib.decompress(m, 31)) for m in members], _RECORD_SCHEMA)

    places = index.select("archive", "offset", "length")
    # The index is small, so tasks are measured by the records that they will read.
    tasks = int(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    ordered = places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, _RECORD)


def archive_report(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read every record back, and list what was read."""
    records = read_records(write_archives(pages.select("page_id", "url", "html")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
