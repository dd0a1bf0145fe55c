"""Web archives (WARC) written with an index first, and read back by byte ranges.

Every record is its own gzip member, so it can be read knowing only its offset and length.
The index holds these for each record, with its URL and payload digest. A reader selects
records in the index, and reads records that lie close together in one go.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthwise.llm.tables import read, stored
from lengthwise.sources.workspace import work_path

MIN_REVISIT_BYTES = 0     # equal payloads from this size on are stored once
GAP = 64 << 10            # bytes between two records that are read rather than skipped
READ = 4 << 20            # bytes read in one go; a longer record is read alone
SPLIT = 64 << 20          # bytes of an archive that one task reads

_INDEX = "file string, offset long, length long, page_id long, url string, digest string"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and the path in it; plain paths are local."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _escaped(url: str) -> str:
    """A URL without signs that would end or split a header line."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One record as a gzip member, and its payload's digest. A revisit holds no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = refers_to is not None
    body = _HTTP if revisit else _HTTP + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Payload-Length: {len(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {_escaped(url)}")
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush(), digest


def parsed(member: bytes) -> dict:
    """The fields of one record; a payload that doesn't match its digest is an error."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "").startswith("<urn:page:") else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if kind == "response":
        payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": kind, "payload_digest": digest,
            "payload_bytes": int(fields["WARC-Payload-Length"]), "refers_to": page("WARC-Refers-To"), "payload": payload}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder``; returns their index.

    The payload is the html in UTF-8; null html is empty. Of pages with equal payloads, the one
    with the largest page_id is stored, the others become revisits that refer to it. Rows that
    repeat that page_id are stored too, as are equal pages that all lack an id.

    Each task attempt writes a file of its own name, and the index lists only the files of
    attempts that succeeded, so a lost executor leaves at most files that nobody reads.
    ``folder`` must be one that all executors reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    newest = body.groupBy("sha").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers = F.when((F.octet_length("html") >= MIN_REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    rows = body.join(newest, "sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))

    def write(batches):
        system, path = _open(folder)
        system.create_dir(path, recursive=True)
        name, offset, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                index = []
                for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                    member, digest = record(page_id, url, html.encode(), refers_to, date)
                    out.write(member)
                    index.append((f"{folder}/{name}", offset, len(member), page_id, url, digest))
                    offset += len(member)
                if index:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*index), (
                        pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))], ["file", "offset", "length", "page_id", "url", "digest"])
        finally:
            if out:
                out.close()

    return stored(rows.mapInArrow(write, _INDEX), "archive_index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` point to: page_id, url, record_type,
    payload_digest, payload_bytes, refers_to, and payload (null for revisits)."""
    names = ["page_id", "url", "record_type", "payload_digest", "payload_bytes", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def fetch(batches):
        file, stream = None, None
        for batch in batches:
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            at = 0
            while at < len(rows):
                name, start, length = rows[at]
                last, end = at + 1, start + length
                while last < len(rows) and rows[last][0] == name and rows[last][1] - end <= GAP and rows[last][1] + rows[last][2] - start <= READ:
                    end = max(end, rows[last][1] + rows[last][2])
                    last += 1
                if name != file:
                    system, path = _open(name)
                    file, stream = name, system.open_input_file(path)
                stream.seek(start)
                block = stream.read(end - start)
                found = [parsed(block[o - start:o - start + n]) for _, o, n in rows[at:last]]
                yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in found], t) for c, t in zip(names, types)], names)
                at = last

    part = (F.col("offset") / SPLIT).cast("long")
    ordered = index.select("file", "offset", "length").repartition("file", part).sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages``, then read every record back."""
    index = write_archives(read(spark, folder, "pages"), work_path(spark, "archives", uuid.uuid4().hex))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
