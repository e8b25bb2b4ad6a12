"""Web archives in WARC form: an index first, then byte-range reads of what it selects.

Writing yields one index row per record (file, offset, length, URL, digest).
Reading starts from any selection of index rows: they are sorted by place, and
neighbouring ranges are fetched in one read.

Every record is a gzip member of its own, so it can be read alone. A page whose
payload was stored before becomes a ``revisit`` that names the first one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwise.llm.common import map_batches, quoted, stored

FILE_BYTES = 1 << 30       # a task begins a new file after this many bytes
READ_BYTES = 8 << 20       # ranges are joined up to this length
GAP_BYTES = 64 << 10       # and across gaps up to this one
_RECORD_IDS = uuid.UUID("8f0cfb4e-6a0e-4f0e-9a0f-1f1c3b0d2a11")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX_SCHEMA = ("page_id long, file string, offset long, length long, url string, digest string, "
                "record_type string")


def _filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(_RECORD_IDS, str(page_id))}>"


def build_record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record; a ``first_id`` makes it a revisit of that page."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode("ascii"))
    fields = [("WARC-Type", "response" if first_id is None else "revisit"), ("WARC-Record-ID", _record_id(page_id)),
              ("WARC-Date", date), ("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
              ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        # A line break inside a URL would end the field.
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if page_id is not None:
        fields.append(("Page-ID", str(page_id)))
    if first_id is None:
        block += payload
    else:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(first_id)),
                   ("Refers-To-Page-ID", str(first_id))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """The record's fields, the full payload's length, and the payload (``None`` for a revisit)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    return fields, length, None if fields["WARC-Type"] == "revisit" else payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", date: datetime | None = None) -> DataFrame:
    """Archive every row below ``folder`` and return the stored index.

    Of rows with equal payloads of at least ``min_revisit_bytes``, that with
    the smallest id is the response and the others revisit it (rows that repeat
    this id are responses too). A NULL payload is archived as an empty one, a
    NULL URL leaves its field out, and rows without an id can only be revisits
    or, where no equal payload has an id, responses. Files of tasks that ran
    twice are never in the index.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(quoted(id_col).cast("long").alias("page_id"), quoted(url_col).alias("url"),
                        F.coalesce(quoted(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = (rows.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1 and first_id is not null").drop("n"))
    judged = (rows.join(repeated, "digest", "left")
              .select("page_id", "url", "payload",
                      F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("first_id")))

    def write(batches):
        store, root = _filesystem(folder)
        store.create_dir(root, recursive=True)
        sink, name, offset = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, first_id in zip(*(c.to_pylist() for c in batch.columns)):
                if sink is None or offset >= FILE_BYTES:
                    if sink is not None:
                        sink.close()
                    name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    sink = store.open_output_stream(f"{root}/{name}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = packer.compress(build_record(page_id, url, payload, first_id, stamp)) + packer.flush()
                sink.write(member)
                index.append((page_id, name, offset, len(member), url, payload_digest(payload),
                              "response" if first_id is None else "revisit"))
                offset += len(member)
            if index:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index), (pa.int64(), pa.string(), pa.int64(), pa.int64(),
                                                                   pa.string(), pa.string(), pa.string()))],
                    names=["page_id", "file", "offset", "length", "url", "digest", "record_type"])
        if sink is not None:
            sink.close()

    return stored(map_batches(judged, write, INDEX_SCHEMA), "warc-index")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records that ``index`` lists, one row per record.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (both of the full payload; the
    digest of a response is computed from the bytes read), and ``payload``
    (NULL for revisits) unless ``with_payload`` is false.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string")
    if with_payload:
        names, types, schema = [*names, "payload"], [*types, pa.binary()], schema + ", payload binary"

    def number(text):
        return None if text is None else int(text)

    def read_range(source, wanted):
        begin = wanted[0][0]
        data = source.read_at(wanted[-1][0] + wanted[-1][1] - begin, begin)
        rows = []
        for offset, length in wanted:
            record = zlib.decompress(data[offset - begin:offset - begin + length], 31)
            fields, size, payload = parse_record(record)
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            row = (number(fields.get("Page-ID")), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                   number(fields.get("Refers-To-Page-ID")), size if payload is None else len(payload),
                   digest if payload is None else payload_digest(payload))
            rows.append((*row, payload) if with_payload else row)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches):
        store, root = _filesystem(folder)
        source, name, wanted = None, None, []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted and (file != name or offset > wanted[-1][0] + wanted[-1][1] + GAP_BYTES
                               or offset + length - wanted[0][0] > READ_BYTES):
                    yield read_range(source, wanted)
                    wanted = []
                if file != name:
                    if source is not None:
                        source.close()
                    source, name = store.open_input_file(f"{root}/{file}"), file
                wanted.append((offset, length))
        if wanted:
            yield read_range(source, wanted)
        if source is not None:
            source.close()

    places = (index.select("file", "offset", "length").repartitionByRange("file", "offset")
              .sortWithinPartitions("file", "offset"))
    return map_batches(places, read, schema)
