"""Store web pages as WARC archives and read selected records back.

Each task writes one compressed archive, a gzip member per record, into a folder
that all executors share, and returns an index row per record: archive, offset,
length, URL and digest. The index is committed as a table. A task that runs
again writes a new archive, so the index never points to a half-written one.

Pages with equal payloads of some size are stored once: the one with the largest
id is a ``response``, the others are ``revisit`` records that refer to it.

Reading starts from the index: the chosen records are sorted by place, and
neighbours are fetched in one byte range. Null payloads are stored as empty,
null URLs as none.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.storage import materialize

#: Smaller payloads are stored each time.
LEAST_REVISIT_BYTES = 1000
#: Records with at most GAP bytes between them are read in one range of at most RANGE bytes (or one record).
GAP, RANGE = 65_536, 8_000_000
#: Archive bytes that a reading task gets, about. The index itself is too small to be dealt out by its size.
TASK_BYTES = 16_000_000
INDEX = "page_id long, archive string, offset long, length long, url string, digest string, record_type string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def _record(row: dict, date: str) -> bytes:
    """One WARC record with its HTTP header; a revisit has no payload."""
    revisit, digest = row["refers_to"] is not None, base64.b32encode(bytes.fromhex(row["digest"])).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    block = http if revisit else http + row["payload"]
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if row["url"] is not None:
        head.append("WARC-Target-URI: " + "".join(c if "!" <= c <= "~" else "".join(f"%{b:02X}" for b in c.encode("utf-8", "replace")) for c in row["url"]))
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: the largest id with the same payload, null for that page itself and for small payloads."""
    large = F.when(F.col("size") >= LEAST_REVISIT_BYTES, F.col("digest"))
    groups = pages.where(large.isNotNull()).groupBy("digest", "size").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    groups = materialize(groups.where("n > 1").select("digest", "size", "original"), "repeated-payloads")
    joined = pages.join(groups, ["digest", "size"], "left")
    return joined.withColumn("refers_to", F.when(F.col("original") != F.col("page_id"), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", payload: str = "html") -> DataFrame:
    """Write every page into archives in ``folder`` and return the stored index. ``date`` is that of the records (ISO 8601)."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("payload"))
    pages = pages.select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                packer = zlib.compressobj(6, wbits=31)
                data = packer.compress(_record(row, date)) + packer.flush()
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                out.write(data)
                kind = "response" if row["refers_to"] is None else "revisit"
                rows.append((row["page_id"], name, at, len(data), row["url"], row["digest"], kind))
                at += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _types(INDEX))], names=_names(INDEX))
        if out is not None:
            out.close()

    return materialize(with_originals(pages).mapInArrow(run, INDEX), "archive-index")


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _types(schema: str) -> list[pa.DataType]:
    return [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]] for c in schema.split(", ")]


def parse_record(data: bytes) -> tuple:
    """A record's fields in the order of RECORDS, except for the id's URL, which keeps its escapes."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b": ")[2])
    own, other = (fields.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    return int(own), fields.get("WARC-Target-URI"), kind, int(other) if other else None, payload if kind == "response" else None, size, digest


def byte_ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted (archive, offset, length) so that each group is one read."""
    group: list[tuple[str, int, int]] = []
    for place in places:
        if group:
            name, at, size = group[-1]
            if place[0] != name or place[1] - at - size > GAP or place[1] + place[2] - group[0][1] > RANGE:
                yield group
                group = []
        group.append(place)
    if group:
        yield group


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to; a revisit has no payload but its size and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            places = sorted(zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length"))))
            for group in byte_ranges(places):
                if group[0][0] != name:
                    if source is not None:
                        source.close()
                    name = group[0][0]
                    source = store.open_input_file(f"{root}/{name}")
                start = group[0][1]
                data = source.read_at(group[-1][1] + group[-1][2] - start, start)
                rows = [parse_record(zlib.decompress(data[at - start : at - start + size], wbits=31)) for _, at, size in group]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _types(RECORDS))], names=_names(RECORDS))
        if source is not None:
            source.close()

    tasks = max(1, -(-(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES))
    places = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return places.mapInArrow(run, RECORDS)
