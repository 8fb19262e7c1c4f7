"""Web archives with Zstandard dictionaries.

Every archive starts with a skippable frame that holds a dictionary built from its own first records, followed by
one compressed frame per record, so that single records can be read and small ones still compress well.  Of records
with equal payloads one is stored as a response and the others refer to it.  Tasks write whole archives under names of
their own into the shared checkpoint folder and return a manifest; what a lost task had written is never read.
Pages come without the HTTP headers they were sent with, so each record gets the least that archive readers expect.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from io import BytesIO

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.flat import slices
from encore.session import Scratch

#: Payloads from this size are stored once.
MIN_SHARED_BYTES = 1000
#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 256 << 20
#: A dictionary has at most DICTIONARY_BYTES and is built from the first SAMPLE_BYTES of an archive's records.
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 1 << 20
#: The skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def make_record(page_id: object, url: str, payload: bytes, date: str, refers_to: object = None) -> bytes:
    """One record: a response with its payload, or a revisit that names the record with the same payload."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_uri(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_uri(refers_to), "Refers-To-Page-ID": refers_to}
    answer = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    body = _head("HTTP/1.1 200 OK", answer) + (b"" if revisit else payload)
    return _head("WARC/1.1", fields | {"Content-Length": len(body)}) + body + b"\r\n\r\n"


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "".join([f"{first}\r\n", *(f"{name}: {value}\r\n" for name, value in fields.items()), "\r\n"]).encode()


def parse_head(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields of a record or of the HTTP answer in it, and what follows them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest


def build_dictionary(records: list[bytes]) -> zstd.ZstdCompressionDict | None:
    """A dictionary from sample records; none where they are too few or too short to build one."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    except zstd.ZstdError:
        return None


class ArchiveWriter:
    """Writes one archive; the first records wait until the dictionary is built from them."""

    def __init__(self, stream):
        self.stream, self.waiting, self.held, self.size, self.records = stream, [], 0, 0, 0
        self.compressor: zstd.ZstdCompressor | None = None

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.held += len(record)
        if self.held >= SAMPLE_BYTES:
            self._start()

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.size += len(data)

    def _start(self) -> None:
        dictionary = build_dictionary(self.waiting)
        data = dictionary.as_bytes() if dictionary else b""
        self._put(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
        self.compressor = zstd.ZstdCompressor(level=LEVEL, dict_data=dictionary)
        for record in self.waiting:
            self._put(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._start()
        self.stream.close()


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    data = stream.read(size)
    context = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(data) if data else None)
    rest = b""
    while rest := rest or stream.read(1 << 18):
        frame, parts = context.decompressobj(), BytesIO()
        while True:
            parts.write(frame.decompress(rest))
            rest = frame.unused_data
            if frame.eof:
                break
            rest = stream.read(1 << 18)
            if not rest:
                raise ValueError("the archive ends inside a record")
        yield parts.getvalue()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) into archives under ``folder``; returns their manifest."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        writer, name = None, ""

        def close() -> pa.RecordBatch:
            writer.close()
            return pa.RecordBatch.from_pydict({"archive": [name], "records": [writer.records]})

        for whole in batches:
            for batch in slices(whole, "html"):
                for page_id, url, html, refers_to in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                    if writer is None:
                        name = f"{uuid.uuid4().hex}.warc.zst"
                        writer = ArchiveWriter(system.open_output_stream(f"{root}/{name}"))
                    writer.add(make_record(page_id, url or "", (html or "").encode(), date, refers_to))
                    if writer.size >= ARCHIVE_BYTES:
                        yield close()
                        writer = None
        if writer is not None:
            yield close()

    columns = ("page_id", "url", "html", "refers_to")
    return pages.select(*columns).mapInArrow(run, "archive string, records long")


def read_archives(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """The records of all archives of a manifest, with the digest of each payload that is stored checked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with system.open_input_stream(f"{root}/{name}") as stream:
                    rows: list[tuple] = []
                    for record in read_archive(stream):
                        rows.append(_row(record))
                        if len(rows) == 5000:
                            yield _batch(rows)
                            rows = []
                    yield _batch(rows)

    found = manifest.select("archive").mapInArrow(
        run, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    )
    return found.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def _row(record: bytes) -> tuple:
    fields, block = parse_head(record)
    answer, payload = parse_head(block[: int(fields["Content-Length"])])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"the payload of page {fields['Page-ID']} does not match its digest")
    page_id, refers_to = (None if x in (None, "None") else x for x in (fields["Page-ID"], fields.get("Refers-To-Page-ID")))
    return page_id, int(answer["Content-Length"]), digest.hex(), fields["WARC-Type"], refers_to


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [()] * 5
    kinds = (pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive every page and read the archives back; ``pages`` has page_id, url and html.

    Returns a row per page: ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1), ``record_type`` and
    ``refers_to``.  Of equal payloads of at least 1000 bytes the page with the largest id is the response.  Null html
    is an empty payload.  Rows that repeat such an id are all responses; a row without an id never refers.  An empty
    table gives no archive and an empty result.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = rows.filter(F.octet_length("html") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")
    ).filter("copies > 1")
    joined = rows.join(shared.hint("merge"), "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to")
    manifest = scratch.materialise(
        write_archives(joined.select("page_id", "url", "html", refers_to), scratch.table_path("archives")), "manifest"
    )
    archives = manifest.repartition(max(1, manifest.count()), "archive")
    return read_archives(archives, scratch.table_path("archives"), rows.schema["page_id"].dataType.simpleString())
