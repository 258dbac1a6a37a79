"""Web archives of individually compressed records that share a dictionary.

Every archive begins with a skippable frame that holds a Zstandard dictionary,
built from a sample of the records to be archived.  Each record is a frame of
its own, compressed with that dictionary, so single records can be read while
small pages still compress well.  Pages whose payload was archived before are
written as revisits without the payload.

Executors write the archives to a shared folder.  A file appears under its
final name only once it is complete, and every attempt of a task uses new
names, so a repeated task leaves no half-written archive among those listed.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.sources.tables import saved

# Magic number of the skippable frame that carries a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 110_000
# The dictionary is built from about this many records, of at most so many bytes each.
SAMPLE_RECORDS = 2_000
SAMPLE_BYTES = 20_000
# Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256_000_000
LEVEL = 6


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; empty when there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in records]).as_bytes()
    except zstandard.ZstdError:
        return b""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the page holding it."""
    url = re.sub(r"\s", "%20", url or "") or "about:blank"
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}')}>",
        f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Page-ID: {'' if page_id is None else page_id}",
        f"WARC-Payload-Length: {len(payload)}",
    ]
    if refers_to is not None:
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To-Page-ID: {refers_to}",
        ]
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + (payload if refers_to is None else b"")
    fields += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    return fields, block.partition(b"\r\n\r\n")[2]


def read_records(stream: io.RawIOBase) -> Iterator[bytes]:
    """Records of an archive one after another, with the dictionary of its leading frame."""
    magic, size = (int.from_bytes(stream.read(4), "little") for _ in range(2))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = stream.read(size)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    left = b""
    while True:
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            chunk = left or stream.read(1 << 20)
            left = b""
            if not chunk:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(frame.decompress(chunk))
            left = frame.unused_data
        yield b"".join(parts)


def revisits(pages: DataFrame) -> DataFrame:
    """Pages whose payload another page holds: ``page_id``, ``payload_key`` and ``refers_to``.

    The key, a short hash of the digest, tells apart payloads of a repeated page id.  Only digests are compared.  A payload that very many pages share is
    aggregated and joined, never gathered.
    """
    long_enough = pages.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).select("page_id", "payload_digest")
    repeated = long_enough.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return long_enough.join(repeated, "payload_digest").where("page_id <> refers_to").select("page_id", F.xxhash64("payload_digest").alias("payload_key"), "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record; returns the archives: ``archive`` (path), ``records`` and ``bytes``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an empty
    payload.  Of equal payloads of at least 100 bytes the page with the smallest
    id is the response; pages without an id are always responses.  Archives go to ``folder``, about 256 MB each at most.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload"), "payload_digest": F.sha2("payload", 256)}
    )
    digests = saved(pages.select("page_id", "payload_bytes", "payload_digest"), f"{folder}/digests")
    total = digests.count()
    chance = F.pmod(F.xxhash64(F.lit("dictionary"), "page_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = pages.where(chance < SAMPLE_RECORDS / max(total, 1)).select("page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"), "payload_digest")
    dictionary = build_dictionary([record(r[0], r[1], bytes(r[2]), r[3], None) for r in sample.limit(2 * SAMPLE_RECORDS).collect()])
    shared = archive_uri(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(shared)
        store.create_dir(root, recursive=True)
        prepared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=True)
        out, name, records, size = None, "", 0, 0

        def close() -> pa.RecordBatch:
            out.close()
            store.move(f"{root}/{name}.part", f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"archive": [f"{shared}/{name}"], "records": [records], "bytes": [size]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name, records, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{root}/{name}.part", compression=None)
                    out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary)
                frame = writer.compress(record(*row))
                out.write(frame)
                records, size = records + 1, size + len(frame)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    marked = pages.withColumn("payload_key", F.xxhash64("payload_digest")).join(revisits(digests), ["page_id", "payload_key"], "left").select("page_id", "url", "payload", "payload_digest", "refers_to")
    return saved(marked.mapInArrow(write, "archive string, records long, bytes long"), f"{folder}/archives")


def archive_uri(folder: str) -> str:
    """Folder of the archives as a URI that both Spark and Arrow's file systems understand."""
    uri = folder if re.match(r"[a-z0-9]+:/", folder) else f"file://{folder}"
    return re.sub(r"^file:/+", "file:///", uri).rstrip("/") + "/warc"


def read_archives(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """Read every record of the listed archives back.

    Returns ``page_id``, ``url``, ``payload`` (null for revisits),
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``.
    Raises when a payload does not match its digest.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for fields, payload in map(parse, read_records(stream)):
                        revisit = fields["WARC-Type"] == "revisit"
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        if not revisit and sha256(payload).hexdigest() != digest:
                            raise ValueError(f"a payload in {path} does not match its digest")
                        page, refers = fields["WARC-Page-ID"], fields.get("WARC-Refers-To-Page-ID")
                        rows.append(
                            {
                                "page_id": int(page) if page else None,
                                "url": fields["WARC-Target-URI"],
                                "payload": None if revisit else payload,
                                "payload_bytes": int(fields["WARC-Payload-Length"]),
                                "payload_digest": digest,
                                "record_type": fields["WARC-Type"],
                                "refers_to": int(refers) if refers else None,
                            }
                        )
                        size += len(payload)
                        if size > 8_000_000 or len(rows) == 5000:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [
            ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ]
    )
    paths = archives.select("archive").repartition(max(1, archives.count()))
    return paths.mapInArrow(
        read,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )
