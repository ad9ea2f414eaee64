"""Read and write WARC 1.1 archives compressed with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the
dictionary, then one frame per record. This allows random access to any record by offset, while the
dictionary recovers most of the compression ratio lost by compressing small records individually.
"""

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from civiclake.functions.sql import aliased_exprs
from civiclake.llm.corpus import saved
from civiclake.llm.words import SLICE_BYTES, slice_text_batches
from civiclake.session import get_run_timestamp
from civiclake.storage.files import Folder

SUFFIX = ".warc.zst"
SKIPPABLE_HEADER_FORMAT = "<II"
# First and last magic numbers of the range reserved for skippable frames.
PADDING_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PLACEHOLDER_URL = "about:blank"
READ_BYTES = 8192

RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "compressed_bytes": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Compression and file size settings. These do not affect the archived content.

    The dictionary is trained on a random sample of at most ``sample_records`` records with payloads
    of at most ``sample_record_bytes``. An archive rolls over once it reaches ``archive_bytes``.
    """

    level: int = 6
    dictionary_bytes: int = 112_640
    sample_records: int = 2_000
    sample_record_bytes: int = 65_536
    archive_bytes: int = 32 << 20


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id (then
    the lowest URL) is written as a response, and its duplicates as revisits without a payload.
    Records are timestamped with ``date`` (UTC), which defaults to now. Spark commits the files, so
    a failed task leaves no partial output.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null URL is written as
    ``about:blank``, and whitespace in URLs is percent-encoded. Null ids sort last. Duplicate rows
    produce identical records. Other columns are ignored. Empty input produces no archive, and the
    dictionary is omitted if there are too few pages to train one.
    """
    timestamp = (date or get_run_timestamp()).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads_df = pages_df.selectExpr(
        "struct(page_id IS NULL AS unnumbered, bigint(page_id) AS id, url) AS page",
        "binary(coalesce(html, '')) AS payload",
    )
    dictionary = _train_dictionary(payloads_df, timestamp, layout)
    hashed_df = payloads_df.selectExpr("*", "unhex(sha2(payload, 256)) AS content")
    duplicates_df = (
        hashed_df.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*aliased_exprs(original="min(page)", pages="count(*)"))
        .where("pages > 1")
    )
    archives_df = (
        hashed_df.join(saved(duplicates_df.drop("pages")).rows, "content", "left")
        .selectExpr(
            "page", "payload", "if(original != page, original, NULL) AS original"
        )
        .mapInArrow(
            partial(_build_archives, dictionary, timestamp, layout), "archive binary"
        )
    )
    archives_df.selectExpr("string(archive)").write.option("maxRecordsPerFile", 1).text(
        path
    )
    folder = Folder(pages_df.sparkSession, path)
    for name in folder.glob("part-*.txt"):
        folder.publish(name, name.removesuffix(".txt") + SUFFIX)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records of all archives in a folder as ``RECORDS_SCHEMA``.

    ``offset`` and ``compressed_bytes`` locate a record's frame. ``payload`` is null for revisits,
    and for all records if ``payloads`` is false. The job fails on a truncated archive or a response
    whose payload does not match its digest.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return files_df.select("path", "content").mapInArrow(
        partial(_read, payloads), from_arrow_schema(RECORDS_SCHEMA)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Join each revisit to its response to fill in ``payload`` and the page id ``refers_to``."""
    responses_df = records_df.where("record_type = 'response'")
    originals_df = responses_df.selectExpr(
        "record_id AS refers_to_id", "page_id AS refers_to", "payload"
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    resolved_df = revisits_df.join(
        originals_df.dropDuplicates(["refers_to_id"]), "refers_to_id", "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _train_dictionary(
    payloads_df: DataFrame, timestamp: str, layout: ArchiveLayout
) -> bytes:
    fraction = min(2 * layout.sample_records / max(payloads_df.count(), 1), 1)
    sample_df = (
        payloads_df.selectExpr("*", "xxhash64(page) / pow(2, 64) + 0.5 AS lot")
        .where(
            f"lot <= {fraction}D AND length(payload) <= {layout.sample_record_bytes}"
        )
        .orderBy("lot")
        .limit(layout.sample_records)
    )
    records = [
        _build_page_record(row.page, bytes(row.payload), None, timestamp)
        for row in sample_df.collect()
    ]
    # Every archive embeds the dictionary, so cap its size to limit the overhead on small datasets.
    size = min(layout.dictionary_bytes, sum(map(len, records)) // 50)
    try:
        return zstandard.train_dictionary(
            size, records, k=512, d=8, level=layout.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _build_archives(
    dictionary: bytes,
    timestamp: str,
    layout: ArchiveLayout,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        layout.level, compression_dict, write_checksum=True
    ).compress
    header = (
        _build_skippable_frame(DICTIONARY_MAGIC, zstandard.compress(dictionary))
        if dictionary
        else b""
    )
    # Spark's text writer appends a line feed, which this final frame declares as padding.
    trailer = _build_skippable_frame(PADDING_MAGIC, b"\n")[:-1]

    def finalize_archive(frames: bytearray) -> pa.RecordBatch:
        warcinfo = compress(
            _build_warcinfo_record(hashlib.sha1(frames).hexdigest(), timestamp)
        )
        return pa.record_batch(
            {"archive": [b"".join([header, warcinfo, frames, trailer])]}
        )

    frames = bytearray()
    for batch in slice_text_batches(batches, "payload"):
        for row in batch.to_pylist():
            frames += compress(
                _build_page_record(
                    row["page"], row["payload"], row["original"], timestamp
                )
            )
            if len(frames) >= layout.archive_bytes:
                yield finalize_archive(frames)
                frames = bytearray()
    if frames:
        yield finalize_archive(frames)


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def _build_warcinfo_record(archive_digest: str, timestamp: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(archive_digest),
        "WARC-Date": timestamp,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: civiclake\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page: Mapping, payload: bytes, original: Mapping | None, timestamp: str
) -> bytes:
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["id"], page["url"], digest, timestamp),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Page-ID": page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(
                original["id"], original["url"], digest, timestamp
            ),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": timestamp,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _build_record(
        fields,
        _format_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _build_record(fields: dict, block: bytes) -> bytes:
    return (
        _format_headers("WARC/1.1", fields | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _format_headers(first_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for offset, size, record in _iter_frames(memoryview(content.as_buffer())):
                if row := _parse_record(record, payloads):
                    rows.append(
                        row
                        | {"archive": path, "offset": offset, "compressed_bytes": size}
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed size and decompressed content of each record frame."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        start, (magic, size) = offset, struct.unpack_from(
            SKIPPABLE_HEADER_FORMAT, archive, offset
        )
        if PADDING_MAGIC <= magic <= DICTIONARY_MAGIC:
            offset += struct.calcsize(SKIPPABLE_HEADER_FORMAT) + size
            if magic == DICTIONARY_MAGIC:
                dictionary = bytes(archive[offset - size : offset])
                if dictionary.startswith(zstandard.FRAME_HEADER):
                    dictionary = zstandard.decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame, chunks = decompressor.decompressobj(), []
        while not frame.eof:
            if offset == len(archive):
                raise ValueError(f"the archive is cut off in the record at {start}")
            chunks.append(frame.decompress(archive[offset : offset + READ_BYTES]))
            offset = min(offset + READ_BYTES, len(archive))
        offset -= len(frame.unused_data)
        yield start, offset - start, b"".join(chunks)


def _parse_record(record: bytes, payloads: bool) -> dict | None:
    fields, body = _split_headers(record)
    record_type = fields["warc-type"]
    if record_type not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers(body[: int(fields["content-length"])])
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if (
        record_type == "response"
        and algorithm == "sha1"
        and digest != _payload_digest(payload)
    ):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not have its digest"
        )
    page_id = fields.get("warc-page-id")
    url = fields["warc-target-uri"]
    return {
        "record_id": fields["warc-record-id"],
        "record_type": record_type,
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": page_id and int(page_id),
        "url": None if url == PLACEHOLDER_URL else url,
        "payload_digest": digest,
        "payload_bytes": (
            len(payload)
            if record_type == "response"
            else int(http_headers.get("content-length", 0))
        ),
        "payload": payload if payloads and record_type == "response" else None,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body
