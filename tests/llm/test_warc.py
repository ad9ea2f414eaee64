"""Round-trip tests for writing and reading WARC archives. Pages are synthetic."""

import base64
import hashlib
import io
import struct
from pathlib import Path

import pytest
import zstandard

from civiclake.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from civiclake.session import create_small_df
from tests.llm.corpora import sort_rows, generate_text, with_conflicting_columns

PAGE_TEMPLATE = f"<html><nav>{generate_text(0, 150)}</nav><p>{{}}</p><footer>{generate_text(1, 80)}</footer></html>"
PAGES = [
    (n, f"https://site.invalid/{n}", PAGE_TEMPLATE.format(generate_text(n, 40)))
    for n in range(400)
]


def pages(spark, rows):
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df.repartition(2))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("crawl") / "archives"
    write_archives(
        pages(spark, PAGES), str(path), layout=ArchiveLayout(archive_bytes=20_000)
    )
    return path


@pytest.mark.parametrize(("revisit_from_bytes", "empty_refers_to"), [(0, 5), (1, None)])
def test_edge_case_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, revisit_from_bytes, empty_refers_to
):
    fake_record = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = generate_text(1, 300_000)
    cases = [
        ((3, "https://a.invalid/", fake_record), 2),
        ((2, None, fake_record), None),
        ((None, "https://b.invalid/", fake_record), 2),
        ((4, "https://c.invalid/", long_text), None),
        ((5, "https://d.invalid/", None), None),
        ((5, "https://d.invalid/", None), None),
        ((6, "https://e.invalid/\r\nWARC-Type: x", ""), empty_refers_to),
    ]
    path = str(tmp_path / "archives")
    write_archives(pages(spark, [row for row, _ in cases]), path, revisit_from_bytes)
    expected = []
    for (page_id, url, html), refers_to in cases:
        payload = (html or "").encode()
        record_type = "revisit" if refers_to else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        target_uri = url and url.replace("\r\n", "%0D%0A").replace(" ", "%20")
        expected.append(
            (page_id, target_uri, record_type, refers_to, len(payload), digest, payload)
        )
    records_df = resolve_revisits(read_archives(spark, path)).select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert sort_rows(records_df.collect()) == sort_rows(expected)


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, folder
):
    records = read_archives(spark, str(folder)).collect()
    assert (
        sorted((row.page_id, row.url, row.payload.decode()) for row in records) == PAGES
    )
    archives = list(folder.glob("*.warc.zst"))
    assert len(archives) > 2
    for archive in archives:
        content = archive.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        decompressed = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for row in (row for row in records if row.archive.endswith(archive.name)):
            record = decompressor.decompress(
                content[row.offset :][: row.compressed_bytes]
            )
            assert record.endswith(row.payload + b"\r\n\r\n") and record in decompressed
            assert 2 * row.compressed_bytes < len(zstandard.compress(record, 6))


def test_raises_on_truncated_archive_or_existing_output_dir(spark, folder, tmp_path):
    content = next(folder.glob("*.warc.zst")).read_bytes()
    (tmp_path / "cut.warc.zst").write_bytes(content[:-30])
    with pytest.raises(Exception, match="cut off"):
        read_archives(spark, str(tmp_path)).collect()
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages(spark, PAGES[:1]), str(folder))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_archives(pages(spark, []), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []
