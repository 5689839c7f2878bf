"""Test WARC archive round trips. All pages are synthetic."""

import gzip
import re
import shutil
from datetime import datetime, timezone
from hashlib import sha1
from pathlib import Path

import pytest

from crosscut.llm import jobs, warc
from crosscut.operators import joins
from crosscut.sources.tables import from_records
from tests.helpers import to_multiset, read_stored_rows, write_tables
from tests.llm.samples import generate_text, with_conflicting_columns

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)
LARGE = generate_text("east", 400, 0)
JUST_LARGE = "é" * 500
SMALL = "é" * 499 + "e"
PAGES = [
    *(
        (page_id, f"http://copy.test/{page_id}", html)
        for page_id, html in enumerate([LARGE, JUST_LARGE, SMALL] * 2, 1)
    ),
    (None, "http://unnamed.test/", LARGE),
    (1, "http://copy.test/1", LARGE),
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://a.test/ä b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (10, "http://long.test/", generate_text("north", 300_000, 0)),
]


def written(spark, output_dir, rows) -> warc.WebArchive:
    archive = warc.WebArchive(spark, f"{output_dir}/an archive")
    pages_df = from_records(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)
    archive.write(with_conflicting_columns(pages_df), captured=CAPTURED_AT)
    return archive


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return written(spark, tmp_path_factory.mktemp("archive"), PAGES)


def test_round_trip_preserves_pages(archive):
    assert to_multiset(archive.read_pages()) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )
    assert to_multiset(
        archive.read_pages(archive.index().filter("page_id = 2"))
    ) == to_multiset([PAGES[1]])


def test_index_covers_files_with_contiguous_valid_warc_records(archive):
    end_offsets = {}
    for entry in sorted(archive.index().collect(), key=lambda entry: entry.offset):
        assert entry.offset == end_offsets.get(entry.file, 0)
        end_offsets[entry.file] = entry.offset + entry.length
        gzip_member = Path(archive.folder, "warc", entry.file).read_bytes()[
            entry.offset : end_offsets[entry.file]
        ]
        header, block = gzip.decompress(gzip_member).split(b"\r\n\r\n", 1)
        fields = re.findall(r"\r\n([\w-]+): ([^\r]+)", header.decode("ascii"))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and block[int(dict(fields)["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert [value for name, value in fields if name == "WARC-Type"] == [
            entry.record_type
        ]
        assert ("WARC-Date", "2024-05-06T07:08:09Z") in fields
    assert end_offsets == {
        path.name: path.stat().st_size
        for path in Path(archive.folder, "warc").iterdir()
    }


def test_scanning_files_rebuilds_index(spark, archive, tmp_path):
    shutil.copytree(Path(archive.folder, "warc"), tmp_path / "warc")
    reindexed_archive = warc.WebArchive(spark, str(tmp_path))
    reindexed_archive.index_files()
    assert to_multiset(reindexed_archive.index().drop("url")) == to_multiset(
        archive.index().drop("url")
    )


def test_indexes_and_reads_third_party_warc_files(spark, tmp_path):
    def make_record(record_type: str, block: bytes, *fields: str) -> bytes:
        header = [
            "WARC/1.0",
            f"warc-type: {record_type}",
            f"WARC-Record-ID: <urn:{record_type}>",
            f"Content-Length:{len(block)}",
        ]
        return gzip.compress(
            "\r\n".join([*header, *fields, "", ""]).encode() + block + b"\r\n\r\n"
        )

    def write_and_index(name: str, content: bytes) -> warc.WebArchive:
        (tmp_path / name / "warc").mkdir(parents=True)
        (tmp_path / name / "warc" / "crawl.warc.gz").write_bytes(content)
        web_archive = warc.WebArchive(spark, str(tmp_path / name))
        web_archive.index_files()
        return web_archive

    http_fields = ("WARC-Target-URI: http://a.test/", "Content-Type: application/http")
    response = b"HTTP/1.0 200 OK\r\n\r\n<p>"
    content = (
        make_record("warcinfo", b"")
        + make_record("request", b"GET /\r\n\r\n", *http_fields)
        + make_record("response", response, *http_fields)
    )
    crawl = write_and_index("whole", content)
    assert to_multiset(crawl.index().select("record_type")) == to_multiset(
        zip(["warcinfo", "request", "response"])
    )
    assert to_multiset(crawl.read_pages()) == to_multiset(
        [(None, "http://a.test/", "<p>")]
    )
    # These two files are corrupted on purpose.
    with pytest.raises(Exception, match="ends within the record"):
        write_and_index("cut", content[:-9])
    with pytest.raises(Exception, match="does not match its digest"):
        write_and_index(
            "altered",
            make_record(
                "response",
                response,
                *http_fields,
                f"WARC-Payload-Digest: sha1:{'0' * 40}",
            ),
        )


def test_coalesce_ranges_respects_max_gap_and_max_span():
    ranges = [
        (0, 10),
        (0, 10),
        (10, 5),
        (18, 2),
        (30, 5),
        (35, 20),
        (55, 100),
        (155, 1),
    ]
    expected = [ranges[:4], ranges[4:6], ranges[6:7], ranges[7:]]
    assert list(warc.coalesce_ranges(ranges, max_gap=3, max_span=30)) == expected
    assert not list(warc.coalesce_ranges([]))


def test_reads_only_selected_records_and_detects_corruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "FILE_RECORDS", 3)
    archive = written(
        spark, tmp_path, [(page_id, None, f"page {page_id}") for page_id in range(12)]
    )
    assert archive.index().select("file").distinct().count() >= 4
    corrupt_entry = archive.index().filter("page_id = 4").first()
    # One record is corrupted on purpose.
    with open(Path(archive.folder, "warc", corrupt_entry.file), "r+b") as file:
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(bytes(8))
    intact_df = archive.read(archive.index().filter("page_id != 4")).select(
        "page_id", "payload"
    )
    assert to_multiset(intact_df) == to_multiset(
        (page_id, b"page %d" % page_id) for page_id in range(12) if page_id != 4
    )
    with pytest.raises(Exception, match="decompressing"):
        archive.read().collect()


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert written(spark, tmp_path, []).read_pages().isEmpty()


@pytest.mark.parametrize("max_broadcast", [-1, 10**8])
def test_archived_pages_job_stores_large_duplicates_as_revisits(
    spark, tmp_path, small_dir, monkeypatch, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast)
    rows = [*PAGES, *read_stored_rows(small_dir, "pages")]
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        response_page_id = {LARGE: 4, JUST_LARGE: 5}.get(html, page_id)
        type_and_reference = (
            ("response", None)
            if response_page_id == page_id
            else ("revisit", response_page_id)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    assert to_multiset(
        jobs.archived_pages(spark, write_tables(tmp_path, small_dir, pages=rows))
    ) == to_multiset(expected)
