import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException

from footfall.llm.files import (
    MAX_GAP_BYTES,
    MAX_READ_BYTES,
    NewFile,
    coalesce,
    read_index,
)
from footfall.llm.queries import archived_pages
from footfall.llm.tables import SCHEMAS
from footfall.llm.warc import read_records, resolve_responses, write_archives
from footfall.sources.formats import create_literal_table
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import to_sorted_rows

# Synthetic pages, including WARC record injection in a body and header injection in a URL.
PAGES = [
    (3, "http://a.example/3", "<p>same</p>"),
    (1, "http://a.example/1", "<p>same</p>"),
    (1, "http://a.example/1", "<p>same</p>"),
    (None, "http://a.example/none", "<p>same</p>"),
    (0, None, None),
    (5, "", ""),
    (6, "http://a.example/ü x\r\nWARC-Type: revisit", "é\r\n\r\nWARC/1.1\r\n\r\n😀"),
    (7, "http://a.example/long", "long " * 2_000_000),
    (None, None, "<p>alone</p>"),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def write_test_archives(spark, archive_dir, pages=PAGES, **options):
    pages_df = with_conflicting_columns(
        create_literal_table(spark, pages, SCHEMAS["pages"])
    )
    return write_archives(pages_df, str(archive_dir), **options)


def test_sample_pages_round_trip(spark, sample):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(read_sample_rows(sample, "pages", "page_id", "html")):
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(html.encode()), digest(html), *type_and_reference)
        )
    assert to_sorted_rows(
        archived_pages(spark, str(sample)).drop("target_uri")
    ) == to_sorted_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_payloads_become_revisits_of_lowest_page_id(spark, tmp_path):
    records_df = read_records(write_test_archives(spark, tmp_path), str(tmp_path)).drop(
        "target_uri"
    )
    expected = []
    for (page_id, _, html), original_id in zip(
        PAGES, [1, None, None, 1, None, 0, None, None, None]
    ):
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                len(payload),
                digest(html),
                stored_payload,
            )
        )
    assert to_sorted_rows(records_df) == to_sorted_rows(expected)


def test_archives_can_be_read_sequentially_without_index(spark, tmp_path):
    write_test_archives(spark, tmp_path, min_revisit_bytes=1)
    headers = []
    for file in tmp_path.glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            raw_header, remaining = remaining.split(b"\r\n\r\n", 1)
            headers.append(
                fields := dict(
                    re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header.decode())
                )
            )
            end = int(fields["Content-Length"])
            assert (
                raw_header.startswith(b"WARC/1.1\r\n")
                and remaining[end : end + 4] == b"\r\n\r\n"
            )
            remaining = remaining[end + 4 :]

    response_ids = {
        h["WARC-Record-ID"] for h in headers if h["WARC-Type"] == "response"
    }
    referenced_ids = [
        h["WARC-Refers-To"] for h in headers if h["WARC-Type"] == "revisit"
    ]
    assert len(headers) == len(PAGES)
    assert len(referenced_ids) == 2 and response_ids.issuperset(referenced_ids)


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    write_test_archives(spark, tmp_path)
    index_df = read_index(spark, archive_dir := str(tmp_path))
    corrupt_entry = index_df.filter("page_id = 7").first()
    with open(tmp_path / corrupt_entry.file, "r+b") as file:
        # Simulate corruption in the middle of the record.
        file.seek(corrupt_entry.offset + corrupt_entry.length // 2)
        file.write(b"damage")

    selected_df = resolve_responses(
        index_df.filter("url = 'http://a.example/3'"), archive_dir
    )
    assert {
        row.payload for row in read_records(selected_df, archive_dir).collect()
    } == {b"<p>same</p>"}
    with pytest.raises(PythonException, match="damaged"):
        read_records(index_df, archive_dir).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        read_records(write_test_archives(spark, tmp_path, []), str(tmp_path)).collect()
        == []
    )


def test_coalesces_only_nearby_ranges_in_same_file():
    far_offset = 30 + MAX_GAP_BYTES + 1
    ranges = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 20, 10),
        ("a", far_offset, 5),
        ("a", far_offset + 5, MAX_READ_BYTES),
    ]
    reads = coalesce(*zip(*ranges, ("b", 0, 1)))
    assert [(read.file, read.start, read.end, read.n_rows) for read in reads] == [
        ("a", 0, 30, 3),
        ("a", far_offset, far_offset + 5, 1),
        ("a", far_offset + 5, far_offset + 5 + MAX_READ_BYTES, 1),
        ("b", 0, 1, 1),
    ]


def test_retried_and_failed_writes_leave_one_complete_file(tmp_path):
    for _ in range(2):
        with NewFile(tmp_path.as_uri(), "part-0", ".gz") as file:
            file.write(b"whole")
    with pytest.raises(ConnectionError), NewFile(
        tmp_path.as_uri(), "part-0", ".gz"
    ) as failed_file:
        failed_file.write(b"half")
        raise ConnectionError
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        file.name: b"whole"
    }
