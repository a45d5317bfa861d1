"""These tests use synthetic pages and intentionally corrupted archives."""

import gzip
import hashlib
import io
import zlib

import pytest

from peermatch.llm.queries import archive_round_trip
from peermatch.llm.warc import read_archives, resolve_revisits, write_archives
from peermatch.llm.warc_format import encode_record, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_prose,
    collect_sorted_rows,
    read_sample_rows,
    table,
)
from tests.support import sample_data_path

PAGES_SCHEMA = "page_id long, url string, html string"


def build_expected_records(rows):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        canonical_id = max(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        refers_to = (
            canonical_id if len(payload) >= 1000 and canonical_id != page_id else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, payload, hashlib.sha1(
            payload
        ).hexdigest(), record_type, refers_to


def make_gzip_member(block):
    return encode_record({"WARC-Type": "resource"}, block, level=6)


def make_corrupted_member(old, new):
    return gzip.compress(
        gzip.decompress(make_gzip_member(b"payload")).replace(old, new)
    )


def test_round_trip_preserves_pages(spark, rng, tmp_path, any_limits):
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    htmls = [
        *EDGE_CASE_TEXTS,
        warc_framing,
        "x" * 999,
        "é" * 500,
        generate_prose(rng, 60_000),
    ] * 2 + [generate_prose(rng, 40)] * 20
    rows = [(i, f"http://example.org/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, htmls[-1]),
        (None, "", "alone"),
        (-1, "http://é/ a\r\nPage-ID: 5", "b"),
    ]
    archive_dir = str(tmp_path / "crawl 1%é")
    files_df = write_archives(table(spark, rows, PAGES_SCHEMA), archive_dir)
    assert sum(row.n_records for row in files_df.collect()) == len(rows)
    records_df = resolve_revisits(read_archives(spark, archive_dir), "payload")
    actual = collect_sorted_rows(
        records_df, "page_id", "payload", "payload_digest", "record_type", "refers_to"
    )
    assert actual == sort_rows(build_expected_records(rows))
    assert set(collect_sorted_rows(records_df, "error")) == {(None,)}
    assert collect_sorted_rows(records_df.filter("page_id = -1"), "url") == [
        ("http://é/%20a%0D%0APage-ID:%205",)
    ]


def test_each_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    write_archives(
        table(
            spark, [(i, "http://a/", "é" * 600) for i in range(3)], PAGES_SCHEMA
        ).coalesce(1),
        str(tmp_path),
    )
    (path,) = tmp_path.iterdir()
    for row in read_archives(spark, str(tmp_path)).collect():
        record = zlib.decompressobj(31).decompress(path.read_bytes()[row.offset :])
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
        assert (
            (b"WARC-Refers-To: <urn:uuid:" in header)
            == (row.page_id < 2)
            == (len(block) < 1200)
        )
    with pytest.raises(FileExistsError):
        write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    orphans_df = resolve_revisits(
        read_archives(spark, str(tmp_path)).filter("page_id < 2")
    )
    assert (
        collect_sorted_rows(orphans_df, "refers_to", "error")
        == [(None, "the revisited record is missing")] * 2
    )


@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_corrupted_member(b"payload", b"PAYLOAD"), "does not match its digest"),
        (
            make_corrupted_member(
                b"WARC-Type",
                b"WARC-Payload-Digest: sha1:" + b"0" * 40 + b"\r\nWARC-Type",
            ),
            "payload does not",
        ),
        (make_corrupted_member(b"Length: 7", b"Length: 6"), "stated length"),
        (make_corrupted_member(b"Length: 7", b"Length: 99999999999"), "stated length"),
        (make_corrupted_member(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (make_gzip_member(b"payload")[:-8] + b"12345678", "incorrect data check"),
        (b"junk \x1f\x8b\x08 more junk" * 5000, "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    first, corrupt, last = read_records(
        io.BytesIO(make_gzip_member(b"first") + damaged + make_gzip_member(b"last"))
    )
    assert (first.payload, corrupt.payload, last.payload) == (b"first", None, b"last")
    assert error in corrupt.error and corrupt.offset == len(make_gzip_member(b"first"))


def test_reports_record_truncated_at_any_offset():
    member = make_gzip_member(b"second")
    for length in range(1, len(member)):
        first, truncated = read_records(
            io.BytesIO(make_gzip_member(b"first") + member[:length])
        )
        assert first.error is None and truncated.error


def test_reads_records_lazily(rng):
    stream = io.BytesIO(make_gzip_member(rng.randbytes(50_000)) * 100)
    next(read_records(stream))
    assert stream.tell() < 100_000


def test_empty_table(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
        )
        == []
    )
    assert (
        collect_sorted_rows(resolve_revisits(read_archives(spark, str(tmp_path)))) == []
    )


def test_round_trip_preserves_sample_data(spark):
    expected = build_expected_records(
        [tuple(row.values()) for row in read_sample_rows("pages")]
    )
    result_df = archive_round_trip(spark, sample_data_path("sf0.01"))
    assert collect_sorted_rows(result_df) == sort_rows(
        (page_id, len(payload), *rest, None) for page_id, payload, *rest in expected
    )
