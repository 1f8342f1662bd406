"""Test writing WARC archives and reading them whole or by byte range. Corruption is synthetic."""

import gzip
from random import Random

import pytest

from clickweir.llm.queries import archive_round_trip
from clickweir.llm.warc import build_payload_index, read_archives, write_archives
from clickweir.llm.warc_files import read_members_in_range
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_reference_sql,
    ordered,
    add_conflicting_columns,
)
from tests.support import make_dataframe, rows


def pages(spark, page_rows):
    return add_conflicting_columns(
        make_dataframe(spark, "page_id bigint, url string, html string", page_rows)
    )


def make_gzip_member(payload: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def make_adversarial_members():
    """Mix regular members with uncompressed ones embedding gzip magic bytes, gzip data or WARCs."""
    rng = Random(12)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(900)) for _ in range(170))
    payloads = [
        b"\x1f\x8b\x08" * 50,
        gzip.compress(b"other"),
        make_gzip_member(b"inner") * 3,
        nested_archive,
    ]
    regular = [make_gzip_member(rng.randbytes(rng.randrange(9000))) for _ in range(60)]
    adversarial = [make_gzip_member(payload, level=0) for payload in payloads]
    return [*regular[:30], *adversarial, *regular[30:], adversarial[2]]


def read_in_ranges(path, split_bytes):
    size = path.stat().st_size
    ranges = [
        (start, min(start + split_bytes, size)) for start in range(0, size, split_bytes)
    ]
    return [
        member
        for bounds in ranges
        for member in read_members_in_range(f"file:{path}", size, *bounds)
    ]


def test_archive_round_trip_matches_reference_sql(spark, medium_dir):
    assert_matches_reference_sql(
        archive_round_trip(spark, medium_dir), "archived_payloads", medium_dir
    )


def test_round_trip_handles_revisits_and_edge_case_pages(spark, tmp_path, either_join):
    large = "é" * 500
    small = "x" * 999
    huge = "<p>WARC/1.1\r\n\r\n" * 200_000
    originals = [(9, large), (9, large), (4, small), (5, small), (7, huge)]
    originals += enumerate(EDGE_CASE_TEXTS, 20)
    revisits = [(1, large, 9), (None, large, 9), (6, huge, 7), (6, huge, 7)]
    page_rows = [
        (page_id, "http://example.org/é\r\nWARC-Type: x", html)
        for page_id, html in originals
    ]
    page_rows += [(page_id, None, html) for page_id, html, _ in revisits]
    archive_dir = tmp_path / "two words"
    assert write_archives(pages(spark, page_rows), str(archive_dir)) == len(page_rows)
    assert all(
        gzip.decompress(f.read_bytes()).startswith(b"WARC/1.1")
        for f in archive_dir.iterdir()
    )

    records_df = read_archives(spark, str(archive_dir), split_bytes=200)
    responses_df = records_df.filter("record_type = 'response'")
    payloads_df = responses_df.selectExpr("int(headers['page-id'])", "payload")
    assert rows(payloads_df) == ordered(
        (page_id, (html or "").encode()) for page_id, html in originals
    )
    index_df = build_payload_index(records_df).filter("record_type = 'revisit'")
    actual = rows(
        index_df.selectExpr("int(page_id)", "payload_bytes", "int(refers_to)")
    )
    assert actual == ordered(
        (page_id, len(html.encode()), original_id)
        for page_id, html, original_id in revisits
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, page_rows), str(archive_dir))


@pytest.mark.parametrize("step", [997, 30_000, 10**7])
def test_range_reads_return_each_record_once_regardless_of_payload(tmp_path, step):
    members = make_adversarial_members()
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(members))
    expected = [*map(gzip.decompress, members)]
    assert [member.content for member in read_in_ranges(path, step)] == expected


@pytest.mark.parametrize("step", [997, 30_000, 10**7])
def test_corrupt_member_is_reported_once_and_reading_resumes(tmp_path, step):
    members = make_adversarial_members()[:-1]
    path = tmp_path / "a.warc.gz"
    expected = [*map(gzip.decompress, members)]
    for corrupt_index in (5, len(members) - 1):
        members[corrupt_index], expected[corrupt_index] = (
            members[corrupt_index][:-9],
            None,
        )
    path.write_bytes(b"".join(members))
    assert [member.content for member in read_in_ranges(path, step)] == expected


def test_whole_file_gzip_is_reported_as_damaged(spark, tmp_path):
    records = gzip.decompress(make_gzip_member(b"a") + make_gzip_member(b"b"))
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(records))
    assert rows(read_archives(spark, str(tmp_path)).select("record_type")) == [
        ("damaged",)
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path)) == 0
    assert rows(build_payload_index(read_archives(spark, str(tmp_path)))) == []
