"""Exact round-trip tests for the WARC record format, the content-addressed archive and standard WARC files."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from deskroute.llm.warc_archive import describe_pages, read_archive, write_archive
from deskroute.llm.warc_files import read_warc_files, write_warc_files
from deskroute.llm.warc_records import build_page_records
from deskroute.sources.inputs import create_small_df
from tests.llm.made_up import to_multiset, generate_long_row, with_conflicting_columns
from tests.support import read_parquet_rows

CAPTURED_AT = datetime(2026, 3, 4, 5, 6, 7, tzinfo=UTC)

# Synthetic pages covering heavily duplicated payloads, nulls, ties and text that resembles a WARC record.
PAGES = [
    *((i, f"https://example.org/{i}", "<p>copied</p>") for i in range(200)),
    (
        300,
        "https://example.org/é x\r\nWARC-Type: revisit",
        "<p>東京 😀</p>\r\n\r\nWARC/1.1\r\n",
    ),
    (301, None, None),
    (302, "", ""),
    (303, "https://example.org/tie", "twice"),
    (303, "https://example.org/tie", "twice"),
    (None, "https://example.org/no-id", "twice"),
    (None, "https://example.org/alone", "alone"),
    (304, "https://example.org/long", generate_long_row()[1]),
]


def build_warc_records(spark, pages: list[tuple], least_revisit_bytes: int = 0):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string, html string")
    )
    return build_page_records(pages_df, CAPTURED_AT, least_revisit_bytes)


def build_expected_records(least_revisit_bytes: int) -> list[tuple]:
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in PAGES
            if other_id is not None and (other_html or "") == (html or "")
        ]
        canonical_id = max(matching_ids, default=None)
        is_revisit = canonical_id != page_id and len(payload) >= least_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *(("revisit", canonical_id) if is_revisit else ("response", None)),
            )
        )
    return expected


def test_archive_restores_all_records_and_deduplicates_payloads(spark, tmp_path, joins):
    records_df = build_warc_records(spark, PAGES)
    write_archive(records_df, str(tmp_path))
    restored_df = read_archive(spark, str(tmp_path))
    assert to_multiset(restored_df.select("record")) == to_multiset(
        (header + payload + b"\r\n\r\n",) for header, payload in records_df.collect()
    )
    stored_payloads = sorted(
        (row["address"], row["payload"])
        for row in read_parquet_rows(tmp_path / "payloads")
    )
    unique_payloads = {(html or "").encode() for *_, html in PAGES}
    assert stored_payloads == sorted(
        (hashlib.sha256(payload).digest(), payload) for payload in unique_payloads
    )
    assert to_multiset(describe_pages(restored_df).drop("record_bytes")) == to_multiset(
        build_expected_records(0)
    )


def test_payloads_below_revisit_threshold_remain_response_records(spark, tmp_path):
    write_archive(
        build_warc_records(spark, PAGES, least_revisit_bytes=14), str(tmp_path)
    )
    assert to_multiset(
        describe_pages(read_archive(spark, str(tmp_path))).drop("record_bytes")
    ) == to_multiset(build_expected_records(14))
    assert len(read_parquet_rows(tmp_path / "payloads")) == 6


@pytest.mark.parametrize("damage", ["altered", "missing"])
def test_read_fails_on_corrupt_or_missing_payload(spark, tmp_path, damage):
    write_archive(build_warc_records(spark, PAGES[:1]), f"{tmp_path}/good")
    (tmp_path / "bad/payloads").mkdir(parents=True)
    (tmp_path / "bad/heads").symlink_to(tmp_path / "good/heads")
    # Deliberately corrupt the payload.
    payloads = pq.read_table(tmp_path / "good/payloads").set_column(
        1, "payload", pa.array([b"<p>forged</p>"])
    )
    pq.write_table(
        payloads if damage == "altered" else payloads[:0],
        tmp_path / "bad/payloads/0.parquet",
    )
    with pytest.raises(PySparkException, match="lacks an intact payload"):
        read_archive(spark, f"{tmp_path}/bad").collect()


def test_warc_files_follow_standard_and_round_trip(spark, tmp_path):
    records_df = build_warc_records(spark, PAGES)
    output_dir = tmp_path / "warc files"
    assert write_warc_files(records_df, str(output_dir)) == len(PAGES)
    assert to_multiset(read_warc_files(spark, str(output_dir))) == to_multiset(
        records_df
    )
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    headers = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        headers.append(dict(line.split(": ", 1) for line in lines))
        length = int(headers[-1]["Content-Length"])
        assert (
            version == "WARC/1.1"
            and remaining.startswith(b"HTTP/1.1 200")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
    responses = {
        fields["WARC-Record-ID"]: fields
        for fields in headers
        if fields["WARC-Type"] == "response"
    }
    for fields in headers:
        response = responses[fields.get("WARC-Refers-To", fields["WARC-Record-ID"])]
        assert response["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
        assert (
            fields["WARC-Date"] == "2026-03-04T05:06:07Z" and fields["WARC-Target-URI"]
        )
    with pytest.raises(FileExistsError):
        write_warc_files(records_df, str(output_dir))


def test_archive_preserves_third_party_records(spark, tmp_path):
    # Round-trip synthetic records, then add a deliberately truncated file.
    records = [
        b"WARC/1.0\r\nwarc-type:warcinfo\r\ncontent-length:  7\r\n\r\na\r\n\r\n\xff\x00\r\n\r\n",
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: 9\r\n\r\nGET /\r\n\r\n\r\n\r\n",
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(records))
    write_archive(read_warc_files(spark, f"{tmp_path}/in"), str(tmp_path))
    assert to_multiset(
        read_archive(spark, str(tmp_path)).select("record")
    ) == to_multiset(zip(records))
    (tmp_path / "in/b.warc").write_bytes(records[0][:-6])
    with pytest.raises(PySparkException, match="cut off"):
        read_warc_files(spark, f"{tmp_path}/in").collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_archive(build_warc_records(spark, []), str(tmp_path))
    assert describe_pages(read_archive(spark, str(tmp_path))).collect() == []
