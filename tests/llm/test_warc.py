"""Test WARC archives by reading them back with both the library and an independent parser."""

import hashlib
import io
import uuid
from collections import Counter

import pyarrow as pa
import pytest
import zstandard

from lakewright.llm import queries, sql, warc
from lakewright.llm.seekable_zstd import FrameReader, write_frames
from lakewright.runtime.sizes import ROWS_PER_TASK_SETTING
from lakewright.session import setting
from tests.llm.support import run_corpus_sql, generate_prose, with_extra_columns
from tests.support import to_multiset, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic page content that looks like a WARC record header.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 7\r\nContent-Length: 3\r\n\r\n"
)
# Pairs of (page, ID of the original page if a revisit record is expected).
EDGE_CASE_PAGES = [
    ((9, "http://a.example/9", "é" * 50), 3),
    ((3, "http://a.example/é", "é" * 50), None),
    ((3, "http://a.example/é", "é" * 50), None),
    ((4, None, "é" * 50), 3),
    ((4, None, "é" * 50), 3),
    ((None, "", "é" * 50), None),
    ((10, "http://b.example/", "x" * 99), None),
    ((11, "http://b.example/", "x" * 99), None),
    ((12, "http://c.example/\r\nPage-ID: 1", None), None),
    ((13, "http://c.example/", ""), None),
    ((14, "http://d.example/", FAKE_WARC_HEADER), None),
    ((-15, "http://e.example/", generate_prose(0, 100_000)), None),
    *[
        ((100 + i, "http://hot.example/", "h" * 200), 100 if i else None)
        for i in range(60)
    ],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = with_extra_columns(
        make_df(spark, PAGES_SCHEMA, [page for page, _ in EDGE_CASE_PAGES]),
        "digest",
        "payload",
        "original",
    )
    with setting(spark, ROWS_PER_TASK_SETTING, "5"), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        warc.write_archive(
            pages, str(archive_dir), frame_bytes=1500, bundle_bytes=20_000
        )
    return archive_dir


def test_edge_case_pages_round_trip(spark, archive):
    expected = Counter()
    for (page_id, url, html), original_id in EDGE_CASE_PAGES:
        payload = (html or "").encode()
        url = url and url.replace("\r\n", "%0D%0A")
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected[
            page_id,
            url,
            record_type,
            original_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            stored_payload,
        ] += 1
    columns = [
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    ]
    assert to_multiset(warc.read_archive(spark, str(archive)), *columns) == expected


def test_sequential_reader_finds_valid_records(archive):
    records = []
    bundles = list(archive.glob("*.warc.zst"))
    for bundle in bundles:
        remaining = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle.read_bytes(), read_across_frames=True)
            .read()
        )
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            records.append(dict(line.split(": ", 1) for line in lines))
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert version == "WARC/1.1" and remaining.startswith(b"\r\n\r\n")
            remaining = remaining[4:]
    assert len(bundles) > 1 and len(records) == len(EDGE_CASE_PAGES)
    responses = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert all(uuid.UUID(record_id.strip("<>")).version == 8 for record_id in responses)
    for revisit in (record for record in records if record["WARC-Type"] == "revisit"):
        assert (
            responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
            == revisit["WARC-Payload-Digest"]
        )


def test_lookup_by_record_id(spark, archive):
    index = warc.read_index(spark, str(archive))
    (revisit,) = warc.read_archive(
        spark, str(archive), index.where("page_id = 159")
    ).collect()
    filtered_index = index.where(index.record_id == revisit.refers_to_record)
    assert to_multiset(
        warc.read_archive(spark, str(archive), filtered_index), "page_id", "payload"
    ) == {(100, b"h" * 200): 1}


def test_corrupt_frame_is_detected_and_other_frames_stay_readable():
    stream = io.BytesIO()
    write_frames(stream, [b"first frame", b"second", b"third"])
    # Deliberately corrupt the first frame.
    reader = FrameReader(pa.BufferReader(stream.getvalue().replace(b"first", b"worst")))
    assert (len(reader), reader.read(2), reader.read(1)) == (3, b"third", b"second")
    with pytest.raises(zstandard.ZstdError):
        reader.read(0)
    with pytest.raises(ValueError):
        FrameReader(pa.BufferReader(stream.getvalue()[:-2]))


@pytest.mark.usefixtures("tiny_tasks")
def test_heavily_duplicated_rows_each_produce_one_record(spark, tmp_path):
    pages = make_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "http://a.example/", "h" * 200) for page_id in (None, 1, 2)] * 40,
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        warc.write_archive(pages, str(tmp_path))
    records = to_multiset(
        warc.read_archive(spark, str(tmp_path)), "page_id", "record_type", "refers_to"
    )
    assert records == {
        (None, "response", None): 40,
        (1, "response", None): 40,
        (2, "revisit", 1): 40,
    }


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert warc.read_archive(spark, str(tmp_path)).collect() == []


def test_query_matches_sql(spark, sample):
    assert to_multiset(queries.warc_round_trip(spark, sample)) == Counter(
        run_corpus_sql(sample, sql.ARCHIVED_PAGES)
    )
