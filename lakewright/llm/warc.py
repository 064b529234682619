"""Read and write web archives (WARC 1.1) as seekable Zstandard bundles.

An archive is a folder of ``*.warc.zst`` bundles and a Parquet ``index`` that maps each record id to its bundle,
frame and offset within the frame. Spark serializes and parses the records; Python only writes and reads the frames.
Readers use only indexed bundles, and Spark commits the index last, so failed tasks do not affect the result.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    isnotnull,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from lakewright.llm import arrays, seekable_zstd
from lakewright.operators.skew import salted_join
from lakewright.runtime import filesystem, tasks
from lakewright.runtime.workspace import materialize, scratch_scope
from lakewright.session import get_shuffle_partitions

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"

_LINE_END, _BLOCK_END = "\r\n", "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 64 << 20,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new ``folder``, timestamped with ``captured_at`` (default: now).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records that refer to it and store no payload. Records are grouped into
    frames and bundles of about the given uncompressed sizes. They are never split, so a large one enlarges its frame.

    Null HTML becomes an empty payload. A null URL is written as ``about:invalid`` and read back as null, and line
    breaks in a URL are percent-encoded. A page with a null id is always a response. Rows with the same id and payload
    each get a record, with the same type and record id. Other columns are ignored, and empty input produces an
    empty archive.
    """
    spark = pages.sparkSession
    tasks.ship_library(spark)
    folder = filesystem.ensure_empty_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = regexp_replace(
        regexp_replace(coalesce(url_column, lit(_PLACEHOLDER_URL)), "\r", "%0D"),
        "\n",
        "%0A",
    )
    payload = coalesce(html_column, lit("")).cast("binary")
    captures = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        url.alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bundle in arrays.rebatch_by_bytes(batches, "record", bundle_bytes):
            yield _write_bundle(bundle, folder, frame_bytes)

    with scratch_scope(spark):
        revisits = _find_revisits(
            captures.where(F.length("payload") >= min_revisit_bytes)
        )
        records = salted_join(
            captures, revisits, ["page_id", "digest"], "left", salt_by=["url"]
        ).select(
            _build_record_id("page_id").alias("record_id"),
            "page_id",
            _build_record(warc_date).alias("record"),
        )
        records.mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index of record locations; see ``INDEX_SCHEMA``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, index_entries: DataFrame | None = None
) -> DataFrame:
    """Read all records in an archive, or just those in ``index_entries``, fetching only the required frames.

    The columns are parsed from the records: ``record_id``, ``record_type``, ``page_id``, ``url``, ``captured_at``,
    ``payload_bytes`` and ``payload_digest`` (both for the full payload), and ``payload`` (null for a revisit).
    Revisits also have the original response's page id in ``refers_to`` and its record id in ``refers_to_record``.
    """
    tasks.ship_library(spark)
    folder = filesystem.qualify_path(spark, folder)

    def fetch_records(entries: pa.Table) -> pa.Table:
        frames, offsets, lengths = (
            entries[name].to_pylist() for name in ("frame", "offset", "length")
        )
        with tasks.open_file(f"{folder}/{entries['bundle'][0].as_py()}") as file:
            reader = seekable_zstd.FrameReader(file)
            contents = {frame: reader.read(frame) for frame in sorted(set(frames))}
        spans = zip(frames, offsets, lengths, strict=True)
        return pa.table(
            {
                "record": [
                    contents[frame][offset : offset + length]
                    for frame, offset, length in spans
                ]
            }
        )

    index_entries = (
        read_index(spark, folder) if index_entries is None else index_entries
    )
    frame_group = floor(col("frame") / _FRAMES_PER_READ).alias("stretch")
    locations = index_entries.select("bundle", frame_group, "frame", "offset", "length")
    # Index entries are much smaller than their records, so Spark must not coalesce these partitions by size.
    repartitioned = locations.repartition(
        get_shuffle_partitions(spark), "bundle", "stretch"
    )
    return _parse_records(
        repartitioned.groupBy("bundle", "stretch").applyInArrow(
            fetch_records, "record binary"
        )
    )


def _find_revisits(captures: DataFrame) -> DataFrame:
    """Return each revisit's ``page_id``, ``digest`` and ``original`` page id, without shuffling payloads."""
    digests = materialize(
        captures.where(isnotnull("page_id")).select("page_id", "digest"), "digests"
    )
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    originals = id_ranges.where(col("original") < col("last")).drop("last")
    duplicates = salted_join(digests, originals, ["digest"]).where(
        col("page_id") > col("original")
    )
    return materialize(duplicates.distinct(), "revisits")


def _build_record_id(id_column: str) -> Column:
    """Derive a deterministic UUIDv8 from the page id and payload digest, so a revisit can reference its response."""
    hash_hex = sha2(concat_ws(":", id_column, "digest"), 256)
    return regexp_replace(
        hash_hex, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _build_record(warc_date: str) -> Column:
    is_revisit = isnotnull("original")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _build_record_id("original")),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": col("original"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(stored_payload),
    }
    return concat(
        _build_header("WARC/1.1", warc_fields),
        http_header,
        stored_payload,
        lit(_BLOCK_END.encode()),
    )


def _build_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header and its trailing blank line to bytes, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws(_LINE_END, lit(start_line), *lines), lit(_BLOCK_END)).cast(
        "binary"
    )


def _write_bundle(
    records: pa.RecordBatch, folder: str, frame_bytes: int
) -> pa.RecordBatch:
    """Write a bundle and return its index entries. It is named by content hash, so task attempts cannot conflict."""
    data, offsets = arrays.unpack_binary(records["record"])
    frames = arrays.balanced_slices(np.diff(offsets), frame_bytes)
    bundle_name = f"{xxhash.xxh3_128_hexdigest(data)}.warc.zst"
    with tasks.create_file(f"{folder}/{bundle_name}") as stream:
        seekable_zstd.write_frames(
            stream,
            (data[offsets[frame.start] : offsets[frame.stop]] for frame in frames),
        )

    frame_starts = np.array([frame.start for frame in frames])
    frame_indices = np.repeat(
        np.arange(len(frames), dtype=np.int32),
        np.diff(frame_starts, append=len(records)),
    )
    return pa.record_batch(
        {
            "record_id": records["record_id"],
            "page_id": records["page_id"],
            "bundle": pa.repeat(bundle_name, len(records)),
            "frame": frame_indices,
            "offset": offsets[:-1] - offsets[frame_starts][frame_indices],
            "length": np.diff(offsets),
        }
    )


def _parse_records(records: DataFrame) -> DataFrame:
    def get_header(name: str) -> Column:
        return get(regexp_extract_all("heads", lit(f"\n{name}: ([^\r]*)")), 0)

    with_headers = records.withColumn(
        "heads", substring_index(col("record").cast("string"), _BLOCK_END, 2)
    )
    payload_offset = octet_length("heads") + len(_BLOCK_END)
    payload = col("record").substr(
        payload_offset + 1, F.length("record") - payload_offset - len(_BLOCK_END)
    )
    return with_headers.select(
        get_header("WARC-Record-ID").alias("record_id"),
        get_header("WARC-Type").alias("record_type"),
        get_header("Page-ID").cast("bigint").alias("page_id"),
        nullif(get_header("WARC-Target-URI"), lit(_PLACEHOLDER_URL)).alias("url"),
        get_header("WARC-Date").cast("timestamp").alias("captured_at"),
        substring_index("heads", "\nContent-Length: ", -1)
        .cast("bigint")
        .alias("payload_bytes"),
        substring_index(get_header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        when(get_header("WARC-Type") == "response", payload).alias("payload"),
        get_header("Refers-To-Page-ID").cast("bigint").alias("refers_to"),
        get_header("WARC-Refers-To").alias("refers_to_record"),
    )
