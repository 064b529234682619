"""Tests for cleansing video statistics and reloading deliveries."""

from collections import Counter

import pytest
from pyspark.sql.functions import day

from lakewright.cli import main
from lakewright.operators.columns import MissingColumnsError
from lakewright.operators.periods import split_by_time
from lakewright.plans.video.cleanse import CLEANSED_SCHEMA, cleanse_statistics
from lakewright.plans.video.deliveries import (
    DailyListTable,
    get_daily_list_rows,
    merge_latest,
)
from lakewright.plans.video.raw_files import RawFileCleanser
from lakewright.plans.video.sql import LATEST_VIDEOS
from lakewright.schemas import VIDEO_STATISTICS
from lakewright.sinks.catalog import write_table
from lakewright.sources.tables import read_partitions, read_table
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    make_df,
    get_physical_plan,
    write_files,
)

RAW_ROWS = [
    {
        "region": "ca",
        "comment_count": " 12\n",
        "description": "two\nlines",
        "trending_date": "no day",
    },
    {"region": "us", "comment_count": "1,204", "description": ""},
    {"region": "us", "comment_count": "1,204", "description": ""},
    *[{"region": region, "comment_count": "1"} for region in ("de", "gb ", "", None)],
]


@pytest.fixture
def raw_table(spark, database) -> str:
    write_table(
        make_df(spark, VIDEO_STATISTICS, RAW_ROWS),
        f"{database}.raw",
        "append",
        partition_by=["region"],
    )
    return f"{database}.raw"


def test_cleansing_appends_selected_regions_and_compaction_preserves_rows(
    spark, raw_table, tmp_path
):
    expected = Counter(
        [("ca", 12, "two\nlines", "no day"), *[("us", None, "", None)] * 2] * 2
    )
    assert (
        main(
            [
                "cleanse-statistics",
                f"--source-table={raw_table}",
                f"--target={tmp_path}",
            ]
        )
        == 0
    )
    cleansed_df = cleanse_statistics(spark, raw_table, str(tmp_path))
    assert cleansed_df.schema == CLEANSED_SCHEMA
    assert (
        to_multiset(
            cleansed_df, "region", "comment_count", "description", "trending_date"
        )
        == expected
    )

    assert main(["compact-statistics", f"--folder={tmp_path}"]) == 0
    assert [
        (file.parent.name, file.suffixes[-2]) for file in list_parquet_files(tmp_path)
    ] == [
        ("region=ca", ".snappy"),
        ("region=us", ".snappy"),
    ]
    assert (
        to_multiset(
            spark.read.parquet(str(tmp_path)),
            "region",
            "comment_count",
            "description",
            "trending_date",
        )
        == expected
    )


@pytest.mark.usefixtures("any_task_size")
def test_raw_csv_files_are_cleansed_once_and_malformed_records_quarantined(
    spark, database, tmp_path
):
    record = 'v1,24.01.03,"",,10,,"a|""b c""",5000000000,n/a, 1,12,,False,TRUE,,"two\r\nlines,\n one \\ value\r"'
    # The malformed records are synthetic test data.
    malformed_records = {
        "  ": "too_few_fields",
        f"{record},": "too_many_fields",
        'v2,"open\nv3,a\r\nv4,b\n': "open_quote",
    }
    raw_path = tmp_path / "raw"
    target_path = tmp_path / "target"
    command = [
        "cleanse-raw-files",
        f"--source-table={database}.raw",
        f"--target={target_path}",
    ]
    for region in ("us", "de"):
        write_files(
            raw_path / f"region={region}",
            {"_list 10:00.csv": f"header\r\n{record}\r\n"},
        )
    assert main([*command, f"--csv-folder={raw_path}"]) == 0

    write_files(
        raw_path / "region=ca",
        {"_list 10:00.csv": "\n".join(["header", record, *malformed_records])},
    )
    job = RawFileCleanser(spark, str(raw_path), str(target_path))
    job.write_records()
    assert job.cleansed().count() == 1
    for _ in ("restart", "next run"):
        assert main(command) == 0

    video_metadata = ("v1", "24.01.03", "", None, 10, None, 'a|"b c"')
    counts = (5_000_000_000, None, None, 12)
    expected_row = (
        *video_metadata,
        *counts,
        None,
        False,
        True,
        None,
        "two\r\nlines,\n one \\ value\r",
    )
    assert to_multiset(job.cleansed(), *CLEANSED_SCHEMA.names, "run_number") == Counter(
        [(*expected_row, "us", 1), (*expected_row, "ca", 2)]
    )
    expected = Counter(
        (record_no, *record_and_reason)
        for record_no, record_and_reason in enumerate(malformed_records.items(), 2)
    )
    assert to_multiset(job.quarantine(), "record_no", "record", "reason") == expected
    with pytest.raises(ValueError, match="raw CSV"):
        cleanse_statistics(spark, f"{database}.raw", str(target_path))


def test_region_filter_prunes_partitions(spark, raw_table):
    plan = get_physical_plan(read_partitions(spark, raw_table, "region", ["ca", "us"]))
    assert " IN (ca,us)]" in plan.partition("PartitionFilters")[2]


def test_cleansing_fails_when_mapped_column_is_missing(spark, database, tmp_path):
    write_table(
        make_df(spark, VIDEO_STATISTICS, RAW_ROWS).drop("likes"),
        f"{database}.raw",
        "append",
    )
    with pytest.raises(MissingColumnsError, match="likes"):
        cleanse_statistics(spark, f"{database}.raw", str(tmp_path))


def test_redelivery_overwrites_only_its_own_partition(spark, tmp_path):
    def make_delivery(ingested_at: str, trending_date: str, *video_ids: str):
        common_fields = {
            "region": "us",
            "trending_date": trending_date,
            "ingested_at": parse_timestamp(ingested_at),
        }
        return get_daily_list_rows(
            make_df(
                spark,
                VIDEO_STATISTICS,
                [common_fields | {"video_id": video_id} for video_id in video_ids],
            )
        )

    table = DailyListTable(spark, str(tmp_path))
    initial_df = make_delivery("2024-03-02", "24.01.03", "a", "b").union(
        make_delivery("2024-03-03", "24.02.03", "c")
    )
    table.apply(initial_df)
    unaffected_files = list_parquet_files(
        tmp_path / "lists/region=us/trending_day=2024-03-02"
    )
    for delivery_df in (make_delivery("2024-03-09", "24.01.03", "b", "b"), initial_df):
        table.apply(delivery_df)
    assert to_multiset(table.read().select(day("trending_day"), "video_id")) == Counter(
        [(1, "b"), (1, "b"), (2, "c")]
    )
    assert (
        unaffected_files
        and list_parquet_files(tmp_path / "lists/region=us/trending_day=2024-03-02")
        == unaffected_files
    )


def test_merge_latest_is_independent_of_delivery_order(spark, awkward, tmp_path):
    older_df, newer_df = split_by_time(
        read_table(spark, awkward, "video_statistics"), "ingested_at", ["2024-05-01"]
    )
    for delivery_df in (newer_df, older_df, older_df):
        videos_df = merge_latest(spark, str(tmp_path), delivery_df)
    assert_matches_sql(videos_df, awkward, LATEST_VIDEOS)
