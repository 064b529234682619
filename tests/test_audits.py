"""Test that the audits detect data quality issues. Full-table results are compared with SQL elsewhere."""

from collections import Counter

from pyspark.sql.functions import month

from lakewright import schemas
from lakewright.operators.keys import summarize_foreign_key, summarize_primary_key
from lakewright.plans.booking.datasets import BookingData
from lakewright.plans.booking.layers import build_group_bookings
from lakewright.plans.booking.quality import reconcile_movements
from lakewright.plans.warehouse.audits import find_resent_files
from tests.support import parse_timestamp, to_multiset, make_df


def test_counts_null_duplicate_and_orphan_keys(spark):
    order_lines = make_df(
        spark,
        "order_id int, line int",
        [(1, 1), (1, 2), (1, 2), (9, None), (9, 1), (None, 1)],
    )
    orders = make_df(spark, "id int", [(1,), (1,), (2,), (None,)])
    assert to_multiset(
        summarize_primary_key(order_lines, ["order_id", "line"])
    ) == Counter([(6, 4, 3, '["1","2"]')])
    assert to_multiset(
        summarize_foreign_key(order_lines, "order_id", orders, "id")
    ) == Counter([(6, 2, 1, "9")])


def test_month_with_missing_rows_fails_reconciliation(spark, awkward):
    landed = BookingData.landed(spark, awkward)
    written_df = build_group_bookings(*landed.validated()).where(
        month("movement_date") != 7
    )
    unbalanced_df = reconcile_movements(landed, written_df).where("NOT balanced")
    assert to_multiset(
        unbalanced_df.select(month("movement_month"), "written")
    ) == Counter([(7, 0)])


def test_only_files_with_records_count_as_resent(spark):
    early = parse_timestamp("2025-01-01")
    late = parse_timestamp("2025-01-02")
    files = [
        ("b.csv", "shop", early, "header\n1"),
        ("B.csv", "shop", late, "header\n1"),
        ("a.csv", "shop", late, "header\n1"),
        ("other_feed.csv", "airport", late, "header\n1"),
        ("other_ending.csv", "shop", late, "header\n1\n"),
        *[(f"bare_{i}.csv", "shop", late, "\r\nheader\r\n\n") for i in (1, 2)],
    ]
    resent_df = find_resent_files(make_df(spark, schemas.INBOX_FILES, files))
    assert to_multiset(resent_df, "file_name", "original_file", "same_name") == Counter(
        [("B.csv", "b.csv", True), ("a.csv", "b.csv", False)]
    )
