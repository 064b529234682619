"""Test the group booking job from CSV files to the published table. The malformed records are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from lakewright.cli import main
from lakewright.plans.booking.datasets import MOVEMENT, REQUEST, BookingData
from lakewright.plans.booking.incremental import IncrementalGroupBooking, merge_requests
from lakewright.plans.booking.layers import (
    PUBLISHED_SCHEMA,
    Lake,
    build_group_bookings,
    land_export,
    refresh_group_booking,
)
from lakewright.plans.booking.sql import CURRENT_REQUESTS, GROUP_BOOKINGS
from tests.support import (
    assert_matches_sql,
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    get_physical_plan,
    write_files,
)

REQUESTS_CSV = """any,header
1,P1,WEB,AAA,BBB,2024-05-01,12,K1,CONFIRMED,2024-01-01 10:00:00,2024-01-01T11:00:00
2,P1,WEB,AAA,AAA,never,0,"",PENDING,2024-01-02 10:00:00

3,TOOLONG,WEB,AAA,BBB,2024-05-01,12,K3,PENDING,2024-01-03 10:00:00,
4,P1,WEB,AAA,CCC,2024-05-01,12,K4,PENDING,2024-01-04 10:00:00,
5,P1,WEB,AAA,BBB,2024-05-01,twelve,K5,PENDING,2024-01-05 10:00:00,
"""
MOVEMENTS_CSV = r"""id_request_movement,id_request,movement_date,movement,comments,movement_error_flag
10,1,2024-01-01 10:00:00,CREATED,"a, \"b\" \\ c",TRUE,surplus
11,1,soon,QUOTED,,false
20,2,2024-01-02 10:00:00,CREATED, padded ,t
30,3,2024-01-03 10:00:00,CREATED,,false
40,4,2024-01-04 10:00:00,CREATED,,false
50,5,2024-01-05 10:00:00,CREATED,,false
90,9,2024-01-09 10:00:00,CREATED,,false"""
AIRPORTS_CSV = "iata,icao,name,country\r\nAAA,XAAA,Alpha,X\r\nBBB,XBBB,Beta,Y\r\nBBB,XBBB,Bravo,Y\r\nCCC,,Gamma,Y\r\n"


@pytest.fixture
def exports(tmp_path) -> dict[str, str]:
    contents = {
        "requests": REQUESTS_CSV,
        "movements": MOVEMENTS_CSV,
        "airports": AIRPORTS_CSV,
    }
    return {
        name: write_files(tmp_path / name, {"part 1.csv": text, "none.csv": ""})
        for name, text in contents.items()
    }


def test_job_runs_end_to_end_and_is_idempotent(spark, database, exports, tmp_path):
    table = f"{database}.group_booking"
    lake_dir = tmp_path / "lake"
    options = [
        f"--{name}={value}"
        for name, value in {**exports, "lake": lake_dir, "table": table}.items()
    ]
    for extra_options in ([], ["--files=1"]):
        assert main(["group-booking", *options, *extra_options]) == 0
        assert spark.table(table).schema == PUBLISHED_SCHEMA
        assert to_multiset(
            spark.table(table),
            "id_request",
            "airport_name_destination",
            "booking",
            "comments",
            "movement_error_flag",
        ) == Counter(
            [
                (1, destination, "K1", 'a, "b" \\ c', True)
                for destination in ("Beta", "Bravo")
            ]
            + [(2, "Alpha", None, " padded ", None)]
        )
    assert len(list_parquet_files(lake_dir / "functional")) == 1
    assert to_multiset(Lake(spark, str(lake_dir)).row_counts(table)) == Counter(
        [
            *[
                ("landing", "request", 5),
                ("landing", "movement", 7),
                ("landing", "airport", 4),
            ],
            *[
                ("curated", "request", 3),
                ("curated", "movement", 6),
                ("curated", "airport", 3),
            ],
            *[("functional", "group_booking", 3), ("published", "group_booking", 3)],
        ]
    )
    assert main(["publish", f"--folder={exports['airports']}", f"--table={table}"]) == 0
    assert spark.table(table).count() == 3


def test_landing_preserves_every_record_and_its_source_file(spark, exports, tmp_path):
    landed_df = land_export(
        Lake(spark, str(tmp_path / "lake")), REQUEST, exports["requests"]
    )
    assert to_multiset(
        landed_df, "file_name", "id_request", "seats", "sent_date"
    ) == Counter(
        [
            ("part 1.csv", 1, 12, parse_timestamp("2024-01-01 11:00")),
            ("part 1.csv", 2, 0, None),
            ("part 1.csv", 5, None, None),
        ]
        + [("part 1.csv", request_id, 12, None) for request_id in (3, 4)]
    )


def test_failure_before_publish_preserves_previous_table(
    spark, database, awkward, tmp_path
):
    table = f"{database}.group_booking"
    lake = Lake(spark, str(tmp_path))
    landed = BookingData.landed(spark, awkward)
    initial_data = landed._replace(movements=landed.movements.where("id_request > 7"))
    rows_before = to_multiset(refresh_group_booking(initial_data, lake, table))
    attempts = []

    def fail_after_functional_layer(layer: str) -> None:
        if layer == "functional":
            attempts.append(layer)
            raise OSError("made to fail")

    with pytest.raises(OSError, match="made to fail"):
        refresh_group_booking(
            landed,
            lake,
            table,
            retry_delay_seconds=0,
            on_layer_written=fail_after_functional_layer,
        )
    assert len(attempts) == 2
    assert rows_before and to_multiset(spark.table(table)) == rows_before
    assert to_multiset(refresh_group_booking(landed, lake, table)) == to_multiset(
        build_group_bookings(*landed.validated())
    )


def test_curated_and_quarantined_rows_add_up_to_input(spark, awkward, tmp_path):
    landed_df = MOVEMENT.landed(spark, awkward)
    curated_df, quarantine_df = Lake(spark, str(tmp_path)).curate_with_quarantine(
        MOVEMENT, landed_df
    )
    assert to_multiset(curated_df) + to_multiset(
        quarantine_df, *landed_df.columns
    ) == to_multiset(landed_df)


def test_incremental_loads_append_and_are_idempotent(spark, awkward, tmp_path):
    table = IncrementalGroupBooking(spark, str(tmp_path))
    requests, movements, airports = BookingData.landed(spark, awkward)
    late_predicate = "coalesce(id_request % 2 = 0, true)"
    table.load(
        1,
        BookingData(
            requests.where(f"NOT {late_predicate}"),
            movements.where("movement_error_flag"),
            airports,
        ),
    )
    first_batch_files = list_parquet_files(tmp_path / "functional")
    second_batch = BookingData(
        requests.where(late_predicate),
        movements.where("movement_error_flag IS NOT TRUE"),
        airports,
    )

    table.load(2, second_batch)
    Path(tmp_path, "functional/group_booking/batch_no=2/_SUCCESS").unlink()
    with pytest.raises(ValueError, match="load 2 stopped"):
        table.load(3, second_batch)
    for _ in ("restart", "repetition"):
        table.load(2, second_batch)
    assert set(first_batch_files) < set(list_parquet_files(tmp_path / "functional"))
    assert_matches_sql(table.functional.read(), awkward, GROUP_BOOKINGS)


def test_merges_are_order_independent(spark, awkward, tmp_path):
    landed_df = REQUEST.landed(spark, awkward)
    newer_df = landed_df.where("sent_date >= '2024-07-01'")
    older_df = landed_df.where("sent_date < '2024-07-01' OR sent_date IS NULL")
    for batch in (newer_df, older_df, older_df):
        current_df = merge_requests(spark, str(tmp_path), batch)
    assert_matches_sql(current_df, awkward, CURRENT_REQUESTS)


def test_plan_pushes_down_filters_and_avoids_single_partition(spark, sample):
    plan = get_physical_plan(
        build_group_bookings(*BookingData.landed(spark, sample).validated())
    )
    assert "GreaterThanOrEqual(seats,0)" in plan
    assert "wikipedia" not in plan and "sent_date" not in plan
    assert "SinglePartition" not in plan
