"""Verify that streaming output is unaffected by a failure between a batch write and its checkpoint commit."""

import json
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakewright import schemas
from lakewright.cli import main
from lakewright.sources.files import stream_files
from lakewright.sources.tables import stream_parquet
from lakewright.streaming import booking, categories, shop, video
from lakewright.streaming.job import StreamJob
from tests.support import (
    make_arrow_table,
    parse_timestamp,
    to_multiset,
    list_parquet_files,
    write_files,
)

NOON = parse_timestamp("2024-03-10 12:00")


def write_input_batch(folder, schema, rows) -> str:
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return str(folder)


def stop_and_restart(job: StreamJob, stream_df) -> None:
    original_write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id: int) -> None:
        original_write_batch(batch_df, batch_id)
        raise OSError("made to fail")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(job, "write_batch", write_then_fail)
        job.catch_up(stream_df)
    job.catch_up(stream_df)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on input batches, fails and replays the second, and returns the result."""

    def run_batches(job: StreamJob, schema, *batches):
        for batch_index, rows in enumerate(batches):
            stream_df = stream_parquet(
                spark, write_input_batch(tmp_path / "inbox", schema, rows), schema
            )
            if batch_index == 1:
                stop_and_restart(job, stream_df)
            else:
                job.catch_up(stream_df)
        return job.result()

    return run_batches


def at_minute(minutes: float):
    return NOON + timedelta(minutes=minutes)


def make_movement(
    minutes: float,
    request: int | None = 1,
    step: str | None = "SYNC",
    failed: bool | None = None,
) -> tuple:
    return (1, request, at_minute(minutes), step, None, failed)


def test_booking_join_handles_either_side_arriving_first(spark, root, tmp_path):
    def make_request(request_id: int) -> dict:
        route = {"airport_origin": "AAA", "airport_destination": "AAA"}
        return {
            "id_request": request_id,
            "pos": "P",
            "seats": 1,
            "request_date": NOON,
            **route,
        }

    airports_path = write_input_batch(
        tmp_path / "airports", schemas.AIRPORTS, [("AAA",) * 8]
    )
    requests_path = write_input_batch(
        tmp_path / "requests", schemas.BOOKING_REQUESTS, [make_request(1)]
    )
    movements_path = write_input_batch(
        tmp_path / "movements",
        schemas.BOOKING_MOVEMENTS,
        [make_movement(0, 1), make_movement(1, 2)],
    )
    folders = {
        "requests": requests_path,
        "movements": movements_path,
        "airports": airports_path,
        "root": root,
    }
    assert (
        main(
            [
                "stream-group-booking",
                *[f"--{name}={folder}" for name, folder in folders.items()],
            ]
        )
        == 0
    )

    write_input_batch(
        tmp_path / "requests",
        schemas.BOOKING_REQUESTS,
        [make_request(2), make_request(1)],
    )
    write_input_batch(
        tmp_path / "movements",
        schemas.BOOKING_MOVEMENTS,
        [make_movement(2, 1), make_movement(3, 9)],
    )
    job = booking.GroupBookingStream(spark, root, spark.read.parquet(airports_path))
    events_df = booking.booking_events(
        stream_parquet(spark, requests_path, schemas.BOOKING_REQUESTS),
        stream_parquet(spark, movements_path, schemas.BOOKING_MOVEMENTS),
    )
    stop_and_restart(job, events_df)
    assert to_multiset(job.result(), "id_request", "movement_date") == Counter(
        {(1, at_minute(0)): 2, (1, at_minute(2)): 2, (2, at_minute(1)): 1}
    )


def test_duplicates_are_dropped_regardless_of_lateness(spark, root, run):
    job = booking.MovementDedup(spark, root)
    next_year_movement = make_movement(365 * 24 * 60)
    first_batch = [make_movement(0, step=None), make_movement(0, step=None)]
    second_batch = [
        next_year_movement,
        make_movement(0, step=""),
        make_movement(0, request=None),
    ]
    result_df = run(
        job,
        schemas.BOOKING_MOVEMENTS,
        first_batch,
        second_batch,
        [*first_batch, next_year_movement],
    )
    assert to_multiset(result_df) == Counter([first_batch[0], *second_batch[:2]])
    assert to_multiset(job.quarantine.read(), "failed_rule") == Counter(
        [("id_request_required",)]
    )


def test_late_errors_are_counted_in_event_time_windows(spark, root, run):
    batches = (
        [make_movement(0, failed=True), make_movement(60)],
        [make_movement(14, failed=True)],
        [make_movement(0, failed=True)],
    )
    error_rates_df = run(
        booking.HourlyErrorRate(spark, root), schemas.BOOKING_MOVEMENTS, *batches
    )
    assert to_multiset(error_rates_df) == Counter(
        [
            (at_minute(start), at_minute(start + 60), 3, 3, 1.0, True)
            for start in (-45, -30, -15, 0)
        ]
        + [
            (at_minute(start), at_minute(start + 60), 1, 0, 0.0, False)
            for start in (15, 30, 45, 60)
        ]
    )


def test_out_of_order_movement_does_not_overwrite_latest_state(spark, root, run):
    batches = (
        [make_movement(5), make_movement(5, 2, None)],
        [make_movement(9, step="CONFIRMED")],
        [make_movement(1, failed=True)],
    )
    states_df = run(
        booking.RequestState(spark, root), schemas.BOOKING_MOVEMENTS, *batches
    )
    assert to_multiset(states_df) == Counter(
        [
            (1, 3, 1, at_minute(1), at_minute(9), 1, "CONFIRMED", True),
            (2, 1, 0, at_minute(5), at_minute(5), 1, None, False),
        ]
    )


def test_late_movement_merges_two_sessions(spark, root, run):
    first_batch = [
        make_movement(0),
        make_movement(60),
        make_movement(90.01),
        make_movement(0, 2),
    ]
    batches = first_batch, [make_movement(30, failed=True)], [make_movement(45)]
    sessions_df = run(
        booking.RequestSessions(spark, root), schemas.BOOKING_MOVEMENTS, *batches
    )
    assert to_multiset(sessions_df) == Counter(
        [
            (1, at_minute(0), at_minute(60), 4, 1),
            (1, at_minute(90.01), at_minute(90.01), 1, 0),
            (2, at_minute(0), at_minute(0), 1, 0),
        ]
    )


def test_sales_files_are_deduplicated_by_case_insensitive_name(spark, root, tmp_path):
    def make_sales_csv(order_number: str) -> str:
        return f"header\n1/2/2025,,{order_number},,,,,\n"

    # The file with an unclosed quote is synthetic test data.
    inbox_path = write_files(
        tmp_path / "inbox",
        {
            "Sales_1.csv": make_sales_csv("A"),
            "Sales_2.csv": make_sales_csv("B") + '"cut',
        },
    )
    ledger_path = write_input_batch(
        tmp_path / "ledger", schemas.LOAD_LEDGER, [("SALES_0.CSV", None, None)]
    )
    assert (
        main(
            [
                "stream-sales-files",
                f"--input={inbox_path}",
                f"--ledger={ledger_path}",
                f"--root={root}",
            ]
        )
        == 0
    )

    new_files = {f"sales_{i}.csv": make_sales_csv(f"C{i}") for i in range(4)} | {
        "products_1.csv": make_sales_csv("D")
    }
    write_files(tmp_path / "inbox", new_files, 1_700_000_100)
    job = shop.SalesFileStaging(spark, root, spark.read.parquet(ledger_path))
    stop_and_restart(job, stream_files(spark, inbox_path))
    assert to_multiset(job.result(), "file_name", "ordernumber") == Counter(
        [("Sales_1.csv", "A"), ("sales_3.csv", "C3")]
    )
    assert to_multiset(job.ledger.read(), "filename") == Counter(
        [("sales_1.csv",), ("sales_3.csv",)]
    )
    quarantined_files = to_multiset(
        job.quarantine.read(), "file_name", "status", "content"
    )
    assert quarantined_files == Counter(
        [("Sales_2.csv", "malformed", make_sales_csv("B") + '"cut')]
    )


def test_late_sale_updates_revenue_for_its_order_date(spark, root, run, tmp_path):
    def make_sale(
        day: int, territory_key: int | None, product_key: int, quantity: int
    ) -> dict:
        return dict(
            orderdate=date(2024, 1, day),
            territorykey=territory_key,
            productkey=product_key,
            orderquantity=quantity,
        )

    products = [{"productkey": 1, "productprice": Decimal("2.50")}]
    products = write_input_batch(tmp_path / "products", schemas.SHOP_PRODUCTS, products)
    territories_path = write_input_batch(
        tmp_path / "territories",
        schemas.SHOP_TERRITORIES,
        [(1, "North", "Xland", None)],
    )
    job = shop.DailyRevenue(
        spark, root, spark.read.parquet(products), spark.read.parquet(territories_path)
    )
    run(
        job,
        schemas.SHOP_SALES,
        [make_sale(1, 1, 1, 3), make_sale(9, None, 1, 1)],
        [make_sale(9, None, 7, 2)],
    )

    inbox_path = write_input_batch(
        tmp_path / "inbox", schemas.SHOP_SALES, [make_sale(1, 1, 1, -1)]
    )
    folders = {
        "input": inbox_path,
        "products": products,
        "territories": territories_path,
        "root": root,
    }
    assert (
        main(
            [
                "stream-daily-revenue",
                *[f"--{name}={folder}" for name, folder in folders.items()],
            ]
        )
        == 0
    )
    assert to_multiset(job.result()) == Counter(
        [
            (date(2024, 1, 1), 1, "Xland", 2, 2, 5, 0),
            (date(2024, 1, 9), None, None, 2, 3, Decimal("2.5"), 1),
        ]
    )


def make_video_row(
    video_id: str, views: int, delay_hours: float, region: str = "us"
) -> dict:
    ingested_at = parse_timestamp("2024-03-01") + timedelta(hours=delay_hours)
    return dict(
        region=region,
        trending_date="24.01.03",
        video_id=video_id,
        views=views,
        ingested_at=ingested_at,
    )


def test_rows_after_grace_period_are_routed_to_late_rows(spark, root, run):
    job = video.DailyTotals(spark, root)
    boundary_rows = [make_video_row("a", 15, 71.9), make_video_row("c", 5, 72)]
    batches = (
        [make_video_row("a", 10, 30), make_video_row("b", -1, 30)],
        boundary_rows,
        [make_video_row("a", 99, 99)],
    )
    assert to_multiset(run(job, schemas.VIDEO_STATISTICS, *batches)) == Counter(
        [("us", date(2024, 3, 1), 2, 15, 0)]
    )
    assert to_multiset(job.late_rows.read(), "video_id", "views") == Counter(
        [("c", 5), ("a", 99)]
    )


def test_cleansing_resumes_from_bookmark(spark, root, run, tmp_path):
    job = video.BookmarkedCleansing(spark, root)
    run(
        job,
        schemas.VIDEO_STATISTICS,
        [make_video_row("a", 1, 0), make_video_row("a", 1, 0, "de")],
        [make_video_row("a", 2, 0)] * 2,
    )
    assert (
        main(
            [
                "stream-cleanse-statistics",
                f"--input={tmp_path / 'inbox'}",
                f"--root={root}",
            ]
        )
        == 0
    )
    assert to_multiset(job.run_report()) == Counter(
        [(1, "us", "24.01.03", 1, 1, 1), (2, "us", "24.01.03", 2, 1, 4)]
    )


def test_each_document_version_is_flattened_once(spark, database, root, run):
    body = json.dumps({"items": [{"id": "1"}, {"id": "1"}]})
    doc_v1 = ("a+b%2FUS.json", at_minute(0), body)
    doc_v2 = ("a+b%2FUS.json", at_minute(1), body)
    malformed_doc = ("x", at_minute(0), "{")
    job = categories.CategoryArrivals(spark, root, f"{database}.items")
    items_df = run(
        job,
        schemas.CATEGORY_DOCUMENTS,
        [doc_v1, doc_v1],
        [doc_v1, malformed_doc, doc_v2],
        [malformed_doc],
    )
    assert to_multiset(items_df, "decoded_key", "arrived_at", "item_no") == Counter(
        ("a b/US.json", at_minute(minutes), item_no)
        for minutes in (0, 1)
        for item_no in (1, 2)
    )
    assert to_multiset(job.failures(), "object_key", "error") == Counter(
        [("x", "invalid_json")]
    )


@pytest.mark.parametrize(
    ("mode", "kept"),
    [("append", "abcde"), ("overwrite", "c"), ("overwrite_partitions", "bce")],
)
def test_schema_evolution_and_late_notifications_in_each_write_mode(
    spark, database, root, run, tmp_path, mode, kept
):
    def make_document(object_key: str, minutes: int, *items: dict) -> tuple:
        return object_key, at_minute(minutes), json.dumps({"items": items})

    def make_job() -> categories.CategoryArrivals:
        return categories.CategoryArrivals(
            spark, root, table_name, mode, path=str(tmp_path / "target"), evolving=True
        )

    table_name = f"{database}.items"
    first_batch = [
        make_document("US_1", 5, {"id": "a", "rank": 1}),
        make_document("CA_1", 6, {"id": "b"}),
    ]
    second_batch = [
        make_document("US_1", 9, {"id": "c", "rank": "high", "more": {"Flag": True}}),
        make_document("CA_1", 10),
    ]
    late_batch = [
        *first_batch,
        make_document("US_2", 7, {"id": "d"}),
        make_document("_x", 0, {"id": "e"}),
        ("US_1", at_minute(11), "{"),
    ]
    run(make_job(), schemas.CATEGORY_DOCUMENTS, first_batch, second_batch, late_batch)
    spark.sql(f"DROP TABLE {table_name}")

    fields_by_id = {"a": ("1", None), "c": ("high", "true")}
    expected = Counter(
        (item_id, *fields_by_id.get(item_id, (None, None))) for item_id in kept
    )
    assert to_multiset(make_job().result(), "id", "rank", "more_flag") == expected
    assert list_parquet_files(tmp_path / "target")


def test_documents_are_ingested_from_files(spark, database, root, tmp_path):
    inbox_path = write_files(
        tmp_path / "inbox",
        {f"{region}_ids.json": '{"items": [{"id": 7}]}' for region in ("CA", "US")},
    )
    options = [
        f"--input={inbox_path}",
        f"--table={database}.items",
        f"--root={root}",
        "--files-per-batch=1",
    ]
    assert main(["stream-categories", *options]) == 0
    assert to_multiset(
        spark.table(f"{database}.items"), "object_key", "id", "batch_no"
    ) == Counter([("CA_ids.json", "7", 0), ("US_ids.json", "7", 1)])
