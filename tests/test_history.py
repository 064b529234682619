"""Tests that the cost of processing a batch scales with batch size rather than history size."""

from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from lakewright import schemas
from lakewright.runtime import filesystem
from lakewright.schemas import INT, STRING, schema_of
from lakewright.session import setting
from lakewright.sinks.batches import BatchFolder
from lakewright.sinks.history import SortedBatchStore, build_key_pruning_filter
from lakewright.sources.tables import create_empty_dataframe
from lakewright.streaming import booking, categories, shop
from tests.support import to_multiset, list_parquet_files, make_df

SCHEMA = schema_of(id=INT, name=STRING)
TIMESTAMP_EXPR = "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, int(id))"


@pytest.fixture
def large_scale(spark) -> Iterator[None]:
    """Simulate large tables with many row groups and no automatic broadcast joins; make Hadoop count all bytes read."""
    with (
        setting(spark, "parquet.block.row.count.limit", "5000"),
        setting(spark, "parquet.hadoop.vectored.io.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def measure_bytes_read(spark, action: Callable[[], None]) -> int:
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics().get(
            "file"
        )
    )
    bytes_before = storage_stats.getLong("bytesRead")
    action()
    return storage_stats.getLong("bytesRead") - bytes_before


def movements(ids: DataFrame) -> DataFrame:
    columns = [
        "id AS id_request_movement",
        "id AS id_request",
        f"{TIMESTAMP_EXPR} AS movement_date",
    ]
    return ids.selectExpr(*columns, "md5(string(id)) AS comments").to(
        schemas.BOOKING_MOVEMENTS
    )


def booking_events(ids: DataFrame) -> DataFrame:
    columns = [
        "id AS id_request",
        "'P' AS pos",
        "1 AS seats",
        f"{TIMESTAMP_EXPR} AS request_date",
    ]
    requests_df = ids.selectExpr(
        *columns,
        "md5(string(id)) booking",
        "'A' airport_origin",
        "'A' airport_destination",
    )
    return booking.booking_events(
        requests_df.to(schemas.BOOKING_REQUESTS), movements(ids)
    )


def notifications(ids: DataFrame) -> DataFrame:
    return ids.selectExpr(
        "md5(string(id)) AS object_key",
        f"{TIMESTAMP_EXPR} AS arrived_at",
        """'{"items": []}' AS body""",
    )


def sales_files(ids: DataFrame) -> DataFrame:
    file_name_expr = "format_string('sales_%09d%s.csv', id, md5(string(id)))"
    return ids.selectExpr(
        f"{file_name_expr} AS file_name",
        f"{TIMESTAMP_EXPR} AS arrived_at",
        "'' AS content",
    )


def group_booking_stream(spark, root: str) -> booking.GroupBookingStream:
    return booking.GroupBookingStream(
        spark, root, make_df(spark, schemas.AIRPORTS, [("A",) * 8])
    )


JOBS = {
    "dedup": (booking.MovementDedup, movements),
    "sessions": (booking.RequestSessions, movements),
    "bookings": (group_booking_stream, booking_events),
    "categories": (
        lambda spark, root: categories.CategoryArrivals(spark, root, "history_items"),
        notifications,
    ),
    "sales": (
        lambda spark, root: shop.SalesFileStaging(
            spark, root, create_empty_dataframe(spark, schemas.LOAD_LEDGER)
        ),
        sales_files,
    ),
}


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize("name", JOBS)
def test_small_batch_bytes_read_stay_bounded_when_history_grows_20x(
    spark, tmp_path, name
):
    make_job, make_input = JOBS[name]
    job = make_job(spark, str(tmp_path))

    def run_batch(batch_id: int, ids: DataFrame) -> int:
        return measure_bytes_read(
            spark,
            lambda: job.write_batch(job.prepare(make_input(ids.coalesce(1))), batch_id),
        )

    # Each small batch contains one of the oldest keys, the latest stored key, and an unseen key.
    run_batch(0, spark.range(10_000))
    small_history_bytes_read = run_batch(
        1, make_df(spark, "id bigint", [(5,), (9_999,), (10_000,)])
    )
    run_batch(2, spark.range(10_001, 200_001))
    large_history_bytes_read = run_batch(
        3, make_df(spark, "id bigint", [(6,), (200_000,), (200_001,)])
    )
    assert 0 < large_history_bytes_read < 3 * small_history_bytes_read


def test_compaction_merges_old_batches_and_preserves_all_rows(spark, tmp_path):
    history = SortedBatchStore(spark, str(tmp_path), SCHEMA, key="id", fan_in=2)
    batches = [
        [(batch_id, "new"), (0, "late"), (None, "no key")] for batch_id in range(7)
    ]
    for batch_id, rows in enumerate(batches):
        history.compact(batch_id)
        history.write(batch_id, make_df(spark, SCHEMA, rows))
    assert sorted(run.name for run in (tmp_path / "_merged").iterdir()) == [
        "1-4-5",
        "2-0-3",
    ]
    assert (
        len({file.rpartition("/")[0] for file in history.earlier().inputFiles()}) == 3
    )
    assert (
        to_multiset(history.earlier())
        == to_multiset(history.read())
        == Counter(sum(batches, []))
    )
    assert to_multiset(history.earlier(5)) == Counter(sum(batches[:5], []))

    # Output from an interrupted compaction is ignored.
    for file in [
        tmp_path / "_merged/1-4-5/_SUCCESS",
        *list_parquet_files(tmp_path / "_merged/1-4-5"),
    ]:
        file.unlink()
    assert to_multiset(history.earlier()) == Counter(sum(batches, []))
    history.compact(7)
    assert to_multiset(history.earlier()) == Counter(sum(batches, []))


@pytest.mark.parametrize("wanted", [0, 5, 200])
def test_key_pruning_filter_keeps_all_batch_keys(spark, wanted):
    names = [None, "", "it's \\ `é` ${x}", *[f"n{i:03d}" for i in range(500)]]
    history_df, batch_df = (
        make_df(spark, SCHEMA, enumerate(keys)) for keys in (names, names[::2][:wanted])
    )
    matched_keys = {
        name
        for _, name in history_df.where(
            build_key_pruning_filter(batch_df, "name")
        ).collect()
    }
    assert set(names[::2][:wanted]) <= matched_keys and "n000" not in matched_keys


def test_listing_completed_batches_checks_only_the_latest_batch(
    spark, tmp_path, monkeypatch
):
    folder = BatchFolder(spark, str(tmp_path), SCHEMA)
    checked_paths = []
    real_exists = filesystem.exists
    for batch_id in range(5):
        folder.write(batch_id, create_empty_dataframe(spark, SCHEMA))
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda spark, path: checked_paths.append(path) or real_exists(spark, path),
    )
    assert folder.numbers() == [0, 1, 2, 3, 4] and all(
        "batch_no=4" in path for path in checked_paths
    )
