"""Entry points that run the booking jobs and reports on a folder of landed tables. Writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakewright.operators.periods import split_by_time
from lakewright.plans.booking import confirmation, demand, handling, network, quality
from lakewright.plans.booking.datasets import AIRPORT, MOVEMENT, REQUEST, BookingData
from lakewright.plans.booking.incremental import IncrementalGroupBooking, merge_requests
from lakewright.plans.booking.layers import Lake
from lakewright.runtime.workspace import create_scratch_folder
from lakewright.sinks.batches import BATCH_COLUMN
from lakewright.sources.tables import read_table


def group_booking_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated and functional layers from the landed requests, movements and airports."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    return lake.build_functional(lake.curate(BookingData.landed(spark, data_dir)))


def group_booking_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-01"
) -> DataFrame:
    """Build the functional table from the rows before ``cutoff``, then load the remaining rows incrementally."""
    table = IncrementalGroupBooking(spark, create_scratch_folder(spark, "lake"))
    requests, movements, airports = BookingData.landed(spark, data_dir)
    earlier_requests, later_requests = split_by_time(requests, "request_date", [cutoff])
    earlier_movements, later_movements = split_by_time(
        movements, "movement_date", [cutoff]
    )
    table.load(1, BookingData(earlier_requests, earlier_movements, airports))
    table.load(2, BookingData(later_requests, later_movements, airports))
    return table.functional.read_numbered().withColumnRenamed(BATCH_COLUMN, "load_no")


def booking_request_upsert(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01"
) -> DataFrame:
    """Upsert the requests sent before ``cutoff``, then the rest, and return the latest version of each request."""
    path = create_scratch_folder(spark, "requests")
    earlier_requests, later_requests = split_by_time(
        REQUEST.landed(spark, data_dir), "sent_date", [cutoff]
    )
    merge_requests(spark, path, earlier_requests)
    return merge_requests(spark, path, later_requests)


def booking_request_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the requests and return the quarantined rows, each with its first failed rule."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    _, quarantined = lake.curate_with_quarantine(
        REQUEST, REQUEST.landed(spark, data_dir)
    )
    return quarantined


def airport_curated_single_file(
    spark: SparkSession, data_dir: str, files: int = 1
) -> DataFrame:
    """Write the curated airports twice, as one file by default, and add the final file count as ``data_files``."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"), files)
    lake.curate_dataset(AIRPORT, AIRPORT.landed(spark, data_dir))
    curated = lake.curate_dataset(AIRPORT, AIRPORT.landed(spark, data_dir))
    return curated.withColumn(
        "data_files", lit(len(curated.inputFiles())).cast("bigint")
    )


def booking_csv_damage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields that lenient CSV parsing silently sets to null or drops, per source file and column."""
    return quality.report_nulled_fields(read_table(spark, data_dir, "inbox_files"))


def booking_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed rows rejected by each validation rule."""
    return quality.report_rule_rejections(BookingData.landed(spark, data_dir))


def booking_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report curated requests that the joins drop from or duplicate in the published table, with the cause."""
    return quality.report_join_anomalies(
        BookingData.landed(spark, data_dir).validated()
    )


def booking_orphan_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report curated movements whose request is missing or was rejected."""
    return quality.report_orphan_movements(
        REQUEST.landed(spark, data_dir), MOVEMENT.curated(spark, data_dir)
    )


def group_booking_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the functional layer, then reconcile its monthly row counts with the landed movements."""
    landed = BookingData.landed(spark, data_dir)
    functional = Lake(spark, create_scratch_folder(spark, "lake")).build_functional(
        landed.validated()
    )
    return quality.reconcile_movements(landed, functional)


def booking_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the landed data, distinguishing exact duplicates from conflicting versions."""
    return quality.report_duplicate_keys(BookingData.landed(spark, data_dir))


def approx_landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, lengths and approximate distinct counts for every landed booking column."""
    return quality.profile_landing_layer(BookingData.landed(spark, data_dir))


def booking_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly group demand and confirmations per route."""
    return demand.route_demand(REQUEST.curated(spark, data_dir))


def booking_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requested group seats by origin and destination country."""
    return demand.country_flows(
        REQUEST.curated(spark, data_dir), AIRPORT.curated(spark, data_dir)
    )


def booking_movement_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of transitions between consecutive movements of a request."""
    return handling.movement_transitions(MOVEMENT.curated(spark, data_dir))


def booking_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more consecutive failed movements per request, with their recovery times."""
    return handling.error_bursts(MOVEMENT.curated(spark, data_dir))


def booking_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request-to-quote response times per month and office type."""
    return handling.response_times(
        REQUEST.curated(spark, data_dir), MOVEMENT.curated(spark, data_dir)
    )


def booking_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and still-open requests per office type and day."""
    return handling.daily_backlog(
        REQUEST.curated(spark, data_dir), MOVEMENT.curated(spark, data_dir)
    )


def booking_linked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group requests into travelling parties, linked transitively by shared booking locators."""
    return network.linked_requests(REQUEST.curated(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by PageRank over the graph of requested group trips."""
    return network.hub_rank(
        REQUEST.curated(spark, data_dir), AIRPORT.curated(spark, data_dir)
    )


def airport_fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs between each airport pair, using routes with confirmed group requests."""
    return network.fewest_legs(
        REQUEST.curated(spark, data_dir), AIRPORT.curated(spark, data_dir)
    )


def booking_confirmation_model(
    spark: SparkSession, data_dir: str, train_before: str = "2024-10-01"
) -> DataFrame:
    """Predict each request's confirmation probability, training on decided requests made before ``train_before``."""
    model_path = f"{create_scratch_folder(spark, 'confirmation')}/model"
    return confirmation.train_and_score(
        REQUEST.curated(spark, data_dir), train_before, model_path
    )
