"""Data quality reports on data loss and duplication between the booking exports and the published table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import month_start
from lakewright.operators.columns import union_all
from lakewright.operators.rules import passes_all_rules, build_rule_report
from lakewright.operators.sketches import profile_columns
from lakewright.plans.booking.datasets import (
    DATASETS,
    MOVEMENT,
    REQUEST,
    BookingData,
    Dataset,
)
from lakewright.sources.lenient_csv import FIELD_OUTCOMES, build_parse_quality_report


def report_nulled_fields(files: DataFrame) -> DataFrame:
    """Count the fields that lenient CSV parsing sets to null, per source file and column."""
    return union_all(
        build_parse_quality_report(
            files.where(col("feed") == dataset.feed), dataset.schema
        ).select(
            "file_name",
            "column_name",
            lit(dataset.feed).alias("feed"),
            *FIELD_OUTCOMES,
            "long_records",
        )
        for dataset in DATASETS
    )


def report_rule_rejections(landed: BookingData) -> DataFrame:
    """Count the landed rows rejected by each validation rule."""
    return _report_per_dataset(
        landed, lambda dataset, df: build_rule_report(df, dataset.rules)
    )


def report_duplicate_keys(landed: BookingData) -> DataFrame:
    """Report duplicate keys, flagging them as ``conflicting`` if their rows are not exact duplicates."""

    def find_duplicate_keys(dataset: Dataset, df: DataFrame) -> DataFrame:
        versions = df.where(col(dataset.key).isNotNull()).groupBy(*df.columns).count()
        counts = versions.groupBy(dataset.key).agg(
            F.sum("count").alias("row_count"), F.count("*").alias("versions")
        )
        return counts.where(col("row_count") > 1).select(
            col(dataset.key).cast("string").alias("key_value"),
            "row_count",
            "versions",
            (col("versions") > 1).alias("conflicting"),
        )

    return _report_per_dataset(landed, find_duplicate_keys)


def profile_landing_layer(landed: BookingData) -> DataFrame:
    """Profile null counts, lengths and approximate distinct counts for every landed column."""
    return union_all(
        profile_columns(df).select(lit(dataset.table).alias("table_name"), "*")
        for dataset, df in landed.by_dataset()
    )


def report_join_anomalies(curated: BookingData) -> DataFrame:
    """Report requests that the joins drop from or duplicate in the published table, with the first matching cause.

    Each side is pre-aggregated to counts per join key, so the fan-out is never materialized.
    """
    count_cols = ["request_rows", "movements", "origin_matches", "destination_matches"]
    request_rows, movement_rows, origin_matches, destination_matches = map(
        col, count_cols
    )
    trip_cols = ["id_request", "airport_origin", "airport_destination"]
    airport_counts = curated.airports.groupBy("iata").count()
    finding = (
        when(movement_rows == 0, "no_movement")
        .when(origin_matches == 0, "unknown_origin")
        .when(destination_matches == 0, "unknown_destination")
        .when(request_rows > 1, "repeated_request")
        .when((origin_matches > 1) | (destination_matches > 1), "repeated_airport")
    )
    return (
        curated.requests.groupBy(*trip_cols)
        .agg(F.count("*").alias("request_rows"))
        .join(
            curated.movements.groupBy("id_request").agg(
                F.count("*").alias("movements")
            ),
            "id_request",
            "left",
        )
        .join(
            airport_counts.toDF("airport_origin", "origin_matches"),
            "airport_origin",
            "left",
        )
        .join(
            airport_counts.toDF("airport_destination", "destination_matches"),
            "airport_destination",
            "left",
        )
        .fillna(0, count_cols)
        .select(
            *trip_cols,
            *count_cols,
            (request_rows * movement_rows * origin_matches * destination_matches).alias(
                "output_rows"
            ),
            finding.alias("finding"),
        )
        .where(col("finding").isNotNull())
    )


def report_orphan_movements(
    landed_requests: DataFrame, curated_movements: DataFrame
) -> DataFrame:
    """Report, per request id, the movements that the join drops because the request is missing or was rejected."""
    request_validity = landed_requests.groupBy("id_request").agg(
        F.max(passes_all_rules(REQUEST.rules)).alias("curated")
    )
    movement_stats = curated_movements.groupBy("id_request").agg(
        F.count("*").alias("movements"),
        count_if("movement_error_flag").alias("errors"),
        F.min("movement_date").alias("first_movement"),
        F.max("movement_date").alias("last_movement"),
    )
    cause = when(col("curated").isNull(), "request_missing").otherwise(
        "request_rejected"
    )
    return (
        movement_stats.join(request_validity, "id_request", "left")
        .where(~col("curated").eqNullSafe(True))
        .select(
            "id_request",
            cause.alias("cause"),
            "movements",
            "errors",
            "first_movement",
            "last_movement",
        )
    )


def reconcile_movements(landed: BookingData, actual: DataFrame) -> DataFrame:
    """Reconcile landed movements with the ``actual`` group booking rows written, per month of ``movement_date``.

    A movement is ``rejected``, has no curated request, has no request with known airports, or produces one row plus
    ``extra_copies`` for duplicate requests and airports. A month is ``balanced`` if expected and written counts match.
    Expected counts are derived from counts per key, so the check is independent of the job's own joins.
    """
    requests, _, airports = landed.validated()
    for role in ("origin", "destination"):
        requests = requests.join(
            airports.groupBy("iata").count().toDF(f"airport_{role}", role),
            f"airport_{role}",
            "left",
        )
    fan_outs = requests.groupBy("id_request").agg(
        zero_if_null(F.sum(expr("origin * destination"))).alias("fan_out")
    )

    month = month_start("movement_date").alias("movement_month")
    movements = landed.movements.groupBy(
        month, "id_request", passes_all_rules(MOVEMENT.rules).alias("curated")
    ).count()
    is_valid = col("curated")
    fan_out = col("fan_out")
    count = col("count")
    metrics = {
        "landed": count,
        "rejected": when(~is_valid, count),
        "without_request": when(is_valid & fan_out.isNull(), count),
        "without_airport": when(is_valid & (fan_out == 0), count),
        "extra_copies": when(is_valid & (fan_out > 1), count * (fan_out - 1)),
    }
    expected = movements.join(fan_outs, "id_request", "left").withColumns(metrics)
    combined = union_all(
        [expected, actual.select(month, lit(1).alias("written"))], fill_missing=True
    )
    totals = combined.groupBy("movement_month").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in (*metrics, "written")]
    )
    is_balanced = expr(
        "landed - rejected - without_request - without_airport + extra_copies = written"
    )
    return totals.withColumn("balanced", is_balanced)


def _report_per_dataset(
    data: BookingData, report_fn: Callable[[Dataset, DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        report_fn(dataset, df).select(lit(dataset.name).alias("dataset"), "*")
        for dataset, df in data.by_dataset()
    )
