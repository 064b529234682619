"""Track and load deliveries of daily regional trending lists, which may be late, missing or resent with new counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, struct, when

from lakewright.functions.numbers import clamp_non_negative
from lakewright.operators.columns import union_all
from lakewright.operators.periods import build_date_spine
from lakewright.plans.video.statistics import (
    REGIONS,
    filter_regions,
    get_trending_entries,
    with_trending_day,
)
from lakewright.runtime import filesystem
from lakewright.runtime.workspace import materialize
from lakewright.schemas import BIGINT, DATE, STRING, TIMESTAMP, schema_of
from lakewright.sinks.batches import BatchFolder
from lakewright.sinks.folders import WriteMode, cluster_for_write, write_folder
from lakewright.sinks.keyed import KeyedTable
from lakewright.sources.tables import create_empty_dataframe, read_parquet

DAILY_LIST_KEY = ["region", "trending_day"]

DELIVERY_SCHEMA = schema_of(region=STRING, trending_day=DATE, ingested_at=TIMESTAMP)
DAILY_LISTS_SCHEMA = schema_of(
    region=STRING,
    trending_day=DATE,
    video_id=STRING,
    title=STRING,
    channel_title=STRING,
    category_id=BIGINT,
    views=BIGINT,
    likes=BIGINT,
    dislikes=BIGINT,
    ingested_at=TIMESTAMP,
)
LATEST_VIDEOS_SCHEMA = schema_of(
    region=STRING,
    video_id=STRING,
    first_day=DATE,
    last_day=DATE,
    title=STRING,
    views=BIGINT,
    likes=BIGINT,
    ingested_at=TIMESTAMP,
)


def get_daily_list_rows(statistics: DataFrame) -> DataFrame:
    """Return the daily list columns for rows in the analysed regions with a valid trending date."""
    return with_trending_day(filter_regions(statistics)).select(
        *DAILY_LISTS_SCHEMA.names
    )


def find_delivery_gaps(statistics: DataFrame) -> DataFrame:
    """Return the delivery status (missing, resent, late or ok) per analysed region and day in the data's date range."""
    deliveries = materialize(
        get_daily_list_rows(statistics).groupBy(*DAILY_LIST_KEY, "ingested_at").count(),
        "deliveries",
    )
    daily_summary = deliveries.groupBy(*DAILY_LIST_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested"),
    )
    regions = statistics.sparkSession.tvf.explode(lit(list(REGIONS))).toDF("region")
    expected_deliveries = (
        build_date_spine(regions, deliveries, "trending_day")
        .join(daily_summary, DAILY_LIST_KEY, "left")
        .fillna(0)
    )

    days_late = datediff(
        col("first_ingested").cast("date"), date_add("trending_day", 1)
    )
    status = (
        when(col("deliveries") == 0, "missing")
        .when(col("deliveries") > 1, "resent")
        .when(days_late > 0, "late")
        .otherwise("ok")
    )
    return expected_deliveries.withColumns(
        {
            "days_late": when(days_late.isNotNull(), clamp_non_negative(days_late)),
            "status": status,
        }
    )


class DailyListTable:
    """A table partitioned by region and day in which each partition holds its latest delivery only.

    A small log beside it names the deliveries that were applied, so a reload never reads or lists the table.
    The log is written last: after a stop in between, applying the same rows again completes the reload.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._path = f"{root}/lists"
        self._log = BatchFolder(spark, f"{root}/deliveries", DELIVERY_SCHEMA)

    def read(self) -> DataFrame:
        """Return all stored rows, or an empty DataFrame if the table does not exist."""
        if not filesystem.exists(self._spark, self._path):
            return create_empty_dataframe(self._spark, DAILY_LISTS_SCHEMA)
        return read_parquet(self._spark, self._path, DAILY_LISTS_SCHEMA).select(
            *DAILY_LISTS_SCHEMA.names
        )

    def apply(self, df: DataFrame) -> None:
        """Write only the partitions that are new or for which ``df`` has a newer delivery than the stored one."""
        applied = self._log.read().withColumnRenamed("ingested_at", "applied_at")
        by_partition = union_all(
            [df.select(*DELIVERY_SCHEMA.names), applied], fill_missing=True
        ).groupBy(*DAILY_LIST_KEY)
        latest = by_partition.agg(
            F.max("ingested_at").alias("ingested_at"),
            F.max("applied_at").alias("applied_at"),
        )
        pending = materialize(
            latest.where("applied_at IS NULL OR ingested_at > applied_at"), "deliveries"
        )

        updates = cluster_for_write(
            df.join(pending, DELIVERY_SCHEMA.names, "left_semi"), DAILY_LIST_KEY
        )
        write_folder(
            updates,
            self._path,
            WriteMode.OVERWRITE_PARTITIONS,
            partition_by=DAILY_LIST_KEY,
        )
        self._log.write((self._log.latest() or 0) + 1, pending)


def merge_latest(spark: SparkSession, path: str, statistics: DataFrame) -> DataFrame:
    """Upsert a delivery into the table at ``path``, keeping the latest row per region and video. Return the table.

    Existing and incoming rows go through the same aggregation, so the merge is
    idempotent and independent of delivery order.
    """
    table = KeyedTable(spark, path, LATEST_VIDEOS_SCHEMA, ["region", "video_id"])

    def merge_records(df: DataFrame) -> DataFrame:
        latest_record = F.max(
            struct("last_day", "ingested_at", "views", "likes", "title")
        )
        videos = df.groupBy(*table.keys).agg(
            F.min("first_day").alias("first_day"), latest_record.alias("winner")
        )
        return videos.select(*table.keys, "first_day", "winner.*")

    entries = get_trending_entries(statistics).withColumns(
        dict.fromkeys(["first_day", "last_day"], col("trending_day"))
    )
    table.merge(entries.select(*LATEST_VIDEOS_SCHEMA.names), merge_records)
    return table.read()
