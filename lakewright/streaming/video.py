"""Streaming jobs that maintain video tables from raw statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add

from lakewright.functions.numbers import clamp_non_negative
from lakewright.operators.columns import apply_mapping
from lakewright.plans.video.cleanse import CLEANSED_SCHEMA, CLEANSING_MAPPING
from lakewright.plans.video.statistics import (
    REGIONS,
    filter_regions,
    get_trending_entries,
)
from lakewright.schemas import BIGINT, DATE, STRING, VIDEO_STATISTICS, schema_of
from lakewright.sinks.batches import BATCH_COLUMN, BatchFolder, write_batches
from lakewright.sinks.history import SortedBatchStore
from lakewright.streaming.job import StreamJob, UpsertJob

GRACE_DAYS = 3
_COUNT_COLUMNS = ("views", "likes")


class BookmarkedCleansing(StreamJob):
    """Cleanses only the raw files delivered since the last successful run, using the checkpoint as a job bookmark."""

    def __init__(
        self, spark: SparkSession, root: str, regions: Sequence[str] = REGIONS
    ) -> None:
        super().__init__(spark, root)
        self._regions = regions
        self._cleansed = BatchFolder(
            spark, f"{root}/cleansed", CLEANSED_SCHEMA, ["region"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return apply_mapping(
            filter_regions(stream_df, self._regions), CLEANSING_MAPPING
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._cleansed.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._cleansed.read()

    def run_report(self) -> DataFrame:
        """Summarize appended rows by run, region and date. Only runs that found new files are numbered, from 1."""
        grouped = self._cleansed.read_numbered().groupBy(
            (col(BATCH_COLUMN) + 1).alias("run_number"), "region", "trending_date"
        )
        return grouped.agg(
            count("*").alias("rows_appended"),
            count_distinct("video_id").alias("videos"),
            F.sum("views").alias("views"),
        )


class DailyTotals(UpsertJob):
    """Aggregates videos, views and likes per region and day from rows ingested within the grace period.

    The grace period runs from the start of the trending day, and later rows go to ``late_rows``. Unlike with a
    watermark, lateness depends only on a row's own values, so the totals are independent of micro-batch boundaries.
    """

    output_mode = "append"
    keys = ("region", "trending_day")
    schema = schema_of(
        region=STRING, trending_day=DATE, videos=BIGINT, views=BIGINT, likes=BIGINT
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        peak_schema = schema_of(
            region=STRING,
            trending_day=DATE,
            video_id=STRING,
            views=BIGINT,
            likes=BIGINT,
        )
        self._peaks = SortedBatchStore(
            spark, f"{root}/peaks", peak_schema, key="trending_day"
        )
        self.late_rows = BatchFolder(spark, f"{root}/late", VIDEO_STATISTICS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_trending_entries(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._peaks.compact(batch_id)
        is_on_time = col("ingested_at").cast("date") < date_add(
            "trending_day", GRACE_DAYS
        )
        peak_counts_df = self._per_video(batch_df.where(is_on_time))
        write_batches(
            batch_id,
            (self._peaks, peak_counts_df),
            (self.late_rows, batch_df.where(~is_on_time)),
        )

        # On-time rows have recent dates, so Parquet min/max statistics let the scan skip nearly all earlier batches.
        min_trending_day = (
            self._peaks.read([batch_id]).agg(F.min("trending_day")).first()[0]
        )
        if min_trending_day is not None:
            by_region_and_day = self._per_video(
                self._peaks.earlier().where(col("trending_day") >= min_trending_day)
            ).groupBy(*self.keys)
            totals_df = by_region_and_day.agg(
                count("*").alias("videos"),
                *[F.sum(column).alias(column) for column in _COUNT_COLUMNS],
            )
            self.table.upsert(totals_df, batch_id)

    def _per_video(self, df: DataFrame) -> DataFrame:
        max_exprs = [
            clamp_non_negative(F.max(column)).alias(column) for column in _COUNT_COLUMNS
        ]
        return df.groupBy(*self.keys, "video_id").agg(*max_exprs)
