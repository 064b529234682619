"""Entry points for the video jobs, reports and models. Inputs come from ``data_dir``; writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.periods import split_by_time
from lakewright.plans.categories.documents import (
    read_notified_documents,
    parse_categories,
)
from lakewright.plans.categories.reports import get_current_titles
from lakewright.plans.video import classifier, deliveries, next_day, reach, trends
from lakewright.runtime.workspace import (
    materialize,
    create_scratch_database,
    create_scratch_folder,
)
from lakewright.sinks.catalog import write_table
from lakewright.sinks.folders import WriteMode
from lakewright.sources.tables import read_table


def video_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each region's daily statistics are missing, late, resent or on time."""
    return deliveries.find_delivery_gaps(_read_statistics(spark, data_dir))


def video_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first delivery of each daily list, then overwrite only the redelivered partitions."""
    table = deliveries.DailyListTable(
        spark, create_scratch_folder(spark, "daily-lists")
    )
    daily_lists = deliveries.get_daily_list_rows(_read_statistics(spark, data_dir))
    first_deliveries = materialize(
        daily_lists.groupBy(*deliveries.DAILY_LIST_KEY).agg(
            F.min("ingested_at").alias("ingested_at")
        ),
        "first",
    )
    table.apply(
        daily_lists.join(first_deliveries, first_deliveries.columns, "left_semi")
    )
    table.apply(
        daily_lists.join(first_deliveries, first_deliveries.columns, "left_anti")
    )
    return table.read()


def video_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[str, ...] = ("2024-03-01", "2024-05-01"),
) -> DataFrame:
    """Upsert the statistics in batches split at ``cutoffs`` and return the latest row per region and video."""
    path = create_scratch_folder(spark, "videos")
    for batch in split_by_time(
        _read_statistics(spark, data_dir), "ingested_at", cutoffs
    ):
        videos = deliveries.merge_latest(spark, path, batch)
    return videos


def video_category_join(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Join the statistics to each region's current category titles and overwrite the analytics ``table``."""
    table = table or f"{create_scratch_database(spark, 'video')}.analytics"
    enriched = reach.with_category_titles(
        _read_statistics(spark, data_dir), _read_category_titles(spark, data_dir)
    )
    write_table(enriched, table, WriteMode.OVERWRITE, partition_by=["region"])
    return spark.table(table).select(*enriched.columns)


def video_category_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and engagement metrics per region and category."""
    return reach.compute_category_engagement(
        _read_statistics(spark, data_dir), _read_category_titles(spark, data_dir)
    )


def video_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 channels by trending appearances per region and month."""
    return reach.get_top_channels(_read_statistics(spark, data_dir))


def video_tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach metrics per region and tag."""
    return reach.compute_tag_performance(_read_statistics(spark, data_dir))


def video_publish_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean days to trend and median views per region, publish weekday and hour."""
    return reach.compute_publish_slot_stats(_read_statistics(spark, data_dir))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 view counts per region and category."""
    return reach.estimate_view_quantiles(_read_statistics(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tags across all raw statistics using bounded memory."""
    return reach.find_frequent_tags(_read_statistics(spark, data_dir))


def video_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each video's streaks of consecutive trending days and the gaps between them."""
    return trends.find_trending_streaks(_read_statistics(spark, data_dir))


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative view counts to deltas between successive trending days."""
    return trends.compute_view_growth(_read_statistics(spark, data_dir))


def video_region_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trending video overlap and lead time for each pair of regions."""
    return trends.compute_region_spread(_read_statistics(spark, data_dir))


def video_category_classifier(
    spark: SparkSession, data_dir: str, train_before: str = "2024-05-15"
) -> DataFrame:
    """Predict each video's category from its title and tags, including videos with a missing category."""
    model_path = f"{create_scratch_folder(spark, 'classifier')}/model"
    return classifier.train_and_predict(
        _read_statistics(spark, data_dir), train_before, model_path
    )


def video_next_day_views(
    spark: SparkSession, data_dir: str, train_before: str = "2024-05-15"
) -> DataFrame:
    """Return predicted and actual next-day views for each trending video."""
    return next_day.train_and_predict(_read_statistics(spark, data_dir), train_before)


def _read_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "video_statistics")


def _read_category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_titles(
        parse_categories(read_notified_documents(spark, data_dir))
    )
