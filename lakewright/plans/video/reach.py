"""Where a campaign reaches the most people: by category, channel, tag and time of publication.

The source's counts are running totals, so a video counts with its largest, never with their sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bit_or,
    col,
    datediff,
    desc,
    explode,
    expr,
    hour,
    lit,
    percentile_approx,
    struct,
    weekday,
)

from lakewright.functions.conversion import parse_utc_timestamp
from lakewright.functions.numbers import clamp_non_negative, safe_ratio
from lakewright.functions.times import month_start
from lakewright.operators.columns import with_column_once
from lakewright.operators.ranking import exact_quantiles, top_n_per_key
from lakewright.operators.sketches import find_frequent_items
from lakewright.plans.video.statistics import (
    filter_regions,
    parse_tags,
    get_trending_entries,
)
from lakewright.runtime.workspace import materialize

CATEGORY_KEY = ["region", "category_id"]


def with_category_titles(statistics: DataFrame, titles: DataFrame) -> DataFrame:
    """Every row of the analysed regions with its region's current title for its category, if there is one."""
    # Once written, the titles' true size is known, so the statistics are not shuffled on their few, skewed categories.
    titled = filter_regions(statistics).join(
        materialize(titles, "titles"), CATEGORY_KEY, "left"
    )
    return titled.select(
        *["region", "video_id", "trending_date", "title", "channel_title"],
        *["category_id", "category_title", "views", "likes", "dislikes"],
    )


def compute_category_engagement(statistics: DataFrame, titles: DataFrame) -> DataFrame:
    """Per region and category: its videos, their views, likes and dislikes, the median views and the reaction rate."""
    counts = ["views", "likes", "dislikes"]
    videos = (
        filter_regions(statistics)
        .dropna(subset="video_id")
        .groupBy(*CATEGORY_KEY, "video_id")
        .agg(*map(_non_negative_max, counts))
    )
    sums = {"videos": lit(1)} | {name: col(name) for name in counts}
    categories = exact_quantiles(
        videos, CATEGORY_KEY, "views", {"median_views": 0.5}, sums
    )
    rate = safe_ratio(col("likes") + col("dislikes"), col("views")).alias(
        "reaction_rate"
    )
    return categories.join(titles, CATEGORY_KEY, "left").select(
        *CATEGORY_KEY, "category_title", *sums, "median_views", rate
    )


def get_top_channels(statistics: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` channels that are most present on each region's list in each month."""
    chart = ["region", "trending_month"]
    entries = get_trending_entries(statistics).dropna(subset="channel_title")
    # A month's days fit one integer, a bit each, so distinct days are counted without a shuffle of their own.
    days = bit_count(bit_or(expr("shiftleft(1L, dayofmonth(trending_day))")))
    videos = entries.groupBy(
        "region",
        month_start("trending_day").alias("trending_month"),
        "channel_title",
        "video_id",
    )
    channels = (
        videos.agg(days.alias("days"), _non_negative_max("views"))
        .groupBy(*chart, "channel_title")
        .agg(
            F.sum("days").alias("appearances"),
            F.count("*").alias("videos"),
            F.sum("views").alias("views"),
        )
    )
    most_present_first = [desc("appearances"), desc("views"), asc("channel_title")]
    best = top_n_per_key(channels, chart, most_present_first, count, "channel_rank")
    return best.select(
        *chart, "channel_rank", "channel_title", "appearances", "videos", "views"
    )


def compute_tag_performance(statistics: DataFrame) -> DataFrame:
    """Per region and tag, the videos that carry it, their views and the most viewed of them."""
    video = ["region", "video_id"]
    # A video repeats its tags every day, so each wording is taken apart only once.
    wordings = (
        filter_regions(statistics)
        .dropna(subset="video_id")
        .groupBy(*video, "tags")
        .agg(_non_negative_max("views"))
    )
    carried = wordings.select(
        *video, explode(parse_tags(col("tags"))).alias("tag")
    ).distinct()
    reach = wordings.groupBy(*video).agg(_non_negative_max("views"))
    return (
        carried.join(reach, video)
        .groupBy("region", "tag")
        .agg(
            F.count("*").alias("videos"),
            F.sum("views").alias("views"),
            safe_ratio(F.sum("views"), F.count("*")).alias("mean_views"),
            F.min(struct(-col("views"), "video_id"))["video_id"].alias("top_video_id"),
        )
    )


def compute_publish_slot_stats(statistics: DataFrame) -> DataFrame:
    """Per region, UTC weekday (1 is Monday) and hour of publication: videos, mean days until trending, median views."""
    entries = with_column_once(
        get_trending_entries(statistics),
        "published",
        parse_utc_timestamp(col("publish_time")),
    )
    videos = (
        entries.dropna(subset="published")
        .groupBy("region", "video_id")
        .agg(
            F.min("published").alias("published"),
            F.min("trending_day").alias("first_day"),
            _non_negative_max("views"),
        )
    )
    publish_day = col("published").cast("date")
    slot = ["region", "publish_weekday", "publish_hour"]
    videos = videos.withColumns(
        {"publish_weekday": weekday(publish_day) + 1, "publish_hour": hour("published")}
    )
    sums = {"videos": lit(1), "lag_days": datediff("first_day", publish_day)}
    slots = exact_quantiles(videos, slot, "views", {"median_views": 0.5}, sums)
    mean_lag = safe_ratio(col("lag_days"), col("videos"))
    return slots.select(
        *slot, "videos", mean_lag.alias("mean_lag_days"), "median_views"
    )


def estimate_view_quantiles(statistics: DataFrame) -> DataFrame:
    """Per region and category, estimated quantiles of the entries' views, within 0.1% of their rank."""
    shares = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    groups = filter_regions(statistics).where(col("views") >= 0).groupBy(*CATEGORY_KEY)
    estimates = percentile_approx("views", list(shares.values()), 1000)
    quantiles = [
        estimates[position].alias(name) for position, name in enumerate(shares)
    ]
    return groups.agg(F.count("*").alias("row_count"), *quantiles)


def find_frequent_tags(statistics: DataFrame, share: float = 0.002) -> DataFrame:
    """The tags that make up ``share`` of all tag occurrences in all rows, with estimated counts."""
    tags = statistics.select(explode(parse_tags(col("tags"))).alias("tag"))
    return find_frequent_items(tags, "tag", share).toDF(
        "tag", "estimated_count", "total_occurrences"
    )


def _non_negative_max(count: str) -> Column:
    return clamp_non_negative(F.max(count)).alias(count)
