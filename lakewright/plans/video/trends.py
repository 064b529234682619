"""Trending video reports: streaks, view growth and cross-region overlap.

Each report first aggregates to one row per video and day, so a video's window partition is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lower,
    struct,
    trim,
    unix_date,
    when,
)

from lakewright.functions.numbers import safe_ratio
from lakewright.operators.cooccurrence import compare_members
from lakewright.plans.video.statistics import get_trending_entries, with_trending_day

VIDEO_KEY = ["region", "video_id"]


def find_trending_streaks(statistics: DataFrame) -> DataFrame:
    """Return each streak of consecutive trending days per region and video, with the gap since the previous streak."""
    daily_views = (
        get_trending_entries(statistics)
        .groupBy(*VIDEO_KEY, "trending_day")
        .agg(F.max("views").alias("views"))
    )
    video_window = Window.partitionBy(*VIDEO_KEY).orderBy("trending_day")
    daily_views = daily_views.withColumn(
        "away", datediff("trending_day", lag("trending_day").over(video_window)) - 1
    )
    streak_no = (count_if(col("away") > 0).over(video_window) + 1).cast("int")
    return (
        daily_views.withColumn("streak_no", streak_no)
        .groupBy(*VIDEO_KEY, "streak_no")
        .agg(
            F.min("trending_day").alias("first_day"),
            F.max("trending_day").alias("last_day"),
            count("*").cast("int").alias("streak_days"),
            F.max("views").alias("peak_views"),
            F.max(when(col("away") > 0, col("away"))).alias("days_away"),
        )
    )


def compute_view_growth(statistics: DataFrame) -> DataFrame:
    """Return each video's latest ingested view count per trending day and the gain since its previous trending day."""
    daily_views = (
        get_trending_entries(statistics.where(col("views") >= 0))
        .groupBy(*VIDEO_KEY, "trending_day")
        .agg(F.max(struct("ingested_at", "views"))["views"].alias("views"))
    )
    video_window = Window.partitionBy(*VIDEO_KEY).orderBy("trending_day")
    previous_day, previous_views = (
        lag(name).over(video_window) for name in ("trending_day", "views")
    )
    gains = daily_views.withColumns(
        {"previous_day": previous_day, "views_gained": col("views") - previous_views}
    )
    return gains.withColumn(
        "gain_per_day",
        safe_ratio(col("views_gained"), datediff("trending_day", "previous_day")),
    )


def compute_region_spread(statistics: DataFrame) -> DataFrame:
    """For each pair of normalized regions, count the shared videos and how many trended first in each region."""
    entries = statistics.withColumn("region", lower(trim("region"))).dropna(
        subset="video_id"
    )
    first_days = with_trending_day(entries.where(col("region") != "")).groupBy(
        "video_id", "region"
    )
    first_days = first_days.agg(unix_date(F.min("trending_day"))).toDF(
        "group", "member", "value"
    )

    pairs = compare_members(first_days)
    for side in ("a", "b"):
        pairs = pairs.join(
            first_days.groupBy("member")
            .count()
            .toDF(f"member_{side}", f"videos_{side}"),
            f"member_{side}",
        )
    shared = col("shared")
    return pairs.select(
        col("member_a").alias("region_a"),
        col("member_b").alias("region_b"),
        shared.alias("shared_videos"),
        safe_ratio(shared, col("videos_a") + col("videos_b") - shared).alias("overlap"),
        col("a_lower").alias("a_first"),
        col("b_lower").alias("b_first"),
        (shared - col("a_lower") - col("b_lower")).alias("same_day"),
        safe_ratio(col("total_lead"), shared).alias("mean_lead_days"),
    )
