"""Parsing and filtering helpers for the string columns of the raw video statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    replace,
    split,
    transform,
    trim,
    when,
)

from lakewright.functions.conversion import matches_pattern
from lakewright.operators.columns import with_column_once

# Region codes to analyse. Matching is exact, so variant spellings are excluded.
REGIONS = ("ca", "gb", "us")
# Placeholder the source uses for a video without tags.
NO_TAGS = "[none]"


def filter_regions(
    statistics: DataFrame, regions: Sequence[str] = REGIONS
) -> DataFrame:
    """Filter the statistics to the given ``regions``."""
    return statistics.where(col("region").isin(*regions))


def with_trending_day(statistics: DataFrame) -> DataFrame:
    """Parse ``trending_date`` (``yy.dd.MM``) into ``trending_day`` and drop rows without a valid date."""
    raw_date = col("trending_date")
    iso_date = concat(
        lit("20"),
        concat_ws(
            "-", raw_date.substr(1, 2), raw_date.substr(7, 2), raw_date.substr(4, 2)
        ),
    )
    parsed_date = when(
        matches_pattern(raw_date, r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}"),
        iso_date.try_cast("date"),
    )
    return with_column_once(statistics, "trending_day", parsed_date).where(
        col("trending_day").isNotNull()
    )


def get_trending_entries(statistics: DataFrame) -> DataFrame:
    """Return rows in the analysed regions with a non-null ``video_id`` and a valid ``trending_day``."""
    return with_trending_day(
        filter_regions(statistics).where(col("video_id").isNotNull())
    )


def parse_tags(tags: Column) -> Column:
    """Parse a pipe-delimited string like ``a|"B c"`` into an array of distinct, unquoted, trimmed, lowercase tags."""
    tokens = split(lower(replace(tags, lit('"'))), r"\|")
    return array_except(transform(tokens, lambda tag: trim(tag)), lit(["", NO_TAGS]))
