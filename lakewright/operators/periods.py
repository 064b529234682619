"""Split historical data into consecutive batches, as in a backfill."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)

from lakewright.functions.times import timestamp_ntz_lit


def split_by_time(
    df: DataFrame, column: str, cutoffs: Sequence[datetime | str]
) -> list[DataFrame]:
    """Split all rows at ascending ``cutoffs`` into ``len(cutoffs) + 1`` batches. Null timestamps go in the first."""
    ts = col(column)
    at_or_after = [
        lit(True),
        *[ts.isNotNull() & (ts >= timestamp_ntz_lit(cutoff)) for cutoff in cutoffs],
        lit(False),
    ]
    return [
        df.where(at_or_after[index] & ~at_or_after[index + 1])
        for index in range(len(cutoffs) + 1)
    ]


def build_date_spine(keys: DataFrame, dates_df: DataFrame, column: str) -> DataFrame:
    """Expand each row of ``keys`` to one row per day in ``column``, covering that column's range in ``dates_df``."""
    date_bounds = dates_df.agg(
        unix_date(F.min(column)), unix_date(F.max(column))
    ).first()
    first_day, last_day = (lit(day).cast("int") for day in date_bounds)
    spine = keys.withColumn(column, explode(sequence(first_day, last_day)))
    return spine.withColumn(column, date_from_unix_date(column))
