"""Per-territory demand forecast. It uses only sums, so it scales like any other aggregation.

forecast = the shop's recent daily units x seasonal factor x weekday factor x the territory's share

Daily sales in a single territory are too noisy to estimate the first three terms, so they are pooled shop-wide.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    lit,
    pmod,
    posexplode,
    unix_date,
    when,
)

from lakewright.functions.numbers import zero_if_null
from lakewright.plans.shop.customers import filter_purchases
from lakewright.runtime.workspace import checkpoint

WEEK_DAYS = 7
# Use 52 weeks so that weekdays align year over year.
YEAR_DAYS = 52 * WEEK_DAYS
LEVEL_DAYS = 4 * WEEK_DAYS
SHARE_DAYS = 16 * WEEK_DAYS


def backtest(sales: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Hold out the last ``horizon_days``, forecast them from earlier sales, and return forecast and actual units."""
    daily = filter_purchases(sales, "territorykey", "orderdate").groupBy(
        "territorykey", unix_date("orderdate").alias("day")
    )
    daily = checkpoint(daily.agg(F.sum("orderquantity").alias("units")))
    start_day = (daily.agg(F.max("day")).first()[0] or 0) - horizon_days + 1
    forecasts = forecast(daily.where(col("day") < start_day), start_day, horizon_days)
    return forecasts.join(daily, ["territorykey", "day"], "left").select(
        "territorykey",
        date_from_unix_date("day").alias("forecast_date"),
        zero_if_null("units").alias("actual_units"),
        "forecast_units",
    )


def forecast(history: DataFrame, start_day: int, horizon_days: int) -> DataFrame:
    """Compute daily ``forecast_units`` per territory for ``horizon_days`` days from ``start_day``.

    ``history`` holds earlier ``units`` per ``day``. Both ``day`` and ``start_day`` are days since the Unix epoch.
    """
    days_ago = start_day - col("day")
    history_days = history.agg(F.max(days_ago)).first()[0] or 1

    def sum_units_if(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("units"))))

    # Estimate seasonality only from prior years with history both before and after the equivalent start day.
    in_covered_years = (
        days_ago <= (history_days - LEVEL_DAYS) // YEAR_DAYS * YEAR_DAYS + LEVEL_DAYS
    )
    day_offset = pmod(-days_ago, lit(YEAR_DAYS))
    in_whole_weeks = days_ago <= history_days // WEEK_DAYS * WEEK_DAYS
    (
        recent_units,
        share_window_units,
        units_before_start,
        units_after_start,
        weekday_units,
    ) = history.agg(
        sum_units_if(days_ago <= LEVEL_DAYS),
        sum_units_if(days_ago <= SHARE_DAYS),
        sum_units_if(
            in_covered_years
            & (days_ago > YEAR_DAYS)
            & (day_offset >= YEAR_DAYS - LEVEL_DAYS)
        ),
        sum_units_if(in_covered_years & (day_offset < horizon_days)),
        array(
            *[
                sum_units_if(in_whole_weeks & (day_offset % WEEK_DAYS == weekday))
                for weekday in range(WEEK_DAYS)
            ]
        ),
    ).first()

    level = recent_units / min(history_days, LEVEL_DAYS)
    seasonal_factor = (
        (units_after_start / horizon_days) / (units_before_start / LEVEL_DAYS)
        if units_before_start and units_after_start
        else 1.0
    )
    weekday_factors = [
        WEEK_DAYS * (units + 1) / (sum(weekday_units) + WEEK_DAYS)
        for units in weekday_units
    ]
    shop_units = [
        level * seasonal_factor * weekday_factors[step % WEEK_DAYS]
        for step in range(horizon_days)
    ]

    shares = history.groupBy("territorykey").agg(
        (sum_units_if(days_ago <= SHARE_DAYS) / max(share_window_units, 1)).alias(
            "share"
        )
    )
    territory_days = shares.select(
        "*", posexplode(lit(shop_units)).alias("ahead", "shop_units")
    )
    units = col("share") * col("shop_units")
    return territory_days.select(
        "territorykey",
        (start_day + col("ahead")).alias("day"),
        units.alias("forecast_units"),
    )
