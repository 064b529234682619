"""Customer analytics: value, retention and demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    create_map,
    explode,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    translate,
    trunc,
    unix_date,
    when,
    year,
)

from lakewright.functions.conversion import matches_pattern
from lakewright.functions.numbers import zero_if_null, safe_ratio
from lakewright.functions.times import month_index, month_start
from lakewright.operators.ranking import compute_quantile_boundaries
from lakewright.operators.sketches import distinct_sketch
from lakewright.plans.shop.revenue import with_revenue, total_revenue
from lakewright.runtime.workspace import materialize

SCORE_BANDS = 5
INCOME_BAND_WIDTH = 25_000


def filter_purchases(sales: DataFrame, *required_cols: str) -> DataFrame:
    """Keep sales with a positive quantity and no nulls in ``required_cols``."""
    return sales.where(col("orderquantity") > 0).dropna(subset=list(required_cols))


def compute_buyer_activity(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``orders``, ``order_days``, ``revenue`` and ``recency_days`` for each customer with a dated sale.

    Recency is the number of days between the customer's last sale and the latest sale across all customers.
    """
    daily_activity = (
        with_revenue(sales.dropna(subset=["customerkey", "orderdate"]), products)
        .groupBy("customerkey", "orderdate")
        .agg(count("*").alias("orders"), total_revenue())
    )
    buyers = daily_activity.groupBy("customerkey").agg(
        unix_date(F.max("orderdate")).alias("last_day"),
        F.sum("orders").alias("orders"),
        count("*").alias("order_days"),
        total_revenue(),
    )
    buyers = materialize(buyers, "buyers")
    latest_day = lit(buyers.agg(F.max("last_day")).first()[0]).cast("int")
    return buyers.withColumn("recency_days", latest_day - col("last_day")).drop(
        "last_day"
    )


def compute_rfm_scores(activity: DataFrame) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, by the fraction of buyers ranked strictly lower."""
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_days"),
        "revenue_score": col("revenue"),
    }
    boundaries = compute_quantile_boundaries(activity, metrics, SCORE_BANDS)

    def score_metric(name: str) -> Column:
        band_scores = [
            when(metrics[name] >= lower_bound, band + 1)
            for band, lower_bound in boundaries[name].items()
        ]
        return array_max(array(lit(1), *band_scores)).alias(name)

    return activity.select(
        "customerkey",
        "recency_days",
        "order_days",
        "revenue",
        *map(score_metric, metrics),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, units and retention for cohorts defined by first purchase month."""
    purchases = filter_purchases(sales, "customerkey", "orderdate").withColumn(
        "month", month_start("orderdate")
    )
    activity = purchases.groupBy("customerkey", "month").agg(
        F.sum("orderquantity").alias("units")
    )
    activity = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customerkey"))
    )
    cohorts = activity.groupBy(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).alias("months_since"),
    ).agg(count("*").alias("active_customers"), F.sum("units").alias("units"))
    # Every customer is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    cohorts = cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": safe_ratio(col("active_customers"), cohort_size),
        }
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "units",
        "retention",
    )


def compute_revenue_by_demographics(
    customers: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate customers, buyers, orders and revenue by income band, occupation and birth decade."""
    digits = translate("annualincome", "$, ", "")
    income = when(matches_pattern(digits, "[0-9]{1,9}"), digits.try_cast("bigint"))
    spending = (
        with_revenue(sales, products)
        .groupBy("customerkey")
        .agg(count("*").alias("orders"), total_revenue())
    )
    return (
        customers.join(spending, "customerkey", "left")
        .groupBy(
            (floor(income / INCOME_BAND_WIDTH) * INCOME_BAND_WIDTH).alias(
                "income_band"
            ),
            "occupation",
            (floor(year("birthdate") / 10) * 10).cast("int").alias("birth_decade"),
        )
        .agg(
            count("*").alias("customers"),
            count("orders").alias("buyers"),
            zero_if_null(F.sum("orders")).alias("orders"),
            zero_if_null(F.sum("revenue")).alias("revenue"),
        )
    )


def build_monthly_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Count ``orders`` and build a HyperLogLog ``sketch`` of buyers (a few KB at most) per territory and month."""
    valid_sales = sales.dropna(subset=["customerkey", "territorykey", "orderdate"])
    return valid_sales.groupBy(
        "territorykey", month_start("orderdate").alias("month")
    ).agg(
        count("*").alias("orders"), distinct_sketch(col("customerkey")).alias("sketch")
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into orders and estimated distinct buyers per territory by month, year and all time."""
    periods = create_map(
        *[lit("month"), col("month")],
        *[lit("year"), trunc("month", "year")],
        *[lit("all"), lit(None)],
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("territorykey", "grain", "period_start")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
    )
