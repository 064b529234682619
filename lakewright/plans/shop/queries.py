"""Shop reports and models that run on a directory of tables. Writes go to scratch space by default."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.shop import customers, forecast, offers, revenue, segments
from lakewright.runtime.workspace import create_scratch_database, create_scratch_folder
from lakewright.sinks.publication import PublishedTable
from lakewright.sinks.folders import replace_folder
from lakewright.sources.tables import read_table


def shop_sales_star(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite the denormalized reporting ``table`` with every sale and its dimensions, revenue and margin."""
    star = revenue.build_sales_star(
        *_read(
            spark,
            data_dir,
            "sales",
            "customers",
            "products",
            "subcategories",
            "territories",
        )
    )
    return _replace_table(star, table, "sales_star")


def shop_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly orders, buyers and revenue by continent, country and region, with subtotals."""
    return revenue.compute_revenue_rollup(
        *_read(spark, data_dir, "sales", "products", "territories")
    )


def shop_calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per territory on a date spine, with trailing 7-day and year-to-date totals."""
    return revenue.compute_calendar_revenue(
        *_read(spark, data_dir, "sales", "products", "territories")
    )


def shop_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product category, with month-over-month and year-over-year ratios."""
    return revenue.compute_category_growth(
        *_read(spark, data_dir, "sales", "products", "subcategories")
    )


def shop_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each territory and year."""
    return revenue.get_top_products(*_read(spark, data_dir, "sales", "products"))


def shop_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_buyer_activity(*_read(spark, data_dir, "sales", "products"))
    )


def shop_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention for cohorts defined by first purchase month."""
    return customers.compute_cohort_retention(*_read(spark, data_dir, "sales"))


def shop_revenue_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customers, buyers and revenue by income band, occupation and birth decade."""
    return customers.compute_revenue_by_demographics(
        *_read(spark, data_dir, "customers", "sales", "products")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per territory by month, year and all time from stored monthly sketches."""
    sketches = customers.build_monthly_buyer_sketches(*_read(spark, data_dir, "sales"))
    return customers.estimate_distinct_buyers(
        replace_folder(sketches, create_scratch_folder(spark, "buyer-sketches"))
    )


def shop_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend."""
    return segments.segment_customers(
        customers.compute_buyer_activity(*_read(spark, data_dir, "sales", "products"))
    )


def shop_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the last four weeks, returning forecast and actual daily units per territory."""
    return forecast.backtest(*_read(spark, data_dir, "sales"))


def shop_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought by the same customers, with confidence and lift, for cross-selling."""
    return offers.find_product_pairs(*_read(spark, data_dir, "sales"))


def shop_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: str = "2024-10-01",
    table: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the top ten product recommendations for each customer."""
    return _replace_table(
        offers.recommend_products(*_read(spark, data_dir, "sales"), train_before),
        table,
        "recommendations",
    )


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, f"shop_{name}") for name in names]


def _replace_table(rows: DataFrame, table: str | None, scratch_name: str) -> DataFrame:
    table = (
        table or f"{create_scratch_database(rows.sparkSession, 'shop')}.{scratch_name}"
    )
    PublishedTable(rows.sparkSession, table).publish(rows)
    return rows.sparkSession.table(table)
