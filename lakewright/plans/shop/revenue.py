"""Revenue reports by geography, time and product. Amounts are exact decimals, net of returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    first,
    grouping_id,
    year,
)

from lakewright.functions.numbers import zero_if_null, safe_ratio
from lakewright.functions.times import month_index, month_start
from lakewright.operators.periods import build_date_spine
from lakewright.operators.ranking import top_n_per_key
from lakewright.operators.skew import salted_join
from lakewright.runtime.sizes import repartition_small_scan
from lakewright.schemas import AMOUNT


def with_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``productprice`` and ``revenue`` to every sale. Revenue is 0 if the price or quantity is null."""
    with_price = sales.join(
        products.select("productkey", "productprice"), "productkey", "left"
    )
    return with_price.withColumn(
        "revenue", zero_if_null(col("orderquantity") * col("productprice"))
    )


def total_revenue() -> Column:
    """Return an aggregate expression that sums ``revenue`` and keeps the column name."""
    return F.sum("revenue").cast(AMOUNT).alias("revenue")


def rename_territory_key(territories: DataFrame) -> DataFrame:
    """Rename the territory join key to match the sales table."""
    return territories.withColumnRenamed("salesterritorykey", "territorykey")


def build_sales_star(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    subcategories: DataFrame,
    territories: DataFrame,
) -> DataFrame:
    """Join sales to the customer, product, subcategory and territory dimensions, and add revenue and margin.

    The customer join is salted because that dimension grows with sales and a guest account is a hot key.
    """
    quantity = col("orderquantity")
    price = col("productprice")
    return (
        salted_join(
            repartition_small_scan(sales),
            customers.select("customerkey", "firstname", "lastname"),
            ["customerkey"],
            "left",
        )
        .join(products, "productkey", "left")
        .join(subcategories, "productsubcategorykey", "left")
        .join(rename_territory_key(territories), "territorykey", "left")
        .select(
            *[
                "ordernumber",
                "orderdate",
                "orderquantity",
                "customerkey",
                "firstname",
                "lastname",
            ],
            *[
                "productkey",
                "productname",
                "productprice",
                "subcategoryname",
                "productcategorykey",
            ],
            *["territorykey", "region", "country", "continent"],
            (quantity * price).cast(AMOUNT).alias("revenue"),
            (quantity * (price - col("productcost"))).cast(AMOUNT).alias("margin"),
        )
    )


def compute_revenue_rollup(
    sales: DataFrame, products: DataFrame, territories: DataFrame
) -> DataFrame:
    """Roll up yearly orders, buyers, units and revenue by region (``depth`` 3), country, continent and overall (0)."""
    geo_cols = ["continent", "country", "region"]
    # Grouping sets replicate each row once per depth, so pre-aggregate sales per buyer.
    per_buyer = (
        with_revenue(sales.dropna(subset="orderdate"), products)
        .groupBy(year("orderdate").alias("order_year"), "territorykey", "customerkey")
        .agg(
            count("*").alias("orders"),
            F.sum(zero_if_null("orderquantity")).alias("units"),
            total_revenue(),
        )
        .join(rename_territory_key(territories), "territorykey", "left")
    )
    grouping_sets = [
        ["order_year", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    totals = per_buyer.groupingSets(grouping_sets, "order_year", *geo_cols).agg(
        (len(geo_cols) - bit_count(grouping_id())).alias("depth"),
        F.sum("orders").alias("orders"),
        count_distinct("customerkey").alias("buyers"),
        F.sum("units").alias("units"),
        total_revenue(),
    )
    return totals.select(
        "order_year", "depth", *geo_cols, "orders", "buyers", "units", "revenue"
    )


def compute_calendar_revenue(
    sales: DataFrame, products: DataFrame, territories: DataFrame
) -> DataFrame:
    """Compute daily orders and revenue per territory, with trailing 7-day and year-to-date revenue.

    Every day in the sales date range is included, even if it has no sales.
    """
    territory_keys = rename_territory_key(territories).select("territorykey")
    valid_sales = sales.dropna(subset="orderdate").join(
        territory_keys, "territorykey", "left_semi"
    )
    valid_sales = valid_sales.withColumnRenamed("orderdate", "calendar_date")
    group_keys = ["territorykey", "calendar_date"]
    daily = (
        with_revenue(valid_sales, products)
        .groupBy(*group_keys)
        .agg(count("*").alias("orders"), total_revenue())
    )
    calendar = build_date_spine(territory_keys, valid_sales, "calendar_date").join(
        daily, group_keys, "left"
    )

    revenue = zero_if_null("revenue")
    trailing_week_window = (
        Window.partitionBy("territorykey").orderBy("calendar_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("territorykey", year("calendar_date")).orderBy(
        "calendar_date"
    )
    return calendar.select(
        "territorykey",
        "calendar_date",
        zero_if_null("orders").alias("orders"),
        revenue.alias("revenue"),
        F.sum(revenue).over(trailing_week_window).alias("revenue_7_days"),
        F.sum(revenue).over(ytd_window).alias("revenue_year_to_date"),
    )


def compute_category_growth(
    sales: DataFrame, products: DataFrame, subcategories: DataFrame
) -> DataFrame:
    """Compare each product category's monthly revenue with exactly one and twelve calendar months earlier."""
    categories = products.join(subcategories, "productsubcategorykey").select(
        "productkey", "productcategorykey"
    )
    monthly = (
        with_revenue(
            _aggregate_units_by_product(
                sales, month_start("orderdate").alias("order_month")
            ),
            products,
        )
        .join(categories, "productkey", "left")
        .groupBy("productcategorykey", "order_month")
        .agg(total_revenue())
    )
    month_window = Window.partitionBy("productcategorykey").orderBy(
        month_index("order_month")
    )
    prev_month_revenue, prev_year_revenue = (
        first("revenue").over(month_window.rangeBetween(-lag, -lag)) for lag in (1, 12)
    )
    return monthly.withColumns(
        {
            "previous_month_revenue": prev_month_revenue,
            "previous_year_revenue": prev_year_revenue,
            "month_growth": safe_ratio(col("revenue"), prev_month_revenue),
            "year_growth": safe_ratio(col("revenue"), prev_year_revenue),
        }
    )


def get_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue per year and territory, with their share of that group's revenue."""
    group_keys = ["order_year", "territorykey"]
    valid_sales = sales.dropna(subset=["territorykey", "orderquantity"])
    product_revenue = (
        _aggregate_units_by_product(
            valid_sales, year("orderdate").alias("order_year"), col("territorykey")
        )
        .withColumnRenamed("orderquantity", "units")
        .join(products.dropna(subset="productprice"), "productkey")
        .withColumn("revenue", (col("units") * col("productprice")).cast(AMOUNT))
    )
    totals = product_revenue.groupBy(*group_keys).agg(
        F.sum("revenue").alias("market_revenue")
    )
    top_products = top_n_per_key(
        product_revenue,
        group_keys,
        [desc("revenue"), asc("productkey")],
        top_n,
        "product_rank",
    )
    share = safe_ratio(col("revenue"), col("market_revenue")).alias("revenue_share")
    ranked = top_products.join(totals, group_keys)
    return ranked.select(
        *group_keys,
        "product_rank",
        "productkey",
        "productname",
        "units",
        "revenue",
        share,
    )


def _aggregate_units_by_product(sales: DataFrame, *group_keys: Column) -> DataFrame:
    """Sum dated sales quantities by ``group_keys`` and product before pricing, to reduce decimal arithmetic."""
    dated_sales = sales.dropna(subset="orderdate")
    return dated_sales.groupBy(*group_keys, "productkey").agg(
        F.sum("orderquantity").alias("orderquantity")
    )
