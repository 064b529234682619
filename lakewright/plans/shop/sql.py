"""Reference DuckDB queries that tests use to validate the shop jobs. They are not optimized for scale."""

PRICED_SALES = """
priced AS (
    SELECT s.*, productprice, productsubcategorykey, coalesce(orderquantity::DECIMAL(20, 0) * productprice, 0) AS amount
    FROM shop_sales s LEFT JOIN shop_products USING (productkey))
"""

SALES_STAR = """
SELECT ordernumber, orderdate, orderquantity, customerkey, firstname, lastname, productkey, productname, productprice,
       subcategoryname, productcategorykey, territorykey, region, country, continent,
       (orderquantity::DECIMAL(20, 0) * productprice)::DECIMAL(38, 2) AS revenue,
       (orderquantity::DECIMAL(20, 0) * (productprice - productcost))::DECIMAL(38, 2) AS margin
FROM shop_sales LEFT JOIN shop_customers USING (customerkey) LEFT JOIN shop_products USING (productkey)
LEFT JOIN shop_subcategories USING (productsubcategorykey)
LEFT JOIN shop_territories ON salesterritorykey = territorykey
"""

REVENUE_ROLLUP = f"""
WITH {PRICED_SALES}
SELECT year(orderdate)::INTEGER AS order_year,
       (3 - grouping(continent) - grouping(country) - grouping(region))::INTEGER AS depth,
       continent, country, region, count(*) AS orders, count(DISTINCT customerkey) AS buyers,
       coalesce(sum(orderquantity), 0)::BIGINT AS units, sum(amount) AS revenue
FROM priced LEFT JOIN shop_territories ON salesterritorykey = territorykey
WHERE orderdate IS NOT NULL GROUP BY order_year, ROLLUP (continent, country, region)
"""

CALENDAR_REVENUE = f"""
WITH {PRICED_SALES},
used AS (FROM priced WHERE orderdate IS NOT NULL AND territorykey IN (SELECT salesterritorykey FROM shop_territories)),
days AS (
    SELECT unnest(generate_series(min(orderdate), max(orderdate), INTERVAL 1 DAY))::DATE AS calendar_date FROM used),
daily AS (
    SELECT salesterritorykey AS territorykey, calendar_date, count(ordernumber) AS orders,
           coalesce(sum(amount), 0) AS revenue
    FROM (SELECT salesterritorykey, unnest((SELECT list(calendar_date) FROM days)) AS calendar_date
        FROM shop_territories)
    LEFT JOIN used ON used.territorykey = salesterritorykey AND orderdate = calendar_date GROUP BY ALL)
SELECT *, sum(revenue) OVER (
           PARTITION BY territorykey ORDER BY calendar_date RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7_days,
       sum(revenue) OVER (PARTITION BY territorykey, year(calendar_date) ORDER BY calendar_date) AS revenue_year_to_date
FROM daily
"""

CATEGORY_GROWTH = f"""
WITH {PRICED_SALES},
monthly AS (
    SELECT productcategorykey, date_trunc('month', orderdate)::DATE AS order_month, sum(amount) AS revenue
    FROM priced LEFT JOIN shop_subcategories USING (productsubcategorykey) WHERE orderdate IS NOT NULL GROUP BY ALL)
SELECT c.*, m.revenue AS previous_month_revenue, y.revenue AS previous_year_revenue,
       CASE WHEN m.revenue > 0 THEN c.revenue::DOUBLE / m.revenue::DOUBLE END AS month_growth,
       CASE WHEN y.revenue > 0 THEN c.revenue::DOUBLE / y.revenue::DOUBLE END AS year_growth
FROM monthly c
LEFT JOIN monthly m
  ON m.productcategorykey IS NOT DISTINCT FROM c.productcategorykey AND m.order_month = c.order_month - INTERVAL 1 MONTH
LEFT JOIN monthly y
  ON y.productcategorykey IS NOT DISTINCT FROM c.productcategorykey AND y.order_month = c.order_month - INTERVAL 1 YEAR
"""

TOP_PRODUCTS = """
WITH earners AS (
    SELECT year(orderdate)::INTEGER AS order_year, territorykey, productkey, productname,
           sum(orderquantity)::BIGINT AS units, sum(orderquantity::DECIMAL(20, 0) * productprice) AS revenue
    FROM shop_sales JOIN shop_products USING (productkey)
    WHERE orderdate IS NOT NULL AND territorykey IS NOT NULL AND orderquantity IS NOT NULL AND productprice IS NOT NULL
    GROUP BY ALL)
SELECT order_year, territorykey,
       (row_number() OVER (market ORDER BY revenue DESC, productkey))::INTEGER AS product_rank,
       productkey, productname, units, revenue,
       CASE WHEN sum(revenue) OVER market > 0
            THEN revenue::DOUBLE / (sum(revenue) OVER market)::DOUBLE END AS revenue_share
FROM earners WINDOW market AS (PARTITION BY order_year, territorykey) QUALIFY product_rank <= 10
"""

CUSTOMER_VALUE = f"""
WITH {PRICED_SALES},
buyers AS (
    SELECT customerkey, (max(max(orderdate)) OVER () - max(orderdate))::INTEGER AS recency_days,
           count(DISTINCT orderdate) AS order_days, sum(amount) AS revenue
    FROM priced WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL GROUP BY customerkey)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM buyers
"""

COHORT_RETENTION = """
WITH purchases AS (
    SELECT *, date_trunc('month', min(orderdate) OVER (PARTITION BY customerkey))::DATE AS cohort_month
    FROM shop_sales WHERE customerkey IS NOT NULL AND orderdate IS NOT NULL AND orderquantity > 0),
cohorts AS (SELECT cohort_month, count(DISTINCT customerkey) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, orderdate)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customerkey) AS active_customers, sum(orderquantity)::BIGINT AS units,
       active_customers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""

REVENUE_BY_DEMOGRAPHICS = f"""
WITH {PRICED_SALES},
people AS (SELECT *, regexp_replace(annualincome, '[$, ]', '', 'g') AS digits FROM shop_customers)
SELECT CASE WHEN regexp_full_match(digits, '[0-9]{{1,9}}') THEN digits::BIGINT // 25000 * 25000 END AS income_band,
       occupation, (year(birthdate) // 10 * 10)::INTEGER AS birth_decade, count(DISTINCT customerkey) AS customers,
       count(DISTINCT customerkey) FILTER (ordernumber IS NOT NULL) AS buyers, count(ordernumber) AS orders,
       coalesce(sum(amount), 0) AS revenue
FROM people LEFT JOIN priced USING (customerkey) GROUP BY ALL
"""

PRODUCT_PAIRS = """
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY productkey) AS buyers
    FROM (SELECT DISTINCT customerkey, productkey FROM shop_sales
          WHERE customerkey IS NOT NULL AND productkey IS NOT NULL AND orderquantity > 0)),
pairs AS (
    SELECT a.productkey AS product_a, b.productkey AS product_b, count(*) AS buyers_both, a.buyers AS buyers_a,
           b.buyers AS buyers_b
    FROM bought a JOIN bought b ON a.customerkey = b.customerkey AND a.productkey < b.productkey GROUP BY ALL)
SELECT *, buyers_both / buyers_a AS confidence_a_to_b, buyers_both / buyers_b AS confidence_b_to_a,
       buyers_both * (SELECT count(DISTINCT customerkey) FROM bought) / (buyers_a * buyers_b) AS lift
FROM pairs WHERE buyers_both >= 3
"""
