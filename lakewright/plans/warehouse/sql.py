"""Reference DuckDB queries that tests compare the warehouse jobs against. They are not designed to scale."""

# Each table's columns in file order. Columns without a type are strings.
FILE_COLUMNS = {
    "territories": "salesterritorykey:BIGINT region country continent",
    "product_subcategories": "productsubcategorykey:BIGINT subcategoryname productcategorykey:BIGINT",
    "customers": "customerkey:BIGINT prefix firstname lastname birthdate:DATE maritalstatus:CODE gender:CODE "
    "emailaddress annualincome totalchildren:INTEGER educationlevel occupation homeowner:CODE",
    "products": "productkey:BIGINT productsubcategorykey:BIGINT productsku productname modelname productdescription "
    "productcolor productsize productstyle productcost:MONEY productprice:MONEY",
    "sales": "orderdate:DATE stockdate:DATE ordernumber productkey:BIGINT customerkey:BIGINT territorykey:BIGINT "
    "orderlineitem:INTEGER orderquantity:INTEGER",
}

_CONVERSIONS = {
    "": "@",
    "BIGINT": "CASE WHEN regexp_full_match(@, '[+-]?[0-9]+') THEN try_cast(@ AS BIGINT) END",
    "INTEGER": "CASE WHEN regexp_full_match(@, '[+-]?[0-9]+') THEN try_cast(@ AS INTEGER) END",
    "MONEY": r"CASE WHEN regexp_full_match(@, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(@ AS DECIMAL(10, 2)) END",
    "CODE": "CASE WHEN length(@) <= 3 THEN rpad(@, 3, ' ') END",
    "DATE": r"CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') "
    "THEN try_strptime(@, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END",
}


def _column_expressions(table: str) -> list[tuple[str, str, str]]:
    """Return each column's name and the SQL expressions for its raw and typed values."""
    column_specs = [column.partition(":") for column in FILE_COLUMNS[table].split()]
    return [
        (
            name,
            f"f[{position}]",
            _CONVERSIONS[column_type].replace("@", f"f[{position}]"),
        )
        for position, (name, _, column_type) in enumerate(column_specs, start=1)
    ]


def _typed_records_cte(table: str) -> str:
    columns = _column_expressions(table)
    bad_value_cases = " ".join(
        f"WHEN {raw_expr} IS NOT NULL AND ({typed_expr}) IS NULL THEN ['bad_value', '{name}', {raw_expr}]"
        for name, raw_expr, typed_expr in columns
    )
    return f"""
{table}_records AS (
    SELECT file_name, arrived_at, table_name, decision = 'load' AS is_new, record_no,
           {", ".join(f"{typed_expr} AS {name}" for name, _, typed_expr in columns)},
           CASE WHEN open_quote THEN ['open_quote'] WHEN len(f) < {len(columns)} THEN ['too_few_fields']
                WHEN len(f) > {len(columns)} THEN ['too_many_fields'] {bad_value_cases} END AS defect
    FROM split_records WHERE table_name = '{table}')"""


ROUTED = rf"""
named AS (
    SELECT *, regexp_replace(replace(lower(file_name), '.csv', ''), '_[^_]*$', '') AS table_name,
           list_position({list(FILE_COLUMNS)}, table_name) AS place
    FROM inbox_files WHERE feed = 'shop'),
routed AS (
    SELECT *, CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'wrong_ending'
        WHEN EXISTS (FROM load_ledger WHERE lower(filename) = lower(n.file_name)) THEN 'already_loaded'
        WHEN EXISTS (FROM named o WHERE ends_with(o.file_name, '.csv') AND lower(o.file_name) = lower(n.file_name)
                     AND (o.arrived_at, o.file_name) < (n.arrived_at, n.file_name)) THEN 'repeated_name'
        WHEN place IS NULL THEN 'unknown_table' ELSE 'load' END AS decision
    FROM named n)
"""

RECORDS = rf"""
{ROUTED},
texts AS (
    SELECT * EXCLUDE (content), list_filter(list_transform(
        CASE WHEN place > 2 THEN regexp_extract_all(content, '(?:[^"\n]|"[^"]*"?)+\n?')
             ELSE regexp_extract_all(content, '[^\n]+\n?') END,
        lambda r: regexp_replace(r, '\r?\n$', '')), lambda r: r <> '')[2:] AS records
    FROM routed WHERE place IS NOT NULL AND decision <> 'wrong_ending'),
split_records AS (
    SELECT *, place > 2 AND len(string_split(record, '"')) % 2 = 0 AS open_quote,
           CASE WHEN place > 2 THEN list_transform(
                    regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1),
                    lambda t: replace(regexp_replace(nullif(t, ''), '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"'))
                ELSE list_transform(string_split(record, ','), lambda t: nullif(t, '\N')) END AS f
    FROM (SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM texts)),
{",".join(map(_typed_records_cte, FILE_COLUMNS))},
new_records AS (
    SELECT file_name, arrived_at, table_name, record_no, defect, salesterritorykey::VARCHAR AS key_value
    FROM territories_records WHERE is_new
    UNION ALL SELECT file_name, arrived_at, table_name, record_no, defect, productsubcategorykey::VARCHAR
    FROM product_subcategories_records WHERE is_new
    UNION ALL SELECT file_name, arrived_at, table_name, record_no, defect, customerkey::VARCHAR FROM customers_records
    WHERE is_new
    UNION ALL SELECT file_name, arrived_at, table_name, record_no, defect, productkey::VARCHAR FROM products_records
    WHERE is_new
    UNION ALL SELECT file_name, arrived_at, table_name, record_no, defect, ordernumber FROM sales_records WHERE is_new)
"""

KEYS = """
stored_keys AS (
    SELECT 'territories' AS table_name, salesterritorykey::VARCHAR AS key_value FROM shop_territories
    UNION ALL SELECT 'product_subcategories', productsubcategorykey::VARCHAR FROM shop_subcategories
    UNION ALL SELECT 'customers', customerkey::VARCHAR FROM shop_customers
    UNION ALL SELECT 'products', productkey::VARCHAR FROM shop_products
    UNION ALL SELECT 'sales', ordernumber FROM shop_sales),
pointers AS (
    SELECT file_name, arrived_at, table_name, record_no,
           unnest(['productkey', 'customerkey', 'territorykey']) AS column_name,
           unnest(['products', 'customers', 'territories']) AS parent,
           unnest([productkey, customerkey, territorykey]) AS target
    FROM sales_records WHERE is_new AND defect IS NULL
    UNION ALL
    SELECT file_name, arrived_at, table_name, record_no, 'productsubcategorykey', 'product_subcategories',
           productsubcategorykey
    FROM products_records WHERE is_new AND defect IS NULL)
"""

FILE_ROUTING = f"""
WITH {ROUTED}
SELECT file_name, table_name, decision, CASE WHEN decision = 'load' THEN place::INTEGER END AS load_order,
       CASE WHEN load_order <= 2 THEN 'plain' WHEN load_order > 2 THEN 'quoted' END AS file_format
FROM routed
"""

HEADER_DRIFT = rf"""
WITH {ROUTED},
shop_columns(table_name, names) AS (
    VALUES {", ".join(f"('{table}', {[name for name, _, _ in _column_expressions(table)]})" for table in FILE_COLUMNS)}),
feed_columns AS (
    SELECT rtrim(table_name, 's') AS feed, list(column_name ORDER BY ordinal_position) AS names
    FROM information_schema.columns WHERE table_name IN ('booking_requests', 'booking_movements', 'airports')
    GROUP BY ALL),
files AS (
    SELECT file_name, feed, content, names FROM routed JOIN shop_columns USING (table_name)
    WHERE decision <> 'wrong_ending'
    UNION ALL SELECT file_name, feed, content, names FROM inbox_files JOIN feed_columns USING (feed)),
headers AS (
    SELECT *, string_split(list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')[1], ',') AS found
    FROM files),
fields AS (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(found)))) AS n FROM headers WHERE found IS NOT NULL)
SELECT file_name, n::INTEGER AS field_no, feed, names[n] AS expected_name,
       lower(trim(replace(found[n], '"', ''), ' ')) AS found_name
FROM fields WHERE expected_name IS DISTINCT FROM found_name
"""

LEDGER_FINDINGS = """
SELECT file_name, routed_table, count(*) AS entries,
       count(*) FILTER (lower(tablename) IS DISTINCT FROM routed_table) AS wrong_table_entries,
       count(*) - count(timeloaded) AS untimed_entries, min(timeloaded) AS first_loaded, max(timeloaded) AS last_loaded
FROM (SELECT *, lower(filename) AS file_name,
    regexp_replace(replace(file_name, '.csv', ''), '_[^_]*$', '') AS routed_table
      FROM load_ledger WHERE filename IS NOT NULL)
GROUP BY file_name, routed_table HAVING entries > 1 OR wrong_table_entries > 0 OR untimed_entries > 0
"""

RESENT_FILES = r"""
SELECT file_name, feed, arrived_at, first_value(file_name) OVER copies AS original_file,
       first_value(arrived_at) OVER copies AS original_arrived_at, lower(file_name) = lower(original_file) AS same_name
FROM inbox_files WHERE len(list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')) > 1
WINDOW copies AS (PARTITION BY feed, content ORDER BY arrived_at, file_name) QUALIFY row_number() OVER copies > 1
"""

LOAD_FRESHNESS = f"""
WITH files AS (
    SELECT regexp_replace(replace(lower(filename), '.csv', ''), '_[^_]*$', '') AS table_name, lower(filename),
           min(timeloaded)::DATE AS loaded_on
    FROM load_ledger WHERE timeloaded IS NOT NULL GROUP BY ALL),
paused AS (
    SELECT *, loaded_on - 1 - (
        SELECT max(loaded_on) FROM files e WHERE e.table_name = f.table_name AND e.loaded_on < f.loaded_on) AS pause
    FROM files f WHERE table_name IN {tuple(FILE_COLUMNS)})
SELECT table_name, count(*) AS files, count(DISTINCT loaded_on) AS load_days, min(loaded_on) AS first_day,
       max(loaded_on) AS last_day, max(pause)::INTEGER AS longest_pause_days,
       (max(max(loaded_on)) OVER () - max(loaded_on))::INTEGER AS days_behind
FROM paused GROUP BY table_name
"""

INTEGRITY_FINDINGS = """
WITH declared(table_name, column_names, parent_table) AS (VALUES
    ('territories', 'salesterritorykey', NULL), ('product_subcategories', 'productsubcategorykey', NULL),
    ('customers', 'customerkey', NULL), ('products', 'productkey', NULL), ('sales', 'ordernumber', NULL),
    ('products', 'productsubcategorykey', 'product_subcategories'), ('sales', 'productkey', 'products'),
    ('sales', 'customerkey', 'customers'), ('sales', 'territorykey', 'territories')),
stored(table_name, stored_row) AS (
    SELECT 'territories', to_json(t) FROM shop_territories t
    UNION ALL SELECT 'product_subcategories', to_json(t) FROM shop_subcategories t
    UNION ALL SELECT 'customers', to_json(t) FROM shop_customers t
    UNION ALL SELECT 'products', to_json(t) FROM shop_products t
    UNION ALL SELECT 'sales', to_json(t) FROM shop_sales t),
cells AS (SELECT *, stored_row ->> column_names AS cell FROM declared LEFT JOIN stored USING (table_name)),
holders AS (SELECT table_name AS holder, cell, count(*) AS uses FROM cells WHERE parent_table IS NULL GROUP BY ALL),
judged AS (
    SELECT c.*, stored_row IS NOT NULL AND CASE
        WHEN parent_table IS NULL THEN c.cell IS NULL OR uses > 1 ELSE c.cell IS NOT NULL AND uses IS NULL END AS bad
    FROM cells c LEFT JOIN holders h ON holder = coalesce(parent_table, table_name) AND h.cell = c.cell)
SELECT table_name, CASE WHEN parent_table IS NULL THEN 'primary_key' ELSE 'foreign_key' END AS constraint_type,
       column_names, parent_table, count(stored_row) AS rows_checked, count(*) FILTER (bad) AS violating_rows,
       count(DISTINCT [cell]) FILTER (bad) AS violating_values, min(cell) FILTER (bad) AS example_value
FROM judged GROUP BY ALL
"""

_WELL_FORMED = "SELECT * EXCLUDE (arrived_at, table_name, is_new, defect) FROM {}_records WHERE defect IS NULL"
CUSTOMER_RECORDS = f"WITH {RECORDS} {_WELL_FORMED.format('customers')}"
PRODUCT_RECORDS = f"WITH {RECORDS} {_WELL_FORMED.format('products')}"
TERRITORY_RECORDS = f"WITH {RECORDS} {_WELL_FORMED.format('territories')}"

BAD_RECORDS = f"""
WITH {RECORDS}
SELECT file_name, record_no, table_name, defect[1] AS reason, defect[2] AS column_name, defect[3] AS raw_value
FROM new_records WHERE defect IS NOT NULL
"""

PRIMARY_KEY_VIOLATIONS = f"""
WITH {RECORDS}, {KEYS},
counted AS (
    SELECT table_name, key_value, count(*) AS new_records, count(DISTINCT file_name) AS new_files,
           min(file_name) AS first_file
    FROM new_records WHERE defect IS NULL GROUP BY ALL)
SELECT c.*, s.key_value IS NOT NULL AS already_stored
FROM counted c LEFT JOIN stored_keys s ON s.table_name = c.table_name AND s.key_value = c.key_value
WHERE c.key_value IS NULL OR new_records > 1 OR already_stored
"""

FOREIGN_KEY_VIOLATIONS = f"""
WITH {RECORDS}, {KEYS},
parents AS (FROM stored_keys UNION SELECT table_name, key_value FROM new_records WHERE defect IS NULL)
SELECT file_name, column_name, target AS missing_key, table_name, count(*) AS records, min(record_no) AS first_record_no
FROM pointers
WHERE target IS NOT NULL AND NOT EXISTS (FROM parents p WHERE p.table_name = parent AND p.key_value = target::VARCHAR)
GROUP BY ALL
"""

MERGED_CUSTOMERS = f"""
WITH {RECORDS},
changes AS (
    SELECT * EXCLUDE (file_name, arrived_at, table_name, is_new, record_no, defect) FROM customers_records
    WHERE is_new AND defect IS NULL AND customerkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerkey ORDER BY arrived_at DESC, file_name DESC, record_no DESC) = 1),
real_changes AS (FROM changes EXCEPT FROM shop_customers)
SELECT *, CASE WHEN customerkey IN (SELECT customerkey
FROM shop_customers) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM real_changes
UNION ALL SELECT *, 'unchanged' FROM shop_customers ANTI JOIN real_changes USING (customerkey)
"""

PRICE_HISTORY = f"""
WITH {RECORDS},
prices AS (
    SELECT productkey, productcost, productprice, NULL::TIMESTAMP AS valid_from FROM shop_products
    UNION ALL (
        SELECT productkey, productcost, productprice, arrived_at FROM products_records
        WHERE is_new AND defect IS NULL AND productkey IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY productkey, arrived_at ORDER BY file_name DESC, record_no DESC) = 1)),
versions AS (
    FROM prices WINDOW w AS (PARTITION BY productkey ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR productcost IS DISTINCT FROM lag(productcost) OVER w
         OR productprice IS DISTINCT FROM lag(productprice) OVER w)
SELECT productkey, (row_number() OVER v)::INTEGER AS version_no, productcost, productprice, valid_from,
       lead(valid_from) OVER v AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW v AS (PARTITION BY productkey ORDER BY valid_from NULLS FIRST)
"""
