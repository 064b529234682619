"""DuckDB reference queries that tests compare with the category jobs' output. Not designed to scale."""

DOCUMENTS = """
decoded AS (
    SELECT *, url_decode(replace(object_key, '+', ' ')) AS decoded_key,
           lower(split_part(split_part(decoded_key, '/', -1), '_', 1)) AS region,
           CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM category_documents),
parsed AS (
    SELECT * EXCLUDE (body, document), json_extract(document, '$.items[*]') AS items, CASE
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_type(document, '$.items') IS DISTINCT FROM 'ARRAY'
          OR len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) > 0 THEN 'no_items'
        WHEN len(items) = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM decoded),
items AS (
    SELECT object_key, arrived_at, decoded_key, region, item_no::INTEGER AS item_no, item ->> 'kind' AS kind,
           item ->> 'etag' AS etag, item ->> 'id' AS id, item ->> '$.snippet.channelId' AS snippet_channelid,
           item ->> '$.snippet.title' AS snippet_title,
           CASE WHEN json_type(item, '$.snippet.assignable') = 'BOOLEAN'
                THEN (item ->> '$.snippet.assignable') = 'true' END AS snippet_assignable
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM parsed WHERE status = 'ok'))
"""

DOCUMENT_AUDIT = f"""
WITH {DOCUMENTS},
versions AS (SELECT object_key, arrived_at, region, count(*) AS notifications, status FROM parsed GROUP BY ALL),
once AS (SELECT *, count(*) OVER (PARTITION BY object_key, arrived_at, id) AS uses FROM (SELECT DISTINCT * FROM items))
SELECT object_key, arrived_at, region, notifications, status, count(item_no) AS item_count,
       count(item_no) - count(id) AS without_id, count(item_no) - count(snippet_title) AS without_title,
       count(DISTINCT id) FILTER (uses > 1) AS repeated_ids
FROM versions LEFT JOIN once USING (object_key, arrived_at, region) GROUP BY ALL
"""

TITLE_HISTORY = f"""
WITH {DOCUMENTS},
observations AS (
    SELECT region, id, arrived_at, min(snippet_title) AS title FROM items
    WHERE id IS NOT NULL AND snippet_title IS NOT NULL GROUP BY ALL),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY region, id ORDER BY arrived_at)
            - row_number() OVER (PARTITION BY region, id, title ORDER BY arrived_at) AS island
    FROM observations)
SELECT region, id, min(arrived_at) AS valid_from, title, max(arrived_at) AS last_seen,
       lead(min(arrived_at)) OVER (PARTITION BY region, id ORDER BY min(arrived_at)) AS valid_to,
           count(*) AS observations
FROM islands GROUP BY region, id, title, island
"""

SURVIVING_ITEMS = f"""
WITH {DOCUMENTS},
ranked AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY arrived_at DESC, object_key DESC) AS overall,
           dense_rank() OVER (PARTITION BY region ORDER BY arrived_at DESC, object_key DESC) AS in_region
    FROM items)
SELECT write_mode, region, item_no, object_key, kind, etag, id, snippet_channelid, snippet_title, snippet_assignable
FROM (SELECT 'overwrite' AS write_mode, * FROM ranked WHERE overall = 1
      UNION ALL SELECT 'overwrite_partitions', * FROM ranked WHERE in_region = 1)
"""
