"""Reference DuckDB queries that tests use to validate the video jobs. They are not optimized for scale."""

from lakewright.plans.categories.sql import DOCUMENTS

ENTRIES = r"""
all_rows AS (
    SELECT *, CASE WHEN regexp_full_match(trending_date, '\d\d\.\d\d\.\d\d')
                   THEN try_strptime('20' || trending_date, '%Y.%d.%m')::DATE END AS trending_day,
           list_distinct(list_filter(
               list_transform(string_split(tags, '|'), lambda tag: lower(trim(replace(tag, '"', ''), ' '))),
               lambda tag: tag NOT IN ('', '[none]'))) AS tag_list
    FROM video_statistics),
analysed AS (FROM all_rows WHERE region IN ('ca', 'gb', 'us')),
dated AS (FROM analysed WHERE trending_day IS NOT NULL),
entries AS (FROM dated WHERE video_id IS NOT NULL)
"""

_TITLES = f"""
{DOCUMENTS},
titles AS (
    SELECT region AS title_region, id, first(snippet_title ORDER BY arrived_at DESC, snippet_title) AS category_title
    FROM items WHERE snippet_title IS NOT NULL GROUP BY ALL)
"""

DELIVERY_GAPS = f"""
WITH {ENTRIES},
days AS (
    SELECT unnest(generate_series(min(trending_day), max(trending_day), INTERVAL 1 DAY))::DATE AS trending_day
    FROM dated),
lists AS (
    SELECT region, trending_day, count(ingested_at) AS row_count, count(DISTINCT ingested_at) AS deliveries,
           min(ingested_at) AS first_ingested
    FROM (SELECT unnest(['ca', 'gb', 'us']) AS region, trending_day FROM days)
        LEFT JOIN dated USING (region, trending_day)
    GROUP BY ALL)
SELECT *, CASE WHEN row_count > 0 THEN greatest(first_ingested::DATE - trending_day - 1, 0)::INTEGER END AS days_late,
       CASE WHEN row_count = 0 THEN 'missing' WHEN deliveries > 1 THEN 'resent' WHEN days_late > 0 THEN 'late'
            ELSE 'ok' END AS status
FROM lists
"""

LATEST_DELIVERIES = f"""
WITH {ENTRIES}
SELECT region, trending_day, video_id, title, channel_title, category_id, views, likes, dislikes, ingested_at
FROM dated QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY region, trending_day)
"""

LATEST_VIDEOS = f"""
WITH {ENTRIES}
SELECT region, video_id, min(trending_day) OVER video AS first_day, trending_day AS last_day, title, views, likes,
       ingested_at
FROM entries WINDOW video AS (PARTITION BY region, video_id)
QUALIFY row_number() OVER (
    video ORDER BY trending_day DESC, ingested_at DESC, views DESC NULLS LAST, likes DESC NULLS LAST,
        title DESC NULLS LAST) = 1
"""

TITLED_STATISTICS = f"""
WITH {ENTRIES}, {_TITLES}
SELECT region, video_id, trending_date, title, channel_title, category_id, category_title, views, likes, dislikes
FROM analysed LEFT JOIN titles ON title_region = region AND id = category_id::VARCHAR
"""

CATEGORY_ENGAGEMENT = f"""
WITH {ENTRIES}, {_TITLES},
videos AS (
    SELECT region, category_id, video_id, greatest(max(views), 0) AS v, greatest(max(likes), 0) AS l,
           greatest(max(dislikes), 0) AS d
    FROM analysed WHERE video_id IS NOT NULL GROUP BY ALL)
SELECT region, category_id, category_title, count(*) AS videos, sum(v)::BIGINT AS views, sum(l)::BIGINT AS likes,
       sum(d)::BIGINT AS dislikes, median(v::DOUBLE) AS median_views, sum(l + d) / nullif(sum(v), 0) AS reaction_rate
FROM videos LEFT JOIN titles ON title_region = region AND id = category_id::VARCHAR GROUP BY ALL
"""

TOP_CHANNELS = f"""
WITH {ENTRIES},
videos AS (
    SELECT region, date_trunc('month', trending_day)::DATE AS trending_month, channel_title, video_id,
           count(DISTINCT trending_day) AS days, greatest(max(views), 0) AS peak
    FROM entries WHERE channel_title IS NOT NULL GROUP BY ALL),
channels AS (
    SELECT region, trending_month, channel_title, sum(days)::BIGINT AS appearances, count(*) AS videos,
           sum(peak)::BIGINT AS views
    FROM videos GROUP BY ALL)
SELECT region, trending_month, (row_number() OVER chart)::INTEGER AS channel_rank, channel_title, appearances, videos,
       views
FROM channels WINDOW chart AS (PARTITION BY region, trending_month ORDER BY appearances DESC, views DESC, channel_title)
QUALIFY channel_rank <= 20
"""

TAG_PERFORMANCE = f"""
WITH {ENTRIES},
reached AS (
    SELECT *, greatest(max(views) OVER (PARTITION BY region, video_id), 0) AS reach FROM analysed
    WHERE video_id IS NOT NULL),
carried AS (SELECT DISTINCT region, video_id, reach, unnest(tag_list) AS tag FROM reached)
SELECT region, tag, count(*) AS videos, sum(reach)::BIGINT AS views, avg(reach) AS mean_views,
       first(video_id ORDER BY reach DESC, video_id) AS top_video_id
FROM carried GROUP BY ALL
"""

PUBLISH_SLOTS = rf"""
WITH {ENTRIES},
timed AS (
    SELECT *, try_cast(publish_time[:23] AS TIMESTAMP) AS moment FROM entries
    WHERE regexp_full_match(publish_time, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{3}}Z')),
videos AS (
    SELECT region, video_id, min(moment) AS published, min(trending_day) AS first_day, greatest(max(views), 0) AS peak
    FROM timed WHERE moment IS NOT NULL GROUP BY ALL)
SELECT region, isodow(published)::INTEGER AS publish_weekday, hour(published)::INTEGER AS publish_hour,
       count(*) AS videos,
       avg(first_day - published::DATE) AS mean_lag_days, median(peak::DOUBLE) AS median_views
FROM videos GROUP BY ALL
"""

TRENDING_STREAKS = f"""
WITH {ENTRIES},
islands AS (
    SELECT *,
           trending_day - (dense_rank() OVER (PARTITION BY region, video_id ORDER BY trending_day))::INTEGER AS island
    FROM entries),
streaks AS (
    SELECT region, video_id, min(trending_day) AS first_day, max(trending_day) AS last_day, max(views) AS peak_views
    FROM islands GROUP BY region, video_id, island)
SELECT region, video_id, (row_number() OVER w)::INTEGER AS streak_no, first_day, last_day,
       (last_day - first_day + 1)::INTEGER AS streak_days, peak_views,
       (first_day - lag(last_day) OVER w - 1)::INTEGER AS days_away
FROM streaks WINDOW w AS (PARTITION BY region, video_id ORDER BY first_day)
"""

VIEW_GROWTH = f"""
WITH {ENTRIES},
days AS (
    SELECT region, video_id, trending_day, first(views ORDER BY ingested_at DESC, views DESC) AS views
    FROM entries WHERE entries.views >= 0 GROUP BY ALL)
SELECT *, lag(trending_day) OVER w AS previous_day, views - lag(views) OVER w AS views_gained,
       views_gained / (trending_day - previous_day) AS gain_per_day
FROM days WINDOW w AS (PARTITION BY region, video_id ORDER BY trending_day)
"""

REGION_SPREAD = f"""
WITH {ENTRIES},
debuts AS (
    SELECT place, video_id, min(trending_day) AS debut, count(*) OVER (PARTITION BY place) AS videos
    FROM (SELECT *, lower(trim(region, ' ')) AS place FROM all_rows)
    WHERE place <> '' AND video_id IS NOT NULL AND trending_day IS NOT NULL GROUP BY place, video_id)
SELECT a.place AS region_a, b.place AS region_b, count(*) AS shared_videos,
       count(*) / (max(a.videos) + max(b.videos) - count(*)) AS overlap,
       count(*) FILTER (a.debut < b.debut) AS a_first, count(*) FILTER (a.debut > b.debut) AS b_first,
       count(*) FILTER (a.debut = b.debut) AS same_day, avg(b.debut - a.debut) AS mean_lead_days
FROM debuts a JOIN debuts b ON a.video_id = b.video_id AND a.place < b.place GROUP BY ALL
"""
