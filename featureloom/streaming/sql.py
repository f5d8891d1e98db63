"""DuckDB reference queries for backfills with exact results. Each is named after its job."""

from featureloom.plans.clicks.sql import CLICK_LOG_INGEST
from featureloom.plans.posts.sql import (
    EXPORTED_POSTS,
    TAG_TRAINING_TABLE,
    training_rows_sql,
)
from featureloom.plans.sql import CHECKED_AD_LINES

STREAM_CLICK_INGEST = CLICK_LOG_INGEST
STREAM_TAG_TRAINING_TABLE = TAG_TRAINING_TABLE
STREAM_HOURLY_CLICK_RATE = f"""
SELECT date_trunc('hour', file_time) AS hour_start,
       count(DISTINCT log_pos) FILTER (status = 'ok') AS n_valid,
       count(DISTINCT log_pos) FILTER (status <> 'ok') AS n_rejected,
       count(DISTINCT log_pos) FILTER (status = 'ok' AND f[1] = '1') AS n_clicks,
       n_clicks / nullif(n_valid, 0) AS rate
FROM ({CHECKED_AD_LINES}) GROUP BY hour_start
"""
STREAM_CLICK_RATE_BY_CATEGORY = f"""
SELECT coalesce(c1, '') AS category, count(*) AS n_rows, sum(clicked)::BIGINT AS n_clicks,
       avg(clicked) AS rate, max(log_pos) AS last_pos
FROM ({CLICK_LOG_INGEST}) GROUP BY category
"""
TAG_TABLE_UPSERT = f"""
WITH newest AS (
    SELECT post_id, title, content_html, tags FROM ({EXPORTED_POSTS})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY post_id ORDER BY file_time DESC, file_id DESC, record_no DESC
    )
),
current_posts AS (FROM forum_posts ANTI JOIN newest USING (post_id) UNION ALL FROM newest)
{training_rows_sql("current_posts")}
"""
