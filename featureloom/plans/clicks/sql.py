"""DuckDB reference queries for the exact click log jobs. Each constant is named after its job."""

from itertools import combinations

from featureloom.plans.sql import (
    AD_CATEGORIES,
    AD_INTEGERS,
    CHECKED_AD_LINES,
    chi_square_ranking_sql,
    roc_auc_sql,
)


def _unpivot_sql(table: str, features: list[str], value: str = "{}") -> str:
    values = ", ".join(map(value.format, features))
    return f"(SELECT *, unnest({features}) AS feature, unnest([{values}]) AS value FROM {table})"


_FIELDS = ", ".join(
    ["f[1]::INT AS clicked"]
    + [
        f"nullif(f[{n}], '')::BIGINT AS {name}"
        for n, name in enumerate(AD_INTEGERS, start=2)
    ]
    + [
        f"nullif(f[{n}], '') AS {name}"
        for n, name in enumerate(AD_CATEGORIES, start=15)
    ]
)
_RATES = "count(*) AS n_rows, count(*) FILTER (clicked = 1) AS n_clicks, n_clicks / n_rows AS rate"
_SPLIT = """(
    SELECT *, row_number() OVER (ORDER BY log_pos) <= count(*) OVER () * 4 // 5 AS is_train
    FROM ad_impressions
)"""
_INTEGER_VALUES = _unpivot_sql("ad_impressions", AD_INTEGERS)
_CATEGORY_VALUES = _unpivot_sql(_SPLIT, AD_CATEGORIES, "coalesce({}, '')")

SCAN_CLICK_LOG = f"SELECT {_FIELDS} FROM ({CHECKED_AD_LINES}) WHERE status = 'ok'"
CLICK_LOG_INGEST = f"""
SELECT DISTINCT log_pos, {_FIELDS} FROM ({CHECKED_AD_LINES}) WHERE status = 'ok'
"""
SPLIT_FIELDS = f"""
SELECT log_pos, len(f)::INT AS n_fields, f[1] AS first_field, f[-1] AS last_field
FROM ({CHECKED_AD_LINES})
"""

CLICK_FEATURE_SUMMARY = f"""
WITH texts AS (
    SELECT feature, value, if(feature LIKE 'i%', TRY_CAST(value AS BIGINT), NULL) AS number
    FROM {_unpivot_sql("ad_impressions", AD_INTEGERS + AD_CATEGORIES, "{}::VARCHAR")}
),
tops AS (
    SELECT feature, value AS top_value, count(*) AS n FROM texts WHERE value IS NOT NULL
    GROUP BY feature, value
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1
)
SELECT feature, count(texts.feature) - count(value) AS n_missing,
       count(DISTINCT value) AS n_distinct, top_value, coalesce(n, 0) AS top_rows,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM (SELECT unnest({AD_INTEGERS + AD_CATEGORIES}) AS feature)
LEFT JOIN texts USING (feature) LEFT JOIN tops USING (feature)
GROUP BY ALL
"""
CLICK_RATE_BY_CATEGORY = f"""
SELECT feature, value AS category, {_RATES} FROM {_CATEGORY_VALUES} GROUP BY feature, value
"""
CLICK_RATE_BY_BUCKET = f"""
SELECT feature,
       coalesce(if(value > 0, length(value::VARCHAR), sign(value)), -2)::INT AS bucket_no, {_RATES}
FROM {_INTEGER_VALUES} GROUP BY feature, bucket_no
"""
CLICK_RATE_DRIFT = f"""
SELECT slice_no, min(log_pos) AS first_pos, max(log_pos) AS last_pos, {_RATES},
       sum(n_clicks) OVER (ORDER BY slice_no) / sum(n_rows) OVER (ORDER BY slice_no) AS running_rate
FROM (
    SELECT *,
           (100 * (row_number() OVER (ORDER BY log_pos) - 1) // count(*) OVER ())::INT AS slice_no
    FROM ad_impressions
)
GROUP BY slice_no
"""
_CATEGORY_RANKING = chi_square_ranking_sql(f"""
    SELECT 0 AS trial, feature, feature[2:]::INT AS slot, value AS category, clicked AS label
    FROM {_CATEGORY_VALUES}""")
CLICK_CHI_SQUARE = f"""
SELECT feature, coalesce(statistic, 0) AS statistic, coalesce(dof, 0) AS dof,
       coalesce(p_value, 1) AS p_value, coalesce(place, feature[2:]::INT) AS place
FROM (SELECT unnest({AD_CATEGORIES}) AS feature) LEFT JOIN ({_CATEGORY_RANKING}) USING (feature)
"""
CLICK_FEATURE_CORRELATION = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
           nullif(corr({a}, {b}), 'NaN') AS correlation
    FROM ad_impressions WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a, b in combinations(AD_INTEGERS, 2)
)
_INTEGER_AREAS = roc_auc_sql(
    f"SELECT feature AS name, value AS score, clicked = 1 AS positive FROM {_INTEGER_VALUES}"
)
CLICK_FEATURE_AUC = f"""
SELECT feature, count(value) AS n_present, auc
FROM (SELECT unnest({AD_INTEGERS}) AS feature)
LEFT JOIN {_INTEGER_VALUES} USING (feature) LEFT JOIN ({_INTEGER_AREAS}) ON name = feature
GROUP BY ALL
"""


def _frequency_index_sql(condition: str) -> str:
    return f"""
    SELECT feature, value AS category, count(*) AS n_rows,
           row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, value) - 1
               AS category_index
    FROM {_CATEGORY_VALUES} WHERE {condition} GROUP BY feature, value"""


CLICK_CATEGORY_INDEX = _frequency_index_sql("true")
_FILLED = ", ".join(
    f"coalesce({name}::DOUBLE, avg({name}) FILTER (is_train) OVER (), 0) AS {name}"
    for name in AD_INTEGERS
)
_INDEXED = ", ".join(
    f"max(code) FILTER (feature = '{name}') AS {name}" for name in AD_CATEGORIES
)
CLICK_FEATURE_TABLE = f"""
WITH dictionary AS ({_frequency_index_sql("is_train")}),
sizes AS (SELECT feature, count(*) AS size FROM dictionary GROUP BY feature),
coded AS (
    SELECT log_pos, feature, coalesce(category_index, size, 0) AS code
    FROM (SELECT log_pos, feature, value AS category FROM {_CATEGORY_VALUES})
    LEFT JOIN dictionary USING (feature, category) LEFT JOIN sizes USING (feature)
)
SELECT * FROM (SELECT log_pos, is_train, clicked, {_FILLED} FROM {_SPLIT})
JOIN (SELECT log_pos, {_INDEXED} FROM coded GROUP BY log_pos) USING (log_pos)
"""
CLICK_RATE_BASELINE = f"""
WITH seen AS (
    SELECT feature AS name, value, is_train, clicked = 1 AS positive FROM {_CATEGORY_VALUES}
),
overall AS (SELECT count(*) FILTER (positive) / count(*) FROM seen WHERE is_train),
rates AS (
    SELECT name, value, count(*) FILTER (positive) / count(*) AS rate
    FROM seen WHERE is_train GROUP BY ALL
),
scored AS (
    SELECT *, coalesce(rate, (FROM overall)) AS score
    FROM seen LEFT JOIN rates USING (name, value) WHERE NOT is_train
)
SELECT name AS feature, count(value) AS n_test, count(value) - count(rate) AS n_unseen, auc
FROM (SELECT unnest({AD_CATEGORIES}) AS name)
LEFT JOIN scored USING (name) LEFT JOIN ({roc_auc_sql("FROM scored")}) USING (name)
GROUP BY ALL
"""

_BOTH_LOGS = f"""(
    SELECT *, false AS is_new FROM ad_impressions UNION ALL SELECT *, true FROM ({CLICK_LOG_INGEST})
)"""
CLICK_FEATURE_SHIFT = f"""
WITH counts AS (
    SELECT feature,
           CASE WHEN feature LIKE 'c%' OR value IN ('', '0') THEN value
                WHEN value LIKE '-%' THEN '-' ELSE length(value)::VARCHAR END AS kind,
           count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS fresh
    FROM {_unpivot_sql(_BOTH_LOGS, AD_INTEGERS + AD_CATEGORIES, "coalesce({}::VARCHAR, '')")}
    GROUP BY feature, kind
),
shares AS (
    SELECT *, old / nullif(sum(old) OVER (PARTITION BY feature), 0) AS old_share,
           fresh / nullif(sum(fresh) OVER (PARTITION BY feature), 0) AS fresh_share
    FROM counts
)
SELECT feature, sum(old_share * (kind = '')::INT) AS missing_history,
       sum(fresh_share * (kind = '')::INT) AS missing_new,
       coalesce(sum(fresh) FILTER (old = 0), 0)::BIGINT AS n_unseen,
       sum(abs(old_share - fresh_share)) / 2 AS distance
FROM (SELECT unnest({AD_INTEGERS + AD_CATEGORIES}) AS feature) LEFT JOIN shares USING (feature)
GROUP BY feature
"""
