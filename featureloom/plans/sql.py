"""Simple, single-node DuckDB reference SQL that defines the expected output of the exact jobs.

The `sql` modules serve as specifications: tests compare each job with its query, run over views
named after the warehouse tables. This module contains the shared helpers and the quality report.
"""

AD_INTEGERS = [f"i{number}" for number in range(1, 14)]
AD_CATEGORIES = [f"c{number}" for number in range(1, 27)]

_CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'


def parse_integer_sql(text: str, data_type: str = "BIGINT") -> str:
    """Build an expression that parses a plain integer, or is null if malformed or out of range."""
    return f"if(regexp_full_match({text}, '-?[0-9]+'), TRY_CAST({text} AS {data_type}), NULL)"


def csv_fields_sql(record: str) -> str:
    """Build an expression for a CSV record's unescaped fields, or null if quoting is malformed."""
    return f"""
    CASE WHEN regexp_full_match({record} || ',', '(?:{_CSV_FIELD},)*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all({record} || ',', '{_CSV_FIELD},', 1)
    ] END"""


def chi_square_ranking_sql(observations_sql: str) -> str:
    """Build a query that ranks features by chi-square test within each trial.

    `observations_sql` must return `trial`, `feature`, `slot`, `category` and `label` columns.
    """
    return f"""
    WITH observations AS ({observations_sql}),
    cells AS (SELECT trial, feature, category, label, count(*) AS n FROM observations GROUP BY ALL),
    categories AS (
        SELECT trial, feature, slot, category, count(*) AS n FROM observations GROUP BY ALL
    ),
    labels AS (
        SELECT trial, feature, label,
               count(*) / sum(count(*)) OVER (PARTITION BY trial, feature) AS share
        FROM observations GROUP BY trial, feature, label
    ),
    tests AS (
        SELECT trial, feature, slot,
               sum((coalesce(cells.n, 0) - categories.n * share) ** 2 / (categories.n * share))
                   AS statistic,
               (count(DISTINCT category) - 1) * (count(DISTINCT label) - 1) AS dof
        FROM categories
        JOIN labels USING (trial, feature)
        LEFT JOIN cells USING (trial, feature, category, label)
        GROUP BY ALL
    ),
    tails AS (
        -- The power series of the incomplete gamma function.
        SELECT *, CASE
            WHEN dof = 0 OR statistic < 1e-9 THEN 1
            WHEN statistic > dof + 12 * sqrt(dof) + 100 THEN 0
            ELSE 1 - list_sum([
                exp((dof / 2 + j) * ln(statistic / 2) - statistic / 2 - lgamma(dof / 2 + j + 1))
                FOR j IN range(500 + 20 * sqrt(dof)::INT)
            ]) END AS tail
        FROM tests
    )
    SELECT trial, feature, statistic, dof, if(tail < 1e-9, 0, tail) AS p_value,
           row_number() OVER (
               PARTITION BY trial ORDER BY round(p_value, 12), round(statistic, 9) DESC, slot
           )::INT AS place
    FROM tails"""


def roc_auc_sql(scores_sql: str) -> str:
    """Build a query that computes class counts and ROC AUC for each `name`.

    `scores_sql` must return `name`, `score` and `positive` columns.
    """
    return f"""
    SELECT name, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative,
           (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY name ORDER BY score NULLS FIRST)
                  + (count(*) OVER (PARTITION BY name, score) - 1) / 2 AS mean_rank
        FROM ({scores_sql})
    )
    GROUP BY name"""


def validate_passenger_lines_sql(table: str, labeled: bool) -> str:
    """Build a query that adds parsed fields (`f`) and a validation status to passenger lines."""
    return f"""
    SELECT *, CASE
        WHEN raw_line = '' THEN 'blank'
        WHEN raw_line LIKE 'PassengerId,%' THEN 'header'
        WHEN len(f) IS DISTINCT FROM {12 if labeled else 11} THEN 'bad_fields'
        WHEN {labeled} AND f[2] NOT IN ('0', '1') THEN 'bad_label'
        WHEN {parse_integer_sql("f[1]")} IS NULL THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM (SELECT *, {csv_fields_sql("raw_line")} AS f FROM {table})"""


CHECKED_AD_LINES = f"""
SELECT *, CASE
    WHEN raw_line = '' THEN 'blank'
    WHEN len(f) <> 40 THEN 'bad_fields'
    WHEN f[1] NOT IN ('0', '1') THEN 'bad_label'
    WHEN len([x FOR x IN f[2:14] IF x <> '' AND {parse_integer_sql("x")} IS NULL]) > 0 THEN 'bad_number'
    ELSE 'ok' END AS status
FROM (SELECT *, string_split(raw_line, chr(9)) AS f FROM ad_log_lines)
"""

REJECTED_LINES_REPORT = f"""
SELECT source, status, count(*) AS n_lines
FROM (
    SELECT 'labeled_lines' AS source, status FROM ({validate_passenger_lines_sql("labeled_lines", True)})
    UNION ALL
    SELECT 'unlabeled_lines', status FROM ({validate_passenger_lines_sql("unlabeled_lines", False)})
    UNION ALL
    SELECT 'ad_log_lines', status FROM ({CHECKED_AD_LINES})
)
GROUP BY ALL
"""
