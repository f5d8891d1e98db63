"""DuckDB reference SQL for the exact passenger jobs. Each constant is named after its job."""

from featureloom.plans.sql import (
    validate_passenger_lines_sql,
    chi_square_ranking_sql,
    csv_fields_sql,
    parse_integer_sql,
    roc_auc_sql,
)


def _null_if_missing(column: str) -> str:
    return f"if(isfinite({column}) AND {column} <> 0, {column}, NULL)"


def _mean(column: str) -> str:
    return f"round(avg({_null_if_missing(column)})::DECIMAL(38, 10), 2)::DOUBLE"


def _age_bucket(age: str) -> str:
    return f"len([s FOR s IN [13, 18, 23, 29, 34, 43] IF s <= {age}])::INT"


def _log_fare(fare: str) -> str:
    return f"round(log10(if({fare} > 0, {fare}, NULL)), 5)"


def _fare_bucket(fare: str) -> str:
    return " + ".join(
        f"({_log_fare(fare)} >= {split})::INT" for split in (0.9, 1.2, 1.5)
    )


def _as_text(*columns: str) -> str:
    return ", ".join(f"coalesce({name}::VARCHAR, '') AS {name}" for name in columns)


def _unpivot_categories(table: str, *features: str, keep: str = "survived") -> str:
    return f"""
    UNPIVOT (SELECT {keep}, {_as_text(*features)} FROM {table})
    ON {", ".join(features)} INTO NAME feature VALUE category"""


def _typed_lines(table: str, labeled: bool) -> str:
    pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, port = (
        f"f[{position + labeled}]" for position in range(2, 12)
    )
    double_template = r"if(regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?'), TRY_CAST({0} AS DOUBLE), NULL)"
    return f"""
    SELECT f[1]::BIGINT AS passenger_id, {"f[2]::INT AS survived," if labeled else ""}
           {parse_integer_sql(pclass, "INT")} AS pclass, nullif({name}, '') AS full_name,
           nullif({sex}, '') AS sex, {double_template.format(age)} AS age,
           {parse_integer_sql(sibsp, "INT")} AS sibsp, {parse_integer_sql(parch, "INT")} AS parch,
           nullif({ticket}, '') AS ticket, {double_template.format(fare)} AS fare,
           nullif({cabin}, '') AS cabin, nullif({port}, '') AS embarked
    FROM ({validate_passenger_lines_sql(table, labeled)}) WHERE status = 'ok'"""


_TITLE = "coalesce(trim(split_part(split_part(full_name, ',', 2), '.', 1), ' '), '')"
_TITLE_CODE = (
    f"coalesce((SELECT title_code FROM title_groups g WHERE g.title = {_TITLE}), 0)"
)
_PORT = "coalesce(nullif(embarked, ''), 'S')"
_RATES = (
    "count(*) AS n_rows, sum(survived)::BIGINT AS n_survived, avg(survived) AS rate"
)
_SCANNED = f"""{_TITLE} AS title, pclass, sex, coalesce(age, 0) AS age, sibsp, parch,
    coalesce(fare, 0) AS fare, embarked"""

_TRAINING = "(SELECT * FROM labeled_passengers WHERE survived IN (0, 1))"
_BOTH = f"""(
    SELECT 'labeled' AS source, * EXCLUDE (survived) FROM {_TRAINING}
    UNION ALL SELECT 'unlabeled', * FROM unlabeled_passengers
)"""
_EVERYONE = """(
    SELECT true AS labeled, * EXCLUDE (survived) FROM labeled_passengers
    UNION ALL SELECT false, * FROM unlabeled_passengers
)"""
_PER_TABLE = "count(*) FILTER (labeled) AS n_labeled, count(*) FILTER (NOT labeled) AS n_unlabeled"
_FILLED_AGE = (
    f"coalesce({_null_if_missing('age')}, (SELECT {_mean('age')} FROM {_TRAINING}))"
)
_FILLED_FARE = (
    f"coalesce({_null_if_missing('fare')}, (SELECT {_mean('fare')} FROM {_TRAINING}))"
)
_PAID = """(
    SELECT *, log10(fare) AS log_fare FROM labeled_passengers
    WHERE isfinite(fare) AND fare > 0 AND pclass IS NOT NULL
)"""


def _prepare_features(table: str, key_columns: str) -> str:
    return f"""
    SELECT {key_columns}, sex, pclass, {_TITLE} AS title, {_TITLE_CODE} AS title_code,
           {_PORT} AS embarked, {_age_bucket(_null_if_missing("age"))} AS age_bucket,
           fare, {_log_fare("fare")} AS log_fare, {_fare_bucket("fare")} AS fare_bucket
    FROM (SELECT * REPLACE ({_FILLED_FARE} AS fare) FROM {table})"""


SCAN_TEXT_LINES = "SELECT file_id, raw_line FROM labeled_lines"
FIRST_RECORD = (
    "SELECT file_id, arg_min(raw_line, line_no) AS header FROM labeled_lines GROUP BY 1"
)
DROP_HEADER_ROWS = f"""
SELECT file_id, raw_line FROM labeled_lines JOIN ({FIRST_RECORD}) USING (file_id)
WHERE raw_line <> header
"""
FILTER_FIELD_COUNT = (
    f"SELECT * FROM labeled_lines WHERE len({csv_fields_sql('raw_line')}) = 12"
)
CAST_COLUMNS = _typed_lines("labeled_lines", True)
DEFAULT_EMPTY_NUMERIC = f"""
SELECT passenger_id, coalesce(t.age, 0) AS age, t.age IS NULL AS age_defaulted,
       coalesce(t.fare, 0) AS fare, t.fare IS NULL AS fare_defaulted
FROM ({CAST_COLUMNS}) t
"""
SCAN_LABELED_CSV = f"SELECT passenger_id, survived, {_SCANNED} FROM ({CAST_COLUMNS})"
SCAN_UNLABELED_CSV = f"""
SELECT passenger_id, {_SCANNED} FROM ({_typed_lines("unlabeled_lines", False)})
"""

TRAINING_PASSENGERS = f"SELECT * FROM {_TRAINING}"
PROJECT_COLUMNS = """
SELECT passenger_id, survived AS label, pclass, sex, age, sibsp, parch, fare, embarked
FROM labeled_passengers
"""
DERIVE_COLUMNS = f"""
SELECT passenger_id, title_code, embarked, age_bucket
FROM ({_prepare_features("labeled_passengers", "passenger_id")})
"""
EXTRACT_TITLE = (
    f"SELECT passenger_id, full_name, {_TITLE} AS title FROM labeled_passengers"
)
MAP_TITLE_GROUP = f"""
SELECT passenger_id, {_TITLE} AS title, {_TITLE_CODE} AS title_code FROM labeled_passengers
"""
LOG10_ROUND = f"""
SELECT passenger_id, fare, {_log_fare(_null_if_missing("fare"))} AS log_fare FROM labeled_passengers
"""
BUCKETIZE_AGE = f"""
SELECT passenger_id, age, {_age_bucket(_null_if_missing("age"))} AS age_bucket FROM labeled_passengers
"""
BUCKETIZE_LOG_FARE = f"""
SELECT passenger_id, fare, {_fare_bucket(_null_if_missing("fare"))} AS fare_bucket FROM labeled_passengers
"""

PREPARE_TRAINING_FEATURES = _prepare_features(_TRAINING, "passenger_id, survived")
PREPARE_SCORING_FEATURES = _prepare_features("unlabeled_passengers", "passenger_id")
IMPUTE_MEAN = f"""
SELECT source, passenger_id, {_FILLED_AGE} AS age, {_FILLED_FARE} AS fare FROM {_BOTH}
"""
IMPUTE_MODE = f"""
SELECT source, passenger_id,
       coalesce(nullif(t.embarked, ''), (
           SELECT embarked FROM {_TRAINING} WHERE embarked <> ''
           GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
       )) AS embarked,
       coalesce(t.embarked, '') = '' AS was_missing
FROM {_BOTH} t
"""
INDEX_CATEGORIES = f"""
WITH filled AS (SELECT * REPLACE ({_PORT} AS embarked) FROM {_TRAINING})
SELECT feature, category, count(*) AS n_rows,
       row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, category)::INT - 1
           AS category_index
FROM ({_unpivot_categories("filled", "sex", "embarked", "pclass", "survived", keep="passenger_id")})
GROUP BY feature, category
"""
INDEX_LABEL = f"""
SELECT passenger_id, survived, category_index AS label_index, survived AS decoded
FROM {_TRAINING} JOIN ({INDEX_CATEGORIES}) ON feature = 'survived' AND category = survived::VARCHAR
"""


def _index(feature: str) -> str:
    return f"""(
        SELECT coalesce(max(category_index) FILTER (category = coalesce(t.{feature}::VARCHAR, '')),
                        count(*))::INT
        FROM dictionary WHERE feature = '{feature}'
    )"""


ASSEMBLE_FEATURES = f"""
WITH dictionary AS ({INDEX_CATEGORIES})
SELECT source, passenger_id, {_index("sex")} AS sex_index, title_code,
       {_index("pclass")} AS class_index, {_index("embarked")} AS port_index,
       age_bucket, coalesce(fare_bucket, 4) AS fare_bucket
FROM ({_prepare_features(_BOTH, "source, passenger_id")}) t
"""

# Trial -1 uses the full training set, with no held-out fold.
_TRIAL_ROWS = f"""(
    SELECT * FROM {_TRAINING} JOIN range(-1, 10) trials(trial)
    ON (passenger_id % 10 + 10) % 10 <> trial
)"""
_TRIAL_MEANS = f"""(
    SELECT trial, count(*) AS n_train, {_mean("fare")} AS mean_fare FROM {_TRIAL_ROWS} GROUP BY 1
)"""
_TRIAL_RANKING = chi_square_ranking_sql(f"""
    SELECT trial, survived AS label, unnest(range(6)) AS slot,
           unnest([
               'sex_index', 'title_code', 'class_index', 'port_index', 'age_bucket', 'fare_bucket'
           ]) AS feature,
           unnest([
               coalesce(sex, ''), code::VARCHAR, coalesce(pclass::VARCHAR, ''), {_PORT},
               {_age_bucket(_null_if_missing("age"))}::VARCHAR, coalesce({_fare_bucket("filled")}, 4)::VARCHAR
           ]) AS category
    FROM (
        SELECT *, {_TITLE_CODE} AS code, coalesce({_null_if_missing("fare")}, mean_fare) AS filled
        FROM {_TRIAL_ROWS} JOIN {_TRIAL_MEANS} USING (trial)
    )""")
CHI_SQUARE_SELECT = f"""
SELECT feature, statistic, dof::INT AS dof, p_value, place, place <= 3 AS selected
FROM ({_TRIAL_RANKING}) WHERE trial = -1
"""
FOLD_FEATURE_SELECTION = f"""
SELECT trial::INT AS fold, feature, n_train, mean_fare, statistic, place
FROM ({_TRIAL_RANKING}) JOIN {_TRIAL_MEANS} USING (trial)
WHERE trial >= 0 AND mean_fare IS NOT NULL
"""
APPLY_CUSTOM_FUNCTION = """
SELECT passenger_id, string_split(full_name, ',')[1] AS surname,
       length(surname)::INT AS surname_length
FROM labeled_passengers
"""

SURVIVAL_PROFILE_REPORT = f"""
WITH scanned AS ({SCAN_LABELED_CSV}),
filled AS (
    SELECT *, coalesce({_null_if_missing("fare")}, (SELECT {_mean("fare")} FROM scanned)) AS paid FROM scanned
),
bucketed AS (
    SELECT survived, pclass, sex, {_PORT} AS embarked, {_age_bucket("age")} AS age_bucket,
           {_fare_bucket("paid")} AS fare_bucket
    FROM filled
)
SELECT feature, category, {_RATES}, round(rate::DECIMAL(18, 12), 2)::VARCHAR AS rate_text,
       row_number() OVER (PARTITION BY feature ORDER BY category)::INT AS place
FROM ({_unpivot_categories("bucketed", "pclass", "sex", "embarked", "age_bucket", "fare_bucket")})
GROUP BY feature, category
ORDER BY feature, category
"""
COUNT_BY_CATEGORY = f"""
SELECT feature, category, {_PER_TABLE}
FROM ({_unpivot_categories(_EVERYONE, "sex", "pclass", "embarked", "sibsp", "parch", keep="labeled")})
GROUP BY ALL
"""
TITLE_GROUP_AUDIT = f"""
SELECT title, coalesce(title_code, 0) AS title_code, {_PER_TABLE}
FROM (SELECT labeled, {_TITLE} AS title FROM {_EVERYONE}) LEFT JOIN title_groups USING (title)
GROUP BY ALL
"""
MEAN_EXCLUDING_SENTINEL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count({_null_if_missing(name)}) AS n_known,
           count(*) - n_known AS n_missing, {_mean(name)} AS mean_value
    FROM {_TRAINING}""" for name in ("age", "fare"))
LABEL_RATE_BY_CATEGORY = f"""
SELECT feature, category, {_RATES}
FROM ({_unpivot_categories(_TRAINING, "sibsp", "parch", "ticket", "cabin")}) GROUP BY ALL
"""
LABEL_RATE_BY_BUCKET = f"""
SELECT age_bucket, fare_bucket, {_RATES} FROM ({PREPARE_TRAINING_FEATURES}) GROUP BY ALL
"""
SURVIVORS_BY_TITLE = f"""
SELECT {_TITLE} AS title, sum(survived)::BIGINT AS n_survived FROM {_TRAINING} GROUP BY ALL
"""
SURVIVAL_BY_PORT = f"""
SELECT embarked, {_RATES}, round(rate::DECIMAL(18, 12), 2)::VARCHAR AS rate_text
FROM ({PREPARE_TRAINING_FEATURES}) GROUP BY embarked
"""
TICKETS_IN_ORDER = f"""
SELECT ticket, {_RATES}, row_number() OVER (ORDER BY ticket) AS place
FROM (SELECT survived, {_as_text("ticket")} FROM {_TRAINING}) GROUP BY ticket
"""
AGE_POLICY_PROFILE = f"""
SELECT policy, {_age_bucket("years")} AS age_bucket, {_RATES}
FROM (
    SELECT survived, 'zero' AS policy, coalesce({_null_if_missing("age")}, 0) AS years FROM {_TRAINING}
    UNION ALL SELECT survived, 'mean', coalesce({_FILLED_AGE}, 0) FROM {_TRAINING}
    UNION ALL SELECT survived, 'drop', age FROM {_TRAINING} WHERE {_null_if_missing("age")} IS NOT NULL
)
GROUP BY policy, age_bucket
"""


def _histograms(values_sql: str, n_bins: int) -> str:
    return f"""
    WITH scaled AS (SELECT * FROM ({values_sql}) t(scale, x) WHERE x IS NOT NULL),
    ranges AS (SELECT scale, min(x) AS lo, max(x) AS hi, count(*) AS n FROM scaled GROUP BY scale),
    counts AS (
        SELECT scale, least(if(hi = lo, 0, floor({n_bins} * (x - lo) / (hi - lo))), {n_bins - 1})
                   AS bin, count(*) AS found
        FROM scaled JOIN ranges USING (scale) GROUP BY ALL
    ),
    bins AS (
        SELECT *, (hi - lo) / {n_bins} AS width, unnest(range(if(hi = lo, 1, {n_bins})))::INT AS bin
        FROM ranges
    )
    SELECT scale, bin, lo + bin * width AS bin_low, lo + (bin + 1) * width AS bin_high,
           coalesce(found, 0) AS n_rows, n_rows / n / nullif(width, 0) AS density
    FROM bins LEFT JOIN counts USING (scale, bin)"""


FARE_HISTOGRAM = _histograms(
    f"""
    SELECT unnest(['linear', 'log10']), unnest([fare, log10(if(fare > 0, fare, NULL))])
    FROM ({PREPARE_TRAINING_FEATURES})""",
    n_bins=50,
)
AGE_HISTOGRAM = _histograms(
    f"SELECT 'years', {_null_if_missing('age')} FROM {_TRAINING}", n_bins=50
)
FARE_CLASS_CORRELATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (ORDER BY fare) + count(*) OVER (PARTITION BY fare) / 2 AS fare_rank,
           rank() OVER (ORDER BY pclass) + count(*) OVER (PARTITION BY pclass) / 2 AS class_rank
    FROM {_PAID}
)
SELECT unnest(['pearson', 'pearson_log', 'spearman']) AS method, n_rows,
       nullif(unnest(found), 'NaN') AS correlation
FROM (
    SELECT count(*) AS n_rows,
           [corr(fare, pclass), corr(log_fare, pclass), corr(fare_rank, class_rank)] AS found
    FROM ranked
)
"""
FARE_CLASS_PCA = f"""
WITH centered AS (
    SELECT passenger_id, log_fare - avg(log_fare) OVER () AS x, pclass - avg(pclass) OVER () AS y
    FROM {_PAID}
),
turned AS (
    SELECT *, atan2(2 * round(avg(x * y) OVER (), 14) + 0, avg(x * x - y * y) OVER ()) / 2 AS angle
    FROM centered
)
SELECT passenger_id, x * cos(angle) + y * sin(angle) AS pc1,
       (y * cos(angle) - x * sin(angle)) * if(angle > 0, -1, 1) AS pc2
FROM turned
"""
_RAW_SCORE_AREAS = roc_auc_sql(f"""
    SELECT name, score, survived = 1 AS positive
    FROM (UNPIVOT {_TRAINING} ON fare, age, pclass INTO NAME name VALUE score)
    WHERE isfinite(score)""")
BINARY_AUC = f"""
SELECT name AS score_name, coalesce(n_positive, 0) AS n_positive,
       coalesce(n_negative, 0) AS n_negative, auc
FROM (VALUES ('fare'), ('age'), ('pclass')) t(name) LEFT JOIN ({_RAW_SCORE_AREAS}) USING (name)
"""
ROC_CURVE = f"""
SELECT row_number() OVER down AS place, fare AS threshold,
       sum(sum(survived)) OVER down::BIGINT AS true_positives,
       sum(sum(1 - survived)) OVER down::BIGINT AS false_positives,
       true_positives / nullif(sum(sum(survived)) OVER (), 0) AS tpr,
       false_positives / nullif(sum(sum(1 - survived)) OVER (), 0) AS fpr
FROM {_TRAINING} WHERE isfinite(fare) GROUP BY fare
WINDOW down AS (ORDER BY fare DESC)
"""
BASELINE_PREDICTIONS = f"""
SELECT passenger_id, coalesce((
    SELECT avg(survived) > 0.5 FROM {_TRAINING} t WHERE coalesce(t.sex, '') = coalesce(u.sex, '')
), false)::INT AS survived
FROM unlabeled_passengers u
"""
