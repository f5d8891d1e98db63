"""DuckDB reference SQL for the exact forum jobs. Each constant is named after its job."""

from featureloom.plans.sql import csv_fields_sql, parse_integer_sql

_SPACE = r"[ \t\n\r\f]"
_STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words)"


def _strip_html(html: str) -> str:
    hidden_pattern = (
        rf"(?is)<script\b.*?</script{_SPACE}*>|<style\b.*?</style{_SPACE}*>|<!--.*?-->"
    )
    return f"""
    regexp_replace({html}, '{hidden_pattern}', ' ', 'g')
        .regexp_replace('</?[A-Za-z!][^>]*>', ' ', 'g')
        .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&#39;', '''')
        .replace('&nbsp;', ' ').replace('&copy;', '©').replace('&middot;', '·')
        .replace('&amp;', '&').regexp_replace('{_SPACE}+', ' ', 'g').trim(' ')"""


def _strip_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def _tokenize(text: str) -> str:
    return f"[t FOR t IN regexp_split_to_array(lower({text}), '{_SPACE}+') IF t <> '']"


def _remove_stop_words(text: str) -> str:
    words = f"[w FOR w IN {_tokenize(text)} IF NOT list_contains(stops, w)]"
    return f"if({text} IS NULL, NULL, coalesce(list_aggregate({words}, 'string_agg', ' '), ''))"


def _clean_posts(posts: str) -> str:
    return f"""
    SELECT post_id, tags, {_remove_stop_words(_strip_punctuation("title"))} AS clean_title,
           {_remove_stop_words(_strip_punctuation("plain_text"))} AS clean_content
    FROM (
        SELECT *, {_strip_html("content_html")} AS plain_text, {_STOP_LIST} AS stops FROM {posts}
    )"""


def _explode_words(text: str) -> str:
    return f"unnest([piece FOR piece IN string_split({text}, ' ') IF piece <> ''])"


def _extract_terms(posts: str) -> str:
    return f"""
    SELECT post_id, {_explode_words("concat_ws(' ', clean_title, clean_content)")} AS term
    FROM ({_clean_posts(posts)})"""


def training_rows_sql(posts: str) -> str:
    """Build a query that returns one row of cleaned text per post and tag."""
    return f"""
    SELECT {_explode_words("tags")} AS tag, post_id, clean_title, clean_content FROM ({_clean_posts(posts)})"""


EXPORTED_POSTS = f"""
WITH lines AS (
    SELECT file_id, file_time, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_id, file_time, string_split(file_text, chr(10)) AS parts FROM post_files)
),
marked AS (
    SELECT *, sum(length(line) - length(replace(line, '"', '')))
                  OVER (PARTITION BY file_id ORDER BY line_no) % 2 = 0 AS closes
    FROM lines
),
numbered AS (
    SELECT *, sum(closes::INT) OVER (PARTITION BY file_id ORDER BY line_no) - closes::INT
                  AS record_no
    FROM marked
),
records AS (
    SELECT file_id, file_time, record_no, string_agg(line, chr(10) ORDER BY line_no) AS record,
           record_no < max(record_no) OVER (PARTITION BY file_id) AS terminated
    FROM numbered GROUP BY file_id, file_time, record_no
)
SELECT file_id, file_time, record_no, {parse_integer_sql("f[1]")} AS post_id, nullif(f[2], '') AS title,
       nullif(f[3], '') AS content_html, nullif(f[4], '') AS tags
FROM (SELECT *, {csv_fields_sql("rtrim(record, chr(13))")} AS f FROM records)
WHERE len(f) = 4 AND post_id IS NOT NULL AND (terminated OR record NOT LIKE '"%,')
"""
SCAN_MULTILINE_CSV = (
    f"SELECT post_id, title, content_html, tags FROM ({EXPORTED_POSTS})"
)
SCAN_DELIMITED_RECORDS = """
SELECT file_id, record_text, len(string_split(record_text, '","'))::INT AS n_fields
FROM (
    SELECT file_id, unnest(if(pieces[-1] = '', pieces[:-2], pieces)) AS record_text
    FROM (SELECT file_id, string_split(file_text, '"' || chr(10) || '"') AS pieces FROM post_files)
)
"""
TAG_TRAINING_TABLE = training_rows_sql(f"({SCAN_MULTILINE_CSV})")

STRIP_HTML = (
    f"SELECT post_id, {_strip_html('content_html')} AS plain_text FROM forum_posts"
)
CLEAN_TEXT = (
    f"SELECT post_id, clean_title, clean_content FROM ({_clean_posts('forum_posts')})"
)
REMOVE_NEWLINES = """
SELECT post_id, replace(title, chr(10), '') AS flat_title,
       replace(content_html, chr(10), '') AS flat_content
FROM forum_posts
"""
NORMALIZE_NON_WORD = """
SELECT post_id, trim(lower(regexp_replace(title, '[^A-Za-z0-9_]+', ' ', 'g'))) AS normalized_title
FROM forum_posts
"""
STRIP_PUNCTUATION = (
    f"SELECT post_id, {_strip_punctuation('title')} AS bare_title FROM forum_posts"
)
REMOVE_STOPWORDS = f"""
SELECT post_id, {_remove_stop_words("title")} AS kept_words
FROM (SELECT *, {_STOP_LIST} AS stops FROM forum_posts)
"""
TOKENIZE_WORDS = f"""
SELECT *, {_strip_punctuation("token")} AS bare_token, {_strip_punctuation("token")} IN (FROM stop_words) AS is_stop
FROM (
    SELECT post_id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token
    FROM (SELECT post_id, {_tokenize("title")} AS tokens FROM forum_posts)
)
"""

EXPLODE_TAGS = f"SELECT post_id, {_explode_words('tags')} AS tag FROM forum_posts"
JOIN_TAGS_TO_POSTS = f"""
SELECT tag, post_id, title, content_html FROM ({EXPLODE_TAGS}) JOIN forum_posts USING (post_id)
"""

_N_POSTS = "(SELECT count(DISTINCT post_id) FROM forum_posts)"
_BAGS = f"""
WITH tags AS (SELECT DISTINCT * FROM ({EXPLODE_TAGS})),
tag_sizes AS (SELECT tag, count(*) AS n_posts FROM tags GROUP BY tag),
counts AS (
    SELECT post_id, term, count(*) AS tf
    FROM ({_extract_terms("(SELECT DISTINCT * FROM forum_posts)")}) GROUP BY ALL
),
vocabulary AS (
    SELECT term, sum(tf)::BIGINT AS n_uses, count(*) AS n_posts,
           ln(({_N_POSTS} + 1) / (count(*) + 1)) AS idf
    FROM counts GROUP BY term
)"""

TERM_IDF = f"{_BAGS} SELECT * FROM vocabulary"
POST_TFIDF = f"""{_BAGS}
SELECT post_id, term, tf, tf * idf AS tfidf FROM counts JOIN vocabulary USING (term)
"""
POST_KEYWORDS = f"""
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY round(tfidf, 9) DESC, term)::INT AS place,
       term, tfidf
FROM ({POST_TFIDF}) QUALIFY place <= 3
"""
TAG_FREQUENCIES = f"""{_BAGS}
SELECT tag, n_posts, n_posts / {_N_POSTS} AS post_share, row_number() OVER ranked AS place,
       sum(n_posts) OVER ranked / sum(n_posts) OVER () AS running_share
FROM tag_sizes WINDOW ranked AS (ORDER BY n_posts DESC, tag)
"""
TAG_COOCCURRENCE = f"""{_BAGS},
sized AS (SELECT * FROM tags JOIN tag_sizes USING (tag))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n_posts AS n_a, b.n_posts AS n_b
FROM sized a JOIN sized b ON a.post_id = b.post_id AND a.tag < b.tag GROUP BY ALL
"""
TAG_TERM_CHI_SQUARE = f"""{_BAGS},
term_sizes AS (
    SELECT term, count(*) AS n_term FROM counts SEMI JOIN tags USING (post_id) GROUP BY term
),
cells AS (
    SELECT tag, term, a, n_posts - a AS b, n_term - a AS c,
           (SELECT count(DISTINCT post_id) FROM tags) - n_posts - n_term + a AS d
    FROM (SELECT tag, term, count(*) AS a FROM tags JOIN counts USING (post_id) GROUP BY ALL)
    JOIN tag_sizes USING (tag) JOIN term_sizes USING (term)
),
tested AS (
    SELECT *, (a + b + c + d) * (a * d - b * c) ** 2 / (a + b) / (c + d) / (a + c) / (b + d)
                  AS statistic
    FROM cells WHERE a * d > b * c
)
SELECT tag,
       row_number() OVER (PARTITION BY tag ORDER BY round(statistic, 6) DESC, term)::INT AS place,
       term, a AS n_both, statistic
FROM tested QUALIFY place <= 10
"""

_NAIVE_BAYES = f"""{_BAGS},
uses AS (
    SELECT tag, term, sum(tf)::BIGINT AS n_uses FROM tags JOIN counts USING (post_id) GROUP BY ALL
),
classes AS (
    SELECT tag, ln((n_posts + 1) / (sum(n_posts) OVER () + count(*) OVER ())) AS log_prior,
           coalesce(n_tokens, 0) + (SELECT count(DISTINCT term) FROM uses) AS divisor
    FROM tag_sizes
    LEFT JOIN (SELECT tag, sum(n_uses) AS n_tokens FROM uses GROUP BY tag) USING (tag)
)"""
TAG_NAIVE_BAYES_MODEL = f"""{_NAIVE_BAYES}
SELECT tag, term, n_uses, ln((n_uses + 1) / divisor) AS log_likelihood, log_prior
FROM uses JOIN classes USING (tag)
"""
SUGGEST_MISSING_TAGS = f"""{_NAIVE_BAYES},
candidates AS (
    SELECT post_id, unnest((SELECT list(classes) FROM classes), recursive := true)
    FROM (SELECT DISTINCT post_id FROM forum_posts ANTI JOIN tags USING (post_id))
),
scores AS (
    SELECT post_id, tag,
           log_prior + coalesce(sum(tf * ln((coalesce(n_uses, 0) + 1) / divisor)), 0) AS score
    FROM candidates
    LEFT JOIN (SELECT * FROM counts SEMI JOIN uses USING (term)) USING (post_id)
    LEFT JOIN uses USING (tag, term)
    GROUP BY post_id, tag, log_prior
)
SELECT post_id,
       row_number() OVER (PARTITION BY post_id ORDER BY round(score, 6) DESC, tag)::INT AS place,
       tag, score
FROM scores QUALIFY place <= 3
"""
