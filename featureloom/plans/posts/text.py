"""Row-level text transformations for forum posts. All run in the JVM without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, posexplode

from featureloom.functions import markup, text
from featureloom.functions.english import english_tokens
from featureloom.operators.tags import with_clean_text
from featureloom.sources.tables import read_stop_words, read_table


def forum_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the `forum_posts` table."""
    return read_table(spark, sf_dir, "forum_posts")


def strip_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip HTML from each post's content using fast regex rules."""
    plain_text = markup.strip_html("content_html").alias("plain_text")
    return forum_posts(spark, sf_dir).select("post_id", plain_text)


def parse_html_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each post's HTML content into the text a browser would display."""
    plain_text = markup.html_text("content_html").alias("plain_text")
    return forum_posts(spark, sf_dir).select("post_id", plain_text)


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize titles and content to lowercase words without punctuation or stop words."""
    return with_clean_text(
        forum_posts(spark, sf_dir), read_stop_words(spark, sf_dir)
    ).drop("tags")


def remove_newlines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove line feeds from titles and content for use with line-oriented tools."""
    return forum_posts(spark, sf_dir).select(
        "post_id",
        text.remove_newlines("title").alias("flat_title"),
        text.remove_newlines("content_html").alias("flat_content"),
    )


def normalize_non_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize titles to lowercase ASCII words."""
    normalized_title = text.normalize_non_word("title").alias("normalized_title")
    return forum_posts(spark, sf_dir).select("post_id", normalized_title)


def strip_punctuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip ASCII punctuation from titles, leaving all other characters unchanged."""
    stripped_title = text.strip_punctuation("title").alias("bare_title")
    return forum_posts(spark, sf_dir).select("post_id", stripped_title)


def remove_stopwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lowercase titles and remove stop words, keeping punctuation so that "don't" still matches."""
    filtered_tokens = text.remove_stop_words(
        text.tokenize("title"), read_stop_words(spark, sf_dir)
    )
    return forum_posts(spark, sf_dir).select(
        "post_id", array_join(filtered_tokens, " ").alias("kept_words")
    )


def tokenize_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each title token, its position, its unpunctuated form and that form's stop word flag."""
    tokens_df = forum_posts(spark, sf_dir).select(
        "post_id", posexplode(text.tokenize("title")).alias("offset", "token")
    )
    stripped_token = text.strip_punctuation("token")
    return tokens_df.select(
        "post_id",
        (col("offset") + 1).alias("token_no"),
        "token",
        stripped_token.alias("bare_token"),
        stripped_token.isin(read_stop_words(spark, sf_dir)).alias("is_stop"),
    )


def tokenize_english_grammar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize titles and content into arrays of English words, contractions and punctuation."""
    return forum_posts(spark, sf_dir).select(
        "post_id",
        english_tokens("title").alias("title_tokens"),
        english_tokens(markup.html_text("content_html")).alias("content_tokens"),
    )
