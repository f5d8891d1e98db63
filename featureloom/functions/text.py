"""Text column expressions for tokens, punctuation, stop words, tag lists and honorifics."""

from collections.abc import Collection, Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    format_string,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    trim,
    try_element_at,
)

from featureloom.functions import ColumnOrName, as_column, collection_literal

WHITE_SPACE = r"[ \t\n\r\f]"


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words, for callers without a custom list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def to_category_string(column: ColumnOrName) -> Column:
    """Cast a categorical value to string, replacing null with the empty string."""
    return coalesce(as_column(column).cast("string"), lit(""))


def null_if_empty(column: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(column), lit(""))


def remove_newlines(text: ColumnOrName) -> Column:
    """Remove line feeds without inserting a separator."""
    return replace(text, lit("\n"))


def normalize_non_word(text: ColumnOrName) -> Column:
    """Keep runs of ASCII letters, digits and underscores, lowercased and space-separated."""
    return trim(lower(regexp_replace(text, r"\W+", " ")))


def collapse_white_space(text: ColumnOrName) -> Column:
    """Collapse runs of whitespace to one space and trim. Non-breaking spaces are preserved."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove the 32 ASCII punctuation characters, so that 'RNA-seq' becomes 'RNAseq'."""
    return regexp_replace(text, r"\p{Punct}", "")


def tokenize(text: ColumnOrName) -> Column:
    """Lowercase text and split it on whitespace, keeping punctuation."""
    return array_remove(split(lower(text), WHITE_SPACE), "")


def remove_stop_words(tokens: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Drop empty tokens and stop words from an array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin("", *stop_words))


def clean_tokens(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Return lowercase tokens without punctuation or stop words.

    Punctuation is stripped first, so "don't" is looked up, and kept, as 'dont'.
    """
    words = split(strip_punctuation(lower(text)), WHITE_SPACE)
    return remove_stop_words(words, stop_words)


def clean_text(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Join the result of `clean_tokens` with single spaces. Null stays null."""
    return array_join(clean_tokens(text, stop_words), " ")


def split_tags(tags: ColumnOrName) -> Column:
    """Split a space-separated list into non-empty tags, preserving case and duplicates."""
    return array_remove(split(tags, " "), "")


def extract_title(full_name: ColumnOrName) -> Column:
    """Extract the title from 'Surname, Title. Given'; empty if the name is null or has no comma."""
    return coalesce(trim(regexp_extract(full_name, r",([^.,]*)", 1)), lit(""))


def map_codes(
    column: ColumnOrName, codes: Mapping[str, int], strict: bool = False
) -> Column:
    """Encode values using a small mapping. Unknown values map to 0, or raise if `strict`."""
    value = as_column(column)
    lookup = collection_literal(dict(codes), "map<string, int>")
    fallback = (
        raise_error(format_string("No code is listed for '%s'", value)) if strict else 0
    )
    return coalesce(try_element_at(lookup, value), lit(fallback))
