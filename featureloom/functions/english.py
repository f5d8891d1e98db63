"""Rule-based tokenization of English text."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import array_join, lit, regexp_extract_all

from featureloom.functions import ColumnOrName
from featureloom.functions.text import clean_text

# Abbreviations whose trailing period does not end a sentence.
ABBREVIATIONS = (
    "al approx ca cf dept dr eq etc fig inc jr ltd mr mrs ms prof sr st vol vs".split()
)

_APOSTROPHE = "['’]"
_CLITIC = rf"{_APOSTROPHE}(?:s|m|d|ll|re|ve)(?!\w)"
_NEGATION = rf"n{_APOSTROPHE}t(?!\w)"
_LETTERS = rf"(?:(?!{_NEGATION})\w)++"
_JOINER = rf"(?:-|(?<=\d)[.,:/](?=\d)|(?!{_CLITIC}){_APOSTROPHE})"

# Order matters: the first pattern that matches at a position produces the token.
TOKEN_PATTERNS = {
    "plain word": r"(?-iU:[A-Za-z]++)(?=[ ,;?!])(?<!cannot)",
    "web address": r"(?:https?://|www\.)[^\s<>\"]*[\w/]",
    "e-mail address": r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++",
    "initialism": r"(?:\p{L}\.){2,}+",
    "abbreviation": rf"(?:{'|'.join(ABBREVIATIONS)})\.(?!\.)",
    "first half of 'cannot'": r"can(?=not(?!\w))",
    "negation": _NEGATION,
    "clitic": rf"(?<=\w){_CLITIC}",
    "word or number": rf"(?:(?<![^\s(\[])-?\.?(?=\d))?{_LETTERS}(?:{_JOINER}{_LETTERS})*+",
    "ellipsis or dash": r"\.{2,}+|-{2,}+",
    "any other sign": r"(?!\s)\X",
}


def english_tokens(text: ColumnOrName) -> Column:
    """Tokenize text, splitting off contractions, quotes and sentence punctuation.

    "Dr. Lee isn't 3.5 m tall." becomes Dr. | Lee | is | n't | 3.5 | m | tall | .
    Case is preserved and only whitespace is discarded.
    """
    pattern = f"(?! )(?iU:{'|'.join(TOKEN_PATTERNS.values())})"
    return regexp_extract_all(text, lit(pattern), 0)


def clean_english(text: ColumnOrName, stop_words: Collection[str]) -> Column:
    """Lowercase `english_tokens`, remove punctuation and stop words, and join with spaces."""
    return clean_text(array_join(english_tokens(text), " "), stop_words)
