"""Readable text from HTML, without leaving the JVM."""

import html
import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    decode,
    length,
    lit,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from featureloom.functions import ColumnOrName, as_column, collection_literal
from featureloom.functions.text import WHITE_SPACE, collapse_white_space

# What follows the '<' of each element with hidden content, and what closes it.
HIDDEN_DELIMITERS = {
    r"script(?!\w)": rf"</script{WHITE_SPACE}*+>",
    r"style(?!\w)": rf"</style{WHITE_SPACE}*+>",
    "!--": "-->",
}
HIDDEN_OPENER = f"<(?i:{'|'.join(HIDDEN_DELIMITERS)})"
HIDDEN_ELEMENT = f"<(?is:{'|'.join(map('.*?'.join, HIDDEN_DELIMITERS.items()))})"
# Up to this many openers may each search a whole text for their closer.
MAX_UNGUARDED_OPENERS = 8
# Each match starts where the last one ended, so the search stops at the first unclosed tag.
TEXT_THEN_TAG = r"\G((?:[^<]++|<(?!/?[A-Za-z!]))*+)<[^>]*+>"

# The entities of the quick rules. The ampersand is last so that nothing is decoded twice.
COMMON_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}

# Elements that start a new line or cell. All others may stand inside a word.
BLOCK_ELEMENTS = (
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section "
    "summary table tbody td tfoot th thead title tr ul"
).split()

_NAME_END = r"(?=[\s/>]|\z)"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+(?:>|\z)"""
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"(script|style){_NAME_END}{_ATTRIBUTES}.*?(?:</\1{_NAME_END}{_ATTRIBUTES}|\z)",
            rf"/?({'|'.join(BLOCK_ELEMENTS)}){_NAME_END}{_ATTRIBUTES}",
            rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}",
            r"[!?/][^>]*+(?:>|\z)",
        ]
    )
)
# Unicode reserves these two non-characters for a program's own marks.
_OPEN, _CLOSE = "\ufdd0", "\ufdd1"

_NUMERIC_ENTITY = r"\A&#(?:0*([0-9]+)|[xX]0*([0-9a-fA-F]+));?"
_NAMED_ENTITY = r"\A&([A-Za-z0-9]++;)"
_BARE_NAMES = [name for name in html.entities.html5 if not name.endswith(";")]
_BARE_ENTITY = rf"\A&({'|'.join(sorted(_BARE_NAMES, key=len, reverse=True))})"


def blank_markup(markup: ColumnOrName) -> Column:
    """Turn each script, style, comment and tag into a space, then decode the common entities.

    A '<' that opens no tag, as in 'pH < 7', stays.
    """
    text = regexp_replace(
        _strip_hidden_elements(as_column(markup)), TEXT_THEN_TAG, "$1 "
    )
    for entity, character in COMMON_ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def _strip_hidden_elements(markup: Column) -> Column:
    """Turn each closed script, style and comment into a space, in linear time.

    An opener without a closer searches the rest of the text. So where openers are many, those
    behind the last closer of their kind are disguised by a mark while the search runs. A mark that
    stands there already is doubled, so that taking one away restores the text.
    """
    plain, marked = lit("<"), lit(f"<{_OPEN}")
    disguised = replace(markup, marked, lit(f"<{_OPEN * 2}"))
    for opener, closer in HIDDEN_DELIMITERS.items():
        next_unclosed = rf"(?is)(?:\A(?:.*{closer})?+|\G(?!\A)).*?<(?={opener})"
        disguised = regexp_replace(disguised, next_unclosed, f"$0{_OPEN}")
    return when(
        regexp_count(markup, lit(HIDDEN_OPENER)) > MAX_UNGUARDED_OPENERS,
        replace(regexp_replace(disguised, HIDDEN_ELEMENT, " "), marked, plain),
    ).otherwise(regexp_replace(markup, HIDDEN_ELEMENT, " "))


def strip_html(markup: ColumnOrName) -> Column:
    """Text by the quick rules of `blank_markup`, on one line. `html_text` is more thorough."""
    return collapse_white_space(blank_markup(markup))


def html_text(markup: ColumnOrName) -> Column:
    """Text as a browser shows it.

    Inline tags leave words whole ('H<sub>2</sub>O') while block tags separate them. A '>' in a
    quoted attribute does not end its tag, markup left open runs to the end of the text, and
    every HTML5 entity is decoded.
    """
    marked = regexp_replace(markup, _MARKUP, f"{_OPEN}$2{_CLOSE}")
    inline_removed = replace(decode_entities(marked), lit(_OPEN + _CLOSE))
    return collapse_white_space(
        regexp_replace(inline_removed, rf"{_OPEN}\w+{_CLOSE}", " ")
    )


def decode_entities(text: ColumnOrName) -> Column:
    """Decode named and numeric HTML5 entities, once."""
    return array_join(transform(split(text, "(?=&)"), _decode_leading_entity), "")


def _decode_leading_entity(piece: Column) -> Column:
    # Map lookups scan from the front, and the common names are the short ones.
    by_length = dict(
        sorted(html.entities.html5.items(), key=lambda entity: len(entity[0]))
    )
    characters = collection_literal(by_length, "map<string, string>")

    def named(pattern: str) -> Column:
        character = try_element_at(characters, regexp_extract(piece, pattern, 1))
        return concat(character, regexp_replace(piece, pattern, ""))

    numbered = concat(
        _decode_numeric_entity(piece), regexp_replace(piece, _NUMERIC_ENTITY, "")
    )
    return (
        when(~piece.startswith("&"), piece)
        .when(piece.rlike(_NUMERIC_ENTITY), numbered)
        .otherwise(coalesce(named(_NAMED_ENTITY), named(_BARE_ENTITY), piece))
    )


def _decode_numeric_entity(piece: Column) -> Column:
    decimal, hexadecimal = (
        regexp_extract(piece, _NUMERIC_ENTITY, group) for group in (1, 2)
    )
    code = coalesce(
        when(length(decimal).between(1, 7), decimal.cast("int")),
        when(length(hexadecimal).between(1, 6), conv(hexadecimal, 16, 10).cast("int")),
    )
    character = decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
    # HTML reads the codes 128 to 159 as Windows-1252.
    controls = "".join(map(chr, range(128, 160)))
    windows = "".join(html.unescape(f"&#{ord(control)};") for control in controls)
    is_character = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return when(is_character, translate(character, controls, windows)).otherwise(
        "\ufffd"
    )
