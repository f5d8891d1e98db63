"""English stems by M. F. Porter, "An algorithm for suffix stripping" (1980), as JVM expressions.

The paper's conditions count vowel-consonant sequences (the measure m). Once each y that acts as a
consonant is marked as Y, they are plain regular expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    str_to_map,
    translate,
    try_element_at,
    when,
)

# Suffix rules of the paper's steps 2, 3 and 4.
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_SUFFIX_PATTERN = "(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|(?<=[st])ion|ou|ism|ate|iti|ous|ive|ize)$"

_V, _C = "[aeiouy]", "[^aeiouy]"
_MEASURE_ABOVE_0 = f"^{_C}*+{_V}++{_C}"
_MEASURE_ABOVE_1 = f"^{_C}*+{_V}++{_C}++{_V}++{_C}"
_SHORT_SYLLABLE = f"^{_C}++{_V}[^aeiouywxY]$"


def with_stems(rows: DataFrame, term: str, stem: str) -> DataFrame:
    """Add the stem of each term. Terms other than three or more letters a to z stay as they are.

    Every step is its own projection; nested in one expression, the steps would be evaluated an
    exponential number of times. Stem a vocabulary rather than running text.
    """
    word = when(col(term).rlike(r"\A[a-z]{3,}\z"), col(term))
    stemmed = rows.withColumn(stem, regexp_replace(word, f"(^|{_V})y", "$1Y"))
    for step in (
        _strip_plural,
        _strip_participle,
        _replace_final_y,
        lambda word: _replace_suffix(word, STEP_2_SUFFIXES),
        lambda word: _replace_suffix(word, STEP_3_SUFFIXES),
        _strip_step_4_suffix,
        _strip_final_e,
        _reduce_final_ll,
    ):
        stemmed = stemmed.withColumn(stem, step(col(stem)))
    return stemmed.withColumn(stem, coalesce(translate(stem, "Y", "y"), term))


def _remove_pattern(word: Column, pattern: str) -> Column:
    return regexp_replace(word, pattern, "")


def _strip_plural(word: Column) -> Column:
    return _remove_pattern(word, "((?<=ss|i)es|(?<!s)s)$")


def _strip_participle(word: Column) -> Column:
    base = _remove_pattern(word, "(ed|ing)$")
    long_eed = word.rlike(f"{_MEASURE_ABOVE_0}.*eed$")
    return (
        when(long_eed, _remove_pattern(word, "d$"))
        .when(word.endswith("eed") | (base == word) | ~base.rlike(_V), word)
        .when(base.rlike(f"(at|bl|iz)$|{_SHORT_SYLLABLE}"), concat(base, lit("e")))
        .otherwise(regexp_replace(base, r"(?:([^aeiouylsz])\1|(y)Y)$", "$1$2"))
    )


def _replace_final_y(word: Column) -> Column:
    return regexp_replace(word, f"^({_C}*+{_V}.*)[yY]$", "$1i")


def _replace_suffix(word: Column, rules: Mapping[str, str]) -> Column:
    """Apply the rule of the longest matching suffix, if what precedes it has m > 0."""
    pattern = f"({'|'.join(rules)})$"
    replacements = str_to_map(
        lit(",".join(f"{old}:{new}" for old, new in rules.items()))
    )
    replacement = try_element_at(replacements, regexp_extract(word, pattern, 1))
    base = _remove_pattern(word, pattern)
    return coalesce(when(base.rlike(_MEASURE_ABOVE_0), concat(base, replacement)), word)


def _strip_step_4_suffix(word: Column) -> Column:
    base = _remove_pattern(word, STEP_4_SUFFIX_PATTERN)
    return when(base.rlike(_MEASURE_ABOVE_1), base).otherwise(word)


def _strip_final_e(word: Column) -> Column:
    base = _remove_pattern(word, "e$")
    return when(
        base.rlike(_MEASURE_ABOVE_0) & ~base.rlike(_SHORT_SYLLABLE), base
    ).otherwise(word)


def _reduce_final_ll(word: Column) -> Column:
    return when(
        word.rlike(_MEASURE_ABOVE_1), _remove_pattern(word, "(?<=l)l$")
    ).otherwise(word)
