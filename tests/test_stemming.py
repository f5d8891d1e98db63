import random
import re
from collections import Counter

from featureloom.operators.stemming import STEP_3_SUFFIXES, STEP_2_SUFFIXES, with_stems
from featureloom.plans.posts.sql import CLEAN_TEXT
from featureloom.plans.posts.terms import stem_vocabulary
from tests.support import assert_same_rows, run_query

# Example words from Porter's paper, each paired with its final stem.
KNOWN_STEMS = """
caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall
hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat
conditional:condit rational:ration digitizer:digit conformabli:conform vietnamization:vietnam
sensibiliti:sensibl triplicate:triplic hopeful:hope replacement:replac adoption:adopt
probate:probat rate:rate cease:ceas controll:control roll:roll generalizations:gener
oscillators:oscil
"""
FINAL_SUFFIXES = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)


def shape(word):
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def measure(word):
    return shape(word).count("vc")


def is_short(word):
    return measure(word) == 1 and shape(word).endswith("cvc") and word[-1] not in "wxy"


def apply_longest_suffix_rule(word, rules, condition):
    suffix = max(
        (suffix for suffix in rules if word.endswith(suffix)), key=len, default=""
    )
    stem = word.removesuffix(suffix)
    return stem + rules[suffix] if suffix and condition(stem, suffix) else word


def reference_porter_stem(word):
    if not re.fullmatch("[a-z]{3,}", word):
        return word
    word = apply_longest_suffix_rule(
        word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, lambda *_: True
    )
    stem = apply_longest_suffix_rule(
        word, {"ed": "", "ing": ""}, lambda stem, _: "v" in shape(stem)
    )
    if word.endswith("eed"):
        word = word[:-1] if measure(word[:-3]) > 0 else word
    elif stem != word:
        word = stem
        if word.endswith(("at", "bl", "iz")) or is_short(word):
            word += "e"
        elif (
            word[-2:-1] == word[-1] and shape(word)[-1] == "c" and word[-1] not in "lsz"
        ):
            word = word[:-1]
    word = apply_longest_suffix_rule(
        word, {"y": "i"}, lambda stem, _: "v" in shape(stem)
    )
    word = apply_longest_suffix_rule(
        word, STEP_2_SUFFIXES, lambda stem, _: measure(stem) > 0
    )
    word = apply_longest_suffix_rule(
        word, STEP_3_SUFFIXES, lambda stem, _: measure(stem) > 0
    )
    word = apply_longest_suffix_rule(
        word,
        dict.fromkeys(FINAL_SUFFIXES.split(), ""),
        lambda stem, suffix: measure(stem) > 1
        and (suffix != "ion" or stem[-1] in "st"),
    )
    word = apply_longest_suffix_rule(
        word, {"e": ""}, lambda stem, _: measure(stem) > 0 and not is_short(stem)
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def compute_stems(spark, words):
    terms = spark.createDataFrame([(word,) for word in words], "term string")
    return dict(with_stems(terms, "term", "stem").collect())


def test_known_stems(spark):
    expected = dict(pair.split(":") for pair in KNOWN_STEMS.split())
    expected |= {"is": "is", "cafés": "cafés", "x2s": "x2s", "analogy": "analogi"}
    assert compute_stems(spark, expected) == expected


def test_random_word_stems_match_reference_implementation(spark):
    rng = random.Random(1)
    suffixes = [*STEP_2_SUFFIXES, *STEP_3_SUFFIXES, *FINAL_SUFFIXES.split()]
    suffixes += ["s", "ies", "sses", "ed", "eed", "ing", "y", "e", "ll"] * 5
    words = {
        "".join(rng.choices("aeoyybltswxz", k=rng.randrange(6)))
        + "".join(rng.choices(suffixes, k=rng.randrange(3)))
        for _ in range(30_000)
    }
    assert compute_stems(spark, words) == {
        word: reference_porter_stem(word) for word in words
    }


def test_stem_vocabulary_aggregates_term_counts_by_stem(spark, medium_warehouse):
    texts = run_query(
        medium_warehouse, f"SELECT concat_ws(' ', #2, #3) FROM ({CLEAN_TEXT})"
    )
    term_counts = Counter(term for (text,) in texts for term in text.split(" ") if term)
    stems = {term: reference_porter_stem(term) for term in term_counts}
    stem_counts = Counter(stems[term] for term in term_counts.elements())
    expected = [
        (term, stem, term_counts[term], stem_counts[stem])
        for term, stem in stems.items()
    ]
    assert_same_rows(stem_vocabulary(spark, medium_warehouse).collect(), expected)
