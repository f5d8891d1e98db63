"""Helpers for generating small synthetic corpora."""

import random

from pyspark.sql.functions import lit

from featureloom.operators.sizing import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_metadata block class copies count digest file first host key label node place rank row rows "
    "rule score shard size slot start tag target toxic verdict version weight words"
).split()
# Nonsense words used as placeholders for toxic language.
TOXIC_WORDS = ["snorkwad", "blurtch", "quazzock", "plonx"]
EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n", ""),
    (9004, "one", "a"),
    (9005, "ünï\u00a0cödé 日本語 😀 \x00", "b"),
    (9006, "a row that comes twice with all of its values", "b"),
    (9006, "a row that comes twice with all of its values", "b"),
    (9006, "another text under an id that is taken", "b"),
    (None, "a text that has no id at all", "a"),
    (None, None, None),
    (-(2**63), "the least id", "a"),
    (2**63 - 1, "the greatest id", "a"),
]


def generate_words(seed, count):
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu ra se ti vo wé".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count):
    return " ".join(generate_words(seed, count))


def insulting(seed, count):
    rng = random.Random(seed)
    words = generate_words(seed, count)
    for _ in range(2 + count // 40):
        words.insert(rng.randrange(count), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame from `rows`, with extra columns to expose name collisions in operators."""
    df = create_literal_df(spark, rows, schema)
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )
