import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import transform, xxhash64

from featureloom.llm.decontamination import (
    HOPS,
    drop_contaminated,
    find_contamination,
    flag_contamination,
    match_fingerprints,
    window_fingerprints,
)
from featureloom.operators.sizing import create_literal_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose, table, generate_words
from tests.support import get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("hops", [HOPS, (1,), (2, 12)])
def test_fingerprints_match_reference_simhash(spark, hops):
    texts = [
        generate_words(1, 150) + ["same"] * 120,
        *(generate_words(size, size) for size in range(50)),
    ]
    df = create_literal_df(spark, list(enumerate(texts)), "n int, words array<string>")
    word_hashes = df.select(
        "n", transform("words", lambda word: xxhash64(word))
    ).collect()

    def simhash(window):
        counts = [sum(value >> bit & 1 for value in window) for bit in range(63)]
        return sum(
            1 << bit for bit, count in enumerate(counts) if 2 * count > len(window)
        )

    fingerprints = window_fingerprints(df, hops)
    assert sorted(fingerprints.collect()) == [
        (n, hop, start, simhash(hashes[start : start + 4 * hop]))
        for n, hashes in sorted(word_hashes)
        for hop in hops
        for start in range(0, len(hashes) - 4 * hop + 1, hop)
    ]
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(fingerprints))


def test_filter_does_not_recompute_fingerprints(spark):
    fingerprints = window_fingerprints(
        create_literal_df(spark, [(generate_words(1, 9),)], "words array<string>"), [1]
    )
    filtered = fingerprints.where("fingerprint > 0")
    assert (
        get_executed_plan(filtered).count("^")
        == get_executed_plan(fingerprints).count("^")
        > 0
    )


def test_window_sums_use_one_codegen_stage_within_jit_limit(spark, capsys):
    df = create_literal_df(spark, [(generate_words(1, 9),)], "words array<string>")
    window_fingerprints(df, HOPS).explain("codegen")
    (stage,) = [
        subtree
        for subtree in capsys.readouterr().out.split("== Subtree")
        if "quarter_0" in subtree
    ]
    assert len(re.findall(r"\*\(\d+\) Generate", stage)) == 3
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert 0 < int(re.search(r"maxMethodCodeSize:(-?\d+)", stage)[1]) <= 8000


@pytest.mark.parametrize("radius", [2, 5, 7])
def test_blocking_finds_all_fingerprints_within_hamming_radius(spark, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(63) for _ in range(20)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(63), n % 10)) for n in range(2000)
    )
    windows = [rng.choice(items) ^ mask for mask in flip_masks]
    matches = match_fingerprints(
        create_literal_df(
            spark,
            [(3, *w) for w in enumerate(windows)],
            "hop int, n int, fingerprint long",
        ),
        create_literal_df(
            spark,
            [(3, 0, *item) for item in enumerate(items)],
            "hop int, start int, item int, fingerprint long",
        ),
        radius,
    )
    assert {(row.n, row.item) for row in matches.collect()} == {
        (n, m)
        for n, window in enumerate(windows)
        for m, item in enumerate(items)
        if (window ^ item).bit_count() <= radius
    }


def test_finds_items_of_every_size_at_every_offset(spark):
    items = [
        (size, prose(f"item {size}", size))
        for size in (5, 8, 9, 13, 14, 28, 29, 59, 119, 300)
    ]
    contaminated_texts = {
        (
            100 * size + offset,
            size,
            offset,
        ): f"{prose(offset, offset)}\n{text.upper()}, {prose(1, size % 2)}"
        for size, text in items
        for offset in range(25)
    }
    contaminated_texts[1, 29, 80_000] = f"{prose(2, 80_000)} {items[6][1]}"
    rows = [(key[0], text, "a") for key, text in contaminated_texts.items()]
    rows += [(-n, prose(f"clean {n}", 300), "a") for n in range(1, 50)]
    matches = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.item_id, row.start) for row in matches) == sorted(
        contaminated_texts
    )
    assert {row.similarity for row in matches} == {1.0}


def test_downweights_common_shingles_and_handles_edge_cases(spark, without_broadcasts):
    shared_prefix = prose("opening", 20)
    items = [(n, f"{shared_prefix} q{n} {prose(n, 29)}") for n in range(10)]
    edited_words = items[1][1].split()
    edited_words[40] = "changed"
    contaminated_rows = [
        (1, " ".join(edited_words), "a"),
        (None, items[2][1], "a"),
        *[(9006, items[3][1], "a")] * 2,
    ]
    clean_rows = [
        (2, f"{shared_prefix} {prose('other', 30)}", "a"),
        (3, "too short", "a"),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents = table(spark, contaminated_rows + clean_rows)
    benchmark = table(
        spark,
        [*items, items[3], (20, None), (21, ""), (None, "too short")],
        ITEMS_SCHEMA,
    )

    matches = find_contamination(documents, benchmark)
    rare_weight = math.log1p(10)
    common_weight = math.log1p(1)
    assert {(row.doc_id, row.item_id): row.similarity for row in matches.collect()} == {
        (1, 1): pytest.approx(
            1 - 5 * rare_weight / (30 * rare_weight + 16 * common_weight), abs=1e-4
        ),
        (None, 2): 1.0,
        (9006, 3): 1.0,
    }
    flags = Counter(row[:2] for row in flag_contamination(documents, matches).collect())
    assert flags == Counter(
        (row[0], row in contaminated_rows) for row in contaminated_rows + clean_rows
    )
    decontaminated = drop_contaminated(documents, matches)
    assert decontaminated.columns == documents.columns
    assert Counter(row[:3] for row in decontaminated.collect()) == Counter(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, prose(1, 20))]), (EDGE_CASE_DOCUMENTS, [])]
)
def test_empty_input_returns_no_matches(spark, rows, items):
    assert find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA)
    ).isEmpty()


def match_passages_brute_force(rows, items, shingle_words, min_similarity):
    """Return the start offset and similarity of each match by scoring every passage of every text."""

    def build_shingles(text):
        return list(zip(*(text.split()[n:] for n in range(shingle_words))))

    item_frequencies = Counter(
        shingle for _, text in items for shingle in set(build_shingles(text))
    )
    shingles_by_doc = {row[0]: build_shingles(row[1]) for row in rows}
    matches = {}
    for item_id, item_text in items:
        weights = {
            s: round(1000 * math.log1p(len(items) / item_frequencies[s]))
            for s in build_shingles(item_text)
        }
        n_words, total_weight = len(item_text.split()), sum(weights.values())
        width = n_words + 2 * (n_words // 8 + 1) - shingle_words + 1
        for doc_id, doc_shingles in shingles_by_doc.items():
            candidates = [
                (
                    sum(
                        weights.get(s, 0)
                        for s in set(doc_shingles[start : start + width])
                    )
                    / total_weight,
                    -start,
                )
                for start in range(len(doc_shingles))
                if doc_shingles[start] in weights
            ]
            if candidates and (best := max(candidates))[0] >= min_similarity:
                matches[doc_id, item_id] = (-best[1], best[0])
    return matches


@pytest.mark.parametrize(("length", "least"), [(5, 0.8), (3, 0.8), (9, 0.6)])
def test_truncated_and_edited_items_match_brute_force_at_every_offset(
    spark, length, least
):
    items = [(size, prose(f"item {size}", size)) for size in (14, 29, 30, 35, 59, 119)]
    items.append((0, f"{prose('item 59', 20)} {prose('ending', 25)}"))
    texts = []
    # Generate synthetic truncated and edited variants of each item.
    for _, item_text in items:
        words = item_text.split()
        n_trimmed = (len(words) - 4) // 5
        middle = len(words) // 2
        for offset in range(24):
            edit_index = offset * len(words) // 24
            variants = [
                words[n_trimmed:],
                words[:-n_trimmed],
                words[n_trimmed + 1 :],
                words[1:-1],
                [*words[:edit_index], "changed", *words[edit_index + 1 :]],
                words[:edit_index] + words[edit_index + 1 :],
                words[:middle]
                + generate_words("inserted", offset + 1)
                + words[middle:],
                words[middle:] + words[:middle],
                words[:middle] * 3,
            ]
            texts += [
                " ".join(
                    generate_words(offset, offset) + variant + generate_words(1, 30)
                )
                for variant in variants
            ]
    rows = [(n, text, "a") for n, text in enumerate(texts)]
    expected = match_passages_brute_force(rows, items, length, least)
    assert len(rows) / 3 < len(expected) < len(rows)
    matches = find_contamination(
        table(spark, rows),
        table(spark, items, ITEMS_SCHEMA),
        shingle_words=length,
        min_similarity=least,
    ).collect()
    assert len(matches) == len(expected)
    assert {
        (row.doc_id, row.item_id): (row.start, row.similarity) for row in matches
    } == expected
