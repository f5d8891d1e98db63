import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm.repeated_spans import remove_repeated_spans
from featureloom.llm.suffix_sort import group_equal_prefixes
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, apply_random_edits, prose, table
from tests.llm.plain import repeated_spans
from tests.support import assert_same_rows, group_by_key


def assert_matches_reference(spark, rows, length, **options):
    actual = remove_repeated_spans(table(spark, rows), length, **options).collect()
    actual = [
        (*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ]
    assert_same_rows(actual, repeated_spans(rows, length))


@given(
    st.lists(st.sampled_from([b"a", b"\xff\0", b"abcde"]), max_size=60),
    st.integers(8, 21),
)
@settings(deadline=None)
def test_radix_sort_groups_repeated_substrings_in_order(fragments, depth):
    data = b"".join(fragments)
    starts = np.arange(max(len(data) - depth + 1, 0))
    members, group_starts = group_equal_prefixes(
        data, starts, np.zeros(len(starts), int), depth
    )
    offsets_by_prefix = group_by_key(
        (data[start : start + depth], start) for start in starts
    )
    expected = [
        offsets for _, offsets in sorted(offsets_by_prefix.items()) if len(offsets) > 1
    ]
    assert [
        sorted(offsets) for offsets in np.split(members, group_starts)[1:]
    ] == expected


@pytest.mark.parametrize("group_windows", [1 << 22, 256])
def test_matches_brute_force_with_and_without_skewed_anchors(spark, group_windows):
    line = prose("line", 12)
    passage = prose("passage", 70)
    hex_text = prose("fresh", 60).encode().hex()
    rows = [
        (n, f"{prose(n, n % 30)} {line} {prose(-n, n % 7)}", "a") for n in range(150)
    ]
    rows += [(200 + n, apply_random_edits(passage, n, n % 3), "a") for n in range(60)]
    rows += [
        (300 + n, f"{'<[('[n]}{hex_text[: 101 - n]}{'>])'[n]}", "a") for n in range(3)
    ]
    rows += [(400, "a" * 5000, "a"), (401, "é" * 51, "a"), (402, f"{line} " * 9, "a")]
    rows += [(403, f"{prose(1, 30_000)} {passage}", "a"), (None, passage, "a")]
    rows += [(404, prose(404, 50), "a")] * 2 + EDGE_CASE_DOCUMENTS
    random.Random(0).shuffle(rows)
    assert_matches_reference(spark, rows, 100, group_windows=group_windows)


@pytest.mark.parametrize("length", [8, 13, 70])
def test_matches_brute_force_on_two_letter_alphabet(spark, without_broadcasts, length):
    rng = random.Random(length)
    fragments = ["a" * (length // 8), "b" * (length // 8)]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60))), "a")
        for n in range(40)
    ]
    assert_matches_reference(spark, rows, length, group_windows=32)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_removes_nothing_when_no_text_reaches_window_length(spark, rows):
    assert_matches_reference(spark, rows, 100)
