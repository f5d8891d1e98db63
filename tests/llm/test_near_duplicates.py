import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureloom.llm.components import connected_components
from featureloom.llm.link_counts import count_links
from featureloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    label_components,
)
from featureloom.llm.neighbourhoods import assign_initial_regions
from featureloom.llm.shingles import shingle_sets
from featureloom.llm.voronoi_join import join_regions
from featureloom.operators.sizing import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    apply_random_edits,
    prose,
    table,
    generate_words,
)
from tests.llm.plain import (
    sort_by_id,
    label_components_brute_force,
    classes_of,
    components,
    components_with_edge_counts,
    shingles,
)
from tests.support import group_by_key


def make_varied_corpus():
    base = prose("base", 150)
    chain = generate_words("chain", 400)
    common = prose("common", 60)
    texts = [apply_random_edits(base, n, n % 6) for n in range(60)] + [base] * 20
    texts += [" ".join(chain[9 * n : 9 * n + 100]) for n in range(25)]
    texts += [f"{common} {prose(n, n)}" for n in range(30)]
    texts += [" ".join(generate_words("edge", 54)[:count]) for count in (54, 44, 35)]
    texts += [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
        "",
        "a\xa0b",
    ]
    random.Random(0).shuffle(texts)
    return (
        [(n, text, "a") for n, text in enumerate(texts)]
        + EDGE_CASE_DOCUMENTS
        + [(None, base, "a")]
    )


@given(
    st.lists(st.text("aAé\0 \n\x0b", max_size=40), min_size=2, max_size=2),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_hashed_shingles_preserve_set_sizes_and_overlap(texts, shingle_length):
    hashes, (_, split_offset, _) = shingle_sets(
        [text.encode() for text in texts], shingle_length
    )
    first, second = (shingles(text, shingle_length) for text in texts)
    assert (split_offset, len(hashes) - split_offset) == (len(first), len(second))
    assert len(set(hashes)) == len(first | second)


@pytest.mark.parametrize("task_texts", [500, 12])
def test_components_match_brute_force(spark, task_texts):
    rows = make_varied_corpus()
    documents = table(spark, rows)
    clusters = find_near_duplicates(documents, task_texts=task_texts)
    labelled = label_components(documents, clusters).collect()
    assert Counter(map(tuple, labelled)) == Counter(components(rows))
    rows = sort_by_id(rows)
    labels = label_components_brute_force([shingles(row[1]) for row in rows])
    deduplicated = drop_near_duplicates(documents, clusters)
    assert deduplicated.columns == documents.columns
    assert Counter(row[:3] for row in deduplicated.collect()) == Counter(
        rows[n] for n in set(labels)
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_every_similar_pair_shares_an_initial_region(spark, threshold):
    rng, texts = random.Random(3), []
    for seed in range(40):
        base = generate_words(seed, rng.choice([6, 12, 45, 90, 400, 900]))
        for variant in range(20):
            prefix = base[: len(base) - rng.randrange(len(base) // 4 + 1)]
            texts.append(
                apply_random_edits(
                    " ".join(prefix), variant % 15, rng.randrange(len(base) // 30 + 2)
                )
            )
    tagged = [(n, text.encode()) for n, text in enumerate(texts)]
    assignments = assign_initial_regions(
        create_literal_df(spark, tagged, "tag long, text binary"), threshold, 5
    )
    regions = group_by_key((row.tag, row.region) for row in assignments.collect())
    sets = [*map(shingles, texts)]
    similar_pairs = [
        (a, b)
        for start in range(0, len(texts), 20)
        for a, b in combinations(range(start, start + 20), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100
    assert all(set(regions[a]) & set(regions[b]) for a, b in similar_pairs)


def test_handles_large_clusters_and_long_texts(spark, without_broadcasts):
    base = prose("base", 200)
    long_text = prose("long", 50_000)
    rows = [(10 + n, apply_random_edits(base, n, 1), "a") for n in range(700)]
    rows += [
        (1, long_text, "a"),
        (2, apply_random_edits(long_text, 0, 900), "a"),
        (3, apply_random_edits(long_text, 1, 1500), "a"),
    ]
    documents = table(spark, rows)
    labelled = label_components(documents, find_near_duplicates(documents)).collect()
    assert Counter(row.component_id for row in labelled) == {10: 700, 1: 2, 3: 1}


@pytest.mark.parametrize("load", [1 / 1000, 1 / 40])
def test_pivot_join_matches_brute_force_within_region(spark, load):
    rng = random.Random(1)
    centres = [range(start, start + 26) for start in (0, 3, 100, 200, 204)]
    sets = [
        set(rng.sample(rng.choice(centres), rng.randint(18, 25))) for _ in range(160)
    ]
    members = [(0, n, load, rng.random()) for n in range(len(sets))]
    edges = join_regions(
        create_literal_df(
            spark, members, "region long, node long, load double, centrality double"
        ),
        create_literal_df(
            spark, list(enumerate(map(list, sets))), "node long, shingles array<long>"
        ),
        Fraction(4, 5),
    )
    expected = label_components_brute_force(sets)
    assert 20 < len(set(expected)) < 140
    assert classes_of(len(sets), edges.collect()) == expected


@pytest.mark.parametrize("rows", [make_varied_corpus(), []])
def test_link_counts_match_brute_force(spark, rows):
    documents = table(spark, rows)
    labelled = label_components(
        documents, find_near_duplicates(documents, with_links=True)
    )
    assert labelled.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert Counter(map(tuple, labelled.collect())) == Counter(
        components_with_edge_counts(rows)
    )


@pytest.mark.parametrize("load", [1 / 1000, 1 / 6])
def test_links_are_counted_once_across_regions_and_blocks(
    spark, without_broadcasts, load
):
    rng = random.Random(4)
    sets = [set(rng.sample(range(26), rng.randint(20, 25))) for _ in range(60)]
    regions = [set(rng.sample(range(4), 2)) for _ in sets] + [{0, 1}] * 3
    sets += [set(range(start, start + 9000)) for start in (0, 1000, 1001)]
    copies = [rng.randint(1, 5) for _ in sets]
    members = [
        (region, n, copies[n], load)
        for n, node_regions in enumerate(regions)
        for region in node_regions
    ]
    actual = count_links(
        create_literal_df(
            spark, members, "region long, node long, copies long, load double"
        ),
        create_literal_df(
            spark, list(enumerate(map(list, sets))), "node long, shingles array<long>"
        ),
        Fraction(4, 5),
    )
    expected = Counter()
    for a, b in combinations(range(len(sets)), 2):
        if regions[a] & regions[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(
            sets[a] | sets[b]
        ):
            expected.update({a: copies[b], b: copies[a]})
    assert sorted(actual.collect()) == sorted(expected.items())


def test_connected_components_of_paths_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(90), 90)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[50], n) for n in nodes[50:80])]
    edges += [*combinations(nodes[80:84], 2), edges[0]]
    roots = dict(
        connected_components(
            create_literal_df(spark, edges, "a long, b long")
        ).collect()
    )
    assert [roots.get(node, node) for node in range(90)] == classes_of(90, edges)


def test_empty_table_has_no_components(spark):
    clusters = find_near_duplicates(documents := table(spark, []))
    assert label_components(documents, clusters).isEmpty()
    assert drop_near_duplicates(documents, clusters).isEmpty()
