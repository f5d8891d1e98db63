"""Brute-force reference implementations that compute the operators' expected results."""

import re
from itertools import combinations

import numpy as np


def word_count(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sort_by_id(rows):
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def repeated_spans(rows, length):
    seen, results = set(), {}
    for key in sort_by_id({row[:2] for row in rows}):
        data = (key[1] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[key] = (key[0], len(data), sum(removal_mask), spans, retained_bytes)
    return [results[row[:2]] for row in rows]


def shingles(text, length=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + length]) for n in range(max(len(words) - length + 1, 1))
    } - {()}


def classes_of(n_nodes, edges):
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = [low if label == high else label for label in labels]
    return labels


def label_components_brute_force(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    return classes_of(len(shingle_sets), edges)


def components(rows):
    rows = sort_by_id(rows)
    shingle_sets = [shingles(row[1]) for row in rows]
    labels = label_components_brute_force(shingle_sets)
    return [
        (row[0], len(shingle_set), rows[label][0])
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def components_with_edge_counts(rows):
    shingle_sets = [shingles(row[1]) for row in sort_by_id(rows)]
    edge_counts = [
        sum(100 * len(a & b) >= 80 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    return [(*row, count) for row, count in zip(components(rows), edge_counts)]


def exact_nearest_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        neighbour_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, float(scores[n]))
            for rank, n in enumerate(neighbour_ids[:k], 1)
        )
