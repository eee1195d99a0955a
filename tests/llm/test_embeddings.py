"""Tests for embedding components, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from shelfcast.llm import embeddings
from shelfcast.llm.embeddings import (
    StableHashing,
    collision_probability,
    embedding_components,
)
from tests.llm.corpora import reference_connected_components, with_clashing_columns


def table(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df)


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(unit))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    ("slice_rows", "pass_components"), [(512, 2**28), (16, 100_000)]
)
def test_degrees_and_components_match_brute_force(
    spark, monkeypatch, slice_rows, pass_components
):
    monkeypatch.setattr(embeddings, "PASS_COMPONENTS", pass_components)
    rng = np.random.default_rng(7)
    vectors = list(rng.standard_normal((150, 32)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.96) for _ in range(90)] + [
        vectors[-1]
    ] * 25
    vectors += [vectors[150]] * 3 + [4 * vectors[1]]
    vectors += [
        make_vector_at_cosine(rng, vectors[n], 0.9 + (-1) ** n * 1e-6)
        for n in range(2, 60)
    ]
    vectors += [
        make_vector_at_cosine(rng, vectors[70], c)
        for c in [0.99] * 80 + [0.975, 0.93, 0.905] * 9
    ]
    for _ in range(20):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.93))
    ids = (rng.permutation(len(vectors)) - 20).tolist()
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(adjacency)]
    )
    expected = [
        (i, n - 1, roots[i], roots[i] == i) for i, n in zip(ids, adjacency.sum(axis=1))
    ]

    df = table(spark, [(i, vector.tolist()) for i, vector in zip(ids, vectors)])
    actual = embedding_components(df, recall=0.999999, slice_rows=slice_rows)
    assert sorted(actual.collect()) == sorted(expected)


def test_invalid_vectors_have_no_neighbours(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]]
    rows = [
        *enumerate(invalid * 2),
        (20, [1e200, 0.0]),
        (21, [1e-200, -0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    actual = embedding_components(
        table(spark, [*rows, rows[-1], (None, [1.0, 0.0])])
    ).collect()
    expected_valid = [(20, 1, 20, True), (21, 1, 20, False), (22, 0, 22, True)]
    assert sorted(actual) == [(n, 0, n, True) for n in range(12)] + expected_valid


@pytest.mark.parametrize("n_vectors", [10**3, 10**6, 10**9])
def test_lsh_meets_target_recall_across_dataset_sizes(spark, n_vectors):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1500, 64))
    pairs = [
        (vec.tolist(), make_vector_at_cosine(rng, vec, 0.9).tolist())
        for vec in base_vectors
    ]
    df = spark.createDataFrame(pairs, "a array<double>, b array<double>")
    hashing = StableHashing.for_recall(0.9, 0.95, n_vectors)
    keys = [hashing.keys(vector, range(hashing.tables)) for vector in (df.a, df.b)]
    a, b = np.array(df.select(keys).collect()).swapaxes(0, 1)
    assert (a == b).any(axis=1).mean() > 0.93
    false_positive_rate = (
        collision_probability(math.sqrt(2), hashing.width) ** hashing.projections
    )
    assert (a[1:] == b[:-1]).mean() < 2 * false_positive_rate + 1e-4
