"""Test SimHash grouping against reference fingerprints and all-pairs Hamming distances."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.simhash import (
    bucket_masks,
    find_hamming_pairs,
    drop_near_duplicates,
    simhash_components,
)
from tests.llm.corpora import (
    make_documents,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_near_duplicate_chain():
    """Generate chains of single-word edits, so distant texts are connected only transitively."""
    rng, texts = random.Random(5), []
    for seed in range(3):
        words = generate_text(seed, 400).split()
        for step in range(40):
            words[rng.randrange(len(words))] = f"edit{step}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("slice_rows", [512, 4])
def test_components_match_all_pairs_comparison(spark, slice_rows):
    texts = [
        None,
        "",
        " \t\x0b\n",
        "One",
        "one",
        "É a",
        "é a",
        "a b c d",
        "a b c d",
        "a\x1fb",
    ]
    texts += (
        make_near_duplicate_chain()
        + [generate_text("copy", 50)] * 60
        + [generate_text("long", 20000)]
    )
    rows = list(zip(random.Random(2).sample(range(-99, 999), len(texts)), texts))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    roots = reference_connected_components(list(fingerprints), edges)
    assert any(
        (fingerprints[node] ^ fingerprints[root]).bit_count() > 3
        for node, root in roots.items()
    )

    actual = simhash_components(
        make_documents(spark, rows), slice_rows=slice_rows
    ).collect()
    expected = [
        (doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(
            (doc_id, signed_hash % 2**64, root) for doc_id, signed_hash, root in actual
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_distances_are_exact(radius):
    rng = random.Random(radius)
    bit_flips = [rng.sample(range(64), rng.randint(0, radius + 1)) for _ in range(300)]
    fingerprints = [
        0xF0E1D2C3B4A59687 ^ sum(2**bit for bit in bits) for bits in bit_flips
    ]
    ends = np.repeat([1, 64, 65, 200, 300], [1, 63, 1, 135, 100])
    expected = [
        (i, j)
        for i, j in combinations(range(300), 2)
        if j < ends[i] and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(
            zip(*find_hamming_pairs(np.array(fingerprints, np.uint64), ends, radius))
        )
        == expected
    )


@given(st.sets(st.integers(0, 63), max_size=3), st.integers(0, 36))
def test_fingerprints_within_radius_share_bucket_for_any_key_width(
    flipped_bits, key_bits
):
    masks = bucket_masks(3, key_bits)
    assert any(not mask & sum(2**bit for bit in flipped_bits) for mask in masks)
    assert min(mask.bit_count() for mask in masks) >= key_bits - 2


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 80)
    docs_df = make_documents(
        spark, [(9, text), (3, text), (3, text), (None, "x"), (5, "y"), (7, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.filter("doc_id < 9").distinct().collect()
    )


def test_drop_near_duplicates_skips_window_sort_for_unique_ids(spark, either_join):
    text = generate_text(1, 80)
    docs_df = make_documents(
        spark, [(9, text), (3, text), (None, "x"), (None, "x"), (5, "y"), (7, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect()) == sorted(
        docs_df.filter("doc_id < 9").collect()
    )
    assert (
        "Window" not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
