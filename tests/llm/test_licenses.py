"""Tests for license notice detection in synthetic documents."""

import random

import pytest

from shelfcast.llm.license_notices import NOTICES
from shelfcast.llm.licenses import (
    BAND_ROWS,
    MIN_SIMILARITY,
    bands_needed,
    find_licenses,
)
from tests.llm.corpora import make_documents, generate_text


def test_identifies_every_notice_at_any_offset(spark):
    cases = [
        (name, notice, offset) for name, notice in NOTICES for offset in (0, 1, 2, 31)
    ]
    rows = [
        (
            n,
            "\n * ".join(
                [
                    generate_text(n, offset),
                    *notice.upper().split(),
                    generate_text(-n, offset),
                ]
            ),
        )
        for n, (_, notice, offset) in enumerate(cases)
    ]
    actual = find_licenses(make_documents(spark, rows)).drop("end_word").collect()
    assert sorted(actual) == [
        (n, name, 1.0, offset) for n, (name, _, offset) in enumerate(cases)
    ]


def test_edited_notices_match_according_to_containment_threshold(spark):
    def extract_shingles(words):
        return set(zip(words, words[1:], words[2:]))

    notice = [f"term{n}" for n in range(60)]
    rng = random.Random(8)
    rows, expected = [], []
    for doc_id in range(150):
        words = list(notice)
        for _ in range(doc_id % 9):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["other"] * rng.randint(
                0, 1
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [generate_text(doc_id, doc_id), *words, generate_text(-doc_id, 5)]
                ),
            )
        )
        if (
            containment := len(extract_shingles(words) & extract_shingles(notice)) / 58
        ) >= 0.8:
            expected.append((doc_id, "Made-Up", containment))
    matches_df = find_licenses(
        make_documents(spark, rows), [("Made-Up", " ".join(notice))]
    )
    assert 40 < len(expected) < 140
    assert (
        sorted(matches_df.select("doc_id", "license", "containment").collect())
        == expected
    )


def test_handles_adjacent_notices_fragments_and_edge_cases(spark):
    adjacent = (
        "Licensed under the MIT License. Licensed under the Apache License, Version 2.0"
    )
    fragments = f"Licensed under the Apache License {generate_text(1, 50)} Apache License, Version 2.0"
    long_text = f"{generate_text(2, 100000)} All rights reserved."
    rows = [
        (1, adjacent),
        (1, adjacent),
        (2, fragments),
        (3, None),
        (4, ""),
        (None, adjacent),
        (5, long_text),
    ]
    assert sorted(find_licenses(make_documents(spark, rows)).collect()) == [
        (1, "Apache-2.0", 1.0, 5, 13),
        (1, "MIT", 1.0, 0, 5),
        (5, "Proprietary", 1.0, 100000, 100003),
    ]


def test_lsh_band_count_bounds_false_negative_rate():
    assert (1 - MIN_SIMILARITY**BAND_ROWS) ** bands_needed(1e-4) <= 1e-4


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="needs 3 words"):
        find_licenses(make_documents(spark, []), [("Short", "public domain")])
