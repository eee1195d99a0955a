"""Test substring deduplication against a brute-force sliding-window reference."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import phrases
from shelfcast.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import make_documents, generate_text


def find_repeats_brute_force(rows, length):
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = [
            list(run)
            for flag, run in groupby(range(len(data)), duplicate_mask.__getitem__)
            if flag
        ]
        deduplicated = bytes(
            byte for byte, flag in zip(data, duplicate_mask) if not flag
        )
        results.append((doc_id, [(run[0], run[-1] + 1) for run in runs], deduplicated))
    return results


def make_rows_with_repeats():
    passage = generate_text("passage", 70)
    line = generate_text("line", 30)[:75]
    texts = [
        None,
        "",
        "short",
        "x" * 99,
        "x" * 100,
        "x" * 101,
        "ab" * 3000,
        "\0" * 250,
        "é😀" * 90,
    ]
    texts += [
        f"{generate_text(n, 30)} {passage} {generate_text(-n, 20)}"
        for n in range(1, 40)
    ]
    texts += [
        f"{generate_text(n, 25, 'zu')}{line}{generate_text(n % 7, 9)}"
        for n in range(100, 160)
    ]
    texts += [f"<{size}{passage[50 : 50 + size]}{size}>" for size in (98, 99, 100, 101)]
    # Two adjacent documents that form a repeat only across the document boundary.
    texts += ["#" + passage[:60], passage[60:120] + "#"]
    texts += [generate_text("copy", 200)] * 30 + [
        generate_text("long", 60000) + generate_text("copy", 100)
    ]
    ids = random.Random(3).sample(range(-50, 2**40), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(("length", "trigger_rows"), [(100, 4096), (100, 5), (21, 50)])
def test_matches_brute_force_on_synthetic_repeats(spark, length, trigger_rows):
    rows = make_rows_with_repeats()
    actual = remove_duplicate_substrings(
        make_documents(spark, rows), length, trigger_rows
    ).collect()
    assert sorted(actual) == find_repeats_brute_force(rows, length)


def test_matches_brute_force_on_sample_corpus(spark, small_dir):
    path = f"{small_dir}/documents.parquet"
    rows = [(row["doc_id"], row["text"]) for row in pq.read_table(path).to_pylist()]
    assert sorted(
        remove_duplicate_substrings(spark.read.parquet(path)).collect()
    ) == find_repeats_brute_force(rows, 100)


def test_deduplicates_rows_and_drops_null_ids(spark):
    text = generate_text(1, 50)
    actual_df = remove_duplicate_substrings(
        make_documents(spark, [(None, text), (4, text), (4, text), (5, text)])
    )
    assert sorted(actual_df.collect()) == [
        (4, [], text.encode()),
        (5, [(0, len(text))], b""),
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=5), st.integers(2, 24)
)
def test_phrase_parsing_covers_and_orders_all_windows(texts, length):
    texts = [text.encode() for text in texts]
    data, offsets = phrases.concat_bytes(pa.array(texts, pa.binary()))
    _, starts, _, window_counts = phrases.parse(data, offsets, length)
    phrase_bytes = [
        bytes(data[start : start + n + length - 1])
        for start, n in zip(starts, window_counts)
    ]
    expected = sorted(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    assert window_counts.sum() == len(expected)
    if phrase_bytes:
        phrase_ids, window_starts, sort_keys = phrases.window_order(
            *phrases.concat_bytes(pa.array(phrase_bytes)), length
        )
        assert [
            phrase_bytes[phrase_ids[i]][window_starts[i] :][:length]
            for i in np.argsort(sort_keys)
        ] == expected
        assert len(set(sort_keys)) == len(set(expected))
