"""Test source mixing against hand-computed targets and a global sort of the documents."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import mixing
from tests.llm.corpora import make_documents


def make_corpus(spark, sizes_by_source):
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (n, "word\t" * size, None, source) for n, (source, size) in enumerate(doc_sizes)
    ]
    return make_documents(spark, rows)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # The budget is 1500. B is capped first, then é and null after redistribution, leaving 580.
    docs_df = make_corpus(
        spark, {"B": [10], "a": [300], "z": [240], "é": [380], None: [70], "😀": [0]}
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    weights_df = mixing.weigh_in_turn(sizes_df, (5, 2, 1))
    assert dict(weights_df.select("source", "weight").collect()) == {
        "B": 5,
        "a": 2,
        "z": 1,
        "é": 5,
        "😀": 2,
        None: 1,
    }
    mix_df = mixing.describe_mix(sizes_df, mixing.plan_mix(sizes_df))
    expected = {"B": 20, "a": 580 * 2 / 3, "z": 580 / 3, "é": 760, "😀": 0, None: 140}
    assert dict(mix_df.select("source", "target").collect()) == pytest.approx(expected)


def test_applies_weights_by_name_and_excludes_unlisted_sources(spark):
    sizes_df = mixing.compute_document_sizes(
        make_corpus(spark, dict.fromkeys(["web", "spam", None], [10] * 20))
    )
    thresholds = mixing.plan_mix(
        sizes_df, {"web": 5, None: 1, "absent": 9}, budget_share=0.5
    )
    sampled_sizes_df = (
        mixing.describe_mix(sizes_df, thresholds).groupBy("source").sum("taken")
    )
    assert dict(sampled_sizes_df.collect()) == {"web": 250, "spam": 0, None: 50}


def test_thresholds_match_global_sort_and_produce_nested_samples(spark):
    rng = random.Random(4)
    counts = {"hot": 9000, "cold": 40, None: 300}
    docs_df = make_corpus(
        spark, {s: rng.choices(range(30), k=n) for s, n in counts.items()}
    )
    sizes_df = mixing.compute_document_sizes(docs_df)
    sampling_rates = F.explode(F.lit([0.0, 0.2, 0.75, 1.0, 1.3, 2.0]))
    targets_df = mixing.weigh_in_turn(sizes_df, [1]).withColumn("share", sampling_rates)
    targets_df = targets_df.withColumn("target", F.col("share") * F.col("source_size"))
    mix_df = mixing.describe_mix(sizes_df, mixing.find_thresholds(sizes_df, targets_df))

    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    rows_by_budget = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in mix_df.orderBy("target", sampling_hash).collect():
        rows_by_budget[row.source, row.target].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    assert len(rows_by_budget) == 18
    for (_, target), rows in rows_by_budget.items():
        copies = [row.copies for row in rows]
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
        assert copies[0] <= 2
        assert abs(sum(row.taken for row in rows) - target) <= 15
    assert all(copies == sorted(copies) for copies in copies_by_doc.values())


def test_sample_mix_emits_one_row_per_copy(spark, either_join):
    rows = [(n, "a b c\x0bd " * (n % 9), "ka", f"s{n % 3}") for n in range(60)]
    rows += [
        (None, "x y", None, None),
        (70, None, None, "s1"),
        (71, "", None, "void"),
        rows[5],
    ]
    docs_df = make_documents(spark, rows).withColumn("epoch", F.lit("mine"))
    sizes_df = mixing.compute_document_sizes(docs_df)
    thresholds = mixing.plan_mix(sizes_df)
    report = mixing.describe_mix(sizes_df, thresholds).collect()
    assert len(report) == len(rows)
    assert {row.doc_id: row.size for row in report if row.doc_id in (4, 70)} == {
        4: 12,
        70: 0,
    }
    mixed_df = mixing.sample_mix(docs_df, thresholds)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, "mine", epoch) for row in report for epoch in range(row.copies)
    ]
    actual = map(tuple, mixed_df.select("doc_id", "copies", "epoch").collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)
