"""Tests for the shared expression, batch, join, tiling and connected-component helpers."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import keys
from shelfcast.llm.batches import SpanHasher, rebatch_by_key
from shelfcast.llm.bloom import BloomFilter
from shelfcast.llm.components import connected_components, find_local_components
from shelfcast.llm.expressions import extract_spans, prefix_scan
from shelfcast.llm.tiles import compare_in_tiles
from tests.llm.corpora import reference_connected_components
from tests.plan_checks import get_validated_plan
from tests.settings import configured


def test_prefix_scan_carries_sum_and_max_across_blocks(spark):
    arrays = [
        [],
        [7],
        *([n * 37 % 1009 for n in range(size)] for size in (256, 257, 1000)),
    ]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    values = F.col("values")
    for row in df.select(
        values, prefix_scan(values, add), prefix_scan(values, F.greatest)
    ).collect():
        assert row[1:] == (list(accumulate(row[0])), list(accumulate(row[0], max)))


def test_extract_spans_uses_code_point_offsets(spark):
    text = "\ufeffa😀\ufeffé\0z"
    spans = [(0, 2), (2, 3), (3, 6), (6, 6), (6, 7)]
    df = spark.createDataFrame(
        [(text, spans)], "t string, s array<struct<start: int, end: int>>"
    )
    assert df.select(extract_spans(df.t, df.s)).first()[0] == [
        text[a:b] for a, b in spans
    ]


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 30)))
def test_rebatch_by_key_does_not_split_groups(values, split_points):
    batch = pa.record_batch({"key": pa.array(sorted(values), pa.int64())})
    bounds = sorted(
        [0, len(values), *(min(point, len(values)) for point in split_points)]
    )
    batches = [batch[start:end] for start, end in pairwise(bounds)]
    rebatched = [
        output_batch["key"].to_pylist()
        for output_batch in rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched, []) == sorted(values)
    assert all(previous[-1] < current[0] for previous, current in pairwise(rebatched))


@given(st.binary(max_size=9), st.binary(max_size=9), st.binary(max_size=20))
def test_fingerprint_depends_only_on_span_content(left, right, padding):
    def fingerprint(pad, value):
        hasher = SpanHasher(np.frombuffer(pad + value + pad, np.uint8))
        return hasher(np.array([len(pad)]), np.array([len(pad + value)]))[0]

    assert (fingerprint(b"", left) == fingerprint(padding, right)) == (left == right)
    assert fingerprint(b"", left) == fingerprint(padding, left)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20000).select(F.xxhash64("id").alias("key"), "id")
    values = hashes_df.toArrow()["key"].to_numpy().view(np.uint64)
    matches = BloomFilter.of(hashes_df.where("id < 1000").select("key")).find(values)
    assert matches[:1000].tolist() == list(range(1000)) and len(matches) < 1005


@given(
    st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))),
    st.permutations(range(-3, 9)),
)
def test_local_components_are_labelled_with_min_id(edges, ids):
    left, right = np.array(edges, int).reshape(-1, 2).T
    expected = reference_connected_components(ids, [(ids[a], ids[b]) for a, b in edges])
    assert find_local_components(np.array(ids), left, right).tolist() == [
        expected[node] for node in ids
    ]


def test_connected_components_handles_paths_stars_and_self_loops(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(range(-20, 20)),
        *pairwise(shuffled),
        (300, 300),
        (None, 5),
        (1, 0),
    ]
    edges += [(299, leaf) for leaf in range(200, 250)]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    expected = reference_connected_components(
        range(-20, 301), [edge for edge in edges if None not in edge]
    )
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_skew_join_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(keys, "HOT_KEYS", 2)
    df = spark.range(100).withColumn("key", F.floor(F.sqrt("id")))
    groups_df = df.where("key != 3").groupBy("key").agg(F.count("*").alias("copies"))
    joined_df = keys.skew_join_groups(df, groups_df, "key")
    assert sorted(joined_df.collect()) == sorted(
        df.join(groups_df, "key", "left").collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_look_up_matches_null_safe_join(spark, either_join, how):
    df = spark.range(200).selectExpr(
        "id", "nullif(if(id < 150, id % 3, id % 20), 1) AS key"
    )
    entries = [(0, "a"), (0, "b"), (None, "c"), (5, None), (99, "d")]
    lookup_df = spark.createDataFrame(entries, "key long, value string")
    expected_df = df.join(
        lookup_df.toDF("other", "value"), F.expr("key <=> other"), how
    ).drop("other")
    actual_df = keys.look_up(df, lookup_df, ["key"], "id", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_salted_join_balances_skewed_key_across_partitions(spark, salted_joins):
    df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = keys.look_up(df, spark.range(6000).toDF("key"), ["key"], "id")
    with configured(spark, "spark.sql.adaptive.enabled", "false"):
        partition_ids_df = joined_df.select(F.spark_partition_id())
        partition_sizes = Counter(partition_ids_df.collect())
    assert "SortMergeJoin" in get_validated_plan(partition_ids_df)
    assert (
        partition_sizes.total() == 6000
        and max(partition_sizes.values()) < 1.3 * 6000 / 8
    )


def test_tiles_have_bounded_size_and_cover_each_pair_in_bucket_once(spark, either_join):
    df = spark.range(130).withColumn("bucket", (F.col("id") < 120).cast("long"))
    tiled_df = compare_in_tiles(
        df, "id", 20, lambda batch: batch, "id long, tile long, side byte"
    )
    pair_counts = Counter()
    for _, tile in tiled_df.toPandas().groupby("tile"):
        assert len(tile) < 70
        members = sorted(zip(tile["id"], tile["side"]))
        pair_counts.update(
            (a, b)
            for (a, side_a), (b, side_b) in combinations(members, 2)
            if side_a == -side_b
        )
    assert pair_counts == Counter(
        [*combinations(range(120), 2), *combinations(range(120, 130), 2)]
    )


def test_clique_in_large_bucket_is_compared_only_with_non_members(spark):
    df = spark.range(3000).selectExpr("id", "7L AS bucket", "int(id >= 10) AS clique")
    schema = "id long, clique int, tile long, side byte"
    tiled_pdf = compare_in_tiles(df, "id", 20, lambda batch: batch, schema).toPandas()
    assert tiled_pdf.query("clique == 1")["id"].sort_values().tolist() == list(
        range(10, 3000)
    )
    assert set((tiled_pdf.clique == 0).groupby(tiled_pdf.tile).sum()) == {10}
