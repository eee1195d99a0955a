"""Histogram-based gradient-boosted tree training, with one full aggregation per tree level.

MLlib's own fit stores several objects per row and four bytes per row and feature, which exceeds
cluster memory for a large chain. This implementation uses about one byte per row and column, and
stores each one-hot block as a single column. The result is a standard MLlib model.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.binned_rows import (
    PACKED_SCHEMA,
    Binning,
    add_each,
    after_trees,
    histograms,
)
from shelfcast.operators.reshape import create_small_table
from shelfcast.operators.skew import Transform
from shelfcast.operators.splits import NO_TRAINING_ROWS_MESSAGE
from shelfcast.sources import files
from shelfcast.sources.scratch import enable_checkpoints, new_scratch_path

if TYPE_CHECKING:
    from shelfcast.models.boosting import BoostingSettings

_MIN_THRESHOLD_ROWS = 10_000
_MIN_TASK_ROWS = 200_000
_MAX_TASK_ROWS = 4_000_000
_ROUNDS_PER_CHECKPOINT = 20
_MAX_COLLECTED_BINS = 4_000_000
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass
class _Node:
    """A tree node's row count and residual sum. Internal nodes split on feature index ``slot``."""

    n_rows: float
    total: float
    slot: int = -1
    threshold: float = 0.0
    gain: float = -1.0


_Tree = dict[int, _Node]


def fit_ensembles(
    df: DataFrame,
    feature_cols: Sequence[Column],
    one_hot_sizes: Sequence[int],
    label: Column,
    configs: Sequence["BoostingSettings"],
    preprocess: Transform,
) -> list[tuple[GBTRegressionModel, list[float]]]:
    """Fit one ensemble per config on all rows and return each with its training RMSE per round.

    The trailing feature columns are category indices for one-hot blocks of ``one_hot_sizes``.
    The first tree is the initial estimate and has weight 1. Later trees fit the residuals and are
    weighted by the learning rate. All configs share the binned data and every pass over it.
    """
    if (
        len({(cfg.rounds, cfg.n_bins, cfg.seed, cfg.log_target) for cfg in configs})
        != 1
    ):
        raise ValueError(
            "Models grown together must agree in rounds, bins, seed and target."
        )
    spark, shared = df.sparkSession, configs[0]
    example = F.array([col.cast("double") for col in (*feature_cols, label)]).alias(
        "example"
    )
    if not (n_rows := df.count()):
        raise ValueError(NO_TRAINING_ROWS_MESSAGE)
    # As in MLlib, bin thresholds come from a bounded sample. The histograms still use every row.
    frac = min(1.0, max(shared.n_bins**2, _MIN_THRESHOLD_ROWS) / n_rows)
    arrays = (
        preprocess(df.sample(frac, shared.seed))
        .select(example)
        .toArrow()[0]
        .combine_chunks()
    )
    *features, labels = (
        arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1).T
    )
    numeric = features[: len(feature_cols) - len(one_hot_sizes)]
    binning = Binning(
        [_compute_bin_thresholds(x, shared.n_bins) for x in numeric], one_hot_sizes
    )
    gain_tolerance = np.finfo(float).eps * np.mean(labels**2)

    enable_checkpoints(spark)
    examples_df = preprocess(df).select(example).coalesce(_n_tasks(spark, n_rows))
    packed_df = examples_df.mapInArrow(binning.pack, PACKED_SCHEMA)
    batches = packed_df.rdd.map(partial(binning.unpack, n_models=len(configs)))
    trees_by_round, sse = _run_boosting_rounds(
        batches, binning, configs, gain_tolerance
    )
    models = [
        to_mllib_model(
            spark,
            list(map(_serialize_nodes, trees)),
            _tree_weights(settings),
            _n_slots(binning),
        )
        for settings, *trees in zip(configs, *trees_by_round, strict=True)
    ]
    return list(zip(models, np.sqrt(sse.T / n_rows).tolist(), strict=True))


def _run_boosting_rounds(
    batches: RDD,
    binning: Binning,
    configs: Sequence["BoostingSettings"],
    min_gain: float,
) -> tuple[list[list[_Tree]], np.ndarray]:
    """Return the trees and the sum of squared errors after each, indexed by round and config."""

    def grow_level(rdd: RDD, builders: Sequence[_TreeBuilder]) -> np.ndarray:
        active = {i: builder for i, builder in enumerate(builders) if builder.counted}
        requests = [(i, b.tests[:, : 2**b.level], b.counted) for i, b in active.items()]
        partials = rdd.mapPartitions(
            partial(histograms, starts=binning.starts, requests=requests)
        )
        # Pre-aggregating is not worth a shuffle when the histograms are few and small.
        n_bins = binning.starts[-1] * sum(len(nodes) for *_, nodes in requests)
        depth = 1 if n_bins * rdd.getNumPartitions() <= _MAX_COLLECTED_BINS else 2
        sse, *model_histograms = partials.treeReduce(add_each, depth)
        for builder, node_histograms in zip(
            active.values(), model_histograms, strict=True
        ):
            builder.split(node_histograms)
        return sse

    rngs = {i: np.random.default_rng(cfg.seed % 2**64) for i, cfg in enumerate(configs)}
    cached_rdds = []
    trees_by_round = []
    sse_by_round = []
    try:
        for round_num, weights in enumerate(
            zip(*map(_tree_weights, configs), strict=True), 1
        ):
            cached_rdds.append(batches.persist(StorageLevel.MEMORY_AND_DISK))
            if round_num % _ROUNDS_PER_CHECKPOINT == 0:
                batches.checkpoint()
            builders = [
                _TreeBuilder(binning, configs[i], rngs[i], min_gain) for i in rngs
            ]
            sse_by_round.append(grow_level(batches, builders))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            while any(builder.counted for builder in builders):
                grow_level(batches, builders)
            trees_by_round.append([builder.tree for builder in builders])
            trees = [
                (
                    builder.tests,
                    weight
                    * _node_predictions(builder.tree, 2 * builder.tests.shape[1]),
                )
                for builder, weight in zip(builders, weights, strict=True)
            ]
            batches = batches.map(partial(after_trees, trees=trees))
        sse_by_round.append(grow_level(batches, []))
    finally:
        for cached_rdd in cached_rdds:
            cached_rdd.unpersist()
    return trees_by_round, np.array(sse_by_round[1:])


def _tree_weights(settings: "BoostingSettings") -> list[float]:
    return [1.0] + [float(settings.learning_rate)] * (settings.rounds - 1)


def _n_slots(binning: Binning) -> int:
    return len(binning.thresholds) + sum(binning.indicators)


def _n_tasks(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that gives full waves of size-capped tasks, or fewer for small inputs."""
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * _MAX_TASK_ROWS))
    return min(n_waves * n_cores, math.ceil(n_rows / _MIN_TASK_ROWS))


def _compute_bin_thresholds(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints that split values into at most ``n_bins`` roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints
    steps = np.arange(1, n_bins)
    midranks = (np.cumsum(counts) - counts / 2)[1:]
    indices = np.searchsorted(midranks, steps * len(values) / n_bins, side="right")
    # A frequent value can span several quantiles; shift the duplicate thresholds to later values.
    indices = np.maximum.accumulate(indices - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


class _TreeBuilder:
    """Fit a ``tree`` to the residuals level by level, storing binned split conditions in ``tests``.

    ``max_leaves`` is converted to a maximum depth. ``counted`` lists the nodes whose histograms
    are needed for the next level.
    """

    def __init__(
        self,
        binning: Binning,
        settings: "BoostingSettings",
        rng: np.random.Generator,
        min_gain: float,
    ) -> None:
        self._binning = binning
        self._settings = settings
        self._draw = rng
        self._least_gain, self._parents = min_gain, {}
        self._depth = math.ceil(math.log2(settings.max_leaves))
        self.tree, self.tests = {}, np.zeros((3, 2**self._depth), int)
        self.level, self.counted = 0, [1]

    def split(self, node_histograms: np.ndarray) -> None:
        """Grow the tree by one level."""
        hists = dict(zip(self.counted, node_histograms, strict=True))
        # Only the smaller child is aggregated; subtract it from the parent to get its sibling.
        hists |= {
            node ^ 1: self._parents[node // 2] - hists[node]
            for node in hists
            if self.level
        }
        self._parents, self.counted, self.level = hists, [], self.level + 1
        for node, histogram in sorted(hists.items()):
            self._split_node(node, histogram)

    def _split_node(self, node: int, histogram: np.ndarray) -> None:
        binning = self._binning
        settings = self._settings
        tree = self.tree
        starts = binning.starts
        slots = _map_bins_to_slots(binning)
        n_slots = _n_slots(binning)
        parent = histogram[:, : starts[1]].sum(axis=1)
        right = _right_child_sums(histogram, binning)
        is_sampled = self._draw.permutation(n_slots) < math.ceil(
            settings.feature_share * n_slots
        )
        gains = _split_gains(parent, right, settings.min_leaf_rows) * (
            is_sampled[slots] & (slots >= 0)
        )
        tree[node] = _Node(*parent)
        if gains.max() <= self._least_gain:
            return
        # Take the first split within rounding error of the best, so row order has no effect.
        best = int(np.argmax(gains >= gains.max() * (1 - 1e-9)))
        col_idx = int(np.searchsorted(starts, best, side="right")) - 1
        bin_idx = best - starts[col_idx]
        if col_idx < len(binning.thresholds):
            threshold = binning.thresholds[col_idx][bin_idx]
            self.tests[:, node] = col_idx, bin_idx + 1, binning.sizes[col_idx]
        else:
            threshold, self.tests[:, node] = 0.5, (col_idx, bin_idx, bin_idx + 1)
        tree[node] = _Node(*parent, int(slots[best]), threshold, gains[best])
        tree[2 * node] = _Node(*(parent - right[:, best]))
        tree[2 * node + 1] = _Node(*right[:, best])
        if self.level < self._depth:
            self.counted.append(
                min(2 * node, 2 * node + 1, key=lambda child: tree[child].n_rows)
            )


def _map_bins_to_slots(binning: Binning) -> np.ndarray:
    """Return each bin's feature index, or -1 for the all-zeros bin of a one-hot block."""
    parts = [
        np.full(len(edges) + 1, slot) for slot, edges in enumerate(binning.thresholds)
    ]
    start = len(parts)
    for size in binning.indicators:
        parts += [np.arange(start, start + size), [-1]]
        start += size
    return np.concatenate(parts)


def _right_child_sums(histogram: np.ndarray, binning: Binning) -> np.ndarray:
    """Return right-child sums per split: higher bins if numeric, the bin itself if one-hot."""
    parts = np.split(histogram, binning.starts[1:-1], axis=1)
    for col_idx in range(len(binning.thresholds)):
        cumulative = parts[col_idx].cumsum(axis=1)
        parts[col_idx] = cumulative[:, -1:] - cumulative
    return np.hstack(parts)


def _split_gains(
    parent: np.ndarray, right: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return each split's variance reduction, or 0 if either child has too few rows."""
    (n_left, left_total), (n_right, right_total) = parent[:, None] - right, right
    mean_diff = left_total / np.maximum(n_left, 1) - right_total / np.maximum(
        n_right, 1
    )
    is_valid = np.minimum(n_left, n_right) >= min_leaf_rows
    return is_valid * n_left * n_right * (mean_diff / parent[0]) ** 2


def _node_predictions(tree: _Tree, n_nodes: int) -> np.ndarray:
    """Return each node's mean residual. Positions below a leaf inherit the leaf's value."""
    means = np.zeros(n_nodes)
    for node in range(1, n_nodes):
        means[node] = (
            tree[node].total / tree[node].n_rows if node in tree else means[node // 2]
        )
    return means


def _serialize_nodes(tree: _Tree) -> list[tuple]:
    """Serialize nodes in MLlib's format with depth-first IDs. Variances are unknown (NaN)."""
    ids = {heap_idx: node_id for node_id, heap_idx in enumerate(sorted(tree, key=bin))}
    rows = []
    for heap_idx, node_id in ids.items():
        node = tree[heap_idx]
        children = (ids.get(2 * heap_idx, -1), ids.get(2 * heap_idx + 1, -1))
        mean = node.total / node.n_rows
        stats = [node.n_rows, node.total, math.nan]
        split = node.slot, [node.threshold] if node.slot >= 0 else [], -1
        rows.append(
            (
                node_id,
                mean,
                math.nan,
                stats,
                int(node.n_rows),
                node.gain,
                *children,
                split,
            )
        )
    return rows


def to_mllib_model(
    spark: SparkSession, trees: list[list[tuple]], weights: list[float], n_features: int
) -> GBTRegressionModel:
    """Write the trees in MLlib's persistence format and load them back as a model."""

    def build_metadata(cls: str, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{cls}",
            "sparkVersion": spark.version,
        }
        params = {"paramMap": {"impurity": "variance"}, "defaultParamMap": {}}
        return json.dumps(header | params | {"uid": cls, "timestamp": 0} | sizes)

    path = new_scratch_path(spark, "trees")
    tree_meta = build_metadata("DecisionTreeRegressionModel")
    tree_rows = [(tree_id, tree_meta, weight) for tree_id, weight in enumerate(weights)]
    node_rows = [(tree_id, row) for tree_id, tree in enumerate(trees) for row in tree]
    tables = {
        "treesMetadata": create_small_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        ),
        "data": create_small_table(spark, node_rows, _NODE_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    model_meta = build_metadata(
        "GBTRegressionModel", numFeatures=n_features, numTrees=len(trees)
    )
    files.create_file(spark, f"{path}/metadata/part-00000", model_meta)
    return GBTRegressionModel.load(path)
