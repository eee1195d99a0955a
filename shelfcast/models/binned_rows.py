"""Per-partition operations for histogram-based tree training.

Rows are stored in batches, with a compact bin index per column and a residual per model. The bins
of all columns are concatenated into one histogram, whose size is independent of the row count.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Bin indices of shape (n_columns, n_rows) and residuals of shape (n_models, n_rows).
Batch = tuple[np.ndarray, np.ndarray]
# The model index, the splits of its current tree, and the nodes to build histograms for.
Request = tuple[int, np.ndarray, list[int]]

PACKED_SCHEMA = "bins binary, labels binary"
_ARROW_BATCHES = 6
_BUNDLE_BINS = 4096


@dataclass(frozen=True)
class Binning:
    """Bin ``thresholds`` per numeric column and the number of ``indicators`` per one-hot block."""

    thresholds: Sequence[np.ndarray]
    indicators: Sequence[int]

    @property
    def sizes(self) -> list[int]:
        """The bin count per column. The last bin of a one-hot block holds its all-zero rows."""
        return [size + 1 for size in (*map(len, self.thresholds), *self.indicators)]

    @property
    def starts(self) -> np.ndarray:
        """The histogram offset of each column, followed by the total histogram length."""
        return np.cumsum([0, *self.sizes])

    @property
    def _bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(self.sizes) - 1)

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bin ``[*features, label]`` arrays and serialize each chunk of batches into one row."""
        while chunk := list(islice(batches, _ARROW_BATCHES)):
            bins, labels = map(np.hstack, zip(*map(self._binned, chunk), strict=True))
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "labels": [labels.tobytes()]}
            )

    def _binned(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows = batch[0].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        if not np.isfinite(rows).all():
            raise ValueError("Trees cannot learn from missing or infinite values.")
        *columns, labels = np.ascontiguousarray(rows.T)
        for index, thresholds in enumerate(self.thresholds):
            columns[index] = np.searchsorted(thresholds, columns[index])
        bin_type = self._bin_type
        return np.stack([values.astype(bin_type) for values in columns]), labels

    def unpack(self, row: tuple[bytes, bytes], n_models: int) -> Batch:
        """Deserialize a row from :meth:`pack`, initializing the residuals to the labels."""
        bins = np.frombuffer(row[0], self._bin_type).reshape(len(self.sizes), -1)
        return bins, np.tile(np.frombuffer(row[1]), (n_models, 1))


def route_to_nodes(bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the node each row reaches after traversing all tree levels in ``splits``.

    The root is node 1. Node n routes a row to 2n + 1 if the row's bin in column ``splits[0, n]``
    is in the half-open range ``[splits[1, n], splits[2, n])``, and to 2n otherwise.
    """
    columns, start, end = splits
    row_indices = np.arange(bins.shape[1])
    offsets = columns * bins.shape[1]
    # Bins are unsigned, so a bin below the range start wraps around and fails the width check.
    start, width = start.astype(bins.dtype), (end - start).astype(bins.dtype)
    nodes = np.ones_like(row_indices)
    for level in range(len(columns).bit_length() - 1):
        current = nodes if level else 1
        row_bins = (
            bins.take(offsets[current] + row_indices)
            if level
            else bins[columns[current]]
        )
        nodes += nodes + (row_bins - start[current] < width[current])
    return nodes


def _bundle_columns(sizes: np.ndarray) -> list[list[int]]:
    """Bundle low-cardinality columns so that their joint histogram can be built in one pass."""
    bundles = []
    for column in np.argsort(sizes, kind="stable"):
        if not bundles or sizes[bundles[-1]].prod() * sizes[column] > _BUNDLE_BINS:
            bundles.append([])
        bundles[-1].append(column)
    return bundles


def _combine_bins(bins: np.ndarray, sizes: np.ndarray, bundle: list[int]) -> np.ndarray:
    """Encode each row's bins in the bundled columns as a single joint bin index."""
    codes = bins[bundle[0]]
    for column in bundle[1:]:
        codes = codes * np.uint16(sizes[column]) + bins[column]
    return codes


def _unbundle_histograms(
    joint_hists: list[np.ndarray], sizes: np.ndarray, bundles: list[list[int]]
) -> np.ndarray:
    """Marginalize each node's joint histograms into concatenated per-column histograms."""
    marginals = {}
    for hist, bundle in zip(joint_hists, bundles, strict=True):
        for column in bundle:
            reshaped = hist.reshape(len(hist), sizes[column], -1)
            marginals[column], hist = reshaped.sum(axis=2), reshaped.sum(axis=1)
    return np.hstack([marginals[column] for column in sorted(marginals)])


def histograms(
    batches: Iterable[Batch], starts: np.ndarray, requests: Sequence[Request]
) -> Iterator[list[np.ndarray]]:
    """Yield one list: the per-model sums of squared residuals, then a histogram per request.

    Each histogram holds the row count and residual sum of every bin for each requested node.
    """
    sizes = np.diff(starts)
    bundles = _bundle_columns(sizes)
    # Use complex numbers to accumulate counts (real) and residual sums (imaginary) in one pass.
    accumulators = [
        [np.zeros((len(nodes), sizes[bundle].prod()), complex) for bundle in bundles]
        for *_, nodes in requests
    ]
    sum_squares = np.zeros(1)
    for bins, residuals in batches:
        sum_squares = sum_squares + np.square(residuals).sum(axis=1)
        joint_bins = [_combine_bins(bins, sizes, bundle) for bundle in bundles]
        for (model_index, splits, nodes), joint_hists in zip(
            requests, accumulators, strict=True
        ):
            node_to_slot = np.full(2 * splits.shape[1], -1)
            node_to_slot[nodes] = np.arange(len(nodes))
            slots = node_to_slot[route_to_nodes(bins, splits)]
            selected = slice(None) if nodes == [1] else np.flatnonzero(slots >= 0)
            slots = slots[selected]
            increments = 1 + 1j * residuals[model_index][selected]
            for hist, codes in zip(joint_hists, joint_bins, strict=True):
                np.add.at(
                    hist.ravel(), slots * hist.shape[1] + codes[selected], increments
                )
    unbundled = (
        _unbundle_histograms(joint_hists, sizes, bundles)
        for joint_hists in accumulators
    )
    yield [
        sum_squares,
        *(np.stack([hist.real, hist.imag], axis=1) for hist in unbundled),
    ]


def add_each(left: list[np.ndarray], right: list[np.ndarray]) -> list[np.ndarray]:
    """Merge two results of :func:`histograms` by element-wise addition."""
    return list(map(np.add, left, right))


def after_trees(batch: Batch, trees: Sequence[tuple[np.ndarray, np.ndarray]]) -> Batch:
    """Subtract the predictions of each model's ``(splits, outputs)`` tree from its residuals."""
    bins, residuals = batch
    return bins, residuals - [
        outputs.take(route_to_nodes(bins, splits)) for splits, outputs in trees
    ]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
