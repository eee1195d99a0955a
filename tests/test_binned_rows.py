"""Test per-task histograms against np.bincount."""

from unittest import mock

import numpy as np

from shelfcast.models import binned_rows


def test_low_cardinality_features_share_one_pass_with_separate_histograms():
    bin_counts = [256, 2, 7, 200, 12, 1]
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(n_bins, size=5000) for n_bins in bin_counts]).astype(
        np.uint8
    )
    residuals = rng.standard_normal((1, 5000))
    splits = np.zeros((3, 4), int)
    splits[:, 1], splits[:, 3] = (0, 100, 256), (2, 3, 4)
    node_masks = {4: bins[0] < 100, 7: (bins[0] >= 100) & (bins[2] == 3)}
    bin_offsets = np.cumsum([0, *bin_counts])
    requests = [(0, splits, list(node_masks))]
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        ((_, actual),) = binned_rows.histograms(
            [(bins, residuals)], bin_offsets, requests
        )
    assert add_spy.at.call_count == 3
    for histogram, mask in zip(actual, node_masks.values(), strict=True):
        for sums, weights in zip(histogram, (mask, mask * residuals[0]), strict=True):
            expected = [
                np.bincount(bins[i], weights, n_bins)
                for i, n_bins in enumerate(bin_counts)
            ]
            np.testing.assert_allclose(sums, np.concatenate(expected), atol=1e-9)
