"""Prefix-free parsing of a batch of texts, and the suffix ordering derived from it.

A *window* is a substring of ``length`` bytes. A *trigger* is a substring of about half that length
whose minimum rolling hash is at its first or last position. Whether a substring is a trigger does
not depend on its context, and every window contains one. A *phrase* runs from just after the start
of one trigger to the end of the next, so each of its suffixes contains one trigger, at its end,
and none is a prefix of another. Text suffixes therefore sort by their phrase suffix, with ties
broken by the rest of the parse.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.batches import expand_ranges, lengths_to_offsets

_HASHED_BYTES = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hashed_bytes(length: int) -> int:
    return min(_HASHED_BYTES, (length + 1) // 2)


def trigger_bytes(length: int) -> int:
    """Return the maximum trigger length that guarantees every window contains a trigger."""
    return (length + _hashed_bytes(length)) // 2


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate binary values and return the byte array and the value offsets."""
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    return data, lengths_to_offsets(pc.binary_length(texts).to_numpy())


def find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start offsets of all triggers."""
    width = trigger_bytes(length)
    hash_width = _hashed_bytes(length)
    if len(data) < width:
        return np.empty(0, np.int64)
    hashes = np.zeros(len(data) - hash_width + 1, np.uint32)
    for shift in range(hash_width):
        hashes += data[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    minima = hashes
    covered = 1
    n_hashes = width - hash_width + 1
    while covered < n_hashes:
        step = min(covered, n_hashes - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[n_hashes - 1 :])
    )


def parse(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Return each phrase's text index, start offset, trigger offset and window count."""
    triggers = find_triggers(data, length)
    text_idx = np.searchsorted(offsets, triggers, side="right") - 1
    starts = np.maximum(np.append(0, triggers + 1)[:-1], offsets[text_idx])
    n_windows = np.minimum(triggers, offsets[text_idx + 1] - length) - starts + 1
    return tuple(
        column[n_windows > 0] for column in (text_idx, starts, triggers, n_windows)
    )


def _padded_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return the first ``width`` bytes of each span as a zero-padded, sortable string."""
    rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
    rows *= np.arange(width, dtype=np.int32) < (ends - starts).astype(np.int32)[:, None]
    return rows.view(f"S{width}").ravel()


def window_order(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Compute window sort keys for texts that each contain one phrase and the parse after it.

    Returns each window's text index, offset within that text, and sort key. Keys sort in the same
    order as the windows, and are equal if and only if the windows are equal.
    """
    starts, ends = offsets[:-1], offsets[1:]
    triggers = find_triggers(data, length)
    trigger_start = triggers[np.searchsorted(triggers, starts)]
    phrase_end = trigger_start + trigger_bytes(length)

    # Dictionary suffix array: rank every suffix of each distinct phrase.
    phrases = _padded_prefixes(data, starts, phrase_end, length)
    _, entries, phrase_to_entry = np.unique(
        phrases, return_index=True, return_inverse=True
    )
    entry_idx, suffix_start = expand_ranges(starts[entries], trigger_start[entries] + 1)
    suffixes = _padded_prefixes(
        data, suffix_start, phrase_end[entries][entry_idx], length
    )
    suffix_rank = np.unique(suffixes, return_inverse=True)[1]
    first_suffix = np.searchsorted(entry_idx, phrase_to_entry)

    # Parse suffix array: rank the bytes after each phrase at every depth a window can cover.
    max_depth = length - trigger_bytes(length) + 1
    tails, tail_idx = np.unique(
        _padded_prefixes(data, phrase_end, ends, max_depth), return_inverse=True
    )
    tails = tails.view(np.uint8).reshape(-1, max_depth)
    prefix_differs = np.logical_or.accumulate(tails[1:] != tails[:-1], axis=1)
    tail_rank = np.pad(prefix_differs, ((1, 0), (1, 0))).cumsum(axis=0)

    text_idx, start = expand_ranges(np.zeros_like(starts), ends - starts - length + 1)
    depth = starts[text_idx] + start + length - phrase_end[text_idx]
    keys = (
        suffix_rank[first_suffix[text_idx] + start] * len(tails)
        + tail_rank[tail_idx[text_idx], depth]
    )
    return text_idx, start, keys
