"""Small Arrow and NumPy helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs in any key from the row before it."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by the number of rows."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every integer of every range: the number of the range, and the integer."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return (
        owner,
        np.arange(len(owner)) + (starts - lengths_to_offsets(lengths)[:-1])[owner],
    )


def list_array(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """One list per range of ``values``; the ranges may overlap."""
    offsets = pa.array(lengths_to_offsets(ends - starts), pa.int32())
    return pa.ListArray.from_arrays(offsets, values[expand_ranges(starts, ends)[1]])


def slice_by_bytes(
    texts: pa.Array, max_bytes: int, row_bytes: int = 0
) -> Iterator[slice]:
    """Cut a batch into row ranges of about ``max_bytes``, charging ``row_bytes`` more per row."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + row_bytes
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key``, so that no key is split between two."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = int(run_bounds(batch[key].to_numpy())[-2])
        if last_group or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group]])
            pending = []
        pending.append(batch[last_group:])
    if pending:
        yield pa.concat_batches(pending)


def code_points(texts: pa.Array, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased texts as one array, each between ``gap`` spaces, and their offsets."""
    spaces = " " * gap
    padded = [spaces + (text or "").lower() + spaces for text in texts.to_pylist()]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) for text in padded])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over the whole word, one to one."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * np.uint64(_BASE)
    return values ^ (values >> 29)


class SpanHasher:
    """Karp-Rabin fingerprints of any spans of an unsigned array, in constant time each."""

    def __init__(self, values: np.ndarray) -> None:
        self._powers = np.full(len(values) + 1, _BASE, np.uint64)
        np.cumprod(self._powers, out=self._powers)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._unshift = np.uint64(pow(_BASE, -len(values), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shifted = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return mix_bits(shifted * self._unshift + (ends - starts).astype(np.uint64))
