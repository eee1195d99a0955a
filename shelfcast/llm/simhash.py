"""Near-duplicate detection using SimHash fingerprints and bit-sliced Hamming comparison."""

from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import expand_ranges, run_bounds
from shelfcast.llm.components import connected_components, find_local_components
from shelfcast.llm.expressions import null_to_empty
from shelfcast.llm.keys import has_duplicate_keys, skew_join_groups, deduplicate_by_key
from shelfcast.llm.tiles import compare_in_tiles
from shelfcast.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_CHECK = 8


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _simhash(text: bytes, shingle_words: int) -> bytes:
    # On bytes, lower() only changes A-Z and split() only splits on ASCII whitespace.
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = _unpack_bits(hashes).sum(axis=0, dtype=np.uint32)
    return np.packbits(bit_counts > len(hashes) // 2, bitorder="little").tobytes()


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long: the bits set in the XXH64 of over half its shingles.

    A text with fewer than ``shingle_words`` words is a single shingle. A text with no words has
    fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(text.cast("binary"))


def bucket_masks(radius: int, key_bits: int) -> list[int]:
    """Return masks such that any two fingerprints within ``radius`` match under at least one.

    Each mask has roughly ``key_bits`` bits or more. If the bits are split into ``radius + k``
    bands, ``radius`` differing bits leave at least ``k`` bands identical.
    """
    n_matching = 1
    while BITS * n_matching < key_bits * (radius + n_matching):
        n_matching += 1
    bounds = [BITS * i // (radius + n_matching) for i in range(radius + n_matching + 1)]
    band_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    return [sum(subset) for subset in combinations(band_masks, n_matching)]


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find row pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    The unsigned fingerprints are stored as bit planes, so one word holds the same bit for a block
    of 64 rows. Each row is compared with the blocks after it, accumulating the 64 distances in
    vertical counters that overflow when the radius is exceeded. A block is pruned once all its
    lanes have overflowed.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    planes = np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )
    rows = np.flatnonzero(np.arange(len(fingerprints)) + 1 < ends)
    range_idx, block = expand_ranges((rows + 1) // BITS, (ends[rows] - 1) // BITS + 1)
    row = rows[range_idx]

    def mask_lanes_from(start: np.ndarray) -> np.ndarray:
        return _ALL_LANES << np.clip(start - block * BITS, 0, BITS).astype(np.uint64)

    rejected = ~mask_lanes_from(row + 1) | mask_lanes_from(ends[row])
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(row), _ALL_LANES * (bias >> d & 1)) for d in range(n_digits)
    ]
    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        query = fingerprints[row]
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            a, b = (planes[p][block] ^ -(query >> p & 1) for p in (plane, plane + 1))
            # Carry-save adder: add two planes to the lowest digit, producing one carry.
            carry = (a & b) | ((a ^ b) & counters[0])
            counters[0] ^= a ^ b
            for digit in range(1, n_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            rejected |= carry
        is_active = rejected != _ALL_LANES
        row, block, rejected, *counters = (
            x[is_active] for x in (row, block, rejected, *counters)
        )
    match_idx, lane = np.nonzero(_unpack_bits(~rejected))
    return row[match_idx], block[match_idx] * BITS + lane


def _link_tiles(tiles: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    ids = tiles["node"].to_numpy()
    bounds = run_bounds(tiles["tile"].to_numpy())
    fingerprints = tiles["fingerprint"].to_numpy().view(np.uint64)
    pairs = find_hamming_pairs(
        fingerprints, np.repeat(bounds[1:], np.diff(bounds)), radius
    )
    parents = find_local_components(ids, *pairs)
    return pa.record_batch({"node": ids, "parent": parents}).filter(ids != parents)


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3, slice_rows: int = 512
) -> DataFrame:
    """Cluster ``(doc_id, text)`` rows whose fingerprints differ in at most ``radius`` bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected
    component. No matching pair is missed. Null and empty texts have fingerprint 0 and are matched
    like any other. Rows with a null id are dropped, and rows are deduplicated by id.

    Identical fingerprints are compared once. Bucket keys get longer as the corpus grows, to keep
    buckets near ``slice_rows`` rows. Larger buckets are split into tiles.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"The radius must be from 0 to {BITS - 1}.")
    documents = deduplicate_by_key(documents, "doc_id", "text")
    fingerprint_col = fingerprint(null_to_empty("text"), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(documents.select("doc_id", fingerprint_col))
    aggregations = F.min("doc_id").cast("long").alias("node"), F.count("*").alias(
        "copies"
    )
    distinct = materialize(fingerprints.groupBy("fingerprint").agg(*aggregations))

    masks = bucket_masks(radius, (distinct.count() // slice_rows).bit_length())
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in np.array(masks, np.uint64).view(np.int64).tolist()
    ]
    bucketed = distinct.select(
        "node", "fingerprint", F.explode(F.array(keys)).alias("bucket")
    )
    edges = compare_in_tiles(
        bucketed,
        "node",
        slice_rows,
        partial(_link_tiles, radius=radius),
        "node long, parent long",
    )
    components = materialize(distinct.join(connected_components(edges), "node", "left"))
    return skew_join_groups(fingerprints, components, "fingerprint").select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "node").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep one row per SimHash component, the one with the smallest id, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest text is kept.
    Texts are joined only against the ids to drop, and are sorted only if there are duplicate ids.
    """
    components = simhash_components(documents, shingle_words, radius)
    duplicates = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    is_duplicate = documents["doc_id"] == duplicates["doc_id"]
    deduplicated = documents.filter("doc_id IS NOT NULL").join(
        duplicates, is_duplicate, "left_anti"
    )
    if not has_duplicate_keys(documents, "doc_id"):
        return deduplicated
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    row_struct = F.struct("*").alias("row")
    return (
        deduplicated.select(row_struct, row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )
