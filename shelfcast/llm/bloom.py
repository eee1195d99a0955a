"""A bounded-size Bloom filter, built with Spark and probed inside tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 2**27
_BITS_PER_KEY = 256
_NUM_HASHES = 3


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes, capped at 16 MB. Excess keys only add false positives."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> "BloomFilter":
        """Build a filter from a materialized, single-column DataFrame of hashes."""
        n_bits = min(MAX_BITS, 2 ** (_BITS_PER_KEY * (hashes.count() + 1)).bit_length())
        key = F.col(hashes.columns[0])
        low = key.bitwiseAND(2**32 - 1)
        high = F.shiftrightunsigned(key, 32)
        bit_idx = F.explode(
            F.array([(low + i * high) % n_bits for i in range(_NUM_HASHES)])
        )
        nonzero_words = (
            hashes.select(bit_idx.alias("place"))
            .groupBy(F.shiftright("place", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        candidates = np.arange(len(hashes))
        for i in range(_NUM_HASHES):
            bit_idx = (hashes + i * (hashes >> 32)) & (64 * len(self.words) - 1)
            is_set = (
                self.words[(bit_idx >> 6).view(np.int64)] >> (bit_idx & 63) & 1
            ).astype(bool)
            candidates = candidates[is_set]
            hashes = hashes[is_set]
        return candidates
