"""Language identification with a string kernel, Nystrom landmarks and kernel ridge regression.

The kernel counts the character n-grams of length up to ``max_gram`` shared by two texts,
normalised so that self-similarity is 1. N-grams are mapped to slots by feature hashing.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import code_points, slice_by_bytes
from shelfcast.sources.scratch import materialize

UNDETERMINED = "und"
_SLOT_BITS = 16
_SLOTS = 2**_SLOT_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 2**18
_BATCH_ROWS = 64
_EXTRA_SAMPLES = 50


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, or false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def ngram_presence_matrices(texts: pa.Array, max_gram: int) -> Iterator[np.ndarray]:
    """Yield boolean matrices of hashed n-gram presence in small batches, one row per full text."""
    for rows in slice_by_bytes(texts, _BATCH_BYTES, _BATCH_BYTES // _BATCH_ROWS):
        codes, offsets = code_points(texts[rows], gap=max_gram)
        row_start = np.repeat(np.arange(len(offsets) - 1) * _SLOTS, np.diff(offsets))
        presence = np.zeros((len(offsets) - 1) * _SLOTS, bool)
        hashes = np.ones(len(codes) + 1, np.uint32)
        for shift in range(max_gram):
            hashes = (hashes[:-1] + codes[shift:]) * _HASH_MULTIPLIER
            presence[row_start[: len(hashes)] + (hashes >> (32 - _SLOT_BITS))] = True
        yield presence.reshape(-1, _SLOTS)


def _norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt([np.count_nonzero(row) for row in presence])[:, None]


@dataclass(frozen=True)
class Landmarks:
    """Reference texts for the Nystrom approximation, stored as an n-gram presence matrix."""

    slots: np.ndarray
    filled: np.ndarray

    def kernel(self, batches: Iterator[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix between batches of presence rows and the landmarks."""
        columns = self.filled.T.astype(np.float32)
        norms = _norms(self.filled).T
        return np.vstack(
            [rows[:, self.slots] @ columns / _norms(rows) / norms for rows in batches]
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-slot feature weights."""
        weights = np.zeros((_SLOTS, coefficients.shape[1]))
        for presence, contribution in zip(
            self.filled, coefficients / _norms(self.filled)
        ):
            weights[self.slots[presence]] += contribution
        return weights


def _sample_per_language(labelled: DataFrame, max_examples: int) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, ranked from 1 in ``place``."""
    valid = labelled.filter(F.col("lang").isNotNull() & has_letter(F.col("text")))
    valid = valid.selectExpr(
        "lang", "make_valid_utf8(text) AS text", "xxhash64(text) AS draw"
    )
    n_languages = labelled.select("lang").dropna().distinct().count()
    if n_languages > max_examples:
        raise ValueError(
            f"{max_examples} examples are too few for {n_languages} languages."
        )
    sample_size = max_examples // max(n_languages, 1)
    hashes = materialize(valid.select("lang", "draw").distinct())
    # Pre-filter to the lowest hashes so that each language's window partition stays small.
    hash_quantile = F.col("draw") / 2.0**64 + 0.5
    sampled = (
        hashes.join(materialize(hashes.groupBy("lang").count()), "lang")
        .filter(hash_quantile * F.col("count") < 2 * sample_size + _EXTRA_SAMPLES)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= sample_size)
    )
    return materialize(valid.join(F.broadcast(sampled), ["lang", "draw"]).distinct())


def _choose_landmarks(examples: DataFrame, max_gram: int) -> Landmarks:
    @F.arrow_udf("binary")
    def packed_slots(texts: pa.Array) -> pa.Array:
        rows = (
            row
            for presence in ngram_presence_matrices(texts, max_gram)
            for row in presence
        )
        return pa.array([np.packbits(row).tobytes() for row in rows], "binary")

    rows = sorted(examples.select("place", "lang", packed_slots("text")).collect())
    packed = np.array([np.frombuffer(row[-1], np.uint8) for row in rows])
    presence = np.unpackbits(packed, axis=1).view(bool)
    slots = np.flatnonzero(presence.any(axis=0))
    return Landmarks(slots, presence[:, slots])


def nystrom_ridge(
    kernel: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a kernel ridge regression per column of ``targets`` and return landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    is_nonzero = eigenvalues > 1e-9 * eigenvalues[-1]
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    features = kernel @ whitening
    gram = features.T @ features + penalty * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(gram, features.T @ targets)


@dataclass(frozen=True)
class LanguageClassifier:
    """A one-vs-rest language classifier based on kernel ridge regression.

    Scores are the text-to-landmark kernel times the landmark coefficients. These are precomputed
    into feature weights, so prediction needs only one matrix product per batch.
    """

    languages: list[str]
    weights: np.ndarray
    max_gram: int

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 4000,
        n_landmarks: int = 256,
        max_gram: int = 4,
        penalty: float = 0.01,
    ) -> "LanguageClassifier":
        """Train on at most ``max_examples`` untruncated texts from ``(text, lang)`` rows.

        Examples, and the landmarks drawn from them, are split evenly across languages and sampled
        by text hash. Duplicates count once, and rows with no label or no letters are ignored.
        """
        examples = _sample_per_language(labelled, max_examples)
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        if not languages:
            return cls([], np.zeros((_SLOTS, 0)), max_gram)
        is_landmark = F.col("place") <= max(1, n_landmarks // len(languages))
        landmarks = _choose_landmarks(examples.filter(is_landmark), max_gram)

        @F.arrow_udf("array<double>")
        def kernel_row(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(landmarks.kernel(ngram_presence_matrices(texts, max_gram)))
            )

        rows = examples.select(
            "place", "lang", kernel_row("text").alias("kernel")
        ).toArrow()
        rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
        kernel = np.vstack(rows["kernel"].to_numpy())
        targets = rows["lang"].to_numpy()[:, None] == np.array(languages, object)
        coefficients = nystrom_ridge(
            kernel, kernel[: len(landmarks.filled)], targets, penalty
        )
        return cls(languages, landmarks.fold(coefficients), max_gram)

    def predict(self, text: Column) -> Column:
        """Predict the language, returning a struct of ``lang_pred`` and ``score``.

        The score is the predicted language's regression output clipped to [0, 1]: near 1 for
        typical text and near 0 for text unlike the training data. Ties are broken by language in
        code point order. Returns ``und`` with score 0 if the text is null or has no letters, or if
        the model has no languages.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return unknown
        slots = np.flatnonzero(self.weights.any(axis=1))
        languages = self.languages
        weights = self.weights[slots]
        max_gram = self.max_gram

        @F.arrow_udf("lang_pred string, score double")
        def classify(texts: pa.Array) -> pa.Array:
            batches = ngram_presence_matrices(texts, max_gram)
            outputs = np.vstack(
                [b.take(slots, axis=1) @ weights / _norms(b) for b in batches]
            )
            labels = pa.array(languages).take(outputs.argmax(axis=1))
            scores = outputs.max(axis=1).clip(0, 1).round(6)
            return pa.StructArray.from_arrays(
                [labels, pa.array(scores)], ["lang_pred", "score"]
            )

        return F.when(has_letter(text), classify(F.make_valid_utf8(text))).otherwise(
            unknown
        )

    def accepts(self, text: Column, min_score: float = 0.2) -> Column:
        """Return whether the text contains a letter and scores at least ``min_score``.

        The score check is skipped if the model has no languages.
        """
        if not self.languages:
            return has_letter(text)
        return has_letter(text) & (self.predict(text)["score"] >= min_score)
