"""Detect exact and fuzzy matches of benchmark items in training text.

Each item's rare word n-grams serve as seeds. Corpus passages that contain a seed are joined to
the item, and a word-level Smith-Waterman alignment scores the match. Only these candidate
passages are shuffled, and the benchmark may be of any size.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    SpanHasher,
    code_points,
    expand_ranges,
    list_array,
    mix_bits,
    slice_by_bytes,
)
from shelfcast.llm.bloom import BloomFilter
from shelfcast.llm.expressions import null_to_empty
from shelfcast.llm.keys import look_up
from shelfcast.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1
SEED_WORDS = 3
# Items are chunked into parts and documents into passages, both with 50% overlap. A match up to
# twice the length of its part still fits entirely within one passage.
PART_WORDS = 96
PASSAGE_WORDS = 4 * PART_WORDS
_BATCH_BYTES = 2**19
_ALIGNMENT_BATCH_SIZE = 256
# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the rows, word hashes and per-row word offsets of each sub-batch."""
    alnum_lookup = np.strings.isalnum(
        np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    )
    for batch in (
        b[rows] for b in batches for rows in slice_by_bytes(b["text"], _BATCH_BYTES)
    ):
        codes, offsets = code_points(batch["text"])
        is_alnum = alnum_lookup.take(codes)
        is_non_cjk_alnum = is_alnum & (
            (codes < _CJK_CODE_POINTS.start) | (codes >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_non_cjk_alnum[1:] & is_non_cjk_alnum[:-1])
        starts, ends = (
            np.flatnonzero(is_boundary & mask) + 1
            for mask in (is_alnum[1:], is_alnum[:-1])
        )
        yield batch, SpanHasher(codes)(starts, ends), np.searchsorted(starts, offsets)


def _ngrams(words: np.ndarray) -> np.ndarray:
    ngrams = words
    for shift in range(1, SEED_WORDS):
        ngrams = mix_bits(ngrams[:-1]) + words[shift:]
    return ngrams


def _chunk_ranges(offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Return row, start and end of ``size``-word chunks; a row's last chunk shifts back to fit."""
    lengths, stride = np.diff(offsets), size // 2
    counts = np.where(lengths < SEED_WORDS, 0, np.maximum(1, (lengths - 1) // stride))
    row, chunk_idx = expand_ranges(np.zeros_like(counts), counts)
    ends = np.minimum(offsets[row] + chunk_idx * stride + size, offsets[row + 1])
    return row, np.maximum(offsets[row], ends - size), ends


def _chunk_benchmark_items(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch, words, offsets in _tokenize_batches(batches):
        row, starts, ends = _chunk_ranges(offsets, PART_WORDS)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"].take(row),
                "item_words": list_array(words.view(np.int64), starts, ends),
                "grams": list_array(
                    _ngrams(words).view(np.int64), starts, ends - SEED_WORDS + 1
                ),
            }
        )


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: BloomFilter
) -> Iterator[pa.RecordBatch]:
    """Yield counts of the words that match ``wanted``, plus the total count under a null word."""
    for _, words, _ in _tokenize_batches(batches):
        unique_words, counts = np.unique(words, return_counts=True)
        hits = wanted.find(unique_words)
        yield pa.record_batch(
            {"word": unique_words[hits].view(np.int64), "count": counts[hits]}
        )
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), "count": [len(words)]})


def _extract_candidate_passages(
    batches: Iterator[pa.RecordBatch], seeds: BloomFilter
) -> Iterator[pa.RecordBatch]:
    for batch, words, offsets in _tokenize_batches(batches):
        ngrams = _ngrams(words)
        hits = seeds.find(ngrams)
        row, starts, ends = _chunk_ranges(offsets, PASSAGE_WORDS)
        lo, hi = np.searchsorted(hits, [starts, ends - SEED_WORDS + 1])
        row, starts, ends, lo, hi = (x[lo < hi] for x in (row, starts, ends, lo, hi))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row),
                "offset": starts - offsets[row],
                "words": list_array(words.view(np.int64), starts, ends),
                "grams": list_array(ngrams[hits].view(np.int64), lo, hi),
            }
        )


def _to_padded_matrix(lists: pa.ListArray, pad_value: int) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), lengths.max()), pad_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def smith_waterman(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the score, start and end of the best local alignment of each item-passage pair.

    Each cell is packed as ``score * scale + start_column``, so a single maximum propagates both
    values. Gaps along a row are computed with a cumulative maximum.
    """
    scale = passages.shape[1] + 1
    columns = np.arange(scale, dtype=np.int32)
    gap_penalties = columns * (GAP * scale)
    reward = np.int32(MATCH * scale)
    penalty = np.int32(MISMATCH * scale)
    cells = np.tile(columns, (len(items), 1))
    best = cells.copy()
    for word in items.T:
        diagonal = cells[:, :-1] + np.where(passages == word[:, None], reward, penalty)
        cells = np.maximum(cells + GAP * scale, columns)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    end = (best // scale).argmax(axis=1)
    return np.array([*np.divmod(best[np.arange(len(best)), end], scale), end])


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    slices = (
        slice(i, i + _ALIGNMENT_BATCH_SIZE)
        for i in range(0, len(items), _ALIGNMENT_BATCH_SIZE)
    )
    alignments = [
        smith_waterman(
            _to_padded_matrix(items[rows], 0), _to_padded_matrix(passages[rows], 1)
        )
        for rows in slices
    ]
    return pa.StructArray.from_arrays(
        list(np.hstack(alignments)), ["points", "start", "end"]
    )


def _select_rare_seeds(
    parts: DataFrame, texts: DataFrame, max_prob: float
) -> DataFrame:
    """Select each part's low-probability n-grams as seeds, always including its rarer half.

    An n-gram's probability is the product of its words' corpus frequencies. Counting the n-grams
    directly would make an item look common just because it has leaked many times.
    """
    tokens = parts.select(
        "part", "grams", F.posexplode("item_words").alias("place", "word")
    )
    tokens = tokens.withColumn("gram", F.get("grams", "place")).drop("grams").distinct()
    word_filter = BloomFilter.of(parts.select(F.explode("item_words")))
    word_counts = materialize(
        texts.select("text")
        .mapInArrow(partial(_count_words, wanted=word_filter), "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    total_words = word_counts.agg(F.max("count")).first()[0] or 0
    log_frequency = F.log1p(F.coalesce("count", F.lit(0))) - math.log1p(total_words)
    window = Window.partitionBy("part")
    log_prob = F.sum(log_frequency).over(
        window.orderBy("place").rowsBetween(0, SEED_WORDS - 1)
    )
    return materialize(
        tokens.join(word_counts, "word", "left")
        .withColumn("log_chance", F.round(log_prob, 6))
        .filter("gram IS NOT NULL")
        .withColumn("rank", F.percent_rank().over(window.orderBy("log_chance")))
        .filter((F.col("log_chance") <= math.log(max_prob)) | (F.col("rank") <= 0.5))
        .select("gram", "part")
        .distinct()
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    min_words: int = 8,
    sufficient_words: int = 13,
    max_seed_prob: float = 1e-7,
) -> DataFrame:
    """Find ``(item_id, text)`` benchmark items in ``(doc_id, text)`` documents.

    Returns the best match per document and leaked item: ``doc_id``, ``item_id``, ``score``,
    ``first_word`` and ``end_word``; ties go to the earliest match. Words are case-insensitive
    alphanumeric runs. ``score`` is the raw alignment score divided by that of an exact match, so a
    ``min_score`` of 0.5 allows a third of the words to be replaced. Regardless of ``min_score``, a
    match is accepted if its raw score reaches that of ``sufficient_words`` matching words, and an
    inexact match must reach that of ``min_words``.

    Items longer than ``PART_WORDS`` words are searched part by part, and items shorter than
    ``SEED_WORDS`` are never matched. Null text is treated as empty. Rows with the same id,
    including null, are all searched and reported as one.
    """
    text = F.make_valid_utf8(null_to_empty("text")).alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text)
    parts = materialize(
        benchmark.select(F.col("item_id").cast("long"), text)
        .mapInArrow(
            _chunk_benchmark_items,
            "item_id long, item_words array<long>, grams array<long>",
        )
        .withColumn("part", F.xxhash64("item_words"))
    )
    seeds = _select_rare_seeds(parts, texts, max_seed_prob)
    extract_passages = partial(
        _extract_candidate_passages, seeds=BloomFilter.of(seeds.select("gram"))
    )
    passages = texts.mapInArrow(
        extract_passages,
        "doc_id long, offset long, words array<long>, grams array<long>",
    )
    passages = materialize(
        passages.withColumn("passage", F.monotonically_increasing_id())
    )

    hits = passages.select(
        "passage", F.explode(F.array_distinct("grams")).alias("gram")
    )
    candidate_pairs = (
        look_up(hits, seeds, ["gram"], "passage").select("passage", "part").distinct()
    )
    align_udf = F.arrow_udf(
        _align, "points long, start long, end long"
    ).asNondeterministic()
    aligned = (
        look_up(candidate_pairs, parts.drop("grams"), ["part"], "passage")
        .join(passages.drop("grams"), "passage")
        .withColumn("best", align_udf("item_words", "words"))
    )
    exact_score = MATCH * F.size("item_words")
    fuzzy_threshold = F.greatest(exact_score * min_score, F.lit(MATCH * min_words))
    threshold = F.least(exact_score, fuzzy_threshold, F.lit(MATCH * sufficient_words))
    match = F.struct(
        (F.col("best.points") / exact_score).alias("score"),
        (F.col("offset") + F.col("best.start")).alias("first_word"),
        (F.col("offset") + F.col("best.end")).alias("end_word"),
    )
    return (
        aligned.filter(F.col("best.points") >= threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.min_by(match, match.withField("score", -match["score"])).alias("copy"))
        .select("doc_id", "item_id", "copy.*")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every row whose ``doc_id`` has a benchmark match, preserving all columns."""
    leaked_ids = materialize(
        find_contamination(documents, benchmark).select("doc_id").distinct()
    )
    return documents.join(
        leaked_ids, documents["doc_id"].eqNullSafe(leaked_ids["doc_id"]), "left_anti"
    )
