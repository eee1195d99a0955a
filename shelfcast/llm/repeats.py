"""Substring deduplication using the suffix order of a prefix-free parse of the corpus.

Equal windows start in phrases that end in the same trigger (see :mod:`shelfcast.llm.phrases`),
so the suffix sort can be partitioned by trigger across any number of tasks:

1. Parse the texts and shuffle the phrases by trigger. Each phrase is sent as a fingerprint of
   itself and the parse that follows it, up to the end of its last window.
2. Among phrases with the same fingerprint, mark all but the earliest as duplicates. A trigger
   with one remaining phrase needs no sorting. Most text is resolved here without being shuffled.
3. Join the remaining (*contested*) phrases to their bytes. Sort their windows using the suffix
   arrays of their dictionary and parse, and keep the first occurrence of each distinct window.
4. Remove the bytes covered by duplicate windows from each document.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import phrases
from shelfcast.llm.batches import (
    SpanHasher,
    run_bounds,
    run_starts,
    slice_by_bytes,
    rebatch_by_key,
)
from shelfcast.llm.expressions import indices, let, null_to_empty
from shelfcast.llm.keys import look_up, deduplicate_by_key
from shelfcast.sources.scratch import materialize

_OPEN, _REPEATED, _CONTESTED = range(3)
_PHRASE_DTYPE = np.dtype(
    [
        ("trigger", "<i8"),
        ("content", "<u8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("windows", "<i4"),
        ("state", "i1"),
    ]
)
_PARSE_BYTES = 2**19
_BLOCK_BYTES = 2**22
_BUCKET_BYTES = 2**22
_SORT_ROWS = 2000
_RANGES_SCHEMA = "doc_id long, start int, windows int"


def _parse_phrases(texts: pa.RecordBatch, length: int, buckets: int) -> np.ndarray:
    data, offsets = phrases.concat_bytes(texts["bytes"])
    text_idx, starts, triggers, n_windows = phrases.parse(data, offsets, length)
    hasher = SpanHasher(data)
    records = np.zeros(len(text_idx), _PHRASE_DTYPE)
    # A trigger key is a bucket id plus 32 hash bits. Colliding triggers are just sorted together.
    trigger_ends = triggers + phrases.trigger_bytes(length)
    records["trigger"] = hasher(triggers, trigger_ends) % (buckets << 32)
    records["content"] = hasher(starts, starts + n_windows - 1 + length)
    records["doc_id"] = texts["doc_id"].to_numpy()[text_idx]
    records["start"], records["windows"] = starts - offsets[text_idx], n_windows
    return records


def _split_duplicate_phrases(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split phrases into first occurrences, sorted by trigger, and their duplicates."""
    records = records[
        np.lexsort(
            [records[name] for name in ("start", "doc_id", "content", "trigger")]
        )
    ]
    is_first = run_starts(records["trigger"], records["content"])
    records["state"][~is_first] = _REPEATED
    return records[is_first], records[~is_first]


def _bucket_phrases(
    batches: Iterator[pa.RecordBatch], length: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Parse blocks of texts and pack their phrases into one row per bucket.

    Each block routes at most two phrases per trigger to that trigger's bucket, which is enough to
    mark it as contested. The rest are resolved locally and distributed evenly, so that a frequent
    passage does not skew any bucket.
    """
    for block in (
        b[rows] for b in batches for rows in slice_by_bytes(b["bytes"], _BLOCK_BYTES)
    ):
        slices = slice_by_bytes(block["bytes"], _PARSE_BYTES)
        parsed = np.concatenate(
            [_parse_phrases(block[rows], length, buckets) for rows in slices]
        )
        distinct, duplicates = _split_duplicate_phrases(parsed)
        distinct["state"][2:][
            distinct["trigger"][2:] == distinct["trigger"][:-2]
        ] = _CONTESTED
        records = np.concatenate([distinct, duplicates])
        bucket = np.where(records["state"] == _OPEN, records["trigger"] >> 32, 0)
        resolved_idx = np.flatnonzero(records["state"] != _OPEN)
        bucket[resolved_idx] = (
            resolved_idx + records["doc_id"][resolved_idx]
        ) % buckets
        order = np.lexsort([records["doc_id"], records["state"], bucket])
        records, bucket = records[order], bucket[order]
        bounds = run_bounds(bucket)
        # Byte planes compress far better than whole records.
        planes = records.view(np.uint8).reshape(-1, _PHRASE_DTYPE.itemsize).T
        packed = [planes[:, start:end].tobytes() for start, end in pairwise(bounds)]
        yield pa.record_batch(
            {"bucket": bucket[bounds[:-1]], "packed": pa.array(packed, "binary")}
        )


def _resolve_bucket(rows: pa.Table) -> pa.Table:
    """Return a bucket's duplicate and contested phrases, with a null trigger for duplicates."""
    planes = [
        np.frombuffer(packed, np.uint8).reshape(_PHRASE_DTYPE.itemsize, -1)
        for packed in rows["packed"].to_pylist()
    ]
    records = np.frombuffer(np.hstack(planes).T.tobytes(), _PHRASE_DTYPE)
    distinct, duplicates = _split_duplicate_phrases(records[records["state"] == _OPEN])
    group_sizes = np.diff(run_bounds(distinct["trigger"]))
    contested = distinct[np.repeat(group_sizes > 1, group_sizes)]
    records = np.concatenate(
        [records[records["state"] != _OPEN], duplicates, contested]
    )
    records = records[np.argsort(records["doc_id"])]
    trigger = pa.array(records["trigger"], mask=records["state"] == _REPEATED)
    ranges = {name: records[name] for name in ("doc_id", "start", "windows")}
    return pa.table(ranges | {"trigger": trigger})


def _with_bytes(ranges: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Add a ``bytes`` column containing the text covered by each window range."""

    def add_bytes(text: Column, span: Column) -> Column:
        size = span["windows"] + length - 1
        return span.withField("bytes", F.substring(text, span["start"] + 1, size))

    spans = F.collect_list(F.struct("trigger", "start", "windows")).alias("parts")
    substrings = let(
        F.col("bytes"),
        lambda text: F.transform("parts", lambda span: add_bytes(text, span)),
    )
    ranges_by_doc = ranges.groupBy("doc_id").agg(spans)
    return texts.join(ranges_by_doc, "doc_id").select("doc_id", F.inline(substrings))


def _sort_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Sort the windows and yield the ranges of first occurrences, by document id and offset."""
    chunks = (
        b.slice(row, _SORT_ROWS)
        for b in batches
        for row in range(0, len(b), _SORT_ROWS)
    )
    for batch in rebatch_by_key(chunks, "trigger"):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        phrase_idx, start, keys = phrases.window_order(
            *phrases.concat_bytes(batch["bytes"]), length
        )
        order = np.argsort(keys, kind="stable")
        first_idx = np.sort(order[run_starts(keys[order])])
        bounds = run_bounds(
            phrase_idx[first_idx], first_idx - np.arange(len(first_idx))
        )
        range_starts = first_idx[bounds[:-1]]
        starts = (
            batch["start"].to_numpy()[phrase_idx[range_starts]] + start[range_starts]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(phrase_idx[range_starts]),
                "start": starts.astype(np.int32),
                "windows": np.diff(bounds).astype(np.int32),
            }
        )


def _find_first_occurrences(
    contested: DataFrame, texts: DataFrame, length: int, limit: int
) -> DataFrame:
    """Return the ranges of contested windows that have no earlier occurrence.

    A trigger with more than ``limit`` phrases is too large for one task. Its windows are exploded
    into individual rows and partially aggregated to the earliest occurrence before the shuffle.
    """
    skewed_triggers = materialize(
        contested.groupBy("trigger").count().filter(F.col("count") > limit)
    )
    join_skewed = partial(look_up, contested, skewed_triggers, ["trigger"], "doc_id")
    by_trigger = (
        _with_bytes(join_skewed("left_anti"), texts, length)
        .repartition("trigger")
        .sortWithinPartitions("trigger")
        .mapInArrow(partial(_sort_windows, length=length), _RANGES_SCHEMA)
    )
    if skewed_triggers.isEmpty():
        return by_trigger
    position = F.struct("doc_id", (F.col("start") + F.col("shift")).alias("start"))
    by_window = (
        _with_bytes(join_skewed("left_semi"), texts, length)
        .withColumn("shift", F.explode(indices(F.col("windows"))))
        .groupBy(F.substring("bytes", F.col("shift") + 1, length))
        .agg(F.min(position).alias("place"))
        .select("place.*", F.lit(1).alias("windows"))
    )
    return by_trigger.unionByName(by_window)


def _removed_spans(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted bounds of the maximal byte spans covered by a document's duplicate windows.

    The windows are given as disjoint ranges. A reversed range nested in another marks first
    occurrences: sorting starts and ends independently subtracts it from the enclosing range.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    starts, ends = starts[starts < ends], ends[starts < ends] + length - 1
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.sort(
        np.concatenate([starts[:1], ends[gaps], starts[gaps + 1], ends[-1:]])
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for block in (
        b[rows] for b in batches for rows in slice_by_bytes(b["bytes"], _BLOCK_BYTES)
    ):
        removed_spans, kept_bytes = [], []
        for text, starts, ends in zip(
            block["bytes"].to_pylist(), block["starts"], block["ends"]
        ):
            bounds = []
            if starts.is_valid:
                bounds = _removed_spans(starts.values, ends.values, length).tolist()
            spans = list(pairwise([0, *bounds, len(text)]))
            removed_spans.append(spans[1::2])
            kept_bytes.append(b"".join(text[start:end] for start, end in spans[::2]))
        columns = [
            block["doc_id"],
            pa.array(removed_spans, spans_type),
            pa.array(kept_bytes, "binary"),
        ]
        yield pa.record_batch(columns, ["doc_id", "removed", "kept"])


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 100, trigger_rows: int = 4096
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also starts earlier in the corpus.

    Takes ``(doc_id, text)`` and returns ``doc_id``, ``removed`` (the maximal removed spans, in
    UTF-8 bytes) and ``kept`` (the remaining bytes; a span may split a character). Earlier means
    a smaller id, or the same document and a smaller offset. Matches may overlap but never cross
    documents. Null text is treated as empty, rows with a null id are dropped, and rows are
    deduplicated by id. Phrases with the same trigger and 64-bit fingerprint are treated as equal.
    """
    if length < 2:
        raise ValueError("A repeat must be at least two bytes long.")
    texts = deduplicate_by_key(documents, "doc_id", "text").select(
        F.col("doc_id").cast("long"),
        null_to_empty("text").cast("binary").alias("bytes"),
    )
    total_bytes = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, total_bytes // _BUCKET_BYTES)
    bucket_phrases = partial(_bucket_phrases, length=length, buckets=n_buckets)
    # Sort for determinism: a retried task must build the same blocks and emit the same rows.
    candidates = materialize(
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(bucket_phrases, "bucket long, packed binary")
        .groupBy("bucket")
        .applyInArrow(_resolve_bucket, f"{_RANGES_SCHEMA}, trigger long")
    )
    first_occurrences = _find_first_occurrences(
        candidates.filter("trigger IS NOT NULL"), texts, length, trigger_rows
    )

    # Swap start and end for first occurrences to subtract them from the candidate ranges.
    end = (F.col("start") + F.col("windows")).alias("end")
    ranges = (
        candidates.select("doc_id", "start", end)
        .union(first_occurrences.select("doc_id", end, "start"))
        .groupBy("doc_id")
        .agg(
            F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")
        )
    )
    return texts.join(ranges, "doc_id", "left").mapInArrow(
        partial(_remove_spans, length=length),
        "doc_id long, removed array<struct<start: int, end: int>>, kept binary",
    )
