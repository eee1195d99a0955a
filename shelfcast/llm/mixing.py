"""Weighted source mixing using deterministic sampling on a hash of the document id.

Each source is repeated in full as many times as its target allows, and the remainder is sampled up
to a hash threshold. Thresholds are found with histograms to avoid sorting documents. The hash is
independent of the target, so mixes are nested: a smaller budget selects a subset of a larger one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.expressions import indices, null_to_empty
from shelfcast.llm.keys import look_up
from shelfcast.operators.ordering import with_row_numbers_by_range
from shelfcast.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60
_LEVEL_BITS = 12


def _draw(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS)


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` in words (0 for null text)."""
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("long")
    return materialize(documents.select("doc_id", "source", word_count.alias("size")))


def _source_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def weigh_by_name(sizes: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``weight`` (0 if not in ``weights``)."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weights[name]))
        for name in weights
    ]
    return materialize(
        _source_sizes(sizes).withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    )


def weigh_in_turn(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``weight``.

    Weights are assigned round-robin to sources in code point order, with nulls last.
    """
    ranked = with_row_numbers_by_range(
        _source_sizes(sizes), [], [F.asc_nulls_last("source")]
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return materialize(ranked.select("source", "source_size", weight.alias("weight")))


def allocate_budget(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count to each ``(source, source_size, weight)`` row.

    The budget is ``budget_share`` times the total size and is split by weight. Each target is
    capped at ``max_repeats`` times its source size, and the excess is redistributed to the others.
    """
    cap = F.col("source_size") * max_repeats
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale >= cap
        remaining = F.sum("source_size") * budget_share - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_scale,) = sources.agg(F.try_divide(remaining, uncapped_weight)).first()
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(F.col("weight") * scale, cap))
        scale = next_scale


def find_thresholds(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Compute full ``repeats`` and a hash ``threshold`` per ``(source, source_size, target)``.

    A source may have several targets, one per budget. Each iteration refines the bucket where the
    target is reached with a word count histogram over the next hash bits, until the bucket holds a
    single id. That document is included if it brings the total closer to the target, so the error
    is at most half a document. Sources with no words are omitted.
    """
    target_words = F.round("target").cast("long")
    keys = ["source", "source_size", "target"]
    boundary = targets.filter("source_size > 0").select(
        *keys,
        (target_words % F.col("source_size")).alias("wanted"),
        F.lit(0).cast("long").alias("bucket"),
    )
    hashed = sizes.select("source", "size", _draw(seed).alias("draw"))
    for shift in range(_HASH_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        bucketed = hashed.withColumn(
            "bucket", F.shiftright("draw", shift + _LEVEL_BITS)
        )
        histogram = (
            look_up(bucketed, boundary, ["source", "bucket"], "draw")
            .groupBy(*keys, "wanted", F.shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        offset = F.sum("words").over(
            Window.partitionBy(*keys).orderBy("bucket")
        ) - F.col("words")
        histogram = histogram.withColumn("wanted", F.col("wanted") - offset)
        boundary = materialize(histogram.filter("0 <= wanted AND wanted < words"))
        if boundary.filter("low != high").isEmpty():
            break
    include_boundary = (2 * F.col("wanted") >= F.col("words")).cast("long")
    return boundary.select(
        *keys,
        F.floor(target_words / F.col("source_size")).alias("repeats"),
        (F.col("low") + include_boundary).alias("threshold"),
    )


def _with_copies(df: DataFrame, thresholds: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a ``row`` struct and add its source's threshold and ``copies`` count."""
    packed = df.select(F.struct("*").alias("row"), "source", _draw(seed).alias("draw"))
    copies = F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("long")
    joined = look_up(packed, thresholds, ["source"], "draw", "left")
    return joined.withColumn("copies", F.coalesce(copies, F.lit(0)))


def describe_mix(sizes: DataFrame, thresholds: DataFrame, seed: int = 0) -> DataFrame:
    """Return sampling statistics for each document and target.

    Includes ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``copies``.
    """
    return (
        _with_copies(sizes, thresholds, seed)
        .fillna({"source_size": 0, "target": 0.0})
        .withColumn("taken", F.col("row.size") * F.col("copies"))
        .select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            "taken",
            "row.source",
            "copies",
        )
    )


def plan_mix(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute sampling thresholds for one budget, assigning weights by name or round-robin."""
    assign_weights = weigh_by_name if isinstance(weights, Mapping) else weigh_in_turn
    targets = allocate_budget(assign_weights(sizes, weights), budget_share, max_repeats)
    return find_thresholds(sizes, targets, seed)


def sample_mix(documents: DataFrame, thresholds: DataFrame, seed: int = 0) -> DataFrame:
    """Return the mixed corpus with one row per sampled copy, numbered from 0 in ``epoch``.

    Rows with the same id, including null, all count and are included or excluded together. Sources
    with no words are dropped. An existing ``epoch`` column is replaced.
    """
    epoch = F.explode(indices(F.col("copies"))).alias("epoch")
    with_copies = _with_copies(documents.drop("epoch"), thresholds, seed)
    return with_copies.select("row", epoch).select("row.*", "epoch")
