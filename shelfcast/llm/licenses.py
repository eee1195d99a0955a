"""License notice detection using only native Spark expressions.

Documents and notices are split into overlapping windows of word shingles. MinHash LSH matches
document windows to similar notice windows, giving candidate ranges in the document. Each candidate
is then verified by containment: the fraction of the notice's shingles that occur in the range.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.expressions import indices, let, null_to_empty
from shelfcast.llm.keys import deduplicate_by_key
from shelfcast.llm.license_notices import NOTICES
from shelfcast.sources.scratch import materialize

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
STRIDE = WINDOW_SHINGLES // 2
BAND_ROWS = 2
# Any two adjacent shingles share a window. If both come from a notice, that window has a Jaccard
# similarity of at least 2/6 with one of the notice's windows (1/4 for a single-shingle notice).
MIN_SIMILARITY = 1 / WINDOW_SHINGLES
_MAX_BROADCAST_KEYS = 500_000
_CANDIDATE_KEYS = ("doc_id", "template", "low")


def bands_needed(miss_probability: float) -> int:
    """Return the number of LSH bands needed to meet ``miss_probability`` at ``MIN_SIMILARITY``."""
    return math.ceil(math.log(miss_probability, 1 - MIN_SIMILARITY**BAND_ROWS))


def shingles(text: Column) -> Column:
    """Return the text's word shingles in order, ignoring case, punctuation and comment markers."""

    def build_shingles(words: Column) -> Column:
        return F.transform(
            indices(F.size(words) - SHINGLE_WORDS + 1),
            lambda start: F.concat_ws(
                " ", *(words[start + n] for n in range(SHINGLE_WORDS))
            ),
        )

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), build_shingles
    )


def _windows(sequence: Column, starts: Column) -> Column:
    def build_window(start: Column) -> Column:
        window = F.slice(sequence, start + 1, WINDOW_SHINGLES)
        return F.struct(start.alias("start"), window.alias("window"))

    return F.transform(starts, build_window)


def _with_band_keys(windows: DataFrame, n_bands: int) -> DataFrame:
    hashes = [
        F.xxhash64(F.coalesce(F.get("window", n), F.get("window", 0))).alias(f"hash{n}")
        for n in range(WINDOW_SHINGLES)
    ]
    minhashes = [
        F.least(
            *(
                F.xxhash64("band", F.lit(row), f"hash{n}")
                for n in range(WINDOW_SHINGLES)
            )
        )
        for row in range(BAND_ROWS)
    ]
    other_columns = windows.drop("window").columns
    return (
        windows.select(*other_columns, *hashes)
        .withColumn("band", F.explode(indices(F.lit(n_bands))))
        .select(*other_columns, F.xxhash64(*minhashes).alias("key"))
    )


def _build_templates(
    spark: SparkSession, notices: Sequence[tuple[str, str]]
) -> DataFrame:
    entries = F.lit([[name, text] for name, text in notices]).cast(
        "array<array<string>>"
    )
    indexed = spark.range(0, 1, 1, 1).select(
        F.posexplode(entries).alias("template", "entry")
    )
    name, text = F.col("entry")[0], F.col("entry")[1]
    return indexed.select(
        "template", name.alias("license"), shingles(text).alias("shingles")
    )


def _document_windows(documents: DataFrame, vocabulary: set[str]) -> DataFrame:
    """Return windows containing a notice shingle. No others can share a MinHash with a notice."""

    def find_windows(sequence: Column) -> Column:
        hits = F.filter(
            indices(F.size(sequence)), lambda i: sequence[i].isin(sorted(vocabulary))
        )
        starts = F.transform(
            hits, lambda i: F.array(i - i % STRIDE - STRIDE, i - i % STRIDE)
        )
        return _windows(
            sequence, F.array_except(F.flatten(starts), F.array(F.lit(-STRIDE)))
        )

    return documents.select(
        "doc_id", F.inline(let(shingles(null_to_empty("text")), find_windows))
    )


def _find_candidates(
    windows: DataFrame, templates: DataFrame, n_bands: int
) -> DataFrame:
    """Find candidate shingle ranges for each document and template from LSH collisions."""
    size = F.size("shingles")
    starts = indices(F.greatest(size - WINDOW_SHINGLES + 1, F.lit(1)))
    template_windows = templates.select(
        "template", size.alias("size"), F.inline(_windows(F.col("shingles"), starts))
    ).withColumnRenamed("start", "offset")
    index = materialize(_with_band_keys(template_windows, n_bands))
    # Spark's size estimate ignores the band explode, so it might broadcast the document side.
    index = index.hint("broadcast" if index.count() <= _MAX_BROADCAST_KEYS else "merge")
    # Padding allows for inserted words and maps nearby collisions to the same range.
    padding = F.greatest(F.lit(WINDOW_SHINGLES), (F.col("size") / 4).cast("int"))
    low = (F.floor((F.col("start") - F.col("offset")) / padding) - 1) * padding
    high = low + F.col("size") + 3 * padding
    collisions = _with_band_keys(windows, n_bands).join(index, "key")
    return collisions.select(
        "doc_id", "template", low.alias("low"), high.alias("high")
    ).distinct()


def _contained_shingles(
    candidates: DataFrame, windows: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return the template shingles found in each candidate range, with its ``containment``.

    If a shingle occurs more than once, keep the position best aligned with the other shingles.
    """
    positions = windows.select(
        "doc_id", "start", F.posexplode(F.slice("window", 1, STRIDE))
    )
    positions = positions.selectExpr("doc_id", "start + pos AS place", "col AS shingle")
    distinct_shingles = F.array_distinct("shingles")
    template_shingles = templates.withColumn(
        "shingle", F.explode(distinct_shingles)
    ).select(
        "template",
        "license",
        "shingle",
        F.size(distinct_shingles).alias("size"),
        F.array_position("shingles", F.col("shingle")).alias("offset"),
    )
    by_candidate = Window.partitionBy(*_CANDIDATE_KEYS)
    shift = F.col("place") - F.col("offset")
    by_shingle = Window.partitionBy(*_CANDIDATE_KEYS, "shingle").orderBy(
        "misfit", "place"
    )
    return (
        candidates.withColumn("place", F.explode(F.sequence("low", "high")))
        .join(positions, ["doc_id", "place"])
        .join(template_shingles, ["template", "shingle"])
        .repartition("doc_id")
        .withColumn("misfit", F.abs(shift - F.median(shift).over(by_candidate)))
        .withColumn("fit", F.row_number().over(by_shingle))
        .filter("fit = 1")
        .withColumn("found", F.count("*").over(by_candidate))
        .withColumn("containment", F.col("found") / F.col("size"))
    )


def find_licenses(
    documents: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Detect ``notices``, given as (license name, notice text) pairs, in ``(doc_id, text)`` rows.

    Returns one row per match: ``doc_id``, ``license``, ``containment`` (fraction of the notice's
    shingles found), ``first_word`` and ``end_word``. The false negative rate is at most
    ``miss_probability`` if two adjacent shingles, or a notice's only shingle, are intact.

    Where matches overlap, each shingle is assigned to the one with the most matched shingles, with
    ties broken by higher containment and then list order. A match must retain over half of its
    shingles. Null or empty texts and null ids produce no rows. Documents are deduplicated by id.
    """
    templates = materialize(_build_templates(documents.sparkSession, notices))
    template_rows = templates.collect()
    if too_short := [row.license for row in template_rows if not row.shingles]:
        raise ValueError(
            f"A notice needs {SHINGLE_WORDS} words; that of {too_short[0]} has fewer."
        )
    vocabulary = {shingle for row in template_rows for shingle in row.shingles}
    documents = deduplicate_by_key(documents, "doc_id", "text")
    windows = materialize(_document_windows(documents, vocabulary))
    candidates = _find_candidates(windows, templates, bands_needed(miss_probability))
    by_position = Window.partitionBy("doc_id", "place").orderBy(
        F.desc("found"), F.desc("containment"), "template", "low"
    )
    return (
        _contained_shingles(candidates, windows, templates)
        .filter(F.col("containment") >= min_containment)
        .withColumn("claim", F.row_number().over(by_position))
        .filter("claim = 1")
        .groupBy(*_CANDIDATE_KEYS, "license", "containment", "found")
        .agg(
            F.count("*").alias("won"),
            F.min("place").alias("first_word"),
            (F.max("place") + SHINGLE_WORDS).alias("end_word"),
        )
        .filter("2 * won > found")
        .select("doc_id", "license", "containment", "first_word", "end_word")
    )
