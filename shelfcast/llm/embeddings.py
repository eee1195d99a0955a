"""Near-duplicate vector detection using Euclidean p-stable LSH and exact cosine verification."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import list_array, lengths_to_offsets, run_bounds, mix_bits
from shelfcast.llm.components import connected_components, find_local_components
from shelfcast.llm.keys import skew_join_groups, deduplicate_by_key
from shelfcast.llm.tiles import compare_in_tiles
from shelfcast.operators.reshape import union_all
from shelfcast.sources.scratch import materialize

# Each hash table shuffles all vectors once. This budget of vector components sets tables per pass.
PASS_COMPONENTS = 2**28
_WIDTH_PER_DISTANCE = 4
_MIN_PROJECTIONS = 4
_GRID = 2**20
# Sample size for dense cluster detection, and the minimum number of sampled vectors per cluster.
_CROWD_SAMPLE, _CROWD_HITS = 2048, 16


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points share a ``width`` bin of one Gaussian projection."""
    ratio = width / distance
    tail = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - tail


class _UnitVectors:
    """An L2-normalised batch of finite, non-zero vectors whose dimensions may differ."""

    def __init__(self, vectors: pa.ListArray) -> None:
        self.lengths = pc.list_value_length(vectors).to_numpy()
        self._starts = lengths_to_offsets(self.lengths)[:-1]
        values = vectors.flatten().to_numpy().astype(np.float64)
        # Scale by the largest component first to avoid overflow or underflow when squaring.
        values /= np.repeat(
            np.maximum.reduceat(np.abs(values), self._starts), self.lengths
        )
        values /= np.repeat(
            np.sqrt(np.add.reduceat(values**2, self._starts)), self.lengths
        )
        self._values = values

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        """Return the vectors at ``rows`` as a matrix. They must have the same dimension."""
        return self._values[self._starts[rows, None] + np.arange(self.lengths[rows[0]])]


@dataclass(frozen=True)
class StableHashing:
    """LSH with ``tables`` hash tables, each keyed by quantised random ``projections``."""

    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, min_cosine: float, recall: float, n_vectors: int, bucket_rows: int = 256
    ) -> "StableHashing":
        """Choose parameters that achieve ``recall`` for pairs at ``min_cosine``, at any data size.

        Uses enough projections that about ``bucket_rows`` unrelated vectors share a bucket.
        """
        distance = math.sqrt(2 - 2 * min_cosine)
        width = _WIDTH_PER_DISTANCE * distance
        false_positive_rate = collision_probability(math.sqrt(2), width)
        required_projections = math.log(
            bucket_rows / max(n_vectors, 1), false_positive_rate
        )
        projections = max(_MIN_PROJECTIONS, math.ceil(required_projections))
        miss_probability = 1 - collision_probability(distance, width) ** projections
        return cls(
            width, projections, math.ceil(math.log(1 - recall, miss_probability))
        )

    def keys(self, vector: Column, tables: range) -> Column:
        """Return the bucket key of a finite, non-zero vector in each of the given hash tables."""

        @F.arrow_udf("array<long>")
        def bucket_keys(vectors: pa.Array) -> pa.Array:
            units = _UnitVectors(vectors)
            rows = np.arange(len(vectors))
            keys = np.stack(
                [self.table_keys(units, rows, table) for table in tables], axis=1
            )
            return list_array(
                keys.ravel(), rows * len(tables), (rows + 1) * len(tables)
            )

        return bucket_keys(vector)

    def table_keys(
        self, units: _UnitVectors, rows: np.ndarray, table: int
    ) -> np.ndarray:
        """Return each vector's bucket key in one hash table, or 0 for vectors not in ``rows``.

        Projections are sums of integers, so they are exact and deterministic across batches.
        """
        keys = np.zeros(len(units.lengths), np.uint64)
        for dim in np.unique(units.lengths[rows]):
            dim_rows = rows[units.lengths[rows] == dim]
            rng = np.random.default_rng([self.seed, table, dim])
            directions = np.rint(rng.standard_normal((dim, self.projections)) * _GRID)
            projected = np.rint(units.matrix(dim_rows) * _GRID) @ directions / _GRID**2
            bins = np.floor(projected / self.width + rng.random(self.projections))
            salts = rng.integers(2**64, size=self.projections, dtype=np.uint64)
            keys[dim_rows] = mix_bits(
                bins.astype(np.int64).view(np.uint64) + salts
            ).sum(axis=1)
        return keys.view(np.int64)


def _find_dense_centres(distinct: DataFrame, min_cosine: float) -> list[np.ndarray]:
    """Find dense cluster centres in a bounded sample. Missing one only affects performance."""
    sample = (
        distinct.orderBy(F.xxhash64("node")).limit(_CROWD_SAMPLE).select("embedding")
    )
    units = _UnitVectors(sample.toArrow()["embedding"].combine_chunks())
    centres = []
    for dim in np.unique(units.lengths):
        matrix = units.matrix(np.flatnonzero(units.lengths == dim))
        close = matrix @ matrix.T >= min_cosine
        while (
            members := np.flatnonzero(close[close.sum(axis=1).argmax()])
        ).size >= _CROWD_HITS:
            vector_sum = matrix[members].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            close[:, members] = False
    return centres


def _with_cliques(distinct: DataFrame, min_cosine: float) -> DataFrame:
    """Add ``clique``: the id of a centre within half the threshold angle of the vector, or 0.

    By the triangle inequality, all pairs in a clique meet the threshold and need no comparison.
    """
    centres = _find_dense_centres(distinct, min_cosine)
    if not centres:
        return distinct.withColumn("clique", F.lit(0))
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    @F.arrow_udf("int")
    def assign_clique(vectors: pa.Array) -> pa.Array:
        units = _UnitVectors(vectors)
        cliques = np.zeros(len(vectors), np.int32)
        for clique_id, centre in enumerate(centres, 1):
            if (
                rows := np.flatnonzero((units.lengths == len(centre)) & (cliques == 0))
            ).size:
                cliques[rows[units.matrix(rows) @ centre >= half_angle_cosine]] = (
                    clique_id
                )
        return pa.array(cliques)

    return materialize(distinct.withColumn("clique", assign_clique("embedding")))


def _clique_links(distinct: DataFrame) -> DataFrame:
    members = distinct.filter("clique > 0")
    agg_exprs = F.min("node").alias("parent"), F.sum("copies").alias("members")
    joined = members.join(
        F.broadcast(members.groupBy("clique").agg(*agg_exprs)), "clique"
    )
    return joined.select(
        "node", "parent", (F.col("members") - F.col("copies")).alias("links")
    )


def _find_similar_pairs(
    tiles: pa.RecordBatch, units: _UnitVectors, min_cosine: float
) -> np.ndarray:
    """Return the row indices of similar pairs in each tile, excluding pairs within a clique."""
    side = tiles["side"].to_numpy()
    clique = tiles["clique"].to_numpy()
    tile_pairs = [np.empty((2, 0), np.int32)]
    for start, end in pairwise(run_bounds(tiles["tile"].to_numpy()).tolist()):
        if end - start > 1:
            rows = np.arange(start, end, dtype=np.int32)
            left = rows[side[rows] <= 0]
            right = rows[side[rows] >= 0]
            cosines = units.matrix(left) @ units.matrix(right).T
            i, j = np.nonzero((cosines >= min_cosine) & (left[:, None] < right))
            tile_pairs.append(np.stack([left[i], right[j]]))
    pairs = np.hstack(tile_pairs)
    return pairs[:, (clique[pairs[0]] != clique[pairs[1]]) | (clique[pairs[0]] == 0)]


def _link_tiles(
    tiles: pa.RecordBatch, hashing: StableHashing, min_cosine: float
) -> pa.RecordBatch:
    """Return each vector's count of new links and the smallest id in its local component.

    A pair is counted only in the first hash table where it collides.
    """
    ids, copies, table = (
        tiles[name].to_numpy() for name in ("node", "copies", "table")
    )
    units = _UnitVectors(tiles["embedding"])
    left, right = _find_similar_pairs(tiles, units, min_cosine)
    for prev_table in range(table.max()):
        paired = np.zeros(len(ids), bool)
        paired[left] = paired[right] = True
        keys = hashing.table_keys(
            units, np.flatnonzero(paired & (table > prev_table)), prev_table
        )
        is_new = (table[left] <= prev_table) | (keys[left] != keys[right])
        left, right = left[is_new], right[is_new]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    parents = find_local_components(ids, left, right)
    return pa.record_batch({"node": ids, "parent": parents, "links": links}).filter(
        links > 0
    )


def _find_links(
    distinct: DataFrame, min_cosine: float, recall: float, slice_rows: int
) -> DataFrame:
    n_vectors, n_components = distinct.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    hashing = StableHashing.for_recall(min_cosine, recall, n_vectors)
    compare = partial(_link_tiles, hashing=hashing, min_cosine=min_cosine)
    pass_size = max(1, PASS_COMPONENTS // (n_components or 1))
    results = []
    for start in range(0, hashing.tables, pass_size):
        keys = hashing.keys(
            F.col("embedding"), range(hashing.tables)[start : start + pass_size]
        )
        bucketed = distinct.select("*", F.posexplode(keys).alias("table", "bucket"))
        bucketed = bucketed.withColumn("table", F.col("table") + start)
        schema = "node long, parent long, links long"
        results.append(
            materialize(compare_in_tiles(bucketed, "node", slice_rows, compare, schema))
        )
    return union_all(results)


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.999,
    slice_rows: int = 512,
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows by linking pairs with cosine at least ``min_cosine``.

    Returns ``vec_id``, ``n_links`` (number of direct neighbours), ``component_id`` (smallest id in
    the connected component) and ``kept``. Pairs below the threshold are never linked. Pairs at the
    threshold are found with probability ``recall``, more similar pairs with higher probability,
    and exact duplicates always.

    Null, empty and zero vectors, and those with a null or non-finite component, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped and the rest
    are deduplicated by id. Tasks emit counts and one link per vector instead of all pairs, and
    pairwise comparison is skipped among exact duplicates and within dense clusters.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie between 0 and 1.")
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding")
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (is_finite & F.exists("embedding", lambda x: x != 0)).eqNullSafe(True)
    valid = vectors.filter(is_valid)
    agg_exprs = F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
    distinct = _with_cliques(
        materialize(valid.groupBy("embedding").agg(*agg_exprs)), min_cosine
    )

    links = _find_links(distinct, min_cosine, recall, slice_rows).union(
        _clique_links(distinct)
    )
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "parent"))
    groups = materialize(
        distinct.join(counts, "node", "left").join(components, "node", "left")
    )

    linked = skew_join_groups(valid, groups, "embedding")
    all_vectors = linked.unionByName(
        vectors.filter(~is_valid), allowMissingColumns=True
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    return all_vectors.fillna({"links": 0, "copies": 1}).select(
        "vec_id",
        (F.col("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
