"""Pairwise comparison of the rows in each bucket, using tiles of bounded size."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import rebatch_by_key
from shelfcast.llm.keys import look_up
from shelfcast.sources.scratch import materialize


def compare_in_tiles(
    df: DataFrame,
    id_col: str,
    slice_rows: int,
    compare: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles that cover every row pair in each ``bucket``.

    A bucket of up to ``slice_rows`` rows is one tile. A larger bucket is hash-partitioned by
    ``id_col`` into slices of about that size, and each slice and each pair of slices forms a tile.
    The columns ``tile`` and ``side`` are added, and rows are sorted by them; ``side`` is -1 or 1
    in a two-slice tile, and 0 otherwise.

    Rows with the same positive value in the optional ``clique`` column need not be compared with
    each other. In a large bucket they get their own slices, which are paired only with slices
    outside that clique.
    """
    clique = F.col("clique") if "clique" in df.columns else F.lit(0)
    slice_counts = F.collect_list(
        F.struct("clique", F.ceil(F.col("count") / slice_rows))
    )
    skewed_buckets = materialize(
        df.groupBy("bucket", clique.alias("clique"))
        .count()
        .groupBy("bucket")
        .agg(
            F.map_from_entries(slice_counts).alias("slices"),
            F.sum("count").alias("count"),
        )
        .filter(F.col("count") > slice_rows)
    )

    def make_slice_id(clique_id: Column, index: Column) -> Column:
        return F.shiftleft(clique_id.cast("long"), 32) + index

    def list_slice_ids(clique_id: Column, count: Column) -> Column:
        return F.sequence(
            make_slice_id(clique_id, F.lit(0)), make_slice_id(clique_id, count - 1)
        )

    slice_id = make_slice_id(
        clique, F.pmod(F.xxhash64(id_col), F.col("slices")[clique])
    )
    paired_cliques = F.map_filter("slices", lambda key, _: (key != clique) | (key == 0))
    paired_slice_ids = F.flatten(
        F.map_values(F.transform_values(paired_cliques, list_slice_ids))
    )
    tile_id = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    tiled = (
        look_up(df, skewed_buckets, ["bucket"], id_col, "left")
        .withColumn("own", F.zeroifnull(slice_id))
        .withColumn("other", F.explode(F.coalesce(paired_slice_ids, F.array(F.lit(0)))))
        .select(
            *df.drop("bucket").columns,
            tile_id.alias("tile"),
            F.signum(F.col("own") - F.col("other")).cast("byte").alias("side"),
        )
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(compare, rebatch_by_key(batches, "tile"))

    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(compare_partition, schema)
