"""Join and deduplication helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import indices
from shelfcast.sources.scratch import materialize

HOT_KEYS = 1024
BROADCAST_BYTES = 2**25
SALT_ROWS = 50_000
_FIELD_BYTES = 16


def has_duplicate_keys(rows: DataFrame, key: str) -> bool:
    """Return whether any non-null key is duplicated. Only the key column is read and shuffled."""
    return (
        not rows.select(key).dropna().groupBy(key).count().filter("count > 1").isEmpty()
    )


def deduplicate_by_key(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` and ``columns``, returning one row per non-null key.

    Among duplicates, the greatest row ordered by ``columns`` is kept. Keys are checked first to
    avoid shuffling a table that has no duplicates.
    """
    rows = rows.select(key, *columns).filter(F.col(key).isNotNull())
    if not has_duplicate_keys(rows, key):
        return rows
    return (
        rows.groupBy(key)
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select(key, "row.*")
    )


def skew_join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to ``groups``, which has one row per key with its row count in ``copies``.

    The ``HOT_KEYS`` largest groups are broadcast to avoid skewed partitions. Both inputs are read
    more than once and should be materialized.
    """
    hot = groups.orderBy(F.desc("copies"), key).limit(HOT_KEYS)
    cold_rows = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(
        cold_rows.join(groups, key, "left")
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Conservatively estimate the size of a table of numbers, strings and numeric collections."""
    row_size = F.lit(_FIELD_BYTES * (len(table.columns) + 1)).cast("long")
    for name, data_type in table.dtypes:
        if data_type in ("string", "binary"):
            row_size += F.zeroifnull(F.octet_length(name))
        elif data_type.startswith(("array", "map")):
            row_size += _FIELD_BYTES * F.greatest(F.size(name), F.lit(0))
    return table.agg(F.sum(row_size)).first()[0] or 0


def look_up(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table, using a broadcast or salted join to avoid skew.

    The join is null-safe, and ``how`` must be ``inner`` or a left join type. The table is
    broadcast if its estimated size is at most ``BROADCAST_BYTES``. Otherwise the ``HOT_KEYS`` most
    frequent keys are salted by a hash of the ``spread`` column, with about ``SALT_ROWS`` rows per
    salt, and their lookup entries are replicated per salt. Both inputs are read more than once.
    """
    join_key = F.struct(*keys).alias("_key")
    rows = rows.select("*", join_key)
    lookup = table.select("*", join_key).drop(*keys)
    if _estimate_size_bytes(table) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), "_key", how).drop("_key")
    required_salts = F.ceil(F.count("*") / SALT_ROWS).alias("_salts")
    skewed_keys = rows.groupBy("_key").agg(required_salts).filter("_salts > 1")
    hot = materialize(skewed_keys.orderBy(F.desc("_salts"), "_key").limit(HOT_KEYS))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot), "_key", "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = add_salt(rows, F.pmod(F.xxhash64(spread), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(indices(n_salts)))
    return salted_rows.join(replicated_lookup, ["_key", "_salt"], how).drop(
        "_key", "_salt"
    )
