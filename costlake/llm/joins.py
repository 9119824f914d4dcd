"""Skew-resistant joins for data with hot keys. All joins are null-safe."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
)

from costlake.llm.key_filter import KeyBloomFilter
from costlake.operators.relational import null_safe_join
from costlake.sources.folders import materialize

BROADCAST_BYTES_SETTING = "spark.costlake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
NUM_SALTS = 1_024


class SaltedGroups:
    """Adds group aggregates to every row, like a window function, without shuffling a whole group to one task.

    Rows are salted by ``spread_by``. A group's aggregates are replicated only for the salts present in that group, so
    a small group costs no more than in a plain join, and no extra pass is needed to detect hot keys.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], spread_by: str):
        self.key = list(key)
        self.rows = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))

    def aggregate(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The ``_salts`` column must be kept for ``attach``."""
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return self.rows.groupBy(*self.key).agg(
            collect_set("_salt").alias("_salts"), *agg_exprs
        )

    def attach(self, aggregated_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to the result of ``aggregate``, which may have been filtered or given extra columns."""
        replicated_df = aggregated_df.withColumn("_salt", explode("_salts")).drop(
            "_salts"
        )
        return null_safe_join(self.rows, replicated_df, [*self.key, "_salt"], how).drop(
            "_salt"
        )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Join ``rows`` on a salted key to ``lookup_df``, which can be any size but must have one row per key."""
    groups = SaltedGroups(rows, key, spread_by)
    return groups.attach(null_safe_join(groups.aggregate(), lookup_df, key), how)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: str | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, broadcasting the table if its measured size allows.

    Above ``spark.costlake.broadcastBytes`` both sides are shuffled. If the join key may be skewed, set ``spread_by``
    to a column that varies within a key to salt the join.
    """
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return null_safe_join(rows, broadcast(lookup_df), key, how)
    return (
        salted_join(rows, lookup_df, key, spread_by, how)
        if spread_by
        else null_safe_join(rows, lookup_df, key, how)
    )


def sparse_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Variant of ``lookup_join`` for wide rows, such as whole documents, when many have no match in ``lookup_df``.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the rows that
    pass it are shuffled. ``left`` and ``left_anti`` joins then scan the input again for the rows the filter rejected.
    """
    lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        return null_safe_join(rows, broadcast(lookup_df), key, how)
    candidates_df, unmatched_df = KeyBloomFilter(
        lookup_df, key, _get_broadcast_threshold(lookup_df)
    ).split(rows)
    joined_df = null_safe_join(candidates_df, lookup_df, key, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def bloom_prefilter(
    rows: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``other_df``, plus false positives that a subsequent join will drop."""
    keys_df = materialize(other_df.select(*key).distinct())
    return KeyBloomFilter(keys_df, key, _get_broadcast_threshold(keys_df)).split(rows)[
        0
    ]


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _fits_broadcast(df: DataFrame) -> bool:
    row_overhead = 64
    (size_bytes,) = df.agg(
        F.sum(octet_length(to_json(struct("*"))) + row_overhead)
    ).first()
    return (size_bytes or 0) <= _get_broadcast_threshold(df)
