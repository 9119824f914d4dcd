"""Sharding with a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small versioned map assigns the slots to shards by byte size.
Rebalancing updates that map, so only records in reassigned slots change shards. Rows are processed entirely with
built-in Spark functions; the map is computed from one aggregate per slot.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from costlake.llm.columns import nested_literal, null_to_empty
from costlake.sources.folders import VersionedFolder, materialize

RECORD_OVERHEAD_BYTES = 8
DEFAULT_SLOTS = 8_192
# Duplicate texts share a slot unless they exceed this fraction of a shard, by bytes or by row count.
MAX_GROUP_SHARE = 1 / 8

_MAP_SCHEMA = "shards int, shard_of_slot array<int>, split_groups array<long>"


@dataclass(frozen=True)
class SlotMap:
    """Routing table for records. ``split_groups`` lists skewed text hashes whose rows are distributed by id."""

    shards: int
    shard_of_slot: list[int]
    split_groups: list[int]

    def slot(self, doc_id: Column, text_hash: Column) -> Column:
        """Return the virtual slot of a record."""
        return _assign_slot(
            doc_id, text_hash, len(self.shard_of_slot), self.split_groups
        )

    def shard(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return nested_literal(self.shard_of_slot, "array<int>")[slot]


class SlotMapStore:
    """Versioned slot map storage in a single folder. A version is visible only once it is fully written."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, location)

    def load(self, version: int | None = None) -> SlotMap | None:
        """Load the given version of the map (the latest by default), or return None if it does not exist."""
        folders = [
            folder
            for folder in self.versions.complete()
            if version in (None, VersionedFolder.number(folder))
        ]
        return (
            SlotMap(*self.spark.read.schema(_MAP_SCHEMA).parquet(folders[-1]).first())
            if folders
            else None
        )

    def save(self, slot_map: SlotMap) -> int:
        """Save the map as a new version if it differs from the latest, and return its version number."""
        if slot_map != self.load():
            map_df = self.spark.range(1, numPartitions=1).select(
                nested_literal(asdict(slot_map), _MAP_SCHEMA).alias("map")
            )
            with self.versions.writing() as folder:
                map_df.select("map.*").write.parquet(folder)
        return VersionedFolder.number(self.versions.current())


def compute_record_metadata(documents: DataFrame) -> DataFrame:
    """Scan the texts once and materialize ``doc_id``, ``size``, ``text_crc32`` and ``text_hash`` for each row.

    ``size`` is the UTF-8 byte length of the text (0 if null) plus ``RECORD_OVERHEAD_BYTES`` for the id.
    """
    text = null_to_empty("text")
    size = (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    hash_cols = crc32(text.cast("binary")).alias("text_crc32"), xxhash64(text).alias(
        "text_hash"
    )
    return materialize(documents.select("doc_id", size, *hash_cols))


def plan_shards(
    records: DataFrame,
    store: SlotMapStore,
    shards: int,
    num_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the stored map for these records, or create one with ``num_slots`` slots, and save the result.

    Slots move off a shard only if its size is more than ``tolerance`` above the mean or the shard was removed.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    previous = store.load()
    assignments = previous.shard_of_slot if previous else [None] * num_slots
    split_groups = sorted(
        {
            *(previous.split_groups if previous else ()),
            *_find_skewed_groups(records, shards),
        }
    )
    slot = _assign_slot(col("doc_id"), col("text_hash"), len(assignments), split_groups)
    slot_bytes = _collect_slot_totals(records, slot, len(assignments), F.sum("size"))
    slot_map = SlotMap(
        shards, rebalance(assignments, slot_bytes, shards, tolerance), split_groups
    )
    store.save(slot_map)
    return slot_map


def rebalance(
    current: Sequence[int | None],
    slot_bytes: Sequence[int],
    shards: int,
    tolerance: float,
) -> list[int]:
    """Return new slot-to-shard assignments, moving excess and unassigned slots to the least loaded shards."""
    assignments = [
        shard if shard is not None and shard < shards else None for shard in current
    ]
    mean_load = sum(slot_bytes) / shards
    loads = [0] * shards
    for shard, size in zip(assignments, slot_bytes):
        if shard is not None:
            loads[shard] += size
    overloaded = {
        shard for shard, load in enumerate(loads) if load > mean_load * (1 + tolerance)
    }
    largest_first = sorted(range(len(assignments)), key=lambda slot: -slot_bytes[slot])
    for slot in largest_first:
        if (
            assignments[slot] in overloaded
            and 0 < slot_bytes[slot] <= loads[assignments[slot]] - mean_load
        ):
            loads[assignments[slot]] -= slot_bytes[slot]
            assignments[slot] = None
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in (slot for slot in largest_first if assignments[slot] is None):
        load, shard = load_heap[0]
        # Assign empty slots round-robin, since they will fill evenly.
        assignments[slot] = shard if slot_bytes[slot] else slot % shards
        heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
    return assignments


def build_shard_manifest(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and contiguous zero-based ``position`` within the shard.

    Each shard is ordered by virtual slot, id (nulls first) and text hash; duplicate rows get consecutive positions.
    The row-number window is partitioned by slot, so no task has to sort a whole shard.
    """
    slot = slot_map.slot(col("doc_id"), col("text_hash"))
    shard_row_counts = [0] * slot_map.shards
    slot_offsets = []
    slot_row_counts = _collect_slot_totals(
        records, slot, len(slot_map.shard_of_slot), count("*")
    )
    for shard, row_count in zip(slot_map.shard_of_slot, slot_row_counts):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    index_in_slot = (
        row_number().over(
            Window.partitionBy("virtual_slot").orderBy("doc_id", "text_hash")
        )
        - 1
    )
    position = (
        nested_literal(slot_offsets, "array<long>")[col("virtual_slot")] + index_in_slot
    )
    with_slot = records.withColumn("virtual_slot", slot)
    return with_slot.withColumns(
        {"shard": slot_map.shard(col("virtual_slot")), "position": position}
    )


def write_shards(documents: DataFrame, slot_map: SlotMap, location: str) -> None:
    """Write documents to new ``shard=N`` partitions, replacing any ``shard`` or ``virtual_slot`` columns."""
    with_slot = documents.withColumn(
        "virtual_slot", slot_map.slot(col("doc_id"), xxhash64(null_to_empty("text")))
    )
    with_shard = with_slot.withColumn("shard", slot_map.shard(col("virtual_slot")))
    sort_cols = "shard", "virtual_slot", "doc_id"
    with_shard.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(location)


def _assign_slot(
    doc_id: Column, text_hash: Column, num_slots: int, split_groups: Sequence[int]
) -> Column:
    routing_hash = when(
        text_hash.isin(split_groups), xxhash64(doc_id.cast("long"))
    ).otherwise(text_hash)
    return pmod(routing_hash, lit(num_slots)).cast("int")


def _find_skewed_groups(records: DataFrame, shards: int) -> list[int]:
    """Return the hashes of duplicate groups too large for one slot. The threshold limits these to 16 per shard."""
    agg_exprs = count("*").alias("rows"), F.sum("size").alias("bytes")
    max_rows, max_bytes = (
        (total or 0) * MAX_GROUP_SHARE / shards
        for total in records.agg(*agg_exprs).first()
    )
    duplicate_groups = (
        records.groupBy("text_hash").agg(*agg_exprs).filter(col("rows") > 1)
    )
    skewed_groups = duplicate_groups.filter(
        (col("rows") > max_rows) | (col("bytes") > max_bytes)
    )
    return [row.text_hash for row in skewed_groups.collect()]


def _collect_slot_totals(
    records: DataFrame, slot: Column, num_slots: int, agg_expr: Column
) -> list[int]:
    totals = dict(records.groupBy(slot).agg(agg_expr).collect())
    return [totals.get(slot_id, 0) for slot_id in range(num_slots)]
