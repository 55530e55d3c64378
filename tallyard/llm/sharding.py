"""Sharding based on a fixed number of virtual slots and a versioned slot-to-shard map.

A record's slot is derived from a hash of its text and is stable. Rebalancing by size or adding a
shard updates the map, and only the records in reassigned slots move. Records are processed entirely
with Spark SQL expressions; only one number per slot is collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyard.sources.files import Location

DEFAULT_SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard map. ``owners`` holds the shard of each slot.

    Identical texts share a slot, and therefore a shard. The exception is texts whose hashes are
    listed in ``spread``: their duplicates exceeded the size of a whole shard, so they are salted
    with the document id.
    """

    version: int
    shards: int
    owners: Sequence[int]
    spread: Sequence[int] = ()

    @classmethod
    def initial(cls, shards: int, slots: int = DEFAULT_SLOTS) -> SlotMap:
        """Create version 1, with slots assigned to shards round-robin."""
        _validate_shard_count(shards, slots)
        return cls(1, shards, tuple(slot % shards for slot in range(slots)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> SlotMap:
        """Load a saved version, defaulting to the latest."""
        location = Location(spark, folder)
        file_name = next(location.names(_slot_map_file_name(version)), None)
        if file_name is None:
            raise FileNotFoundError(f"{folder} holds no such slot map")
        payload = json.loads((location / file_name).read_text())
        return cls(
            **payload | {field: tuple(payload[field]) for field in ("owners", "spread")}
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version alongside earlier ones. If two writers save the same version, one fails."""
        (Location(spark, folder) / _slot_map_file_name(self.version)).create_text(
            json.dumps(asdict(self))
        )

    def is_spread(self, record: Column) -> Column:
        """Return whether duplicates of a :func:`record_key`'s text are salted across shards."""
        return record["content"].isin(list(self.spread))

    def slot_of(self, record: Column) -> Column:
        """Return the virtual slot of a :func:`record_key`."""
        slot_hash = F.when(self.is_spread(record), record["identity"]).otherwise(
            record["content"]
        )
        return F.pmod(slot_hash, F.lit(len(self.owners))).cast("int")

    def shard_of(self, slot: Column) -> Column:
        """Return the shard that owns a virtual slot."""
        return F.get(F.from_json(F.lit(json.dumps(self.owners)), "array<int>"), slot)


def record_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Build a document's sharding key. ``size`` is its UTF-8 byte length plus one for a separator."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return F.struct(
        F.xxhash64(text).alias("content"),
        F.xxhash64(F.col(id_col), text).alias("identity"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
    )


def rebalance(
    slot_map: SlotMap,
    records: DataFrame,
    record: Column,
    *,
    shards: int | None = None,
    tolerance: float = 0.002,
) -> SlotMap:
    """Return the next version of the map, with slots reassigned to balance bytes across shards.

    ``record`` is a :func:`record_key`. Slots are moved until shard sizes differ by at most
    ``tolerance`` times the mean size, or no single move improves the balance. Ties are broken by
    the lowest slot and shard number.
    """
    shards = slot_map.shards if shards is None else shards
    _validate_shard_count(shards, len(slot_map.owners))
    slot_sizes = _bytes_per_slot(slot_map, records, record)
    target_bytes = sum(slot_sizes) / shards
    oversized_slots = [
        slot for slot, size in enumerate(slot_sizes) if size > target_bytes
    ]
    candidates = records.where(slot_map.slot_of(record).isin(oversized_slots))
    if oversized_hashes := _find_oversized_text_hashes(
        candidates, record, target_bytes
    ):
        slot_map = replace(
            slot_map, spread=tuple(sorted({*slot_map.spread, *oversized_hashes}))
        )
        slot_sizes = _bytes_per_slot(slot_map, records, record)
    owners = _balance_slots(
        slot_map.owners, slot_sizes, shards, tolerance * target_bytes
    )
    return SlotMap(slot_map.version + 1, shards, owners, slot_map.spread)


def assign_shards(docs: DataFrame, slot_map: SlotMap, record: Column) -> DataFrame:
    """Add the ``virtual_slot`` and ``shard`` of each :func:`record_key`, without a shuffle.

    Null texts are treated as empty. Identical texts share a shard unless their rows are flagged as
    ``spread``, in which case those with the same id still do. See :mod:`tallyard.llm` for the
    handling of long texts, duplicate rows, column name conflicts and empty tables.
    """
    slot_columns = {
        "virtual_slot": slot_map.slot_of(record),
        "spread": slot_map.is_spread(record),
    }
    return docs.withColumns(slot_columns).withColumn(
        "shard", slot_map.shard_of(F.col("virtual_slot"))
    )


def find_moved_records(
    docs: DataFrame, old_map: SlotMap, new_map: SlotMap, record: Column
) -> DataFrame:
    """Return the documents that change shard between two versions, with ``old_shard`` and ``shard``."""
    sharded_df = assign_shards(docs, new_map, record)
    sharded_df = sharded_df.withColumn(
        "old_shard", old_map.shard_of(old_map.slot_of(record))
    )
    return sharded_df.where(F.col("old_shard") != F.col("shard"))


def write_shards(docs: DataFrame, slot_map: SlotMap, record: Column, path: str) -> None:
    """Write Parquet partitioned by shard to a new path. Large shards are split across tasks."""
    sharded_df = assign_shards(docs, slot_map, record)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_map_file_name(version: int | None) -> str:
    return f"slot-map-{'*' if version is None else format(version, '010d')}.json"


def _validate_shard_count(shards: int, slots: int) -> None:
    if not 1 <= shards <= slots:
        raise ValueError(f"the number of shards must be from 1 to {slots}")


def _bytes_per_slot(slot_map: SlotMap, records: DataFrame, record: Column) -> list[int]:
    totals_df = records.groupBy(slot_map.slot_of(record)).agg(F.sum(record["size"]))
    bytes_by_slot = dict(totals_df.collect())
    return [bytes_by_slot.get(slot, 0) for slot in range(len(slot_map.owners))]


def _find_oversized_text_hashes(
    records: DataFrame, record: Column, target_bytes: float
) -> set[int]:
    """Return hashes of duplicated texts that total more than a shard (fewer hashes than shards)."""
    aggregates = F.sum(record["size"]).alias("bytes"), F.count("*").alias("copies")
    text_stats = records.groupBy(record["content"]).agg(*aggregates)
    return {
        row[0]
        for row in text_stats.where(f"bytes > {target_bytes} AND copies > 1").collect()
    }


def _balance_slots(
    owners: Sequence[int],
    slot_sizes: Sequence[int],
    shards: int,
    tolerance_bytes: float,
) -> tuple[int, ...]:
    """Greedily move slots to the least loaded shard, starting with the slots of removed shards.

    Each subsequent move reduces the sum of squared loads, which guarantees termination.
    """
    owners, loads, slots_by_shard = (
        list(owners),
        [0] * shards,
        [set() for _ in range(shards)],
    )
    for slot in sorted(
        range(len(owners)), key=lambda s: (owners[s] >= shards, -slot_sizes[s])
    ):
        if owners[slot] >= shards:
            owners[slot] = (
                loads.index(min(loads)) if slot_sizes[slot] else slot % shards
            )
        loads[owners[slot]] += slot_sizes[slot]
        slots_by_shard[owners[slot]].add(slot)

    def find_next_move() -> tuple[int, int] | None:
        least_loaded = loads.index(min(loads))
        for source in sorted(range(shards), key=lambda shard: -loads[shard]):
            gap = loads[source] - loads[least_loaded]
            movable_slots = [
                slot for slot in slots_by_shard[source] if 0 < slot_sizes[slot] < gap
            ]
            if gap > tolerance_bytes and movable_slots:
                return (
                    min(movable_slots, key=lambda s: (abs(2 * slot_sizes[s] - gap), s)),
                    least_loaded,
                )
        return None

    for slot, target in iter(find_next_move, None):
        source, owners[slot] = owners[slot], target
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]
    return tuple(owners)
