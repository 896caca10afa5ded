"""Size-balanced sharding using a fixed number of virtual slots.

Each text is permanently hashed to one of several thousand slots. Only the small slot-to-shard map depends on the
data: it is computed from the bytes per slot, versioned, and updated incrementally when the data drifts or the
shard count changes. A rebalance therefore moves only the reassigned slots.

Identical texts share a slot, and so a shard, unless their group is too large for one. Such hot keys are salted
with the document id and flagged as ``spread``.
"""

import heapq
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from growthsieve.execution import materialize_as_parquet
from growthsieve.llm.batches import row_struct, text_or_empty
from growthsieve.sinks.versions import VersionedFolder

# Limits how much data is collected and broadcast. Use enough slots that each one fits in a single task.
MAX_SLOTS = 1 << 20
DEFAULT_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotLoads:
    """Byte and row counts per virtual slot. ``spread`` holds the text hashes that need salting."""

    sizes: list[int]
    rows: list[int]
    spread: Sequence[int] = ()


@dataclass(frozen=True)
class SlotMap:
    """A stored version of the slot-to-shard mapping."""

    version: int
    shards: list[int]


def record_size() -> Column:
    """Return the text's size in UTF-8 bytes (0 if null) plus a fixed per-record overhead."""
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES


def virtual_slot(slots: int, hot_keys: Sequence[int] = ()) -> Column:
    """Return a record's slot from its text hash, salted with ``doc_id`` if that hash is in ``hot_keys``."""
    slot_hash = when(_text_hash().isin(*hot_keys), _record_hash()).otherwise(
        _text_hash()
    )
    return pmod(slot_hash, lit(slots)).cast("int")


def compute_slot_loads(
    docs: DataFrame, shards: int, slots: int = DEFAULT_SLOTS, task_bytes: int = 1 << 30
) -> SlotLoads:
    """Aggregate bytes and rows per virtual slot. Null text is treated as empty, and empty input yields empty slots.

    A group of identical texts is salted if it exceeds the mean shard size or ``task_bytes``, the most that one task
    should write. The number of such groups is therefore below the larger of ``shards`` and total bytes / ``task_bytes``.
    """
    if not 0 < shards <= slots <= MAX_SLOTS:
        raise ValueError(f"slots must be between the number of shards and {MAX_SLOTS}")
    agg_exprs = F.sum(record_size()).alias("size"), count("*").alias("rows")
    groups_df = materialize_as_parquet(
        docs.groupBy(_text_hash().alias("text_hash")).agg(*agg_exprs)
    )
    skew_threshold = min(
        (groups_df.agg(F.sum("size")).first()[0] or 0) / shards, task_bytes
    )
    hot_keys_df = groups_df.filter((col("size") > skew_threshold) & (col("rows") > 1))
    loads = SlotLoads(
        [0] * slots,
        [0] * slots,
        sorted(group.text_hash for group in hot_keys_df.collect()),
    )
    slot_totals_df = groups_df.groupBy(pmod("text_hash", lit(slots))).sum(
        "size", "rows"
    )
    if loads.spread:
        slot_totals_df = docs.groupBy(virtual_slot(slots, loads.spread)).agg(*agg_exprs)
    for slot, size, row_count in slot_totals_df.collect():
        loads.sizes[slot], loads.rows[slot] = size, row_count
    return loads


def balance_shards(
    sizes: list[int],
    shards: int,
    current: list[int] | None = None,
    tolerance: float = 0.01,
) -> list[int]:
    """Assign each slot to a shard, balancing shard sizes while moving few slots from their ``current`` shard.

    A shard that exceeds the mean by more than ``tolerance`` evicts slots that fit within its excess. Evicted and
    unassigned slots go to the least-loaded shard, largest first, with ties broken by lowest index. Unassigned empty
    slots are distributed round-robin so that future data spreads evenly.
    """
    if not 0 < shards <= len(sizes):
        raise ValueError("shards must be between 1 and the number of slots")
    assignments = {
        slot: shard for slot, shard in enumerate(current or []) if shard < shards
    }
    shard_sizes = [0] * shards
    for slot, shard in assignments.items():
        shard_sizes[shard] += sizes[slot]
    mean_size = sum(sizes) / shards
    overloaded = {
        shard
        for shard, total in enumerate(shard_sizes)
        if total > mean_size * (1 + tolerance)
    }
    slots_by_size = sorted(
        (slot for slot, size in enumerate(sizes) if size), key=lambda slot: -sizes[slot]
    )
    for slot in slots_by_size:
        if (
            assignments.get(slot) in overloaded
            and shard_sizes[assignments[slot]] - sizes[slot] >= mean_size
        ):
            shard_sizes[assignments.pop(slot)] -= sizes[slot]
    shard_heap = sorted((total, shard) for shard, total in enumerate(shard_sizes))
    for slot in slots_by_size:
        if slot not in assignments:
            total, assignments[slot] = shard_heap[0]
            heapq.heapreplace(shard_heap, (total + sizes[slot], assignments[slot]))
    return [assignments.get(slot, slot % shards) for slot in range(len(sizes))]


class SlotMapStore:
    """Versioned slot map storage in a single folder. A version becomes visible only once it is fully written."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def read(self, version: int | None = None) -> SlotMap | None:
        """Return the given version (the latest by default), or None if it does not exist."""
        paths = {entry.number: entry.path for entry in self._folder.versions()}
        version = max(paths, default=None) if version is None else version
        if version not in paths:
            return None
        rows = (
            self._spark.read.schema("virtual_slot long, shard long")
            .parquet(paths[version])
            .collect()
        )
        return SlotMap(version, [shard for _, shard in sorted(rows)])

    def rebalance(self, loads: SlotLoads, shards: int) -> SlotMap:
        """Create or update the map with :func:`balance_shards`, writing a new version only if it changes."""
        current = self.read()
        if current and len(current.shards) != len(loads.sizes):
            raise ValueError(
                f"this map has {len(current.shards)} slots, and their number cannot change"
            )
        assignments = balance_shards(loads.sizes, shards, current and current.shards)
        if current and assignments == current.shards:
            return current
        slot_map_df = self._spark.createDataFrame(
            pa.table({"virtual_slot": range(len(assignments)), "shard": assignments})
        )
        with self._folder.writing() as path:
            slot_map_df.coalesce(1).write.parquet(path)
        return self.read()


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    loads: SlotLoads,
    path: str,
    file_bytes: int = 256 << 20,
) -> None:
    """Write all rows as Parquet under ``path/shard=<n>``. ``path`` must not exist, and ``loads`` must match ``docs``.

    Adds ``virtual_slot``, ``spread`` (whether the row was salted) and ``position`` (a contiguous 0-based index within
    the shard); these and ``shard`` overwrite existing columns of the same name. Duplicate rows get adjacent positions,
    and empty input writes no data files. Each shard is split on slot boundaries into files of about ``file_bytes``.
    One task per file numbers its rows from an offset derived from ``loads``, so no task has to hold a large shard.
    """
    slot = virtual_slot(len(slot_map.shards), loads.spread).alias("virtual_slot")
    is_salted = _text_hash().isin(*loads.spread).alias("spread")
    layout = _plan_file_layout(slot_map, loads, file_bytes)
    file_window = Window.partitionBy("file").orderBy("virtual_slot", "record_hash")
    position = col("file_start") + row_number().over(file_window) - 1
    source_fields = col("row").dropFields("shard", "virtual_slot", "spread", "position")
    (
        docs.select(row_struct(), slot, is_salted, _record_hash().alias("record_hash"))
        .join(broadcast(docs.sparkSession.createDataFrame(layout)), "virtual_slot")
        .repartitionById(len(layout["file"].unique()), col("file"))
        .select(
            source_fields.alias("row"),
            "shard",
            "virtual_slot",
            "spread",
            position.alias("position"),
        )
        .select("row.*", "virtual_slot", "spread", "position", "shard")
        .write.partitionBy("shard")
        .parquet(path)
    )


def read_shards(
    spark: SparkSession, path: str, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Read shards using the given DDL ``schema``, plus ``virtual_slot``, ``spread``, ``position`` and ``shard``."""
    return spark.read.schema(
        f"{schema}, virtual_slot int, spread boolean, position long, shard int"
    ).parquet(path)


def _text_hash() -> Column:
    return xxhash64(text_or_empty())


def _record_hash() -> Column:
    return xxhash64(col("doc_id").cast("long"), text_or_empty())


def _plan_file_layout(slot_map: SlotMap, loads: SlotLoads, file_bytes: int) -> pa.Table:
    """Return each slot's ``shard`` and ``file``, and that file's starting row offset within the shard."""
    byte_offsets = Counter()
    row_offsets = Counter()
    files = {}
    slot_files = []
    for shard, size, row_count in zip(
        slot_map.shards, loads.sizes, loads.rows, strict=True
    ):
        slot_files.append(
            files.setdefault(
                (shard, byte_offsets[shard] // file_bytes),
                (len(files), row_offsets[shard]),
            )
        )
        byte_offsets[shard] += size
        row_offsets[shard] += row_count
    file_ids, file_starts = zip(*slot_files)
    columns = [
        range(len(slot_files)),
        slot_map.shards,
        pa.array(file_ids, pa.int32()),
        file_starts,
    ]
    return pa.table(columns, ["virtual_slot", "shard", "file", "file_start"])
