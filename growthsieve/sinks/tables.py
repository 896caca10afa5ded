"""Parquet tables with atomic overwrite, append and upsert."""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64, year
from pyspark.sql.types import StructType

from growthsieve.execution import get_shuffle_partitions, estimate_num_partitions
from growthsieve.operators.keyed import latest_per_key
from growthsieve.sinks.versions import (
    APPEND,
    PARTITIONS,
    REPLACE,
    VERSION_COLUMN,
    Manifest,
    Version,
    VersionedFolder,
)

Schema = StructType | str
# Validates the written rows, read back from storage, before they are committed.
WriteValidator = Callable[[DataFrame], bool]

# Table property holding the DDL of the columns added beyond the declared schema.
ADDED_COLUMNS = "gained_columns"
# The partition column of a PartitionedKeyedTable, and the table property holding its hash bucket count.
_SLOT, _BUCKETS = "slot", "buckets"


def has_rows(rows: DataFrame) -> bool:
    """Return whether ``rows`` is non-empty. Pass as ``accept`` to :meth:`Table.replace` to reject empty writes."""
    return not rows.isEmpty()


class Table:
    """A Parquet table stored in a :class:`VersionedFolder`.

    Args:
        schema: The table schema. If omitted, it is inferred from the files and the table cannot be read before
            its first write. Columns missing from a write are read as null.
        partition_by: The partition column.
        initial: Externally stored seed rows, included in reads until the first full overwrite.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        partition_by: str | None = None,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            schema.toNullable().toDDL() if isinstance(schema, StructType) else schema
        )
        self.partition_by = partition_by
        self.initial = initial
        self._cached_tasks = 0

    @cached_property
    def folder(self) -> VersionedFolder:
        """The directory that stores the table's versions."""
        return VersionedFolder(self.spark, self.path)

    def live_versions(self) -> list[Version]:
        """Return the versions in the current snapshot, oldest first. Earlier versions can be archived."""
        return self.folder.manifest().versions

    def version_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none. Useful for labelling derived data."""
        current = self.folder.current()
        return current.number if current else 0

    def partition_values(self, after_version: int = 0) -> Counter[str]:
        """Count the live directories written after ``after_version``, keyed by partition value as a string."""
        partitions = self.folder.partitions(self.folder.manifest().live)
        return Counter(
            _parse_partition_value(name)
            for name, number in partitions
            if number > after_version
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        manifest = self.folder.manifest()
        return self._read(manifest, manifest.live).drop(VERSION_COLUMN)

    def read_partitions(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Like :meth:`read`, but list and open only the partitions whose string value satisfies ``predicate``.

        The ``initial`` rows are unpartitioned, so the predicate does not filter them.
        """
        manifest = self.folder.manifest()
        partitions = self.folder.partitions(manifest.live)
        subdirs = [
            f"{VERSION_COLUMN}={number}/{name}"
            for name, number in partitions
            if predicate(_parse_partition_value(name))
        ]
        return self._read(manifest, subdirs).drop(VERSION_COLUMN)

    @contextmanager
    def caching_initial(self) -> Iterator[None]:
        """Persist the ``initial`` rows within the context so that repeated reads compute them only once.

        The first read caches every column on executor disks until the context exits, so this suits jobs that go on
        to rewrite the table. It is a no-op if the table has been overwritten or the rows are already cached.
        """
        if (
            self.initial is None
            or self.folder.manifest().base
            or self.initial.storageLevel != StorageLevel.NONE
        ):
            yield
            return
        self._cached_tasks = estimate_num_partitions(self.initial)
        self.initial.persist(StorageLevel.DISK_ONLY)
        try:
            yield
        finally:
            self._cached_tasks = 0
            self.initial.unpersist()

    def replace(
        self,
        rows: DataFrame,
        label: str = "",
        accept: WriteValidator | None = None,
        properties: Mapping | None = None,
    ) -> bool:
        """Overwrite the table unless ``accept`` rejects the written rows. Return whether the write was committed."""
        return self._store(
            rows, self.folder.begin(REPLACE, label), accept, (), properties
        )

    def append(
        self, rows: DataFrame, label: str = "", accept: WriteValidator | None = None
    ) -> bool:
        """Append rows without rewriting existing files. ``accept`` works as in :meth:`replace`."""
        return self._store(rows, self.folder.begin(APPEND, label), accept, (), None)

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append rows idempotently, skipping the write if one with this ``label`` is already committed."""
        if all(version.label != label for version in self.folder.versions()):
            self.append(rows, label)

    def write_partitions(
        self,
        rows: DataFrame,
        replaced_values: Iterable[date | str],
        label: str = "",
        properties: Mapping | None = None,
    ) -> None:
        """Atomically drop the partitions for ``replaced_values`` and append ``rows``."""
        replaced = {f"{self.partition_by}={value}" for value in replaced_values}
        self._store(
            rows, self.folder.begin(PARTITIONS, label), None, replaced, properties
        )

    def compact(self) -> None:
        """Rewrite the table as a single version so that reads do not have to scan many small ones."""
        manifest = self.folder.manifest()
        if len(manifest.versions) > 1:
            self.replace(
                self.read(), manifest.versions[0].label, properties=manifest.properties
            )

    def _store(
        self,
        rows: DataFrame,
        version: Version,
        accept: WriteValidator | None,
        replaced: Collection[str],
        properties: Mapping | None,
    ) -> bool:
        self._write(rows, version.path)
        if accept is not None and not accept(
            self._read_paths([version.path], properties or {})
        ):
            return False
        self.folder.commit(version, replaced, properties)
        return True

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, partitionBy=self.partition_by)

    def _read(self, manifest: Manifest, subdirs: Sequence[str]) -> DataFrame:
        written_df = self._read_paths(
            [f"{self.path}/{subdir}" for subdir in subdirs], manifest.properties
        )
        if self.initial is None or manifest.base:
            return written_df
        initial = self.initial.to(written_df.schema)
        if manifest.replaced:
            partition = col(self.partition_by).cast("string")
            initial = initial.filter(
                partition.isNull()
                | ~partition.isin([*map(_parse_partition_value, manifest.replaced)])
            )
        return initial.unionByName(written_df) if subdirs else initial

    def _read_paths(self, paths: Sequence[str], properties: Mapping) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            return reader.parquet(*paths)
        ddl_parts = filter(
            None, [self.schema, properties.get(ADDED_COLUMNS), f"{VERSION_COLUMN} int"]
        )
        schema = StructType.fromDDL(", ".join(ddl_parts))
        return (
            reader.schema(schema).parquet(*paths)
            if paths
            else self.spark.range(0).limit(0)
        ).to(schema)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Upserts append their rows; reads keep the latest row per key."""

    # Compact into a single version after this many upserts to bound the read cost.
    COMPACT_AFTER = 24

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = keys

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must be unique per key. The operation is idempotent."""
        self.append(rows)
        if len(self.live_versions()) > self.COMPACT_AFTER:
            self.compact()

    def _read(self, manifest: Manifest, subdirs: Sequence[str]) -> DataFrame:
        rows = super()._read(manifest, subdirs)
        version_dirs = {subdir.partition("/")[0] for subdir in subdirs}
        return (
            latest_per_key(rows, self.keys, VERSION_COLUMN)
            if len(version_dirs) > 1
            else rows
        )


class PartitionedKeyedTable(KeyedTable):
    """A keyed table for market-wide data, partitioned so that a batch reads and compacts only the affected partitions.

    Each partition (*slot*) is a hash bucket of the first key column, which keeps partition sizes balanced.

    Args:
        year_of: A date key column whose year is added to the partition value, so that a large batch touching
            every bucket still skips historical partitions.
        buckets: The bucket count for a new table. Defaults to the session's number of shuffle partitions. An
            existing table keeps its count until :meth:`rebucket` changes it.
    """

    # A partition with this many directories is compacted into one on its next upsert.
    COMPACT_AFTER = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        year_of: str | None = None,
        buckets: int | None = None,
    ) -> None:
        if year_of is not None and year_of not in keys:
            raise ValueError(
                f"{year_of} is no key, so an update could move a row to another slot"
            )
        super().__init__(spark, path, schema, keys)
        self.schema = f"{self.schema}, {_SLOT} string"
        self.partition_by = _SLOT
        self.year_of = year_of
        self._first_buckets = buckets or get_shuffle_partitions(spark)

    def buckets(self) -> int:
        """Return the current number of hash buckets."""
        return self.folder.manifest().properties.get(_BUCKETS, self._first_buckets)

    def slots_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``, at most one per bucket and year."""
        return {
            slot
            for (slot,) in rows.select(self._slot(self.buckets())).distinct().collect()
        }

    def read_slots(self, slots: Collection[str]) -> DataFrame:
        """Read the latest row per key from the given partitions, without listing or opening any others."""
        if self._is_unsplit():
            return self.read().filter(self._slot(self.buckets()).isin([*slots]))
        return self.read_partitions(slots.__contains__)

    def upsert(self, rows: DataFrame, slots: Collection[str] | None = None) -> None:
        """Upsert ``rows``, which must be unique per key, and compact their fragmented partitions in the same commit.

        Pass the result of :meth:`slots_of` as ``slots``, if known, to avoid computing ``rows`` twice. A table
        written as a plain :class:`KeyedTable` is first migrated to the partitioned layout.
        """
        if self._is_unsplit():
            self.compact()
        slots, dir_counts = (
            self.slots_of(rows) if slots is None else slots
        ), self.partition_values()
        if slots_to_compact := {
            slot for slot in slots if dir_counts[slot] >= self.COMPACT_AFTER
        }:
            existing_df = self.read_slots(slots_to_compact).withColumn(
                VERSION_COLUMN, lit(0)
            )
            union_df = existing_df.unionByName(
                rows.withColumn(VERSION_COLUMN, lit(1)), allowMissingColumns=True
            )
            rows = latest_per_key(union_df, self.keys, VERSION_COLUMN).drop(
                VERSION_COLUMN
            )
        buckets = self.buckets()
        self.write_partitions(
            self._in_slots(rows, buckets),
            slots_to_compact,
            properties={_BUCKETS: buckets},
        )

    def compact(self) -> None:
        """Rewrite each partition as a single directory."""
        self.rebucket(self.buckets())

    def rebucket(self, buckets: int) -> None:
        """Atomically rehash the rows into ``buckets`` buckets. No rows change. Stop the table's stream first."""
        if buckets < 1:
            raise ValueError("a table needs at least one bucket")
        self.replace(
            self._in_slots(self.read(), buckets), properties={_BUCKETS: buckets}
        )

    def _is_unsplit(self) -> bool:
        manifest = self.folder.manifest()
        return bool(manifest.versions) and _BUCKETS not in manifest.properties

    def _read(self, manifest: Manifest, subdirs: Sequence[str]) -> DataFrame:
        return super()._read(manifest, subdirs).drop(_SLOT)

    def _in_slots(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(_SLOT, self._slot(buckets)).hint("rebalance", _SLOT)

    def _slot(self, buckets: int) -> Column:
        year_columns = [year(self.year_of)] if self.year_of else []
        return concat_ws("_", *year_columns, pmod(xxhash64(self.keys[0]), lit(buckets)))


def _parse_partition_value(partition: str) -> str:
    return partition.partition("=")[2]
