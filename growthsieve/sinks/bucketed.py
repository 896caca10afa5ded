"""Tables bucketed and sorted by a key, so that windows and joins on that key need no shuffle.

Spark reads bucketing metadata only from a catalog. The data files and bucket count are stored in a versioned
directory, and each session registers them as an external table in its own catalog on read.
"""

import hashlib
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from growthsieve.sinks.versions import APPEND, REPLACE, VERSION_COLUMN, VersionedFolder


class BucketedTable:
    """A Parquet table bucketed by the first column of ``order``. Each write adds one sorted file per bucket."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str]
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.order = order
        self.folder = VersionedFolder(spark, path)

    def buckets(self) -> int | None:
        """Return the stored bucket count, or None if the table has not been written yet."""
        return self.folder.manifest().properties.get("buckets")

    def replace(self, df: DataFrame, num_buckets: int, label: str = "") -> None:
        """Overwrite the whole table."""
        self._store(df, num_buckets, REPLACE, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to the buckets of an existing table without rewriting its files."""
        self._store(df, self.buckets(), APPEND, label)

    def read(self) -> DataFrame:
        """Return the latest committed snapshot of an existing table. Later writes do not affect the DataFrame."""
        manifest = self.folder.manifest()
        location = (
            self._location(self.folder.path).replace("\\", "\\\\").replace("'", "\\'")
        )
        table_ddl = (
            f"({self.schema}, {VERSION_COLUMN} int) USING parquet PARTITIONED BY ({VERSION_COLUMN}) "
            f"CLUSTERED BY ({self.order[0]}) SORTED BY ({', '.join(self.order)}) "
            f"INTO {manifest.properties['buckets']} BUCKETS LOCATION '{location}'"
        )
        partition_specs = " ".join(
            f"PARTITION ({version_dir})" for version_dir in manifest.live
        )
        table_name = (
            "growthsieve_"
            + hashlib.sha1(f"{table_ddl} {partition_specs}".encode()).hexdigest()
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return self.spark.table(table_name).drop(VERSION_COLUMN)

    def _store(self, df: DataFrame, num_buckets: int, mode: str, label: str) -> None:
        version = self.folder.begin(mode, label)
        temp_table = f"growthsieve_{uuid.uuid4().hex}"
        key = self.order[0]
        # Repartitioning and bucketing use the same hash, so each task writes a single file.
        writer = (
            df.to(StructType.fromDDL(self.schema))
            .repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
        )
        writer.sortBy(*self.order).saveAsTable(
            temp_table, "parquet", path=self._location(version.path)
        )
        # The table is external, so dropping it removes the catalog entry and keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {temp_table}")
        self.folder.commit(version, properties={"buckets": num_buckets})

    def _location(self, path: str) -> str:
        """Return the fully qualified URI, since the catalog resolves relative paths against its warehouse directory."""
        return unquote(self.folder.files.uri(path))
