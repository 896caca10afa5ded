"""Storage layout for all job output, under one root folder.

=========================  ================================================================
``tables/<name>``          Parquet tables
``quarantine/<name>``      rejected input, with the rejection reason
``exports/``               CSV exports, with each screening run in ``agg_data/<run date>``
``streams/<name>``         the checkpoint and state of a streaming job
=========================  ================================================================
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthsieve import schemas
from growthsieve.operators.digests import DIGEST_SCHEMA
from growthsieve.operators.reports import REPORT_SCHEMA
from growthsieve.session import new_work_folder
from growthsieve.sinks.quote_table import QuoteTable
from growthsieve.sinks.tables import KeyedTable, Schema, PartitionedKeyedTable, Table
from growthsieve.sinks.versions import VersionedFolder


class Store:
    """Access to the tables shared between jobs and to each job's own output locations.

    The keyword arguments seed the store with external tables, which are read in place and never modified.
    ``quotes`` must have one row per code and day. The first three tables keep fields outside their schema
    in the ``extra_fields`` map, which is null if there are none.

    Attributes:
        companies: The company master.
        quotes: Daily quotes, partitioned by month and day, with each row's provenance and the feed's extra columns.
        statements: Disclosures of all types, with amounts as strings.
        runs: One row per completed screening run. Its ``folder_name`` is the run date.
        reports: The rows of each run's report.
        outbox: One message per date on which the report's membership changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        companies: DataFrame | None = None,
        quotes: DataFrame | None = None,
        statements: DataFrame | None = None,
        runs: DataFrame | None = None,
        reports: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.export_root = f"{self.root}/exports"
        self.companies = self.table(
            "companies", schemas.STORED_COMPANIES_SCHEMA, initial=companies
        )
        self.quotes = QuoteTable(spark, self.table_path("quotes"), quotes)
        self.statements = self.table(
            "statements", schemas.STORED_STATEMENTS_SCHEMA, initial=statements
        )
        self.runs = self.table(
            "runs", schemas.REPORT_FOLDERS_SCHEMA, "folder_name", runs
        )
        self.reports = self.table(
            "reports", f"folder_name string, {REPORT_SCHEMA}", "folder_name", reports
        )
        self.outbox = self.table("outbox", DIGEST_SCHEMA, "snapshot_date")

    @classmethod
    def fresh(cls, spark: SparkSession, **initial: DataFrame) -> "Store":
        """Create a new store inside the session's shared folder."""
        return cls(spark, new_work_folder(spark), **initial)

    def table_path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.root}/tables/{name}"

    def table(
        self,
        name: str,
        schema: Schema | None = None,
        partition_by: str | None = None,
        initial: DataFrame | None = None,
    ) -> Table:
        """Return the named table."""
        return Table(self.spark, self.table_path(name), schema, partition_by, initial)

    def keyed_table(self, name: str, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        """Return the named table with support for upserts by key."""
        return KeyedTable(self.spark, self.table_path(name), schema, keys)

    def slotted_table(
        self,
        name: str,
        schema: Schema,
        keys: Sequence[str],
        year_of: str | None = None,
        buckets: int | None = None,
    ) -> PartitionedKeyedTable:
        """Return the named table, partitioned so that upserts avoid a full table scan."""
        return PartitionedKeyedTable(
            self.spark, self.table_path(name), schema, keys, year_of, buckets
        )

    def quarantine(self, name: str, schema: Schema | None = None) -> Table:
        """Return the named quarantine table for rejected input."""
        return Table(self.spark, f"{self.root}/quarantine/{name}", schema)

    def export(self, name: str) -> VersionedFolder:
        """Return a versioned export folder, which is replaced as a whole because its subfolders depend on the data."""
        return VersionedFolder(self.spark, f"{self.export_root}/{name}")

    def report_folder(self, run_date: date) -> str:
        """Return the path of the published report for a run date."""
        return f"{self.export_root}/agg_data/{run_date}"

    def versioned_folders(self) -> list[VersionedFolder]:
        """List the folders of all tables, quarantine tables and versioned exports that have been written."""
        fs = self.quotes.folder.files
        base_dirs = (
            f"{self.root}/{subdir}" for subdir in ("tables", "quarantine", "exports")
        )
        paths = (
            f"{base_dir}/{name}"
            for base_dir in base_dirs
            for name in sorted(fs.children(base_dir))
        )
        return [
            VersionedFolder(self.spark, path)
            for path in paths
            if fs.exists(f"{path}/_commits")
        ]

    def stream_progress(self, name: str) -> str:
        """Return the checkpoint location of the named streaming job."""
        return f"{self.root}/streams/{name}"
