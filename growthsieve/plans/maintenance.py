"""Store maintenance: apply pending deliveries, remove superseded folders, and list export files for readers."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, lit, regexp_extract, regexp_replace, when

from growthsieve.plans.quote_refresh import (
    apply_deliveries,
    compact_quotes,
    ensure_initial_quote_merge,
)
from growthsieve.plans.table_exports import export_table
from growthsieve.sinks.versions import VERSION_COLUMN
from growthsieve.sources.csv_files import BINARY_FILE_SCHEMA
from growthsieve.store import Store

LIVE, SUPERSEDED = "live", "superseded"
# Only files up to this size are opened to check whether they are header-only.
_MAX_HEADER_BYTES = 1 << 16


def maintain_quotes(
    store: Store, feed: DataFrame, compact_before: date | None = None
) -> list[str]:
    """Apply the feed's deliveries in date order, keeping the export current, then compact and clean up the quote table.

    Each delivery is committed separately, and reapplying one from an earlier run is a no-op. ``compact_before`` is
    passed to :func:`compact_quotes`. Returns the superseded folders that :func:`remove_superseded_folders` retains.
    """
    ensure_initial_quote_merge(store, feed)
    export_table(store, "quotes")
    for (delivery_date,) in sorted(feed.select("delivery_date").distinct().collect()):
        apply_deliveries(
            store,
            feed.filter(col("delivery_date") == delivery_date),
            f"delivery-{delivery_date}",
        )
    compact_quotes(store, compact_before)
    return remove_superseded_folders(store)


def remove_superseded_folders(store: Store) -> list[str]:
    """Remove the superseded folders written by this run, and return the paths of the remaining superseded folders.

    Folders from earlier runs may still be in use by another job, so they are left to the owner's retention policy.
    """
    return [
        path
        for folder in store.versioned_folders()
        for path in folder.remove_superseded()
    ]


def list_export_files(store: Store) -> DataFrame:
    """List each exported CSV file with its ``output``, ``state``, 1-based read ``position``, ``path`` and ``bytes``.

    A file is ``superseded``, with a null position, if it belongs to a replaced export version, or if it is
    header-only and its output has another live file. Header-only files are still safe to read.
    """
    fs = store.quotes.folder.files
    root = store.export_root
    csv_files = store.spark.createDataFrame([], BINARY_FILE_SCHEMA)
    if fs.exists(root):
        csv_files = store.spark.read.load(
            root,
            "binaryFile",
            BINARY_FILE_SCHEMA,
            pathGlobFilter="*.csv",
            recursiveFileLookup=True,
        )
    is_one_line = ~decode("content", "ISO-8859-1").rlike(r"(?s)\n.")
    header_only_files = csv_files.filter(
        (col("length") <= _MAX_HEADER_BYTES) & is_one_line
    ).select("path", lit(True).alias("bare"))

    root_depth = len([part for part in fs.uri(root).split("/") if part])
    relative_folder = regexp_extract(
        "path", f"(?s)^(?:[^/]+/+){{{root_depth}}}(.*)/", 1
    )
    version_path = regexp_extract(relative_folder, f"^[^/]+/{VERSION_COLUMN}=[0-9]+", 0)
    live_paths = [
        path.removeprefix(f"{root}/")
        for folder in store.versioned_folders()
        for path in folder.live_paths()
    ]
    listing_df = csv_files.join(header_only_files, "path", "left").select(
        regexp_replace(
            relative_folder, f"^([^/]+)/{VERSION_COLUMN}=[0-9]+", "$1"
        ).alias("output"),
        version_path.isin("", *live_paths).alias("current"),
        col("bare").isNotNull().alias("bare"),
        "path",
        col("length").alias("bytes"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("output", "current").orderBy("bare", "path")
    )
    ranked_df = listing_df.withColumn(
        "position",
        when(col("current") & (~col("bare") | (row_number == 1)), row_number),
    )
    state = when(col("position").isNull(), SUPERSEDED).otherwise(LIVE)
    return ranked_df.select("output", state.alias("state"), "position", "path", "bytes")
