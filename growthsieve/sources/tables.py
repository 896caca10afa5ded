"""Readers for the input tables. Each is a Parquet file or directory named ``<table>.parquet`` in one folder."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from growthsieve.schemas import FEED_SCHEMA, INPUT_TABLES, column_names, require_columns


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_validated_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, failing if a declared column is missing.

    With a declared schema, a missing column reads as nulls. Jobs that publish use this reader instead, so
    that they fail fast on invalid input rather than producing an empty report.
    """
    return require_columns(
        spark.read.parquet(f"{folder}/{name}.parquet"),
        column_names(INPUT_TABLES[name]),
        name,
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quote feed, merging the schemas of all its files and failing if a required column is missing.

    A column must have the same type in every file that contains it.
    """
    feed = spark.read.parquet(f"{folder}/quote_feed.parquet", mergeSchema=True)
    return require_columns(feed, column_names(FEED_SCHEMA), "quote_feed")


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first, with its declared schema.

    The quote feed also includes the extra columns of the files present at startup, so a restart picks up new ones.
    """
    reader = spark.readStream.schema(
        _infer_feed_schema(spark, folder)
        if name == "quote_feed"
        else INPUT_TABLES[name]
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file, but accepts a glob pattern that matches it.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def _infer_feed_schema(spark: SparkSession, folder: str) -> StructType | str:
    """Infer the feed's extra columns from its files, falling back to the declared schema if no file exists yet."""
    try:
        extra_columns_df = read_feed(spark, folder).drop(*column_names(FEED_SCHEMA))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return INPUT_TABLES["quote_feed"]
    return StructType([*StructType.fromDDL(FEED_SCHEMA), *extra_columns_df.schema])
