"""Write pages as WARC archives, and read archives back with segmented records reassembled.

A long record is stored as a first segment and ``continuation`` records, which may be in different files. The
reader groups them by origin id, orders them by segment number and validates the declared total length.
Chunked transfer encoding can only be decoded after that, since a segment may end mid-chunk. Only segments are
shuffled; all other records are decoded by the task that reads them.

Archives are parsed once, into an intermediate table. They are written by tasks, and a failed task is simply retried.
"""

import gzip
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    lower,
    md5,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from growthsieve.execution import MAX_BROADCAST_ROWS, materialize_as_parquet
from growthsieve.llm import warc_format
from growthsieve.llm.batches import CHUNK_BYTES, map_chunks, text_or_empty
from growthsieve.operators.skew import salted_lookup_join
from growthsieve.sinks.task_files import FileSeries, write_files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 8 << 20
_PAGES_PER_SLICE = 10_000
# Maps each column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
    "content_type": "content-type",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_SEGMENT_COLUMNS = ("origin_id", "segment", "total_length")


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) under ``path``, which must not exist.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the rows with the smallest id become ``response`` records and the others become ``revisit`` records.
    A null id is never the smallest unless all are null. Identical rows produce identical records. A null url is
    written as ``about:blank``, and characters that are invalid in a URI are percent-encoded. Other columns are
    ignored, and an empty DataFrame produces a directory with no records.

    Each ``part-*.warc.gz`` file holds up to roughly ``file_bytes`` before compression. Following WARC convention, each
    record is a separate gzip member.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(f"segment_bytes must be between 1 and {_MAX_SEGMENT_BYTES}")
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def format_page(page: dict) -> Iterator[bytes]:
        fields = {
            "WARC-Type": "revisit" if page["original"] else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": warc_date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
            ),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Profile": page["original"] and _REVISIT_PROFILE,
            "WARC-Refers-To": page["original"],
            "Page-ID": page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        block = warc_format.format_http_response(page["payload"], chunk_bytes)
        return warc_format.format_records(fields, block, segment_bytes)

    def serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        bytes_written = 0
        for batch in batches:
            records = [
                record for page in batch.to_pylist() for record in format_page(page)
            ]
            *offsets, bytes_written = accumulate(
                map(len, records), initial=bytes_written
            )
            gzip_members = [
                gzip.compress(record, compresslevel=3, mtime=0) for record in records
            ]
            yield [
                [{"number": offset // file_bytes} for offset in offsets],
                gzip_members,
            ]

    schema = "file struct<number: long>, line binary"
    serialized_df = map_chunks(
        _plan_records(pages, min_revisit_bytes),
        serialize_batches,
        schema,
        column="payload",
    )
    write_files(serialized_df, path, lambda number: FileSeries("part", b""), ".warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as one row per logical record, with header fields, ``status`` and ``payload``.

    The payload is the transfer-decoded body for an HTTP response, null for a revisit (see
    :func:`resolve_revisits`), and the block for any other record. A corrupt record is kept, with a null
    payload and a ``problem``. A directory with no records returns no rows. Each file is loaded whole, as stored, into
    the memory of a single task.
    """
    return _decode_payloads(
        reassemble_segments(materialize_as_parquet(read_records(spark, path)))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw records of plain or gzipped archives, without reassembling segments."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for fields, block, error in warc_format.parse_records(file["content"]):
                rows.append(
                    (*map(fields.get, _FIELDS.values()), file["path"], error, block)
                )
                buffered_bytes += len(block or b"") + 100 * len(_FIELDS)
                if buffered_bytes > CHUNK_BYTES:
                    yield [*map(list, zip(*rows))]
                    rows, buffered_bytes = [], 0
        if rows:
            yield [*map(list, zip(*rows))]

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = ", ".join(
        [*(f"{name} string" for name in (*_FIELDS, "file", "problem")), "block binary"]
    )
    column_types = {
        "page_id": "long",
        "segment": "int",
        "total_length": "long",
        "captured_at": "timestamp",
    }
    records = map_chunks(files_df, parse_files, schema, column="content")
    return records.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Reassemble the segments from :func:`read_records` into whole records; unsegmented records pass through.

    Segments may come in any order and from any file. A record is returned once per copy of its first segment, and
    duplicates of later segments are ignored. Its ``problem`` is ``conflicting_segments`` if a segment number has two
    different blocks, ``missing_segments`` if a segment or the declared length is missing, and ``wrong_total_length``
    if the block lengths do not sum to the declared length.
    """
    header_cols = [
        name
        for name in records.columns
        if name not in (*_SEGMENT_COLUMNS, "record_id", "problem", "block")
    ]
    is_first = col("segment") == 1
    num_segments = size("parts")
    # Spark has no concat_ws for binary values, but it concatenates strings without validating their bytes.
    block = concat_ws("", col("parts.bytes")).cast("binary")
    error = (
        when(
            size(array_distinct("parts.segment")) < num_segments, "conflicting_segments"
        )
        .when(
            col("total").isNull()
            | (col("parts.segment") != sequence(lit(1), num_segments)),
            "missing_segments",
        )
        .when(length(block) != col("total"), "wrong_total_length")
    )
    valid_segment = when(
        col("problem").isNull(),
        struct("segment", col("block").cast("string").alias("bytes")),
    )
    reassembled_df = (
        records.filter(col("segment").isNotNull())
        .groupBy(coalesce("origin_id", "record_id").alias("record_id"))
        .agg(
            sort_array(collect_set(valid_segment)).alias("parts"),
            F.min(when(is_first, struct(*header_cols))).alias("header"),
            greatest(count_if(is_first), lit(1)).alias("copies"),
            F.max("total_length").alias("total"),
        )
        .select(
            "record_id",
            "header.*",
            error.alias("problem"),
            when(error.isNull(), block).alias("block"),
            "copies",
        )
        .withColumn("copies", explode(sequence(lit(1), "copies")))
    )
    return (
        records.filter(col("segment").isNull())
        .drop(*_SEGMENT_COLUMNS)
        .unionByName(reassembled_df.drop("copies"))
    )


def resolve_revisits(
    captures: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the response that each revisit refers to.

    It is null for other records and when that response is missing. ``captures`` is scanned more than once and the
    ``columns`` are shuffled, so prune it to what is needed and materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses_df = (
        captures.filter(
            (col("record_type") == "response") & col("record_id").isNotNull()
        )
        .select(
            col("record_id").alias("refers_to_record"),
            struct(*columns).alias("original"),
        )
        .dropDuplicates(["refers_to_record"])
    )
    captures = captures.drop("original")
    resolved_df = salted_lookup_join(
        captures.filter(is_revisit),
        responses_df,
        ["refers_to_record"],
        "record_id",
        "left",
        100,
    )
    return captures.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``record_id`` and either a ``payload`` or the id of its ``original``.

    The aggregation groups digests rather than payloads. Duplicate digests are joined back with a broadcast join if
    there are few enough, and otherwise with a salted join that spreads the copies of a frequent payload across tasks.
    """
    payload = text_or_empty("html").cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    ).withColumn("digest", sha2("payload", 256))
    pages = pages.withColumn(
        "record_id",
        regexp_replace(
            record_hash,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        ),
    )
    can_be_original = col("page_id").isNotNull() & (
        length("payload") >= min_revisit_bytes
    )
    first_page = F.min(when(can_be_original, struct("page_id", "record_id"))).alias(
        "first"
    )
    duplicates_df = materialize_as_parquet(
        pages.groupBy("digest")
        .agg(first_page, count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    if duplicates_df.count() <= MAX_BROADCAST_ROWS:
        joined_df = pages.join(broadcast(duplicates_df), "digest", "left")
    else:
        joined_df = salted_lookup_join(
            pages,
            duplicates_df,
            ["digest"],
            "record_id",
            "left",
            _PAGES_PER_SLICE,
            counted_in="copies",
        )
    original_id = when(
        ~col("page_id").eqNullSafe(col("first.page_id")), col("first.record_id")
    )
    stored_payload = when(original_id.isNull(), col("payload"))
    return joined_df.withColumns(
        {"original": original_id, "payload": stored_payload}
    ).drop("first", "copies")


def _decode_payloads(records: DataFrame) -> DataFrame:
    is_http = (col("record_type") == "response") & lower("content_type").startswith(
        "application/http"
    )
    blocks_df = records.select(
        struct(*records.drop("block", "problem").columns).alias("header"),
        is_http.alias("is_http"),
        when(~col("record_type").eqNullSafe("revisit"), col("block")).alias("block"),
        "problem",
    )

    def decode_record(is_http: bool, block: bytes | None, error: str | None) -> tuple:
        if block is None or not is_http:
            return None, block, error
        try:
            return *warc_format.parse_http_response(block), None
        except ValueError as exc:
            return None, None, str(exc)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            decoded = map(
                decode_record,
                *(batch[name].to_pylist() for name in ("is_http", "block", "problem")),
            )
            yield [*batch["header"].flatten(), *map(list, zip(*decoded))]

    decoded_schema = StructType.fromDDL("status int, payload binary, problem string")
    return map_chunks(
        blocks_df,
        decode_batches,
        StructType([*blocks_df.schema["header"].dataType, *decoded_schema]),
        column="block",
    )
