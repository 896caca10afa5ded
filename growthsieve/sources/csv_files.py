"""CSV readers. Columns are matched by header name, and an invalid cell becomes null without dropping its row.

Two readers produce the same typed rows. :func:`read_uniform_csv` uses Spark's native reader, for files of
any size that share one header. :func:`split_records` is for archives in which every file has its own
column order, compression and encoding, which the native reader cannot handle and would silently corrupt.
Both keep the non-empty cells under unknown headers in the ``extra_fields`` map.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    row_number,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from growthsieve.execution import broadcast_if_small, materialize
from growthsieve.functions import quoted
from growthsieve.functions.parsing import (
    grouped_number,
    readable_date,
    readable_id,
    readable_number,
)
from growthsieve.schemas import (
    AMOUNTS,
    COMPANY_FIELDS,
    EXTRA_FIELDS,
    EXTRA_HEADER,
    QUOTE_FIELDS,
    QUOTE_VALUES,
    REPORT_MEMBER_FIELDS,
    STATEMENT_DATES,
    STATEMENT_FIELDS,
    require_columns,
)
from growthsieve.sources.csv_blocks import UnreadableFileError, read_blocks

# Strings that represent null in quote exports.
NULL_TOKENS = ("", "NULL", "null", "N/A", "n/a", "NaN")

# Spark options for RFC 4180: a doubled quote is the only escape, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The schema of Spark's `binaryFile` source.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_RECORDS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
_STRING_MAP_TYPE = "map<string, string>"
_REJECT_SCHEMA = pa.schema(
    {"record_number": pa.int64(), "reason": pa.string(), "record": pa.string()}
)


@dataclass(frozen=True)
class CsvLayout:
    """Column mapping and parsing rules for one type of CSV file.

    Attributes:
        headers: Mapping from column name to CSV header.
        required: Columns that must be present, or the file is rejected. Other missing columns are null.
        parsers: Parsers for the non-string columns; they return null for invalid values.
        null_tokens: Values treated as null in a string column.
        encodings: Python codecs to try; the first that decodes the entire file is used.
        keeps_extras: Whether :func:`split_records` collects the cells under unknown headers.
    """

    headers: Mapping[str, str]
    required: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    null_tokens: tuple[str, ...] = ("",)
    encodings: tuple[str, ...] = ("utf-8-sig",)
    keeps_extras: bool = True

    def typed(self, name: str, raw_col: Column) -> Column:
        """Parse a raw string column into the typed column ``name``."""
        if name in self.parsers:
            return self.parsers[name](raw_col).alias(name)
        return when(~raw_col.isin(*self.null_tokens), raw_col).alias(name)


COMPANY_CSV = CsvLayout(COMPANY_FIELDS, required=("code",))
QUOTE_CSV = CsvLayout(
    QUOTE_FIELDS,
    required=("code", "quote_date"),
    parsers={
        "quote_date": readable_date,
        **dict.fromkeys(QUOTE_VALUES, grouped_number),
    },
    null_tokens=NULL_TOKENS,
)
# Two statement layouts: the stored form, which keeps amounts as strings, and the fully typed form.
STORED_STATEMENT_CSV = CsvLayout(
    STATEMENT_FIELDS,
    required=("code",),
    parsers={
        "disclosure_number": readable_id,
        **dict.fromkeys(STATEMENT_DATES, readable_date),
    },
)
STATEMENT_CSV = CsvLayout(
    STATEMENT_FIELDS,
    required=("code",),
    parsers={**STORED_STATEMENT_CSV.parsers, **dict.fromkeys(AMOUNTS, readable_number)},
)
REPORT_CSV = CsvLayout(
    REPORT_MEMBER_FIELDS,
    required=("code", "company_name"),
    encodings=("utf-8-sig", "shift_jis", "cp932", "latin-1"),
    keeps_extras=False,
)


def read_uniform_csv(
    spark: SparkSession,
    path: str | list[str],
    layout: CsvLayout,
    splittable: bool = False,
) -> DataFrame:
    """Read plain or gzip UTF-8 files that share one header. A missing path returns an empty DataFrame.

    Each file is read by one task. Set ``splittable`` only if no cell contains a line break; it lets multiple tasks
    read one large uncompressed file in parallel.
    """
    try:
        reader = spark.read.options(**CSV_DIALECT, recursiveFileLookup=True)
        raw_df = reader.csv(path, multiLine=not splittable, enforceSchema=False)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raw_df = spark.range(0).select(
            *[lit("").alias(header) for header in layout.headers.values()]
        )
    require_columns(raw_df, [layout.headers[name] for name in layout.required], path)
    present_headers = set(raw_df.columns)
    null_col = lit(None).cast("string")
    return raw_df.select(
        *[
            layout.typed(
                name, raw_df[header] if header in present_headers else null_col
            )
            for name, header in layout.headers.items()
        ],
        _build_extra_fields(raw_df.columns, layout).alias(EXTRA_FIELDS),
    )


def _build_extra_fields(headers: list[str], layout: CsvLayout) -> Column:
    """Build a map of the non-empty cells outside the layout, merged with the extra fields our exports store as JSON."""
    json_header = EXTRA_HEADER[EXTRA_FIELDS]
    unknown_headers = [
        header
        for header in headers
        if header not in (json_header, *layout.headers.values())
    ]
    values = [col(quoted(header)) for header in unknown_headers]
    extras = map_from_arrays(lit(unknown_headers), array(*values)).cast(
        _STRING_MAP_TYPE
    )
    extras = map_filter(extras, lambda _, value: value != "")
    if json_header in headers:
        exported_extras = from_json(coalesce(json_header, lit("{}")), _STRING_MAP_TYPE)
        extras = map_concat(
            map_filter(exported_extras, lambda name, _: ~name.isin(unknown_headers)),
            extras,
        )
    return when(size(extras) > 0, extras)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one of our UTF-8 exports as string columns named by their headers. A malformed record raises an error."""
    # No real value matches this null token, so only an unquoted empty cell reads as null and "" stays an empty string.
    strict_options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0null\0",
        "mode": "FAILFAST",
    }
    return spark.read.options(**CSV_DIALECT, **strict_options).csv(path)


def read_files(
    spark: SparkSession, path: str, pattern: str = "*.{csv,csv.gz}"
) -> DataFrame:
    """Read the files under ``path`` as rows of ``file_id``, ``file_name``, ``folder_name`` and ``file_bytes``.

    IDs are assigned from 1 in path order. Only the paths are sorted, not the file contents.
    """
    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    file_id = row_number().over(Window.orderBy("path")).cast("long")
    file_ids = materialize(files.select("path", file_id.alias("file_id")))
    return files.join(broadcast_if_small(file_ids), "path").selectExpr(
        "file_id",
        "split_part(path, '/', -1) AS file_name",
        "split_part(path, '/', -2) AS folder_name",
        "content AS file_bytes",
    )


def split_records(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split ``files`` into one row per record, with a 1-based ``record_number``, plus one row per rejected file.

    An accepted record has a null ``reason`` and string values under the layout's column names. A rejected one, such
    as a blank line, has its raw text in ``record``. Files are split block by block in the task that reads them; all
    type conversion is left to :func:`get_accepted_rows`.
    """
    fields = [
        *((name, pa.string()) for name in layout.headers),
        (EXTRA_FIELDS, pa.map_(pa.string(), pa.string())),
    ]
    schema = pa.schema(
        [("file_id", pa.int64()), ("file_name", pa.string()), *_REJECT_SCHEMA, *fields]
    )

    def to_record_batches(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        combined = pa.concat_tables(
            [schema.empty_table(), *tables], promote_options="default"
        )
        return combined.combine_chunks().to_batches(_RECORDS_PER_BATCH)

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file_id, name, content in (
            file for batch in batches for file in zip(*batch.columns)
        ):
            for chunk in _split_file(name.as_py(), content.as_py(), layout):
                chunk = chunk.append_column("file_id", pa.repeat(file_id, len(chunk)))
                buffer.append(
                    chunk.append_column("file_name", pa.repeat(name, len(chunk)))
                )
                buffered_bytes += buffer[-1].get_total_buffer_size()
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield from to_record_batches(buffer)
                    buffer, buffered_bytes = [], 0
        yield from to_record_batches(buffer)

    return files.select("file_id", "file_name", "file_bytes").mapInArrow(
        split_partition, from_arrow_schema(schema)
    )


def get_accepted_rows(
    records: DataFrame, layout: CsvLayout, *passthrough: str
) -> DataFrame:
    """Return the accepted records from :func:`split_records` as typed rows.

    ``file_id``, ``file_name`` and any ``passthrough`` columns come first.
    """
    columns = [layout.typed(name, col(name)) for name in layout.headers]
    return records.where(col("reason").isNull()).select(
        "file_id", "file_name", *passthrough, *columns, EXTRA_FIELDS
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records from :func:`split_records`. A rejected file has a null ``record_number``."""
    return records.where(col("reason").isNotNull()).select(
        "file_id", "file_name", *_REJECT_SCHEMA.names
    )


def _split_file(
    file_name: str, content: bytes, layout: CsvLayout
) -> Iterator[pa.Table]:
    """Yield the accepted and rejected records of one file, or a single reject if the entire file is invalid."""
    try:
        header, blocks = read_blocks(file_name, content, layout.encodings)
    except UnreadableFileError as error:
        yield _build_rejects_table([(None, str(error), None)])
        return
    if any(layout.headers[column] not in header for column in layout.required):
        yield _build_rejects_table([(None, "missing_columns", ",".join(header))])
        return
    for table, record_numbers, rejects in blocks:
        by_header = dict(
            zip(header, (column.combine_chunks() for column in table.columns))
        )
        columns = {
            column: by_header.pop(source)
            for column, source in layout.headers.items()
            if source in by_header
        }
        if by_header and layout.keeps_extras:
            columns[EXTRA_FIELDS] = _build_non_empty_cell_map(by_header)
        yield pa.table({"record_number": record_numbers, **columns})
        if rejects:
            yield _build_rejects_table(rejects)


def _build_non_empty_cell_map(columns: Mapping[str, pa.Array]) -> pa.MapArray:
    """Build a map of each row's non-empty cells, keyed by column name, or null if there are none."""
    cells = pa.concat_arrays(list(columns.values()))
    non_empty = (
        pc.not_equal(cells, "")
        .to_numpy(zero_copy_only=False)
        .reshape(len(columns), -1)
        .T
    )
    row_idx, col_idx = np.nonzero(non_empty)
    offsets = np.searchsorted(row_idx, np.arange(len(non_empty) + 1)).astype(np.int32)
    offsets = pa.array(offsets, mask=np.append(~non_empty.any(axis=1), False))
    return pa.MapArray.from_arrays(
        offsets,
        pa.array(list(columns)).take(col_idx),
        cells.take(col_idx * len(non_empty) + row_idx),
    )


def _build_rejects_table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_REJECT_SCHEMA)))
