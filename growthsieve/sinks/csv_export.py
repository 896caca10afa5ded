"""CSV exports in UTF-8 and, for spreadsheet users on Japanese Windows, in Shift_JIS.

Each output is a directory of files, each with a header, to be read in file name order. Records are serialized and
encoded by column expressions, and :mod:`~growthsieve.sinks.task_files` writes any number of outputs in one job.
"""

import csv
import io
import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    struct,
    translate,
    xxhash64,
)

from growthsieve.execution import in_order, materialize, get_shuffle_partitions
from growthsieve.functions import quoted
from growthsieve.sinks.files import FileSystemClient
from growthsieve.sinks.task_files import FileSeries, write_files

UTF_8 = "UTF-8"
SHIFT_JIS = "Shift_JIS"
WINDOWS_31J = "windows-31j"
PYTHON_CODECS = {UTF_8: "utf-8", SHIFT_JIS: "shift_jis", WINDOWS_31J: "cp932"}
# Characters that Spark escapes as %XX in partition directory names, and its placeholder for an empty value.
ESCAPED_IN_FOLDERS, _NO_VALUE = (
    r"""[\x00-\x1F\x7F"#%'*/:=?\\{\[\]^]""",
    "__HIVE_DEFAULT_PARTITION__",
)
# Matches the file names generated by this module. No other files are ever overwritten.
_OWN_FILE = re.compile(r"(part|undated|\+?[0-9]+-[0-9]{2}-[0-9]{2})-([0-9]{6})\.csv")

# Spark needs these settings to accept Japanese encodings and replace unmappable characters with "?".
_ENCODING_SETTINGS = (
    "spark.sql.legacy.javaCharsets",
    "spark.sql.legacy.codingErrorAction",
)
_ENCODING_LOCK = threading.RLock()

# Java's Shift_JIS silently converts the yen sign and the overline to "\" and "~", and maps the em dash
# to the code that Windows and most other software decode as the horizontal bar.
_YEN_SIGN = "¥"
_OVERLINE = "‾"
_EM_DASH = "—"
_HORIZONTAL_BAR = "―"
_BEFORE_SHIFT_JIS = (
    _YEN_SIGN + _OVERLINE + _EM_DASH + _HORIZONTAL_BAR,
    "???" + _EM_DASH,
)


@dataclass(frozen=True)
class CsvOutput:
    """A DataFrame to export as CSV. Nested values are written as JSON, and Japanese encodings use CRLF line endings.

    Attributes:
        place: Output directory, relative to the export root.
        headers: Mapping of column name to CSV header, for columns that are renamed on export.
    """

    place: str
    rows: DataFrame
    headers: Mapping[str, str] = field(default_factory=dict)
    encoding: str = UTF_8

    def header(self, without: str | None = None) -> bytes:
        """Return the encoded header line, excluding the ``without`` column if given."""
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            self.headers.get(name, name)
            for name in self.rows.columns
            if name != without
        )
        text = buffer.getvalue().removesuffix("\r\n") + self._line_end
        return text.encode(PYTHON_CODECS[self.encoding], errors="replace")

    def line(self, without: str | None = None) -> Column:
        """Return a binary column holding each row's CSV record. Line breaks within cells are preserved."""
        cells = ", ".join(
            _csv_cell_sql(name, dtype, self.encoding)
            for name, dtype in self.rows.dtypes
            if name != without
        )
        record = concat(expr(f"concat_ws(',', {cells})"), lit(self._line_end))
        return (
            record.cast("binary")
            if self.encoding == UTF_8
            else encode(record, self.encoding)
        ).alias("line")

    @property
    def _line_end(self) -> str:
        return "\n" if self.encoding == UTF_8 else "\r\n"


@contextmanager
def japanese_encodings(spark: SparkSession) -> Iterator[None]:
    """Enable Shift_JIS and Windows-31J for actions run inside the block, then restore the session config."""
    with _ENCODING_LOCK:
        original_conf = {
            setting: spark.conf.get(setting) for setting in _ENCODING_SETTINGS
        }
        try:
            for setting in _ENCODING_SETTINGS:
                spark.conf.set(setting, "true")
            yield
        finally:
            for setting, value in original_conf.items():
                spark.conf.set(setting, value)


def write_csv(root: str, *outputs: CsvOutput) -> None:
    """Overwrite each output directory with its rows, preserving row order and writing one file per partition.

    A directory can be overwritten repeatedly. New files replace the old ones once all are complete, and stale files
    are truncated to the header. An empty output gets a single header-only file. If a write is interrupted,
    rerunning it completes the output.
    """
    with _encoding_context(outputs):
        line_dfs = [
            output.rows.select(_file(i, lit("part")), output.line())
            for i, output in enumerate(outputs)
        ]
        _overwrite_output_dirs(
            root, outputs, reduce(DataFrame.union, line_dfs), prefixes=("",)
        )


def write_daily_csv(
    root: str,
    output: CsvOutput,
    order: Sequence[str],
    periods: Sequence[str] | None = None,
    presorted: DataFrame | None = None,
) -> None:
    """Write like :func:`write_csv`, with separate files per day, sorted by ``order``, whose first column is a date.

    If ``periods`` is given (e.g. ``2025-05-14`` or ``2025-04``), the input must be the complete data for those days
    and months. Files for other periods are left untouched.

    ``presorted`` holds rows for additional days, read directly from non-overlapping files already sorted by
    ``order``. These rows are written by the tasks that read them, without a shuffle or a sort.
    """
    date_stem = coalesce(col(order[0]).cast("string"), lit("undated"))
    with _encoding_context([output]):
        lines = in_order(output.rows, *order).select(_file(0, date_stem), output.line())
        if presorted is not None:
            split_id = xxhash64(input_file_name(), input_file_block_start())
            sort_key = struct(*order).alias("rank")
            presorted_lines = presorted.select(
                _file(0, date_stem).withField("split", split_id).alias("file"),
                output.line(),
                sort_key,
            )
            lines = lines.unionByName(presorted_lines, allowMissingColumns=True)
        _overwrite_output_dirs(
            root, [output], lines, ("",) if periods is None else tuple(periods)
        )


def write_csv_folders(
    root: str,
    outputs: Sequence[CsvOutput],
    folder: str,
    order: Sequence[str],
    all_folders: DataFrame | None = None,
) -> None:
    """Write outputs under a new ``root`` in a single write, each partitioned by the ``folder`` column.

    Each output is sorted by the columns of ``order`` that it contains, and large partitions are split across tasks.
    Every value in ``all_folders`` gets a partition directory in every output, with a header-only file if it is empty.
    """
    spark = outputs[0].rows.sparkSession
    with _encoding_context(outputs):
        line_dfs = []
        for i, output in enumerate(outputs):
            sort_keys = [name for name in order if name in output.rows.columns]
            line_dfs.append(
                output.rows.select(
                    folder,
                    lit(i).alias("output"),
                    *sort_keys,
                    output.line(without=folder),
                )
            )
        if all_folders is not None:
            output_index = explode(lit(list(range(len(outputs))))).alias("output")
            line_dfs.append(
                all_folders.select(folder, output_index, lit(b"").alias("line"))
            )
        lines = materialize(
            reduce(
                lambda acc, df: acc.unionByName(df, allowMissingColumns=True), line_dfs
            )
        )
        sort_keys = [folder, "output", *order]
        lines = lines.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        file_key = struct("output", coalesce(folder, lit("")).alias("value"))
        _write(root, outputs, lines.withColumn("file", file_key), folder)


def round_trip_encoding(text: Column, encoding: str) -> Column:
    """Encode and decode ``text`` to match how other software would read it. Requires :func:`japanese_encodings`."""
    if encoding != SHIFT_JIS:
        return decode(encode(text, encoding), encoding)
    decoded = decode(encode(translate(text, *_BEFORE_SHIFT_JIS), encoding), encoding)
    return translate(decoded, _EM_DASH, _HORIZONTAL_BAR)


def _overwrite_output_dirs(
    root: str, outputs: Sequence[CsvOutput], lines: DataFrame, prefixes: tuple[str, ...]
) -> None:
    """Write ``lines``, then truncate stale files whose names start with one of ``prefixes`` to just the header."""
    spark, header_only_files = lines.sparkSession, []
    fs = FileSystemClient(spark, root)
    existing_matches = [
        list(map(_OWN_FILE.fullmatch, fs.children(f"{root}/{output.place}")))
        for output in outputs
    ]
    written_counts = Counter(
        path.rpartition("-")[0] for (path,) in _write(root, outputs, lines).collect()
    )
    written_dirs = {series.rpartition("/")[0] for series in written_counts}
    for i, (output, matches) in enumerate(zip(outputs, existing_matches)):
        existing_counts = dict(
            sorted(
                (m[1], int(m[2]) + 1)
                for m in matches
                if m and m[1].startswith(prefixes)
            )
        )
        for stem, num_files in (
            existing_counts
            if any(matches) or output.place in written_dirs
            else {"part": 1}
        ).items():
            first_stale = written_counts[f"{output.place}/{stem}"]
            header_only_files += [
                (i, stem, first_stale, str(file_index))
                for file_index in range(first_stale, num_files)
            ]
    if header_only_files:
        header_only_df = spark.createDataFrame(
            pa.table(
                [*map(list, zip(*header_only_files))],
                ["output", "stem", "first", "value"],
            )
        )
        _write(
            root, outputs, header_only_df.selectExpr("struct(*) AS file", "X'' AS line")
        )


def _write(
    root: str, outputs: Sequence[CsvOutput], lines: DataFrame, folder: str | None = None
) -> DataFrame:
    output_dirs = [output.place for output in outputs]
    headers = [output.header(without=folder) for output in outputs]

    def build_file_series(
        output: int, stem: str = "part", value: str = "", first: int = 0, split: int = 0
    ) -> FileSeries:
        escaped = (
            re.sub(ESCAPED_IN_FOLDERS, lambda m: f"%{ord(m[0]):02X}", value)
            or _NO_VALUE
        )
        partition_dir = f"{folder}={escaped}/" if folder else ""
        return FileSeries(
            f"{output_dirs[output]}/{partition_dir}{stem}", headers[output], first
        )

    return write_files(lines, root, build_file_series, ".csv")


def _encoding_context(outputs: Sequence[CsvOutput]) -> AbstractContextManager:
    all_utf8 = all(output.encoding == UTF_8 for output in outputs)
    return (
        nullcontext() if all_utf8 else japanese_encodings(outputs[0].rows.sparkSession)
    )


def _file(output: int, stem: Column) -> Column:
    """Build the struct that identifies a line's file series. A new ``split`` starts another file in the same series."""
    return struct(
        lit(output).alias("output"), stem.alias("stem"), lit(0).alias("split")
    ).alias("file")


def _csv_cell_sql(name: str, sql_type: str, encoding: str) -> str:
    """Build SQL for a CSV cell, quoted if empty or containing a comma, quote or line break. Nulls are left blank."""
    column = quoted(name)
    if sql_type == "double":
        # Avoid scientific notation for whole numbers: 12345678901 rather than 1.2345678901E10.
        text = f"if(abs({column}) < 1e18 AND {column} = rint({column}), string(bigint({column})), string({column}))"
    elif sql_type.startswith("string"):
        needs_quotes = " OR ".join(
            [
                f"{column} = ''",
                *(f"contains({column}, chr({ord(char)}))" for char in '",\r\n'),
            ]
        )
        text = _normalize_for_encoding(
            f"if({needs_quotes}, {_quote_sql(column)}, {column})", encoding
        )
    elif sql_type.startswith(("map", "array", "struct", "variant")):
        text = _normalize_for_encoding(_quote_sql(f"to_json({column})"), encoding)
    else:
        text = f"hex({column})" if sql_type == "binary" else f"string({column})"
    return f"coalesce({text}, '')"


def _quote_sql(text: str) -> str:
    return f"""concat('"', replace({text}, '"', '""'), '"')"""


def _normalize_for_encoding(text: str, encoding: str) -> str:
    return (
        "translate({}, '{}', '{}')".format(text, *_BEFORE_SHIFT_JIS)
        if encoding == SHIFT_JIS
        else text
    )
