"""Parse an archived CSV file into records, one block at a time.

The file is decompressed twice as a stream. The first pass only validates that it can be fully decompressed and
decoded, so a file with a corrupt tail yields no rows. The second passes blocks of complete lines to Arrow's CSV
reader. Beyond the compressed bytes, memory use is one block plus one record, regardless of the uncompressed size.
"""

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple, TextIO

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv

BLOCK_CHARS = 1 << 20
# A record with a quote still open past this limit is treated as corrupt, and only a leading excerpt is kept.
MAX_QUOTED_CHARS, _EXCERPT_CHARS = 32 << 20, 1000

# Record number (1-based, excluding the header), rejection reason and raw text.
RejectedRecord = tuple[int, str, str]


class UnreadableFileError(Exception):
    """Raised when a file cannot be fully read. The message is ``broken_gzip`` or ``wrong_encoding``."""


class CsvBlock(NamedTuple):
    """The ``cells`` and record ``numbers`` of records matching the header's field count, plus the ``rejects``."""

    cells: pa.Table
    numbers: np.ndarray
    rejects: list[RejectedRecord]


def read_blocks(
    file_name: str, content: bytes, encodings: Iterable[str]
) -> tuple[list[str], Iterator[CsvBlock]]:
    """Return the header and an iterator of record blocks, using the first encoding that decodes the whole file."""
    stream = _open_text(
        file_name, content, _detect_encoding(file_name, content, encodings)
    )
    first_block = _read_lines(stream, BLOCK_CHARS)
    header = next(_parse_csv_records(first_block), [])
    return header, _iter_blocks(first_block, stream, len(header))


def _open_text(file_name: str, content: bytes, encoding: str) -> TextIO:
    stream = io.BytesIO(content)
    return io.TextIOWrapper(
        gzip.GzipFile(fileobj=stream) if file_name.endswith(".gz") else stream,
        encoding,
        newline="",
    )


def _detect_encoding(file_name: str, content: bytes, encodings: Iterable[str]) -> str:
    def validate_encoding(encoding: str) -> str:
        stream = _open_text(file_name, content, encoding)
        while stream.read(BLOCK_CHARS):
            continue
        return encoding

    try:
        for encoding in encodings:
            with suppress(UnicodeDecodeError):
                return validate_encoding(encoding)
        # Any byte sequence is valid Latin-1, so this fails only if the gzip stream is corrupt.
        validate_encoding("latin-1")
    except (OSError, EOFError, zlib.error) as error:
        raise UnreadableFileError("broken_gzip") from error
    raise UnreadableFileError("wrong_encoding")


def _read_lines(stream: TextIO, num_chars: int) -> str:
    return stream.read(num_chars) + stream.readline()


def _iter_blocks(text: str, stream: TextIO, num_columns: int) -> Iterator[CsvBlock]:
    """Yield blocks, skipping each one's first record: the header, a placeholder, or the tail of an oversized record."""
    record_offset = 0
    while True:
        (cells, record_numbers, rejects), num_complete, partial_record = _parse_block(
            text, num_columns
        )
        next_text = _read_lines(stream, max(BLOCK_CHARS, len(partial_record)))
        if (
            partial_record
            and num_complete
            and (not next_text or len(partial_record) > MAX_QUOTED_CHARS)
        ):
            reason, raw_text = (
                ("record_too_long", partial_record[:_EXCERPT_CHARS])
                if next_text
                else ("unclosed_quote", partial_record)
            )
            rejects.append((num_complete, reason, raw_text))
            text = '"' + next_text
            num_complete = num_complete + 1
        else:
            text = (
                f"x\n{partial_record}{next_text}" if num_complete else '"' + next_text
            )
        rejects = [
            (record_offset + number, *rest) for number, *rest in rejects if number
        ]
        yield CsvBlock(
            cells.filter(record_numbers > 0),
            record_offset + record_numbers[record_numbers > 0],
            rejects,
        )
        if not next_text:
            return
        record_offset += max(num_complete - 1, 0)


def _parse_block(text: str, num_columns: int) -> tuple[CsvBlock, int, str]:
    """Return the complete records (numbered from 0), their count, and any trailing record with an unclosed quote."""
    # Append a sentinel line with too many fields. It is always rejected, alone or as the end of an unclosed quote.
    sentinel = 'x"' + "," * num_columns
    suffix, rejects = sentinel if text.endswith(("\n", "\r")) else f"\n{sentinel}", []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        rejects.append((row.number - 1, "wrong_field_count", row.text))
        return "skip"

    data = (text + suffix).encode()
    column_names = [str(index) for index in range(num_columns)]
    cells = arrow_csv.read_csv(
        pa.BufferReader(data),
        arrow_csv.ReadOptions(
            column_names=column_names,
            use_threads=False,
            block_size=min(len(data) + 1, 1 << 30),
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True,
            ignore_empty_lines=False,
            invalid_row_handler=handle_invalid_row,
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    num_complete, _, last_record = rejects.pop()
    record_numbers = np.delete(
        np.arange(num_complete), [number for number, _, _ in rejects]
    )
    # Arrow parses a blank line as a record of empty fields, so the two are indistinguishable in its output.
    if any(newline_pair in text for newline_pair in ("\n\n", "\n\r", "\r\r")):
        blank_numbers = [
            number
            for number, record in enumerate(_parse_csv_records(text))
            if not record
        ]
        rejects += [(number, "blank_line", "") for number in blank_numbers]
        non_blank_mask = ~np.isin(record_numbers, blank_numbers)
        cells = cells.filter(non_blank_mask)
        record_numbers = record_numbers[non_blank_mask]
    return (
        CsvBlock(cells, record_numbers, rejects),
        num_complete,
        "" if last_record == sentinel else last_record.removesuffix(suffix),
    )


def _parse_csv_records(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return csv.reader(io.StringIO(text, newline=""))
