"""Write and commit files directly from Spark tasks, with caller-defined file names.

Spark's built-in writers generate their own file names and use one format per job. Here a single job can write any
number of files with different headers, and the names are deterministic. The driver never handles the files.

The first stage writes temporary files. The second moves those from successful tasks to their final paths, so failed,
lost or speculative tasks publish nothing, and readers see either the complete file or its previous version. Tasks
access storage through Arrow, which supports local and mounted directories, HDFS, S3, Google Cloud Storage and Azure,
and reads credentials from the executor environment.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, format_string, lit, row_number
from pyspark.sql.types import StructType

from growthsieve.execution import materialize, repartition_by_keys
from growthsieve.sinks.files import FileSystemClient

_TEMP_FILE_SCHEMA = "stem string, first long, order long, draft string"
# On other file systems a move is a copy, so it is worth distributing across all tasks.
_RENAME_CAPABLE_SCHEMES = ("file:", "hdfs:", "viewfs:")


class FileSeries(NamedTuple):
    """A numbered sequence of files that share a path prefix (``stem``) and a ``header``."""

    stem: str
    header: bytes
    first_number: int = 0


def write_files(
    lines: DataFrame, root: str, describe: Callable[..., FileSeries], ending: str
) -> DataFrame:
    """Write files named ``<stem>-<number><ending>`` under ``root`` and return the ``path`` of each.

    ``lines`` must have a struct column ``file`` with no nulls and a binary column ``line``. Consecutive rows in a
    partition with the same ``file`` value are written to one file. ``describe`` maps the struct's fields to that
    file's series. Files in a series are numbered consecutively in row order. If a ``rank`` column is present, its
    value in each file's first row takes precedence over row order.
    """
    lines = lines.select(
        "file", "line", "rank" if "rank" in lines.columns else lit(0).alias("rank")
    )
    fs_client = FileSystemClient(lines.sparkSession, root)
    temp_dir = f"_drafts-{uuid.uuid4().hex}"
    # Hadoop and Arrow use different URI schemes for S3.
    uri = re.sub("^s3[an]:", "s3:", fs_client.uri(root))

    def write_temp_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), partition_id, temp_files, ranks = (
            FileSystem.from_uri(uri),
            TaskContext.get().partitionId(),
            [],
            [],
        )
        for file_key, chunks in groupby(_iter_file_chunks(batches), itemgetter(0)):
            (stem, header, first_number), temp_path = (
                describe(**file_key),
                f"{base_path}/{temp_dir}/{uuid.uuid4().hex}",
            )
            _, first_chunk, rank = next(chunks)
            ranks.append(rank)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.writelines([header, first_chunk])
                stream.writelines(map(itemgetter(1), chunks))
            temp_files.append(
                {
                    "stem": stem,
                    "first": first_number,
                    "order": partition_id << 32 | len(temp_files),
                    "draft": temp_path,
                }
            )
        if temp_files:
            yield pa.RecordBatch.from_pylist(temp_files).append_column(
                "rank", pa.concat_arrays(ranks)
            )

    def commit_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                _move(fs, row["draft"], f"{base_path}/{row['path']}")
            yield batch.select(["path"])

    fs_client.make_folder(f"{root}/{temp_dir}")
    try:
        temp_files_df = lines.mapInArrow(
            write_temp_files,
            StructType.fromDDL(_TEMP_FILE_SCHEMA).add(
                lines.schema.toNullable()["rank"]
            ),
        )
        file_number = (
            col("first")
            + row_number().over(Window.partitionBy("stem").orderBy("rank", "order"))
            - 1
        )
        paths_df = temp_files_df.select(
            format_string("%s-%06d%s", "stem", file_number, lit(ending)).alias("path"),
            "draft",
        )
        if not uri.startswith(_RENAME_CAPABLE_SCHEMES):
            paths_df = repartition_by_keys(paths_df, "path")
        return materialize(paths_df.mapInArrow(commit_files, "path string"))
    finally:
        fs_client.remove(f"{root}/{temp_dir}")


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Buffer, pa.Array]]:
    """Yield each consecutive chunk of a file's lines with its first rank, as a zero-copy slice of the Arrow buffer."""
    for batch in filter(len, batches):
        file_keys, lines = batch["file"], batch["line"].cast(pa.large_binary())
        change_masks = [
            pc.not_equal(field[1:], field[:-1]).to_numpy(zero_copy_only=False)
            for field in file_keys.flatten()
        ]
        _, offsets, data = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
        for start, end in pairwise(
            [0, *np.flatnonzero(np.any(change_masks, axis=0)) + 1, len(batch)]
        ):
            yield file_keys[start].as_py(), data[offsets[start] : offsets[end]], batch[
                "rank"
            ].take([start])


def _move(fs: FileSystem, source: str, target: str) -> None:
    fs.create_dir(posixpath.dirname(target))
    try:
        fs.move(source, target)
    except OSError:
        moved_by_previous_attempt = (
            fs.get_file_info(target).is_file and not fs.get_file_info(source).is_file
        )
        if not moved_by_previous_attempt:
            raise
