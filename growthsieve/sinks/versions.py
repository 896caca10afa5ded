"""Atomic writes on any Hadoop-compatible file system.

Spark's overwrite mode deletes the old data first, so a job that fails midway leaves nothing to read.
Here each write goes to a new ``version=<n>`` subdirectory and is committed by a small ``_commits/<n>.*`` file. No
data files are renamed, so this also works on object stores. Each directory supports only one writer at a time.

The highest-numbered commit file is a JSON manifest whose ``live`` list names the subdirectories in the current
snapshot, so other tools can read them without this library. A read lists the commit files once and opens only that one.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from growthsieve.sinks.files import FileSystemClient

# Write modes: full overwrite, append, and partition overwrite.
REPLACE = "replace"
APPEND = "append"
PARTITIONS = "partitions"
VERSION_COLUMN = "version"

# Directories of the versions started by this process. Nothing outside them is ever deleted.
_OWN_VERSIONS: set[str] = set()


@dataclass(frozen=True, order=True)
class Version:
    """Metadata for a single write. The ``label`` lets a job identify its own writes on a rerun."""

    number: int
    path: str
    mode: str
    label: str


@dataclass(frozen=True)
class Manifest:
    """A point-in-time snapshot of a versioned directory.

    Attributes:
        versions: The committed versions starting with the last full overwrite, oldest first.
        live: The subdirectories in the snapshot.
        replaced: The individually overwritten partitions, tracked only until the first full overwrite.
        properties: Metadata recorded by writers since the last full overwrite.
    """

    versions: list[Version]
    live: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)
    properties: dict = field(default_factory=dict)

    @property
    def base(self) -> Version | None:
        """The last full overwrite, if any."""
        return (
            self.versions[0]
            if self.versions and self.versions[0].mode == REPLACE
            else None
        )


class VersionedFolder:
    """A directory of numbered versions and their commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.files = FileSystemClient(spark, path)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        commit_name_parts = (
            name.split(".", 2) for name in self.files.children(f"{self.path}/_commits")
        )
        return sorted(
            self._version(int(number), mode, "".join(label))
            for number, mode, *label in commit_name_parts
        )

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return max(self.versions(), default=None)

    def begin(self, mode: str = REPLACE, label: str = "") -> Version:
        """Allocate the next version, skipping numbers used by uncommitted writes, which are never read."""
        version = self._version(max(self._used_numbers(), default=0) + 1, mode, label)
        _OWN_VERSIONS.add(version.path)
        return version

    def commit(
        self,
        version: Version,
        replaced: Collection[str] = (),
        properties: Mapping | None = None,
    ) -> None:
        """Commit a fully written version. A partition overwrite supersedes only the ``replaced`` partitions."""
        previous = Manifest([version]) if version.mode == REPLACE else self.manifest()
        version_dir = _format_version_dir(version.number)
        live = [*previous.live, version_dir]
        if version.mode == PARTITIONS:
            retained = [
                (name, number)
                for name, number in self.partitions(previous.live)
                if name not in replaced
            ]
            live = [
                f"{_format_version_dir(number)}/{name}"
                for name, number in sorted(retained + self.partitions([version_dir]))
            ]
        commit_data = {
            "live": live,
            "replaced": (
                [] if previous.base else sorted({*previous.replaced, *replaced})
            ),
            "properties": {**previous.properties, **(properties or {})},
        }
        temp_path = f"{version.path}/_commit"
        self.files.write(
            temp_path, json.dumps(commit_data, ensure_ascii=False).encode()
        )
        self.files.make_folder(f"{self.path}/_commits")
        self.files.rename(temp_path, self._commit_file(version))

    @contextmanager
    def writing(self, mode: str = REPLACE, label: str = "") -> Iterator[str]:
        """Yield the path of a new version and commit it if the context exits without an exception."""
        version = self.begin(mode, label)
        yield version.path
        self.commit(version)

    def manifest(self) -> Manifest:
        """Load the manifest of the current snapshot."""
        versions = self.versions()
        base_index = max(
            (
                index
                for index, version in enumerate(versions)
                if version.mode == REPLACE
            ),
            default=0,
        )
        commit_data = (
            json.loads(self.files.read(self._commit_file(versions[-1])))
            if versions
            else {}
        )
        return Manifest(versions[base_index:], **commit_data)

    def live_paths(self) -> list[str]:
        """Return the paths of the directories in the current snapshot."""
        return [f"{self.path}/{subdir}" for subdir in self.manifest().live]

    def partitions(self, subdirs: Collection[str]) -> list[tuple[str, int]]:
        """Return the name and version number of each partition directory listed in or located under ``subdirs``."""
        partitions = []
        for subdir in subdirs:
            version_dir, _, partition = subdir.partition("/")
            names = (
                [partition]
                if partition
                else self.files.children(f"{self.path}/{version_dir}")
            )
            partitions += [
                (name, _parse_version_number(version_dir))
                for name in names
                if "=" in name
            ]
        return sorted(partitions)

    def superseded_paths(self) -> list[str]:
        """Return the unreferenced directories: overwritten versions and partitions, and abandoned writes."""
        return [path for _, path in self._superseded()]

    def remove_superseded(self) -> list[str]:
        """Delete the :meth:`superseded_paths` written by this process and return the remaining ones.

        This invalidates DataFrames that were read before those paths were superseded.
        """
        remaining_paths = []
        for version_path, path in self._superseded():
            if version_path in _OWN_VERSIONS:
                self.files.remove(path)
            else:
                remaining_paths.append(path)
        return remaining_paths

    def _superseded(self) -> list[tuple[str, str]]:
        """Return (version path, superseded path) pairs. Skips current and later versions, which may be in use."""
        manifest, superseded = self.manifest(), []
        current_number = manifest.versions[-1].number if manifest.versions else 0
        live = set(manifest.live)
        live_version_dirs = {subdir.partition("/")[0] for subdir in manifest.live}
        for name in (
            _format_version_dir(number)
            for number in sorted(self._used_numbers())
            if number < current_number
        ):
            subdirs = [name]
            if name in live_version_dirs and name not in live:
                subdirs = [
                    f"{name}/{partition}" for partition, _ in self.partitions([name])
                ]
            superseded += [
                (f"{self.path}/{name}", f"{self.path}/{subdir}")
                for subdir in subdirs
                if subdir not in live
            ]
        return superseded

    def _used_numbers(self) -> list[int]:
        return [
            _parse_version_number(name)
            for name in self.files.children(self.path)
            if name.startswith(f"{VERSION_COLUMN}=")
        ]

    def _commit_file(self, version: Version) -> str:
        return f"{self.path}/_commits/{version.number}.{version.mode}.{version.label}".rstrip(
            "."
        )

    def _version(self, number: int, mode: str, label: str) -> Version:
        return Version(
            number, f"{self.path}/{_format_version_dir(number)}", mode, label
        )


def _format_version_dir(number: int) -> str:
    return f"{VERSION_COLUMN}={number}"


def _parse_version_number(name: str) -> int:
    return int(name.partition("=")[2])
