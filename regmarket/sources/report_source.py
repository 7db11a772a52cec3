"""Report workbooks as a Spark data source, for batch and streaming reads.

After ``spark.dataSource.register(ReportWorkbooks)``,
``spark.read.format("report_workbooks").load(folder)`` gives one row per printed
cell: path, row_no and col_no (both from 1), value, and for a file that cannot
be read a single row with the error. ``spark.readStream`` gives the same rows as
the files land. Zero-byte files are read like any other, unlike with Spark's
binary-file source. Options:

- ``glob`` (``*.xlsx``): the names to read, case-sensitive
- ``recursive`` (``true``): whether to read subfolders
- ``settle_seconds`` (0): a stream leaves files alone until they are this old

A stream remembers the time and path of the last file it took, so its checkpoint
stays small and no file is read twice after a restart. Files must therefore land
with the current time; ``settle_seconds`` covers writers whose clocks differ.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from regmarket.sources.workbooks import WorkbookError, read_cells

LEAST_BYTES_PER_TASK = 256 * 1024
MOST_TASKS = 10_000


@dataclass(frozen=True)
class ReportFile:
    """A file of the listing; ``path`` is the one shown in the table."""

    time: int
    path: str
    length: int


class ReportFolder:
    """The report files of a folder in any store that Arrow can reach."""

    def __init__(self, options: dict[str, str]):
        self.location = options["path"]
        self.glob = options.get("glob", "*.xlsx")
        self.recursive = str(options.get("recursive", "true")).lower() == "true"
        self.settle = float(options.get("settle_seconds", 0))

    def _store(self) -> tuple[fs.FileSystem, str, str]:
        """The file system, the folder in it, and what precedes a file's place in its path."""
        if self.location.startswith("file:") or "://" not in self.location:
            return fs.LocalFileSystem(), "/" + self.location.removeprefix("file:").strip("/"), "file:"
        store, folder = fs.FileSystem.from_uri(self.location)
        return store, folder, self.location[:self.location.rindex(folder.strip("/"))].rstrip("/") + "/"

    def files(self, settled: bool = False) -> list[ReportFile]:
        """All matching files by modification time."""
        store, folder, prefix = self._store()
        until = time.time_ns() - int(self.settle * 1e9) if settled and self.settle else None
        found = [ReportFile(int(one.mtime_ns or 0), prefix + one.path, one.size or 0)
                 for one in store.get_file_info(fs.FileSelector(folder, recursive=self.recursive))
                 if one.type == fs.FileType.File and fnmatchcase(one.base_name, self.glob)]
        return sorted((one for one in found if until is None or one.time <= until), key=lambda one: (one.time, one.path))

    def cells(self, paths: list[str]) -> Iterator[tuple]:
        store, _, prefix = self._store()
        for path in paths:
            with store.open_input_stream(path.removeprefix(prefix)) as file:
                content = file.read()
            try:
                rows = read_cells(content)
            except WorkbookError as exc:
                yield path, None, None, None, str(exc)
                continue
            for row_no in sorted(rows):
                for column, value in sorted(rows[row_no].items()):
                    yield path, row_no, column + 1, value, None


def in_tasks(files: list[ReportFile]) -> list[InputPartition]:
    """The files in tasks of about equal size in bytes."""
    target = max(LEAST_BYTES_PER_TASK, sum(one.length for one in files) // MOST_TASKS)
    tasks, size = [[]], 0
    for one in files:
        if size + one.length > target and tasks[-1]:
            tasks.append([])
            size = 0
        tasks[-1].append(one.path)
        size += one.length
    return [InputPartition(paths) for paths in tasks]


class ReportWorkbooks(DataSource):
    @classmethod
    def name(cls) -> str:
        return "report_workbooks"

    def schema(self) -> str:
        return "path string, row_no int, col_no int, value string, error string"

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(ReportFolder(self.options))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(ReportFolder(self.options))


class _BatchReader(DataSourceReader):
    def __init__(self, folder: ReportFolder):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        return in_tasks(self.folder.files())

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.folder.cells(partition.value)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, folder: ReportFolder):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"time": -1, "path": ""}

    def latestOffset(self) -> dict:
        files = self.folder.files(settled=True)
        return {"time": files[-1].time, "path": files[-1].path} if files else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        after, until = (start["time"], start["path"]), (end["time"], end["path"])
        return in_tasks([one for one in self.folder.files() if after < (one.time, one.path) <= until])

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.folder.cells(partition.value)

    def commit(self, end: dict) -> None:
        """Nothing to tidy up: the stream's checkpoint holds all there is to remember."""
