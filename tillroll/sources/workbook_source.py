"""A Spark data source for folders of invoice workbooks.

After ``spark.dataSource.register(WorkbookSource)``::

    spark.read.format("invoice_workbooks").option("groupBytes", 64_000_000).load("/data/uploads")

gives what :func:`tillroll.sources.workbooks.decode_workbooks` gives: a row per invoice line, and
for an unreadable file one row with its file_id and the reason. Files are named
``<file_id>.xlsx``. They are listed when the read is planned and opened by the tasks, each of
which decodes files of about ``groupBytes`` in all, so that neither many small workbooks nor few
large ones burden one task. The folder can be on any storage that pyarrow reaches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tillroll.sources.workbooks import DECODED_SCHEMA, decode_batches

_NAME = re.compile(r"(0|[1-9]\d{0,11})\.xlsx")


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


@dataclass
class WorkbookGroup(InputPartition):
    """The file_id and path of the workbooks that one task decodes."""

    files: list[tuple[int, str]]


class WorkbookReader(DataSourceReader):
    def __init__(self, folder: str, group_bytes: int):
        self.folder, self.group_bytes = folder, group_bytes

    def partitions(self) -> list[WorkbookGroup]:
        system, folder = _opened(self.folder)
        found = [f for f in system.get_file_info(fs.FileSelector(folder)) if f.is_file and f.base_name.endswith(".xlsx")]
        unnamed = sorted(f.base_name for f in found if not _NAME.fullmatch(f.base_name))
        if unnamed:
            raise ValueError(f"workbooks in {self.folder} not named by a number: {', '.join(unnamed[:5])}")
        groups, size = [WorkbookGroup([])], 0
        for file in sorted(found, key=lambda f: int(f.base_name[:-5])):
            if groups[-1].files and size + file.size > self.group_bytes:
                groups.append(WorkbookGroup([]))
                size = 0
            groups[-1].files.append((int(file.base_name[:-5]), file.path))
            size += file.size
        return groups

    def read(self, partition: WorkbookGroup) -> Iterator[pa.RecordBatch]:
        system, _ = _opened(self.folder)

        def contents() -> Iterator[pa.RecordBatch]:
            for file_id, path in partition.files:
                with system.open_input_stream(path) as file:
                    yield pa.RecordBatch.from_pydict({"file_id": [file_id], "content": [file.read()]})

        return decode_batches(contents())


class WorkbookSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "invoice_workbooks"

    def schema(self) -> str:
        return DECODED_SCHEMA

    def reader(self, schema: object) -> WorkbookReader:
        return WorkbookReader(self.options["path"], int(self.options.get("groupBytes", 32_000_000)))
