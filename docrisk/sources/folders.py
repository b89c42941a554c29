"""Batch scans of folders of files.

Spark's own file scans leave out names that start with '_' or '.', and empty
files. Here tasks list the folders themselves, and contents are read later, for
the files that a job has chosen. Any file system that pyarrow opens will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

# Contents that a task holds at once.
BATCH_BYTES = 32 << 20


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, modification_time and length of every file below ``folder``.

    The folder itself is listed by one task, and each folder in it by another.
    """
    store, top = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)

    def listed(batches: Iterator[pa.RecordBatch], deep: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, kind in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = store.get_file_info(fs.FileSelector(path, recursive=deep)) if kind == "folder" else [store.get_file_info(path)]
                kinds = {fs.FileType.File: "file", fs.FileType.Directory: "folder"}
                rows = [(f.path, kinds.get(f.type), f.mtime, f.size) for f in found if f.type in kinds and not (deep and f.type == fs.FileType.Directory)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, (pa.string(), pa.string(), pa.timestamp("us", "UTC"), pa.int64()))],
                    ["file_path", "kind", "modification_time", "length"],
                )

    schema = "file_path string, kind string, modification_time timestamp, length long"
    first = spark.createDataFrame([(top, "folder")], "file_path string, kind string").mapInArrow(lambda b: listed(b, False), schema)
    below = first.filter("kind = 'folder'").select("file_path", "kind").repartition("file_path").mapInArrow(lambda b: listed(b, True), schema)
    return first.filter("kind = 'file'").unionByName(below).drop("kind")


def read_contents(files: DataFrame, folder: str) -> DataFrame:
    """Adds ``content`` to listed files; NULL for one that cannot be read (any more)."""
    store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()

    def content(path: str) -> bytes | None:
        try:
            with store.open_input_stream(path) as f:
                return f.read()
        except OSError:
            return None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, size = 0, [], 0
            for at, path in enumerate(batch.column("file_path").to_pylist()):
                held.append(content(path))
                size += len(held[-1] or b"")
                if size >= BATCH_BYTES or at == batch.num_rows - 1:
                    part = batch.slice(first, len(held))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(held, pa.binary())], [*part.schema.names, "content"])
                    first, held, size = at + 1, [], 0

    return files.mapInArrow(read, f"{', '.join(f'`{n}` {t}' for n, t in files.dtypes)}, content binary")
