"""Access to scene files stored in nested folders or as table rows.

Spark's ``binaryFile`` source is read-only, and skips empty files and names that begin with an
underscore or a dot. `FileTree` therefore lists, reads and writes through Arrow's file systems
on the executors.
"""

import math
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.times import instant
from furrow.operators.joins import filter_by_keys
from furrow.schemas import to_ddl
from furrow.session import create_literal_df, materialize
from furrow.sources import hadoop

BATCH_BYTES = 32 << 20
BATCH_ENTRIES = 10_000

# Limit on the folders a task expands in each listing pass. Remaining folders are repartitioned
# for the next pass, so that a large subtree is not traversed by a single task.
FOLDERS_PER_TASK = (32, 1024, math.inf)

# Number of shard folders in a `ShardedTree`.
NUM_SHARDS = 1024

_ENTRY_SCHEMA = {
    "path": "string",
    "is_folder": "boolean",
    "modified_on": "timestamp_ntz",
}


class FileSource(Protocol):
    """Files that can be listed cheaply and then read selectively."""

    def listing(self) -> DataFrame:
        """Return the ``path`` and ``modified_on`` of every file."""

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add ``content`` to the given listing rows."""


@dataclass(frozen=True)
class FileTable:
    """Files stored as rows of ``path``, ``content`` and ``modified_on``."""

    files: DataFrame

    def listing(self) -> DataFrame:
        """Return the ``path`` and ``modified_on`` of every file."""
        return self.files.select("path", "modified_on")

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add ``content`` to the given listing rows.

        Their ``modified_on`` range is pushed down to the scan, so incremental loads skip old data.
        """
        listing_df = materialize(listing_df)
        modified_on = F.col("modified_on")
        start, end = listing_df.agg(F.min(modified_on), F.max(modified_on)).first()
        in_range = (
            modified_on.between(instant(start), instant(end)) if start else F.lit(False)
        )
        candidates_df = self.files.filter(in_range | modified_on.isNull())
        return filter_by_keys(candidates_df, listing_df.select("path"), stored=True)


@dataclass(frozen=True)
class FileTree:
    """Files under a folder accessible to all executors, such as ``s3a://bucket/scenes``.

    Attributes:
        root: The base folder. Each file's ``path`` is relative to it and starts with "/".
        branch: Subfolder to restrict the listing to, such as ``/landing``. Defaults to the root.
        tasks: Number of tasks used to list and read files. Defaults to one per core.
    """

    spark: SparkSession
    root: str
    branch: str = ""
    tasks: int | None = None

    def listing(self) -> DataFrame:
        """Return the ``path`` and ``modified_on`` (UTC) of every file, including hidden files."""
        return (
            self._walk(FOLDERS_PER_TASK).filter(~F.col("is_folder")).drop("is_folder")
        )

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add ``content`` to the given listing rows. Each task reads its partition's files."""
        schema = to_ddl(dict(listing_df.dtypes) | {"content": "binary"})
        return self._deal(listing_df).mapInArrow(
            partial(_read_files, self._uri()), schema
        )

    def write(self, files_df: DataFrame) -> int:
        """Write each row's ``content`` to its ``path`` and return the number of files written."""
        write_partition = partial(_write_files, self._uri())
        counts_df = files_df.select("path", "content").mapInArrow(
            write_partition, "files bigint"
        )
        return counts_df.agg(F.sum("files")).first()[0] or 0

    def _walk(self, folder_limits: Sequence[float]) -> DataFrame:
        """Run one listing pass per limit and return the files and any unexpanded folders."""
        entries_df = create_literal_df(
            self.spark, [(self.branch.rstrip("/"), True, None)], _ENTRY_SCHEMA
        )
        for step, limit in enumerate(folder_limits):
            expand = partial(_expand_folders, self._uri(), limit)
            entries_df = (self._deal(entries_df) if step else entries_df).mapInArrow(
                expand, to_ddl(_ENTRY_SCHEMA)
            )
        return entries_df

    def _uri(self) -> str:
        return hadoop.qualify_path(self.spark, self.root)

    def _deal(self, df: DataFrame) -> DataFrame:
        return df.repartition(
            self.tasks or self.spark.sparkContext.defaultParallelism, "path"
        )


class ShardedTree(FileTree):
    """Files hash-partitioned into shard folders that tasks can write, list and delete in parallel.

    The file ``/a/b.tiff`` is stored at ``/<shard>/%2Fa%2Fb.tiff``. This avoids both creating many
    small folders and putting all entries in a single large one.
    """

    def listing(self) -> DataFrame:
        """Return the ``path`` and ``modified_on`` (UTC) of every file."""
        return super().listing().withColumn("path", _from_sharded_path(F.col("path")))

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Add ``content`` to the given listing rows. Each task reads its partition's files."""
        files_df = super().read(
            listing_df.withColumn("path", _to_sharded_path(F.col("path")))
        )
        return files_df.withColumn("path", _from_sharded_path(F.col("path")))

    def write(self, files_df: DataFrame) -> int:
        """Write each row's ``content`` to its sharded ``path`` and return the file count."""
        return super().write(
            files_df.withColumn("path", _to_sharded_path(F.col("path")))
        )


@contextmanager
def transit_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a folder whose path starts with ``prefix``, and delete it if the block succeeds.

    Subfolders are deleted in parallel tasks, since a single call would delete files sequentially.
    """
    folder = f"{prefix}-{uuid.uuid4().hex}"
    filesystem, path = hadoop.resolve(spark, folder)
    filesystem.mkdirs(path)
    yield folder
    tree = FileTree(spark, folder)
    root = hadoop.qualify_path(spark, folder)

    def delete_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base = resolve_filesystem(root)
        for batch in batches:
            for subfolder in batch["path"].to_pylist():
                # On a task retry, some folders may already have been deleted.
                with suppress(FileNotFoundError):
                    arrow_fs.delete_dir(base + subfolder)
            yield batch

    subfolders_df = tree._deal(tree._walk([1]).filter("is_folder"))
    subfolders_df.mapInArrow(delete_folders, to_ddl(_ENTRY_SCHEMA)).write.format(
        "noop"
    ).mode("append").save()
    filesystem.delete(path, True)


def resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified URI, for use on executors."""
    if root.startswith("file:"):
        filesystem = fs.LocalFileSystem()
        base = root.removeprefix("file:")
    else:
        filesystem, base = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return filesystem, base.rstrip("/")


def _to_sharded_path(path: Column) -> Column:
    shard = F.pmod(F.xxhash64(path), F.lit(NUM_SHARDS)).cast("string")
    return F.concat(F.lit("/"), shard, F.lit("/"), F.url_encode(path))


def _from_sharded_path(sharded_path: Column) -> Column:
    return F.url_decode(F.substring_index(sharded_path, "/", -1))


def _expand_folders(
    root: str, budget: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand up to ``budget`` folders breadth-first, passing other entries through unchanged."""
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        queue = deque(batch.to_pylist())
        output_entries = []
        while queue:
            entry = queue.popleft()
            if entry["is_folder"] and budget > 0:
                budget -= 1
                selector = fs.FileSelector(base + entry["path"], allow_not_found=True)
                queue.extend(
                    _to_entry(info, base) for info in filesystem.get_file_info(selector)
                )
            else:
                output_entries.append(entry)
            if len(output_entries) == BATCH_ENTRIES or not queue:
                yield pa.RecordBatch.from_pylist(output_entries, batch.schema)
                output_entries = []


def _to_entry(info: fs.FileInfo, base: str) -> dict:
    path = info.path.removeprefix(base)
    return {"path": path, "is_folder": not info.is_file, "modified_on": info.mtime}


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with filesystem.open_input_file(base + path) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= BATCH_BYTES or end == len(batch):
                chunk = batch.slice(end - len(contents), len(contents))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base = resolve_filesystem(root)
    for batch in batches:
        created_folders = set()
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            if not path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"{path!r} does not name a place below the root")
            if (folder := path.rpartition("/")[0]) not in created_folders:
                filesystem.create_dir(base + folder)
                created_folders.add(folder)
            with filesystem.open_output_stream(base + path, compression=None) as file:
                file.write(content.as_py())
        yield pa.record_batch({"files": [len(batch)]})
