"""Directory listing, renames and small-file I/O on any Hadoop-compatible file system.

Credentials and endpoints come from the session's Hadoop configuration. This module only handles
paths and small files; table data is always read and written by Spark tasks.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any, NamedTuple, TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REPLACED_FOLDER = "_replaced"
# Written last to signal that a directory's data is complete.
SUCCESS_MARKER = "_SUCCESS"
# Prevents Spark's writer from creating the success marker before the job has finished with the directory.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}
# Spark stages completed task output here. The next job writing to the same directory would commit any leftovers.
PENDING_FOLDER = "_temporary"
# Spark's readers skip files and directories with these prefixes.
HIDDEN_PREFIXES = (".", "_")

_MAX_THREADS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    size_bytes: int
    is_folder: bool


def join_path(folder: str, *parts: str) -> str:
    """Append path components to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat paths as patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_THREADS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool. Intended for calls that block on storage I/O or Spark jobs.

    On failure, running calls finish and pending calls are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap per item: each wrapper holds one copy of Spark's local properties, which threads must not share.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


class Storage:
    """Wrapper around the Hadoop FileSystem API for a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._gateway = spark.sparkContext._gateway
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def _open(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def resolved(self, folder: str) -> tuple[str, str, str]:
        """Return the scheme, authority and path of an existing directory, resolved through any mount table."""
        fs, hadoop_path = self._open(folder)
        if not fs.isDirectory(hadoop_path):
            raise FileNotFoundError(f"No such folder: {folder}")
        uri = fs.resolvePath(hadoop_path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()

    def setting(self, key: str) -> str | None:
        """Return a value from the session's Hadoop configuration."""
        return self._configuration.get(key)

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def entries(self, folder: str) -> list[DirectoryEntry]:
        """List the direct children of ``folder``, sorted by name, excluding hidden and marker files."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"No such folder: {folder}")
        all_entries = (
            DirectoryEntry(s.getPath().getName(), s.getLen(), s.isDirectory())
            for s in fs.listStatus(hadoop_path)
        )
        return sorted(
            entry for entry in all_entries if not entry.name.startswith(HIDDEN_PREFIXES)
        )

    def names(self, folder: str) -> list[str]:
        """Return the names of :meth:`entries`, fetched from the JVM in bulk, or an empty list if ``folder`` is missing."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(hadoop_path)
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        all_names = (
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )
        return sorted(
            name for name in all_names if not name.startswith(HIDDEN_PREFIXES)
        )

    def concatenate(self, part_paths: Sequence[str], target: str) -> None:
        """Concatenate files into a new file in the same directory by moving their blocks rather than copying them."""
        fs, hadoop_path = self._open(target)
        sources = self._gateway.new_array(self._path, len(part_paths))
        for index, part_path in enumerate(part_paths):
            sources[index] = self._path(part_path)
        fs.create(hadoop_path, False).close()
        fs.concat(hadoop_path, sources)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fail if ``target`` already exists."""
        fs, hadoop_path = self._open(source)
        if self.exists(target):
            raise FileExistsError(f"Refusing to overwrite {target}")
        if not fs.rename(hadoop_path, self._path(str(target))):
            raise OSError(f"Could not rename {source} to {target}")

    def set_aside(self, path: str) -> None:
        """Archive ``path``, if it exists, by moving it to the hidden sibling directory ``_replaced``."""
        if not self.exists(path):
            return
        parent, _, name = str(path).rpartition("/")
        self.make_folder(join_path(parent, REPLACED_FOLDER))
        self.rename(
            path, join_path(parent, REPLACED_FOLDER, f"{name}.{uuid.uuid4().hex[:8]}")
        )

    def mark_complete(self, folder: str, content: Any) -> None:
        """Write a directory's success marker as a JSON document describing its contents."""
        self.create_document(join_path(folder, SUCCESS_MARKER), content)

    def is_complete(self, folder: str) -> bool:
        return self.exists(join_path(folder, SUCCESS_MARKER))

    @contextmanager
    def staging_folder(self, parent: str, name: str | None = None) -> Iterator[str]:
        """Yield a new hidden staging path under ``parent`` and delete anything left there on exit.

        Pass ``name`` if a committer requires a specific one. Anything already at that path is archived first.
        """
        staging = join_path(parent, name or f"_staging-{uuid.uuid4().hex}")
        self.set_aside(staging)
        try:
            yield staging
        finally:
            fs, hadoop_path = self._open(staging)
            fs.delete(hadoop_path, True)

    def partitions(self, folder: str, column: str = "") -> dict[str, str]:
        """Map each partition value in ``folder`` to its ``column=value`` directory name."""
        prefix = column and f"{column}="
        names = [
            name
            for name in self.names(folder)
            if "=" in name and name.startswith(prefix)
        ]
        return {unquote(name.partition("=")[2]): name for name in names}

    def create_document(self, path: str, content: Any) -> None:
        """Atomically create a new JSON file."""
        self.create_file(path, json.dumps(content, indent=1).encode())

    def read_document(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def create_file(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        parent, _, name = str(path).rpartition("/")
        temp_path = join_path(parent or ".", f".{name}.{uuid.uuid4().hex}")
        fs, hadoop_path = self._open(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream)
            )
        finally:
            stream.close()
