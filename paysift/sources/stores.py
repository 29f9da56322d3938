"""File listing and byte-level I/O inside Spark tasks, which Spark's row-based readers do not provide.

Python workers cannot access Hadoop's file systems, so they use Arrow's for mounted directories, HDFS, S3,
Google Cloud Storage and Azure. Paths passed to a :class:`Store` are relative to its root.
"""

import hashlib
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import islice
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paysift.sources.storage import REPLACED_FOLDER, Storage

CHUNK_BYTES = 8 * 1024**2

# Maps Arrow S3FileSystem arguments to the corresponding Hadoop S3A settings.
S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}

_ROWS_PER_BATCH = 4096
_WITHOUT_FOLDERS = ("s3", "gcs")


class ByteRange(NamedTuple):
    """A range of ``length`` bytes at offset ``start``. ``size_bytes`` is the file's size when it was listed."""

    path: str
    size_bytes: int
    start: int
    length: int


class Store:
    """A directory on an HDFS-like file system, where renames and concatenation do not copy data."""

    takes_ranges = True
    joins_parts = True

    def __init__(self, files: fs.FileSystem, root: str):
        self.files, self.root = files, root.rstrip("/")
        self._session = uuid.uuid4().hex[:8]

    def locate(self, path: str) -> str:
        return f"{self.root}/{path}".rstrip("/") or "/"

    def entries(self, folder: str) -> list[fs.FileInfo]:
        """List the direct children of ``folder``, including hidden and marker files. Return an empty list if it is missing."""
        return self.files.get_file_info(
            fs.FileSelector(self.locate(folder), allow_not_found=True)
        )

    def size_of(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` if there is no such file."""
        info = self.files.get_file_info(self.locate(path))
        return info.size if info.is_file else None

    def read_bytes(self, path: str) -> bytes:
        with self.files.open_input_file(self.locate(path)) as file:
            return file.read()

    def chunks(self, byte_ranges: Iterable[ByteRange]) -> Iterator[bytes]:
        """Yield the contents of each byte range in order, in chunks of at most ``CHUNK_BYTES``."""
        for byte_range in byte_ranges:
            with self.files.open_input_file(self.locate(byte_range.path)) as file:
                if file.size() != byte_range.size_bytes:
                    raise OSError(f"{byte_range.path} has changed since it was listed")
                yield from _read(file, byte_range.start, byte_range.length)

    def holds(self, path: str, offset: int, chunks: Iterable[bytes]) -> bool:
        """Return whether the file's contents starting at ``offset`` match ``chunks``."""
        with self.files.open_input_file(self.locate(path)) as file:
            file.seek(offset)
            return all(file.read(len(chunk)) == chunk for chunk in chunks)

    def put(self, path: str, chunks: Iterable[bytes], staging: str) -> None:
        """Stage and verify a whole file, then move it into place atomically after archiving any existing file."""
        staging_path = f"{staging}/{uuid.uuid4().hex}"
        self._write(staging_path, chunks)
        self.place(staging_path, path)

    def put_range(
        self, path: str, offset: int, chunks: Iterable[bytes], staging: str
    ) -> None:
        """Stage and verify one byte range of a file (see :func:`get_staging_path`). Safe to repeat on task retry."""
        self._write(staging_path := f"{staging}/{uuid.uuid4().hex}", chunks)
        if self.size_of(part_path := get_staging_path(path, staging, offset)) is None:
            self._move(staging_path, self.locate(part_path))

    def place(self, staging_path: str, path: str) -> None:
        self.set_aside(path)
        self._move(staging_path, self.locate(path))

    def set_aside(self, path: str) -> None:
        """Archive a file so that its path can be reused.

        The file moves to ``_replaced`` next to the root, so that a copied directory contains only its source's paths.
        If that is not writable (e.g. the root is a bucket or mount point), it moves to ``_replaced`` under the root.
        """
        if self.size_of(path) is None:
            return
        parent, name = posixpath.split(self.root)
        archive_path = f"{REPLACED_FOLDER}/{name}.{self._session}/{path}"
        if parent.strip("/"):
            with suppress(OSError):
                return self._move(path, f"{parent}/{archive_path}")
        self._move(path, self.locate(archive_path))

    def take_checksums(self, source: "Store", path: str, staging: str) -> None:
        """Copy a file's checksum sidecar from ``source``. No-op by default, as most stores manage their own checksums."""

    def _move(self, path: str, destination: str) -> None:
        if self.files.get_file_info(destination).type == fs.FileType.Directory:
            raise IsADirectoryError(f"{destination} is a folder")
        self._make_parent(destination)
        self.files.move(self.locate(path), destination)

    def _make_parent(self, full_path: str) -> None:
        if self.files.type_name not in _WITHOUT_FOLDERS:
            self.files.create_dir(posixpath.dirname(full_path))

    def _write(self, path: str, chunks: Iterable[bytes]) -> None:
        self._make_parent(self.locate(path))
        with self.files.open_output_stream(self.locate(path), compression=None) as file:
            length_and_crc = compute_length_and_crc32(chunks, file.write)
        self._verify(path, 0, length_and_crc)

    def _verify(self, path: str, offset: int, length_and_crc: tuple[int, int]) -> None:
        with self.files.open_input_file(self.locate(path)) as file:
            if (
                compute_length_and_crc32(_read(file, offset, length_and_crc[0]))
                != length_and_crc
            ):
                raise OSError(
                    "The bytes that were read back differ from the original's"
                )


class MountedStore(Store):
    """A directory mounted on every executor. Tasks write byte ranges to one staging file, avoiding concatenation.

    Hadoop stores checksums in ``.<name>.crc`` sidecars here. These are excluded from listings and move with their file.
    """

    joins_parts = False

    def entries(self, folder: str) -> list[fs.FileInfo]:
        all_entries = super().entries(folder)
        checksum_names = {_get_checksum_path(entry.base_name) for entry in all_entries}
        return [entry for entry in all_entries if entry.base_name not in checksum_names]

    def put_range(
        self, path: str, offset: int, chunks: Iterable[bytes], staging: str
    ) -> None:
        staging_path = get_staging_path(path, staging)
        self._make_parent(self.locate(staging_path))
        with open(
            os.open(self.locate(staging_path), os.O_WRONLY | os.O_CREAT, 0o666), "wb"
        ) as file:
            file.seek(offset)
            length_and_crc = compute_length_and_crc32(chunks, file.write)
        self._verify(staging_path, offset, length_and_crc)

    def set_aside(self, path: str) -> None:
        super().set_aside(path)
        super().set_aside(_get_checksum_path(path))

    def take_checksums(self, source: Store, path: str, staging: str) -> None:
        checksum_path = _get_checksum_path(path)
        if (
            isinstance(source, MountedStore)
            and (size := source.size_of(checksum_path)) is not None
        ):
            self.put(
                checksum_path,
                source.chunks([ByteRange(checksum_path, size, 0, size)]),
                staging,
            )


class ObjectStore(Store):
    """A prefix in a bucket. Objects become visible atomically on close, so they are written directly to their final path.

    Arrow's multipart uploads are parallel but limited to one process, so each file is written by a single task.
    """

    takes_ranges = False

    def put(self, path: str, chunks: Iterable[bytes], staging: str) -> None:
        self.set_aside(path)
        try:
            self._write(path, chunks)
        except OSError:
            self.set_aside(path)
            raise


def open_store(spark: SparkSession, folder: str) -> Store:
    """Open an existing directory as a store that can be serialized to tasks. Hadoop's mount tables and S3 settings apply."""
    storage = Storage(spark)
    scheme, authority, path = storage.resolved(folder)
    if scheme == "file":
        return MountedStore(fs.LocalFileSystem(), path)
    if scheme in ("s3", "s3a"):
        s3_options = {
            argument: storage.setting(f"fs.s3a.bucket.{authority}.{key}")
            or storage.setting(f"fs.s3a.{key}")
            or None
            for argument, key in S3_SETTINGS.items()
        }
        return ObjectStore(fs.S3FileSystem(**s3_options), authority + path)
    try:
        filesystem, base_path = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"Tasks cannot reach {folder}: Arrow has no file system for {scheme}"
        ) from error
    return (Store if scheme == "hdfs" else ObjectStore)(
        filesystem, base_path.rstrip("/") + path
    )


def map_batches(
    df: DataFrame, func: Callable[[list[dict]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch of ``df`` and return the rows it yields. Intended for one row per file or directory."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (result for batch in batches for result in func(batch.to_pylist()))
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_batches, spark_schema)


def get_staging_path(path: str, staging: str, part: int | str = "whole") -> str:
    """Return the staging path for a file written by multiple tasks, or for its part at a given offset."""
    return f"{staging}/{hashlib.sha256(path.encode()).hexdigest()}/{part}"


def compute_length_and_crc32(
    chunks: Iterable[bytes], on_chunk: Callable[[bytes], Any] = len
) -> tuple[int, int]:
    """Return the total length and CRC-32 of a byte stream, calling ``on_chunk`` for each chunk."""
    length = checksum = 0
    for chunk in chunks:
        on_chunk(chunk)
        length = length + len(chunk)
        checksum = zlib.crc32(chunk, checksum)
    return length, checksum


def _read(file: BinaryIO, start: int, length: int) -> Iterator[bytes]:
    file.seek(start)
    while length:
        if not (chunk := file.read(min(length, CHUNK_BYTES))):
            raise OSError(f"The file ends {length} bytes early")
        length -= len(chunk)
        yield chunk


def _get_checksum_path(path: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(parent, f".{name}.crc")
