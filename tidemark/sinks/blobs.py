"""Writing one object per row into an object-store folder, on the executors.

Each task writes its rows' bytes under ``<root>/<container>/<name>`` through a
temporary name and a rename, so a retried task simply overwrites with the same
bytes.  The job returns a manifest row per object with its stored size, or the
error that stopped it; names that could leave the folder are refused.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import task_count
from tidemark.sinks.storage import make_dirs, qualify

# Executor code of this module travels with the task, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prefix of the error for names that can never be stored; such rows are not retried.
UNSAFE_NAME_ERROR = "Processing failed: unsafe object name"

MANIFEST_FIELDS = [
    T.StructField("blob_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("WriteError", T.StringType()),
]


def unsafe_name(name: str | None) -> bool:
    """True for names that are empty, hidden relative steps, or hold a path separator."""
    return not name or name in (".", "..") or any(ch in name for ch in "/\\\0")


#: Spark's names of object stores that pyarrow knows by another name.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(root: str) -> str:
    """A root as pyarrow names it: Spark's ``s3a://`` and ``s3n://`` are its ``s3://``."""
    scheme, colon, rest = root.partition("://")
    return SCHEMES.get(scheme, scheme) + colon + rest


def filesystem_of(root: str):
    """A pyarrow filesystem and the path inside it for a qualified root or a local path."""
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        path = root[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" not in root:
        return pafs.LocalFileSystem(), root
    return pafs.FileSystem.from_uri(arrow_uri(root))


class BrokenDownload(Exception):
    """The source of an object broke off while it was copied."""


#: Bytes copied at a time.
PIECE = 1 << 20


def _pieces(data: bytes | BinaryIO) -> Iterator[bytes]:
    if isinstance(data, bytes):
        yield data
        return
    while True:
        try:
            piece = data.read(PIECE)
        except Exception as exc:
            raise BrokenDownload(f"Download failed: {type(exc).__name__}: {exc}") from exc
        if not piece:
            return
        yield piece


def put_object(fs, folder: str, name: str, data: bytes | BinaryIO) -> int:
    """Copy bytes, or an open file piece by piece, to a temporary name, then move them to their own; returns the size."""
    import uuid

    temporary = f"{folder}/.{uuid.uuid4().hex}.part"
    size = 0
    try:
        with fs.open_output_stream(temporary) as out:
            for piece in _pieces(data):
                size += out.write(piece)
    except BrokenDownload:
        fs.delete_file(temporary)
        raise
    fs.move(temporary, f"{folder}/{name}")
    return size


def store_one(fs, folder: str, name: str | None, data: bytes | BinaryIO | None) -> tuple[str | None, int | None]:
    """Store an object; returns the error that stopped it, or its stored size.  A broken download is raised."""
    if unsafe_name(name):
        return f"{UNSAFE_NAME_ERROR} {name!r}", None
    if data is None:
        return "Processing failed: no content to store", None
    try:
        return None, put_object(fs, folder, name, data)
    except BrokenDownload:
        raise
    except Exception as exc:
        return f"Processing failed: {type(exc).__name__}: {exc}", None


def write_blobs(df: DataFrame, name: str, content: str, root: str, container: str,
                keep: list[str] = ()) -> DataFrame:
    """Write ``content`` bytes of each row as object ``name``; returns the manifest.

    A root without a scheme is taken from Spark's default filesystem.
    ``keep`` carries extra columns of the input into the manifest.
    """
    root = qualify(df.sparkSession, root)
    make_dirs(df.sparkSession, f"{root.rstrip('/')}/{container}")
    keep = list(keep)
    kept_fields = [df.schema[c] for c in keep]
    schema = T.StructType(MANIFEST_FIELDS + kept_fields)

    def run(batches):
        import pyarrow as pa

        fs, base = filesystem_of(root)
        folder = f"{base.rstrip('/')}/{container}"
        fs.create_dir(folder, recursive=True)
        arrow_schema = pa.schema(
            [pa.field("blob_name", pa.string()), pa.field("size_bytes", pa.int64()),
             pa.field("WriteError", pa.string())]
        )
        for batch in batches:
            names = batch.column(name).to_pylist()
            blobs = batch.column(content).to_pylist()
            errors, sizes = zip(*(store_one(fs, folder, *pair) for pair in zip(names, blobs))) if names else ((), ())
            arrays = [pa.array(names, pa.string()), pa.array(sizes, pa.int64()), pa.array(errors, pa.string())]
            fields = list(arrow_schema)
            for column in keep:
                arrays.append(batch.column(column))
                fields.append(batch.schema.field(column))
            yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields))

    return df.select(name, content, *keep).mapInArrow(run, schema)


def read_blobs(spark, root: str, container: str) -> DataFrame:
    """Stored objects as ``blob_name, size_bytes, content``."""
    folder = f"{root.rstrip('/')}/{container}"
    return spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("blob_name"),
        F.col("length").alias("size_bytes"),
        F.col("content"),
    )


def object_digests(names: DataFrame, root: str, container: str) -> DataFrame:
    """The stored objects of the given ``blob_name`` as ``blob_name, size_bytes, md5``, read piece by piece.

    Names without an object are left out.  Names are short and files take long, so they are dealt to all tasks.
    """
    root = qualify(names.sparkSession, root)

    def run(batches):
        import hashlib

        import pyarrow as pa

        fs, base = filesystem_of(root)
        for batch in batches:
            names, sizes, digests = [], [], []
            for name in batch.column("blob_name").to_pylist():
                digest, size = hashlib.md5(), 0
                # The stored bytes count, also those of a compressed file.
                try:
                    file = fs.open_input_stream(f"{base.rstrip('/')}/{container}/{name}", compression=None)
                except FileNotFoundError:
                    continue
                with file:
                    for piece in _pieces(file):
                        digest.update(piece)
                        size += len(piece)
                names.append(name)
                sizes.append(size)
                digests.append(digest.hexdigest())
            yield pa.RecordBatch.from_pydict({"blob_name": pa.array(names, pa.string()), "size_bytes": pa.array(sizes, pa.int64()), "md5": pa.array(digests, pa.string())})

    dealt = names.select("blob_name").repartition(task_count(names.sparkSession), "blob_name")
    return dealt.mapInArrow(run, "blob_name string, size_bytes long, md5 string")
