"""File-system helpers and versioned table folders.

Parquet has no row-level writes, so a keyed table is kept as numbered
version folders: a merge reads the current version and writes the next one,
never overwriting a path its own plan still reads.  A version is committed
once Spark's ``_SUCCESS`` marker is present, and the current version is the
highest committed one, so a job that dies mid-write leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_PATH_CLASS = {}


def _path_class(spark: SparkSession):
    """Hadoop's ``Path`` class, looked up once per context (each lookup scans the class path)."""
    key = id(spark.sparkContext)
    if key not in _PATH_CLASS:
        _PATH_CLASS[key] = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return _PATH_CLASS[key]


def _fs(spark: SparkSession, path: str):
    jpath = _path_class(spark)(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, or an empty list if it is absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, in one file-system call."""
    fs, jpath = _fs(spark, pattern)
    statuses = fs.globStatus(jpath)
    return [] if statuses is None else [str(status.getPath().toString()) for status in statuses]


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """The qualified path and size of a file, or of the files of a folder but for hidden ones and markers."""
    fs, jpath = _fs(spark, path)
    found = [(status.getPath(), status.getLen()) for status in fs.listStatus(jpath) if status.isFile()]
    return sorted((str(p.toString()), int(size)) for p, size in found if p.getName()[0] not in "._" or len(found) == 1)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file, under another name first, so that it is never seen half written; fails if it exists."""
    if exists(spark, path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
    fs, jpath = _fs(spark, partial)
    stream = fs.create(jpath, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename(spark, partial, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    data = stream.readAllBytes()
    stream.close()
    return bytes(data).decode()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created itself in this run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (with scheme), as executors must see it."""
    fs, jpath = _fs(spark, path)
    return str(fs.makeQualified(jpath).toString())


_VERSION = re.compile(r"^v(\d{8})$")


def version_of_file(depth: int) -> Column:
    """The version that a row was read from; its folder is ``depth`` names from the end of the file's path."""
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -depth), "/", 1)
    return F.substring(folder, 2, 8).cast("long")


class VersionedTable:
    """A Parquet table kept as committed version folders ``v00000001``, ``v00000002``..."""

    #: The file whose presence commits a version.
    MARKER = "_SUCCESS"

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._latest: int | None = None
        self._highest_taken: int | None = None
        self._settled = False

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def versions(self) -> list[int]:
        """Committed version numbers, from one listing of their markers."""
        found = []
        for marker in glob_names(self.spark, f"{self.root}/v*/{self.MARKER}"):
            match = _VERSION.match(marker.rsplit("/", 2)[-2])
            if match:
                found.append(int(match.group(1)))
        return sorted(found)

    def current_version(self) -> int | None:
        """The highest committed version.

        A table has one writer, so after this object has listed or written the
        folder once it keeps the answer instead of listing again.
        """
        if self._latest is None and not self._settled:
            versions = self.versions()
            self._latest = versions[-1] if versions else None
        return self._latest

    def settle(self, version: int | None) -> None:
        """From now on ``version`` is the current one, whatever else has been written."""
        self._latest, self._settled = version, True

    def next_version(self) -> int:
        """A number past every existing version folder, committed or left behind by a failed write."""
        if self._highest_taken is None:
            taken = [int(m.group(1)) for m in map(_VERSION.match, list_names(self.spark, self.root)) if m]
            self._highest_taken = max(taken, default=0)
        self._highest_taken += 1
        return self._highest_taken

    def read(self, version: int | None = None) -> DataFrame:
        """The given or current version; an empty table if nothing is committed."""
        version = self.current_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._path(version))

    def write(self, df: DataFrame) -> int:
        """Commit ``df`` as a new version and return its number; no earlier output is ever overwritten."""
        version = self.next_version()
        df.select([f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            self._path(version)
        )
        self._latest = version
        return version
