"""Tables with row changes: a merge writes the rows it changes, not the table.

Rows lie in buckets by a hash of a key.  A bucket is a folder with all of its
rows and some later folders with changed ones; a reader takes the newest change
of each row and the rows that no change replaces.  Once a bucket has gathered
``MOST_CHANGES`` such folders, the next change also writes it anew.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import latest_per_key, shuffled
from tidemark.sinks.storage import VersionedTable, delete_own, list_names, read_text, version_of_file, write_text

#: For each bucket, the version with all of its rows, 0 if it began with changes, and then those with changes.
Layout = dict[int, list[int]]


class KeyedTable(VersionedTable):
    """A table of rows told apart by ``key``, or by ``key`` and ``row_key`` if a key has several rows.

    A version folder holds the buckets written in it, and the file ``_layout``
    with the folders of every bucket; that file commits the version.  With
    ``keep_versions`` set, folders that this object wrote and that none of so
    many latest versions use are removed.
    """

    MARKER = "_layout"
    MOST_CHANGES = 8

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str,
                 row_key: str | None = None, buckets: int = 16):
        super().__init__(spark, root, schema)
        self.key, self.buckets = key, buckets
        self.identity = [key, row_key] if row_key else [key]
        self.keep_versions: int | None = None
        self._layouts: dict[int, Layout] = {}
        self._own: set[tuple[int, int]] = set()
        self._last_changes: int | None = None

    def bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of the rows: at most the number of buckets.

        A few rows tell if they are all there are, or lie in all buckets; otherwise every row is looked at.
        """
        buckets, few = rows.select(self.bucket(F.col(self.key))), 64 * self.buckets
        first = [r[0] for r in buckets.take(few)]
        found = set(first)
        if len(first) == few and len(found) < self.buckets:
            found = {r[0] for r in buckets.distinct().collect()}
        return sorted(found)

    def layout(self, version: int | None) -> Layout:
        if version is None:
            return {}
        if version not in self._layouts:
            text = read_text(self.spark, f"{self._path(version)}/{self.MARKER}")
            self._layouts[version] = {int(bucket): parts for bucket, parts in json.loads(text).items()}
        return self._layouts[version]

    def _rows(self, layout: Layout, newest: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """All rows with an ``action``: what the version ``newest`` did to them, ``keep`` if nothing.

        With ``keys``, only the rows whose key is among theirs; no join then sends its rows through the driver.
        """
        def asked(rows: DataFrame) -> DataFrame:
            return rows if keys is None else rows.join(shuffled(keys.select(self.key)), self.key, "left_semi").select(*rows.columns)

        schema = T.StructType([*self.schema.fields, T.StructField("action", T.StringType())])
        if not layout:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self._path(parts[0])}/bucket={bucket}" for bucket, parts in layout.items() if parts[0]]
        whole = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        whole = asked(whole.withColumn("action", F.lit("keep")))
        later = [(bucket, version) for bucket, parts in layout.items() for version in parts[1:]]
        if not later:
            return whole
        changes = self.spark.read.schema(schema).parquet(*(f"{self._path(version)}/bucket={bucket}" for bucket, version in later))
        changes = asked(changes.withColumn("__version", version_of_file(3)))
        if len({version for _, version in later}) > 1:
            changes = latest_per_key(changes, self.identity, ["__version"])
        same = [F.col(f"w.{name}").eqNullSafe(F.col(f"c.{name}")) for name in self.identity]
        replaced = changes.select(*self.identity) if keys is None else shuffled(changes.select(*self.identity))
        kept = whole.alias("w").join(replaced.alias("c"), same, "left_anti")
        action = F.when(F.col("__version") == newest, F.col("action")).otherwise("keep") if newest else F.lit("keep")
        return kept.unionByName(changes.where("action != 'delete'").withColumn("action", action).drop("__version"))

    def read(self, version: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The given or current version, or only some buckets of it."""
        layout = self.layout(self.current_version() if version is None else version)
        return self._rows({b: parts for b, parts in layout.items() if buckets is None or b in buckets}).drop("action")

    def read_with_past(self, columns: list[str], buckets: list[int]) -> DataFrame:
        """These columns of the rows in some buckets, and of the rows that they replaced, read without any shuffle.

        Enough for finding the greatest stamp of each row, if changes only ever raise it and delete nothing.
        """
        schema = T.StructType([self.schema[name] for name in columns])
        layout = self.layout(self.current_version())
        paths = [f"{self._path(version)}/bucket={bucket}" for bucket in buckets for version in layout.get(bucket, []) if version]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """The rows of the current version whose key is among those of ``keys``, which is used several times."""
        layout, buckets = self.layout(self.current_version()), self.buckets_of(keys)
        return self._rows({b: parts for b, parts in layout.items() if b in buckets}, keys=keys).drop("action")

    def read_actions(self) -> DataFrame:
        """All rows with what the last :meth:`apply` did to them: ``insert``, ``update`` or ``keep``."""
        return self._rows(self.layout(self.current_version()), self._last_changes)

    def last_changes(self) -> DataFrame:
        """The rows that the last :meth:`apply` inserted or updated, with their ``action``, read without the others."""
        schema = T.StructType([*self.schema.fields, T.StructField("action", T.StringType())])
        version = self.current_version()
        if version is None or version != self._last_changes:
            return self.spark.createDataFrame([], schema)
        changed = [bucket for bucket, parts in self.layout(version).items() if parts[-1] == version]
        return self.spark.read.schema(schema).parquet(*(f"{self._path(version)}/bucket={bucket}" for bucket in changed)).where("action != 'delete'")

    def _stage(self, df: DataFrame) -> tuple[int, list[int]]:
        """Write rows as parts of a version that isn't committed yet; returns it and its buckets."""
        version = self.next_version()
        df.withColumn("bucket", self.bucket(F.col(self.key))).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(self._path(version))
        found = [int(n.partition("=")[2]) for n in list_names(self.spark, self._path(version)) if n.startswith("bucket=")]
        self._own |= {(bucket, version) for bucket in found}
        return version, found

    def _commit(self, version: int, layout: Layout) -> None:
        write_text(self.spark, f"{self._path(version)}/{self.MARKER}", json.dumps(layout))
        self._layouts[version] = layout
        self._latest = version

    def write(self, df: DataFrame) -> int:
        """Commit ``df`` as the whole table."""
        version, found = self._stage(df.select(*self.schema.names))
        self._commit(version, {bucket: [version] for bucket in found})
        self._last_changes = None
        return version

    def apply(self, changes: DataFrame) -> int:
        """Commit changed rows and return how many there are; without any, nothing is left behind.

        ``changes`` hold whole rows, each at most once, with an ``action``:
        ``insert``, ``update``, or ``delete`` for a row that goes, which isn't counted.
        A row whose key changes is deleted under its old key and inserted under its new one.
        """
        counted = Observation()
        rows = changes.select(*self.schema.names, "action").observe(counted, F.count_if(F.col("action") != "delete").alias("changed"))
        version, found = self._stage(rows)
        self._last_changes = version
        if not found:
            delete_own(self.spark, self._path(version))
            return 0
        layout = dict(self.layout(self.current_version()))
        crowded = {bucket: layout[bucket] for bucket in found if len(layout.get(bucket, [])) > self.MOST_CHANGES}
        if crowded:
            whole, _ = self._stage(self._rows(crowded).drop("action"))
            layout |= {bucket: [whole] for bucket in crowded}
        self._commit(version, layout | {bucket: [*layout.get(bucket, [0]), version] for bucket in found})
        return counted.get["changed"]

    def expire(self, versions: list[int]) -> None:
        """Remove the folders of this object that none of the latest of these committed versions use."""
        if self.keep_versions:
            kept = versions[-self.keep_versions:]
            used = {(bucket, part) for version in kept for bucket, parts in self.layout(version).items() for part in parts}
            for bucket, version in self._own - used:
                delete_own(self.spark, f"{self._path(version)}/bucket={bucket}")
            self._own &= used
            self._layouts = {version: layout for version, layout in self._layouts.items() if version in kept}
