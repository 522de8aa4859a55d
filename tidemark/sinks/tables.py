"""Creating catalog tables that may already exist, and widening them safely."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None) -> list[str]:
    """Create ``name`` as a Parquet table if absent, else add its missing columns as nullable.

    Existing rows and columns are left alone, so repeating the call is a
    no-op.  Returns the names of the columns that were added (all of them for a
    new table).
    """
    if not spark.catalog.tableExists(name):
        options = {"path": location} if location else {}
        spark.catalog.createTable(name, source="parquet", schema=schema, **options)
        return [f.name for f in schema.fields]
    present = {f.name.lower() for f in spark.table(name).schema.fields}
    missing = [f for f in schema.fields if f.name.lower() not in present]
    if missing:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({columns})")
    return [f.name for f in missing]
