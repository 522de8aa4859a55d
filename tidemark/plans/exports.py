"""Chunked CSV export: numbered files of at most N records, each with the header.

Rows get a global ordinal in the requested order, consecutive runs of
``max_rows`` records form chunks numbered from 1, and each chunk is written by
one task as one UTF-8 file with every field quoted, so a record is never split
across files.  Chunk files are named ``<stem>_chunk_NNN.csv`` (three digits at
least, never cut) inside ``<stem>_chunks/``; existing output is refused unless
overwriting is requested.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import chunk_file_name
from tidemark.operators.ordinal import assign_chunks, last_group, with_ordinal
from tidemark.schemas import CONTACT_COLUMNS
from tidemark.sinks import storage
from tidemark.sinks.blobs import filesystem_of
from tidemark.sources.tables import read_table
from tidemark.session import materialize, run_folder

MAX_ROWS = 10000

CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def number_chunks(df: DataFrame, order: list[Column | str], max_rows: int = MAX_ROWS,
                  stem: str | None = None) -> tuple[DataFrame, int]:
    """Rows with ``ordinal``, ``chunk`` (and ``chunk_file`` if ``stem``), and the row count."""
    numbered = with_ordinal(df, order)
    chunked = assign_chunks(numbered, max_rows)
    if stem is not None:
        chunked = chunked.withColumn("chunk_file", chunk_file_name(stem, F.col("chunk")))
    return chunked, numbered.total


def chunk_manifest(chunked: DataFrame, stem: str, id_column: str) -> DataFrame:
    """Per chunk: file name, row count, and the ids of its first and last rows."""
    return chunked.groupBy("chunk").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min_by(id_column, "ordinal").alias("first_id"),
        F.max_by(id_column, "ordinal").alias("last_id"),
    ).select(chunk_file_name(stem, F.col("chunk")).alias("chunk_file"), "chunk", "row_count", "first_id", "last_id")


def write_csv_chunks(df: DataFrame, root: str, stem: str, order: list[Column | str],
                     id_column: str, max_rows: int = MAX_ROWS, overwrite: bool = False) -> DataFrame:
    """Write ``df`` as numbered CSV chunks under ``<root>/<stem>_chunks``; returns the manifest.

    An input without rows writes nothing.  With ``overwrite`` an existing
    chunk folder is replaced as a whole, so no stale chunk of an earlier,
    longer export survives.
    """
    spark = df.sparkSession
    folder = f"{root.rstrip('/')}/{stem}_chunks"
    if storage.exists(spark, folder):
        if not overwrite:
            raise FileExistsError(f"{folder} already exists; pass overwrite=True to replace it")
    columns = df.columns
    chunked, total = number_chunks(df, order, max_rows)
    manifest = chunk_manifest(chunked, stem, id_column).transform(materialize)
    if total == 0:
        return manifest
    chunks = last_group(total, max_rows)
    staging = f"{root.rstrip('/')}/.{stem}_chunks-{uuid.uuid4().hex[:12]}"
    # A task sorts one chunk after the other, so more tasks than a few per core bring nothing.
    writers = max(1, min(chunks, 4 * spark.sparkContext.defaultParallelism))
    (
        chunked.repartition(writers, "chunk")
        .sortWithinPartitions("chunk", "ordinal")
        .select("chunk", *columns)
        .write.partitionBy("chunk")
        .options(**CSV_OPTIONS)
        .csv(staging)
    )
    publish = f"{staging}/_publish"
    storage.make_dirs(spark, publish)
    moved = publish_chunks(spark, chunks, storage.qualify(spark, staging), storage.qualify(spark, publish), stem)
    if moved != chunks:
        raise RuntimeError(f"{moved} of {chunks} chunk files were published")
    if storage.exists(spark, folder):
        retired = f"{root.rstrip('/')}/.{stem}_chunks-retired-{uuid.uuid4().hex[:12]}"
        storage.rename(spark, folder, retired)
    storage.rename(spark, publish, folder)
    storage.delete_own(spark, staging)
    return manifest


def publish_chunks(spark: SparkSession, chunks: int, staging: str, publish: str, stem: str) -> int:
    """Give each written chunk its final name, on the executors; returns how many were moved.

    Spark writes chunk n as ``chunk=n/part-*.csv``; every task renames the
    chunks of its slice of ``1..chunks``, so a long export does not queue
    millions of renames on the driver.
    """
    def run(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        fs, base = filesystem_of(staging)
        _, target = filesystem_of(publish)

        for batch in batches:
            done = []
            for n in batch.column("id").to_pylist():
                folder = f"{base.rstrip('/')}/chunk={n}"
                parts = [i.path for i in fs.get_file_info(pafs.FileSelector(folder)) if i.path.endswith(".csv")]
                if len(parts) != 1:
                    raise RuntimeError(f"chunk {n} was written as {len(parts)} files")
                fs.move(parts[0], f"{target.rstrip('/')}/{stem}_chunk_{n:03d}.csv")
                done.append(n)
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.int64())], names=["moved"])

    numbers = spark.range(1, chunks + 1, numPartitions=max(1, min(chunks, spark.sparkContext.defaultParallelism)))
    return numbers.mapInArrow(run, "moved long").count()


def read_chunks(spark: SparkSession, root: str, stem: str) -> DataFrame:
    """Read the chunk files back as text, with the file each row came from."""
    folder = f"{root.rstrip('/')}/{stem}_chunks"
    return (
        spark.read.options(**CSV_OPTIONS, multiLine="true")
        .csv(folder)
        .withColumn("chunk_file", F.element_at(F.split(F.input_file_name(), "/"), -1))
    )


def _contact_order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in CONTACT_COLUMNS]


def _contact_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_export").select(*CONTACT_COLUMNS)


def contact_chunks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's ordinal in cell order, its chunk of 10,000 and the chunk's file."""
    chunked, _ = number_chunks(_contact_export(spark, tables_dir), _contact_order(), MAX_ROWS, "contacts")
    return chunked.select("ordinal", "Id", "chunk", "chunk_file")


def contact_csv_chunk_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the export as contacts_chunk_NNN.csv files and report each chunk."""
    return write_csv_chunks(
        _contact_export(spark, tables_dir), run_folder(spark, "contact-export"), "contacts",
        _contact_order(), "Id", MAX_ROWS,
    )


def chunk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks written for the export, rows in total, full chunks and rows in the last one."""
    manifest = contact_csv_chunk_export_job(spark, tables_dir)
    return manifest.agg(
        F.sum("row_count").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("int").alias("chunks"),
        F.count_if(F.col("row_count") == MAX_ROWS).cast("int").alias("full_chunks"),
        F.max_by("row_count", "chunk").cast("long").alias("last_chunk_rows"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "chunks", "full_chunks",
        F.coalesce("last_chunk_rows", F.lit(0)).cast("long").alias("last_chunk_rows"),
    )


def link_table_chunk_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the synced link table, ordered by Id, as links_chunk_NNN.csv files."""
    from tidemark.plans.links import run_link_sync

    stores, _ = run_link_sync(spark, tables_dir)
    table = stores.table.read()
    return write_csv_chunks(table, stores.table.root.rsplit("/", 1)[0], "links", [F.col("Id")], "Id", MAX_ROWS)


NAMES_PER_CHUNK = 100


def chunk_file_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk file names for the link feed cut into chunks of 100 rows."""
    rows = read_table(spark, tables_dir, "document_links").count()
    chunks = last_group(rows, NAMES_PER_CHUNK)
    return spark.range(1, chunks + 1).select(
        F.col("id").cast("int").alias("chunk"),
        chunk_file_name("document_links", F.col("id").cast("int")).alias("chunk_file"),
    )
