"""One run over all feeds: links, file versions and their files, taking effect as a whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stamps import micros_literal_timestamp
from tidemark.operators.watermark import read_watermark
from tidemark.plans.files import FileStores, begin_versions, sync_versions
from tidemark.plans.links import LinkStores, begin_links, sync_links
from tidemark.schemas import DEFAULT_INITIAL_STAMP, LINK_FEED_NAME, VERSION_FEED_NAME
from tidemark.session import run_folder
from tidemark.sinks.commits import CommitLog
from tidemark.sources.payloads import Fetcher
from tidemark.sources.tables import read_table


@dataclass
class AllStores:
    """The stores of the link and the file sync, with one state and one commit log."""

    links: LinkStores
    files: FileStores
    commits: CommitLog

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> AllStores:
        links, files = LinkStores.under(spark, root), FileStores.under(spark, root)
        files.state = links.state
        commits = CommitLog(spark, f"{root}/commits", files.commits.tables | links.commits.tables)
        links.commits = files.commits = commits
        return cls(links, files, commits)


def sync_all(spark: SparkSession, links: DataFrame, versions: DataFrame, payloads: DataFrame | Fetcher, stores: AllStores,
             commit: bool = True) -> dict[str, DataFrame]:
    """Sync both feeds; readers find all of it or, if the run stops, nothing of it.

    Returns the final table of each feed with the ``action`` of every row.
    ``commit=False`` stops before the commit.
    """
    with stores.commits.run(commit=commit):
        merged = sync_links(spark, links, stores.links).merged
        return {LINK_FEED_NAME: merged, VERSION_FEED_NAME: sync_versions(spark, versions, payloads, stores.files)[0]}


def full_sync_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What readers find after a run over all feeds stopped before its commit, and after it was repeated."""
    links, versions, payloads, state = (
        read_table(spark, tables_dir, name) for name in ("document_links", "content_versions", "version_payloads", "sync_state"))
    stores = AllStores.under(spark, run_folder(spark, "full-sync"))
    begin_links(stores.links, links, state)
    begin_versions(stores.files, versions, state)
    stores.commits.commit()
    found = None
    for moment, commit in (("stopped", False), ("repeated", True)):
        results = sync_all(spark, links, versions, payloads, stores, commit)
        for feed, table in ((LINK_FEED_NAME, stores.links.table), (VERSION_FEED_NAME, stores.files.table)):
            mark = read_watermark(stores.links.state.read(), feed, DEFAULT_INITIAL_STAMP)
            changed = results[feed].agg(F.count_if(F.col("action") != "keep").alias("changed_rows")) if commit else \
                spark.range(1).select(F.lit(None).cast("long").alias("changed_rows"))
            row = table.read().agg(F.count("*").alias("table_rows")).crossJoin(changed).select(
                F.lit(feed).alias("StateName"), F.lit(moment).alias("moment"), micros_literal_timestamp(mark.micros).alias("watermark"),
                "table_rows", "changed_rows")
            found = row if found is None else found.union(row)
    return found
