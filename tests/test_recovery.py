import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.files import DOWNLOAD_FAILED, bootstrap_file_stores, sync_files
from tidemark.plans.links import LINK_COLUMNS, run_link_sync, sync_links
from tidemark.session import run_folder
from tidemark.sources.tables import read_table


def test_a_stopped_link_sync_leaves_the_old_tables_and_is_repeated_in_full(spark, small):
    stores, first = run_link_sync(spark, small, commit=False)
    given = read_table(spark, small, "sync_state")
    assert sorted(map(tuple, stores.state.read().collect())) == sorted(map(tuple, given.collect()))
    assert stores.table.read().count() == first.merged.where("action != 'insert'").count() and stores.outcomes.read().count() == 0
    rerun = sync_links(spark, read_table(spark, small, "document_links"), stores)
    assert rerun.summary.first() == first.summary.first() and first.summary.first().rows_affected > 0
    _, clean = run_link_sync(spark, small)
    table = sorted(map(tuple, stores.table.read().select(*LINK_COLUMNS).collect()), key=repr)
    assert table == sorted(map(tuple, clean.merged.select(*LINK_COLUMNS).collect()), key=repr)
    state = {r["StateName"]: r for r in rerun.state.collect()}
    assert state["ContentDocumentLinkSync"]["LastSystemModstamp"] is not None


def test_file_sync_holds_watermark_below_first_failure_and_retries(spark, small):
    feed = read_table(spark, small, "content_versions")
    payloads = read_table(spark, small, "version_payloads")
    stores = bootstrap_file_stores(spark, feed, read_table(spark, small, "sync_state"), run_folder(spark, "retry-test"))
    first = sync_files(spark, feed, payloads, stores)
    failed = first.outcomes.where(F.col("SqlUpdateStatus") == DOWNLOAD_FAILED)
    earliest = failed.agg(F.min("SystemModstamp")).first()[0]
    stored = first.state.where("StateName = 'ContentVersionSync'").first()["LastSystemModstamp"]
    if earliest is not None:
        limit = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=earliest)
        assert stored.replace(tzinfo=None) < limit
    # Made-up responses for the test: every URL now answers with the bytes of its version id.
    complete = feed.where(F.col("VersionDataUrl").isNotNull()).groupBy("VersionDataUrl").agg(
        F.lit(200).alias("HttpStatus"), F.encode(F.min("Id"), "UTF-8").alias("Content"))
    second = sync_files(spark, feed, complete, stores)
    assert second.outcomes.where(F.col("SqlUpdateStatus") == DOWNLOAD_FAILED).count() == 0
    again = second.outcomes.join(failed.select("Id", "SystemModstamp"), ["Id", "SystemModstamp"], "left_semi")
    assert again.count() == failed.count()
    new = second.state.where("StateName = 'ContentVersionSync'").first()["LastSystemModstamp"]
    assert new >= stored


def test_only_retryable_failures_hold_the_watermark_back(spark):
    from tidemark.plans.files import PROCESSING_FAILED, SUCCESS, held_back_watermark

    schema = "Id string, SystemModstamp long, SqlUpdateStatus string, DownloadError string"
    # Made-up outcomes for the test.
    outcomes = spark.createDataFrame([
        ("a", 10, SUCCESS, None),
        ("b", 20, PROCESSING_FAILED, "Processing failed: unsafe object name 'b_x./etc'"),
        ("c", 30, SUCCESS, None),
        ("d", 40, DOWNLOAD_FAILED, "Download failed: HTTP 500 from u"),
        ("e", 50, SUCCESS, None),
    ], schema)
    stored = outcomes.where(F.col("SqlUpdateStatus") == SUCCESS).select("Id", "SystemModstamp")
    assert held_back_watermark(outcomes, stored) == (30, "c", 40)
