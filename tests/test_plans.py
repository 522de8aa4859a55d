from tidemark.operators.watermark import read_watermark
from tidemark.plans.files import version_changes
from tidemark.plans.links import link_sync_job
from tidemark.schemas import VERSION_FEED_NAME
from tidemark.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_version_scan_pushes_the_stamp_filter_and_prunes_columns(spark, small):
    state = read_table(spark, small, "sync_state")
    w = read_watermark(state, VERSION_FEED_NAME, "2024-01-01T00:00:00Z")
    scan = version_changes(read_table(spark, small, "content_versions"), w).select("Id", "SystemModstamp")
    text = plan_text(scan)
    assert "PushedFilters: [IsNotNull(SystemModstamp), GreaterThan(SystemModstamp," in text
    assert "ReadSchema: struct<Id:string,SystemModstamp:bigint>" in text


def test_link_sync_plan_has_no_python_udf(spark, small):
    text = plan_text(link_sync_job(spark, small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_hot_document_write_back_is_complete(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.merge import update_from

    # Made-up versions for the test: one document holds a third of all rows.
    versions = spark.range(3000).select(
        F.concat(F.lit("v"), F.col("id").cast("string")).alias("Id"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("d"), (F.col("id") % 97).cast("string"))).alias("doc"),
        F.lit(None).cast("string").alias("url"),
    )
    stored = versions.select("doc", F.concat(F.lit("u-"), "Id").alias("url"), F.col("Id"),
                             F.length("Id").alias("stamp"))
    out = update_from(versions, stored, "doc", ["url"], ["stamp", "Id"])
    rows = out.where(F.col("doc") == "hot").select("url").distinct().collect()
    assert [r["url"] for r in rows] == ["u-v2997"]
    assert out.count() == 3000
