import datetime as dt

from tidemark.plans.files import leftover_files


def test_only_files_that_no_row_leads_to_are_left_over(spark):
    url = "https://acct.blob.core.windows.net/files/"
    table = spark.createDataFrame([("v1", url + "a.pdf"), ("v2", url + "A.txt"), ("v3", None)], "Id string, AzureBlobUrl string")
    objects = spark.createDataFrame([("a.pdf", 3), ("a.txt", 5), ("b.pdf", 0)], "blob_name string, size_bytes long")
    changes = spark.createDataFrame([("a.pdf", 1000), ("a.txt", 2000), ("a.txt", 3000), ("a.txt", 3000), ("b.pdf", 4000)], "blob_name string, SystemModstamp long")
    got = {r.blob_name: (r.size_bytes, r.last_change) for r in leftover_files(table, objects, changes).collect()}
    assert set(got) == {"a.txt", "b.pdf"} and [size for size, _ in got.values()] in ([5, 0], [0, 5])
    assert {at.replace(tzinfo=dt.timezone.utc).second for _, at in got.values()} == {3, 4}
