import hashlib

from tidemark.llm import queries


def test_span_queries_count_and_digest_the_known_kinds(spark, small):
    for query, kinds in ((queries.secrets, ("assign", "access", "hex")), (queries.personal_data, ("email", "ip", "card", "phone"))):
        rows = query(spark, small).collect()
        assert len(rows) == spark.read.parquet(f"{small}/documents.parquet").count()
        for row in rows:
            known = [s for s in row.spans.split(",") if s.partition(":")[0] in kinds]
            assert row.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
            assert [row[f"n_{kind}"] for kind in kinds] == [sum(s.startswith(kind + ":") for s in known) for kind in kinds]
