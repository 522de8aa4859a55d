"""End-to-end jobs: link sync, file sync, contact import and chunked exports.

Every job function named ``*_job`` takes ``(spark, tables_dir)``, reads the
named tables of that folder, and returns its result as a DataFrame.
"""

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the job ``name`` returns, over the tables as views of their names.

    These are independent statements of the results, used to test the jobs.
    """
    return (_SQL / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql"))
