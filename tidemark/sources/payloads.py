"""Fetching the file behind each row's download URL, with failures kept per row.

Two fetchers share one output shape (``HttpStatus``, ``Content``,
``DownloadError``): a lookup against a table of recorded responses, computed
as a join, and a callable run on the executors over Arrow batches for live
endpoints.  A failed fetch fails only its own row.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import BinaryIO

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.merge import shuffled

# Executor code of this module travels with the task, so workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK_STATUS = 200


def download_error(url: F.Column, status: F.Column, answered: F.Column) -> F.Column:
    """NULL on success, else text naming the failure."""
    return (
        F.when(~answered, F.concat(F.lit("Download failed: no response from "), F.coalesce(url, F.lit("<none>"))))
        .when(status != OK_STATUS, F.concat(F.lit("Download failed: HTTP "), status.cast("string"), F.lit(" from "), url))
    )


def fetch_recorded(df: DataFrame, url: str, responses: DataFrame, with_content: bool = True) -> DataFrame:
    """Fetch by looking each URL up in ``responses`` (``url, HttpStatus, Content``).

    Adds ``HttpStatus``, ``Content`` (NULL unless the status is 200; a 200
    without a body is an empty file) and ``DownloadError``.  The response table
    is first narrowed to the URLs asked for.
    """
    keep = [url, "HttpStatus"] + (["Content"] if with_content else [])
    needed = df.select(url).where(F.col(url).isNotNull())
    answers = responses.select(*keep).join(shuffled(needed), url, "left_semi").withColumn("__tm_answered", F.lit(True))
    joined = df.join(shuffled(answers), url, "left")
    answered = F.coalesce(F.col("__tm_answered"), F.lit(False))
    out = joined.withColumn("DownloadError", download_error(F.col(url), F.col("HttpStatus"), answered))
    if with_content:
        body = F.coalesce(F.col("Content"), F.lit(b"").cast("binary"))
        out = out.withColumn("Content", F.when(F.col("DownloadError").isNull(), body))
    return out.drop("__tm_answered")


#: Gives the status of a URL and its content, as bytes or as an open file that is read piece by piece.
Fetcher = Callable[[str], tuple[int | None, bytes | BinaryIO | None]]


def fetch_one(fetcher: Fetcher, address: str | None) -> tuple[int | None, bytes | BinaryIO | None, str | None]:
    """Status, content and error of fetching a URL; a fetcher that raises or gives no status is an error."""
    status, content, error = None, None, None
    try:
        status, content = fetcher(address) if address else (None, None)
    except Exception as exc:
        error = f"Download failed: {type(exc).__name__}: {exc}"
    if error is None and status is None:
        error = f"Download failed: no response from {address or '<none>'}"
    elif error is None and status != OK_STATUS:
        error = f"Download failed: HTTP {status} from {address}"
    return status, content if error is None else None, error


def fetch_with(df: DataFrame, url: str, fetcher: Fetcher) -> DataFrame:
    """Fetch each row's URL with ``fetcher(url) -> (status, bytes)`` on the executors.

    A fetcher that raises, or returns no status, marks its row as unanswered;
    the run goes on.
    """
    schema = T.StructType(
        df.schema.fields
        + [
            T.StructField("HttpStatus", T.IntegerType()),
            T.StructField("Content", T.BinaryType()),
            T.StructField("DownloadError", T.StringType()),
        ]
    )

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            statuses, contents, errors = [], [], []
            for address in batch.column(url).to_pylist():
                status, content, error = fetch_one(fetcher, address)
                if hasattr(content, "read"):
                    with content:
                        content = content.read()
                statuses.append(status)
                contents.append(content)
                errors.append(error)
            yield pa.RecordBatch.from_arrays(
                list(batch.columns)
                + [pa.array(statuses, pa.int32()), pa.array(contents, pa.binary()), pa.array(errors, pa.string())],
                schema=pa.schema(list(batch.schema) + [
                    pa.field("HttpStatus", pa.int32()), pa.field("Content", pa.binary()),
                    pa.field("DownloadError", pa.string()),
                ]),
            )

    return df.mapInArrow(run, schema)
