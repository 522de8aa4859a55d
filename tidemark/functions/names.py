"""Names of stored objects and exported files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in an object name: Unicode letters and digits, space, '.', '_' and '-'.
UNSAFE_NAME_CHARS = r"[^\p{L}\p{N} ._-]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def blob_name(record_id: Column | str, title: Column | str, extension: Column | str) -> Column:
    """Safe object name ``<id>_<clean title>.<ext>``.

    The title falls back to the id when NULL or empty; only letters, digits,
    space, ``.``, ``_`` and ``-`` are kept and outer spaces trimmed; the
    extension (``bin`` when missing) is appended as given; spaces become ``_``.
    """
    rid, title, ext = _col(record_id), _col(title), _col(extension)
    base = F.when(_blank(title), rid).otherwise(title)
    cleaned = F.trim(F.regexp_replace(base, UNSAFE_NAME_CHARS, ""))
    suffix = F.when(_blank(ext), F.lit(".bin")).otherwise(F.concat(F.lit("."), ext))
    return F.concat(rid, F.lit("_"), F.replace(F.concat(cleaned, suffix), F.lit(" "), F.lit("_")))


def blob_url(base_url: str, container: str, name: Column | str) -> Column:
    """``<base_url>/<container>/<name>``, without percent-encoding."""
    return F.concat(F.lit(f"{base_url.rstrip('/')}/{container}/"), _col(name))


def account_url(account: str) -> str:
    """Base URL of an object-store account."""
    return f"https://{account}.blob.core.windows.net"


def chunk_file_name(stem: str, chunk: Column | str) -> Column:
    """``<stem>_chunk_NNN.csv`` with at least three digits; wider numbers are never cut."""
    return F.format_string(f"{stem.replace('%', '%%')}_chunk_%03d.csv", _col(chunk))


def utf16_length(c: Column | str) -> Column:
    """Length of a string in UTF-16 code units (characters beyond the BMP count 2)."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def utf16_longer_than(c: Column | str, limit: int) -> Column:
    """True when a string has more than ``limit`` UTF-16 code units.

    A string never has more UTF-16 units than UTF-8 bytes, so the encoding is
    only computed for the few cells whose byte length already exceeds the limit.
    """
    c = _col(c)
    return (F.octet_length(c) > limit) & (utf16_length(c) > limit)
