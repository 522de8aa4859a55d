"""Scalar Column functions: cell parsers, stamp conversions and names."""

from tidemark.functions.names import blob_name, blob_url, chunk_file_name, utf16_length
from tidemark.functions.stamps import (
    from_epoch_millis_text,
    legacy_round_millis,
    millis_to_ntz,
    to_iso_millis,
)

__all__ = [
    "blob_name",
    "blob_url",
    "chunk_file_name",
    "from_epoch_millis_text",
    "legacy_round_millis",
    "millis_to_ntz",
    "to_iso_millis",
    "utf16_length",
]
