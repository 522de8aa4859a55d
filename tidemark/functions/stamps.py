"""Change-stamp conversions.

Feeds deliver stamps as epoch milliseconds (a number or its text); tables
store them as ``timestamp_ntz`` holding the UTC wall-clock time; the sync
state stores a zoned ``timestamp``.  Every conversion here is computed from
epoch offsets, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Valid instants span years 0001 to 9999, in epoch milliseconds.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300800000  # exclusive: 10000-01-01T00:00:00Z

# Text of a finite decimal number: sign, fraction and exponent allowed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Text of a whole number of milliseconds that fits a bigint, as feeds deliver nearly all stamps.
WHOLE_PATTERN = r"^[0-9]{1,15}\z"

ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.expr(EPOCH_NTZ)


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds to a ``timestamp_ntz`` of the UTC time."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def millis_to_ntz(millis: Column | str) -> Column:
    """Epoch milliseconds (bigint) to a ``timestamp_ntz`` of the UTC time."""
    return F.timestamp_add("MILLISECOND", _col(millis), _epoch())


def ntz_to_micros(ts: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` to epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def ntz_to_utc_timestamp(ts: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` to the zoned ``timestamp`` of the same instant."""
    return F.timestamp_micros(ntz_to_micros(ts))


def timestamp_to_utc_ntz(ts: Column | str) -> Column:
    """A zoned ``timestamp`` to the ``timestamp_ntz`` of its UTC wall-clock time."""
    return micros_to_ntz(F.unix_micros(_col(ts)))


def _millis_number(text: Column | str) -> Column:
    """The trimmed text as a decimal; digits far below a microsecond are cut off, not rounded."""
    cut = F.regexp_replace(F.trim(_col(text)), r"(\.[0-9]{20})[0-9]+", "$1")
    return cut.try_cast(T.DecimalType(38, 20))


def millis_text_valid(text: Column | str) -> Column:
    """True when the trimmed text is a finite number of epoch milliseconds in years 1-9999."""
    value = _millis_number(text)
    return F.coalesce(
        F.trim(_col(text)).rlike(NUMBER_PATTERN) & (value >= MIN_MILLIS) & (value < MAX_MILLIS), F.lit(False)
    )


def from_epoch_millis_text(text: Column | str) -> Column:
    """Epoch-millisecond text to a UTC ``timestamp_ntz``, truncated to microseconds.

    NULL when the text is NULL or not a valid stamp, so a bad stamp fails only
    its own row.  Whole numbers are read as such; only other texts go through
    decimals, which take many times as long.
    """
    micros = (F.floor(_millis_number(text), F.lit(3)) * F.lit(1000)).cast(T.LongType())
    whole = _col(text).try_cast(T.LongType())
    return micros_to_ntz(
        F.when(_col(text).rlike(WHOLE_PATTERN), F.when(whole < MAX_MILLIS, whole * 1000))
        .when(millis_text_valid(text), micros)
    )


def to_iso_millis(ts: Column | str) -> Column:
    """A UTC ``timestamp_ntz`` as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, truncated to milliseconds."""
    return F.date_format(_col(ts), ISO_MILLIS_FORMAT)


def timestamp_to_iso_millis(ts: Column | str) -> Column:
    """A zoned ``timestamp`` as UTC text ``yyyy-MM-ddTHH:mm:ss.SSSZ``."""
    return to_iso_millis(timestamp_to_utc_ntz(ts))


def legacy_round_millis(millis: Column | str) -> Column:
    """Round epoch milliseconds to the 1/300-second steps of the legacy datetime type.

    The millisecond part m becomes ``((m*3+5) div 10 * 10 + 1) div 3``, so a
    stamp moves by at most 2 ms and 999 carries into the next second.
    """
    s = _col(millis)
    m = F.pmod(s, F.lit(1000))
    r = floor_div(floor_div(m * 3 + 5, 10) * 10 + 1, 3)
    return (s - m + r).cast(T.LongType())


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding down, exact for the magnitudes of epoch stamps."""
    return ((a - F.pmod(a, F.lit(b))) / b).cast(T.LongType())


def parse_iso_instant(text: str) -> datetime:
    """ISO-8601 text such as ``2024-01-01T00:00:00Z`` to an aware UTC datetime."""
    value = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def instant_to_micros(value: datetime) -> int:
    """An aware datetime to epoch microseconds, exactly."""
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_literal_ntz(micros: int) -> Column:
    """A constant UTC ``timestamp_ntz`` at the given epoch microseconds (constant-folded)."""
    return micros_to_ntz(F.lit(micros).cast(T.LongType()))


def micros_literal_timestamp(micros: int) -> Column:
    """A constant zoned ``timestamp`` at the given epoch microseconds."""
    return F.timestamp_micros(F.lit(micros).cast(T.LongType()))


def to_utc(text: Column | str, legacy_rounding: bool = False) -> Column:
    """ISO-8601 text with an offset (or ``Z``) to the UTC ``timestamp_ntz`` of that instant.

    With ``legacy_rounding`` the result is truncated to milliseconds and then
    rounded to the 1/300-second steps of the legacy datetime type, as a stored
    watermark in that type would be.  Text that does not parse gives NULL.
    """
    instant = F.try_to_timestamp(_col(text))
    if not legacy_rounding:
        return timestamp_to_utc_ntz(instant)
    millis = floor_div(F.unix_micros(instant), 1000)
    return millis_to_ntz(legacy_round_millis(millis))
