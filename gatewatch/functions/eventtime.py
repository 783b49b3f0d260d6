"""Event-time parsing and time formatting as built-in column expressions.

All results are independent of the session time zone: naive text is read
as UTC, and formatted text and calendar days are taken from UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that starts like an ISO-8601 date, and ISO text that names a zone.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_WITH_ZONE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ].*([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"
# Plain decimal or scientific notation, as JSON numbers render to text.
_NUMERIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def naive_utc(ntz: Column) -> Column:
    """Turn a TIMESTAMP_NTZ holding UTC wall time into a TIMESTAMP instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_wall(ts: Column) -> Column:
    """UTC wall time of an instant, as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit("UTC"), ts)


def parse_event_time(text: Column) -> Column:
    """Event time of a mixed feed.

    Text starting ``yyyy-MM-dd`` is ISO-8601: offsets are applied, a missing
    zone means UTC and impossible dates give null.  Other numeric text
    (including the text of a JSON number) is epoch seconds within years
    1-9999.  Anything else is null.
    """
    epoch = F.when(text.rlike(_NUMERIC), text.try_cast("decimal(38,9)"))
    in_range = epoch.between(_MIN_EPOCH, _MAX_EPOCH)
    micros = F.round(epoch * F.lit(1_000_000)).cast("bigint")
    return (
        F.when(text.rlike(_ISO_WITH_ZONE), text.try_cast("timestamp"))
        .when(text.rlike(_ISO_DATE), naive_utc(text.try_cast("timestamp_ntz")))
        .when(in_range, F.timestamp_micros(micros))
    )


def utc_seconds_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC, truncated to the second."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def naive_micros_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` UTC wall time without a zone."""
    return F.date_format(utc_wall(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall(ts))


def slot_start(ts: Column, seconds: int) -> Column:
    """Start of the slot holding ``ts``, where slots of ``seconds`` follow each other from 1970-01-01 UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return slot_start(ts, 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds as the fraction (DOUBLE)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` truncated toward zero to whole seconds (BIGINT)."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(
        -F.floor(-diff / F.lit(1_000_000))).cast("bigint")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 UTC with microseconds as the fraction."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)
