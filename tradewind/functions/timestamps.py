"""Column expressions for trade times.

Trades carry their time as a zone-less local wall-clock value
(``timestamp_ntz``) at +08:00.  Two text styles leave the system:

* topic text, the ISO local date-time form written into topic records:
  ``yyyy-MM-ddTHH:mm``, then ``:ss`` only when seconds or fraction are
  non-zero, then the fraction in 3 or 6 digits, whichever is exact;
* document text, the form stored in index documents: always ``:ss`` and the
  fraction with trailing zeros removed.

All expressions are built-in Spark functions and assume a UTC session
(see :func:`tradewind.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind import schemas

MICROS_PER_SECOND = 1_000_000

# Shape of the ISO local date-time text accepted on input: minutes required,
# seconds optional, then an optional fraction of 1 to 9 digits; no zone.
LOCAL_DATE_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"

# Shape of an ISO date.
LOCAL_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _fraction_micros(ts: Column) -> Column:
    return F.date_format(ts, "SSSSSS").cast("int")


def topic_text(ts: Column) -> Column:
    """Local date-time as topic text (seconds and fraction only when needed)."""
    micros = _fraction_micros(ts)
    return (
        F.when(ts.isNull(), F.lit(None).cast("string"))
        .when((F.second(ts) == 0) & (micros == 0), F.date_format(ts, "yyyy-MM-dd'T'HH:mm"))
        .when(micros == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"))
        .when(micros % 1000 == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS"))
        .otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
    )


def document_text(ts: Column) -> Column:
    """Local date-time as document text (always seconds; fraction trimmed)."""
    micros = _fraction_micros(ts)
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    trimmed = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(micros == 0, whole).otherwise(F.concat(whole, F.lit("."), trimmed))


def parse_local_date_time(text: Column) -> Column:
    """ISO local date-time text to ``timestamp_ntz``; null when not a real local time.

    The shape check rejects a bare date and a zone suffix, which the plain
    cast would accept; the cast then rejects impossible dates such as
    February 30.  Fractions beyond microseconds are truncated.
    """
    return F.when(text.rlike(LOCAL_DATE_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def micros_as_utc(ts_ntz: Column) -> Column:
    """Microseconds from the epoch to a wall-clock time read as UTC."""
    return F.unix_micros(ts_ntz.cast("timestamp"))


def floor_seconds(micros: Column) -> Column:
    """Whole seconds, rounded down, of a microsecond count."""
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("long")


def id_epoch(ts_ntz: Column) -> Column:
    """Seconds of the wall-clock time read as UTC, as used in document ids."""
    return floor_seconds(micros_as_utc(ts_ntz))


def event_micros(ts_ntz: Column, offset_seconds: int = schemas.LOCAL_OFFSET_SECONDS) -> Column:
    """Microseconds from the epoch to the instant of a local time at a fixed offset."""
    return micros_as_utc(ts_ntz) - F.lit(offset_seconds * MICROS_PER_SECOND)


def event_ts(ts_ntz: Column, offset_seconds: int = schemas.LOCAL_OFFSET_SECONDS) -> Column:
    """Instant (``timestamp``) of a local time at a fixed offset."""
    return F.timestamp_micros(event_micros(ts_ntz, offset_seconds))


def event_epoch(ts_ntz: Column, offset_seconds: int = schemas.LOCAL_OFFSET_SECONDS) -> Column:
    return floor_seconds(event_micros(ts_ntz, offset_seconds))


def local_time_at(instant: Column, offset: str = schemas.LOCAL_OFFSET) -> Column:
    """Wall-clock ``timestamp_ntz`` of an instant at a fixed offset."""
    return F.convert_timezone(F.lit("UTC"), F.lit(offset), instant.cast("timestamp_ntz"))


def date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def parse_date(text: Column) -> Column:
    """ISO date text to ``date``; null when the shape or the calendar is wrong."""
    return F.when(text.rlike(LOCAL_DATE_PATTERN), text.try_cast("date"))
