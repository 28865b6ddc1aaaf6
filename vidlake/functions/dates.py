"""Date and time parsing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

# ISO 8601 instant with an explicit zone, e.g. 2017-11-13T17:13:01.000Z.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trending_day(c: str | Column = "trending_date", fmt: str = "yy.dd.MM") -> Column:
    """Parse a trending date such as ``18.05.03`` (2018-03-05) into a DATE.

    The two-digit year means 2000 + yy.  NULL, empty, malformed and impossible
    dates (``18.31.02``) give NULL; parsing never fails the job.
    """
    if fmt != "yy.dd.MM":
        return F.to_date(F.try_to_timestamp(_col(c), F.lit(fmt)))
    s = _col(c)
    parsed = F.try_to_timestamp(F.concat(F.lit("20"), s), F.lit("yyyy.dd.MM"))
    return F.when(s.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"), F.to_date(parsed))


def iso_instant(c: str | Column) -> Column:
    """Read an ISO 8601 instant with a zone designator as a TIMESTAMP, else NULL."""
    s = _col(c)
    return F.when(s.rlike(_ISO_INSTANT), s.try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The UTC hour (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)) / _MICROS_PER_HOUR).cast("int")


def utc_midnight(day: str | Column) -> Column:
    """00:00 UTC of a DATE, as an instant."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(_MICROS_PER_DAY))
