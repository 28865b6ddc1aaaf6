"""Keys and names: integer category ids, object names, URL-encoded keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_key(c: str | Column) -> Column:
    """A text id read as a decimal integer after trimming blanks (``'010'`` is 10).

    NULL, empty, non-integer and out-of-range text gives NULL, so such ids
    match nothing in a join instead of failing it.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def decimal_integer(c: str | Column) -> Column:
    """Text that is exactly a decimal integer (no blanks) as BIGINT, else NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("bigint"))


def text_boolean(c: str | Column) -> Column:
    """``true``/``false`` in any case as BOOLEAN, anything else NULL."""
    t = F.lower(_col(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))


def file_name(c: str | Column) -> Column:
    """The part of an object key after its last ``/``."""
    return F.regexp_extract(_col(c), r"([^/]*)$", 1)


def region_code(c: str | Column) -> Column:
    """Lower-cased two ASCII letters that start a file name, NULL if it has none."""
    code = F.regexp_extract(file_name(c), r"^([A-Za-z]{2})", 1)
    return F.when(code != "", F.lower(code))


def country_code(c: str | Column) -> Column:
    """Upper-cased first two consecutive ASCII letters of a file name, else NULL."""
    code = F.regexp_extract(file_name(c), r"([A-Za-z]{2})", 1)
    return F.when(code != "", F.upper(code))


def lenient_url_decode(c: str | Column) -> Column:
    """Decode ``+`` and ``%XX`` in an object key as UTF-8.

    A ``%`` not followed by two hex digits is kept literally (it is escaped to
    ``%25`` first), so decoding never fails the job.
    """
    escaped = F.regexp_replace(_col(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)
