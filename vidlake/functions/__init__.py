"""Column expressions shared by the jobs: dates, keys, object names."""

from vidlake.functions.dates import iso_instant, trending_day, utc_date, utc_hour, utc_midnight
from vidlake.functions.keys import (
    country_code,
    file_name,
    integer_key,
    lenient_url_decode,
    region_code,
)

__all__ = [
    "country_code",
    "file_name",
    "integer_key",
    "iso_instant",
    "lenient_url_decode",
    "region_code",
    "trending_day",
    "utc_date",
    "utc_hour",
    "utc_midnight",
]
