"""Missing days of video histories, against a plain reading of the same tables."""

import datetime
import os
import re

import pandas as pd
import pytest
from vidlake.plans import gaps

DAY = datetime.timedelta(days=1)
VIDEO = re.compile(r"[A-Za-z0-9_-]{11}")


def history(rows):
    """Set of (region, video, day) of dicts."""
    found = set()
    for r in rows:
        linked = re.match(r"(?s).*?/vi/([^/]*)/", r["thumbnail_link"] or "")
        ids = [i for i in (r["video_id"], linked and linked[1]) if i and VIDEO.fullmatch(i)]
        if not ids or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}", r["trending_date"] or ""):
            continue
        year, day, month = map(int, r["trending_date"].split("."))
        try:
            found.add((r["region"], ids[0], datetime.date(2000 + year, month, day)))
        except ValueError:
            continue
    return found


def brute_gaps(landed, recorded):
    spans, out = {}, set()
    for region, video, day in landed:
        spans.setdefault((region, video), []).append(day)
    for (region, video), days in spans.items():
        day = min(days)
        while day < max(days):
            if day not in days:
                others = len({v for r, v, d in landed if (r, d) == (region, day)})
                in_raw = (region, video, day) in recorded
                out.add((region, video, day, in_raw, others, in_raw or others == 0))
            day += DAY
    return out


def test_kinds_of_gaps(spark):
    schema = "region string, video_id string, trending_date string, thumbnail_link string"
    a, b = "aaaaaaaaaaa", "bbbbbbbbbbb"
    landed = [("ca", a, "18.01.02", None), ("ca", a, "18.01.02", None), ("ca", "#NAME?", "18.05.02", f"https://i.example/vi/{a}/default.jpg"),
              ("ca", b, "18.02.02", None), ("gb", b, "18.03.02", None), ("ca", a, "18.31.02", None), (None, a, "18.09.02", None)]
    raw = [("ca", a, "18.03.02", None), ("ca", a, "18.20.02", None)]
    out = gaps.missing_days(gaps.trending_days(spark.createDataFrame(landed, schema)), gaps.trending_days(spark.createDataFrame(raw, schema)))
    assert sorted((r.day.day, r.in_raw_files, r.region_videos, r.landing_gap) for r in out.collect()) == [(2, False, 1, False), (3, True, 0, True), (4, False, 0, True)]
    none = gaps.trending_days(spark.createDataFrame([], schema))
    assert gaps.missing_days(none, none).count() == 0
