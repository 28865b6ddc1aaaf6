"""Trend analyses agree with their SQL; approximate ones stay within their bounds."""

import math
import os

import numpy as np
import pytest

from tests.helpers import assert_same, duck
from vidlake.functions.keys import decimal_integer
from vidlake.plans import reference_sql
from vidlake.plans import trends as T

WITH_SQL = ["trending_days_per_video", "time_to_trend", "cross_region_videos", "late_arrivals_report",
            "publish_hour_profile", "regional_overlap", "tag_frequencies", "statistics_quality_report",
            "disabled_features_share", "category_share_trend", "channel_category_mix", "daily_view_growth"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_within_bounds(spark, folder):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(folder).sql(reference_sql("approx_distinct_videos_exact")).fetchall()}
    got = {(r.region, r.month): (r.rows, r.videos) for r in T.approx_distinct_videos(spark, folder).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k][1] - exact[k][1]) / exact[k][1] for k in exact]
    assert all(got[k][0] == exact[k][0] for k in exact)
    assert max(errors) <= 0.05 and sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def test_tags_and_ids_with_line_ends(spark):
    # Made-up tags: one holds a line feed within its quotes.
    tags = spark.createDataFrame([('"a\nB"|c',)], "tags string").select(T.normalized_tags()).first()[0]
    assert tags == ["a\nb", "c"]
    ids = spark.createDataFrame([("12\n",), ("12",), ("+7",)], "id string").select(decimal_integer("id")).collect()
    assert [r[0] for r in ids] == [None, 12, 7]
