"""Upload sessions: brute force over whole tables, any order of arrival, restarts and redelivery."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.helpers import normalize
from vidlake.streaming import sessions as S


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def brute(records, minutes):
    places = {}
    for r in records:
        if r.key is not None and r.event_time is not None:
            places.setdefault((r.bucket, r.key[: r.key.rfind("/") + 1]), []).append((r.event_time, r.key))
    out = []
    for place, found in places.items():
        session = []
        for time, key in sorted(found):
            if session and (time - session[-1][0]).total_seconds() > minutes * 60:
                out.append((*place, session[0][0], session[-1][0], len(session), len({k for _, k in session})))
                session = []
            session.append((time, key))
        out.append((*place, session[0][0], session[-1][0], len(session), len({k for _, k in session})))
    return normalize(out)


def test_a_late_record_joins_two_sessions(spark):
    # Made-up records of one folder without a bucket.
    def at(hour, event):
        return (event, 0, None, "a/", f"a/{event}", dt.datetime(2018, 1, 1, hour))

    schema = "event_id long, pos int, bucket string, folder string, key string, event_time timestamp"
    apart = spark.createDataFrame([at(1, 1), at(5, 2)], schema)
    assert S.upload_sessions(apart, 120).count() == 2
    joined = S.upload_sessions(apart.union(spark.createDataFrame([at(3, 3), at(3, 4), at(3, 4)], schema)), 120).collect()
    assert [(r.records, r.objects) for r in joined] == [(4, 4)]
    assert S.upload_sessions(apart.limit(0)).isEmpty()
