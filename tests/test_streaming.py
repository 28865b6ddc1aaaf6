"""Streaming jobs end where their batch counterparts do, across restarts and added files."""

import os

import pandas as pd
import pytest

from tests.helpers import normalize
from vidlake.config import Lake
from vidlake.plans import trends as T
from vidlake.streaming import refresh as R
from vidlake.streaming import sessions as U


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.mark.parametrize(
    ("module", "job", "writer"),
    [
        (R, "stream_lake_refresh", "refresh_writer"),
        (U, "stream_upload_sessions", "sessions_writer"),
    ],
)
def test_a_backlog_of_files_is_one_batch(spark, sf001, tmp_path, monkeypatch, module, job, writer):
    for name in ("category_docs", "raw_csv_files", "video_stats", "arrival_events"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    batches, make = [], getattr(module, writer)

    def counted(*args):
        write = make(*args)
        return lambda batch, batch_id: (batches.append(batch_id), write(batch, batch_id))[1]

    want = rows(getattr(module, job)(spark, sf001))
    monkeypatch.setattr(module, writer, counted)
    assert rows(getattr(module, job)(spark, str(tmp_path))) == want
    assert batches == [0]


def test_small_batches_end_where_one_does(spark, sf001, tmp_path):
    for name in ("category_docs", "raw_csv_files", "video_stats"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = R.refresh_lake(spark, str(tmp_path), Lake.fresh(spark, "test_small_batches"), files_per_batch=1)
    assert rows(got) == rows(R.stream_lake_refresh(spark, sf001))
