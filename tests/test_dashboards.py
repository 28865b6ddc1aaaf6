"""Dashboard totals, distinct videos by span, forecasts, restored ids and null-only fields."""

import datetime as dt
import itertools
import json
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import normalize
from tests.test_refresh import value
from vidlake.config import Lake
from vidlake.plans import cube, forecast, null_fields, restore, summaries
from vidlake.plans.lake import MERGE_COLUMNS, enrich_analytics, parsed_with_landing
from vidlake.sources.tables import video_stats


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def day_of(text):
    found = re.fullmatch(r"(\d\d)\.(\d\d)\.(\d\d)", text or "")
    try:
        return found and dt.date(2000 + int(found[1]), int(found[3]), int(found[2]))
    except ValueError:
        return None


def test_every_level_of_the_cube(spark, folder):
    dated = [(r, day_of(r.trending_date).replace(day=1)) for r in enrich_analytics(spark, folder).collect() if r.video_id is not None and day_of(r.trending_date)]
    groups = {}
    for r, month in dated:
        for all_of in itertools.product([False, True], repeat=3):
            key = tuple(None if total else v for total, v in zip(all_of, (r.region, month, r.category_id)))
            groups.setdefault((key, r.snippet_title if key[2] is not None else None), []).append(r)
    want = []
    for (key, title), held in groups.items():
        sums = []
        for counter in ("views", "likes", "dislikes", "comment_count"):
            most = {}
            for r in held:
                if r[counter] is not None:
                    most[r.video_id] = max(most.get(r.video_id, r[counter]), r[counter])
            sums.append(sum(most.values()) if most else None)
        want.append((*key, title, len({r.video_id for r in held}), len({r.channel_title for r in held} - {None}), *sums))
    assert rows(cube.dashboard_cube(spark, folder)) == normalize(want)


def test_repeated_rows_change_no_total(spark, sf001):
    analytics = enrich_analytics(spark, sf001)
    assert rows(cube.cube_totals(analytics)) == rows(cube.cube_totals(analytics.union(analytics.limit(200))))
    assert cube.cube_totals(analytics.limit(0)).isEmpty()


def test_restored_ids(spark, folder):
    good = re.compile(r"[A-Za-z0-9_-]{11}")
    best, lost = {}, 0
    for source, frame in enumerate([video_stats(spark, folder), parsed_with_landing(spark, folder)]):
        for r in frame.select(*MERGE_COLUMNS).collect():
            video, restored = r.video_id, False
            if value(video) == (0,) or not good.fullmatch(video):
                link = r.thumbnail_link if isinstance(r.thumbnail_link, str) else ""
                video = link.partition("/vi/")[2].partition("/")
                restored = True
                if not (video[1] and good.fullmatch(video[0])):
                    lost += 1
                    continue
                video = video[0]
            if value(r.trending_date) == (0,):
                continue
            row = (video, *r[1:], restored)
            rank = (r.landed_at, source, [value(v) for v in row])
            key = (video, r.region, r.trending_date)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, row)
    want = [tuple(None if value(v) == (0,) else v for v in row) for _, row in best.values()]
    got = restore.restore_video_ids(spark, folder)
    assert rows(got) == normalize(want)
    assert any(r[-1] for r in want)
    quarantined = [t for d in spark.catalog.listDatabases() if d.name.startswith("clean_") and spark.catalog.tableExists(f"{d.name}.quarantined_statistics") for t in [spark.table(f"{d.name}.quarantined_statistics")] if t.columns == MERGE_COLUMNS]
    assert lost == 0 or lost in [t.count() for t in quarantined]


def test_forecast_beats_no_change_on_later_days(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = forecast.forecast_views(spark, folder).checkpoint()
    assert got.where("predicted_views is null or predicted_views < 0 or isnan(predicted_views)").isEmpty()
    held, known = got.where("holdout"), got.where("next_day is not null")
    assert 0.1 <= held.count() / known.count() <= 1 / 3
    assert held.agg(F.min("next_day")).first()[0] > known.where("not holdout").agg(F.max("next_day")).first()[0]
    error = held.select(*[F.mean(F.abs(F.log1p(c) - F.log1p("next_views"))) for c in ("predicted_views", "views")]).first()
    assert error[0] <= 0.6 * error[1]


def test_forecast_without_history(spark):
    # Made-up rows of two videos; too few to learn from.
    daily = spark.createDataFrame([("ca", "a", dt.date(2018, 1, 1), 10), ("ca", "a", dt.date(2018, 1, 2), 30), ("us", "b", dt.date(2018, 1, 1), 0)], "region string, video_id string, day date, views long")
    features = forecast.growth_features(daily)
    assert forecast.fit_growth(features) is None
    assert [round(r.predicted_views) for r in forecast.forecast(features, None).orderBy("region", "day").collect()] == [10, 30, 0]
    assert forecast.cutoff_day(features.limit(0)) is None


def test_spans_are_answered_from_sketches(spark, folder):
    seen = {}
    for r in video_stats(spark, folder).select("region", "video_id", "trending_date").collect():
        if r.video_id is not None and day_of(r.trending_date):
            month = day_of(r.trending_date).replace(day=1)
            for region in (r.region, None):
                seen.setdefault(region, {}).setdefault(month, set()).add(r.video_id)
    got = {(r.region, r.from_month, r.to_month): r.videos for r in summaries.distinct_videos_by_span(spark, folder).collect()}
    want = {(region, a, b): len(set().union(*[v for m, v in months.items() if a <= m <= b])) for region, months in seen.items() for a in months for b in months if a <= b}
    assert got.keys() == want.keys()
    errors = sorted(abs(got[k] - n) / n for k, n in want.items())
    assert errors[int(0.95 * len(errors))] <= 0.02 and errors[-1] <= 0.05


def test_added_statistics_touch_their_months_only(spark, tmp_path):
    # Made-up videos, many enough for the sketches to estimate.
    made = spark.range(60_000).selectExpr("concat('v', id) as video_id", "if(id % 3 = 0, 'ca', 'us') as region", "concat('18.01.0', 1 + id % 4) as trending_date")
    path, whole = str(tmp_path / "parts"), str(tmp_path / "whole")
    summaries.add_to_summaries(made.where("trending_date <> '18.01.04'"), path)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "parts").rglob("month=*/*.parquet")}
    for _ in range(2):  # an interrupted run is repeated
        summaries.add_to_summaries(made.where("trending_date = '18.01.04'"), path)
    assert all(p.stat().st_mtime_ns == t for p, t in before.items())
    assert {p.parent.name for p in (tmp_path / "parts").rglob("month=*/*.parquet")} == {f"month=2018-0{m}-01" for m in (1, 2, 3, 4)}
    summaries.add_to_summaries(made, whole)
    answers = [rows(summaries.videos_by_span(spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(p))) for p in (path, whole)]
    assert [r[:3] for r in answers[0]] == [r[:3] for r in answers[1]]
    assert all(abs(a[3] / b[3] - 1) < 0.02 for a, b in zip(*answers))
    assert abs(max(r[3] for r in answers[0]) / 60_000 - 1) < 0.02


def test_null_only_fields_are_dropped_at_any_depth(spark, tmp_path):
    # Made-up documents: x and deep/a~/b are never filled; mixed is an object in one item only.
    items = [
        {"id": "1", "x": None, "deep": {"a/b": {"c": None}, "n": 1.50, "list": [None, {"y": None}]}, "mixed": "text"},
        {"id": None, "deep": {"a/b": None, "~": ""}, "mixed": {"only": None, "z": 12345678901234567890}},
        None,
        7,
    ]
    body = json.dumps({"items": items}).replace("1.5,", "1.50,")
    docs = spark.createDataFrame([(1, "a/CA.json", body), (2, "a/US.json", "[]"), (3, "a/US.txt", body)], "upload_id long, object_key string, body string")
    path = str(tmp_path / "items")
    report = {r.field: (r.filled, r.kept) for r in null_fields.store_filled_fields(docs, path).collect()}
    assert report == {
        "id": (1, True), "x": (0, False), "deep": (2, True), "deep/a~1b": (0, False), "deep/a~1b/c": (0, False), "deep/n": (1, True),
        "deep/list": (1, True), "deep/~0": (1, True), "mixed": (2, True), "mixed/only": (0, False), "mixed/z": (1, True),
    }
    stored = [json.loads(r[0]) for r in spark.read.parquet(path).orderBy("pos").select(F.to_json("item")).collect()]
    assert stored == [{"id": "1", "deep": {"n": 1.5, "list": [None, {"y": None}]}, "mixed": "text"}, {"id": None, "deep": {"~": ""}, "mixed": {"z": 12345678901234567890}}, None, 7]


def test_uploaded_items_keep_their_filled_fields(spark, folder):
    report = {r.field: r for r in null_fields.drop_null_fields(spark, folder).collect()}
    assert {"id", "etag", "kind", "snippet", "snippet/title", "snippet/channelId", "snippet/assignable"} <= report.keys()
    assert all(r.kept == (r.filled > 0) for r in report.values())
    lake = Lake.fresh(spark, "test_empty_items")
    nothing = spark.createDataFrame([], "upload_id long, object_key string, body string")
    assert null_fields.store_filled_fields(nothing, lake.path("items")).isEmpty()
    assert pd.Series(spark.read.parquet(lake.path("items")).columns).tolist() == ["upload_id", "pos", "item"]
