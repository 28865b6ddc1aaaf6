"""The analytics table kept current from streams, and enrichment as of each row's landing."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import normalize
from vidlake.config import Lake
from vidlake.plans.categories import category_candidates, category_history, current_categories, upsert_categories
from vidlake.plans.history import enrich_as_of, enrich_point_in_time
from vidlake.plans.lake import MERGE_COLUMNS, parsed_with_landing
from vidlake.schemas import ANALYTICS_COLUMNS, CATEGORY_COLUMNS, CLEAN_STATISTICS_COLUMNS
from vidlake.sources.tables import read_table, video_stats
from vidlake.streaming import refresh as R


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def rows(df):
    return normalize([tuple(r) for r in df.collect()])


def value(v):
    """A pandas cell as Python compares it: NULL lowest, text by code point."""
    missing = v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v))
    return (0,) if missing else (1, v.encode() if isinstance(v, str) else v)


def test_each_row_takes_the_version_valid_when_it_landed(spark, folder):
    versions = {}
    for v in category_history(spark, folder).collect():
        versions.setdefault((v.country, v.category_id), []).append(v)
    want = []
    for r in video_stats(spark, folder).select(*CLEAN_STATISTICS_COLUMNS, "landed_at").collect():
        held = [v for v in versions.get((r.region.upper(), r.category_id), []) if v.valid_from <= r.landed_at and (v.valid_to is None or r.landed_at < v.valid_to)]
        assert len(held) <= 1
        want.append((*r, *((held[0].snippet_title, held[0].snippet_assignable, held[0].valid_from) if held else (None, None, None))))
    got = enrich_point_in_time(spark, folder)
    assert rows(got) == normalize(want)
    assert any(r[-1] is not None for r in want)


def test_a_later_upload_changes_no_earlier_row(spark, sf001):
    stats, docs = video_stats(spark, sf001), read_table(spark, sf001, "category_docs")
    cut = docs.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    from vidlake.plans.categories import category_history_of

    earlier = enrich_as_of(stats, category_history_of(category_candidates(docs.where(F.col("landed_at") <= cut)))).where(F.col("landed_at") <= cut)
    full = enrich_as_of(stats, category_history_of(category_candidates(docs))).where(F.col("landed_at") <= cut)
    assert rows(earlier) == rows(full)


def test_no_statistics_and_no_versions(spark, sf001):
    stats = video_stats(spark, sf001)
    versions = category_history(spark, sf001)
    assert enrich_as_of(stats.limit(0), versions).count() == 0
    bare = enrich_as_of(stats, versions.limit(0))
    assert bare.count() == stats.count() and bare.where("snippet_title is not null").isEmpty()


def expected_analytics(spark, folder):
    """The refreshed table by brute force over whole tables."""
    best = {}
    for source, frame in enumerate([video_stats(spark, folder), parsed_with_landing(spark, folder)]):
        for r in frame.select(*MERGE_COLUMNS).collect():
            key = (r.video_id, r.region, r.trending_date)
            if any(value(k) == (0,) for k in key):
                continue
            rank = (r.landed_at, source, [value(v) for v in r[:17]])
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r)
    current = {(c.country, c.category_id): c for c in upsert_categories(spark, folder).collect()}
    out = []
    for _, r in best.values():
        named = None if value(r.category_id) == (0,) else current.get((r.region.upper(), int(r.category_id)))
        if r.region in ("ca", "gb", "us") and named:
            out.append((*[None if value(v) == (0,) else v for v in r[:17]], *[named[c] for c in CATEGORY_COLUMNS]))
    return normalize(out)


def in_parts(folder, target, parts, seed):
    """Copies of the tables with both streams' rows dealt over several files, in random order."""
    rng = np.random.default_rng(seed)
    target.mkdir()
    os.symlink(f"{folder}/video_stats.parquet", target / "video_stats.parquet")
    for name in ("raw_csv_files", "category_docs"):
        table = pd.read_parquet(f"{folder}/{name}.parquet")
        dealt = rng.integers(0, parts, len(table))
        for part in range(parts):
            suffix = "" if part == 0 else f"-{part}"
            table[dealt == part].to_parquet(target / f"{name}{suffix}.parquet")
    return str(target)


def test_refreshed_table_equals_brute_force(spark, folder):
    assert rows(R.stream_lake_refresh(spark, folder)) == expected_analytics(spark, folder)


def test_batches_crashes_and_restarts_change_nothing(spark, sf001, tmp_path, monkeypatch):
    inbox = in_parts(sf001, tmp_path / "inbox", 2, seed=5)
    lake = Lake.fresh(spark, "test_refresh")
    calls = {"write": 0, "rebuild": 0}
    write, rebuild = R._write_current, R.rebuild_partitions

    def failing_write(*args):
        calls["write"] += 1
        if calls["write"] == 3:  # the merge of a batch is stored, but not yet in place
            raise RuntimeError("stopped")
        write(*args)

    def failing_rebuild(*args):
        calls["rebuild"] += 1
        if calls["rebuild"] == 2:  # statistics are merged, but the analytics table isn't current
            raise RuntimeError("stopped")
        rebuild(*args)

    monkeypatch.setattr(R, "_write_current", failing_write)
    monkeypatch.setattr(R, "rebuild_partitions", failing_rebuild)
    stops = 0
    while True:
        try:
            got = R.refresh_lake(spark, inbox, lake)
            break
        except Exception as error:
            assert "stopped" in str(error)
            stops += 1
    assert stops == 2
    assert rows(got) == expected_analytics(spark, sf001)


def files_of(lake):
    root = lake.analytics.replace("file:", "")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_only_changed_partitions_are_written(spark, sf001):
    lake = Lake.fresh(spark, "test_partitions")
    R.refresh_lake(spark, sf001, lake)
    table = spark.read.schema(R.CURRENT_SCHEMA).parquet(lake.path("clean", "current_statistics"))
    # A category of one country whose only row moves to another one, made up by a later record of it.
    one = table.where("region = 'ca' and category_id is not null").groupBy("category_id").count().orderBy("count").first().category_id
    other = table.where(f"region = 'ca' and category_id not in ({one})").first().category_id
    moved = table.where(f"region = 'ca' and category_id = {one}").withColumn("category_id", F.lit(other)).withColumn("landed_at", F.timestamp_seconds(F.lit(2_000_000_000)))
    before = files_of(lake)
    touched = R.merge_statistics_batch(moved.select(*MERGE_COLUMNS).checkpoint(), 1000, lake)
    R.rebuild_partitions(spark, touched, lake)
    after = files_of(lake)
    own = (f"region=ca/category_id={one}/", f"region=ca/category_id={other}/")
    assert {p: t for p, t in before.items() if not any(o in p for o in own)} == {p: t for p, t in after.items() if not any(o in p for o in own)}
    stored = spark.table(f"{lake.analytics_db}.final_analytics")
    assert stored.where(f"region = 'ca' and category_id = {one}").isEmpty()
    current = spark.read.schema(R.CURRENT_SCHEMA).parquet(lake.path("clean", "current_statistics"))
    assert rows(stored.select(*ANALYTICS_COLUMNS)) == rows(R.join_current_categories(current, R.categories_after(spark, lake)).select(*ANALYTICS_COLUMNS))


def test_category_titles_equal_the_batch_merge(spark, folder, tmp_path):
    want = rows(upsert_categories(spark, folder).select("country", "category_id", "snippet_title", "upload_id", "landed_at"))
    assert rows(R.stream_category_titles(spark, folder)) == want
    lake = Lake.fresh(spark, "test_titles")
    assert rows(R.follow_category_titles(spark, in_parts(folder, tmp_path / "inbox", 4, seed=2), lake)) == want


def test_change_feed_leads_from_the_earlier_to_the_later_table(spark, folder):
    stats, docs = video_stats(spark, folder), read_table(spark, folder, "category_docs")
    records = parsed_with_landing(spark, folder)
    since = "2018-04-01T00:00:00Z"

    def table(landed):
        best = R.keyed_statistics(stats.where(landed), False).unionByName(R.keyed_statistics(records.where(landed), True))
        best = best.groupBy(*R.MERGE_KEY).agg(F.max(R.ranked_row()).alias("best")).select(*R.MERGE_KEY, "best.*")
        shown = R.join_current_categories(best, current_categories(category_candidates(docs.where(landed))))
        return {(r.video_id, r.region, r.trending_date): tuple(r) for r in shown.select(*CLEAN_STATISTICS_COLUMNS, "snippet_title").collect()}

    earlier, later = table(f"landed_at <= timestamp'{since}'"), table("true")
    feed = R.analytics_change_feed(spark, folder).collect()
    assert {r.change for r in feed} == {"added", "changed"} or {r.change for r in feed} == {"added", "changed", "removed"}
    for r in feed:
        key, row = (r.video_id, r.region, r.trending_date), tuple(r)[1:]
        if r.change == "removed":
            assert earlier.pop(key) == row
        else:
            assert (key in earlier) == (r.change == "changed") and earlier.get(key) != row
            earlier[key] = row
    assert earlier == later
    assert R.analytics_changes(stats, records, docs, "2030-01-01T00:00:00Z").isEmpty()
